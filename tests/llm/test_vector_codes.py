"""Codes and codebooks equal a plain integer computation over lists."""

import math
import random

import numpy as np

from tickerlake.llm import queries
from tickerlake.llm import vector_codes as vc
from tickerlake.session import work_dir

SCHEMA = "vec_id bigint, embedding array<float>, label int, row int"


def codes_by_hand(rows, parts, entries, rounds):
    """(id, code, error) of every usable row, and the codebooks, without bounds or numpy."""
    kept = sorted((r for r in rows if r[1] and all(x is not None and math.isfinite(x) for x in r[1])),
                  key=lambda r: (r[0] is None, r[0] or 0))
    cut = [[[math.floor(4096 * x) for x in r[1]][p::1][:len(r[1]) // parts] for p in
            range(0, len(r[1]), len(r[1]) // parts)] for r in kept]
    books = [[list(v[p]) for v in cut[:entries]] for p in range(parts)]

    def apart(a, b):
        return sum((x - y) ** 2 for x, y in zip(a, b))

    def assign():
        return [[min(range(len(books[p])), key=lambda e: (apart(v[p], books[p][e]), e))
                 for p in range(parts)] for v in cut]
    for _ in range(rounds):
        codes = assign()
        for p in range(parts):
            for e in range(len(books[p])):
                own = [v[p] for v, c in zip(cut, codes) if c[p] == e]
                if own:
                    books[p][e] = [sum(column) // len(own) for column in zip(*own)]
    codes = assign()
    return [(r[0], bytes(c), sum(apart(v[p], books[p][c[p]]) for p in range(parts)))
            for r, v, c in zip(kept, cut, codes)], books


def made_up_vectors(n, dims, seed):
    rng = random.Random(seed)
    centres = [[rng.gauss(0, 1) for _ in range(dims)] for _ in range(7)]
    return [(i * 3, [float(np.float32(c + rng.gauss(0, 0.3))) for c in rng.choice(centres)], i % 4, i)
            for i in range(n)]


def odd_vectors(dims):
    one = [0.5] * dims
    return [(1, None, 1, 0), (4, [None] + one[1:], 1, 0), (7, [float("nan")] + one[1:], None, 0),
            (10, [float("-inf")] + one[1:], 1, 0), (13, [], 1, 0), (None, one, None, 0),
            (16, one, None, 0), (16, one, None, 0), (19, [0.0] * dims, 2, 0)]


def test_codes_equal_a_plain_computation(spark):
    rows = made_up_vectors(400, 12, 1) + odd_vectors(12)
    frame = spark.createDataFrame(rows, SCHEMA).repartition(5)
    coded, books = vc.compress_vectors(frame, keep=("label",), parts=4, entries=5, rounds=4)
    expected, expected_books = codes_by_hand(rows, 4, 5, 4)
    assert coded.columns == ["vec_id", "label", "code", "error"]
    got = [(r.vec_id, bytes(r.code), r.error) for r in coded.collect()]
    assert sorted(got, key=repr) == sorted(expected, key=repr)
    assert books.tolist() == expected_books


def test_bounds_spare_most_scans_in_late_rounds():
    rng = np.random.default_rng(2)
    points = (rng.normal(size=(16, 1, 4)) * 4000)[rng.integers(0, 16, 3000)] + rng.normal(
        size=(3000, 1, 4)) * 300
    points = points.astype(np.int64)
    history, scans = [points[:16].transpose(1, 0, 2)], []
    state = np.zeros(len(points), vc.state_type(1))
    state["far"] = -1
    for _ in range(7):
        scans.append(vc.assign(points, state, history))
        code, near, _ = vc.nearest_entries(points[:, 0], history[-1][0])
        assert (state["code"][:, 0] == code).all()
        book = [points[code == e, 0].sum(0) // max((code == e).sum(), 1) for e in range(16)]
        history.append(np.array([book]))
    assert scans[0] == 3000 and scans[-1] < 1500


def test_codes_can_be_turned_back_into_vectors(spark):
    rows = made_up_vectors(60, 8, 3)
    coded, books = vc.compress_vectors(spark.createDataFrame(rows, SCHEMA), entries=60)
    vectors = {r[0]: r[1] for r in rows}
    for r in coded.withColumn("near", vc.restored(coded["code"], books)).collect():
        assert r.error == 0 and np.allclose(r.near, vectors[r.vec_id], atol=1 / 4096)


def test_no_vectors_and_few_vectors(spark):
    coded, books = vc.compress_vectors(spark.createDataFrame([], SCHEMA))
    assert coded.count() == 0 and books.size == 0
    coded, books = vc.compress_vectors(spark.createDataFrame(odd_vectors(6)[:7], SCHEMA))
    assert books.shape == (8, 2, 1) and [r.error for r in coded.collect()] == [0, 0]


def test_the_query_adds_label_errors_and_a_digest(spark):
    root = work_dir(spark, "tables")
    rows = made_up_vectors(90, 16, 5) + odd_vectors(16)
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{root}/embeddings.parquet")
    got = queries.embedding_codes(spark, root).collect()
    expected, books = codes_by_hand(rows, 8, 16, 6)
    assert sorted((r.vec_id or -1, r.code, r.error) for r in got) == sorted(
        (i or -1, c.hex(), e) for i, c, e in expected)
    labels = {r[0]: r[2] for r in rows}
    sums = {}
    for i, _, e in expected:
        sums[labels[i]] = sums.get(labels[i], 0) + e
    assert all(r.label_error == sums[labels[r.vec_id]] for r in got)
    text = ",".join(str(x) for part in books for entry in part for x in entry)
    import hashlib
    assert {r.codebooks_sha256 for r in got} == {hashlib.sha256(text.encode()).hexdigest()}
