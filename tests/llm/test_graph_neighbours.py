import numpy as np
import pytest
from pyspark.sql import functions as F

from tickerlake.llm import graph_neighbours as gn

SCHEMA = "vec_id bigint, embedding array<float>, row int"


def nearest_by_hand(rows, k):
    """Every query row's (vec_id, score), from all cosines."""
    ids = [r[0] for r in rows]
    vectors = np.array([r[1] for r in rows])
    units = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    for at in range(len(rows)):
        if ids[at] is not None and ids[at] % 10 == 0:
            scores = np.round(units @ units[at], 9)
            order = sorted((i for i in range(len(rows)) if i != at),
                           key=lambda i: (-scores[i], ids[i] is None, ids[i]))[:k]
            yield ids[at], [(ids[i], scores[i]) for i in order]


def run(spark, rows, k=5):
    frame = spark.createDataFrame([(i, None if v is None else list(v), 0) for i, v in rows], SCHEMA)
    found = gn.nearest_neighbours(frame, F.col("vec_id") % 10 == 0, k).orderBy("query_id", "rank").collect()
    out = {}
    for r in found:
        out.setdefault(r.query_id, []).append((r.vec_id, round(r.score, 9)))
    return out


def test_recall_against_all_cosines(spark):
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(5, 24))
    rows = [(i, (centres[i % 5] + rng.normal(size=24)).astype(np.float32).tolist()) for i in range(1500)]
    got, true = run(spark, rows), dict(nearest_by_hand(rows, 5))
    assert set(got) == set(true) and all(len(g) == 5 for g in got.values())
    hits = sum(len(set(got[q]) & set(true[q])) for q in true)
    assert hits / (5 * len(true)) >= 0.95


def test_one_large_shard_keeps_its_recall():
    rng = np.random.default_rng(5)
    vectors = rng.normal(size=(4000, 32)).astype(np.float32)
    graph = gn.VectorGraph(vectors)
    found, _ = graph.search(graph.units[:200], gn.SEARCH_BEAM)
    true = np.argsort(-(graph.units[:200] @ graph.units.T), axis=1)[:, :6]
    assert np.mean([len(set(f[:6]) & set(t)) / 6 for f, t in zip(found, true)]) >= 0.9


def test_copies_ties_and_unusable_vectors(spark):
    same = [1.0, 2.0, 2.0]
    rows = [(i, same) for i in range(10, 30)] + [(10, same), (None, same)]
    odd = [(40, None), (50, [0.0] * 3), (60, [1.0, float("nan"), 0.0]), (70, [float("inf"), 1.0, 1.0]),
           (80, [1.0, None, 1.0]), (90, []), (100, [1.0, 2.0])]
    got = run(spark, rows + odd, k=3)
    assert set(got) == {10, 20}
    assert got[20] == [(10, 1.0), (10, 1.0), (11, 1.0)]
    assert sorted(got[10]) == sorted([(10, 1.0), (11, 1.0), (12, 1.0)] * 2)


def test_parallel_vectors_tie_and_the_smaller_ids_win(spark):
    rows = [(i, [3.0 * (200 - i), 200.0 - i, 7.0 * (200 - i)]) for i in range(1, 150)]
    got = run(spark, rows + [(200, [3.0, 1.0, 7.0])])
    assert got[200] == [(i, 1.0) for i in range(1, 6)]


def test_vectors_closer_than_single_precision_shows_are_ranked_exactly():
    steps = np.random.default_rng(7).permutation(400) + 1
    vectors = np.stack([np.ones(400), steps * 1e-7], axis=1).astype(np.float32)
    graph = gn.VectorGraph(vectors)
    (ids, scores), = graph.nearest(np.array([[1.0, 0.0]], np.float32), 5)
    true = np.sort(graph.cosines(np.array([1.0, 0.0]), np.arange(400)))[-5:]
    assert sorted(scores)[-5:] == true.tolist() and len(ids) >= 5


def test_fewer_candidates_than_asked_for(spark):
    assert run(spark, [(10, [1.0, 0.0]), (1, [1.0, 1.0])]) == {10: [(1, pytest.approx(0.5 ** 0.5, abs=1e-9))]}
    assert run(spark, [(10, [1.0, 0.0])]) == {} and run(spark, []) == {}
