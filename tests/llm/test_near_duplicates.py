import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
from corpus import documents, empty, odd_texts, prose

from tickerlake.llm import near_duplicates as nd
from tickerlake.llm.components import connected_components


def multiset(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    return Counter(tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))) if words else Counter()


def overlap(a, b):
    shared = sum((a & b).values())
    return shared / (sum(a.values()) + sum(b.values()) - shared)


def with_changes(text, n, seed):
    words, rng = text.split(" "), random.Random(seed)
    for _ in range(n):
        words[rng.randrange(len(words))] = f"new{rng.random()}"
    return " ".join(words)


def classes_by_hand(texts):
    root = list(range(len(texts)))
    sets = [multiset(t) for t in texts]
    for a, b in combinations(range(len(texts)), 2):
        if texts[a] is not None and texts[b] is not None and (
                texts[a] == texts[b] or sets[a] and sets[b] and overlap(sets[a], sets[b]) >= 0.8):
            low, high = sorted((root[a], root[b]))
            root = [low if r == high else r for r in root]
    return root


def test_classes_equal_a_comparison_of_all_pairs(spark):
    texts = odd_texts()
    for group in range(12):
        base = prose(100 + group, 150 + 20 * group)
        texts += [base, base, *(with_changes(base, n, n) for n in (1, 2, 3, 6, 9, 40))]
    hub = prose(7, 400)
    texts += [with_changes(hub, 4, 1000 + i) for i in range(60)] + ["one", None, ""]
    got = {r.doc_id: r.class_id for r in nd.duplicate_classes(documents(spark, texts).repartition(6)).collect()}
    assert got == dict(enumerate(classes_by_hand(texts)))


def test_one_document_of_each_class_stays(spark):
    base = prose(5, 200)
    docs = documents(spark, [base, with_changes(base, 1, 1), base, prose(6, 50), None, None, "", ""])
    docs = docs.union(docs).withColumnRenamed("lang", "node")
    kept = nd.without_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [0, 3, 4, 4, 5, 5, 6]
    assert nd.without_duplicates(empty(spark)).count() == nd.duplicate_classes(empty(spark)).count() == 0


def test_registers_agree_as_often_as_the_multisets_overlap():
    rng = np.random.default_rng(1)
    items = rng.integers(0, 1 << 62, 40, dtype=np.uint64)
    left, right = rng.integers(1, 12, 40), rng.integers(1, 12, 40)
    owner = np.repeat([0, 1], 40)
    found = nd.signatures(owner, np.tile(items, 2), np.concatenate((left, right)), 3, 6000)
    true = np.minimum(left, right).sum() / np.maximum(left, right).sum()
    assert abs((found[0] == found[1]).mean() - true) < 0.03
    assert np.isinf(found[2]).all()


def test_overlap_counts_repeats():
    texts = ["a b c d e " * 10, "a b c d e " * 5, prose(1, 80), with_changes(prose(1, 80), 2, 3)]
    sets = nd.shingle_sets(pa.array(texts))
    for a, b in combinations(range(4), 2):
        got = nd.overlaps(sets[a:a + 1], sets[b:b + 1])[0].as_py()
        assert got == overlap(multiset(texts[a]), multiset(texts[b]))


def test_components_of_chains_stars_and_rings(spark):
    edges = [(i, i + 1) for i in range(0, 60)] + [(100, i) for i in range(101, 150)] + [
        (200, 201), (201, 202), (202, 200), (300, 300)]
    got = {r.node: r.root for r in connected_components(spark.createDataFrame(edges, "x long, y long")).collect()}
    assert got == {**{i: 0 for i in range(61)}, **{i: 100 for i in range(100, 150)}, 200: 200, 201: 200, 202: 200}


def test_sketches_differ_in_no_more_bits_than_sets_in_members():
    rng = np.random.default_rng(3)
    base = rng.integers(0, 2 ** 32, 400, dtype="<u4")
    sets = [np.unique(np.concatenate((base[k:], rng.integers(0, 2 ** 32, k, dtype="<u4"))))
            for k in (0, 1, 20, 90, 399)] + [np.empty(0, "<u4")]
    found = [np.array(s, np.int64).view(np.uint64) for s in nd.sketches(
        pa.array([s.tobytes() for s in sets], pa.binary())).to_pylist()]
    for a, left in zip(sets, found):
        for b, right in zip(sets, found):
            bits = int(np.bitwise_count(left ^ right).sum())
            differing = len(np.setxor1d(a, b))
            assert bits <= differing and (differing - bits) % 2 == 0
            assert bits >= 0.7 * min(differing, 300)


def test_columns_of_any_name_pass_through(spark):
    docs = spark.createDataFrame(
        [(1, "one two three four five six", 7, "a", "x", "p"), (2, "one two three four five six", 8, "b", "y", "q"),
         (3, None, 9, "c", "z", "r")], "doc_id bigint, text string, id int, key string, _key string, row string")
    kept = nd.without_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(map(tuple, kept.collect())) == [
        (1, "one two three four five six", 7, "a", "x", "p"), (3, None, 9, "c", "z", "r")]
