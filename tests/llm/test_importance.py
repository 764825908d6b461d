import hashlib
import math
import re
import zlib
from collections import Counter

from corpus import documents, empty, odd_texts, prose
from pyspark.sql import functions as F

from tickerlake.llm import importance, queries
from tickerlake.session import work_dir

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def features(text, run_words=1):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return len(words), [" ".join(words[i:i + n]) for n in range(1, run_words + 1)
                        for i in range(len(words) - n + 1)]


def drawn_by_hand(docs, target, run_words=1, percent=10):
    """{doc_id: (n_features, weight, score, rank)} with one pass over lists."""
    def bucket(f):
        return zlib.crc32(f.encode()) % 10000
    s = Counter(bucket(f) for _, t in docs for f in features(t, run_words)[1])
    t = Counter(bucket(f) for text in target for f in features(text, run_words)[1])
    total_s, total_t = sum(s.values()), sum(t.values())
    out, able = {}, []
    for doc_id, text in docs:
        n_words, found = features(text, run_words)
        gains = [math.floor(1000 * math.log((t[b] + 1) * (total_s + 10000) / (
            (s[b] + 1) * (total_t + 10000)))) for b in map(bucket, found)]
        weight = sum(gains) // len(gains) if gains else 0
        h = int(hashlib.sha256(f"2024:{doc_id}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        out[doc_id] = [len(found), weight, score, None]
        if n_words >= 20:
            able.append((-score, doc_id))
    for rank, (_, doc_id) in enumerate(sorted(able)[:len(able) * percent // 100], 1):
        out[doc_id][3] = rank
    return {k: tuple(v) for k, v in out.items()}


def corpus():
    texts = odd_texts() + [prose(i, 15 + i % 30) for i in range(300)] + ["Ünï x-1 " * 30] * 3
    return texts, ["RIVER stone, lamp", "garden paper!", None, prose(1000, 200)]


def test_the_query_equals_a_draw_over_lists(spark):
    texts, target = corpus()
    root = work_dir(spark, "tables")
    documents(spark, texts).repartition(7).write.parquet(f"{root}/documents.parquet")
    spark.createDataFrame([(i, t) for i, t in enumerate(target)], "item_id int, text string"
                          ).write.parquet(f"{root}/benchmark.parquet")
    got = queries.benchmark_like_documents(spark, root)
    assert got.columns == ["doc_id", "n_features", "weight", "score", "rank"]
    assert {r.doc_id: tuple(r)[1:] for r in got.collect()} == drawn_by_hand(list(enumerate(texts)), target)


def test_longer_runs_and_other_shares(spark):
    texts, target = corpus()
    wanted = spark.createDataFrame([(t,) for t in target], "text string")
    got = importance.draw_like_target(documents(spark, texts), wanted, percent=55, run_words=3)
    expected = drawn_by_hand(list(enumerate(texts)), target, 3, 55)
    assert {r.doc_id: (r.n_features, r.weight, r.score, r["rank"]) for r in got.collect()} == expected


def test_the_cutoff_falls_within_equal_scores(spark):
    values = spark.createDataFrame([(v,) for v in [-9, -9, 4, 4, 4, 10 ** 9]], "v bigint")
    found = [importance.last_value_in(values, F.col("v"), n) for n in range(1, 7)]
    assert found == [(-9, 0)] * 2 + [(4, 2)] * 3 + [(10 ** 9, 5)]


def test_repeated_rows_and_empty_tables(spark):
    docs = documents(spark, [prose(1, 40)] * 10)
    twice = importance.draw_like_target(docs.union(docs), docs.select("text")).collect()
    assert len(twice) == 20 and sorted(r["rank"] for r in twice if r["rank"]) == [1, 2]
    none = importance.draw_like_target(empty(spark), docs)
    assert none.count() == 0 and "rank" in none.columns
    assert importance.draw_like_target(docs, empty(spark)).count() == 10
