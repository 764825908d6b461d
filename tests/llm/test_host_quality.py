import re

from corpus import documents, empty, odd_texts, prose
from pyspark.sql import functions as F

from tickerlake.llm import host_quality as hq

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def measured_by_hand(text):
    text = text or ""
    words = WORD.findall(text)
    seen, repeated_lines = set(), 0
    for line in text.split("\n"):
        if WORD.search(line):
            repeated_lines += line in seen
            seen.add(line)
    runs = {}
    for i in range(len(words) - 7):
        runs.setdefault(tuple(words[i:i + 8]), []).append(i)
    covered = {i + j for at in runs.values() if len(at) > 1 for i in at for j in range(8)}
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
            repeated_lines, len(covered))


def test_measures_equal_a_word_by_word_count(spark):
    texts = odd_texts()
    got = {r.doc_id: tuple(r.m) for r in documents(spark, texts).select(
        "doc_id", hq.text_measures(F.col("text")).alias("m")).collect()}
    assert got == {i: measured_by_hand(t) for i, t in enumerate(texts)}


def test_a_bad_host_loses_its_good_documents_and_a_small_one_does_not(spark):
    good = [prose(i, 40) for i in range(30)]
    texts = ["short"] * 50 + good[:5] + good + ["short", good[0]]
    hosts = ["bad"] * 55 + ["fine"] * 30 + ["small"] * 2
    docs = spark.createDataFrame([(i, t, h, 1) for i, (t, h) in enumerate(zip(texts, hosts))],
                                 "doc_id bigint, text string, source string, quality int")
    judged = hq.judge_documents(docs).select("source", "quality.*").collect()
    assert len(judged) == len(texts)
    kept = {h: [r.kept for r in judged if r.source == h and not r.base_failed] for h in set(hosts)}
    assert kept["bad"] == [False] * 5
    assert kept["fine"] == [True] * 30 and kept["small"] == [True]


def test_missing_hosts_repeated_rows_and_empty_tables(spark):
    docs = documents(spark, [prose(1, 40)] * 3 + [None], sources=(None,))
    judged = hq.judge_documents(docs.union(docs)).collect()
    assert len(judged) == 8 and sum(r.quality.kept for r in judged) == 6
    assert hq.judge_documents(empty(spark)).count() == 0
