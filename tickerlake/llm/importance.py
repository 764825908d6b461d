"""Draw the documents that look most like a target text collection.

Each text is a bag of features: its runs of a few words, hashed into buckets. A bucket's gain
tells how much more common it is in the target texts than in the documents, and a document's
weight is the mean gain of its features. Random noise with a Gumbel distribution is added to
the weights; the highest sums are then a draw without replacement in which a document's chance
grows with its weight.

The draw needs no global sort. Scores are written down once, and the lowest score that still
gets in is found by counting how many documents lie at or above some values, again and again
between closer limits. Among documents with that very score the same search runs over their
ids. Only the drawn documents are then sorted, in ranges, to number them.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerlake.session import checkpoint_root

BUCKETS = 10_000
RUN_WORDS = 1
MIN_WORDS = 20
PERCENT = 10
SEED = 2024
#: Values whose counts one job takes; each job narrows the search by that factor.
VALUES_PER_JOB = 32

#: Bytes of a word stay, A-Z becomes a-z, and all other bytes become a space.
_WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b > 127
                    else 32 for b in range(256))


def feature_buckets(text: pa.Scalar, run_words: int, buckets: int) -> tuple[int, np.ndarray]:
    """A text's number of words, and the bucket of every run of up to ``run_words`` words."""
    text = text.as_py()
    words = text.encode().translate(_WORD_BYTES).split() if text else []
    checksums = list(map(zlib.crc32, words))
    found = [checksums]
    for length in range(1, run_words):
        following = (b" " + word for word in words[length:])
        checksums = list(map(zlib.crc32, following, checksums))
        found.append(checksums)
    return len(words), np.fromiter(chain.from_iterable(found), np.int64) % buckets


def bucket_counts(texts: DataFrame, text: str, run_words: int, buckets: int) -> np.ndarray:
    """How many features of all texts fall into each bucket."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for value in batch.column(0):
                total += np.bincount(feature_buckets(value, run_words, buckets)[1],
                                     minlength=buckets)
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(total[at])], names=["bucket", "n"])

    total = np.zeros(buckets, np.int64)
    counts = texts.select(text).mapInArrow(count, "bucket bigint, n bigint")
    for bucket, n in counts.groupBy("bucket").agg(F.sum("n")).collect():
        total[bucket] = n
    return total


def bucket_gains(documents: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of each bucket's share in the target and the documents.

    Every bucket counts once more than it was seen.
    """
    s, t, n = documents.astype(float), target.astype(float), len(documents)
    ratio = (t + 1) * (s.sum() + n) / ((s + 1) * (t.sum() + n))
    return np.floor(1000 * np.log(ratio)).astype(np.int64)


def weights(gains: np.ndarray, run_words: int):
    """Column function: a text's words, features and mean gain, rounded down."""
    def weigh(texts: pa.Array) -> pa.Array:
        rows = []
        for text in texts:
            n_words, found = feature_buckets(text, run_words, len(gains))
            rows.append((n_words, len(found), int(gains[found].sum()) // max(len(found), 1)))
        columns = zip(*rows) if rows else [[]] * 3
        return pa.StructArray.from_arrays([pa.array(c, pa.int64()) for c in columns],
                                          names=["n_words", "n_features", "weight"])
    return F.arrow_udf(weigh, "n_words bigint, n_features bigint, weight bigint")


def gumbel_noise(doc_id: Column, seed: int) -> Column:
    """Thousandths of a Gumbel variate that the seed and the id fix."""
    key = F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit("")))
    number = F.conv(F.substring(F.sha2(key, 256), 1, 8), 16, 10).cast("double")
    return F.floor(-1000 * F.log(-F.log((number + 0.5) / 4294967296.0))).cast("long")


def last_value_in(rows: DataFrame, value: Column, n: int) -> tuple[int, int]:
    """The ``n``-th smallest whole number in ``value``, and how many rows lie below it.

    ``rows`` must hold ``n`` rows or more. Every job counts the rows up to some values between
    the limits, exactly, so the answer does not depend on how the values are spread.
    """
    low, high = rows.agg(F.min(value), F.max(value)).first()
    below = 0
    while low < high:
        steps = sorted({low + (high - low) * k // VALUES_PER_JOB for k in range(VALUES_PER_JOB)})
        counts = rows.agg(*(F.count_if(value <= step) for step in steps)).first()
        enough = next((i for i, count in enumerate(counts) if count >= n), len(steps))
        if enough:
            low, below = steps[enough - 1] + 1, counts[enough - 1]
        if enough < len(steps):
            high = steps[enough]
    return low, below


def ranked(rows: DataFrame, *order: Column) -> DataFrame:
    """The rows with their ``rank`` from 1 in a global order, sorted by ranges.

    The partition and the place within it are written down, so that they stay as they are; the
    partitions' sizes then tell how many rows come before each.
    """
    placed = rows.repartitionByRange(*order).sortWithinPartitions(*order).withColumn(
        "_at", F.monotonically_increasing_id()).checkpoint()
    part = F.shiftright("_at", 33)
    sizes = sorted(placed.groupBy(part.alias("part")).count().collect())
    before = np.cumsum([0, *(size for _, size in sizes)])
    starts = placed.sparkSession.createDataFrame(
        [(p, int(n)) for (p, _), n in zip(sizes, before)], "_part bigint, _before bigint")
    rank = F.col("_before") + F.col("_at").bitwiseAND((1 << 33) - 1) + 1
    return placed.join(F.broadcast(starts), part == F.col("_part")).withColumn(
        "rank", rank.cast("long")).drop("_at", "_part", "_before")


def draw_like_target(docs: DataFrame, target: DataFrame, text: str = "text", doc_id: str = "doc_id",
                     percent: int = PERCENT, min_words: int = MIN_WORDS,
                     run_words: int = RUN_WORDS, buckets: int = BUCKETS, seed: int = SEED
                     ) -> DataFrame:
    """Every document's (``doc_id``, n_words, n_features, weight, score, rank).

    Drawn are ``percent`` of the documents that have at least ``min_words`` words, rounded
    down: those of the highest score, ties to the smaller id. ``rank`` numbers them in that
    order and is null for all others. Words are runs of letters a-z, digits and characters
    beyond ASCII, in lower case for A-Z. Null, empty and wordless texts have no features and
    weight 0. Null ids come after all others, and of rows that share their id and score any may
    be drawn. Texts and other columns can be joined to the result by id.
    """
    checkpoint_root(docs.sparkSession)
    gains = bucket_gains(bucket_counts(docs, text, run_words, buckets),
                         bucket_counts(target, text, run_words, buckets))
    scored = docs.select(F.col(doc_id).cast("long").alias("doc_id"),
                         weights(gains, run_words)(F.col(text)).alias("w"))
    scored = scored.select(
        "doc_id", "w.*", (F.col("w.weight") + gumbel_noise(F.col("doc_id"), seed)).alias("score")
    ).checkpoint()

    able = scored.where(F.col("n_words") >= min_words)
    n_drawn = able.count() * percent // 100
    no_rank = F.lit(None).cast("long").alias("rank")
    if not n_drawn:
        return scored.select(F.col("doc_id").alias(doc_id), *scored.columns[1:], no_rank)
    score, last_id = F.col("score"), F.coalesce("doc_id", F.lit(2 ** 63 - 1))
    lowest, n_above = last_value_in(able, -score, n_drawn)
    tied = able.where(score == -lowest)
    highest_id, _ = last_value_in(tied, last_id, n_drawn - n_above)
    drawn = (F.col("n_words") >= min_words) & (
        (score > -lowest) | ((score == -lowest) & (last_id <= highest_id)))
    order = ranked(scored.where(drawn), F.desc("score"), F.col("doc_id").asc_nulls_last())
    order = order.withColumn("rank", F.when(F.col("rank") <= n_drawn, F.col("rank")))
    every = order.unionByName(scored.where(~drawn).select("*", no_rank))
    return every.select(F.col("doc_id").alias(doc_id), *every.columns[1:])
