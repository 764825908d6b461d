"""Language of a text by rank-order profiles of its letters.

A profile lists the most frequent n-grams (one to three letters, word ends included) in
order. A text is compared with each language by how far its own n-grams are out of place in
that language's list; the nearest language wins.
"""

from __future__ import annotations

import sys
from collections import defaultdict
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PROFILE_SIZE = 400
UNKNOWN = "und"


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """For each code point, whether it is a letter."""
    return np.fromiter((chr(c).isalpha() for c in range(sys.maxunicode + 1)), bool)


def gram_counts(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """The n-grams of a text as 63-bit keys, with their counts; no letters give none."""
    codes = np.frombuffer((text or "").lower().encode("utf-32-le"), np.uint32).astype(np.int64)
    codes = np.concatenate(([0], np.where(_letters()[codes], codes, 0), [0]))
    codes = codes[np.concatenate(([True], (codes[1:] != 0) | (codes[:-1] != 0)))]
    one = codes[codes != 0]
    two = (codes[:-1] << 21) | codes[1:]
    three = ((codes[:-2] << 42) | (codes[1:-1] << 21) | codes[2:])[codes[1:-1] != 0]
    return np.unique(np.concatenate((one, two if len(one) else one, three)), return_counts=True)


def _count_batches(batches):
    """(lang, gram, count) summed over each batch of (lang, text)."""
    for batch in batches:
        found = defaultdict(list)
        for lang, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            found[lang].append(gram_counts(text.as_py()))
        for lang, pairs in found.items():
            grams, where = np.unique(np.concatenate([g for g, _ in pairs]), return_inverse=True)
            counts = np.bincount(where, np.concatenate([c for _, c in pairs]), len(grams))
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(grams), pa.string()), pa.array(grams, pa.int64()),
                 pa.array(counts.astype(np.int64))], names=["lang", "gram", "n"])


def fit_profiles(labelled: DataFrame, text: str = "text", lang: str = "lang",
                 size: int = PROFILE_SIZE) -> dict[str, list[int]]:
    """Each language's ``size`` most frequent n-grams over all labelled texts, in order.

    Rows without a language are left out. Ties go to the smaller key. The result holds one
    short list per language, so it is kept on the driver and sent to the tasks.
    """
    counts = (labelled.where(F.col(lang).isNotNull())
              .select(F.col(lang).alias("lang"), F.col(text).alias("text"))
              .mapInArrow(_count_batches, "lang string, gram bigint, n bigint")
              .groupBy("lang", "gram").agg(F.sum("n").alias("n")))
    order = Window.partitionBy("lang").orderBy(F.desc("n"), "gram")
    top = counts.withColumn("place", F.row_number().over(order)).where(F.col("place") <= size)
    profiles = defaultdict(list)
    for row in sorted(top.collect(), key=lambda r: (r.lang, r.place)):
        profiles[row.lang].append(row.gram)
    return dict(profiles)


def predicted_language(text: Column, profiles: dict[str, list[int]],
                       size: int = PROFILE_SIZE) -> Column:
    """Struct of the nearest language and a score from 0 (nothing in common) to 1 (same order).

    Texts that are null or have no letter are ``und`` with score 0, as are all texts when no
    profile was learned. Equal distances go to the first language by name.
    """
    langs = sorted(profiles)
    grams = np.unique(np.array([g for lang in langs for g in profiles[lang]], np.int64))
    ranks = np.full((len(langs), len(grams) + 1), -1, np.int64)
    for row, lang in enumerate(langs):
        ranks[row, np.searchsorted(grams, profiles[lang])] = np.arange(len(profiles[lang]))

    def nearest(keys: np.ndarray, counts: np.ndarray) -> tuple[str, float]:
        if not len(keys) or not langs:
            return UNKNOWN, 0.0
        keys = keys[np.lexsort((keys, -counts))[:size]]
        at = np.minimum(np.searchsorted(grams, keys), len(grams) - 1)
        theirs = ranks[:, np.where(grams[at] == keys, at, len(grams))]
        apart = np.where(theirs < 0, size, np.abs(theirs - np.arange(len(keys)))).sum(axis=1)
        best = int(apart.argmin())
        return langs[best], 1 - float(apart[best]) / (size * len(keys))

    def predict(column: pa.Array) -> pa.Array:
        found = [nearest(*gram_counts(t.as_py())) for t in column]
        return pa.StructArray.from_arrays(
            [pa.array([f[0] for f in found], pa.string()),
             pa.array([f[1] for f in found], pa.float64())], names=["lang", "score"])

    return F.arrow_udf(predict, "lang string, score double")(text)
