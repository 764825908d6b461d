"""Quality rules whose failures are also judged per host.

Each text is measured and held against two rules. The failures are then counted per host,
and each host's failure rate is shrunk towards the rate of all hosts with a beta prior
fitted to the hosts themselves, so that a host with few documents is not condemned for one
bad page. A host whose shrunk rate stays above the limit loses all its documents.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerlake.llm.words import SPACE, text_slices, windows
from tickerlake.session import checkpoint_root

WINDOW_WORDS = 8
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
MAX_HOST_FAILURE_RATE = 0.5

MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
_SYMBOLS = np.zeros(256, bool)
_SYMBOLS[list(b"#*$%&|<>")] = True


def _per_text(flags: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """How many flags are set in each range between neighbouring bounds."""
    return np.diff(np.concatenate(([0], np.cumsum(flags)))[bounds])


def _repeated(values: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which entries share their value with another of the same owner, and which follow one."""
    order = np.lexsort((values, owner))
    v, o = values[order], owner[order]
    same = np.zeros(len(v) + 1, bool)
    same[1:-1] = (v[1:] == v[:-1]) & (o[1:] == o[:-1])
    shared, later = np.zeros(len(v), bool), np.zeros(len(v), bool)
    shared[order] = same[1:] | same[:-1]
    later[order] = same[:-1]
    return shared, later


def _measure(part) -> dict[str, np.ndarray]:
    data, bounds = part.data, part.bounds
    starts, ends, firsts = part.words()
    out = {"n_words": np.diff(firsts),
           "word_chars": _per_text(~SPACE[data] & ((data & 0xC0) != 0x80), bounds),
           "n_symbols": _per_text(_SYMBOLS[data], bounds)}

    breaks = np.flatnonzero(data == 10)
    line_starts = np.sort(np.concatenate((bounds[:-1], breaks + 1)))
    line_ends = np.sort(np.concatenate((bounds[1:], breaks)))
    filled = np.searchsorted(starts, line_ends) > np.searchsorted(starts, line_starts)
    line_starts, line_ends = line_starts[filled], line_ends[filled]
    owner = np.searchsorted(bounds, line_starts, side="right") - 1
    _, later = _repeated(part.hashes(line_starts, line_ends), owner)
    out["n_dup_lines"] = np.bincount(owner[later], minlength=len(part))

    at, runs = windows(part.hashes(starts, ends), firsts, WINDOW_WORDS)
    shared, _ = _repeated(runs, np.searchsorted(firsts, at, side="right") - 1)
    cover = np.zeros(len(starts) + 1, np.int64)
    np.add.at(cover, at[shared], 1)
    np.add.at(cover, at[shared] + WINDOW_WORDS, -1)
    out["n_repeat_words"] = _per_text(np.cumsum(cover[:-1]) > 0, firsts)
    return out


def measure_texts(column: pa.Array) -> pa.Array:
    """The measures of every text of an Arrow column, as one struct column."""
    parts = [_measure(part) for part in text_slices(column)]
    return pa.StructArray.from_arrays(
        [pa.array(np.concatenate([p[m] for p in parts]) if parts else [], pa.int64())
         for m in MEASURES], names=list(MEASURES))


def text_measures(text: Column) -> Column:
    """Struct of word, character, symbol and repetition counts of a text; null counts as empty.

    ``n_dup_lines`` counts lines with a word that equal an earlier line of the text, and
    ``n_repeat_words`` the words in windows of eight words that occur twice or more in it.
    """
    run = F.arrow_udf(measure_texts, ", ".join(f"{m} bigint" for m in MEASURES))
    return run(text)


def host_verdicts(judged: DataFrame, host: str, max_rate: float) -> DataFrame:
    """One row per host with its documents, failures, shrunk failure rate and verdict.

    The prior is fitted by the method of moments on the hosts' own rates. Where they do not
    differ beyond chance, every host gets nearly the common rate.
    """
    checkpoint_root(judged.sparkSession)
    hosts = judged.groupBy(F.col(host).alias("host")).agg(
        F.count("*").alias("host_docs"),
        F.sum(F.col("base_failed").cast("long")).alias("host_failed")).checkpoint()
    rate = F.col("host_failed") / F.col("host_docs")
    total, mean, square, inverse = hosts.agg(
        F.count("*"), F.avg(rate), F.avg(rate * rate), F.avg(1 / F.col("host_docs"))).first()
    if not total:
        return hosts.withColumns({"host_rate": F.lit(0.0), "host_kept": F.lit(True)})
    noise = mean * (1 - mean)
    spread = max(square - mean * mean - noise * inverse, 1e-6)
    strength = max(noise / spread - 1, 1.0)
    shrunk = (F.col("host_failed") + mean * strength) / (F.col("host_docs") + strength)
    return hosts.withColumn("host_rate", shrunk).withColumn("host_kept", shrunk <= max_rate)


def judge_documents(docs: DataFrame, text: str = "text", host: str = "source",
                    max_host_rate: float = MAX_HOST_FAILURE_RATE) -> DataFrame:
    """The documents with ``quality``: measures, ``base_failed``, host rate and ``kept``.

    A text fails by itself with fewer than 20 words, or when over 30% of its words lie in
    repeated windows. Null and empty texts have no words and so fail. Documents without a
    host are judged together as one host. Repeated rows count and are judged each. All input
    columns stay; an input column called ``quality`` is replaced.
    """
    measured = docs.withColumn("quality", text_measures(F.col(text)))
    m = F.col("quality")
    failed = (m.n_words < MIN_WORDS) | (100 * m.n_repeat_words > MAX_REPEAT_PERCENT * m.n_words)
    hosts = host_verdicts(measured.select(F.col(host), failed.alias("base_failed")), host,
                          max_host_rate)
    verdict = hosts.select(F.struct("host", "host_rate", "host_kept").alias("_verdict"))
    joined = measured.join(verdict, F.col(host).eqNullSafe(F.col("_verdict.host")), "left")
    fields = [m[name].alias(name) for name in MEASURES]
    return joined.withColumn("quality", F.struct(
        *fields, failed.alias("base_failed"), F.col("_verdict.host_rate").alias("host_rate"),
        (~failed & F.col("_verdict.host_kept")).alias("kept"))).drop("_verdict")
