"""Passages that several documents share, found by hashing runs of consecutive sentences.

A sentence ends at a full stop, question or exclamation mark, comma, colon or semicolon, also
one before closing quotes or brackets, or at a line break. Where eight words in a row have no
such end, the one with the smallest hash ends a sentence, so lists and unpunctuated texts are
divided alike wherever they stand. From every sentence of a document a run starts that takes in
whole sentences of at least 20 words together. Any 50 words that two places share, line breaks
included, hold such a run. Where a run occurs in several places of the corpus, all but the first
place lose its sentences.

Words are what white space separates: scripts written without spaces have too few for a run.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerlake.llm.words import TextSlice, mix, text_slices
from tickerlake.session import checkpoint_root

RUN_WORDS = 20
SENTENCE_WORDS = 8

_BASE = np.uint64(0xD6E8FEB86659FD93)
_BASE_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))


def _codes(characters: str) -> np.ndarray:
    return np.array([int.from_bytes(c.encode()) for c in characters])


_ENDS = _codes(".!?,;:…。．！？，、；：｡､।॥؟،؛۔։።፣፤፥።၊။។៕")
_CLOSERS = _codes("\"')]}*_”“’‘»«›‹」』）】》")


def _ends_with(data: np.ndarray, ends: np.ndarray, codes: np.ndarray) -> np.ndarray:
    """How many bytes the character before each end has, 0 where it is none of ``codes``."""
    size, code = np.zeros(len(ends), int), np.zeros(len(ends), int)
    for n in (1, 2, 3):
        code += data[np.maximum(ends - n, 0)].astype(int) << 8 * (n - 1)
        size[np.isin(code, codes)] = n
    return size


def _marked(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Whether a word ends with a mark, which up to two closing quotes or brackets may follow."""
    marked = _ends_with(data, ends, _ENDS) > 0
    for _ in range(2):
        ends = ends - _ends_with(data, ends, _CLOSERS)
        marked |= (ends > starts) & (_ends_with(data, ends, _ENDS) > 0)
    return marked


def _picked(hashes: np.ndarray, closes: np.ndarray, firsts: np.ndarray) -> np.ndarray:
    """The word of the smallest hash in every SENTENCE_WORDS words of a text that have no end."""
    left = np.repeat(firsts[1:], np.diff(firsts)) - np.arange(len(hashes))
    closed = np.concatenate(([0], np.cumsum(closes)))
    at = np.flatnonzero(left >= SENTENCE_WORDS)
    at = at[closed[at + SENTENCE_WORDS] == closed[at]]
    best = at
    for j in range(1, SENTENCE_WORDS):
        best = np.where(hashes[at + j] <= hashes[best], at + j, best)
    return best


class SentenceRuns:
    """Sentences of a slice of texts, and the run that starts at each.

    ``begins`` are the sentences' first bytes (with the end of the text after the last one),
    ``owner`` their texts. ``run`` and ``until`` hold the hash of a sentence's run and the
    sentence after it; sentences too near the end of their text have no run (``until`` 0).
    """

    def __init__(self, part: TextSlice):
        starts, ends, firsts = part.words()
        n = len(starts)
        last = np.zeros(n, bool)
        last[firsts[1:][firsts[1:] > firsts[:-1]] - 1] = True
        breaks = np.concatenate(([0], np.cumsum(part.data == 10)))
        after = np.append(starts[1:], len(part.data))[:n]
        closes = _marked(part.data, starts, ends) | (breaks[after] > breaks[ends]) & ~last
        hashes = part.hashes(starts, ends)
        closes[_picked(hashes, closes, firsts)] = True
        closes |= last
        word = np.flatnonzero(np.concatenate(([True], closes[:-1]))) if n else np.zeros(0, int)
        self.owner = np.searchsorted(firsts, word, side="right") - 1
        self.begins = starts[word]
        text_end = np.searchsorted(self.owner, np.arange(len(part)), side="right")[self.owner]

        edges = np.append(word, n)
        number = np.arange(len(word))
        until = np.searchsorted(edges, word + RUN_WORDS)
        self.until = np.where(until <= text_end, until, 0)
        up = np.full(n + 1, _BASE)
        down = np.full(n + 1, _BASE_INVERSE)
        up[0] = down[0] = 1
        up, down = np.multiply.accumulate(up), np.multiply.accumulate(down)
        total = np.concatenate((np.zeros(1, np.uint64),
                                np.cumsum(hashes * up[:n], dtype=np.uint64)))
        self.run = mix((total[edges[self.until]] - total[word]) * down[word]).view(np.int64)
        self.ends = np.where(number + 1 < text_end, np.append(self.begins[1:], 0)[:len(word)],
                             part.bounds[1:][self.owner])


def run_hashes(column: pa.Array) -> pa.Array:
    """The distinct runs of every text."""
    rows = []
    for part in text_slices(column):
        runs = SentenceRuns(part)
        there = runs.until > 0
        at = np.searchsorted(runs.owner[there], np.arange(1, len(part)))
        rows += [np.unique(r) for r in np.split(runs.run[there], at)]
    return pa.array(rows, pa.list_(pa.int64()))


def cut_texts(column: pa.Array, repeated: pa.Array) -> pa.Array:
    """Each text without the sentences of repeated runs, and the passages taken out.

    ``repeated`` lists the runs that came first in another text. Runs that the text itself
    repeats are found here; their first place stays.
    """
    rows, known = [], repeated.to_pylist()
    whole = column.is_valid().to_pylist()
    for part in text_slices(column):
        runs = SentenceRuns(part)
        edges = np.searchsorted(runs.owner, np.arange(len(part) + 1))
        data = part.data.tobytes()
        for i, (a, b) in enumerate(zip(edges, edges[1:])):
            text = data[part.bounds[i]:part.bounds[i + 1]]
            there = a + np.flatnonzero(runs.until[a:b])
            again = np.ones(len(there), bool)
            again[np.unique(runs.run[there], return_index=True)[1]] = False
            elsewhere = known[part.first_row + i]
            if elsewhere:
                again |= np.isin(runs.run[there], elsewhere)
            taken, kept = [], text
            if again.any():
                cover = np.zeros(b - a + 1, int)
                np.add.at(cover, there[again] - a, 1)
                np.add.at(cover, runs.until[there[again]] - a, -1)
                gone = np.concatenate(([0], np.cumsum(cover[:-1]) > 0, [0]))
                change = np.flatnonzero(np.diff(gone))
                spans = [(runs.begins[a + s] - part.bounds[i], runs.ends[a + e - 1] - part.bounds[i])
                         for s, e in zip(change[::2], change[1::2])]
                taken = [text[s:e].decode() for s, e in spans]
                places = [0, *(p for span in spans for p in span), len(text)]
                kept = b"".join(text[s:e] for s, e in zip(places[::2], places[1::2]))
            rows.append({"text": kept.decode() if whole[part.first_row + i] else None,
                         "removed": taken})
    return pa.array(rows, pa.struct([("text", pa.string()), ("removed", pa.list_(pa.string()))]))


def remove_repeated_passages(docs: DataFrame) -> DataFrame:
    """The documents with repeated passages cut from ``text``, and the passages in ``removed``.

    The first place of a passage is the one in the document with the smallest ``doc_id`` (null
    counts as largest), and there the earliest. Rows equal in id and text count as one document.
    Null, empty and short texts stay as they are. An input column ``removed`` is replaced.

    Only hashes are counted and joined over the whole corpus. A passage that very many
    documents share is counted by partial sums, and its join can be split.
    """
    place = [F.coalesce("doc_id", F.lit(2 ** 63 - 1)).alias("_id"), F.xxhash64("text").alias("_tie")]
    checkpoint_root(docs.sparkSession)
    runs = docs.select(*place, F.explode(F.arrow_udf(run_hashes, "array<bigint>")("text")).alias("run"))
    several = runs.groupBy("run").count().where("count > 1").select("run")
    shared = runs.join(several, "run").checkpoint()
    firsts = shared.groupBy("run").agg(F.min("_id").alias("first_id"),
                                       F.min_by("_tie", "_id").alias("first_tie"))
    later = (shared.join(firsts, "run").where("_id <> first_id or _tie <> first_tie")
             .groupBy("_id", "_tie").agg(F.collect_set("run").alias("_runs")))
    cut = F.arrow_udf(cut_texts, "text string, removed array<string>")
    joined = (docs.drop("removed").withColumns({"_id": place[0], "_tie": place[1]})
              .join(later, ["_id", "_tie"], "left"))
    return joined.withColumn("_cut", cut("text", "_runs")).withColumns(
        {"text": F.col("_cut.text"), "removed": F.col("_cut.removed")}).drop(
        "_id", "_tie", "_runs", "_cut")
