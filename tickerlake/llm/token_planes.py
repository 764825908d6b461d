"""A token file format: ids in fixed-size blocks, split into planes and compressed.

The ids of all documents form one stream in order of document id. A block of ids is turned
on its side, so that bytes (or bits) of the same weight lie together; each plane is
compressed by itself with zstandard. High planes are nearly constant and almost vanish.

On disk a token set is a folder with two Parquet tables. ``segments`` holds the planes, each
row a run of whole documents with the place of every block and the length of every document,
so that rows can be read in any order and by any task. ``index`` says where the ids of each
written part start in the whole stream.
"""

from __future__ import annotations

import os
import re
import struct
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

BLOCK_IDS = 1 << 16
SEGMENT_IDS = 1 << 20
CACHED_WORDS = 300_000

SEGMENTS = ("part int, segment int, start_in_part bigint, n_ids bigint, doc_ids array<bigint>, "
            "doc_sizes array<bigint>, plane_bits int, plane_sizes array<int>, planes binary")


class WordTokenizer(dict):
    """Encodes texts with a tokenizers file that splits words at white space and after letters.

    Such a tokenizer gives a word the same ids wherever it stands, so each distinct word is
    encoded once and remembered. A new word goes through the tokenizer's own steps one by one,
    which spares the offsets and masks of a full encoding. Latin letters are normalised one by
    one, so ``letters`` holds what the first steps make of each. Special tokens written out in
    a text are ordinary text.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer
        super().__init__()
        tokenizer = Tokenizer.from_file(path)
        self.normalize = tokenizer.normalizer.normalize_str
        self.split = tokenizer.pre_tokenizer.pre_tokenize_str
        self.merge = tokenizer.model.tokenize
        latin = {c: self.pieces(c) for c in map(chr, range(0x250)) if c.isalpha()}
        self.letters = str.maketrans({c: p[0] for c, p in latin.items() if len(p) == 1})
        self.letters_first = re.compile(
            f"([{''.join(map(chr, self.letters))}]+)([!-@\\[-`{{-~]*)").fullmatch

    def pieces(self, word: str) -> list[str]:
        return [piece for piece, _ in self.split(self.normalize(word))]

    def __missing__(self, word: str) -> bytes:
        found = self.letters_first(word)
        if found and found[2]:
            ids = self[found[1]] + self[found[2]]
        else:
            pieces = [word.translate(self.letters)] if found else self.pieces(word)
            word_ids = [token.id for piece in pieces for token in self.merge(piece)]
            ids = struct.pack(f"<{len(word_ids)}I", *word_ids)
        if len(self) >= CACHED_WORDS:
            self.clear()
        self[word] = ids
        return ids

    def encode(self, text: str) -> bytes:
        """The ids of a text as little-endian unsigned 32-bit integers."""
        return b"".join(map(self.__getitem__, text.replace("\n", " ").split(" ")))


@lru_cache(maxsize=2)
def word_tokenizer(path: str) -> WordTokenizer:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return WordTokenizer(path)


def to_planes(ids: np.ndarray, plane_bits: int) -> list[bytes]:
    """Compressed planes of each block of ids, lowest weight first."""
    pack, planes = zstandard.ZstdCompressor(level=3), []
    for at in range(0, len(ids), BLOCK_IDS):
        block = ids[at:at + BLOCK_IDS].astype("<u4").view(np.uint8).reshape(-1, 4)
        if plane_bits == 1:
            bits = np.unpackbits(block, axis=1, bitorder="little")
            block = np.packbits(bits, axis=0, bitorder="little")
        planes += [pack.compress(np.ascontiguousarray(p)) for p in block.T]
    return planes


def from_planes(planes: list[bytes], n_ids: int, plane_bits: int) -> np.ndarray:
    """The ids that ``to_planes`` was given."""
    unpack, per_block, ids = zstandard.ZstdDecompressor(), 32 // plane_bits, []
    for k, at in enumerate(range(0, n_ids, BLOCK_IDS)):
        block = np.stack([np.frombuffer(unpack.decompress(p), np.uint8)
                          for p in planes[k * per_block:(k + 1) * per_block]], axis=1)
        if plane_bits == 1:
            bits = np.unpackbits(block, axis=0, count=min(BLOCK_IDS, n_ids - at),
                                 bitorder="little")
            block = np.packbits(bits, axis=1, bitorder="little")
        ids.append(np.ascontiguousarray(block).view("<u4").ravel())
    return np.concatenate(ids) if ids else np.zeros(0, "<u4")


def _pack(tokenizer: str, end_id: int, plane_bits: int):
    end = np.array([end_id], "<u4").tobytes()

    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, number, start = TaskContext.get().partitionId(), 0, 0
        doc_ids, pieces, waiting = [], [], 0

        def segment() -> pa.RecordBatch:
            ids = np.frombuffer(b"".join(pieces), "<u4")
            planes = to_planes(ids, plane_bits)
            row = {"part": part, "segment": number, "start_in_part": start, "n_ids": len(ids),
                   "doc_ids": doc_ids, "doc_sizes": [len(p) // 4 for p in pieces],
                   "plane_bits": plane_bits, "plane_sizes": [len(p) for p in planes],
                   "planes": b"".join(planes)}
            kinds = {"part": pa.int32(), "segment": pa.int32(), "doc_ids": pa.list_(pa.int64()),
                     "doc_sizes": pa.list_(pa.int64()), "plane_bits": pa.int32(),
                     "plane_sizes": pa.list_(pa.int32())}
            return pa.RecordBatch.from_arrays(
                [pa.array([v], kinds.get(k)) for k, v in row.items()], names=list(row))

        encoder = word_tokenizer(tokenizer)
        for doc_id, text in chain.from_iterable(zip(b.column(0), b.column(1)) for b in batches):
            pieces.append(encoder.encode(text.as_py() or "") + end)
            doc_ids.append(doc_id.as_py())
            waiting += len(pieces[-1]) // 4
            if waiting >= SEGMENT_IDS:
                yield segment()
                number, start = number + 1, start + waiting
                doc_ids, pieces, waiting = [], [], 0
        if pieces:
            yield segment()
    return segments


def write_tokens(docs: DataFrame, path: str, tokenizer: str, end_id: int,
                 plane_bits: int = 8) -> None:
    """Encode ``text`` and write all ids to ``path`` in ascending ``doc_id`` order.

    Every document ends with ``end_id``; a null or empty text has that id alone. Null ids come
    first; rows that share an id stand side by side, in an order that the text fixes.
    """
    ordered = docs.select("doc_id", "text", F.xxhash64("text").alias("tie"))
    ordered = ordered.repartitionByRange("doc_id", "tie").sortWithinPartitions("doc_id", "tie")
    ordered.select("doc_id", "text").mapInArrow(
        _pack(tokenizer, end_id, plane_bits), SEGMENTS).write.parquet(f"{path}/segments")
    parts = docs.sparkSession.read.parquet(f"{path}/segments").groupBy("part").agg(
        F.sum("n_ids").alias("n_ids"), F.sum(F.size("doc_ids")).alias("n_docs"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts.withColumn("start", F.coalesce(F.sum("n_ids").over(before), F.lit(0))).write.parquet(
        f"{path}/index")


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """Every document of a token set: doc_id, start in the whole stream, n_tokens, ids.

    ``ids`` are the document's ids as little-endian unsigned 32-bit integers. The index has a
    row for each part written, not for each document, and is sent to the tasks.
    """
    starts = {r.part: r.start for r in spark.read.parquet(f"{path}/index").collect()}

    def documents(batches):
        rows = chain.from_iterable(b.to_pylist() for b in batches)
        for row in rows:
            edges = np.cumsum([0, *row["plane_sizes"]])
            planes = [row["planes"][a:b] for a, b in zip(edges, edges[1:])]
            ids = from_planes(planes, row["n_ids"], row["plane_bits"]).tobytes()
            at = np.cumsum([0, *row["doc_sizes"]])
            yield pa.RecordBatch.from_arrays([
                pa.array(row["doc_ids"], pa.int64()),
                pa.array(at[:-1] + row["start_in_part"] + starts[row["part"]], pa.int64()),
                pa.array(row["doc_sizes"], pa.int64()),
                pa.array([ids[4 * a:4 * b] for a, b in zip(at, at[1:])], pa.binary())],
                names=["doc_id", "start", "n_tokens", "ids"])

    return spark.read.parquet(f"{path}/segments").mapInArrow(
        documents, "doc_id bigint, start bigint, n_tokens bigint, ids binary")
