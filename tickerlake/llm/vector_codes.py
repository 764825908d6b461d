"""Short codes for vectors: each part of a vector is written as the number of a codebook entry.

A vector is cut into equal parts, and every part position has a small codebook of its own. The
codebooks start as the parts of the first vectors. In each round every part goes to its nearest
entry, and each entry then becomes the mean of its parts. All numbers are integers, so the
result does not depend on how the rows are spread over tasks.

Most parts keep their entry from one round to the next, and bounds show that without measuring.
A part remembers how far away its own entry and the nearest other one were, and in which round
each was measured. The codebooks of all rounds are kept, so an old distance is widened by how
far an entry now lies from where it was in that round. That is less than the sum of its steps
since then. Distances are measured again only where the two bounds meet.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tickerlake.session import checkpoint_root

PARTS = 8
ENTRIES = 16
ROUNDS = 6
SCALE = 4096
#: Scaled components lie within these limits, so that sums of squares fit 64 bits.
LIMIT = 1 << 25


def squared_distances(points: np.ndarray, entry: np.ndarray) -> np.ndarray:
    apart = points - entry
    return np.einsum("ij,ij->i", apart, apart)


def nearest_entries(points: np.ndarray, book: np.ndarray) -> tuple[np.ndarray, ...]:
    """For each point the nearest entry (ties: the first), its distance and the next one's."""
    squares = np.stack([squared_distances(points, entry) for entry in book], axis=1)
    code, rows = squares.argmin(axis=1), np.arange(len(points))
    near = np.sqrt(squares[rows, code])
    squares[rows, code] = np.iinfo(np.int64).max
    return code, near, np.sqrt(squares.min(axis=1))


def state_type(parts: int) -> np.dtype:
    """What a vector remembers of each part between the rounds."""
    return np.dtype([("code", "u1", parts), ("code_before", "u1", parts),
                     ("near", "f8", parts), ("near_round", "u1", parts),
                     ("far", "f8", parts), ("far_round", "u1", parts)])


def displacements(history: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """How far each entry lies from where it was in each round, and the most that any other does.

    Both arrays are indexed by round, part position and entry.
    """
    moved = np.sqrt(((np.stack(history) - history[-1]).astype(float) ** 2).sum(axis=3))
    own = np.eye(moved.shape[2], dtype=bool)
    return moved, np.where(own, 0.0, moved[:, :, None, :]).max(axis=3)


def assign(points: np.ndarray, state: np.ndarray, history: list[np.ndarray]) -> int:
    """Bring each part's entry in ``state`` up to the newest codebooks; count the full scans.

    ``points`` has the axes vector, part position and component.
    """
    now, scans = len(history) - 1, 0
    moved, others_moved = displacements(history)
    state["code_before"] = state["code"]
    for p, book in enumerate(history[-1]):
        code, near, far = (state[name][:, p] for name in ("code", "near", "far"))
        own_most = near + moved[state["near_round"][:, p], p, code]
        other_least = far - others_moved[state["far_round"][:, p], p, code]
        slack = 1e-9 * (near + far + own_most)  # far above the rounding of the bounds
        unsure = np.flatnonzero(~(own_most + slack < other_least))
        near[unsure] = np.sqrt(squared_distances(points[unsure, p], book[code[unsure]]))
        state["near_round"][unsure, p] = now
        unsure = unsure[~(near[unsure] + slack[unsure] < other_least[unsure])]
        code[unsure], near[unsure], far[unsure] = nearest_entries(points[unsure, p], book)
        state["far_round"][unsure, p] = now
        scans += len(unsure)
    return scans


class _Rows:
    """Batches of (row, point, state) as numpy arrays; ``row`` passes through untouched."""

    names = ["row", "point", "state"]

    def __init__(self, parts: int, width: int):
        self.shape, self.state = (-1, parts, width), state_type(parts)

    def read(self, batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        point, state = (b"".join(batch.column(c).to_pylist()) for c in ("point", "state"))
        return (np.frombuffer(point, "<i4").astype(np.int64).reshape(self.shape),
                np.frombuffer(state, self.state).copy())

    def write(self, row: pa.Array, point: pa.Array, state: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [row, point, pa.array([s.tobytes() for s in state], pa.binary())], names=self.names)


def _first_state(rows: _Rows, history: list[np.ndarray]):
    _, parts, width = rows.shape

    def start(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            flat = batch.column("point").flatten().to_numpy().reshape(len(batch), -1)
            flat = np.pad(flat, ((0, 0), (0, parts * width - flat.shape[1]))).astype("<i4")
            state = np.zeros(len(batch), rows.state)
            state["far"] = -1.0  # below any distance, so that all entries are measured
            assign(flat.astype(np.int64).reshape(rows.shape), state, history)
            yield rows.write(batch.column("row"), pa.array([v.tobytes() for v in flat], pa.binary()),
                             state)
    return start


def _next_state(rows: _Rows, history: list[np.ndarray]):
    def step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points, state = rows.read(batch)
            assign(points, state, history)
            yield rows.write(batch.column("row"), batch.column("point"), state)
    return step


def _changed_sums(rows: _Rows, entries: int, first: bool):
    """For each entry: parts gained less parts lost, and the same for the sums of their numbers."""
    _, parts, width = rows.shape

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((parts, entries, 1 + width), np.int64)
        for batch in batches:
            points, state = rows.read(batch)
            for p in range(parts):
                now, before = state["code"][:, p], state["code_before"][:, p]
                at = np.arange(len(now)) if first else np.flatnonzero(now != before)
                values = np.insert(points[at, p], 0, 1, axis=1)
                np.add.at(total[p], now[at], values)
                if not first:
                    np.subtract.at(total[p], before[at], values)
        part, entry = np.nonzero(total.any(axis=2))
        yield pa.RecordBatch.from_arrays(
            [pa.array(part, pa.int32()), pa.array(entry, pa.int32()),
             pa.array(list(total[part, entry]), pa.list_(pa.int64()))],
            names=["part", "entry", "sums"])
    return add_up


def _coded(rows: _Rows, book: np.ndarray):
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points, state = rows.read(batch)
            error = sum(squared_distances(points[:, p], book[p][state["code"][:, p]])
                        for p in range(len(book)))
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), pa.array([c.tobytes() for c in state["code"]], pa.binary()),
                 pa.array(error, pa.int64())], names=["row", "code", "error"])
    return write


def scaled_components(vector: Column, scale: int = SCALE) -> Column:
    """Each component times ``scale``, rounded down and kept within the limits."""
    return F.transform(vector, lambda x: F.floor(F.least(F.greatest(
        x.cast("double") * scale, F.lit(float(-LIMIT))), F.lit(float(LIMIT)))).cast("int"))


def _usable(vector: Column) -> Column:
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & (F.size(vector) > 0), F.lit(False))


def compress_vectors(vectors: DataFrame, vec_id: str = "vec_id", vector: str = "embedding",
                     keep: tuple[str, ...] = (), parts: int = PARTS, entries: int = ENTRIES,
                     rounds: int = ROUNDS) -> tuple[DataFrame, np.ndarray]:
    """Codes of all vectors, and the codebooks: (``vec_id``, *``keep``, ``code``, ``error``).

    ``code`` has a byte for each part: the number of its entry. ``error`` is the sum of the
    squared distances between the parts and their entries. The codebooks have the axes part
    position, entry and component; all numbers are the components times 4096, rounded down.

    The codebooks start with the vectors of the smallest ids (null ids last), and all vectors
    take part in every round. An entry without parts stays as it is. Left out are vectors that
    are null or empty, hold a null, NaN or infinite number, or have another length than the one
    with the smallest id. Components beyond 8,192 count as that. If the length is no multiple
    of ``parts``, zeros are added at the end. Repeated rows count and are coded each. With no
    vectors, there are no rows and no entries.

    Only codebooks and their sums pass through the driver; their size does not depend on the
    number of vectors. The state of a round is kept by the executors and is computed again from
    the input if one is lost.
    """
    checkpoint_root(vectors.sparkSession)
    usable = vectors.where(_usable(F.col(vector))).select(
        F.struct(vec_id, *keep).alias("row"), scaled_components(F.col(vector)).alias("point"))
    first = usable.select(F.col("row")[vec_id].alias("id"), "point").orderBy(
        F.col("id").asc_nulls_last(), "point").limit(entries).collect()
    length = len(first[0].point) if first else 1
    width = -(-length // parts)
    start = [np.pad(np.array(r.point, np.int64), (0, parts * width - length)).reshape(parts, width)
             for r in first if len(r.point) == length]
    history = [np.stack(start, axis=1) if start else np.zeros((parts, 1, width), np.int64)]

    rows = _Rows(parts, width)
    row = usable.schema["row"]
    schema = StructType([row]).add("point", "binary").add("state", "binary")
    totals = np.zeros((*history[0].shape[:2], 1 + width), np.int64)
    state = usable.where(F.size("point") == length).mapInArrow(_first_state(rows, history), schema)
    cached = None
    for number in range(rounds):
        state = state.persist(StorageLevel.MEMORY_AND_DISK)
        changes = (state.mapInArrow(_changed_sums(rows, totals.shape[1], number == 0),
                                    "part int, entry int, sums array<bigint>")
                   .select("part", "entry", F.posexplode("sums").alias("place", "sum"))
                   .groupBy("part", "entry", "place").agg(F.sum("sum")).collect())
        if cached:
            cached.unpersist()
        cached = state
        for part, entry, place, change in changes:
            totals[part, entry, place] += change
        counts = totals[:, :, :1]
        means = totals[:, :, 1:] // np.maximum(counts, 1)
        history = [*history, np.where(counts > 0, means, history[-1])]
        state = state.mapInArrow(_next_state(rows, history), schema)
    coded = state.mapInArrow(_coded(rows, history[-1]), StructType([row]).add(
        "code", "binary").add("error", "long")).select("row.*", "code", "error").checkpoint()
    if cached:
        cached.unpersist()
    return coded, history[-1] if start else history[-1][:, :0]


def restored(code: Column, books: np.ndarray, scale: int = SCALE) -> Column:
    """The vector that a code stands for: the entries of its parts, one after another."""
    def restore(codes: pa.Array) -> pa.Array:
        return pa.array([None if c is None else np.concatenate(
            [book[entry] for book, entry in zip(books, c)]) / scale for c in codes.to_pylist()],
            pa.list_(pa.float64()))
    return F.arrow_udf(restore, "array<double>")(code)
