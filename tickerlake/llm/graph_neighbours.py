"""Nearest neighbours by cosine, searched in directed graphs of vectors.

The distinct directions are dealt over shards, and each shard links its vectors into a graph.
A new vector looks for its neighbours by a greedy search from the shard's centre. Of those it
keeps a diverse few: a candidate is dropped when a kept one is clearly nearer to it than the
vector itself is. A query walks every shard's graph with a beam of its best vectors so far,
and the best of all shards are scored again in double precision on the original numbers.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickerlake.session import checkpoint_root

MIN_SHARDS = 16
SHARD_VECTORS = 250_000
DEGREE = 32
SPARE_DEGREE = 16
BUILD_BEAM = 48
SEARCH_BEAM = 96
RELAXATION = 1.2
#: Cosines that differ by less may be out of order in single precision.
CLOSE = 1e-5
BATCH = 256


class VectorGraph:
    """A graph over the rows of a matrix, searched by greedy beams."""

    def __init__(self, vectors: np.ndarray):
        """``vectors`` are distinct rows; their lengths do not matter."""
        self.original = vectors
        wide = vectors.astype(np.float64)
        self.norms = np.sqrt(np.einsum("ij,ij->i", wide, wide))
        self.units = (wide / self.norms[:, None]).astype(np.float32)
        n = len(vectors)
        self.edges = np.full((n, DEGREE + SPARE_DEGREE), -1, np.int32)
        self.centre = int(np.argmax(self.units @ self.units.mean(axis=0)))
        order = np.random.default_rng(n).permutation(n)
        order = np.concatenate(([self.centre], order[order != self.centre])).astype(np.int32)
        first = order[:2 * DEGREE]
        self._link(first, np.where(first == first[:, None], -1, first))
        done = len(first)
        while done < n:
            new = order[done:done + min(BATCH, done)]
            found, _ = self.search(self.units[new], BUILD_BEAM)
            self._link(new, found)
            done += len(new)

    def search(self, queries: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
        """The best vectors found for each unit query, nearest first, and their cosines (-1, -inf
        where fewer were found)."""
        n = len(queries)
        rows = np.arange(n)
        ids = np.full((n, beam), -1, np.int32)
        near = np.full((n, beam), -np.inf, np.float32)
        open_ = np.zeros((n, beam), bool)
        seen = np.zeros((n, len(self.units) + 1), bool)  # the last column stands for "no vector"
        seen[:, [self.centre, -1]] = True
        ids[:, 0], near[:, 0], open_[:, 0] = self.centre, queries @ self.units[self.centre], True
        while len(rows):
            at = np.argmax(open_[rows], axis=1)
            open_[rows, at] = False
            steps = self.edges[ids[rows, at]]
            new = ~seen[rows[:, None], steps]
            seen[rows[:, None], steps] = True
            cosine = np.einsum("ijk,ik->ij", self.units[steps], queries[rows])
            cosine[~new] = -np.inf
            every = np.concatenate((near[rows], cosine), axis=1)
            best = np.argsort(-every, axis=1, kind="stable")[:, :beam]
            near[rows] = np.take_along_axis(every, best, axis=1)
            ids[rows] = np.take_along_axis(np.concatenate((ids[rows], steps), axis=1), best, axis=1)
            open_[rows] = np.take_along_axis(np.concatenate((open_[rows], new), axis=1), best, axis=1)
            rows = rows[open_[rows].any(axis=1)]
        ids[np.isinf(near)] = -1
        return ids, near

    def _diverse(self, nodes: np.ndarray, found: np.ndarray) -> np.ndarray:
        """At most DEGREE of the candidates of each node, nearest first (-1 fills up)."""
        near = np.einsum("ijk,ik->ij", self.units[found], self.units[nodes])
        near[found < 0] = -np.inf
        order = np.argsort(-near, axis=1, kind="stable")
        found, near = np.take_along_axis(found, order, 1), np.take_along_axis(near, order, 1)
        units = self.units[found]
        between = units @ units.transpose(0, 2, 1)
        alive = found >= 0
        kept = np.zeros_like(alive)
        for j in range(found.shape[1]):
            kept[:, j] = take = alive[:, j] & (kept.sum(axis=1) < DEGREE)
            covered = RELAXATION ** 2 * (1 - between[:, j]) <= 1 - near
            alive &= ~(covered & take[:, None])
        order = np.argsort(~kept, axis=1, kind="stable")[:, :DEGREE]
        return np.where(np.take_along_axis(kept, order, 1), np.take_along_axis(found, order, 1), -1)

    def _link(self, nodes: np.ndarray, found: np.ndarray) -> None:
        """Give new nodes their edges, and the nodes at the other end edges back."""
        chosen = self._diverse(nodes, found)
        self.edges[nodes, :chosen.shape[1]] = chosen
        source, target = np.repeat(nodes, chosen.shape[1]), chosen.ravel()
        source, target = source[target >= 0], target[target >= 0]
        fresh = ~(self.edges[target] == source[:, None]).any(axis=1)
        order = np.argsort(target[fresh], kind="stable")
        source, target = source[fresh][order], target[fresh][order]
        ends, first, count = np.unique(target, return_index=True, return_counts=True)
        place = np.arange(len(target)) - np.repeat(first, count)
        used = (self.edges[ends] >= 0).sum(axis=1)
        width = self.edges.shape[1]
        joined = np.full((len(ends), int((used + count).max(initial=0))), -1, np.int32)
        joined[:, :width] = self.edges[ends][:, :joined.shape[1]]
        joined[np.repeat(np.arange(len(ends)), count), np.repeat(used, count) + place] = source
        full = used + count > width
        for rows in np.array_split(np.flatnonzero(full), full.sum() // BATCH + 1):
            pruned = self._diverse(ends[rows], joined[rows])
            self.edges[ends[rows]] = -1
            self.edges[ends[rows], :pruned.shape[1]] = pruned
        fits = joined[~full][:, :width]
        self.edges[ends[~full], :fits.shape[1]] = fits

    def cosines(self, query: np.ndarray, ids: np.ndarray) -> np.ndarray:
        """Exact cosines of one original query to some vectors, in double precision."""
        query = query.astype(np.float64)
        dots = np.einsum("ij,j->i", self.original[ids].astype(np.float64), query)
        return dots / (self.norms[ids] * np.sqrt(np.einsum("i,i->", query, query)))

    def nearest(self, queries: np.ndarray, k: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each original query the ``k`` nearest vectors found, with all that tie with the
        last, and their exact cosines.

        Where single precision cannot tell the nearest ones from each other or from the beam's
        last, or the beam is not full, more of them may lie outside the beam. Then the query is
        compared with the whole graph.
        """
        units = (queries / np.linalg.norm(queries.astype(np.float64), axis=1, keepdims=True)
                 ).astype(np.float32)
        found, cosines = self.search(units, max(SEARCH_BEAM, 4 * k))
        for query, unit, ids, near in zip(queries, units, found, cosines):
            ids = ids[ids >= 0]
            short = len(ids) < min(len(near), len(self.units))
            if short or near[k - 1] >= near[0] - CLOSE or near[-1] >= near[k - 1] - CLOSE:
                every = self.units @ unit
                ids = np.flatnonzero(every >= np.sort(every)[-k:][0] - CLOSE)
            scores = self.cosines(query, ids)
            if len(ids) > k:
                best = scores >= np.partition(scores, -k)[-k]
                ids, scores = ids[best], scores[best]
            yield ids, scores


def _usable(vector: Column) -> Column:
    wide = F.transform(vector, lambda x: x.cast("double"))
    total = F.aggregate(wide, F.lit(0.0), lambda s, x: s + x * x)
    return F.coalesce((total > 0) & (total < float("inf")), F.lit(False))


def _search_shard(k: int):
    """Read a shard's vectors, then answer the queries that follow them, batch by batch."""
    ids = pa.list_(pa.struct([("vec_id", pa.int64()), ("row", pa.int64())]))

    def answers(graph: VectorGraph, owners: list, queries: np.ndarray, who: list) -> pa.RecordBatch:
        rows = []
        for (me,), (near, scores) in zip(who, graph.nearest(queries, k + 1)):
            hits = [(-score, m["vec_id"] is None, m["vec_id"] or 0, m["row"])
                    for score, at in zip(scores.tolist(), near)
                    for m in owners[at] if m["row"] != me["row"]]
            rows += [(me["row"], me["vec_id"], None if null else vec, row, -score)
                     for score, null, vec, row in sorted(hits)[:k]]
        names = ["query_row", "query_id", "vec_id", "row", "score"]
        columns = zip(*rows) if rows else [[]] * 5
        return pa.RecordBatch.from_arrays(
            [pa.array(c, pa.float64() if name == "score" else pa.int64())
             for name, c in zip(names, columns)], names=names)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        size, graph, vectors, owners = None, None, [], []
        for batch in batches:
            kinds = np.stack([batch.column("dims").to_numpy(), batch.column("is_query").to_numpy(
                zero_copy_only=False)], axis=1)
            edges = [0, *np.flatnonzero((kinds[1:] != kinds[:-1]).any(axis=1)) + 1, len(kinds)]
            for a, b in zip(edges, edges[1:]):
                dims, is_query = kinds[a]
                if dims != size:
                    size, graph, vectors, owners = dims, None, [], []
                part = batch.slice(a, b - a)
                values = part.column("vector").flatten().to_numpy().reshape(b - a, dims)
                who = part.column("owners").cast(ids).to_pylist()
                if not is_query:
                    vectors.append(values)
                    owners += who
                elif vectors:
                    graph = graph or VectorGraph(np.concatenate(vectors))
                    for at in range(0, b - a, BATCH):
                        yield answers(graph, owners, values[at:at + BATCH], who[at:at + BATCH])
    return search


def nearest_neighbours(embeddings: DataFrame, is_query: Column, k: int = 5, vec_id: str = "vec_id",
                       vector: str = "embedding") -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` nearest other rows of every query row.

    Nearness is the cosine; equal ones go to the smaller id (null last). Vectors that are null
    or zero, or hold a null, NaN or infinite number, take no part, and vectors of different
    lengths are not compared. Vectors of one direction are one point of the graph and are named by
    their smallest ids, which is all a result can show. Repeated ids are separate rows.

    A shard holds up to 250,000 vectors, so that its graph fits a task; queries pass through it
    in batches. Small tables still get 16 shards, to use the cluster.
    """
    checkpoint_root(embeddings.sparkSession)
    rows = embeddings.where(_usable(F.col(vector))).select(
        F.col(vec_id).cast("long").alias("vec_id"), F.col(vector).cast("array<float>").alias("vector"),
        F.coalesce(is_query, F.lit(False)).alias("asks"),
        F.array_max(F.transform(F.col(vector).cast("array<float>"), F.abs)).cast("double")
        .alias("top"),
        F.monotonically_increasing_id().alias("row")).checkpoint()
    shards = max(MIN_SHARDS, -(-rows.count() // SHARD_VECTORS))

    # Parallel vectors are equal once divided by their largest number; two hashes stand for that.
    scaled = F.transform("vector", lambda x: F.try_divide(x.cast("double"), F.col("top")))
    direction = {"way": F.xxhash64(scaled), "way2": F.xxhash64(F.lit(1), scaled)}
    same = Window.partitionBy(*direction).orderBy(F.col("vec_id").asc_nulls_last(), "row")
    owner = F.struct("vec_id", "row")
    points = (rows.withColumns(direction).withColumn("place", F.row_number().over(same))
              .where(F.col("place") <= k + 1).groupBy(*direction)
              .agg(F.collect_list(owner).alias("owners"), F.min_by("vector", "place").alias("vector"))
              .select(F.pmod(F.xxhash64("vector"), F.lit(shards)).cast("int").alias("shard"),
                      F.lit(False).alias("is_query"), "owners", "vector"))
    queries = rows.where("asks").select(
        F.explode(F.sequence(F.lit(0), F.lit(shards - 1))).alias("shard"),
        F.lit(True).alias("is_query"), F.array(owner).alias("owners"), "vector")
    dealt = (points.union(queries).withColumn("dims", F.size("vector"))
             .repartitionById(shards, F.col("shard")).sortWithinPartitions("dims", "is_query"))
    found = dealt.mapInArrow(_search_shard(k), "query_row bigint, query_id bigint, vec_id bigint, "
                                               "row bigint, score double")
    best = Window.partitionBy("query_row").orderBy(
        F.desc("score"), F.col("vec_id").asc_nulls_last(), "row")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")
