"""Mixing sources to target weights by a minimum-cost flow.

A document may belong to several sources. Documents are added up by their set of sources,
and the words of each set are routed to the sources' targets. Taking words once is free;
each further repetition costs more than the one before, so repeats are spread evenly and
used only where a target needs them. The flow sees sums, never documents. Which documents
carry it follows from a seeded order: every set of documents is laid out on a line, and each
source takes the documents that begin in its stretch.
"""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

WEIGHTS = (5, 2, 1)
BUDGET = 1.5
MAX_REPEATS = 2
SEED = 17
BUCKETS = 4096

Flow = dict[tuple[tuple, int], dict[object, int]]


def targets(sizes: dict[object, int], weights: dict[object, float], budget: float,
            most: float = MAX_REPEATS) -> dict[object, float]:
    """Share ``budget`` times all sizes by weight; no target exceeds ``most`` times its size.

    What a capped source leaves is shared among the others by weight, until none is above.
    """
    goal, left, open_ = {}, budget * sum(sizes.values()), set(sizes)
    while open_:
        unit = left / sum(weights[s] for s in open_)
        full = {s for s in open_ if unit * weights[s] > most * sizes[s]}
        if not full:
            return goal | {s: unit * weights[s] for s in open_}
        goal |= {s: float(most * sizes[s]) for s in full}
        left -= sum(goal[s] for s in full)
        open_ -= full
    return goal


def route(groups: dict[tuple, int], goal: dict[object, float],
          repeats: int = MAX_REPEATS) -> Flow:
    """The cheapest flow of words from (set of sources, repetition) to the sources' targets.

    The cost of a word is the number of times it was taken before. Layers are filled in order
    of cost, each by augmenting along the shortest path through sources that can trade words,
    so an earlier layer stays full and the total cost is least.
    """
    need = {s: round(g) for s, g in goal.items()}
    flow: Flow = {}
    for layer in range(repeats):
        for members, size in sorted(groups.items(), key=lambda g: (len(g[0]), repr(g[0]))):
            flow[members, layer] = defaultdict(int)
            spare = size
            while spare > 0:
                came = {s: None for s in members}
                queue, end = list(members), None
                while queue and end is None:
                    source = queue.pop(0)
                    if need.get(source, 0) > 0:
                        end = source
                        break
                    for node, parts in flow.items():
                        if parts.get(source, 0) > 0:
                            for other in node[0]:
                                if other not in came:
                                    came[other] = (source, node)
                                    queue.append(other)
                if end is None:
                    break
                path, at = [], end
                while came[at]:
                    path.append((*came[at], at))
                    at = came[at][0]
                words = min([spare, need[end], *(flow[node][a] for a, node, _ in path)])
                for a, node, b in path:
                    flow[node][a] -= words
                    flow[node][b] += words
                flow[members, layer][at] += words
                need[end] -= words
                spare -= words
    return flow


def mix_sources(docs: DataFrame, sources: str, size: str, key: list[str],
                weights: tuple[float, ...] = WEIGHTS, budget: float = BUDGET,
                seed: int = SEED) -> DataFrame:
    """The documents with ``mix``: who takes them, words taken, and each source's size and target.

    ``sources`` is an array of the sources a document belongs to and ``size`` its words.
    Sources in order of their code points, null last, have the given weights in turn. ``key``
    names columns that fix a document's place in the seeded order; rows equal in them are
    interchangeable. Documents of size 0 are never taken. A document is taken whole, at most
    twice, so a source misses its target by less than a document for each set and repetition.

    Sums per set of sources come to the driver: their number grows with the sources, not with
    the documents. The order is computed in 4096 buckets for each set, so no task has to
    order all documents of one source.
    """
    members = F.transform(F.array_sort(F.array_distinct(sources)),
                          lambda s: F.coalesce(F.concat(F.lit("="), s), F.lit("~")))
    place = F.xxhash64(F.lit(seed), *key)
    laid = docs.withColumns({"_group": F.coalesce(members, F.array().cast("array<string>")),
                             "_place": place,
                             "_bucket": F.pmod(F.shiftright(place, 40), F.lit(BUCKETS)),
                             "_size": F.col(size).cast("long")})
    buckets = laid.groupBy("_group", "_bucket").agg(F.sum("_size").alias("_words"))
    before = Window.partitionBy("_group").orderBy("_bucket").rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = buckets.select(
        F.struct("_group", "_bucket", F.coalesce(F.sum("_words").over(before), F.lit(0))
                 .alias("words")).alias("_before"))

    groups = {tuple(r[0]): int(r[1]) for r in
              buckets.groupBy("_group").agg(F.sum("_words")).collect() if r[0]}
    sizes: dict[str, int] = defaultdict(int)
    for names, words in groups.items():
        for name in names:
            sizes[name] += words
    goal = targets(dict(sizes), {s: weights[i % len(weights)] for i, s in enumerate(sorted(sizes))},
                   budget * sum(groups.values()) / max(1, sum(sizes.values())))
    flow = route(groups, goal)

    def stretches(names: tuple, layer: int) -> list[tuple[str | None, int]]:
        ends, at = [], 0
        for name, words in sorted(flow[names, layer].items()):
            at += words
            ends.append((name[1:] if name != "~" else None, at))
        return ends

    plan = docs.sparkSession.createDataFrame(
        [(list(g), [sizes[n] for n in g], [goal[n] for n in g],
          [stretches(g, k) for k in range(MAX_REPEATS)]) for g in groups],
        "members array<string>, source_sizes array<bigint>, targets array<double>, "
        "layers array<array<struct<source:string,until:bigint>>>").select(
            F.struct("*").alias("_plan"))

    inside = Window.partitionBy("_group", "_bucket").orderBy("_place", *key).rowsBetween(
        Window.unboundedPreceding, -1)
    start = F.coalesce(F.sum("_size").over(inside), F.lit(0))
    placed = (laid.withColumn("_start", start)
              .join(offsets, (F.col("_group") == F.col("_before._group"))
                    & (F.col("_bucket") == F.col("_before._bucket")))
              .join(plan, F.col("_group") == F.col("_plan.members"), "left"))
    middle = F.col("_start") + F.col("_before.words") + F.col("_size") / 2
    takers = F.flatten(F.transform("_plan.layers", lambda layer: F.slice(
        F.filter(layer, lambda stretch: middle < stretch.until), 1, 1)))
    taken_by = F.when((F.col("_size") > 0) & F.col("_plan").isNotNull(),
                      F.transform(takers, lambda t: t.source)).otherwise(
                          F.array().cast("array<string>"))
    return placed.withColumn("mix", F.struct(
        taken_by.alias("taken_by"), (F.size(taken_by) * F.col("_size")).alias("taken"),
        F.col("_plan.source_sizes").alias("source_sizes"),
        F.col("_plan.targets").alias("targets"))).drop(
            "_group", "_place", "_bucket", "_size", "_start", "_before", "_plan")
