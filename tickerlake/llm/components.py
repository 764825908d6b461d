"""Connected components of a graph that only ever exists as tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerlake.session import checkpoint_root


#: Rows that make up a partition of a table kept between steps.
PARTITION_ROWS = 200_000


def compact(table: DataFrame, rows: int) -> DataFrame:
    """A kept table in as few partitions as its rows need.

    Every task that reads one leaves a file for each shuffle, however little it holds.
    """
    return table.coalesce(1 + rows // PARTITION_ROWS)


def kept(table: DataFrame) -> DataFrame:
    """The table as written to the checkpoint folder, in as few partitions as it needs."""
    table = table.checkpoint()
    return compact(table, table.count())


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, root) for every node with an edge; the root is the component's smallest node.

    ``edges`` has two numeric columns. In turn, each node hands its larger and its smaller
    neighbours to the smallest one known, until every node hangs on its root. The number of
    turns grows with the logarithm of the graph, and each is written to the checkpoint folder.
    """
    checkpoint_root(edges.sparkSession)
    a, b = edges.columns
    edges = edges.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).where("a <> b")
    edges = edges.distinct().checkpoint()
    before = None
    while before != (now := _state(edges)):
        before, n_edges = now, now[0]
        edges = compact(edges, n_edges)
        both = edges.union(edges.select("b", "a"))
        lowest = both.groupBy("a").agg(F.min("b").alias("low"))
        larger = compact(both.join(lowest, "a").where("b > a").select(
            F.col("b").alias("a"), F.least("a", "low").alias("b")).distinct(), n_edges)
        lowest = larger.groupBy("a").agg(F.min("b").alias("low"))
        smaller = larger.join(lowest, "a").where("b <> low").select(
            F.col("b").alias("a"), F.col("low").alias("b"))
        edges = compact(smaller.union(lowest.select("a", "low")), n_edges).distinct().checkpoint()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
        edges.select("b", "b").distinct())
