"""Table storage: Parquet files that are never overwritten, and a list of what is valid.

A store is a folder. Landing tables lie in it as plain Parquet folders that other systems add
files to. Every other table is a list of layers, each a folder of its own: whole rows, or rows
that replace stored ones of the same key. A write only adds a folder. It counts once a commit
names it, and a commit is a single small file that holds the layers of all tables. So several
tables change together or not at all, and a write that stops midway leaves the old tables
readable, also for plans that were made before.

Laying rows over a table costs as much as the new rows do: the stored ones stay where they are.
When a table has gathered many such layers, the years that they touch are written anew. Files
of earlier commits stay; nothing in a store is deleted.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from tickerlake import schemas
from tickerlake.session import path_exists

PARTITION_COLUMN = "year"
#: Layers of replacing rows that a table gathers before they are merged into it.
MERGED_LAYERS = 8

COMMIT = ("version long, tables map<string, array<struct<path: string, replaces: boolean, "
          "gone: array<int>>>>")
Layer = tuple[str, bool, list[int]]  # folder, rows replace stored ones, years written anew since


class Store:
    """A folder of tables, addressed by name.

    An instance sees the newest commit at its first use, and from then on its own changes. One
    writer at a time is assumed.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._version = 0
        self._tables: dict[str, list[Layer]] | None = None
        self._in_transaction = False

    def path(self, name: str) -> str:
        """Where a plain table lies."""
        return f"{self.root}/{name}.parquet"

    # What is valid.

    def layers(self, name: str) -> list[Layer]:
        """The layers of a table, oldest first; a table without a commit is its plain folder."""
        if self._tables is None:
            self._tables, commits = {}, f"{self.root}/_commits"
            newest = path_exists(self.spark, commits) and self.spark.read.schema(COMMIT).parquet(
                commits).orderBy(F.desc("version")).first()
            if newest:
                self._version = newest.version
                self._tables = {table: [tuple(layer) for layer in layers]
                                for table, layers in newest.tables.items()}
        return self._tables.get(name, [(self.path(name), False, [])])

    @contextmanager
    def transaction(self) -> Iterator[None]:
        """All changes inside become valid together at the end, or none of them after an error."""
        if self._in_transaction:
            yield
            return
        self.layers("")
        before, self._in_transaction = dict(self._tables), True
        try:
            yield
            if self._tables != before:
                self._commit()
        except BaseException:
            self._tables = before
            raise
        finally:
            self._in_transaction = False

    def _commit(self) -> None:
        commit = self.spark.createDataFrame([(self._version + 1, self._tables)], COMMIT)
        commit.coalesce(1).write.mode("append").parquet(f"{self.root}/_commits")
        self._version += 1

    def _set(self, name: str, layers: list[Layer]) -> None:
        with self.transaction():
            self._tables[name] = layers
            for derived in schemas.DERIVED.get(name, []):
                self._tables.pop(derived, None)

    # Reading.

    def read(self, name: str, years: list[int] | None = None) -> DataFrame:
        """Read a table under its known schema; a missing stored column is an error.

        ``years`` limits a table with trade dates to those years, before any file is opened
        where the files are divided by year.
        """
        layers = self.layers(name)
        rows = [self._layer(name, layer, years) for layer in layers if not layer[1]]
        rows = reduce(DataFrame.unionByName, rows)
        newer = [self._layer(name, layer, years).withColumn("_layer", F.lit(i))
                 for i, layer in enumerate(layers) if layer[1]]
        if not newer:
            return rows
        key, newer = schemas.KEYS[name], reduce(DataFrame.unionByName, newer)
        if sum(layer[1] for layer in layers) > 1:
            newer = newer.groupBy(*key).agg(F.max_by(F.struct(*rows.columns), "_layer").alias("_row")
                                            ).select("_row.*")
        return rows.join(newer.select(*key), key, "left_anti").unionByName(newer.drop("_layer"))

    def _layer(self, name: str, layer: Layer, years: list[int] | None) -> DataFrame:
        path, _, gone = layer
        schema = schemas.TABLES.get(name)
        try:
            df = self.spark.read.parquet(path)
        except AnalysisException as error:
            # A folder divided by year has no files to take a schema from while it has no rows.
            if schema is None or error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
                raise
            return self.spark.createDataFrame([], schema)
        divided = PARTITION_COLUMN in df.columns and name in schemas.YEAR_PARTITIONED
        year = F.col(PARTITION_COLUMN) if divided else F.year("trade_date")
        if years is not None:
            df = df.where(year.isin(years))
        if gone:
            df = df.where(~F.coalesce(year.isin(gone), F.lit(False)))
        if schema is None:
            return df.drop(PARTITION_COLUMN) if divided else df
        missing = [f.name for f in schema.fields if f.name not in df.columns]
        if missing:
            raise ValueError(f"table {name} lacks columns {missing}")
        return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])

    def exists(self, name: str) -> bool:
        self.layers(name)
        return name in self._tables or path_exists(self.spark, self.path(name))

    # Writing.

    def _new_folder(self, df: DataFrame, name: str, by_year: bool) -> str:
        path = f"{self.root}/_layers/{name}-{uuid.uuid4().hex}"
        if by_year:
            df.withColumn(PARTITION_COLUMN, F.year("trade_date")).write.partitionBy(
                PARTITION_COLUMN).parquet(path)
        else:
            df.write.parquet(path)
        return path

    def create_tables(self) -> None:
        """Write every known table that does not exist yet, without rows."""
        with self.transaction():
            for name in schemas.TABLES:
                if not self.exists(name):
                    self.clear(name)

    def clear(self, name: str) -> None:
        """Leave a known table without rows."""
        empty = self.spark.createDataFrame([], schemas.TABLES[name])
        if name in schemas.LANDING_TABLES:
            self.write(empty, name)
        else:
            self._set(name, [(self._new_folder(empty, name, False), False, [])])

    def attach(self, name: str, path: str) -> None:
        """Use an existing Parquet table where it lies; it is read but never written."""
        self.layers(name)
        self._set(name, [(path, False, [])])

    def write(self, df: DataFrame, name: str) -> None:
        """Replace a whole table. ``df`` may read the table. Landing tables are written plainly."""
        if name in schemas.LANDING_TABLES:
            df.write.parquet(self.path(name))
        else:
            self._set(name, [(self._new_folder(df, name, name in schemas.YEAR_PARTITIONED), False, [])])

    def append(self, df: DataFrame, name: str) -> None:
        """Add rows to a table, which need not exist yet."""
        layers = self.layers(name) if self.exists(name) else []
        self._set(name, [*layers, (self._new_folder(df, name, False), False, [])])

    def replace_years(self, df: DataFrame, name: str, years: list[int]) -> None:
        """Put ``df`` in the place of all rows of ``years``; other years stay as they are."""
        layers = self.layers(name) if self.exists(name) else []
        older = [(path, replaces, sorted({*gone, *years})) for path, replaces, gone in layers]
        self._set(name, [*older, (self._new_folder(df, name, bool(years)), False, [])])

    def merge(self, df: DataFrame, name: str) -> None:
        """Lay rows over the stored ones: each replaces those of its key, or is new.

        ``df`` must hold one row for each key, and none without one.
        """
        layers = [*self.layers(name), (self._new_folder(df, name, False), True, [])]
        with self.transaction():
            self._set(name, layers)
            if sum(replaces for _, replaces, _ in layers) >= MERGED_LAYERS:
                self.compact(name)

    def compact(self, name: str) -> None:
        """Write the rows anew that replacing layers touch: their years, or a small table whole."""
        if name not in schemas.YEAR_PARTITIONED:
            self.write(self.read(name), name)
            return
        newer = [self._layer(name, layer, None) for layer in self.layers(name) if layer[1]]
        if newer:
            years = years_of(reduce(DataFrame.unionByName, newer))
            rows = self.read(name, years)
            kept = [layer for layer in self.layers(name) if not layer[1]]
            with self.transaction():
                self._set(name, kept)
                self.replace_years(rows, name, years)


def years_of(df: DataFrame) -> list[int]:
    """Calendar years present in ``df`` (bounded by the calendar, not by the data)."""
    return sorted(r[0] for r in df.select(F.year("trade_date")).distinct().collect()
                  if r[0] is not None)
