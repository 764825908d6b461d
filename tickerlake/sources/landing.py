"""Landed vendor bars: read under a fixed schema and renamed to stored column names."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerlake import schemas

# Vendor column → stored column.
VENDOR_TO_STORED = {
    "bar_date": "trade_date", "open_px": "open_price", "high_px": "high_price",
    "low_px": "low_price", "close_px": "close_price", "adj_close_px": "adj_close_price",
    "volume": "volume",
}


def read_landed_bars(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Read landed bars in Parquet, JSON or CSV under the landing schema."""
    reader = spark.read.schema(schemas.LANDED_BARS)
    if fmt == "csv":
        reader = reader.option("header", "true")
    return reader.format(fmt).load(path)


def standardize_bars(landed: DataFrame) -> DataFrame:
    """Stored column names over landed bars, values unchanged and nothing dropped.

    Absent landing columns are an error; extra columns are dropped.
    """
    needed = ["request_id", "run_id", "landed_at", "ticker", *VENDOR_TO_STORED]
    missing = [c for c in needed if c not in landed.columns]
    if missing:
        raise ValueError(f"landed bars lack columns {missing}")
    types = {f.name: f.dataType for f in schemas.LANDED_BARS.fields}
    return landed.select(
        *[F.col(c).cast(types[c]) for c in ("request_id", "run_id", "landed_at", "ticker")],
        *[F.col(v).cast(types[v]).alias(s) for v, s in VENDOR_TO_STORED.items()],
    )
