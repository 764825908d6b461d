"""Storage rules of the stored tables, checked as one pass per table.

Each rule is a boolean column that is true only when the rule is broken; a rule whose
inputs are NULL yields NULL and so is not broken, except the 'required' rule, which
looks for NULLs. ``violations`` evaluates all rules of a table in one scan and counts
breaking rows per (key, rule) with a partial aggregation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerlake import schemas
from tickerlake.functions.numeric import to_price
from tickerlake.functions.text import key_text, longer_than


def any_null(cols: list[str]) -> Column:
    cond = F.lit(False)
    for c in cols:
        cond = cond | F.col(c).isNull()
    return cond


def _any(conds: list[Column]) -> Column:
    out = conds[0]
    for c in conds[1:]:
        out = out | c
    return out


def envelope_broken(o: Column, h: Column, lo: Column, c: Column, flag: Column) -> Column:
    """A row flagged valid whose low exceeds, or high falls below, another price."""
    return flag & _any([lo > o, lo > h, lo > c, h < o, h < c])


def violations(df: DataFrame, key: list[str], rules: dict[str, Column]) -> DataFrame:
    """One row per (key, rule) with a breaking row, and the number of such rows."""
    stacked = df.select(*key, F.explode(F.array(*[
        F.when(cond, F.lit(name)) for name, cond in rules.items()])).alias("rule"))
    return (stacked.where(F.col("rule").isNotNull()).groupBy(*key, "rule")
            .agg(F.count(F.lit(1)).alias("n")))


def price_rules() -> dict[str, Column]:
    cols = [f.name for f in schemas.DAILY_STOCK_PRICE.fields]
    p = {c: F.col(c) for c in cols}
    return {
        "required": any_null(cols),
        "non_negative": _any([p[c] < 0 for c in [*schemas.PRICE_VALUE_COLUMNS, "volume"]]),
        "high_low": p["high_price"] < p["low_price"],
        "envelope": envelope_broken(p["open_price"], p["high_price"], p["low_price"],
                                    p["close_price"], p["ohlc_valid"]),
        "ticker_length": longer_than(p["ticker"], 10),
    }


def price_violations(prices: DataFrame) -> DataFrame:
    return violations(prices, schemas.KEY, price_rules())


def indicator_violations(indicators: DataFrame) -> DataFrame:
    return violations(indicators, schemas.KEY, {
        "required": any_null(["ticker", "trade_date", "created_at"]),
        "ticker_length": longer_than(F.col("ticker"), 10),
    })


def company_violations(company: DataFrame) -> DataFrame:
    rules = {"required": any_null(["ticker", "company_name", "is_active"]),
             "ticker_length": longer_than(F.col("ticker"), 10),
             "name_length": longer_than(F.col("company_name"), 200)}
    for c in ("sector", "industry", "country", "exchange"):
        rules[f"{c}_length"] = longer_than(F.col(c), schemas.LENGTH_LIMITS[c])
    return violations(company, ["ticker"], rules)


def job_history_violations(history: DataFrame) -> DataFrame:
    return violations(history, ["job_id"], {
        "required": any_null(["job_id", "job_name", "started_at", "job_status"]),
        "status_domain": ~F.col("job_status").isin(*schemas.JOB_STATUSES),
        "time_order": F.col("ended_at") < F.col("started_at"),
        "name_length": longer_than(F.col("job_name"), 100),
    })


def error_log_violations(log: DataFrame) -> DataFrame:
    return violations(log, ["error_id"], {
        "required": any_null(["error_id", "job_id", "pipeline_step", "task_name", "error_type",
                              "error_msg", "occurred_at"]),
        "step_domain": ~F.col("pipeline_step").isin(*schemas.PIPELINE_STEPS),
        "ticker_length": longer_than(F.col("ticker"), 10),
    })


def batch_rules() -> dict[str, Column]:
    """Rules a refresh batch (unrounded doubles) must pass before it may be written."""
    prices = [F.col(c) for c in schemas.PRICE_VALUE_COLUMNS]
    # A non-NULL price whose rounded value does not fit decimal(12,4) is 10^8 or more.
    overflow = [F.col(c).isNotNull() & to_price(c).isNull() for c in schemas.PRICE_VALUE_COLUMNS]
    return {
        "high_low": F.col("high_price") < F.col("low_price"),
        "non_negative": _any([p < 0 for p in prices] + [F.col("volume") < 0]),
        "price_range": _any(overflow),
        "ticker_length": longer_than(F.col("ticker"), 10),
        "envelope": envelope_broken(*[F.col(c) for c in ("open_price", "high_price", "low_price",
                                                         "close_price")], F.col("ohlc_valid")),
    }


def validate_price_batch(batch: DataFrame) -> DataFrame:
    """Every (ticker, trade_date, rule) the batch breaches; the load writes only if empty."""
    return violations(batch, schemas.KEY, batch_rules()).select(*schemas.KEY, "rule")


def duplicate_keys(prices: DataFrame, indicators: DataFrame, company: DataFrame,
                   history: DataFrame, log: DataFrame) -> DataFrame:
    """Primary-key values found in two or more rows of the five stored tables."""
    def dups(df, name, key_cols, text):
        return (df.where(~any_null(key_cols)).groupBy(*key_cols).agg(F.count(F.lit(1)).alias("n"))
                .where(F.col("n") > 1)
                .select(F.lit(name).alias("table_name"), text.alias("key_text"), "n"))
    two = key_text(F.col("ticker"), F.col("trade_date"))
    return (dups(prices, "daily_stock_price", schemas.KEY, two)
            .unionByName(dups(indicators, "daily_stock_indicator", schemas.KEY, two))
            .unionByName(dups(company, "company", ["ticker"], F.col("ticker")))
            .unionByName(dups(history, "etl_job_history", ["job_id"],
                              F.col("job_id").cast("string")))
            .unionByName(dups(log, "etl_error_log", ["error_id"],
                              F.col("error_id").cast("string"))))


def orphan_rows(prices: DataFrame, indicators: DataFrame, company: DataFrame,
                history: DataFrame, log: DataFrame) -> DataFrame:
    """Child rows whose parent row is missing, counted per relation and child key."""
    def orphans(child, parent, key_cols, name, text):
        c = child.where(~any_null(key_cols)).select(*key_cols)
        p = parent.select(*key_cols).distinct()
        return (c.join(p, key_cols, "left_anti").groupBy(*key_cols)
                .agg(F.count(F.lit(1)).alias("n"))
                .select(F.lit(name).alias("relation"), text.alias("key_text"), "n"))
    return (orphans(prices, company, ["ticker"], "price_company", F.col("ticker"))
            .unionByName(orphans(indicators, prices, schemas.KEY, "indicator_price",
                                 key_text(F.col("ticker"), F.col("trade_date"))))
            .unionByName(orphans(log, history, ["job_id"], "error_job",
                                 F.col("job_id").cast("string"))))
