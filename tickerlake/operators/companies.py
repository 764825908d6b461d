"""Company runs: member lists, profile lookups and their outcomes.

The newest company run is the greatest run_id among the member-list pages; it is
applied as a scalar subquery, so selecting it costs one small aggregate and no join.
Lookup attempts are resolved with ``min_by`` over ordering structs, a partial
aggregation per (run_id, ticker).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickerlake import schemas
from tickerlake.functions.text import company_name, vendor_ticker
from tickerlake.sources.pages import extract_constituents
from tickerlake.sources.profiles import parse_payload

PROFILE_TASK = "look_up_profiles"


def newest_run_pages(pages: DataFrame) -> DataFrame:
    """Pages of the newest company run."""
    newest = pages.select(F.max("run_id")).scalar()
    return pages.where(F.col("run_id") == newest)


def listed_symbols(pages: DataFrame) -> DataFrame:
    """Every symbol of the pages in vendor form, repeats kept."""
    return (extract_constituents(pages)
            .select("page_id", "run_id", "segment", "position",
                    vendor_ticker(F.col("symbol")).alias("ticker")))


def listed_tickers(pages: DataFrame) -> DataFrame:
    """Tickers listed by the newest run: smallest listing segment and times listed."""
    return (listed_symbols(newest_run_pages(pages)).groupBy("ticker")
            .agg(F.min("segment").alias("segment"), F.count(F.lit(1)).alias("n_listings")))


def _resolve(attempts: DataFrame, success, id_col: str, values: list[str]) -> DataFrame:
    """Per (run_id, ticker): first successful attempt, else the last attempt.

    Ties on the attempt number go to the earlier requested_at, then the lower id.
    """
    a = attempts.where(F.col("attempt").between(1, schemas.MAX_ATTEMPTS))
    fields = ["attempt", id_col, *values]
    first_ok = F.min_by(F.struct(*fields),
                        F.when(success, F.struct("attempt", "requested_at", id_col)))
    last = F.min_by(F.struct(*fields),
                    F.struct((-F.col("attempt")).alias("a"), "requested_at", id_col))
    return a.groupBy("run_id", "ticker").agg(first_ok.alias("ok"), last.alias("last"))


def resolve_profile_attempts(responses: DataFrame) -> DataFrame:
    """Per company run and ticker: 'ok' with the first success, else 'failed'."""
    r = _resolve(responses, F.col("payload").isNotNull(), "response_id",
                 ["payload", "error_type", "error_msg"])
    ok = F.col("ok").isNotNull()
    return r.select(
        "run_id", "ticker",
        F.when(ok, F.lit("ok")).otherwise(F.lit("failed")).alias("outcome"),
        F.when(ok, F.col("ok.attempt")).otherwise(F.col("last.attempt")).alias("attempt"),
        F.when(ok, F.col("ok.payload")).alias("payload"),
        F.when(~ok, F.col("last.error_type")).alias("error_type"),
        F.when(~ok, F.col("last.error_msg")).alias("error_msg"),
    )


def profiles_of(listed: DataFrame, responses: DataFrame) -> DataFrame:
    """Company rows from the successful lookups of listed tickers: run_id, ticker, attributes.

    ``listed`` has the tickers of each run; repeats do not matter.
    """
    found = (resolve_profile_attempts(responses).where(F.col("outcome") == "ok")
             .join(listed, ["run_id", "ticker"], "left_semi")
             .select("run_id", "ticker", parse_payload(F.col("payload")).alias("p")))
    name = company_name(F.col("p.longName"), F.col("p.shortName"), F.col("ticker"))
    return found.select("run_id", "ticker", name.alias("company_name"), *[
        F.col(f"p.{c}").alias(c) for c in schemas.COMPANY_ATTRIBUTES[1:]])


def company_profiles(pages: DataFrame, responses: DataFrame) -> DataFrame:
    """Company rows from the newest run's successful lookups of listed tickers."""
    newest = pages.select(F.max("run_id")).scalar()
    return profiles_of(listed_symbols(newest_run_pages(pages)),
                       responses.where(F.col("run_id") == newest)).drop("run_id")


def company_history(runs: DataFrame, listed: DataFrame, responses: DataFrame) -> DataFrame:
    """Every version of each company over all company runs, as the refresh would leave it.

    ``runs`` has the run_id and fetched_at of each run, ``listed`` its tickers. A version starts
    with the run that first brings it and lasts until the ticker's next one (``valid_to`` is
    NULL on the last). A listed ticker without a profile stays as it was; one that is no longer
    listed becomes inactive. A run without any listed ticker or profile changes nothing.

    Only runs that can change a ticker are looked at: those with its profile, and the first one
    after it was listed. So the rows grow with the lookups, not with tickers times runs.
    """
    profiles = profiles_of(listed, responses)
    order = Window.orderBy("run_id")  # one row for each company run
    chain = runs.join(profiles.select("run_id"), "run_id", "left_semi").groupBy("run_id").agg(
        F.min("fetched_at").alias("valid_from")).withColumn("next_run", F.lead("run_id").over(order))

    members = listed.select("run_id", "ticker").distinct().join(
        chain.select("run_id", "next_run"), "run_id")
    series = Window.partitionBy("ticker").orderBy("run_id")
    left = members.withColumn("_listed", F.lead("run_id").over(series)).where(
        F.col("next_run").isNotNull() & ~F.col("next_run").eqNullSafe(F.col("_listed")))

    attributes = F.struct(*schemas.COMPANY_ATTRIBUTES)
    events = profiles.select("ticker", "run_id", attributes.alias("_v"), F.lit(True).alias("is_active")
                             ).unionByName(left.select("ticker", F.col("next_run").alias("run_id"),
                                                       F.lit(None).alias("_v"),
                                                       F.lit(False).alias("is_active")))
    states = events.withColumn("_v", F.last("_v", ignorenulls=True).over(series)).where(
        F.col("_v").isNotNull()).withColumn("_state", F.struct("_v", "is_active"))
    versions = states.withColumn("_before", F.lag("_state").over(series)).where(
        ~F.col("_state").eqNullSafe(F.col("_before")))
    dated = versions.join(chain.select("run_id", "valid_from"), "run_id")
    return dated.select(
        "ticker", F.col("run_id").alias("from_run_id"), "valid_from",
        F.lead("valid_from").over(series).alias("valid_to"), "_v.*", "is_active")


def active_during(history: DataFrame) -> DataFrame:
    """When each company was active: ticker, from_run_id and to_run_id (exclusive, or NULL)."""
    series = Window.partitionBy("ticker").orderBy("from_run_id")
    return history.select("ticker", "from_run_id", F.lead("from_run_id").over(series)
                          .alias("to_run_id"), "is_active").where("is_active").drop("is_active")


def company_run_summary(pages: DataFrame, responses: DataFrame) -> DataFrame:
    """Audit counts of each company run: symbols listed, profiles obtained, lookups failed."""
    return run_counts(pages.select("run_id"), extract_constituents(pages), responses)


def run_counts(runs: DataFrame, listed: DataFrame, responses: DataFrame) -> DataFrame:
    """Audit counts of each run, from its listed symbols with their repeats.

    A run without symbols had nothing to look up: its counts are zero whatever was answered.
    """
    runs = runs.select("run_id").distinct()
    listed = listed.groupBy("run_id").agg(F.count(F.lit(1)).alias("total"))
    outcomes = resolve_profile_attempts(responses).groupBy("run_id").agg(
        F.count_distinct(F.when(F.col("outcome") == "ok", F.col("ticker"))).alias("ok"),
        F.count_distinct(F.when(F.col("outcome") == "failed", F.col("ticker"))).alias("bad"))
    j = runs.join(listed.join(outcomes, "run_id", "left"), "run_id", "left")
    failed = F.coalesce("bad", F.lit(0)).cast("int")
    return j.select(
        "run_id",
        F.coalesce("total", F.lit(0)).cast("int").alias("total_record"),
        F.coalesce("ok", F.lit(0)).cast("int").alias("success_record"),
        failed.alias("failed_record"),
        F.when(failed > 0, F.lit("partial_success")).otherwise(F.lit("success"))
        .alias("job_status"))


def membership_changes(pages: DataFrame) -> DataFrame:
    """Tickers added to or removed from the member list between consecutive runs.

    The run chain (each run and the one before it) has one row per company run, so its
    unpartitioned window is small; the member sets are joined on (run_id, ticker).
    """
    runs = pages.select("run_id").distinct()
    order = Window.orderBy("run_id")
    chain = runs.select(F.col("run_id"), F.lag("run_id").over(order).alias("prev_run"))
    members = listed_symbols(pages).select("run_id", "ticker").distinct()
    cur = members.join(chain.where(F.col("prev_run").isNotNull()), "run_id")
    prev = (members.withColumnRenamed("run_id", "prev_run")
            .join(chain.where(F.col("prev_run").isNotNull()), "prev_run")
            .select("run_id", "ticker"))
    both = (cur.select("run_id", "ticker", F.lit(True).alias("_now"))
            .join(prev.select("run_id", "ticker", F.lit(True).alias("_before")),
                  ["run_id", "ticker"], "full"))
    return (both.where(F.col("_now").isNull() | F.col("_before").isNull())
            .select("run_id", "ticker",
                    F.when(F.col("_now"), F.lit("added")).otherwise(F.lit("removed"))
                    .alias("change")))


def failed_lookup_errors(listed: DataFrame, responses: DataFrame) -> DataFrame:
    """One extract error for each run and listed ticker whose lookups all failed."""
    return (resolve_profile_attempts(responses).where(F.col("outcome") == "failed")
            .join(listed, ["run_id", "ticker"], "left_semi")
            .select("run_id", "ticker", F.lit("extract").alias("pipeline_step"),
                    F.lit(PROFILE_TASK).alias("task_name"),
                    F.coalesce("error_type", F.lit("UnknownError")).alias("error_type"),
                    F.coalesce("error_msg", F.lit("")).alias("error_msg")))


def company_attribute_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Per ticker and changed column, old and new values as text (NULL-safe compare)."""
    cols = [*schemas.COMPANY_ATTRIBUTES, "is_active"]

    def as_text(df, suffix):
        return df.select("ticker", *[F.col(c).cast("string").alias(c + suffix) for c in cols])

    j = as_text(after, "_new").join(
        as_text(before, "_old").withColumn("_stored", F.lit(True)), "ticker", "left")
    stacked = j.select("ticker", F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c + "_old").alias("old_value"),
                 F.col(c + "_new").alias("new_value"))
        for c in cols])).alias("x"))
    return (stacked.select("ticker", "x.*")
            .where(~F.col("old_value").eqNullSafe(F.col("new_value"))))
