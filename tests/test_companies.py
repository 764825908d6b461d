"""Member lists, profile lookups and the company dimension."""

import datetime as dt

from tickerlake import schemas
from tickerlake.operators import companies

AT = dt.datetime(2026, 10, 1, 20, 0)


def pages(spark, rows):
    return spark.createDataFrame(
        [(pid, run, seg, AT, "https://lists.example.org/x", html) for pid, run, seg, html in rows],
        schemas.CONSTITUENT_PAGES)


def table(*symbols):
    cells = "".join(f"<tr><td>{s}</td><td>n</td></tr>" for s in symbols)
    return f"<table><tr><th>Symbol</th><th>Security</th></tr>{cells}</table>"


def test_membership_changes_between_runs(spark):
    p = pages(spark, [(1, 10, 0, table("A", "B")), (2, 11, 0, table("B", "C")),
                      (3, 12, 0, "<p>empty</p>")])
    got = {(r.run_id, r.ticker, r.change) for r in companies.membership_changes(p).collect()}
    assert got == {(11, "A", "removed"), (11, "C", "added"), (12, "B", "removed"),
                   (12, "C", "removed")}


def responses(spark, rows):
    return spark.createDataFrame(
        [(i + 1, run, t, a, AT + dt.timedelta(seconds=i), payload, et, em)
         for i, (run, t, a, payload, et, em) in enumerate(rows)], schemas.PROFILE_RESPONSES)


def test_attempts_resolve_to_first_success_else_last_failure(spark):
    r = responses(spark, [(11, "A", 1, None, "Timeout", "t1"), (11, "A", 2, "{}", None, None),
                          (11, "B", 1, None, "Timeout", "t1"), (11, "B", 3, None, "HTTPError", "h"),
                          (11, "B", 2, None, "Timeout", "t2"), (11, "C", 4, "{}", None, None)])
    got = {x.ticker: (x.outcome, x.attempt, x.error_type)
           for x in companies.resolve_profile_attempts(r).collect()}
    assert got == {"A": ("ok", 2, None), "B": ("failed", 3, "HTTPError")}


# Made-up company profiles for the test.
PROFILES = [
    (11, "A", 1, '{"longName": "Alpha Inc", "shortName": "Alpha", "sector": "Energy"}'),
    (11, "B", 1, '{"longName": "", "shortName": "Beta Co"}'),
    (11, "C", 1, '{"longName": null, "shortName": ""}'),
    (11, "D", 1, '[1, 2]'),
    (11, "E", 1, '{"longName": "  padded  ", "sector": null, "extra": {"k": 1}}'),
]


def test_company_rows_take_the_name_fallback(spark):
    p = pages(spark, [(1, 11, 0, table("A", "B", "C", "D", "E"))])
    r = responses(spark, [(run, t, a, pl, None, None) for run, t, a, pl in PROFILES])
    got = {x.ticker: (x.company_name, x.sector) for x in companies.company_profiles(p, r).collect()}
    assert got == {"A": ("Alpha Inc", "Energy"), "B": ("Beta Co", None), "C": ("C", None),
                   "D": ("D", None), "E": ("  padded  ", None)}


def company(spark, rows):
    return spark.createDataFrame(
        [(t, f"Old {t}", "Old", "Old", "Old", "OLD", active) for t, active in rows], schemas.COMPANY)


def test_run_summary_counts_nothing_for_a_run_without_symbols(spark):
    p = pages(spark, [(1, 10, 0, "<p>no table</p>"), (2, 11, 0, table("A", "B", "B"))])
    r = responses(spark, [(10, "A", 1, None, "Timeout", "t"), (10, "B", 1, "{}", None, None),
                          (11, "A", 1, "{}", None, None), (11, "B", 1, None, "Timeout", "t")])
    got = sorted(map(tuple, companies.company_run_summary(p, r).collect()))
    assert got == [(10, 0, 0, 0, "success"), (11, 3, 1, 1, "partial_success")]
