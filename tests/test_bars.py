"""Landed bars become typed price rows; made-up bars of one listing, each odd in one way."""

import datetime as dt
from math import inf, nan

import pytest

from tickerlake import schemas
from tickerlake.operators import bars

LANDED_AT = dt.datetime(2026, 11, 3, 22, 15)
GOOD = {"ticker": "QOPL", "bar_date": "2026-11-03", "open_px": 7.5, "high_px": 8.25, "low_px": 7.25,
        "close_px": 8.0, "adj_close_px": 7.9, "volume": 640.0}


def landed(spark, *changes):
    """One landed bar for each dict of changes to the good one; requests count from 1."""
    rows = [{"request_id": i, "run_id": 3, "landed_at": LANDED_AT, **GOOD, **change}
            for i, change in enumerate(changes, 1)]
    return spark.createDataFrame([tuple(r[c] for c in schemas.LANDED_BARS.names) for r in rows],
                                 schemas.LANDED_BARS)


def test_a_good_bar_keeps_its_values_under_the_stored_names(spark):
    row, = bars.clean_bars(landed(spark, {})).collect()
    assert row.asDict() == {
        "ticker": "QOPL", "trade_date": dt.date(2026, 11, 3), "open_price": 7.5, "high_price": 8.25,
        "low_price": 7.25, "close_price": 8.0, "adj_close_price": 7.9, "volume": 640, "ohlc_valid": True}


@pytest.mark.parametrize("field", bars.REQUIRED_FIELDS)
def test_a_bar_without_a_field_is_set_aside_with_its_name(spark, field):
    gaps = [{field: None}] + ([{field: nan}] if field.endswith("_px") or field == "volume" else [])
    table = landed(spark, {}, *gaps)
    assert bars.clean_bars(table).count() == 1
    assert [r.missing for r in bars.incomplete_bars(table).collect()] == [field] * len(gaps)


def test_several_missing_fields_are_named_in_order(spark):
    row, = bars.incomplete_bars(landed(spark, {"volume": nan, "ticker": None, "low_px": nan})).collect()
    assert row.missing == "ticker,low_px,volume" and row.date_text == "2026-11-03"


@pytest.mark.parametrize("change, valid", [
    ({"open_px": 8.25, "close_px": 7.25}, True), ({"open_px": 8.26}, False), ({"open_px": 7.24}, False),
    ({"close_px": 8.26}, False), ({"close_px": 7.24}, False), ({"high_px": 7.0, "low_px": 9.0}, False),
    (dict.fromkeys(("open_px", "high_px", "low_px", "close_px"), 0.0), True), ({"high_px": inf}, True)])
def test_the_flag_tells_whether_open_and_close_lie_in_range(spark, change, valid):
    row, = bars.clean_bars(landed(spark, change)).collect()
    assert row.ohlc_valid is valid
    assert (row.open_price, row.close_price) == tuple({**GOOD, **change}[c] for c in ("open_px", "close_px"))


def test_days_ignore_offsets_and_volumes_lose_their_fraction(spark):
    table = landed(spark, {"bar_date": "2026-11-04 00:00:00-05:00", "volume": 12.97},
                   {"bar_date": "2026-07-06 00:00:00-04:00", "volume": 0.4})
    found = {(r.trade_date, r.volume) for r in bars.clean_bars(table).collect()}
    assert found == {(dt.date(2026, 11, 4), 12), (dt.date(2026, 7, 6), 0)}


def test_repeats_stay_until_the_newest_whole_landing_is_picked(spark):
    later = LANDED_AT + dt.timedelta(hours=1)
    table = landed(spark, {"adj_close_px": 1.0, "landed_at": later}, {"adj_close_px": 2.0, "landed_at": later},
                   {"adj_close_px": 3.0}, {"adj_close_px": nan, "landed_at": later + dt.timedelta(days=1)})
    assert bars.clean_bars(table).count() == 3
    row, = bars.dedupe_landed_bars(table).collect()
    assert (row.adj_close_price, row.request_id) == (2.0, 2)


def test_counts_of_a_run(spark):
    table = landed(spark, {}, {"volume": 0.9}, {"close_px": 99.0}, {"open_px": None, "volume": 0.0})
    row, = bars.quality_counts(table).collect()
    assert (row.run_id, row.n_rows, row.n_incomplete, row.n_kept, row.n_invalid, row.n_zero_volume
            ) == (3, 4, 1, 3, 1, 1)


def test_nothing_landed(spark):
    none = bars.clean_bars(landed(spark, {}).limit(0))
    assert none.columns == schemas.PRICE_COLUMNS and none.count() == 0
