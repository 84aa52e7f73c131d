"""The rate change report on hand-built boundary cases."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from fixtures import ANCHOR, CUTOFF, EDGE_REPORT, edge_ticks
from quote_engine.operators.ticks import default_cutoff
from quote_engine.functions.time import clock_millis, local_clock_millis
from quote_engine.operators import report, ticks


def rows(df):
    return {tuple(r) for r in df.collect()}


def test_edge_cases(spark):
    assert rows(report.rate_changes(edge_ticks(spark), cutoff=CUTOFF)) == EDGE_REPORT


def test_default_cutoff_is_the_previous_day(spark):
    # The fixture's cutoff is on the anchor's own date; by default no base tick is found.
    assert rows(report.rate_changes(edge_ticks(spark))) == set()


def test_left_keeps_pairs_without_base(spark):
    got = rows(report.rate_changes(edge_ticks(spark), how="left", cutoff=CUTOFF))
    assert got == EDGE_REPORT | {("NOBASE", Decimal("9.90000"), "N/A")}


def test_anchor_counts_zero_quotes(spark):
    assert ticks.anchor_millis(edge_ticks(spark)) == ANCHOR
    assert ticks.anchor_millis(edge_ticks(spark, ids=range(1, 21))) == ANCHOR - 5


def test_cutoff_defaults_to_previous_local_day(spark):
    # One hour after the cutoff, the default cutoff is the day before's 17:00.
    assert default_cutoff(spark, ANCHOR) == clock_millis(dt.date(2024, 3, 4))
    assert default_cutoff(spark, CUTOFF + 25 * 3600 * 1000) == CUTOFF


def test_summer_time_cutoffs(spark):
    assert clock_millis(dt.date(2024, 2, 20)) == 1708466400000
    assert clock_millis(dt.date(2024, 7, 1)) == 1719867600000
    df = spark.createDataFrame([(dt.date(2024, 2, 20),), (dt.date(2024, 7, 1),)], "d date")
    got = [r[0] for r in df.select(local_clock_millis("d")).orderBy(F.col("d")).collect()]
    assert got == [1708466400000, 1719867600000]


def test_empty_input(spark):
    empty = edge_ticks(spark).limit(0)
    assert report.rate_changes(empty).count() == 0
    assert report.rate_changes(empty, how="left").count() == 0


def test_stale_pair_is_absent(spark):
    pairs = {r[0] for r in report.rate_changes(edge_ticks(spark), how="left", cutoff=CUTOFF).collect()}
    assert "STALEP" not in pairs


def test_conform_reasons(spark):
    df = spark.createDataFrame(
        [
            ("ABCDEFGHIJK", Decimal("1.00000"), "0.000%"),
            ("AB", Decimal("100000.00000"), "0.000%"),
            ("AC", Decimal("1.00000"), "100000.000%"),
            ("AD", Decimal("99999.99999"), "-9999.999%"),
            ("", Decimal("1.00000"), "0.000%"),
        ],
        "ccy_couple string, rate decimal(16,5), change string",
    )
    got = {r["ccy_couple"]: (r["ok"], r["reason"]) for r in report.conform_changes(df).collect()}
    assert got == {
        "ABCDEFGHIJK": (False, "pair_too_long"),
        "AB": (False, "rate_too_large"),
        "AC": (False, "change_too_long"),
        "AD": (True, None),
        "": (True, None),
    }
    stored = {r["ccy_couple"]: r["reason"] for r in report.conform_changes(df, min_pair_chars=1).collect()}
    assert stored[""] == "pair_empty" and stored["AD"] is None


def test_window_filters(spark):
    t = edge_ticks(spark)
    assert sorted(r["event_id"] for r in ticks.active_ticks(t, anchor=ANCHOR).collect()) == list(range(12, 22))
    start, end = dt.datetime(2024, 3, 5, 16, 59, 30), dt.datetime(2024, 3, 5, 17, 0, 0)
    got = sorted(r["event_id"] for r in ticks.cutoff_window_ticks(t, start, end).collect())
    assert got == [2, 3, 5, 6, 7, 8, 9, 10]


def test_a_time_in_microseconds_does_not_stop_the_report(spark):
    odd = spark.createDataFrame([(1, 1_741_730_000_000_000, "AAABBB", None)], edge_ticks(spark).schema)
    table = edge_ticks(spark).union(odd)
    assert report.rate_changes(table).collect() == []
    assert ticks.anchor_row(table).select("anchor", "default_cutoff").first()["anchor"] == 1_741_730_000_000_000
