"""Physical plans: filters reach the scan, batch jobs stay in the JVM, and alternative strategies agree."""

import contextlib
import inspect
import io
import os
from decimal import Decimal

import pytest

from quote_engine.operators import history
from quote_engine.plans import queries
from quote_engine.schemas import TICKS
from quote_engine.sources.report_files import read_report_csv, write_report_csv
from quote_engine.sources.tables import read_ticks

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas")
BATCH_JOBS = [
    name
    for name, fn in inspect.getmembers(queries, inspect.isfunction)
    if fn.__module__ == queries.__name__ and not name.startswith("_")
]


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_report_windows_reach_the_scan(spark, data_root):
    df = queries.rate_changes(spark, os.path.join(data_root, "sf0.01"))
    text = plan_text(df)
    assert "PushedFilters: [IsNotNull(rate), Not(EqualTo(rate,0E-10)), IsNotNull(currency_pair), Or(GreaterThanOrEqual(event_time," in text
    assert "ReadSchema: struct<event_id:bigint,event_time:bigint,currency_pair:string,rate:decimal(20,10)>" in text


def test_daily_cutoffs_reach_the_scan(spark, data_root):
    text = plan_text(queries.daily_cutoff_rates(spark, os.path.join(data_root, "sf0.01")))
    assert "Or(And(GreaterThanOrEqual(event_time," in text


@pytest.mark.parametrize("name", [n for n in BATCH_JOBS if n not in ("pair_code_audit",)])
def test_batch_jobs_run_in_the_jvm(spark, data_root, name):
    text = plan_text(getattr(queries, name)(spark, os.path.join(data_root, "sf0.001")))
    assert not any(node in text for node in PYTHON_NODES), name


def test_daily_cutoffs_without_pushed_ranges(spark, data_root, monkeypatch):
    ticks = read_ticks(spark, os.path.join(data_root, "odd"))
    pushed = {tuple(r) for r in history.daily_cutoff_rates(ticks).collect()}
    monkeypatch.setattr(history, "MAX_PUSHED_WINDOWS", 0)
    assert {tuple(r) for r in history.daily_cutoff_rates(ticks).collect()} == pushed and pushed


def test_daily_cutoffs_survive_a_time_off_the_calendar(spark, data_root):
    """One tick in microseconds instead of milliseconds leaves the other dates as they are."""
    ticks = read_ticks(spark, os.path.join(data_root, "odd"))
    stray = spark.createDataFrame([(1, 1_741_219_201_654_000, "USDJPY", Decimal("1.5"))], TICKS)
    usual = {tuple(r) for r in history.daily_cutoff_rates(ticks).collect()}
    assert {tuple(r) for r in history.daily_cutoff_rates(ticks.unionByName(stray)).collect()} == usual and usual


def test_report_csv_keeps_header_and_text(spark, scratch):
    report = spark.createDataFrame(
        [(" USDJPY", "-0.00001", "-0.011%")], "ccy_couple string, rate string, change string"
    ).selectExpr("ccy_couple", "CAST(rate AS decimal(16,5)) AS rate", "change")
    path = write_report_csv(report, scratch, 1, "currency_pair")
    files = [f for f in os.listdir(path) if f.endswith(".csv")]
    with open(os.path.join(path, files[0]), encoding="utf-8") as fh:
        assert fh.read() == "currency_pair,rate,change\n USDJPY,-0.00001,-0.011%\n"
    assert [tuple(r) for r in read_report_csv(spark, path, "currency_pair").collect()] == [(" USDJPY", "-0.00001", "-0.011%")]
    empty = write_report_csv(report.limit(0), scratch, 2)
    texts = [open(os.path.join(empty, f), encoding="utf-8").read() for f in os.listdir(empty) if f.endswith(".csv")]
    assert texts == ["ccy_couple,rate,change\n"]
    assert write_report_csv(report.limit(0), scratch, 1, "currency_pair") == path
    assert [f for f in os.listdir(path) if f.endswith(".csv")] == files


@pytest.mark.parametrize("name", ["rate_changes", "daily_cutoff_rates", "pair_tick_counts", "anchor_time"])
def test_results_do_not_depend_on_session_zone(spark, data_root, name):
    data_dir = os.path.join(data_root, "sf0.001")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        utc = {tuple(r) for r in getattr(queries, name)(spark, data_dir).collect()}
        spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
        shifted = {tuple(r) for r in getattr(queries, name)(spark, data_dir).collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert utc == shifted and utc
