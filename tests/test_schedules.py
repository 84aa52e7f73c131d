"""Trigger-driven jobs: snapshot publishing keeps polling through failures; refresh jobs fire at start."""

import json
import os
import time
from decimal import Decimal

from quote_engine.operators.report import rate_changes
from quote_engine.plans import jobs
from quote_engine.schemas import CHANGES, MESSAGES
from quote_engine.sources.keyed_table import KeyedTable
from quote_engine.sources.report_files import read_report_csv, write_report_csv
from quote_engine.streaming.publish import publish_snapshots


def wait_for(condition, timeout=60.0):
    end = time.time() + timeout
    while time.time() < end:
        if condition():
            return True
        time.sleep(0.5)
    return False


def test_publisher_republishes_and_survives_failed_reads(spark, scratch):
    table = spark.createDataFrame([("AAABBB", Decimal("1.1011"), "0.100%"), ("CCCDDD", Decimal("3"), "0.000%")], CHANGES)
    calls = {"n": 0}

    def read_table():
        calls["n"] += 1
        if calls["n"] == 2:
            raise OSError("made-up read failure for the test")
        return table

    sink = os.path.join(scratch, "topic")
    query = publish_snapshots(
        spark, read_table, sink, os.path.join(scratch, "cp"), topic="rates", every="1 second", retry_pause_s=0.1
    )
    try:
        assert wait_for(lambda: calls["n"] >= 4)
    finally:
        query.stop()
    sent = spark.read.schema(MESSAGES).parquet(sink).collect()
    polls = {r["offset"] >> 32 for r in sent}
    assert len(polls) >= 2 and len(sent) == 2 * len(polls)
    places = [(r["partition"], r["offset"]) for r in sent]
    assert len(set(places)) == len(places)
    assert {json.loads(bytes(r["value"]))["ccy_couple"] for r in sent} == {"AAABBB", "CCCDDD"}


def finished(folder):
    return sorted(name for name in os.listdir(folder) if os.path.exists(f"{folder}/{name}/_SUCCESS")) if os.path.isdir(folder) else []


def test_jobs_keep_earlier_results_after_a_fresh_start(spark, data_root, scratch):
    ticks = spark.read.parquet(f"{data_root}/sf0.001/quote_ticks.parquet")
    report = {tuple(map(str, row)) for row in rate_changes(ticks).collect()}
    folder = f"{scratch}/reports"
    table = KeyedTable(spark, f"{scratch}/table")
    table.initialize(spark.createDataFrame([("OLDPAIR", Decimal("1"), "0.000%")], CHANGES))
    for start in (1, 2):
        before = table.committed_version()
        reports = jobs.report_csv_job(spark, lambda: ticks, folder, f"{scratch}/reports{start}", every="1 hour")
        changes = jobs.change_table_job(spark, lambda: ticks.limit(0) if start == 2 else ticks, table, f"{scratch}/rejects", f"{scratch}/changes{start}", every="1 hour")
        try:
            assert wait_for(lambda: len(finished(folder)) == start)
            assert wait_for(lambda: table.committed_version() > before)
        finally:
            reports.stop()
            changes.stop()
    for name in finished(folder):
        rows = read_report_csv(spark, f"{folder}/{name}").collect()
        assert report and {tuple(row) for row in rows} == report
    assert {row["ccy_couple"] for row in table.read().collect()} == {"OLDPAIR"} | {row[0] for row in report}


def test_repeated_firings(spark, scratch):
    table = KeyedTable(spark, f"{scratch}/table")
    rows = lambda *pairs: spark.createDataFrame([(pair, Decimal("1"), "0.000%") for pair in pairs], CHANGES)
    for query, number, pair in [("a", 0, "ONE"), ("a", 1, "TWO"), ("a", 1, "THREE"), ("b", 0, "FOUR")]:
        table.upsert(rows(pair), table.firing_version(query, number))
    assert {row["ccy_couple"] for row in table.read().collect()} == {"ONE", "THREE", "FOUR"}


def test_report_text_is_exact(spark, scratch):
    # Made-up pairs that a CSV writer would quote or alter.
    pairs = ["", "A,B", '"Q"', "#C", " pad ", "x"]
    report = spark.createDataFrame([(pair, Decimal("1.5"), "-0.034%") for pair in pairs], CHANGES)
    for _ in range(2):
        path = write_report_csv(report, scratch, "q-1")
    assert sorted(map(tuple, read_report_csv(spark, path).collect())) == sorted((pair, "1.50000", "-0.034%") for pair in pairs)
    assert spark.read.text(path).first()["value"] == "ccy_couple,rate,change"
