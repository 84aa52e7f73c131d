"""Upserts into the keyed change table, and the change-table stream against the batch report."""

import os
from decimal import Decimal

from pyspark.sql import functions as F

from fixtures import CUTOFF, edge_ticks
from quote_engine.operators import report
from quote_engine.schemas import CHANGES, TICKS
from quote_engine.sources.keyed_table import KeyedTable, upsert_rows
from quote_engine.streaming.changes import ChangeTableStream, read_tick_stream, report_from_summary, tick_summary


def table(spark, rows):
    return spark.createDataFrame([(k, Decimal(v), "0.000%") for k, v in rows], CHANGES)


def as_dict(df):
    return {r["ccy_couple"]: r["rate"] for r in df.collect()}


def test_upsert_inserts_overwrites_and_keeps(spark):
    got = upsert_rows(table(spark, [("A", "1.0"), ("B", "2.0")]), table(spark, [("B", "2.1"), ("C", "3.0")]))
    assert as_dict(got) == {"A": Decimal("1.00000"), "B": Decimal("2.10000"), "C": Decimal("3.00000")}


def test_keyed_table_versions_are_idempotent(spark, scratch):
    store = KeyedTable(spark, os.path.join(scratch, "t"))
    store.initialize(table(spark, [("A", "1.0"), ("B", "2.0")]))
    updates = table(spark, [("B", "2.1"), ("C", "3.0")])
    store.upsert(updates, 1)
    first = as_dict(store.read())
    store.upsert(updates, 1)  # a retried firing
    store.upsert(updates, 2)  # the same inputs fired again
    assert as_dict(store.read()) == first == {"A": Decimal("1.0"), "B": Decimal("2.1"), "C": Decimal("3.0")}
    assert store.committed_version() == 2


def test_failed_firing_leaves_table(spark, scratch):
    store = KeyedTable(spark, os.path.join(scratch, "t"))
    store.initialize(table(spark, [("A", "1.0")]))
    bad = spark.createDataFrame([("B", "x", "0.000%")], "ccy_couple string, rate string, change string").select(
        "ccy_couple", F.col("rate").cast("int").cast("decimal(10,5)").alias("rate"), "change"
    ).where(F.assert_true(F.lit(False)).isNull())
    try:
        store.upsert(bad, 1)
    except Exception:
        pass
    assert store.committed_version() == 0
    assert as_dict(store.read()) == {"A": Decimal("1.0")}


def test_summary_report_equals_batch_report(spark, data_root):
    ticks = edge_ticks(spark)
    streamed = {tuple(r) for r in report_from_summary(tick_summary(ticks), cutoff=CUTOFF).collect()}
    assert streamed == {tuple(r) for r in report.rate_changes(ticks, cutoff=CUTOFF).collect()}
    odd = spark.read.schema(TICKS).parquet(os.path.join(data_root, "odd", "quote_ticks.parquet"))
    streamed = {tuple(r) for r in report_from_summary(tick_summary(odd)).collect()}
    assert streamed == {tuple(r) for r in report.rate_changes(odd).collect()} and streamed


def test_change_stream_split_and_restart(spark, scratch, data_root):
    source = os.path.join(scratch, "ticks")
    ticks = spark.read.schema(TICKS).parquet(os.path.join(data_root, "sf0.001", "quote_ticks.parquet"))
    # Arrival order reversed and cut into three batches, with a restart before the last one.
    parts = ticks.withColumn("part", F.pmod(F.col("event_id"), F.lit(3)))
    job = ChangeTableStream(spark, os.path.join(scratch, "job"))
    start = spark.createDataFrame([("OLDPAIR", Decimal("1.0"), "0.000%")], CHANGES)
    for i in (2, 1):
        parts.where(F.col("part") == i).drop("part").write.mode("append").parquet(source)
    job.start(read_tick_stream(spark, source, max_files_per_trigger=1), start, available_now=True).awaitTermination()
    parts.where(F.col("part") == 0).drop("part").write.mode("append").parquet(source)
    job.start(read_tick_stream(spark, source, max_files_per_trigger=1), available_now=True).awaitTermination()
    expected = report.conform_changes(report.rate_changes(ticks)).where("ok")
    want = {(r["ccy_couple"], r["rate"], r["change"]) for r in expected.collect()}
    assert {tuple(r) for r in job.last_written().collect()} == want
    final = {r["ccy_couple"] for r in job.table.read().collect()}
    assert "OLDPAIR" in final and {p for p, _, _ in want} <= final


def test_change_stream_keeps_pairs_that_went_quiet(spark, scratch):
    source = os.path.join(scratch, "ticks")
    job = ChangeTableStream(spark, os.path.join(scratch, "job"), cutoff=CUTOFF)
    # With ids 1 to 11 only, STALEP is active: it reaches the table and stays there.
    edge_ticks(spark, ids=range(1, 12)).write.mode("append").parquet(source)
    job.start(read_tick_stream(spark, source), available_now=True).awaitTermination()
    assert "STALEP" in {r["ccy_couple"] for r in job.table.read().collect()}
    edge_ticks(spark, ids=range(12, 22)).write.mode("append").parquet(source)
    job.start(read_tick_stream(spark, source), available_now=True).awaitTermination()
    full = {(r["ccy_couple"], r["rate"], r["change"]) for r in report.rate_changes(edge_ticks(spark), cutoff=CUTOFF).collect()}
    assert {tuple(r) for r in job.last_written().collect()} == full
    assert "STALEP" in {r["ccy_couple"] for r in job.table.read().collect()}


def test_change_stream_forgets_old_days(spark, scratch):
    from fixtures import ANCHOR

    source = os.path.join(scratch, "ticks")
    job = ChangeTableStream(spark, os.path.join(scratch, "job"), cutoff=CUTOFF)
    week = 7 * 86_400_000
    # Made-up ticks a week before the fixture, then the fixture itself.
    old = spark.createDataFrame(
        [(900, ANCHOR - week, "OLDONE", Decimal("1.5")), (901, ANCHOR - week, "CUTOFF", Decimal("7.0"))], TICKS
    )
    old.write.mode("append").parquet(source)
    job.start(read_tick_stream(spark, source), available_now=True).awaitTermination()
    edge_ticks(spark).write.mode("append").parquet(source)
    job.start(read_tick_stream(spark, source), available_now=True).awaitTermination()
    kept = {r["currency_pair"] for r in job.read_summary().collect()}
    assert "OLDONE" not in kept and "CUTOFF" in kept
    want = {tuple(r) for r in report.rate_changes(edge_ticks(spark).unionByName(old), cutoff=CUTOFF).collect()}
    assert {tuple(r) for r in job.last_written().collect()} == want


def test_tick_table_layout_and_snapshot(spark, scratch, data_root):
    from quote_engine.operators.quality import create_tick_table
    from quote_engine.sources.tables import scan_snapshot
    from quote_engine.sources.tick_table import read_tick_table, write_tick_table

    ticks = spark.read.schema(TICKS).parquet(os.path.join(data_root, "odd", "quote_ticks.parquet"))
    path, quarantine = os.path.join(scratch, "ticks"), os.path.join(scratch, "quarantine")
    write_tick_table(ticks, path, quarantine, files=4)
    assert {tuple(r) for r in read_tick_table(spark, path).collect()} == {tuple(r) for r in create_tick_table(ticks).collect()}
    assert any(name.startswith("event_date=") for name in os.listdir(path))
    assert spark.read.parquet(quarantine).count() > 0
    changes = os.path.join(data_root, "odd", "pair_changes.parquet")
    assert scan_snapshot(spark, changes).count() == spark.read.parquet(changes).count()


def test_tick_stream_rejects_ids_conflicting_across_batches(spark, scratch):
    from quote_engine.streaming.ticks import TickTable, stream_ticks_to_table

    source = os.path.join(scratch, "ticks")
    table = TickTable(spark, os.path.join(scratch, "table"))
    # Made-up ticks: id 1 is re-delivered identically, id 2 comes back later with another rate.
    first = [(1, 1000, "EURUSD", Decimal("1.1")), (2, 1001, "GBPUSD", Decimal("1.2")), (3, 1002, "ABCDEFGHIJKL", Decimal("1"))]
    later = [(1, 1000, "EURUSD", Decimal("1.1")), (2, 1001, "GBPUSD", Decimal("1.25")), (4, 1003, None, None)]
    spark.createDataFrame(first, TICKS).write.mode("append").parquet(source)
    stream_ticks_to_table(read_tick_stream(spark, source), table, available_now=True).awaitTermination()
    assert sorted(r["event_id"] for r in table.read().collect()) == [1, 2]
    spark.createDataFrame(later, TICKS).write.mode("append").parquet(source)
    stream_ticks_to_table(read_tick_stream(spark, source), table, available_now=True).awaitTermination()
    assert sorted(r["event_id"] for r in table.read().collect()) == [1, 4]
    reasons = {(r["event_id"], r["reason"]) for r in table.quarantine().collect()}
    assert reasons == {(2, "conflicting_id"), (3, "pair_too_long")}


def test_tick_snapshot_remembers_rejected_ids(spark, scratch):
    from quote_engine.streaming.ticks import TickTable

    table = TickTable(spark, os.path.join(scratch, "table"))
    plain = TickTable(spark, os.path.join(scratch, "plain"))
    # Made-up batches: id 2 conflicts early and returns twice, id 3 conflicts only after it was in a snapshot.
    batches = [
        [(1, 1000, "EURUSD", Decimal("1.1")), (2, 1001, "GBPUSD", Decimal("1.2")), (None, 5, None, None)],
        [(2, 1001, "GBPUSD", Decimal("1.3")), (3, 1002, "USDJPY", None), (4, 1003, "ABCDEFGHIJKL", Decimal("1"))],
        [(2, 1001, "GBPUSD", Decimal("1.2")), (1, 1000, "EURUSD", Decimal("1.1")), (5, 1004, "AUDUSD", Decimal("2"))],
        [(3, 1002, "USDJPY", Decimal("150")), (2, 1001, "GBPUSD", Decimal("1.2"))],
        [(6, 1005, "NZDUSD", Decimal("3"))],
    ]
    for number, rows in enumerate(batches):
        for log in (table, plain):
            log.append_rows(spark.createDataFrame(rows, TICKS), number)
        table.compact()
        assert {tuple(r) for r in table.read().collect()} == {tuple(r) for r in plain.read().collect()}
        assert sorted(map(str, table.quarantine().collect())) == sorted(map(str, plain.quarantine().collect()))
    assert {r["event_id"] for r in table.read().collect()} == {None, 1, 5, 6}
    plan = table.read()._jdf.queryExecution().executedPlan().toString()
    logs = [line for line in plan.splitlines() if "FileScan" in line and "/table/log" in line]
    assert logs and all("> 3)" in line for line in logs), "only batches after the snapshot are scanned"
