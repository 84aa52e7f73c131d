"""Parsing tick CSV lines, and the file stream giving the same table as a batch load."""

import os
from decimal import Decimal

from quote_engine.schemas import CSV_LINES
from quote_engine.sources import tick_files
from quote_engine.streaming.ticks import TickTable, stream_files_to_table

# Made-up CSV lines for the test, one file per name; line 1 is always a header.
LINES = [
    ("a.csv", 1, "﻿event_id,event_time,ccy_couple,rate"),
    ("a.csv", 2, '1,1000,"EURUSD",1.080650000000000'),
    ("a.csv", 3, "2,1001,GBPUSD,1.262300000000000\r"),
    ("a.csv", 4, ""),
    ("a.csv", 5, "3,1002,USDJPY"),
    ("a.csv", 6, "4,1003,USDJPY,N/A"),
    ("a.csv", 7, "5,2024-02-20,USDJPY,1.0"),
    ("a.csv", 8, "6,1004,USDJPY,1,5"),
    ("a.csv", 9, "7,1005,USDJPY.SPOT.VX4,1.0"),
    ("a.csv", 10, "8,1006, usdjpy,-0.000000000050000"),
    ("a.csv", 11, "1,1000,EURUSD,1.08065"),
    ("b.csv", 1, "event_id,event_time,currency_pair,rate"),
    ("b.csv", 2, "9,1007,AUDUSD,0.65491"),
    ("b.csv", 3, "9,1007,AUDUSD,0.65492"),
    ("b.csv", 4, "10,1008,NZDUSD,0.61616,extra"),
]


def test_parse_rules(spark):
    lines = spark.createDataFrame(LINES, CSV_LINES)
    loaded, rejects = tick_files.load_tick_lines(lines)
    got = {r["event_id"]: (r["event_time"], r["currency_pair"], r["rate"]) for r in loaded.collect()}
    assert got == {
        1: (1000, "EURUSD", Decimal("1.0806500000")),
        2: (1001, "GBPUSD", Decimal("1.2623000000")),
        8: (1006, " usdjpy", Decimal("-0.0000000001")),
    }
    reasons = {(r["file_name"], r["line_no"]): r["reason"] for r in rejects.collect()}
    assert reasons == {
        ("a.csv", 4): "blank",
        ("a.csv", 5): "field_count",
        ("a.csv", 6): "bad_rate",
        ("a.csv", 7): "bad_event_time",
        ("a.csv", 8): "field_count",
        ("a.csv", 9): "bad_pair",
        ("b.csv", 2): "conflicting_id",
        ("b.csv", 3): "conflicting_id",
        ("b.csv", 4): "field_count",
    }


def _write_files(folder, lines):
    files = {}
    for name, _, line in sorted(lines, key=lambda r: (r[0], r[1])):
        files.setdefault(name, []).append(line)
    for name, body in files.items():
        with open(os.path.join(folder, name), "w", encoding="utf-8", newline="") as fh:
            fh.write("\n".join(body) + "\n")


def test_file_stream_matches_batch_load(spark, scratch):
    inbound = os.path.join(scratch, "inbound")
    os.makedirs(inbound)
    _write_files(inbound, [r for r in LINES if r[0] == "a.csv"])
    table = TickTable(spark, os.path.join(scratch, "table"))
    stream_files_to_table(spark, inbound, table, available_now=True).awaitTermination()
    _write_files(inbound, [r for r in LINES if r[0] == "b.csv"])
    stream_files_to_table(spark, inbound, table, available_now=True).awaitTermination()
    batch, _ = tick_files.load_tick_lines(spark.createDataFrame(LINES, CSV_LINES))
    assert {tuple(r) for r in table.read().collect()} == {tuple(r) for r in batch.collect()}
    assert {r["line_no"] for r in table.file_rejects().collect()} >= {4, 5, 6, 7, 8, 9}
    assert {r["event_id"] for r in table.conflicting_ids().collect()} == {9}


def test_load_ticks_csv_from_folder(spark, scratch):
    folder = os.path.join(scratch, "csv")
    os.makedirs(folder)
    _write_files(folder, LINES)
    loaded, rejects = tick_files.load_ticks_csv(spark, folder)
    batch, _ = tick_files.load_tick_lines(spark.createDataFrame(LINES, CSV_LINES))
    assert {tuple(r) for r in loaded.collect()} == {tuple(r) for r in batch.collect()}
    assert rejects.count() == 9


def test_blocks_of_one_file_keep_their_line_numbers(spark, scratch):
    # Made-up lines of uneven length, blank ones included; small blocks make several tasks share each file.
    bodies = {
        "long.csv": ["x" * (i * 37 % 90) for i in range(400)],
        "short.csv": ["", "one", "two\r", ""],
        "wide.csv": ["header", "y" * 5000, "end"],
    }
    for name, body in bodies.items():
        with open(os.path.join(scratch, name), "w", encoding="utf-8", newline="") as fh:
            fh.write("\n".join(body) + "\n")
    before = {key: spark.conf.get(key) for key in ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")}
    try:
        spark.conf.set("spark.sql.files.maxPartitionBytes", "700")
        spark.conf.set("spark.sql.files.openCostInBytes", "1")
        scan = spark.read.text(scratch, lineSep="\n")
        assert scan.rdd.getNumPartitions() > 10
        rows = tick_files.read_tick_files(spark, scratch).collect()
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
    got = {(os.path.basename(r["file_name"]), r["line_no"]): r["line"] for r in rows}
    assert len(got) == len(rows)
    assert got == {(name, i): line for name, body in bodies.items() for i, line in enumerate(body, 1)}
