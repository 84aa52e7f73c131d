"""Properties: results ignore input order and partitioning; the gate equals a sequential fold."""

import datetime as dt
import json
import os
import random

from pyspark.sql import functions as F

from quote_engine.operators import messages, report
from quote_engine.schemas import MESSAGES, TICKS


def test_report_ignores_order_and_partitioning(spark, data_root):
    ticks = spark.read.schema(TICKS).parquet(os.path.join(data_root, "odd", "quote_ticks.parquet"))
    base = {tuple(r) for r in report.rate_changes(ticks, how="left").collect()}
    shuffled = ticks.orderBy(F.rand(seed=3)).repartition(5)
    doubled = shuffled.unionByName(ticks.sample(fraction=0.3, seed=5))  # repeated rows must not matter
    assert {tuple(r) for r in report.rate_changes(shuffled, how="left").collect()} == base
    assert {tuple(r) for r in report.rate_changes(doubled, how="left").collect()} == base


def sequential_gate(rows):
    """The board gate as a plain loop over messages in (timestamp, partition, offset) order."""
    last_change, accepted = {}, []
    for ts, part, off, pair, rate, change in sorted(rows, key=lambda r: (r[0], r[1], r[2])):
        if pair not in last_change or last_change[pair] != change:
            accepted.append((part, off))
        last_change[pair] = change
    return sorted(accepted)


def test_gate_equals_sequential_fold(spark):
    rnd = random.Random(17)
    start = dt.datetime(2025, 3, 11, 18, 0, tzinfo=dt.timezone.utc)
    rows, offsets = [], {0: 0, 1: 0, 2: 0}
    for _ in range(600):
        part = rnd.randint(0, 2)
        off = offsets[part]
        offsets[part] += 1
        # Made-up messages: a few pairs, a few change texts, NULLs and timestamp ties.
        ts = start + dt.timedelta(milliseconds=rnd.randint(0, 400) * 5)
        pair = rnd.choice(["AAABBB", "CCCDDD", "EEEFFF"])
        change = rnd.choice(["0.100%", "0.200%", None])
        rows.append((ts, part, off, pair, rnd.choice([1.0, 1.5]), change))
    topic = spark.createDataFrame(
        [
            (p.encode(), bytearray(json.dumps({"ccy_couple": p, "rate": r, "change": c}).encode()), "t", part, off, ts)
            for ts, part, off, p, r, c in rows
        ],
        MESSAGES,
    )
    decoded = messages.decode_messages(topic)
    got = sorted((r["partition"], r["offset"]) for r in messages.change_gate(decoded).collect())
    assert got == sequential_gate(rows)


def test_streamed_board_equals_batch_board_under_disorder(spark, scratch):
    from quote_engine.sources.topics import read_topic_stream
    from quote_engine.streaming.board import LiveBoard

    rnd = random.Random(23)
    start = dt.datetime(2025, 3, 11, 18, 0, tzinfo=dt.timezone.utc)
    rows = []
    for part in range(2):
        for off in range(150):
            # Made-up messages whose timestamps run up to a second out of order within a partition.
            ts = start + dt.timedelta(milliseconds=off * 200 + rnd.randint(-1000, 1000))
            pair = rnd.choice(["AAABBB", "CCCDDD"])
            change = rnd.choice(["0.100%", "0.200%", "0.300%"])
            value = json.dumps({"ccy_couple": pair, "rate": 1.0, "change": change}).encode()
            rows.append((pair.encode(), bytearray(value), "t", part, off, ts))
    topic = os.path.join(scratch, "topic")
    for i in range(0, 150, 25):  # arrival order: offsets in chunks, each chunk a file
        chunk = [r for r in rows if i <= r[4] < i + 25]
        spark.createDataFrame(chunk, MESSAGES).coalesce(1).write.mode("append").parquet(topic)
    board = LiveBoard(spark, os.path.join(scratch, "board"))
    board.gate(read_topic_stream(spark, topic, max_files_per_trigger=1), available_now=True).awaitTermination()
    streamed = [tuple(r) for r in board.read_board().orderBy("position").collect()]
    batch = messages.current_board(messages.decode_messages(spark.createDataFrame(rows, MESSAGES)))
    assert streamed == [tuple(r) for r in batch.orderBy("position").collect()]
