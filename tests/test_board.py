"""The board gate in batch and as a stream, whatever the batch split and across a restart."""

import datetime as dt
import json
import os
import random

from pyspark.sql import functions as F

from quote_engine.operators import messages
from quote_engine.schemas import MESSAGES
from quote_engine.sources.topics import read_topic_stream
from quote_engine.streaming.board import LiveBoard

# Made-up messages for the test: (offset, pair, rate, change).
GATE_CASES = [
    (0, "AAABBB", 1.10110, "0.100%"),
    (1, "CCCDDD", 3.00000, "0.000%"),
    (2, "AAABBB", 1.10110, "0.100%"),
    (3, "CCCDDD", 3.00001, "0.000%"),
    (4, "AAABBB", 1.10220, "0.200%"),
    (5, "AAABBB", 1.10110, "0.100%"),
]
START = dt.datetime(2025, 3, 11, 18, 0, tzinfo=dt.timezone.utc)


def topic_rows(cases, partition=0):
    rows = []
    for offset, pair, rate, change in cases:
        value = json.dumps({"ccy_couple": pair, "rate": rate, "change": change}).encode()
        ts = START + dt.timedelta(seconds=5 * offset)
        rows.append((pair.encode(), bytearray(value), "rate_changes_live", partition, offset, ts))
    return rows


def test_gate_accepts_first_and_changed(spark):
    decoded = messages.decode_messages(spark.createDataFrame(topic_rows(GATE_CASES), MESSAGES))
    accepted = sorted(r["offset"] for r in messages.change_gate(decoded).collect())
    assert accepted == [0, 1, 4, 5]
    board = messages.current_board(decoded).orderBy("position").collect()
    assert [(r["position"], r["offset"]) for r in board] == [(1, 1), (2, 5)]
    js = json.loads(messages.board_json(messages.current_board(decoded)).first()["board"])
    assert [o["ccy_couple"] for o in js] == ["CCCDDD", "AAABBB"]


def test_board_history_spans(spark):
    decoded = messages.decode_messages(spark.createDataFrame(topic_rows(GATE_CASES), MESSAGES))
    hist = {r["offset"]: r for r in messages.board_history(decoded).collect()}
    assert sorted(hist) == [0, 1, 4, 5]
    assert (hist[0]["seq"], hist[4]["seq"], hist[5]["seq"]) == (1, 2, 3)
    assert hist[4]["previous_change"] == "0.100%" and hist[0]["previous_change"] is None
    assert hist[0]["shown_to"] == hist[4]["shown_from"] and hist[5]["shown_to"] is None


def test_decode_reasons(spark):
    # Made-up malformed payloads.
    values = [b"", b"\xff\xfe", b"{oops", b"[1]", b'{"rate": 1}', b'{"ccy_couple": 5}', b'{"ccy_couple": "X", "rate": "1", "change": null}']
    rows = [(None, bytearray(v), "t", 0, i, START) for i, v in enumerate(values)] + [(None, None, "t", 0, 99, START)]
    df = spark.createDataFrame(rows, MESSAGES)
    rejects = {r["offset"]: r["reason"] for r in messages.message_rejects(df).collect()}
    assert rejects == {0: "empty", 99: "empty", 1: "not_utf8", 2: "not_json_object", 3: "not_json_object", 4: "no_pair", 5: "no_pair"}
    decoded = messages.decode_messages(df).collect()
    assert [(r["ccy_couple"], r["rate"], r["change"]) for r in decoded] == [("X", None, None)]


def _write_topic_files(spark, folder, cases, per_file):
    for i in range(0, len(cases), per_file):
        chunk = cases[i : i + per_file]
        spark.createDataFrame(topic_rows(chunk), MESSAGES).coalesce(1).write.mode("append").parquet(folder)


def test_streamed_board_matches_batch_across_restart(spark, scratch):
    topic = os.path.join(scratch, "topic")
    board = LiveBoard(spark, os.path.join(scratch, "board"))
    _write_topic_files(spark, topic, GATE_CASES[:3], 1)
    board.gate(read_topic_stream(spark, topic, max_files_per_trigger=1), available_now=True).awaitTermination()
    # A restart from the checkpoint picks up only the files that arrived since.
    _write_topic_files(spark, topic, GATE_CASES[3:], 2)
    board.gate(read_topic_stream(spark, topic, max_files_per_trigger=1), available_now=True).awaitTermination()
    got = board.read_board().orderBy("position").collect()
    assert [(r["position"], r["ccy_couple"], r["offset"]) for r in got] == [(1, "CCCDDD", 1), (2, "AAABBB", 5)]


def test_consumer_splits_decoded_and_rejects(spark, scratch):
    topic = os.path.join(scratch, "topic")
    cases = GATE_CASES + [(6, "AAABBB", 1.0, None)]
    _write_topic_files(spark, topic, cases, 2)
    bad = [(None, bytearray(b"{oops"), "rate_changes_live", 0, 7, START)]
    spark.createDataFrame(bad, MESSAGES).write.mode("append").parquet(topic)
    board = LiveBoard(spark, os.path.join(scratch, "board"))
    board.consume(read_topic_stream(spark, topic, max_files_per_trigger=1), available_now=True).awaitTermination()
    assert sorted(r["offset"] for r in board.read_decoded().collect()) == list(range(7))
    assert [(r["offset"], r["reason"]) for r in board.read_rejects().collect()] == [(7, "not_json_object")]


def test_encode_round_trip(spark):
    table = spark.createDataFrame(
        [("AAABBB", "1.10110", "0.100%"), ("TINYXX", "0.00001", "-0.034%")], "ccy_couple string, rate string, change string"
    ).select("ccy_couple", F.col("rate").cast("decimal(10,5)").alias("rate"), "change")
    msgs = messages.encode_messages(table).collect()
    parsed = {bytes(m["key"]).decode(): json.loads(bytes(m["value"])) for m in msgs}
    assert parsed["AAABBB"] == {"ccy_couple": "AAABBB", "rate": 1.1011, "change": "0.100%"}
    assert parsed["TINYXX"]["rate"] == 1e-05


def test_text_after_the_object_is_rejected(spark):
    # Made-up payloads with something behind the object.
    good = '{"ccy_couple": "A", "rate": 1, "change": "x"}'
    values = [good, good + " ", good + " junk", good + good, good + "]", good + "}", good + "," + good]
    rows = [(None, bytearray(value.encode()), "t", 0, n, START) for n, value in enumerate(values)]
    rejects = messages.message_rejects(spark.createDataFrame(rows, MESSAGES)).collect()
    assert {row["offset"]: row["reason"] for row in rejects} == {n: "not_json_object" for n in range(2, 7)}


def test_board_of_late_messages_in_random_batches(spark, scratch):
    rng = random.Random(5)
    for trial in range(2):
        cases = [(n, rng.choice(["AAABBB", "CCCDDD"]), 1.0, rng.choice(["a", "a", "b"])) for n in range(24)]
        whole = messages.current_board(messages.decode_messages(spark.createDataFrame(topic_rows(cases), MESSAGES)))
        rng.shuffle(cases)
        topic = os.path.join(scratch, f"topic{trial}")
        board = LiveBoard(spark, os.path.join(scratch, f"board{trial}"))
        for part in (cases[:15], cases[15:]):
            _write_topic_files(spark, topic, part, 5)
            board.gate(read_topic_stream(spark, topic, max_files_per_trigger=1), available_now=True).awaitTermination()
        assert sorted(map(tuple, board.read_board().collect())) == sorted(map(tuple, whole.collect()))
