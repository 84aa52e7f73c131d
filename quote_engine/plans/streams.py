"""Streaming and scheduled jobs run to completion over a folder of tables.

Each function runs its job on the given tables and returns what the job
leaves behind.  Streams read the table as a file stream with
``availableNow``, so a run processes everything present and stops; the same
code with a processing-time trigger serves live data.  Outputs and
checkpoints go to a fresh folder under the session's ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from quote_engine.plans import jobs
from quote_engine.session import scratch_path
from quote_engine.sources.keyed_table import KeyedTable
from quote_engine.sources.report_files import read_report_csv
from quote_engine.sources.tables import read_changes, read_ticks, table_path
from quote_engine.sources.topics import read_topic_stream
from quote_engine.streaming.board import LiveBoard
from quote_engine.streaming.changes import ChangeTableStream, read_tick_stream
from quote_engine.streaming.ticks import TickTable, stream_ticks_to_table


#: The topic that change tables are published on.
RATE_TOPIC = "rate_changes_live"


def stream_source(path: str) -> str:
    """A file-stream source for a table: its folder, or a glob matching exactly a single-file table."""
    if os.path.isdir(path):
        return path
    return f"{path[:-1]}[{path[-1]}]"


def _report_csv(spark: SparkSession, data_dir: str, key_header: str) -> DataFrame:
    folder = scratch_path(spark, "report_csv")
    path = jobs.report_csv_firing(read_ticks(spark, data_dir), folder, "0", key_header)
    return read_report_csv(spark, path, key_header)


def hourly_report_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """One firing of the hourly CSV report (header ``ccy_couple,rate,change``), read back as text."""
    return _report_csv(spark, data_dir, "ccy_couple")


def minute_report_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """One firing of the per-minute CSV report for all pairs (header ``currency_pair,rate,change``), read back."""
    return _report_csv(spark, data_dir, "currency_pair")


def _change_table(spark: SparkSession, data_dir: str) -> DataFrame:
    root = scratch_path(spark, "change_table")
    table = KeyedTable(spark, os.path.join(root, "table"))
    table.initialize(read_changes(spark, data_dir), 0)
    jobs.change_table_firing(read_ticks(spark, data_dir), table, os.path.join(root, "rejects"), 1)
    return table.read()


def hourly_change_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The change table after one hourly upsert firing."""
    return _change_table(spark, data_dir)


def minute_change_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The change table after one per-minute upsert firing."""
    return _change_table(spark, data_dir)


def change_table_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows written by the last refresh of a change table fed by the tick table read as a stream."""
    job = ChangeTableStream(spark, scratch_path(spark, "change_table_stream"))
    ticks = read_tick_stream(spark, stream_source(table_path(data_dir, "quote_ticks")))
    job.start(ticks, read_changes(spark, data_dir), available_now=True).awaitTermination()
    return job.last_written()


def tick_table_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The tick table after appending the raw ticks read as a stream."""
    table = TickTable(spark, scratch_path(spark, "tick_table_stream"))
    ticks = read_tick_stream(spark, stream_source(table_path(data_dir, "quote_ticks")))
    stream_ticks_to_table(ticks, table, available_now=True).awaitTermination()
    return table.read()


def consume_rate_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decoded records after consuming the rate topic from its first offset."""
    board = LiveBoard(spark, scratch_path(spark, "consume_rate_messages"))
    topic = read_topic_stream(spark, stream_source(table_path(data_dir, "rate_messages")), topic=RATE_TOPIC)
    board.consume(topic, available_now=True).awaitTermination()
    return board.read_decoded()


def live_board(spark: SparkSession, data_dir: str) -> DataFrame:
    """The live board after streaming the whole rate topic through the consumer and the gate."""
    board = LiveBoard(spark, scratch_path(spark, "live_board"))
    source = stream_source(table_path(data_dir, "rate_messages"))
    board.consume(read_topic_stream(spark, source, topic=RATE_TOPIC), available_now=True).awaitTermination()
    board.gate(read_topic_stream(spark, source, topic=RATE_TOPIC), available_now=True).awaitTermination()
    return board.read_board()
