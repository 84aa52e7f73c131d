"""The scheduled jobs: CSV reports and change-table refreshes, hourly or per minute.

One firing is a plain batch function of the tick table.  Schedules are not a
hand-written loop: ``schedule`` starts a streaming query on Spark's ``rate``
source with a processing-time trigger and runs the firing in ``foreachBatch``.
The first micro-batch fires at start, then one per interval.  A firing is known
by the query's id and its micro-batch number, which the checkpoint keeps across
restarts: a retried firing rewrites its own output and nothing else, and a query
with a fresh checkpoint adds to what earlier ones wrote.
"""

from __future__ import annotations

import json
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quote_engine.operators.report import rate_changes
from quote_engine.schemas import TABLE_RATE
from quote_engine.sources.keyed_table import KeyedTable
from quote_engine.sources.report_files import write_report_csv
from quote_engine.streaming.changes import record_checked_report

HOURLY = "1 hour"
EVERY_MINUTE = "1 minute"


def report_csv_firing(ticks: DataFrame, folder: str, firing: str, key_header: str = "ccy_couple") -> str:
    """Writes the rate change report of one firing as its own CSV file; returns its folder."""
    return write_report_csv(rate_changes(ticks), folder, firing, key_header)


def change_table_firing(
    ticks: DataFrame, table: KeyedTable, rejects_folder: str, version: int
) -> DataFrame:
    """Upserts the fitting report rows into ``table`` as ``version``; rows that do not fit go to rejects.

    The checked report (one row per pair, with ``ok`` and ``reason``) is
    written once under ``rejects_folder/checked`` and both outputs read it, so
    the report is not recomputed.  Returns the rows written.
    """
    checked = record_checked_report(rate_changes(ticks), f"{rejects_folder}/checked/v{version:020d}")
    fitting = checked.where("ok").select("ccy_couple", F.col("rate").cast(TABLE_RATE).alias("rate"), "change")
    checked.where(~F.col("ok")).drop("ok").write.mode("overwrite").parquet(f"{rejects_folder}/v{version:020d}")
    table.upsert(fitting, version)
    return fitting


def query_id(spark: SparkSession, checkpoint: str) -> str:
    """The id that a streaming query keeps in its checkpoint."""
    return json.loads(spark.read.text(f"{checkpoint}/metadata").first()["value"])["id"]


def schedule(
    spark: SparkSession, fire: Callable[[str, int], None], every: str, checkpoint: str
) -> StreamingQuery:
    """Runs ``fire(query_id, firing_number)`` at start and then every ``every`` (e.g. ``"1 hour"``)."""
    clock = spark.readStream.format("rate").option("rowsPerSecond", "1").load()

    def run(_batch: DataFrame, batch_id: int) -> None:
        fire(query_id(spark, checkpoint), batch_id)

    return (
        clock.writeStream.trigger(processingTime=every)
        .option("checkpointLocation", checkpoint)
        .foreachBatch(run)
        .start()
    )


def report_csv_job(
    spark: SparkSession,
    read_ticks: Callable[[], DataFrame],
    folder: str,
    checkpoint: str,
    *,
    every: str = HOURLY,
    key_header: str = "ccy_couple",
) -> StreamingQuery:
    """Hourly (``ccy_couple`` header) or per-minute (``currency_pair`` header) CSV reports, one file per firing."""

    def fire(query: str, number: int) -> None:
        report_csv_firing(read_ticks(), folder, f"{query}-{number:010d}", key_header)

    return schedule(spark, fire, every, checkpoint)


def change_table_job(
    spark: SparkSession,
    read_ticks: Callable[[], DataFrame],
    table: KeyedTable,
    rejects_folder: str,
    checkpoint: str,
    *,
    every: str = HOURLY,
) -> StreamingQuery:
    """Hourly or per-minute upserts of the report into the change table, each on top of the newest version."""

    def fire(query: str, number: int) -> None:
        change_table_firing(read_ticks(), table, rejects_folder, table.firing_version(query, number))

    return schedule(spark, fire, every, checkpoint)


def read_change_rejects(spark: SparkSession, rejects_folder: str, version: int) -> DataFrame:
    """Report rows that did not fit the change table at ``version``, with their reason."""
    return spark.read.parquet(f"{rejects_folder}/v{version:020d}")
