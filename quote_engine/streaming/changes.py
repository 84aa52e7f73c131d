"""Keeping the change table current from a live tick stream.

The report over all ticks received so far needs, per pair, only mergeable
maxima, so it runs as an ordinary streaming ``groupBy`` whose state is one
row per pair and cutoff date, never the ticks:

* ``seen``: the newest event time of the group's rows, valid or not;
* ``current``: the newest valid tick, as ``max(struct(time, id, rate))``;
* ``base``: the newest valid tick inside its date's cutoff window.

A pair's newest valid tick inside the activity horizon is its newest valid
tick overall, provided that one is recent enough, so the horizon test moves
after the aggregate.  Each firing then resolves the anchor (the maximum of
``seen``, NULL pairs included) and the cutoff in ``foreachBatch``, builds the
report and upserts it.  Maxima merge in any order, so late, repeated and
reordered ticks need no watermark, and any batch split gives the same report.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quote_engine.functions.numeric import format_change, percent_change, round_rate
from quote_engine.functions.time import (
    NEW_YORK,
    local_clock_millis,
    local_date,
    near_clock,
)
from quote_engine.operators.report import conform_changes
from quote_engine.operators.ticks import HORIZON_MS, TOLERANCE_MS, default_cutoff, is_valid, tick_record
from quote_engine.schemas import TABLE_RATE, TICKS
from quote_engine.sources.keyed_table import KeyedTable, upsert_rows


#: How long a day of ticks stays in the stream's state.  A report reads ticks at most
#: 32 hours before its anchor (the base window ends at 17:00 on the previous local date).
RETENTION = "3 days"
RETENTION_MS = 3 * 86_400_000


def tick_summary(
    ticks: DataFrame, *, tz: str = NEW_YORK, tolerance_ms: int = TOLERANCE_MS, retention: str | None = None
) -> DataFrame:
    """Per ``(currency_pair, day, window_date)``: ``seen``, ``current`` and ``base``; works on batch and stream.

    ``day`` is the tick's UTC day window and ``window_date`` the cutoff date
    whose window holds the tick (NULL for most ticks).  With ``retention`` an
    event-time watermark lets a stream drop days older than that, which no
    report can read.  Only ticks within ``tolerance_ms`` before a UTC time of
    day at which a cutoff can fall go through the exact time-zone conversion.
    """
    day = local_date("event_time", tz)
    cutoff = local_clock_millis(day, tz=tz)
    exact = F.col("event_time").between(cutoff - F.lit(tolerance_ms), cutoff)
    # The date is computed in one projection, nested under the cheap guard, so no
    # common-subexpression hoisting runs the zone conversion on every row.
    window_date = F.when(near_clock("event_time", tolerance_ms, tz=tz) & is_valid(), F.when(exact, day))
    staged = ticks.where(F.col("event_time").isNotNull()).select(
        "currency_pair",
        "event_id",
        "event_time",
        "rate",
        window_date.alias("window_date"),
        F.timestamp_millis("event_time").alias("event_ts"),
    )
    if retention:
        staged = staged.withWatermark("event_ts", retention)
    return staged.groupBy("currency_pair", F.window("event_ts", "1 day").alias("day"), "window_date").agg(
        F.max("event_time").alias("seen"),
        F.max(F.when(is_valid(), tick_record())).alias("current"),
        F.max(F.when(F.col("window_date").isNotNull(), tick_record())).alias("base"),
    )


def report_from_summary(
    summary: DataFrame,
    *,
    tz: str = NEW_YORK,
    horizon_ms: int = HORIZON_MS,
    cutoff: int | None = None,
    anchor: int | None = None,
) -> DataFrame:
    """The rate change report from a tick summary (one row per pair and window date).

    ``cutoff`` must be a 17:00 cutoff in ``tz``; by default it is the one on
    the local date before the anchor's.
    """
    spark = summary.sparkSession
    if anchor is None:
        row = summary.agg(F.max("seen").alias("a")).first()
        anchor = None if row is None else row["a"]
    if anchor is None:
        return spark.createDataFrame([], "ccy_couple string, rate decimal(16,5), change string")
    if cutoff is None:
        cutoff = default_cutoff(spark, anchor, tz)
    per_pair = summary.where(F.col("currency_pair").isNotNull()).groupBy("currency_pair").agg(
        F.max("current").alias("current"),
        F.max(F.when(F.col("window_date") == local_date(F.lit(cutoff), tz), F.col("base"))).alias("base"),
    )
    reported = per_pair.where(
        (F.col("current.event_time") >= F.lit(anchor - horizon_ms)) & F.col("base").isNotNull()
    )
    return reported.select(
        F.col("currency_pair").alias("ccy_couple"),
        round_rate("current.rate").alias("rate"),
        format_change(percent_change("current.rate", "base.rate")).alias("change"),
    )


def record_checked_report(report: DataFrame, path: str) -> DataFrame:
    """Writes the report with its fit check (pairs of 1 to 10 characters) to ``path`` and reads it back.

    The firing's outputs then read these few rows instead of recomputing the
    report, and the folder keeps a record of what each firing saw.
    """
    conform_changes(report, min_pair_chars=1).write.mode("overwrite").parquet(path)
    return report.sparkSession.read.parquet(path)


SUMMARY_KEY = ["currency_pair", "day", "window_date"]


class ChangeTableStream:
    """One change-table stream: the table, its summary, rejects, each firing's written rows and the checkpoint.

    The streaming aggregate runs in update mode with a watermark, so Spark
    keeps state only for recent days and emits only the groups a micro-batch
    changed.  Each firing merges those into a summary table (bounded by pairs
    times retained days), drops days older than the retention, and builds the
    report from it.  Summary values are maxima, so merging is order-free.

    With an explicit ``cutoff``, however old, its base ticks are kept as well.
    They may arrive at any time, so the streaming state then keeps all days.
    """

    def __init__(self, spark: SparkSession, root: str, *, cutoff: int | None = None, retention: str = RETENTION,
                 retention_ms: int = RETENTION_MS):
        self.spark = spark
        self.root = root
        self.cutoff = cutoff
        self.retention = retention
        self.retention_ms = retention_ms
        self.table = KeyedTable(spark, os.path.join(root, "table"))
        self.rejects = os.path.join(root, "rejects")
        self.checked = os.path.join(root, "checked")
        self.summaries = os.path.join(root, "summaries")
        self.written = os.path.join(root, "written")
        self.checkpoint = os.path.join(root, "checkpoint")

    def firing(self, changed: DataFrame, batch_id: int) -> None:
        """One refresh: merge changed groups, report, rejects out, fitting rows upserted as ``batch_id + 1``."""
        version = batch_id + 1
        # The changed groups are written once, so the stateful batch runs once.
        staged = os.path.join(self.root, "changed", f"v{version:020d}")
        changed.write.mode("overwrite").parquet(staged)
        changed = self.spark.read.parquet(staged)
        if changed.isEmpty():
            # A batch that only moved the watermark changes no group, so the report is unchanged.
            return
        store = KeyedTable(self.spark, self.summaries, key=SUMMARY_KEY, schema=changed.schema)
        merged = upsert_rows(store.read(before=version), changed, SUMMARY_KEY)
        row = merged.agg(F.max("seen").alias("a")).first()
        anchor = None if row is None else row["a"]
        if anchor is not None:
            recent = F.col("day.end") >= F.timestamp_millis(F.lit(anchor - self.retention_ms))
            if self.cutoff is not None:
                recent |= F.coalesce(F.col("window_date") == local_date(F.lit(self.cutoff)), F.lit(False))
            merged = merged.where(recent)
        store.write_version(merged, version)
        summary = store.read()
        report = report_from_summary(summary, cutoff=self.cutoff, anchor=anchor)
        checked = record_checked_report(report, f"{self.checked}/v{version:020d}")
        fitting = checked.where("ok").select("ccy_couple", F.col("rate").cast(TABLE_RATE).alias("rate"), "change")
        checked.where(~F.col("ok")).drop("ok").write.mode("overwrite").parquet(f"{self.rejects}/v{version:020d}")
        fitting.write.mode("overwrite").parquet(f"{self.written}/v{version:020d}")
        self.table.upsert(fitting, version)

    def start(
        self, ticks: DataFrame, start_table: DataFrame | None = None, *, every: str | None = "1 minute",
        available_now: bool = False,
    ) -> StreamingQuery:
        """Starts the refresh stream over ``ticks`` (a streaming DataFrame with the tick schema)."""
        if start_table is not None:
            self.table.initialize(start_table, 0)
        writer = (
            tick_summary(ticks, retention=self.retention if self.cutoff is None else None)
            .writeStream.outputMode("update")
            .option("checkpointLocation", self.checkpoint)
            .foreachBatch(self.firing)
        )
        if available_now:
            writer = writer.trigger(availableNow=True)
        elif every:
            writer = writer.trigger(processingTime=every)
        return writer.start()

    def read_summary(self) -> DataFrame | None:
        """The newest per-pair, per-day summary the stream keeps, or ``None`` before the first firing."""
        schema = tick_summary(self.spark.createDataFrame([], TICKS)).schema
        store = KeyedTable(self.spark, self.summaries, key=SUMMARY_KEY, schema=schema)
        return None if store.committed_version() is None else store.read()

    def last_written(self) -> DataFrame:
        """The rows written by the newest firing."""
        version = self.table.committed_version()
        schema = "ccy_couple string, rate decimal(10,5), change string"
        if not version:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(f"{self.written}/v{version:020d}")


def read_tick_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Ticks arriving as Parquet files under ``source`` (a folder or glob), with the fixed tick schema."""
    reader = spark.readStream.schema(TICKS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(source)
