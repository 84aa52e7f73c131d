"""Appending ticks to the tick table from a stream of rows or a folder of CSV files.

An id is accepted only while all of its rows agree, and a conflicting copy
may arrive many batches later, so acceptance cannot be decided batch by
batch.  Each micro-batch is therefore appended to the table's log, in a
folder named by its batch id (a retried batch rewrites only its own folder),
and the table is the log resolved by id: distinct rows, ids with one version,
pair codes of at most ten characters.  Resolving is one ``groupBy`` on the
id, which has no hot keys.  ``compact`` writes a snapshot of the resolved log,
with the rows that were kept out, so that later reads only resolve the ids of
newer batches and a late copy of a conflicting id still stays out.
"""

from __future__ import annotations

import os
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import BooleanType, LongType, StructField, StructType

from quote_engine.operators.quality import create_tick_table, tick_constraint_violations
from quote_engine.schemas import TICKS
from quote_engine.sources import markers, tick_files

_REJECTS_SCHEMA = "file_name string, line_no int, line string, reason string"
_LOG_SCHEMA = StructType([*TICKS.fields, StructField("batch", LongType())])
_SNAPSHOT_SCHEMA = StructType([*TICKS.fields, StructField("accepted", BooleanType())])


def _of_ids(rows: DataFrame, new: DataFrame, how: str) -> DataFrame:
    """The rows whose id is among those of the new rows (``left_semi``) or not (``left_anti``)."""
    ids = new.select(F.col("event_id").alias("new_id")).distinct()
    return rows.join(ids, F.col("event_id").eqNullSafe(F.col("new_id")), how).select(*TICKS.fieldNames())


def _accepted(known: DataFrame, new: DataFrame) -> DataFrame:
    """The table after new rows joined a snapshot: only ids that arrived again are resolved anew."""
    again = create_tick_table(_of_ids(known, new, "left_semi").unionByName(new), source=new)
    return _of_ids(known.where("accepted"), new, "left_anti").unionByName(again)


def _kept_out(known: DataFrame, new: DataFrame) -> DataFrame:
    """Rows kept out, with reasons, after new rows joined a snapshot."""
    before = known.where(~F.col("accepted")).select(*TICKS.fieldNames())
    again = _of_ids(known.where("accepted"), new, "left_semi")
    return tick_constraint_violations(before.unionByName(again).unionByName(new), source=before.unionByName(new))


class TickTable:
    """The tick table as a log of micro-batches under ``root``, with quarantine outputs."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self.log = os.path.join(root, "log")
        self.rejects = os.path.join(root, "rejects")
        self.checkpoint = os.path.join(root, "checkpoint")
        self.snapshots = os.path.join(root, "snapshots")
        self.commits = os.path.join(root, "snapshot_commits")

    def _batch(self, folder: str, batch_id: int) -> str:
        return os.path.join(folder, f"batch={batch_id:020d}")

    def raw(self, after: int = -1) -> DataFrame:
        """Every row appended so far, repeats included; with ``after``, only those of later batches."""
        try:
            log = self.spark.read.schema(_LOG_SCHEMA).option("basePath", self.log).parquet(self.log)
        except AnalysisException:
            return self.spark.createDataFrame([], TICKS)
        return log.where(F.col("batch") > after).select(*TICKS.fieldNames())

    def _snapshot(self) -> tuple[DataFrame, int] | None:
        """The newest snapshot's distinct rows, accepted or not, and the last batch in it."""
        commits = markers.names(self.spark, self.commits)
        if not commits:
            return None
        rows = self.spark.read.schema(_SNAPSHOT_SCHEMA).parquet(os.path.join(self.snapshots, commits[-1]))
        return rows, int(commits[-1].split("-")[0])

    def read(self) -> DataFrame:
        """The tick table: one row per accepted id."""
        snapshot = self._snapshot()
        if snapshot is None:
            return create_tick_table(self.raw())
        return _accepted(snapshot[0], self.raw(snapshot[1]))

    def quarantine(self) -> DataFrame:
        """Distinct appended rows kept out of the table, with the reason."""
        snapshot = self._snapshot()
        if snapshot is None:
            return tick_constraint_violations(self.raw())
        return _kept_out(snapshot[0], self.raw(snapshot[1]))

    def compact(self) -> None:
        """Writes a snapshot of all batches but the newest, which may still be under way.

        Only batches since the last snapshot are resolved.  Each snapshot gets its own folder and counts once its commit
        file exists, so readers never meet half of one.
        """
        batches = [int(name.split("=")[1]) for name in markers.names(self.spark, self.log) if name.startswith("batch=")]
        snapshot = self._snapshot()
        after = snapshot[1] if snapshot else -1
        if len(batches) < 2 or batches[-2] <= after:
            return
        log = self.spark.read.schema(_LOG_SCHEMA).option("basePath", self.log).parquet(self.log)
        new = log.where(F.col("batch").between(after + 1, batches[-2])).select(*TICKS.fieldNames())
        if snapshot:
            accepted, kept_out = _accepted(snapshot[0], new), _kept_out(snapshot[0], new)
        else:
            accepted, kept_out = create_tick_table(new), tick_constraint_violations(new)
        rows = accepted.withColumn("accepted", F.lit(True)).unionByName(
            kept_out.drop("reason").distinct().withColumn("accepted", F.lit(False))
        )
        name = f"{batches[-2]:020d}-{uuid.uuid4().hex}"
        rows.write.partitionBy("accepted").parquet(os.path.join(self.snapshots, name))
        markers.add_marker(self.spark, os.path.join(self.commits, name))

    def file_rejects(self) -> DataFrame:
        """CSV lines that could not be loaded, with file name, line number and reason."""
        try:
            return self.spark.read.schema(_REJECTS_SCHEMA).option("basePath", self.rejects).parquet(self.rejects)
        except AnalysisException:
            return self.spark.createDataFrame([], _REJECTS_SCHEMA)

    def append_rows(self, batch: DataFrame, batch_id: int) -> None:
        """Appends one micro-batch of raw tick rows."""
        batch.select(*TICKS.fieldNames()).write.mode("overwrite").parquet(self._batch(self.log, batch_id))

    def append_lines(self, lines: DataFrame, batch_id: int) -> None:
        """Parses one micro-batch of CSV lines; loadable rows go to the log, the rest to rejects.

        A file always arrives whole in one batch, so header skipping and line
        numbers are per file; conflicts between lines are settled over the
        whole log by ``read``.
        """
        parsed = tick_files.parse_tick_lines(lines)
        staged = os.path.join(self.root, "staged", f"batch={batch_id:020d}")
        parsed.write.mode("overwrite").parquet(staged)
        parsed = self.spark.read.parquet(staged)
        parsed.where(F.col("reason").isNull()).select(*TICKS.fieldNames()).write.mode("overwrite").parquet(
            self._batch(self.log, batch_id)
        )
        parsed.where(F.col("reason").isNotNull()).select(*tick_files.REJECT_COLUMNS).write.mode("overwrite").parquet(
            self._batch(self.rejects, batch_id)
        )

    def conflicting_ids(self) -> DataFrame:
        """Ids rejected because their loadable rows differ."""
        return self.quarantine().where(F.col("reason") == "conflicting_id").select("event_id").distinct()


def _start(writer, available_now: bool, every: str | None) -> StreamingQuery:
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif every:
        writer = writer.trigger(processingTime=every)
    return writer.start()


def stream_ticks_to_table(
    ticks: DataFrame, table: TickTable, *, available_now: bool = False, every: str | None = None
) -> StreamingQuery:
    """Appends a stream of raw tick rows to ``table``."""
    writer = ticks.writeStream.option("checkpointLocation", table.checkpoint).foreachBatch(table.append_rows)
    return _start(writer, available_now, every)


def stream_files_to_table(
    spark: SparkSession,
    folder: str,
    table: TickTable,
    *,
    max_files_per_trigger: int | None = None,
    available_now: bool = False,
    every: str | None = None,
) -> StreamingQuery:
    """Watches ``folder`` for tick CSV files and loads each new file into ``table`` once."""

    def append(splits: DataFrame, batch_id: int) -> None:
        table.append_lines(tick_files.file_lines(splits), batch_id)

    splits = tick_files.stream_tick_files(spark, folder, max_files_per_trigger)
    writer = splits.writeStream.option("checkpointLocation", table.checkpoint).foreachBatch(append)
    return _start(writer, available_now, every)

