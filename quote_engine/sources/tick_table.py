"""Writing the typed tick table in a layout that time filters can prune."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DateType, StructField, StructType

from quote_engine.operators.mending import mend_pairs, settle_mended
from quote_engine.operators.quality import create_tick_table, tick_constraint_violations
from quote_engine.operators.sequence import task_count
from quote_engine.schemas import TICKS
from quote_engine.session import stored
from quote_engine.sources.tick_files import parse_tick_lines, split_parsed_lines


def write_tick_table(ticks: DataFrame, path: str, quarantine: str, *, files: int | None = None) -> None:
    """Writes the accepted ticks to ``path`` and the rows kept out, with their reason, to ``quarantine``.

    Accepted rows are one per id whose rows all agree, with pairs of at most
    ten characters.  The table is partitioned by UTC date and range-partitioned
    by event time, so each file covers a narrow time range: the report's time
    windows then prune whole partitions and Parquet row groups.  ``files``
    sets the number of time ranges (default: the shuffle partition count).
    """
    write_ranged(create_tick_table(ticks), path, files)
    tick_constraint_violations(ticks).write.mode("overwrite").parquet(quarantine)


def write_ranged(accepted: DataFrame, path: str, files: int | None = None) -> None:
    """Writes typed ticks by UTC date and time range; times beyond the calendar share the folder of those without one."""
    on_calendar = F.col("event_time").between(F.lit(-62_135_596_800_000), F.lit(253_402_300_799_999))
    date = F.when(on_calendar, F.to_date(F.timestamp_millis("event_time")))
    accepted = accepted.withColumn("event_date", date)
    ranged = accepted.repartitionByRange(files, "event_time") if files else accepted.repartitionByRange("event_time")
    ranged.sortWithinPartitions("event_time").write.mode("overwrite").partitionBy("event_date").parquet(path)


def load_tick_table(lines: DataFrame, path: str, quarantine: str, conflicts: str) -> None:
    """Loads raw CSV lines into a tick table at ``path``.

    Rejected lines go to ``quarantine`` with their reason, and the ids whose lines disagree to ``conflicts``.  The lines
    are parsed once, for all three outputs.
    """
    ticks, rejects = split_parsed_lines(stored(parse_tick_lines(lines), "parsed_lines"))
    write_ranged(ticks, path)
    rejects.write.mode("overwrite").parquet(quarantine)
    clashing = rejects.sparkSession.read.schema(rejects.schema).parquet(quarantine).where("reason = 'conflicting_id'")
    event_id = F.regexp_extract("line", r'^"?(-?[0-9]+)', 1).cast("bigint").alias("event_id")
    clashing.select(event_id).distinct().write.mode("overwrite").parquet(conflicts)


def build_tick_history(ticks: DataFrame, lines: DataFrame, path: str, quarantine: str) -> None:
    """Merges tick rows and raw CSV lines into one tick table at ``path``, with misspelled pair codes mended.

    Rows and lines kept out go to ``quarantine`` with their reason; rows of ``ticks`` have no file name, number or line there.
    """
    parsed = stored(parse_tick_lines(lines, any_pair=True), "parsed_lines")
    loaded = parsed.where(F.col("reason").isNull()).drop("reason")
    rows = ticks.unionByName(loaded, allowMissingColumns=True)
    settled = stored(settle_mended(mend_pairs(rows), task_count(rows)), "settled_ticks")
    write_ranged(settled.where(F.col("reason").isNull()).select(*TICKS.fieldNames(), "mended"), path)
    kept_out = settled.where(F.col("reason").isNotNull()).drop("mended")
    unreadable = parsed.where(F.col("reason").isNotNull())
    kept_out.unionByName(unreadable).write.mode("overwrite").parquet(quarantine)


def read_tick_table(spark, path: str, *, with_mended: bool = False) -> DataFrame:
    """Reads a tick table (the date partition column is dropped).

    Tables of ``build_tick_history`` also tell, with ``with_mended``, which pairs were mended.
    """
    fields = TICKS.fields + [StructField("mended", BooleanType())] * with_mended
    table = spark.read.schema(StructType([*fields, StructField("event_date", DateType())])).parquet(path)
    return table.select(*(field.name for field in fields))
