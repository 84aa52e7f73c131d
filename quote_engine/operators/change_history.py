"""What the change table held over time: value spans per pair, and a log of what each refresh did.

Between two ticks a refresh repeats the last report and changes nothing.  Only
the firings right after a tick are therefore worked out, so the cost follows the
ticks, not the number of firings times the number of pairs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quote_engine.functions.time import NEW_YORK, local_clock_millis, local_date
from quote_engine.operators.history import HOUR_MS, firing_windows, replay_changes, replay_details
from quote_engine.operators.report import conform_changes
from quote_engine.schemas import TABLE_RATE

MINUTE_MS = 60_000


def firings_after_ticks(ticks: DataFrame, *, step: int = MINUTE_MS, tz: str = NEW_YORK) -> DataFrame:
    """``fire_time``, ``anchor`` and ``cutoff`` of each firing that has ticks since the one before it.

    Such a firing's anchor is the newest event time of its own interval.
    """
    slot = (F.ceil(F.col("event_time") / F.lit(step)) * F.lit(step)).cast("bigint")
    timed = ticks.where(F.col("event_time").isNotNull()).groupBy(slot.alias("fire_time"))
    fires = timed.agg(F.max("event_time").alias("anchor"))
    return fires.withColumn("cutoff", local_clock_millis(F.date_sub(local_date("anchor", tz), 1), tz=tz))


def fitting_changes(reports: DataFrame) -> DataFrame:
    """Report rows as the change table stores them, without those that it refuses."""
    checked = conform_changes(reports, min_pair_chars=1).where("ok")
    return checked.select("fire_time", "ccy_couple", F.col("rate").cast(TABLE_RATE).alias("rate"), "change")


def written_changes(reports: DataFrame, table: DataFrame) -> DataFrame:
    """Every stored row in order of writing, beside the pair's row before it (``before``, NULL for a new pair).

    The starting rows of ``table`` have no ``fire_time``.  ``same`` says that a firing wrote equal values again.
    """
    start = table.select(F.lit(None).cast("bigint").alias("fire_time"), "ccy_couple", "rate", "change")
    order = Window.partitionBy("ccy_couple").orderBy(F.col("fire_time").asc_nulls_first())
    value = F.struct("rate", "change")
    rows = start.unionByName(fitting_changes(reports)).withColumn("before", F.lag(value).over(order))
    return rows.withColumn("same", F.col("before").isNotNull() & value.eqNullSafe(F.col("before")))


def change_table_history(ticks: DataFrame, table: DataFrame, *, step: int = MINUTE_MS) -> DataFrame:
    """Each value that every pair held in the change table, with the firings that wrote and replaced it.

    ``valid_from`` is NULL for the rows of the starting ``table``, ``valid_to`` for those that still stand.
    """
    reports = replay_details(ticks, fires=firings_after_ticks(ticks, step=step))
    changed = written_changes(reports, table).where(~F.col("same"))
    order = Window.partitionBy("ccy_couple").orderBy(F.col("fire_time").asc_nulls_first())
    return changed.select(
        "ccy_couple",
        F.col("fire_time").alias("valid_from"),
        F.lead("fire_time").over(order).alias("valid_to"),
        "rate",
        "change",
    )


def refresh_log(ticks: DataFrame, table: DataFrame, *, step: int = HOUR_MS) -> DataFrame:
    """One row per firing: its report's rows by what the change table did with them, and the table's size after it."""
    fires = firing_windows(ticks, step=step)
    columns = ["reported", "refused", "inserted", "updated", "unchanged", "table_rows"]
    if fires is None:
        return ticks.sparkSession.createDataFrame([], "fire_time bigint, " + ", ".join(f"{c} bigint" for c in columns))
    reports = replay_changes(ticks, step=step)
    refused = conform_changes(reports, min_pair_chars=1).where(~F.col("ok"))
    written = written_changes(reports, table).where(F.col("fire_time").isNotNull())
    outcome = F.when(F.col("before").isNull(), "inserted").when(F.col("same"), "unchanged").otherwise("updated")
    outcomes = written.select("fire_time", outcome.alias("outcome"))
    outcomes = outcomes.unionByName(refused.select("fire_time", F.lit("refused").alias("outcome")))
    kinds = columns[1:5]
    counts = outcomes.groupBy("fire_time").agg(*[F.count(F.when(F.col("outcome") == kind, 1)).alias(kind) for kind in kinds])
    log = fires.select("fire_time").join(counts, "fire_time", "left").na.fill(0, kinds)
    log = log.withColumn("reported", sum((F.col(kind) for kind in kinds[1:]), F.col(kinds[0])))
    so_far = Window.orderBy("fire_time").rowsBetween(Window.unboundedPreceding, 0)
    log = log.crossJoin(F.broadcast(table.agg(F.count("*").alias("_start"))))
    return log.withColumn("table_rows", F.col("_start") + F.sum("inserted").over(so_far)).select("fire_time", *columns)
