"""Tick filters, the anchor, and newest-tick-per-pair lookups.

"Newest" always means the largest ``(event_time, event_id, rate)``: the latest
quote wins, the higher id breaks a same-millisecond tie, and the higher rate
breaks a tie between copies of one id.  Newest-per-pair is computed as
``max(struct(...))`` in a ``groupBy``, which aggregates partially before the
shuffle, so a hot pair costs one partial row per task instead of a task of its
own, and repeated rows change nothing.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quote_engine.functions.time import NEW_YORK, local_millis, local_time, previous_cutoff

#: Default activity horizon and cutoff tolerance, in milliseconds.
HORIZON_MS = 30_000
TOLERANCE_MS = 30_000


def is_valid(rate: str = "rate") -> Column:
    """A quote is valid when its rate is neither NULL nor zero; negative rates count."""
    return F.col(rate).isNotNull() & (F.col(rate) != 0)


def valid_quotes(ticks: DataFrame, rate: str = "rate") -> DataFrame:
    """Keeps valid quotes only (rate not NULL and not zero)."""
    return ticks.where(is_valid(rate))


def active_ticks(ticks: DataFrame, *, horizon_ms: int = HORIZON_MS, anchor: int | None = None) -> DataFrame:
    """Ticks at or after the anchor minus ``horizon_ms`` (a range predicate the scan can use)."""
    if anchor is None:
        anchor = anchor_millis(ticks)
    if anchor is None:
        return ticks.where(F.lit(False))
    return ticks.where(F.col("event_time") >= F.lit(anchor - horizon_ms))


def cutoff_window_ticks(ticks: DataFrame, start, end, tz: str = NEW_YORK) -> DataFrame:
    """Ticks whose local time in ``tz`` lies in ``[start, end]`` (naive datetimes), both ends included.

    The bounds are converted to epoch milliseconds once, so the filter is a
    plain range on ``event_time`` rather than a function of every row.
    """
    lo, hi = local_millis(start, tz), local_millis(end, tz)
    return ticks.where(F.col("event_time").between(F.lit(lo), F.lit(hi)))


def tick_record(time: str = "event_time", ident: str = "event_id", rate: str = "rate") -> Column:
    """Struct whose ordering is the engine's "newest" ordering."""
    return F.struct(F.col(time).alias("event_time"), F.col(ident).alias("event_id"), F.col(rate).alias("rate"))


def anchor_millis(ticks: DataFrame, time: str = "event_time") -> int | None:
    """The tick table's "now": the largest event time of any row, valid or not.

    This is a one-row aggregate (partial maxima per task, one final row).  It
    is fetched as a literal so that the report's time windows become plain
    range predicates that Parquet can use to skip row groups and partitions;
    a scalar subquery would keep them out of the scan.
    """
    row = ticks.agg(F.max(time).alias("anchor")).first()
    return None if row is None else row["anchor"]


@dataclass(frozen=True)
class ReportWindows:
    """The two time windows a change report reads, all bounds inclusive."""

    anchor: int
    cutoff: int
    horizon_ms: int = HORIZON_MS
    tolerance_ms: int = TOLERANCE_MS

    @property
    def recent_from(self) -> int:
        return self.anchor - self.horizon_ms

    @property
    def base_from(self) -> int:
        return self.cutoff - self.tolerance_ms

    def recent(self, time: str = "event_time") -> Column:
        return F.col(time) >= F.lit(self.recent_from)

    def base(self, time: str = "event_time") -> Column:
        return F.col(time).between(F.lit(self.base_from), F.lit(self.cutoff))


def report_windows(
    ticks: DataFrame,
    *,
    anchor: int | None = None,
    cutoff: int | None = None,
    tz: str = NEW_YORK,
    horizon_ms: int = HORIZON_MS,
    tolerance_ms: int = TOLERANCE_MS,
) -> ReportWindows | None:
    """Resolves the report windows; ``None`` when the table has no event time at all.

    Without an explicit ``cutoff`` it is 17:00 in ``tz`` on the local date
    before the anchor's.
    """
    if anchor is None:
        anchor = anchor_millis(ticks)
    if anchor is None:
        return None
    if cutoff is None:
        cutoff = default_cutoff(ticks.sparkSession, anchor, tz)
    return ReportWindows(anchor, cutoff, horizon_ms, tolerance_ms)


def newest_valid_per_pair(
    ticks: DataFrame,
    window: Column | None = None,
    *,
    pair: str = "currency_pair",
    keys: list[Column] | None = None,
) -> DataFrame:
    """Newest valid tick per pair (and extra ``keys``), optionally inside ``window``.

    Returns the grouping columns and a ``tick`` struct ``(event_time, event_id, rate)``.
    """
    cond = is_valid() & F.col(pair).isNotNull()
    if window is not None:
        cond = cond & window
    groups = [F.col(pair)] + (keys or [])
    return ticks.where(cond).groupBy(*groups).agg(F.max(tick_record()).alias("tick"))


def one_anchor(spark: SparkSession, anchor: int | None) -> DataFrame:
    """One row with the column ``anchor``."""
    return spark.range(1).select(F.lit(anchor).cast("bigint").alias("anchor"))


def default_cutoff(spark: SparkSession, anchor: int, tz: str = NEW_YORK) -> int:
    """The cutoff on the local date before the anchor's; Spark's dates also hold anchors far off the calendar."""
    return one_anchor(spark, anchor).select(previous_cutoff("anchor", tz)).first()[0]


def anchor_row(ticks: DataFrame, tz: str = NEW_YORK) -> DataFrame:
    """One row: ``anchor``, its New York wall-clock time, and the default cutoff."""
    row = one_anchor(ticks.sparkSession, anchor_millis(ticks))
    return row.select(
        "anchor", local_time("anchor", tz).alias("anchor_local"), previous_cutoff("anchor", tz).alias("default_cutoff")
    )


def active_rates(ticks: DataFrame, *, horizon_ms: int = HORIZON_MS, anchor: int | None = None) -> DataFrame:
    """Latest valid rate of every pair that quoted within ``horizon_ms`` of the anchor."""
    if anchor is None:
        anchor = anchor_millis(ticks)
    if anchor is None:
        return _empty_ticks(ticks)
    newest = newest_valid_per_pair(ticks, F.col("event_time") >= F.lit(anchor - horizon_ms))
    return newest.select("currency_pair", "tick.event_id", "tick.event_time", "tick.rate")


def cutoff_rates(
    ticks: DataFrame,
    *,
    cutoff: int | None = None,
    tz: str = NEW_YORK,
    tolerance_ms: int = TOLERANCE_MS,
) -> DataFrame:
    """Each pair's rate at the cutoff: its newest valid quote in ``[cutoff - tolerance, cutoff]``."""
    if cutoff is None:
        anchor = anchor_millis(ticks)
        if anchor is None:
            return _empty_ticks(ticks).select(
                "currency_pair", F.lit(None).cast("bigint").alias("cutoff_time"), "event_id", "event_time", "rate"
            )
        cutoff = default_cutoff(ticks.sparkSession, anchor, tz)
    window = F.col("event_time").between(F.lit(cutoff - tolerance_ms), F.lit(cutoff))
    newest = newest_valid_per_pair(ticks, window)
    return newest.select(
        "currency_pair",
        F.lit(cutoff).cast("bigint").alias("cutoff_time"),
        "tick.event_id",
        "tick.event_time",
        "tick.rate",
    )


def latest_valid_rates(ticks: DataFrame) -> DataFrame:
    """Last known valid rate of every pair over the whole history, with its count of valid ids."""
    valid = ticks.where(is_valid() & F.col("currency_pair").isNotNull() & F.col("event_time").isNotNull())
    return valid.groupBy("currency_pair").agg(
        F.max(tick_record()).alias("tick"), F.count_distinct("event_id").alias("valid_ticks")
    ).select("currency_pair", "tick.event_id", "tick.event_time", "tick.rate", "valid_ticks")


def _empty_ticks(ticks: DataFrame) -> DataFrame:
    return ticks.select("currency_pair", "event_id", "event_time", "rate").where(F.lit(False))


def newest_quotes(ticks: DataFrame, n: int = 10) -> DataFrame:
    """Each pair's ``n`` newest valid ticks, ``position`` 1 for the newest; equal rows count once.

    Equal rows share a dense rank, so no distinct pass is needed before it, and Spark limits every pair to its ``n``
    newest ticks before the shuffle as well as after it.
    """
    valid = ticks.where(is_valid() & F.col("currency_pair").isNotNull() & F.col("event_time").isNotNull())
    newest = Window.partitionBy("currency_pair").orderBy(*[F.col(c).desc() for c in ("event_time", "event_id", "rate")])
    ranked = valid.select("currency_pair", F.dense_rank().over(newest).alias("position"), "event_id", "event_time", "rate")
    return ranked.where(F.col("position") <= n).distinct().withColumn("position", F.col("position").cast("bigint"))
