"""Reports across the whole tick history: daily cutoffs, as-of grids, minute snapshots and replayed firings.

A scheduled report that fires every ``step`` ms is replayed without running it
once per firing: each firing's anchor is a running maximum over per-interval
maxima, and each tick is matched only to the few firings whose windows can
contain it, through an equi-join on a coarse time bucket.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quote_engine.functions.numeric import format_change, percent_change, raw_percent_change, round_rate
from quote_engine.functions.time import NEW_YORK, local_clock_millis, local_date, near_clock
from quote_engine.operators.report import conform_changes
from quote_engine.operators.ticks import HORIZON_MS, TOLERANCE_MS, is_valid, tick_record
from quote_engine.schemas import TABLE_RATE

HOUR_MS = 3_600_000
DAY_MS = 86_400_000
#: Longest history, in days, whose cutoff windows are written into the scan's filter as ranges.
MAX_PUSHED_WINDOWS = 400


def _valid_pairs(ticks: DataFrame) -> DataFrame:
    return ticks.where(is_valid() & F.col("currency_pair").isNotNull() & F.col("event_time").isNotNull())


def cutoff_times(spark: SparkSession, first: int, last: int, tz: str = NEW_YORK) -> list[int]:
    """The cutoff of every local date from ``first`` to ``last``, both in epoch milliseconds."""
    span = spark.range(1).select(F.lit(first).alias("first"), F.lit(last).alias("last"))
    dates = span.select(F.explode(F.sequence(local_date("first", tz), local_date("last", tz))).alias("date"))
    return [row[0] for row in dates.select(local_clock_millis("date", tz=tz)).collect()]


def daily_cutoff_rates(
    ticks: DataFrame, *, tz: str = NEW_YORK, tolerance_ms: int = TOLERANCE_MS
) -> DataFrame:
    """Each pair's rate at every date's 17:00 New York cutoff: its newest valid tick in ``[C_d - tolerance, C_d]``.

    Plain arithmetic on the time of day first drops the ticks that no cutoff
    can use, so the exact time-zone conversion runs on few rows, however long
    the history is.  Up to ``MAX_PUSHED_WINDOWS`` days are also written out as
    ranges, with which the scan of a table sorted by time skips nearly all of
    its row groups.
    """
    near = _valid_pairs(ticks).where(near_clock("event_time", tolerance_ms, tz=tz))
    span = ticks.agg(F.min("event_time").alias("first"), F.max("event_time").alias("last")).first()
    if span["first"] is not None and span["last"] - span["first"] <= MAX_PUSHED_WINDOWS * DAY_MS:
        cutoffs = cutoff_times(ticks.sparkSession, span["first"], span["last"], tz)
        near = near.where(reduce(or_, [F.col("event_time").between(F.lit(c - tolerance_ms), F.lit(c)) for c in cutoffs]))
    rows = near.withColumn("cutoff_date", local_date("event_time", tz))
    rows = rows.withColumn("cutoff_time", local_clock_millis("cutoff_date", tz=tz))
    rows = rows.where(F.col("event_time").between(F.col("cutoff_time") - F.lit(tolerance_ms), F.col("cutoff_time")))
    best = rows.groupBy("cutoff_date", "cutoff_time", "currency_pair").agg(F.max(tick_record()).alias("tick"))
    return best.select("cutoff_date", "cutoff_time", "currency_pair", "tick.event_id", "tick.rate")


def daily_rate_changes(ticks: DataFrame, **cutoff_args) -> DataFrame:
    """Day-over-day change of each pair between the cutoffs of consecutive calendar dates."""
    rates = daily_cutoff_rates(ticks, **cutoff_args)
    today = rates.select("cutoff_date", "currency_pair", F.col("rate").alias("cur"))
    before = rates.select(
        F.date_add("cutoff_date", 1).alias("cutoff_date"), "currency_pair", F.col("rate").alias("prev")
    )
    both = today.join(before, ["cutoff_date", "currency_pair"])
    return both.select(
        "cutoff_date",
        "currency_pair",
        round_rate("cur").alias("rate"),
        format_change(percent_change("cur", "prev")).alias("change"),
    )


def _grid_bounds(ticks: DataFrame, step: int) -> tuple[int, int] | None:
    row = ticks.agg(F.min("event_time").alias("lo"), F.max("event_time").alias("hi")).first()
    if row is None or row["lo"] is None:
        return None
    first = -(-row["lo"] // step) * step
    last = (row["hi"] // step) * step
    return (first, last) if first <= last else None


def asof_rates_at_instants(ticks: DataFrame, *, step: int = HOUR_MS) -> DataFrame:
    """Each pair's newest valid tick at or before every multiple of ``step`` in the history.

    The newest tick of each ``(T - step, T]`` interval is found by a partial
    aggregate; each interval's tick then covers the instants up to the pair's
    next non-empty interval, so the grid is filled by ``explode`` and the
    window runs over one row per interval, never over raw ticks.
    """
    bounds = _grid_bounds(ticks, step)
    spark = ticks.sparkSession
    if bounds is None:
        return spark.createDataFrame(
            [],
            "instant bigint, currency_pair string, event_id bigint, event_time bigint, "
            "rate decimal(20,10), age_ms bigint",
        )
    first, last = bounds
    slot = (F.ceil(F.col("event_time") / F.lit(step)) * F.lit(step)).cast("bigint")
    newest = _valid_pairs(ticks).withColumn("slot", slot).where(F.col("slot") <= F.lit(last))
    per_slot = newest.groupBy("currency_pair", "slot").agg(F.max(tick_record()).alias("tick"))
    nxt = F.lead("slot").over(Window.partitionBy("currency_pair").orderBy("slot"))
    spans = per_slot.withColumn("until", F.coalesce(nxt - F.lit(step), F.lit(last)))
    grid = spans.select(
        "currency_pair",
        "tick",
        F.explode(F.sequence(F.col("slot"), F.col("until"), F.lit(step).cast("bigint"))).alias("instant"),
    )
    return grid.select(
        "instant",
        "currency_pair",
        "tick.event_id",
        "tick.event_time",
        "tick.rate",
        (F.col("instant") - F.col("tick.event_time")).alias("age_ms"),
    )


def minute_last_rates(ticks: DataFrame, *, minute_ms: int = 60_000) -> DataFrame:
    """Per pair and UTC minute with valid ticks: the minute's last valid tick and its count of valid ids."""
    minute = (F.floor(F.col("event_time") / F.lit(minute_ms)) * F.lit(minute_ms)).cast("bigint")
    per_minute = _valid_pairs(ticks).groupBy(minute.alias("minute_start"), "currency_pair").agg(
        F.max(tick_record()).alias("tick"), F.count_distinct("event_id").alias("valid_ticks")
    )
    return per_minute.select("minute_start", "currency_pair", "tick.event_id", "tick.rate", "valid_ticks")


def firing_windows(
    ticks: DataFrame, *, step: int = HOUR_MS, tz: str = NEW_YORK, bounds: tuple[int, int] | None = None
) -> DataFrame | None:
    """One row per firing instant ``fire_time``: its ``anchor`` and ``cutoff``.

    The anchor of a firing is the newest event time at or before it, a running
    maximum over per-interval maxima (one row per interval).  ``None`` when the
    table has no event time.
    """
    if bounds is None:
        bounds = _grid_bounds(ticks, step)
    if bounds is None:
        return None
    first, last = bounds
    slot = (F.ceil(F.col("event_time") / F.lit(step)) * F.lit(step)).cast("bigint")
    per_slot = (
        ticks.where(F.col("event_time").isNotNull())
        .groupBy(slot.alias("fire_time"))
        .agg(F.max("event_time").alias("slot_max"))
    )
    spark = ticks.sparkSession
    instants = spark.range(first, last + 1, step).select(F.col("id").alias("fire_time"))
    running = Window.orderBy("fire_time").rowsBetween(Window.unboundedPreceding, 0)
    fires = (
        instants.join(per_slot, "fire_time", "left")
        .withColumn("anchor", F.max("slot_max").over(running))
        .where(F.col("anchor").isNotNull())
    )
    cutoff = local_clock_millis(F.date_sub(local_date("anchor", tz), 1), tz=tz)
    return fires.select("fire_time", "anchor", cutoff.alias("cutoff"))


def _window_ticks(
    valid: DataFrame, windows: DataFrame, lo: str, hi: str, key: str, width: int
) -> DataFrame:
    """Ticks joined to every window ``[lo, hi]`` that holds them (window length at most ``width``).

    The range condition becomes an equi-join on ``floor(time / width)``: a
    window touches at most two such buckets, so each window is listed under
    both and the join is followed by the exact range filter.  Adaptive
    execution broadcasts the windows when they are few.
    """
    keyed = windows.select(
        key,
        lo,
        hi,
        F.explode(
            F.array_distinct(
                F.array(F.floor(F.col(lo) / F.lit(width)), F.floor(F.col(hi) / F.lit(width)))
            )
        ).alias("_wb"),
    )
    rows = valid.withColumn("_wb", F.floor(F.col("event_time") / F.lit(width)))
    joined = rows.join(keyed, "_wb")
    return joined.where(F.col("event_time").between(F.col(lo), F.col(hi))).drop("_wb")


def replay_details(
    ticks: DataFrame,
    *,
    step: int = HOUR_MS,
    tz: str = NEW_YORK,
    horizon_ms: int = HORIZON_MS,
    tolerance_ms: int = TOLERANCE_MS,
    bounds: tuple[int, int] | None = None,
    fires: DataFrame | None = None,
) -> DataFrame | None:
    """The report every firing would have given, with working columns (``pct``, ``raw_pct``).

    The firings span the history's own times unless ``bounds`` names the first and last, or ``fires`` lists them
    with their anchors and cutoffs.
    """
    if fires is None:
        fires = firing_windows(ticks, step=step, tz=tz, bounds=bounds)
    if fires is None:
        return None
    valid = _valid_pairs(ticks)
    anchors = fires.select("anchor", (F.col("anchor") - F.lit(horizon_ms)).alias("a_lo")).distinct()
    cutoffs = fires.select("cutoff", (F.col("cutoff") - F.lit(tolerance_ms)).alias("c_lo")).distinct()
    current = (
        _window_ticks(valid, anchors, "a_lo", "anchor", "anchor", max(horizon_ms, 1))
        .groupBy("anchor", "currency_pair")
        .agg(F.max(tick_record()).alias("current"))
    )
    base = (
        _window_ticks(valid, cutoffs, "c_lo", "cutoff", "cutoff", max(tolerance_ms, 1))
        .groupBy("cutoff", "currency_pair")
        .agg(F.max(tick_record()).alias("base"))
    )
    rows = fires.join(current, "anchor").join(base, ["cutoff", "currency_pair"])
    return rows.select(
        "fire_time",
        F.col("currency_pair").alias("ccy_couple"),
        round_rate("current.rate").alias("rate"),
        format_change(percent_change("current.rate", "base.rate")).alias("change"),
        percent_change("current.rate", "base.rate").alias("pct"),
        raw_percent_change("current.rate", "base.rate").alias("raw_pct"),
    )


def replay_changes(ticks: DataFrame, **replay_args) -> DataFrame:
    """The change report at every firing instant, each using only ticks up to that instant."""
    details = replay_details(ticks, **replay_args)
    if details is None:
        return ticks.sparkSession.createDataFrame(
            [], "fire_time bigint, ccy_couple string, rate decimal(16,5), change string"
        )
    return details.select("fire_time", "ccy_couple", "rate", "change")


def replay_change_table(ticks: DataFrame, table: DataFrame, **replay_args) -> DataFrame:
    """The change table after applying every replayed firing, in order, to ``table``.

    Upserts never delete and the last write of a pair wins, so the final table
    is each pair's fitting row from its last firing, else its stored row.
    """
    fitting = conform_changes(replay_changes(ticks, **replay_args), min_pair_chars=1).where("ok")
    last = fitting.groupBy("ccy_couple").agg(F.max(F.struct("fire_time", "rate", "change")).alias("w"))
    stored = table.select("ccy_couple", F.col("rate").alias("old_rate"), F.col("change").alias("old_change"))
    merged = stored.join(last, "ccy_couple", "full_outer")
    return merged.select(
        "ccy_couple",
        F.coalesce(F.col("w.rate").cast(TABLE_RATE), F.col("old_rate")).alias("rate"),
        F.when(F.col("w").isNotNull(), F.col("w.change")).otherwise(F.col("old_change")).alias("change"),
        F.col("w.fire_time").alias("last_fire"),
    )


def refused_changes(ticks: DataFrame, **replay_args) -> DataFrame:
    """The replayed report rows that do not fit the change table, with firing time and reason."""
    checked = conform_changes(replay_changes(ticks, **replay_args), min_pair_chars=1)
    return checked.where(~F.col("ok")).drop("ok")


def backfill_restatements(ticks: DataFrame, late: DataFrame, *, step: int = HOUR_MS, **replay_args) -> DataFrame:
    """The replayed report rows that ``late`` ticks add, remove or change once they join ``ticks``.

    Both replays share the firings of the whole history, so a report also
    counts as changed at firings that only the late ticks reach.
    """
    every = ticks.unionByName(late.select(*ticks.columns))
    bounds = _grid_bounds(every, step)
    sides = [replay_changes(rows, step=step, bounds=bounds, **replay_args) for rows in (ticks, every)]
    old, new = (
        side.select("fire_time", "ccy_couple", F.col("rate").alias(f"{age}_rate"), F.col("change").alias(f"{age}_change"))
        for age, side in zip(("old", "new"), sides, strict=True)
    )
    both = old.join(new, ["fire_time", "ccy_couple"], "full_outer")
    status = (
        F.when(F.col("old_change").isNull(), "added")
        .when(F.col("new_change").isNull(), "removed")
        .when((F.col("old_rate") != F.col("new_rate")) | (F.col("old_change") != F.col("new_change")), "changed")
    )
    return both.withColumn("status", status).where(F.col("status").isNotNull()).select(
        "fire_time", "ccy_couple", "status", "old_rate", "old_change", "new_rate", "new_change"
    )


def cross_rate_check(ticks: DataFrame, *, minute_ms: int = 60_000) -> DataFrame:
    """Each quoted cross rate beside the product of its two legs in the same minute.

    Pairs count when they are six capital letters, base currency first.  The
    raw ticks shrink to one rate per pair and minute before any join, and each
    join is on the minute and a currency.
    """
    minute = F.col("event_time") - F.pmod(F.col("event_time"), F.lit(minute_ms))
    quoted = _valid_pairs(ticks).where(F.col("currency_pair").rlike(r"\A[A-Z]{6}\z"))
    rates = quoted.groupBy(minute.alias("minute_start"), "currency_pair").agg(F.max(tick_record()).alias("tick"))
    base, quote = F.substring("currency_pair", 1, 3), F.substring("currency_pair", 4, 3)
    rates = rates.where(base != quote)
    first = rates.select("minute_start", base.alias("x"), quote.alias("via"), F.col("tick.rate").alias("first_leg"))
    second = rates.select("minute_start", base.alias("via"), quote.alias("z"), F.col("tick.rate").alias("second_leg"))
    cross = rates.select(
        "minute_start", base.alias("x"), quote.alias("z"), F.col("tick.rate").alias("cross_rate"),
        F.col("currency_pair").alias("cross_pair"),
    )
    product = F.col("first_leg").cast("double") * F.col("second_leg").cast("double")
    return (
        first.join(second, ["minute_start", "via"])
        .join(cross, ["minute_start", "x", "z"])
        .select(
            "minute_start", "cross_pair", "via", "cross_rate", "first_leg", "second_leg",
            (F.col("cross_rate").cast("double") / product).alias("ratio"),
        )
    )


def minute_rate_bars(ticks: DataFrame, *, minute_ms: int = 60_000) -> DataFrame:
    """One-minute OHLC bars per pair from valid quotes.

    ``open`` and ``close`` are the rates of the minute's oldest and newest valid
    ticks (ordered by event time, then id, then rate), ``high`` and ``low`` its
    extreme rates, ``ticks`` its distinct valid ids.  One partially aggregated
    ``groupBy(minute, pair)``: a hot pair spreads over its minutes.
    """
    minute = (F.floor(F.col("event_time") / F.lit(minute_ms)) * F.lit(minute_ms)).cast("bigint")
    bars = _valid_pairs(ticks).groupBy(minute.alias("minute_start"), "currency_pair").agg(
        F.min(tick_record()).alias("first"),
        F.max(tick_record()).alias("last"),
        F.max("rate").alias("high"),
        F.min("rate").alias("low"),
        F.count_distinct("event_id").alias("ticks"),
    )
    return bars.select(
        "minute_start",
        "currency_pair",
        F.col("first.rate").alias("open"),
        "high",
        "low",
        F.col("last.rate").alias("close"),
        "ticks",
    )
