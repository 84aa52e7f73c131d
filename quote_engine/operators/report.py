"""The rate change report and the views derived from it.

The report needs three facts per pair: its newest valid tick at or after
``anchor - horizon`` (the current tick), its newest valid tick in
``[cutoff - tolerance, cutoff]`` (the base tick), and nothing else.  Both come
from one scan and one ``groupBy``: the scan keeps only rows inside either
window (a range predicate Parquet can prune on), and two conditional
``max(struct)`` aggregates pick the current and base ticks.  No window
function, no self-join, and partial aggregation bounds what each task sends
through the shuffle by the number of pairs it saw.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from quote_engine.functions.numeric import format_change, percent_change, raw_percent_change, round_rate
from quote_engine.functions.time import NEW_YORK
from quote_engine.operators.ticks import (
    HORIZON_MS,
    TOLERANCE_MS,
    ReportWindows,
    is_valid,
    report_windows,
    tick_record,
)
from quote_engine.schemas import MAX_CHANGE_CHARS, MAX_PAIR_CHARS, MAX_TABLE_RATE, REPORT_RATE

REPORT_COLUMNS = ["ccy_couple", "rate", "change"]


def current_and_base(ticks: DataFrame, windows: ReportWindows, pair: str = "currency_pair") -> DataFrame:
    """Per pair with a valid tick in either window: ``current`` and ``base`` tick structs (either may be NULL)."""
    recent, base = windows.recent(), windows.base()
    rows = ticks.where(is_valid() & F.col(pair).isNotNull() & (recent | base))
    rec = tick_record()
    return rows.groupBy(F.col(pair).alias("ccy_couple")).agg(
        F.max(F.when(recent, rec)).alias("current"),
        F.max(F.when(base, rec)).alias("base"),
    )


def report_details(
    ticks: DataFrame,
    *,
    how: str = "inner",
    anchor: int | None = None,
    cutoff: int | None = None,
    tz: str = NEW_YORK,
    horizon_ms: int = HORIZON_MS,
    tolerance_ms: int = TOLERANCE_MS,
    windows: ReportWindows | None = None,
) -> DataFrame:
    """Report rows with their working columns.

    Columns: ``ccy_couple``, ``rate`` (5 places), ``change`` (text), ``pct``
    (rounded decimal), ``raw_pct`` (unrounded quotient), ``current`` and
    ``base`` tick structs.  ``how="inner"`` keeps pairs with both ticks;
    ``how="left"`` also keeps pairs without a base, whose change is ``N/A``.
    """
    if how not in ("inner", "left"):
        raise ValueError("how must be 'inner' or 'left'")
    if windows is None:
        windows = report_windows(
            ticks, anchor=anchor, cutoff=cutoff, tz=tz, horizon_ms=horizon_ms, tolerance_ms=tolerance_ms
        )
    if windows is None:
        return _empty_details(ticks)
    pairs = current_and_base(ticks, windows)
    keep = F.col("current").isNotNull()
    if how == "inner":
        keep = keep & F.col("base").isNotNull()
    return pairs.where(keep).select(
        "ccy_couple",
        round_rate("current.rate").alias("rate"),
        format_change(percent_change("current.rate", "base.rate")).alias("change"),
        percent_change("current.rate", "base.rate").alias("pct"),
        raw_percent_change("current.rate", "base.rate").alias("raw_pct"),
        "current",
        "base",
    )


def rate_changes(ticks: DataFrame, *, how: str = "inner", **window_args) -> DataFrame:
    """The rate change report: ``(ccy_couple, rate, change)`` per recently quoting pair.

    ``rate`` is the current rate rounded half away from zero to 5 places;
    ``change`` is ``100 * (current - base) / base`` from unrounded rates,
    rounded half away from zero to 3 places and written like ``-0.011%``.
    """
    return report_details(ticks, how=how, **window_args).select(*REPORT_COLUMNS)


def conform_changes(
    report: DataFrame,
    *,
    max_pair_chars: int = MAX_PAIR_CHARS,
    max_rate: int = MAX_TABLE_RATE,
    max_change_chars: int = MAX_CHANGE_CHARS,
    min_pair_chars: int = 0,
) -> DataFrame:
    """Checks report rows against the change table's limits.

    Adds ``ok`` and ``reason``: the first failed check of ``pair_too_long``,
    ``pair_empty`` (fewer than ``min_pair_chars`` characters; upserts use 1),
    ``rate_too_large`` and ``change_too_long``, NULL when the row fits.
    """
    pair_len = F.char_length("ccy_couple")
    reason = (
        F.when(pair_len > max_pair_chars, "pair_too_long")
        .when(pair_len < min_pair_chars, "pair_empty")
        .when(F.abs(F.col("rate")) >= max_rate, "rate_too_large")
        .when(F.char_length("change") > max_change_chars, "change_too_long")
    )
    return report.withColumn("reason", reason).select(
        *[c for c in report.columns], F.col("reason").isNull().alias("ok"), "reason"
    )


def change_alerts(ticks: DataFrame, *, threshold: float = 1.0, **window_args) -> DataFrame:
    """Report pairs whose rounded move since the cutoff is at least ``threshold`` percent either way."""
    details = report_details(ticks, **window_args)
    limit = F.lit(threshold).cast("decimal(38,3)")
    return details.where(F.abs(F.col("pct")) >= limit).select(
        "ccy_couple",
        "rate",
        F.col("pct").cast("decimal(38,3)").alias("pct"),
        F.when(F.col("pct") > 0, "up").otherwise("down").alias("direction"),
    )


def report_coverage(ticks: DataFrame, *, windows: ReportWindows | None = None, **window_args) -> DataFrame:
    """For every pair in the history: has it a current tick, a base tick, and so a report row?"""
    if windows is None:
        windows = report_windows(ticks, **window_args)
    pair = F.col("currency_pair")
    rows = ticks.where(pair.isNotNull())
    if windows is None:
        has_current = has_base = F.lit(False)
    else:
        has_current = F.max(F.when(is_valid() & windows.recent(), F.lit(True)))
        has_base = F.max(F.when(is_valid() & windows.base(), F.lit(True)))
    out = rows.groupBy("currency_pair").agg(
        F.coalesce(has_current, F.lit(False)).alias("has_current"),
        F.coalesce(has_base, F.lit(False)).alias("has_base"),
        F.max("event_time").alias("last_tick_time"),
    )
    return out.select(
        "currency_pair",
        "has_current",
        "has_base",
        (F.col("has_current") & F.col("has_base")).alias("reported"),
        "last_tick_time",
    )


def fallback_pairs(ticks: DataFrame, *, anchor: int | None = None, horizon_ms: int = HORIZON_MS) -> DataFrame:
    """Pairs whose newest row in the horizon is not a valid quote, so the report fell back to an older tick.

    The newest row of any rate orders by ``(event_time, event_id, rate)`` with a
    NULL rate lowest, which is how ``max(struct)`` already orders NULLs.
    """
    windows = report_windows(ticks, anchor=anchor, cutoff=0, horizon_ms=horizon_ms)
    if windows is None:
        return ticks.sparkSession.createDataFrame(
            [],
            "currency_pair string, newest_event_id bigint, newest_rate decimal(20,10), "
            "current_event_id bigint, current_rate decimal(20,10)",
        )
    recent = windows.recent()
    rows = ticks.where(F.col("currency_pair").isNotNull() & recent)
    rec = tick_record()
    per_pair = rows.groupBy("currency_pair").agg(
        F.max(rec).alias("newest"), F.max(F.when(is_valid(), rec)).alias("current")
    )
    fell_back = F.col("current").isNotNull() & ~(F.col("newest.rate").isNotNull() & (F.col("newest.rate") != 0))
    return per_pair.where(fell_back).select(
        "currency_pair",
        F.col("newest.event_id").alias("newest_event_id"),
        F.col("newest.rate").alias("newest_rate"),
        F.col("current.event_id").alias("current_event_id"),
        F.col("current.rate").alias("current_rate"),
    )


def pair_staleness(ticks: DataFrame, *, anchor: int | None = None, horizon_ms: int = HORIZON_MS) -> DataFrame:
    """How long before the anchor each pair last quoted validly, and whether it is still active."""
    windows = report_windows(ticks, anchor=anchor, cutoff=0, horizon_ms=horizon_ms)
    valid = ticks.where(is_valid() & F.col("currency_pair").isNotNull() & F.col("event_time").isNotNull())
    last = valid.groupBy("currency_pair").agg(F.max("event_time").alias("last_valid_time"))
    anchor_value = F.lit(windows.anchor if windows else None).cast("bigint")
    stale = anchor_value - F.col("last_valid_time")
    return last.select(
        "currency_pair",
        "last_valid_time",
        stale.alias("stale_ms"),
        (stale <= F.lit(horizon_ms)).alias("active"),
    )


def change_table_diff(report: DataFrame, table: DataFrame) -> DataFrame:
    """Compares a report with the stored change table, pair by pair (exact text).

    ``status`` is ``insert`` (report only), ``stale`` (table only), ``equal`` or
    ``update``.  A full outer join on the pair: both sides hold one row per pair.
    """
    old = table.select(
        "ccy_couple", F.col("rate").alias("old_rate"), F.col("change").alias("old_change"), F.lit(True).alias("_old")
    )
    new = report.select(
        "ccy_couple",
        F.col("rate").cast(REPORT_RATE).alias("new_rate"),
        F.col("change").alias("new_change"),
        F.lit(True).alias("_new"),
    )
    joined = old.join(new, "ccy_couple", "full_outer")
    status = (
        F.when(F.col("_old").isNull(), "insert")
        .when(F.col("_new").isNull(), "stale")
        .when(
            (F.col("old_rate") == F.col("new_rate")) & F.col("old_change").eqNullSafe(F.col("new_change")),
            "equal",
        )
        .otherwise("update")
    )
    return joined.select("ccy_couple", status.alias("status"), "old_rate", "old_change", "new_rate", "new_change")


def _empty_details(ticks: DataFrame) -> DataFrame:
    tick = StructType.fromJson(
        {
            "type": "struct",
            "fields": [
                {"name": "event_time", "type": "long", "nullable": True, "metadata": {}},
                {"name": "event_id", "type": "long", "nullable": True, "metadata": {}},
                {"name": "rate", "type": "decimal(20,10)", "nullable": True, "metadata": {}},
            ],
        }
    )
    schema = StructType(
        [
            StructField("ccy_couple", StringType()),
            StructField("rate", REPORT_RATE),
            StructField("change", StringType()),
            StructField("pct", REPORT_RATE),
            StructField("raw_pct", REPORT_RATE),
            StructField("current", tick),
            StructField("base", tick),
        ]
    )
    return ticks.sparkSession.createDataFrame([], schema)
