"""Market-wide and capacity views with bounded error.

Quantiles use Spark's ``percentile_approx`` (a mergeable quantile summary) and
distinct pair counts use HyperLogLog++ (``approx_count_distinct``); both
aggregate partially in every task and merge small sketches.  Heavy pairs are
counted exactly: a ``groupBy`` count with map-side combine already costs one
pass and returns one row per pair, so a sketch would save nothing.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quote_engine.functions.time import NEW_YORK, local_date
from quote_engine.operators.report import report_details
from quote_engine.operators.ticks import is_valid

QUANTILES = [0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99]


def change_quantiles(ticks: DataFrame, *, quantiles: list[float] = QUANTILES, accuracy: int = 10_000, **window_args) -> DataFrame:
    """Approximate quantiles of the unrounded percentage change over the report's pairs.

    The rank error is at most ``n / accuracy``.  No rows when the report is empty.
    """
    values = report_details(ticks, **window_args).select(F.col("raw_pct").cast("double").alias("v"))
    summary = values.agg(
        F.percentile_approx("v", quantiles, accuracy).alias("values"), F.count("v").alias("n")
    )
    qs = F.array(*[F.lit(float(q)) for q in quantiles])
    return summary.where(F.col("n") > 0).select(
        F.explode(F.arrays_zip(qs.alias("q"), F.col("values").alias("value"))).alias("p")
    ).select(F.col("p.q").alias("q"), F.col("p.value").cast("double").alias("value"))


def active_pairs_per_day(ticks: DataFrame, *, tz: str = NEW_YORK, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct pairs with a valid quote per New York date (relative standard deviation ``rsd``)."""
    valid = ticks.where(is_valid() & F.col("currency_pair").isNotNull() & F.col("event_time").isNotNull())
    return valid.groupBy(local_date("event_time", tz).alias("local_date")).agg(
        F.approx_count_distinct("currency_pair", rsd).cast("double").alias("pairs")
    )


def tick_heavy_pairs(ticks: DataFrame, *, share: float = 0.01) -> DataFrame:
    """Pairs holding at least ``share`` of all rows with a pair, with their tick counts and shares."""
    with_pair = ticks.where(F.col("currency_pair").isNotNull())
    total = with_pair.count()
    counts = with_pair.groupBy("currency_pair").agg(F.count(F.lit(1)).alias("ticks"))
    # ticks >= share * total, compared in integers so a boundary count is never lost to rounding.
    ratio = Fraction(share).limit_denominator(1_000_000)
    threshold = F.col("ticks") * F.lit(ratio.denominator) >= F.lit(ratio.numerator * total)
    return counts.where(threshold).select(
        "currency_pair",
        F.col("ticks").cast("double").alias("ticks"),
        (F.col("ticks") / F.lit(max(total, 1))).cast("double").alias("share"),
    )
