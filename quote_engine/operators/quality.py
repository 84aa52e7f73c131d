"""Feed-quality views over raw ticks: defects, duplicates, pair codes, late data, gaps, spikes and zero runs.

All of them are aggregates or skew-safe ordered scans (``sequence``); none
sends a whole pair to one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quote_engine.functions.text import canonical_pair
from quote_engine.functions.time import NEW_YORK, local_date
from quote_engine.operators.sequence import neighbor, ordered_context, range_bucket, running_before, task_count
from quote_engine.operators.ticks import is_valid
from quote_engine.schemas import MAX_PAIR_CHARS

TICK_COLUMNS = ["event_id", "event_time", "currency_pair", "rate"]


def distinct_rows(ticks: DataFrame) -> DataFrame:
    """Each distinct tick row once, with ``copies``: how often it occurs (NULLs compare equal)."""
    return ticks.groupBy(*TICK_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))


def distinct_rows_by_id(ticks: DataFrame, source: DataFrame | None = None) -> DataFrame:
    """``distinct_rows`` hash-partitioned by ``event_id``.

    Per-id checks that follow (versions, conflicts) then run in the same
    partitions: one shuffle of the table instead of two.  Ids have no hot
    values, so the partitions stay even, and their number grows with the rows,
    so a task's memory does not.  If ``ticks`` is costly to count, pass a
    ``source`` of about as many rows.
    """
    return distinct_rows(ticks.repartition(task_count(source or ticks), "event_id"))


def tick_quality_by_pair(ticks: DataFrame) -> DataFrame:
    """Per pair (NULL pairs as one row): row and id counts, repeats, zero/NULL/negative rates, NULL times, time span.

    Rows are hash-partitioned by ``(pair, event_id)`` once; the distinct-row
    count and the per-id count then run in those partitions, and only one
    partial row per pair and task crosses the final shuffle.
    """
    rows = distinct_rows(ticks.repartition(task_count(ticks), "currency_pair", "event_id"))
    n = F.col("copies")
    rate = F.col("rate")
    return rows.groupBy("currency_pair").agg(
        F.sum(n).alias("row_count"),
        F.count_distinct("event_id").alias("distinct_ids"),
        (F.sum(n) - F.count(F.lit(1))).alias("repeated_rows"),
        F.coalesce(F.sum(F.when(rate == 0, n)), F.lit(0)).alias("zero_rates"),
        F.coalesce(F.sum(F.when(rate.isNull(), n)), F.lit(0)).alias("null_rates"),
        F.coalesce(F.sum(F.when(rate < 0, n)), F.lit(0)).alias("negative_rates"),
        F.coalesce(F.sum(F.when(F.col("event_time").isNull(), n)), F.lit(0)).alias("null_times"),
        F.min("event_time").alias("first_time"),
        F.max("event_time").alias("last_time"),
    ).select(
        "currency_pair",
        *[
            F.col(c).cast("bigint").alias(c)
            for c in [
                "row_count",
                "distinct_ids",
                "repeated_rows",
                "zero_rates",
                "null_rates",
                "negative_rates",
                "null_times",
                "first_time",
                "last_time",
            ]
        ],
    )


def duplicate_event_ids(ticks: DataFrame) -> DataFrame:
    """Ids on two or more rows: copies, distinct versions, whether they conflict, and their rate range."""
    per_id = distinct_rows_by_id(ticks).groupBy("event_id").agg(
        F.sum("copies").alias("copies"),
        F.count(F.lit(1)).alias("versions"),
        F.min("rate").alias("min_rate"),
        F.max("rate").alias("max_rate"),
    )
    return per_id.where(F.col("copies") >= 2).select(
        "event_id",
        F.col("copies").cast("bigint").alias("copies"),
        F.col("versions").cast("bigint").alias("versions"),
        (F.col("versions") > 1).alias("conflicting"),
        "min_rate",
        "max_rate",
    )


def pair_code_audit(ticks: DataFrame) -> DataFrame:
    """Every distinct raw pair spelling with its canonical code, row count and flags.

    The canonical form needs Unicode NFKC, which runs in Python; it is applied
    after the ``groupBy``, to one row per spelling.
    """
    spellings = ticks.groupBy(F.col("currency_pair").alias("raw_pair")).agg(F.count(F.lit(1)).alias("row_count"))
    canon = canonical_pair("raw_pair")
    return spellings.select(
        "raw_pair",
        F.when(F.col("raw_pair").isNotNull(), canon).alias("canonical"),
        "row_count",
        F.coalesce(F.char_length("raw_pair") > MAX_PAIR_CHARS, F.lit(False)).alias("too_long"),
        F.col("raw_pair").eqNullSafe(F.when(F.col("raw_pair").isNotNull(), canon)).alias("is_canonical"),
    )


def late_ticks(ticks: DataFrame) -> DataFrame:
    """Ticks that arrived (by id order) after a newer tick of the same pair, and by how much.

    Each row gets the largest event time among the pair's rows with a smaller
    id (a range frame on the id, so copies of the id itself are left out),
    from one id-bucketed scan.  An id that occurs under several pairs is
    judged in each of them, and once in each, by its earliest copy there.
    """
    rows = ticks.where(F.col("event_time").isNotNull() & F.col("currency_pair").isNotNull()).select(
        "currency_pair", "event_id", "event_time"
    )
    bucket = range_bucket(ticks, "event_id")
    scanned = running_before(
        rows, ["currency_pair"], ["event_id"], F.col("event_time"), bucket,
        how="max", name="newer_time", strictly_smaller=True, tasks=task_count(ticks),
    )
    late = scanned.where(F.col("newer_time") > F.col("event_time"))
    per_id = late.groupBy("event_id", "currency_pair").agg(
        F.min("event_time").alias("event_time"), F.max("newer_time").alias("newer_time")
    )
    return per_id.select(
        "event_id",
        "currency_pair",
        "event_time",
        (F.col("newer_time") - F.col("event_time")).alias("lateness_ms"),
    )


def tick_gaps(ticks: DataFrame, *, min_gap: int = 60_000) -> DataFrame:
    """Stretches longer than ``min_gap`` ms between consecutive valid quotes of a pair.

    With buckets ``min_gap`` wide, two times in one bucket are less than
    ``min_gap`` apart, so a gap can only join the last time of one bucket to
    the first time of the pair's next non-empty bucket.  The work is a
    ``groupBy(pair, bucket)`` of min and max, then a window over one row per
    bucket.
    """
    valid = ticks.where(is_valid() & F.col("currency_pair").isNotNull() & F.col("event_time").isNotNull())
    spans = valid.groupBy("currency_pair", F.floor(F.col("event_time") / F.lit(min_gap)).alias("b")).agg(
        F.min("event_time").alias("first"), F.max("event_time").alias("last")
    )
    edges = neighbor(spans, ["currency_pair"], ["b"], ["last"], F.floor(F.col("b") / F.lit(1 << 12)), name="prev")
    gaps = edges.where(F.col("prev").isNotNull() & ((F.col("first") - F.col("prev.last")) > min_gap))
    return gaps.select(
        "currency_pair",
        F.col("prev.last").alias("gap_start"),
        F.col("first").alias("gap_end"),
        (F.col("first") - F.col("prev.last")).alias("gap_ms"),
    )


def _ten_fold(a: Column, b: Column) -> Column:
    """``a / b >= 10`` or ``a / b <= 0.1`` or negative, decided by exact multiplication."""
    same_sign = F.signum(a) == F.signum(b)
    big = F.abs(a) >= F.abs(b) * F.lit(10)
    small = F.abs(a) * F.lit(10) <= F.abs(b)
    return ~same_sign | big | small


def rate_spikes(ticks: DataFrame) -> DataFrame:
    """Valid ticks whose rate is at least ten times, at most a tenth of, or of opposite sign to the previous valid tick's."""
    # Identical rows sit next to each other in this order, and a copy compared with
    # itself (ratio 1) is never a spike, so repeats need no separate distinct pass.
    valid = ticks.where(is_valid() & F.col("event_time").isNotNull() & F.col("currency_pair").isNotNull()).select(
        *TICK_COLUMNS
    )
    bucket = range_bucket(ticks, "event_time")
    order = ["event_time", "event_id", "rate"]
    paired = neighbor(valid, ["currency_pair"], order, [], bucket, name="prev", tasks=task_count(ticks))
    spikes = paired.where(F.col("prev").isNotNull() & _ten_fold(F.col("rate"), F.col("prev.rate")))
    return spikes.select(
        "event_id",
        "currency_pair",
        "event_time",
        "rate",
        F.col("prev.event_id").alias("prev_event_id"),
        F.col("prev.rate").alias("prev_rate"),
    )


def zero_quote_runs(ticks: DataFrame, *, min_run: int = 2) -> DataFrame:
    """Maximal runs of consecutive zero quotes per pair, with the rate the pair resumed at.

    One time-bucketed scan labels each row with the number of non-zero rows
    before it and fetches the previous row.  Zero rows sharing a label form
    one run, and the non-zero row right after a zero ends it.  Identical rows
    are adjacent in the order, so a row equal to its predecessor is a repeat
    and is dropped there, with no separate distinct pass.  Only zero rows and
    run-ending rows (a few percent of the ticks) reach the final
    ``groupBy(pair, label)``.
    """
    rows = ticks.where(
        F.col("currency_pair").isNotNull() & F.col("event_time").isNotNull() & F.col("rate").isNotNull()
    ).select(*TICK_COLUMNS)
    bucket = range_bucket(ticks, "event_time")
    scanned = ordered_context(
        rows,
        ["currency_pair"],
        ["event_time", "event_id", "rate"],
        bucket,
        previous=[],
        count_before=("label", F.col("rate") != 0),
        tasks=task_count(ticks),
    )
    zero = F.col("rate") == 0
    repeat = F.coalesce(
        (F.col("prev.event_time") == F.col("event_time"))
        & (F.col("prev.event_id") == F.col("event_id"))
        & (F.col("prev.rate") == F.col("rate")),
        F.lit(False),
    )
    kept = scanned.where(~repeat & (zero | (F.col("prev.rate") == 0)))
    runs = kept.groupBy("currency_pair", "label").agg(
        F.count(F.when(zero, F.lit(1))).alias("zero_ticks"),
        F.min(F.when(zero, F.col("event_time"))).alias("run_start"),
        F.max(F.when(zero, F.col("event_time"))).alias("run_end"),
        F.max(F.when(~zero, F.col("rate"))).alias("resume_rate"),
    )
    return runs.where(F.col("zero_ticks") >= max(min_run, 1)).select(
        "currency_pair", "run_start", "run_end", F.col("zero_ticks").cast("bigint").alias("zero_ticks"), "resume_rate"
    )


def same_time_ticks(ticks: DataFrame) -> DataFrame:
    """Pair and millisecond with several distinct valid tick ids, and the tick the tie-break picks."""
    valid = ticks.where(is_valid() & F.col("currency_pair").isNotNull() & F.col("event_time").isNotNull())
    per_instant = valid.groupBy("currency_pair", "event_time").agg(
        F.count_distinct("event_id").alias("ticks"),
        F.max(F.struct("event_id", "rate")).alias("winner"),
    )
    return per_instant.where(F.col("ticks") >= 2).select(
        "currency_pair",
        "event_time",
        F.col("ticks").cast("bigint").alias("ticks"),
        F.col("winner.event_id").alias("winner_event_id"),
        F.col("winner.rate").alias("winner_rate"),
    )


def pair_tick_counts(ticks: DataFrame, tz: str = NEW_YORK) -> DataFrame:
    """Ticks and valid ticks per pair per New York date, with the pair's share of that date's ticks."""
    rows = ticks.where(F.col("currency_pair").isNotNull() & F.col("event_time").isNotNull())
    counts = rows.groupBy(local_date("event_time", tz).alias("local_date"), "currency_pair").agg(
        F.count(F.lit(1)).alias("ticks"),
        F.count(F.when(is_valid(), F.lit(1))).alias("valid_ticks"),
    )
    day_total = F.sum("ticks").over(Window.partitionBy("local_date"))
    return counts.select(
        "local_date",
        "currency_pair",
        F.col("ticks").cast("bigint").alias("ticks"),
        F.col("valid_ticks").cast("bigint").alias("valid_ticks"),
        (F.col("ticks") / day_total).cast("double").alias("share"),
    )


def create_tick_table(ticks: DataFrame, source: DataFrame | None = None) -> DataFrame:
    """The tick table's accepted rows: one per id whose rows all agree, pair at most 10 characters."""
    rows = distinct_rows_by_id(ticks, source)
    per_id = rows.groupBy("event_id").agg(F.count(F.lit(1)).alias("versions"), F.max(F.struct(*TICK_COLUMNS)).alias("t"))
    kept = per_id.where(F.col("versions") == 1).select("t.*")
    return kept.where(F.col("currency_pair").isNull() | (F.char_length("currency_pair") <= MAX_PAIR_CHARS))


def tick_constraint_violations(ticks: DataFrame, source: DataFrame | None = None) -> DataFrame:
    """Distinct raw rows that break the tick table's rules, one row per reason."""
    rows = distinct_rows_by_id(ticks, source).drop("copies")
    flagged = rows.withColumn("versions", F.count(F.lit(1)).over(Window.partitionBy("event_id")))
    reasons = F.array_compact(
        F.array(
            F.when(F.col("versions") > 1, F.lit("conflicting_id")),
            F.when(F.char_length("currency_pair") > MAX_PAIR_CHARS, F.lit("pair_too_long")),
        )
    )
    return flagged.select(*TICK_COLUMNS, F.explode(reasons).alias("reason"))
