"""Ordered operations per key that stay balanced when one key is hot.

A window partitioned by pair alone sends every row of a pair to one task; a
pair holding a third of the data would then hold a third of the job.  The
helpers here split each key's ordered rows into buckets (a column that never
decreases along the order, such as a time range), run the window inside
``(key, bucket)``, and stitch bucket boundaries from a per-bucket summary:

* the summary is a ``groupBy(key, bucket)`` with partial aggregation;
* the window over the summary holds one row per bucket of a key, and the
  bucket count grows only with the data (one bucket per million rows, at
  least 16,384), never with one key's share of it;
* the summary is joined back on ``(key, bucket)``, the same keys the final
  window partitions by, so the large side is shuffled once.

Order columns must give a total order within a key (ties broken by the
caller), and key columns must not be NULL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_B = "_seq_bucket"
_E = "_seq_edge"
_C = "_seq_carry"
_T = "_seq_total"

#: Smallest number of range buckets a key's order is split into.
TARGET_BUCKETS = 1 << 14
#: Rows per bucket, over all keys, beyond which the bucket count grows with the data.
ROWS_PER_BUCKET = 1_000_000
#: Rows that one task sorts or groups; more rows make more tasks, not larger ones.
ROWS_PER_TASK = 250_000


#: Quantiles between which buckets have equal widths; close together at both ends, where outliers lie.
QUANTILES = [0.0005, 0.002, 0.01, 0.05, *(n / 10 for n in range(1, 10)), 0.95, 0.99, 0.998, 0.9995]


def task_count(source: DataFrame) -> int:
    """Tasks among which to divide the rows of a table; pass the raw source, whose rows Parquet footers count."""
    return source.count() // ROWS_PER_TASK + 1


def range_bucket(df: DataFrame, column: str | Column, target: int | None = None) -> Column:
    """A bucket number, never decreasing with the value, for a numeric ordering column.

    Quantiles of the column cut its range into sections. Each section gets buckets in proportion to its rows, of equal
    width, so a few values far from the rest take few buckets and leave the others as narrow as before.

    The quantiles and the row count come from one aggregate.  Without a ``target`` the bucket count is
    ``max(TARGET_BUCKETS, rows / ROWS_PER_BUCKET)``, so evenly spread rows put at most about a million rows, of all
    keys together, in a bucket, and a key's per-bucket summary has at most one row per million input rows.  Pass the raw
    source rather than a derived frame: the bounds stay valid for every frame derived from it, and the pass reads one
    column instead of re-running upstream shuffles.
    """
    expr = F.col(column) if isinstance(column, str) else column
    row = df.agg(
        F.min(expr).alias("lo"), F.max(expr).alias("hi"), F.count(expr).alias("n"), F.percentile_approx(expr, QUANTILES).alias("q")
    ).first()
    if not row["n"]:
        return F.when(expr.isNotNull(), F.lit(0).cast("bigint"))
    if target is None:
        target = max(TARGET_BUCKETS, row["n"] // ROWS_PER_BUCKET)
    edges = [int(x) for x in (row["lo"], *row["q"], row["hi"])]
    bucket, first = None, 0
    for start, end, low, high in zip(edges, edges[1:], [0, *QUANTILES], [*QUANTILES, 1], strict=False):
        if end == start and end != edges[-1]:
            continue
        count = max(1, min(round(target * (high - low)), end - start + 1))
        width = (end - start) / count or 1.0
        inside = F.floor((expr.cast("double") - F.lit(float(start))) / F.lit(width))
        number = F.lit(first) + F.greatest(F.lit(0), F.least(inside, F.lit(count - 1)))
        below = expr < F.lit(end)
        bucket = F.when(below, number) if bucket is None else bucket.when(below, number)
        first += count
    return F.when(expr.isNotNull(), bucket.otherwise(F.lit(first))).cast("bigint")


def neighbor(
    df: DataFrame,
    keys: list[str],
    order: list[str],
    carry: list[str],
    bucket: Column,
    *,
    direction: str = "previous",
    name: str = "prev",
    tasks: int | None = None,
) -> DataFrame:
    """Adds struct ``name`` with the ``order + carry`` fields of the previous (or next) row of the same key.

    NULL for a key's first (or last) row.  ``tasks`` as in ``running_before``.
    """
    if direction not in ("previous", "next"):
        raise ValueError("direction must be 'previous' or 'next'")
    fields = list(dict.fromkeys(order + carry))
    rec = F.struct(*[F.col(c) for c in fields])
    shift = F.lag if direction == "previous" else F.lead
    edge = F.max(rec) if direction == "previous" else F.min(rec)
    b = df.withColumn(_B, bucket)
    edges = b.groupBy(*keys, _B).agg(edge.alias(_E))
    carry_in = edges.select(*keys, _B, shift(_E).over(Window.partitionBy(*keys).orderBy(_B)).alias(_C))
    within = Window.partitionBy(*keys, _B).orderBy(*order)
    b = b.repartition(tasks, *keys, _B) if tasks else b
    return (
        b.join(carry_in, keys + [_B], "left")
        .withColumn(name, F.coalesce(shift(rec).over(within), F.col(_C)))
        .drop(_B, _C)
    )


def running_before(
    df: DataFrame,
    keys: list[str],
    order: list[str],
    value: Column,
    bucket: Column,
    *,
    how: str = "sum",
    name: str = "before",
    strictly_smaller: bool = False,
    tasks: int | None = None,
) -> DataFrame:
    """Adds ``name``: the sum (or max) of ``value`` over the key's rows strictly before each row.

    A sum starts at 0; a max is NULL when nothing comes before.  With
    ``strictly_smaller`` (one numeric order column) rows tied with the current
    one on that column are left out too, and ties must share a bucket.
    ``tasks`` sets how many tasks share the rows (default: Spark's own choice).
    """
    if how not in ("sum", "max"):
        raise ValueError("how must be 'sum' or 'max'")
    agg = F.sum if how == "sum" else F.max
    b = df.withColumn(_B, bucket).withColumn(_E, value)
    totals = b.groupBy(*keys, _B).agg(agg(_E).alias(_T))
    prior = Window.partitionBy(*keys).orderBy(_B).rowsBetween(Window.unboundedPreceding, -1)
    carry_in = totals.select(*keys, _B, agg(_T).over(prior).alias(_C))
    frame = Window.partitionBy(*keys, _B).orderBy(*order)
    if strictly_smaller:
        if len(order) != 1:
            raise ValueError("strictly_smaller needs a single order column")
        frame = frame.rangeBetween(Window.unboundedPreceding, -1)
    else:
        frame = frame.rowsBetween(Window.unboundedPreceding, -1)
    within = agg(_E).over(frame)
    if how == "sum":
        combined = F.coalesce(within, F.lit(0)) + F.coalesce(F.col(_C), F.lit(0))
    else:
        combined = F.greatest(within, F.col(_C))
    b = b.repartition(tasks, *keys, _B) if tasks else b
    return b.join(carry_in, keys + [_B], "left").withColumn(name, combined).drop(_B, _C, _E)


def global_position(df: DataFrame, order: list[str], bucket: Column, name: str = "position") -> DataFrame:
    """Adds ``name``: the 1-based rank of each row in ``order`` over the whole DataFrame.

    Rows are numbered inside range buckets and offset by the counts of the
    buckets before them, so no task has to sort the whole input.
    """
    b = df.withColumn(_B, bucket)
    counts = b.groupBy(_B).agg(F.count(F.lit(1)).alias(_T))
    offsets = counts.select(
        _B,
        F.coalesce(
            F.sum(_T).over(Window.orderBy(_B).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias(_C),
    )
    within = F.row_number().over(Window.partitionBy(_B).orderBy(*order))
    return b.join(offsets, [_B], "left").withColumn(name, (F.col(_C) + within).cast("bigint")).drop(_B, _C)


def ordered_context(
    df: DataFrame,
    keys: list[str],
    order: list[str],
    bucket: Column,
    *,
    previous: list[str] | None = None,
    following: list[str] | None = None,
    rank: str | None = None,
    count_before: tuple[str, Column] | None = None,
    tasks: int | None = None,
) -> DataFrame:
    """Previous row, next row, rank and a conditional running count within the key, in one pass.

    Adds struct ``prev`` (``order + previous`` fields of the previous row) when
    ``previous`` is given, struct ``next`` (``order + following``) when
    ``following`` is given, column ``rank`` (1-based) when named, and, for
    ``count_before=(name, condition)``, the number of earlier rows of the key
    where ``condition`` holds.  Equivalent to several ``neighbor`` and
    ``running_before`` calls, with one shuffle of the large side.  ``tasks`` as there.
    """
    prev_rec = F.struct(*[F.col(c) for c in dict.fromkeys(order + (previous or []))])
    next_rec = F.struct(*[F.col(c) for c in dict.fromkeys(order + (following or []))])
    b = df.withColumn(_B, bucket).withColumn("_seq_hit", (count_before[1] if count_before else F.lit(False)).cast("int"))
    summary = b.groupBy(*keys, _B).agg(
        F.max(prev_rec).alias("_seq_last"),
        F.min(next_rec).alias("_seq_first"),
        F.count(F.lit(1)).alias(_T),
        F.sum("_seq_hit").alias("_seq_hits"),
    )
    per_key = Window.partitionBy(*keys).orderBy(_B)
    earlier = per_key.rowsBetween(Window.unboundedPreceding, -1)
    carry = summary.select(
        *keys,
        _B,
        F.lag("_seq_last").over(per_key).alias("_seq_prev_in"),
        F.lead("_seq_first").over(per_key).alias("_seq_next_in"),
        F.coalesce(F.sum(_T).over(earlier), F.lit(0)).alias(_C),
        F.coalesce(F.sum("_seq_hits").over(earlier), F.lit(0)).alias("_seq_hits_in"),
    )
    within = Window.partitionBy(*keys, _B).orderBy(*order)
    b = b.repartition(tasks, *keys, _B) if tasks else b
    out = b.join(carry, keys + [_B], "left")
    if previous is not None:
        out = out.withColumn("prev", F.coalesce(F.lag(prev_rec).over(within), F.col("_seq_prev_in")))
    if following is not None:
        out = out.withColumn("next", F.coalesce(F.lead(next_rec).over(within), F.col("_seq_next_in")))
    if rank:
        out = out.withColumn(rank, (F.row_number().over(within) + F.col(_C)).cast("bigint"))
    if count_before:
        hits = F.coalesce(F.sum("_seq_hit").over(within.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
        out = out.withColumn(count_before[0], (hits + F.col("_seq_hits_in")).cast("bigint"))
    return out.drop(_B, _C, "_seq_prev_in", "_seq_next_in", "_seq_hit", "_seq_hits_in")
