"""Tick-to-board latency: how long after a quote the board showed it.

A board change shows a rate.  Its source tick is taken to be the pair's
newest valid tick, at or before the message, whose rate rounded to 5 places
equals the shown rate: an as-of lookup restricted to equal rates.  The lookup
is a skew-safe running maximum over ticks and messages of one
``(pair, rate)`` in time order (``sequence.running_before``), with ticks
ordered before messages of the same millisecond; there is no range join.

The refresh-and-poll cycle targets about 65 seconds (60 s refresh plus a 5 s
poll), so each change is also flagged against that target.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quote_engine.operators.messages import change_gate
from quote_engine.operators.sequence import range_bucket, running_before
from quote_engine.operators.ticks import is_valid

#: Target delay from a tick to the board, in ms.
TARGET_MS = 65_000


def tick_to_board_latency(
    ticks: DataFrame, decoded: DataFrame, *, target_ms: int = TARGET_MS, bucket: Column | None = None
) -> DataFrame:
    """One row per accepted board message: its source tick, the delay in ms, and whether it met the target.

    Messages whose rate matches no earlier tick keep NULL tick columns.
    """
    accepted = change_gate(decoded, bucket)
    rate_key = F.round(F.col("rate"), 5).cast("double")
    tick_rows = ticks.where(is_valid() & F.col("currency_pair").isNotNull() & F.col("event_time").isNotNull()).select(
        F.col("currency_pair").alias("pair"),
        rate_key.alias("rate_key"),
        F.col("event_time").alias("t"),
        F.lit(0).alias("kind"),
        F.struct(F.col("event_time").alias("tick_time"), F.col("event_id").alias("tick_event_id")).alias("tick"),
        F.lit(None).cast("int").alias("partition"),
        F.lit(None).cast("bigint").alias("offset"),
        F.lit(None).cast("timestamp").alias("shown_at"),
        F.lit(None).cast("double").alias("shown_rate"),
    )
    message_rows = accepted.where(F.col("rate").isNotNull()).select(
        F.col("ccy_couple").alias("pair"),
        F.col("rate").alias("rate_key"),
        F.unix_millis("timestamp").alias("t"),
        F.lit(1).alias("kind"),
        F.lit(None).cast(tick_rows.schema["tick"].dataType).alias("tick"),
        "partition",
        "offset",
        F.col("timestamp").alias("shown_at"),
        F.col("rate").alias("shown_rate"),
    )
    # Only ticks whose (pair, rate) some board change shows can be a source: a semi-join on
    # that key set (a few rows per pair) drops the rest before the shuffle.
    shown = message_rows.select("pair", "rate_key").distinct()
    candidates = tick_rows.join(shown, ["pair", "rate_key"], "left_semi")
    rows = candidates.unionByName(message_rows)
    scanned = running_before(
        rows,
        ["pair", "rate_key"],
        ["t", "kind", "partition", "offset"],
        F.col("tick"),
        range_bucket(rows, "t"),
        how="max",
        name="source",
    )
    matched = scanned.where(F.col("kind") == 1).select(
        F.col("pair").alias("ccy_couple"),
        "partition",
        "offset",
        "shown_at",
        F.col("shown_rate").alias("rate"),
        F.col("source.tick_event_id").alias("tick_event_id"),
        F.col("source.tick_time").alias("tick_time"),
        (F.col("t") - F.col("source.tick_time")).alias("latency_ms"),
    )
    unmatched = accepted.where(F.col("rate").isNull()).select(
        "ccy_couple",
        "partition",
        "offset",
        F.col("timestamp").alias("shown_at"),
        "rate",
        F.lit(None).cast("bigint").alias("tick_event_id"),
        F.lit(None).cast("bigint").alias("tick_time"),
        F.lit(None).cast("bigint").alias("latency_ms"),
    )
    out = matched.unionByName(unmatched)
    return out.withColumn("within_target", F.col("latency_ms") <= F.lit(target_ms))
