"""Merging tick rows from several feeds whose pair codes are spelled in different ways."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quote_engine.functions.text import canonical_pair
from quote_engine.session import stored

#: A mended pair code: two three-letter currency codes.
PAIR_CODE = r"^[A-Z]{6}\z"


def mend_pairs(ticks: DataFrame) -> DataFrame:
    """Adds ``code``, the mended spelling of a misspelled ``currency_pair``: canonical letters, up to the first full stop.

    Unicode normalisation runs in Python, so only distinct spellings that are not six plain letters go there.  They are
    stored before rows look theirs up: Spark then knows how few they are, and broadcasts them instead of moving the rows.
    """
    odd = ticks.where(~F.col("currency_pair").rlike(PAIR_CODE)).select(F.col("currency_pair").alias("spelling")).distinct()
    mended = stored(odd.select("spelling", F.substring_index(canonical_pair("spelling"), ".", 1).alias("code")), "spellings")
    rows = ticks.join(mended, F.col("currency_pair") == F.col("spelling"), "left")
    return rows.select(*ticks.columns, "code")


def settle_mended(rows: DataFrame, tasks: int) -> DataFrame:
    """The rows from ``mend_pairs`` with ``mended`` and ``reason``, which is NULL for the history and tells why others stay out.

    Rows without a pair stay, since they count towards the newest event time.  Rows that agree once mended count as one,
    and ``mended`` tells whether any of them was spelled otherwise.  An id whose rows still differ is kept out entirely.
    History rows show the mended pair, the others what they came with.  All of this takes one shuffle of the rows by id,
    among so many ``tasks``.
    """
    pair = F.coalesce("code", "currency_pair")
    sound = pair.isNull() | pair.rlike(PAIR_CODE)
    respelled = F.coalesce(F.col("code") != F.col("currency_pair"), F.lit(False))
    tick = F.when(sound, F.struct("event_time", pair, "rate"))
    sound_first = Window.partitionBy("event_id").orderBy(sound.desc())
    of_id = sound_first.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    judged = rows.repartition(tasks, "event_id").select(
        "*",
        F.min(tick).over(of_id).alias("least"),
        F.max(tick).over(of_id).alias("most"),
        F.bool_or(sound & respelled).over(of_id).alias("mended"),
        F.row_number().over(sound_first).alias("place"),
    )
    reason = F.when(~sound, "bad_pair").when(~F.col("least").eqNullSafe(F.col("most")), "conflicting_id")
    settled = judged.withColumn("reason", reason).where(F.col("reason").isNotNull() | (F.col("place") == 1))
    shown = F.when(F.col("reason").isNull(), pair).otherwise(F.col("currency_pair"))
    return settled.withColumn("currency_pair", shown).drop("code", "least", "most", "place")
