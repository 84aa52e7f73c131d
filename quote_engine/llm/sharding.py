"""Deals documents to shards of near equal size in one global order.

Splitters drawn from a sample weighted by size cut the key space into many ranges. Exact sizes per range, and running
sums inside each range, then give every document its place in the global order, and its shard follows from the bytes
before it. Copies of one text stay together; a text whose copies fill much of a shard has ranges of its own, which are
subdivided by row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quote_engine.session import stored

#: Bytes that each record takes besides its text.
RECORD_BYTES = 16
#: Ranges for each shard at least, rows for each range at most (on average), and sampled keys for each range.
RANGES_PER_SHARD = 4
ROWS_PER_RANGE = 1_000_000
SAMPLES_PER_RANGE = 20
#: Copies of one text go to one shard up to this share of its bytes.
WHOLE_SHARE = 0.05
#: Stands for all texts of a range but the heavy ones.
OTHERS = -(2**63)


def range_of(rows: DataFrame, key: str, splitters: list[int], name: str) -> DataFrame:
    """Adds the number of splitters at or below the key, by binary search in a constant array."""
    steps = len(splitters).bit_length()
    padded = splitters + [2**63 - 1] * (2**steps - 1 - len(splitters))
    table = F.split(F.lit(",".join(map(str, padded))), ",").cast("array<bigint>")
    rows = rows.withColumn(name, F.lit(0))
    for step in (2**n for n in reversed(range(steps))):
        above = F.get(table, F.col(name) + (step - 1)) <= F.col(key)
        rows = rows.withColumn(name, F.col(name) + F.when(above, step).otherwise(0))
    return rows.withColumn(name, F.least(F.col(name), F.lit(len(splitters))))


def sampled_splitters(rows: DataFrame, ranges: int, total_bytes: int) -> list[int]:
    """Quantile boundaries of a key sample in which each row's chance is in proportion to its size."""
    chance = F.col("size") * F.lit(ranges * SAMPLES_PER_RANGE / total_bytes)
    uniform = F.pmod(F.xxhash64("id", "key", "crc"), F.lit(2**52)) / F.lit(float(2**52))
    quantiles = [n / ranges for n in range(1, ranges)]
    found = rows.where(uniform < chance).agg(F.percentile_approx("key", quantiles, 100 * ranges)).first()[0]
    return sorted(set(found or []))


def _position(total: str) -> Column:
    return F.coalesce(F.col(total), F.lit(0))


def shard_documents(docs: DataFrame, shards: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Id, ``size``, ``text_crc32``, ``shard`` (from 0) and ``slot`` (gapless from 0 in its shard) of every row.

    Shards differ in bytes by about one document, or one group of equal texts of up to WHOLE_SHARE of a shard, which is not
    divided. Equal texts always lie next to each other. A null text counts as empty.
    Repeated rows and repeated or null ids are placed row by row. An empty table gives no rows. Other columns are left
    out.

    The texts are read once; all further work is on narrow rows of id, size and hashes.
    """
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    rows = docs.select(
        F.col(id_col).alias("id"),
        (F.octet_length(text) + F.lit(RECORD_BYTES)).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("crc"),
        F.xxhash64(text).alias("key"),
        F.monotonically_increasing_id().alias("row"),
    )
    rows = stored(rows, "sharding")
    total = rows.agg(F.sum("size").alias("bytes"), F.count("*").alias("rows")).first()
    total_bytes = total["bytes"] or 1
    ranges = max(shards * RANGES_PER_SHARD, total["rows"] // ROWS_PER_RANGE)
    ranged = range_of(rows, "key", sampled_splitters(rows, ranges, total_bytes), "range")

    heavy = rows.groupBy("key").agg(F.sum("size").alias("bytes")).where(F.col("bytes") > WHOLE_SHARE * total_bytes / shards)
    heavy = heavy.select("key", F.ceil(F.col("bytes") * ranges / (2 * total_bytes)).cast("int").alias("parts"))
    split = (
        ranged.join(F.broadcast(heavy), "key", "left")
        .withColumn("text", F.when(F.col("parts").isNotNull(), F.col("key")).otherwise(F.lit(OTHERS)))
        .withColumn("part", F.coalesce(F.pmod(F.xxhash64("row"), F.col("parts")), F.lit(0)))
    )

    group = ["range", "text", "part"]
    before = Window.orderBy(*group).rowsBetween(Window.unboundedPreceding, -1)
    starts = split.groupBy(*group).agg(F.sum("size").alias("bytes"), F.count("*").alias("n"))
    starts = starts.select(
        *group, F.sum("bytes").over(before).alias("bytes_before"), F.sum("n").over(before).alias("rows_before")
    )
    inside = Window.partitionBy(*group).orderBy("key", "id", "row")
    placed = split.withColumn("end", F.sum("size").over(inside.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    placed = placed.withColumn("at", F.row_number().over(inside))
    # A light text's copies share the middle of them all; a heavy one's rows have their own.
    copies = Window.partitionBy(*group, F.when(F.col("parts").isNull(), F.col("key")).otherwise(F.col("row")))
    middle = F.min(F.col("end") - F.col("size")).over(copies) + F.max("end").over(copies)
    placed = placed.withColumn("middle", middle).join(F.broadcast(starts), group)
    middle = 2 * _position("bytes_before") + F.col("middle")
    shard = F.least(F.floor(middle * shards / (2 * total_bytes)).cast("int"), F.lit(shards - 1))
    placed = stored(
        placed.select("id", "size", "crc", shard.alias("shard"), (_position("rows_before") + F.col("at")).alias("at")),
        "sharding",
    )
    first = placed.groupBy("shard").agg(F.min("at").alias("first"))
    return placed.join(F.broadcast(first), "shard").select(
        F.col("id").alias(id_col), "size", F.col("crc").alias("text_crc32"), "shard", (F.col("at") - F.col("first")).alias("slot")
    )
