"""Draws documents that resemble a target collection, by importance weights over hashed words and word runs.

Words and runs of words fall into buckets. A bucket that is more frequent in the target than in the documents has a
positive gain, and a document's weight is the sum of its features' gains. Noise of the Gumbel distribution is added to
the weights, so the highest scores are a weighted sample without replacement, and any rerun draws the same one.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quote_engine.llm.sharding import range_of
from quote_engine.llm.span_checksums import span_checksums
from quote_engine.session import stored

#: Bytes of text worked on at once; a longer text is worked on alone.
SLICE_BYTES = 1 << 20
#: Rows, on average, of the ranges in which scores are put in order, and ranges at least.
ROWS_PER_RANGE = 500_000
MIN_RANGES = 32

#: Bytes that belong to words (digits, letters, all beyond ASCII), with A-Z in lower case; 0 for the others.
WORD_BYTES = np.zeros(256, dtype=np.uint8)
for _first, _last in ((0x30, 0x39), (0x61, 0x7A), (0x80, 0xFF)):
    WORD_BYTES[_first : _last + 1] = np.arange(_first, _last + 1)
WORD_BYTES[0x41:0x5B] = np.arange(0x61, 0x7B)


def text_slices(texts: pa.Array) -> Iterator[list[bytes]]:
    """The texts in order, in lists of about SLICE_BYTES; null texts are empty."""
    sizes = pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False)
    cuts = np.flatnonzero(np.diff(np.cumsum(sizes, dtype=np.int64) // SLICE_BYTES)) + 1
    bounds = [0, *cuts.tolist(), len(texts)]
    for start, end in zip(bounds, bounds[1:], strict=False):
        if end > start:
            yield [text or b"" for text in texts.slice(start, end - start).to_pylist()]


def text_features(texts: list[bytes], longest_run: int, buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Number of words of each text, and text and bucket of every feature: runs of 1 to ``longest_run`` words."""
    data = WORD_BYTES[np.frombuffer(b" ".join([*texts, b""]), dtype=np.uint8)]
    inside = data > 0
    edges = np.diff(inside, prepend=False, append=False)
    bounds = np.flatnonzero(edges).reshape(-1, 2)
    lengths = bounds[:, 1] - bounds[:, 0]
    text_ends = np.cumsum([len(text) + 1 for text in texts])
    words = np.diff(np.searchsorted(bounds[:, 0], text_ends), prepend=0)
    text_of = np.repeat(np.arange(len(texts)), words)

    # Only the words are left, each with one space after it, so that a run of words is one span.
    inside[bounds[:, 1]] = True
    data = np.where(data[inside] > 0, data[inside], np.uint8(0x20))
    starts = np.cumsum(lengths + 1) - lengths - 1
    ends = starts + lengths
    owners, found = [], []
    for run in range(1, longest_run + 1):
        count = max(len(starts) - run + 1, 0)
        first = np.flatnonzero(text_of[:count] == text_of[run - 1 :][:count])
        sums = span_checksums(data, starts[first], ends[first + run - 1] - starts[first])
        owners.append(text_of[first])
        found.append(sums % np.uint32(buckets))
    return words, np.concatenate(owners), np.concatenate(found)


def bucket_counts(texts: DataFrame, text_col: str, longest_run: int, buckets: int) -> np.ndarray:
    """Features of all texts in each bucket. Every task sends at most one row a bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, dtype=np.int64)
        for batch in batches:
            for part in text_slices(batch.column(0)):
                total += np.bincount(text_features(part, longest_run, buckets)[2], minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.record_batch([pa.array(used), pa.array(total[used])], names=["bucket", "n"])

    rows = texts.select(F.col(text_col).cast("string").cast("binary")).mapInArrow(count, "bucket long, n long")
    counts = np.zeros(buckets, dtype=np.int64)
    for row in rows.groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        counts[row["bucket"]] = row["n"]
    return counts


def bucket_gains(of_docs: np.ndarray, of_target: np.ndarray) -> np.ndarray:
    """Gain of each bucket: a thousand times the log ratio of its smoothed shares in the target and the documents."""
    size, all_docs, all_target = len(of_docs), int(of_docs.sum()), int(of_target.sum())
    return np.array(
        [
            math.floor(1000 * math.log((t + 1) * (all_docs + size) / ((s + 1) * (all_target + size))))
            for s, t in zip(of_docs.tolist(), of_target.tolist(), strict=True)
        ]
    )


def gumbel_noise(id_col: str, seed: int) -> Column:
    """Noise in thousandths that follows from the seed and the id alone; a null id counts as an empty one."""
    key = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_col).cast("string"), F.lit("")))
    uniform = (F.conv(F.substring(F.sha2(key, 256), 1, 8), 16, 10).cast("long") + F.lit(0.5)) / F.lit(2.0**32)
    return F.floor(F.lit(-1000.0) * F.log(-F.log(uniform))).cast("long")


def weighted_documents(docs: DataFrame, gains: np.ndarray, longest_run: int, id_col: str, text_col: str) -> DataFrame:
    """Id, ``n_words``, ``n_features`` and ``weight`` of every document."""
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").cast("binary").alias("text"))
    counts = [T.StructField(name, T.LongType()) for name in ("n_words", "n_features", "weight")]

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for part in text_slices(batch.column(1)):
                words, owners, buckets = text_features(part, longest_run, len(gains))
                features = np.bincount(owners, minlength=len(part))
                weights = np.bincount(owners, weights=gains[buckets], minlength=len(part))
                found.append(np.stack([words, features, weights.astype(np.int64)]))
            if found:
                columns = [pa.array(column) for column in np.concatenate(found, axis=1)]
                yield pa.record_batch([batch.column(0), *columns], names=["id", "n_words", "n_features", "weight"])

    return rows.mapInArrow(weigh, T.StructType([rows.schema["id"], *counts]))


def ranked(scored: DataFrame, drawn: int, eligible_rows: int, eligible: Column) -> DataFrame:
    """Adds ``rank`` from 1, by falling score and then rising id, to the first ``drawn`` eligible rows; null elsewhere.

    Quantiles of the scores cut the rows into ranges. The rows of earlier ranges give each range its first rank, so only
    ranges that reach into the draw are sorted, each in a task of its own.
    """
    ranges = max(MIN_RANGES, eligible_rows // ROWS_PER_RANGE)
    keyed = scored.withColumn("key", F.when(eligible, -F.col("score")))
    quantiles = [n / ranges for n in range(1, ranges)]
    splitters = keyed.agg(F.percentile_approx("key", quantiles, 100 * ranges)).first()[0]
    keyed = range_of(keyed, "key", sorted(set(splitters or [])), "range")
    before = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    starts = keyed.where("key IS NOT NULL").groupBy("range").agg(F.count("*").alias("n"))
    starts = starts.select("range", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    placed = keyed.join(F.broadcast(starts), "range", "left")

    reached = F.col("key").isNotNull() & (F.col("before") < drawn)
    place = F.col("before") + F.row_number().over(Window.partitionBy("range").orderBy("key", "id"))
    first = placed.where(reached).withColumn("rank", place)
    first = first.withColumn("rank", F.when(F.col("rank") <= drawn, F.col("rank")))
    rest = placed.where(~reached).withColumn("rank", F.lit(None).cast("long"))
    return first.unionByName(rest).drop("key", "range", "before")


def resample_documents(
    docs: DataFrame,
    target: DataFrame,
    percent: int = 10,
    min_words: int = 20,
    longest_run: int = 2,
    buckets: int = 10_000,
    seed: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
    target_col: str = "text",
) -> DataFrame:
    """Id, ``n_words``, ``n_features``, ``weight``, ``score`` and ``rank`` of every document.

    Of the documents with at least ``min_words`` words, ``percent`` in a hundred (rounded down) are drawn; the others
    have no rank. A null or empty text has no features and the weight 0. Repeated rows are weighed and ranked row by
    row; equal scores rank by id, null ids first. An empty target leaves all gains to the documents' own frequencies; an
    empty table of documents gives no rows. Other columns are left out.

    The texts are read twice, once for the counts and once for the weights. Both tables of counts have ``buckets``
    entries, whatever the size of the input.
    """
    of_docs = bucket_counts(docs, text_col, longest_run, buckets)
    gains = bucket_gains(of_docs, bucket_counts(target, target_col, longest_run, buckets))
    weighted = weighted_documents(docs, gains, longest_run, id_col, text_col)
    scored = stored(weighted.withColumn("score", F.col("weight") + gumbel_noise("id", seed)), "resampling")
    eligible = F.col("n_words") >= min_words
    count = scored.where(eligible).count()
    return ranked(scored, count * percent // 100, count, eligible).withColumnRenamed("id", id_col)
