"""Packs tokenized documents into training sequences without padding and without mixing documents.

A document of n tokens is cut into pieces whose lengths are powers of two: whole pieces of the longest length, then one
piece for each bit set in the rest. Every piece is a sequence of its own. Sequences of equal length share a bucket, and
a trainer draws each batch from one bucket, so nothing is padded.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quote_engine.llm.encoder import chunk_encoder

#: Texts encoded at once, and bytes of ids handed to Spark at once.
SLICE_TEXTS = 200
OUTPUT_BYTES = 8 << 20


def binary_pieces(tokens: int, longest: int = 4096) -> list[tuple[int, int]]:
    """(start, length) of a document's pieces, in order; lengths are powers of two up to ``longest``."""
    pieces = [(start, longest) for start in range(0, tokens - longest + 1, longest)]
    start = len(pieces) * longest
    length = longest // 2
    while length:
        if (tokens - start) & length:
            pieces.append((start, length))
            start += length
        length //= 2
    return pieces


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    longest: int = 4096,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """One row per piece of every document, each followed by the token ``end_id``.

    Columns: the id column, ``start`` and ``length`` of the piece in its document, ``ids`` (little-endian unsigned
    32-bit), ``doc_tokens``, ``sequence_id``, ``offset`` in the sequence (always 0) and ``bucket`` (the sequence
    length). A null or empty text is one piece with the end token. Repeated rows and repeated or null ids are packed
    row by row. Other columns are left out. An empty table gives no rows.

    Documents are cut where they lie: nothing is shuffled, and a task holds one batch of texts at a time.
    """
    if longest < 1 or longest & (longest - 1):
        raise ValueError("longest must be a power of two")
    rows = docs.select(F.col(id_col).alias("key"), F.col(text_col).cast("string").alias("text"))
    schema = T.StructType(
        [
            T.StructField("key", rows.schema["key"].dataType),
            T.StructField("start", T.LongType()),
            T.StructField("length", T.LongType()),
            T.StructField("ids", T.BinaryType()),
            T.StructField("doc_tokens", T.LongType()),
        ]
    )
    end = np.array([end_id], dtype="<u4").tobytes()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = chunk_encoder(tokenizer_path)
        for batch in batches:
            row, start, length, ids, total, size = [], [], [], [], [], 0

            def packed() -> pa.RecordBatch:
                keys = batch.column(0).take(pa.array(row, pa.int64()))
                columns = [pa.array(start, pa.int64()), pa.array(length, pa.int64()), pa.array(ids, pa.binary())]
                return pa.record_batch([keys, *columns, pa.array(total, pa.int64())], names=schema.names)

            slices = (batch.column(1).slice(start, SLICE_TEXTS) for start in range(0, batch.num_rows, SLICE_TEXTS))
            for number, encoded in enumerate(ids for texts in slices for ids in encoder.encode(texts.to_pylist())):
                tokens = encoded + end
                count = len(tokens) // 4
                for first, width in binary_pieces(count, longest):
                    row.append(number)
                    start.append(first)
                    length.append(width)
                    ids.append(tokens[4 * first : 4 * (first + width)])
                    total.append(count)
                size += len(tokens)
                if size >= OUTPUT_BYTES:
                    yield packed()
                    row, start, length, ids, total, size = [], [], [], [], [], 0
            if row:
                yield packed()

    return (
        rows.mapInArrow(pack, schema)
        .withColumnRenamed("key", id_col)
        .withColumn("sequence_id", F.monotonically_increasing_id())
        .withColumn("offset", F.lit(0).cast("long"))
        .withColumn("bucket", F.col("length").cast("int"))
    )


def write_buckets(pieces: DataFrame, path: str) -> None:
    """Writes the sequences with one folder per length, from which batches of equal length are read."""
    pieces.write.partitionBy("bucket").parquet(path)
