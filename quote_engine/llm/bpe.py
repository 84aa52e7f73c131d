"""Encodes whole documents with a byte-level BPE tokenizer and decodes them again.

Documents become blocks: the distinct words of some thousand texts, and for each text the places of its words in that
list. Only the word lists meet in a shuffle by word, where every distinct word is encoded once. The ids go back to the
blocks by place, so the shuffles carry each word once a block instead of each text.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quote_engine.llm.encoder import CUT, byte_letters, load_tokenizer

#: Words of a block, some texts more at most, and texts that are worked on at once.
BLOCK_WORDS = 6_000_000
SLICE_TEXTS = 500
#: Words encoded at once.
ENCODED_WORDS = 200_000
#: The words that byte-level BPE keeps apart: contractions, letters, digits and marks with a space before them, and space.
WORDS = r"(?U)'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


def tokenizer_parts(path: str) -> tuple[list[str], list[bytes]]:
    """The added tokens' texts, and the bytes that each id stands for."""
    with open(path, encoding="utf-8") as file:
        saved = json.load(file)
    split = saved.get("pre_tokenizer") or {}
    if saved.get("normalizer") or split.get("type") != "ByteLevel" or split.get("add_prefix_space"):
        raise ValueError(f"{os.path.basename(path)} is not a plain byte-level BPE tokenizer")
    byte_of = {letter: byte for byte, letter in byte_letters().items()}
    pieces = {number: bytes(byte_of[c] for c in piece) for piece, number in saved["model"]["vocab"].items()}
    added = {token["id"]: token["content"] for token in saved["added_tokens"]}
    pieces |= {number: text.encode() for number, text in added.items()}
    return list(added.values()), [pieces.get(number, b"") for number in range(max(pieces) + 1)]


def split_words(text: Column, added: list[str]) -> Column:
    """The text's words in order; an added token is a word of its own wherever it stands.

    Java may not know the newest letters yet. Texts with such characters are cut at white space only.
    """

    def words(part: Column) -> Column:
        known = F.regexp_extract_all(part, F.lit(WORDS), F.lit(0))
        return F.when(part.rlike(r"\p{Cn}"), F.split(part, CUT.pattern, -1)).otherwise(known)

    if not added:
        return words(text)
    token = "|".join("".join(f"\\x{{{ord(c):x}}}" for c in token) for token in sorted(added, key=len, reverse=True))
    between, tokens = F.split(text, token, -1), F.regexp_extract_all(text, F.lit(token), F.lit(0))
    mixed = F.transform(between, lambda part, n: F.concat(words(part), F.slice(tokens, n + 1, 1)))
    return F.when(text.rlike(token), F.flatten(mixed)).otherwise(words(text))


def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, pa.RecordBatch, pa.Array]]:
    """Number, texts (``key`` and ``places`` of the words) and distinct words of each block of a task's texts."""
    first = TaskContext.get().partitionId() << 32
    waiting: list[pa.RecordBatch] = []
    size = count = 0

    def block() -> tuple[int, pa.RecordBatch, pa.Array]:
        table = pa.Table.from_batches(waiting).combine_chunks()
        lists = table.column(1).chunk(0)
        words = lists.flatten().dictionary_encode()
        ends = np.cumsum([0, *lists.value_lengths().to_numpy(zero_copy_only=False)])
        places = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), words.indices)
        texts = pa.record_batch([table.column(0).chunk(0), places], names=["key", "places"])
        return first + count, texts, words.dictionary

    for batch in batches:
        for start in range(0, batch.num_rows, SLICE_TEXTS):
            waiting.append(batch.slice(start, SLICE_TEXTS))
            size += len(waiting[-1].column(1).flatten())
            if size >= BLOCK_WORDS:
                yield block()
                waiting, size, count = [], 0, count + 1
    if waiting:
        yield block()
    waiting = []
    pa.default_memory_pool().release_unused()


def packed(batch: pa.RecordBatch) -> bytes:
    """A record batch as one compressed value."""
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, batch.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as writer:
        writer.write_batch(batch)
    return sink.getvalue().to_pybytes()


def packed_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The texts of each block as one compressed value."""
    for number, texts, _ in blocks(batches):
        yield pa.record_batch([pa.array([number]), pa.array([packed(texts)])], names=["block", "texts"])


def block_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each block's distinct words with their places."""
    for number, _, words in blocks(batches):
        for start in range(0, len(words), 100_000):
            part = words.slice(start, 100_000)
            places = np.arange(start, start + len(part), dtype=np.int32)
            yield pa.record_batch(
                [pa.array(np.full(len(part), number)), pa.array(places), part], names=["block", "place", "word"]
            )


def encoded_words(batches: Iterator[pa.RecordBatch], tokenizer_path: str) -> Iterator[pa.RecordBatch]:
    """Ids of the words, which must come sorted so that equal ones are encoded once; one packed value for each block."""
    tokenizer = load_tokenizer(tokenizer_path)
    waiting: list[pa.RecordBatch] = []
    for batch in chain(batches, [None]):
        if batch is not None:
            waiting.append(batch)
            if sum(map(len, waiting)) < ENCODED_WORDS:
                continue
        if not waiting:
            return
        rows = pa.Table.from_batches(waiting).combine_chunks()
        waiting = []
        rows = rows.take(pc.sort_indices(rows["block"]))
        words = rows["word"].combine_chunks().dictionary_encode()
        found = [e.ids for e in tokenizer.encode_batch_fast(words.dictionary.to_pylist(), add_special_tokens=False)]
        ids = pa.array(found, pa.list_(pa.int32())).take(words.indices)
        numbers, starts = np.unique(rows["block"].to_numpy(), return_index=True)
        encoded = pa.record_batch([rows["place"].combine_chunks(), ids], names=["place", "ids"])
        ends = [*starts[1:], len(encoded)]
        parts = [packed(encoded.slice(start, end - start)) for start, end in zip(starts, ends, strict=True)]
        yield pa.record_batch([pa.array(numbers), pa.array(parts, pa.binary())], names=["block", "words"])


def encode_documents(docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The id column and ``ids`` (array of int) of every row, as the tokenizer itself encodes the whole text.

    Texts of added tokens become these tokens; no others are added. Null and empty texts have no ids. Repeated rows and
    repeated or null ids are encoded row by row. Other columns are left out.
    """
    added, _ = tokenizer_parts(tokenizer_path)
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    rows = docs.select(F.col(id_col).alias("key"), split_words(text, added).alias("words"))

    words = rows.mapInArrow(block_words, "block long, place int, word string")
    words = words.repartition("word").sortWithinPartitions("word")
    encoded = words.mapInArrow(lambda batches: encoded_words(batches, tokenizer_path), "block long, words binary")
    texts = rows.mapInArrow(packed_texts, "block long, texts binary")

    schema = T.StructType([rows.schema["key"], T.StructField("ids", T.ArrayType(T.IntegerType()))])

    def join_ids(texts: pa.Table, encoded: pa.Table) -> pa.Table:
        parts = [batch for part in encoded["words"] for batch in pa.ipc.open_stream(part.as_py())]
        names = pa.schema([("place", pa.int32()), ("ids", pa.list_(pa.int32()))])
        known = pa.Table.from_batches(parts, names)
        known = known["ids"].combine_chunks().take(pc.sort_indices(known["place"]))
        sizes = known.value_lengths().to_numpy(zero_copy_only=False)
        joined = []
        for batch in (batch for part in texts["texts"] for batch in pa.ipc.open_stream(part.as_py())):
            for start in range(0, len(batch), SLICE_TEXTS):
                key, places = batch.slice(start, SLICE_TEXTS).columns
                words = places.flatten()
                before = np.concatenate([[0], np.cumsum(sizes[words.to_numpy()])])
                bounds = before[np.cumsum([0, *places.value_lengths().to_numpy(zero_copy_only=False)])]
                ids = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), known.take(words).flatten())
                joined.append(pa.record_batch([key, ids], names=["key", "ids"]))
        pa.default_memory_pool().release_unused()
        return pa.Table.from_batches(joined)

    joined = texts.groupBy("block").cogroup(encoded.groupBy("block")).applyInArrow(join_ids, schema)
    return joined.withColumnRenamed("key", id_col)


def decode_documents(encoded: DataFrame, tokenizer_path: str, keep: list[str], ids_col: str = "ids") -> DataFrame:
    """The columns ``keep`` and the ``decoded`` text of every row's ids; null ids give an empty text.

    Ids are joined with the table of pieces, whose size is that of the vocabulary, so every task holds it as an array
    with the id as position. Bytes that are no UTF-8 become replacement characters.
    """
    rows = encoded.select(*keep, F.coalesce(ids_col, F.array().cast("array<int>")).alias("_ids"))
    schema = T.StructType([*rows.schema.fields[:-1], T.StructField("decoded", T.StringType())])

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = pa.array(tokenizer_parts(tokenizer_path)[1], pa.binary())
        for batch in (b.slice(start, SLICE_TEXTS) for b in batches for start in range(0, b.num_rows, SLICE_TEXTS)):
            ids = batch.column(len(keep))
            ends = np.cumsum([0, *ids.value_lengths().to_numpy(zero_copy_only=False)])
            found = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pieces.take(ids.flatten()))
            texts = [text.decode("utf-8", "replace") for text in pc.binary_join(found, b"").to_pylist()]
            yield pa.record_batch([*batch.columns[: len(keep)], pa.array(texts, pa.string())], names=schema.names)

    return rows.mapInArrow(decode, schema)
