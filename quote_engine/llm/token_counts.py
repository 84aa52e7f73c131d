"""Keeps token counts of documents up to date under edits without encoding whole texts again.

A document's text is cut into segments at places that no token spans. A segment tree over them holds characters and
tokens. An edit finds its segments by character position, encodes only those anew, with a neighbour where the edit
touches their border, and corrects the sums above them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quote_engine.llm.encoder import ChunkEncoder, chunk_encoder

#: Chunks in a new segment; most are a word with the white space before it.
SEGMENT_CHUNKS = 32
#: Texts that a task works on at once.
SLICE_TEXTS = 500
EDITS = "array<struct<start:int,end:int,text:string>>"


def segments(encoder: ChunkEncoder, text: str, parts: int | None = None) -> tuple[list[str], list[int]]:
    """The text's segments and their token counts; with ``parts``, exactly so many, the last ones perhaps empty."""
    chunks = encoder.chunks(text)
    tokens = encoder.count(chunks)
    step = max(-(-len(chunks) // parts), 1) if parts else SEGMENT_CHUNKS
    starts = range(0, len(chunks), step)
    texts, counts = ["".join(chunks[n : n + step]) for n in starts], [sum(tokens[n : n + step]) for n in starts]
    missing = (parts or 1) - len(texts)
    return texts + [""] * missing, counts + [0] * missing


class SegmentTree:
    """Segments of a text under binary trees of their character and token sums."""

    def __init__(self, encoder: ChunkEncoder, texts: list[str], tokens: list[int]):
        self.encoder, self.texts = encoder, texts
        self.leaves = 1 << (len(texts) - 1).bit_length() if texts else 1
        self.chars, self.tokens = [0] * (2 * self.leaves), [0] * (2 * self.leaves)
        self.chars[self.leaves : self.leaves + len(texts)] = map(len, texts)
        self.tokens[self.leaves : self.leaves + len(texts)] = tokens
        for node in range(self.leaves - 1, 0, -1):
            self._sum(node)
        self.encoded_chars = 0

    def _sum(self, node: int) -> None:
        self.chars[node] = self.chars[2 * node] + self.chars[2 * node + 1]
        self.tokens[node] = self.tokens[2 * node] + self.tokens[2 * node + 1]

    def locate(self, position: int) -> tuple[int, int]:
        """The segment that holds the character at this position, and the position inside it."""
        node = 1
        while node < self.leaves:
            node *= 2
            if position >= self.chars[node]:
                position -= self.chars[node]
                node += 1
        return node - self.leaves, position

    def edit(self, start: int, end: int, text: str) -> None:
        """Replaces the characters from ``start`` up to ``end``; positions beyond the text count as its end."""
        size = self.chars[1]
        start = min(max(start, 0), size)
        end = min(max(end, start), size)
        first, inside = self.locate(start) if start < size else (len(self.texts) - 1, len(self.texts[-1]))
        last, rest = self.locate(end) if end < size else (len(self.texts) - 1, len(self.texts[-1]))
        new = self.texts[first][:inside] + text + self.texts[last][rest:]
        while first and not self.encoder.separate(self.texts[first - 1], new):
            first -= 1
            new = self.texts[first] + new
        while last + 1 < len(self.texts) and not self.encoder.separate(new, self.texts[last + 1]):
            last += 1
            new += self.texts[last]
        self.encoded_chars += len(new)
        texts, tokens = segments(self.encoder, new, last + 1 - first)
        self.texts[first : last + 1] = texts
        touched = set()
        for place, (part, count) in enumerate(zip(texts, tokens, strict=True), self.leaves + first):
            self.chars[place], self.tokens[place] = len(part), count
            touched.add(place // 2)
        while touched and touched != {0}:
            for node in touched:
                self._sum(node)
            touched = {node // 2 for node in touched}


def build_trees(
    docs: DataFrame, tokenizer_path: str, keep: list[str], text_col: str = "text"
) -> DataFrame:
    """The columns ``keep`` with the state that later edits need: ``segments`` and ``segment_tokens``, both arrays.

    The sum of ``segment_tokens`` is the whole text's token count. Null and empty texts have one empty segment.
    """
    rows = docs.select(*keep, F.col(text_col).cast("string").alias("_text"))
    new = [T.StructField("segments", T.ArrayType(T.StringType())), T.StructField("segment_tokens", T.ArrayType(T.IntegerType()))]
    schema = T.StructType([*rows.schema.fields[:-1], *new])

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = chunk_encoder(tokenizer_path)
        for batch in (b.slice(start, SLICE_TEXTS) for b in batches for start in range(0, b.num_rows, SLICE_TEXTS)):
            found = [segments(encoder, text.as_py() or "") for text in batch.column(len(keep))]
            texts = pa.array([f[0] for f in found], pa.list_(pa.string()))
            tokens = pa.array([f[1] for f in found], pa.list_(pa.int32()))
            yield pa.record_batch([*batch.columns[: len(keep)], texts, tokens], names=schema.names)

    return rows.mapInArrow(build, schema)


def apply_edits(trees: DataFrame, tokenizer_path: str, keep: list[str], edits_col: str = "edits") -> DataFrame:
    """Applies each row's edits in order: the columns ``keep``, the new state, and the counts.

    ``edits`` is an array of (start, end, text), each in characters of the text as the edits before it left it. Null
    edits and null fields change nothing. ``tokens_before`` and ``n_tokens`` count the whole text before and after,
    ``text_chars`` is its new length and ``encoded_chars`` says how much text was encoded for the edits.
    """
    rows = trees.select(*keep, F.col(edits_col).cast(EDITS).alias("_edits"), "segments", "segment_tokens")
    counts = [T.StructField(name, T.LongType()) for name in ("tokens_before", "n_tokens", "text_chars", "encoded_chars")]
    schema = T.StructType([*rows.schema.fields[: len(keep)], *rows.schema.fields[-2:], *counts])

    def update(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = chunk_encoder(tokenizer_path)
        for batch in (b.slice(start, SLICE_TEXTS) for b in batches for start in range(0, b.num_rows, SLICE_TEXTS)):
            texts, tokens, totals = [], [], []
            for edits, parts, sizes in zip(*batch.columns[len(keep) :], strict=True):
                tree = SegmentTree(encoder, parts.as_py(), sizes.as_py())
                before = tree.tokens[1]
                for edit in edits.as_py() or []:
                    if edit and None not in edit.values():
                        tree.edit(edit["start"], edit["end"], edit["text"])
                texts.append(tree.texts)
                tokens.append(tree.tokens[tree.leaves : tree.leaves + len(tree.texts)])
                totals.append((before, tree.tokens[1], tree.chars[1], tree.encoded_chars))
            state = [pa.array(texts, pa.list_(pa.string())), pa.array(tokens, pa.list_(pa.int32()))]
            numbers = [pa.array(column, pa.int64()) for column in np.array(totals, dtype=np.int64).reshape(-1, 4).T]
            yield pa.record_batch([*batch.columns[: len(keep)], *state, *numbers], names=schema.names)

    return rows.mapInArrow(update, schema)
