"""Encodes texts with a SentencePiece model and places every piece in the original text.

A text is normalised first, which records where each of its characters came from. The normalised text is cut before
runs of space marks, which no piece reaches across, so that the library works on short stretches of long texts. The
lengths of the pieces then lead back to spans of the original's bytes.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quote_engine.llm.character_map import SPACE_MARK, Normalizer

#: Texts whose pieces are held at once.
SLICE_TEXTS = 200
#: Up to 100 words with the space marks before them, or the marks that end a text.
STRETCHES = re.compile(f"(?:{SPACE_MARK}*[^{SPACE_MARK}]+){{1,100}}|{SPACE_MARK}+$")
#: Kinds of pieces in a model file: normal ones, and single bytes for characters that no other piece covers.
NORMAL, BYTE = 1, 6


class PieceEncoder:
    """Ids and source spans of texts, with ids equal to the library's own for the whole text."""

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor
        from sentencepiece import sentencepiece_model_pb2 as files

        saved = files.ModelProto()
        with open(path, "rb") as file:
            saved.ParseFromString(file.read())
        if not saved.trainer_spec.byte_fallback:
            raise ValueError("the model has no pieces for single bytes")
        self.library = SentencePieceProcessor(model_proto=saved.SerializeToString())
        self.normalizer = Normalizer(saved.normalizer_spec)
        self.sizes = np.array([1 if p.type == BYTE else len(p.piece.encode()) for p in saved.pieces])
        self.cuts = self.normalizer.escapes and not any(SPACE_MARK in p.piece.lstrip(SPACE_MARK) for p in saved.pieces)

        spec = saved.normalizer_spec
        spec.precompiled_charsmap, spec.name = b"", "identity"
        spec.add_dummy_prefix = spec.remove_extra_whitespaces = spec.escape_whitespaces = False
        self.plain = SentencePieceProcessor(model_proto=saved.SerializeToString())

    def encode(self, texts: list[str | None]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Ids, and start and end of each piece in the original's bytes, for each text."""
        for original in texts:
            text, starts, ends = self.normalizer.normalize(original or "")
            stretches = STRETCHES.findall(text) if self.cuts else [text]
            ids = np.concatenate(self.plain.encode(stretches or [""], num_threads=1, return_type="numpy"))
            sizes = self.sizes[ids]
            after = np.cumsum(sizes)
            codes = np.frombuffer(text.encode("utf-32-le"), dtype="<u4")
            char_of = np.repeat(np.arange(len(codes)), 1 + (codes >= 0x80) + (codes >= 0x800) + (codes >= 0x10000))
            first, last = char_of[after - sizes], char_of[after - 1]
            yield ids, starts[first], ends[last]


@lru_cache(maxsize=2)
def piece_encoder(path: str) -> PieceEncoder:
    """The encoder that all tasks of a worker process share."""
    return PieceEncoder(path)


def encode_pieces(docs: DataFrame, model_path: str, keep: list[str], text_col: str = "text") -> DataFrame:
    """The columns ``keep``, and ``ids``, ``starts`` and ``ends`` of every text's pieces, all arrays of int.

    A piece stands for the bytes from ``start`` up to ``end`` of the text's UTF-8 form. The space that a model puts before
    a text has no bytes, and pieces of one byte share the span of their character. Ids hold no marks for begin or end.
    Null and empty texts have no pieces. Repeated rows and repeated or null ids are encoded row by row. ``keep`` must not
    hold the names of the result's own columns. The model needs pieces for single bytes.
    """
    rows = docs.select(*keep, F.col(text_col).cast("string").alias("_text"))
    new = [T.StructField(name, T.ArrayType(T.IntegerType())) for name in ("ids", "starts", "ends")]
    schema = T.StructType([*rows.schema.fields[:-1], *new])

    def lists(arrays: list[np.ndarray]) -> pa.Array:
        bounds = np.cumsum([0, *map(len, arrays)])
        return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(np.concatenate(arrays).astype(np.int32)))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = piece_encoder(model_path)
        for batch in (b.slice(start, SLICE_TEXTS) for b in batches for start in range(0, b.num_rows, SLICE_TEXTS)):
            found = zip(*encoder.encode(batch.column(len(keep)).to_pylist()), strict=True)
            yield pa.record_batch([*batch.columns[: len(keep)], *(lists(list(arrays)) for arrays in found)], names=schema.names)

    return rows.mapInArrow(encode, schema)


def decode_pieces(encoded: DataFrame, model_path: str, keep: list[str], ids_col: str = "ids") -> DataFrame:
    """The columns ``keep`` and the ``decoded`` text of every row's ids; null ids give an empty text.

    Bytes that are no UTF-8 become replacement characters. Ids outside the model raise an error.
    """
    rows = encoded.select(*keep, F.coalesce(ids_col, F.array().cast("array<int>")).alias("_ids"))
    schema = T.StructType([*rows.schema.fields[:-1], T.StructField("decoded", T.StringType())])

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        library = piece_encoder(model_path).library
        for batch in (b.slice(start, SLICE_TEXTS) for b in batches for start in range(0, b.num_rows, SLICE_TEXTS)):
            lists = batch.column(len(keep))
            ids = np.split(lists.flatten().to_numpy(), np.cumsum(lists.value_lengths())[:-1])
            texts = library.decode(ids, num_threads=1)
            yield pa.record_batch([*batch.columns[: len(keep)], pa.array(texts, pa.string())], names=schema.names)

    return rows.mapInArrow(decode, schema)
