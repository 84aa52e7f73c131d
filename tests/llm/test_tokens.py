"""Encoding, decoding, packing and edit-aware counts against the tokenizers library itself."""

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from quote_engine.llm.bpe import decode_documents, encode_documents
from quote_engine.llm.encoder import ChunkEncoder, load_tokenizer
from quote_engine.llm.packing import binary_pieces, pack_documents, write_buckets
from quote_engine.llm.token_counts import SegmentTree, apply_edits, build_trees, segments

BYTES, WORDS = "byte_bpe_50k.json", "word_bpe_49k.json"


@pytest.mark.parametrize("table", ["odd_docs", "documents"])
def test_encode_and_decode_match_the_library(request, tokenizer_file, table):
    docs = request.getfixturevalue(table)
    tokenizer = load_tokenizer(tokenizer_file(BYTES))
    encoded = encode_documents(docs, tokenizer_file(BYTES))
    got = decode_documents(encoded, tokenizer_file(BYTES), ["doc_id", "ids"]).collect()
    wanted = []
    for row in docs.select("doc_id", "text").collect():
        ids = tokenizer.encode(row["text"] or "", add_special_tokens=False).ids
        wanted.append((row["doc_id"], tuple(ids), tokenizer.decode(ids, skip_special_tokens=False)))
    assert Counter((row["doc_id"], tuple(row["ids"]), row["decoded"]) for row in got) == Counter(wanted)


def test_empty_table_encodes_to_nothing(odd_docs, tokenizer_file):
    assert encode_documents(odd_docs.limit(0), tokenizer_file(BYTES)).count() == 0


def test_binary_pieces():
    assert binary_pieces(1) == [(0, 1)]
    assert binary_pieces(2 * 4096 + 7) == [(0, 4096), (4096, 4096), (8192, 4), (8196, 2), (8198, 1)]
    for tokens in range(1, 300):
        pieces = binary_pieces(tokens, 16)
        assert sum(length for _, length in pieces) == tokens
        assert [start for start, _ in pieces] == [sum(length for _, length in pieces[:n]) for n in range(len(pieces))]


@pytest.mark.parametrize("table", ["odd_docs", "documents"])
def test_pieces_hold_every_token_once(request, tokenizer_file, table):
    docs = request.getfixturevalue(table)
    tokenizer = load_tokenizer(tokenizer_file(WORDS))
    wanted = Counter()
    for row in docs.select("doc_id", "text").collect():
        ids = np.array([*tokenizer.encode(row["text"] or "", add_special_tokens=False).ids, 2], dtype="<u4")
        for start, length in binary_pieces(len(ids)):
            wanted[row["doc_id"], start, length, ids[start : start + length].tobytes(), len(ids)] += 1
    pieces = pack_documents(docs, tokenizer_file(WORDS), end_id=2).collect()
    got = Counter((p["doc_id"], p["start"], p["length"], bytes(p["ids"]), p["doc_tokens"]) for p in pieces)
    assert got == wanted
    assert len({p["sequence_id"] for p in pieces}) == len(pieces)


def test_buckets_are_folders(spark, odd_docs, tokenizer_file, scratch):
    pieces = pack_documents(odd_docs, tokenizer_file(WORDS), end_id=2)
    write_buckets(pieces, f"{scratch}/buckets")
    read = spark.read.parquet(f"{scratch}/buckets")
    assert read.count() == pieces.count()
    assert read.where("bucket <> length").count() == 0


def test_random_edits_keep_the_count(tokenizer_file):
    encoder = ChunkEncoder(tokenizer_file(BYTES))
    rng = random.Random(3)
    bits = [" ", "  ", "\n", "a", "word", " the", "'s", ".", " ", "café ", "12", "", "<|endoftext|>", "x y z " * 40, "你好", "。", "\u00a0"]
    for _ in range(60):
        text = "".join(rng.choices(bits, k=rng.choice([0, 1, 5, 200])))
        tree = SegmentTree(encoder, *segments(encoder, text))
        for _ in range(12):
            start = rng.randint(0, len(text) + 2)
            end = start + rng.choice([0, 0, 1, 3, 40, 1000])
            new = "".join(rng.choices(bits, k=rng.randint(0, 3)))
            tree.edit(start, end, new)
            text = text[:start] + new + text[max(end, start) :]
            assert "".join(tree.texts) == text
            assert tree.tokens[1] == len(encoder.tokenizer.encode(text, add_special_tokens=False).ids)


@pytest.mark.parametrize("part", ["plain words, ", "你好世界。今天天气很好，", "a\u00a0hard space and words "])
def test_an_edit_encodes_only_its_surroundings(tokenizer_file, part):
    encoder = ChunkEncoder(tokenizer_file(BYTES))
    text = part * 1500
    tree = SegmentTree(encoder, *segments(encoder, text))
    tree.edit(9000, 9001, "x")
    assert tree.tokens[1] == len(encoder.tokenizer.encode(text[:9000] + "x" + text[9001:], add_special_tokens=False).ids)
    assert tree.encoded_chars < 1000


def test_edits_of_a_table(odd_docs, tokenizer_file):
    tokenizer = load_tokenizer(tokenizer_file(BYTES))
    edits = "array(struct(0, 0, 'New start. '), struct(20, 25, ''), struct(int(null), 1, 'x'), struct(9999999, 9999999, ' end'))"
    docs = odd_docs.withColumn("edits", F.expr(f"if(doc_id % 2 = 0, {edits}, null)"))
    trees = build_trees(docs, tokenizer_file(BYTES), ["doc_id", "text", "edits"])
    rows = apply_edits(trees, tokenizer_file(BYTES), ["doc_id", "text"]).collect()
    assert len(rows) == odd_docs.count()
    for row in rows:
        text = row["text"] or ""
        count = lambda value: len(tokenizer.encode(value, add_special_tokens=False).ids)
        assert row["tokens_before"] == count(text)
        if row["doc_id"] is not None and row["doc_id"] % 2 == 0:
            text = "New start. " + text
            text = text[:20] + text[25:] + " end"
        assert "".join(row["segments"]) == text
        assert (row["n_tokens"], row["text_chars"]) == (count(text), len(text))
    long = next(row for row in rows if row["text"] and row["text"].startswith("word word") and row["doc_id"] % 2)
    assert long["encoded_chars"] == 0


def test_any_character_is_encoded_as_the_library_does(spark, tokenizer_file):
    """Letters, marks and spaces of the whole code space, also those newer than Java's or Python's own tables."""
    rng = random.Random(8)
    points = [*range(0x20, 0x3000, 3), *range(0x870, 0x890), *range(0x3000, 0xD800, 97), *range(0xE000, 0x20000, 61)]
    texts = [" ".join("".join(map(chr, rng.choices(points, k=3))) + "ab" * rng.randint(0, 1) for _ in range(3)) for _ in range(6000)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    tokenizer = load_tokenizer(tokenizer_file(BYTES))
    wanted = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    got = dict(encode_documents(docs, tokenizer_file(BYTES)).collect())
    assert [texts[n] for n, ids in enumerate(wanted) if got[n] != ids] == []
    for name in (BYTES, WORDS):
        tokenizer, encoder = load_tokenizer(tokenizer_file(name)), ChunkEncoder(tokenizer_file(name))
        wanted = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
        assert [np.frombuffer(ids, dtype="<u4").tolist() for ids in encoder.encode(texts)] == wanted
