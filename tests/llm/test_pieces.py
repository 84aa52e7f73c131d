"""SentencePiece encoding and normalisation against the library."""

import random
import tracemalloc
from collections import Counter

import pytest
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor
from sentencepiece import sentencepiece_model_pb2 as files

from quote_engine.llm.character_map import Normalizer
from quote_engine.llm.pieces import PieceEncoder, decode_pieces, encode_pieces

MODEL = "piece_bpe_32k.model"
#: Made up: characters and strings that normalisers change or that stand for something inside a model.
ODD = [" ", "  ", "\n", "▁", "</s>", "<0x41>", "ﬁ", "①", "é", "　", "ｶﾞ", "Å", "ß", "­", "​", "😀", "你好", "ab "]


@pytest.mark.parametrize("table", ["odd_docs", "documents"])
def test_pieces_match_the_library(request, tokenizer_file, table):
    docs = request.getfixturevalue(table)
    library = SentencePieceProcessor(model_file=tokenizer_file(MODEL))
    encoded = encode_pieces(docs, tokenizer_file(MODEL), ["doc_id", "text"])
    got = decode_pieces(encoded, tokenizer_file(MODEL), ["doc_id", "text", "ids", "starts", "ends"]).collect()
    wanted = Counter()
    for row in docs.select("doc_id", "text").collect():
        ids = library.encode(row["text"] or "")
        wanted[row["doc_id"], tuple(ids), library.decode(ids)] += 1
    assert Counter((row["doc_id"], tuple(row["ids"]), row["decoded"]) for row in got) == wanted
    for row in got:
        data = (row["text"] or "").encode()
        spans = list(dict.fromkeys(zip(row["starts"], row["ends"], strict=True)))
        assert b"".join(data[start:end] for start, end in spans) == data


def test_long_texts_match_the_library_at_every_cut(tokenizer_file):
    library, rng = SentencePieceProcessor(model_file=tokenizer_file(MODEL)), random.Random(1)
    texts = ["".join(word + rng.choice(ODD) for word in rng.choices(["the ", "of  ", "Paris", " x"], k=900)) for _ in range(20)]
    for text, (ids, _, _) in zip(texts, PieceEncoder(tokenizer_file(MODEL)).encode(texts), strict=True):
        assert ids.tolist() == library.encode(text)


def test_memory_does_not_grow_with_different_words(tokenizer_file):
    encoder = PieceEncoder(tokenizer_file(MODEL))
    list(encoder.encode(["a first text"]))
    tracemalloc.start()
    try:
        for n in range(50):
            list(encoder.encode([" ".join(f"word{n}x{k}" for k in range(400))]))
        held, _ = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert held < 200_000


def test_empty_table_has_no_pieces(odd_docs, tokenizer_file):
    encoded = encode_pieces(odd_docs.limit(0), tokenizer_file(MODEL), ["doc_id"])
    assert decode_pieces(encoded, tokenizer_file(MODEL), ["doc_id"]).count() == 0


@pytest.mark.parametrize("rule", ["identity", "nfkc", "nmt_nfkc", "nmt_nfkc_cf"])
def test_normalisation_matches_the_library(rule):
    library = SentencePieceNormalizer(rule_name=rule)
    saved = files.ModelProto()
    saved.ParseFromString(library.serialized_model_proto())
    own, rng = Normalizer(saved.normalizer_spec), random.Random(1)
    for _ in range(500):
        text = "".join(rng.choices(ODD, k=rng.randint(0, 9)))
        found, starts, ends = own.normalize(text)
        assert found == library.normalize(text)
        assert len(found) == len(starts) == len(ends)


def test_spans_lead_through_the_character_map(tokenizer_file, scratch):
    saved, rules = files.ModelProto(), files.ModelProto()
    with open(tokenizer_file(MODEL), "rb") as file:
        saved.ParseFromString(file.read())
    rules.ParseFromString(SentencePieceNormalizer(rule_name="nmt_nfkc").serialized_model_proto())
    saved.normalizer_spec.CopyFrom(rules.normalizer_spec)
    path = f"{scratch}/mapped.model"
    with open(path, "wb") as file:
        file.write(saved.SerializeToString())
    text = "  the ﬁne　 Ａpple"
    ((ids, starts, ends),) = PieceEncoder(path).encode([text])
    library = SentencePieceProcessor(model_file=path)
    assert ids.tolist() == library.encode(text)
    sources = {library.id_to_piece(int(n)): text.encode()[a:b].decode() for n, a, b in zip(ids, starts, ends, strict=True)}
    assert sources["▁the"] == "the"
    assert "".join(sources.values()).replace(" ", "").replace("　", "") == "theﬁneＡpple"
