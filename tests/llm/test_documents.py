"""Quality rules, sharding, language identification and the similarity join against plain computations."""

import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from quote_engine.llm import language
from quote_engine.llm.components import connected_components
from quote_engine.llm.language import held_out, identify_languages, train_language_model
from quote_engine.llm.quality_rules import COUNTS, judge_documents
from quote_engine.llm.sharding import shard_documents
from quote_engine.llm.similarity_join import band_count, join_similar


def plain_counts(text):
    """The text counts, computed window by window."""
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = Counter(zip(words, words[1:], words[2:], strict=False))
    repeated = set()
    for n in range(len(words) - 2):
        if windows[tuple(words[n : n + 3])] > 1:
            repeated |= {n, n + 1, n + 2}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    symbols = len(re.findall(r"[#*$%&|<>]", text))
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(repeated)


@pytest.mark.parametrize("table", ["odd_docs", "documents"])
def test_text_counts(request, table):
    docs = request.getfixturevalue(table)
    rows = judge_documents(docs, ["doc_id"]).collect()
    wanted = Counter((row["doc_id"], *plain_counts(row["text"])) for row in docs.select("doc_id", "text").collect())
    assert Counter((row["doc_id"], *(row[name] for name in COUNTS)) for row in rows) == wanted
    for row in rows:
        failed = row["n_words"] < 50 or 100 * row["n_repeat_words"] > 50 * row["n_words"]
        assert row["base_failed"] == failed and not (failed and row["kept"])


def test_a_host_of_failing_pages_takes_its_good_pages_along(spark):
    good = " ".join(f"w{n}" for n in range(80))
    rows = [("bad", "short")] * 197 + [("bad", good)] * 3 + [("fine", good)] * 400 + [("tiny", "short"), ("tiny", good)]
    docs = spark.createDataFrame([*rows, (None, good)], "source string, text string")
    kept = judge_documents(docs, ["source"]).where("NOT base_failed").groupBy("source", "kept").count().collect()
    assert {(r["source"], r["kept"]): r["count"] for r in kept} == {
        ("bad", False): 3,
        ("fine", True): 400,
        ("tiny", True): 1,
        (None, True): 1,
    }


@pytest.mark.parametrize("table", ["odd_docs", "documents"])
def test_shards_are_near_equal_and_gapless(request, table):
    docs = request.getfixturevalue(table)
    rows = shard_documents(docs, 7).collect()
    raw = [(row["doc_id"], (row["text"] or "").encode()) for row in docs.select("doc_id", "text").collect()]
    assert Counter((r["doc_id"], r["size"], r["text_crc32"]) for r in rows) == Counter(
        (key, len(text) + 16, zlib.crc32(text)) for key, text in raw
    )
    sizes, slots = Counter(), defaultdict(list)
    for row in rows:
        sizes[row["shard"]] += row["size"]
        slots[row["shard"]].append(row["slot"])
    assert all(sorted(found) == list(range(len(found))) for found in slots.values())
    largest = max(row["size"] for row in rows)
    assert all(abs(sizes[shard] - sum(sizes.values()) / 7) <= largest for shard in range(7))


def test_equal_texts_stay_together(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    placed = shard_documents(docs, 40).join(docs.select("doc_id", "text"), "doc_id")
    places, shards = defaultdict(list), defaultdict(Counter)
    for number, row in enumerate(sorted(placed.collect(), key=lambda row: (row["shard"], row["slot"]))):
        places[row["text"]].append(number)
        shards[row["text"]][row["shard"]] += row["size"]
    assert sum(len(found) > 1 for found in places.values()) > 20
    assert all(found[-1] - found[0] == len(found) - 1 for found in places.values())
    share = 0.05 * sum(sum(sizes.values()) for sizes in shards.values()) / 40
    assert all(len(sizes) == 1 or sum(sizes.values()) > share for sizes in shards.values())


def test_copies_of_one_text_fill_several_shards(spark):
    docs = spark.range(3000).select(
        F.col("id").alias("doc_id"), F.when(F.col("id") % 3 > 0, "same text").otherwise(F.col("id").cast("string")).alias("text")
    )
    counts = Counter()
    for row in shard_documents(docs, 10).collect():
        counts[row["shard"]] += row["size"]
    assert max(counts.values()) - min(counts.values()) <= 2 * 25
    assert shard_documents(docs.limit(0), 10).count() == 0


def test_held_out_accuracy(documents):
    docs = documents.withColumn("held_out", held_out(F.col("doc_id")))
    model = train_language_model(docs.where("NOT held_out"))
    found = identify_languages(docs, model, ["doc_id", "held_out", "lang", "text"]).collect()
    assert len(found) == documents.count()
    judged = [row for row in found if row["held_out"] and row["lang"] and re.search(r"[^\W\d_]", row["text"] or "")]
    right = [row["lang_pred"] == row["lang"] for row in judged]
    assert np.mean(right) > 0.97
    assert abs(np.mean([row["score"] for row in judged]) - np.mean(right)) < 0.05
    assert np.mean(model.weights == 0) > 0.5


def test_copies_leave_a_language_its_training_texts(spark, monkeypatch):
    rows = [("aa", "the same text")] * 3000 + [(lang, f"text {lang} {n}") for lang in ("aa", "bb") for n in range(400)]
    used, training_rows = [], language.training_rows
    monkeypatch.setattr(language, "training_rows", lambda *args: used.extend(training_rows(*args)) or used)
    train_language_model(spark.createDataFrame(rows, "lang string, text string"), training_texts=400)
    counts = Counter(row[0] for row in used)
    assert 150 < counts["aa"] < 250 and 150 < counts["bb"] < 250


def test_language_of_odd_texts(odd_docs, documents):
    model = train_language_model(documents)
    for row in identify_languages(odd_docs, model, ["doc_id", "text"]).collect():
        if re.search(r"[^\W\d_]", row["text"] or ""):
            assert row["lang_pred"] in model.languages and 0 < row["score"] <= 1
        else:
            assert (row["lang_pred"], row["score"]) == ("und", 0.0)
    none = train_language_model(odd_docs.where("doc_id < 3"))
    assert {row["lang_pred"] for row in identify_languages(odd_docs, none, ["doc_id"]).collect()} == {"und"}


def similar_texts(seed=7):
    """Made-up texts: groups of copies with some words changed, exact copies, and texts that share long passages."""
    rng = random.Random(seed)
    word = lambda: "".join(rng.choices("abcdefghij", k=5))
    passage = [word() for _ in range(60)]
    texts = []
    for size in [1] * 30 + [2] * 12 + [5, 9, 40]:
        base = [word() for _ in range(rng.choice([30, 120, 400]))]
        for _ in range(size):
            own = list(base)
            for _ in range(rng.randint(0, max(1, len(own) // 60))):
                own[rng.randrange(len(own))] = word()
            texts.append(" ".join(own))
    texts += [" ".join(passage + [word() for _ in range(rng.choice([20, 60]))]) for _ in range(25)]
    texts += texts[40:60] + [None, "", "one two", "one two", " ", "one  two"]
    rng.shuffle(texts)
    return texts


def grams(text, n=5):
    words = (text or "").split()
    return {tuple(words[k : k + n]) for k in range(max(len(words) - n, 0) + 1)} if words else set()


def plain_classes(texts, threshold=0.8):
    """Least number of the texts that similar pairs connect, comparing all pairs."""
    sets, parent = [grams(text) for text in texts], list(range(len(texts)))

    def root(n):
        while parent[n] != n:
            n = parent[n]
        return n

    for a, x in enumerate(sets):
        for b, y in enumerate(sets[:a]):
            if x and y and len(x & y) >= threshold * len(x | y):
                parent[max(root(a), root(b))] = min(root(a), root(b))
    return [root(n) for n in range(len(texts))]


def test_similar_texts_share_a_class(spark):
    texts = similar_texts()
    docs = spark.createDataFrame([(n, text, 1) for n, text in enumerate(texts)], "doc_id long, text string, node int")
    found = {row["doc_id"]: row for row in join_similar(docs).collect()}
    wanted = plain_classes(texts)
    assert [found[n]["class_id"] for n in range(len(texts))] == wanted
    sizes = Counter(wanted)
    assert all(found[n]["n_links"] == 0 for n, text in enumerate(texts) if sizes[wanted[n]] == 1)
    assert join_similar(docs.limit(0)).count() == 0


def test_every_link_of_a_large_group_counts(spark):
    """Made-up variants of one text, most pairs of which are just above the threshold."""
    rng = random.Random(3)
    base = [f"w{n}" for n in range(200)]
    texts = []
    for _ in range(600):
        own = list(base)
        for place in rng.sample(range(200), 2):
            own[place] = f"x{rng.randrange(10**9)}"
        texts.append(" ".join(own))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {row["doc_id"]: row["n_links"] for row in join_similar(docs).collect()}
    sets = [grams(text) for text in texts]
    links = Counter()
    for a, x in enumerate(sets):
        for b, y in enumerate(sets[:a]):
            if len(x & y) >= 0.8 * len(x | y):
                links.update((a, b))
    assert all(found[n] <= links[n] for n in found)
    assert sum(found.values()) >= 0.999 * links.total()


def test_band_count_reaches_the_recall():
    for threshold in (0.5, 0.8, 0.9):
        bands = band_count(threshold, 5, 0.999)
        assert 1 - (1 - threshold**5) ** bands >= 0.999 > 1 - (1 - threshold**5) ** (bands - 1)


def test_components_of_random_graphs(spark):
    rng = random.Random(1)
    links = [(rng.randrange(300), rng.randrange(300)) for _ in range(180)] + [(n, n + 1) for n in range(400, 460)]
    parent = {n: n for link in links for n in link}

    def root(n):
        while parent[n] != n:
            n = parent[n]
        return n

    for a, b in links:
        parent[max(root(a), root(b))] = min(root(a), root(b))
    linked = {n for a, b in links if a != b for n in (a, b)}
    found = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert Counter(map(tuple, found)) == Counter((n, root(n)) for n in linked)


def test_numbers_are_no_letters():
    model = language.LanguageModel(["en"], np.zeros((2 * language.BUCKETS, 1)), np.zeros(1), 1.0)
    assert [model.predict(text)[0] for text in ("½ ² ①", "Ⅷ", "12 — 3", "ª", "ab")] == ["und", "und", "und", "en", "en"]
