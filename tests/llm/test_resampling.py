"""Importance resampling against a plain computation, and span checksums against zlib."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from quote_engine.llm.resampling import resample_documents
from quote_engine.llm.span_checksums import span_checksums


def test_checksums_of_overlapping_and_long_spans():
    rng = random.Random(1)
    data = np.frombuffer(rng.randbytes(6000), dtype=np.uint8)
    lengths = np.array([1, 2, 5, 63, 64, 65, 127, 128, 129, 1000, 2500] * 20)
    starts = np.array([rng.randrange(3000) for _ in lengths])
    wanted = [zlib.crc32(data[s : s + n].tobytes()) for s, n in zip(starts, lengths, strict=True)]
    assert span_checksums(data, starts, lengths).tolist() == wanted


def features(text, longest):
    lower = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
    runs = [" ".join(words[n : n + size]) for size in range(1, longest + 1) for n in range(len(words) - size + 1)]
    return len(words), [zlib.crc32(run.encode()) % 500 for run in runs]


@pytest.mark.parametrize("table", ["odd_docs", "documents"])
@pytest.mark.parametrize("longest", [1, 3])
def test_weights_scores_and_ranks(request, spark, data_root, table, longest):
    docs = request.getfixturevalue(table)
    target = spark.read.parquet(f"{data_root}/odd/benchmark.parquet")
    found = resample_documents(docs, target, 20, 4, longest, 500, seed=7).collect()

    texts = [(row["doc_id"], *features(row["text"], longest)) for row in docs.select("doc_id", "text").collect()]
    s, t = Counter(), Counter()
    for _, _, buckets in texts:
        s.update(buckets)
    for row in target.select("text").collect():
        t.update(features(row["text"], longest)[1])
    size_s, size_t = s.total() + 500, t.total() + 500
    gain = {b: math.floor(1000 * math.log((t[b] + 1) * size_s / ((s[b] + 1) * size_t))) for b in range(500)}
    rows = []
    for key, words, buckets in texts:
        weight = sum(gain[b] for b in buckets)
        h = int(hashlib.sha256(f"7:{'' if key is None else key}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))
        rows.append((words, key, len(buckets), weight, score))
    order = sorted((row for row in rows if row[0] >= 4), key=lambda row: (-row[4], -1 if row[1] is None else row[1]))
    drawn = len(order) * 20 // 100
    wanted = Counter((*row, n + 1 if n < drawn else None) for n, row in enumerate(order))
    wanted.update((*row, None) for row in rows if row[0] < 4)
    assert Counter((r["n_words"], r["doc_id"], r["n_features"], r["weight"], r["score"], r["rank"]) for r in found) == wanted


def test_empty_tables(odd_docs):
    assert resample_documents(odd_docs.limit(0), odd_docs).count() == 0
    assert resample_documents(odd_docs, odd_docs.limit(0)).count() == odd_docs.count()
