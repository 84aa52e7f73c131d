"""Rejects documents that fail text rules, and documents of hosts whose pages mostly fail them.

A host's failure rate from a few documents says little, so it is shrunk towards the rate of all hosts by a beta prior
fitted to the hosts themselves.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quote_engine.llm.text_columns import with_text_columns
from quote_engine.session import stored

#: Characters that count as symbols.
SYMBOLS = b"#*$%&|<>"
SPACES = b" \t\n\v\f\r"
#: UTF-8 bytes that continue a character.
CONTINUATION = bytes(range(0x80, 0xC0))

#: A document fails with fewer words, or with a larger share of its words in repeated three-word windows.
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
#: A host is rejected when its shrunk failure rate is above this.
MAX_HOST_RATE = 0.8

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def repeated_words(words: list[bytes]) -> int:
    """Words inside three-word windows that occur twice or more, their first occurrence included."""
    if len(words) < 4:
        return 0
    h = np.fromiter(map(hash, words), dtype=np.int64, count=len(words)).view(np.uint64)
    with np.errstate(over="ignore"):
        windows = (h[:-2] * np.uint64(0x9E3779B97F4A7C15) + h[1:-1]) * np.uint64(0xC2B2AE3D27D4EB4F) + h[2:]
    ordered = np.sort(windows)
    twice = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(twice):
        return 0
    again = np.isin(windows, twice)
    covered = np.zeros(len(words), dtype=bool)
    for shift in range(3):
        covered[shift : shift + len(again)] |= again
    return int(covered.sum())


def text_counts(text: bytes) -> tuple[int, ...]:
    """The counts named in COUNTS for one UTF-8 text; words are runs of anything but ASCII white space."""
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    return (
        len(words),
        len(text.translate(None, CONTINUATION + SPACES)),
        len(text) - len(text.translate(None, SYMBOLS)),
        len(lines) - len(set(lines)),
        repeated_words(words),
    )


def count_texts(docs: DataFrame, text_col: str, keep: list[str]) -> DataFrame:
    """The columns ``keep`` and the text's counts."""
    new = T.StructType([T.StructField(name, T.LongType()) for name in COUNTS])
    return with_text_columns(docs, F.col(text_col).cast("binary"), lambda text: text_counts(text or b""), new, keep)


def host_rates(failures: DataFrame) -> DataFrame:
    """Documents, failures and shrunk failure rate of each host, from rows of ``host`` and boolean ``failed``.

    The prior's mean is the failure rate of all documents. Its strength comes from how far the hosts' rates differ
    beyond chance (method of moments); hosts that differ no more than chance get the common rate.
    """
    hosts = failures.where("host IS NOT NULL").groupBy("host").agg(
        F.count("*").alias("documents"), F.sum(F.col("failed").cast("long")).alias("failures")
    )
    rate = F.col("failures") / F.col("documents")
    total = hosts.agg(
        F.sum("documents").alias("n"),
        F.sum("failures").alias("failed"),
        F.count("*").alias("hosts"),
        F.sum(F.col("documents") * rate * rate).alias("squares"),
    ).first()
    if not total["n"]:
        return hosts.withColumn("rate", F.lit(0.0))
    mean = total["failed"] / total["n"]
    noise = mean * (1 - mean)
    between = total["squares"] / total["n"] - mean * mean - noise * total["hosts"] / total["n"]
    strength = max(noise / between - 1, 1.0) if between > 0 else float(total["n"])
    return hosts.withColumn("rate", (F.col("failures") + strength * mean) / (F.col("documents") + strength))


def judge_documents(
    docs: DataFrame,
    keep: list[str],
    text_col: str = "text",
    host_col: str = "source",
    max_host_rate: float = MAX_HOST_RATE,
) -> DataFrame:
    """The columns ``keep``, the counts, ``base_failed``, ``host_rate`` and ``kept`` for every document.

    A null text has no words and fails. A document without a host is judged by its own text alone. Repeated rows are
    judged and counted row by row. ``keep`` must not hold the names of the result's own columns.

    The texts are read once. Their counts are written out, summed to one row per host, and joined to the few hosts that
    are rejected.
    """
    rows = docs.withColumn("_host", F.col(host_col).cast("string"))
    counted = count_texts(rows, text_col, [*keep, "_host"]).withColumn(
        "base_failed",
        (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words")),
    )
    counted = stored(counted, "quality_rules")
    rates = host_rates(counted.select(F.col("_host").alias("host"), F.col("base_failed").alias("failed")))
    rates = rates.select(F.col("host").alias("_host"), F.col("rate").alias("host_rate"))
    return (
        counted.join(rates, "_host", "left")
        .withColumn("kept", ~F.col("base_failed") & (F.coalesce("host_rate", F.lit(0.0)) <= max_host_rate))
        .select(*keep, *COUNTS, "base_failed", "host_rate", "kept")
    )
