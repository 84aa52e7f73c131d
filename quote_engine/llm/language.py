"""Identifies the language of texts with a sparse linear model over character n-grams.

Features are TF-IDF weights of hashed character bigrams and trigrams. A multinomial logistic regression is trained with
follow-the-regularised-leader updates, whose elastic-net penalty leaves most weights at zero, and a temperature fitted
on rows kept out of the training makes its probabilities honest.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quote_engine.llm.text_columns import with_text_columns

#: Hash buckets for each n-gram length.
BUCKETS = 1 << 16
#: Characters worked on at once, so that memory does not follow a text's length.
WINDOW = 1 << 20
#: Brings the summed weights of a text to about one.
SCALE = 20.0
#: Labelled texts that the model is fitted on, spread evenly over the languages.
TRAINING_TEXTS = 2_000
UNKNOWN = "und"


def ngram_buckets(text: str) -> Iterator[np.ndarray]:
    """Hash buckets of the text's character bigrams and trigrams, window by window; case and ASCII marks are ignored."""
    step = np.uint32(2_654_435_761)
    text = text.lower()
    for start in range(0, max(len(text) - 1, 1), WINDOW):
        part = " " + text[start : start + WINDOW + 2] + " "
        code = np.frombuffer(part.encode("utf-32-le", "surrogatepass"), dtype="<u4").copy()
        code[(code < 128) & ((code < 97) | (code > 122))] = 32
        two = (code[:-1] * step + code[1:]) * step
        three = (two[:-1] + code[2:]) * step
        yield np.concatenate([two >> 16, (three >> 16) + np.uint32(BUCKETS)])


@dataclass
class LanguageModel:
    """Languages, their weights for each feature (idf included), intercepts and the temperature."""

    languages: list[str]
    weights: np.ndarray
    intercepts: np.ndarray
    temperature: float

    def scores(self, text: str) -> np.ndarray:
        total, count = np.zeros(len(self.languages)), 0
        for buckets in ngram_buckets(text):
            total += self.weights[buckets].sum(axis=0, dtype=np.float64)
            count += len(buckets)
        return total / count + self.intercepts

    def predict(self, text: str | None) -> tuple[str, float]:
        """The likeliest language and its probability; ``und`` and 0 for a text without letters."""
        if not text or not any(map(str.isalpha, text)) or not self.languages:
            return UNKNOWN, 0.0
        chances = softmax(self.scores(text) / self.temperature)
        best = int(chances.argmax())
        return self.languages[best], float(chances[best])


def softmax(scores: np.ndarray) -> np.ndarray:
    powers = np.exp(scores - scores.max(axis=-1, keepdims=True))
    return powers / powers.sum(axis=-1, keepdims=True)


class FollowTheLeader:
    """Per-coordinate FTRL-proximal updates of multinomial logistic regression with L1 and L2 penalties."""

    def __init__(self, features: int, classes: int, rate: float = 0.5, l1: float = 1e-3, l2: float = 1e-3):
        self.z = np.zeros((features, classes))
        self.n = np.zeros((features, classes))
        self.rate, self.l1, self.l2 = rate, l1, l2

    def weights(self, rows: np.ndarray | slice = slice(None)) -> np.ndarray:
        z, n = self.z[rows], self.n[rows]
        shrunk = np.sign(z) * np.maximum(np.abs(z) - self.l1, 0)
        return -shrunk / ((0.01 + np.sqrt(n)) / self.rate + self.l2)

    def learn(self, rows: np.ndarray, values: np.ndarray, label: int) -> None:
        weights = self.weights(rows)
        error = softmax(values @ weights)
        error[label] -= 1
        gradient = values[:, None] * error
        n = self.n[rows]
        grown = n + gradient**2
        self.z[rows] += gradient - (np.sqrt(grown) - np.sqrt(n)) / self.rate * weights
        self.n[rows] = grown


def fitted_temperature(scores: np.ndarray, labels: np.ndarray) -> float:
    """The divisor of the scores under which the labels are likeliest."""
    if not len(labels):
        return 1.0
    grid = np.geomspace(0.05, 20, 121)
    loss = [-np.log(softmax(scores / t)[np.arange(len(labels)), labels] + 1e-12).mean() for t in grid]
    return float(grid[int(np.argmin(loss))])


def document_frequencies(texts: DataFrame) -> np.ndarray:
    """In how many of all ``text`` rows each feature occurs."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(2 * BUCKETS, dtype=np.int64)
        for batch in batches:
            for text in batch.column(0):
                seen = np.zeros(2 * BUCKETS, dtype=bool)
                for buckets in ngram_buckets(text.as_py()):
                    seen[buckets] = True
                total += seen
        found = np.flatnonzero(total)
        yield pa.record_batch([pa.array(found), pa.array(total[found])], names=["feature", "n"])

    found = texts.mapInArrow(count, "feature long, n long").groupBy("feature").agg(F.sum("n").alias("n")).toPandas()
    total = np.zeros(2 * BUCKETS, dtype=np.int64)
    total[found["feature"].to_numpy(dtype=np.int64)] = found["n"].to_numpy()
    return total


def training_rows(labelled: DataFrame, per_language: int, counts: dict[str, int]) -> list[tuple[str, bytes, bytes]]:
    """Language, features and their relative frequencies of about ``per_language`` texts of each language.

    ``counts`` holds the number of different texts of each language, as copies are left out.
    """
    place = F.pmod(F.xxhash64("text"), F.lit(2**40)) / F.lit(float(2**40))
    share = F.lit(0.0)
    for language, count in counts.items():
        share = F.when(F.col("lang") == language, per_language / count).otherwise(share)

    def featurize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, values = [], []
            for text in batch.column(1):
                count = np.zeros(2 * BUCKETS)
                for buckets in ngram_buckets(text.as_py()):
                    count += np.bincount(buckets, minlength=2 * BUCKETS)
                found = np.flatnonzero(count)
                rows.append(found.astype("<i8").tobytes())
                values.append((count[found] / count.sum()).astype("<f8").tobytes())
            yield pa.record_batch(
                [batch.column(0), pa.array(rows, pa.binary()), pa.array(values, pa.binary())],
                names=["lang", "features", "shares"],
            )

    chosen = labelled.where(place < share).dropDuplicates(["text"]).select("lang", "text")
    found = chosen.mapInArrow(featurize, "lang string, features binary, shares binary").collect()
    return sorted(map(tuple, found), key=lambda row: zlib.crc32(row[1]))


def train_language_model(
    docs: DataFrame, text_col: str = "text", lang_col: str = "lang", training_texts: int = TRAINING_TEXTS
) -> LanguageModel:
    """Fits a model on the rows with a text that has letters and a language.

    Document frequencies come from all those rows. The weights are fitted on about ``training_texts`` different texts, the
    same number for each language, and a fifth of these sets the temperature instead. Without any such row the model knows
    no language and answers ``und``.
    """
    labelled = docs.select(F.col(lang_col).cast("string").alias("lang"), F.col(text_col).cast("string").alias("text"))
    labelled = labelled.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    sizes = labelled.groupBy("lang").agg(F.count("*").alias("n_rows"), F.count_distinct(F.xxhash64("text")).alias("n_texts")).collect()
    counts = {row["lang"]: row["n_texts"] for row in sizes}
    languages = sorted(counts)
    if not languages:
        return LanguageModel([], np.zeros((2 * BUCKETS, 0), dtype=np.float32), np.zeros(0), 1.0)
    idf = SCALE * np.log1p(sum(row["n_rows"] for row in sizes) / (1 + document_frequencies(labelled.select("text"))))
    rows = training_rows(labelled, max(training_texts // len(languages), 1), counts)

    leader = FollowTheLeader(2 * BUCKETS + 1, len(languages))
    examples = []
    for language, features, shares in rows:
        found = np.frombuffer(features, dtype="<i8")
        values = np.frombuffer(shares, dtype="<f8") * idf[found]
        examples.append((np.append(found, 2 * BUCKETS), np.append(values, 0.1), languages.index(language)))
    kept_out, training = examples[::5] if len(examples) >= 50 else [], examples
    if kept_out:
        training = [example for number, example in enumerate(examples) if number % 5]
    for _ in range(3):
        for example in training:
            leader.learn(*example)
    weights = leader.weights()
    scores = np.array([values @ weights[found] for found, values, _ in kept_out])
    temperature = fitted_temperature(scores, np.array([label for *_, label in kept_out], dtype=int))
    return LanguageModel(
        languages, (weights[:-1] * idf[:, None]).astype(np.float32), 0.1 * weights[-1], temperature
    )


def identify_languages(docs: DataFrame, model: LanguageModel, keep: list[str], text_col: str = "text") -> DataFrame:
    """The columns ``keep`` with ``lang_pred`` and ``score`` for every row.

    The whole text is read and nothing else. Null, empty and letterless texts are ``und`` with score 0. ``keep`` must
    not hold the names of the two new columns.
    """
    new = T.StructType([T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType())])
    shared = docs.sparkSession.sparkContext.broadcast(model)
    text = F.col(text_col).cast("string")
    return with_text_columns(docs, text, lambda value: shared.value.predict(value), new, keep)


def held_out(id_col: Column) -> Column:
    """Whether a row is kept out of the training: a third of the rows, by checksum of the id's text."""
    return F.coalesce(F.crc32(id_col.cast("string").cast("binary")) % 3 == 1, F.lit(False))
