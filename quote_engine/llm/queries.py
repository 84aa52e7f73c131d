"""Jobs that apply the operators of this folder to whole tables; each takes (spark, folder with the Parquet tables)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quote_engine.llm.bpe import decode_documents, encode_documents
from quote_engine.llm.extraction import extract_pages
from quote_engine.llm.language import held_out, identify_languages, train_language_model
from quote_engine.llm.packing import pack_documents
from quote_engine.llm.pieces import decode_pieces, encode_pieces
from quote_engine.llm.quality_rules import COUNTS, judge_documents
from quote_engine.llm.resampling import resample_documents
from quote_engine.llm.sharding import shard_documents
from quote_engine.llm.similarity_join import join_similar
from quote_engine.llm.token_counts import apply_edits, build_trees
from quote_engine.llm.url_filter import judge_urls
from quote_engine.llm.vector_search import nearest_vectors

#: Rules of the URL filter: host with path prefix, and verdict.
URL_RULES = [
    ("org/", "allow"),
    ("example.org/es/", "block"),
    ("example.org/en/1", "block"),
    ("com/fr/", "allow"),
    ("com/de/", "block"),
]


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_path(name: str) -> str:
    """A tokenizer's file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Token count and digests of the token ids and of the text decoded from them, for every document."""
    path = tokenizer_path("byte_bpe_50k.json")
    encoded = encode_documents(table(spark, folder, "documents"), path)
    encoded = encoded.select(
        "doc_id",
        "ids",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("ids", ",").cast("binary"), 256).alias("ids_sha256"),
    )
    decoded = decode_documents(encoded, path, ["doc_id", "n_tokens", "ids_sha256"])
    return decoded.withColumn("decoded_sha256", F.sha2(F.col("decoded").cast("binary"), 256)).drop("decoded")


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Class of near duplicates and number of links of every document."""
    return join_similar(table(spark, folder, "documents"))


def judged_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Host, path, deciding rule and verdict of every page's URL."""
    rules = spark.createDataFrame(URL_RULES, "rule string, verdict string")
    return judge_urls(table(spark, folder, "pages"), rules)


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest other vectors of every hundredth vector."""
    vectors = table(spark, folder, "embeddings")
    return nearest_vectors(vectors, vectors.where(F.col("vec_id") % 100 == 0))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every piece of the packed documents, with a checksum of its token ids."""
    pieces = pack_documents(table(spark, folder, "documents"), tokenizer_path("word_bpe_49k.json"), end_id=2)
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset", "bucket"
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document, by a model that a third of them is kept out of."""
    docs = table(spark, folder, "documents").withColumn("held_out", held_out(F.col("doc_id")))
    model = train_language_model(docs.where(~F.col("held_out")))
    return identify_languages(docs, model, ["doc_id", "held_out"])


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Text counts of every document, and whether its own text and its source keep it."""
    judged = judge_documents(table(spark, folder, "documents"), ["doc_id"])
    return judged.select("doc_id", *COUNTS, "base_failed", "kept", "host_rate")


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Shard and slot of every document, with near equal bytes in each of 40 shards."""
    placed = shard_documents(table(spark, folder, "documents"), 40)
    return placed.select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        F.col("slot").cast("long").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
    )


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page."""
    texts = extract_pages(table(spark, folder, "pages"), ["page_id", "url"])
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def pieced_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Number of pieces and digests of the piece ids and of the text decoded from them, for every document."""
    path = tokenizer_path("piece_bpe_32k.model")
    encoded = encode_pieces(table(spark, folder, "documents"), path, ["doc_id"])
    encoded = encoded.select(
        "doc_id",
        "ids",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("ids", ",").cast("binary"), 256).alias("ids_sha256"),
    )
    decoded = decode_pieces(encoded, path, ["doc_id", "n_tokens", "ids_sha256"])
    return decoded.withColumn("decoded_sha256", F.sha2(F.col("decoded").cast("binary"), 256)).drop("decoded")


def resampled_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's weight by its words' likeness to the benchmark texts, and its rank if it is drawn."""
    docs, target = table(spark, folder, "documents"), table(spark, folder, "benchmark")
    found = resample_documents(docs, target, percent=10, min_words=20, longest_run=1, buckets=10_000, seed=2024)
    return found.select("doc_id", "n_features", "weight", "score", "rank")


def edited_token_counts(docs: DataFrame) -> DataFrame:
    """Token counts of every document before and after its ``edits``, and how much text was encoded for them."""
    path = tokenizer_path("byte_bpe_50k.json")
    return apply_edits(build_trees(docs, path, ["doc_id", "edits"]), path, ["doc_id"]).drop("segments", "segment_tokens")
