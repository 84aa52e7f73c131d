"""Turns the raw documents table into packed training sequences, stage by stage.

Every stage works on all documents that the one before it kept; its output is written as Parquet and read again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quote_engine.llm.language import UNKNOWN, identify_languages, train_language_model
from quote_engine.llm.packing import pack_documents
from quote_engine.llm.quality_rules import judge_documents
from quote_engine.llm.queries import table, tokenizer_path
from quote_engine.llm.similarity_join import drop_similar
from quote_engine.session import stored

#: A document stays only if its language is at least this certain.
MIN_LANGUAGE_SCORE = 0.5


def neutral(docs: DataFrame) -> tuple[DataFrame, dict[str, str]]:
    """The same rows under column names that no stage gives to its results, and the new name of each column."""
    names = {name: f"document_{name}" for name in docs.columns}
    return docs.withColumnsRenamed(names), names


def restored(docs: DataFrame, names: dict[str, str]) -> DataFrame:
    """The document's own columns under their own names."""
    return docs.select(*(F.col(new).alias(name) for name, new in names.items()))


def quality_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the text rules and come from a source that mostly passes them."""
    rows, names = neutral(docs)
    judged = judge_documents(rows, rows.columns, text_col=names["text"], host_col=names["source"])
    return restored(judged.where("kept"), names)


def language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents in a language that a model of the labelled ones recognises."""
    rows, names = neutral(docs)
    found = identify_languages(rows, train_language_model(docs), rows.columns, text_col=names["text"])
    return restored(found.where((F.col("lang_pred") != UNKNOWN) & (F.col("score") >= MIN_LANGUAGE_SCORE)), names)


def near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of every group of near duplicates."""
    return drop_similar(docs).select(docs.columns)


def packing(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Training sequences of the remaining documents."""
    return pack_documents(docs, tokenizer_path("word_bpe_49k.json"), end_id=2)


STAGES = [
    ("quality_rules", quality_rules),
    ("language", language),
    ("near_duplicates", near_duplicates),
    ("packing", packing),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Applies all stages to the documents table in ``folder``."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name)
    return docs
