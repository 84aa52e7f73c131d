"""The corpus pipeline over tables with nulls, repeated rows and columns named like its own results."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline


@pytest.fixture(scope="module")
def documents_with_more_columns(documents):
    extra = {name: F.lit(n) for n, name in enumerate(["n_words", "kept", "score", "lang_pred", "host_rate", "class_id", "start"])}
    return documents.withColumns(extra)


def test_each_stage_keeps_the_columns_and_only_drops_rows(spark, documents_with_more_columns):
    docs, counts = documents_with_more_columns, []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, "").cache()
        assert kept.columns == docs.columns and kept.exceptAll(docs).count() == 0, name
        assert kept.where("n_words <> 0 OR kept <> 1 OR score <> 2").count() == 0
        counts.append((docs.count(), kept.count()))
        docs = kept
    assert all(after > 0.5 * before for before, after in counts) and counts[0][1] < counts[0][0] and counts[2][1] < counts[2][0]
    assert docs.groupBy("text").count().where("count > 1").count() == 0
    pieces = corpus_pipeline.STAGES[-1][1](spark, docs, "")
    assert pieces.select("doc_id").distinct().count() == docs.select("doc_id").distinct().count()


def test_the_whole_run_packs_what_its_stages_keep(spark, documents_with_more_columns, scratch):
    documents_with_more_columns.write.parquet(f"{scratch}/documents.parquet")
    found = corpus_pipeline.run(spark, scratch)
    per_document = found.groupBy("doc_id").agg(F.sum("length").alias("n"), F.max("doc_tokens").alias("tokens"))
    assert found.count() > 0 and per_document.where("n % tokens <> 0").count() == 0


def test_an_empty_table_goes_through(spark, documents_with_more_columns, scratch):
    documents_with_more_columns.limit(0).write.parquet(f"{scratch}/documents.parquet")
    assert corpus_pipeline.run(spark, scratch).count() == 0
