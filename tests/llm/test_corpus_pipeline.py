"""Tests for the pipeline stages from raw documents to token ids, using a synthetic corpus."""

from random import Random

import pytest

import corpus_pipeline
from reelsmith.llm import repeated_spans
from reelsmith.llm.queries import load_piece_model
from reelsmith.sources.tables import table_path
from tests.llm.support import make_near_duplicates, with_conflicting_columns
from tests.support import assert_rows, rows, table


@pytest.fixture
def corpus_dir(spark, tmp_path):
    def write_corpus(docs, items):
        schema = "doc_id long, text string, lang string"
        docs_df = table(spark, schema, docs).selectExpr(
            "*", "lang AS source", "bigint(length(text)) AS n_chars"
        )
        with_conflicting_columns(docs_df).write.parquet(
            table_path(str(tmp_path), "documents")
        )
        table(spark, "item_id long, text string", items).write.parquet(
            table_path(str(tmp_path), "benchmark")
        )
        return str(tmp_path)

    return write_corpus


def test_all_stages_handle_empty_corpus_with_expected_schema(spark, corpus_dir):
    data_dir = corpus_dir([], [])
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    results = [stage(spark, docs, data_dir) for _, stage in corpus_pipeline.STAGES]
    assert all(result.dtypes == docs.dtypes[:5] for result in results[:-1])
    assert list(map(rows, results)) == [[]] * 5


def test_removes_shared_template_text_without_emitting_a_row_per_window(
    spark, corpus_dir, monkeypatch, n_pieces
):
    monkeypatch.setattr(repeated_spans, "_STRANDS_PER_BUCKET", 25)
    docs = [
        (doc_id, text, "xx")
        for doc_id, text in enumerate(make_near_duplicates(Random(2), 149, 298))
    ]
    data_dir = corpus_dir(docs, [])
    deduplicated = corpus_pipeline.cut_repeated_passages(
        spark, spark.read.parquet(table_path(data_dir, "documents")), data_dir
    )

    def expected_text(doc_id, text):
        before, after = (
            segment.split() if len(segment.split()) < 50 else []
            for segment in text.split(f"own{doc_id}")
        )
        return " ".join([*before, f"own{doc_id}", *after])

    assert_rows(
        deduplicated.select("doc_id", "text"),
        [(doc_id, expected_text(doc_id, text)) for doc_id, text, _ in docs],
    )
    assert n_pieces[0] < 100 * len(docs) / 4
