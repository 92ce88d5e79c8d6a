"""Predefined ``(spark, data_dir)`` queries that each apply one corpus operator to a full table."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    length,
    lit,
    regexp_replace,
    sha2,
    trim,
)

from reelsmith.llm.chat import format_conversations, digest_conversations, text_parts
from reelsmith.llm.chat_template import ChatTemplate
from reelsmith.llm.decontamination import flag_contamination
from reelsmith.llm.language import fit_language_model, identify_language
from reelsmith.llm.main_text import (
    extract_main_text,
    fit_content_model,
    label_pages_by_markup,
)
from reelsmith.llm.near_duplicates import near_duplicate_groups
from reelsmith.llm.neighbours import nearest_neighbours
from reelsmith.llm.page_layouts import generate_synthetic_pages
from reelsmith.llm.pieces import PieceModel, encode_pieces
from reelsmith.llm.quality import fit_quality_model, score_quality
from reelsmith.llm.repeated_spans import remove_repeated_spans
from reelsmith.llm.tables import read_corpus_table

PIECE_MODEL_FILE = "piece_bpe_32k.model"


def load_piece_model(tokenizer_dir: str | None = None) -> PieceModel:
    """Load the 32,000-piece vocabulary from ``tokenizer_dir`` (default: the ``TOKENIZER_DIR`` environment variable)."""
    return PieceModel.load(
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], PIECE_MODEL_FILE)
    )


def _is_held_out(n_folds: int, fold: int) -> Column:
    return (
        (crc32(col("doc_id").cast("string")) % n_folds)
        .eqNullSafe(fold)
        .alias("held_out")
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group using 4-word shingles and a similarity threshold of 0.8."""
    return near_duplicate_groups(
        read_corpus_table(spark, data_dir, "documents"), shingle_words=4
    )


def repeated_passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated 35-word windows and return each document's word counts and a digest of the remaining words."""
    deduplicated = remove_repeated_spans(
        read_corpus_table(spark, data_dir, "documents"), window=35
    )
    normalized_text = trim(
        regexp_replace(
            "kept_text", r"[\x20\x09-\x0D](?:[\x20\x09-\x0D]+|(?<!\x20))", " "
        )
    )
    digest = sha2(coalesce(normalized_text, lit("")), 256)
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", digest.alias("kept_sha256")
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each document is good quality. A fifth of the labels is held out for evaluation."""
    docs = read_corpus_table(spark, data_dir, "documents")
    model = fit_quality_model(
        docs, read_corpus_table(spark, data_dir, "labels").filter(~_is_held_out(5, 0))
    )
    predicted = (col("score") >= 0.3).cast("int").alias("predicted")
    return score_quality(docs, model).select(
        "doc_id", _is_held_out(5, 0), "score", predicted
    )


def sampled_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample a segmentation of each document and report whether it decodes back to the original text."""
    encoded = encode_pieces(
        read_corpus_table(spark, data_dir, "documents"), load_piece_model()
    )
    return encoded.select("doc_id", "piece_ids", "n_pieces", "lossless")


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text using a model trained on pages with article markup and on synthetic layouts."""
    pages = read_corpus_table(spark, data_dir, "pages")
    model = fit_content_model(label_pages_by_markup(pages) + generate_synthetic_pages())
    n_chars = length("text").cast("long").alias("n_chars")
    return extract_main_text(pages, model).select("page_id", "url", "text", n_chars)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. A quarter of the documents is held out for evaluation."""
    docs = read_corpus_table(spark, data_dir, "documents")
    model = fit_language_model(docs.filter(~_is_held_out(4, 2)))
    return identify_language(docs, model).select(
        "doc_id", _is_held_out(4, 2), "lang_pred", "score"
    )


def similar_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 neighbours by inner product for each vector whose id is divisible by 20."""
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    return nearest_neighbours(
        vectors, vectors.filter(col("vec_id") % 20 == 0), k=20
    ).table


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark passage and report the leaked items."""
    docs, benchmark = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return flag_contamination(docs, benchmark).select(
        "doc_id", "contaminated", "leaked_items", "min_edits"
    )


def formatting_audit(conversations: DataFrame) -> DataFrame:
    """Format plain-text conversations, then compute digests of the turns and loss mask parsed from the output."""
    template = ChatTemplate()
    return digest_conversations(
        format_conversations(
            conversations.withColumn("parts", text_parts("text")), template
        ),
        template,
    )
