"""Convert a table of raw documents into token IDs for training.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All but the last
return the columns of ``documents``. Intermediate results are materialized to avoid recomputation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, when

from reelsmith.llm.decontamination import flag_contamination
from reelsmith.llm.language import fit_language_model, identify_language
from reelsmith.llm.near_duplicates import drop_near_duplicates
from reelsmith.llm.pieces import encode_pieces
from reelsmith.llm.queries import load_piece_model
from reelsmith.llm.repeated_spans import remove_repeated_spans
from reelsmith.llm.tables import read_corpus_table
from reelsmith.scratch import materialize, release_scratch_tables

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")

MIN_LANGUAGE_SCORE = 0.4
DEDUP_WINDOW_WORDS = 50


def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, has no letters, or has too small a share of words in any one language.

    The model is trained on documents with a ``lang`` label. If there are none, only texts without letters are dropped.
    """
    scored_df = identify_language(docs, fit_language_model(docs))
    return scored_df.filter(col("score") >= MIN_LANGUAGE_SCORE).select(
        *DOCUMENT_COLUMNS
    )


def keep_one_of_near_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row with the lowest ID per near-duplicate cluster. Rows without an ID or words are never matched."""
    return drop_near_duplicates(docs.select(*DOCUMENT_COLUMNS))


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove repeated spans and drop documents emptied as a result. Other rows, including null texts, are unchanged."""
    deduped_df = remove_repeated_spans(docs, DEDUP_WINDOW_WORDS).filter(
        "n_removed = 0 OR n_removed < n_words"
    )
    n_chars = when(col("n_removed") > 0, length("kept_text")).otherwise(col("n_chars"))
    return deduped_df.withColumns(
        {"text": col("kept_text"), "n_chars": n_chars}
    ).select(*DOCUMENT_COLUMNS)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a passage from the ``benchmark`` table. Null and empty texts are kept."""
    flagged_df = flag_contamination(docs, read_corpus_table(spark, sf_dir, "benchmark"))
    return flagged_df.filter("NOT contaminated").select(*DOCUMENT_COLUMNS)


def sample_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with sampled SentencePiece IDs (null for null text) and flag whether they round-trip."""
    return encode_pieces(docs.select(*DOCUMENT_COLUMNS), load_piece_model()).drop(
        "text"
    )


STAGES = [
    ("language_id", keep_identified_languages),
    ("near_dedup", keep_one_of_near_copies),
    ("substring_dedup", cut_repeated_passages),
    ("decontamination", drop_benchmark_leaks),
    ("sentencepiece", sample_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table. Empty input yields no rows; extra columns are dropped."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    previous_tables = []
    for name, stage in STAGES[:-1]:
        docs = materialize(stage(spark, docs, sf_dir), name)
        release_scratch_tables(*previous_tables)
        previous_tables = [docs]
    return STAGES[-1][1](spark, docs, sf_dir)
