"""Corpus preprocessing pipeline: filter, deduplicate, decontaminate and tokenize raw documents.

Each stage takes the Spark session, the previous stage's output, and the input directory that
contains the ``labels`` and ``benchmark`` tables. All stages except the last preserve the input
columns. See the individual operators for how nulls, duplicate rows and empty tables are handled.
No stage splits long texts, so each task needs memory for a multiple of the longest text's size.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tractwise.llm.corpus import NON_WHITESPACE_PATTERN
from tractwise.llm.decontamination import OverlapConfig, drop_contaminated
from tractwise.llm.files import tokenizer_file
from tractwise.llm.jobs import PIECE_MODEL_FILE, read_table
from tractwise.llm.line_dedup import drop_duplicate_lines
from tractwise.llm.near_duplicates import HammingSearchConfig, drop_near_duplicates
from tractwise.llm.piece_model import PieceModel
from tractwise.llm.quality import drop_low_quality
from tractwise.llm.scratch import store
from tractwise.llm.sentence_pieces import encode_documents


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the base quality rules or the rules learned from the labels."""
    return drop_low_quality(docs, read_table(spark, sf_dir, "labels"))


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate similar lines, keeping the first occurrence, and drop documents left blank.

    If the ``n_chars`` column is present, it is recomputed from the deduplicated text.
    """
    deduped_df = drop_duplicate_lines(docs).filter(
        F.col("text").rlike(NON_WHITESPACE_PATTERN)
    )
    if "n_chars" not in docs.columns:
        return deduped_df
    return deduped_df.withColumn("n_chars", F.length("text").cast("long"))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest ID in each group of SimHash near-duplicates."""
    return drop_near_duplicates(
        docs, shingle_words=3, ring=HammingSearchConfig(max_distance=2)
    )


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the words overlap with benchmark passages."""
    benchmark_df = read_table(spark, sf_dir, "benchmark")
    return drop_contaminated(
        docs, benchmark_df, OverlapConfig(window_words=13, one_word_in=20)
    )


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each document as SentencePiece IDs and flag whether they round-trip to its text."""
    return encode_documents(docs, PieceModel.load(tokenizer_file(PIECE_MODEL_FILE)))


STAGES = [
    ("quality_rules", filter_by_quality),
    ("line_dedup", remove_repeated_lines),
    ("simhash_near_dedup", remove_near_duplicates),
    ("benchmark_decontamination", remove_contaminated),
    ("sentencepiece", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages in order on the ``documents`` table, materializing each stage's output."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir), large_rows=True)
    return docs
