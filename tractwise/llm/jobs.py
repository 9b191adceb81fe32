"""Jobs that run each text operator on a full table with its production parameters.

The data directory contains ``documents`` (doc_id, text), ``pages`` (page_id, url, html),
``benchmark`` (item_id, text) and ``labels`` (doc_id, quality), each stored as ``<name>.parquet``.
"""

from pyspark.sql import DataFrame, SparkSession

from tractwise.functions.sql import Sql, is_in
from tractwise.llm.decontamination import OverlapConfig, measure_contamination
from tractwise.llm.files import tokenizer_file
from tractwise.llm.jaccard_join import jaccard_groups
from tractwise.llm.language_model import score_leave_one_out
from tractwise.llm.line_dedup import drop_duplicate_lines
from tractwise.llm.main_text import extract_main_text
from tractwise.llm.near_duplicates import (
    HammingSearchConfig,
    find_near_duplicate_groups,
)
from tractwise.llm.piece_model import PieceModel
from tractwise.llm.quality import classify_quality
from tractwise.llm.ranked_search import BM25Config, SearchIndex
from tractwise.llm.secret_scan import PATTERN_KINDS, scan_secrets
from tractwise.llm.sentence_pieces import encode_documents
from tractwise.llm.spelling_variants import find_spelling_variants
from tractwise.llm.text_encoder import Vocabulary
from tractwise.llm.token_files import (
    PackingConfig,
    read_token_documents,
    write_token_files,
)
from tractwise.llm.warc_reader import read_records, resolve_revisits
from tractwise.llm.warc_writer import write_archives
from tractwise.operators.lineage import new_scratch_path
from tractwise.operators.relational import project

PIECE_MODEL_FILE = "piece_bpe_32k.model"
BYTE_VOCABULARY_FILE = "byte_bpe_50k.json"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def archive_pages(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Write the pages as WARC archives, read them back and return each page's record metadata."""
    folder = folder or new_scratch_path(spark, "archives")
    write_archives(read_table(spark, data_dir, "pages"), folder)
    return resolve_revisits(read_records(spark, folder)).select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "n_segments",
        "problem",
    )


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and component id, linking those within Hamming distance 2."""
    documents = read_table(spark, data_dir, "documents")
    groups = find_near_duplicate_groups(
        documents, shingle_words=3, ring=HammingSearchConfig(max_distance=2)
    )
    return groups.selectExpr(
        "doc_id",
        "lpad(lower(hex(fingerprint)), 16, '0') AS fingerprint",
        "component_id",
    )


def score_fluency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a trigram model built from all other documents."""
    return score_leave_one_out(
        read_table(spark, data_dir, "documents"), order=3, penalty=0.4
    )


def encode_sentence_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece ids and whether they round-trip to its text."""
    model = PieceModel.load(tokenizer_file(PIECE_MODEL_FILE))
    encoded = encode_documents(read_table(spark, data_dir, "documents"), model)
    return project(encoded, "*", n_pieces="bigint(size(piece_ids))")


def deduplicate_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that are exact or near duplicates of earlier lines in the corpus."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return drop_duplicate_lines(documents, count_column="n_removed_lines")


def find_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in each document that are covered by a 13-gram from the benchmark."""
    contamination = measure_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
        OverlapConfig(window_words=13, one_word_in=20, slop=1),
    )
    return project(
        contamination,
        "doc_id",
        "n_words",
        "n_hit",
        n_items="bigint(size(items))",
        items_sha256="sha2(array_join(items, ','), 256)",
        contaminated="contaminated",
        n_near_items="bigint(size(near_items))",
    )


def export_token_files(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Write the documents' token ids as Arrow files and return each document's location in them."""
    folder = folder or new_scratch_path(spark, "tokens")
    vocabulary = Vocabulary.load(tokenizer_file(BYTE_VOCABULARY_FILE))
    documents = read_table(spark, data_dir, "documents")
    write_token_files(documents, folder, vocabulary, PackingConfig(end_id=2))
    return read_token_documents(spark, folder, with_ids=False)


def judge_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's statistics and whether it passes the base and learned rules."""
    classified = classify_quality(
        read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    )
    count_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    return classified.select(
        "doc_id", *count_columns, "base_failed", "kept", "broken_rule"
    )


def report_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's credential spans, with counts and a digest of the pattern matches."""

    def format_spans(findings: Sql) -> Sql:
        spans = f"transform({findings}, f -> concat_ws(':', f.kind, f.start, f.end))"
        return f"array_join({spans}, ',')"

    pattern_findings = f"filter(findings, f -> {is_in('f.kind', PATTERN_KINDS)})"
    return project(
        scan_secrets(read_table(spark, data_dir, "documents")),
        "doc_id",
        **{
            f"n_{kind}": f"bigint(size(filter(findings, f -> f.kind = '{kind}')))"
            for kind in PATTERN_KINDS
        },
        base_sha256=f"sha2({format_spans(pattern_findings)}, 256)",
        spans=format_spans("findings"),
    )


def extract_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    articles = extract_main_text(read_table(spark, data_dir, "pages"))
    return project(articles, "*", n_chars="bigint(length(text))")


def search_benchmark_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 documents by BM25 score for each benchmark item."""
    index = SearchIndex.build(read_table(spark, data_dir, "documents"))
    scoring = BM25Config(k1_tenths=12, b_percent=25)
    return index.search(read_table(spark, data_dir, "benchmark"), k=20, scoring=scoring)


def group_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every recurring word of the documents, and the more frequent spelling that it varies."""
    return find_spelling_variants(read_table(spark, data_dir, "documents"))


def join_similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents whose three-word shingles have a Jaccard similarity of at least 90%."""
    return jaccard_groups(
        read_table(spark, data_dir, "documents"), shingle_words=3, percent=90
    )
