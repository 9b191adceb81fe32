"""Remove exact and near-duplicate lines from a corpus using only built-in Spark functions.

Text is split on line feeds, and lines are compared after normalization to lowercased runs of
letters and digits joined by spaces. Each distinct line is SimHashed (``line_sketches``). Lines are
linked if they share a pigeonhole block, have similar sketches and pass the edit distance check of
``LineSimilarityConfig``. Only the first occurrence in each connected component, by document id and
line number, is kept. Exact duplicates are always found, near duplicates are found with high
probability, and dissimilar lines are never linked.

Ids, nulls, duplicate rows and extra columns are handled as described in ``corpus``. Lines without a
letter or digit are always kept, a null text stays null, and a text with all its lines removed
becomes empty. Empty input produces an empty result.

Very long texts and lines are processed whole, using a few times their size in memory. Near
duplicates of a long line are verified from their shared substrings. Only long lines with similar
sketches that fail this check fall back to the full edit distance, which is quadratic in their
length.
"""

from string import ascii_lowercase

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tractwise.functions.sql import literal
from tractwise.llm.corpus import DOC_KEY_COLUMNS, bound, select_keyed_texts
from tractwise.llm.joins import salted_join
from tractwise.llm.line_links import LineSimilarityConfig, cluster_similar_lines
from tractwise.llm.scratch import store, store_with_metrics
from tractwise.operators.relational import aggregate, project

_LINES_SQL = r"split(text, '\n')"
_WORD_CHAR_PATTERN = r"[\p{L}\p{M}\p{N}]"
# Matches any non-word character except a space. The first check avoids a Unicode table lookup for
# most characters. Listing the letters takes one lookup, which is faster than a range plus a space.
_PUNCTUATION_PATTERN = rf"[^{ascii_lowercase} ](?<!{_WORD_CHAR_PATTERN}) ?"
_LINE_POSITION_SQL = "struct(doc_key, text_hash, line_no)"

# Two independent 64-bit hashes serve as the join key for occurrences of a normalized line.
_CONTENT_HASH_COLUMNS = ["line_hash", "second_hash"]


def find_duplicate_lines(
    documents: DataFrame, config: LineSimilarityConfig = LineSimilarityConfig()
) -> DataFrame:
    """Return the ``DOC_KEY_COLUMNS`` and 0-based ``line_no`` of each line to remove.

    ``keeper`` holds the position of the occurrence that is retained.
    """
    occurrences = store(
        _normalise_lines(select_keyed_texts(documents)), large_rows=True
    )
    first_occurrence_aggs = {"line": "min(line)", "place": f"min({_LINE_POSITION_SQL})"}
    distinct_lines, metrics = store_with_metrics(
        aggregate(
            occurrences,
            _CONTENT_HASH_COLUMNS,
            **first_occurrence_aggs,
            copies="count(*)",
        )
    )
    texts = occurrences.select("line", "text")
    roots = cluster_similar_lines(
        texts, distinct_lines.select("line"), metrics["rows"], config
    )
    duplicates = distinct_lines.join(roots, "line", "left").filter(
        "root IS NOT NULL OR copies > 1"
    )
    clustered_lines = store(
        project(
            duplicates,
            *_CONTENT_HASH_COLUMNS,
            "place",
            own="copies",
            root="coalesce(root, line)",
        )
    )
    first_per_cluster = store(
        aggregate(clustered_lines, ["root"], keeper="min(place)", copies="count(*)")
    )
    retained_positions = salted_join(
        clustered_lines, first_per_cluster, ["root"], spread_by="line_hash"
    )
    retained_positions = store(
        project(retained_positions, *_CONTENT_HASH_COLUMNS, "keeper", copies="own")
    )
    matched_occurrences = salted_join(
        occurrences.drop("line", "text"),
        retained_positions,
        _CONTENT_HASH_COLUMNS,
        spread_by=_LINE_POSITION_SQL,
    )
    return matched_occurrences.filter(f"{_LINE_POSITION_SQL} != keeper").select(
        *DOC_KEY_COLUMNS, "line_no", "keeper"
    )


def drop_duplicate_lines(
    documents: DataFrame,
    config: LineSimilarityConfig = LineSimilarityConfig(),
    count_column: str | None = None,
) -> DataFrame:
    """Remove duplicate lines from ``text``, preserving all rows and columns.

    If ``count_column`` is set, that column is added or replaced with each row's removed line count.
    """
    removed_lines = aggregate(
        find_duplicate_lines(documents, config),
        DOC_KEY_COLUMNS,
        lost="collect_list(line_no)",
    )
    keyed_rows = select_keyed_texts(documents, F.struct("*").alias("whole")).drop(
        "text"
    )
    joined = keyed_rows.join(
        store(removed_lines).hint("shuffle_hash"), DOC_KEY_COLUMNS, "left"
    )
    remaining_lines = bound(
        "lines",
        r"split(whole.text, '\n')",
        "transform(array_except(sequence(0, size(lines) - 1), lost), place -> lines[place])",
    )
    deduplicated_text = F.expr(
        rf"IF(lost IS NULL, whole.text, array_join({remaining_lines}, '\n'))"
    )
    row_struct = F.col("whole").withField("text", deduplicated_text)
    if count_column:
        row_struct = row_struct.withField(
            count_column, F.expr("coalesce(bigint(array_size(lost)), 0L)")
        )
    return joined.select(row_struct.alias("whole")).select("whole.*")


def _normalise_lines(texts: DataFrame) -> DataFrame:
    """Return the position, normalized ``text``, content hashes and ``line`` id of each line with a word."""
    lines = texts.selectExpr(
        *DOC_KEY_COLUMNS, f"posexplode({_LINES_SQL}) AS (line_no, line)"
    )
    cleaned_lines = project(
        lines.filter(f"line RLIKE {literal(_WORD_CHAR_PATTERN)}"),
        *DOC_KEY_COLUMNS,
        "line_no",
        text=f"trim(regexp_replace(lower(line), {literal(_PUNCTUATION_PATTERN)}, ' '))",
    )
    collapse_spaces_expr = (
        "IF(contains(text, '  '), regexp_replace(text, ' +', ' '), text)"
    )
    return project(
        project(cleaned_lines, *DOC_KEY_COLUMNS, "line_no", text=collapse_spaces_expr),
        "*",
        line_hash="xxhash64(text)",
        second_hash="xxhash64(1, text)",
        line="monotonically_increasing_id()",
    )
