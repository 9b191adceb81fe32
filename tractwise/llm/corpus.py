"""The document schema and key conventions shared by all text operators.

A document table has an integer ``doc_id`` column and a ``text`` column. Other columns are never
read, so their names cannot collide. A null text is treated as empty.

Operators that compare documents use the id and text as a composite key. Rows with the same id but
different text are therefore distinct documents, and rows that match on both are the same document.
Null ids are allowed and sort last; the largest 64-bit integer is reserved as their sentinel.
"""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tractwise.functions.sql import Sql, literal

DOC_KEY_COLUMNS = ["doc_key", "text_hash"]
NON_WHITESPACE_PATTERN = r"[^\x20\x09-\x0D]+"

_NULL_ID_SENTINEL = 2**63 - 1
DOC_ID = f"nullif(doc_key, {_NULL_ID_SENTINEL}L)"


def extract_words(text: Sql, pattern: str = NON_WHITESPACE_PATTERN) -> Sql:
    """Extract all matches of a pattern, in order. Null text yields an empty array."""
    return f"regexp_extract_all(coalesce({text}, ''), {literal(pattern)}, 0)"


def ascii_lower(text: Sql) -> Sql:
    """Lowercase ASCII letters only."""
    return f"translate({text}, '{string.ascii_uppercase}', '{string.ascii_lowercase}')"


def bound(name: str, value: Sql, body: Sql) -> Sql:
    """Bind ``value`` to ``name`` in ``body``, evaluating it once even if a lambda references it."""
    return f"transform(array({value}), {name} -> {body})[0]"


def select_keyed_texts(documents: DataFrame, *extra_columns: Column) -> DataFrame:
    """Select ``DOC_KEY_COLUMNS``, ``text`` and any extra columns."""
    doc_key, text_hash = _doc_key_columns(documents)
    return documents.select(
        doc_key.alias(DOC_KEY_COLUMNS[0]),
        text_hash.alias(DOC_KEY_COLUMNS[1]),
        "text",
        *extra_columns,
    )


def only(documents: DataFrame, keys: DataFrame) -> DataFrame:
    """Keep the documents listed in ``keys``, using a semi join on ``DOC_KEY_COLUMNS``."""
    return _join_on_doc_key(documents, keys, "left_semi")


def exclude_documents(documents: DataFrame, keys: DataFrame) -> DataFrame:
    """Drop the documents listed in ``keys``, using an anti join on ``DOC_KEY_COLUMNS``."""
    return _join_on_doc_key(documents, keys, "left_anti")


def _doc_key_columns(documents: DataFrame) -> tuple[Column, Column]:
    doc_key = F.coalesce(documents["doc_id"].cast("long"), F.lit(_NULL_ID_SENTINEL))
    return doc_key, F.xxhash64(documents["text"])


def _join_on_doc_key(documents: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    # Use a shuffle hash join to avoid sorting the document texts.
    keys = keys.select(*DOC_KEY_COLUMNS).hint("shuffle_hash")
    join_conditions = [
        column == keys[name]
        for name, column in zip(DOC_KEY_COLUMNS, _doc_key_columns(documents))
    ]
    return documents.join(keys, join_conditions, how)
