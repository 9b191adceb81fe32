"""Small test corpora and helpers. All text is synthetic."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import make_df

# Column names that the operators use internally, for testing name collisions.
CLASHING_COLUMNS = (
    "doc_key text_hash words lines line whole lost fingerprint root copies salt kept term position"
    " block payload digest findings piece_ids n_words"
).split()

_SYLLABLES = "ba ke li mo nu ra se ti vo zu an er ín öl".split()


def random_text(seed: int, n_words: int) -> str:
    """Generate random text with very few repeated word n-grams."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def replace_word(text: str, index: int, word: str) -> str:
    words = text.split(" ")
    words[index % len(words)] = word
    return " ".join(words)


# Null, blank and very long texts, a duplicate row, a duplicate ID with different texts, and null IDs.
EDGE_CASE_ROWS = [
    (901, None),
    (902, ""),
    (903, " \t\r\n\n "),
    (904, random_text(904, 30_000)),
    (905, random_text(905, 60)),
    (905, random_text(905, 60)),
    (906, random_text(906, 60)),
    (906, random_text(907, 60)),
    (None, random_text(908, 60)),
    (None, None),
    (-7, "İÉ ß 😀 \x00 x\x1c!"),
]


def documents(
    spark: SparkSession, rows: Iterable[tuple], clashing: bool = True
) -> DataFrame:
    """Build a multi-partition DataFrame of IDs and texts, adding ``CLASHING_COLUMNS`` by default."""
    df = make_df(spark, "doc_id bigint, text string", rows).repartition(3)
    return with_clashing_columns(df) if clashing else df


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: F.lit(name) for name in [*CLASHING_COLUMNS, "odd.name"]}
    )


def sort_rows(rows: DataFrame | Iterable[tuple]) -> list[tuple]:
    """Return the rows as tuples in a deterministic, null-safe order."""
    return sorted(
        map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows), key=repr
    )


def reference_components(nodes: Iterable, edges: Iterable[tuple]) -> dict:
    """Map each node to the set of nodes in its connected component."""
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return components
