"""Group documents by the exact Jaccard similarity of their word shingle sets.

Identical sets are deduplicated first. Most of the remaining sets are then pruned early, because
they have too many unique shingles to reach the threshold. The rest are joined by
``jaccard_links``. Shingles are compared by 64-bit hashes.

Ids, nulls, duplicate rows and extra columns are handled as described in ``corpus``, and each input
row produces one output row. A text without words has an empty set and matches nothing. Very long
texts are processed whole, using about 20 times their size in memory. Empty input produces an empty
result.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from xxhash import xxh3_128_digest

from tractwise.llm.batches import rebatch_by_bytes, list_array
from tractwise.llm.corpus import DOC_ID, DOC_KEY_COLUMNS, select_keyed_texts
from tractwise.llm.jaccard_links import cluster_similar_sets
from tractwise.llm.joins import salted_join, materialize_join_side
from tractwise.llm.scratch import store
from tractwise.llm.set_relations import JaccardThreshold
from tractwise.llm.shingle_sets import compute_shingle_sets
from tractwise.operators.relational import aggregate, project

_TEXT_BLOCK_BYTES = 4 << 20
_TOKEN_SAMPLE_MODULUS = 4

_TokenSets = list[np.ndarray]


def jaccard_groups(
    documents: DataFrame, shingle_words: int = 5, percent: int = 80
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles`` and ``component_id`` for each row.

    Two documents are linked if their shingle sets have a Jaccard similarity of at least ``percent``
    percent. ``component_id`` is the smallest document id in the connected component.
    """
    threshold = JaccardThreshold(percent)
    texts = select_keyed_texts(documents)
    summaries = _with_shingle_set_columns(
        texts,
        shingle_words,
        "size long, digest binary, sample array<long>",
        _summarize_sets,
    )
    nodes = store(
        project(summaries, "*", node="monotonically_increasing_id()"), large_rows=True
    )
    non_empty = nodes.filter("size > 0")
    digest_groups = store(
        aggregate(
            non_empty,
            ["digest"],
            node="min(node)",
            doc_key="min(doc_key)",
            copies="count(*)",
        )
    )
    distinct_sets = non_empty.join(
        digest_groups.select("node").hint("shuffle_hash"), "node", "left_semi"
    )
    candidates = nodes.select(*DOC_KEY_COLUMNS, "node", "size").join(
        _filter_candidates(distinct_sets, threshold), "node"
    )
    candidate_texts = texts.join(
        materialize_join_side(candidates), DOC_KEY_COLUMNS
    ).drop(*DOC_KEY_COLUMNS)
    sets = _with_shingle_set_columns(
        candidate_texts,
        shingle_words,
        "tokens array<long>",
        lambda token_sets: [_to_list_array(token_sets)],
    )
    roots = cluster_similar_sets(
        store(sets.dropDuplicates(["node"]), large_rows=True), threshold
    )
    doc_digests = nodes.select("doc_key", "size", "digest")
    component_ids = _assign_component_ids(digest_groups, roots)
    clustered_docs = salted_join(
        doc_digests.filter("size > 0"), component_ids, ["digest"], spread_by="doc_key"
    )
    output_columns = {"doc_id": DOC_ID, "n_shingles": "size"}
    empty_docs = project(
        doc_digests.filter("size = 0"), **output_columns, component_id=DOC_ID
    )
    return project(clustered_docs, **output_columns, component_id="component_id").union(
        empty_docs
    )


def _filter_candidates(sets: DataFrame, threshold: JaccardThreshold) -> DataFrame:
    """Return the nodes whose ``sample`` has few enough unique tokens to still reach the threshold.

    A token is sampled either in every set that contains it or in none, so the frequency of a
    sampled token is exact.
    """
    tokens = project(sets, "node", token="explode(sample)")
    unique_tokens = aggregate(
        tokens, ["token"], node="min(node)", copies="count(*)"
    ).filter("copies = 1")
    unique_counts = sets.select("node", "size").join(
        aggregate(unique_tokens, ["node"], own="count(*)"), "node", "left"
    )
    return unique_counts.filter(f"nvl(own, 0) <= {threshold.spare('size')}").select(
        "node"
    )


def _assign_component_ids(digest_groups: DataFrame, roots: DataFrame) -> DataFrame:
    """Return the ``component_id`` and row count (``copies``) for each ``digest``."""
    with_roots = digest_groups.join(roots, "node", "left")
    with_roots = store(
        project(with_roots, "digest", "doc_key", own="copies", root="nvl(root, node)")
    )
    components = aggregate(
        with_roots, ["root"], doc_key="min(doc_key)", copies="count(*)"
    )
    components = store(project(components, "root", "copies", component_id=DOC_ID))
    with_component_ids = salted_join(
        with_roots, components, ["root"], spread_by="digest"
    )
    return store(project(with_component_ids, "digest", "component_id", copies="own"))


def _with_shingle_set_columns(
    texts: DataFrame,
    shingle_words: int,
    added_ddl: str,
    build_columns: Callable[[_TokenSets], list[pa.Array]],
) -> DataFrame:
    """Replace ``text`` with the ``added_ddl`` columns, which ``build_columns`` derives from the sets."""
    passthrough_schema = texts.drop("text").schema
    output_names = [
        *passthrough_schema.names,
        *(column.split()[0] for column in added_ddl.split(",")),
    ]

    def shingle_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in rebatch_by_bytes(batches, _TEXT_BLOCK_BYTES):
            columns = build_columns(
                list(compute_shingle_sets(block["text"], shingle_words))
            )
            yield from pa.table(
                [*block.drop_columns("text").columns, *columns], output_names
            ).to_batches()

    non_null_texts = project(
        texts, *passthrough_schema.names, text="coalesce(text, '')"
    )
    return non_null_texts.mapInArrow(
        shingle_batches, f"{passthrough_schema.toNullable().toDDL()}, {added_ddl}"
    )


def _summarize_sets(sets: _TokenSets) -> list[pa.Array]:
    return [
        pa.array(list(map(len, sets)), pa.int64()),
        pa.array([xxh3_128_digest(tokens.tobytes()) for tokens in sets], pa.binary()),
        _to_list_array(
            [tokens[tokens % _TOKEN_SAMPLE_MODULUS == 0] for tokens in sets]
        ),
    ]


def _to_list_array(sets: _TokenSets) -> pa.ListArray:
    return list_array(np.concatenate(sets), list(map(len, sets)))
