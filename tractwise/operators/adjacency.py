"""Connected components and hop counts on the adjacency graph of areas that share a vertex.

Neighbours are never enumerated pairwise: a vertex where more than two boundaries meet becomes a
junction node, half a hop from each area. Links are partitioned into spatially compact blocks of
bounded size. Each task solves one block at a time and Spark reconciles nodes shared between blocks,
so the iteration count scales with the number of blocks on a path rather than the number of areas.
"""

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from tractwise.functions.geo import flatten_vertices, z_order
from tractwise.functions.sql import Sql, all_not_null, is_in
from tractwise.operators.lineage import checkpoint, checkpoint_with_metrics
from tractwise.operators.relational import (
    aggregate,
    skew_safe_join,
    disable_broadcast,
    project,
    union_all,
)

LINKS_PER_BLOCK = 500_000


def find_connected_zones(
    areas: DataFrame, key: str, links_per_block: int = LINKS_PER_BLOCK
) -> DataFrame:
    """Replace ``geometria`` with ``zone_id``, the lowest key in each area's connected component."""
    links, n_blocks = _build_graph_links(areas, key, links_per_block)
    roots = _find_component_roots(links, n_blocks, links_per_block)
    nodes = project(areas.drop("geometria"), "*", node=_to_area_node(key)).join(
        roots, "node", "left"
    )
    return project(
        nodes, "* EXCEPT (node, root)", zone_id=_to_area_key("coalesce(root, node)")
    )


def compute_hops_to_nearest(
    areas: DataFrame,
    sources: DataFrame,
    key: str,
    links_per_block: int = LINKS_PER_BLOCK,
) -> DataFrame:
    """Return each area's nearest ``source`` among ``sources`` and the number of ``hops`` to it.

    Ties are broken by the lowest source key. Both columns are null if no source is reachable.
    """
    links, n_blocks = _build_graph_links(areas, key, links_per_block)
    links = checkpoint(
        project(
            _partition_links(links, n_blocks),
            "a",
            "b",
            "half_steps",
            block="spark_partition_id()",
        )
    )
    seed_labels = checkpoint(
        project(sources, node=_to_area_node(key), distance="0L", source=key).distinct()
    )
    block_nodes = links.selectExpr("block", "explode(array(a, b)) AS node").distinct()
    labels = block_nodes.join(seed_labels, "node")
    active_blocks = range(n_blocks)
    while active_blocks:
        is_active = is_in("block", active_blocks)
        relaxed_labels = (
            project(links.where(is_active), "a", "b", "half_steps", link_block="block")
            .groupBy("link_block")
            .cogroup(
                labels.where(f"{is_active} AND source IS NOT NULL").groupBy("block")
            )
            .applyInPandas(
                _propagate_labels_in_block,
                "block int, node string, distance bigint, source string",
            )
        )
        labels, metrics = checkpoint_with_metrics(
            _sync_labels_across_blocks(
                union_all([relaxed_labels, labels.where(f"NOT {is_active}")])
            ),
            unsettled="collect_set(IF(improved, block, NULL))",
        )
        active_blocks = metrics["unsettled"]
    best_labels = aggregate(
        union_all([labels.where("source IS NOT NULL"), seed_labels]),
        ["node"],
        best="min(struct(distance, source))",
    )
    labelled_areas = project(areas, key, node=_to_area_node(key)).join(
        best_labels, "node", "left"
    )
    return project(
        labelled_areas, key, hops="int(best.distance / 2)", source="best.source"
    )


def _to_area_node(key: Sql) -> Sql:
    """Build an area's node id. Areas and vertices share a namespace, in which areas sort first."""
    return f"concat('a', {key})"


def _to_area_key(node: Sql) -> Sql:
    return f"substring({node}, 2)"


def _build_graph_links(
    areas: DataFrame, key: str, links_per_block: int
) -> tuple[DataFrame, int]:
    """Return the graph's links ``(a, b, half_steps, place)`` and the number of blocks needed."""
    coordinate_columns = ["longitude", "latitude"]
    # Adding zero normalises -0.0 to 0.0, so that each vertex has a single node id.
    vertices = project(
        areas.selectExpr(key, f"explode({flatten_vertices('geometria')}) AS vertex"),
        a=_to_area_node(key),
        longitude="vertex[0] + 0D",
        latitude="vertex[1] + 0D",
    ).where(all_not_null(coordinate_columns))
    shared_vertices = aggregate(
        vertices, coordinate_columns, a="min(a)", b="max(a)", uses="count(*)"
    ).where("a != b")
    junctions = shared_vertices.where("uses > 2").selectExpr(*coordinate_columns)
    links = union_all(
        [
            project(
                shared_vertices.where("uses = 2"),
                *coordinate_columns,
                "a",
                "b",
                half_steps="2",
            ),
            project(
                skew_safe_join(
                    vertices,
                    disable_broadcast(junctions),
                    coordinate_columns,
                    "left_semi",
                ),
                *coordinate_columns,
                "a",
                b="concat('v', longitude, ' ', latitude)",
                half_steps="1",
            ),
        ]
    )
    distinct_links = aggregate(
        links,
        ["a", "b", "half_steps"],
        place=z_order("min(longitude)", "min(latitude)"),
    )
    distinct_links, metrics = checkpoint_with_metrics(distinct_links)
    n_cores = areas.sparkSession.sparkContext.defaultParallelism
    return distinct_links, max(n_cores, math.ceil(metrics["rows"] / links_per_block))


def _partition_links(links: DataFrame, n_blocks: int) -> DataFrame:
    # Including the endpoints in the range key splits a skewed ``place`` across partitions.
    return links.repartitionByRange(n_blocks, "place", "a", "b")


def _find_component_roots(
    links: DataFrame, n_blocks: int, links_per_block: int, depth: int = 0
) -> DataFrame:
    """Find each linked node's ``root``, its component's lowest node, by recursive contraction."""
    local_roots = _partition_links(links, n_blocks).mapInPandas(
        _contract_block, "node string, local string"
    )
    if n_blocks == 1:
        return checkpoint(local_roots.withColumnRenamed("local", "root"))
    # A node has at most one row per block, which bounds the window partition size.
    roots, metrics = checkpoint_with_metrics(
        project(local_roots, "*", root="min(local) OVER (PARTITION BY node)"),
        bridges="count_if(local != root)",
    )
    node_roots = roots.selectExpr("node", "root").distinct()
    if not metrics["bridges"]:
        return node_roots
    # Partition each cross-block link by a pseudo-random endpoint, so that even a long chain
    # shrinks by a constant factor per round.
    cross_block_links = project(
        roots.where("local != root"),
        a="local",
        b="root",
        place=f"least(xxhash64({depth}, local), xxhash64({depth}, root))",
    ).distinct()
    n_blocks = math.ceil(metrics["bridges"] / links_per_block)
    merged_roots = _find_component_roots(
        cross_block_links, n_blocks, links_per_block, depth + 1
    )
    relabelled = skew_safe_join(
        node_roots, project(merged_roots, root="node", merged_root="root"), ["root"]
    )
    return project(relabelled, "node", root="coalesce(merged_root, root)")


def _contract_block(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Label each node with the lowest node in its connected component within the block."""
    endpoints = [batch[["a", "b"]].to_numpy().ravel() for batch in batches]
    if not endpoints:
        return
    codes, nodes = pd.factorize(np.concatenate(endpoints), sort=True)
    a = codes[0::2]
    b = codes[1::2]
    root = np.arange(len(nodes))
    while (root[a] != root[b]).any():
        np.minimum.at(root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b]))
        while (root[root] != root).any():
            root = root[root]
    yield pd.DataFrame({"node": nodes, "local": nodes[root]})


def _propagate_labels_in_block(
    key: tuple[int], links: pd.DataFrame, labels: pd.DataFrame
) -> pd.DataFrame:
    """Propagate labels within one block, preferring the shortest distance, then lowest source."""
    tails, nodes = pd.factorize(pd.concat([links["a"], links["b"]]))
    order = np.argsort(tails)
    heads = np.roll(tails, len(links))[order]
    weights = np.tile(links["half_steps"], 2)[order]
    degree = np.bincount(tails)
    link_offsets = np.cumsum(degree) - degree

    # Encode each label as a single integer that sorts by distance, then by source.
    source_ranks, sources = pd.factorize(labels["source"], sort=True)
    radix = np.int64(len(sources) + 1)
    unreached = np.iinfo(np.int64).max
    best = np.full(len(nodes), unreached)
    frontier = nodes.get_indexer(labels["node"])
    best[frontier] = labels["distance"] * radix + source_ranks
    while len(frontier):
        fanout = degree[frontier]
        out_links = np.repeat(
            link_offsets[frontier] - np.cumsum(fanout) + fanout, fanout
        ) + np.arange(fanout.sum())
        candidates = np.repeat(best[frontier], fanout) + weights[out_links] * radix
        targets = heads[out_links]
        frontier = np.unique(targets[candidates < best[targets]])
        np.minimum.at(best, targets, candidates)
    best_rank = np.where(best == unreached, len(sources), best % radix)
    nearest_source = np.append(sources.to_numpy(object), None)[best_rank]
    return pd.DataFrame(
        {
            "block": key[0],
            "node": nodes,
            "distance": best // radix,
            "source": nearest_source,
        }
    )


def _sync_labels_across_blocks(labels: DataFrame) -> DataFrame:
    """Assign each node its best label across all blocks, flagging changed rows as ``improved``."""
    local_label = "IF(source IS NULL, NULL, struct(distance, source))"
    synced = project(
        labels,
        "block",
        "node",
        own=local_label,
        best=f"min({local_label}) OVER (PARTITION BY node)",
    )
    return project(synced, "block", "node", "best.*", improved="NOT own <=> best")
