"""Connected components and depth-limited BFS for graphs with long paths and high-degree nodes."""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    coalesce,
    col,
    collect_set,
    count_if,
    explode,
    lit,
    size,
    struct,
)

from roadledger.functions.measures import row_count, total
from roadledger.operators.checkpoints import Checkpoint, checkpoint
from roadledger.operators.joins import lookup_join

# Number of edges a task buffers in memory at a time.
EDGES_PER_CHUNK = 1_000_000


def _node_priorities(nodes: np.ndarray, seed: int) -> np.ndarray:
    """Hash each node with SplitMix64 to a pseudo-random priority that is stable across tasks."""
    mixed = nodes.astype(np.uint64) + np.uint64((seed + 1) * 0x9E3779B97F4A7C15 % 2**64)
    mixed = (mixed ^ (mixed >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    mixed = (mixed ^ (mixed >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return mixed ^ (mixed >> np.uint64(31))


def merge_components(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Merge the components of each `left` and `right` pair using vectorised union-find.

    `roots` maps each item to the smallest index in its component.
    """
    while (is_unmerged := roots[left] != roots[right]).any():
        left = roots[left[is_unmerged]]
        right = roots[right[is_unmerged]]
        roots = roots.copy()
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots


def _find_chunk_roots(edges: pa.Table, seed: int) -> pa.RecordBatch:
    """Map each node to the lowest-priority node in its connected component within `edges`."""
    endpoints = np.concatenate([column.to_numpy() for column in edges.columns])
    _, first_indices, ranks = np.unique(
        _node_priorities(endpoints, seed), return_index=True, return_inverse=True
    )
    nodes = endpoints[first_indices]
    roots = merge_components(np.arange(len(nodes)), *np.split(ranks, 2))
    return pa.record_batch({"node": nodes, "root": nodes[roots]})


def _find_local_roots(
    batches: Iterator[pa.RecordBatch], seed: int, chunk_edges: int
) -> Iterator[pa.RecordBatch]:
    buffer, edge_count = [], 0
    for batch in batches:
        buffer.append(batch)
        edge_count += batch.num_rows
        if edge_count >= chunk_edges:
            yield _find_chunk_roots(pa.Table.from_batches(buffer), seed)
            buffer, edge_count = [], 0
    if edge_count:
        yield _find_chunk_roots(pa.Table.from_batches(buffer), seed)


def _contract_edges(
    edges: DataFrame, seed: int, chunk_edges: int, max_edges: int | None
) -> Checkpoint:
    """Run one contraction pass, returning each node's `roots` (at most one per chunk it is in).

    If `max_edges` is known, coalesce to only as many partitions as the edges can fill, since full
    chunks shrink the graph fastest.
    """
    # Range-partition on both endpoints to split hot nodes. Sort so task retries are deterministic.
    chunks = edges.repartitionByRange(*edges.columns)
    if max_edges is not None:
        chunks = chunks.coalesce(max_edges // chunk_edges + 1)
    roots = chunks.sortWithinPartitions(*edges.columns).mapInArrow(
        partial(_find_local_roots, seed=seed, chunk_edges=chunk_edges),
        "node long, root long",
    )
    return checkpoint(
        roots.groupBy("node").agg(collect_set("root").alias("roots")),
        links=total(size("roots") - 1),
    )


def connected_components(
    edges: DataFrame, chunk_edges: int = EDGES_PER_CHUNK
) -> DataFrame:
    """Return the `component` and component `size` for each `node` in a two-column bigint edge list.

    A component's ID is its smallest node. Each pass contracts the subgraphs connected within a
    chunk of edges to single roots, then links roots that share a node. Choosing roots at random
    removes at least a quarter of the nodes per pass on average, regardless of graph diameter
    (Bögeholz, Brand and Todor, ICDE 2020), and the edge count never increases.
    """
    passes = [_contract_edges(edges, 0, chunk_edges, None)]
    while edge_count := passes[-1].metrics["links"]:
        root_edges = passes[-1].frame.select(
            array_min("roots").alias("hub"), explode("roots")
        )
        root_edges = root_edges.filter(col("hub") != col("col")).distinct()
        passes.append(_contract_edges(root_edges, len(passes), chunk_edges, edge_count))

    parents = [
        result.frame.select("node", array_min("roots").alias("root"))
        for result in passes
    ]
    labelled = parents.pop()
    while parents:
        final_roots = checkpoint(labelled.toDF("root", "final_root"))
        resolved = lookup_join(parents.pop(), final_roots, ["root"], "left")
        labelled = resolved.select("node", coalesce("final_root", "root").alias("root"))
    if len(passes) > 1:
        labelled = checkpoint(labelled).frame

    components = labelled.groupBy("root").agg(
        F.min("node").alias("component"), row_count("size")
    )
    return lookup_join(labelled, checkpoint(components), ["root"]).drop("root")


def find_nearest_sources(
    memberships: DataFrame, bridges: DataFrame, sources: DataFrame, max_hops: int
) -> DataFrame:
    """Return the nearest `source` (smallest on ties) and `hops` per `member` within `max_hops`.

    `memberships` holds (member, group) pairs and `sources` holds members. Members of a group are
    one hop apart. Distances propagate over the bipartite member-group graph, so the row count is
    linear rather than quadratic in group size. Only members of multiple groups can propagate a
    distance further; `bridges` must include their pairs and is the only membership data read by
    intermediate iterations.
    """
    sources = checkpoint(sources.distinct())
    source_distances = sources.frame.withColumns(
        {"hops": lit(0), "source": col("member")}
    )
    if max_hops < 1:
        return source_distances

    def select_nearest(df: DataFrame, key: str) -> DataFrame:
        nearest = F.min(struct("hops", "source")).alias("best")
        return df.groupBy(key).agg(nearest).select(key, "best.*")

    def checkpoint_visited(groups: DataFrame, hops: int) -> Checkpoint:
        return checkpoint(
            select_nearest(groups, "group"), fresh=count_if(col("hops") == hops)
        )

    bridges = checkpoint(bridges.distinct()).frame
    # A group's `hops` is the candidate distance for its members.
    source_groups = lookup_join(memberships, sources, ["member"], "left_semi")
    visited = checkpoint_visited(
        source_groups.withColumns({"hops": lit(1), "source": col("member")}), 1
    )
    for hops in range(1, max_hops):
        if not visited.metrics["fresh"]:
            break
        candidates = lookup_join(bridges, visited, ["group"]).filter(
            col("hops") == hops
        )
        next_groups = lookup_join(
            bridges, checkpoint(select_nearest(candidates, "member")), ["member"]
        )
        next_groups = next_groups.select("group", lit(hops + 1).alias("hops"), "source")
        visited = checkpoint_visited(visited.frame.unionByName(next_groups), hops + 1)

    candidates = lookup_join(memberships, visited, ["group"]).drop("group")
    return select_nearest(source_distances.unionByName(candidates), "member")
