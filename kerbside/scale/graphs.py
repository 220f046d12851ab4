"""Connected components and shortest paths over edge tables."""

from collections.abc import Hashable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    coalesce,
    col,
    count,
    lit,
    struct,
)

from kerbside.scale.frames import union_all
from kerbside.scale.grouped import max_group_rows
from kerbside.scale.joins import balanced_join, look_up
from kerbside.scale.scratch import materialise

_MAX_FOREST_NODES = 1_000_000
_SMALL_FRONTIER_PER_SOURCE = 8


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add a ``component`` column to ``nodes``, holding the smallest ``node`` in each connected component.

    ``edges`` has the columns ``a`` and ``b``. Each iteration runs union-find within every edge partition
    and contracts the graph along the resulting merges. Choosing roots by a hash that is reseeded each
    iteration shrinks even long chains by a constant factor (Bögeholz, Brand and Todor, 2020), and no task
    needs all edges of a high-degree node or component. Once the remaining edges fit in one task, they are
    resolved in a single partition to avoid many more iterations over small graphs.
    """
    contractions: list[DataFrame] = []
    edges = materialise(edges.where("a != b").select("a", "b"))
    while edge_count := edges.count():
        if (
            edge_count
            <= min(max_group_rows(edges.sparkSession), _MAX_FOREST_NODES) // 5
        ):
            contractions.append(
                materialise(_propose_merges(edges.coalesce(1), seed=0).drop("rank"))
            )
            break
        proposals = _propose_merges(
            edges.repartitionByRange("a", "b"), seed=len(contractions)
        )
        merges = materialise(
            proposals.groupBy("node").agg(
                F.min(struct("rank", "root"))["root"].alias("root")
            )
        )
        contractions.append(merges)
        contracted = _replace_with_root(
            _replace_with_root(edges, "a", merges), "b", merges, sized_like=edges
        ).where("a != b")
        edges = materialise(
            contracted.selectExpr("least(a, b) AS a", "greatest(a, b) AS b").distinct()
        )

    components = nodes.withColumn("component", col("node"))
    if not contractions:
        return components
    roots = contractions.pop()
    for merges in reversed(contractions):
        roots = materialise(_replace_with_root(merges, "root", roots))
    min_node_per_root = roots.groupBy("root").agg(F.min("node")).toDF("node", "root")
    return _replace_with_root(
        components, "component", _replace_with_root(roots, "root", min_node_per_root)
    )


def _replace_with_root(
    df: DataFrame, column: str, merges: DataFrame, sized_like: DataFrame | None = None
) -> DataFrame:
    """Replace the node in ``column`` with the ``root`` that it was merged into, if any."""
    joined = look_up(
        df,
        merges.selectExpr(f"node AS {column}", "root AS _merged"),
        column,
        sized_like,
    )
    return joined.withColumn(column, coalesce("_merged", column)).select(*df.columns)


def _propose_merges(edges: DataFrame, seed: int) -> DataFrame:
    node_type = edges.schema["a"].dataType.simpleString()
    ranked = edges.selectExpr(f"xxhash64(a, {seed})", "a", f"xxhash64(b, {seed})", "b")
    return ranked.mapInArrow(
        _union_find_partition, f"node {node_type}, rank BIGINT, root {node_type}"
    )


def _union_find_partition(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Run union-find over (rank, node) pairs. Flushing a large forest to bound memory only defers some merges."""
    parents: dict[tuple[int, Hashable], tuple[int, Hashable]] = {}

    def find(item):
        while (parent := parents.setdefault(item, item)) != item:
            parents[item] = item = parents[parent]
        return item

    def flush(node_type: pa.DataType) -> pa.RecordBatch:
        nodes = [node for _, node in parents]
        ranks, roots = zip(*map(find, parents))
        parents.clear()
        return pa.record_batch(
            {
                "node": pa.array(nodes, node_type),
                "rank": pa.array(ranks),
                "root": pa.array(roots, node_type),
            }
        )

    for batch in batches:
        ranks_a, nodes_a, ranks_b, nodes_b = (
            column.to_pylist() for column in batch.columns
        )
        for a, b in zip(zip(ranks_a, nodes_a), zip(ranks_b, nodes_b)):
            low, high = sorted((find(a), find(b)))
            parents[high] = low
        if len(parents) > _MAX_FOREST_NODES:
            yield flush(batch.column("a").type)
    if parents:
        yield flush(batch.column("a").type)


def shortest_paths(edges: DataFrame) -> DataFrame:
    """Return the minimum total ``cost`` from every ``source`` to every other reachable ``target``.

    ``edges`` has those three columns, with positive costs. After each iteration ``best_paths`` holds the
    optimum over paths of at most ``max_hops`` edges. Only the frontier, the paths of exactly that length,
    can produce new paths. A small frontier, as on long chains, is extended by all known paths, which doubles
    ``max_hops``. A large frontier, as around a high-degree node, is extended by one edge.
    A source with no frontier paths has converged, and its paths are not shuffled or written again.
    """
    edges = best_paths = materialise(
        edges.select("source", "target", "cost", lit(1).alias("hops"))
    )
    converged: list[DataFrame] = []
    max_hops = 1
    while True:
        frontier = best_paths.where(col("hops") == max_hops)
        frontier_size, source_count = frontier.agg(
            count("*"), approx_count_distinct("source")
        ).first()
        if not frontier_size:
            return union_all([*converged, best_paths]).drop("hops")
        is_small_frontier = frontier_size <= _SMALL_FRONTIER_PER_SOURCE * source_count
        extensions, added_hops = (
            (union_all([*converged, best_paths]), max_hops)
            if is_small_frontier
            else (edges, 1)
        )
        active_sources = materialise(frontier.select("source").distinct())
        converged.append(best_paths.join(active_sources, "source", "left_anti"))
        candidates = best_paths.join(active_sources, "source", "left_semi").union(
            extend_paths(frontier, extensions)
        )
        min_cost_paths = candidates.groupBy("source", "target").agg(
            F.min(struct("cost", "hops")).alias("path")
        )
        best_paths = materialise(min_cost_paths.select("source", "target", "path.*"))
        max_hops += added_hops


def extend_paths(paths: DataFrame, extensions: DataFrame) -> DataFrame:
    """Extend each path by the ``extensions`` that start at its target, salting the join on high-degree nodes."""
    prefixes = paths.toDF("source", "via", "cost_so_far", "hops_so_far")
    joined = balanced_join(
        prefixes, extensions.withColumnRenamed("source", "via"), ["via"], "source"
    )
    return joined.where("source != target").selectExpr(
        "source", "target", "cost_so_far + cost AS cost", "hops_so_far + hops AS hops"
    )
