"""Iterative graph algorithms implemented with joins and aggregations.

No step collects a node's adjacency list, so a high-degree node costs no more than its edges. Every
iteration is checkpointed to shared storage, which truncates the lineage and survives executor loss.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    array_compact,
    bool_or,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    posexplode,
    struct,
    when,
)

from auditsift.operators.frames import union_all
from auditsift.operators.joins import lookup_join
from auditsift.workspace import (
    checkpoint,
    checkpoint_with_metrics,
    scratch_folder,
    stage,
)

_NARROW_FRONTIER = 4
_MAX_SINGLE_STEPS = 12


class Ancestry(NamedTuple):
    """The result of traversing parent edges.

    ``walks`` contains every input edge with ``top`` and ``depth`` added. ``jumps[k]`` maps each ``node``
    to its ancestor ``ahead`` exactly ``2 ** k`` levels up, if one exists.
    """

    walks: DataFrame
    jumps: list[DataFrame]


def follow_parents(edges_df: DataFrame, top: list[str]) -> Ancestry:
    """Find each ``node``'s root by following ``parent`` until the parent is not itself a node.

    The output column ``top`` is a struct of the root row's columns named in ``top``, and ``depth`` is
    the number of edges on the path. Both are null for paths that reach a cycle. Uses pointer jumping:
    each iteration doubles the distance covered and rewrites only the unresolved paths.
    """
    staging_dir = scratch_folder(edges_df.sparkSession, "ancestry")
    edges_df = checkpoint(edges_df)
    is_unresolved = col("ahead").isNotNull()
    nodes_df = edges_df.select(col("node").alias("parent"), col("node").alias("ahead"))
    paths_df = lookup_join(edges_df, nodes_df, ["parent"]).withColumns(
        {"top": when(~is_unresolved, struct(*top)), "depth": lit(1)}
    )

    resolved_dfs = []
    jump_dfs = []
    prev_unresolved_count = None
    while True:
        paths_df, metrics = stage(paths_df, staging_dir, open=count_if(is_unresolved))
        resolved_dfs.append(paths_df.filter(~is_unresolved))
        unresolved_df = paths_df.filter(is_unresolved)
        # Each iteration resolves at least the shortest remaining acyclic path, so no progress means only cycles remain.
        if metrics["open"] in (0, prev_unresolved_count):
            return Ancestry(
                union_all([*resolved_dfs, unresolved_df.drop("depth")]).drop("ahead"),
                jump_dfs,
            )
        prev_unresolved_count = metrics["open"]
        jump_dfs.append(unresolved_df.select("node", "ahead"))
        ancestor_paths_df = union_all([*resolved_dfs, unresolved_df]).select(
            col("node").alias("ahead"), struct("ahead", "top", "depth").alias("rest")
        )
        paths_df = unresolved_df.join(ancestor_paths_df, "ahead").select(
            *edges_df.columns,
            "rest.ahead",
            "rest.top",
            (col("depth") + col("rest.depth")).alias("depth"),
        )


def count_descendants(ancestry: Ancestry) -> DataFrame:
    """Return the number of ``descendants`` of each ``node`` that resolves to a root.

    Every distance is a sum of distinct powers of two. Propagating counts through each jump table once
    therefore adds each node to each of its ancestors exactly once, without materializing those pairs.
    """
    subtree_sizes_df = ancestry.walks.filter(col("depth").isNotNull()).select(
        "node", lit(1).cast("long").alias("size")
    )
    for jump_df in ancestry.jumps:
        node_and_ancestor = explode(array_compact(array("node", "ahead"))).alias("node")
        contributions_df = subtree_sizes_df.join(jump_df, "node", "left").select(
            node_and_ancestor, "size"
        )
        subtree_sizes_df = contributions_df.groupBy("node").agg(
            F.sum("size").alias("size")
        )
    return subtree_sizes_df.select("node", (col("size") - 1).alias("descendants"))


def shortest_paths(edges_df: DataFrame) -> DataFrame:
    """Return ``source``, ``target`` and the minimum ``hops`` for every reachable pair of distinct nodes.

    ``edges_df`` must have no duplicates or self-loops. Each iteration extends only the frontier, the
    most distant pairs found so far. If it has few pairs per source, as in chains, it is joined to all
    known paths, doubling the search depth. Otherwise it advances one edge at a time, which produces
    fewer duplicate pairs, and switches to path doubling only if the graph turns out to be deep.
    """
    staging_dir = scratch_folder(edges_df.sparkSession, "paths")
    path_dfs: list[DataFrame] = []
    new_paths_df = edges_df.select("source", "target", lit(1).alias("hops"))
    search_depth = 1
    while True:
        is_frontier = col("hops") == search_depth
        staged_df, frontier_metrics = stage(
            new_paths_df,
            staging_dir,
            pairs=count_if(is_frontier),
            sources=approx_count_distinct(when(is_frontier, col("source")), 0.2),
        )
        path_dfs.append(staged_df)
        known_paths_df = union_all(path_dfs)
        if not frontier_metrics["pairs"]:
            return known_paths_df
        is_narrow_frontier = (
            frontier_metrics["pairs"] <= _NARROW_FRONTIER * frontier_metrics["sources"]
        )
        use_doubling = is_narrow_frontier or search_depth >= _MAX_SINGLE_STEPS
        extensions_df = (known_paths_df if use_doubling else path_dfs[0]).toDF(
            "via", "target", "more_hops"
        )
        new_paths_df = (
            staged_df.filter(is_frontier)
            .withColumnRenamed("target", "via")
            .join(extensions_df, "via")
            .filter(col("source") != col("target"))
            .groupBy("source", "target")
            .agg(F.min(col("hops") + col("more_hops")).alias("hops"))
            .join(known_paths_df, ["source", "target"], "left_anti")
        )
        search_depth += search_depth if use_doubling else 1


def page_rank(
    edges_df: DataFrame,
    iterations: int = 20,
    damping: float = 0.85,
    max_broadcast_nodes: int = 1_000_000,
) -> DataFrame:
    """Compute each ``node``'s ``in_degree``, ``out_degree`` and PageRank ``score`` from distinct directed edges.

    Nodes without incoming edges all have the same base score, so their edges are pre-aggregated into
    one weight per target. The iterations process only the remaining nodes, usually far fewer, keyed by
    numeric ID. Their scores are broadcast for up to ``max_broadcast_nodes`` nodes, and shuffled otherwise.
    """
    edges_df = checkpoint(edges_df)
    endpoints_df = edges_df.select(
        posexplode(array("source", "target")).alias("incoming", "node")
    )
    has_in_edges = col("in_degree") > 0
    is_dangling = col("out_degree") == 0
    nodes_df, node_counts = checkpoint_with_metrics(
        endpoints_df.groupBy("node")
        .agg(
            F.sum("incoming").alias("in_degree"),
            F.sum(1 - col("incoming")).alias("out_degree"),
        )
        .withColumn("number", monotonically_increasing_id()),
        nodes=count("*"),
        reached=count_if(has_in_edges),
        dead_ends=count_if(is_dangling),
    )
    edge_weights_df = (
        lookup_join(
            edges_df.withColumnRenamed("source", "node"), nodes_df, ["node"], "inner"
        )
        .groupBy(
            when(has_in_edges, col("number")).alias("source"),
            col("target").alias("node"),
        )
        .agg(F.sum(1 / col("out_degree")).alias("share"))
    )
    transitions_df = checkpoint(
        lookup_join(edge_weights_df, nodes_df, ["node"], "inner").select(
            "source", "number", "share", is_dangling.alias("dead_end")
        )
    )

    num_nodes = max(node_counts["nodes"], 1)
    base_score = 1 / num_nodes
    dangling_mass = node_counts["dead_ends"] / num_nodes
    scores_df = nodes_df.filter(has_in_edges).select(
        "number", lit(base_score).alias("score")
    )
    for _ in range(iterations if node_counts["nodes"] else 0):
        source_scores_df = scores_df.withColumnRenamed("number", "source")
        incoming_score = F.sum(col("share") * coalesce("score", lit(base_score)))
        base_score = (1 - damping + damping * dangling_mass) / num_nodes
        updated_scores_df = (
            transitions_df.join(
                (
                    broadcast(source_scores_df)
                    if node_counts["reached"] <= max_broadcast_nodes
                    else source_scores_df
                ),
                "source",
                "left",
            )
            .groupBy("number", "dead_end")
            .agg((base_score + damping * incoming_score).alias("score"))
        )
        checkpointed_df, metrics = checkpoint_with_metrics(
            updated_scores_df, stranded=F.sum(when(col("dead_end"), col("score")))
        )
        scores_df = checkpointed_df.drop("dead_end")
        dangling_mass = metrics["stranded"] or 0.0
    return (
        nodes_df.join(scores_df, "number", "left")
        .fillna({"score": base_score})
        .drop("number")
    )


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``leader``, the minimum node in its component. Leaders have no row of their own.

    Edges are treated as undirected. This alternates the large-star and small-star steps of Kiveris
    et al., "Connected Components in MapReduce and Beyond", which never increase the number of edges.
    """
    staging_dir = scratch_folder(edges_df.sparkSession, "components")
    oriented_edges_df = checkpoint(
        edges_df.filter(col("source") != col("target")).select(
            greatest("source", "target").alias("high"),
            least("source", "target").alias("low"),
        )
    )
    while True:
        min_neighbors_df = oriented_edges_df.groupBy(col("high").alias("low")).agg(
            F.min("low").alias("lower")
        )
        large_star_df = lookup_join(
            oriented_edges_df, min_neighbors_df, ["low"]
        ).select(
            "high",
            coalesce("lower", "low").alias("low"),
            col("lower").isNotNull().alias("moved"),
        )
        needs_relink = col("low") != col("least")
        small_star_df = lookup_join(
            large_star_df,
            large_star_df.groupBy("high").agg(F.min("low").alias("least")),
            ["high"],
            "inner",
        ).select(
            when(needs_relink, col("low")).otherwise(col("high")).alias("high"),
            col("least").alias("low"),
            (col("moved") | needs_relink).alias("moved"),
        )
        deduplicated_df = small_star_df.groupBy("high", "low").agg(
            bool_or("moved").alias("moved")
        )
        staged_df, metrics = stage(
            deduplicated_df, staging_dir, moved=count_if("moved")
        )
        oriented_edges_df = staged_df.drop("moved")
        if not metrics["moved"]:
            return oriented_edges_df.toDF("node", "leader")
