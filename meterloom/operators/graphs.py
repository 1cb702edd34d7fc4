"""Connected components and subtree aggregation in a logarithmic number of iterations.

Each iteration uses only aggregations and joins, so high-degree nodes benefit from partial
aggregation and skew join splitting. Each iteration is materialized to truncate the lineage and
survive executor loss. Intermediate tables are deleted before returning.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterloom.operators.skew import prepare_for_skew_join, with_group_aggregates
from meterloom.workspace import materialize, scratch_folder


def link_to_min_node(df: DataFrame, keys: Sequence[str], node_col: str) -> DataFrame:
    """Build an edge from each ``node`` to ``peer``, the minimum node with the same ``keys``."""
    edges = with_group_aggregates(df, keys, spread_by=node_col, peer=(F.min, node_col))
    return edges.filter(F.col(node_col) != F.col("peer")).select(
        F.col(node_col).alias("node"), "peer"
    )


def connected_components(edges: DataFrame, within: str | None = None) -> DataFrame:
    """Map each ``node`` to ``component``, the minimum node in its connected component.

    Expects edges from ``link_to_min_node``. The minimum node itself has no output row. Iterations
    alternate the large-star and small-star steps of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014).
    """
    with scratch_folder(edges.sparkSession) as scratch_dir:
        edges = materialize(edges.distinct(), scratch_dir)
        while not _is_star_forest(edges):
            edges = materialize(_small_star(_large_star(edges)), scratch_dir)
        return materialize(edges.withColumnRenamed("peer", "component"), within)


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbor has exactly one edge."""
    endpoints = edges.select(F.posexplode(F.array("node", "peer")).alias("side", "end"))
    degrees = endpoints.groupBy("end").agg(
        F.min("side").alias("side"), F.count("*").alias("links")
    )
    return degrees.filter((F.col("side") == 0) & (F.col("links") > 1)).isEmpty()


def _large_star(edges: DataFrame) -> DataFrame:
    """Redirect each edge from its peer to that peer's minimum peer, if it has one."""
    min_peers = edges.groupBy(F.col("node").alias("peer")).agg(
        F.min(edges.peer).alias("least")
    )
    joined = edges.join(prepare_for_skew_join(min_peers), "peer", "left")
    return joined.select("node", F.coalesce("least", "peer").alias("peer"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller peers to the minimum of those peers."""
    min_peers = edges.groupBy("node").agg(F.min("peer").alias("least"))
    source_node = F.when(F.col("peer") == F.col("least"), F.col("node")).otherwise(
        F.col("peer")
    )
    joined = edges.join(prepare_for_skew_join(min_peers), "node")
    return joined.select(
        source_node.alias("node"), F.col("least").alias("peer")
    ).distinct()


def aggregate_subtrees(nodes: DataFrame, sum_cols: Sequence[str] = ()) -> DataFrame:
    """Compute ``root`` and ``depth`` for each ``node``, and sum ``sum_cols`` over its subtree.

    ``parent`` must be null or an existing node. Nodes on or below a cycle have no root and are
    dropped. Uses pointer jumping: each iteration adds a node's totals to the ancestor that ``jump``
    points to, then doubles the pointer's distance.
    """
    jump = F.col("jump")
    state = nodes.select(
        "node",
        F.col("parent").alias("jump"),
        F.coalesce("parent", "node").alias("root"),
        F.isnotnull("parent").cast("long").alias("depth"),
        *sum_cols,
    )
    with scratch_folder(nodes.sparkSession) as scratch_dir:
        state = materialize(state, scratch_dir)
        active_count, previous_count = state.filter(jump.isNotNull()).count(), None
        # If no node reaches a root in an iteration, the remaining nodes never will.
        while active_count not in (0, previous_count):
            state = materialize(_pointer_jump(state, sum_cols), scratch_dir)
            active_count, previous_count = (
                state.filter(jump.isNotNull()).count(),
                active_count,
            )
        return materialize(state.filter(jump.isNull()).drop("jump"))


def _pointer_jump(state: DataFrame, sum_cols: Sequence[str]) -> DataFrame:
    active = state.filter(F.isnotnull("jump"))
    ancestor_state = F.struct("jump", "root", "depth").alias("ahead")
    ancestors = state.select(F.col("node").alias("jump"), ancestor_state)
    depth = (F.col("depth") + F.col("ahead.depth")).alias("depth")
    advanced = active.join(ancestors, "jump").select(
        "node", "ahead.jump", "ahead.root", depth, *sum_cols
    )
    next_state = advanced.unionByName(state.filter(F.isnull("jump")))
    if not sum_cols:
        return next_state
    descendant_sums = active.groupBy(F.col("jump").alias("node")).agg(
        F.struct(*[F.sum(name).alias(name) for name in sum_cols]).alias("below")
    )
    totals = {
        name: F.coalesce(
            F.col(name) + F.col("below")[name], F.col(name), F.col("below")[name]
        )
        for name in sum_cols
    }
    return (
        next_state.join(descendant_sums, "node", "left")
        .withColumns(totals)
        .drop("below")
    )
