"""Connected components by alternating star contractions.

Follows Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of
edges never grows, and a chain of n nodes takes about log n iterations.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.keyed import salted_join, with_key_totals
from tallyhouse.session import materialize

# Below this edge count, no node's degree can be high enough to justify salting.
_SMALL_GRAPH_EDGES = 20_000


def _shortcut_parents(edges: DataFrame, use_salting: bool) -> DataFrame:
    """Replace each edge's parent with that parent's own smallest parent, if it has one."""
    grandparents = (
        edges.groupBy("node").agg(F.min("parent")).toDF("parent", "grandparent")
    )
    return salted_join(
        edges, grandparents, ["parent"], ["node"], "left", use_salting
    ).select(
        "node",
        F.coalesce("grandparent", "parent").alias("parent"),
        F.col("grandparent").isNotNull().alias("moved"),
    )


def _merge_parents(edges: DataFrame, use_salting: bool) -> DataFrame:
    """Keep each node's smallest parent and attach its other parents to that one."""
    with_min_parent = with_key_totals(
        edges, ["node"], ["parent"], use_salting, lowest=(F.min, F.col("parent"))
    )
    is_extra_parent = F.col("parent") != F.col("lowest")
    return with_min_parent.groupBy(
        F.when(is_extra_parent, F.col("parent")).otherwise(F.col("node")).alias("node"),
        F.col("lowest").alias("parent"),
    ).agg(F.bool_or(F.col("moved") | is_extra_parent).alias("moved"))


def connected_components(links: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Return ``(node, root)`` for each non-root node. A root is its component's smallest node.

    Runs until convergence, with no iteration limit. Each iteration is checkpointed.
    """
    edges = materialize(
        links.filter(F.col(src_col) != F.col(dst_col))
        .select(
            F.greatest(src_col, dst_col).alias("node"),
            F.least(src_col, dst_col).alias("parent"),
        )
        .distinct()
    )
    use_salting = edges.count() > _SMALL_GRAPH_EDGES
    while True:
        contracted = materialize(
            _merge_parents(_shortcut_parents(edges, use_salting), use_salting)
        )
        edges = contracted.drop("moved")
        if contracted.filter("moved").isEmpty():
            return edges.withColumnRenamed("parent", "root")
