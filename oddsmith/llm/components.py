"""Connected components of a graph stored as an edge list."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from oddsmith.runtime import materialize, stored_step


@stored_step
def connected_components(links: DataFrame) -> DataFrame:
    """Label each `node` in a two-column edge list with the smallest node of its `component`.

    The smallest node of each component is omitted from the result. Each iteration reattaches a
    node's other edges to its parent (its smallest neighbour) and applies pointer jumping, until
    every component is a star graph. The edge count never grows, no task needs all edges of a node,
    and each iteration is materialized in the shared directory.
    """
    src, dst = (F.col(name) for name in links.columns)
    node = F.col("node")
    target = F.col("target")
    parent = F.col("lowest")
    edges_df = links.filter(src != dst).select(
        F.greatest(src, dst).alias("node"), F.least(src, dst).alias("target")
    )
    while True:
        parents_df = materialize(
            edges_df.groupBy(node).agg(F.min(target).alias("lowest"))
        )
        joined_df = edges_df.join(parents_df, "node").join(
            parents_df.toDF("target", "beyond"), "target", "left"
        )
        new_src = F.when(target == parent, node).otherwise(parent)
        new_dst = F.coalesce("beyond", target)
        rewired_df = joined_df.filter(new_src != new_dst).select(
            F.greatest(new_src, new_dst).alias("node"),
            F.least(new_src, new_dst).alias("target"),
            ((target != parent) | F.isnotnull("beyond")).alias("moved"),
        )
        edges_df = materialize(
            rewired_df.groupBy(node, target).agg(F.max("moved").alias("moved"))
        )
        if not edges_df.filter("moved").count():
            return edges_df.select(node, target.alias("component"))
