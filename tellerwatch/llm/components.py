"""Connected components for mostly star-shaped graphs, such as those formed by duplicates."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tellerwatch.operators.skew import join_skewed
from tellerwatch.sources.folders import ScratchSpace


def find_connected_components(pairs_df: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest id in its connected component.

    Takes a two-column edge list and alternates large-star and small-star steps (Kiveris et al.
    2014). Stars converge in one or two iterations and chains in O(log n). The edge count never
    grows, and both steps use only aggregations and joins, so no task holds an adjacency list.
    """
    pairs_df = pairs_df.toDF("one", "other").filter("one != other")
    edges_df = pairs_df.selectExpr(
        "greatest(one, other) AS high", "least(one, other) AS low"
    )
    while True:
        edges_df = scratch.store(edges_df.distinct())
        nodes_df, num_unconverged = scratch.store_measured(
            edges_df.selectExpr("explode(array(high, low)) AS node", "low")
            .groupBy("node")
            .agg(F.min("low").alias("root"), F.count("*").alias("degree")),
            F.expr("count_if(root < node AND degree > 1)"),
        )
        if not num_unconverged:
            return edges_df.toDF("node", "root")
        large_star_df = join_skewed(
            edges_df, nodes_df.selectExpr("node AS low", "root AS lower"), ["low"]
        )
        roots_df = large_star_df.groupBy("high").agg(F.min("lower").alias("root"))
        edges_df = join_skewed(large_star_df, roots_df, ["high"]).selectExpr(
            "if(lower = root, high, lower) AS high", "root AS low"
        )
