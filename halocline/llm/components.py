"""Connected components using alternating large-star and small-star steps (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame

from halocline.functions.sql import aliased_columns
from halocline.operators.skew import salted_join
from halocline.runtime import materialize, scratch


def connected_components(df: DataFrame) -> DataFrame:
    """Map each non-root ``node`` in a two-column edge list to its ``root``, the smallest node in its component.

    The edge count never grows, a chain of n nodes takes about log n iterations, and each iteration is
    materialized to shared storage. Joins are salted to spread high-degree nodes across tasks.
    """
    pairs_df = df.toDF("one", "other").filter("one != other")
    with scratch(df.sparkSession) as checkpoint:

        def get_min_neighbours(edges_df: DataFrame) -> DataFrame:
            return checkpoint(
                edges_df.groupBy("high").agg(*aliased_columns(lowest="min(low)"))
            )

        edges_df = checkpoint(
            pairs_df.selectExpr(
                "greatest(one, other) AS high", "least(one, other) AS low"
            ).distinct()
        )
        while not _is_star_forest(edges_df):
            # Small-star: connect each node and its smaller neighbours to the smallest of them.
            small_star_df = salted_join(
                edges_df, get_min_neighbours(edges_df), ["high"], "low"
            )
            edges_df = checkpoint(
                small_star_df.selectExpr(
                    "if(low = lowest, high, low) AS high", "lowest AS low"
                ).distinct()
            )
            # Large-star: connect each node's larger neighbours to the smallest node in its neighbourhood.
            large_star_df = salted_join(
                edges_df,
                get_min_neighbours(edges_df).toDF("low", "lowest"),
                ["low"],
                "high",
                "left",
            )
            edges_df = checkpoint(
                large_star_df.selectExpr(
                    "high", "coalesce(lowest, low) AS low"
                ).distinct()
            )
        return materialize(edges_df.toDF("node", "root"))


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Check that every node with a smaller neighbour has degree 1."""
    endpoints_df = edges_df.selectExpr(
        "inline(array(struct(high AS node, 1 AS down), struct(low AS node, 0 AS down)))"
    )
    degrees_df = endpoints_df.groupBy("node").agg(
        *aliased_columns(down="sum(down)", links="count(*)")
    )
    return degrees_df.filter("down > 0 AND links > 1").isEmpty()
