"""Connected components of a graph stored as an edge list."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from wardset.operators.joins import lookup_join
from wardset.sources.workspace import SaveFn, checkpoint_table


def connected_components(
    edges: DataFrame, save: SaveFn = checkpoint_table
) -> DataFrame:
    """Label each ``node`` with the smallest node reachable from it, as ``component``.

    ``edges`` has two node columns. The smallest node of each component is omitted from the result.
    Large-star and small-star steps (Kiveris et al., "Connected Components in MapReduce and Beyond",
    2014) reduce every component to a star, taking a logarithmic number of iterations for a long
    chain. No step increases the edge count or collects a node's neighbours, and ``save`` truncates
    the lineage after each iteration.
    """
    edges = edges.toDF("a", "b").selectExpr(
        "greatest(a, b) AS high", "least(a, b) AS low"
    )
    while True:
        edges = save(edges.where("high != low").distinct())
        endpoints = edges.selectExpr("explode(array(high, low)) AS node", "low")
        nodes = endpoints.groupBy("node").agg(
            F.min("low").alias("least"), count("*").alias("degree")
        )
        nodes = save(nodes)
        if nodes.where("least < node AND degree > 1").isEmpty():
            return edges.toDF("node", "component")
        min_neighbours = nodes.selectExpr("node AS low", "least")
        large_star = lookup_join(edges, min_neighbours, ["low"], "inner").selectExpr(
            "high", "least AS low"
        )
        min_neighbours = large_star.groupBy("high").agg(F.min("low").alias("least"))
        small_star = lookup_join(large_star, min_neighbours, ["high"], "inner")
        edges = small_star.selectExpr(
            "if(low = least, high, low) AS high", "least AS low"
        )
