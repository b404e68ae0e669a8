"""Connected components of a link table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fraudlake.session import staged


def connected_components(links: DataFrame) -> DataFrame:
    """Label every linked node with the smallest node that it can reach.

    ``links`` has two columns of one orderable type, the ends of each link;
    their order, repeats and links from a node to itself do not matter. Returns
    ``node, root`` for each node of a link between two different nodes.

    Each step hooks neighbours to the smallest one around them, first the
    larger neighbours, then the smaller ones, until only stars are left. That
    takes a logarithmic number of steps, and no step makes more rows than
    there are links. Minima are pre-aggregated and hot nodes meet in ordinary
    joins, which adaptive execution splits.
    """
    a, b = links.columns
    edges = staged(
        links.filter(F.col(a) != F.col(b))
        .select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"))
        .distinct(),
        "links",
    )
    state = _state(edges)
    while True:
        edges = staged(_small_star(_large_star(edges)), "links")
        previous, state = state, _state(edges)
        if state == previous:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("root")).union(
                edges.select("v", "v").distinct()
            )


def _state(edges: DataFrame) -> tuple:
    """Row count and an order-free digest, equal when a step changed nothing."""
    digest = F.sum(F.xxhash64("u", "v").cast("decimal(20,0)"))
    return tuple(edges.agg(F.count("*"), digest).first())


def _hooked(neighbours: DataFrame, keep) -> DataFrame:
    """Link each kept neighbour of a node ``x`` to the smallest of ``x`` and its neighbours."""
    least = neighbours.groupBy("x").agg(F.min("y").alias("m")).select("x", F.least("x", "m").alias("m"))
    return neighbours.join(least, "x").filter(keep).select(F.col("y").alias("u"), F.col("m").alias("v"))


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.select(F.col("u").alias("x"), F.col("v").alias("y")).union(edges.select("v", "u"))
    return _hooked(both, F.col("y") > F.col("x")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    down = edges.select(F.col("u").alias("x"), F.col("v").alias("y"))
    own = down.groupBy("x").agg(F.min("y").alias("m")).select(F.col("x").alias("u"), F.col("m").alias("v"))
    return _hooked(down, F.col("y") != F.col("m")).union(own).distinct()
