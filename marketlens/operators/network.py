"""Correlation networks: nodes are columns, edges are non-zero correlations.

The part that grows with the data is the correlation scan; edges, filters,
strengths and degrees then work on at most d(d+1)/2 rows for d columns.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

MIN_CORRELATION = 0.5  # the study's threshold; it is signed for negative edges


def correlation_edges(corr: DataFrame, self_loops: bool = True) -> DataFrame:
    """(src, dst, weight): one undirected edge per non-zero, defined r, src <= dst."""
    cond = (F.col("col_a") <= F.col("col_b")) if self_loops else (F.col("col_a") < F.col("col_b"))
    kept = corr.filter(cond & F.col("corr").isNotNull() & (F.col("corr") != 0))
    return kept.select(F.col("col_a").alias("src"), F.col("col_b").alias("dst"), F.col("corr").alias("weight"))


def positive_edges(edges: DataFrame, min_correlation: float = MIN_CORRELATION) -> DataFrame:
    """Edges with weight >= 0 and weight >= min_correlation."""
    w = F.col("weight")
    return edges.filter((w >= 0) & (w >= F.lit(min_correlation)))


def negative_edges(edges: DataFrame, min_correlation: float = MIN_CORRELATION) -> DataFrame:
    """Edges with weight < 0 and weight <= min_correlation.

    The threshold is signed: at +0.5 every negative edge is kept; pass -0.5 to
    keep only strongly negative edges.
    """
    w = F.col("weight")
    return edges.filter((w < 0) & (w <= F.lit(min_correlation)))


def strength(weight: str = "weight"):
    """Drawing strength of an edge, (1 + |w|)^2."""
    s = 1 + F.abs(F.col(weight))
    return s * s


def edge_strength(edges: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Edges with strength and the strength range over all edges (of each key)."""
    ranged = Window.partitionBy(*keys)
    out = edges.withColumn("strength", strength())
    return out.withColumn("strength_min", F.min("strength").over(ranged)).withColumn(
        "strength_max", F.max("strength").over(ranged)
    )


def node_table(spark: SparkSession, names: Sequence[str]) -> DataFrame:
    """One row per node name."""
    return spark.createDataFrame([(n,) for n in names], "node string")


def node_degree(nodes: DataFrame, edges: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """(keys..., node, degree, size): edge ends per node, a self-loop counting 2.

    Isolated nodes keep degree 0; size = degree^3. With ``keys`` (e.g. graph)
    every node appears once per key value of ``nodes``.
    """
    ends = edges.select(*keys, F.explode(F.array("src", "dst")).alias("node"))
    deg = ends.groupBy(*keys, "node").agg(F.count(F.lit(1)).alias("degree"))
    out = nodes.join(deg, [*keys, "node"], "left").withColumn("degree", F.coalesce("degree", F.lit(0)).cast("bigint"))
    return out.select(*keys, "node", "degree", (F.col("degree") * F.col("degree") * F.col("degree")).alias("size"))


def signed_networks(corr: DataFrame, min_correlation: float = MIN_CORRELATION) -> DataFrame:
    """(graph, src, dst, weight, strength) of the 'positive' and 'negative' graphs."""
    edges = correlation_edges(corr)
    pos = positive_edges(edges, min_correlation).withColumn("graph", F.lit("positive"))
    neg = negative_edges(edges, min_correlation).withColumn("graph", F.lit("negative"))
    both = pos.unionByName(neg)
    return both.select("graph", "src", "dst", "weight", strength().alias("strength"))


def network_degrees(spark: SparkSession, names: Sequence[str], networks: DataFrame) -> DataFrame:
    """(graph, node, degree, size) for both graphs, isolated nodes included."""
    nodes = spark.createDataFrame([(g, n) for g in ("positive", "negative") for n in names], "graph string, node string")
    return node_degree(nodes, networks, ["graph"])


def strength_range(networks: DataFrame) -> DataFrame:
    """(graph, strength_min, strength_max) over each graph's kept edges."""
    return networks.groupBy("graph").agg(F.min("strength").alias("strength_min"), F.max("strength").alias("strength_max"))
