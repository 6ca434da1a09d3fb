"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyweave.operators.joins import hot_keys_by_count, salted_join
from tallyweave.scratch import materialize, coalesce_like


def connected_components(edges: DataFrame) -> DataFrame:
    """Label the nodes of an undirected graph; ``edges`` has two columns of non-null node ids.

    Returns ``node`` and ``component`` (the id of a representative node) for every node with an
    edge to another node.

    Each iteration merges every node into the node with the lowest hash among itself and its
    neighbours. With a new seed the graph shrinks by a constant factor on average, regardless of its
    shape, so a chain of n nodes takes about log n iterations, each cheaper than the last. Each seed
    is used for two iterations, the second of which collapses a star of any size. Every iteration
    is materialized to the shared scratch directory.
    """
    edges = materialize(_distinct_edges(edges.toDF("a", "b")))
    iterations = []
    while not iterations or not edges.isEmpty():
        targets = materialize(
            coalesce_like(_merge_targets(edges, seed=len(iterations) // 2), edges)
        )
        mapping = targets.drop("degree")
        hot_nodes = hot_keys_by_count(targets, ["node"], "degree")
        iterations.append((mapping, hot_nodes))
        edges = materialize(coalesce_like(_contract(edges, mapping, hot_nodes), edges))

    labels, _ = iterations.pop()
    for mapping, hot_nodes in reversed(iterations):
        joined = salted_join(
            mapping, labels.toDF("component", "final"), ["component"], "left", hot_nodes
        )
        labels = joined.select(
            "node", F.coalesce("final", "component").alias("component")
        )
    return labels


def _merge_targets(edges: DataFrame, seed: int) -> DataFrame:
    directed_edges = edges.selectExpr("stack(2, a, b, b, a) AS (node, other)")
    node_hash = F.xxhash64(F.lit(seed), "node")
    other_hash = F.xxhash64(F.lit(seed), "other")
    target = F.when(
        F.min(other_hash) < node_hash, F.min_by("other", other_hash)
    ).otherwise(F.col("node"))
    return directed_edges.groupBy("node").agg(
        target.alias("component"), F.count("*").alias("degree")
    )


def _contract(edges: DataFrame, mapping: DataFrame, hot_nodes: DataFrame) -> DataFrame:
    for endpoint in ("a", "b"):
        edges = salted_join(
            edges,
            mapping.toDF(endpoint, f"merged_{endpoint}"),
            [endpoint],
            hot=hot_nodes,
        )
    return _distinct_edges(edges.select("merged_a", "merged_b").toDF("a", "b"))


def _distinct_edges(edges: DataFrame) -> DataFrame:
    normalized = edges.filter("a <> b").select(F.least("a", "b"), F.greatest("a", "b"))
    return normalized.toDF("a", "b").distinct()
