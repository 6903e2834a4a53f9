"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollcall.operators.skew import counted_join, may_be_hot
from rollcall.workspace import materialize, materialize_with_metric


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Label each ``node`` in the edge list (``a``, ``b``) with the smallest node in its ``component``.

    Each iteration contracts every node into its minimum-hash neighbour, until no edges remain. This
    removes a constant fraction of nodes regardless of topology, so even long chains converge in
    O(log n) iterations. Each iteration also computes node degrees to decide which join keys to salt.
    """
    edges_df, edge_count = materialize_with_metric(
        _canonicalize_edges(edges_df), "edges", F.count("*")
    )
    contractions = []
    while edge_count:
        use_salting = may_be_hot(edges_df.sparkSession, edge_count)
        mapping_df = materialize(
            _min_hash_neighbours(edges_df, seed=len(contractions)), "merges"
        )
        contractions.append((mapping_df.drop("count"), use_salting))
        for endpoint in "ab":
            edges_df = _relabel_nodes(
                edges_df,
                endpoint,
                mapping_df,
                use_salting,
                counts=mapping_df.select(F.col("node").alias(endpoint), "count"),
            )
        edges_df, edge_count = materialize_with_metric(
            _canonicalize_edges(edges_df), "edges", F.count("*")
        )
    if not contractions:
        return edges_df.toDF("node", "component")

    labels_df, use_salting = contractions.pop()
    for mapping_df, use_salting in reversed(contractions):
        labels_df = _relabel_nodes(mapping_df, "component", labels_df, use_salting)
    labels_df = materialize(labels_df, "labels")
    min_nodes_df = (
        labels_df.groupBy("component").agg(F.min("node")).toDF("node", "component")
    )
    return _relabel_nodes(labels_df, "component", min_nodes_df, use_salting)


def _canonicalize_edges(edges_df: DataFrame) -> DataFrame:
    non_loop_edges_df = edges_df.filter(F.col("a") != F.col("b"))
    return non_loop_edges_df.select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    ).distinct()


def _min_hash_neighbours(edges_df: DataFrame, seed: int) -> DataFrame:
    """Return each node's degree and minimum-hash neighbour, which may be the node itself."""
    endpoints = [
        F.struct(
            F.xxhash64(F.lit(seed), endpoint).alias("rank"),
            F.col(endpoint).alias("end"),
        )
        for endpoint in "ab"
    ]
    candidates_df = edges_df.select(
        F.explode(F.array("a", "b")).alias("node"), F.least(*endpoints).alias("offer")
    )
    return candidates_df.groupBy("node").agg(
        F.min("offer")["end"].alias("component"), F.count("*").alias("count")
    )


def _relabel_nodes(
    df: DataFrame,
    node_col: str,
    labels_df: DataFrame,
    use_salting: bool,
    counts: DataFrame | None = None,
) -> DataFrame:
    """Replace each node in ``node_col`` with its component label, leaving unmatched nodes unchanged."""
    lookup_df = labels_df.select(
        F.col("node").alias(node_col), F.col("component").alias("_label")
    )
    joined_df = (
        counted_join(df, lookup_df, [node_col], "left", counts)
        if use_salting
        else df.join(lookup_df, node_col, "left")
    )
    return joined_df.withColumn(node_col, F.coalesce("_label", node_col)).select(
        *df.columns
    )
