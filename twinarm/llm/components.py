"""Distributed connected components, computed without collecting the graph to the driver."""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from twinarm.scratch import stage_to_parquet


def _orient_edges(edges: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    endpoints = F.greatest(src_col, dst_col).alias("node"), F.least(
        src_col, dst_col
    ).alias("parent")
    return edges.filter(F.col(src_col) != F.col(dst_col)).select(*endpoints)


def connected_components(input_edges: DataFrame, staging_dir: str) -> DataFrame:
    """Given edges (`a`, `b`), label each `id` with its `component`'s minimum id. Minimum ids get no row themselves.

    Each iteration links every node to its minimum parent, shortcuts to the grandparent if any, and rewires all
    other edges to the minimum parents of their endpoints (Liu and Tarjan, "Simple Concurrent Labeling Algorithms
    for Connected Components", 2019). Path lengths halve each iteration. The edge count never grows and no adjacency
    lists are collected: minima are aggregated map-side, and both sides of each join are materialized, which lets
    Spark split a skewed, high-degree node across tasks. Intermediate results are written under `staging_dir`.
    """
    edges = _orient_edges(input_edges, "a", "b")
    for step in count():
        edges = stage_to_parquet(edges, f"{staging_dir}/edges-{step}")
        has_multiple_parents = (F.min("parent") != F.max("parent")).alias("is_fork")
        min_parents = stage_to_parquet(
            edges.groupBy("node").agg(
                F.min("parent").alias("lowest"), has_multiple_parents
            ),
            f"{staging_dir}/lowest-{step}",
        )
        grandparents = min_parents.select(
            F.col("node").alias("parent"), F.col("lowest").alias("above")
        )
        if not min_parents.filter("is_fork").isEmpty():
            source = F.when(
                F.col("parent") == F.col("lowest"), F.col("node")
            ).otherwise(F.col("lowest"))
            edges = edges.join(min_parents, "node").select(
                source.alias("node"), "parent"
            )
        elif edges.join(grandparents, "parent", "left_semi").isEmpty():
            return min_parents.select(
                F.col("node").alias("id"), F.col("lowest").alias("component")
            )
        shortcut_edges = edges.join(grandparents, "parent", "left").withColumn(
            "parent", F.coalesce("above", "parent")
        )
        edges = _orient_edges(shortcut_edges, "node", "parent")
