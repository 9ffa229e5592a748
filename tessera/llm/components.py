"""Connected components of a graph given as an edge table: a distributed union-find."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _forest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Union-find over the edges of one partition, batch by batch: one edge from each node to its root."""
    for batch in batches:
        parent: dict[int, int] = {}

        def find(x: int) -> int:
            root = x
            while (up := parent.get(root, root)) != root:
                root = up
            while x != root:
                parent[x], x = root, parent.get(x, x)
            return root

        for a, b in zip(batch["a"].tolist(), batch["b"].tolist()):
            low, high = sorted((find(a), find(b)))
            if low != high:
                parent[high] = low
        yield pd.DataFrame({"a": list(parent), "b": [find(x) for x in parent]}, dtype="int64")


def _stars(edges: DataFrame) -> DataFrame:
    """One contraction: larger neighbours, then smaller ones, move to the smallest neighbour of a node."""
    both = edges.select("a", "b").union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    low = both.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
    large = both.where("b > a").join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).where("a != b").distinct()
    low = large.groupBy("a").agg(F.min("b").alias("low"))
    small = large.join(low, "a").select(F.when(F.col("b") == F.col("low"), F.col("a")).otherwise(F.col("b")).alias("a"), F.col("low").alias("b"))
    return small.where("a != b").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """Return (id, component) for every node of ``edges`` (two long columns ``a`` and ``b``, any
    direction, repeats and self-loops allowed); ``component`` is the smallest id reachable.

    Each task first reduces its own edges to a forest.  Then every node's neighbours are hooked to
    its smallest neighbour until only stars remain, which takes a logarithmic number of passes.  The
    edges of each pass are written to the shared checkpoint folder, so no pass is repeated when an
    executor is lost, and only their count and a checksum reach the driver.  No edges: an empty
    result.  Edges with a null end are ignored."""
    edges = edges.select(F.col(edges.columns[0]).cast("long").alias("a"), F.col(edges.columns[1]).cast("long").alias("b"))
    edges = edges.where("a != b").mapInPandas(_forest, "a long, b long").checkpoint()
    seen = None
    while True:
        edges = _stars(edges).checkpoint()
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen:
            break
        seen = state
    roots = edges.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct()
    return edges.select(F.col("a").alias("id"), F.col("b").alias("component")).union(roots)
