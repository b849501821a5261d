"""Connected components of a link table, by rounds of joins."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from homesift.session import materialize


def _to_smallest(links: DataFrame, larger_only: bool) -> DataFrame:
    """Link each node's neighbours (the larger or the smaller ones) to the smallest node around it."""
    ends = links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b"))) if larger_only \
        else links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = ends.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    moved = ends.join(least, "a")
    moved = moved.where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")) if larger_only \
        else moved.select(F.col("b").alias("a"), F.col("m").alias("b")).union(least.select("a", F.col("m").alias("b")))
    return moved.where("a <> b")


def _forest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Link each node of one partition's links to the smallest that they reach."""
    above: dict[int, int] = {}

    def top(node: int) -> int:
        while (up := above.get(node, node)) != node:
            above[node] = above.get(up, up)
            node = up
        return node

    for batch in batches:
        for a, b in zip(batch["a"].to_pylist(), batch["b"].to_pylist(), strict=True):
            low, high = sorted((top(a), top(b)))
            above[high] = low
    nodes = [node for node in above if top(node) != node]
    yield pa.RecordBatch.from_arrays([pa.array(nodes, pa.int64()), pa.array(map(top, nodes), pa.int64())], ["a", "b"])


def components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node can reach: ``node``, ``component``.

    ``links`` has the columns ``a`` and ``b``, in any direction and number.
    Each round links nodes to smaller ones, first within a partition and then
    across all; the rounds end when every node is linked to the smallest of its
    component alone. Every round is written to the shared folder, so lost
    executors don't undo earlier ones. The links themselves are read only once and
    never written: of each partition, no more than one link for each node is kept.
    """
    tasks = links.sparkSession.sparkContext.defaultParallelism
    state, before = links.select("a", "b").where("a <> b"), None
    state = materialize(state.coalesce(tasks).mapInArrow(_forest, "a long, b long"), "links")
    while True:
        state = state.coalesce(tasks).mapInArrow(_forest, "a long, b long")
        state = _to_smallest(_to_smallest(state, larger_only=True), larger_only=False).distinct()
        state = materialize(state.coalesce(tasks), "links")
        now = tuple(state.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
        if now == before:
            return state.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("component")) \
                .union(state.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
        before = now
