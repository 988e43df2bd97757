"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seiscut.session import materialize, ship_package


def _local_roots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Union-find over the links of a task; every node points to the smallest of its set."""
    for batch in batches:
        ends = np.stack([np.asarray(batch.column(0)), np.asarray(batch.column(1))])
        nodes, places = np.unique(ends, return_inverse=True)
        parent = list(range(len(nodes)))
        for a, b in places.reshape(2, -1).T.tolist():
            while parent[a] != a:
                parent[a] = a = parent[parent[a]]
            while parent[b] != b:
                parent[b] = b = parent[parent[b]]
            parent[max(a, b)] = min(a, b)
        for i in range(len(parent)):  # a parent is never larger than its child
            parent[i] = parent[parent[i]]
        yield pa.RecordBatch.from_arrays([pa.array(nodes), pa.array(nodes[parent])], ["node", "root"])


def connected_components(links: DataFrame) -> DataFrame:
    """Label the nodes of ``links`` (columns ``a`` and ``b``, integers) with the smallest node they reach.

    Tasks join what they see by union-find. Where they disagree about a node,
    its roots are linked with each other for the next round, until each node has
    one root. Returns ``node`` and ``root``; nodes without links do not appear.
    """
    ship_package(links.sparkSession)
    schema = "node long, root long"
    links = links.select(F.col("a").cast("long").alias("node"), F.col("b").cast("long").alias("root"))
    while True:
        found = materialize(links.mapInArrow(_local_roots, schema))
        least = found.groupBy("node").agg(F.min("root").alias("least"), F.max("root").alias("most"))
        above = least.where("node <> least").select(F.col("node").alias("least"), F.col("least").alias("over"))
        state = materialize(least.join(above, "least", "left"))
        if state.where("least <> most or over is not null").isEmpty():
            return state.select("node", F.col("least").alias("root"))
        # A node goes on to the root of its root; its other roots are linked with its least one.
        onward = state.select("node", F.coalesce("over", "least").alias("root"))
        joined = found.join(state.where("least <> most").select("node", "least"), "node").where("root <> least")
        links = onward.unionByName(joined.select(F.col("root").alias("node"), F.col("least").alias("root")).distinct())
