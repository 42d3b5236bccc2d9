"""Following references from row to row at any depth."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetcare.session import shared_dir


def reach(start: DataFrame, edges: DataFrame) -> DataFrame:
    """All pairs (item, node) of `start`, and those that follow from them over the `edges` (node, next).

    Each step follows only the pairs that the step before found, so circles end and no pair
    is followed twice. There are as many steps as the longest chain has edges. Each is
    checkpointed to the shared folder.
    """
    shared_dir(start.sparkSession)
    edges = edges.select("node", "next").distinct().checkpoint()
    found = new = start.select("item", "node").distinct().checkpoint()
    while not new.isEmpty():
        further = new.join(edges, "node").select("item", F.col("next").alias("node")).distinct()
        new = further.join(found, ["item", "node"], "left_anti").checkpoint()
        found = found.union(new)
    return found
