"""Connected components of a graph held in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(links: DataFrame) -> DataFrame:
    """``id`` and ``label`` (the smallest id it can reach) of every id in ``links`` (``a``, ``b``).

    Each round takes the smallest label among an id's neighbours and then the label of that label, so that long
    chains halve.  Rounds are cut with checkpoints in the cluster's shared folder; nothing but a count reaches the
    driver.  Links to itself, repeated links and an empty table are fine.
    """
    edges = links.select("a", "b").union(links.select(F.col("b"), F.col("a"))).distinct().checkpoint()
    labels = edges.groupBy(F.col("a").alias("id")).agg(F.least(F.min("b"), F.min("a")).alias("label")).checkpoint()
    while True:
        near = (
            edges.join(labels, edges["b"] == labels["id"]).groupBy("a").agg(F.min("label").alias("near"))
        )
        lower = labels.join(near, labels["id"] == near["a"]).select(
            "id", F.col("label").alias("old"), F.least("label", "near").alias("label")
        )
        jump = labels.select(F.col("id").alias("label"), F.col("label").alias("further"))
        after = lower.join(jump, "label", "left").select(
            "id", "old", F.least("label", "further").alias("label")  # least() passes over NULL
        ).checkpoint()
        labels = after.select("id", "label")
        if after.filter(F.col("old") != F.col("label")).isEmpty():
            return labels
