"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwatch.session import discard, materialize


def connected_components(links: DataFrame) -> DataFrame:
    """doc_id and component_id (the smallest reachable id) of every linked node.

    `links` has columns a and b. Every round a node takes the smallest label around it
    and then that label's own label, so paths shorten by doubling; labels are stored
    between rounds, and no node's neighbours are gathered in one place.
    """
    both = materialize(
        links.select("a", "b").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct(),
        "links",
    )
    stored = labels = materialize(
        both.groupBy(F.col("a").alias("doc_id")).agg(F.least(F.min("b"), F.col("a")).alias("component_id")),
        "labels",
    )
    while True:
        around = both.join(labels, both["b"] == labels["doc_id"]).groupBy(F.col("a").alias("doc_id")).agg(
            F.min("component_id").alias("near")
        )
        lower = labels.join(around, "doc_id").select(
            "doc_id", F.col("component_id").alias("old"), F.least("component_id", "near").alias("label")
        )
        own = labels.select(F.col("doc_id").alias("label"), F.col("component_id").alias("jump"))
        moved = materialize(
            lower.join(own, "label", "left").select(
                "doc_id", "old", F.least("label", F.coalesce("jump", "label")).alias("component_id")
            ),
            "labels",
        )
        discard(stored)
        stored, labels = moved, moved.select("doc_id", "component_id")
        if moved.where("component_id < old").isEmpty():
            discard(both)
            return labels
