"""Connected components of an edge table by alternating large and small stars."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..sources.writers import write_mart


def connected_components(edges: DataFrame, folder: str) -> DataFrame:
    """``node`` and ``root`` (least node of its component) for every node with an edge.

    ``edges`` has the columns ``a`` and ``b``. Each round is written below
    ``folder``, so a lost executor does not cost the rounds before.
    """
    star = edges.filter("a != b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")).distinct()
    star = write_mart(star, f"{folder}/round_0")
    seen = None
    number = 0
    while True:
        state = star.agg(F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first()
        if state == seen:
            return star
        seen = state
        number += 1
        both = star.union(star.select(F.col("root").alias("node"), F.col("node").alias("root")))
        least = both.groupBy("node").agg(F.min("root").alias("least")).withColumn("least", F.least("least", "node"))
        large = both.filter("root > node").join(least, "node").select(F.col("root").alias("node"), F.col("least").alias("root")).union(
            # A node without larger neighbours keeps its link to its least neighbour.
            least.filter("least < node").select("node", F.col("least").alias("root"))
        ).distinct()
        least = large.groupBy("node").agg(F.min("root").alias("least"))
        small = large.join(least, "node")
        moved = small.filter("root != least").select(F.col("root").alias("node"), F.col("least").alias("root"))
        star = write_mart(moved.union(least.select("node", F.col("least").alias("root"))).distinct(), f"{folder}/round_{number}")
