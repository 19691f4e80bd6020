"""What a change of one index reaches: shortest paths over the links between indexes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from indexflow.context import materialised


def shortest_paths(links: DataFrame, source: str, target: str, steps: str = "n_links") -> DataFrame:
    """One row per pair of different nodes of which the first reaches the second, with the fewest links between them.

    ``links`` may repeat and form cycles; those with a null end are ignored. Each
    round joins the pairs found last with the links and keeps the new ones, so
    there are as many rounds as the longest shortest path has links. Every round
    is written to the shared work folder.
    """
    edges = materialised(
        links.select(F.col(source).alias("a"), F.col(target).alias("b")).where("a is not null and b is not null and a != b").distinct(), "links")
    reached = edges.withColumn("n", F.lit(1))
    last = reached
    while True:
        onward = last.join(edges.toDF("b", "next"), "b").where("a != next").select("a", F.col("next").alias("b"), (F.col("n") + 1).alias("n"))
        last = materialised(onward.distinct().join(reached, ["a", "b"], "left_anti"), "paths")
        if last.isEmpty():
            return reached.select(F.col("a").alias(source), F.col("b").alias(target), F.col("n").alias(steps))
        reached = materialised(reached.unionByName(last), "reached")
