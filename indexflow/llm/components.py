"""Connected components of a link table that no single machine has to hold."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from indexflow.llm.tables import saved


def _lowest(links: DataFrame) -> DataFrame:
    return saved(links.groupBy("a").agg(F.min("b").alias("low")), "components-lowest")


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node reachable from every linked node: columns ``node``, ``component``.

    ``links`` has columns ``a`` and ``b``. Two steps alternate until nothing
    changes: first every node's larger neighbours are linked to its smallest
    one, then its smaller neighbours are. Both keep what is connected connected,
    and the number of rounds grows with the logarithm of the longest chain. The
    table never grows, and each join has plain inputs, so a node with very many
    links is split over tasks.
    """
    size = lambda e: e.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
    links = saved(
        links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(),
        "components-links")
    before = size(links)
    while before[0]:
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        larger = both.where("b > a").join(_lowest(both), "a").select(F.col("b").alias("a"), F.least("a", "low").alias("b"))
        links = saved(larger.distinct(), "components-links")
        low = _lowest(links)
        smaller = links.join(low, "a").where("b != low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        links = saved(smaller.union(low).distinct(), "components-links")
        if (after := size(links)) == before:
            break
        before = after
    return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
