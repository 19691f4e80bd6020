"""Jobs that size a change feed before it is streamed into indexes.

A streaming load sets no watermark and keeps no deduplication state of its
own; both belong to the view it loads.  These summaries tell how late
changes arrive (to choose a watermark) and how often they are redelivered
(to choose whether to deduplicate), per target index.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from indexflow.sources.files import read_table

# A change counts as late when it arrives more than this long after it happened.
LATE_AFTER_SECONDS = 3600


def change_feed_lateness(spark: SparkSession, tables: str) -> DataFrame:
    """Per target index: changes, late arrivals, and the median, 99th percentile and maximum delay in seconds."""
    changes = read_table(spark, tables, "doc_changes")
    delay = (F.unix_micros("ingest_time") - F.unix_micros("event_time")) / F.lit(1_000_000.0)
    return (
        changes.select("target_index", delay.alias("delay_s"))
        .groupBy("target_index")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count(F.when(F.col("delay_s") > LATE_AFTER_SECONDS, 1)).alias("n_late"),
            F.percentile_approx("delay_s", 0.5, 10_000).alias("p50_delay_s"),
            F.percentile_approx("delay_s", 0.99, 10_000).alias("p99_delay_s"),
            F.max("delay_s").alias("max_delay_s"),
        )
    )


def redelivered_changes(spark: SparkSession, tables: str) -> DataFrame:
    """Per target index: rows, distinct changes and redelivered copies (rows beyond the first of a change)."""
    changes = read_table(spark, tables, "doc_changes")
    per_change = changes.groupBy("target_index", "change_id").agg(F.count(F.lit(1)).alias("copies"))
    return per_change.groupBy("target_index").agg(
        F.sum("copies").alias("n_rows"),
        F.count(F.lit(1)).alias("n_changes"),
        (F.sum("copies") - F.count(F.lit(1))).alias("n_redelivered"),
    )


REDELIVERED_CHANGES_SQL = """
SELECT target_index, count(*)::BIGINT AS n_rows, count(DISTINCT change_id)::BIGINT AS n_changes,
       (count(*) - count(DISTINCT change_id))::BIGINT AS n_redelivered
FROM doc_changes GROUP BY target_index
"""
