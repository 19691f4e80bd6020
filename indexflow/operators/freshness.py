"""How far an index lagged behind its change feed at given moments.

Every change is a point in time where it happened and one where it arrived. What
was pending at a moment follows from running totals over these points, so no
request is ever paired with the changes around it. The totals run in two steps,
over slots of time and inside each slot, so an index with most of the changes is
still spread over as many tasks as it has slots.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from indexflow.functions.documents import quoted

SLOT_SECONDS = 60


def lag_at(requests: DataFrame, feed: DataFrame, index: str = "index_name", moment: str = "requested_at",
           slot_seconds: int = SLOT_SECONDS) -> DataFrame:
    """Each request with the state of the feed of its index at its moment.

    ``feed`` has ``change_id``, ``target_index``, ``event_time`` and ``ingest_time``.
    Rows that share a ``change_id`` are one change, which counts from its first
    arrival. Changes without an index concern no request.

    Adds ``last_ingest_time``, the latest arrival up to the moment; ``n_pending``,
    the changes that had happened but not arrived; and ``oldest_pending``, when the
    first of these happened. A request without an index or a moment, or for an index
    without changes, gets null, 0 and null.
    """
    changes = feed.where(F.col("target_index").isNotNull()).groupBy("change_id", "target_index").agg(
        F.unix_micros(F.min("event_time")).alias("happened"), F.unix_micros(F.min("ingest_time")).alias("arrived"))
    late = F.col("happened") < F.col("arrived")  # all others are never pending
    points = changes.select("target_index", F.inline(F.array(
        F.struct(F.col("arrived").alias("at"), F.col("arrived"), F.when(late, -1).otherwise(0).alias("more"),
                 F.when(late, F.col("happened")).alias("happened")),
        F.struct(F.col("happened").alias("at"), F.lit(None).cast("long").alias("arrived"), F.when(late, 1).otherwise(0).alias("more"),
                 F.lit(None).cast("long").alias("happened")),
    ))).groupBy(F.col("target_index").alias("index"), "at").agg(
        F.max("arrived").alias("arrived"), F.sum("more").alias("more"), F.min("happened").alias("happened"))
    asked = requests.select(
        quoted(index).alias("index"), F.unix_micros(quoted(moment)).alias("at"), F.struct(*map(quoted, requests.columns)).alias("request"))
    slot = F.floor(F.col("at") / F.lit(slot_seconds * 1_000_000)).alias("slot")
    rows = points.unionByName(asked, allowMissingColumns=True).select("*", slot)

    # What the slots before and after a slot hold.
    slots = rows.groupBy("index", "slot").agg(F.max("arrived").alias("arrived"), F.sum("more").alias("more"), F.min("happened").alias("happened"))
    earlier = Window.partitionBy("index").orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)
    later = Window.partitionBy("index").orderBy(F.desc("slot")).rowsBetween(Window.unboundedPreceding, -1)
    around = slots.select(
        F.col("index").alias("of"), F.col("slot").alias("in"), F.max("arrived").over(earlier).alias("arrived_before"),
        F.sum("more").over(earlier).alias("more_before"), F.min("happened").over(later).alias("happened_after"))

    # The same inside each slot: up to the moment, and after it.
    until = Window.partitionBy("index", "slot").orderBy("at").rangeBetween(Window.unboundedPreceding, 0)
    after = Window.partitionBy("index", "slot").orderBy(F.desc("at")).rangeBetween(Window.unboundedPreceding, -1)
    inside = rows.select(
        "index", "slot", "at", "request", F.max("arrived").over(until).alias("last"), F.sum("more").over(until).alias("pending"),
        F.min("happened").over(after).alias("oldest")).where(F.col("request").isNotNull())
    joined = inside.join(around, (F.col("index") == F.col("of")) & (F.col("slot") == F.col("in")), "left")
    # Of all changes that arrive later, the first to happen is pending if it had happened by then; else none is.
    oldest = F.least("oldest", "happened_after")
    return joined.select(
        *[F.col("request")[c].alias(c) for c in requests.columns],
        F.timestamp_micros(F.greatest("last", "arrived_before")).alias("last_ingest_time"),
        (F.coalesce("pending", F.lit(0)) + F.coalesce("more_before", F.lit(0))).cast("long").alias("n_pending"),
        F.timestamp_micros(F.when(oldest <= F.col("at"), oldest)).alias("oldest_pending"))
