"""Sessions of changes, kept up to date in an index while the changes stream in.

A session is a longest run of changes of one document in which each comes at most
``gap`` after the one before. A late change may extend a session, start one, or
join two into one. So there is no watermark: each micro-batch is merged with the
stored sessions of its documents, and writes only the sessions that it changed and
marks for those that it replaced.

Changes of a document that lie in the same slot of time, as long as the gap, are
always in one session. Slots are summed before anything is sorted, so a document
with very many changes costs one row for each slot it has.
"""

from __future__ import annotations

from datetime import timedelta
from typing import Any

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import BooleanType, LongType, StructField, StructType

from indexflow.functions.documents import quoted
from indexflow.sources import store
from indexflow.sources.index import BATCH_COLUMN, current_rows, read_index
from indexflow.streaming.sink import default_checkpoint, guard_target, start_query

REPLACED = "replaced"
SESSION = ["started_at", "ended_at", "n_changes"]


def session_changes(stored: DataFrame, changes: DataFrame, key: str, time: str, gap: timedelta) -> DataFrame:
    """What new changes do to the stored sessions.

    ``stored`` has the columns ``key``, ``started_at``, ``ended_at`` and ``n_changes``.
    Returns these and ``replaced``: false for each session that is new or has
    changed, true for each stored one that is now part of a session with another start.
    """
    micros = gap // timedelta(microseconds=1)
    document, moment = quoted(key).alias("document"), quoted(time)
    pieces = changes.where(moment.isNotNull()).groupBy(document, F.floor(F.unix_micros(moment) / F.lit(micros)).alias("slot")).agg(
        F.min(moment).alias("started_at"), F.max(moment).alias("ended_at"), F.count(F.lit(1)).alias("n_changes"), F.lit(True).alias("new"))
    touched = changes.select(quoted(key).alias("touched")).distinct()
    known = stored.select(document, *SESSION, F.lit(False).alias("new")).join(
        touched, F.col("document").eqNullSafe(F.col("touched")), "left_semi")
    in_order = Window.partitionBy("document").orderBy("started_at")
    end_before = F.max(F.unix_micros("ended_at")).over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    begins = F.coalesce(F.unix_micros("started_at") - end_before > micros, F.lit(True)).cast("long")
    runs = pieces.drop("slot").unionByName(known).withColumn("begins", begins).withColumn("run", F.sum("begins").over(in_order))
    merged = runs.groupBy("document", "run").agg(
        F.min("started_at").alias("started_at"), F.max("ended_at").alias("ended_at"), F.sum("n_changes").alias("n_changes"),
        F.max("new").alias("new"), F.collect_list(F.when(~F.col("new"), F.struct(*SESSION, F.lit(True).alias(REPLACED)))).alias("known"))
    # A session and the marks of those it replaces leave one task together, so a reader finds both or neither.
    gone = F.filter("known", lambda s: s["started_at"] != F.col("started_at"))
    now = F.array(F.struct(*SESSION, F.lit(False).alias(REPLACED)))
    return merged.where("new").select(F.col("document").alias(key), F.inline(F.concat(now, gone)))


def start_session_load(
    spark: SparkSession,
    changes: DataFrame,
    output: str,
    *,
    key: str,
    time: str,
    gap: timedelta,
    distinct_by: str | None = None,
    checkpoint_location: str | None = None,
    trigger: dict[str, Any] | None = None,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Keep the sessions of a stream of changes in the index ``output`` and return the running query.

    The index has one row per session: ``key``, ``started_at``, ``ended_at`` and
    ``n_changes``. With ``distinct_by``, changes that agree in this column count once,
    however late the copies come. Changes without a time belong to no session;
    those without a key are one document.

    Whatever the micro-batches and the order of arrival, the sessions are the same. A
    restart goes on from the checkpoint; a batch that is repeated builds on the
    sessions before it and replaces its own rows. Each batch reads the stored
    sessions, so run :func:`indexflow.compact_index` into a new index when their history has grown.
    """
    new = changes.select(*map(quoted, dict.fromkeys([key, time, distinct_by or key])))
    if distinct_by:
        new = new.dropDuplicates([distinct_by])
    moment = changes.schema[time].dataType
    schema = StructType([
        StructField(key, changes.schema[key].dataType), StructField("started_at", moment), StructField("ended_at", moment),
        StructField("n_changes", LongType()), StructField(REPLACED, BooleanType())])
    checkpoint = store.qualify(spark, checkpoint_location or default_checkpoint(spark, output))
    guard_target(spark, output, "update", checkpoint)
    meta = store.IndexMeta(format="parquet", schema_json=schema.json(), kind="update", key=[key, "started_at"],
                           removed_column=REPLACED, checkpoint=checkpoint)
    store.write_meta(spark, output, meta)

    def merge(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        before = read_index(session, output, history=True).where(F.col(BATCH_COLUMN) < batch_id)
        # The batch is read twice, for its documents and its changes.
        batch.persist()
        try:
            session_changes(current_rows(before, meta), batch, key, time, gap).write.mode("overwrite").parquet(
                f"{output.rstrip('/')}/{BATCH_COLUMN}={batch_id}")
        finally:
            batch.unpersist()

    writer = new.writeStream.outputMode("append").foreachBatch(merge).option("checkpointLocation", checkpoint)
    return start_query(spark, writer.trigger(**trigger) if trigger else writer, None, state_partitions)
