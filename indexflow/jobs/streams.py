"""Jobs that stream the document change feed into indexes.

The feed is read as a stream of Parquet files with its declared schema.
Each job runs its query until all available input is processed
(``availableNow``), then reads the index back.
"""

from __future__ import annotations

import uuid
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from indexflow.context import JobContext, StageFailure, new_work_dir
from indexflow.jobs.extracts import table_index, view_name
from indexflow.operators.load import load
from indexflow.plans.job import run_job
from indexflow.sources.files import DOC_CHANGES_SCHEMA, feed_stream
from indexflow.sources.index import StageResult, extract, read_index
from indexflow.streaming.compact import compact_index
from indexflow.streaming.sessions import start_session_load
from indexflow.streaming.sink import rows_per_batch

STREAMING = JobContext(streaming=True)
UPSERT_FIELDS = ["seq", "change_id", "op", "target_index", "event_time", "status", "amount"]


def change_feed(spark: SparkSession, tables: str) -> DataFrame:
    """The change feed of a folder of tables as a stream, be it one file or a folder of them."""
    return feed_stream(spark, f"{tables}/{{doc_changes}}.parquet", DOC_CHANGES_SCHEMA)


def run_to_end(query: StreamingQuery) -> None:
    """Wait until an ``availableNow`` query has processed all input, however long that takes."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def stream_into(
    spark: SparkSession, stream: DataFrame, target: str, output_mode: str = "Append", **kwargs
) -> StageResult:
    """Publish ``stream`` as a view and run a streaming load of it into ``target`` to the end."""
    v = f"feed_{uuid.uuid4().hex[:10]}"
    stream.createOrReplaceTempView(v)
    # Aggregate state spread over as many partitions as the cluster runs tasks at once.
    kwargs.setdefault("state_partitions", spark.sparkContext.defaultParallelism)
    result = load(spark, v, target, output_mode=output_mode, context=STREAMING,
                  trigger={"availableNow": True}, **kwargs)
    run_to_end(result.query)
    result.detail["batches"] = rows_per_batch(result.query)
    return result


def change_counts(feed: DataFrame) -> DataFrame:
    """Running count of changes per document, with its highest version and latest arrival."""
    return feed.groupBy("doc_key").agg(
        F.count(F.lit(1)).alias("n_changes"), F.max("seq").alias("max_seq"), F.max("ingest_time").alias("last_ingest")
    )


def latest_change(feed: DataFrame) -> DataFrame:
    """Per document, the change with the highest version seen so far (late lower versions never win)."""
    best = F.max_by(F.struct(*UPSERT_FIELDS), F.col("seq"))
    return feed.groupBy("doc_key").agg(best.alias("c")).select("doc_key", *[F.col("c")[f].alias(f) for f in UPSERT_FIELDS])


def counted_latest_change(feed: DataFrame) -> DataFrame:
    """Per document, its number of changes and the one with the highest version, of equal versions the highest id."""
    latest = F.max(F.struct(*UPSERT_FIELDS))
    return feed.groupBy("doc_key").agg(F.count(F.lit(1)).alias("n_changes"), latest.alias("c")).select(
        "doc_key", "n_changes", *[F.col("c")[f].alias(f) for f in UPSERT_FIELDS])


def changes_per_index(feed: DataFrame) -> DataFrame:
    """Per target index: rows, deletes (op trimmed, any case), amount total and latest event time."""
    is_delete = F.lower(F.trim(F.col("op"), F.lit(" \t\n\r"))) == "delete"
    return feed.groupBy("target_index").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count(F.when(is_delete, 1)).alias("n_deletes"),
        F.sum("amount").alias("amount_sum"),
        F.max("event_time").alias("last_event_time"),
    )


def index_stream_load_job(spark: SparkSession, tables: str) -> DataFrame:
    """The change feed streamed into an index in Append mode, read back after all input."""
    target = f"{new_work_dir(spark, 'index_stream_load_job')}/t"
    stream_into(spark, change_feed(spark, tables), target)
    return read_index(spark, target)


def stream_dedup_load_job(spark: SparkSession, tables: str) -> DataFrame:
    """The change feed streamed into an index that stores every change once, however often and late it is delivered."""
    target = f"{new_work_dir(spark, 'stream_dedup_load_job')}/t"
    stream_into(spark, change_feed(spark, tables), target, distinct_by=["change_id"])
    return read_index(spark, target)


def configured_stream_job(spark: SparkSession, tables: str) -> DataFrame:
    """A stage list run as a streaming job: the feed appended to one index, its totals kept up to date in another."""
    work, changes, totals = new_work_dir(spark, "configured_stream_job"), view_name("changes"), view_name("totals")
    feed = change_feed(spark, tables)
    feed.createOrReplaceTempView(changes)
    feed.groupBy("target_index", "status").agg(
        F.count("*").alias("n_changes"), F.max("event_time").alias("last_event_time")).createOrReplaceTempView(totals)
    stages = [
        {"type": "Load", "name": "changes", "environments": ["test"], "inputView": changes, "output": f"{work}/t1"},
        {"type": "Load", "name": "totals", "environments": ["test"], "inputView": totals, "output": f"{work}/t2",
         "outputMode": "Update", "params": {"keyColumns": "target_index,status"}},
    ]
    run_job(spark, {"stages": stages}, STREAMING).finish()
    return read_index(spark, f"{work}/t2")


def stream_session_load_job(spark: SparkSession, tables: str) -> DataFrame:
    """Editing sessions per document, kept in an index while the change feed streams in: at most a day between changes."""
    target = f"{new_work_dir(spark, 'stream_session_load_job')}/t"
    run_to_end(start_session_load(
        spark, change_feed(spark, tables), target, key="doc_key", time="event_time", gap=timedelta(hours=24), distinct_by="change_id",
        trigger={"availableNow": True}, state_partitions=spark.sparkContext.defaultParallelism))
    return read_index(spark, target)


def stream_update_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Running change counts per document written in Update mode, resolved to the latest on read."""
    target = f"{new_work_dir(spark, 'stream_update_counts')}/t"
    stream_into(spark, change_counts(change_feed(spark, tables)), target, "Update", key=["doc_key"])
    return read_index(spark, target)


def _upsert_index(spark: SparkSession, tables: str, work: str) -> str:
    target = f"{work}/upserts"
    stream_into(spark, latest_change(change_feed(spark, tables)), target, "Update", key=["doc_key"],
                version_column="seq")
    return target


def stream_upsert_job(spark: SparkSession, tables: str) -> DataFrame:
    """The latest version of every document, kept by an Update-mode stream and resolved on read."""
    return read_index(spark, _upsert_index(spark, tables, new_work_dir(spark, "stream_upsert_job")))


def stream_update_history(spark: SparkSession, tables: str) -> DataFrame:
    """The raw rows an Update-mode stream stored, one set per micro-batch, before compaction."""
    target = _upsert_index(spark, tables, new_work_dir(spark, "stream_update_history"))
    return read_index(spark, target, history=True)


def index_compact_job(spark: SparkSession, tables: str) -> DataFrame:
    """An Update-mode index compacted to its latest rows in a new target; the old index is untouched."""
    work = new_work_dir(spark, "index_compact_job")
    source = _upsert_index(spark, tables, work)
    compact_index(spark, source, f"{work}/compacted")
    return read_index(spark, f"{work}/compacted")


def stream_complete_job(spark: SparkSession, tables: str) -> DataFrame:
    """Change counts per target index, rewritten whole in Complete mode after every micro-batch."""
    target = f"{new_work_dir(spark, 'stream_complete_job')}/t"
    stream_into(spark, changes_per_index(change_feed(spark, tables)), target, "Complete")
    return read_index(spark, target)


def batch_stream_mix_guard(spark: SparkSession, tables: str) -> DataFrame:
    """A batch append into a stream-owned index is refused, and so is a stream into a batch index."""
    work = new_work_dir(spark, "batch_stream_mix_guard")
    target = f"{work}/t"
    stream_into(spark, change_feed(spark, tables), target)
    records = view_name("records")
    extract(spark, table_index(tables, "records"), records)
    try:
        load(spark, records, target, save_mode="Append")
    except StageFailure:
        pass
    else:
        raise RuntimeError("a batch append into a stream-owned index was accepted")
    batch_index = f"{work}/batch"
    load(spark, records, batch_index)
    try:
        stream_into(spark, change_feed(spark, tables), batch_index)
    except StageFailure:
        pass
    else:
        raise RuntimeError("a stream into a batch-written index was accepted")
    return read_index(spark, target)


DOC_CHANGES_SQL = "SELECT * FROM doc_changes"

STREAM_UPDATE_COUNTS_SQL = """
SELECT doc_key, count(*)::BIGINT AS n_changes, max(seq) AS max_seq, max(ingest_time) AS last_ingest
FROM doc_changes GROUP BY doc_key
"""

DISTINCT_CHANGES_SQL = "SELECT DISTINCT ON (change_id) * FROM doc_changes"
SESSIONS_SQL = """
WITH changes AS (SELECT DISTINCT ON (change_id) doc_key, event_time FROM doc_changes),
marked AS (
  SELECT *, coalesce(event_time > lag(event_time) OVER (PARTITION BY doc_key ORDER BY event_time) + INTERVAL 24 HOURS, true) AS begins
  FROM changes
), numbered AS (
  SELECT *, count(*) FILTER (begins) OVER (PARTITION BY doc_key ORDER BY event_time) AS run FROM marked
)
SELECT doc_key, min(event_time) AS started_at, max(event_time) AS ended_at, count(*) AS n_changes
FROM numbered GROUP BY doc_key, run
"""
TOTALS_SQL = """
SELECT target_index, status, count(*) AS n_changes, max(event_time) AS last_event_time FROM doc_changes GROUP BY ALL
"""
LATEST_CHANGE_SQL = """
SELECT doc_key, seq, change_id, op, target_index, event_time, status, amount FROM (
  SELECT *, row_number() OVER (PARTITION BY doc_key ORDER BY seq DESC) AS rn FROM doc_changes
) WHERE rn = 1
"""

STREAM_COMPLETE_SQL = """
SELECT target_index, count(*)::BIGINT AS n_rows,
       count(*) FILTER (WHERE lower(trim(op, ' \t\n\r')) = 'delete')::BIGINT AS n_deletes,
       sum(amount) AS amount_sum, max(event_time) AS last_event_time
FROM doc_changes GROUP BY target_index
"""

COUNTED_LATEST_CHANGE_SQL = """
SELECT doc_key, n_changes, seq, change_id, op, target_index, event_time, status, amount FROM (
  SELECT *, count(*) OVER (PARTITION BY doc_key) AS n_changes,
         row_number() OVER (PARTITION BY doc_key ORDER BY seq DESC NULLS LAST, change_id DESC NULLS LAST) AS rn
  FROM doc_changes
) WHERE rn = 1
"""
