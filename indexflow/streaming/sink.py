"""Streaming loads into an index, in Append, Update or Complete mode.

* **Append** uses Spark's file sink.  Its commit log (``_spark_metadata``)
  makes the load exactly-once: after a stop, even in the middle of a
  micro-batch, a restart from the same checkpoint skips committed input and
  rewrites an unfinished batch without duplicates, and readers only see
  committed files.
* **Update** writes the rows that changed in each micro-batch into their own
  folder ``batch_id=N``.  A replayed batch overwrites its own folder, so a
  restart never duplicates.  Readers resolve the stored versions of a key to
  the latest (by the version column when one is given, else by batch).
* **Complete** writes the whole result of each micro-batch into a folder of
  its own, also when a batch is replayed, and only then points the index at it,
  so a reader always sees one full result, never a mix of an older and a newer
  one. A running query removes the results it wrote itself, and their metadata, once
  they have been replaced for ``keep_seconds``, so a reader still on one can finish.

Aggregate state lives in the checkpoint, by default in a hidden folder of the
index, so a restart finds it again. The index remembers its checkpoint: from
another one a load would skip or repeat input, so that is refused.
"""

from __future__ import annotations

import hashlib
import time
import uuid
from collections.abc import Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from indexflow.context import StageFailure
from indexflow.functions.temporal import to_epoch_millis
from indexflow.sources import store
from indexflow.sources.index import BATCH_COLUMN, option_map

# How long a replaced Complete-mode result stays for readers that still use it, unless a load says otherwise.
KEEP_SECONDS = 3600.0
# The name under which each micro-batch reports the rows it wrote.
WRITTEN = "written"


def default_checkpoint(spark: SparkSession, output: str) -> str:
    """A checkpoint folder for a target, the same in every application."""
    configured = spark.conf.get("spark.sql.streaming.checkpointLocation", None)
    if not configured:
        return f"{store.qualify(spark, output)}/_checkpoint"
    digest = hashlib.sha1(store.qualify(spark, output).encode("utf-8")).hexdigest()[:20]
    return f"{configured.rstrip('/')}/{digest}"


def _apply_trigger(writer, trigger: dict[str, Any] | None):
    return writer.trigger(**trigger) if trigger else writer


def guard_target(spark: SparkSession, output: str, kind: str, checkpoint: str) -> store.IndexMeta | None:
    """Refuse to start a stream into an index that a batch load, another kind of stream or another checkpoint writes."""
    meta = store.read_meta(spark, output)
    if meta is not None and meta.kind != kind:
        raise StageFailure(f"refusing to stream into {output!r}: it is written as {meta.kind!r}, not {kind!r}")
    if meta is None and store.has_data(spark, output):
        raise StageFailure(f"refusing to stream into {output!r}: it already holds batch-written data")
    if meta is not None and meta.checkpoint not in (None, checkpoint):
        raise StageFailure(f"refusing to stream into {output!r} from checkpoint {checkpoint!r}: its load keeps {meta.checkpoint!r}")
    return meta


def start_stream_load(
    spark: SparkSession,
    df: DataFrame,
    output: str,
    *,
    format: str = "parquet",
    params: dict[str, Any] | None = None,
    output_mode: str = "Append",
    checkpoint_location: str | None = None,
    key: Sequence[str] = (),
    version_column: str | None = None,
    trigger: dict[str, Any] | None = None,
    query_name: str | None = None,
    state_partitions: int | None = None,
    distinct_by: Sequence[str] = (),
    keep_seconds: float = KEEP_SECONDS,
) -> StreamingQuery:
    """Start a streaming load of ``df`` into ``output`` and return the running query.

    With ``distinct_by``, of all rows that agree in these columns only the first to
    arrive is loaded, however late the others come. The checkpoint keeps every
    value seen, so copies are recognised after a restart too, and its size grows
    with the number of distinct values.

    ``state_partitions`` sets how many partitions hold the aggregate state of
    an Update or Complete load.  A query fixes that number when it first
    starts (the checkpoint keeps it for restarts), so it is set on the
    session only while the query starts.
    """
    options = option_map(params)
    # An explicit argument wins, then a checkpointLocation among the options, then the default.
    checkpoint = checkpoint_location or options.pop("checkpointLocation", None) or default_checkpoint(spark, output)
    fmt = format.lower()
    kind = output_mode.lower()
    if not store.is_file_format(fmt):
        writer = df.writeStream.format(format).options(**options).outputMode(kind)
        writer = writer.option("checkpointLocation", checkpoint)
        if query_name:
            writer = writer.queryName(query_name)
        return _apply_trigger(writer, trigger).start(output)

    if distinct_by:
        df = df.dropDuplicates(list(distinct_by))
    place = store.qualify(spark, checkpoint)
    meta = guard_target(spark, output, kind, place)
    stored = (to_epoch_millis(df) if fmt == "json" else df).observe(WRITTEN, F.count(F.lit(1)).alias("rows"))
    new_meta = store.IndexMeta(
        format=fmt,
        schema_json=df.schema.json(),
        kind=kind,
        key=list(key or []),
        version_column=version_column,
        committed_batch=meta.committed_batch if meta is not None else None,
        committed_result=meta.committed_result if meta is not None else None,
        checkpoint=place,
    )
    if kind == "update" and not key:
        raise StageFailure("an Update-mode load needs the key columns of its result")
    store.write_meta(spark, output, new_meta)

    if kind == "append":
        writer = stored.writeStream.format(fmt).options(**options).outputMode("append")
    else:
        root = output.rstrip("/")
        replaced: list[tuple[float, str]] = []  # what this query wrote, and since when something else holds
        mine: list[str] = []  # the result it wrote last, and its metadata file

        def write_batch(batch: DataFrame, batch_id: int) -> None:
            folder = f"{BATCH_COLUMN}={batch_id}"
            if kind == "complete":
                folder += f"-{uuid.uuid4().hex}"
            batch.write.format(fmt).options(**options).mode("overwrite").save(f"{root}/{folder}")
            if kind == "complete":
                new_meta.committed_batch, new_meta.committed_result = int(batch_id), folder
                name = store.write_meta(batch.sparkSession, output, new_meta)
                while replaced and replaced[0][0] < time.monotonic() - keep_seconds:
                    store.remove_folder(batch.sparkSession, replaced.pop(0)[1])
                replaced.extend((time.monotonic(), path) for path in mine)
                mine[:] = [f"{root}/{folder}", f"{root}/{name}"]

        writer = stored.writeStream.outputMode(kind).foreachBatch(write_batch)
    writer = writer.option("checkpointLocation", checkpoint)
    if query_name:
        writer = writer.queryName(query_name)
    writer = _apply_trigger(writer, trigger)
    return start_query(spark, writer, output if kind == "append" else None, state_partitions)


def start_query(spark: SparkSession, writer, output: str | None, state_partitions: int | None) -> StreamingQuery:
    """Start a query whose state is spread over ``state_partitions``, leaving the session's setting as it was."""
    if not state_partitions:
        return writer.start(output) if output else writer.start()
    key = "spark.sql.shuffle.partitions"
    previous = spark.conf.get(key)
    spark.conf.set(key, str(state_partitions))
    try:
        return writer.start(output) if output else writer.start()
    finally:
        spark.conf.set(key, previous)


def rows_per_batch(query: StreamingQuery) -> list[dict[str, int]]:
    """Rows read and written by each recent micro-batch of a load (-1 when a connector does not say)."""
    out = []
    for p in query.recentProgress:
        written = p.observedMetrics.get(WRITTEN)
        rows = p.sink.numOutputRows if written is None else written["rows"]
        out.append(
            {
                "batchId": int(p.batchId),
                "numInputRows": int(p.numInputRows),
                "numOutputRows": -1 if rows is None else int(rows),
            }
        )
    return out
