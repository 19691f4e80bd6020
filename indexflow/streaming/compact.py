"""Compacting an index written by an Update-mode streaming load.

Such an index keeps one folder per micro-batch, so a key that changes often
has many stored versions.  Compaction reads the whole history, keeps the
latest version of each key (by the index's version column, then by batch)
and loads the result into a new target.  The old index is left alone, so a
running stream can keep writing to it.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

from indexflow.context import JobContext, StageFailure
from indexflow.operators.load import load
from indexflow.sources import store
from indexflow.sources.index import StageResult, read_index


def compact_index(
    spark: SparkSession,
    source: str,
    target: str,
    *,
    num_partitions: int | None = None,
    format: str | None = None,
    save_mode: str = "Overwrite",
) -> StageResult:
    """Write the latest stored version of every key of ``source`` into ``target``."""
    meta = store.read_meta(spark, source)
    if meta is None or meta.kind != "update":
        raise StageFailure(f"{source!r} is not an index written in Update mode", {"input": source})
    view = f"compacted_{uuid.uuid4().hex[:10]}"
    read_index(spark, source).createOrReplaceTempView(view)
    return load(
        spark,
        view,
        target,
        format=format or meta.format,
        save_mode=save_mode,
        num_partitions=num_partitions,
        context=JobContext(streaming=False),
    )
