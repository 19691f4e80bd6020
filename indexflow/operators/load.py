"""The load stage: a view into an index, as a batch or as a stream.

Batch loads write with one of Spark's four save modes.  Before anything is
written the stage checks what could silently lose or hide data:

* Overwrite of an index that the input itself reads from is refused (Spark
  would delete the files and then fail reading them);
* Append into an index owned by a streaming load is refused (rows appended
  beside a stream's commit log are never read back);
* Append that changes a column's type, the partition columns or the storage
  format is refused; new columns are accepted;
* ErrorIfExists fails and Ignore skips when the target exists, and the
  detail records the skip.

Rows go to a new folder of the index, which counts only once it is complete and
the index's metadata names it. So a load that fails leaves the index as it was,
readers never see half a load, and loads that append at the same time keep each
other's rows and columns. An overwrite leaves the folders it replaces in place;
``sources.store.unused_folders`` lists what may be deleted.

Figures are gathered during the write itself with an observation, so
reporting them costs no extra job.
"""

from __future__ import annotations

import json
from collections.abc import Iterator, Sequence
from dataclasses import replace
from typing import Any

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructField, StructType

from indexflow.context import JobContext, StageFailure, mask_options
from indexflow.functions.documents import drop_reserved, quoted, resolve_columns
from indexflow.functions.temporal import to_epoch_millis
from indexflow.operators.distribute import distribute, tasks_of_last_job
from indexflow.sources import store
from indexflow.sources.index import StageResult, mark_empty_keys, option_map, void_columns

SAVE_MODES = ("Append", "ErrorIfExists", "Ignore", "Overwrite")
OUTPUT_MODES = ("Append", "Complete", "Update")


def _same_type(a: DataType, b: DataType) -> bool:
    """Types equal when nullability is ignored."""

    def strip(j):
        if isinstance(j, dict):
            return {k: strip(v) for k, v in j.items() if k not in ("nullable", "containsNull", "valueContainsNull", "metadata")}
        if isinstance(j, list):
            return [strip(v) for v in j]
        return j

    return strip(json.loads(a.json())) == strip(json.loads(b.json()))


def _check_append_schema(existing: StructType, incoming: StructType) -> list[StructField]:
    """Fields of the merged schema; raises ValueError on a changed column type."""
    old = {f.name: f for f in existing.fields}
    changed = [
        f"{f.name}: {old[f.name].dataType.simpleString()} -> {f.dataType.simpleString()}"
        for f in incoming.fields
        if f.name in old and not _same_type(old[f.name].dataType, f.dataType)
    ]
    known = {name.lower() for name in old}
    variants = [f.name for f in incoming.fields if f.name not in old and f.name.lower() in known]
    if variants:
        raise ValueError("append would add columns that differ from existing ones only in case: " + ", ".join(variants))
    if changed:
        raise ValueError("append would change column types: " + "; ".join(changed))
    return list(existing.fields) + [f for f in incoming.fields if f.name not in old]


def _location_key(uri: str) -> tuple[str, str, str]:
    """Scheme, authority and path of a file URI (``file:/x`` and ``file:///x`` are one place)."""
    from urllib.parse import urlparse

    parts = urlparse(uri)
    return parts.scheme, parts.netloc, parts.path.rstrip("/")


def _source_paths(plan) -> Iterator[str]:
    """The root paths of all files a query plan reads, in its subqueries and cached parts too."""
    if plan.getClass().getSimpleName() == "LogicalRelation" and plan.relation().getClass().getSimpleName() == "HadoopFsRelation":
        roots = plan.relation().location().rootPaths()
        yield from (roots.apply(i).toString() for i in range(roots.size()))
    for parts in (plan.children(), plan.subqueries()):
        for i in range(parts.size()):
            yield from _source_paths(parts.apply(i))


def _reads_from(df: DataFrame, target: str) -> bool:
    """Whether a frame reads from a location, from inside it, or from a folder around it."""
    scheme, netloc, path = _location_key(target)
    for source in _source_paths(df._jdf.queryExecution().analyzed()):
        s, n, p = _location_key(source)
        if s == scheme and n == netloc and (f"{p}/".startswith(f"{path}/") or f"{path}/".startswith(f"{p}/")):
            return True
    return False


class _Skipped(Exception):
    """The target exists, and the load was asked to leave it alone then."""


def with_part(
    spark: SparkSession,
    output: str,
    meta: store.IndexMeta | None,
    schema: StructType,
    format: str,
    save_mode: str,
    layout: list[str],
    folder: str,
    detail: dict[str, Any],
) -> store.IndexMeta:
    """The metadata of an index once ``folder`` holds the rows of a load; raises when the save mode does not allow it."""
    exists = meta is not None or store.exists(spark, output)
    if exists and save_mode == "Ignore":
        raise _Skipped
    if exists and save_mode == "ErrorIfExists":
        raise StageFailure(f"index {output!r} already exists (saveMode ErrorIfExists)", detail)
    if not exists or save_mode == "Overwrite":
        return store.IndexMeta(format=format, schema_json=schema.json(), partition_by=layout, parts=[folder])
    refused = f"refusing append into {output!r}:"
    if meta.kind != "batch" if meta is not None else store.is_stream_owned(spark, output):
        raise StageFailure(f"refusing batch append into {output!r}: a streaming load owns it", detail)
    try:
        fields = _check_append_schema(meta.schema if meta else spark.read.format(format).load(output).schema, schema)
    except ValueError as exc:
        raise StageFailure(f"{refused} {exc}", detail) from exc
    merged = StructType(fields).json()
    if meta is None:  # files written by something else stay where they are
        return store.IndexMeta(format=format, schema_json=merged, partition_by=layout, parts=["", folder])
    if meta.format != format:
        raise StageFailure(f"{refused} it is stored as {meta.format}, not {format}", detail)
    if layout and layout != meta.partition_by:
        raise StageFailure(f"{refused} partitionBy {layout} differs from {meta.partition_by}", detail)
    missing = [c for c in meta.partition_by if c not in schema.names]
    if missing:
        raise StageFailure(f"{refused} the view lacks the partition columns {missing}", detail)
    return replace(meta, schema_json=merged, parts=[*([""] if meta.parts is None else meta.parts), folder])


def stored_form(df: DataFrame, format: str, layout: Sequence[str]) -> DataFrame:
    """Rows as a file index keeps them: JSON times as numbers, void columns as null text, empty text keys marked."""
    stored = to_epoch_millis(df) if format.lower() == "json" else df
    if void := set(void_columns(stored.schema)):
        stored = stored.select(*[F.lit(None).cast("string").alias(c) if c in void else quoted(c) for c in stored.columns])
    return mark_empty_keys(stored, layout)


def write_part(
    df: DataFrame,
    path: str,
    detail: dict[str, Any],
    format: str,
    params: dict[str, Any] | None,
    save_mode: str,
    partition_by: Sequence[str],
) -> None:
    """Write a frame and record its rows and partitions; a failed write leaves no new folder."""
    observation = Observation()
    writer = df.observe(observation, F.count(F.lit(1)).alias("rows")).write.format(format).options(**option_map(params))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    try:
        tasks = tasks_of_last_job(df.sparkSession, lambda: writer.mode(save_mode.lower()).save(path))
    except Exception as exc:
        if store.is_file_format(format):
            store.remove_folder(df.sparkSession, path)
        raise StageFailure(f"load into {detail['output']!r} failed: {exc}", detail) from exc
    if detail["numPartitions"] is None:
        detail["numPartitions"] = tasks
    detail["recordsWritten"] = int(observation.get.get("rows") or 0)


def load(
    spark: SparkSession,
    input_view: str,
    output: str,
    *,
    format: str = "parquet",
    params: dict[str, Any] | None = None,
    save_mode: str = "Overwrite",
    output_mode: str = "Append",
    partition_by: Sequence[str] = (),
    num_partitions: int | None = None,
    key_spread: int | None = None,
    hot_key_share: float | None = None,
    context: JobContext = JobContext(),
    checkpoint_location: str | None = None,
    key: Sequence[str] = (),
    version_column: str | None = None,
    trigger: dict[str, Any] | None = None,
    state_partitions: int | None = None,
    distinct_by: Sequence[str] = (),
    keep_seconds: float = 3600.0,
    name: str | None = None,
    description: str | None = None,
) -> StageResult:
    """Load the view ``input_view`` into the index at ``output``.

    The top-level column named exactly ``_index`` is dropped first.  In a
    batch job the rows are repartitioned on request and written with
    ``save_mode``; in a streaming job a query is started with
    ``output_mode`` and returned in ``StageResult.query`` (``save_mode``,
    ``num_partitions`` and ``partition_by`` do not apply to streams). A stream
    loads only the first of the rows that agree in the columns ``distinct_by``, and
    removes results that it replaced (in Complete mode) after ``keep_seconds``.

    With ``partition_by`` alone, several tasks write a key value with many
    rows. With ``num_partitions`` too, one task writes all rows of a key value
    unless ``key_spread`` lets each value use up to that many tasks (and
    files); use it when one key holds a large share of the rows, with
    ``hot_key_share`` to spread only the values above that share.

    Returns the frame that was written (after the drop and the
    repartition) and the stage detail: ``drop``, ``numPartitions``,
    ``recordsWritten`` and ``skipped`` for batches. Without a requested count,
    ``numPartitions`` is the number of tasks that wrote.  Every failure is raised
    as :class:`StageFailure` with the detail attached.
    """
    detail: dict[str, Any] = {
        "type": "Load",
        "name": name,
        "description": description,
        "inputView": input_view,
        "output": output,
        "params": mask_options(params),
        "partitionBy": list(partition_by or []),
        "saveMode": str(save_mode).lower(),
        "outputMode": str(output_mode).lower(),
    }
    if save_mode not in SAVE_MODES:
        raise StageFailure(f"invalid saveMode {save_mode!r}; expected one of {SAVE_MODES}", detail)
    if output_mode not in OUTPUT_MODES:
        raise StageFailure(f"invalid outputMode {output_mode!r}; expected one of {OUTPUT_MODES}", detail)
    try:
        df = spark.table(input_view)
    except Exception as exc:
        raise StageFailure(f"input view {input_view!r} not found: {exc}", detail) from exc
    if df.isStreaming != context.streaming:
        kind = "streaming" if df.isStreaming else "batch"
        raise StageFailure(
            f"view {input_view!r} is a {kind} view but the job is {'streaming' if context.streaming else 'batch'}", detail
        )
    df, dropped = drop_reserved(df)
    detail["drop"] = dropped

    if context.streaming:
        from indexflow.streaming.sink import start_stream_load

        try:
            query = start_stream_load(
                spark,
                df,
                output,
                format=format,
                params=params,
                output_mode=output_mode,
                checkpoint_location=checkpoint_location,
                key=key,
                version_column=version_column,
                trigger=trigger,
                query_name=name,
                state_partitions=state_partitions,
                distinct_by=distinct_by,
                keep_seconds=keep_seconds,
            )
        except StageFailure as exc:
            exc.detail = {**detail, **exc.detail}
            raise
        except Exception as exc:
            raise StageFailure(f"stream load into {output!r} failed: {exc}", detail) from exc
        detail["queryId"] = query.id
        return StageResult(df, detail, query)

    try:
        to_write = distribute(df, num_partitions, partition_by, key_spread, hot_key_share, split_large=True)
    except Exception as exc:  # finding large key values reads the view
        raise StageFailure(str(exc), detail) from exc
    detail["numPartitions"] = num_partitions  # without a count, the write tells
    detail["skipped"] = False

    if not store.is_file_format(format):
        write_part(to_write, output, detail, format, params, save_mode, partition_by)
        return StageResult(to_write, detail)

    if save_mode == "Overwrite" and store.exists(spark, output) and _reads_from(df, store.qualify(spark, output)):
        raise StageFailure(f"refusing to overwrite {output!r}: the input reads from it", detail)
    try:
        layout = resolve_columns(to_write, list(partition_by or []))
    except ValueError as exc:
        raise StageFailure(f"partitionBy: {exc}", detail) from exc
    folder = store.new_folder()

    def changed(meta: store.IndexMeta | None) -> store.IndexMeta:
        return with_part(spark, output, meta, to_write.schema, format.lower(), save_mode, layout, folder, detail)

    try:
        planned = changed(store.read_meta(spark, output))
        stored = stored_form(to_write, format, planned.partition_by)
        write_part(stored, f"{output.rstrip('/')}/{folder}", detail, format, params, "Append", planned.partition_by)
        try:
            store.commit(spark, output, changed)
        except Exception:
            store.remove_folder(spark, f"{output.rstrip('/')}/{folder}")
            raise
    except _Skipped:
        detail["skipped"], detail["recordsWritten"] = True, 0
    return StageResult(to_write, detail)
