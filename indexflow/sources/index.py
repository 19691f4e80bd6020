"""Reading an index back, and the extract stage.

:func:`read_index` returns an index as a DataFrame with the schema and column
order it was written with; it stays lazy, so filters and column selections
reach the file scan.  :func:`extract` is the stage around it: read,
optionally repartition, publish as a view, optionally persist, and describe
the result in a stage detail.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from dataclasses import dataclass, field
from functools import reduce
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, NullType, StringType, StructField, StructType

from indexflow.context import JobContext, StageFailure, mask_options
from indexflow.functions.documents import quoted
from indexflow.functions.temporal import from_epoch_millis, stored_schema
from indexflow.operators.distribute import distribute, partition_count
from indexflow.sources import store

BATCH_COLUMN = "batch_id"
# Spark keeps rows with an empty partition key in the folder of null, so an empty key is stored as this character.
EMPTY_KEY = "\x01"


@dataclass
class StageResult:
    """What a stage hands back: its frame, its detail and, for streams, the running query."""

    df: DataFrame
    detail: dict[str, Any] = field(default_factory=dict)
    query: StreamingQuery | None = None


def option_map(params: dict[str, Any] | None) -> dict[str, str]:
    """Connector options as text, the way Spark passes them on."""
    return {str(k): ("true" if v is True else "false" if v is False else str(v)) for k, v in (params or {}).items()}


def latest_versions(df: DataFrame, key: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per key: the row whose ``order`` columns are highest.

    ``max_by`` aggregates partially before the shuffle, so a key with many
    stored versions does not gather them all in one task.
    """
    keys = list(key)
    rest = [c for c in df.columns if c not in keys]
    latest = F.max_by(F.struct(*[quoted(c) for c in rest]), F.struct(*[quoted(c) for c in order]))
    return df.groupBy(*[quoted(k) for k in keys]).agg(latest.alias("_latest")).select(
        *[quoted(k) for k in keys], *[F.col("_latest")[c].alias(c) for c in rest]
    )


def current_rows(history: DataFrame, meta: store.IndexMeta) -> DataFrame:
    """The rows that hold in an index written in Update mode, from all its stored versions."""
    rows = latest_versions(history, meta.key, [*([meta.version_column] if meta.version_column else []), BATCH_COLUMN])
    if meta.removed_column:
        rows = rows.where(~quoted(meta.removed_column))
    return rows.select(*[quoted(f.name) for f in meta.schema.fields if f.name != meta.removed_column])


def void_columns(schema: StructType) -> list[str]:
    """Top-level columns of type void (all null, no type); file formats store them as null text."""
    return [f.name for f in schema.fields if isinstance(f.dataType, NullType)]


def without_void(schema: StructType) -> StructType:
    """``schema`` with void columns stored as text."""
    return StructType(
        [StructField(f.name, StringType(), True) if isinstance(f.dataType, NullType) else f for f in schema.fields]
    )


def _text_keys(df: DataFrame, keys: Sequence[str]) -> list[str]:
    return [k for k in keys if isinstance(df.schema[k].dataType, StringType)]


def mark_empty_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Text partition keys as they are stored: empty ones, and those made of the mark alone, get one mark more."""
    marked = lambda c: F.when(F.replace(c, F.lit(EMPTY_KEY), F.lit("")) == "", F.concat(c, F.lit(EMPTY_KEY))).otherwise(c)
    return df.withColumns({k: marked(quoted(k)) for k in _text_keys(df, keys)})


def unmark_empty_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Text partition keys as they were before :func:`mark_empty_keys`."""
    plain = lambda c: F.when(F.replace(c, F.lit(EMPTY_KEY), F.lit("")) == "", F.substr(c, F.lit(2))).otherwise(c)
    return df.withColumns({k: plain(quoted(k)) for k in _text_keys(df, keys)})


def _batch_rows(
    spark: SparkSession, location: str, meta: store.IndexMeta, storage: StructType, options: dict[str, str]
) -> DataFrame:
    """The rows of all parts of a batch-written index, without the documents removed from a part later."""
    root = location.rstrip("/")
    if meta.parts is None:
        return spark.read.format(meta.format).options(**options).schema(storage).load(location)
    columns = [quoted(c) for c in storage.names]
    scan = spark.read.format(meta.format).options(**options).option("basePath", f"{root}/{store.DATA_FOLDER}").schema(StructType([*storage.fields, StructField(store.PART_COLUMN, StringType())]))

    def load(parts: list[str]) -> DataFrame:
        """One scan of the folders of loads, beside one of files that were there before (the part without a name)."""
        named = [f"{root}/{part}" for part in parts if part]
        scans = [scan.load(named)] if named else []
        if "" in parts:
            scans.append(spark.read.format(meta.format).options(**options).schema(storage).load(location))
        return reduce(DataFrame.union, [s.select(columns) for s in scans])

    if not meta.removed:
        return load(meta.parts)
    # Removal k takes its keys from the parts before its bound, so each part is subject to all removals from one on.
    bounds = [bound for _, bound in meta.removed]
    first = [next((k for k, bound in enumerate(bounds) if bound > i), len(bounds)) for i in range(len(meta.parts))]
    groups = {k: [p for p, f in zip(meta.parts, first, strict=True) if f == k] for k in sorted(set(first))}
    keys = StructType([storage[c] for c in meta.key])
    tag = uuid.uuid4().hex  # keeps the helper columns apart from any column of the index
    names = [f"{c}_{tag}" for c in (*map(str, range(len(meta.key))), "removal")]
    removals = reduce(DataFrame.union, (
        spark.read.schema(keys).parquet(f"{root}/{folder}").withColumn(names[-1], F.lit(k)) for k, (folder, _) in enumerate(meta.removed)))
    removed = removals.toDF(*names).groupBy(*names[:-1]).agg(F.max(names[-1]).alias(names[-1]))
    same = reduce(Column.__and__, (quoted(c).eqNullSafe(F.col(n)) for c, n in zip(meta.key, names, strict=False)))
    kept = []
    for k, parts in groups.items():
        rows = load(parts)
        kept.append(rows if k == len(bounds) else rows.join(removed, same & (F.col(names[-1]) >= k), "left_anti"))
    return reduce(DataFrame.union, kept)


def read_index(
    spark: SparkSession,
    location: str,
    format: str = "parquet",
    params: dict[str, Any] | None = None,
    history: bool = False,
) -> DataFrame:
    """Read an index with its own schema and column order.

    Indexes written by a streaming load in Update mode hold several stored
    versions of a key; they are resolved to the latest one unless
    ``history`` is set, in which case every stored row is returned with its
    ``batch_id``.  Indexes written in Complete mode return the last
    committed result only.
    """
    options = option_map(params)
    if not store.is_file_format(format):
        return spark.read.format(format).options(**options).load(location)
    meta = store.read_meta(spark, location)
    if meta is None:
        if store.has_batches(spark, location):
            raise ValueError(f"{location!r} holds results of a streaming load, but nothing says which of them holds")
        return spark.read.format(format).options(**options).load(location)

    schema = meta.schema
    storage = without_void(stored_schema(schema) if meta.format == "json" else schema)
    if meta.format == "json":
        options["mode"] = "FAILFAST"  # a damaged document is an error, not a row of nulls
    reader = spark.read.format(meta.format).options(**options)
    if meta.kind == "complete":
        if meta.committed_result is None:
            return spark.createDataFrame([], schema)
        df = reader.schema(storage).load(f"{location.rstrip('/')}/{meta.committed_result}")
    elif meta.kind == "update":
        with_batch = StructType(storage.fields + [StructField(BATCH_COLUMN, LongType(), True)])
        df = reader.schema(with_batch).load(location)
    else:
        df = reader.schema(storage).load(location) if meta.kind == "append" else _batch_rows(spark, location, meta, storage, options)
        df = unmark_empty_keys(df, meta.partition_by)
    if meta.format == "json":
        df = from_epoch_millis(df, schema)
    columns = [f.name for f in schema.fields]
    void = set(void_columns(schema))
    if meta.kind == "update":
        if history:
            return df.select(*[quoted(c) for c in columns], F.col(BATCH_COLUMN))
        df = current_rows(df, meta)
        columns = df.columns
    return df.select(*[F.lit(None).alias(c) if c in void else quoted(c) for c in columns])


def read_matching(
    spark: SparkSession,
    pattern: str,
    format: str = "parquet",
    params: dict[str, Any] | None = None,
    index_column: str | None = None,
) -> DataFrame:
    """All indexes whose names match, as one frame: ``*`` in the last part of ``pattern`` stands for any text.

    A column that an index lacks is null in its rows; one that several have must
    have one type. ``index_column`` adds the name of the index that holds each row.
    """
    found = store.matching(spark, pattern)
    if not found:
        raise ValueError(f"no index matches {pattern!r}")
    frames = [read_index(spark, location, format, params) for location in found]
    types: dict[str, tuple[str, str]] = {}
    for location, frame in zip(found, frames, strict=True):
        for name, type_name in frame.dtypes:
            other, seen = types.setdefault(name, (location, type_name))
            if seen != type_name:
                raise ValueError(f"column {name!r} is {seen} in {other!r} but {type_name} in {location!r}")
    if index_column:
        if index_column in types:
            raise ValueError(f"the indexes have a column {index_column!r} of their own")
        frames = [f.withColumn(index_column, F.lit(location.rsplit("/", 1)[1])) for f, location in zip(frames, found, strict=True)]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)


def publish_view(df: DataFrame, view: str, immutable: bool) -> None:
    """Publish ``df`` as a temporary view; with ``immutable`` a taken name is an error."""
    if immutable:
        df.createTempView(view)
    else:
        df.createOrReplaceTempView(view)


def extract(
    spark: SparkSession,
    input: str,
    output_view: str | None = None,
    *,
    format: str = "parquet",
    params: dict[str, Any] | None = None,
    num_partitions: int | None = None,
    partition_by: Sequence[str] = (),
    key_spread: int | None = None,
    persist: bool = False,
    index_column: str | None = None,
    context: JobContext = JobContext(),
    name: str | None = None,
    description: str | None = None,
) -> StageResult:
    """Extract an index into a view.

    Reads the whole index lazily with its own schema (nothing is dropped,
    ``_index`` included), repartitions on request, publishes the result as
    ``output_view``, and with ``persist`` caches it at the job's storage
    level and counts it at once.  ``*`` in the name of the index extracts all that
    match (see :func:`read_matching`).  In a streaming job the store is not read:
    the result is an empty table with no columns.

    With ``partition_by``, all rows of a key value share a partition, unless
    ``key_spread`` lets each value use up to that many.

    The detail holds ``input``, ``outputView``, masked ``params`` and the
    metrics ``inputFiles``, ``outputColumns``, ``numPartitions`` and, when persisted,
    ``records``.  Where adaptive execution may still join partitions and the result is not
    persisted, ``numPartitions`` is the planned count.  Any failure is raised as :class:`StageFailure`
    carrying that detail, and then nothing is published.
    """
    detail: dict[str, Any] = {
        "type": "Extract",
        "name": name,
        "description": description,
        "input": input,
        "outputView": output_view,
        "params": mask_options(params),
        "partitionBy": list(partition_by or []),
        "persist": persist,
    }
    try:
        if context.streaming:
            df = spark.range(0).select()
        else:
            several = store.is_file_format(format) and "*" in input.rstrip("/").rsplit("/", 1)[-1]
            df = read_matching(spark, input, format, params, index_column) if several else read_index(spark, input, format, params)
            df = distribute(df, num_partitions, partition_by, key_spread)
        detail["inputFiles"] = len(df._jdf.inputFiles()) if not context.streaming else 0
        detail["outputColumns"] = len(df.columns)
        detail["numPartitions"] = num_partitions
        if persist:
            df.persist(context.storage_level)
            detail["records"] = df.count()
            if num_partitions is None:
                detail["numPartitions"] = df.select("*").rdd.getNumPartitions()
        elif num_partitions is None:
            detail["numPartitions"] = partition_count(df)
        if output_view:
            publish_view(df, output_view, context.immutable_views)
    except Exception as exc:  # rethrown with the stage detail
        if persist and "records" in detail:
            df.unpersist()
        raise StageFailure(f"extract of {input!r} failed: {exc}", detail) from exc
    return StageResult(df, detail)
