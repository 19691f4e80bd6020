"""How extract and load spread rows over partitions.

One rule serves both stages:

* neither a count nor keys: no shuffle at all;
* a count only: round-robin over exactly ``n`` partitions (always a shuffle);
* keys only: hash by the keys, the engine picks the count (adaptive
  execution may coalesce small partitions);
* both: hash by the keys into exactly ``n`` partitions.

A load that names keys but no count may have large keys split instead
(``split_large``): adaptive execution then cuts partitions above its advisory
size, and joins small ones.

Otherwise, with keys, all rows of one key land in one partition.  A hot key therefore
makes one large partition, written by one task.  ``key_spread=k`` lifts that:
a salt below ``k`` is added to the hash of the keys, so a key's rows go evenly to
``k`` partitions.  The salt depends only on a row's values and on where it was
read, so a recomputed task sends every row where it went before.  A partitioned
write still puts each key value in its own folder; the folder just gets up to ``k`` files.  With ``hot_key_share`` only the key
values holding more than that share of the rows are spread; they are found
by one aggregation first, and there are at most ``1 / hot_key_share`` of
them, so the list that goes into the plan has a size bound.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from indexflow.functions.documents import quoted, resolve_columns


def hot_keys(df: DataFrame, keys: Sequence[str], min_share: float) -> list[tuple]:
    """Key values holding more than ``min_share`` of the rows; never more than ``1 / min_share`` of them."""
    if not 0 < min_share < 1:
        raise ValueError(f"hot_key_share must be between 0 and 1, got {min_share!r}")
    cols = [quoted(k) for k in keys]
    per_key = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_n"))
    total = df.select(F.count(F.lit(1))).scalar()
    hot = per_key.where(F.col("_n") > total * F.lit(min_share)).select(*cols)
    return [tuple(r) for r in hot.collect()]


def _is_hot(df: DataFrame, keys: Sequence[str], min_share: float) -> Column:
    """True for rows whose key value holds more than ``min_share`` of the rows; values are told apart by their hash."""
    key_hash = F.xxhash64(*[quoted(k) for k in keys])
    return key_hash.isin([h for h, in hot_keys(df.select(key_hash.alias("key_hash")), ["key_hash"], min_share)])


def _salt(df: DataFrame, spread: int) -> Column:
    """A number below ``spread`` for each row, evenly dealt; copies of a row get others in other input partitions."""
    unhashable = ("map<", "variant")
    values = [quoted(f.name) for f in df.schema.fields if not any(t in f.dataType.simpleString() for t in unhashable)]
    return F.pmod(F.pmod(F.xxhash64(*values), F.lit(spread)) + F.spark_partition_id(), F.lit(spread))


def distribute(
    df: DataFrame,
    num_partitions: int | None = None,
    partition_by: Sequence[str] = (),
    key_spread: int | None = None,
    hot_key_share: float | None = None,
    split_large: bool = False,
) -> DataFrame:
    """Repartition ``df`` by count, by key columns, or both; unchanged when neither is given.

    ``key_spread`` (with keys) lets a key value use up to that many
    partitions: every value, or with ``hot_key_share`` only the values
    holding more than that share of the rows. ``split_large`` applies when
    only keys are given.
    """
    if num_partitions is not None and (not isinstance(num_partitions, int) or num_partitions < 1):
        raise ValueError(f"numPartitions must be an integer of at least 1, got {num_partitions!r}")
    keys = resolve_columns(df, list(partition_by or []))
    cols = [quoted(k) for k in keys]
    if key_spread is not None and key_spread > 1 and cols:
        salt = _salt(df, min(key_spread, num_partitions or key_spread))
        if hot_key_share is not None:
            salt = F.when(_is_hot(df, keys, hot_key_share), salt).otherwise(F.lit(0))
        if num_partitions is not None:
            return df.repartitionById(num_partitions, F.pmod(F.xxhash64(*cols), F.lit(num_partitions)).cast("int") + salt.cast("int"))
        cols.append(salt)
    if num_partitions is None and not cols:
        return df
    if not cols:
        return df.repartition(num_partitions)
    if num_partitions is None:
        return df.hint("rebalance", *cols) if split_large else df.repartition(*cols)
    return df.repartition(num_partitions, *cols)


def partition_count(df: DataFrame) -> int:
    """The partitions of a frame. Where adaptive execution may still join small ones, the count before that."""
    plan = df._jdf.queryExecution().executedPlan()
    planned = plan.initialPlan().outputPartitioning().numPartitions() if plan.nodeName() == "AdaptiveSparkPlan" else 0
    return planned or df.rdd.getNumPartitions()


def tasks_of_last_job(spark: SparkSession, action: Callable[[], object]) -> int | None:
    """Run an action and return how many tasks its last stage had; None if Spark has forgotten that stage already."""
    context, tag = spark.sparkContext, f"indexflow-{uuid.uuid4().hex}"
    context.addJobTag(tag)
    try:
        action()
    finally:
        context.removeJobTag(tag)
    tracker = context._jsc.sc().statusTracker()
    jobs = list(tracker.getJobIdsForTag(tag))
    job = tracker.getJobInfo(max(jobs)) if jobs else None
    stage = tracker.getStageInfo(max(job.get().stageIds())) if job is not None and job.isDefined() else None
    return int(stage.get().numTasks()) if stage is not None and stage.isDefined() else None


def partition_profile(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Per key value: rows and the number of distinct partitions holding them."""
    pid = F.spark_partition_id().alias("_pid")
    cols = [quoted(k) for k in keys]
    return (
        df.select(*cols, pid)
        .groupBy(*cols)
        .agg(F.count(F.lit(1)).alias("n_rows"), F.count_distinct("_pid").alias("n_partitions"))
    )


def partition_totals(df: DataFrame) -> DataFrame:
    """One row: the number of non-empty partitions and the number of rows."""
    return df.select(F.spark_partition_id().alias("_pid")).agg(
        F.count_distinct("_pid").alias("n_partitions"), F.count(F.lit(1)).alias("n_rows")
    )
