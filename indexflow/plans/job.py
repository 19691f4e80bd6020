"""Running a declarative list of extract and load stages.

A job is ``{"stages": [...]}``: extracts publish views, loads consume them by
name.  Every stage is checked before any runs; if anything is wrong the job
raises :class:`ConfigErrors` with all errors of all stages and writes
nothing.  A stage runs only when its ``environments`` list contains the
job's environment.

A batch load with ``partitionBy`` and ``numPartitions`` lets all tasks write the
key values that hold more than half a task's share of the rows; each other value is
written by one task. The keys of the view are read first to find them.

An Update-mode load in a streaming job names the key of its result in the
stage's ``params``: ``keyColumns``, separated by commas, and optionally
``versionColumn``, whose highest value holds.
"""

from __future__ import annotations

import json
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from indexflow.context import ConfigErrors, JobContext
from indexflow.operators.load import load
from indexflow.plans import rules
from indexflow.plans.validate import config_errors
from indexflow.sources import store
from indexflow.sources.index import StageResult, extract


@dataclass
class JobRun:
    """What a job did: the result of each stage that ran, and the positions skipped."""

    results: list[tuple[int, StageResult]] = field(default_factory=list)
    skipped: list[int] = field(default_factory=list)

    @property
    def last(self) -> StageResult | None:
        return self.results[-1][1] if self.results else None

    @property
    def queries(self) -> list[StreamingQuery]:
        """The streaming queries that the job started."""
        return [result.query for _, result in self.results if result.query is not None]

    def stop(self) -> None:
        """Stop all streaming queries of the job."""
        for query in self.queries:
            query.stop()

    def finish(self) -> None:
        """Wait until all queries have processed the input that is there, then stop them; any failure stops them all."""
        try:
            for query in self.queries:
                query.processAllAvailable()
        finally:
            self.stop()


def _unkeyed_updates(text: str, context: JobContext, format: str) -> list[tuple[int, str, str]]:
    """Update-mode loads of a streaming job that do not name the key of their result.

    The text may have any other error too; a part that is not what it should be
    is reported elsewhere and passed over here.
    """
    try:
        config = json.loads(text)
    except ValueError:
        return []
    stages = config.get("stages") if isinstance(config, dict) else None
    errors = []
    for pos, stage in enumerate(stages if context.streaming and isinstance(stages, list) else []):
        if not isinstance(stage, dict) or stage.get("type") != rules.LOAD or stage.get("outputMode") != "Update":
            continue
        params = stage["params"] if isinstance(stage.get("params"), dict) else {}
        runs = isinstance(stage.get("environments"), list) and context.environment in stage["environments"]
        keys = str(params.get("keyColumns") or "").replace(",", " ").split()
        if runs and store.is_file_format(str(params.get("format", format))) and not keys:
            name = stage.get("name")
            errors.append((pos, name if isinstance(name, str) else rules.UNNAMED, "missing:params.keyColumns"))
    return errors


def run_job(
    spark: SparkSession,
    config: Any,
    context: JobContext = JobContext(),
    format: str = "parquet",
) -> JobRun:
    """Validate and run a stage list; indexes use ``format`` unless a stage's params name another.

    In a streaming job every load starts a query; ``JobRun.finish`` or ``stop`` ends
    them all. When a stage fails, the queries started before it are stopped.
    """
    text = config if isinstance(config, str) else json.dumps(config if isinstance(config, dict) else {"stages": list(config)})
    errors = config_errors(spark, text) + _unkeyed_updates(text, context, format)
    if errors:
        raise ConfigErrors(sorted(errors, key=lambda e: -1 if e[0] is None else e[0]))
    run = JobRun()
    try:
        _run_stages(spark, json.loads(text)["stages"], context, format, run)
    except Exception:
        run.stop()
        raise
    return run


def _run_stages(spark: SparkSession, stages: list[dict], context: JobContext, format: str, run: JobRun) -> None:
    """Run the stages of a checked list in order, adding their results to ``run``."""
    for pos, stage in enumerate(stages):
        if context.environment not in (stage.get("environments") or []):
            run.skipped.append(pos)
            continue
        params = dict(stage.get("params") or {})
        fmt = params.pop("format", format)
        common = dict(
            format=fmt,
            params=params,
            num_partitions=None if stage.get("numPartitions") is None else int(stage["numPartitions"]),  # 8.0 is 8
            partition_by=stage.get("partitionBy") or [],
            context=context,
            name=stage.get("name"),
            description=stage.get("description"),
        )
        if stage["type"] == rules.EXTRACT:
            result = extract(spark, stage["input"], stage["outputView"], persist=bool(stage.get("persist", False)), **common)
        else:
            keyed = {}
            tasks = common["num_partitions"]
            if tasks and common["partition_by"] and not context.streaming:
                keyed = dict(key_spread=tasks, hot_key_share=1 / (2 * tasks))
            if context.streaming and store.is_file_format(fmt):
                keyed = dict(key=[k.strip() for k in params.pop("keyColumns", "").split(",") if k.strip()],
                             version_column=params.pop("versionColumn", None))
            result = load(
                spark,
                stage["inputView"],
                stage["output"],
                save_mode=stage.get("saveMode", rules.DEFAULT_SAVE_MODE),
                output_mode=stage.get("outputMode", rules.DEFAULT_OUTPUT_MODE),
                **keyed,
                **common,
            )
        result.detail["stagePos"] = pos
        run.results.append((pos, result))
