"""Job context, stage details and stage failures.

A stage (an extract or a load) records what it was asked to do and what it
did in a plain ``dict`` called its *detail*.  When a stage fails, the error
carries that detail so the caller can see which stage broke and with which
arguments.  Option values whose key looks secret are masked before they enter
a detail.
"""

from __future__ import annotations

import re
import uuid
from dataclasses import dataclass, field
from typing import Any

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

# Option keys whose values must never appear in a detail or a report:
# any key containing one of these words, in any letter case.
SECRET_KEY_WORDS = ("pass", "secret", "token")
MASK = "***"

_SECRET_KEY = re.compile("|".join(SECRET_KEY_WORDS), re.IGNORECASE)


def is_secret_key(key: str) -> bool:
    """True when an option key names a credential (pass, secret or token)."""
    return bool(_SECRET_KEY.search(key))


def mask_options(params: dict[str, Any] | None) -> dict[str, Any]:
    """Copy of ``params`` with the values of secret-like keys replaced by ``***``."""
    return {k: (MASK if is_secret_key(k) else v) for k, v in (params or {}).items()}


@dataclass(frozen=True)
class JobContext:
    """What a stage may read from the job it runs in.

    ``streaming`` decides whether loads start streaming queries or write
    batches; ``immutable_views`` makes publishing an existing view name an
    error; ``storage_level`` is used when an extract is persisted;
    ``environment`` selects the stages of a declarative job that run.
    """

    environment: str = "test"
    streaming: bool = False
    immutable_views: bool = False
    # Cached batches kept as objects in memory, spilled to disk when memory runs short.
    storage_level: StorageLevel = field(default_factory=lambda: StorageLevel.MEMORY_AND_DISK_DESER)


class StageFailure(Exception):
    """A stage could not run.  ``detail`` is the stage detail at the time of failure."""

    def __init__(self, message: str, detail: dict[str, Any] | None = None):
        super().__init__(message)
        self.detail = dict(detail or {})


@dataclass
class ConfigErrors(Exception):
    """Argument errors of a declarative job, all stages at once.

    Each error is ``(stage_pos, stage_name, code)``; nothing has run.
    """

    errors: list[tuple[int | None, str | None, str]] = field(default_factory=list)

    def __str__(self) -> str:
        lines = [
            f"stage {pos} ({name}): {code}" if pos is not None else f"config: {code}"
            for pos, name, code in self.errors
        ]
        return "invalid job configuration:\n" + "\n".join(lines)


def work_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and work indexes.

    It is the cluster's ``spark.checkpoint.dir``.  Only when that is unset on
    a local master (tests, notebooks) is a fresh temporary folder set for the
    session; on a cluster an unset value is an error, because a
    machine-local folder would not be visible to executors.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder for work indexes")
    import tempfile

    root = tempfile.mkdtemp(prefix="indexflow-")
    spark.sparkContext.setCheckpointDir(root)
    return root


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder under the work root for one run of a job."""
    return f"{work_root(spark)}/indexflow/{name}-{uuid.uuid4().hex[:12]}"


def materialised(df: DataFrame, name: str) -> DataFrame:
    """Write a frame to the work folder and read it back, which cuts its lineage and survives lost executors."""
    path = new_work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
