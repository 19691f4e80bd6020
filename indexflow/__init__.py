"""indexflow: move tables and streams into and out of document indexes with Spark.

The two stages are :func:`extract` (an index into a view) and :func:`load`
(a view into an index, as a batch or a stream).  :func:`run_job` runs a
declarative list of them.  Everything is plain DataFrame and Structured
Streaming code; Parquet and JSON files serve as built-in index formats and
any other Spark data source is reached by its format name.
"""

from indexflow.context import ConfigErrors, JobContext, StageFailure, mask_options
from indexflow.operators.distribute import distribute
from indexflow.operators.load import load
from indexflow.plans.job import run_job
from indexflow.sources.index import StageResult, extract, read_index
from indexflow.streaming.compact import compact_index

__all__ = [
    "ConfigErrors",
    "JobContext",
    "StageFailure",
    "StageResult",
    "compact_index",
    "distribute",
    "extract",
    "load",
    "mask_options",
    "read_index",
    "run_job",
]
