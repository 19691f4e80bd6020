"""Storing the rows of one view in many indexes, in one pass."""

from __future__ import annotations

from functools import partial
from typing import Any
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from indexflow.context import StageFailure, new_work_dir
from indexflow.functions.documents import drop_reserved, quoted
from indexflow.operators.load import stored_form, with_part, write_part
from indexflow.sources import store
from indexflow.sources.index import StageResult

QUARANTINE = "quarantine"
ROUTE = "indexflow_route"


def load_routed(
    spark: SparkSession,
    input_view: str,
    root: str,
    column: str,
    names: DataFrame,
    quarantine: str = QUARANTINE,
) -> StageResult:
    """Append each row of a view to the index that its ``column`` names, or to a quarantine index.

    ``names`` lists the indexes that may be written, in its first column; it is the
    index catalog, so it is small enough to be handled one by one. Names match
    exactly. A row with another name, or none, goes to the quarantine. The indexes
    lie side by side in ``root``, named as in the catalog (``/`` and the like are
    percent-encoded), and are made when rows arrive for them.

    The view is scanned once: one write puts the rows of each index into a folder
    of its own, which then moves into the index. Each index shows all its rows at
    once; a failure before the moves changes none of them.

    The detail names the indexes written (``outputs``) and ``recordsWritten``.
    """
    detail: dict[str, Any] = {"type": "Route", "inputView": input_view, "output": root, "column": column, "numPartitions": None}
    df, detail["drop"] = drop_reserved(spark.table(input_view))
    listed = sorted({r[0] for r in names.select(names.columns[0]).distinct().collect() if r[0] is not None})
    if quarantine in listed:
        raise StageFailure(f"the catalog lists an index {quarantine!r}; give the quarantine another name", detail)
    folders = [quarantine, *listed]  # a row's route is the place of its index here
    catalog = spark.createDataFrame(list(enumerate(folders))[1:], f"{ROUTE} int, name string")
    routed = df.join(catalog, quoted(column) == F.col("name"), "left").select(df["*"], F.coalesce(ROUTE, F.lit(0)).alias(ROUTE))
    staging = new_work_dir(spark, "routed")
    # Large indexes are written by several tasks, small ones share a task.
    write_part(stored_form(routed.hint("rebalance", ROUTE), "parquet", ()), staging, detail, "parquet", None, "Append", [ROUTE])
    written = {int(place.rsplit("=", 1)[1]): place for place in store.matching(spark, f"{staging}/{ROUTE}=*")}
    targets = {number: (f"{root.rstrip('/')}/{quote(folders[number], safe=' ')}", store.new_folder()) for number in sorted(written)}

    def changed(output: str, folder: str, meta: store.IndexMeta | None) -> store.IndexMeta:
        if meta is not None and meta.partition_by:
            raise StageFailure(f"refusing to route rows into {output!r}: it is partitioned by {meta.partition_by}", detail)
        return with_part(spark, output, meta, df.schema, "parquet", "Append", [], folder, detail)

    for output, folder in targets.values():  # every refusal comes before anything moves
        changed(output, folder, store.read_meta(spark, output))
    for number, (output, folder) in targets.items():
        store.move_folder(spark, written[number], f"{output}/{folder}")
        store.commit(spark, output, partial(changed, output, folder))
    detail["outputs"] = [folders[number] for number in targets]
    return StageResult(df, detail)
