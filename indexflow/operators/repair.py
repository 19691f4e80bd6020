"""Bringing an index back in line with its source, document by document.

Only documents that differ are written. The index keeps its files: the keys of
the replaced documents go to a small folder beside them, and reads leave out the
rows that have such a key in older parts. A key that is repaired twice is dropped
from both older parts. Loading the index into a new one (or overwriting it)
settles the removals for good.
"""

from __future__ import annotations

from dataclasses import replace
from typing import Any

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from indexflow.context import StageFailure
from indexflow.functions.documents import drop_reserved, quoted
from indexflow.operators.load import stored_form, write_part
from indexflow.operators.reconcile import id_status
from indexflow.sources import store
from indexflow.sources.index import StageResult, read_index


def repair_index(spark: SparkSession, input_view: str, output: str, key: str) -> StageResult:
    """Replace the documents of ``output`` that differ from the view ``input_view``, and remove those it lacks.

    A key is sound when both sides hold the same rows for it, each equally often;
    sound documents are not written. The view must have the columns of the index.

    Returns the repaired keys (one row each) and the detail: ``keysRepaired`` and
    ``recordsWritten``. Nothing changes when nothing differs, or when the repair
    fails, or when another load replaced the index meanwhile (an error).
    """
    detail: dict[str, Any] = {"type": "Repair", "inputView": input_view, "output": output, "key": key,
                              "numPartitions": None, "recordsWritten": 0}
    meta = store.read_meta(spark, output)
    if meta is None or meta.kind != "batch":
        raise StageFailure(f"{output!r} is not an index written by batch loads", detail)
    if meta.key and meta.key != [key]:
        raise StageFailure(f"{output!r} was repaired by {meta.key} before, not by {key!r}", detail)
    source, _ = drop_reserved(spark.table(input_view))
    root = output.rstrip("/")
    keys, rows = store.new_folder(store.REMOVED_FOLDER), store.new_folder()
    columns = [f.name for f in meta.schema.fields]
    try:
        status = id_status(source, read_index(spark, output), key).where(F.col("status").isNotNull())
        differing = stored_form(status.select(quoted(key)), meta.format, [c for c in meta.partition_by if c == key])
        write_part(differing, f"{root}/{keys}", detail, "parquet", None, "Append", ())
        detail["keysRepaired"], detail["recordsWritten"] = detail["recordsWritten"], 0
        repaired = spark.read.schema(differing.schema).parquet(f"{root}/{keys}")
        if not detail["keysRepaired"]:
            repaired = spark.createDataFrame([], repaired.schema)
            store.remove_folder(spark, f"{root}/{keys}")
            return StageResult(repaired, detail)
        stored = stored_form(source.select(*[quoted(c) for c in columns]), meta.format, meta.partition_by)
        wanted = repaired.toDF("repaired key of the index")
        fresh = stored.join(wanted, quoted(key).eqNullSafe(quoted(wanted.columns[0])), "left_semi")
        write_part(fresh, f"{root}/{rows}", detail, meta.format, None, "Append", meta.partition_by)

        def changed(latest: store.IndexMeta | None) -> store.IndexMeta:
            before = [""] if meta.parts is None else meta.parts
            now = [""] if latest is not None and latest.parts is None else latest.parts if latest is not None else None
            if now is None or now[: len(before)] != before or latest.removed != meta.removed:
                raise StageFailure(f"{output!r} was replaced or repaired by another job during the repair", detail)
            return replace(latest, key=[key], parts=[*now, rows], removed=[*meta.removed, (keys, len(before))])

        store.commit(spark, output, changed)
    except Exception as exc:
        for folder in (keys, rows):
            store.remove_folder(spark, f"{root}/{folder}")
        if isinstance(exc, StageFailure):
            raise
        raise StageFailure(f"repair of {output!r} failed: {exc}", detail) from exc
    return StageResult(repaired, detail)
