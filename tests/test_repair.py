"""Repairing an index document by document, and routing rows into many indexes."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from indexflow import StageFailure, load, read_index
from indexflow.jobs import reconcile
from indexflow.operators.repair import repair_index
from indexflow.operators.route import load_routed
from indexflow.sources import store

SCHEMA = "id long, key string, at timestamp, `odd.name` array<string>"
T = dt.datetime(2025, 5, 1, 12, tzinfo=dt.timezone.utc)


def _view(spark, rows, name, schema=SCHEMA):
    spark.createDataFrame(rows, schema).createOrReplaceTempView(name)
    return name


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_repaired_copy_equals_the_source(spark, tables):
    got = reconcile.index_repair_job(spark, tables).persist()
    expected, _ = reconcile._sides(spark, tables)
    fingerprint = reconcile.except_all_rows(expected, got.drop("repaired"), "record_id")
    assert fingerprint.count() == 0
    drifted = {r.record_id for r in reconcile.keyed_reconcile(spark, tables).where("status != 'extra'").collect()}
    assert {r.record_id for r in got.where("repaired").collect()} == drifted
    got.unpersist()


@pytest.mark.parametrize(("format", "partition_by"), [("parquet", []), ("json", ["key"]), ("parquet", ["id"])])
def test_only_differing_documents_are_written(spark, workdir, format, partition_by):
    # Made-up documents: equal ones, a changed one, a surplus copy, a removed one, a new one, and one without an id.
    target = f"{workdir}/t"
    same = [(1, "a", T, ["x"]), (2, "", None, None), (2, "", None, None)]
    old = [*same, (3, "b", T, []), (4, "c", T, ["y"]), (4, "c", T, ["y"]), (5, "d", T, None), (None, "e", T, None)]
    new = [*same, (3, "b", T, [None]), (4, "c", T, ["y"]), (6, "", None, ["z"]), (None, "f", T, None), (None, None, T, None)]
    load(spark, _view(spark, old, "old_rows"), target, format=format, partition_by=partition_by)
    first = repair_index(spark, _view(spark, new, "new_rows"), target, "id")
    assert {r.id for r in first.df.collect()} == {3, 4, 5, 6, None}
    assert (first.detail["keysRepaired"], first.detail["recordsWritten"]) == (5, 5)
    assert _rows(read_index(spark, target)) == _rows(spark.table("new_rows"))
    # A second repair has nothing to do, and leaves nothing behind.
    again = repair_index(spark, "new_rows", target, "id")
    assert again.detail["keysRepaired"] == 0 and again.df.count() == 0 and store.unused_folders(spark, target) == []
    # Rows appended later are not removed by earlier repairs; a later repair reaches them.
    load(spark, _view(spark, [(3, "late", T, None)], "late_rows"), target, format=format, save_mode="Append")
    assert read_index(spark, target).where("id = 3").count() == 2
    assert {r.id for r in repair_index(spark, "old_rows", target, "id").df.collect()} == {3, 4, 5, 6, None}
    assert _rows(read_index(spark, target)) == _rows(spark.table("old_rows"))


def test_failed_repair_changes_nothing(spark, workdir):
    target = f"{workdir}/t"
    load(spark, _view(spark, [(1, "a", T, None)], "one_row"), target)
    broken = spark.table("one_row").withColumn("key", F.when(F.col("id") == 1, F.raise_error(F.lit("made-up fault"))).cast("string"))
    broken.createOrReplaceTempView("broken_row")
    with pytest.raises(StageFailure, match="made-up fault"):
        repair_index(spark, "broken_row", target, "id")
    assert _rows(read_index(spark, target)) == _rows(spark.table("one_row"))
    with pytest.raises(StageFailure, match="not an index written by batch loads"):
        repair_index(spark, "one_row", f"{workdir}/missing", "id")


def test_rows_go_to_the_index_they_name(spark, workdir):
    names = spark.createDataFrame([("a",), ("b/c d",), ("unused",)], "index_name string")
    rows = [(1, "a"), (2, "A"), (3, None), (4, "b/c d"), (4, "b/c d"), (5, "a "), (6, "a")]
    view = _view(spark, rows, "named_rows", "id long, index string")
    for times in (1, 2):
        done = load_routed(spark, view, f"{workdir}/all", "index", names)
        assert done.detail["outputs"] == ["quarantine", "a", "b/c d"] and done.detail["recordsWritten"] == 7
        read = lambda name: sorted(r.id for r in read_index(spark, f"{workdir}/all/{name}").collect())
        assert read("a") == sorted([1, 6] * times) and read("b%2Fc d") == [4, 4] * times
        assert read("quarantine") == sorted([2, 3, 5] * times) and not store.exists(spark, f"{workdir}/all/unused")
    # An index that cannot take the rows stops the load before any index changes.
    load(spark, _view(spark, [("x", "y")], "texts", "id string, index string"), f"{workdir}/mixed/b%2Fc d")
    with pytest.raises(StageFailure, match="column types"):
        load_routed(spark, view, f"{workdir}/mixed", "index", names)
    assert not store.exists(spark, f"{workdir}/mixed/a")
