"""Physical plan shape: shuffles only where asked for, filters and columns pushed to the scan."""

import re

from indexflow import extract, load, read_index
from indexflow.jobs import configs, reconcile, search


def _plan(df) -> str:
    """The final physical plan, after running once so adaptive execution settles it."""
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]


def _exchanges(plan: str) -> int:
    return len(re.findall(r"Exchange (hashpartitioning|RoundRobinPartitioning|SinglePartition)", plan))


def test_extract_adds_a_shuffle_only_when_asked(spark, data_root):
    path = f"{data_root}/sf0.01/records.parquet"
    assert _exchanges(_plan(extract(spark, path).df)) == 0
    assert _exchanges(_plan(extract(spark, path, num_partitions=4).df)) == 1
    assert _exchanges(_plan(extract(spark, path, partition_by=["_index"]).df)) == 1
    assert _exchanges(_plan(extract(spark, path, num_partitions=4, partition_by=["_index"]).df)) == 1


def test_filters_and_columns_reach_the_scan(spark, data_root, workdir):
    spark.read.parquet(f"{data_root}/sf0.01/records.parquet").createOrReplaceTempView("shape_records")
    load(spark, "shape_records", f"{workdir}/t", partition_by=["flag"])
    df = read_index(spark, f"{workdir}/t").where("flag = true and qty > 10").select("record_id", "qty")
    plan = _plan(df)
    assert "PartitionFilters: [isnotnull(flag" in plan
    assert "PushedFilters: [IsNotNull(qty), GreaterThan(qty,10)]" in plan
    assert "ReadSchema: struct<record_id:bigint,qty:int>" in plan


def test_fingerprint_diff_is_one_combined_shuffle(spark, data_root):
    plan = _plan(reconcile.fingerprint_diff(spark, f"{data_root}/sf0.01"))
    assert _exchanges(plan) == 1
    assert "partial_sum" in plan


def test_search_bodies_are_parsed_once(spark, data_root):
    df = search.search_hits_flatten(spark, f"{data_root}/sf0.01")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert plan.count("parseJson") == 1


def test_texts_are_parsed_once(spark, data_root):
    tables = f"{data_root}/sf0.01"
    for query in (search.search_response_summary, configs.validate_stage_configs, configs.stage_detail_report,
                  configs.stage_view_lineage):
        plan = query(spark, tables)._jdf.queryExecution().executedPlan().toString()
        assert plan.count("parseJson") == 1, query.__name__


def test_no_python_in_the_hot_path(spark, data_root):
    tables = f"{data_root}/sf0.01"
    for df in (reconcile.keyed_reconcile(spark, tables), search.search_hits_per_index(spark, tables)):
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
