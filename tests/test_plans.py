"""Stage-list checks and reports, against plain-Python versions of the same rules."""

import json
from collections import Counter

import pytest
from pyspark.sql import functions as F

from brute import config_errors, stage_details, stage_plan, view_lineage
from indexflow import ConfigErrors, JobContext, read_index, run_job
from indexflow.jobs import configs
from indexflow.plans.validate import config_errors as spark_config_errors


def _configs(spark, tables):
    return [(r.config_id, r.environment, r.config_text)
            for r in spark.read.parquet(f"{tables}/stage_configs.parquet").collect()]


def test_validate_matches_python_rules(spark, tables):
    expected = Counter(e for cid, _env, text in _configs(spark, tables) for e in config_errors(cid, text))
    got = Counter(tuple(r) for r in configs.validate_stage_configs(spark, tables).collect())
    assert got == expected


def test_error_summary(spark, tables):
    errors = [e for cid, _env, text in _configs(spark, tables) for e in config_errors(cid, text)]
    expected = {}
    for cid, _pos, _name, code in errors:
        n, ids = expected.get(code, (0, set()))
        expected[code] = (n + 1, ids | {cid})
    got = {r.error: (r.n_errors, r.n_configs) for r in configs.config_error_summary(spark, tables).collect()}
    assert got == {k: (n, len(ids)) for k, (n, ids) in expected.items()}


def test_plan_by_environment(spark, tables):
    got = sorted(tuple(r) for r in configs.stage_plan_by_environment(spark, tables).collect())
    assert got == sorted(stage_plan(_configs(spark, tables)))


def test_stage_details(spark, tables):
    got = sorted((tuple(r[:10]) + (dict(r[10]),) for r in configs.stage_detail_report(spark, tables).collect()),
                 key=repr)
    assert got == sorted(stage_details(_configs(spark, tables)), key=repr)


def test_view_lineage(spark, tables):
    got = sorted(tuple(r) for r in configs.stage_view_lineage(spark, tables).collect())
    assert got == sorted(view_lineage(_configs(spark, tables)), key=repr)


# Made-up stage lists for the checks below.
ODD_CONFIGS = [
    '{"stages": [{"type": "Load", "inputView": "v", "output": "o", "numPartitions": 0, "saveMode": "upsert",'
    ' "params": {"port": 9200}, "extra": 1}]}',
    '{"stages": [{"type": "Extract", "name": "e", "input": "i", "outputView": "v", "persist": "yes",'
    ' "numPartitions": 2.5, "partitionBy": ["a", 1]}, "not a stage", {"type": "ExtractX"}]}',
    '[{"type": "Extract"}]',
    '{"stages": [{"type": "Extract", "name": "cut"',
    '{"stages": []}',
    '{"stages": []} {"stages": []}',
    '  {"stages": [{"type": "Load"}]} trailing',
    '{"stages": [{"type": "Load", "name": "ok", "inputView": "v", "output": "o", "environments": [],'
    ' "numPartitions": 3, "outputMode": "Update", "params": {}}]}',
]


def test_odd_stage_lists(spark):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(ODD_CONFIGS)], "config_id bigint, config_text string")
    from indexflow.plans.validate import validate_configs

    got = Counter(tuple(r) for r in validate_configs(df).collect())
    expected = Counter(e for i, t in enumerate(ODD_CONFIGS) for e in config_errors(i, t))
    assert got == expected
    assert (0, 0, "unnamed stage", "invalid:params") in got
    assert (3, None, None, "invalid_json") in got


def test_run_job_reports_all_errors_before_running(spark, workdir):
    bad = {"stages": [
        {"type": "Extract", "input": f"{workdir}/missing", "outputView": "v1", "numPartitions": 0},
        {"type": "Load", "name": "w", "inputView": "v1", "output": f"{workdir}/out", "saveMode": "Upsert",
         "unknown": True},
    ]}
    with pytest.raises(ConfigErrors) as info:
        run_job(spark, bad, JobContext(environment="test"))
    codes = {(pos, name, code) for pos, name, code in info.value.errors}
    assert codes == {
        (0, "unnamed stage", "missing:name"),
        (0, "unnamed stage", "invalid:numPartitions"),
        (1, "w", "invalid:saveMode"),
        (1, "w", "unknown_key:unknown"),
    }
    import os

    assert not os.path.exists(f"{workdir}/out")


def test_spark_and_python_checks_agree_on_one_list(spark):
    cfg = json.loads(ODD_CONFIGS[0])
    assert sorted(spark_config_errors(spark, cfg)) == sorted((p, n, e) for _, p, n, e in config_errors(0, ODD_CONFIGS[0]))


def test_command_line_runs_a_job(spark, workdir, tmp_path, capsys):
    import os

    from indexflow.__main__ import main

    spark.createDataFrame([(1, "a"), (2, None)], "id int, _index string").write.parquet(f"{workdir}/src")
    cfg = {"stages": [
        {"type": "Extract", "name": "read", "environments": ["prod"], "input": f"{workdir}/src", "outputView": "cli_v"},
        {"type": "Load", "name": "write", "environments": ["prod"], "inputView": "cli_v", "output": f"{workdir}/out"},
    ]}
    path = tmp_path / "job.json"
    path.write_text(json.dumps(cfg))
    assert main([str(path), "--environment", "prod"]) == 0
    assert os.path.exists(f"{workdir}/out/_index_meta.1.json")
    bad = tmp_path / "bad.json"
    bad.write_text(json.dumps({"stages": [{"type": "Load", "name": "w"}]}))
    assert main([str(bad)]) == 2
    assert "missing:inputView" in capsys.readouterr().err


def test_stage_catalog_check(spark, tables):
    catalog = {r.index_name: r for r in spark.read.parquet(f"{tables}/doc_indexes.parquet").collect()}
    want = []
    for cid, pos, stype, _src, target, _p, save_mode, _om, partition_by, _n, _params in stage_details(
            _configs(spark, tables)):
        if stype != "Load":
            continue
        entry = catalog.get(target)
        if entry is None:
            want.append((cid, pos, target, False, None, None))
        else:
            want.append((cid, pos, target, True, save_mode != (entry.save_mode or "Overwrite").lower(),
                         partition_by != list(entry.partition_by or [])))
    got = sorted((tuple(r) for r in configs.stage_catalog_check(spark, tables).collect()), key=repr)
    assert got == sorted(want, key=repr)


def test_whole_number_written_as_a_decimal_is_a_count(spark, workdir):
    spark.range(20).createOrReplaceTempView("plan_rows")
    run = run_job(spark, {"stages": [{"type": "Load", "name": "w", "environments": ["test"], "inputView": "plan_rows",
                                      "output": f"{workdir}/t", "numPartitions": 8.0}]})
    assert run.last.detail["numPartitions"] == 8


def test_a_job_spreads_large_key_values_over_all_tasks(spark, workdir):
    # Made-up rows: two values of a flag hold 98% of them, null the rest.
    spark.range(0, 8000, numPartitions=3).select(
        "id", F.when(F.col("id") % 50 != 0, F.col("id") % 2 == 0).alias("flag")).createOrReplaceTempView("flagged_rows")
    run = run_job(spark, {"stages": [{"type": "Load", "name": "w", "environments": ["test"], "inputView": "flagged_rows",
                                      "output": f"{workdir}/t", "partitionBy": ["flag"], "numPartitions": 4}]}, JobContext(environment="test"))
    back = read_index(spark, f"{workdir}/t")
    files = {(r.flag, r.file): r["count"] for r in back.groupBy("flag", F.input_file_name().alias("file")).count().collect()}
    assert sorted(str(flag) for flag, _ in files) == ["False"] * 4 + ["None"] + ["True"] * 4
    assert max(files.values()) < 1200 and sum(files.values()) == 8000 and run.last.detail["numPartitions"] == 4
