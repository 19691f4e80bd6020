"""Streaming loads over a feed split into files: each mode equals its batch answer."""

import time
import uuid

import pytest
from pyspark.sql import functions as F

from indexflow import ConfigErrors, JobContext, StageFailure, compact_index, load, read_index, run_job
from indexflow.jobs.streams import (
    change_counts,
    changes_per_index,
    index_stream_load_job,
    latest_change,
    run_to_end,
    stream_complete_job,
)
from indexflow.sources import store
from indexflow.sources.files import DOC_CHANGES_SCHEMA, feed_stream, rate_stream
from indexflow.streaming import sink

STREAMING = JobContext(streaming=True)


@pytest.fixture(scope="module")
def feed(spark, data_root, tmp_path_factory):
    """The sf0.01 change feed cut into three arrival-ordered files, and the whole table."""
    changes = spark.read.parquet(f"{data_root}/sf0.01/doc_changes.parquet")
    folder = str(tmp_path_factory.mktemp("feed"))
    us = F.unix_micros("ingest_time")
    cuts = changes.select(us.alias("u")).approxQuantile("u", [1 / 3, 2 / 3], 0.0)
    part = (us > F.lit(cuts[0])).cast("int") + (us > F.lit(cuts[1])).cast("int")
    for i in range(3):
        changes.where(part == i).write.parquet(f"{folder}/file-{i}")
    return folder, changes


def _run(spark, stream, target, mode="Append", trigger=None, **kw):
    v = f"s_{uuid.uuid4().hex[:8]}"
    stream.createOrReplaceTempView(v)
    result = load(spark, v, target, output_mode=mode, context=STREAMING,
                  trigger=trigger or {"availableNow": True}, **kw)
    run_to_end(result.query)
    return result


def _stream(spark, folder):
    return feed_stream(spark, f"{folder}/*", DOC_CHANGES_SCHEMA, files_per_batch=1)


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_append_three_batches(spark, feed, workdir):
    folder, changes = feed
    result = _run(spark, _stream(spark, folder), f"{workdir}/t")
    batches = [p for p in result.query.recentProgress if p.numInputRows > 0]
    assert len(batches) == 3
    assert _same(read_index(spark, f"{workdir}/t"), changes)


def test_update_counts_and_upserts(spark, feed, workdir):
    folder, changes = feed
    _run(spark, change_counts(_stream(spark, folder)), f"{workdir}/c", "Update", key=["doc_key"])
    assert _same(read_index(spark, f"{workdir}/c"), change_counts(changes))

    _run(spark, latest_change(_stream(spark, folder)), f"{workdir}/u", "Update", key=["doc_key"],
         version_column="seq")
    latest = latest_change(changes)
    assert _same(read_index(spark, f"{workdir}/u"), latest)
    history = read_index(spark, f"{workdir}/u", history=True)
    assert history.select("batch_id").distinct().count() == 3 and history.count() > latest.count()
    compact_index(spark, f"{workdir}/u", f"{workdir}/compacted")
    assert _same(read_index(spark, f"{workdir}/compacted"), latest)
    assert read_index(spark, f"{workdir}/u", history=True).count() == history.count()


def test_complete_rewrites_whole_result(spark, feed, workdir):
    folder, changes = feed
    # Results go as soon as the one after them is replaced.
    _run(spark, changes_per_index(_stream(spark, folder)), f"{workdir}/t", "Complete", keep_seconds=0)
    assert store.read_meta(spark, f"{workdir}/t").committed_batch == 2
    import os

    assert sorted(f.split("-")[0] for f in os.listdir(f"{workdir}/t") if f.startswith("batch_id=")) == ["batch_id=1", "batch_id=2"]
    # Of four metadata files (one from the start of the load), that of the removed result went with it.
    assert sum(f.startswith("_index_meta") for f in os.listdir(f"{workdir}/t")) == 3
    [replaced] = store.unused_folders(spark, f"{workdir}/t")
    assert os.path.basename(replaced).startswith("batch_id=1")
    # Sums of doubles depend on the order of addition; compare them rounded.
    def rounded(df):
        return df.withColumn("amount_sum", F.round("amount_sum", 6))

    assert _same(rounded(read_index(spark, f"{workdir}/t")), rounded(changes_per_index(changes)))


def test_restart_from_checkpoint(spark, feed, workdir):
    folder, changes = feed
    staged = f"{workdir}/arriving"
    ckpt = f"{workdir}/ckpt"
    spark.read.parquet(f"{folder}/file-0").write.parquet(f"{staged}/file-0")
    _run(spark, _stream(spark, staged), f"{workdir}/t", checkpoint_location=ckpt)
    for i in (1, 2):
        spark.read.parquet(f"{folder}/file-{i}").write.parquet(f"{staged}/file-{i}")
    _run(spark, _stream(spark, staged), f"{workdir}/t", checkpoint_location=ckpt)
    _run(spark, _stream(spark, staged), f"{workdir}/t", checkpoint_location=ckpt)  # nothing new
    assert _same(read_index(spark, f"{workdir}/t"), changes)


def test_batch_and_stream_do_not_mix(spark, feed, workdir):
    folder, changes = feed
    _run(spark, _stream(spark, folder), f"{workdir}/s")
    changes.createOrReplaceTempView("batch_changes")
    with pytest.raises(StageFailure):
        load(spark, "batch_changes", f"{workdir}/s", save_mode="Append")
    load(spark, "batch_changes", f"{workdir}/b")
    with pytest.raises(StageFailure):
        _run(spark, _stream(spark, folder), f"{workdir}/b")
    assert _same(read_index(spark, f"{workdir}/s"), changes)


def test_rate_stream_append(spark, workdir):
    v = "rate_rows"
    rate_stream(spark, 100, micro_batch=True).createOrReplaceTempView(v)
    result = load(spark, v, f"{workdir}/t", context=STREAMING, trigger={"processingTime": "100 milliseconds"})
    deadline = time.time() + 60
    while time.time() < deadline and sum(p.numInputRows for p in result.query.recentProgress) < 200:
        time.sleep(0.1)
    result.query.stop()
    values = sorted(r.value for r in read_index(spark, f"{workdir}/t").collect())
    assert values[:100] == list(range(100))


@pytest.mark.parametrize("mode", ["Update", "Complete"])
def test_aggregating_loads_survive_a_restart(spark, feed, workdir, mode):
    folder, changes = feed
    staged, ckpt, target = f"{workdir}/arriving", f"{workdir}/ckpt", f"{workdir}/t"
    shape = change_counts if mode == "Update" else changes_per_index
    extra = {"key": ["doc_key"]} if mode == "Update" else {}
    spark.read.parquet(f"{folder}/file-0").write.parquet(f"{staged}/file-0")
    _run(spark, shape(_stream(spark, staged)), target, mode, checkpoint_location=ckpt, **extra)
    for i in (1, 2):
        spark.read.parquet(f"{folder}/file-{i}").write.parquet(f"{staged}/file-{i}")
    _run(spark, shape(_stream(spark, staged)), target, mode, checkpoint_location=ckpt, **extra)

    def rounded(df):
        return df.withColumn("amount_sum", F.round("amount_sum", 6)) if "amount_sum" in df.columns else df

    assert _same(rounded(read_index(spark, target)), rounded(shape(changes)))


def test_streaming_job_from_a_stage_list(spark, workdir):
    rate_stream(spark, 50, micro_batch=True).createOrReplaceTempView("job_rate")
    config = {"stages": [{"type": "Load", "name": "stream rate", "environments": ["test"],
                          "inputView": "job_rate", "output": f"{workdir}/t",
                          "params": {"checkpointLocation": f"{workdir}/ckpt"}}]}
    run = run_job(spark, config, JobContext(environment="test", streaming=True))
    query = run.last.query
    deadline = time.time() + 60
    while time.time() < deadline and sum(p.numInputRows for p in query.recentProgress) < 50:
        time.sleep(0.1)
    query.stop()
    assert run.last.detail["outputMode"] == "append" and run.last.detail["drop"] == {}
    assert read_index(spark, f"{workdir}/t").count() >= 50
    import os

    assert os.path.isdir(f"{workdir}/ckpt/offsets")  # the checkpoint named in the options was used


def test_complete_readers_see_whole_results(spark, feed, workdir):
    folder, changes = feed
    sizes = [spark.read.parquet(f"{folder}/file-{i}").count() for i in range(3)]
    allowed = {0, sizes[0], sizes[0] + sizes[1], sum(sizes)}
    v = "complete_isolation"
    changes_per_index(_stream(spark, folder)).createOrReplaceTempView(v)
    result = load(spark, v, f"{workdir}/t", output_mode="Complete", context=STREAMING,
                  trigger={"processingTime": "200 milliseconds"})
    seen = set()
    deadline = time.time() + 120
    try:
        while time.time() < deadline:
            meta = store.read_meta(spark, f"{workdir}/t")
            if meta is not None and meta.committed_batch is not None:
                total = read_index(spark, f"{workdir}/t").agg(F.sum("n_rows")).first()[0] or 0
                assert total in allowed
                seen.add(total)
                if total == sum(sizes):
                    break
            time.sleep(0.05)
    finally:
        result.query.stop()
    assert sum(sizes) in seen


@pytest.mark.parametrize("mode", ["Append", "Update"])
def test_another_checkpoint_is_refused(spark, feed, workdir, mode):
    stream = _stream(spark, feed[0]) if mode == "Append" else change_counts(_stream(spark, feed[0]))
    _run(spark, stream, f"{workdir}/t", mode, key=["doc_key"])
    with pytest.raises(StageFailure, match="checkpoint"):
        _run(spark, stream, f"{workdir}/t", mode, key=["doc_key"], checkpoint_location=f"{workdir}/other")


def test_feed_may_be_a_folder_of_files(spark, feed, workdir):
    feed[1].repartition(4).write.parquet(f"{workdir}/doc_changes.parquet")
    assert _same(index_stream_load_job(spark, workdir), feed[1])
    assert stream_complete_job(spark, workdir).agg(F.sum("n_rows")).first()[0] == feed[1].count()


def test_update_stage_of_a_stage_list(spark, feed, workdir):
    folder, changes = feed
    change_counts(_stream(spark, folder)).createOrReplaceTempView("job_counts")
    stages = [
        {"type": "Load", "name": "first", "environments": ["test"], "inputView": "job_counts", "output": f"{workdir}/a",
         "outputMode": "Complete"},
        {"type": "Load", "name": "counts", "environments": ["test"], "inputView": "job_counts",
         "output": f"{workdir}/b", "outputMode": "Update"},
    ]
    with pytest.raises(ConfigErrors) as info:
        run_job(spark, {"stages": stages}, STREAMING)
    assert info.value.errors == [(1, "counts", "missing:params.keyColumns")]
    # One report holds the errors of all stages.
    faulty = [stages[0] | {"saveMode": "Upsert"}, stages[1]]
    with pytest.raises(ConfigErrors) as info:
        run_job(spark, {"stages": faulty}, STREAMING)
    assert info.value.errors == [(0, "first", "invalid:saveMode"), (1, "counts", "missing:params.keyColumns")]
    assert not store.exists(spark, f"{workdir}/a")
    # When a stage cannot start, the queries of the stages before it are stopped.
    with pytest.raises(StageFailure):
        run_job(spark, {"stages": [stages[0], stages[0] | {"inputView": "no_such_view"}]}, STREAMING)
    assert not [q for q in spark.streams.active if q.name == "first"]
    stages[1]["params"] = {"keyColumns": "doc_key"}
    query = run_job(spark, {"stages": stages[1:]}, STREAMING).last.query
    query.processAllAvailable()
    query.stop()
    assert _same(read_index(spark, f"{workdir}/b"), change_counts(changes))


def test_copies_are_dropped_across_batches_and_restarts(spark, feed, workdir):
    changes = feed[1].dropDuplicates(["change_id"]).persist()
    staged, target = f"{workdir}/arriving", f"{workdir}/t"
    changes.union(changes.where("change_id % 3 = 0")).coalesce(1).write.parquet(f"{staged}/file-0")  # copies in one batch
    changes.where("change_id % 5 = 0").write.parquet(f"{staged}/file-1")
    _run(spark, _stream(spark, staged), target, distinct_by=["change_id"])
    changes.where("change_id % 2 = 0").write.parquet(f"{staged}/file-2")
    _run(spark, _stream(spark, staged), target, distinct_by=["change_id"])
    assert _same(read_index(spark, target), changes)


def test_rows_written_are_reported_per_batch(spark, feed, workdir):
    folder, changes = feed
    appended = _run(spark, _stream(spark, folder), f"{workdir}/t")
    written = [b["numOutputRows"] for b in sink.rows_per_batch(appended.query) if b["numInputRows"]]
    assert len(written) == 3 and sum(written) == changes.count()
    updated = _run(spark, change_counts(_stream(spark, folder)), f"{workdir}/u", "Update", key=["doc_key"])
    written = sum(b["numOutputRows"] for b in sink.rows_per_batch(updated.query))
    assert written == read_index(spark, f"{workdir}/u", history=True).count()
