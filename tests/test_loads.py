"""Load and extract stages on small made-up tables, including odd rows."""

import datetime as dt
import os
import threading
from concurrent.futures import ThreadPoolExecutor
from urllib.parse import unquote

import pytest
from pyspark.sql import functions as F

from indexflow import JobContext, StageFailure, extract, load, read_index
from indexflow.sources import store

UTC = dt.timezone.utc
SCHEMA = "id int, _index string, key string, ts timestamp, day date, nested struct<_index:int, at:timestamp>"
# Made-up rows: a reserved column, odd partition keys ('007', '', padded, null), pre-1970 and
# sub-millisecond times, an all-null row and a repeated row.
ROWS = [
    (1, "a", "007", dt.datetime(1950, 1, 1, 0, 0, 0, 1500, tzinfo=UTC), dt.date(1950, 1, 1), (1, None)),
    (2, "b", " 12", dt.datetime(2026, 1, 1, 12, 0, 0, 999999, tzinfo=UTC), dt.date(2026, 1, 1), None),
    (3, None, None, None, None, None),
    (4, "A", "n/a", dt.datetime(1969, 12, 31, 23, 59, 59, 999500, tzinfo=UTC), None, (None, None)),
    (4, "A", "n/a", dt.datetime(1969, 12, 31, 23, 59, 59, 999500, tzinfo=UTC), None, (None, None)),
]


@pytest.fixture()
def view(spark):
    df = spark.createDataFrame(ROWS, SCHEMA)
    df.createOrReplaceTempView("odd_rows")
    return "odd_rows"


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def _files(df):
    """The files a frame reads, as local paths."""
    return ["/" + f.removeprefix("file:").lstrip("/") for f in df.inputFiles()]


def _without_reserved(spark, view):
    return spark.table(view).drop("_index")


def test_overwrite_default_and_readback(spark, view, workdir):
    result = load(spark, view, f"{workdir}/t")
    assert result.detail["drop"] == {"Unsupported": ["_index"]}
    assert result.detail["recordsWritten"] == 5 and result.detail["skipped"] is False
    back = read_index(spark, f"{workdir}/t")
    assert back.columns == ["id", "key", "ts", "day", "nested"]
    assert _rows(back) == _rows(_without_reserved(spark, view))


def test_partitioned_text_keys_keep_type_and_order(spark, view, workdir):
    load(spark, view, f"{workdir}/t", partition_by=["key"], num_partitions=3)
    back = read_index(spark, f"{workdir}/t")
    folders = {unquote(f).split("/")[-2] for f in _files(back)}
    assert {"key=007", "key= 12", "key=__HIVE_DEFAULT_PARTITION__"} <= folders
    assert back.columns == ["id", "key", "ts", "day", "nested"]
    assert _rows(back) == _rows(_without_reserved(spark, view))


def test_reserved_partition_key_fails(spark, view, workdir):
    with pytest.raises(StageFailure) as info:
        load(spark, view, f"{workdir}/t", partition_by=["_index"])
    assert info.value.detail["output"] == f"{workdir}/t"


def test_save_modes_on_missing_empty_and_filled(spark, view, workdir):
    empty = spark.table(view).where("false")
    empty.createOrReplaceTempView("no_rows")
    # ErrorIfExists and Ignore write a missing target.
    assert load(spark, view, f"{workdir}/e", save_mode="ErrorIfExists").detail["recordsWritten"] == 5
    assert load(spark, view, f"{workdir}/i", save_mode="Ignore").detail["skipped"] is False
    # An existing empty target counts as existing.
    load(spark, "no_rows", f"{workdir}/z")
    assert load(spark, view, f"{workdir}/z", save_mode="Ignore").detail["skipped"] is True
    assert read_index(spark, f"{workdir}/z").count() == 0
    with pytest.raises(StageFailure):
        load(spark, view, f"{workdir}/z", save_mode="ErrorIfExists")
    # Append keeps rows and repeats; Overwrite replaces them.
    load(spark, view, f"{workdir}/e", save_mode="Append")
    assert read_index(spark, f"{workdir}/e").count() == 10
    load(spark, "no_rows", f"{workdir}/e", save_mode="Overwrite")
    assert read_index(spark, f"{workdir}/e").count() == 0


def test_empty_partitioned_index_reads_back(spark, view, workdir):
    spark.table(view).where("false").createOrReplaceTempView("no_rows")
    result = load(spark, "no_rows", f"{workdir}/t", partition_by=["key"])
    assert result.detail["recordsWritten"] == 0
    back = read_index(spark, f"{workdir}/t")
    assert back.count() == 0 and back.columns == ["id", "key", "ts", "day", "nested"]


def test_append_schema_drift(spark, view, workdir):
    load(spark, view, f"{workdir}/t")
    spark.table(view).withColumn("extra", F.lit("x")).createOrReplaceTempView("wider")
    load(spark, "wider", f"{workdir}/t", save_mode="Append")
    back = read_index(spark, f"{workdir}/t")
    assert back.columns[-1] == "extra" and back.where("extra is null").count() == 5
    spark.table(view).withColumn("id", F.col("id").cast("string")).createOrReplaceTempView("retyped")
    with pytest.raises(StageFailure):
        load(spark, "retyped", f"{workdir}/t", save_mode="Append")
    assert read_index(spark, f"{workdir}/t").count() == 10


def test_json_index_stores_millis(spark, view, workdir):
    load(spark, view, f"{workdir}/t", format="json")
    raw = spark.read.text(_files(read_index(spark, f"{workdir}/t"))).collect()
    assert any('"ts":-631151999999' in r.value for r in raw)  # 1950-01-01 00:00:00.0015 floored
    back = read_index(spark, f"{workdir}/t")
    expected = _without_reserved(spark, view).select(
        "id", "key", F.timestamp_millis(F.unix_millis("ts")).alias("ts"), "day",
        F.when(F.col("nested").isNull(), None).otherwise(
            F.struct(F.col("nested._index").alias("_index"),
                     F.timestamp_millis(F.unix_millis("nested.at")).alias("at"))).alias("nested"))
    assert back.schema.simpleString() == _without_reserved(spark, view).schema.simpleString()
    assert _rows(back) == _rows(expected)


def test_self_overwrite_refused(spark, view, workdir):
    load(spark, view, f"{workdir}/t")
    extract(spark, f"{workdir}/t", "self_view")
    spark.table("self_view").where("id > 1").createOrReplaceTempView("self_filtered")
    with pytest.raises(StageFailure):
        load(spark, "self_filtered", f"{workdir}/t")
    assert read_index(spark, f"{workdir}/t").count() == 5


def test_missing_view_carries_detail(spark, workdir):
    with pytest.raises(StageFailure) as info:
        load(spark, "no_such_view_anywhere", f"{workdir}/t")
    assert info.value.detail["inputView"] == "no_such_view_anywhere"


def test_invalid_modes_and_partitions(spark, view, workdir):
    with pytest.raises(StageFailure):
        load(spark, view, f"{workdir}/t", save_mode="Upsert")
    with pytest.raises(StageFailure):
        load(spark, view, f"{workdir}/t", num_partitions=0)
    assert not os.path.exists(f"{workdir}/t")


def test_batch_view_in_streaming_job_is_an_error(spark, view, workdir):
    with pytest.raises(StageFailure):
        load(spark, view, f"{workdir}/t", context=JobContext(streaming=True))


def test_extract_views_and_metrics(spark, view, workdir):
    load(spark, view, f"{workdir}/t")
    r = extract(spark, f"{workdir}/t", "ext_v", num_partitions=3, persist=True)
    assert r.detail["records"] == 5 and r.detail["numPartitions"] == 3 and r.detail["outputColumns"] == 5
    assert spark.catalog.isCached("ext_v")
    r2 = extract(spark, f"{workdir}/t", "ext_v")
    assert "records" not in r2.detail
    with pytest.raises(StageFailure) as info:
        extract(spark, f"{workdir}/t", "ext_v", context=JobContext(immutable_views=True))
    assert info.value.detail["outputView"] == "ext_v"
    with pytest.raises(StageFailure):
        extract(spark, f"{workdir}/missing", "ext_missing")
    assert not spark.catalog.tableExists("ext_missing")
    # A persisted extract that cannot be published is not left in the cache.
    cached = spark.sparkContext._jsc.getPersistentRDDs().size()
    with pytest.raises(StageFailure):
        extract(spark, f"{workdir}/t", "ext_v", persist=True, partition_by=["id"], context=JobContext(immutable_views=True))
    assert spark.sparkContext._jsc.getPersistentRDDs().size() == cached


def test_streaming_extract_is_empty(spark, workdir):
    r = extract(spark, f"{workdir}/never_read", "stream_ext", context=JobContext(streaming=True),
                partition_by=["x"])
    assert r.df.columns == [] and r.df.count() == 0


def test_secret_options_masked(spark, view, workdir):
    # The credential value is made up for the test.
    r = load(spark, view, f"{workdir}/t", params={"compression": "gzip", "net.http.auth.pass": "made-up"})
    assert r.detail["params"] == {"compression": "gzip", "net.http.auth.pass": "***"}
    assert all(f.endswith(".gz.parquet") for f in _files(read_index(spark, f"{workdir}/t")))


def test_key_spread_splits_a_hot_key(spark, workdir):
    # Made-up rows: one key holds almost every row.
    df = spark.range(0, 4000, numPartitions=8).select(
        F.col("id"), F.when(F.col("id") % 1000 == 0, F.lit("cold")).otherwise(F.lit("hot")).alias("k"))
    df.createOrReplaceTempView("hot_rows")
    from indexflow.operators.distribute import distribute, partition_profile

    spread = partition_profile(distribute(spark.table("hot_rows"), 16, ["k"], key_spread=4), ["k"])
    assert 2 <= spread.where("k = 'hot'").first().n_partitions <= 4
    load(spark, "hot_rows", f"{workdir}/t", partition_by=["k"], num_partitions=16, key_spread=4)
    files = [f for f in _files(read_index(spark, f"{workdir}/t")) if "/k=hot/" in f]
    assert 2 <= len(files) <= 4
    assert _rows(read_index(spark, f"{workdir}/t")) == _rows(spark.table("hot_rows"))


def test_append_in_another_format_refused(spark, view, workdir):
    load(spark, view, f"{workdir}/t", format="json")
    with pytest.raises(StageFailure):
        load(spark, view, f"{workdir}/t", save_mode="Append", format="parquet")
    assert read_index(spark, f"{workdir}/t").count() == 5


@pytest.mark.parametrize("format", ["parquet", "json"])
def test_nested_and_small_types_round_trip(spark, workdir, format):
    # Made-up sensor messages.
    schema = ("raw binary, level tinyint, port smallint, gain float, labels map<string,string>, "
              "readings array<struct<at:timestamp, values:array<double>>>, span map<string,array<date>>")
    moment = dt.datetime(2024, 2, 29, 23, 59, 59, 123000, tzinfo=UTC)
    rows = [
        (bytearray(range(256)), -128, 32767, 0.1, {"b": "", "a": None}, [(moment, [1.5, None]), (None, []), None], {"x": [dt.date(1900, 1, 1), None]}),
        (bytearray(), 127, -32768, float("inf"), {}, [], {}),
        (None,) * 7,
    ]
    df = spark.createDataFrame(rows, schema)
    df.createOrReplaceTempView("messages")
    load(spark, "messages", f"{workdir}/t", format=format)
    back = read_index(spark, f"{workdir}/t")
    assert back.schema.simpleString() == df.schema.simpleString() and _rows(back) == _rows(df)


def test_failed_overwrite_changes_nothing(spark, view, workdir):
    target = f"{workdir}/t"
    load(spark, view, target)
    before = store.unused_folders(spark, target)
    broken = spark.range(0, 1000, numPartitions=8).select(F.when(F.col("id") < 990, F.col("id")).otherwise(F.raise_error(F.lit("made-up fault"))).cast("int").alias("id"))
    broken.createOrReplaceTempView("broken_rows")
    for mode in ("Overwrite", "Append"):
        with pytest.raises(StageFailure, match="made-up fault") as info:
            load(spark, "broken_rows", target, save_mode=mode)
        assert info.value.detail["output"] == target
    assert read_index(spark, target).count() == 5 and store.unused_folders(spark, target) == before == []
    # A first load that fails leaves no index behind.
    with pytest.raises(StageFailure):
        load(spark, "broken_rows", f"{workdir}/new")
    assert not store.exists(spark, f"{workdir}/new")
    assert load(spark, view, f"{workdir}/new", save_mode="ErrorIfExists").detail["recordsWritten"] == 5


def test_a_reader_keeps_its_snapshot(spark, view, workdir):
    load(spark, view, f"{workdir}/t")
    opened = read_index(spark, f"{workdir}/t")
    spark.range(3).createOrReplaceTempView("three_rows")
    load(spark, "three_rows", f"{workdir}/t")
    assert opened.count() == 5 and read_index(spark, f"{workdir}/t").columns == ["id"]
    [replaced] = store.unused_folders(spark, f"{workdir}/t")
    assert {os.path.dirname(f) for f in _files(opened)} == {replaced}


def test_loads_at_the_same_time_keep_each_other(spark, workdir):
    target, n = f"{workdir}/t", 6
    spark.range(10).createOrReplaceTempView("start_rows")
    load(spark, "start_rows", target)
    together = threading.Barrier(n)

    def append(i):
        spark.range(i * 100, i * 100 + 5).withColumn(f"extra{i}", F.lit(i)).createOrReplaceTempView(f"rows_{i}")
        together.wait()
        load(spark, f"rows_{i}", target, save_mode="Append")

    with ThreadPoolExecutor(n) as pool:
        list(pool.map(append, range(n)))
    back = read_index(spark, target)
    assert back.count() == 10 + 5 * n and set(back.columns) == {"id", *(f"extra{i}" for i in range(n))}
    assert all(back.where(f"extra{i} = {i}").count() == 5 for i in range(n))
    # Of several first loads that must not find an index, one wins.
    with ThreadPoolExecutor(n) as pool:
        done = list(pool.map(lambda _: load(spark, "start_rows", f"{workdir}/u", save_mode="Ignore").detail["skipped"], range(n)))
    assert done.count(False) == 1 and read_index(spark, f"{workdir}/u").count() == 10


def test_append_to_files_written_by_something_else(spark, workdir):
    spark.range(4).withColumn("key", F.lit("a")).write.partitionBy("key").parquet(f"{workdir}/t")
    spark.range(4, 6).withColumn("key", F.lit("b")).createOrReplaceTempView("more_rows")
    load(spark, "more_rows", f"{workdir}/t", save_mode="Append", partition_by=["key"])
    assert _rows(read_index(spark, f"{workdir}/t").select("id", "key")) == [(i, "a" if i < 4 else "b") for i in range(6)]


def test_no_overwrite_of_what_a_cached_view_or_a_subquery_reads(spark, view, workdir):
    load(spark, view, f"{workdir}/t")
    read_index(spark, f"{workdir}/t").persist().createOrReplaceTempView("own_rows")
    spark.sql("SELECT 1 AS id, (SELECT max(id) FROM own_rows) AS top").createOrReplaceTempView("own_top")
    for source in ("own_rows", "own_top"):
        with pytest.raises(StageFailure, match="reads from it"):
            load(spark, source, f"{workdir}/t")
    spark.catalog.clearCache()
    assert read_index(spark, f"{workdir}/t").count() == 5


def test_appends_that_would_hide_rows_are_refused(spark, view, workdir):
    load(spark, view, f"{workdir}/t")
    with pytest.raises(StageFailure, match="partitionBy"):
        load(spark, view, f"{workdir}/t", save_mode="Append", partition_by=["key"])
    spark.table(view).withColumnRenamed("key", "KEY").createOrReplaceTempView("other_case")
    with pytest.raises(StageFailure, match="only in case"):
        load(spark, "other_case", f"{workdir}/t", save_mode="Append")
    assert read_index(spark, f"{workdir}/t").count() == 5


def test_damaged_json_is_an_error(spark, view, workdir):
    load(spark, view, f"{workdir}/t", format="json")
    [folder] = {os.path.dirname(f) for f in _files(read_index(spark, f"{workdir}/t"))}
    with open(f"{folder}/part-damaged.json", "w") as f:
        f.write('{"id": 1, "key"')  # a made-up document cut off in the middle
    with pytest.raises(Exception, match="(?i)malformed"):
        read_index(spark, f"{workdir}/t", format="json").collect()


def test_stream_view_in_batch_job_is_an_error(spark, workdir):
    spark.readStream.format("rate").load().createOrReplaceTempView("rate_view_for_batch")
    with pytest.raises(StageFailure) as info:
        load(spark, "rate_view_for_batch", f"{workdir}/t")
    assert "streaming view" in str(info.value) and not os.path.exists(f"{workdir}/t")


def test_only_hot_keys_are_spread(spark, workdir):
    # Made-up rows: one key holds 90% of them, nine small keys share the rest, one key is null.
    df = spark.range(0, 5000, numPartitions=8).select(
        F.col("id"),
        F.when(F.col("id") % 10 != 0, F.lit("hot")).when(F.col("id") % 100 == 0, F.lit(None))
        .otherwise(F.concat(F.lit("k"), (F.col("id") % 9).cast("string"))).alias("k"))
    from indexflow.operators.distribute import distribute, hot_keys, partition_profile

    assert hot_keys(df, ["k"], 0.5) == [("hot",)]
    profile = {r.k: r.n_partitions for r in partition_profile(
        distribute(df, 32, ["k"], key_spread=8, hot_key_share=0.5), ["k"]).collect()}
    assert profile["hot"] > 1 and all(n == 1 for k, n in profile.items() if k != "hot")


def test_odd_column_names_round_trip(spark, workdir):
    # Made-up column names with a space, a dot and a back-tick.
    df = spark.createDataFrame([(1, dt.date(2020, 1, 2), "x")], "`my id` int, `day.of` date, `we``ird` string")
    df.createOrReplaceTempView("odd_names")
    for fmt in ("parquet", "json"):
        load(spark, "odd_names", f"{workdir}/{fmt}", format=fmt)
        back = read_index(spark, f"{workdir}/{fmt}")
        assert back.columns == df.columns and _rows(back) == _rows(df)


def test_key_names_resolve_like_spark(spark, view, workdir):
    load(spark, view, f"{workdir}/t", partition_by=["KEY"], num_partitions=2)
    assert any("/key=" in f for f in _files(read_index(spark, f"{workdir}/t")))
    assert read_index(spark, f"{workdir}/t").columns == ["id", "key", "ts", "day", "nested"]
    with pytest.raises(StageFailure):
        load(spark, view, f"{workdir}/u", partition_by=["no_such_key"])


def test_empty_and_null_text_keys_stay_apart(spark, workdir):
    # Made-up keys; control characters are rare in real ones but must survive too.
    keys = ["", None, "a", " ", "\x01", "\x01\x01", "b\x01", "a"]
    spark.createDataFrame(list(enumerate(keys)), "id int, key string").createOrReplaceTempView("odd_keys")
    for format in ("parquet", "json"):
        target = f"{workdir}/{format}"
        load(spark, "odd_keys", target, format=format, partition_by=["key"])
        load(spark, "odd_keys", target, format=format, save_mode="Append")
        back = read_index(spark, target, format)
        assert sorted((r.id, r.key) for r in back.collect()) == sorted(list(enumerate(keys)) * 2)
        assert [r.id for r in back.where("key = ''").distinct().collect()] == [0]


def test_partition_counts_are_true(spark, workdir):
    spark.range(0, 800, numPartitions=8).where("id < 10").createOrReplaceTempView("few_rows")
    assert load(spark, "few_rows", f"{workdir}/t").detail["numPartitions"] == 8
    assert load(spark, "few_rows", f"{workdir}/u", num_partitions=5).detail["numPartitions"] == 5
    spark.range(0, 800).withColumn("n", F.lit(1)).repartition(8).where("id < 10").createOrReplaceTempView("shuffled_rows")
    assert load(spark, "shuffled_rows", f"{workdir}/v").detail["numPartitions"] == 8
    written = load(spark, "shuffled_rows", f"{workdir}/w", partition_by=["id"]).detail["numPartitions"]
    assert 1 <= written <= 8
    planned = int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert extract(spark, f"{workdir}/t", partition_by=["id"]).detail["numPartitions"] == planned
    kept = extract(spark, f"{workdir}/t", "kept_rows", persist=True)
    assert kept.detail["records"] == 10
    assert kept.detail["numPartitions"] == spark.table("kept_rows").rdd.getNumPartitions()
    kept.df.unpersist()


def test_a_large_key_is_written_by_several_tasks(spark, workdir):
    rows = spark.range(0, 400_000, numPartitions=8).select(
        "id", F.sha2(F.col("id").cast("string"), 256).alias("payload"), F.when(F.col("id") % 100 == 0, "rare").otherwise("hot").alias("key"))
    rows.createOrReplaceTempView("hot_rows")
    setting = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "4m")
    try:
        load(spark, "hot_rows", f"{workdir}/t", partition_by=["key"])
    finally:
        spark.conf.set(setting, before)
    assert sum("/key=hot/" in f for f in _files(read_index(spark, f"{workdir}/t"))) > 1
    assert read_index(spark, f"{workdir}/t").count() == 400_000


def test_key_values_spread_evenly(spark, workdir):
    # Made-up rows: two values of a flag hold nearly all of them, and one input partition holds everything.
    rows = spark.range(0, 8000, numPartitions=1).select(
        "id", F.when(F.col("id") % 50 != 0, F.col("id") % 2 == 0).alias("flag"),
        F.create_map(F.lit("k"), "id").alias("map"), F.parse_json(F.col("id").cast("string")).alias("value"))
    from indexflow.operators.distribute import distribute

    dealt = distribute(rows, 4, ["flag"], key_spread=4)
    sizes = dealt.groupBy(F.spark_partition_id()).count().select("count").collect()
    assert len(sizes) == 4 and max(n for n, in sizes) < 2200
    rows.select("id", "flag").createOrReplaceTempView("flagged_rows")
    load(spark, "flagged_rows", f"{workdir}/t")
    kept = extract(spark, f"{workdir}/t", num_partitions=4, partition_by=["flag"], key_spread=4, persist=True)
    sizes = kept.df.groupBy(F.spark_partition_id()).count().select("count").collect()
    assert kept.detail["numPartitions"] == 4 and kept.detail["records"] == 8000 and max(n for n, in sizes) < 2200
    kept.df.unpersist()


def test_tasks_of_a_spread_load_write_equal_shares(spark, workdir):
    # Made-up rows: a flag that is true, false or, rarely, null.
    spark.range(0, 8000, numPartitions=8).select(
        "id", F.when(F.col("id") % 50 != 0, F.col("id") % 2 == 0).alias("flag")).createOrReplaceTempView("flagged_rows")
    load(spark, "flagged_rows", f"{workdir}/t", partition_by=["flag"], num_partitions=4, key_spread=4)
    task = F.regexp_extract(F.input_file_name(), r"part-(\d+)", 1)
    shares = [n for n, in read_index(spark, f"{workdir}/t").groupBy(task).count().select("count").collect()]
    assert len(shares) == 4 and sum(shares) == 8000 and max(shares) < 2200
