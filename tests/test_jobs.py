"""Ready-made jobs whose results are checked against the source tables directly."""

from pyspark.sql import functions as F

from indexflow.jobs import extracts, loads


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def _floored(records):
    def ms(c):
        return F.timestamp_millis(F.unix_millis(c))

    return records.drop("_index").withColumn("ts", ms("ts")).withColumn(
        "history", F.transform("history", lambda x: ms(x)))


def test_typed_json_round_trip(spark, tables):
    records = spark.read.parquet(f"{tables}/records.parquet")
    got = loads.typed_index_roundtrip_job(spark, tables)
    assert got.schema.simpleString() == records.drop("_index").schema.simpleString()
    assert _same(got, _floored(records))


def test_extract_metrics(spark, tables):
    row = extracts.extract_metrics(spark, tables).first()
    n = spark.read.parquet(f"{tables}/records.parquet").count()
    assert (row.input_files, row.output_columns, row.num_partitions, row.records) == (1, 14, 8, n)


def test_partition_promises(spark, tables):
    assert extracts.repartition_count(spark, tables).first().n_partitions == 16
    assert extracts.repartition_keys(spark, tables).where("n_partitions != 1").count() == 0
    assert extracts.repartition_count_keys(spark, tables).where("n_partitions != 1").count() == 0


def test_text_keys_round_trip(spark, tables):
    sheet = spark.read.parquet(f"{tables}/sheet_rows.parquet")
    got = loads.partitioned_text_key_roundtrip(spark, tables)
    assert got.columns == sheet.columns and _same(got, sheet)


def test_csv_round_trip_is_clean(spark, tables):
    row = loads.csv_index_roundtrip_job(spark, tables).first()
    assert row.index_rows == row.source_rows and row.expected_only == 0 and row.actual_only == 0


def test_json_index_keeps_wall_clock_times(spark, data_root, workdir):
    from indexflow import load, read_index

    events = spark.read.parquet(f"{data_root}/sf0.01/events.parquet")
    assert dict(events.dtypes)["ts"] == "timestamp_ntz"
    events.createOrReplaceTempView("ntz_events")
    load(spark, "ntz_events", f"{workdir}/t", format="json")
    back = read_index(spark, f"{workdir}/t")
    assert dict(back.dtypes)["ts"] == "timestamp_ntz"
    floored = events.withColumn("ts", F.date_trunc("millisecond", F.col("ts")).cast("timestamp_ntz"))
    assert _same(back, floored)


def test_the_summarised_index_is_written_in_equal_shares(spark, workdir):
    # Made-up records in one file: half have a true flag, half a false one, and a few have none.
    spark.range(0, 8000, numPartitions=1).select(
        F.col("id").alias("record_id"), F.when(F.col("id") % 50 != 0, F.col("id") % 2 == 0).alias("flag"),
        F.lit("x").alias("_index"), F.struct(F.concat(F.lit("i"), F.col("id") % 3).alias("_index")).alias("meta"),
        F.lit(1).cast("decimal(38,18)").alias("amount"), F.timestamp_seconds("id").alias("ts"),
    ).write.parquet(f"{workdir}/records.parquet")
    summary = extracts.extracted_view_summary(spark, workdir)
    assert {r.meta_index: (r.n_rows, r.n_ids) for r in summary.collect()} == {"i0": (2667,) * 2, "i1": (2667,) * 2, "i2": (2666,) * 2}
    task = F.regexp_extract(F.input_file_name(), r"part-(\d+)", 1)
    written = spark.read.parquet(*summary.inputFiles()).groupBy(task).count()
    shares = [n for _, n in written.collect()]
    assert len(shares) == 4 and sum(shares) == 8000 and max(shares) < 2200
