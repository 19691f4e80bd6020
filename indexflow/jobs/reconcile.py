"""Jobs reconciling the records with the copy read back from an index.

The expected side is the records as an index stores them: without the
reserved ``_index`` column and the unused ``spare`` column, with dates and
times as epoch milliseconds.  The actual side is the indexed copy.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from indexflow.context import new_work_dir
from indexflow.jobs.extracts import view_name
from indexflow.operators.load import load
from indexflow.operators.reconcile import (
    as_stored,
    except_all_rows,
    except_counts,
    fingerprint_diff as diff_rows,
    id_status,
    sampled_mismatch_rate,
)
from indexflow.operators.repair import repair_index
from indexflow.sources.files import read_table
from indexflow.sources.index import read_index

SAMPLE_ROWS = 200_000


def _sides(spark: SparkSession, tables: str) -> tuple[DataFrame, DataFrame]:
    return as_stored(read_table(spark, tables, "records")), read_table(spark, tables, "indexed_records")


def fingerprint_diff(spark: SparkSession, tables: str) -> DataFrame:
    """Distinct rows of either side with no identical row on the other: record id and side."""
    expected, actual = _sides(spark, tables)
    return diff_rows(expected, actual, "record_id")


def roundtrip_except(spark: SparkSession, tables: str) -> DataFrame:
    """Distinct differences in both directions, as two counts."""
    expected, actual = _sides(spark, tables)
    return except_counts(expected, actual, "record_id")


def roundtrip_except_all(spark: SparkSession, tables: str) -> DataFrame:
    """Rows whose number of copies differs between the sides, with the surplus."""
    expected, actual = _sides(spark, tables)
    return except_all_rows(expected, actual, "record_id")


def keyed_reconcile(spark: SparkSession, tables: str) -> DataFrame:
    """Every record id whose copy differs: missing, extra, changed or count_differs."""
    expected, actual = _sides(spark, tables)
    return id_status(expected, actual, "record_id").where(F.col("status").isNotNull())


def reconcile_summary_by_index(spark: SparkSession, tables: str) -> DataFrame:
    """Copy drift per source index name: ids, and how many are missing, changed or repeated unevenly.

    An id whose rows name several indexes counts once under each of them.
    """
    expected, actual = _sides(spark, tables)
    named = read_table(spark, tables, "records").select("record_id", F.col("_index").alias("index_name")).distinct()
    status = id_status(expected, actual, "record_id").where(F.col("n_source") > 0)
    return named.join(status, "record_id").groupBy("index_name").agg(
        F.count(F.lit(1)).alias("n_ids"),
        F.count(F.when(F.col("status") == "missing", 1)).alias("n_missing"),
        F.count(F.when(F.col("status") == "changed", 1)).alias("n_changed"),
        F.count(F.when(F.col("status") == "count_differs", 1)).alias("n_count_differs"),
    )


def sampled_reconcile_rate(spark: SparkSession, tables: str) -> DataFrame:
    """Share of source rows with no identical copy, estimated from a sample of at least 200,000 rows."""
    expected, actual = _sides(spark, tables)
    return sampled_mismatch_rate(expected, actual, SAMPLE_ROWS)


def index_repair_job(spark: SparkSession, tables: str) -> DataFrame:
    """The indexed copy repaired from the records: the index read back, and which documents the repair wrote."""
    target, copy, source = f"{new_work_dir(spark, 'index_repair_job')}/t", view_name("copy"), view_name("source")
    expected, actual = _sides(spark, tables)
    actual.createOrReplaceTempView(copy)
    expected.createOrReplaceTempView(source)
    load(spark, copy, target)
    repaired = repair_index(spark, source, target, "record_id").df.withColumn("repaired", F.lit(True))
    return read_index(spark, target).join(repaired, "record_id", "left").fillna(False, ["repaired"])


# The records as an index stores them, for comparisons written in SQL.
STORED_RECORDS_SQL = """
SELECT record_id, amount, clock, (day - DATE '1970-01-01')::BIGINT * 86400000 AS day, flag,
       list_transform(history, lambda x: floor(epoch_us(x) / 1000)::BIGINT) AS history,
       meta, note, qty, score, seq, floor(epoch_us(ts) / 1000)::BIGINT AS ts
FROM records
"""

ROUNDTRIP_EXCEPT_SQL = f"""
WITH e AS ({STORED_RECORDS_SQL}),
     a AS (SELECT record_id, amount, clock, day, flag, history, meta, note, qty, score, seq, ts FROM indexed_records)
SELECT (SELECT count(*) FROM (SELECT * FROM e EXCEPT SELECT * FROM a))::BIGINT AS expected_only,
       (SELECT count(*) FROM (SELECT * FROM a EXCEPT SELECT * FROM e))::BIGINT AS actual_only
"""

FINGERPRINT_DIFF_SQL = f"""
WITH e AS ({STORED_RECORDS_SQL}),
     a AS (SELECT record_id, amount, clock, day, flag, history, meta, note, qty, score, seq, ts FROM indexed_records)
SELECT record_id, 'expected_only' AS side FROM (SELECT * FROM e EXCEPT SELECT * FROM a)
UNION ALL
SELECT record_id, 'actual_only' AS side FROM (SELECT * FROM a EXCEPT SELECT * FROM e)
"""
