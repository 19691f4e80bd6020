"""Jobs around the load stage: save modes, guards, layouts and round trips.

Every job loads into a fresh folder under the shared work root and returns
the index as it reads back, so the result shows what the load really left
behind.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from threading import Barrier

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from indexflow.context import JobContext, StageFailure, new_work_dir
from indexflow.functions.numbers import typed_rows
from indexflow.jobs.extracts import table_index, view_name
from indexflow.operators.load import load
from indexflow.operators.reconcile import except_counts
from indexflow.plans.job import run_job
from indexflow.sources import store
from indexflow.sources.files import read_csv, read_table, write_csv
from indexflow.sources.index import extract, read_index

HOT_INDEX = "ledger-entries-v2"
MISSING_INDEX = "no-such-index"
SHEET_MEASURES = ("height_low_cm", "height_high_cm", "weight_low_g", "weight_high_g")


def _view(df: DataFrame, prefix: str) -> str:
    name = view_name(prefix)
    df.createOrReplaceTempView(name)
    return name


def _extracted(spark: SparkSession, tables: str, table: str) -> str:
    """Extract a source table into a fresh view and return the view name."""
    v = view_name(table)
    extract(spark, table_index(tables, table), v)
    return v


def _routed_to(spark: SparkSession, view: str, index_name: str, negate: bool = False) -> str:
    """A view of the rows whose ``_index`` is exactly ``index_name`` (or all other rows, null included)."""
    match = F.col("_index").eqNullSafe(F.lit(index_name))
    return _view(spark.table(view).where(~match if negate else match), "routed")


def _check(condition: bool, message: str) -> None:
    """Raise when a promise of a stage did not hold."""
    if not condition:
        raise RuntimeError(message)


def _expect_failure(action, what: str) -> StageFailure:
    try:
        action()
    except StageFailure as failure:
        return failure
    raise RuntimeError(f"{what} was expected to fail")


def load_overwrite(spark: SparkSession, tables: str) -> DataFrame:
    """An index holding the indexed copy is overwritten with the records: only records remain."""
    target = f"{new_work_dir(spark, 'load_overwrite')}/t"
    load(spark, _extracted(spark, tables, "indexed_records"), target)
    load(spark, _extracted(spark, tables, "records"), target, save_mode="Overwrite")
    return read_index(spark, target)


def load_append(spark: SparkSession, tables: str) -> DataFrame:
    """Hot rows, then all other rows, then the hot rows again appended: nothing merged or removed."""
    target = f"{new_work_dir(spark, 'load_append')}/t"
    records = _extracted(spark, tables, "records")
    hot = _routed_to(spark, records, HOT_INDEX)
    rest = _routed_to(spark, records, HOT_INDEX, negate=True)
    load(spark, hot, target)
    load(spark, rest, target, save_mode="Append")
    load(spark, hot, target, save_mode="Append")
    return read_index(spark, target)


def load_error_if_exists(spark: SparkSession, tables: str) -> DataFrame:
    """ErrorIfExists writes a missing index, then fails with the stage detail and leaves it as it was."""
    target = f"{new_work_dir(spark, 'load_error_if_exists')}/t"
    records = _extracted(spark, tables, "records")
    load(spark, _routed_to(spark, records, HOT_INDEX), target, save_mode="ErrorIfExists")
    failure = _expect_failure(
        lambda: load(spark, records, target, save_mode="ErrorIfExists"), "a second ErrorIfExists load"
    )
    _check(failure.detail.get("output") == target, "the failure does not carry the stage detail")
    return read_index(spark, target)


def load_ignore(spark: SparkSession, tables: str) -> DataFrame:
    """Ignore writes a missing index, then skips silently and records the skip."""
    target = f"{new_work_dir(spark, 'load_ignore')}/t"
    records = _extracted(spark, tables, "records")
    first = load(spark, _routed_to(spark, records, HOT_INDEX), target, save_mode="Ignore")
    second = load(spark, records, target, save_mode="Ignore")
    _check(first.detail["skipped"] is False and second.detail["skipped"] is True, "Ignore did not record the skip")
    return read_index(spark, target)


def view_scan(spark: SparkSession, tables: str) -> DataFrame:
    """A filtered view loaded by its name."""
    target = f"{new_work_dir(spark, 'view_scan')}/t"
    hot_rows = _routed_to(spark, _extracted(spark, tables, "records"), HOT_INDEX)
    load(spark, hot_rows, target)
    return read_index(spark, target)


def drop_reserved_column(spark: SparkSession, tables: str) -> DataFrame:
    """The columns a load of the records writes, in order: ``_index`` dropped and reported."""
    target = f"{new_work_dir(spark, 'drop_reserved_column')}/t"
    result = load(spark, _extracted(spark, tables, "records"), target)
    _check(result.detail["drop"] == {"Unsupported": ["_index"]}, "the dropped column was not recorded")
    columns = read_index(spark, target).columns
    _check(columns == result.df.columns, "the index does not hold the written columns")
    rows = [(name, pos + 1) for pos, name in enumerate(columns)]
    return spark.createDataFrame(rows, "column_name string, ordinal int")


def load_metrics(spark: SparkSession, tables: str) -> DataFrame:
    """The detail of a load into 6 partitions: partitions, rows written, dropped columns, skipped."""
    target = f"{new_work_dir(spark, 'load_metrics')}/t"
    d = load(spark, _extracted(spark, tables, "records"), target, num_partitions=6).detail
    return spark.createDataFrame(
        [(d["numPartitions"], d["recordsWritten"], d["drop"].get("Unsupported", []), d["skipped"])],
        "num_partitions int, records_written bigint, dropped array<string>, skipped boolean",
    )


def overwrite_self_guard(spark: SparkSession, tables: str) -> DataFrame:
    """Overwriting an index with a view that reads from it is refused; the index is intact."""
    target = f"{new_work_dir(spark, 'overwrite_self_guard')}/t"
    load(spark, _extracted(spark, tables, "indexed_records"), target)
    back = view_name("self")
    extract(spark, target, back)
    reshaped = _view(spark.table(back).where(F.col("record_id").isNotNull()), "self_filtered")
    _expect_failure(lambda: load(spark, reshaped, target, save_mode="Overwrite"), "a self-overwrite")
    return read_index(spark, target)


def append_schema_guard(spark: SparkSession, tables: str) -> DataFrame:
    """An append adding a column is accepted; one changing a column's type is refused."""
    target = f"{new_work_dir(spark, 'append_schema_guard')}/t"
    copy = _extracted(spark, tables, "indexed_records")
    load(spark, copy, target)
    added = _view(spark.table(copy).withColumn("origin", F.lit("replay")), "with_origin")
    load(spark, added, target, save_mode="Append")
    retyped = _view(spark.table(copy).withColumn("ts", F.timestamp_millis("ts")), "retyped")
    _expect_failure(lambda: load(spark, retyped, target, save_mode="Append"), "a type-changing append")
    return read_index(spark, target)


def index_batch_load_job(spark: SparkSession, tables: str) -> DataFrame:
    """The records loaded in batch with the default save mode, read back."""
    target = f"{new_work_dir(spark, 'index_batch_load_job')}/t"
    result = load(spark, _extracted(spark, tables, "records"), target)
    _check(result.detail["drop"] == {"Unsupported": ["_index"]}, "the dropped column was not recorded")
    return read_index(spark, target)


def index_partitioned_load_job(spark: SparkSession, tables: str) -> DataFrame:
    """The records loaded partitioned by ``flag`` into 8 partitions, read back with their own schema."""
    target = f"{new_work_dir(spark, 'index_partitioned_load_job')}/t"
    load(spark, _extracted(spark, tables, "records"), target, partition_by=["flag"], num_partitions=8)
    return read_index(spark, target)


def index_partition_layout(spark: SparkSession, tables: str) -> DataFrame:
    """After a partitioned load of the records by ``flag``: per key folder, its files and rows.

    Reads the names of the written files, so it
    shows the layout the load really left: one folder per key value, null
    included.
    """
    target = f"{new_work_dir(spark, 'index_partition_layout')}/t"
    load(spark, _extracted(spark, tables, "records"), target, partition_by=["flag"])
    file = F.input_file_name()
    folder = F.regexp_extract(file, r"/(flag=[^/]*)/[^/]*$", 1)
    return read_index(spark, target).select(folder.alias("folder"), file.alias("file")).groupBy("folder").agg(
        F.count_distinct("file").alias("n_files"), F.count(F.lit(1)).alias("n_rows")
    )


def stage_partition_counts(spark: SparkSession, tables: str) -> DataFrame:
    """The partitions and rows that loads and persisted extracts report, for each way of asking for partitions."""
    work = new_work_dir(spark, "stage_partition_counts")
    source = _view(read_table(spark, tables, "records").repartition(8).where(F.col("qty").isNotNull()), "spread")
    asked = {"": {}, "_count": {"num_partitions": 4}, "_count_keys": {"num_partitions": 4, "partition_by": ["flag"], "key_spread": 4}}
    rows = []
    for name, arguments in asked.items():
        detail = load(spark, source, f"{work}/load{name}", **arguments).detail
        rows.append((f"load{name}", detail["numPartitions"], detail["recordsWritten"]))
        if arguments:
            extracted = extract(spark, f"{work}/load", persist=True, **arguments)
            rows.append((f"extract{name}", extracted.detail["numPartitions"], extracted.detail["records"]))
            extracted.df.unpersist()
    return spark.createDataFrame(rows, "run string, num_partitions int, records bigint")


def index_parallel_append_job(spark: SparkSession, tables: str) -> DataFrame:
    """Two loads that append to one index at the same time, each with a column of its own: all rows and columns are there."""
    target = f"{new_work_dir(spark, 'index_parallel_append_job')}/t"
    records, common = read_table(spark, tables, "records"), ["record_id", "flag", "day"]
    load(spark, _view(records.where("flag is null").select(common), "unflagged"), target)
    views = [_view(records.where("flag").select(*common, "amount"), "flagged"),
             _view(records.where("not flag").select(*common, "note"), "cleared")]
    together = Barrier(len(views))

    def append(view: str) -> None:
        together.wait()
        load(spark, view, target, save_mode="Append")

    with ThreadPoolExecutor(len(views)) as pool:
        list(pool.map(append, views))
    return read_index(spark, target).select(*common, "amount", "note")


def empty_view_load(spark: SparkSession, tables: str) -> DataFrame:
    """A view with no rows loaded with and without keys: both indexes read back empty, with their schema."""
    work = new_work_dir(spark, "empty_view_load")
    empty = _routed_to(spark, _extracted(spark, tables, "records"), MISSING_INDEX)
    plain = load(spark, empty, f"{work}/a")
    keyed = load(spark, empty, f"{work}/b", partition_by=["flag"])
    _check(plain.detail["recordsWritten"] == 0 and keyed.detail["recordsWritten"] == 0, "rows were written")
    _check(read_index(spark, f"{work}/b").columns == read_index(spark, f"{work}/a").columns,
           "the keyed empty index does not read back with the same columns")
    return read_index(spark, f"{work}/a")


def partitioned_text_key_roundtrip(spark: SparkSession, tables: str) -> DataFrame:
    """The sheet loaded partitioned by a text column; keys come back exactly as written."""
    target = f"{new_work_dir(spark, 'partitioned_text_key_roundtrip')}/t"
    # A count keeps adaptive execution from joining the many small keys into one task that writes every folder.
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    load(spark, _extracted(spark, tables, "sheet_rows"), target, partition_by=["weight_low_g"], num_partitions=tasks)
    return read_index(spark, target)


def csv_index_roundtrip_job(spark: SparkSession, tables: str) -> DataFrame:
    """Sheet → CSV with header → text columns → index → persisted extract, reconciled both ways."""
    work = new_work_dir(spark, "csv_index_roundtrip_job")
    sheet = read_table(spark, tables, "sheet_rows")
    write_csv(sheet, f"{work}/sheet_csv")
    from_csv = _view(read_csv(spark, f"{work}/sheet_csv"), "sheet_csv")
    load(spark, from_csv, f"{work}/index", save_mode="Overwrite")
    back = view_name("sheet_back")
    extracted = extract(spark, f"{work}/index", back, persist=True)
    index_rows = extracted.detail["records"]
    extracted.df.unpersist()  # its rows are counted; the comparison reads the index
    source_rows = sheet.count()
    diff = except_counts(sheet, spark.table(back), "Variety")
    return diff.select(
        F.lit(source_rows).cast("bigint").alias("source_rows"),
        F.lit(index_rows).cast("bigint").alias("index_rows"),
        F.col("expected_only").cast("bigint").alias("expected_only"),
        F.col("actual_only").cast("bigint").alias("actual_only"),
    )


def sheet_typed_load_job(spark: SparkSession, tables: str) -> DataFrame:
    """The sheet with its measures as exact decimals: good rows in an index, rows with errors in a quarantine, both read back."""
    work = new_work_dir(spark, "sheet_typed_load_job")
    typed = typed_rows(read_table(spark, tables, "sheet_rows"), SHEET_MEASURES)
    for name, rows in (("index", typed.where(F.size("errors") == 0)), ("quarantine", typed.where(F.size("errors") > 0))):
        load(spark, _view(rows, name), f"{work}/{name}")
    return read_index(spark, f"{work}/index").unionByName(read_index(spark, f"{work}/quarantine"))


def typed_index_roundtrip_job(spark: SparkSession, tables: str) -> DataFrame:
    """The records through a JSON document index with epoch-millisecond times, extracted with their types."""
    target = f"{new_work_dir(spark, 'typed_index_roundtrip_job')}/t"
    load(spark, _extracted(spark, tables, "records"), target, format="json")
    return read_index(spark, target)


def index_reindex_job(spark: SparkSession, tables: str) -> DataFrame:
    """The indexed copy re-indexed by ``record_id`` into 16 partitions under ErrorIfExists."""
    target = f"{new_work_dir(spark, 'index_reindex_job')}/t"
    source = table_index(tables, "indexed_records")
    v = view_name("reindex")
    extract(spark, source, v, num_partitions=16, partition_by=["record_id"])
    load(spark, v, target, save_mode="ErrorIfExists")
    _expect_failure(lambda: load(spark, v, target, save_mode="ErrorIfExists"), "re-indexing into an existing target")
    return read_index(spark, target)


def configured_job_run(spark: SparkSession, tables: str) -> DataFrame:
    """A declarative extract → load → extract → load job; a production-only stage is skipped."""
    work = new_work_dir(spark, "configured_job_run")
    src, back = view_name("src"), view_name("back")
    config = {
        "stages": [
            {"type": "Extract", "name": "read records", "environments": ["production", "test"],
             "input": table_index(tables, "records"), "outputView": src},
            {"type": "Load", "name": "write t1", "environments": ["production", "test"],
             "inputView": src, "output": f"{work}/t1"},
            {"type": "Extract", "name": "read t1", "environments": ["test"],
             "input": f"{work}/t1", "outputView": back, "persist": True},
            {"type": "Load", "name": "write t2", "environments": ["test"], "inputView": back,
             "output": f"{work}/t2", "partitionBy": ["flag"], "numPartitions": 4},
            {"type": "Load", "name": "write t3", "environments": ["production"],
             "inputView": src, "output": f"{work}/t3"},
        ]
    }
    run = run_job(spark, config, JobContext(environment="test"))
    _check(run.skipped == [4] and not store.exists(spark, f"{work}/t3"), "a production-only stage ran")
    for _, result in run.results:
        result.df.unpersist()
    return read_index(spark, f"{work}/t2")


STAGE_PARTITION_COUNTS_SQL = """
SELECT run, n::INTEGER AS num_partitions, (SELECT count(qty) FROM records) AS records
FROM (VALUES ('load', 8), ('load_count', 4), ('load_count_keys', 4), ('extract_count', 4), ('extract_count_keys', 4)) t(run, n)
"""
PARALLEL_APPEND_SQL = """
SELECT record_id, flag, day, CASE WHEN flag THEN amount END AS amount, CASE WHEN NOT flag THEN note END AS note FROM records
"""
RECORDS_WITHOUT_RESERVED_SQL = (
    "SELECT record_id, flag, day, amount, score, qty, seq, note, clock, ts, spare, meta, history FROM records"
)
HOT_RECORDS_SQL = RECORDS_WITHOUT_RESERVED_SQL + " WHERE \"_index\" = 'ledger-entries-v2'"
LOAD_APPEND_SQL = (
    RECORDS_WITHOUT_RESERVED_SQL
    + " WHERE \"_index\" IS DISTINCT FROM 'ledger-entries-v2' UNION ALL "
    + HOT_RECORDS_SQL
    + " UNION ALL "
    + HOT_RECORDS_SQL
)
EMPTY_RECORDS_SQL = RECORDS_WITHOUT_RESERVED_SQL + " WHERE \"_index\" = 'no-such-index'"
LOAD_METRICS_SQL = (
    "SELECT 6 AS num_partitions, count(*)::BIGINT AS records_written, ['_index'] AS dropped, false AS skipped "
    "FROM records"
)
DROP_RESERVED_COLUMN_SQL = """
SELECT column_name, ordinal::INTEGER AS ordinal FROM (VALUES
  ('record_id', 1), ('flag', 2), ('day', 3), ('amount', 4), ('score', 5), ('qty', 6), ('seq', 7),
  ('note', 8), ('clock', 9), ('ts', 10), ('spare', 11), ('meta', 12), ('history', 13)) t(column_name, ordinal)
"""
INDEXED_RECORDS_SQL = "SELECT * FROM indexed_records"
APPEND_SCHEMA_GUARD_SQL = (
    "SELECT *, NULL::VARCHAR AS origin FROM indexed_records UNION ALL SELECT *, 'replay' AS origin FROM indexed_records"
)
SHEET_ROWS_SQL = "SELECT * FROM sheet_rows"
CSV_ROUNDTRIP_SQL = """
SELECT count(*)::BIGINT AS source_rows, count(*)::BIGINT AS index_rows,
       0::BIGINT AS expected_only, 0::BIGINT AS actual_only FROM sheet_rows
"""
