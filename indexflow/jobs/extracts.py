"""Jobs around the extract stage: views, distribution, caching and metrics.

The source tables are read as indexes in place (a Parquet location is an
index); jobs that need a written index load one into a fresh work folder
under the shared work root.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from indexflow.context import JobContext, StageFailure, new_work_dir
from indexflow.operators.distribute import partition_profile, partition_totals
from indexflow.operators.load import load
from indexflow.operators.profile import nested_summary
from indexflow.sources.index import extract

CATALOG_GZIP_FILTER = "*.gz.parquet"


def table_index(tables: str, name: str) -> str:
    """The location of a source table, read as a Parquet index."""
    return f"{tables.rstrip('/')}/{name}.parquet"


def view_name(prefix: str) -> str:
    return f"{prefix}_{uuid.uuid4().hex[:10]}"


def view_replace(spark: SparkSession, tables: str) -> DataFrame:
    """Extracting the catalog into a view name already holding the records replaces it."""
    v = view_name("v")
    ctx = JobContext(immutable_views=False)
    extract(spark, table_index(tables, "records"), v, context=ctx)
    extract(spark, table_index(tables, "doc_indexes"), v, context=ctx)
    return spark.table(v)


def view_immutable(spark: SparkSession, tables: str) -> DataFrame:
    """With immutable views, extracting into a taken name fails and leaves the view as it was."""
    v = view_name("v")
    ctx = JobContext(immutable_views=True)
    extract(spark, table_index(tables, "doc_indexes"), v, context=ctx)
    try:
        extract(spark, table_index(tables, "records"), v, context=ctx)
    except StageFailure as failure:
        if failure.detail.get("outputView") != v:
            raise
    else:
        raise RuntimeError(f"view {v} was replaced although views are immutable")
    return spark.table(v)


def repartition_count(spark: SparkSession, tables: str) -> DataFrame:
    """Records extracted round-robin into 16 partitions: partition count and rows."""
    result = extract(spark, table_index(tables, "records"), num_partitions=16)
    return partition_totals(result.df).select(
        F.col("n_partitions").cast("bigint").alias("n_partitions"), F.col("n_rows").cast("bigint").alias("n_rows")
    )


def repartition_keys(spark: SparkSession, tables: str) -> DataFrame:
    """Records extracted by ``_index`` keys: per key, rows and the partitions holding them (always 1)."""
    result = extract(spark, table_index(tables, "records"), partition_by=["_index"])
    return partition_profile(result.df, ["_index"])


def repartition_count_keys(spark: SparkSession, tables: str) -> DataFrame:
    """The change feed hashed by ``doc_key`` into exactly 8 partitions: per key, rows and partitions."""
    result = extract(spark, table_index(tables, "doc_changes"), num_partitions=8, partition_by=["doc_key"])
    return partition_profile(result.df, ["doc_key"])


def persist_count(spark: SparkSession, tables: str) -> DataFrame:
    """Extract with persist: the row count recorded at extract time and whether the view is cached."""
    v = view_name("persisted")
    result = extract(spark, table_index(tables, "records"), v, num_partitions=8, persist=True)
    cached = spark.catalog.isCached(v) and result.df.storageLevel.useDisk
    # The figures are taken; release the cache rather than pin a whole index in the session.
    result.df.unpersist()
    return spark.createDataFrame([(result.detail["records"], bool(cached))], "records bigint, cached boolean")


def extract_metrics(spark: SparkSession, tables: str) -> DataFrame:
    """The metrics of a persisted extract into 8 partitions."""
    result = extract(spark, table_index(tables, "records"), view_name("described"), num_partitions=8, persist=True)
    d = result.detail
    result.df.unpersist()
    return spark.createDataFrame(
        [(d["inputFiles"], d["outputColumns"], d["numPartitions"], d.get("records"))],
        "input_files bigint, output_columns bigint, num_partitions bigint, records bigint",
    )


def index_extract_job(spark: SparkSession, tables: str) -> DataFrame:
    """The records index extracted whole into a view, as the view returns it."""
    v = view_name("records")
    extract(spark, table_index(tables, "records"), v)
    return spark.table(v)


def extracted_view_summary(spark: SparkSession, tables: str) -> DataFrame:
    """Records loaded into an index and extracted again, summarised by ``meta._index``."""
    work = new_work_dir(spark, "extracted_view_summary")
    source = view_name("records_src")
    extract(spark, table_index(tables, "records"), source)
    load(spark, source, f"{work}/records", partition_by=["flag"], num_partitions=4, key_spread=4)
    back = view_name("records_back")
    extract(spark, f"{work}/records", back)
    return nested_summary(spark.table(back))


def connector_options(spark: SparkSession, tables: str) -> DataFrame:
    """The catalog written with ``compression=gzip`` and read back through a gzip-only file filter."""
    work = new_work_dir(spark, "connector_options")
    source = view_name("catalog")
    extract(spark, table_index(tables, "doc_indexes"), source)
    # The second option is a made-up credential: it is forwarded but shows up masked in the detail.
    options = {"compression": "gzip", "net.http.auth.pass": "made-up-placeholder"}
    written = load(spark, source, f"{work}/catalog", params=options)
    if written.detail["params"]["net.http.auth.pass"] != "***":
        raise RuntimeError("a secret-like option was not masked in the stage detail")
    back = extract(spark, f"{work}/catalog", params={"pathGlobFilter": CATALOG_GZIP_FILTER})
    return back.df


NESTED_SUMMARY_SQL = """
SELECT meta._index AS meta_index, count(*) AS n_rows, count(DISTINCT record_id) AS n_ids,
       sum(amount)::DECIMAL(38,18) AS amount_total, max(ts) AS last_ts
FROM records GROUP BY meta._index
"""

REPARTITION_KEYS_SQL = 'SELECT "_index", count(*) AS n_rows, 1::BIGINT AS n_partitions FROM records GROUP BY "_index"'

REPARTITION_COUNT_KEYS_SQL = (
    "SELECT doc_key, count(*) AS n_rows, 1::BIGINT AS n_partitions FROM doc_changes GROUP BY doc_key"
)

REPARTITION_COUNT_SQL = "SELECT 16::BIGINT AS n_partitions, count(*)::BIGINT AS n_rows FROM records"

PERSIST_COUNT_SQL = "SELECT count(*)::BIGINT AS records, true AS cached FROM records"

CATALOG_SQL = "SELECT * FROM doc_indexes"

RECORDS_SQL = "SELECT * FROM records"
