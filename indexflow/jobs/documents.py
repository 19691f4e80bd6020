"""Jobs that build documents for an index: nested from tables, or from the feed of their changes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from indexflow.context import new_work_dir
from indexflow.jobs.extracts import view_name
from indexflow.operators.changes import documents_at, merged_documents
from indexflow.operators.load import load
from indexflow.operators.nest import nest_rows
from indexflow.operators.route import load_routed
from indexflow.sources.files import read_table
from indexflow.sources.index import extract, read_index

MOMENT = "2026-02-15T00:00:00Z"
LINE_FIELDS = ("l_linenumber", "l_partkey", "l_quantity", "l_extendedprice", "l_discount", "l_returnflag")
CHANGED_FIELDS = ("target_index", "status", "amount", "tags", "body")


def _indexed(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """A frame loaded into a new index and read back."""
    view, target = view_name(name), f"{new_work_dir(spark, name)}/t"
    df.createOrReplaceTempView(view)
    load(spark, view, target, save_mode="ErrorIfExists")
    return read_index(spark, target)


def order_documents_job(spark: SparkSession, tables: str) -> DataFrame:
    """One document per order with its customer and its sorted lines inside, as an index returns it."""
    nations = read_table(spark, tables, "nation").select("n_nationkey", "n_name")
    customers = read_table(spark, tables, "customer")
    customers = customers.join(nations, customers.c_nationkey == nations.n_nationkey, "left").select(
        F.struct("c_custkey", "c_name", "c_mktsegment", "n_name").alias("customer"))
    orders = read_table(spark, tables, "orders")
    orders = orders.join(customers, orders.o_custkey == F.col("customer.c_custkey"), "left").select(
        "o_orderkey", "o_orderstatus", "o_orderdate", "o_totalprice", "customer")
    documents = nest_rows(orders, read_table(spark, tables, "lineitem"), "o_orderkey", "l_orderkey", "lines", LINE_FIELDS)
    return _indexed(spark, documents, "order_documents_job")


def index_point_in_time_job(spark: SparkSession, tables: str) -> DataFrame:
    """The documents of the change feed as they stood in the middle of February 2026, in an index of their own."""
    documents = documents_at(read_table(spark, tables, "doc_changes"), F.lit(MOMENT).cast("timestamp"))
    return _indexed(spark, documents.select("doc_key", "seq", "change_id", "event_time", *CHANGED_FIELDS), "index_point_in_time_job")


def index_partial_update_job(spark: SparkSession, tables: str) -> DataFrame:
    """The documents that the change feed leaves when a change sets only the fields it carries, as an index returns them."""
    return _indexed(spark, merged_documents(read_table(spark, tables, "doc_changes"), CHANGED_FIELDS), "index_partial_update_job")


def index_routing_job(spark: SparkSession, tables: str) -> DataFrame:
    """Each change stored in the index it names, others in a quarantine; all of them read back with the index they came from."""
    root, view, back = new_work_dir(spark, "index_routing_job"), view_name("changes"), view_name("routed")
    extract(spark, f"{tables}/doc_changes.parquet", view)
    written = load_routed(spark, view, root, "target_index", read_table(spark, tables, "doc_indexes").select("index_name"))
    if not written.detail["outputs"]:
        return written.df.withColumn("stored_in", F.lit(None).cast("string"))
    extract(spark, f"{root}/*", back, index_column="stored_in")
    return spark.table(back).withColumn("stored_in", F.nullif("stored_in", F.lit("quarantine")))


def index_pattern_extract_job(spark: SparkSession, tables: str) -> DataFrame:
    """Monthly indexes with different columns, extracted by one pattern into one view."""
    root, changes = new_work_dir(spark, "index_pattern_extract_job"), read_table(spark, tables, "doc_changes")
    since, until = F.lit("2026-02-01T00:00:00Z").cast("timestamp"), F.lit("2026-03-01T00:00:00Z").cast("timestamp")
    arrived = F.col("ingest_time")
    for name, rows in {
        "changes-2026-01": changes.where(arrived < since).drop("status", "tags"),
        "changes-2026-02": changes.where((arrived >= since) & (arrived < until)).drop("tags"),
        "changes-2026-03": changes.where(arrived >= until),
        "old-changes-2026": changes,
    }.items():
        view = view_name("month")
        rows.createOrReplaceTempView(view)
        load(spark, view, f"{root}/{name}")
    view = view_name("months")
    extract(spark, f"{root}/changes-*", view, index_column="from_index")
    return spark.table(view).select(*changes.columns, "from_index")


# The documents that every change of a key leaves, for comparison.
POINT_IN_TIME_SQL = """
SELECT doc_key, seq, change_id, event_time, target_index, status, amount, tags, body FROM (
  SELECT *, row_number() OVER (PARTITION BY doc_key ORDER BY seq DESC, change_id DESC) AS place
  FROM doc_changes WHERE event_time <= TIMESTAMPTZ '2026-02-15 00:00:00+00')
WHERE place = 1 AND coalesce(lower(regexp_replace(op, '^\\s+|\\s+$', '', 'g')), '') <> 'delete'
"""
PARTIAL_UPDATE_SQL = """
WITH changes AS (
  SELECT *, row_number() OVER (PARTITION BY doc_key ORDER BY seq, change_id) AS place,
         coalesce(lower(regexp_replace(op, '^\\s+|\\s+$', '', 'g')), '') = 'delete' AS gone
  FROM (SELECT DISTINCT ON (change_id) * FROM doc_changes)),
alive AS (
  SELECT * FROM changes WHERE place > coalesce((
    SELECT max(place) FROM changes d WHERE d.doc_key = changes.doc_key AND d.gone), 0))
SELECT doc_key, arg_max(seq, place) AS seq, arg_max(change_id, place) AS change_id, count(*) AS n_changes,
       arg_max(target_index, place) FILTER (target_index IS NOT NULL) AS target_index,
       arg_max(status, place) FILTER (status IS NOT NULL) AS status, arg_max(amount, place) FILTER (amount IS NOT NULL) AS amount,
       arg_max(tags, place) FILTER (tags IS NOT NULL) AS tags, arg_max(body, place) FILTER (body IS NOT NULL) AS body
FROM alive GROUP BY doc_key
"""
ROUTING_SQL = """
SELECT c.*, i.index_name AS stored_in FROM doc_changes c LEFT JOIN doc_indexes i ON c.target_index = i.index_name
"""
PATTERN_EXTRACT_SQL = """
SELECT change_id, doc_key, target_index, op, seq, event_time, ingest_time,
       CASE WHEN ingest_time >= TIMESTAMPTZ '2026-02-01 00:00:00+00' THEN status END AS status, amount,
       CASE WHEN ingest_time >= TIMESTAMPTZ '2026-03-01 00:00:00+00' THEN tags END AS tags, body,
       CASE WHEN ingest_time < TIMESTAMPTZ '2026-02-01 00:00:00+00' THEN 'changes-2026-01'
            WHEN ingest_time < TIMESTAMPTZ '2026-03-01 00:00:00+00' THEN 'changes-2026-02'
            ELSE 'changes-2026-03' END AS from_index
FROM doc_changes
"""
ORDER_DOCUMENTS_SQL = """
SELECT o_orderkey, o_orderstatus, o_orderdate, o_totalprice,
       CASE WHEN c_custkey IS NOT NULL THEN {'c_custkey': c_custkey, 'c_name': c_name, 'c_mktsegment': c_mktsegment, 'n_name': n_name} END AS customer,
       coalesce(lines, []) AS lines
FROM orders LEFT JOIN customer ON o_custkey = c_custkey LEFT JOIN nation ON c_nationkey = n_nationkey
LEFT JOIN (
  SELECT l_orderkey, list({'l_linenumber': l_linenumber, 'l_partkey': l_partkey, 'l_quantity': l_quantity,
                           'l_extendedprice': l_extendedprice, 'l_discount': l_discount, 'l_returnflag': l_returnflag}
                          ORDER BY l_linenumber NULLS FIRST, l_partkey NULLS FIRST, l_quantity NULLS FIRST,
                                   l_extendedprice NULLS FIRST, l_discount NULLS FIRST, l_returnflag NULLS FIRST) AS lines
  FROM lineitem GROUP BY l_orderkey) ON o_orderkey = l_orderkey
"""
