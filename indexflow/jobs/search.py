"""Jobs over raw search-response bodies returned by document indexes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from indexflow.functions.search import explode_hits, hit_count, response_summary, source_field
from indexflow.operators.freshness import lag_at
from indexflow.sources.files import read_table


def search_hits_count(spark: SparkSession, tables: str) -> DataFrame:
    """Documents returned by each response (null when the body is not a usable response)."""
    responses = read_table(spark, tables, "search_responses")
    return responses.select("response_id", hit_count(responses).alias("n_hits"))


def search_hits_flatten(spark: SparkSession, tables: str) -> DataFrame:
    """One row per returned document, with its position, index, id, score and source fields."""
    hits = explode_hits(read_table(spark, tables, "search_responses"))
    hit = F.col("hit")
    return hits.select(
        "response_id",
        "hit_pos",
        "hit_index",
        "doc_id",
        "score",
        source_field(hit, "qty", "bigint").alias("qty"),
        source_field(hit, "flag", "boolean").alias("flag"),
        source_field(hit, "note", "string").alias("note"),
        source_field(hit, "ts", "bigint").alias("ts_ms"),
    )


def search_hits_per_index(spark: SparkSession, tables: str) -> DataFrame:
    """Per returned ``_index``: hits, responses returning it and mean score."""
    hits = explode_hits(read_table(spark, tables, "search_responses"))
    return hits.groupBy("hit_index").agg(
        F.count(F.lit(1)).alias("n_hits"),
        F.count_distinct("response_id").alias("n_responses"),
        F.avg("score").alias("avg_score"),
    )


def search_response_summary(spark: SparkSession, tables: str) -> DataFrame:
    """Each response classified, with returned hits next to the reported total."""
    return response_summary(read_table(spark, tables, "search_responses"))


def search_hits_unknown_ids(spark: SparkSession, tables: str) -> DataFrame:
    """Hits whose ``_id`` is not the decimal text of any source record id.

    An ``_id`` can only match when it is the canonical decimal text of a
    64-bit number (no plus sign, leading zeros or blanks); such ids are
    joined as ``bigint``, so the record side is scanned as one 8-byte column
    and never turned into text.  Other ids have a null key and are always
    kept by the anti join.
    """
    hits = explode_hits(read_table(spark, tables, "search_responses"))
    as_number = F.col("doc_id").try_cast("bigint")
    canonical = F.when(as_number.cast("string") == F.col("doc_id"), as_number)
    keyed = hits.select("response_id", "hit_pos", "doc_id", canonical.alias("_id_num"))
    ids = read_table(spark, tables, "records").select(F.col("record_id").alias("_id_num"))
    return keyed.join(ids, "_id_num", "left_anti").select("response_id", "hit_pos", "doc_id")


# Source fields a hit carries, with their type in the hit and the records column they copy.
HIT_SOURCE_FIELDS = (("qty", "bigint", "qty"), ("flag", "boolean", "flag"), ("note", "string", "note"),
                     ("ts", "bigint", "ts_ms"))


def search_hits_stale(spark: SparkSession, tables: str) -> DataFrame:
    """Hits that no source record backs: ``unknown_id`` (no record has the id) or ``stale``.

    A hit is stale when every record with its id differs in some field the
    hit's ``_source`` carries (qty, flag, note, ts as epoch milliseconds);
    fields absent from ``_source`` are not compared, and null equals null.
    Hits are joined with the records on the numeric id, then reduced to one
    row per hit by an aggregation that combines map-side.
    """
    hits = explode_hits(read_table(spark, tables, "search_responses"))
    as_number = F.col("doc_id").try_cast("bigint")
    hit = F.col("hit")
    fields = []
    for name, type_, _ in HIT_SOURCE_FIELDS:
        fields += [
            F.try_variant_get(hit, f"$._source.{name}", "variant").isNotNull().alias(f"_has_{name}"),
            F.try_variant_get(hit, f"$._source.{name}", type_).alias(f"_hit_{name}"),
        ]
    keyed = hits.select(
        "response_id", "hit_pos", "doc_id",
        F.when(as_number.cast("string") == F.col("doc_id"), as_number).alias("_id_num"), *fields,
    )
    records = read_table(spark, tables, "records").select(
        F.col("record_id").alias("_id_num"), F.lit(True).alias("_known"),
        F.col("qty").cast("bigint").alias("qty"), "flag", "note", F.unix_millis("ts").alias("ts_ms"),
    )
    joined = keyed.join(records, "_id_num", "left")
    same = F.lit(True)
    for name, _, column in HIT_SOURCE_FIELDS:
        same = same & (~F.col(f"_has_{name}") | F.col(f"_hit_{name}").eqNullSafe(F.col(column)))
    per_hit = joined.groupBy("response_id", "hit_pos", "doc_id").agg(
        F.max(F.coalesce(F.col("_known"), F.lit(False)).cast("int")).alias("_known"),
        F.max((F.coalesce(F.col("_known"), F.lit(False)) & same).cast("int")).alias("_backed"),
    )
    status = F.when(F.col("_known") == 0, F.lit("unknown_id")).when(F.col("_backed") == 0, F.lit("stale"))
    return per_hit.select("response_id", "hit_pos", "doc_id", status.alias("status")).where(
        F.col("status").isNotNull()
    )


def search_freshness(spark: SparkSession, tables: str) -> DataFrame:
    """How far each searched index lagged behind its change feed: its last arrival, and changes that were still under way."""
    searches = read_table(spark, tables, "search_responses").select("response_id", "index_name", "requested_at")
    return lag_at(searches, read_table(spark, tables, "doc_changes"))


SEARCH_FRESHNESS_SQL = """
SELECT response_id, index_name, requested_at, max(ingest_time) FILTER (ingest_time <= requested_at) AS last_ingest_time,
       count(DISTINCT change_id) FILTER (event_time <= requested_at AND ingest_time > requested_at) AS n_pending,
       min(event_time) FILTER (event_time <= requested_at AND ingest_time > requested_at) AS oldest_pending
FROM search_responses LEFT JOIN doc_changes ON target_index = index_name
GROUP BY response_id, index_name, requested_at
"""

SEARCH_HITS_COUNT_SQL = """
SELECT response_id,
       CASE WHEN json_valid(trim(body, ' \t\n\r'))
             AND json_type(trim(body, ' \t\n\r')::JSON) = 'OBJECT'
             AND json_type(trim(body, ' \t\n\r')::JSON, '$.hits.hits') = 'ARRAY'
            THEN json_array_length(trim(body, ' \t\n\r')::JSON, '$.hits.hits')::INTEGER END AS n_hits
FROM search_responses
"""
