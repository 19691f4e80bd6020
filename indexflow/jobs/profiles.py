"""Jobs sizing the rows bound for each index."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from indexflow.operators.profile import approx_cardinality, volume_by_catalog
from indexflow.sources.files import read_table


def approx_index_cardinality(spark: SparkSession, tables: str) -> DataFrame:
    """Per routing name: exact rows and a sketch estimate of distinct record ids."""
    return approx_cardinality(read_table(spark, tables, "records"), "_index", "record_id")


def index_volume_by_catalog(spark: SparkSession, tables: str) -> DataFrame:
    """Per routing name: rows, distinct ids, whether the catalog lists it and its share of all rows."""
    records = read_table(spark, tables, "records")
    catalog = read_table(spark, tables, "doc_indexes")
    return volume_by_catalog(records, "_index", "record_id", catalog, "index_name")


INDEX_VOLUME_BY_CATALOG_SQL = """
SELECT r."_index", count(*)::BIGINT AS n_rows, count(DISTINCT r.record_id)::BIGINT AS n_ids,
       coalesce(bool_or(c.index_name IS NOT NULL), false) AS in_catalog,
       count(*) / (SELECT count(*) FROM records) AS share
FROM records r LEFT JOIN (SELECT DISTINCT index_name FROM doc_indexes) c ON r."_index" = c.index_name
GROUP BY r."_index"
"""

APPROX_INDEX_CARDINALITY_SQL = """
SELECT "_index", count(*)::BIGINT AS n_rows, count(DISTINCT record_id)::DOUBLE AS approx_ids
FROM records GROUP BY "_index"
"""
