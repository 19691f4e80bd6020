"""Each job with SQL written beside it, compared with that SQL run by DuckDB on the same tables."""

import datetime
import decimal
import math
import os

import duckdb
import pytest

from indexflow.jobs import configs, documents, encoding, extracts, feeds, loads, profiles, reconcile, search, streams

CASES = [
    (configs.catalog_config_check, configs.CATALOG_CONFIG_CHECK_SQL),
    (encoding.temporal_to_epoch_millis, encoding.TEMPORAL_TO_EPOCH_MILLIS_SQL),
    (encoding.align_columns, encoding.ALIGN_COLUMNS_SQL),
    (search.search_hits_count, search.SEARCH_HITS_COUNT_SQL),
    (search.search_freshness, search.SEARCH_FRESHNESS_SQL),
    (extracts.view_replace, extracts.CATALOG_SQL),
    (extracts.view_immutable, extracts.CATALOG_SQL),
    (extracts.repartition_count, extracts.REPARTITION_COUNT_SQL),
    (extracts.repartition_keys, extracts.REPARTITION_KEYS_SQL),
    (extracts.repartition_count_keys, extracts.REPARTITION_COUNT_KEYS_SQL),
    (extracts.persist_count, extracts.PERSIST_COUNT_SQL),
    (extracts.index_extract_job, extracts.RECORDS_SQL),
    (extracts.extracted_view_summary, extracts.NESTED_SUMMARY_SQL),
    (extracts.connector_options, extracts.CATALOG_SQL),
    (profiles.approx_index_cardinality, profiles.APPROX_INDEX_CARDINALITY_SQL),
    (profiles.index_volume_by_catalog, profiles.INDEX_VOLUME_BY_CATALOG_SQL),
    (loads.load_overwrite, loads.RECORDS_WITHOUT_RESERVED_SQL),
    (loads.load_append, loads.LOAD_APPEND_SQL),
    (loads.load_error_if_exists, loads.HOT_RECORDS_SQL),
    (loads.load_ignore, loads.HOT_RECORDS_SQL),
    (loads.view_scan, loads.HOT_RECORDS_SQL),
    (loads.drop_reserved_column, loads.DROP_RESERVED_COLUMN_SQL),
    (loads.load_metrics, loads.LOAD_METRICS_SQL),
    (loads.overwrite_self_guard, loads.INDEXED_RECORDS_SQL),
    (loads.append_schema_guard, loads.APPEND_SCHEMA_GUARD_SQL),
    (loads.index_batch_load_job, loads.RECORDS_WITHOUT_RESERVED_SQL),
    (loads.index_partitioned_load_job, loads.RECORDS_WITHOUT_RESERVED_SQL),
    (loads.empty_view_load, loads.EMPTY_RECORDS_SQL),
    (loads.partitioned_text_key_roundtrip, loads.SHEET_ROWS_SQL),
    (loads.csv_index_roundtrip_job, loads.CSV_ROUNDTRIP_SQL),
    (loads.index_reindex_job, loads.INDEXED_RECORDS_SQL),
    (loads.configured_job_run, loads.RECORDS_WITHOUT_RESERVED_SQL),
    (reconcile.fingerprint_diff, reconcile.FINGERPRINT_DIFF_SQL),
    (reconcile.roundtrip_except, reconcile.ROUNDTRIP_EXCEPT_SQL),
    (streams.index_stream_load_job, streams.DOC_CHANGES_SQL),
    (streams.stream_update_counts, streams.STREAM_UPDATE_COUNTS_SQL),
    (streams.stream_upsert_job, streams.LATEST_CHANGE_SQL),
    (streams.stream_complete_job, streams.STREAM_COMPLETE_SQL),
    (streams.index_compact_job, streams.LATEST_CHANGE_SQL),
    (streams.batch_stream_mix_guard, streams.DOC_CHANGES_SQL),
    (feeds.redelivered_changes, feeds.REDELIVERED_CHANGES_SQL),
    (loads.stage_partition_counts, loads.STAGE_PARTITION_COUNTS_SQL),
    (loads.index_parallel_append_job, loads.PARALLEL_APPEND_SQL),
    (streams.stream_dedup_load_job, streams.DISTINCT_CHANGES_SQL),
    (streams.stream_session_load_job, streams.SESSIONS_SQL),
    (streams.configured_stream_job, streams.TOTALS_SQL),
    (documents.order_documents_job, documents.ORDER_DOCUMENTS_SQL),
    (documents.index_point_in_time_job, documents.POINT_IN_TIME_SQL),
    (documents.index_partial_update_job, documents.PARTIAL_UPDATE_SQL),
    (documents.index_routing_job, documents.ROUTING_SQL),
    (documents.index_pattern_extract_job, documents.PATTERN_EXTRACT_SQL),
]


def _norm(v):
    if hasattr(v, "asDict"):
        v = v.asDict(recursive=True)
    if isinstance(v, float):
        return "NaN" if math.isnan(v) else round(v, 6)
    if isinstance(v, datetime.datetime) and v.tzinfo is not None:
        return v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    if isinstance(v, decimal.Decimal):
        return v.normalize()
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


@pytest.fixture(scope="module")
def duck(data_root):
    folder = os.path.join(data_root, "sf0.01")
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for f in os.listdir(folder):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM '{folder}/{f}'")
    return folder, con


@pytest.mark.parametrize("job,sql", CASES, ids=[job.__name__ for job, _ in CASES])
def test_job_matches_sql(spark, duck, job, sql):
    folder, con = duck
    got = sorted((tuple(_norm(x) for x in r) for r in job(spark, folder).collect()), key=repr)
    want = sorted((tuple(_norm(x) for x in r) for r in con.execute(sql).fetchall()), key=repr)
    assert got == want
