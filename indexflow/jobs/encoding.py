"""Jobs that reshape rows the way an index stores or returns them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from indexflow.functions.documents import align_columns as select_aligned
from indexflow.functions.documents import cast_all_to_string as cast_to_text
from indexflow.functions.documents import to_documents
from indexflow.functions.temporal import decode, encode
from indexflow.operators.reconcile import row_fingerprint as fingerprint_expr
from indexflow.sources.files import read_table

RECORDS_STORED_AS = {"day": "date", "ts": "timestamp", "history": "array<timestamp>"}


def temporal_to_epoch_millis(spark: SparkSession, tables: str) -> DataFrame:
    """Record dates, timestamps and timestamp arrays as epoch milliseconds."""
    records = read_table(spark, tables, "records")
    schema = records.schema
    return records.select(
        "record_id",
        encode(F.col("day"), schema["day"].dataType).alias("day_ms"),
        encode(F.col("ts"), schema["ts"].dataType).alias("ts_ms"),
        encode(F.col("history"), schema["history"].dataType).alias("history_ms"),
    )


def epoch_millis_to_temporal(spark: SparkSession, tables: str) -> DataFrame:
    """Epoch-millisecond columns of the indexed copy decoded to date, timestamp and timestamp array."""
    from pyspark.sql.types import _parse_datatype_string

    copy = read_table(spark, tables, "indexed_records")
    return copy.select(
        "record_id",
        *[decode(F.col(c), _parse_datatype_string(t)).alias(c) for c, t in RECORDS_STORED_AS.items()],
    )


def rows_to_json(spark: SparkSession, tables: str) -> DataFrame:
    """Each catalog row as the JSON document sent to an index."""
    catalog = read_table(spark, tables, "doc_indexes")
    return to_documents(catalog, id_column="index_name")


def cast_all_to_string(spark: SparkSession, tables: str) -> DataFrame:
    """The records with every column as text, names kept."""
    return cast_to_text(read_table(spark, tables, "records"))


def align_columns(spark: SparkSession, tables: str) -> DataFrame:
    """Records reselected as ``seq, record_id, note, qty`` for positional set operations."""
    return select_aligned(read_table(spark, tables, "records"), ["seq", "record_id", "note", "qty"])


def row_fingerprint(spark: SparkSession, tables: str) -> DataFrame:
    """SHA-512 content fingerprint of every indexed row, independent of column order."""
    copy = read_table(spark, tables, "indexed_records")
    return copy.select("record_id", fingerprint_expr(copy, 512).alias("fingerprint"))


TEMPORAL_TO_EPOCH_MILLIS_SQL = """
SELECT record_id,
       (day - DATE '1970-01-01')::BIGINT * 86400000 AS day_ms,
       floor(epoch_us(ts) / 1000)::BIGINT AS ts_ms,
       list_transform(history, lambda x: floor(epoch_us(x) / 1000)::BIGINT) AS history_ms
FROM records
"""

ALIGN_COLUMNS_SQL = "SELECT seq, record_id, note, qty FROM records"
