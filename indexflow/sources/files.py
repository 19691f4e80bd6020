"""Plain file and stream sources that feed loads.

* :func:`read_table` reads one Parquet table of a folder of tables.
* :func:`write_csv` / :func:`read_csv` move a sheet through CSV with a header
  line, keeping every value exactly: padding blanks and tabs, quotes,
  commas, newlines and Unicode survive, an empty text stays empty and a null
  stays null.  Reading never infers types, so every column is text.
* :func:`rate_stream` is Spark's rate source, a ``(timestamp, value)`` stream.
* :func:`feed_stream` reads a folder of feed files as a stream with a
  declared schema, in arrival order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# CSV settings that round-trip any text: quotes doubled inside quoted values,
# no trimming on either side, multi-line values allowed, empty text quoted.
CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "emptyValue": '""',
    "encoding": "UTF-8",
}
CSV_READ_OPTIONS = {**CSV_OPTIONS, "inferSchema": "false", "emptyValue": "", "mode": "FAILFAST"}

# The change feed of documents, as declared for streaming reads.
DOC_CHANGES_SCHEMA = (
    "change_id bigint, doc_key string, target_index string, op string, seq bigint, "
    "event_time timestamp, ingest_time timestamp, status string, amount double, "
    "tags array<string>, body string"
)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of a folder of tables."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def write_csv(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write ``df`` as CSV files with a header line, every value kept exactly."""
    df.write.options(**CSV_OPTIONS).mode(mode).csv(path)


def read_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read CSV with a header line; every column is text, named by the header."""
    return spark.read.options(**CSV_READ_OPTIONS).csv(path)


def rate_stream(spark: SparkSession, rows_per_second: int = 1, micro_batch: bool = False) -> DataFrame:
    """A ``(timestamp, value)`` stream; ``micro_batch`` gives a fixed number of rows per batch instead."""
    if micro_batch:
        return spark.readStream.format("rate-micro-batch").option("rowsPerBatch", rows_per_second).load()
    return spark.readStream.format("rate").option("rowsPerSecond", rows_per_second).load()


def feed_stream(
    spark: SparkSession,
    folder: str,
    schema: str = DOC_CHANGES_SCHEMA,
    file_pattern: str | None = None,
    files_per_batch: int | None = None,
    format: str = "parquet",
) -> DataFrame:
    """Files arriving in ``folder`` as a stream with a declared schema (no inference).

    ``file_pattern`` restricts the stream to matching file names;
    ``files_per_batch`` bounds how many new files one micro-batch takes.
    """
    reader = spark.readStream.format(format).schema(schema)
    if file_pattern:
        reader = reader.option("pathGlobFilter", file_pattern)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.load(folder)
