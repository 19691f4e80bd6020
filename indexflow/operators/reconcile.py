"""Reconciling a source table with its indexed copy.

Rows are compared by column name over all columns, with null equal to null,
NaN equal to NaN and text compared exactly.  Instead of shuffling whole rows
(a set difference joins both sides on every column), each row is reduced to
a fingerprint: a SHA-256 of its JSON rendering with keys in column-name order,
so column order does not matter.  Both sides are tagged, unioned and
aggregated once by fingerprint; the aggregation combines map-side, so the
only shuffle carries (fingerprint, id, counts), and repeated rows never
multiply as they would in a join.

:func:`copy_counts` is that one aggregation; every comparison here reads it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, MapType, StructType

from indexflow.functions.documents import RESERVED_COLUMN, quoted
from indexflow.functions.temporal import to_epoch_millis

EXPECTED_ONLY = "expected_only"
ACTUAL_ONLY = "actual_only"

# JSON rendering used for fingerprints: every value spelled in full.
_FINGERPRINT_JSON_OPTIONS = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX", "timeZone": "UTC"}


def _needs_canonical(dt: DataType) -> bool:
    """True when equal values of ``dt`` could render differently: maps, or struct fields out of name order."""
    if isinstance(dt, MapType):
        return True
    if isinstance(dt, ArrayType):
        return _needs_canonical(dt.elementType)
    if isinstance(dt, StructType):
        names = [f.name for f in dt.fields]
        return names != sorted(names) or any(_needs_canonical(f.dataType) for f in dt.fields)
    return False


def canonical_value(c: Column, dt: DataType) -> Column:
    """``c`` with map entries sorted by key and struct fields sorted by name, at any depth."""
    if not _needs_canonical(dt):
        return c
    if isinstance(dt, ArrayType):
        return F.transform(c, lambda x: canonical_value(x, dt.elementType))
    if isinstance(dt, MapType):
        entries = F.transform(
            F.map_entries(c),
            lambda e: F.struct(canonical_value(e["key"], dt.keyType).alias("key"),
                               canonical_value(e["value"], dt.valueType).alias("value")),
        )
        return F.array_sort(entries)
    fields = sorted(dt.fields, key=lambda f: f.name)
    rebuilt = F.struct(*[canonical_value(c[f.name], f.dataType).alias(f.name) for f in fields])
    return F.when(c.isNull(), F.lit(None)).otherwise(rebuilt)


def canonical_json(df: DataFrame, columns: list[str] | None = None) -> Column:
    """The row as a JSON object with keys in name order; null fields are left out.

    Map entries are rendered sorted by key and nested struct fields by name,
    so equal values always render alike.
    """
    cols = sorted(df.columns if columns is None else columns)
    types = {f.name: f.dataType for f in df.schema.fields}
    return F.to_json(
        F.struct(*[canonical_value(quoted(c), types[c]).alias(c) for c in cols]), _FINGERPRINT_JSON_OPTIONS
    )


def row_fingerprint(df: DataFrame, bits: int = 512, columns: list[str] | None = None) -> Column:
    """Hex SHA-2 of the canonical JSON of the row.

    Equal rows give equal fingerprints, column order is ignored, and a null
    field counts as a missing one, so adding an all-null column changes
    nothing.
    """
    return F.sha2(canonical_json(df, columns), bits)


def _binary_fingerprint(df: DataFrame, columns: list[str] | None = None) -> Column:
    # 256 bits as 32 raw bytes: what the shuffle carries per row.
    return F.unhex(F.sha2(canonical_json(df, columns), 256))


def as_stored(records: DataFrame, drop: tuple[str, ...] = (RESERVED_COLUMN, "spare")) -> DataFrame:
    """The source as an index stores it: reserved and unused columns dropped, times as epoch millis."""
    kept = [c for c in records.columns if c not in drop]
    return to_epoch_millis(records.select(*[quoted(c) for c in kept]))


def copy_counts(
    expected: DataFrame,
    actual: DataFrame,
    id_column: str,
    expected_extra: list[str] | None = None,
) -> DataFrame:
    """Per distinct row: ``fp``, the id, and how often it occurs on each side.

    Both sides must have the same column names (in any order).  Columns named
    in ``expected_extra`` ride along from the expected side without taking
    part in the comparison; their maximum per fingerprint is kept.
    """
    extra = list(expected_extra or [])
    compared = [c for c in expected.columns if c not in extra]
    if sorted(compared) != sorted(actual.columns):
        raise ValueError(f"column names differ: {sorted(compared)} vs {sorted(actual.columns)}")
    e = expected.select(
        _binary_fingerprint(expected, compared).alias("fp"),
        quoted(id_column).alias("id"),
        F.lit(1).alias("n_e"),
        F.lit(0).alias("n_a"),
        *[quoted(c).alias(c) for c in extra],
    )
    a = actual.select(
        _binary_fingerprint(actual).alias("fp"),
        quoted(id_column).alias("id"),
        F.lit(0).alias("n_e"),
        F.lit(1).alias("n_a"),
        *[F.lit(None).cast(expected.schema[c].dataType).alias(c) for c in extra],
    )
    return (
        e.unionByName(a)
        .groupBy("fp", "id")
        .agg(
            F.sum("n_e").cast("bigint").alias("n_e"),
            F.sum("n_a").cast("bigint").alias("n_a"),
            *[F.max(quoted(c)).alias(c) for c in extra],
        )
    )


def fingerprint_diff(expected: DataFrame, actual: DataFrame, id_column: str) -> DataFrame:
    """One row per distinct row that has no identical row on the other side: id and side."""
    counts = copy_counts(expected, actual, id_column)
    return counts.where((F.col("n_e") == 0) | (F.col("n_a") == 0)).select(
        F.col("id").alias(id_column),
        F.when(F.col("n_a") == 0, F.lit(EXPECTED_ONLY)).otherwise(F.lit(ACTUAL_ONLY)).alias("side"),
    )


def except_counts(expected: DataFrame, actual: DataFrame, id_column: str) -> DataFrame:
    """One row: distinct expected rows missing from actual, and the other way round."""
    counts = copy_counts(expected, actual, id_column)
    return counts.agg(
        F.count(F.when(F.col("n_a") == 0, 1)).alias(EXPECTED_ONLY),
        F.count(F.when(F.col("n_e") == 0, 1)).alias(ACTUAL_ONLY),
    )


def except_all_rows(expected: DataFrame, actual: DataFrame, id_column: str) -> DataFrame:
    """Multiset difference: each distinct row whose number of copies differs, with the surplus."""
    counts = copy_counts(expected, actual, id_column)
    return counts.where(F.col("n_e") != F.col("n_a")).select(
        F.col("id").alias(id_column),
        F.when(F.col("n_e") > F.col("n_a"), F.lit(EXPECTED_ONLY)).otherwise(F.lit(ACTUAL_ONLY)).alias("side"),
        F.abs(F.col("n_e") - F.col("n_a")).alias("n_extra"),
    )


def id_status(
    expected: DataFrame, actual: DataFrame, id_column: str, expected_extra: list[str] | None = None
) -> DataFrame:
    """Per id on either side: rows on each side and a status, null when the id's rows match.

    ``missing`` (only in expected), ``extra`` (only in actual), ``changed``
    (some row has no identical row with that id on the other side) or
    ``count_differs`` (same rows, different numbers of copies).  The second
    aggregation also combines map-side, so an id with very many rows is
    reduced before it reaches one task.
    """
    extra = list(expected_extra or [])
    counts = copy_counts(expected, actual, id_column, extra)
    per_id = counts.groupBy("id").agg(
        F.sum("n_e").alias("n_source"),
        F.sum("n_a").alias("n_copy"),
        F.max(((F.col("n_e") == 0) | (F.col("n_a") == 0)).cast("int")).alias("unmatched"),
        F.max((F.col("n_e") != F.col("n_a")).cast("int")).alias("uneven"),
        *[F.max(quoted(c)).alias(c) for c in extra],
    )
    status = (
        F.when(F.col("n_copy") == 0, F.lit("missing"))
        .when(F.col("n_source") == 0, F.lit("extra"))
        .when(F.col("unmatched") == 1, F.lit("changed"))
        .when(F.col("uneven") == 1, F.lit("count_differs"))
    )
    return per_id.select(
        F.col("id").alias(id_column), status.alias("status"), "n_source", "n_copy", *[quoted(c) for c in extra]
    )


def sampled_mismatch_rate(expected: DataFrame, actual: DataFrame, sample_rows: int, seed: int = 17) -> DataFrame:
    """Estimate the share of expected rows (repeats counted) with no identical actual row.

    A uniform sample of at least ``sample_rows`` expected rows (all rows when
    there are fewer) is checked against the whole copy. The sample's distinct
    fingerprints are cached first, so Spark knows their size when it plans the
    join: while they are small enough to broadcast, the copy is only scanned,
    never shuffled.
    """
    # Bernoulli sampling with a six-sigma margin, so the sample holds at
    # least sample_rows rows except with negligible probability.
    wanted = sample_rows + 6 * sample_rows**0.5 + 100
    fraction = min(1.0, wanted / max(expected.count(), 1))
    drawn = expected.select(_binary_fingerprint(expected).alias("fp")).sample(fraction=fraction, seed=seed)
    sample = drawn.groupBy("fp").agg(F.count(F.lit(1)).alias("n")).persist()
    rows = F.coalesce(F.sum("n"), F.lit(0))
    checked = sample.agg(rows).first()[0]
    copies = actual.select(_binary_fingerprint(actual, expected.columns).alias("fp"))
    found = copies.join(sample.select("fp"), "fp", "left_semi").distinct()
    missing = sample.join(found, "fp", "left_anti").agg(rows).first()[0]
    sample.unpersist()
    return expected.sparkSession.createDataFrame(
        [(checked, missing / max(checked, 1))], "sample_rows bigint, mismatch_rate double"
    )
