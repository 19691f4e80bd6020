"""Dates and timestamps as epoch milliseconds.

Document indexes store dates and times as milliseconds since 1970-01-01 UTC.
``encode`` turns every date and timestamp of a column, at any depth inside
structs, arrays and maps, into a ``bigint`` of milliseconds; ``decode`` turns
them back, given the schema to restore.  Both are plain column expressions,
so they run inside whole-stage code generation.

* A date becomes its day number times 86,400,000 (negative before 1970).
* A timestamp becomes ``unix_millis``: floored, so digits below the
  millisecond are dropped and instants before 1970 round down.
* A timestamp without time zone is read as UTC wall-clock time.
* Nulls stay null, at every level.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    LongType,
    MapType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from indexflow.functions.documents import quoted

MILLIS_PER_DAY = 86_400_000


def has_temporal(dt: DataType) -> bool:
    """True when a type holds a date or timestamp at any depth."""
    if isinstance(dt, (DateType, TimestampType, TimestampNTZType)):
        return True
    if isinstance(dt, ArrayType):
        return has_temporal(dt.elementType)
    if isinstance(dt, MapType):
        return has_temporal(dt.keyType) or has_temporal(dt.valueType)
    if isinstance(dt, StructType):
        return any(has_temporal(f.dataType) for f in dt.fields)
    return False


def stored_type(dt: DataType) -> DataType:
    """The type a value of ``dt`` has once its dates and times are milliseconds."""
    if isinstance(dt, (DateType, TimestampType, TimestampNTZType)):
        return LongType()
    if isinstance(dt, ArrayType):
        return ArrayType(stored_type(dt.elementType), dt.containsNull)
    if isinstance(dt, MapType):
        return MapType(stored_type(dt.keyType), stored_type(dt.valueType), dt.valueContainsNull)
    if isinstance(dt, StructType):
        return StructType([StructField(f.name, stored_type(f.dataType), f.nullable) for f in dt.fields])
    return dt


def stored_schema(schema: StructType) -> StructType:
    """The schema of an index that stores dates and times as milliseconds."""
    return StructType([StructField(f.name, stored_type(f.dataType), f.nullable) for f in schema.fields])


def date_to_millis(c: Column) -> Column:
    return F.unix_date(c).cast("bigint") * F.lit(MILLIS_PER_DAY)


def timestamp_to_millis(c: Column) -> Column:
    return F.unix_millis(c)


def ntz_to_millis(c: Column) -> Column:
    # Built from the wall-clock fields (date, hour, minute, seconds with fraction), which do not
    # depend on the session time zone or its daylight-saving gaps; the fraction is floored exactly.
    day_ms = F.unix_date(F.to_date(c)).cast("bigint") * F.lit(MILLIS_PER_DAY)
    clock_ms = (
        F.hour(c).cast("bigint") * F.lit(3_600_000)
        + F.minute(c).cast("bigint") * F.lit(60_000)
        + F.floor(F.date_part(F.lit("SECOND"), c) * F.lit(1000)).cast("bigint")
    )
    return day_ms + clock_ms


def millis_to_date(c: Column) -> Column:
    days = F.floor(c / F.lit(MILLIS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)


def millis_to_timestamp(c: Column) -> Column:
    return F.timestamp_millis(c)


def millis_to_ntz(c: Column) -> Column:
    rest = F.pmod(c, F.lit(MILLIS_PER_DAY))  # milliseconds into the day, 0 .. 86,399,999
    days = ((c - rest) / F.lit(MILLIS_PER_DAY)).cast("bigint")  # an exact quotient
    date = F.date_from_unix_date(days.cast("int"))
    seconds = (rest % F.lit(60_000)).cast("decimal(8,3)") / F.lit(1000)
    return F.make_timestamp_ntz(
        F.year(date),
        F.month(date),
        F.dayofmonth(date),
        F.floor(rest / F.lit(3_600_000)).cast("int"),
        F.floor((rest % F.lit(3_600_000)) / F.lit(60_000)).cast("int"),
        seconds.cast("decimal(8,6)"),
    )


def encode(c: Column, dt: DataType) -> Column:
    """Expression turning every date and timestamp inside ``c`` (of type ``dt``) into millis."""
    if isinstance(dt, DateType):
        return date_to_millis(c)
    if isinstance(dt, TimestampType):
        return timestamp_to_millis(c)
    if isinstance(dt, TimestampNTZType):
        return ntz_to_millis(c)
    if not has_temporal(dt):
        return c
    if isinstance(dt, ArrayType):
        return F.transform(c, lambda x: encode(x, dt.elementType))
    if isinstance(dt, MapType):
        if has_temporal(dt.keyType):
            c = F.transform_keys(c, lambda k, v: encode(k, dt.keyType))
        return F.transform_values(c, lambda k, v: encode(v, dt.valueType))
    if isinstance(dt, StructType):
        fields = [encode(c[f.name], f.dataType).alias(f.name) for f in dt.fields]
        return F.when(c.isNull(), F.lit(None)).otherwise(F.struct(*fields))
    return c


def decode(c: Column, dt: DataType) -> Column:
    """Inverse of :func:`encode`: ``c`` holds millis where ``dt`` has dates and times."""
    if isinstance(dt, DateType):
        return millis_to_date(c)
    if isinstance(dt, TimestampType):
        return millis_to_timestamp(c)
    if isinstance(dt, TimestampNTZType):
        return millis_to_ntz(c)
    if not has_temporal(dt):
        return c
    if isinstance(dt, ArrayType):
        return F.transform(c, lambda x: decode(x, dt.elementType))
    if isinstance(dt, MapType):
        if has_temporal(dt.keyType):
            c = F.transform_keys(c, lambda k, v: decode(k, dt.keyType))
        return F.transform_values(c, lambda k, v: decode(v, dt.valueType))
    if isinstance(dt, StructType):
        fields = [decode(c[f.name], f.dataType).alias(f.name) for f in dt.fields]
        return F.when(c.isNull(), F.lit(None)).otherwise(F.struct(*fields))
    return c


def to_epoch_millis(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """``df`` with the dates and times of ``columns`` (default: all) as epoch millis."""
    chosen = set(df.columns if columns is None else columns)
    return df.select(
        *[
            encode(quoted(f.name), f.dataType).alias(f.name) if f.name in chosen else quoted(f.name)
            for f in df.schema.fields
        ]
    )


def from_epoch_millis(df: DataFrame, schema: StructType) -> DataFrame:
    """Decode millis columns of ``df`` back to the types ``schema`` gives them.

    Columns of ``df`` that ``schema`` does not name are kept as they are.
    """
    target = {f.name: f.dataType for f in schema.fields}
    return df.select(
        *[
            decode(quoted(name), target[name]).alias(name) if name in target else quoted(name)
            for name in df.columns
        ]
    )
