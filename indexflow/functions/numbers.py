"""Numbers out of text, without silent loss."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from indexflow.functions.documents import quoted

# An optional sign, ASCII digits with at most one decimal point, and an optional exponent.
NUMBER = r"^([+-]?)(?:([0-9]+)\.?([0-9]*)|\.([0-9]+))(?:[eE]([+-]?[0-9]+))?\z"
ERRORS_TYPE = "array<struct<field:string,value:string>>"


def trimmed(text: Column) -> Column:
    """Text without the blanks, tabs and line breaks around it; null when nothing or the word ``null`` is left."""
    bare = F.trim(text, F.lit(" \t\r\n"))
    return F.when(~bare.isin("", "null"), bare)


def exact_decimal(text: Column, precision: int = 38, scale: int = 18) -> Column:
    """The number that a text spells; null when it spells none, or one that the decimal type would round or overflow."""
    part = lambda i: F.regexp_extract(text, NUMBER, i)
    fraction = F.concat(part(3), part(4))
    digits = F.ltrim(F.concat(part(2), fraction), F.lit("0"))
    solid = F.rtrim(digits, F.lit("0"))
    exponent = F.when(part(5) == "", F.lit(0)).otherwise(part(5).try_cast("long"))
    # Places after the point that the number needs, once zeros at the end are gone.
    places = F.length(fraction) - exponent - (F.length(digits) - F.length(solid))
    fits = (places <= scale) & (F.length(solid) - places <= precision - scale)
    kind = f"decimal({precision},{scale})"
    # Leading and trailing zeros are left out, since many of them alone would overflow the cast.
    plain = F.concat(part(1), solid, F.lit("e"), (-places).cast("string"))
    return F.when(text.rlike(NUMBER), F.when(solid == "", F.lit(0).cast(kind)).when(fits, plain.try_cast(kind)))


def typed_rows(rows: DataFrame, numbers: Sequence[str], errors: str = "errors") -> DataFrame:
    """Text rows with every value trimmed and the columns ``numbers`` turned into decimals.

    ``errors`` lists each value that is no exact number, with its column and its
    text as given; the typed value is null then. Missing values are no errors.
    """
    wrong = F.array(*(
        F.when(trimmed(quoted(c)).isNotNull() & exact_decimal(trimmed(quoted(c))).isNull(), F.struct(F.lit(c).alias("field"), quoted(c).alias("value")))
        for c in numbers))
    return rows.select(
        *[(exact_decimal(trimmed(quoted(c))) if c in numbers else trimmed(quoted(c))).alias(c) for c in rows.columns],
        F.filter(wrong, lambda e: e.isNotNull()).cast(ERRORS_TYPE).alias(errors))
