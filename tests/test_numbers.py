"""Exact decimals out of text, against Python's decimal module."""

import re
from collections import Counter
from decimal import Context, Decimal

from pyspark.sql import functions as F

from indexflow.functions.numbers import exact_decimal
from indexflow.jobs import loads


def _number(text):
    """The exact decimal(38, 18), or None."""
    if not re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", text):
        return None
    if len(text.lower().partition("e")[2]) > 9:
        return Decimal(0) if not text.lower().partition("e")[0].strip("+-0.") else None
    value = Decimal(text)
    if not value:
        return Decimal(0)
    value = value.normalize(Context(prec=500))
    digits, exponent = len(value.as_tuple().digits), value.as_tuple().exponent
    return value if exponent >= -18 and digits + exponent <= 20 else None


def test_exact_decimals(spark):
    # Made-up texts on both sides of what is a number and of what the type can hold.
    texts = ["1", "-0", "+5.", ".5", "1e2", "1E-18", "1e-19", "10e-19", "0.1234567890123456789", "0.12345678901234567800", "9" * 20, "9" * 21, "1e19", "1e20",
             "0" * 60 + "7", "7." + "0" * 60, "0e99999999999999999999", "1e99999999999999999999", "1e-9999999999", "", ".", "e5", "1.2.3", "1,5", "½", "٣", "0x1", "1 2",
             "--1", "NaN", "Infinity", "1f", "1d", "1e", "1\n", "100000000000000000000e-5", "-" + "9" * 20 + "." + "9" * 18]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", exact_decimal(F.col("t")).alias("d")).collect()
    assert {r.t: (r.d, _number(r.t)) for r in rows if r.d != _number(r.t)} == {} and len(rows) == len(texts)


def test_typed_sheet(spark, tables):
    want = Counter()
    for r in spark.read.parquet(f"{tables}/sheet_rows.parquet").collect():
        typed, errors = [], []
        for name, text in r.asDict().items():
            bare = None if text is None or text.strip(" \t\r\n") in ("", "null") else text.strip(" \t\r\n")
            if name == "Variety" or bare is None:
                typed.append(bare)
                continue
            typed.append(_number(bare))
            if typed[-1] is None:
                errors.append((name, text))
        want[*typed, tuple(errors)] += 1
    got = loads.sheet_typed_load_job(spark, tables)
    assert got.dtypes[1:5] == [(c, "decimal(38,18)") for c in loads.SHEET_MEASURES]
    assert Counter((*r[:5], tuple(map(tuple, r.errors))) for r in got.collect()) == want
