"""Helpers that the corpus operators share."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from indexflow.context import new_work_dir

# The characters that separate words, as a Java regular expression class: blank, tab to carriage return.
WORD = r"[^\x20\x09-\x0D]+"
BLANKS = r"[\x20\x09-\x0D]+"


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write a table to the shared work folder and read it back.

    This cuts the lineage, so a lost executor costs no more than the current
    step, and it gives a later join two plain inputs, whose skewed partitions
    adaptive execution can split.
    """
    path = new_work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def packed(df: DataFrame) -> DataFrame:
    """Each row as one struct column ``row``, so that no helper column beside it can meet one of the user's.

    ``select("row.*")`` gives the columns back unchanged.
    """
    return df.select(F.struct(*(F.col(f"`{c.replace('`', '``')}`") for c in df.columns)).alias("row"))


def utf8(texts: pa.Array) -> list[bytes]:
    """The texts of an Arrow column as UTF-8 bytes; null counts as empty."""
    return [t or b"" for t in texts.cast(pa.binary()).to_pylist()]
