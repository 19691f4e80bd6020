"""Row-shaping functions used around index reads and writes.

* :func:`drop_reserved` removes the one column name a document index
  reserves for itself, ``_index``.
* :func:`align_columns` reselects columns by name so that positional set
  operations line up.
* :func:`cast_all_to_string` turns a typed table into text, to compare it
  with an untyped copy.
* :func:`to_documents` renders each row as the JSON document sent to an index.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

RESERVED_COLUMN = "_index"

# JSON rendering of documents: timestamps as ISO-8601 text in UTC.
DOCUMENT_JSON_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "dateFormat": "yyyy-MM-dd",
    "timeZone": "UTC",
}


def quoted(name: str) -> Column:
    """A top-level column by its exact name, whatever characters it holds."""
    return F.col("`" + name.replace("`", "``") + "`")


def resolve_columns(df: DataFrame, names: list[str]) -> list[str]:
    """The frame's own names for ``names``: an exact match, else the one match ignoring case.

    This is how Spark resolves column names by default; a name with no
    match, or with several matches ignoring case, is an error.
    """
    resolved = []
    for name in names:
        if name in df.columns:
            resolved.append(name)
            continue
        matches = [c for c in df.columns if c.lower() == name.lower()]
        if len(matches) != 1:
            raise ValueError(f"column {name!r} not found (or ambiguous); available: {df.columns}")
        resolved.append(matches[0])
    return resolved


def reserved_columns(df: DataFrame) -> list[str]:
    """Top-level columns named exactly ``_index`` (case-sensitive)."""
    return [c for c in df.columns if c == RESERVED_COLUMN]


def drop_reserved(df: DataFrame) -> tuple[DataFrame, dict]:
    """Remove a top-level column named exactly ``_index``.

    The match is case-sensitive and top-level only: ``_INDEX`` and the struct
    field ``meta._index`` stay.  Rows are never filtered.  Returns the frame
    and the ``drop`` entry of the stage detail: ``{"Unsupported": ["_index"]}``
    or ``{}``.
    """
    dropped = reserved_columns(df)
    if not dropped:
        return df, {}
    kept = [i for i, c in enumerate(df.columns) if c != RESERVED_COLUMN]
    if len({c.lower() for c in df.columns}) != len(df.columns):
        # Names differing only in case cannot be resolved by name; select by position.
        renamed = df.toDF(*[f"_c{i}" for i in range(len(df.columns))])
        out = renamed.select(*[F.col(f"_c{i}").alias(df.columns[i]) for i in kept])
    else:
        out = df.select(*[quoted(df.columns[i]) for i in kept])
    return out, {"Unsupported": dropped}


def align_columns(df: DataFrame, columns: list[str]) -> DataFrame:
    """Select ``columns`` by exact name, in that order; a missing name is an error."""
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"columns not found: {missing}; available: {df.columns}")
    return df.select(*[quoted(c) for c in columns])


def cast_all_to_string(df: DataFrame) -> DataFrame:
    """Every column cast to text, names and order kept."""
    return df.select(*[quoted(c).cast("string").alias(c) for c in df.columns])


def document_json(df: DataFrame, columns: list[str] | None = None) -> Column:
    """One JSON object per row: one key per column, in column order, nulls left out."""
    cols = df.columns if columns is None else columns
    return F.to_json(F.struct(*[quoted(c) for c in cols]), DOCUMENT_JSON_OPTIONS)


def to_documents(df: DataFrame, id_column: str | None = None, doc_column: str = "doc") -> DataFrame:
    """Render each row as one JSON document, keeping ``id_column`` beside it."""
    doc = document_json(df).alias(doc_column)
    if id_column is None:
        return df.select(doc)
    return df.select(quoted(id_column), doc)
