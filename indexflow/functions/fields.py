"""The fields of raw JSON documents and the types of their values, whatever their depth."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from indexflow.context import materialised
from indexflow.functions.search import as_array, as_object, parse_body, variant_kind

# The kinds of numbers that Spark tells apart are one type in JSON.
KINDS = {"STRING": "string", "BOOLEAN": "boolean"}


def _scalar_type(v: Column) -> Column:
    kind = variant_kind(v)
    known = F.when(kind == "VOID", None)
    for name, type_name in KINDS.items():
        known = known.when(kind == name, type_name)
    return known.otherwise("number")


def field_types(docs: DataFrame, text_col: str) -> DataFrame:
    """One row per field path and value type that occur in any document.

    A document is a text that holds one JSON object; other texts are left out. A
    path is the keys from the top joined by dots, as written. The elements of an
    array count under the array's own path; null and empty arrays count for
    nothing. Each level of nesting is one pass over the values that are left, so
    any depth works.

    Columns: ``path``, ``type`` (string, number, boolean or object), ``n_docs``
    and ``n_types`` (types of that path; more than one is a conflict).
    """
    parsed = docs.select(F.monotonically_increasing_id().alias("doc"), parse_body(F.col(text_col)).alias("v")).where("v is not null")
    fields = F.explode(as_object(F.col("v")))
    level = materialised(parsed.select("doc", fields.alias("path", "v")), "fields")
    found = None
    while not level.isEmpty():
        opened = level.select("doc", "path", as_array(F.col("v")).alias("items"), as_object(F.col("v")).alias("object"), "v")
        kind = F.when(F.col("items").isNull(), F.when(F.col("object").isNotNull(), "object").otherwise(_scalar_type(F.col("v"))))
        typed = materialised(opened.select("doc", "path", kind.alias("type")).where("type is not null").distinct(), "field-types")
        found = typed if found is None else found.unionByName(typed)
        items = opened.select("doc", "path", F.explode("items").alias("v"))
        below = opened.select("doc", "path", F.explode("object").alias("key", "v"))
        level = materialised(items.unionByName(below.select("doc", F.concat_ws(".", "path", "key").alias("path"), "v")), "fields")
    if found is None:
        found = parsed.select("doc", F.lit("").alias("path"), F.lit("").alias("type")).limit(0)
    # A field may lie at several depths, once through an array and once not.
    counts = found.distinct().groupBy("path", "type").agg(F.count("*").alias("n_docs"))
    types = counts.groupBy("path").agg(F.count("*").cast("int").alias("n_types"))
    return counts.join(types, "path").select("path", "type", "n_docs", "n_types")
