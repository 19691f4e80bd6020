"""Nested documents from flat tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from indexflow.functions.documents import quoted


def nest_rows(parents: DataFrame, children: DataFrame, parent_key: str, child_key: str, name: str, fields: Sequence[str]) -> DataFrame:
    """``parents`` with an array column ``name`` of their children's ``fields``.

    The array is sorted by the fields in their order, nulls first and NaN last,
    and holds repeated children as often as they occur. A parent without children
    gets an empty array; children of unknown parents, or with a null key, appear
    nowhere. A document must fit into one row, so a parent's children must too.
    """
    child = F.struct(*[quoted(f).alias(f) for f in fields])
    key = "key of the parent"
    nested = children.where(quoted(child_key).isNotNull()).groupBy(quoted(child_key).alias(key)).agg(F.sort_array(F.collect_list(child)).alias(name))
    joined = parents.join(nested, parents[parent_key] == nested[key], "left")
    return joined.select(*[parents[c] for c in parents.columns], F.coalesce(nested[name], F.array().cast(nested.schema[name].dataType)).alias(name))
