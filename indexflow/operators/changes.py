"""Documents from a feed of their changes.

A feed may deliver a change several times and late. The order of a document's
changes is that of ``seq``, then ``change_id``, however they arrive.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ORDER = ("seq", "change_id")


def is_delete(op: Column) -> Column:
    """Whether an operation deletes its document; surrounding white space and case do not matter, and null does not delete."""
    return F.coalesce(F.lower(F.regexp_replace(op, r"^\s+|\s+$", "")) == "delete", F.lit(False))


def documents_at(feed: DataFrame, moment: Column, key: str = "doc_key", event_time: str = "event_time") -> DataFrame:
    """Each document as its last change up to ``moment`` left it, without those that this change deleted."""
    rest = [c for c in feed.columns if c != key]
    last = F.max_by(F.struct(*rest), F.struct(*ORDER)).alias("last")
    current = feed.where(F.col(event_time) <= moment).groupBy(key).agg(last)
    return current.where(~is_delete(F.col("last.op"))).select(key, *[F.col("last")[c].alias(c) for c in rest])


def merged_documents(feed: DataFrame, fields: Sequence[str], key: str = "doc_key") -> DataFrame:
    """Each document after all its changes, of which each sets only the ``fields`` that it carries.

    A delete removes the document with all its fields; a later change makes it
    anew. All other changes set their fields that are not null.

    Columns: the key, ``seq`` and ``change_id`` of the last change, ``n_changes``
    since the document was last made (copies counted once), and the fields.
    """
    order = F.struct(*ORDER)
    gone = feed.where(is_delete(F.col("op"))).groupBy(key).agg(F.max(order).alias("gone"))
    alive = feed.join(gone, key, "left").where(F.col("gone").isNull() | (order > F.col("gone")))
    merged = alive.groupBy(key).agg(
        F.max(order).alias("last"), F.count_distinct("change_id").alias("n_changes"),
        *[F.max_by(c, F.when(F.col(c).isNotNull(), order)).alias(c) for c in fields])
    return merged.select(key, *[F.col("last")[c].alias(c) for c in ORDER], "n_changes", *fields)
