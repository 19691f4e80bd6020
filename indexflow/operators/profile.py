"""Sizing and summarising what is bound for, or read from, an index.

Every summary here is one grouped aggregation that combines map-side before
its shuffle, so a routing name holding a large share of the rows is reduced
in each task before it reaches one reducer.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from indexflow.functions.documents import quoted

# Theta sketch size: 2^14 retained hashes.  Groups with fewer distinct values
# are counted exactly; above that the relative standard error is about
# 1/sqrt(2^14) = 0.8%, so 5% is more than five standard errors.
THETA_LG_NOM_ENTRIES = 14


def approx_distinct(c: Column, lg_nom_entries: int = THETA_LG_NOM_ENTRIES) -> Column:
    """Estimated number of distinct values, exact below ``2**lg_nom_entries`` of them."""
    return F.theta_sketch_estimate(F.theta_sketch_agg(c, lg_nom_entries)).cast("double")


def approx_cardinality(df: DataFrame, group: str, value: str) -> DataFrame:
    """Per group (null is its own group): exact row count and estimated distinct ``value`` count."""
    return df.groupBy(quoted(group)).agg(
        F.count(F.lit(1)).alias("n_rows"), approx_distinct(quoted(value)).alias("approx_ids")
    )


def volume_by_catalog(df: DataFrame, group: str, value: str, catalog: DataFrame, catalog_name: str) -> DataFrame:
    """Per routing name: rows, distinct ids, whether the catalog lists it exactly, and its share of rows.

    The catalog is a list of index names; it is joined after the
    aggregation, when both sides hold one row per name, so the join never
    sees the raw rows.
    """
    per_name = df.groupBy(quoted(group)).agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_distinct(quoted(value)).alias("n_ids")
    )
    names = catalog.select(F.col(catalog_name).alias("_name")).distinct().withColumn("_listed", F.lit(True))
    # The total is a scalar subquery: computed once and used as a constant.
    total = df.select(F.count(F.lit(1))).scalar()
    joined = per_name.join(names, per_name[group] == names["_name"], "left")
    return joined.select(
        quoted(group),
        "n_rows",
        "n_ids",
        F.coalesce(F.col("_listed"), F.lit(False)).alias("in_catalog"),
        (F.col("n_rows") / total).alias("share"),
    )


def nested_summary(df: DataFrame) -> DataFrame:
    """Per ``meta._index``: rows, distinct ids, exact amount total and latest ``ts``."""
    return df.groupBy(F.col("meta._index").alias("meta_index")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("record_id").alias("n_ids"),
        F.sum("amount").cast("decimal(38,18)").alias("amount_total"),
        F.max("ts").alias("last_ts"),
    )
