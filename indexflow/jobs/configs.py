"""Jobs over submitted stage lists and the index catalog.

Each job reads a folder of tables and returns a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from indexflow.functions.fields import field_types
from indexflow.operators.impact import shortest_paths
from indexflow.plans import rules
from indexflow.plans.stages import catalog_problems, environment_plan, index_links, stage_details, view_lineage
from indexflow.plans.validate import error_summary, validate_configs
from indexflow.sources.files import read_table


def validate_stage_configs(spark: SparkSession, tables: str) -> DataFrame:
    """Every argument error of every submitted stage list, reported together."""
    return validate_configs(read_table(spark, tables, "stage_configs"))


def config_error_summary(spark: SparkSession, tables: str) -> DataFrame:
    """How often each argument error occurs, and in how many stage lists."""
    return error_summary(validate_configs(read_table(spark, tables, "stage_configs")))


def stage_plan_by_environment(spark: SparkSession, tables: str) -> DataFrame:
    """For each valid stage list: the stages that run in its environment, in order."""
    return environment_plan(read_table(spark, tables, "stage_configs"))


def stage_detail_report(spark: SparkSession, tables: str) -> DataFrame:
    """The detail record of every stage of every valid stage list, secrets masked."""
    return stage_details(read_table(spark, tables, "stage_configs"))


def stage_view_lineage(spark: SparkSession, tables: str) -> DataFrame:
    """Each load stage linked to the extract producing its input view (null: it would fail)."""
    return view_lineage(read_table(spark, tables, "stage_configs"))


def index_reload_impact(spark: SparkSession, tables: str) -> DataFrame:
    """Every index to reload when an index changes, over the stage lists of all jobs, and how many loads away it is."""
    return shortest_paths(index_links(read_table(spark, tables, "stage_configs")), "index_name", "affected_index")


def document_field_types(spark: SparkSession, tables: str) -> DataFrame:
    """The value types of every field in the submitted stage lists, taken as raw documents; several types are a conflict."""
    return field_types(read_table(spark, tables, "stage_configs"), "config_text")


def catalog_config_check(spark: SparkSession, tables: str) -> DataFrame:
    """Catalog entries whose stored load settings a load stage would reject or mishandle."""
    return catalog_problems(read_table(spark, tables, "doc_indexes"))


def stage_catalog_check(spark: SparkSession, tables: str) -> DataFrame:
    """Each load stage of a valid stage list against the index catalog entry of its target.

    ``in_catalog`` is true when the output names a catalog index exactly.
    ``save_mode_differs`` and ``partition_by_differs`` compare the stage's
    settings (defaults applied, save mode case ignored) with the catalog's
    stored ones (null save mode meaning the default); both are null for
    targets the catalog does not list.  The catalog holds one row per index,
    so the join comes after the stages are reduced to their details.
    """
    details = stage_details(read_table(spark, tables, "stage_configs")).where(F.col("stage_type") == "Load")
    catalog = read_table(spark, tables, "doc_indexes").select(
        F.col("index_name").alias("_name"),
        F.lower(F.coalesce(F.col("save_mode"), F.lit(rules.DEFAULT_SAVE_MODE))).alias("_save_mode"),
        F.coalesce(F.col("partition_by"), F.array().cast("array<string>")).alias("_partition_by"),
    )
    joined = details.join(catalog, details["target"] == catalog["_name"], "left")
    listed = F.col("_name").isNotNull()
    return joined.select(
        "config_id",
        "stage_pos",
        F.col("target").alias("output"),
        listed.alias("in_catalog"),
        F.when(listed, F.col("save_mode") != F.col("_save_mode")).alias("save_mode_differs"),
        F.when(listed, F.col("partition_by") != F.col("_partition_by")).alias("partition_by_differs"),
    )


CATALOG_CONFIG_CHECK_SQL = """
SELECT index_name, problem FROM (
  SELECT index_name, 'invalid_save_mode' AS problem FROM doc_indexes
   WHERE save_mode IS NOT NULL AND save_mode NOT IN ('Append', 'ErrorIfExists', 'Ignore', 'Overwrite')
  UNION ALL
  SELECT index_name, 'invalid_output_mode' FROM doc_indexes
   WHERE output_mode IS NOT NULL AND output_mode NOT IN ('Append', 'Complete', 'Update')
  UNION ALL
  SELECT index_name, 'invalid_num_partitions' FROM doc_indexes WHERE num_partitions < 1
  UNION ALL
  SELECT index_name, 'reserved_partition_key' FROM doc_indexes WHERE list_contains(partition_by, '_index')
  UNION ALL
  SELECT index_name, 'secret_in_params' FROM doc_indexes
   WHERE len(list_filter(json_keys(params_json), lambda k: regexp_matches(lower(k), 'pass|secret|token'))) > 0
)
"""
