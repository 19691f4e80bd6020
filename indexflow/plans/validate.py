"""Checking submitted stage lists before anything runs.

A stage list is JSON text ``{"stages": [...]}``.  The checks are Spark column
expressions over the ``VARIANT`` form of the text, applied row by row with
higher-order array functions: a table of submitted configurations is checked
in one pass with no shuffle, and the same expressions check the single list
a job is about to run (:func:`config_errors`).

Error codes:

* per config (``stage_pos`` null): ``invalid_json``, ``missing_stages``;
* per stage: ``unknown_type`` (and nothing more for that stage), else
  ``missing:KEY``, ``unknown_key:KEY`` and ``invalid:KEY``.
"""

from __future__ import annotations

import json
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from indexflow.functions.search import as_array, as_object, parse_json_strict, variant_kind
from indexflow.plans import rules

ERROR_TYPE = "array<struct<stage_pos:int,stage_name:string,error:string>>"


def _texts(values) -> Column:
    return F.array(*[F.lit(v) for v in values])


def _entry(m: Column, key: str) -> Column:
    return F.try_element_at(m, F.lit(key))


def stage_map(stage: Column) -> Column:
    """A stage as ``map<string, variant>``; null when it is not a JSON object."""
    return as_object(stage)


def text_value(v: Column) -> Column:
    """The value as text when it is a JSON string, else null."""
    return F.when(variant_kind(v) == "STRING", F.try_variant_get(v, "$", "string"))


def is_text_array(v: Column) -> Column:
    return F.forall(as_array(v), lambda x: variant_kind(x) == "STRING")


def is_text_object(v: Column) -> Column:
    return F.forall(F.map_values(as_object(v)), lambda x: variant_kind(x) == "STRING")


def is_positive_integer(v: Column) -> Column:
    schema = F.schema_of_variant(v)
    integral = (schema == "BIGINT") | (schema.startswith("DECIMAL(") & schema.endswith(",0)"))
    return integral & (F.try_variant_get(v, "$", "decimal(38,0)") >= 1)


def stage_name(m: Column) -> Column:
    return F.coalesce(text_value(_entry(m, "name")), F.lit(rules.UNNAMED))


def stage_type(m: Column) -> Column:
    return text_value(_entry(m, "type"))


def _stage_errors(m: Column, t: Column) -> Column:
    """Error codes of one stage: ``m`` is its key map (null when not an object), ``t`` its type."""
    is_extract = t == rules.EXTRACT
    keys = F.coalesce(F.map_keys(m), F.array().cast("array<string>"))
    required = F.when(is_extract, _texts(rules.EXTRACT_REQUIRED)).otherwise(_texts(rules.LOAD_REQUIRED))
    allowed = F.when(is_extract, _texts(rules.COMMON_KEYS + rules.EXTRACT_KEYS)).otherwise(
        _texts(rules.COMMON_KEYS + rules.LOAD_KEYS)
    )
    missing = F.transform(
        F.filter(required, lambda k: ~F.array_contains(keys, k)), lambda k: F.concat(F.lit("missing:"), k)
    )
    unknown = F.transform(
        F.filter(keys, lambda k: ~F.array_contains(allowed, k)), lambda k: F.concat(F.lit("unknown_key:"), k)
    )

    def invalid(key: str, ok: Column, applies: Column = F.lit(True)) -> Column:
        v = _entry(m, key)
        return F.when(applies & v.isNotNull() & ~F.coalesce(ok, F.lit(False)), F.lit(f"invalid:{key}"))

    def in_set(key: str, values) -> Column:
        return F.coalesce(text_value(_entry(m, key)).isin(*values), F.lit(False))

    checks = F.array(
        invalid("numPartitions", is_positive_integer(_entry(m, "numPartitions"))),
        invalid("saveMode", in_set("saveMode", rules.SAVE_MODES), ~is_extract),
        invalid("outputMode", in_set("outputMode", rules.OUTPUT_MODES), ~is_extract),
        invalid("persist", variant_kind(_entry(m, "persist")) == "BOOLEAN", is_extract),
        invalid("partitionBy", is_text_array(_entry(m, "partitionBy"))),
        invalid("environments", is_text_array(_entry(m, "environments"))),
        invalid("params", is_text_object(_entry(m, "params"))),
    )
    invalids = F.filter(checks, lambda e: e.isNotNull())
    return F.when(
        F.coalesce(t.isin(*rules.STAGE_TYPES), F.lit(False)),
        F.concat(missing, unknown, invalids),
    ).otherwise(F.array(F.lit("unknown_type")))


def parse_config(text: Column) -> Column:
    return parse_json_strict(text)


def config_stages(doc: Column) -> Column:
    """The stage list as ``array<variant>``; null unless the document is an object with a stage array."""
    return as_array(doc, "$.stages")


def _config_error(code: str) -> Column:
    return F.array(
        F.struct(
            F.lit(None).cast("int").alias("stage_pos"),
            F.lit(None).cast("string").alias("stage_name"),
            F.lit(code).alias("error"),
        )
    )


_ERROR_COLUMNS: dict[int, Column] = {}


def _error_column() -> Column:
    """The errors of a config from its ``_unparsed`` flag and ``stages`` structs.

    The expression does not depend on the data, so it is built once per
    Spark context; building it takes hundreds of calls into the JVM.
    """
    from pyspark import SparkContext

    key = id(SparkContext._active_spark_context)
    if key not in _ERROR_COLUMNS:
        per_stage = F.flatten(
            F.transform(
                F.col("stages"),
                lambda x: F.transform(
                    _stage_errors(x["m"], x["type"]),
                    lambda e: F.struct(x["pos"].alias("stage_pos"), x["name"].alias("stage_name"), e.alias("error")),
                ),
            )
        )
        _ERROR_COLUMNS[key] = (
            F.when(F.col("_unparsed"), _config_error("invalid_json"))
            .when(F.col("stages").isNull(), _config_error("missing_stages"))
            .otherwise(per_stage)
            .cast(ERROR_TYPE)
        )
    return _ERROR_COLUMNS[key]


def with_checks(configs: DataFrame, text_column: str = "config_text") -> DataFrame:
    """``configs`` plus ``stages`` (one struct per stage: ``pos``, ``type``, ``name``, key map
    ``m``) and ``errors`` (every argument error, ``array<struct<stage_pos, stage_name, error>>``).

    Each step is its own projection, so the parsed document and each stage's
    key map are computed once and then only referenced.
    """
    keep = [F.col(c) for c in configs.columns]
    parsed = configs.select(*keep, parse_config(F.col(text_column)).alias("_doc"))
    listed = parsed.select(*keep, F.col("_doc").isNull().alias("_unparsed"), config_stages(F.col("_doc")).alias("_list"))
    mapped = listed.select(
        *keep,
        "_unparsed",
        F.transform(F.col("_list"), lambda s, i: F.struct(i.cast("int").alias("pos"), stage_map(s).alias("m"))).alias(
            "_maps"
        ),
    )
    typed = mapped.select(
        *keep,
        "_unparsed",
        F.transform(
            F.col("_maps"),
            lambda x: F.struct(
                x["pos"].alias("pos"), stage_type(x["m"]).alias("type"), stage_name(x["m"]).alias("name"),
                x["m"].alias("m"),
            ),
        ).alias("stages"),
    )
    errors = _error_column()
    return typed.select(*keep, "stages", errors.alias("errors"))


def validate_configs(configs: DataFrame, id_column: str = "config_id", text_column: str = "config_text") -> DataFrame:
    """One row per argument error of every config: id, stage position, stage name, error."""
    checked = with_checks(configs.select(id_column, text_column), text_column)
    # The outer form keeps Catalyst from filtering on the errors below the parse, which would parse every text again.
    return checked.select(F.col(id_column), F.inline_outer("errors")).where("error is not null").select(
        F.col(id_column), "stage_pos", "stage_name", "error"
    )


def valid_configs(configs: DataFrame, text_column: str = "config_text") -> DataFrame:
    """Configs with no argument error, with their ``stages`` (pos, type, name, key map)."""
    checked = with_checks(configs, text_column)
    # A filter on a generated column stays above the parse, so every text is parsed once.
    kept = F.array(F.struct("stages", (F.size("errors") == 0).alias("_valid")))
    return checked.select(*configs.columns, F.inline_outer(kept)).where("_valid").drop("_valid")


def error_summary(errors: DataFrame, id_column: str = "config_id") -> DataFrame:
    """Per error code: how often it occurs and in how many configs."""
    return errors.groupBy("error").agg(
        F.count(F.lit(1)).alias("n_errors"), F.count_distinct(F.col(id_column)).alias("n_configs")
    )


def config_errors(spark: SparkSession, config: Any) -> list[tuple[int | None, str | None, str]]:
    """Argument errors of one stage list (a dict, a list or JSON text), checked with the same rules."""
    text = config if isinstance(config, str) else json.dumps(config)
    one = spark.createDataFrame([(text,)], "config_text string")
    rows = validate_configs(one.withColumn("config_id", F.lit(0))).collect()
    return [(r.stage_pos, r.stage_name, r.error) for r in rows]
