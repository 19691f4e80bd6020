"""Reports over valid stage lists and over the index catalog.

All of these read one configuration row at a time: the stage list lives in
the row as an array, so ordering stages, finding the producer of a view or
picking the stages of an environment are array expressions, not joins or
shuffles.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from indexflow.context import MASK, SECRET_KEY_WORDS
from indexflow.plans import rules
from indexflow.plans.validate import _entry, text_value, valid_configs

_SECRET_PATTERN = "(?i)(" + "|".join(SECRET_KEY_WORDS) + ")"


def mask_option_values(options: Column) -> Column:
    """Replace the value of every key containing pass, secret or token (any case) by ``***``."""
    return F.transform_values(options, lambda k, v: F.when(k.rlike(_SECRET_PATTERN), F.lit(MASK)).otherwise(v))


def _stage_rows(configs: DataFrame, text_column: str = "config_text") -> DataFrame:
    """Valid configs, one row per stage: config columns, ``stage_pos`` and ``m`` (the stage's key map)."""
    valid = valid_configs(configs, text_column)
    keep = [c for c in valid.columns if c not in ("stages", text_column)]
    return valid.select(*keep, F.explode("stages").alias("s")).select(
        *keep, F.col("s.pos").alias("stage_pos"), F.col("s.type").alias("stage_type"), F.col("s.m").alias("m")
    )


def _text_list(v: Column) -> Column:
    return F.try_variant_get(v, "$", "array<string>")


def stage_details(configs: DataFrame, id_column: str = "config_id", text_column: str = "config_text") -> DataFrame:
    """The detail of every stage of every valid list, defaults applied and secrets masked."""
    rows = _stage_rows(configs.select(id_column, text_column), text_column)
    m = F.col("m")
    t = F.col("stage_type")
    is_extract = t == rules.EXTRACT
    is_load = t == rules.LOAD

    def text(key: str) -> Column:
        return text_value(_entry(m, key))

    params = F.coalesce(
        F.try_variant_get(_entry(m, "params"), "$", "map<string,string>"), F.create_map().cast("map<string,string>")
    )
    return rows.select(
        F.col(id_column),
        "stage_pos",
        t.alias("stage_type"),
        F.when(is_extract, text("input")).otherwise(text("inputView")).alias("source"),
        F.when(is_extract, text("outputView")).otherwise(text("output")).alias("target"),
        F.when(is_extract, F.coalesce(F.try_variant_get(_entry(m, "persist"), "$", "boolean"), F.lit(False))).alias(
            "persist"
        ),
        F.when(is_load, F.lower(F.coalesce(text("saveMode"), F.lit(rules.DEFAULT_SAVE_MODE)))).alias("save_mode"),
        F.when(is_load, F.lower(F.coalesce(text("outputMode"), F.lit(rules.DEFAULT_OUTPUT_MODE)))).alias(
            "output_mode"
        ),
        F.coalesce(_text_list(_entry(m, "partitionBy")), F.array().cast("array<string>")).alias("partition_by"),
        F.try_variant_get(_entry(m, "numPartitions"), "$", "int").alias("num_partitions"),
        mask_option_values(params).alias("params"),
    )


def environment_plan(
    configs: DataFrame, id_column: str = "config_id", text_column: str = "config_text", env_column: str = "environment"
) -> DataFrame:
    """For each valid list with an environment: the stages that run there, in list order.

    A stage runs when its ``environments`` array contains the environment
    exactly; a stage with no or an empty ``environments`` does not run.
    """
    valid = valid_configs(configs.select(id_column, env_column, text_column), text_column).where(
        F.col(env_column).isNotNull()
    )
    env = F.col(env_column)
    described = F.transform(
        F.col("stages"),
        lambda s: F.struct(
            s["pos"].alias("stage_pos"),
            s["type"].alias("stage_type"),
            s["name"].alias("stage_name"),
            F.coalesce(F.array_contains(_text_list(_entry(s["m"], "environments")), env), F.lit(False)).alias("runs"),
        ),
    )
    running = F.filter(described, lambda x: x["runs"])
    return valid.select(F.col(id_column), F.posexplode(running).alias("idx", "s")).select(
        F.col(id_column),
        F.col("s.stage_pos").alias("stage_pos"),
        (F.col("idx") + 1).cast("int").alias("run_order"),
        F.col("s.stage_type").alias("stage_type"),
        F.col("s.stage_name").alias("stage_name"),
    )


def view_lineage(configs: DataFrame, id_column: str = "config_id", text_column: str = "config_text") -> DataFrame:
    """Each load stage with the position of the latest earlier extract publishing its input view (or null)."""
    valid = valid_configs(configs.select(id_column, text_column), text_column)
    described = F.transform(
        F.col("stages"),
        lambda s: F.struct(
            s["pos"].alias("pos"),
            s["type"].alias("type"),
            text_value(_entry(s["m"], "outputView")).alias("output_view"),
            text_value(_entry(s["m"], "inputView")).alias("input_view"),
        ),
    )
    with_stages = valid.select(F.col(id_column), described.alias("d"))
    loads = F.filter(F.col("d"), lambda x: x["type"] == rules.LOAD)
    linked = F.transform(
        loads,
        lambda ld: F.struct(
            ld["pos"].alias("stage_pos"),
            ld["input_view"].alias("input_view"),
            F.array_max(
                F.transform(
                    F.filter(
                        F.col("d"),
                        lambda x: (x["type"] == rules.EXTRACT)
                        & (x["pos"] < ld["pos"])
                        & (x["output_view"] == ld["input_view"]),
                    ),
                    lambda x: x["pos"],
                )
            ).alias("producer_pos"),
        ),
    )
    return with_stages.select(F.col(id_column), F.inline(linked))


def index_links(configs: DataFrame, id_column: str = "config_id", text_column: str = "config_text") -> DataFrame:
    """Per load stage of every valid list that an earlier extract feeds: the index read and the index written.

    The latest earlier extract that publishes the load's input view counts.
    """
    valid = valid_configs(configs.select(id_column, text_column), text_column)
    described = F.transform(
        F.col("stages"),
        lambda s: F.struct(
            s["pos"].alias("pos"),
            s["type"].alias("type"),
            F.coalesce(text_value(_entry(s["m"], "outputView")), text_value(_entry(s["m"], "inputView"))).alias("view"),
            F.coalesce(text_value(_entry(s["m"], "input")), text_value(_entry(s["m"], "output"))).alias("index"),
        ),
    )
    linked = F.transform(
        F.filter(F.col("d"), lambda x: x["type"] == rules.LOAD),
        lambda ld: F.struct(
            F.array_max(
                F.filter(F.col("d"), lambda x: (x["type"] == rules.EXTRACT) & (x["pos"] < ld["pos"]) & (x["view"] == ld["view"]))
            )["index"].alias("index_name"),
            ld["index"].alias("affected_index"),
        ),
    )
    return valid.select(described.alias("d")).select(F.inline(linked)).where("index_name is not null")


def catalog_problems(catalog: DataFrame) -> DataFrame:
    """Every stored load setting of the index catalog that a load stage would reject or mishandle."""
    keys = F.json_object_keys(F.col("params_json"))
    checks = F.array(
        F.when(
            F.col("save_mode").isNotNull() & ~F.col("save_mode").isin(*rules.SAVE_MODES), F.lit("invalid_save_mode")
        ),
        F.when(
            F.col("output_mode").isNotNull() & ~F.col("output_mode").isin(*rules.OUTPUT_MODES),
            F.lit("invalid_output_mode"),
        ),
        F.when(F.col("num_partitions") < 1, F.lit("invalid_num_partitions")),
        F.when(F.array_contains(F.col("partition_by"), "_index"), F.lit("reserved_partition_key")),
        F.when(F.exists(keys, lambda k: k.rlike(_SECRET_PATTERN)), F.lit("secret_in_params")),
    )
    return catalog.select("index_name", F.explode(F.filter(checks, lambda p: p.isNotNull())).alias("problem"))

