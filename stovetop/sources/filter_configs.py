"""Filter configs: which ingredient keyword a job filters on.

A config is valid when its text is exactly one JSON object whose key
``filter_ingredients`` (spelt exactly so) holds a JSON string.  The keyword is
that string as written: not trimmed, case kept, and possibly empty.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stovetop.sources.json_lines import with_json_fields
from stovetop.sources.tables import read_filters

# The config key holding the keyword, the name of the config a job uses by
# default, and the keyword used when none is given.
KEYWORD_KEY = "filter_ingredients"
DEFAULT_CONFIG = "default"
DEFAULT_KEYWORD = "beef"


class InvalidConfigError(ValueError):
    """The chosen filter config cannot drive a job."""


def validate_configs(configs: DataFrame) -> DataFrame:
    """One row per config: ``filter_id``, ``config_name``, ``keyword``, ``valid``.

    Strictness comes from the same whole-line JSON check as the feed scan;
    the value's JSON type comes from Spark's variant parse, so a number,
    list, object or null under the key makes the config invalid.
    """
    parsed = with_json_fields(configs, text_column="config_json", fields=(KEYWORD_KEY,))
    value_type = F.expr(f"schema_of_variant(try_variant_get(try_parse_json(config_json), '$.{KEYWORD_KEY}'))")
    valid = F.coalesce((F.col("line_kind") == "parsed") & (value_type == "STRING"), F.lit(False))
    return parsed.select(
        "filter_id",
        "config_name",
        F.when(valid, F.col(KEYWORD_KEY)).alias("keyword"),
        valid.alias("valid"),
    )


def valid_keywords(configs: DataFrame) -> DataFrame:
    """``filter_id``, ``config_name``, ``keyword`` of the valid configs only."""
    return validate_configs(configs).where("valid").select("filter_id", "config_name", "keyword")


def resolve_keyword(spark: SparkSession, tables_dir: str, filter_id: int | None = None) -> str:
    """The keyword of one config (by id, else the one named ``default``).

    Raises :class:`InvalidConfigError` when the config is missing or invalid,
    so a job fails before it writes anything.  Reads one row to the driver.
    """
    checked = validate_configs(read_filters(spark, tables_dir))
    if filter_id is None:
        chosen = checked.where(F.col("config_name") == DEFAULT_CONFIG)
    else:
        chosen = checked.where(F.col("filter_id") == filter_id)
    rows = chosen.orderBy("filter_id").limit(2).collect()
    if len(rows) != 1:
        raise InvalidConfigError(f"expected one filter config, found {len(rows)}")
    if not rows[0]["valid"]:
        raise InvalidConfigError(f"filter config {rows[0]['filter_id']} has no string '{KEYWORD_KEY}'")
    return rows[0]["keyword"]
