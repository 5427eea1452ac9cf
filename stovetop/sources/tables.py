"""The landed recipe tables and their schemas.

A crawl lands recipes in two forms: parsed records (``recipe_records``) and
the raw JSON-lines feed (``recipe_json_lines``).  Filter configs live in
``ingredient_filters``, and ``kitchen_recipes`` holds recipes whose times a
test kitchen measured.  Each reader takes the folder that holds the tables
as Parquet and applies an explicit schema, so no read pays for inference and
every scan prunes to the columns a plan uses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# The nine recipe fields as the sites publish them, in source order.
RECIPE_FIELDS = (
    "name",
    "ingredients",
    "url",
    "image",
    "cookTime",
    "prepTime",
    "recipeYield",
    "datePublished",
    "description",
)

# The same nine fields in alphabetical order: the layout of a JSON scan.
RECIPE_FIELDS_SORTED = tuple(sorted(RECIPE_FIELDS))

RECORDS_SCHEMA = T.StructType(
    [
        T.StructField("record_id", T.LongType()),
        T.StructField("site", T.StringType()),
        T.StructField("fetched_at", T.TimestampType()),
    ]
    + [T.StructField(f, T.StringType()) for f in RECIPE_FIELDS]
)

JSON_LINES_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("arrived_at", T.TimestampType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("line", T.StringType()),
    ]
)

FILTERS_SCHEMA = T.StructType(
    [
        T.StructField("filter_id", T.LongType()),
        T.StructField("config_name", T.StringType()),
        T.StructField("created_at", T.TimestampType()),
        T.StructField("config_json", T.StringType()),
    ]
)

KITCHEN_SCHEMA = T.StructType(
    [T.StructField("recipe_id", T.LongType()), T.StructField("tested_at", T.TimestampType())]
    + [T.StructField(f, T.StringType()) for f in ("name", "ingredients", "cookTime", "prepTime", "recipeYield")]
)

RECORDS = "recipe_records"
JSON_LINES = "recipe_json_lines"
FILTERS = "ingredient_filters"
KITCHEN = "kitchen_recipes"


def table_path(tables_dir: str, table: str) -> str:
    return f"{tables_dir.rstrip('/')}/{table}.parquet"


def read_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed recipe records: twelve columns, whole-row repeats possible."""
    return spark.read.schema(RECORDS_SCHEMA).parquet(table_path(tables_dir, RECORDS))


def read_json_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw JSON-lines feed: one row per landed line."""
    return spark.read.schema(JSON_LINES_SCHEMA).parquet(table_path(tables_dir, JSON_LINES))


def read_filters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingredient filter configs."""
    return spark.read.schema(FILTERS_SCHEMA).parquet(table_path(tables_dir, FILTERS))


def read_kitchen_recipes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recipes that a test kitchen cooked and timed, each once."""
    return spark.read.schema(KITCHEN_SCHEMA).parquet(table_path(tables_dir, KITCHEN)).dropDuplicates(["recipe_id"])
