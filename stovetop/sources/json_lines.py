"""Strict JSON-lines parsing of the landed feed.

A landed line is *well-formed* when it is exactly one JSON object, optionally
surrounded by JSON white space.  Spark's JSON reader is lenient about what
follows the first value (``{"a":1}}`` and ``{"a":1} x`` both parse), so each
line is parsed inside a two-element array whose second element is a sentinel
object carrying a hash of the line::

    [<line>, {"_end": "<xxhash64 of line>"}]

The parser must consume the whole line to reach the sentinel.  A line is
well-formed exactly when the array has two elements, the sentinel holds the
line's own hash (which the line cannot forge), the first element is not null
and the line starts with ``{``.  Everything runs in the JVM: one
``from_json`` call per line, no Python worker.

Field values follow Spark's string conversion: a JSON string gives its
decoded text, null or a missing field gives NULL, an integer gives its digits
and other values give their compact JSON text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stovetop.functions.text import is_blank
from stovetop.sources.tables import RECIPE_FIELDS_SORTED

_SENTINEL = "_end"

_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "allowUnquotedFieldNames": "false",
    "allowComments": "false",
    "allowNumericLeadingZeros": "false",
    "allowBackslashEscapingAnyCharacter": "false",
    "allowUnquotedControlChars": "false",
}

# Lines that start an object, after JSON white space.
_OBJECT_START = r"^[ \t\r\n]*\{"


def _element_schema(fields: tuple[str, ...]) -> T.ArrayType:
    struct = T.StructType([T.StructField(f, T.StringType()) for f in fields] + [T.StructField(_SENTINEL, T.StringType())])
    return T.ArrayType(struct)


def _wrapped(text: Column, stamp: Column, fields: tuple[str, ...]) -> Column:
    doc = F.concat(F.lit("["), text, F.lit(f',{{"{_SENTINEL}":"'), stamp, F.lit('"}]'))
    return F.from_json(doc, _element_schema(fields), _JSON_OPTIONS)


def with_json_fields(df: DataFrame, text_column: str = "line", fields: tuple[str, ...] = RECIPE_FIELDS_SORTED) -> DataFrame:
    """Add ``line_kind`` ('blank', 'parsed' or 'malformed') and one string column per field.

    Field columns are null unless the line is parsed.
    """
    text = F.col(text_column)
    parsed_name, stamp_name = "__json_parsed", "__json_stamp"
    stamped = df.withColumn(stamp_name, F.xxhash64(text).cast("string"))
    with_doc = stamped.withColumn(parsed_name, _wrapped(text, F.col(stamp_name), fields))
    doc = F.col(parsed_name)
    well_formed = (
        doc.isNotNull()
        & (F.size(doc) == 2)
        & (doc.getItem(1).getField(_SENTINEL) == F.col(stamp_name))
        & doc.getItem(0).isNotNull()
        & text.rlike(_OBJECT_START)
    )
    kind = F.when(is_blank(text), F.lit("blank")).when(well_formed, F.lit("parsed")).otherwise(F.lit("malformed"))
    with_kind = with_doc.withColumn("line_kind", kind)
    record = F.col(parsed_name).getItem(0)
    values = [F.when(F.col("line_kind") == "parsed", record.getField(f)).alias(f) for f in fields]
    # A filter on the kind cannot be pushed below a generator, where it would parse each line again.
    return with_kind.select(*df.columns, F.inline(F.array(F.struct("line_kind", *values))))


def read_json_files(spark: SparkSession, path: str) -> DataFrame:
    """The lines of a JSON-lines text file, or of a folder of them: ``file_name``, ``line_no``, ``line``.

    A line ends at a line feed, a carriage return or both.  ``line_no`` rises within a file but
    has gaps.
    """
    lines = spark.read.text(path)
    return lines.select(
        F.col("_metadata.file_name").alias("file_name"), F.monotonically_increasing_id().alias("line_no"), F.col("value").alias("line")
    )


def file_recipes(lines: DataFrame) -> DataFrame:
    """The nine fields of every well-formed line, equal lines giving a row each."""
    return with_json_fields(lines.select("line")).where(F.col("line_kind") == "parsed").select(*RECIPE_FIELDS_SORTED)


def json_scan(lines: DataFrame) -> DataFrame:
    """One row per distinct well-formed line: ``file_name``, ``line_no`` and the nine fields.

    Repeated landings of a line (same ``file_name`` and ``line_no``) count
    once; blank and malformed lines are absent.
    """
    parsed = with_json_fields(lines.select("file_name", "line_no", "line"))
    kept = parsed.where(F.col("line_kind") == "parsed").select("file_name", "line_no", *RECIPE_FIELDS_SORTED)
    return kept.dropDuplicates(["file_name", "line_no"])


def json_scan_with_times(lines: DataFrame) -> DataFrame:
    """As :func:`json_scan`, keeping ``arrived_at`` and ``fetched_at`` of each line."""
    parsed = with_json_fields(lines)
    kept = parsed.where(F.col("line_kind") == "parsed").select(
        "file_name", "line_no", "arrived_at", "fetched_at", *RECIPE_FIELDS_SORTED
    )
    return kept.dropDuplicates(["file_name", "line_no"])


def json_quarantine(lines: DataFrame) -> DataFrame:
    """Distinct non-blank lines that are not one JSON object: ``file_name``, ``line_no``, ``line``."""
    parsed = with_json_fields(lines.select("file_name", "line_no", "line"), fields=())
    bad = parsed.where(F.col("line_kind") == "malformed").select("file_name", "line_no", "line")
    return bad.dropDuplicates(["file_name", "line_no"])


def ingest_audit(lines: DataFrame) -> DataFrame:
    """Per landed file: line counts by kind, repeated landings and the largest line number.

    Two aggregations, each with map-side partial aggregation: first per
    line (collapsing repeats), then per file.  A file that holds a large
    share of the feed is still spread over many tasks.
    """
    kinds = with_json_fields(lines.select("file_name", "line_no", "arrived_at", "line"), fields=())
    per_line = kinds.groupBy("file_name", "line_no").agg(
        F.min("arrived_at").alias("arrived_at"),
        F.count(F.lit(1)).alias("copies"),
        F.first("line_kind").alias("line_kind"),
    )
    kind = F.col("line_kind")
    return per_line.groupBy("file_name").agg(
        F.min("arrived_at").alias("arrived_at"),
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(kind == "parsed", 1)).alias("parsed"),
        F.count(F.when(kind == "blank", 1)).alias("blank"),
        F.count(F.when(kind == "malformed", 1)).alias("malformed"),
        (F.sum("copies") - F.count(F.lit(1))).alias("repeated_rows"),
        F.max("line_no").alias("max_line_no"),
    )


def unknown_field_report(lines: DataFrame, known: tuple[str, ...] = RECIPE_FIELDS_SORTED) -> DataFrame:
    """Every top-level field name seen in distinct well-formed lines, with its line count.

    ``known`` flags the fields the jobs read.  A name repeated inside one
    object counts once for that line.
    """
    kinds = with_json_fields(lines.select("file_name", "line_no", "line"), fields=())
    # Take each line's key list before deduplicating, so only the lists are shuffled.
    key_lists = kinds.where(F.col("line_kind") == "parsed").select(
        "file_name", "line_no", F.array_distinct(F.json_object_keys("line")).alias("keys")
    )
    distinct_lines = key_lists.dropDuplicates(["file_name", "line_no"])
    keys = distinct_lines.select(F.explode("keys").alias("field"))
    counted = keys.groupBy("field").agg(F.count(F.lit(1)).alias("lines"))
    return counted.withColumn("known", F.col("field").isin(*known))
