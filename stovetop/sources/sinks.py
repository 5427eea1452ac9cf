"""Writers for the job outputs: Parquet tables and single-file CSV reports.

Every writer replaces the target folder, so rerunning a job after a stop
leaves only the new result, never an appended copy.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stovetop.functions.bands import band_order

REPORT_SCHEMA = T.StructType(
    [T.StructField("difficulty", T.StringType()), T.StructField("avg_total_cooking_time", T.DoubleType())]
)


def write_parquet(df: DataFrame, path: str) -> None:
    """Write rows as Parquet, replacing the folder's earlier contents."""
    df.write.mode("overwrite").parquet(path)


def write_report_csv(report: DataFrame, path: str) -> None:
    """Write a difficulty report as one CSV file with a header.

    Lines come in the order easy, medium, hard.  A report has at most one
    row per band, so gathering it into one task is bounded; an empty report
    gives a header-only file.
    """
    ordered = report.repartition(1).sortWithinPartitions(band_order(F.col("difficulty")))
    ordered.write.mode("overwrite").option("header", True).csv(path)


def read_report_csv(spark: SparkSession, path: str, schema: T.StructType = REPORT_SCHEMA) -> DataFrame:
    """Read a report written by :func:`write_report_csv`."""
    return spark.read.schema(schema).option("header", True).csv(path)
