"""Duplicate recipes: records linked through a shared url or image address.

Every record of a key is linked to the key's smallest record id, so a key
shared by a third of all records costs one link per record, not one per pair.
The links' connected components are the groups.  Joins on a key or group have
one row per key on their other side, so adaptive execution can split a key
that holds many records.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stovetop.operators.components import connected_components


def link_keys(records: DataFrame) -> DataFrame:
    """Distinct (record_id, key) links: url when non-null, image when non-null and non-empty."""
    url = records.where(F.col("url").isNotNull()).select("record_id", F.concat(F.lit("u:"), "url").alias("key"))
    image = records.where(F.col("image").isNotNull() & (F.col("image") != "")).select(
        "record_id", F.concat(F.lit("i:"), "image").alias("key")
    )
    return url.unionByName(image).distinct()


def duplicate_recipe_groups(records: DataFrame, spark: SparkSession) -> DataFrame:
    """One row per distinct record id: ``record_id``, ``group_id``, ``group_size``."""
    links = link_keys(records)
    first = links.groupBy("key").agg(F.min("record_id").alias("first_id"))
    components = connected_components(links.join(first, "key").select("record_id", "first_id"))
    groups = records.select("record_id").distinct().join(components.withColumnRenamed("node", "record_id"), "record_id", "left").select(
        "record_id", F.coalesce("component", "record_id").alias("group_id")
    )
    sizes = groups.groupBy("group_id").agg(F.count(F.lit(1)).alias("group_size"))
    return groups.join(sizes, "group_id").select("record_id", "group_id", "group_size")


def site_duplicate_share(records: DataFrame, spark: SparkSession) -> DataFrame:
    """Per site: ``records`` (distinct ids), ``cross_site_records`` (those whose duplicate
    group also holds another site's records) and ``cross_site_share``.

    A group spans several sites when its smallest and largest site differ.
    """
    sites = records.select("record_id", "site").dropDuplicates(["record_id"])
    groups = duplicate_recipe_groups(records, spark).select("record_id", "group_id")
    grouped = sites.join(groups, "record_id")
    per_group = grouped.groupBy("group_id").agg((F.min("site") != F.max("site")).alias("shared"))
    marked = grouped.join(per_group, "group_id")
    counts = marked.groupBy("site").agg(
        F.count(F.lit(1)).alias("records"),
        F.count(F.when(F.col("shared"), 1)).alias("cross_site_records"),
    )
    return counts.withColumn("cross_site_share", F.col("cross_site_records") / F.col("records"))
