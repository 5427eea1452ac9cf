"""Versions of recipe pages with the time each was valid.

A version is a longest run of successive fetches of a url with equal content.
The history is one table with a row per distinct fetch: the first fetch of a
version carries its number, end, number of fetches and content, the others
only a digest of what they saw.  They cost little and let a record that
arrives late split a version, or join two, without the original crawl.

Rows are ordered by ranges over all urls, not url by url, so a page fetched
very often is spread over tasks.  Where a url crosses from one range into the
next, the versions are counted on from there; at most two urls a range do.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stovetop.session import Scratch

CONTENT = ("name", "ingredients", "image", "cookTime", "prepTime", "recipeYield", "datePublished", "description")
ORDER = ("fetched_at", "record_id", "digest")
HISTORY_COLUMNS = ("url", "version", "valid_from", "valid_to", "record_id", "fetches", *CONTENT)


def content_digest() -> Column:
    """Equal for rows whose content is equal, null included."""
    fields = [F.coalesce(F.concat(F.octet_length(c), F.lit(":"), F.col(c)), F.lit("-")) for c in CONTENT]
    return F.unhex(F.sha2(F.concat(*fields), 256))


def _numbered_runs(fetches: DataFrame, scratch: Scratch) -> DataFrame:
    """``fetches`` (url and ``ORDER``, no row twice) with the ``version`` each belongs to, and whether it ``begins`` one."""
    dealt = fetches.repartitionByRange("url", *ORDER).withColumn("range", F.spark_partition_id())
    own = Window.partitionBy("range", "url").orderBy(*ORDER)
    # Within a range: how many versions began since its first row of the url, for which ``changed`` is null.
    counted = dealt.withColumn("changed", F.col("digest") != F.lag("digest").over(own))
    counted = scratch.save(counted.withColumn("within", F.sum(F.coalesce(F.col("changed").cast("int"), F.lit(0))).over(own)), "fetches")

    edges = counted.groupBy("range").agg(F.array_distinct(F.array(F.min("url"), F.max("url"))).alias("urls"))
    edges = edges.select("range", F.explode("urls").alias("url"))
    place = F.struct(*ORDER)
    pieces = counted.join(F.broadcast(edges), ["range", "url"]).groupBy("url", "range").agg(
        F.max("within").alias("more"), F.min_by("digest", place).alias("first"), F.max_by("digest", place).alias("last")
    )
    along = Window.partitionBy("url").orderBy("range")
    pieces = pieces.withColumn("fresh", F.coalesce(F.col("first") != F.lag("last").over(along), F.lit(True)))
    start = F.sum(F.col("fresh").cast("int") + F.col("more")).over(along) - F.col("more")
    placed = counted.join(F.broadcast(pieces.select("url", "range", "fresh", start.alias("start"))), ["range", "url"], "left")
    version = (F.coalesce("start", F.lit(1)) + F.col("within")).cast("int")
    return placed.select("url", *ORDER, version.alias("version"), F.coalesce("changed", "fresh", F.lit(True)).alias("begins"))


def history_rows(known: DataFrame, batch: DataFrame) -> DataFrame:
    """The history table's rows after the records of ``batch`` join those of ``known``.

    ``known`` holds rows of this function, of whole urls.  Batches may come in any
    order and overlap.  Records without a url are left out.
    """
    scratch = Scratch(batch.sparkSession)
    new = scratch.save(batch.where("url IS NOT NULL").select("url", "fetched_at", "record_id", content_digest().alias("digest"), *CONTENT), "batch")
    fetches = known.select("url", *ORDER).unionByName(new.select("url", *ORDER)).distinct()
    runs = _numbered_runs(fetches, scratch)

    # Each fetch counts for its version; the first one also ends the version before.
    begun, moment = F.when(F.col("begins"), F.struct(*ORDER)), F.lit(None).cast("timestamp")

    def row(version: Column, fetches: int, first: Column, valid_to: Column) -> Column:
        return F.struct(version.alias("version"), F.lit(fetches).alias("fetches"), first.alias("first"), valid_to.alias("valid_to"))

    counts = row(F.col("version"), 1, begun, moment)
    ends = row(F.col("version") - 1, 0, F.when(~F.col("begins"), F.struct(*ORDER)), F.col("fetched_at"))
    told = runs.select("url", F.inline(F.when(F.col("begins") & (F.col("version") > 1), F.array(counts, ends)).otherwise(F.array(counts))))
    versions = told.groupBy("url", "version").agg(F.max("first").alias("first"), F.max("valid_to").alias("valid_to"), F.sum("fetches").alias("fetches"))
    versions = versions.select("url", "first.*", "version", "valid_to", "fetches")
    held = known.where("version IS NOT NULL").select("url", "digest", F.struct(*CONTENT).alias("content"))
    held = held.unionByName(new.select("url", "digest", F.struct(*CONTENT).alias("content")))
    contents = held.groupBy("url", "digest").agg(F.first("content").alias("content"))
    versions = versions.join(contents, ["url", "digest"]).select("url", *ORDER, "version", "valid_to", "fetches", "content.*")
    return versions.unionByName(runs.where("NOT begins").select("url", *ORDER), allowMissingColumns=True)


def versions(history: DataFrame) -> DataFrame:
    """One row per url and version of a history table."""
    return history.where("version IS NOT NULL").withColumn("valid_from", F.col("fetched_at")).select(*HISTORY_COLUMNS)


def valid_on(history: DataFrame, moment: str) -> DataFrame:
    """What each page said at ``moment`` (a timestamp's text); pages first fetched later have no row."""
    at = F.lit(moment).cast("timestamp")
    return versions(history).where((F.col("valid_from") <= at) & (F.col("valid_to").isNull() | (F.col("valid_to") > at)))
