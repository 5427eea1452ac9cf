"""URL filtering by listed rules and by association rules mined from them.

:func:`listed` applies block and allow rules for hosts and paths.  The URLs
that they decide are labels for the rest: FP-growth finds combinations of
URL tokens (host labels, path segments) that occur often enough, and keeps
those whose share of blocked URLs is high.  A combination must be blocked
under two different listed rules at least: under one alone it only restates
that rule, and says nothing about URLs outside it.  A combination that a part
of it already covers adds nothing and goes.  Tokens that only ever occur
together, such as the segments of a long path that many URLs share, count as
one, since every selection of them would be a combination of its own.

Rules are matched through an inverted index: each is filed under its rarest
token, so a URL is compared only with the rules that one of its tokens leads
to.

A null URL, and one without ``://``, has an empty host and path and no
tokens; what no rule decides is allowed.  Repeated rows are judged alike.
Columns other than the id and ``url`` are not read.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stovetop.session import Scratch

LISTED = (("net/", "block"), ("example.net/en/", "allow"), ("example.com/de/", "block"), ("org/fr/", "allow"))
LEAST_SUPPORT = 0.002
LEAST_CONFIDENCE = 0.9
LEAST_SOURCES = 2
SOURCE = "= "
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host(url: Column) -> Column:
    """What stands between the first ``://`` and the path, A-Z lower-cased."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), UPPER, LOWER)


def path(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def listed(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> tuple[Column, Column]:
    """The longest rule that fits, and its verdict; both null where none does.

    A rule ``example.net/en/`` fits that host and its subdomains, if the path starts with ``/en/``.
    """
    rule = verdict = F.lit(None).cast("string")
    for text, says in sorted(rules, key=lambda x: len(x[0])):
        domain, _, rest = text.partition("/")
        fits = F.endswith(F.concat(F.lit("."), host), F.lit(f".{domain}")) & F.startswith(path, F.lit(f"/{rest}"))
        rule, verdict = F.when(fits, F.lit(text)).otherwise(rule), F.when(fits, F.lit(says)).otherwise(verdict)
    return rule, verdict


def tokens(host: Column, path: Column) -> Column:
    """The distinct labels of the host and segments of the path, marked by where they stand."""
    names = F.transform(F.split(host, r"\."), lambda x: F.concat(F.lit("host "), x))
    parts = F.transform(F.split(path, "/"), lambda x: F.concat(F.lit("path "), x))
    return F.array_distinct(F.filter(F.concat(names, parts), lambda x: F.length(x) > 5))


def mine(labelled: DataFrame, least_support: float = LEAST_SUPPORT, least_confidence: float = LEAST_CONFIDENCE) -> DataFrame:
    """Rules from ``tokens``, ``verdict`` and ``rule`` (what gave the verdict).

    A URL fits a rule if it has a token of each group in ``items``.  ``anchors`` is the rarest of
    these groups, and ``confidence`` the share of blocked URLs among those that fit.
    """
    scratch = Scratch(labelled.sparkSession)
    source = F.when(F.col("verdict") == "block", F.concat(F.lit(SOURCE), "rule"))
    least = least_support * labelled.count()
    seen = labelled.select(F.explode("tokens").alias("token"), source.alias("source"), F.xxhash64("tokens").cast("decimal(20,0)").alias("mark"))
    counts = seen.groupBy("token", "source").agg(F.count(F.lit(1)).alias("n"), F.sum("mark").alias("mark"))
    often = F.col("source").isNotNull() & (F.col("n") >= least)
    # No rule holds a token that two listed rules don't block often enough.  URLs that have one
    # token of a group have them all, so a group counts as one token in combinations.
    useful = counts.groupBy("token").agg(
        F.sum("n").alias("n"), F.sum("mark").alias("mark"), F.count_if(often).alias("sources"), F.sum(F.when(often, F.col("n"))).alias("hits")
    ).where(F.col("sources") >= LEAST_SOURCES)
    groups = useful.groupBy("n", "mark", "hits").agg(F.array_sort(F.collect_list("token")).alias("group"))
    groups = scratch.save(groups.select("n", "group", F.col("group")[0].alias("name"), (F.col("hits") / F.col("n")).alias("confidence")), "url-tokens")
    # Groups that are a rule alone need no company.  Each of the others is in a given share of the URLs at least, so they are few.
    alone, rest = groups.where(F.col("confidence") >= least_confidence), groups.where(F.col("confidence") < least_confidence)
    names = F.array(*[F.lit(r["name"]) for r in rest.select("name").collect()]).cast("array<string>")
    items = F.array_intersect("tokens", names)
    baskets = labelled.select(F.when(source.isNotNull(), F.array_append(items, source)).otherwise(items).alias("items"))
    sets = FPGrowth(itemsCol="items", minSupport=least_support).fit(baskets).freqItemsets.select(
        F.array_sort(F.filter("items", lambda x: ~F.startswith(x, F.lit(SOURCE)))).alias("items"), "freq",
        F.exists("items", lambda x: F.startswith(x, F.lit(SOURCE))).alias("blocked"),
    )
    sure = scratch.save(
        sets.where(F.size("items") > 0).groupBy("items")
        .agg(
            F.sum(F.when(F.col("blocked"), F.col("freq"))).alias("hits"),
            F.count(F.when(F.col("blocked"), 1)).alias("sources"),
            F.sum(F.when(~F.col("blocked"), F.col("freq"))).alias("n"),
        )
        .withColumn("confidence", F.col("hits") / F.col("n"))
        .where((F.col("sources") >= LEAST_SOURCES) & (F.col("confidence") >= least_confidence)),
        "url-combinations",
    )
    # A rule goes when leaving out one of its tokens gives a rule too.
    less = sure.select("items", F.explode("items").alias("one")).select("items", F.array_remove("items", F.col("one")).alias("part"))
    covered = less.join(sure.select(F.col("items").alias("part")), "part").select("items").distinct()
    rules = sure.join(covered, "items", "left_anti").select("items", "confidence", F.explode("items").alias("name"))
    together = rules.join(rest.select("name", "n", "group"), "name").groupBy("items", "confidence").agg(
        F.collect_list("group").alias("groups"), F.min(F.struct("n", "group"))["group"].alias("anchors")
    )
    return together.select(F.col("groups").alias("items"), "anchors", "confidence").unionByName(
        alone.select(F.array("group").alias("items"), F.col("group").alias("anchors"), "confidence")
    )


def judge(pages: DataFrame, rules: Sequence[tuple[str, str]] = LISTED) -> DataFrame:
    """One row per page: ``page_id``, ``host``, ``path``, the listed ``rule`` and the ``verdict``."""
    split = pages.select("page_id", host(F.col("url")).alias("host"), path(F.col("url")).alias("path"))
    rule, verdict = listed(F.col("host"), F.col("path"), rules)
    known = split.select("*", rule.alias("rule"), verdict.alias("verdict"), tokens(F.col("host"), F.col("path")).alias("tokens"))
    mined = mine(known.where("verdict IS NOT NULL"))
    # URLs of the same tokens get the same verdict, so each combination is looked up once.
    open_sets = known.where("verdict IS NULL").select("tokens").distinct()
    filed = mined.select("items", F.explode("anchors").alias("anchor"))
    found = open_sets.select("tokens", F.explode("tokens").alias("anchor")).join(filed, "anchor").where(
        F.forall("items", lambda group: F.arrays_overlap(group, "tokens"))
    )
    blocked = found.select("tokens").distinct().withColumn("blocked", F.lit("block"))
    return known.join(blocked, "tokens", "left").select(
        "page_id", "host", "path", "rule", F.coalesce("verdict", "blocked", F.lit("allow")).alias("verdict")
    )
