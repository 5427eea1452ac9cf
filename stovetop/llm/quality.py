"""Quality rules for documents, as a short-circuit cascade of column expressions.

:func:`measured` counts words, symbols and repeats of each text.  A
:class:`Rule` rejects a document by a condition on the text or its counts.
:func:`rule_order` times every rule on a sample and counts what it rejects;
rules that reject most for their cost come first.  :func:`rejected` chains
them, so a document is judged only until one rule rejects it.  The order
changes the work, never the verdict.

Everything is built from Spark's own functions.  Words are runs of characters
other than the space and the five ASCII control characters for white space.
A null text has no words.  Texts shorter than a window have no repeats.
Columns of the input keep their names and values; the results are expressions
over ``text``, so names that they use inside can't clash.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WINDOW = 8
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
SYMBOLS = "[#*$%&|<>]"
SPACE = r"[\x20\x09-\x0D]+"
SAMPLE_ROWS = 500


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often it is used."""
    return F.element_at(F.transform(F.array(value), use), 1)


def _words(text: Column) -> Column:
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), SPACE), "")


def _repeated_words(words: Column) -> Column:
    """Words inside windows of ``WINDOW`` words that occur twice or more, first ones included."""

    def covered(places: Column) -> Column:
        # Each window adds the words up to the next one's start, or all of its own.
        step = F.transform(
            F.sequence(F.lit(2), F.size(places)), lambda i: F.least(F.lit(WINDOW), F.get(places, i - 1) - F.get(places, i - 2))
        )
        return F.when(F.size(places) < 2, F.lit(0)).otherwise(F.aggregate(step, F.lit(WINDOW), lambda total, x: total + x))

    def repeated(windows: Column) -> Column:
        placed = F.array_sort(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

        def places(rows: Column) -> Column:
            same = F.filter(
                rows,
                lambda row, k: (F.get(rows, k - 1)["h"] == row["h"]) | (F.get(rows, k + 1)["h"] == row["h"]),
            )
            return _with(F.array_sort(F.transform(same, lambda row: row["i"])), covered)

        return F.when(F.size(F.array_distinct(windows)) == F.size(windows), F.lit(0)).otherwise(_with(placed, places))

    windows = F.transform(
        F.sequence(F.lit(0), F.size(words) - WINDOW), lambda i: F.xxhash64(*[F.get(words, i + k) for k in range(WINDOW)])
    )
    return F.when(F.size(words) <= WINDOW, F.lit(0)).otherwise(_with(windows, repeated)).cast("long")


def _symbols(text: Column) -> Column:
    return (F.length(text) - F.length(F.regexp_replace(text, SYMBOLS, ""))).cast("long")


def _repeated_lines(text: Column) -> Column:
    lines = F.filter(F.split(F.coalesce(text, F.lit("")), "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    return _with(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long")


def measures(text: Column) -> Column:
    """A struct of ``n_words``, ``word_chars`` (characters in words), ``n_symbols``,
    ``n_dup_lines`` (lines equal to an earlier one) and ``n_repeat_words``."""

    def count(words: Column) -> Column:
        inside = F.array_join(words, "")
        return F.struct(
            F.size(words).cast("long").alias("n_words"),
            F.length(inside).cast("long").alias("word_chars"),
            _symbols(inside).alias("n_symbols"),
            _repeated_lines(text).alias("n_dup_lines"),
            _repeated_words(words).alias("n_repeat_words"),
        )

    return _with(_words(text), count)


@dataclass(frozen=True)
class Rule:
    """``rejects`` maps the text column to a boolean that is never null."""

    name: str
    rejects: Callable[[Column], Column]


def _n_words(text: Column) -> Column:
    return F.size(_words(text))


BASE_RULES = (
    Rule("few words", lambda text: _n_words(text) < MIN_WORDS),
    Rule(
        "repeated passages",
        lambda text: _with(_words(text), lambda w: 100 * _repeated_words(w) > MAX_REPEATED_PERCENT * F.size(w)),
    ),
)
RULES = (
    Rule("symbols", lambda text: _with(_words(text), lambda w: 5 * _symbols(F.array_join(w, "")) > F.size(w))),
    Rule("repeated lines", lambda text: 2 * _repeated_lines(text) > F.size(F.split(F.coalesce(text, F.lit("")), "\n"))),
    # Text of n words has many times sqrt(n) different ones, at any length.
    Rule("few different words", lambda text: _with(_words(text), lambda w: F.pow(F.size(F.array_distinct(w)), 2) < 4 * F.size(w))),
    Rule("long words", lambda text: _with(_words(text), lambda w: F.length(F.array_join(w, "")) > 25 * F.size(w))),
)


def rule_order(documents: DataFrame, rules: Sequence[Rule], sample_rows: int = SAMPLE_ROWS) -> list[Rule]:
    """The rules by rejections per second on the first ``sample_rows`` rows, best first."""
    sample = documents.select("text").limit(sample_rows).persist()
    try:
        sample.count()
        worth = []
        for rule in rules:
            begun = time.perf_counter()
            found = sample.select(F.count(F.when(rule.rejects(F.col("text")), 1)).alias("n")).first()["n"]
            worth.append((found / (time.perf_counter() - begun), rule))
        return [rule for _, rule in sorted(worth, key=lambda x: -x[0])]
    finally:
        sample.unpersist()


def rejected(text: Column, rules: Sequence[Rule]) -> Column:
    """Whether a rule rejects the text; rules behind the first that does are not evaluated."""
    verdict = F.lit(False)
    for rule in reversed(rules):
        verdict = F.when(rule.rejects(text), F.lit(True)).otherwise(verdict)
    return verdict


def measured(documents: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """One row per document: ``doc_id``, its measures, ``base_failed`` and ``kept``."""
    order = rule_order(documents, rules)
    counts = documents.select("doc_id", "text", F.explode(F.array(measures(F.col("text")))).alias("m"))
    failed = (F.col("m.n_words") < MIN_WORDS) | (100 * F.col("m.n_repeat_words") > MAX_REPEATED_PERCENT * F.col("m.n_words"))
    kept = F.when(failed, F.lit(False)).otherwise(~rejected(F.col("text"), order))
    return counts.select("doc_id", "m.*", failed.alias("base_failed"), kept.alias("kept"))


def clean(documents: DataFrame, rules: Sequence[Rule] = BASE_RULES + RULES) -> DataFrame:
    """The rows whose text no rule rejects, with all their columns."""
    return documents.where(~rejected(F.col("text"), rule_order(documents, rules)))
