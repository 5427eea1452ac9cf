"""Amounts at the start of ingredient lines, and the servings a recipe is for.

A number is digits with an optional decimal part (``0.5``), a fraction
(``1/2`` or ``½``), or whole digits, white space and a fraction (``1 ½``).  An
amount is one number, or two joined by ``-`` or `` to ``, at the start of the
line and followed by white space or the line's end.  The longest reading counts.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from stovetop.functions.text import trim_unicode

FRACTIONS = {"¼": 1 / 4, "½": 1 / 2, "¾": 3 / 4, "⅓": 1 / 3, "⅔": 2 / 3, "⅛": 1 / 8}

_FRACTION = rf"(?:[0-9]+/0*[1-9][0-9]*|[{''.join(FRACTIONS)}])"
_NUMBER = rf"(?:[0-9]+\s+{_FRACTION}|{_FRACTION}|[0-9]+(?:\.[0-9]+)?)"
AMOUNT = rf"(?U)^\s*({_NUMBER})(?:(?:-| to )({_NUMBER}))?(?=\s|\z)"
SERVINGS = r"^([0-9]+)(?: servings)?\z"


def _value(number: Column) -> Column:
    """A number's text as a double; null for none."""
    last = F.regexp_extract(number, r"(\S+)\z", 1)
    whole = F.regexp_extract(number, r"(?U)^([0-9]+)\s", 1).try_cast("double")
    sign = F.lit(None).cast("double")
    for char, worth in FRACTIONS.items():
        sign = F.when(last == char, F.lit(worth)).otherwise(sign)
    over = F.substring_index(last, "/", 1).try_cast("double") / F.substring_index(last, "/", -1).try_cast("double")
    part = F.when(last.contains("/"), over).otherwise(F.coalesce(sign, last.try_cast("double")))
    return F.coalesce(whole, F.lit(0.0)) + part


def amount(line: Column) -> Column:
    """``low``, ``high`` and ``text`` (the amount as written, with white space before it) of a line's
    amount; a single number is both, and without an amount the numbers are null and the text empty."""
    first, second = (F.regexp_extract(line, AMOUNT, i) for i in (1, 2))
    low = F.when(first != "", _value(first))
    return F.struct(
        low.alias("low"), F.when(second != "", _value(second)).otherwise(low).alias("high"), F.regexp_extract(line, AMOUNT, 0).alias("text")
    )


def servings(recipe_yield: Column) -> Column:
    """How many a yield such as ``4`` or ``4 servings`` is for; null for any other, and for none."""
    count = F.regexp_extract(trim_unicode(recipe_yield), SERVINGS, 1).try_cast("double")
    return F.when(count > 0, count)
