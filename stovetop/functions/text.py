"""Text helpers for ingredient lists and free-text recipe fields.

All of them are Spark built-ins, so they stay in the JVM.  White space means
Unicode white space (Java's ``(?U)\\s``), which includes tabs, line breaks and
no-break spaces; Spark's own ``trim`` only strips the ASCII space.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

LINE_FEED = "\n"

# The Unicode White_Space characters (the same set as Java's (?U)\s): tab,
# line feed, vertical tab, form feed, carriage return, space, next line,
# no-break space, ogham space mark, en quad through hair space, line
# separator, paragraph separator, narrow no-break space, medium mathematical
# space and ideographic space.
WHITE_SPACE = (
    "\t\n\u000b\u000c\r \u0085\u00a0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def split_lines(text: Column) -> Column:
    """Cut text at every line feed and nothing else.

    Pieces are not trimmed, empty pieces are kept (a final line feed gives a
    final empty element) and carriage returns stay.  Null stays null.
    """
    return F.split(text, LINE_FEED, -1)


def trim_unicode(text: Column) -> Column:
    """Strip leading and trailing Unicode white space (a character-set trim, no regex)."""
    return F.trim(text, F.lit(WHITE_SPACE))


def is_blank(text: Column) -> Column:
    """True for empty or white-space-only text; null for null."""
    return F.length(trim_unicode(text)) == 0


def normalize_line(text: Column) -> Column:
    """Trimmed, lower-cased ingredient line, as used for frequency counts."""
    return F.lower(trim_unicode(text))


def words(text: Column) -> Column:
    """The lower-cased words of a text in order: longest runs of letters and combining marks."""
    return F.regexp_extract_all(F.lower(text), F.lit(r"([\p{L}\p{M}]+)"))


def contains_ignore_case(text: Column, keyword: str) -> Column:
    """Literal, case-insensitive substring test (no pattern characters).

    Both sides are lower-cased with Spark's locale-independent mapping.
    """
    return F.lower(text).contains(F.lower(F.lit(keyword)))


def any_line_contains(text: Column, keyword: str) -> Column:
    """True when some line of ``text`` contains ``keyword``, ignoring case.

    A keyword without a line feed lies within one line exactly when it lies
    within the whole text, so the test runs on the text itself and stays in
    generated code.  A keyword holding a line feed can match no single line.
    Null text gives null, which a filter drops.
    """
    if LINE_FEED in keyword:
        return F.when(text.isNotNull(), F.lit(False))
    return contains_ignore_case(text, keyword)


def any_element(array: Column, predicate) -> Column:
    """True if ``predicate`` (a ``Column -> Column`` function) holds for some element."""
    return F.exists(array, predicate)
