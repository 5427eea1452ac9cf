"""Minutes recovered from cook and prep times that are no ISO 8601 durations."""

from __future__ import annotations

import string

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stovetop.functions.durations import ERROR, SUCCESS, parse_durations
from stovetop.functions.text import trim_unicode
from stovetop.operators.quality import duration_minutes_long

IN_WORDS = r"(?U)^(?:ABOUT\s+)?([0-9]{1,6})\s*(?:(MIN|MINS|MINUTE|MINUTES)|HOURS?)\z"
CLOCK = r"^([0-9]{1,2}):([0-5][0-9]):[0-5][0-9]\z"
DAY_MINUTES = 1440


def repaired_durations(records: DataFrame) -> DataFrame:
    """Each unreadable time with the ``minutes`` it seems to mean, or null.

    Surrounding white space and the case of ASCII letters are ignored.  Then a text may be an ISO
    duration, a number of minutes or hours in words (``about 20 minutes``), or a clock reading
    (``1:30:00``).  Minutes wrap at 24 hours, as those of readable times do.
    """
    bad = duration_minutes_long(records).where((F.col("status") == ERROR) & F.col("raw").isNotNull())
    text = F.translate(trim_unicode(F.col("raw")), string.ascii_lowercase, string.ascii_uppercase)
    read = parse_durations(bad.select("record_id", "column", "raw", text.alias("text")), ["text"], suffix="Parsed")

    def number(pattern: str, group: int):
        return F.regexp_extract("text", pattern, group).try_cast("int")

    spoken = number(IN_WORDS, 1) * F.when(F.regexp_extract("text", IN_WORDS, 2) != "", 1).otherwise(60)
    minutes = (
        F.when(F.col("textParsed.transform_status") == SUCCESS, F.col("textParsed.value"))
        .when(F.col("text").rlike(IN_WORDS), spoken % DAY_MINUTES)
        .when(F.col("text").rlike(CLOCK), (number(CLOCK, 1) * 60 + number(CLOCK, 2)) % DAY_MINUTES)
    )
    return read.select("record_id", "column", "raw", minutes.cast("int").alias("minutes"))
