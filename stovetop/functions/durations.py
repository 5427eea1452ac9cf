"""ISO 8601 durations, parsed with Spark's own expressions.

Recipe sites publish cooking and preparation times as ISO 8601 durations
(``PT1H15M``).  The parse runs inside whole-stage generated code with no
Python worker.  Grammar, matched exactly (case-sensitive, untrimmed, ASCII
digits)::

    [+|-] P [nY] [nM] [nW] [nD] [ T [nH] [nM] [nS] ]

``n`` is digits optionally followed by ``.`` or ``,`` and more digits.  A
bare ``P`` is rejected and ``PT`` is zero.  Years and months have no fixed
length: the day-wrapped parse ignores them and the elapsed parse rejects a
non-zero one.  A magnitude that reaches 10^9 days is rejected as absurd.

Both parses only need ``floor(r)``, the signed total ``r`` in whole seconds
rounded down: minutes of the day are ``pmod(floor(r), 86400) div 60`` and
elapsed minutes ``floor(r) div 60`` (rounding toward minus infinity).  Whole
seconds are summed as longs; fractions are summed exactly as integer counts
of 10^-31 seconds in scale-0 decimals.  Fraction digits past the thirty-first
only count as "a little more", which decides how a negative total is floored.

The parse is a DataFrame transform of a few chained projections rather than
one nested expression: each step reads the previous step's columns, so the
optimizer keeps the steps apart and no sub-expression is planned or
evaluated twice.  Added columns keep the input's column order after it.
"""

from __future__ import annotations

from collections.abc import Iterable
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Status words of a parsed duration.
SUCCESS = "SUCCESS"
ERROR = "ERROR"

_NUM = r"[0-9]+(?:[.,][0-9]+)?"
ISO_DURATION_PATTERN = (
    rf"^[+-]?P(?:{_NUM}Y)?(?:{_NUM}M)?(?:{_NUM}W)?(?:{_NUM}D)?(?:T(?:{_NUM}H)?(?:{_NUM}M)?(?:{_NUM}S)?)?\z"
)

# Seconds in each unit with a fixed length.
WEEK, DAY, HOUR, MINUTE, SECOND = 604800, 86400, 3600, 60, 1
LIMIT_SECONDS = 10**9 * DAY  # magnitudes at or above this are rejected
_FRACTION_DIGITS = 31  # times the seconds of a week, the most that a decimal holds
# A non-zero fraction digit past those, before a unit of fixed length.
_FINER = rf"\.[0-9]{{{_FRACTION_DIGITS},}}[1-9][0-9]*[WDHS]|T.*\.[0-9]{{{_FRACTION_DIGITS},}}[1-9][0-9]*M"
_FRACTION_UNIT = Decimal(10**_FRACTION_DIGITS)


def _strip_before(text: Column, *letters: str) -> Column:
    """Drop everything up to the last of ``letters`` (each at most once in ``text``)."""
    for letter in letters:
        text = F.substring_index(text, letter, -1)
    return text


def _unit_text(section: Column, letter: str, earlier: tuple[str, ...]) -> Column:
    """The number written before ``letter`` in a date or time section, or ''."""
    before = _strip_before(F.substring_index(section, letter, 1), *earlier)
    return F.when(section.contains(letter), before).otherwise(F.lit(""))


def _tmp(column: str, name: str) -> str:
    return f"__duration_{column}_{name}"


def _stage_sections(column: str) -> dict[str, Column]:
    raw = F.col(column)
    matched = raw.rlike(ISO_DURATION_PATTERN) & ~raw.isin("P", "+P", "-P")
    # Everything after the single 'P', with ',' read as a decimal point.
    body = F.translate(F.substring_index(raw, "P", -1), ",", ".")
    return {
        _tmp(column, "ok"): F.coalesce(matched, F.lit(False)),
        _tmp(column, "neg"): raw.startswith("-"),
        _tmp(column, "body"): F.when(matched, body),
    }


def _stage_split(column: str) -> dict[str, Column]:
    body = F.col(_tmp(column, "body"))
    return {
        _tmp(column, "date"): F.substring_index(body, "T", 1),
        _tmp(column, "time"): F.when(body.contains("T"), F.substring_index(body, "T", -1)).otherwise(F.lit("")),
    }


def _stage_units(column: str) -> dict[str, Column]:
    date, time = F.col(_tmp(column, "date")), F.col(_tmp(column, "time"))
    return {
        _tmp(column, "Y"): _unit_text(date, "Y", ()),
        _tmp(column, "Mo"): _unit_text(date, "M", ("Y",)),
        _tmp(column, "W"): _unit_text(date, "W", ("Y", "M")),
        _tmp(column, "D"): _unit_text(date, "D", ("Y", "M", "W")),
        _tmp(column, "H"): _unit_text(time, "H", ()),
        _tmp(column, "Mi"): _unit_text(time, "M", ("H",)),
        _tmp(column, "S"): _unit_text(time, "S", ("H", "M")),
    }


_TIMED = (("W", WEEK), ("D", DAY), ("H", HOUR), ("Mi", MINUTE), ("S", SECOND))


def _stage_numbers(column: str) -> dict[str, Column]:
    cols: dict[str, Column] = {}
    for unit, _ in _TIMED:
        text = F.col(_tmp(column, unit))
        cols[_tmp(column, unit + "_int")] = F.substring_index(text, ".", 1)
        # Fraction digits as an integer text of fixed length; null (no work) without a fraction.
        fraction = F.substring(F.substring_index(text, ".", -1), 1, _FRACTION_DIGITS)
        cols[_tmp(column, unit + "_frac")] = F.when(text.contains("."), F.rpad(fraction, _FRACTION_DIGITS, "0"))
    calendar = F.lit(False)
    for unit in ("Y", "Mo"):
        calendar = calendar | (F.length(F.translate(F.col(_tmp(column, unit)), "0.", "")) > 0)
    cols[_tmp(column, "calendar")] = calendar
    return cols


def _stage_totals(column: str) -> dict[str, Column]:
    too_big = F.lit(False)
    whole = F.lit(0).cast("bigint")
    fraction = F.lit(Decimal(0)).cast("decimal(38,0)")
    for unit, seconds in _TIMED:
        integer = F.col(_tmp(column, unit + "_int"))
        # Any part at or above the limit makes the total too big, whatever
        # the other parts are: they all share one sign.
        cap = -(-LIMIT_SECONDS // seconds)
        # Digits that do not fit a long are far beyond the limit.
        value = F.when(integer == "", F.lit(0).cast("bigint")).otherwise(integer.try_cast("bigint"))
        too_big = too_big | value.isNull() | (value >= cap)
        whole = whole + F.least(F.coalesce(value, F.lit(cap)), F.lit(cap)) * F.lit(seconds)
        frac = F.col(_tmp(column, unit + "_frac")).try_cast("decimal(31,0)")
        fraction = fraction + F.coalesce(frac, F.lit(Decimal(0))).cast("decimal(31,0)") * F.lit(Decimal(seconds))
    # Decimal arithmetic is the slow part; most durations have no fraction.
    has_fraction = F.col(_tmp(column, "body")).contains(".")
    return {
        _tmp(column, "whole"): whole,
        _tmp(column, "has_fraction"): F.coalesce(has_fraction, F.lit(False)),
        _tmp(column, "fraction"): F.when(has_fraction, fraction.cast("decimal(38,0)")),
        _tmp(column, "finer"): F.when(has_fraction, F.col(_tmp(column, "body")).rlike(_FINER)),
        _tmp(column, "too_big"): too_big,
    }


def _stage_floor_seconds(column: str) -> dict[str, Column]:
    fraction = F.col(_tmp(column, "fraction"))
    unit = F.lit(_FRACTION_UNIT)
    rest = F.pmod(fraction, unit)
    has_fraction = F.col(_tmp(column, "has_fraction"))
    fraction_seconds = F.when(has_fraction, ((fraction - rest) / unit).cast("bigint")).otherwise(F.lit(0).cast("bigint"))
    rounds_down = has_fraction & ((rest > 0) | F.col(_tmp(column, "finer")))
    magnitude = F.col(_tmp(column, "whole")) + fraction_seconds
    floor_seconds = F.when(
        F.col(_tmp(column, "neg")), -magnitude - F.when(rounds_down, F.lit(1)).otherwise(F.lit(0))
    ).otherwise(magnitude)
    ok = F.col(_tmp(column, "ok")) & ~F.col(_tmp(column, "too_big")) & (magnitude < LIMIT_SECONDS)
    return {_tmp(column, "floor"): floor_seconds.cast("bigint"), _tmp(column, "valid"): ok}


def _floor_minutes(seconds: Column) -> Column:
    """floor(seconds / 60) for a long that is exact in a double (|x| < 2^53)."""
    return F.floor((seconds - F.pmod(seconds, F.lit(60))) / F.lit(60.0)).cast("bigint")


def _status_struct(ok: Column, minutes: Column, minutes_type: str) -> Column:
    return F.struct(
        F.when(ok, F.lit(SUCCESS)).otherwise(F.lit(ERROR)).alias("transform_status"),
        F.when(ok, minutes).otherwise(F.lit(0)).cast(minutes_type).alias("value"),
    )


_STAGES = (_stage_sections, _stage_split, _stage_units, _stage_numbers, _stage_totals, _stage_floor_seconds)
_BUILT: dict[tuple, list[dict[str, Column]]] = {}


def _result_columns(column: str, suffix: str, wrap_days: bool) -> dict[str, Column]:
    floor_seconds = F.col(_tmp(column, "floor"))
    valid = F.col(_tmp(column, "valid"))
    if wrap_days:
        minutes = _floor_minutes(F.pmod(floor_seconds, F.lit(DAY)))
        return {column + suffix: _status_struct(valid, minutes, "int")}
    ok = valid & ~F.col(_tmp(column, "calendar"))
    return {column + suffix: _status_struct(ok, _floor_minutes(floor_seconds), "bigint")}


def _steps(columns: tuple[str, ...], wrap_days: bool, suffix: str) -> list[dict[str, Column]]:
    """The projections of a parse, built once per process and reused.

    Columns refer to inputs by name only, so the same objects serve every
    DataFrame; this saves rebuilding a few hundred expressions per plan.
    """
    key = (columns, wrap_days, suffix)
    if key not in _BUILT:
        steps = []
        for stage in _STAGES:
            step: dict[str, Column] = {}
            for column in columns:
                step.update(stage(column))
            steps.append(step)
        results: dict[str, Column] = {}
        for column in columns:
            results.update(_result_columns(column, suffix, wrap_days))
        steps.append(results)
        _BUILT[key] = steps
    return _BUILT[key]


def parse_durations(
    df: DataFrame,
    columns: Iterable[str] = ("cookTime", "prepTime"),
    wrap_days: bool = True,
    suffix: str = "Processed",
) -> DataFrame:
    """Add ``<column><suffix>``: a struct ``(transform_status, value)`` per column.

    With ``wrap_days`` (the default) ``value`` is whole minutes of the day,
    an ``int``: the signed total is wrapped into 0..86399 seconds and then
    floored, so ``PT25H`` is 60 and ``-PT5M`` is 1435.  Without it ``value``
    is true elapsed whole minutes, a ``bigint`` that may be negative or span
    days, and a non-zero year or month part is an error.  Null, blank,
    unmatched or absurd text gives ``('ERROR', 0)``.
    """
    *stages, results = _steps(tuple(columns), wrap_days, suffix)
    parsed = df
    for step in stages:
        parsed = parsed.withColumns(step)
    parsed = parsed.withColumns(results)
    kept = [c for c in parsed.columns if not c.startswith("__duration_") and c not in results]
    # The results pass through a one-element generator.  A later filter on
    # them (say, status = 'ERROR') cannot be pushed below a generator, so it
    # is evaluated on the computed values instead of being rewritten into a
    # copy of every parse step.
    packed = F.array(F.struct(*[F.col(name).alias(name) for name in results]))
    return parsed.select(*kept, F.inline(packed))
