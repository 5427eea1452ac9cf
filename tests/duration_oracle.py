"""Brute-force duration parser used as a test oracle.

It follows the duration rule of the library with Python's ``re`` and exact
``Fraction`` arithmetic, one string at a time.
"""

from __future__ import annotations

import re
from fractions import Fraction

_NUM = r"([0-9]+(?:[.,][0-9]+)?)"
_RE = re.compile(
    rf"([+-])?P(?:{_NUM}Y)?(?:{_NUM}M)?(?:{_NUM}W)?(?:{_NUM}D)?(?:T(?:{_NUM}H)?(?:{_NUM}M)?(?:{_NUM}S)?)?",
    re.ASCII,
)
_SECONDS = {4: 604800, 5: 86400, 6: 3600, 7: 60, 8: 1}


def _num(text):
    return Fraction(text.replace(",", ".")) if text else Fraction(0)


def parse(raw, wrap_days=True):
    """(status, minutes) for one raw duration text."""
    if raw is None or raw.strip() == "" or re.fullmatch(r"[+-]?P", raw):
        return ("ERROR", 0)
    m = _RE.fullmatch(raw)
    if not m:
        return ("ERROR", 0)
    total = sum(_num(m.group(g)) * s for g, s in _SECONDS.items())
    if total >= 10**9 * 86400:
        return ("ERROR", 0)
    if m.group(1) == "-":
        total = -total
    if wrap_days:
        return ("SUCCESS", int((total % 86400) // 60))
    if _num(m.group(2)) != 0 or _num(m.group(3)) != 0:
        return ("ERROR", 0)
    return ("SUCCESS", int(total // 60))
