"""Channel-code patterns of bulk selections.

A pattern matches a whole code: ``*`` is any run of characters (also none),
``?`` exactly one character, every other character itself, case-sensitive.
Validated selection codes never hold ``%``, ``_`` or ``\\``, so translating
``*``/``?`` to SQL ``LIKE`` wildcards is an exact equivalent and keeps the
match inside Spark's generated code.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

CODES = ["network", "station", "location", "channel"]


def has_wildcard(pattern: Column) -> Column:
    """True when a code pattern holds ``*`` or ``?``."""
    return pattern.contains("*") | pattern.contains("?")


def code_matches(value: Column, pattern: Column) -> Column:
    """Whole-code wildcard match of ``value`` against ``pattern``."""
    like_pattern = F.translate(pattern, "*?", "%_")
    return F.when(~has_wildcard(pattern), value == pattern).otherwise(
        F.call_function("like", value, like_pattern)
    )


def source_name(net: Column, sta: Column, loc: Column, cha: Column) -> Column:
    """``NET_STA_LOC_CHA`` name of a channel, blank location left empty."""
    return F.concat_ws("_", net, sta, loc, cha)
