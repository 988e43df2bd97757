"""Spans of days as a few bins of different widths, to join long windows by equality.

Bins of level k are 4**k days wide and begin at multiples of their width. A span is covered by
the widest bins that fit, so their number grows with the logarithm of its length; only beyond the
widest level does it grow with the length itself. Every day of the span lies in exactly one of them.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: The widest bins are 4**WIDEST days, which keeps a busy channel spread over many of them.
WIDEST = 5


def bin_of(day: Column, level: Column) -> Column:
    """The bin of the given level that a day lies in."""
    return F.call_function("shiftright", day, (level * 2).cast("int"))


def covering_bins(first: Column, last: Column) -> Column:
    """The bins that together hold the days from ``first`` to ``last``, as an array of (``level``, ``bin``)."""

    def between(start: Column, stop: Column) -> Column:
        return F.when(start < stop, F.sequence(start, stop - 1)).otherwise(F.array().cast("array<bigint>"))

    def at_level(level: int, bins: Column) -> Column:
        return F.transform(bins, lambda b: F.struct(F.lit(level).alias("level"), b.alias("bin")))

    # At each level the bins that fit run from starts[k] up to stops[k]; the next level holds their middle.
    starts = [F.shiftright(first + (4**k - 1), 2 * k) for k in range(WIDEST + 1)]
    stops = [F.shiftright(last + 1, 2 * k) for k in range(WIDEST + 1)]
    found = []
    for k in range(WIDEST + 1):
        bins = between(starts[k], stops[k])
        if k < WIDEST:
            outer = F.concat(between(starts[k], starts[k + 1] * 4), between(stops[k + 1] * 4, stops[k]))
            bins = F.when(starts[k + 1] < stops[k + 1], outer).otherwise(bins)
        found.append(at_level(k, bins))
    return F.concat(*found)
