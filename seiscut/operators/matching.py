"""Selections against the section index and the channel summary.

Matching is an equi-join. Patterns are first resolved against the channel
catalog (one row per channel: small, bounded by the number of channels and
not by data volume): literal codes join on equality, patterns with a literal
network join on the network, and only patterns with a wildcard network
first meet the distinct networks. The days on which a section matching a concrete
(selection, channel) row can start (from the look-back bound to the window end,
clamped to the channel's extent) are covered by time bins, some forty at most for
decades, and joined to the index on channel and bin. The bin in the key splits a
hot channel across many tasks, and bins of a window do not overlap, so no pair is
produced twice.

Requests share sections, so there are many more pairs than sections. The sections are
numbered once in delivery order; pairs carry only that number, and meet the section's
columns at the end.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seiscut.functions.patterns import CODES, code_matches, has_wildcard
from seiscut.functions.timebins import bin_of, covering_bins
from seiscut.functions.timeconv import NS_PER_DAY, floor_div
from seiscut.operators.ordering import number_within
from seiscut.operators.ranges import with_marks
from seiscut.session import keep, materialize

LOOKBACK_DAYS = 10

# Index columns that identify a matched section (all but version).
SECTION_COLUMNS = [
    "network", "station", "location", "channel", "quality", "start_ns", "end_ns",
    "samplerate", "filename", "byteoffset", "bytes", "hash", "timeindex",
    "timespans", "timerates", "format", "filemodtime", "updated", "scanned",
]
# Delivery order of a request's matches.
DELIVERY_ORDER = SECTION_COLUMNS + ["req_start_ns", "req_end_ns"]

MATCH_COLUMNS = [
    "request_id", "seq", "network", "station", "location", "channel", "quality",
    "start_ns", "end_ns", "samplerate", "filename", "byteoffset", "bytes",
    "timeindex", "updated", "req_start_ns", "req_end_ns",
]


#: Sections (in delivery order) of a request that are numbered together.
_STEP = 1 << 14


def channel_catalog(index: DataFrame) -> DataFrame:
    """One row per channel of the index with its extent over all qualities.

    Its size is bounded by the number of channels, not by the data volume,
    which is what lets the pattern joins broadcast it.
    """
    return index.groupBy(*CODES).agg(
        F.min("start_ns").alias("earliest_ns"), F.max("end_ns").alias("latest_ns")
    )


def _any_wild(prefix: str = "") -> Column:
    cond = None
    for c in CODES:
        t = has_wildcard(F.col(f"{prefix}{c}"))
        cond = t if cond is None else cond | t
    return cond


def resolve_patterns(sel: DataFrame, channels: DataFrame, extra_cond=None) -> DataFrame:
    """Pair each selection with every channel whose codes match its patterns.

    ``channels`` holds concrete codes and any other columns; they are
    prefixed ``ch_`` in the result. Selection code columns are replaced by
    the channel's codes.
    """
    ch = channels.select(*[F.col(c).alias(f"ch_{c}") for c in channels.columns])
    literal = sel.where(~_any_wild())
    netlit = sel.where(_any_wild() & ~has_wildcard(F.col("network")))
    netwild = sel.where(has_wildcard(F.col("network")))

    # Networks are few: distinct patterns meet distinct networks, the rest is an equality join.
    patterns = netwild.select(F.col("network").alias("_pattern")).distinct()
    networks = ch.select(F.col("ch_network").alias("_network")).distinct()
    reached = patterns.join(networks, code_matches(F.col("_network"), F.col("_pattern")))

    def cond_rest(codes):
        out = None
        for c in codes:
            t = code_matches(F.col(f"ch_{c}"), F.col(c))
            out = t if out is None else out & t
        return out

    parts = [
        literal.join(
            ch, [literal[c] == ch[f"ch_{c}"] for c in CODES], "inner"
        ),
        netlit.join(
            ch, (netlit["network"] == ch["ch_network"]) & cond_rest(CODES[1:]), "inner"
        ),
        netwild.join(reached, netwild["network"] == reached["_pattern"])
        .join(ch, (F.col("_network") == ch["ch_network"]) & cond_rest(CODES[1:]))
        .drop("_pattern", "_network"),
    ]
    out = parts[0].unionByName(parts[1]).unionByName(parts[2])
    if extra_cond is not None:
        out = out.where(extra_cond)
    out = out.drop(*CODES)
    for c in CODES:
        out = out.withColumnRenamed(f"ch_{c}", c)
    return out


def resolve_wildcards(sel: DataFrame, summary: DataFrame) -> DataFrame:
    """Resolve wildcard or open selections through a channel summary.

    One row per (selection, summary channel) whose four codes match and whose
    extent overlaps the window (closed bounds). An open start becomes the
    channel's earliest_ns and an open end its latest_ns.
    """
    extents = summary.select(*CODES, "earliest_ns", "latest_ns")
    overlap = (F.col("req_start_ns").isNull() | (F.col("req_start_ns") <= F.col("ch_latest_ns"))) & (
        F.col("req_end_ns").isNull() | (F.col("req_end_ns") >= F.col("ch_earliest_ns"))
    )
    out = resolve_patterns(sel, extents, overlap)
    return out.withColumn(
        "req_start_ns", F.coalesce(F.col("req_start_ns"), F.col("ch_earliest_ns"))
    ).withColumn(
        "req_end_ns", F.coalesce(F.col("req_end_ns"), F.col("ch_latest_ns"))
    ).drop("ch_earliest_ns", "ch_latest_ns")


def lookback_floor(req_start: Column, days: int | None) -> Column:
    """UTC midnight of the window start's date minus ``days`` (NULL when off or open)."""
    if days is None:
        return F.lit(None).cast("long")
    return (floor_div(req_start, NS_PER_DAY) - days) * NS_PER_DAY


def ordered_sections(index: DataFrame) -> DataFrame:
    """The distinct sections of the index, numbered from 1 in delivery order (``section``); versions do not count.

    Their time indexes are read here, once, and not for every request that a section serves.
    """
    distinct = index.select(*SECTION_COLUMNS).dropDuplicates(SECTION_COLUMNS)
    return materialize(with_marks(number_within(distinct, [], SECTION_COLUMNS, seq_col="section")))


def pair_sections(
    sections: DataFrame,
    sel: DataFrame,
    *,
    lookback_days: int | None = LOOKBACK_DAYS,
    apply_quality: bool = True,
    by_line: bool = True,
) -> DataFrame:
    """All pairs of a selection and one of the ``sections`` (see :func:`ordered_sections`).

    A section pairs with a selection when its codes match the patterns, its
    closed span overlaps the window (open bounds unbounded), it starts no
    earlier than the look-back floor, and its quality passes the request's
    quality option (D, R, Q keep only that quality; B and M keep all). With
    ``by_line`` off, a request's equal windows count once, whatever lines hold them.
    """
    lines = ["line_no", "item_no"] if by_line else []
    sel = sel.select("request_id", *lines, *CODES, "req_start_ns", "req_end_ns", "quality")
    catalog = keep(channel_catalog(sections))
    conc = resolve_patterns(sel, catalog)
    floor = lookback_floor(F.col("req_start_ns"), lookback_days)
    lo = F.greatest(F.col("ch_earliest_ns"), floor)
    hi = F.least(F.col("ch_latest_ns"), F.col("req_end_ns"))
    conc = (
        conc.withColumn("_floor", floor)
        .where(lo <= hi)
        .withColumn("_in", F.explode(covering_bins(floor_div(lo, NS_PER_DAY), floor_div(hi, NS_PER_DAY))))
        .drop("ch_earliest_ns", "ch_latest_ns")
        .withColumnRenamed("quality", "req_quality")
    )
    conc = materialize(conc if by_line else conc.distinct())
    # A section is needed once for each width of bins in which its channel is looked for; mostly that is one.
    widths = conc.groupBy(*CODES).agg(F.collect_set("_in.level").alias("_levels"))
    idx = sections.join(widths, CODES).withColumn("_level", F.explode("_levels"))
    start_bin = bin_of(floor_div(F.col("start_ns"), NS_PER_DAY), F.col("_level"))
    idx = idx.withColumn("_in", F.struct(F.col("_level").alias("level"), start_bin.alias("bin"))).drop("_level", "_levels")
    pairs = conc.join(idx, [*CODES, "_in"], "inner")
    cond = (
        (F.col("req_end_ns").isNull() | (F.col("start_ns") <= F.col("req_end_ns")))
        & (F.col("req_start_ns").isNull() | (F.col("end_ns") >= F.col("req_start_ns")))
        & (F.col("_floor").isNull() | (F.col("start_ns") >= F.col("_floor")))
    )
    if apply_quality:
        cond = cond & (
            ~F.col("req_quality").isin("D", "R", "Q") | (F.col("quality") == F.col("req_quality"))
        )
    return pairs.where(cond).drop("_in", "_floor")


def match_sections(
    index: DataFrame, sel: DataFrame, *, lookback_days: int | None = LOOKBACK_DAYS
) -> DataFrame:
    """Index sections covered by each request's selections, numbered by ``seq``.

    Returns every section column plus request_id, seq, req_start_ns, req_end_ns and the marks of the time index.
    """
    sections = ordered_sections(index)
    pairs = pair_sections(sections, sel, lookback_days=lookback_days, by_line=False)
    pairs = pairs.select("request_id", "section", "req_start_ns", "req_end_ns")
    order = ["section", "req_start_ns", "req_end_ns"]
    numbered = materialize(number_within(pairs, ["request_id"], order, step=F.expr(f"section div {_STEP}")))
    # The wide columns of the sections are far larger in memory than on disk, so they are not broadcast.
    return numbered.join(sections.hint("merge"), "section").drop("section")


def route_via_summary(sel: DataFrame, summary: DataFrame) -> DataFrame:
    """Selections as the service sees them with a summary configured.

    Literal, closed selections pass unchanged; every other one is replaced by
    its resolved concrete rows.
    """
    direct = sel.where(~F.col("wild"))
    resolved = resolve_wildcards(sel.where(F.col("wild")), summary)
    return direct.unionByName(resolved.select(*direct.columns))


def match_sections_via_summary(
    index: DataFrame,
    sel: DataFrame,
    summary: DataFrame,
    *,
    lookback_days: int | None = LOOKBACK_DAYS,
) -> DataFrame:
    """Like :func:`match_sections`, with wildcard and open lines resolved through ``summary``."""
    return match_sections(index, route_via_summary(sel, summary), lookback_days=lookback_days)


__all__ = [
    "channel_catalog", "ordered_sections", "resolve_wildcards", "pair_sections", "match_sections",
    "match_sections_via_summary", "route_via_summary", "resolve_patterns",
]
