"""The channel summary: build, refresh, compare and list.

The summary holds one row per channel, so every operation here is an
aggregation by channel (partial aggregation before the shuffle) or a join
of two tables of that size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seiscut.functions.patterns import CODES
from seiscut.functions.timeconv import iso_to_ns
from seiscut.operators.matching import channel_catalog, resolve_patterns
from seiscut.operators.ordering import number_within

SUMMARY_HEADER_WIDTHS = (7, 8, 8, 8, 32, 32, 32)


def build_summary(index: DataFrame, as_of: str) -> DataFrame:
    """Each channel's earliest start and latest end over all qualities, stamped ``as_of``."""
    return channel_catalog(index).withColumn("updated", F.lit(as_of))


def refresh_summary(stored: DataFrame, index: DataFrame, as_of: str) -> DataFrame:
    """Merge sections indexed since a channel's stored row was built into a summary, by channel.

    ``stored`` is a summary as ``load_summary`` gives it. All sections of a
    channel without a stored row are new. Channels only in the stored summary
    keep their row; a channel with a new section gets the combined extent and
    ``as_of``.
    """
    built = stored.select(*CODES, iso_to_ns(F.col("updated")).alias("_built"), F.lit(True).alias("_stored"))
    new = index.join(built, CODES, "left").where(
        F.col("_stored").isNull() | (iso_to_ns(F.col("updated")) > F.col("_built"))
    )
    fresh = channel_catalog(new).withColumn("_new", F.lit(True)).withColumn(
        "updated", F.lit(None).cast("string")
    )
    old = stored.select(*CODES, "earliest_ns", "latest_ns", "updated").withColumn("_new", F.lit(False))
    both = old.unionByName(fresh.select(*old.columns))
    return both.groupBy(*CODES).agg(
        F.min("earliest_ns").alias("earliest_ns"),
        F.max("latest_ns").alias("latest_ns"),
        F.max("_new").alias("_any_new"),
        F.max("updated").alias("_stored"),
    ).select(
        *CODES, "earliest_ns", "latest_ns",
        F.when(F.col("_any_new"), F.lit(as_of)).otherwise(F.col("_stored")).alias("updated"),
    )


def stale_summary_diff(stored: DataFrame, built: DataFrame) -> DataFrame:
    """Channels where a stored summary and a fresh build disagree."""
    s = stored.select(
        *CODES, F.col("earliest_ns").alias("stored_earliest_ns"), F.col("latest_ns").alias("stored_latest_ns"),
        F.lit(True).alias("_in_s"),
    )
    b = built.select(
        *CODES, F.col("earliest_ns").alias("index_earliest_ns"), F.col("latest_ns").alias("index_latest_ns"),
        F.lit(True).alias("_in_b"),
    )
    j = s.join(b, CODES, "full_outer")
    kind = (
        F.when(F.col("_in_s").isNull(), F.lit("missing"))
        .when(F.col("_in_b").isNull(), F.lit("retired"))
        .when(
            ~F.col("stored_earliest_ns").eqNullSafe(F.col("index_earliest_ns"))
            | ~F.col("stored_latest_ns").eqNullSafe(F.col("index_latest_ns")),
            F.lit("changed"),
        )
    )
    return j.withColumn("kind", kind).where(F.col("kind").isNotNull()).select(
        *CODES, "kind", "stored_earliest_ns", "stored_latest_ns", "index_earliest_ns", "index_latest_ns"
    )


def summary_header() -> str:
    """The header line of a summary listing."""
    names = ["Net", "Sta", "Loc", "Chan", "Earliest", "Latest", "Updated"]
    return "#" + "".join(n.ljust(w) for n, w in zip(names, SUMMARY_HEADER_WIDTHS))


def summary_listing(requests: DataFrame, matches: DataFrame) -> DataFrame:
    """Fixed-width listing lines per summary request.

    ``requests``: one row per answered request (``request_id``); ``matches``:
    ``summary_matches`` rows. Line 0 is the header; matched rows follow in
    code-point order, the blank location printed ``--``; fields are
    left-justified and never truncated.
    """
    order = ["network", "station", "location", "channel", "earliest", "latest", "updt"]
    loc = F.when(F.col("location") == "", F.lit("--")).otherwise(F.col("location"))
    body = number_within(matches, ["request_id"], order, seq_col="line_no").select(
        "request_id",
        "line_no",
        F.format_string(
            "%-8s%-8s%-8s%-8s%-32s%-32s%-32s",
            F.col("network"), F.col("station"), loc, F.col("channel"),
            F.col("earliest"), F.col("latest"), F.col("updt"),
        ).alias("line"),
    )
    header = requests.select("request_id", F.lit(0).alias("line_no"), F.lit(summary_header()).alias("line"))
    return header.unionByName(body)


def summary_matches(sel: DataFrame, raw_summary: DataFrame) -> DataFrame:
    """Stored summary rows whose codes some selection of the request matches, once each."""
    ch = raw_summary.select(*CODES, "earliest", "latest", "updt")
    pats = sel.select("request_id", *CODES).dropDuplicates()
    out = resolve_patterns(pats, ch)
    return out.select(
        "request_id", *CODES,
        F.col("ch_earliest").alias("earliest"),
        F.col("ch_latest").alias("latest"),
        F.col("ch_updt").alias("updt"),
    ).dropDuplicates()
