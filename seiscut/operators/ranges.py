"""Planning before any data is read: byte ranges, the byte budget, missing files
and one admission status per request.

The time-index lookups are array functions on each matched row (no shuffle);
the running byte total uses the range-partitioned numbering of
:mod:`seiscut.operators.ordering`; per-request decisions are plain aggregations
with map-side partial aggregation.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seiscut.functions.timeconv import epoch_seconds_text_to_ns
from seiscut.operators.ordering import number_within
from seiscut.session import materialize

#: Rows of a request whose bytes are summed together.
_STEP = 1 << 16


def _entries(timeindex: Column) -> Column:
    """Time-index text as an array of (entry_no, time text, offset) structs."""
    return F.transform(
        F.split(timeindex, ",", -1),
        lambda e, i: F.struct(
            (i + 1).cast("int").alias("entry_no"),
            F.get(F.split(e, "=>", -1), 0).alias("t"),
            F.get(F.split(e, "=>", -1), 1).try_cast("long").alias("offset"),
        ),
    )


def _marks(timeindex: Column) -> Column:
    """Non-latest entries as (time_ns, offset) in written order."""
    return F.transform(
        F.filter(_entries(timeindex), lambda e: e["t"] != "latest"),
        lambda e: F.struct(
            epoch_seconds_text_to_ns(e["t"]).alias("time_ns"), e["offset"].alias("offset")
        ),
    )


def _is_ordered(marks: Column) -> Column:
    times = F.transform(marks, lambda m: m["time_ns"])
    return F.coalesce(times == F.array_sort(times), F.lit(False))


def parse_time_index(index: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """One row per entry of every non-NULL time index.

    ``time_ns`` is the section's end for the ``latest`` entry and the exact
    epoch seconds otherwise; ``ordered`` tells whether the section's
    non-latest times are non-decreasing in written order.
    """
    df = index.where(F.col("timeindex").isNotNull()).withColumn(
        "_ordered", _is_ordered(_marks(F.col("timeindex")))
    )
    return df.select(
        "filename", "byteoffset", "bytes", "updated", "end_ns", "_ordered", *carry,
        F.explode(_entries(F.col("timeindex"))).alias("e"),
    ).select(
        "filename", "byteoffset", "bytes", "updated", *carry,
        F.col("e.entry_no").alias("entry_no"),
        (F.col("e.t") == "latest").alias("is_latest"),
        F.when(F.col("e.t") == "latest", F.col("end_ns"))
        .otherwise(epoch_seconds_text_to_ns(F.col("e.t")))
        .alias("time_ns"),
        F.col("e.offset").alias("offset"),
        F.col("_ordered").alias("ordered"),
    )


def with_marks(sections: DataFrame) -> DataFrame:
    """Add what :func:`plan_byte_ranges` reads from each section's time index: ``marks`` and ``marks_ordered``."""
    marks = sections.withColumn("marks", _marks(F.col("timeindex")))
    return marks.withColumn("marks_ordered", _is_ordered(F.col("marks")))


def plan_byte_ranges(matches: DataFrame) -> DataFrame:
    """Add cut_start, cut_end, range_start, range_end and planned_bytes to each match.

    A range is the whole section unless a window bound falls inside it and
    the time index is present and ordered; then it runs from the last mark
    before the window start to the first mark after the window end, the
    marks being the index entries plus a closing mark at the section's end.
    Matches whose sections went through :func:`with_marks` have their marks at hand.
    """
    if "marks" not in matches.columns:
        matches = with_marks(matches)
    ws, we = F.col("req_start_ns"), F.col("req_end_ns")
    sec_end = F.col("byteoffset") + F.col("bytes")
    closing = F.struct(F.col("end_ns").alias("time_ns"), sec_end.alias("offset"))
    all_marks = F.concat(F.col("marks"), F.array(closing))
    cut_start = ws.isNotNull() & (ws > F.col("start_ns"))
    cut_end = we.isNotNull() & (we < F.col("end_ns"))
    df = matches.withColumn("cut_start", cut_start).withColumn("cut_end", cut_end)
    whole = (~F.col("cut_start") & ~F.col("cut_end")) | F.col("timeindex").isNull() | ~F.col("marks_ordered")
    first_offset = F.try_element_at(all_marks, F.lit(1))["offset"]
    start_mark = F.try_element_at(F.filter(all_marks, lambda m: m["time_ns"] < ws), F.lit(-1))
    end_mark = F.try_element_at(F.filter(all_marks, lambda m: m["time_ns"] > we), F.lit(1))
    range_start = F.when(whole, F.col("byteoffset")).otherwise(
        F.coalesce(start_mark["offset"], first_offset)
    )
    range_end = F.when(whole, sec_end).otherwise(F.coalesce(end_mark["offset"], sec_end))
    reversed_window = ws.isNotNull() & we.isNotNull() & (ws > we)
    df = df.withColumn("range_start", range_start).withColumn(
        "range_end", F.when(reversed_window, F.col("range_start")).otherwise(range_end)
    )
    return df.withColumn(
        "planned_bytes", (F.col("range_end") - F.col("range_start")).cast("long")
    ).drop("marks", "marks_ordered")


def enforce_byte_budget(ranges: DataFrame, limit: int = 0) -> DataFrame:
    """Running planned bytes in seq order, and whether the request exceeds ``limit``.

    ``limit`` 0 means no limit. A request over the limit anywhere is rejected
    whole (``request_over``), never truncated.
    """
    df = number_within(
        ranges, ["request_id"], ["seq"], seq_col="_seq_check",
        sum_of="planned_bytes", running_col="running_bytes", step=F.expr(f"seq div {_STEP}"),
    ).drop("_seq_check")
    df = df.withColumn("over", F.lit(limit > 0) & (F.col("running_bytes") > F.lit(limit)))
    if limit <= 0:
        return df.withColumn("request_over", F.lit(False))
    df = materialize(df)
    flags = df.where("over").select("request_id", F.lit(True).alias("_any")).distinct()
    return df.join(flags, "request_id", "left").withColumn(
        "request_over", F.coalesce("_any", F.lit(False))
    ).drop("_any")


def java_replacement(replacement: str) -> str:
    """Turn a ``\\1``-style replacement into Java regex replacement syntax."""
    out = replacement.replace("$", "\\$")
    return re.sub(r"\\(\d)", r"$\1", out)


def rewrite_paths(df: DataFrame, rewrite: tuple[str, str] | None, col: str = "filename") -> DataFrame:
    """Replace every match of a regular expression in ``col`` (``^`` adds a prefix)."""
    if rewrite is None:
        return df
    pattern, replacement = rewrite
    return df.withColumn(col, F.regexp_replace(F.col(col), pattern, java_replacement(replacement)))


def file_paths(files: DataFrame) -> DataFrame:
    """Archive file paths with a leading ``file:`` or ``file://`` removed."""
    return files.select(F.regexp_replace(F.col("path"), r"^file:(//)?", "").alias("path"))


def find_missing_files(
    matches: DataFrame, files: DataFrame, rewrite: tuple[str, str] | None = None
) -> DataFrame:
    """Matched rows whose (rewritten) file is not in the archive."""
    rows = rewrite_paths(matches.select("request_id", "seq", "filename"), rewrite)
    paths = file_paths(files).dropDuplicates()
    return rows.join(paths, rows["filename"] == paths["path"], "left_anti")


def request_outcomes(
    parsed_queries: DataFrame,
    budget: DataFrame,
    missing: DataFrame,
) -> DataFrame:
    """One admission status per waveform request.

    ``parsed_queries``: one row per query request (``parse_bodies`` output);
    ``budget``: ``enforce_byte_budget`` rows; ``missing``: ``find_missing_files`` rows.
    Status is 'invalid', else 'too_large' or 'missing_file' from the first
    failing row in seq order (the limit wins a tie), else 'no_data' when
    nothing is planned, else 'ok'.
    """
    miss = missing.select("request_id", "seq", F.col("filename").alias("_missing"))
    rows = budget.select("request_id", "seq", "planned_bytes", "over").join(
        miss, ["request_id", "seq"], "left"
    )
    bad = F.col("over") | F.col("_missing").isNotNull()
    per_req = rows.groupBy("request_id").agg(
        F.sum("planned_bytes").alias("_planned"),
        F.count(F.lit(1)).alias("_sections"),
        F.min(
            F.when(bad, F.struct(F.col("seq"), F.col("over"), F.col("_missing")))
        ).alias("_first_bad"),
    )
    df = parsed_queries.select("request_id", "valid", "error", "nodata").join(
        per_req, "request_id", "left"
    )
    planned = F.coalesce(F.col("_planned"), F.lit(0)).cast("long")
    status = (
        F.when(~F.col("valid"), F.lit("invalid"))
        .when(F.col("_first_bad").isNotNull() & F.col("_first_bad.over"), F.lit("too_large"))
        .when(F.col("_first_bad").isNotNull(), F.lit("missing_file"))
        .when(planned == 0, F.lit("no_data"))
        .otherwise(F.lit("ok"))
    )
    return df.select(
        "request_id",
        status.alias("status"),
        F.when(~F.col("valid"), F.col("error"))
        .when(
            F.col("_first_bad").isNotNull() & ~F.col("_first_bad.over"),
            F.col("_first_bad._missing"),
        )
        .alias("reason"),
        F.when(F.col("valid"), planned).otherwise(F.lit(0).cast("long")).alias("planned_bytes"),
        F.when(F.col("valid"), F.col("nodata").cast("int")).alias("nodata"),
        F.when(F.col("valid"), F.coalesce(F.col("_sections"), F.lit(0)))
        .otherwise(F.lit(0))
        .cast("long")
        .alias("sections"),
    )
