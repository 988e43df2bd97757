"""From parsed requests to concrete selection rows.

``validate_requests`` keeps one decision per request; ``normalize_selection_times``
turns time fields into epoch ns (open bounds stay NULL); ``expand_code_lists``
expands comma lists into one selection per code combination. All three are
projections and explodes of each request's own row: no shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seiscut.functions.patterns import has_wildcard
from seiscut.functions.timeconv import selection_time_to_ns


def validate_requests(parsed: DataFrame) -> DataFrame:
    """One decision per request: valid, first error, and the failing line."""
    return parsed.select(
        "request_id",
        "valid",
        "error",
        F.col("error_line").alias("line_no"),
    )


def quarantine_rows(parsed: DataFrame) -> DataFrame:
    """Rejected requests with their body and error, for the quarantine table."""
    return parsed.where(~F.col("valid")).select(
        "request_id", "endpoint", "submitted_at", "client_ip", "body", "error",
        F.col("error_line").alias("line_no"),
    )


def accepted_lines(parsed: DataFrame) -> DataFrame:
    """Selection lines of accepted requests, one row each, with options."""
    return parsed.where(F.col("valid")).select(
        "request_id", "endpoint", "quality", "nodata",
        F.explode("lines").alias("_ln"),
    ).select(
        "request_id", "endpoint", "quality", "nodata",
        F.col("_ln.line_no").alias("line_no"),
        F.col("_ln.fields").alias("fields"),
    )


def normalize_selection_times(lines: DataFrame) -> DataFrame:
    """Add req_start_ns and req_end_ns; '*' gives NULL (open)."""
    return lines.withColumn(
        "req_start_ns", selection_time_to_ns(F.col("fields")[4])
    ).withColumn("req_end_ns", selection_time_to_ns(F.col("fields")[5]))


def expand_code_lists(lines: DataFrame) -> DataFrame:
    """One row per combination of the comma-list items of the four codes.

    ``item_no`` numbers the combinations from 1, network varying slowest;
    location ``--`` becomes the blank location; empty items are kept.
    """
    df = lines
    names = ["network", "station", "location", "channel"]
    for k, name in enumerate(names):
        df = df.withColumn(f"_l{k}", F.split(F.col("fields")[k], ",", -1))
    for k, name in enumerate(names):
        df = df.select("*", F.posexplode(f"_l{k}").alias(f"_p{k}", name))
    item = F.col("_p0")
    for k in range(1, 4):
        item = item * F.size(F.col(f"_l{k}")) + F.col(f"_p{k}")
    df = df.withColumn("item_no", (item + 1).cast("int"))
    df = df.withColumn(
        "location", F.when(F.col("location") == "--", F.lit("")).otherwise(F.col("location"))
    )
    return df.drop(*[f"_l{k}" for k in range(4)], *[f"_p{k}" for k in range(4)], "fields")


def selections(parsed: DataFrame) -> DataFrame:
    """Expanded selections of accepted requests.

    Columns: request_id, endpoint, line_no, item_no, the four code patterns,
    req_start_ns, req_end_ns, quality, nodata (int) and ``wild`` (a wildcard
    in some code, or an open bound).
    """
    df = expand_code_lists(normalize_selection_times(accepted_lines(parsed)))
    wild = (
        has_wildcard(F.col("network"))
        | has_wildcard(F.col("station"))
        | has_wildcard(F.col("location"))
        | has_wildcard(F.col("channel"))
        | F.col("req_start_ns").isNull()
        | F.col("req_end_ns").isNull()
    )
    return df.select(
        "request_id", "endpoint", "line_no", "item_no",
        "network", "station", "location", "channel",
        "req_start_ns", "req_end_ns", "quality",
        F.col("nodata").cast("int").alias("nodata"),
        wild.alias("wild"),
    )
