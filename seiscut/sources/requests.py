"""Bulk-selection request bodies as DataFrames.

A body is option lines (``key=value``) followed by selection lines
``NET STA LOC CHA START END``; blank lines and ``#`` comments may appear
anywhere. Everything here works on the body of one row with array
functions, so parsing and validation are a single map-only stage with no
shuffle, however many requests the log holds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seiscut.functions.timeconv import selection_time_valid

# Option keys a body may set, with their defaults.
OPTION_DEFAULTS = {
    "quality": "B",
    "minimumlength": "0.0",
    "longestonly": "FALSE",
    "format": "miniseed",
    "nodata": "204",
}
OPTION_KEYS = list(OPTION_DEFAULTS)

# Unicode white space, as Python's str.strip() and str.split() see it.
_WS = r"[\s\x1c-\x1f]"
_STRIP = rf"(?U)^{_WS}+|{_WS}+$"
_SPLIT = rf"(?U){_WS}+"

# Characters allowed in a code pattern and in a time field.
CODE_PATTERN = r"^[-0-9a-zA-Z,?*]+$"
TIME_CHARS = r"^[-0-9:T.]+$"
QUALITIES = ["D", "R", "Q", "M", "B"]


def dedupe_requests(requests: DataFrame) -> DataFrame:
    """One row per request_id; the log may hold a request twice (as exact copies)."""
    return requests.dropDuplicates(["request_id"])


def _option_key(text: Column) -> Column:
    return F.lower(F.get(F.split(text, "=", -1), 0))


def _key_is(key: str):
    return lambda e: _option_key(e["text"]) == key


def _piece_kind(text: Column) -> Column:
    parts = F.split(text, "=", -1)
    is_option = (F.size(parts) == 2) & _option_key(text).isin(OPTION_KEYS)
    return (
        F.when((text == "") | text.startswith("#"), F.lit("skip"))
        .when(is_option, F.lit("option"))
        .otherwise(F.lit("line"))
    )


def _line_error(fields: Column) -> Column:
    codes = F.slice(fields, 1, 4)
    times = F.slice(fields, 5, 2)
    bad_code = F.exists(codes, lambda f: ~f.rlike(CODE_PATTERN))
    bad_time = F.exists(
        times,
        lambda f: (f != "*") & (~f.rlike(TIME_CHARS) | ~selection_time_valid(f)),
    )
    return (
        F.when(F.size(fields) != 6, F.lit("fields"))
        .when(bad_code, F.lit("code"))
        .when(bad_time, F.lit("time"))
    )


def parse_bodies(requests: DataFrame) -> DataFrame:
    """Parse and validate every body; one row per request.

    Adds the five option columns, ``lines`` (array of ``line_no``, ``fields``,
    ``error`` per selection line), ``error`` (first failure: line errors in line
    order, then format, nodata, quality, minimumlength, longestonly, empty),
    ``error_line`` and ``valid``.
    """
    pieces = F.split(F.col("body"), "\n", -1)
    entries = F.transform(
        pieces,
        lambda p, i: F.struct(
            (i + 1).cast("int").alias("line_no"),
            F.regexp_replace(p, _STRIP, "").alias("text"),
        ),
    )
    df = requests.withColumn("_entries", F.transform(entries, lambda e: e.withField("kind", _piece_kind(e["text"]))))
    df = df.withColumn(
        "_first_line",
        F.array_position(F.transform(F.col("_entries"), lambda e: e["kind"]), "line").cast("int"),
    )
    first = F.col("_first_line")
    options = F.filter(
        F.col("_entries"),
        lambda e: (e["kind"] == "option") & ((first == 0) | (e["line_no"] < first)),
    )
    for key, default in OPTION_DEFAULTS.items():
        values = F.transform(
            F.filter(options, _key_is(key)),
            lambda e: F.get(F.split(e["text"], "=", -1), 1),
        )
        df = df.withColumn(key, F.coalesce(F.try_element_at(values, F.lit(-1)), F.lit(default)))
    lines = F.transform(
        F.filter(
            F.col("_entries"),
            lambda e: (e["kind"] != "skip") & (first > 0) & (e["line_no"] >= first),
        ),
        lambda e: F.struct(
            e["line_no"].alias("line_no"),
            F.split(e["text"], _SPLIT, -1).alias("fields"),
        ),
    )
    df = df.withColumn("lines", F.transform(lines, lambda ln: ln.withField("error", _line_error(ln["fields"]))))
    first_bad = F.try_element_at(F.filter(F.col("lines"), lambda ln: ln["error"].isNotNull()), F.lit(1))
    error = F.coalesce(
        first_bad["error"],
        F.when(F.col("format") != "miniseed", F.lit("format")),
        F.when(~F.col("nodata").isin("204", "404"), F.lit("nodata")),
        F.when(~F.col("quality").isin(QUALITIES), F.lit("quality")),
        F.when(F.col("minimumlength") != "0.0", F.lit("minimumlength")),
        F.when(F.col("longestonly") != "FALSE", F.lit("longestonly")),
        F.when(F.size(F.col("lines")) == 0, F.lit("empty")),
    )
    return (
        df.withColumn("error", error)
        .withColumn("error_line", first_bad["line_no"])
        .withColumn("valid", F.col("error").isNull())
        .drop("_entries", "_first_line")
    )


def parse_requests(requests: DataFrame) -> DataFrame:
    """One row per selection line with its request's option values.

    A request without selection lines gives one row with line_no 0 and NULL fields.
    """
    parsed = parse_bodies(requests)
    return parsed.select(
        "request_id",
        "endpoint",
        F.explode_outer("lines").alias("_ln"),
        *OPTION_KEYS,
    ).select(
        "request_id",
        "endpoint",
        F.coalesce(F.col("_ln.line_no"), F.lit(0)).alias("line_no"),
        F.col("_ln.fields").alias("fields"),
        *OPTION_KEYS,
    )


def read_selection_files(spark, path: str, endpoint: str = "query"):
    """A folder of bulk-selection files as a request table, one request per file.

    ``request_id`` is a hash of the file path, ``submitted_at`` the file's
    modification time; files carry no client, so the client columns are NULL.
    The result has the request-log shape and feeds :func:`parse_bodies`.
    """
    raw = spark.read.text(path, wholetext=True).select(
        F.col("value").alias("body"),
        F.col("_metadata.file_path").alias("_file"),
        F.col("_metadata.file_modification_time").alias("submitted_at"),
    )
    return raw.select(
        F.xxhash64("_file").alias("request_id"),
        F.lit(endpoint).alias("endpoint"),
        "submitted_at",
        F.lit(None).cast("string").alias("client_host"),
        F.lit(None).cast("string").alias("client_ip"),
        F.lit(None).cast("string").alias("user_agent"),
        "body",
    )
