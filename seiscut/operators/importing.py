"""Bring records received from elsewhere into the archive, filed by station and UTC day.

A record is known by its content: copies of it, in one file or in several, count once, so
files may be renamed, reordered or sent again. Records that run past midnight are cut there and
keep their format version and encoding; all others are filed byte for byte.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seiscut.functions.mseed import ENC_TEXT
from seiscut.functions.patterns import CODES
from seiscut.functions.timeconv import NS_PER_DAY, floor_div, ns_to_date, sample_time_ns
from seiscut.operators.records import classify_records, decode_records, kept_samples, repack_records
from seiscut.sources.archive import archive_records


def _is_text() -> Column:
    return F.col("encoding") == ENC_TEXT


def distinct_records(files: DataFrame) -> DataFrame:
    """Every different record of ``files`` once, with its bytes (``raw``) and their ``digest``."""
    return archive_records(files, with_raw=True).drop("path").withColumn("digest", F.sha2("raw", 256)).dropDuplicates(["digest"])


def cut_at_midnight(records: DataFrame) -> DataFrame:
    """One row for each record and UTC ``day`` on which it has samples; a text record belongs to the day of its start.

    Takes decodable records. Adds what :func:`classify_records` does, ``from_ns`` and ``to_ns``
    (first and last time), ``lowest`` and ``highest`` (null for text) and, for a record that is cut, ``kept``, its samples of the day.
    """
    first = floor_div(F.col("start_ns"), NS_PER_DAY)
    last = F.when(_is_text(), first).otherwise(floor_div(F.col("end_ns"), NS_PER_DAY))
    days = decode_records(records, records.columns).withColumn("day", F.explode(F.sequence(first, last))).withColumns({
        "req_start_ns": F.col("day") * NS_PER_DAY, "req_end_ns": (F.col("day") + 1) * NS_PER_DAY - 1, "section_rate": F.col("samplerate"),
    })
    parts = classify_records(days).where("action <> 'drop'")
    series = (F.col("samplerate") > 0) & ~_is_text() & (F.col("count") > 0)
    kept = kept_samples(F.col("samples"))
    return parts.withColumns({
        "kept": F.when(F.col("action") == "cut", kept),
        "lowest": F.array_min(kept),
        "highest": F.array_max(kept),
        "from_ns": F.when(series, F.col("new_start_ns")).otherwise(F.col("start_ns")),
        "to_ns": F.when(series, sample_time_ns(F.col("start_ns"), F.col("first") + F.col("count") - 1, F.col("samplerate"))).otherwise(F.col("start_ns")),
        "day": ns_to_date(F.col("day") * NS_PER_DAY),
    }).drop("samples", "req_start_ns", "req_end_ns", "section_rate")


def daily_contents(parts: DataFrame) -> DataFrame:
    """Samples, their extent and extreme values per channel, quality and day of ``parts``, as :func:`cut_at_midnight` gives them."""
    return parts.where(_is_text() | (F.col("count") > 0)).groupBy(*CODES, "quality", "day").agg(
        F.sum(F.when(_is_text(), 0).otherwise(F.col("count"))).cast("long").alias("samples"),
        F.min("from_ns").alias("earliest_ns"),
        F.max("to_ns").alias("latest_ns"),
        F.min("lowest").alias("minimum"),
        F.max("highest").alias("maximum"),
    )


def station_day_file() -> Column:
    """Path of a station-day file in the archive: ``YEAR/NET.STATION.YEAR.DAY.mseed``."""
    codes = [F.url_encode(c) for c in ("network", "station")]  # codes from elsewhere may hold any character
    return F.concat(F.date_format("day", "yyyy/"), F.concat_ws(".", *codes, F.date_format("day", "yyyy.DDD"), F.lit("mseed")))


def station_day_pieces(parts: DataFrame) -> DataFrame:
    """What to write where: ``file``, the place in it (``channel_id``, ``from_ns``, ``digest``) and ``data``."""
    keys = ["file", "channel_id", "from_ns", "digest"]
    placed = parts.withColumns({"file": station_day_file(), "channel_id": F.concat_ws("_", "location", "channel", "quality")})
    cut = repack_records(placed.where("action = 'cut'"), keys)
    whole = placed.where("action = 'whole'").select(*keys, F.col("raw").alias("data"))
    return whole.unionByName(cut.select(*keys, F.col("raw").alias("data")))
