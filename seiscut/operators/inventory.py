"""Archive audits built on the record inventory.

The index ranges of a file are gathered into one array per file (bounded by
the sections of that file), so each record learns whether the index covers
it with one equi-join on the path instead of a range join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seiscut.functions.patterns import CODES
from seiscut.functions.timeconv import floor_div, ns_to_date
from seiscut.operators.ranges import parse_time_index
from seiscut.sources.archive import strip_scheme


def file_ranges(index: DataFrame) -> DataFrame:
    """Per file URI (``path``): the distinct (byteoffset, bytes) ranges the index names."""
    return index.select(
        F.concat(F.lit("file:"), F.col("filename")).alias("path"), "byteoffset", "bytes"
    ).dropDuplicates().groupBy("path").agg(
        F.collect_list(F.struct("byteoffset", "bytes")).alias("_ranges")
    )


def mark_indexed(records: DataFrame, index: DataFrame) -> DataFrame:
    """Add ``indexed``: some index row of the record's file covers its offset."""
    r = file_ranges(index)
    j = records.join(r, "path", "left")
    covered = F.exists(
        F.coalesce(F.col("_ranges"), F.array()),
        lambda x: (x["byteoffset"] <= F.col("offset")) & (F.col("offset") < x["byteoffset"] + x["bytes"]),
    )
    return j.withColumn("indexed", covered).drop("_ranges")


def daily_archive_volume(records: DataFrame) -> DataFrame:
    """Per header network and UTC day of record start: records, bytes, channels, samples."""
    return records.groupBy("network", ns_to_date(F.col("start_ns")).alias("day")).agg(
        F.count(F.lit(1)).alias("records"),
        F.sum("reclen").cast("long").alias("bytes"),
        F.countDistinct(*CODES).alias("channels"),
        F.sum(F.when(F.col("samplerate") > 0, F.col("nsamples")).otherwise(0)).cast("long").alias("samples"),
    )


def encoding_inventory(records: DataFrame) -> DataFrame:
    """Per network, channel code and encoding: records, decodable records, samples, bytes."""
    return records.groupBy("network", "channel", "encoding").agg(
        F.count(F.lit(1)).alias("records"),
        F.sum(F.col("decodable").cast("int")).cast("long").alias("decoded_records"),
        F.sum("nsamples").cast("long").alias("samples"),
        F.sum("reclen").cast("long").alias("bytes"),
    )


def stray_bytes(records: DataFrame, files: DataFrame, index: DataFrame) -> DataFrame:
    """Maximal runs of file bytes inside no record, and whether an index row contains each."""
    w = Window.partitionBy("path").orderBy("offset")
    rec = records.select("path", "offset", "reclen").withColumn(
        "_prev_end", F.max(F.col("offset") + F.col("reclen")).over(w.rowsBetween(Window.unboundedPreceding, -1))
    )
    inner = rec.select(
        "path",
        F.coalesce(F.col("_prev_end"), F.lit(0)).alias("start"),
        (F.col("offset") - F.coalesce(F.col("_prev_end"), F.lit(0))).alias("length"),
    ).where(F.col("length") > 0)
    ends = records.groupBy("path").agg(F.max(F.col("offset") + F.col("reclen")).alias("_end"))
    sizes = files.select("path", "length")
    tail = sizes.join(ends, "path", "left").select(
        "path",
        F.coalesce(F.col("_end"), F.lit(0)).alias("start"),
        (F.col("length") - F.coalesce(F.col("_end"), F.lit(0))).alias("length"),
    ).where(F.col("length") > 0)
    runs = inner.unionByName(tail)
    r = file_ranges(index)
    j = runs.join(r, "path", "left")
    inside = F.exists(
        F.coalesce(F.col("_ranges"), F.array()),
        lambda x: (x["byteoffset"] <= F.col("start"))
        & (F.col("start") + F.col("length") <= x["byteoffset"] + x["bytes"]),
    )
    return j.select("path", "start", F.col("length").cast("long").alias("length"), inside.alias("inside_section"))


def section_rows(index: DataFrame) -> DataFrame:
    """Index rows once each over all columns but version."""
    cols = [c for c in index.columns if c != "version"]
    return index.select(*cols).dropDuplicates()


def index_record_consistency(index: DataFrame, records: DataFrame, files: DataFrame) -> DataFrame:
    """Each distinct index row (whose file exists) against the records in its range."""
    rows = section_rows(index).withColumn("path", F.concat(F.lit("file:"), F.col("filename")))
    existing = files.select("path")
    rows = rows.join(existing, "path", "left_semi")
    rec = records.select(
        "path", F.col("offset").alias("r_offset"), F.col("reclen").alias("r_reclen"),
        *[F.col(c).alias(f"r_{c}") for c in CODES],
        F.col("quality").alias("r_quality"), F.col("samplerate").alias("r_rate"),
        F.col("start_ns").alias("r_start"), F.col("end_ns").alias("r_end"),
    )
    end = F.col("byteoffset") + F.col("bytes")
    j = rows.join(
        rec,
        (rows["path"] == rec["path"]) & (F.col("r_offset") >= F.col("byteoffset")) & (F.col("r_offset") < end),
        "left",
    ).drop(rec["path"])
    mismatch = (
        (F.col("r_network") != F.col("network")) | (F.col("r_station") != F.col("station"))
        | (F.col("r_location") != F.col("location")) | (F.col("r_channel") != F.col("channel"))
        | (F.col("r_quality") != F.col("quality")) | (F.col("r_rate") != F.col("samplerate"))
    )
    covered = F.least(F.col("r_offset") + F.col("r_reclen"), end) - F.col("r_offset")
    key = [c for c in rows.columns if c != "path"]
    agg = j.groupBy(*key).agg(
        F.count("r_offset").alias("records"),
        F.sum(F.when(F.col("r_offset").isNotNull() & mismatch, 1).otherwise(0)).cast("long").alias("mismatched"),
        F.min("r_start").alias("first_start_ns"),
        F.max("r_end").alias("last_end_ns"),
        F.coalesce(F.sum(covered), F.lit(0)).cast("long").alias("_covered"),
    )
    consistent = (
        (F.col("records") > 0)
        & (F.col("mismatched") == 0)
        & (F.col("first_start_ns") == F.col("start_ns"))
        & (
            (F.col("end_ns") == F.col("last_end_ns"))
            | (F.col("end_ns") == floor_div(F.col("last_end_ns"), 1000) * 1000)
        )
    )
    return agg.select(
        "filename", "byteoffset", "bytes", "updated",
        F.col("records").cast("long").alias("records"), "mismatched", "first_start_ns", "last_end_ns",
        (F.col("bytes") - F.col("_covered")).alias("stray_bytes"),
        F.coalesce(consistent, F.lit(False)).alias("consistent"),
    )


def time_index_audit(index: DataFrame, records: DataFrame) -> DataFrame:
    """Grade each distinct index row's time index: null, unordered, bad_offset, no_latest or ok."""
    base = section_rows(index)
    rows = base.withColumn("_rid", F.struct(*base.columns))
    entries = parse_time_index(rows, carry=("_rid",))
    rec = records.select(
        strip_scheme(F.col("path")).alias("filename"), F.col("offset"), floor_div(F.col("start_ns"), 1000).alias("_us")
    )
    e = entries.join(rec, ["filename", "offset"], "left")
    sec_end = F.col("byteoffset") + F.col("bytes")
    bad = (~F.col("is_latest")) & (
        (F.col("offset") < F.col("byteoffset")) | (F.col("offset") >= sec_end)
        | F.col("_us").isNull() | (F.col("_us") != floor_div(F.col("time_ns"), 1000))
        | F.col("offset").isNull()
    )
    per = e.groupBy("_rid").agg(
        F.count(F.lit(1)).alias("entries"),
        F.max(F.coalesce(bad, F.lit(True)).cast("int")).alias("_bad"),
        F.max(F.col("is_latest").cast("int")).alias("_has_latest"),
        F.max(F.when(F.col("is_latest"), F.col("offset"))).alias("latest_offset"),
        F.min(F.col("ordered").cast("int")).alias("_ordered"),
    )
    j = rows.join(per, "_rid", "left")
    status = (
        F.when(F.col("timeindex").isNull(), F.lit("null"))
        .when(F.col("_ordered") == 0, F.lit("unordered"))
        .when(F.col("_bad") == 1, F.lit("bad_offset"))
        .when(F.coalesce(F.col("_has_latest"), F.lit(0)) == 0, F.lit("no_latest"))
        .otherwise(F.lit("ok"))
    )
    return j.select(
        "filename", "byteoffset", "bytes", "updated", status.alias("status"),
        F.coalesce(F.col("entries"), F.lit(0)).cast("int").alias("entries"),
        "latest_offset",
    )
