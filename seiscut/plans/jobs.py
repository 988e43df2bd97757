"""Runnable jobs: each takes a session and the folder holding the tables.

The folder holds ``tsindex``, ``tsindex_summary``, ``waveform_files`` and
``requests`` as Parquet. Jobs that write results put them under
:func:`seiscut.session.output_root`, in a sub-folder per job and input
folder; each returns its result as a DataFrame.
"""

from __future__ import annotations

import hashlib
import os
import time

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from seiscut.functions.patterns import CODES, source_name
from seiscut.functions.timeconv import NS_PER_MINUTE, floor_div, ts_to_date, utc_text
from seiscut.operators import audits, converting, importing, indexing, inventory, summary, usage
from seiscut.operators.matching import MATCH_COLUMNS, channel_catalog, resolve_wildcards
from seiscut.operators.ordering import number_within
from seiscut.operators.ranges import file_paths, parse_time_index, rewrite_paths
from seiscut.operators.records import decode_records
from seiscut.operators.selections import (
    accepted_lines,
    expand_code_lists,
    normalize_selection_times,
    quarantine_rows,
    validate_requests,
)
from seiscut.plans.delivery import write_files, write_request_streams, write_shipment_log
from seiscut.plans.serve import WaveformService
from seiscut.session import materialize, output_root
from seiscut.sources.archive import archive_records, strip_scheme
from seiscut.sources.catalog import INDEX_COLUMNS, index_from_frame, load_index, load_summary, summary_from_frame
from seiscut.sources.requests import dedupe_requests, parse_bodies, parse_requests

# Build time written by the summary jobs.
SUMMARY_AS_OF = "2024-04-11 00:00:00"
# Chunk size for splitting large requests, in bytes.
SPLIT_CHUNK_BYTES = 65_536
# Example archive move: the same tree addressed through its year folder.
RELOCATE_RULE = (r"^/srv/seis/(archive)/(\d{4})/", r"/srv/seis/\1/\2/")


def table_path(base: str, name: str) -> str:
    return os.path.join(base, f"{name}.parquet")


def _out(spark: SparkSession, base: str, job: str) -> str:
    tag = hashlib.sha1(os.path.abspath(base).encode()).hexdigest()[:12]
    path = os.path.join(output_root(spark), job, tag)
    os.makedirs(path, exist_ok=True)
    return path


def _index(spark, base):
    return load_index(spark, table_path(base, "tsindex"))


def _raw_index(spark, base):
    return spark.read.parquet(table_path(base, "tsindex"))


def _summary(spark, base):
    return load_summary(spark, table_path(base, "tsindex_summary"))


def _raw_summary(spark, base):
    raw = spark.read.parquet(table_path(base, "tsindex_summary"))
    summary_from_frame(raw)
    return raw


def _files(spark, base):
    return spark.read.parquet(table_path(base, "waveform_files"))


def _requests(spark, base):
    return spark.read.parquet(table_path(base, "requests"))


def service(spark, base, *, with_summary: bool = False, limit: int = 0, rewrite=None) -> WaveformService:
    """The waveform service over the tables of ``base``."""
    return WaveformService(
        _index(spark, base), _files(spark, base), _requests(spark, base),
        _summary(spark, base) if with_summary else None, limit=limit, rewrite=rewrite,
    )


def _records(spark, base, with_raw=False):
    return archive_records(_files(spark, base), with_raw=with_raw)


def _parsed(spark, base):
    return parse_bodies(dedupe_requests(_requests(spark, base)))


# --- catalog --------------------------------------------------------------


def load_index_job(spark: SparkSession, base: str) -> DataFrame:
    """The section index with exact epoch-ns times, after its schema check."""
    return _index(spark, base).select(*INDEX_COLUMNS)


def load_summary_job(spark: SparkSession, base: str) -> DataFrame:
    """The stored channel summary with extents in epoch ns, after its schema check."""
    return _summary(spark, base)


def build_summary_job(spark: SparkSession, base: str) -> DataFrame:
    """Rebuild the summary from the whole index and replace the stored copy."""
    built = summary.build_summary(_index(spark, base), SUMMARY_AS_OF)
    path = os.path.join(_out(spark, base, "build_summary"), "summary")
    built.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def refresh_summary_job(spark: SparkSession, base: str) -> DataFrame:
    """Merge sections indexed since each channel's stored row was built into the summary."""
    raw = _raw_summary(spark, base)
    merged = summary.refresh_summary(summary_from_frame(raw), _index(spark, base), SUMMARY_AS_OF)
    path = os.path.join(_out(spark, base, "refresh_summary"), "summary")
    merged.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def stale_summary_diff_job(spark: SparkSession, base: str) -> DataFrame:
    """Channels where the stored summary and the index disagree."""
    return summary.stale_summary_diff(_summary(spark, base), channel_catalog(_index(spark, base)))


def summary_matches_job(spark: SparkSession, base: str) -> DataFrame:
    """Stored summary rows matched by each accepted request's code patterns."""
    svc = service(spark, base)
    return summary.summary_matches(svc.selections, _raw_summary(spark, base))


def summary_listing_job(spark: SparkSession, base: str) -> DataFrame:
    """The fixed-width listing answering each valid summary request, one text file each."""
    svc = service(spark, base)
    reqs = svc.parsed.where((F.col("endpoint") == "summary") & F.col("valid")).select("request_id")
    sel = svc.selections.where(F.col("endpoint") == "summary")
    lines = summary.summary_listing(reqs, summary.summary_matches(sel, _raw_summary(spark, base)))
    path = os.path.join(_out(spark, base, "summary_listing"), "listings")
    (
        lines.repartition("request_id").sortWithinPartitions("request_id", "line_no")
        .select("request_id", "line").write.mode("overwrite").partitionBy("request_id").text(path)
    )
    return lines


def parse_time_index_job(spark: SparkSession, base: str) -> DataFrame:
    """Every time-index entry of every section as (time_ns, offset)."""
    return parse_time_index(_index(spark, base))


def channel_quality_inventory_job(spark: SparkSession, base: str) -> DataFrame:
    """Sections, bytes, extent and spanned time per channel and quality."""
    return audits.channel_quality_inventory(_index(spark, base))


def channel_daily_coverage_job(spark: SparkSession, base: str) -> DataFrame:
    """Time covered per channel and UTC day, overlapping sections merged."""
    return audits.channel_daily_coverage(_index(spark, base))


def channel_gaps_job(spark: SparkSession, base: str) -> DataFrame:
    """Gaps longer than 1.5 sample periods in each channel's data."""
    return audits.channel_gaps(_index(spark, base))


def channel_availability_job(spark: SparkSession, base: str) -> DataFrame:
    """Continuous data extents of each channel, short gaps bridged."""
    return audits.channel_availability(_index(spark, base))


def overlapping_sections_job(spark: SparkSession, base: str) -> DataFrame:
    """Pairs of sections of one channel with overlapping spans."""
    return audits.overlapping_sections(_index(spark, base))


def duplicate_index_rows_job(spark: SparkSession, base: str) -> DataFrame:
    """Byte ranges indexed more than once."""
    return audits.duplicate_index_rows(_raw_index(spark, base))


def index_latency_job(spark: SparkSession, base: str) -> DataFrame:
    """Indexing delay per network and day."""
    return audits.index_latency(_index(spark, base))


def index_file_audit_job(spark: SparkSession, base: str) -> DataFrame:
    """Missing files, never-indexed files and sections past their file's end."""
    files = _files(spark, base).select(strip_scheme(F.col("path")).alias("path"), "length")
    return audits.file_audit(_raw_index(spark, base), files)


def relocate_archive_paths_job(spark: SparkSession, base: str, rule=RELOCATE_RULE) -> DataFrame:
    """Which index files resolve before and after a path rewrite."""
    idx = _raw_index(spark, base).groupBy("filename").agg(F.count(F.lit(1)).alias("sections"))
    rewritten = rewrite_paths(idx.withColumn("rewritten", F.col("filename")), rule, col="rewritten")
    paths = file_paths(_files(spark, base)).dropDuplicates()
    before = paths.select(F.col("path").alias("filename"), F.lit(True).alias("found_before"))
    after = paths.select(F.col("path").alias("rewritten"), F.lit(True).alias("found_after"))
    j = rewritten.join(before, "filename", "left").join(after, "rewritten", "left")
    return j.select(
        "filename", "rewritten", F.col("sections").cast("long").alias("sections"),
        F.coalesce(F.col("found_before"), F.lit(False)).alias("found_before"),
        F.coalesce(F.col("found_after"), F.lit(False)).alias("found_after"),
    )


# --- requests and planning ----------------------------------------------------


def parse_requests_job(spark: SparkSession, base: str) -> DataFrame:
    """Options and selection lines of every request, one row per line."""
    return parse_requests(dedupe_requests(_requests(spark, base)))


def validate_requests_job(spark: SparkSession, base: str) -> DataFrame:
    """Accept or reject every request with its first error; quarantine the rejected."""
    parsed = materialize(_parsed(spark, base))
    path = os.path.join(_out(spark, base, "validate_requests"), "quarantine")
    quarantine_rows(parsed).write.mode("overwrite").parquet(path)
    return validate_requests(parsed)


def normalize_selection_times_job(spark: SparkSession, base: str) -> DataFrame:
    """Selection windows of accepted requests in epoch ns (open bounds NULL)."""
    lines = normalize_selection_times(accepted_lines(_parsed(spark, base)))
    return lines.select("request_id", "line_no", "req_start_ns", "req_end_ns")


def expand_code_lists_job(spark: SparkSession, base: str) -> DataFrame:
    """One selection per combination of comma-list code items."""
    df = expand_code_lists(normalize_selection_times(accepted_lines(_parsed(spark, base))))
    return df.select(
        "request_id", "line_no", "item_no", *CODES, "req_start_ns", "req_end_ns", "quality",
        F.col("nodata").cast("int").alias("nodata"),
    )


def resolve_wildcards_job(spark: SparkSession, base: str) -> DataFrame:
    """Wildcard and open selections resolved through the stored summary."""
    svc = service(spark, base)
    out = resolve_wildcards(svc.selections.where(F.col("wild")), _summary(spark, base))
    return out.select("request_id", "line_no", "item_no", *CODES, "req_start_ns", "req_end_ns")


def match_sections_job(spark: SparkSession, base: str) -> DataFrame:
    """Sections each accepted waveform request covers, in delivery order."""
    return service(spark, base).matches.select(*MATCH_COLUMNS)


def match_sections_via_summary_job(spark: SparkSession, base: str) -> DataFrame:
    """Matched sections with wildcard and open lines resolved through the stored summary."""
    return service(spark, base, with_summary=True).matches.select(*MATCH_COLUMNS)


def plan_byte_ranges_job(spark: SparkSession, base: str) -> DataFrame:
    """Byte range to read and cut flags per matched section and window."""
    return service(spark, base).ranges.select(
        "request_id", "seq", "cut_start", "cut_end", "range_start", "range_end", "planned_bytes"
    )


def enforce_byte_budget_job(spark: SparkSession, base: str, limit: int = 0) -> DataFrame:
    """Running planned bytes and the per-request limit decision."""
    return service(spark, base, limit=limit).budget.select(
        "request_id", "seq", "running_bytes", "over", "request_over"
    )


def find_missing_files_job(spark: SparkSession, base: str) -> DataFrame:
    """Matched sections whose file is absent from the archive."""
    return service(spark, base).missing.select("request_id", "seq", "filename")


def request_outcomes_job(spark: SparkSession, base: str) -> DataFrame:
    """One admission status per waveform request."""
    return service(spark, base).outcomes.select("request_id", "status", "reason", "planned_bytes", "nodata")


def top_requested_channels_job(spark: SparkSession, base: str) -> DataFrame:
    """The twenty channels reached by the most accepted waveform requests."""
    r = service(spark, base).ranges
    per = r.groupBy(*CODES).agg(
        F.countDistinct("request_id").alias("requests"),
        F.sum("planned_bytes").cast("long").alias("planned_bytes"),
    )
    top = per.orderBy(F.desc("requests"), F.desc("planned_bytes"), *[F.asc(c) for c in CODES]).limit(20)
    w = Window.orderBy(F.desc("requests"), F.desc("planned_bytes"), *[F.asc(c) for c in CODES])
    return top.withColumn("rank", F.row_number().over(w)).select(
        "rank", *CODES, "requests", "planned_bytes"
    )


def request_fanout_job(spark: SparkSession, base: str) -> DataFrame:
    """How each accepted waveform request's lines expand and match."""
    svc = service(spark, base)
    return usage.request_fanout(svc.query_requests, svc.query_selections, svc.index, svc.matches)


def selection_fill_ratio_job(spark: SparkSession, base: str) -> DataFrame:
    """Share of each closed selection's window the archive holds, per channel."""
    svc = service(spark, base)
    return usage.selection_fill_ratio(svc.query_selections, svc.index)


def no_data_diagnosis_job(spark: SparkSession, base: str) -> DataFrame:
    """Why each 'no data' waveform request found nothing."""
    svc = service(spark, base)
    nd = svc.outcomes.where(F.col("status") == "no_data")
    return usage.no_data_diagnosis(nd, svc.query_selections, svc.index)


def client_sessions_job(spark: SparkSession, base: str) -> DataFrame:
    """Each client's requests grouped into sessions."""
    return usage.client_sessions(dedupe_requests(_requests(spark, base)))


def duplicate_requests_job(spark: SparkSession, base: str) -> DataFrame:
    """Groups of accepted requests asking for the same data."""
    svc = service(spark, base)
    return usage.duplicate_requests(svc.parsed, svc.selections)


def split_oversized_requests_job(spark: SparkSession, base: str, chunk_bytes: int = SPLIT_CHUNK_BYTES) -> DataFrame:
    """Consecutive chunks of each waveform request under a byte size."""
    svc = service(spark, base)
    acc = svc.query_requests.where(F.col("valid")).select("request_id")
    return usage.split_oversized_requests(svc.ranges.join(acc, "request_id", "left_semi"), chunk_bytes)


def approx_distinct_clients_job(spark: SparkSession, base: str) -> DataFrame:
    """Estimated distinct client addresses per day and endpoint."""
    return usage.daily_clients(dedupe_requests(_requests(spark, base)))


# --- archive ----------------------------------------------------------------


def record_inventory_job(spark: SparkSession, base: str) -> DataFrame:
    """Every record of every archive file with its header and whether the index covers it."""
    rec = inventory.mark_indexed(_records(spark, base), _raw_index(spark, base))
    return rec.select(
        "path", "offset", "sequence", *CODES, "quality", "start_ns", "end_ns", "samplerate",
        "nsamples", "encoding", "reclen", "indexed",
    )


def decode_records_job(spark: SparkSession, base: str) -> DataFrame:
    """The decoded payload of every archive record."""
    return decode_records(_records(spark, base, with_raw=True), ["path", "offset"])


def decode_failures_job(spark: SparkSession, base: str) -> DataFrame:
    """Archive records whose payload cannot be decoded."""
    rec = inventory.mark_indexed(_records(spark, base).where(~F.col("decodable")), _raw_index(spark, base))
    return rec.select("path", "offset", *CODES, "quality", "encoding", "nsamples", "indexed")


def encoding_inventory_job(spark: SparkSession, base: str) -> DataFrame:
    """Records, decodable records, samples and bytes per network, channel and encoding."""
    return inventory.encoding_inventory(_records(spark, base))


def daily_archive_volume_job(spark: SparkSession, base: str) -> DataFrame:
    """Records, bytes, channels and samples per network and day of the archive files."""
    return inventory.daily_archive_volume(_records(spark, base))


def stray_bytes_report_job(spark: SparkSession, base: str) -> DataFrame:
    """Runs of non-record bytes in archive files."""
    return inventory.stray_bytes(_records(spark, base), _files(spark, base), _raw_index(spark, base))


def index_record_consistency_job(spark: SparkSession, base: str) -> DataFrame:
    """Each index row checked against the records in its byte range."""
    return inventory.index_record_consistency(_index(spark, base), _records(spark, base), _files(spark, base))


def time_index_audit_job(spark: SparkSession, base: str) -> DataFrame:
    """Each index row's time index graded."""
    return inventory.time_index_audit(_index(spark, base), _records(spark, base))


def archive_samples(spark: SparkSession, base: str) -> DataFrame:
    """Every numeric sample of every archive record."""
    rec = _records(spark, base, with_raw=True)
    keys = ["path", "offset", *CODES, "quality", "start_ns", "samplerate"]
    dec = decode_records(rec, keys).where(F.col("samples").isNotNull())
    ex = dec.select(*keys, F.posexplode("samples").alias("i", "value"))
    t = F.when(
        F.col("samplerate") > 0,
        F.col("start_ns") + F.floor(F.try_divide(F.col("i").cast("double"), F.col("samplerate")) * 1e9 + 0.5).cast("long"),
    ).otherwise(F.col("start_ns"))
    return ex.select(
        "path", "offset", F.col("i").cast("int").alias("i"), *CODES, "quality", t.alias("time_ns"), "value"
    )


def export_archive_samples_job(spark: SparkSession, base: str) -> DataFrame:
    """Decode the whole archive into a samples table partitioned by channel and day."""
    samples = archive_samples(spark, base)
    path = os.path.join(_out(spark, base, "export_archive_samples"), "samples")
    part = samples.withColumn("channel_id", source_name(*[F.col(c) for c in CODES])).withColumn(
        "day", F.date_from_unix_date(floor_div(F.col("time_ns"), 86_400_000_000_000).cast("int"))
    )
    (
        part.repartition("channel_id", "day", "path")
        .write.mode("overwrite")
        # The whole table is replaced, so days of files that left the archive go too.
        .option("partitionOverwriteMode", "static").partitionBy("channel_id", "day").parquet(path)
    )
    return spark.read.parquet(path).select(
        "path", "offset", "i", *CODES, "quality", "time_ns", "value"
    )


def _all_files(spark: SparkSession, base: str) -> DataFrame:
    """The files of the archive and those received from elsewhere."""
    return _files(spark, base).unionByName(spark.read.parquet(table_path(base, "received_files")))


_SECTION = [*CODES, "quality", "start_ns", "end_ns", "samplerate", "filename", "byteoffset", "bytes"]


def index_waveform_files_job(spark: SparkSession, base: str) -> DataFrame:
    """Build the section index from all files, archived and received, and store it as an index table."""
    path = os.path.join(_out(spark, base, "index_waveform_files"), "tsindex")
    indexing.index_files(_all_files(spark, base)).write.mode("overwrite").parquet(path)
    return load_index(spark, path).select(*_SECTION, "timeindex")


def refresh_section_index_job(spark: SparkSession, base: str) -> DataFrame:
    """Store a new state of the section index: unchanged files keep their rows, new and changed ones are indexed."""
    kept, new = refresh_section_index(spark, _raw_index(spark, base), _all_files(spark, base), _out(spark, base, "refresh_section_index"))
    return kept.withColumn("kept", F.lit(True)).unionByName(new.withColumn("kept", F.lit(False))).select(*_SECTION, "kept").distinct()


def refresh_section_index(spark: SparkSession, index: DataFrame, files: DataFrame, folder: str) -> tuple[DataFrame, DataFrame]:
    """Write the refreshed ``index`` of ``files`` as a new table below ``folder``; returns its kept and its new rows.

    Each state of the index has its own table, named by the time of its making, so the one before stays
    whole and in use until the new one is complete (``_SUCCESS`` is there).
    """
    path = os.path.join(folder, f"tsindex-{time.time_ns()}")
    index_from_frame(index)  # checks the schema
    current = indexing.current_rows(index, files)
    new = materialize(indexing.index_files(indexing.unindexed(files, current)))
    stored = current if "version" in current.columns else current.withColumn("version", F.lit(None).cast("long"))
    stored.unionByName(new).write.parquet(path)
    names = new.select("filename").distinct()
    written = load_index(spark, path)
    return written.join(names, "filename", "left_anti"), written.join(names, "filename", "left_semi")


def import_received_files_job(spark: SparkSession, base: str) -> DataFrame:
    """File received records by station and UTC day; what cannot be decoded is set aside in a table."""
    out = _out(spark, base, "import_received_files")
    records = materialize(importing.distinct_records(spark.read.parquet(table_path(base, "received_files"))))
    records.where("not decodable").write.mode("overwrite").parquet(os.path.join(out, "undecodable"))
    parts = materialize(importing.cut_at_midnight(records.where("decodable")))
    pieces = importing.station_day_pieces(parts)
    write_files(pieces, pieces.select("file"), ["channel_id", "from_ns", "digest"], os.path.join(out, "archive"))
    return importing.daily_contents(parts)


def convert_archive(files: DataFrame, folder: str) -> DataFrame:
    """Write each of ``files`` as a miniSEED 3 file below ``folder`` and describe the new files, read back.

    A new file appears only when it is complete, and a repeated run puts the same files in the same places.
    """
    spark = files.sparkSession
    sources = files.select("path", F.ltrim(strip_scheme(F.col("path")), F.lit("/")).alias("file"))
    records = materialize(converting.converted_records(files))
    written = write_files(records, sources, ["offset"], folder).withColumnRenamed("path", "new_path")
    new_files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(folder)
    held = converting.file_contents(new_files).withColumn("new_path", strip_scheme(F.col("path"))).drop("path")
    failed = records.where("not decodable").groupBy("file").agg(F.count("*").alias("undecodable"))
    counts = [F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("samples", "text_bytes", "undecodable")]
    rows = sources.join(written, "file").join(held, "new_path", "left").join(failed, "file", "left")
    return rows.select("path", *counts, "earliest_ns", "latest_ns", "minimum", "maximum", F.col("bytes").alias("new_length"))


def convert_archive_job(spark: SparkSession, base: str) -> DataFrame:
    """Convert all files, archived and received, to miniSEED 3; what each new file holds."""
    return convert_archive(_all_files(spark, base), os.path.join(_out(spark, base, "convert_archive"), "archive"))


def minute_envelopes_job(spark: SparkSession, base: str) -> DataFrame:
    """Per channel, quality and minute: sample count, extremes and mean."""
    s = archive_samples(spark, base)
    return s.groupBy(*CODES, "quality", (floor_div(F.col("time_ns"), NS_PER_MINUTE) * NS_PER_MINUTE).alias("minute_ns")).agg(
        F.count(F.lit(1)).alias("n"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
        F.avg("value").alias("mean_value"),
    )


# --- serving ------------------------------------------------------------------


def scan_records_job(spark: SparkSession, base: str) -> DataFrame:
    """Records of the planned ranges that need cutting, with header fields and raw bytes."""
    return service(spark, base).scanned_cuts.select(
        "request_id", "seq", "offset", *CODES, "quality", "start_ns", "end_ns", "samplerate",
        "nsamples", "encoding", "reclen", "raw",
    )


def trim_records_job(spark: SparkSession, base: str) -> DataFrame:
    """Boundary records cut to exactly their windows' samples."""
    return service(spark, base).trimmed.select(
        "request_id", "seq", "offset", "action", "first", "count", "new_start_ns",
        F.col("kept").alias("samples"),
    )


def repack_records_job(spark: SparkSession, base: str) -> DataFrame:
    """Cut records re-encoded as miniSEED holding exactly their kept samples."""
    return service(spark, base).repacked.select("request_id", "seq", "offset", "parts", "nsamples", "raw")


def whole_section_copies_job(spark: SparkSession, base: str) -> DataFrame:
    """Sections wholly inside their window, as their exact bytes."""
    return service(spark, base).whole_copies.select(
        "request_id", "seq", "filename", "byteoffset", "length", "data"
    )


def shipped_bytes_job(spark: SparkSession, base: str) -> DataFrame:
    """Scanned and delivered bytes per source channel and per served request."""
    return service(spark, base).shipments


def _served(svc: WaveformService) -> DataFrame:
    return svc.outcomes.where(F.col("status") == "ok").select("request_id")


def _manifest(svc: WaveformService, spark: SparkSession, base: str, job: str) -> DataFrame:
    written = write_request_streams(svc.pieces, _served(svc), _out(spark, base, job))
    per_seq = svc.pieces.select("request_id", "seq").distinct().groupBy("request_id").agg(
        F.count(F.lit(1)).alias("sections")
    )
    counts = svc.record_counts.select("request_id", "samples")
    return written.join(per_seq, "request_id", "left").join(counts, "request_id", "left").select(
        "request_id", "path", F.col("bytes").cast("long").alias("bytes"),
        F.coalesce(F.col("sections"), F.lit(0)).cast("long").alias("sections"),
        F.coalesce(F.col("samples"), F.lit(0)).cast("long").alias("samples"),
    )


def write_waveforms_job(spark: SparkSession, base: str) -> DataFrame:
    """Write each served request's data as one ordered miniSEED file; return the manifest."""
    svc = service(spark, base)
    return _manifest(svc, spark, base, "write_waveforms")


def shipment_lines(svc: WaveformService) -> DataFrame:
    """Shipment log lines of every served request."""
    ok = svc.outcomes.where(F.col("status") == "ok").select("request_id")
    req = svc.parsed.join(ok, "request_id", "left_semi").select(
        "request_id", "submitted_at", "client_ip",
        F.coalesce(F.col("client_host"), F.col("client_ip")).alias("host"),
        F.coalesce(F.col("user_agent"), F.lit("?")).alias("agent"),
        ts_to_date(F.col("submitted_at")).alias("day"),
    )
    ship = svc.shipments
    when_txt = utc_text(F.col("submitted_at"))
    start = req.select(
        "day", "request_id", F.lit(0).alias("line_no"), F.lit("START").alias("kind"),
        F.lit(None).cast("string").alias("source"), F.lit(None).cast("long").alias("bytes"),
        F.format_string("START CLIENT %s [%s] @ %s [%s]", F.col("host"), F.col("client_ip"), when_txt, F.col("agent")).alias("line"),
    )
    src = ship.where(F.col("source").isNotNull() & (F.col("scanned_bytes") > 0)).join(
        req.select("request_id", "day"), "request_id"
    )
    mid = number_within(src, ["request_id"], ["source"], seq_col="line_no").select(
        "day", "request_id", "line_no", F.lit("SOURCE").alias("kind"),
        "source", F.col("scanned_bytes").alias("bytes"),
        F.format_string("%s %d", F.col("source"), F.col("scanned_bytes")).alias("line"),
    )
    n_src = src.groupBy("request_id").agg(F.count(F.lit(1)).alias("_n"))
    total = ship.where(F.col("source").isNull()).select("request_id", F.col("scanned_bytes").alias("_t"))
    end = req.join(n_src, "request_id", "left").join(total, "request_id", "left").select(
        "day", "request_id", (F.coalesce(F.col("_n"), F.lit(0)) + 1).cast("int").alias("line_no"),
        F.lit("END").alias("kind"), F.lit(None).cast("string").alias("source"),
        F.coalesce(F.col("_t"), F.lit(0)).cast("long").alias("bytes"),
        F.format_string("END CLIENT %s [%s] total bytes: %d", F.col("host"), F.col("client_ip"), F.coalesce(F.col("_t"), F.lit(0)).cast("long")).alias("line"),
    )
    return start.unionByName(mid.withColumn("line_no", F.col("line_no").cast("int"))).unionByName(end).withColumn(
        "line_no", F.col("line_no").cast("int")
    )


def shipment_log_job(spark: SparkSession, base: str) -> DataFrame:
    """Append the daily shipment log for every served request."""
    svc = service(spark, base)
    lines = shipment_lines(svc)
    out = _out(spark, base, "shipment_log")
    write_shipment_log(lines.select("day", "request_id", "line_no", "line"), os.path.join(out, "logs"), os.path.join(out, "ledger"))
    return lines


def _serve_all(spark: SparkSession, base: str, svc: WaveformService, job: str) -> DataFrame:
    out = _out(spark, base, job)
    results = svc.results
    results.write.mode("overwrite").parquet(os.path.join(out, "outcomes"))
    write_request_streams(svc.pieces, _served(svc), out)
    lines = shipment_lines(svc)
    write_shipment_log(lines.select("day", "request_id", "line_no", "line"), os.path.join(out, "logs"), os.path.join(out, "ledger"))
    return spark.read.parquet(os.path.join(out, "outcomes"))


def select_waveforms_job(spark: SparkSession, base: str) -> DataFrame:
    """Serve every logged waveform request: outcomes, miniSEED files and the shipment log."""
    return _serve_all(spark, base, service(spark, base), "select_waveforms")


def select_waveforms_via_summary_job(spark: SparkSession, base: str) -> DataFrame:
    """Serve the waveform requests resolving wildcard lines through the stored summary."""
    return _serve_all(spark, base, service(spark, base, with_summary=True), "select_waveforms_via_summary")


def select_samples_job(spark: SparkSession, base: str) -> DataFrame:
    """The selected waveforms as decoded samples, written partitioned by request."""
    samples = service(spark, base).samples
    path = os.path.join(_out(spark, base, "select_samples"), "samples")
    # Hashing on (request, section) spreads a large request over many writers
    # without the extra pass a range partitioning would take to sample.
    (
        samples.repartition("request_id", "seq")
        .write.mode("overwrite").partitionBy("request_id").parquet(path)
    )
    return spark.read.schema(samples.schema).parquet(path).select(
        "request_id", "seq", *CODES, "quality", "time_ns", "value"
    )


def daily_request_stats_job(spark: SparkSession, base: str) -> DataFrame:
    """Daily traffic per endpoint: requests, rejections, outcomes, lines and bytes."""
    svc = service(spark, base)
    p = svc.parsed.select(
        "request_id", "endpoint", "valid", ts_to_date(F.col("submitted_at")).alias("day"),
        F.size("lines").alias("_lines"),
    )
    st = svc.outcomes.select("request_id", "status")
    tot = svc.shipments.where(F.col("source").isNull()).select("request_id", F.col("scanned_bytes").alias("_sb"))
    j = p.join(st, "request_id", "left").join(tot, "request_id", "left")

    def n(status):
        return F.sum(F.when(F.col("status") == status, 1).otherwise(0)).cast("long").alias(status)

    return j.groupBy("day", "endpoint").agg(
        F.count(F.lit(1)).alias("requests"),
        F.sum(F.when(~F.col("valid"), 1).otherwise(0)).cast("long").alias("invalid"),
        n("ok"), n("no_data"), n("missing_file"), n("too_large"),
        F.sum("_lines").cast("long").alias("selection_lines"),
        F.coalesce(F.sum(F.when(F.col("status") == "ok", F.col("_sb"))), F.lit(0)).cast("long").alias("scanned_bytes"),
    )


def client_usage_job(spark: SparkSession, base: str) -> DataFrame:
    """Service use per client address and day."""
    svc = service(spark, base)
    r = svc.parsed.select(
        "request_id", "endpoint", "client_ip", "client_host", "submitted_at",
        ts_to_date(F.col("submitted_at")).alias("day"),
    )
    st = svc.outcomes.select("request_id", "status")
    tot = svc.shipments.where(F.col("source").isNull()).select("request_id", F.col("scanned_bytes").alias("_sb"))
    j = r.join(st, "request_id", "left").join(tot, "request_id", "left")
    ok = F.col("status") == "ok"
    return j.groupBy("client_ip", "day").agg(
        F.count(F.lit(1)).alias("requests"),
        F.sum(F.when(F.col("endpoint") == "query", 1).otherwise(0)).cast("long").alias("query_requests"),
        F.sum(F.when(ok, 1).otherwise(0)).cast("long").alias("ok_requests"),
        F.coalesce(F.sum(F.when(ok, F.col("_sb"))), F.lit(0)).cast("long").alias("scanned_bytes"),
        F.countDistinct("client_host").alias("hosts"),
        F.min("submitted_at").alias("first_seen"),
        F.max("submitted_at").alias("last_seen"),
    )


def late_data_redelivery_job(spark: SparkSession, base: str) -> DataFrame:
    """Waveform requests answered before all their data were indexed."""
    svc = service(spark, base)
    return usage.late_data_redelivery(svc.query_requests.where("valid"), svc.query_selections, svc.index)


def request_cost_by_size_job(spark: SparkSession, base: str) -> DataFrame:
    """Planned bytes, records cut and samples delivered per day and request size."""
    svc = service(spark, base)
    served = svc.outcomes.where(F.col("status") == "ok").select("request_id", "planned_bytes")
    served = served.join(svc.parsed.select("request_id", "submitted_at"), "request_id")
    return usage.request_cost_by_size(served, svc.record_counts)


def approx_request_size_quantiles_job(spark: SparkSession, base: str) -> DataFrame:
    """Approximate daily percentiles of planned bytes over served requests."""
    svc = service(spark, base)
    ok = svc.outcomes.where(F.col("status") == "ok").select("request_id", "planned_bytes")
    j = ok.join(svc.parsed.select("request_id", ts_to_date(F.col("submitted_at")).alias("day")), "request_id")
    q = F.percentile_approx("planned_bytes", [0.5, 0.9, 0.99], 10_000)
    return j.groupBy("day").agg(F.count(F.lit(1)).alias("n"), q.alias("_q")).select(
        "day", "n",
        F.col("_q")[0].cast("long").alias("p50"),
        F.col("_q")[1].cast("long").alias("p90"),
        F.col("_q")[2].cast("long").alias("p99"),
    )


def approx_top_sources_job(spark: SparkSession, base: str) -> DataFrame:
    """The ten source channels with the most scanned bytes over served requests."""
    ship = service(spark, base).shipments.where(F.col("source").isNotNull())
    per = ship.groupBy("source").agg(F.sum("scanned_bytes").cast("double").alias("est_bytes"))
    top = per.orderBy(F.desc("est_bytes"), F.asc("source")).limit(10)
    return top.withColumn(
        "rank", F.row_number().over(Window.orderBy(F.desc("est_bytes"), F.asc("source")))
    ).select("rank", "source", "est_bytes")


def summary_routing_diff_job(spark: SparkSession, base: str) -> DataFrame:
    """Requests whose answer changes when wildcard lines go through the stale summary."""
    a = service(spark, base)
    b = service(spark, base, with_summary=True)
    ra = a.results.select(
        "request_id", F.col("status").alias("status_index"), F.col("sections").alias("sections_index"),
        F.col("planned_bytes").alias("_pa"), F.col("samples").alias("samples_index"),
    )
    rb = b.results.select(
        "request_id", F.col("status").alias("status_summary"), F.col("sections").alias("sections_summary"),
        F.col("planned_bytes").alias("_pb"), F.col("samples").alias("samples_summary"),
    )
    j = ra.join(rb, "request_id")
    differ = (
        (F.col("status_index") != F.col("status_summary"))
        | (F.col("sections_index") != F.col("sections_summary"))
        | (F.col("_pa") != F.col("_pb"))
        | (F.col("samples_index") != F.col("samples_summary"))
    )
    ch_a = a.matches.select("request_id", *CODES).distinct()
    ch_b = b.matches.select("request_id", *CODES).distinct()
    lost = ch_a.join(ch_b, ["request_id", *CODES], "left_anti").groupBy("request_id").agg(
        F.array_sort(F.collect_list(source_name(*[F.col(c) for c in CODES]))).alias("lost_channels")
    )
    return j.where(differ).join(lost, "request_id", "left").select(
        "request_id", "status_index", "status_summary", "sections_index", "sections_summary",
        "samples_index", "samples_summary",
        F.coalesce(F.col("lost_channels"), F.array().cast("array<string>")).alias("lost_channels"),
    )
