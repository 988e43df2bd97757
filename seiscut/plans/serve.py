"""The waveform service as one batch job over a whole request log.

:class:`WaveformService` composes the operators: parse and validate every
body, match sections, plan byte ranges, admit requests, then read, cut and
account only the admitted ones. Each stage is a DataFrame built once per
service object, so jobs that need several stages share one plan.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seiscut.functions.patterns import source_name
from seiscut.functions.timeconv import sample_time_ns
from seiscut.operators.matching import (
    LOOKBACK_DAYS,
    match_sections,
    match_sections_via_summary,
)
from seiscut.operators.ranges import (
    enforce_byte_budget,
    find_missing_files,
    plan_byte_ranges,
    request_outcomes,
    rewrite_paths,
)
from seiscut.operators.records import classify_records, decode_records, kept_samples, repack_records
from seiscut.operators.selections import selections
from seiscut.session import keep, materialize
from seiscut.sources.blocks import BLOCK, BlockTable, block_records, block_slices, over_blocks, read_blocks, store_archive
from seiscut.sources.requests import dedupe_requests, parse_bodies

# What tells one cut of a record from another.
_CUT = ["filename", "offset", "first", "count", "new_start_ns"]
# Records whose payload is numbers.
_NUMERIC = "decodable and encoding != 0"
# What tells one byte range of the archive from another.
_RANGE = ["filename", "range_start", "range_end"]


class WaveformService:
    """Serve a table of requests against an index and an archive.

    ``summary`` (as ``load_summary`` gives it) switches wildcard and open
    lines to resolution through the summary. ``limit`` is the per-request
    byte limit (0: none); ``rewrite`` an optional (pattern, replacement) for
    file names; ``lookback_days`` the section look-back (None: off).
    """

    def __init__(
        self,
        index: DataFrame,
        files: DataFrame,
        requests: DataFrame,
        summary: DataFrame | None = None,
        *,
        limit: int = 0,
        rewrite: tuple[str, str] | None = None,
        lookback_days: int | None = LOOKBACK_DAYS,
    ):
        self.index = index
        self.files = files
        self.requests = requests
        self.summary = summary
        self.limit = limit
        self.rewrite = rewrite
        self.lookback_days = lookback_days

    # --- requests -----------------------------------------------------------

    @cached_property
    def parsed(self) -> DataFrame:
        """Every request once, parsed and validated."""
        return keep(parse_bodies(dedupe_requests(self.requests)))

    @cached_property
    def query_requests(self) -> DataFrame:
        return self.parsed.where(F.col("endpoint") == "query")

    @cached_property
    def selections(self) -> DataFrame:
        return keep(selections(self.parsed))

    @cached_property
    def query_selections(self) -> DataFrame:
        return self.selections.where(F.col("endpoint") == "query")

    # --- planning -----------------------------------------------------------

    @cached_property
    def matches(self) -> DataFrame:
        if self.summary is None:
            return match_sections(self.index, self.query_selections, lookback_days=self.lookback_days)
        return match_sections_via_summary(
            self.index, self.query_selections, self.summary, lookback_days=self.lookback_days
        )

    @cached_property
    def ranges(self) -> DataFrame:
        return plan_byte_ranges(self.matches)

    @cached_property
    def budget(self) -> DataFrame:
        return enforce_byte_budget(self.ranges.select("request_id", "seq", "planned_bytes"), self.limit)

    @cached_property
    def missing(self) -> DataFrame:
        return find_missing_files(self.matches, self.files, self.rewrite)

    @cached_property
    def outcomes(self) -> DataFrame:
        """request_id, status, reason, planned_bytes, nodata, sections."""
        return materialize(request_outcomes(self.query_requests, self.budget, self.missing))

    @cached_property
    def ok_ranges(self) -> DataFrame:
        ok = self.outcomes.where(F.col("status") == "ok").select("request_id")
        return rewrite_paths(self.ranges.join(ok, "request_id", "left_semi"), self.rewrite)

    # --- reading and cutting --------------------------------------------------
    #
    # Requests overlap, so blocks are read and records decoded once for all of them;
    # each request then takes its own part.

    @cached_property
    def archive(self) -> BlockTable:
        """The archive's files as a block table."""
        return store_archive(self.files)

    @cached_property
    def planned(self) -> DataFrame:
        """The byte range of every admitted (request, section), with what its records need to know."""
        return materialize(self.ok_ranges.select(
            "request_id", "seq", "filename", "range_start", "range_end",
            "req_start_ns", "req_end_ns",
            F.col("samplerate").alias("section_rate"),
            (F.col("cut_start") | F.col("cut_end")).alias("cut"),
            source_name(F.col("network"), F.col("station"), F.col("location"), F.col("channel")).alias("source"),
            F.col("network").alias("sec_network"),
            F.col("station").alias("sec_station"),
            F.col("location").alias("sec_location"),
            F.col("channel").alias("sec_channel"),
            F.col("quality").alias("sec_quality"),
        ))

    @cached_property
    def blocks(self) -> DataFrame:
        """Each block that some admitted request reads, once; ``cut`` where a section in it is cut."""
        wanted = over_blocks(self.planned).groupBy("filename", "block").agg(F.bool_or("cut").alias("cut"))
        return read_blocks(self.archive, wanted)

    @staticmethod
    def _in_ranges(records: DataFrame, ranges: DataFrame) -> DataFrame:
        """Give every range the records that start in it."""
        found = records.withColumn("block", F.expr(f"offset div {BLOCK}")).join(over_blocks(ranges), ["filename", "block"])
        return found.where("offset >= range_start and offset < range_end").drop("block", "range_start", "range_end")

    @cached_property
    def records(self) -> DataFrame:
        """Every record that some admitted request reads, once; with raw bytes where sections are cut."""
        return materialize(block_records(self.blocks, "cut"))

    @cached_property
    def scanned_cuts(self) -> DataFrame:
        """Every record, raw bytes included, inside the planned range of every section to be cut."""
        return self._in_ranges(block_records(self.blocks.where("cut")), self.planned.where("cut"))

    @cached_property
    def classified(self) -> DataFrame:
        """What happens to each record of each admitted (request, section) to be cut; no raw bytes.

        Most sections lie wholly inside their windows. Many requests share them, so their records are not listed for each.
        """
        return materialize(classify_records(self._in_ranges(self.records.drop("raw"), self.planned.where("cut"))))

    @cached_property
    def whole_contents(self) -> DataFrame:
        """Records, numeric samples and extent in time of each byte range that some request gets whole."""
        ranges = self.planned.where("not cut").select(*_RANGE).distinct()
        kept = ranges.withColumns({"_from": F.col("range_start"), "_to": F.col("range_end")})
        held = self._in_ranges(self.records.drop("raw"), kept).withColumnsRenamed({"_from": "range_start", "_to": "range_end"})
        return materialize(held.groupBy(*_RANGE).agg(
            F.count(F.lit(1)).alias("records"),
            F.sum(F.when(F.expr(_NUMERIC), F.col("nsamples")).otherwise(0)).cast("long").alias("samples"),
            F.min("start_ns").alias("first_ns"),
            F.max("end_ns").alias("last_ns"),
        ))

    def _decoded_kept(self, blocks: DataFrame, ranges: DataFrame) -> DataFrame:
        records = block_records(blocks)
        decoded = decode_records(records, [c for c in records.columns if c != "raw"])
        kept = classify_records(self._in_ranges(decoded, ranges)).where(F.col("action") != "drop")
        return kept.withColumn("kept", kept_samples(F.col("samples")))

    @cached_property
    def decoded_kept(self) -> DataFrame:
        """Kept records with their kept sample values (no raw bytes)."""
        return self._decoded_kept(self.blocks, self.planned)

    @cached_property
    def trimmed(self) -> DataFrame:
        """Kept records of cut sections with their kept sample values."""
        return self._decoded_kept(self.blocks.where("cut"), self.planned.where("cut"))

    @cached_property
    def repacked(self) -> DataFrame:
        """Cut records re-encoded with exactly their kept samples; equal cuts of several requests are made once.

        Only sections to be cut count. Others go out whole, even if a record runs on a little after the end that
        the index gives for its section.
        """
        cut = self.classified.where(F.col("action") == "cut")
        once = cut.select(*_CUT).distinct().join(self.records, ["filename", "offset"])
        dec = decode_records(once, once.columns).withColumn("kept", kept_samples(F.col("samples")))
        made = materialize(repack_records(dec, _CUT))
        return cut.select("request_id", "seq", "source", "reclen", *_CUT).join(made, _CUT).drop("first", "count", "new_start_ns")

    # --- results -------------------------------------------------------------

    @cached_property
    def samples(self) -> DataFrame:
        """One row per delivered numeric sample."""
        d = self.decoded_kept.where(F.col("kept").isNotNull())
        ex = d.select(
            "request_id", "seq", "sec_network", "sec_station", "sec_location", "sec_channel",
            "sec_quality", "start_ns", "samplerate", "first",
            F.posexplode("kept").alias("_k", "value"),
        )
        i = F.col("first") + F.col("_k")
        t = F.when(
            F.col("samplerate") > 0,
            sample_time_ns(F.col("start_ns"), i, F.col("samplerate")),
        ).otherwise(F.col("start_ns"))
        return ex.select(
            "request_id", "seq",
            F.col("sec_network").alias("network"),
            F.col("sec_station").alias("station"),
            F.col("sec_location").alias("location"),
            F.col("sec_channel").alias("channel"),
            F.col("sec_quality").alias("quality"),
            t.alias("time_ns"),
            "value",
        )

    @cached_property
    def record_counts(self) -> DataFrame:
        """Per admitted request: delivered records, those of them that were cut, and numeric samples."""
        whole = self.planned.where("not cut").join(self.whole_contents, _RANGE)
        begins = F.col("req_start_ns").isNull() | (F.col("first_ns") >= F.col("req_start_ns"))
        ends = F.col("req_end_ns").isNull() | (F.col("last_ns") <= F.col("req_end_ns"))
        inside = F.coalesce(begins & ends, F.lit(False))
        # A record may run on after the end that the index gives for its section, and so leave the window.
        beyond = whole.where(~inside).select(*self.planned.columns)
        single = self.classified.unionByName(classify_records(self._in_ranges(self.records.drop("raw"), beyond)))
        counts = single.where(F.col("action") != "drop").select(
            "request_id", F.lit(1).cast("long").alias("records"),
            (F.col("cut") & (F.col("action") == "cut")).cast("long").alias("records_cut"),
            F.when(F.expr(_NUMERIC), F.col("count")).otherwise(0).cast("long").alias("samples"),
        )
        together = whole.where(inside).select("request_id", "records", F.lit(0).cast("long").alias("records_cut"), "samples")
        return counts.unionByName(together).groupBy("request_id").agg(
            *[F.sum(c).cast("long").alias(c) for c in ("records", "records_cut", "samples")]
        )

    @cached_property
    def results(self) -> DataFrame:
        """One row per waveform request: status, nodata, sections, planned bytes, records, samples."""
        o = self.outcomes.join(self.record_counts, "request_id", "left")
        ok = F.col("status") == "ok"
        return o.select(
            "request_id", "status", "nodata",
            F.col("sections").cast("long").alias("sections"),
            F.col("planned_bytes").cast("long").alias("planned_bytes"),
            F.when(ok, F.coalesce(F.col("records"), F.lit(0))).otherwise(0).cast("long").alias("records"),
            F.when(ok, F.coalesce(F.col("samples"), F.lit(0))).otherwise(0).cast("long").alias("samples"),
        )

    @cached_property
    def whole_slices(self) -> DataFrame:
        """The exact file bytes of sections wholly inside their window, in slices of at most a block."""
        whole = self.planned.where("not cut").select("request_id", "seq", "filename", "range_start", "range_end")
        return block_slices(self.blocks, whole)

    @cached_property
    def whole_copies(self) -> DataFrame:
        """Sections wholly inside their window, as their exact file bytes."""
        slices = self.whole_slices.groupBy("request_id", "seq").agg(F.sort_array(F.collect_list(F.struct("offset", "data"))).alias("s"))
        joined = F.aggregate("s", F.lit(b"").cast("binary"), lambda whole, part: F.concat(whole, part["data"]))
        whole = self.planned.where("not cut").join(slices, ["request_id", "seq"], "left")
        return whole.select(
            "request_id", "seq", "filename", F.col("range_start").alias("byteoffset"),
            (F.col("range_end") - F.col("range_start")).alias("length"), F.coalesce(joined, F.lit(b"").cast("binary")).alias("data"), "source",
        )

    @cached_property
    def pieces(self) -> DataFrame:
        """Everything written for admitted requests: (request_id, seq, offset, data)."""
        whole_sections = self.whole_slices.select("request_id", "seq", "offset", "data")
        uncut = self.classified.where(F.col("action") == "whole").select("request_id", "seq", "filename", "offset")
        cut_whole = uncut.join(self.records.select("filename", "offset", "raw"), ["filename", "offset"]).select(
            "request_id", "seq", "offset", F.col("raw").alias("data")
        )
        cut = self.repacked.select("request_id", "seq", "offset", F.col("raw").alias("data"))
        return whole_sections.unionByName(cut_whole).unionByName(cut)

    @cached_property
    def shipments(self) -> DataFrame:
        """Scanned and delivered bytes per (request, source) and per request (source NULL)."""
        whole = self.ok_ranges.where(~F.col("cut_start") & ~F.col("cut_end")).select(
            "request_id",
            source_name(F.col("network"), F.col("station"), F.col("location"), F.col("channel")).alias("source"),
            F.col("bytes").alias("scanned"),
            F.col("bytes").alias("delivered"),
        )
        cut_scan = self.classified.select(
            "request_id", "source",
            F.col("reclen").cast("long").alias("scanned"),
            F.when(F.col("action") == "whole", F.col("reclen")).otherwise(0).cast("long").alias("delivered"),
        )
        rep = self.repacked.select(
            "request_id", "source", F.lit(0).cast("long").alias("scanned"),
            F.length("raw").cast("long").alias("delivered"),
        )
        # Every served request has a total, also one whose ranges hold no record.
        served = self.outcomes.where(F.col("status") == "ok").select(
            "request_id", F.lit(None).cast("string").alias("source"), F.lit(0).cast("long").alias("scanned"), F.lit(0).cast("long").alias("delivered")
        )
        rows = whole.unionByName(cut_scan).unionByName(rep).unionByName(served)
        agg = rows.rollup("request_id", "source").agg(
            F.sum("scanned").cast("long").alias("scanned_bytes"),
            F.sum("delivered").cast("long").alias("delivered_bytes"),
            F.grouping_id().alias("_g"),
        )
        per_source = agg.where((F.col("_g") == 0) & (F.col("scanned_bytes") > 0))
        total = agg.where((F.col("_g") == 1) & F.col("request_id").isNotNull())
        return per_source.unionByName(total).select(
            "request_id", "source", "scanned_bytes", "delivered_bytes"
        )
