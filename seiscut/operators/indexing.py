"""Build the section index from the waveform files themselves, and keep it up to date.

A section is a run of records in one file that belong together: the codes, quality and
rate are the same and each record begins where the one before it ended. Whether a record
carries on depends on its predecessor, so runs are found in two steps. First each piece of a
file is looked at alone; then the runs of all pieces of a file, a few rows each, are put in
order and those that continue each other are joined. A long file is thus shared by many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seiscut.functions.mseed import PUBLICATION_QUALITY
from seiscut.functions.patterns import CODES
from seiscut.functions.timeconv import NS_PER_SECOND, floor_div, iso_text, utc_text
from seiscut.session import materialize
from seiscut.sources.archive import archive_records, strip_scheme
from seiscut.sources.catalog import INDEX_V11_COLUMNS

#: Bytes of a file whose records are put together first; each piece adds one entry to a section's time index.
PIECE = 1 << 16
#: What all records of a section share.
SHARED = [*CODES, "quality", "samplerate"]


def _opens(before: Column) -> Column:
    """Whether a row does not carry on the section of the one ``before`` it."""
    same = F.lit(True)
    for c in SHARED:
        same = same & (F.col(c) == before[c])
    period = F.try_divide(F.lit(1e9), F.col("samplerate"))
    jump = F.abs(F.col("first.start_ns") - before["last_end_ns"] - period)
    return ~F.coalesce(same & ((F.col("samplerate") <= 0) | (jump <= period / 2)), F.lit(False))


def _joined(runs: DataFrame, within: list[str]) -> DataFrame:
    """Join consecutive runs that continue each other, apart for each value of ``within``."""
    order = Window.partitionBy(*within).orderBy("first.offset")
    before = F.lag(F.struct(*SHARED, "last_end_ns")).over(order)
    opened = runs.withColumn("before", before).withColumn("opens", _opens(F.col("before")).cast("int"))
    return opened.withColumn("run", F.sum("opens").over(order)).groupBy(*within, "run", *SHARED).agg(
        F.min("first").alias("first"),
        F.max_by("last_end_ns", "first.offset").alias("last_end_ns"),
        F.min("start_ns").alias("start_ns"),
        F.max("end_ns").alias("end_ns"),
        F.max("stop").alias("stop"),
        F.min("format_version").alias("format_version"),
        F.collect_list("first").alias("marks"),
    )


def _time_index(marks: Column) -> Column:
    """Marks as ``epoch_seconds=>offset`` entries in time order."""
    def entry(mark: Column) -> Column:
        fraction = F.lpad(F.pmod(mark["start_ns"], F.lit(NS_PER_SECOND)).cast("string"), 9, "0")
        seconds = F.concat_ws(".", floor_div(mark["start_ns"], NS_PER_SECOND), F.regexp_replace(fraction, "000$", ""))
        return F.concat(seconds, F.lit("=>"), mark["offset"])

    by_time = F.array_sort(F.transform(marks, lambda m: F.struct(m["start_ns"], m["offset"])))
    return F.array_join(F.transform(by_time, entry), ",")


def find_sections(records: DataFrame, piece: int = PIECE) -> DataFrame:
    """The sections that ``records`` (``filename`` and header fields) form, one row each.

    Stray bytes between the records of a section belong to it. The time index has the first
    record of the section and of each further piece of the file; sections without a rate, whose
    records may go back in time, have the first one only.
    """
    runs = records.select(
        "filename", F.floor(F.col("offset") / piece).alias("piece"), *SHARED, "start_ns", "end_ns", "format_version",
        F.struct("offset", "start_ns").alias("first"), F.col("end_ns").alias("last_end_ns"),
        (F.col("offset") + F.col("reclen")).alias("stop"),
    )
    sections = _joined(_joined(runs, ["filename", "piece"]).drop("run", "marks"), ["filename"])
    marks = F.when(F.col("samplerate") > 0, F.col("marks")).otherwise(F.array("first"))
    return sections.select(
        *CODES, "quality", "start_ns", "end_ns", "samplerate", "filename", F.col("first.offset").alias("byteoffset"),
        (F.col("stop") - F.col("first.offset")).alias("bytes"), _time_index(marks).alias("timeindex"), "format_version",
    )


def modified(files: DataFrame) -> DataFrame:
    """Each file's name and modification time, as the index writes them."""
    return files.select(strip_scheme(F.col("path")).alias("filename"), F.rtrim(utc_text(F.col("modification_time")), F.lit("Z")).alias("filemodtime"))


def index_files(files: DataFrame, now: Column | None = None) -> DataFrame:
    """Index rows, as an index table stores them, for every section of ``files`` (``path``, ``modification_time``, ``content``)."""
    found = find_sections(archive_records(files).withColumn("filename", strip_scheme(F.col("path"))))
    version = F.lit(None).cast("long")
    for number, quality in PUBLICATION_QUALITY.items():
        version = F.when((F.col("format_version") == 3) & (F.col("quality") == quality), number).otherwise(version)
    stamp = F.rtrim(utc_text(F.current_timestamp() if now is None else now), F.lit("Z"))
    values = {
        "starttime": iso_text(F.col("start_ns")), "endtime": iso_text(F.col("end_ns")), "version": version,
        "format": F.col("format_version"), "updated": stamp, "scanned": stamp,
    }
    rows = found.join(modified(files), "filename")
    given = {c: values.get(c, F.col(c) if c in rows.columns else F.lit(None)) for c in INDEX_V11_COLUMNS}
    return rows.select(*[value.cast(INDEX_V11_COLUMNS[c]).alias(c) for c, value in given.items()])


def current_rows(index: DataFrame, files: DataFrame) -> DataFrame:
    """Rows of a stored index whose file is still there, unchanged; the one updated last where a place has several."""
    found = index.join(modified(files), ["filename", "filemodtime"], "left_semi")
    latest = Window.partitionBy("filename", "byteoffset")
    newest = F.max(F.coalesce("updated", F.lit(""))).over(latest)
    return found.withColumn("_newest", newest).where(F.coalesce("updated", F.lit("")) == F.col("_newest")).drop("_newest")


def unindexed(files: DataFrame, current: DataFrame) -> DataFrame:
    """Files that no row of ``current`` describes. If there are none, no file's content is read.

    Their names are found and stored first; where they are few, contents are then read without a shuffle.
    """
    names = files.select("path").withColumn("filename", strip_scheme(F.col("path")))
    missing = names.join(current.select("filename").distinct(), "filename", "left_anti").select("path")
    return files.join(materialize(missing), "path", "left_semi")
