"""Convert waveform files to miniSEED 3, record by record, and describe what the new files hold."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seiscut.functions import mseed
from seiscut.functions.timeconv import sample_time_ns
from seiscut.operators.records import decode_records
from seiscut.session import ship_package
from seiscut.sources.archive import archive_records, strip_scheme


def converted_records(files: DataFrame) -> DataFrame:
    """Every record of ``files`` (``path``, ``content``) as miniSEED 3: ``file``, ``offset`` in the source, ``decodable``, ``data``.

    ``file`` is the path without scheme and leading slash. Stray bytes are left out. Records that
    cannot be decoded keep their payload and encoding.
    """

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            raws = batch.column("raw").to_pylist()
            # Headers are read again from the record itself, which holds all that the new one needs.
            data = [mseed.to_version3(raw, mseed.find_records(raw)[0]) for raw in raws]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), pa.array(data, pa.binary())], [*kept, "data"])

    kept = ["file", "offset", "decodable"]
    ship_package(files.sparkSession)
    records = archive_records(files, with_raw=True).withColumn("file", F.ltrim(strip_scheme(F.col("path")), F.lit("/")))
    return records.select(*kept, "raw").mapInArrow(convert, "file string, offset long, decodable boolean, data binary")


def file_contents(files: DataFrame) -> DataFrame:
    """What the records of each file (``path``, ``content``) hold: counts, extent in time and extreme values.

    Files without decodable records have no row.
    """
    header = ["path", "encoding", "start_ns", "samplerate", "nsamples"]
    found = decode_records(archive_records(files, with_raw=True).where("decodable"), header)
    text, n = F.col("encoding") == mseed.ENC_TEXT, F.col("nsamples")
    last = F.when(F.col("samplerate") > 0, sample_time_ns(F.col("start_ns"), n - 1, F.col("samplerate"))).otherwise(F.col("start_ns"))
    return found.where(text | (n > 0)).groupBy("path").agg(
        F.sum(F.when(text, 0).otherwise(n)).cast("long").alias("samples"),
        F.sum(F.when(text, n).otherwise(0)).cast("long").alias("text_bytes"),
        F.min("start_ns").alias("earliest_ns"),
        F.max(F.when(text, F.col("start_ns")).otherwise(last)).alias("latest_ns"),
        F.min(F.array_min("samples")).alias("minimum"),
        F.max(F.array_max("samples")).alias("maximum"),
    )
