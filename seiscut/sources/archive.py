"""The waveform archive as DataFrames of records.

``waveform_files`` holds one row per data file (``path``, ``content``). The
record scanners are ``mapInArrow`` functions: each task walks the bytes of
the files (or blocks of files) in its partition and emits one row per miniSEED
record, with its header fields, its true byte offset and, on request, its
raw bytes. Header arithmetic that Spark can do (end times, dates) is left
to column expressions.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from seiscut.functions import mseed
from seiscut.functions.timeconv import sample_time_ns
from seiscut.session import ship_package

HEADER_FIELDS = [
    T.StructField("offset", T.LongType()),
    T.StructField("sequence", T.IntegerType()),
    T.StructField("network", T.StringType()),
    T.StructField("station", T.StringType()),
    T.StructField("location", T.StringType()),
    T.StructField("channel", T.StringType()),
    T.StructField("quality", T.StringType()),
    T.StructField("start_ns", T.LongType()),
    T.StructField("samplerate", T.DoubleType()),
    T.StructField("nsamples", T.IntegerType()),
    T.StructField("encoding", T.IntegerType()),
    T.StructField("reclen", T.IntegerType()),
    T.StructField("word_order", T.IntegerType()),
    T.StructField("data_offset", T.IntegerType()),
    T.StructField("b1001_at", T.IntegerType()),
    T.StructField("format_version", T.IntegerType()),
    T.StructField("decodable", T.BooleanType()),
]
_FLUSH = 4096


def strip_scheme(col):
    """A ``file:`` URI path without its scheme, as the index names files."""
    return F.regexp_replace(col, r"^file:(//)?", "")


def arrow_type(dt: T.DataType) -> pa.DataType:
    """The Arrow type of the simple Spark types that records use."""
    return {
        T.LongType: pa.int64(), T.IntegerType: pa.int32(), T.StringType: pa.string(),
        T.DoubleType: pa.float64(), T.BooleanType: pa.bool_(), T.BinaryType: pa.binary(),
    }[type(dt)]


class RecordRows:
    """Collects record rows and hands them out in Arrow batches of bounded size."""

    def __init__(self, key_fields: Sequence[T.StructField]):
        self.schema = T.StructType([*key_fields, *HEADER_FIELDS, T.StructField("raw", T.BinaryType())])
        self.keys = len(key_fields)
        self._arrow = pa.schema([pa.field(f.name, arrow_type(f.dataType)) for f in self.schema.fields])
        self._columns: list[list] = [[] for _ in self.schema.fields]

    def add(self, keys: Sequence, buf: bytes, headers: Sequence[mseed.Header], base: int, with_raw: bool) -> Iterator[pa.RecordBatch]:
        """Take the records found in ``buf``, which starts at byte ``base`` of its file."""
        for at in range(0, len(headers), _FLUSH):
            part = headers[at:at + _FLUSH]
            raws = [buf[h.offset:h.offset + h.reclen] for h in part]
            for h, raw, decodable in zip(part, raws, mseed.decodable_records(raws, part)):
                values = (
                    *keys, h.offset + base, h.sequence, h.network, h.station, h.location, h.channel, h.quality,
                    h.start_ns, h.samplerate, h.nsamples, h.encoding, h.reclen, h.word_order,
                    h.data_offset, h.b1001_at, h.format_version, decodable, raw if with_raw else None,
                )
                for column, value in zip(self._columns, values):
                    column.append(value)
            if len(self._columns[0]) >= _FLUSH:
                yield from self.rest()

    def rest(self) -> Iterator[pa.RecordBatch]:
        """What has been taken and not handed out yet."""
        if self._columns[0]:
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, f.type) for c, f in zip(self._columns, self._arrow)], schema=self._arrow
            )
            self._columns = [[] for _ in self._columns]


def with_record_times(records: DataFrame) -> DataFrame:
    """Add end_ns: time of the last sample, or the start for rate-0 records."""
    end = F.when(
        F.col("samplerate") > 0,
        sample_time_ns(F.col("start_ns"), F.greatest(F.col("nsamples") - 1, F.lit(0)), F.col("samplerate")),
    ).otherwise(F.col("start_ns"))
    return records.withColumn("end_ns", end)


def archive_records(files: DataFrame, with_raw: bool = False) -> DataFrame:
    """Every record of every archive file, read from its first byte.

    One row per record: ``path``, the header fields, ``end_ns`` and, with
    ``with_raw``, the record bytes. Stray bytes between records are skipped.
    """
    keys = [T.StructField("path", T.StringType())]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = RecordRows(keys)
        for batch in batches:
            for path, content in zip(batch.column("path"), batch.column("content")):
                buf = content.as_py() or b""
                yield from rows.add([path.as_py()], buf, mseed.find_records(buf), 0, with_raw)
        yield from rows.rest()

    ship_package(files.sparkSession)
    out = with_record_times(files.select("path", "content").mapInArrow(scan, RecordRows(keys).schema))
    return out if with_raw else out.drop("raw")
