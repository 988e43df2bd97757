"""Record-level work: decode payloads, trim records to their windows, re-encode cuts.

Trimming is column arithmetic in the JVM: the first and last kept sample
positions follow from the record start, rate and window, so only records
that are actually cut need their payload decoded and re-encoded in Python
(``mapInArrow``, one Arrow batch at a time).
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from seiscut.functions import mseed
from seiscut.functions.timeconv import sample_time_ns
from seiscut.session import ship_package

DECODED_FIELDS = [
    T.StructField("decoded", T.BooleanType()),
    T.StructField("sample_type", T.StringType()),
    T.StructField("samples", T.ArrayType(T.DoubleType())),
    T.StructField("text", T.StringType()),
]


def _arrow_type(dt: T.DataType) -> pa.DataType:
    if isinstance(dt, T.ArrayType):
        return pa.list_(_arrow_type(dt.elementType))
    return {
        T.LongType: pa.int64(), T.IntegerType: pa.int32(), T.StringType: pa.string(),
        T.DoubleType: pa.float64(), T.BooleanType: pa.bool_(), T.BinaryType: pa.binary(),
    }[type(dt)]


def _arrow_schema(schema: T.StructType) -> pa.Schema:
    return pa.schema([pa.field(f.name, _arrow_type(f.dataType)) for f in schema.fields])


def decode_records(records: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Decode each record's payload.

    Adds ``decoded`` (the encoding is known and the payload holds nsamples
    values), ``sample_type`` ('i', 'f', 'd', 't'), ``samples`` (doubles; NULL
    for text and undecoded records) and ``text`` (encoding 0).
    """
    key_fields = [records.schema[k] for k in key_cols]
    schema = T.StructType(key_fields + DECODED_FIELDS)
    arrow_schema = _arrow_schema(schema)
    keys = list(key_cols)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            raws = batch.column("raw").to_pylist()
            enc = batch.column("encoding").to_pylist()
            ns = batch.column("nsamples").to_pylist()
            wo = batch.column("word_order").to_pylist()
            do = batch.column("data_offset").to_pylist()
            decoded, types, texts = [], [], []
            offsets = [0]
            chunks = []
            valid = []
            for got in mseed.decode_payloads(raws, enc, ns, wo, do):
                if got is None:
                    decoded.append(False)
                    types.append(None)
                    texts.append(None)
                    valid.append(False)
                    offsets.append(offsets[-1])
                    continue
                stype, vals, text = got
                decoded.append(True)
                types.append(stype)
                texts.append(text)
                if vals is None:
                    valid.append(False)
                    offsets.append(offsets[-1])
                else:
                    valid.append(True)
                    chunks.append(vals)
                    offsets.append(offsets[-1] + len(vals))
            values = np.concatenate(chunks) if chunks else np.zeros(0)
            mask = pa.array([not v for v in valid], type=pa.bool_())
            samples = pa.ListArray.from_arrays(
                pa.array(offsets, type=pa.int32()), pa.array(values, type=pa.float64()), mask=mask
            )
            arrays = [batch.column(k) for k in keys] + [
                pa.array(decoded, type=pa.bool_()),
                pa.array(types, type=pa.string()),
                samples,
                pa.array(texts, type=pa.string()),
            ]
            yield pa.RecordBatch.from_arrays(arrays, schema=arrow_schema)

    cols = [*keys, "raw", "encoding", "nsamples", "word_order", "data_offset"]
    ship_package(records.sparkSession)
    return records.select(*dict.fromkeys(cols)).mapInArrow(decode, schema)


def _samples_before(bound: Column, start: Column, rate: Column, n: Column) -> Column:
    """How many of a record's ``n`` samples lie before a time: an estimate that may be one off, put right by looking at two samples."""
    low = F.greatest(F.lit(0), F.least(n, F.ceil(((bound - start).cast("double") - 0.5) * rate / 1e9).cast("long") - 1))

    def counts(i: Column) -> Column:
        return ((i < n) & (sample_time_ns(start, i, rate) < bound)).cast("long")

    return low + counts(low) + counts(low + 1)


def classify_records(records: DataFrame) -> DataFrame:
    """Decide per scanned record: 'drop', 'whole' or 'cut', with kept positions.

    Needs the record header columns, ``decodable``, the window
    (``req_start_ns``, ``req_end_ns``; NULL is unbounded) and ``section_rate``.
    Adds ``action``, ``first``, ``count`` and ``new_start_ns``. A cut that keeps
    nothing is 'drop'.
    """
    ws, we = F.col("req_start_ns"), F.col("req_end_ns")
    start, end = F.col("start_ns"), F.col("end_ns")
    outside = (we.isNotNull() & (start > we)) | (ws.isNotNull() & (end < ws))
    inside = (ws.isNull() | (start >= ws)) & (we.isNull() | (end <= we))
    text = F.col("encoding") == mseed.ENC_TEXT if "encoding" in records.columns else F.lit(False)
    whole = (F.col("section_rate") <= 0) | inside | ~F.col("decodable") | (F.col("samplerate") <= 0) | text
    rate, n = F.col("samplerate"), F.col("nsamples").cast("long")
    first = F.when(ws.isNull(), F.lit(0).cast("long")).otherwise(_samples_before(ws, start, rate, n))
    last = F.when(we.isNull(), n - 1).otherwise(_samples_before(we + 1, start, rate, n) - 1)
    df = records.withColumns({"_first": first, "_last": last})
    cut_count = F.col("_last") - F.col("_first") + 1
    action = (
        F.when(outside, F.lit("drop"))
        .when(whole, F.lit("whole"))
        .when(cut_count > 0, F.lit("cut"))
        .otherwise(F.lit("drop"))
    )
    df = df.withColumn("action", action)
    is_cut = F.col("action") == "cut"
    return df.select(
        "*",
        F.when(is_cut, F.col("_first")).otherwise(F.lit(0)).cast("int").alias("first"),
        F.when(is_cut, cut_count).otherwise(F.col("nsamples")).cast("int").alias("count"),
        F.when(is_cut, sample_time_ns(start, F.col("_first"), rate)).otherwise(start).alias("new_start_ns"),
    ).drop("_first", "_last")


def kept_samples(col: Column) -> Column:
    """The kept slice of a decoded samples array (``first``, ``count``)."""
    return F.when(
        col.isNotNull(), F.slice(col, F.col("first") + 1, F.greatest(F.col("count"), F.lit(0)))
    )


REPACK_FIELDS = [
    T.StructField("parts", T.IntegerType()),
    T.StructField("nsamples", T.IntegerType()),
    T.StructField("raw", T.BinaryType()),
]


def repack_records(cut: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Re-encode cut records holding exactly their kept samples.

    ``cut`` needs the header columns, ``raw``, ``kept`` (array of kept
    values) and ``new_start_ns``. Each source record may become several
    records (``parts``); ``raw`` is their concatenation.
    """
    key_fields = [cut.schema[k] for k in key_cols]
    schema = T.StructType(key_fields + REPACK_FIELDS)
    arrow_schema = _arrow_schema(schema)
    keys = list(key_cols)
    header_cols = ["offset", "sequence", "network", "station", "location", "channel", "quality",
                   "start_ns", "nsamples", "samplerate", "encoding", "word_order", "reclen",
                   "data_offset", "b1001_at"]

    def repack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            d = {c: batch.column(c).to_pylist() for c in header_cols}
            raws = batch.column("raw").to_pylist()
            kept = batch.column("kept").to_pylist()
            starts = batch.column("new_start_ns").to_pylist()
            parts, counts, blobs = [], [], []
            for i in range(batch.num_rows):
                h = mseed.Header(**{c: d[c][i] for c in header_cols})
                recs = mseed.encode_records(raws[i], h, np.asarray(kept[i] or [], dtype=np.float64), starts[i])
                parts.append(len(recs))
                counts.append(len(kept[i] or []))
                blobs.append(b"".join(recs))
            arrays = [batch.column(k) for k in keys] + [
                pa.array(parts, type=pa.int32()),
                pa.array(counts, type=pa.int32()),
                pa.array(blobs, type=pa.binary()),
            ]
            yield pa.RecordBatch.from_arrays(arrays, schema=arrow_schema)

    cols = [*keys, *header_cols, "raw", "kept", "new_start_ns"]
    ship_package(cut.sparkSession)
    return cut.select(*dict.fromkeys(cols)).mapInArrow(repack, schema)
