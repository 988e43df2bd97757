"""Received records filed by station and day, read back and compared sample by sample."""

from __future__ import annotations

import struct

import numpy as np
from pyspark.sql import functions as F

from seiscut.functions import mseed
from seiscut.operators.importing import cut_at_midnight, daily_contents, distinct_records, station_day_pieces
from tests.test_codec import little_endian, make_record

NAMES = "path string, content binary"
DAY = 86400 * 10**9


def samples(buf):
    """Every sample of some records as (channel, quality, format version, time, value); text as its start and itself."""
    out = []
    for h in mseed.find_records(buf):
        got = mseed.decode_payload(buf[h.offset:h.offset + h.reclen], h.encoding, h.nsamples, h.word_order, h.data_offset)
        if got and got[1] is None:
            out.append((h.channel, h.quality, h.format_version, h.start_ns, got[2]))
        elif got:
            times = [h.start_ns + int(np.floor(i / h.samplerate * 1e9 + 0.5)) for i in range(h.nsamples)]
            out += [(h.channel, h.quality, h.format_version, t, v) for t, v in zip(times, got[1].tolist())]
    return sorted(out, key=str)


def test_a_cut_keeps_microseconds_without_a_blockette_for_them():
    raw = bytearray(little_endian(make_record(values=[1, 2, 3], factor=3, ticks=0, usec=0)))
    [h] = mseed.find_records(bytes(raw))
    start = h.start_ns + 333_333_333
    [cut] = mseed.encode_records(bytes(raw), h, np.array([2.0, 3.0]), start)
    [again] = mseed.find_records(cut)
    assert abs(again.start_ns - start) <= 1000 and again.nsamples == 2 and struct.unpack_from("<H", cut, 44) == (64,)


def test_names_with_odd_characters_stay_in_the_archive(spark):
    from seiscut.operators.importing import station_day_file

    rows = spark.createDataFrame([("..", "A/B")], "network string, station string").withColumn("day", F.lit("2024-03-04").cast("date"))
    assert rows.select(station_day_file()).first()[0] == "2024/...A%2FB.2024.064.mseed"
