"""The miniSEED codec: hand-built records, round trips and stray bytes."""

from __future__ import annotations

import struct

import numpy as np
import pytest

from seiscut.functions import mseed


def make_record(seq=1, quality="D", sta="STA01", loc="", cha="HHZ", net="XX", year=2024, doy=64,
                hh=1, mi=2, ss=3, ticks=4567, usec=8, factor=100, mult=1, encoding=3, values=(),
                reclen_exp=9):
    """A miniSEED 2 record built field by field (values are made up for the test)."""
    reclen = 1 << reclen_exp
    rec = bytearray(reclen)
    rec[0:6] = f"{seq:06d}".encode()
    rec[6:7] = quality.encode()
    rec[7:8] = b" "
    rec[8:13] = sta.ljust(5).encode()
    rec[13:15] = loc.ljust(2).encode()
    rec[15:18] = cha.ljust(3).encode()
    rec[18:20] = net.ljust(2).encode()
    struct.pack_into(">HHBBBBH", rec, 20, year, doy, hh, mi, ss, 0, ticks)
    struct.pack_into(">Hhh", rec, 30, len(values), factor, mult)
    rec[39] = 2
    struct.pack_into(">HH", rec, 44, 64, 48)
    struct.pack_into(">HHBBBB", rec, 48, 1000, 56, encoding, 1, reclen_exp, 0)
    struct.pack_into(">HHBbBB", rec, 56, 1001, 0, 0, usec, 0, 0)
    h = mseed.Header(offset=0, sequence=seq, quality=quality, station=sta, location=loc, channel=cha,
                     network=net, start_ns=0, nsamples=0, samplerate=float(factor), encoding=encoding,
                     word_order=1, reclen=reclen, data_offset=64, b1001_at=56)
    if values:
        out = mseed.encode_records(bytes(rec), h, np.asarray(values, dtype=np.float64), 0)
        assert len(out) == 1
        payload = out[0][64:]
        rec[64:] = payload
    return bytes(rec)


def test_header_fields_and_start_time():
    rec = make_record(values=[1, 2, 3])
    [h] = mseed.find_records(rec)
    assert (h.network, h.station, h.location, h.channel, h.quality) == ("XX", "STA01", "", "HHZ", "D")
    assert h.nsamples == 3 and h.samplerate == 100.0 and h.encoding == 3 and h.reclen == 512
    # 2024 day 64 = 2024-03-04; 01:02:03.4567 plus 8 microseconds
    expected = (19786 * 86400 + 3723) * 10**9 + 456_700_000 + 8_000
    assert h.start_ns == expected


@pytest.mark.parametrize("factor,mult,rate", [(100, 1, 100.0), (-10, 1, 0.1), (3, 1, 3.0), (1, -10, 0.1), (-2, -5, 0.1)])
def test_sample_rate_rules(factor, mult, rate):
    assert mseed.sample_rate(factor, mult) == pytest.approx(rate)


@pytest.mark.parametrize("encoding,values", [
    (1, [0, -32768, 32767, 5]),
    (3, [0, -2**31, 2**31 - 1, 17]),
    (4, [0.5, -1.25, 3.0e7]),
    (5, [1e-300, -2.5, 123456.789]),
    (10, [100, 101, 99, 5000, -70000, 70000, 0]),
    (11, [100, 101, 99, 5000, -70000, 70000, 0, 1, 2, 3, 4, 5, 6, 7]),
])
def test_round_trip_every_encoding(encoding, values):
    rec = make_record(encoding=encoding, values=values)
    [h] = mseed.find_records(rec)
    got = mseed.decode_payload(rec, h.encoding, h.nsamples, h.word_order, h.data_offset)
    assert got is not None
    assert np.array_equal(got[1], np.asarray(values, dtype=np.float64).astype(np.float32 if encoding == 4 else np.float64))


def test_unknown_encoding_is_not_decodable():
    rec = bytearray(make_record(values=[1, 2]))
    rec[52] = 30
    [h] = mseed.find_records(bytes(rec))
    assert h.encoding == 30
    assert not mseed.decodable(bytes(rec), h)
    assert mseed.decode_payload(bytes(rec), 30, h.nsamples, 1, 64) is None


def test_stray_bytes_are_skipped_and_offsets_are_true():
    a = make_record(seq=1, values=[1, 2])
    b = make_record(seq=2, values=[3, 4])
    junk = b"\x00" * 37 + b"123456 noise"
    buf = a + junk + b + b"\x07" * 5
    recs = mseed.find_records(buf)
    assert [r.offset for r in recs] == [0, 512 + len(junk)]
    stray = set(range(len(buf))) - {p for r in recs for p in range(r.offset, r.offset + r.reclen)}
    assert stray == {*range(512, 512 + len(junk)), *range(1024 + len(junk), 1029 + len(junk))}


def test_records_starting_after_stop_are_not_returned():
    buf = make_record(seq=1, values=[1]) + make_record(seq=2, values=[2])
    assert [r.offset for r in mseed.find_records(buf, 0, 512)] == [0]


def test_encode_splits_when_samples_do_not_fit():
    rec = make_record(encoding=1, values=[1])
    [h] = mseed.find_records(rec)
    h.samplerate = 1.0
    values = np.arange(500, dtype=np.float64)
    parts = mseed.encode_records(rec, h, values, 10**9)
    assert len(parts) == 3
    decoded = []
    for p in parts:
        [ph] = mseed.find_records(p)
        decoded.extend(mseed.decode_payload(p, ph.encoding, ph.nsamples, ph.word_order, ph.data_offset)[1])
    assert decoded == list(values)
    [second] = mseed.find_records(parts[1])
    assert second.start_ns == 10**9 + 224 * 10**9


def little_endian(record):
    """A record of int32 samples with header and data turned to little-endian, and no blockette for microseconds."""
    rec = bytearray(record)
    for fmt, at in (("HHBBBBH", 20), ("Hhh", 30), ("iHH", 40), ("HH", 48)):
        struct.pack_into("<" + fmt, rec, at, *struct.unpack_from(">" + fmt, rec, at))
    struct.pack_into("<HHBB", rec, 48, 1000, 0, 3, 0)
    rec[39] = 1
    rec[56:64] = bytes(8)
    rec[64:] = np.frombuffer(record[64:], ">i4").astype("<i4").tobytes()
    return bytes(rec)


def newer_record(values, *, second, encoding, rate, channel, publication=1, extra=b""):
    """A miniSEED 3 record of 2024-03-04, built field by field (its values are made up for the test)."""
    if encoding == 0:
        payload, count = values.encode(), len(values.encode())
    else:
        payload, count = mseed._payload(np.asarray(values, np.float64), encoding, 64 * (len(values) + 3), ">" if encoding in mseed.STEIM else "<")
    name = f"FDSN:XX_STA01__{channel}".encode()
    head = mseed.V3_HEADER.pack(b"MS", 3, 0, 0, 2024, 64, second // 3600, second // 60 % 60, second % 60, encoding, rate, count, 0,
                                publication, len(name), len(extra), 0)
    return mseed.sealed(bytearray(head + name + extra + payload))


def plain_crc32c(data):
    crc = 0xFFFFFFFF
    for byte in data:
        crc ^= byte
        for _ in range(8):
            crc = (crc >> 1) ^ (0x82F63B78 if crc & 1 else 0)
    return crc ^ 0xFFFFFFFF


@pytest.mark.parametrize("size", [0, 1, 3, 4, 5, 1023, 1024, 1025, 5000])
def test_checksum_equals_the_plain_algorithm(size):
    assert mseed.crc32c(b"123456789") == 0xE3069283  # the published check value
    data = np.random.default_rng(size).bytes(size)
    assert mseed.crc32c(data) == plain_crc32c(data)


def test_little_endian_record_is_read_and_cut():
    rec = little_endian(make_record(values=[7, -8, 9]))
    [h] = mseed.find_records(rec)
    assert (h.station, h.nsamples, h.samplerate, h.word_order, h.b1001_at) == ("STA01", 3, 100.0, 0, -1)
    assert h.start_ns == (19786 * 86400 + 3723) * 10**9 + 456_700_000
    assert mseed.decode_payload(rec, h.encoding, h.nsamples, h.word_order, h.data_offset)[1].tolist() == [7, -8, 9]
    [cut] = mseed.encode_records(rec, h, np.array([-8.0, 9.0]), h.start_ns + 10_000_000)
    [c] = mseed.find_records(cut)
    assert (c.start_ns, c.nsamples, c.word_order) == (h.start_ns + 10_000_000, 2, 0)
    assert mseed.decode_payload(cut, c.encoding, c.nsamples, c.word_order, c.data_offset)[1].tolist() == [-8, 9]


@pytest.mark.parametrize("encoding", [1, 3, 4, 5, 10, 11])
def test_newer_record_is_read_and_cut(encoding):
    rec = newer_record([4, 5, -6, 7], second=3600, encoding=encoding, rate=-0.5, channel="L_H_Z", publication=4, extra=b'{"a":1}')
    [h] = mseed.find_records(b"MS\x03" + rec + b"\0" * 60)
    assert h.offset == 3 and h.reclen == len(rec) and h.format_version == 3
    assert (h.network, h.station, h.location, h.channel, h.quality, h.samplerate) == ("XX", "STA01", "", "LHZ", "M", 2.0)
    [cut] = mseed.encode_records(rec, h, np.array([5.0, -6.0]), h.start_ns + 500_000_001)
    [c] = mseed.find_records(cut)
    assert (c.start_ns, c.nsamples, c.encoding) == (h.start_ns + 500_000_001, 2, encoding)
    assert mseed.decode_payload(cut, c.encoding, c.nsamples, c.word_order, c.data_offset)[1].tolist() == [5, -6]


def test_newer_record_with_a_wrong_checksum_is_stray():
    a, b = (newer_record([k], second=k, encoding=3, rate=1.0, channel="L_H_Z") for k in (1, 2))
    for at in range(len(a)):
        broken = bytearray(a)
        broken[at] ^= 0x40
        assert [h.offset for h in mseed.find_records(bytes(broken) + b)] == [len(a)]


def plain_steim(payload, count, level):
    """Samples of a big-endian Steim payload, read word by word."""
    steps, first = [], None
    for f in range(len(payload) // 64):
        words = struct.unpack_from(">16I", payload, 64 * f)
        for i in range(1, 16):
            code = words[0] >> (30 - 2 * i) & 3
            if f == 0 and i < 3:
                first = struct.unpack_from(">i", payload, 4)[0]
                continue
            lead = words[i] >> 30
            fields, bits = {1: (4, 8), 2: (2, 16), 3: (1, 32), 0: (0, 1)}[code]
            if level == 2 and code > 1:
                fields, bits = {(2, 1): (1, 30), (2, 2): (2, 15), (2, 3): (3, 10), (3, 0): (5, 6), (3, 1): (6, 5), (3, 2): (7, 4)}[code, lead]
            for k in range(fields):
                v = words[i] >> bits * (fields - 1 - k) & (1 << bits) - 1
                steps.append(v - (1 << bits) if v >> bits - 1 else v)
    return [first + sum(steps[1:k + 1]) for k in range(count)]


@pytest.mark.parametrize("level,encoding", [(1, 10), (2, 11)])
def test_batches_of_steim_payloads_equal_reading_word_by_word(level, encoding):
    pick = np.random.default_rng(level)
    made = []
    for _ in range(40):
        steps = pick.integers(-(2 ** pick.integers(1, 26, 90)), 2 ** pick.integers(1, 26, 90))
        made.append(mseed._payload(np.cumsum(steps).astype(np.float64), encoding, 448, ">"))
    payloads, counts = zip(*made)
    broken = bytearray(payloads[5])
    broken[8] ^= 1  # the last sample no longer agrees
    found = mseed.steim_samples([*payloads, bytes(broken), b""], [*counts, counts[5], 1], ">", level)
    assert found[-2:] == [None, None]
    for payload, count, got in zip(payloads, counts, found):
        assert got.tolist() == plain_steim(payload, count, level)
