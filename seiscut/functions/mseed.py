"""miniSEED codec in NumPy, used inside Spark tasks.

These helpers run on executors, over one file's bytes or one batch of
records; Spark partitions and shuffles the work around them. Both format
versions are read and written.

Version 2 (SEED 2.4 fixed header, either byte order): sequence 0-5, quality 6,
station 8-12, location 13-14, channel 15-17, network 18-19, start time 20-29
(year, day of year, hour, minute, second, unused, 0.1 ms ticks), sample count
30, rate factor 32, rate multiplier 34, activity flags 36, blockette count 39,
time correction 40, data offset 44, first blockette 46. Blockette 1000 holds
the encoding, word order and log2 of the record length; 1001 adds
microseconds; 100 overrides the sample rate.

Version 3 (40-byte little-endian header): "MS" 0, version 2, flags 3, nanosecond
4, year 8, day of year 10, hour, minute, second 12-14, encoding 15, sample rate
16 (a negative one is a period), sample count 24, CRC-32C of the record 28,
publication version 32, length of the identifier 33, of the extra headers 34
and of the payload 36. A record whose checksum is wrong is not a record.
"""

from __future__ import annotations

import datetime as _dt
import json
import struct
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

# Quality indicators a version 2 header may carry.
QUALITY_BYTES = b"DRQM"
# The same qualities as publication versions of version 3.
PUBLICATION_QUALITY = {1: "R", 2: "D", 3: "Q", 4: "M"}
# Encoding codes: text, int16, int32, float32, float64, Steim-1, Steim-2.
ENC_TEXT, ENC_INT16, ENC_INT32, ENC_FLOAT32, ENC_FLOAT64, ENC_STEIM1, ENC_STEIM2 = 0, 1, 3, 4, 5, 10, 11
FIXED_WIDTH = {ENC_INT16: (2, "i2"), ENC_INT32: (4, "i4"), ENC_FLOAT32: (4, "f4"), ENC_FLOAT64: (8, "f8")}
SAMPLE_TYPE = {ENC_TEXT: "t", ENC_INT16: "i", ENC_INT32: "i", ENC_FLOAT32: "f", ENC_FLOAT64: "d",
               ENC_STEIM1: "i", ENC_STEIM2: "i"}
KNOWN_ENCODINGS = frozenset(SAMPLE_TYPE)
STEIM = (ENC_STEIM1, ENC_STEIM2)
# Fixed part of a version 3 header, and where its checksum lies.
V3_HEADER = struct.Struct("<2sBBIHHBBBBdIIBBHI")
_V3_CHECKSUM = 28

_EPOCH = _dt.date(1970, 1, 1)
_YEAR_DAYS: dict[int, int] = {}


def _year_start_days(year: int) -> int:
    d = _YEAR_DAYS.get(year)
    if d is None:
        d = (_dt.date(year, 1, 1) - _EPOCH).days
        _YEAR_DAYS[year] = d
    return d


def sample_rate(factor: int, multiplier: int) -> float:
    """Nominal rate from the header's factor and multiplier (negative = period)."""
    f, m = float(factor), float(multiplier)
    if f > 0 and m > 0:
        return f * m
    if f > 0 and m < 0:
        return -f / m
    if f < 0 and m > 0:
        return -m / f
    if f < 0 and m < 0:
        return 1.0 / (f * m)
    return 0.0


# --- checksum ---------------------------------------------------------------

# Bytes whose contributions to a checksum are looked up together.
_CRC_BLOCK = 1024


def _crc_tables() -> np.ndarray:
    """What each byte value adds to a CRC-32C, by its distance from the end of a block."""
    table = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        table = np.where(table & 1, (table >> 1) ^ np.uint32(0x82F63B78), table >> 1).astype(np.uint32)
    rows = [table]
    for _ in range(_CRC_BLOCK - 1):
        rows.append((rows[-1] >> 8) ^ table[rows[-1] & 0xFF])
    return np.stack(rows[::-1])


_CRC = _crc_tables()


def crc32c(data: bytes) -> int:
    """CRC-32C of some bytes, looked up for a whole block at a time."""
    blocks = max(1, -(-len(data) // _CRC_BLOCK))
    padded = np.zeros(blocks * _CRC_BLOCK, np.uint8)  # zeros in front change nothing
    padded[len(padded) - len(data):] = np.frombuffer(data, np.uint8)
    if len(data) < 4:  # too short to hold the initial value, which then acts byte by byte
        crc = 0xFFFFFFFF
        for byte in data:
            crc = (crc >> 8) ^ int(_CRC[-1][(crc ^ byte) & 0xFF])
        return crc ^ 0xFFFFFFFF
    first = len(padded) - len(data)
    padded[first:first + 4] ^= 0xFF
    parts = np.bitwise_xor.reduce(_CRC[np.arange(_CRC_BLOCK), padded.reshape(blocks, _CRC_BLOCK)], axis=1)
    crc = 0
    for part in parts.tolist():
        carried = _CRC[(0, 1, 2, 3), (crc & 0xFF, (crc >> 8) & 0xFF, (crc >> 16) & 0xFF, crc >> 24)]
        crc = part ^ int(np.bitwise_xor.reduce(carried))
    return crc ^ 0xFFFFFFFF


# --- headers ----------------------------------------------------------------


@dataclass
class Header:
    """Parsed header fields of one record."""

    offset: int
    sequence: int
    quality: str
    station: str
    location: str
    channel: str
    network: str
    start_ns: int
    nsamples: int
    samplerate: float
    encoding: int
    word_order: int
    reclen: int
    data_offset: int
    b1001_at: int  # position of blockette 1001 in the record, -1 if absent
    format_version: int = 2


def _clock_ns(year: int, doy: int, hh: int, mi: int, ss: int) -> int | None:
    """Epoch ns of a header's date and time to the second; None if impossible."""
    if not (1 <= doy <= 366) or hh > 23 or mi > 59 or ss > 60 or year < 1678 or year > 2261:
        return None
    return ((_year_start_days(year) + doy - 1) * 86400 + hh * 3600 + mi * 60 + ss) * 1_000_000_000


def _v2_header(buf: bytes, p: int, end: int, order: str) -> Header | None:
    """Header of a version 2 record of the given byte order at ``p``, or None."""
    if p + 48 > end or not buf[p:p + 6].isdigit() or buf[p + 6] not in QUALITY_BYTES:
        return None
    nblk = buf[p + 39]
    b = struct.unpack_from(order + "H", buf, p + 46)[0]
    enc = word_order = exp = -1
    rate_override = None
    b1001 = -1
    usec = 0
    seen = 0
    while b and seen < max(nblk, 1) + 8:
        if b < 48 or p + b + 4 > end:
            return None
        btype, nxt = struct.unpack_from(order + "HH", buf, p + b)
        if btype == 1000:
            if p + b + 7 > end:
                return None
            enc, word_order, exp = buf[p + b + 4], buf[p + b + 5], buf[p + b + 6]
        elif btype == 1001 and p + b + 6 <= end:
            usec = struct.unpack_from(">b", buf, p + b + 5)[0]
            b1001 = b
        elif btype == 100 and p + b + 8 <= end:
            rate_override = struct.unpack_from(order + "f", buf, p + b + 4)[0]
        seen += 1
        if nxt and nxt <= b:
            break
        b = nxt
    if exp < 7 or exp > 20:
        return None
    reclen = 1 << exp
    if p + reclen > end:
        return None
    year, doy, hh, mi, ss, _unused, ticks = struct.unpack_from(order + "HHBBBBH", buf, p + 20)
    nsamp, factor, mult = struct.unpack_from(order + "Hhh", buf, p + 30)
    t = _clock_ns(year, doy, hh, mi, ss)
    if t is None:
        return None
    t += ticks * 100_000 + usec * 1000
    tcorr = struct.unpack_from(order + "i", buf, p + 40)[0]
    if tcorr and not (buf[p + 36] & 0x02):
        t += tcorr * 100_000
    return Header(
        offset=p, sequence=int(buf[p:p + 6]), quality=chr(buf[p + 6]),
        station=buf[p + 8:p + 13].decode("ascii", "replace").strip(),
        location=buf[p + 13:p + 15].decode("ascii", "replace").strip(),
        channel=buf[p + 15:p + 18].decode("ascii", "replace").strip(),
        network=buf[p + 18:p + 20].decode("ascii", "replace").strip(),
        start_ns=t, nsamples=nsamp, samplerate=float(rate_override) if rate_override else sample_rate(factor, mult),
        encoding=enc, word_order=word_order, reclen=reclen,
        data_offset=struct.unpack_from(order + "H", buf, p + 44)[0], b1001_at=b1001,
    )


def _v3_header(buf: bytes, p: int, end: int) -> Header | None:
    """Header of a version 3 record at ``p`` with a right checksum, or None."""
    if p + V3_HEADER.size > end:
        return None
    (mark, version, _flags, ns, year, doy, hh, mi, ss, enc, rate, nsamp, crc, publication,
     id_length, extra_length, payload_length) = V3_HEADER.unpack_from(buf, p)
    data_offset = V3_HEADER.size + id_length + extra_length
    stop = p + data_offset + payload_length
    t = _clock_ns(year, doy, hh, mi, ss)
    if mark != b"MS" or version != 3 or t is None or ns > 999_999_999 or stop > end:
        return None
    at = p + _V3_CHECKSUM
    if crc32c(buf[p:at] + bytes(4) + buf[at + 4:stop]) != crc:
        return None
    name = buf[p + V3_HEADER.size:p + V3_HEADER.size + id_length].decode("utf-8", "replace")
    network, station, location, *channel = [*name.removeprefix("FDSN:").split("_"), "", "", ""][:6]
    return Header(
        offset=p, sequence=0, quality=PUBLICATION_QUALITY.get(publication, str(publication)),
        station=station, location=location, channel="".join(channel), network=network,
        start_ns=t + ns, nsamples=nsamp, samplerate=-1.0 / rate if rate < 0 else rate, encoding=enc,
        word_order=int(enc in STEIM), reclen=stop - p, data_offset=data_offset, b1001_at=-1, format_version=3,
    )


def _header_at(buf: bytes, p: int, end: int) -> Header | None:
    """Header of a record starting at ``p``, or None if no record starts there."""
    if buf[p] == ord("M"):
        return _v3_header(buf, p, end)
    return _v2_header(buf, p, end, ">") or _v2_header(buf, p, end, "<")


def _candidates(a: np.ndarray) -> np.ndarray:
    """Positions that look like a record: six digits and a quality indicator, or "MS" and 3."""
    n = len(a) - 6
    digit = (a >= 48) & (a <= 57)
    v2 = digit[:n].copy()
    for k in range(1, 6):
        v2 &= digit[k:k + n]
    q = a[6:]
    v2 &= (q == 68) | (q == 82) | (q == 81) | (q == 77)
    v3 = (a[:n] == 77) & (a[1:n + 1] == 83) & (a[2:n + 2] == 3)
    return np.flatnonzero(v2 | v3)


def find_records(buf: bytes, start: int = 0, stop: int | None = None, end: int | None = None) -> list[Header]:
    """Records found by reading ``buf`` from ``start``.

    At each position either a record begins and is taken whole, or the byte
    is stray and skipped. Only records starting before ``stop`` are
    returned; ``end`` bounds the bytes a record may use.
    """
    end = len(buf) if end is None else min(end, len(buf))
    stop = end if stop is None else min(stop, end)
    if end - start < V3_HEADER.size or stop <= start:
        return []
    out: list[Header] = []
    nxt = start
    for c in _candidates(np.frombuffer(buf, dtype=np.uint8, count=end - start, offset=start)):
        p = start + int(c)
        if p < nxt:
            continue
        if p >= stop:
            break
        h = _header_at(buf, p, end)
        if h is not None:
            out.append(h)
            nxt = p + h.reclen
    return out


# --- decoding -------------------------------------------------------------

# Bit fields of a Steim word: (level or 0 for both, code of the word, its two leading bits or None, fields, bits of each).
_FIELDS = [
    (0, 1, None, 4, 8), (1, 2, None, 2, 16), (1, 3, None, 1, 32),
    (2, 2, 1, 1, 30), (2, 2, 2, 2, 15), (2, 2, 3, 3, 10),
    (2, 3, 0, 5, 6), (2, 3, 1, 6, 5), (2, 3, 2, 7, 4),
]


def steim_samples(payloads: Sequence[bytes], counts: Sequence[int], order: str, level: int) -> list[np.ndarray | None]:
    """Samples of many Steim payloads, all of whose words are unpacked together.

    None for a payload that does not hold its ``counts`` samples, has a word of no
    known kind, or whose last sample differs from the one that its header states.
    """
    frames = [len(p) // 64 for p in payloads]
    words = np.frombuffer(b"".join(p[:64 * n] for p, n in zip(payloads, frames)), order + "u4").reshape(-1, 16).astype(np.int64)
    if not len(words):
        return [None] * len(payloads)
    codes = (words[:, :1] >> np.arange(30, -2, -2)) & 3
    firsts = np.concatenate(([0], np.cumsum(frames)))
    starts = firsts[:-1][np.array(frames) > 0]
    codes[:, 0] = 0
    codes[starts, 1:3] = 0  # the first and last sample
    words_, codes_ = words.ravel(), codes.ravel()
    values, held = np.zeros((len(words_), 7), np.int64), np.zeros(len(words_), np.int64)
    for of, code, lead, fields, bits in _FIELDS:
        if of in (0, level):
            here = np.flatnonzero((codes_ == code) & (True if lead is None else words_ >> 30 == lead))
            found = (words_[here, None] >> np.arange(bits * (fields - 1), -1, -bits)) & ((1 << bits) - 1)
            values[here, :fields] = found - ((found >> (bits - 1)) << bits)
            held[here] = fields
    broken = np.add.reduceat((codes_ > 0) & (held == 0), starts * 16) if len(starts) else []
    steps = values[np.arange(7) < held[:, None]]
    ends = np.concatenate(([0], np.cumsum(held)))[firsts * 16]
    signed = (words[:, 1:3] ^ (1 << 31)) - (1 << 31)
    out: list[np.ndarray | None] = []
    sound = iter(broken)
    for k, (n, count) in enumerate(zip(frames, counts)):
        if n == 0 or next(sound) or ends[k + 1] - ends[k] < count:
            out.append(None)
            continue
        first, last = signed[firsts[k]]
        found = first + np.concatenate(([0], np.cumsum(steps[ends[k] + 1:ends[k] + count])))[:count]
        out.append(found.astype(np.float64) if count == 0 or found[-1] == last else None)
    return out


def decode_payloads(raws: Sequence[bytes | None], encodings: Sequence[int], counts: Sequence[int],
                    word_orders: Sequence[int], data_offsets: Sequence[int]) -> list[tuple | None]:
    """Decode the payloads of many records.

    Gives for each ``(sample_type, values, text)``: values is a float64 array for
    numeric encodings, text the payload for encoding 0; None when the encoding is
    unknown or the payload does not hold the declared number of values.
    """
    out: list[tuple | None] = [None] * len(raws)
    packed: dict[tuple[str, int], list[int]] = {}
    for i, (raw, encoding, n, at) in enumerate(zip(raws, encodings, counts, data_offsets)):
        if raw is None or encoding not in KNOWN_ENCODINGS or at < V3_HEADER.size or at > len(raw):
            continue
        order = ">" if word_orders[i] != 0 else "<"
        if encoding in STEIM:
            packed.setdefault((order, encoding), []).append(i)
        elif encoding == ENC_TEXT:
            if n <= len(raw) - at:
                out[i] = "t", None, raw[at:at + n].decode("utf-8" if raw[:2] == b"MS" else "ascii", "replace")
        else:
            width, code = FIXED_WIDTH[encoding]
            if n * width <= len(raw) - at:
                values = np.frombuffer(raw, dtype=order + code, count=n, offset=at).astype(np.float64)
                out[i] = SAMPLE_TYPE[encoding], values, None
    for (order, encoding), rows in packed.items():
        level = 1 if encoding == ENC_STEIM1 else 2
        found = steim_samples([raws[i][data_offsets[i]:] for i in rows], [counts[i] for i in rows], order, level)
        for i, values in zip(rows, found):
            out[i] = None if values is None else ("i", values, None)
    return out


def decode_payload(raw: bytes, encoding: int, nsamples: int, word_order: int, data_offset: int) -> tuple | None:
    """Decode one record's payload; see :func:`decode_payloads`."""
    return decode_payloads([raw], [encoding], [nsamples], [word_order], [data_offset])[0]


def decodable(raw: bytes, h: Header) -> bool:
    """Whether the record's payload yields its declared samples."""
    return decodable_records([raw], [h])[0]


def decodable_records(raws: Sequence[bytes], headers: Sequence[Header]) -> list[bool]:
    """For each record, whether its payload yields its declared samples; only Steim needs decoding for that."""
    out = []
    for h in headers:
        width = 1 if h.encoding == ENC_TEXT else FIXED_WIDTH.get(h.encoding, (0, ""))[0]
        room = h.reclen - h.data_offset
        out.append(bool(width) and h.data_offset >= V3_HEADER.size and 0 <= h.nsamples * width <= room)
    rows = [i for i, h in enumerate(headers) if h.encoding in STEIM]
    if rows:
        some = [headers[i] for i in rows]
        found = decode_payloads([raws[i] for i in rows], [h.encoding for h in some], [h.nsamples for h in some],
                                [h.word_order for h in some], [h.data_offset for h in some])
        for i, values in zip(rows, found):
            out[i] = values is not None
    return out


# --- encoding -------------------------------------------------------------


def _steim1_words(diffs: np.ndarray) -> list[tuple[int, int]]:
    """Greedy Steim-1 packing of differences into (code, word) pairs."""
    out = []
    i, n = 0, len(diffs)
    while i < n:
        d = diffs[i:i + 4]
        if len(d) == 4 and all(-128 <= int(v) <= 127 for v in d):
            w = 0
            for v in d:
                w = (w << 8) | (int(v) & 0xFF)
            out.append((1, w))
            i += 4
        elif len(diffs[i:i + 2]) == 2 and all(-32768 <= int(v) <= 32767 for v in diffs[i:i + 2]):
            a, b = diffs[i:i + 2]
            out.append((2, ((int(a) & 0xFFFF) << 16) | (int(b) & 0xFFFF)))
            i += 2
        else:
            out.append((3, int(diffs[i]) & 0xFFFFFFFF))
            i += 1
    return out


def _steim2_words(diffs: np.ndarray) -> list[tuple[int, int]]:
    """Greedy Steim-2 packing of differences into (code, word) pairs."""
    layouts = [  # (count, bits, code, dnib)
        (7, 4, 3, 2), (6, 5, 3, 1), (5, 6, 3, 0), (4, 8, 1, None),
        (3, 10, 2, 3), (2, 15, 2, 2), (1, 30, 2, 1),
    ]
    out = []
    i, n = 0, len(diffs)
    while i < n:
        for count, bits, code, dnib in layouts:
            d = diffs[i:i + count]
            lim = 1 << (bits - 1)
            if len(d) == count and all(-lim <= int(v) < lim for v in d):
                w = 0
                for v in d:
                    w = (w << bits) | (int(v) & ((1 << bits) - 1))
                if dnib is not None:
                    w |= dnib << 30
                out.append((code, w))
                i += count
                break
        else:
            raise ValueError("difference does not fit Steim-2")
    return out


def _steim_payload(values: np.ndarray, level: int, capacity: int, order: str) -> tuple[bytes, int]:
    """Pack as many leading values as fit ``capacity`` bytes; returns payload and count."""
    ints = values.astype(np.int64)
    nframes = capacity // 64
    if nframes == 0 or len(ints) == 0:
        return b"", 0
    diffs = np.diff(np.concatenate([[ints[0]], ints]))  # first difference 0
    pack = _steim1_words if level == 1 else _steim2_words
    words = pack(diffs)

    def per_word(code: int, w: int) -> int:
        if code == 1:
            return 4
        if level == 1:
            return 2 if code == 2 else 1
        dnib = (w >> 30) & 3
        if code == 2:
            return {1: 1, 2: 2, 3: 3}[dnib]
        return {0: 5, 1: 6, 2: 7}[dnib]

    slots = nframes * 15 - 2
    used = words[:slots]
    counts = np.cumsum([per_word(c, w) for c, w in used]) if used else np.array([0])
    kept = int(min(counts[-1], len(ints))) if used else 0
    frames = np.zeros((nframes, 16), dtype=np.uint32)
    frames[0, 1] = int(ints[0]) & 0xFFFFFFFF
    frames[0, 2] = int(ints[kept - 1]) & 0xFFFFFFFF
    codes = np.zeros((nframes, 16), dtype=np.uint32)
    slot = 0
    for f in range(nframes):
        for i in range(1, 16):
            if f == 0 and i in (1, 2):
                continue
            if slot < len(used):
                code, w = used[slot]
                frames[f, i] = w
                codes[f, i] = code
                slot += 1
    for f in range(nframes):
        w0 = 0
        for i in range(16):
            w0 = (w0 << 2) | int(codes[f, i])
        frames[f, 0] = w0
    last_used = max(1, -(-(slot + 2) // 15))
    return frames[:last_used].astype(order + "u4").tobytes(), kept


def _date_fields(secs: int) -> tuple[int, int, int, int, int]:
    """Year, day of year, hour, minute and second of epoch seconds."""
    days, sod = divmod(secs, 86400)
    d = _EPOCH + _dt.timedelta(days=days)
    return d.year, (d - _dt.date(d.year, 1, 1)).days + 1, sod // 3600, sod // 60 % 60, sod % 60


def _set_start(rec: bytearray, start_ns: int, b1001_at: int, order: str) -> None:
    """Write a start time to the microsecond, or to 0.1 ms without a blockette 1001."""
    unit = 1000 if b1001_at >= 0 else 100_000
    us = (start_ns + unit // 2) // unit * unit // 1000
    secs, rem_us = divmod(us, 1_000_000)
    ticks, sub = divmod(rem_us, 100)
    year, doy, hh, mi, ss = _date_fields(secs)
    struct.pack_into(order + "HHBBBBH", rec, 20, year, doy, hh, mi, ss, 0, ticks)
    if b1001_at >= 0:
        struct.pack_into(">b", rec, b1001_at + 5, sub)


def _microseconds_added(head: bytes, order: str) -> tuple[bytes, int]:
    """A version 2 header with a blockette 1001 behind its only blockette, and where; unchanged and -1 without room."""
    first = struct.unpack_from(order + "H", head, 46)[0]
    at = first + 8
    if head[39] != 1 or at + 8 > len(head) or struct.unpack_from(order + "H", head, first)[0] != 1000:
        return head, -1
    longer = bytearray(head)
    longer[39] = 2
    struct.pack_into(order + "H", longer, first + 2, at)
    struct.pack_into(order + "HHI", longer, at, 1001, 0, 0)
    return bytes(longer), at


def sealed(record: bytearray) -> bytes:
    """A version 3 record with its payload length and checksum filled in."""
    id_length, extra_length = struct.unpack_from("<BH", record, 33)
    struct.pack_into("<I", record, 36, len(record) - V3_HEADER.size - id_length - extra_length)
    struct.pack_into("<I", record, _V3_CHECKSUM, 0)
    struct.pack_into("<I", record, _V3_CHECKSUM, crc32c(bytes(record)))
    return bytes(record)


def _payload(values: np.ndarray, encoding: int, capacity: int, order: str) -> tuple[bytes, int]:
    """As many leading values as fit ``capacity`` bytes, and their number."""
    if encoding in FIXED_WIDTH:
        width, code = FIXED_WIDTH[encoding]
        kept = min(len(values), capacity // width)
        return values[:kept].astype(order + code).tobytes(), kept
    if encoding in STEIM:
        return _steim_payload(values, 1 if encoding == ENC_STEIM1 else 2, capacity, order)
    raise ValueError(f"cannot encode encoding {encoding}")


def encode_records(raw: bytes, h: Header, values: np.ndarray, start_ns: int) -> list[bytes]:
    """Re-encode ``values`` as records shaped like the source record ``raw``.

    Format version, byte order, encoding and all other header fields are those of
    the source; start time, sample count and payload are replaced. Values that do
    not fit one record continue in the next, starting at their own sample time.
    """
    out: list[bytes] = []
    remaining = np.asarray(values, dtype=np.float64)
    order = ">" if h.word_order != 0 else "<"
    newer = raw[:2] == b"MS"
    t0, first_index, correction_ns, capacity, header_order = start_ns, 0, 0, h.reclen - h.data_offset, ">"
    if newer:
        capacity = 64 * (len(remaining) + 3)  # records may have any length: room for a word a sample
    else:
        header_order = ">" if _v2_header(raw, 0, len(raw), ">") else "<"
        # A correction that readers still have to apply stays in the header, so it is taken off here.
        if not raw[36] & 0x02:
            correction_ns = struct.unpack_from(header_order + "i", raw, 40)[0] * 100_000
    head, b1001_at = raw[:h.data_offset], h.b1001_at
    if not newer and b1001_at < 0 and start_ns % 100_000:
        head, b1001_at = _microseconds_added(head, header_order)
    while len(remaining):
        payload, kept = _payload(remaining, h.encoding, capacity, order)
        if kept == 0:
            raise ValueError("record too small for one sample")
        rec = bytearray(head) + payload
        if newer:
            secs, ns = divmod(t0, 1_000_000_000)
            year, doy, hh, mi, ss = _date_fields(secs)
            struct.pack_into("<IHHBBB", rec, 4, ns, year, doy, hh, mi, ss)
            struct.pack_into("<I", rec, 24, kept)
            out.append(sealed(rec))
        else:
            struct.pack_into(header_order + "H", rec, 30, kept)
            _set_start(rec, t0 - correction_ns, b1001_at, header_order)
            out.append(bytes(rec) + bytes(h.reclen - len(rec)))
        remaining = remaining[kept:]
        first_index += kept
        if h.samplerate > 0:
            t0 = start_ns + int(np.floor(first_index / h.samplerate * 1e9 + 0.5))
    return out


def to_version3(raw: bytes, h: Header) -> bytes:
    """The record as version 3, with the same codes, times, rate and values.

    The payload keeps its encoding; only the order of its bytes changes where version 3 asks for
    another, and padding goes. Flags for calibration, a questionable time and a locked clock and the timing
    quality are carried over. A record of version 3 stays as it is.
    """
    if h.format_version == 3:
        return raw
    payload, order = raw[h.data_offset:], ">" if h.word_order != 0 else "<"
    if h.encoding == ENC_TEXT:
        payload = payload[:h.nsamples]
    elif h.encoding in FIXED_WIDTH:
        width, code = FIXED_WIDTH[h.encoding]
        whole = payload[:min(h.nsamples, len(payload) // width) * width]
        payload = np.frombuffer(whole, order + code).astype("<" + code).tobytes()
    elif h.encoding in STEIM:
        payload = np.frombuffer(payload[:len(payload) // 64 * 64], order + "u4").astype(">u4").tobytes()
    flags = (raw[36] & 1) | (raw[38] >> 7) << 1 | (raw[37] >> 5 & 1) << 2
    extra = json.dumps({"FDSN": {"Time": {"Quality": raw[h.b1001_at + 4]}}}).encode() if h.b1001_at >= 0 else b""
    name = f"FDSN:{h.network}_{h.station}_{h.location}_{'_'.join(h.channel)}".encode()
    publication = {quality: number for number, quality in PUBLICATION_QUALITY.items()}[h.quality]
    seconds, ns = divmod(h.start_ns, 1_000_000_000)
    header = V3_HEADER.pack(b"MS", 3, flags, ns, *_date_fields(seconds), h.encoding, h.samplerate, h.nsamples, 0,
                            publication, len(name), len(extra), 0)
    return sealed(bytearray(header + name + extra + payload))
