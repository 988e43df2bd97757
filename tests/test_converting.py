"""Files converted to miniSEED 3 hold the same codes, times and values."""

from __future__ import annotations

import struct

from seiscut.functions import mseed
from seiscut.plans.jobs import convert_archive
from tests.test_codec import little_endian, make_record, newer_record
from tests.test_importing import samples


def test_nothing_is_lost(spark, tmp_path):
    late = bytearray(make_record(values=[1, 2, 3], encoding=1, quality="M"))
    late[38] = 0x80  # a questionable time
    late[60] = 77  # timing quality
    struct.pack_into(">i", late, 40, -15)  # a correction of 1.5 ms that is not applied yet
    unknown = bytearray(make_record(values=[5, 6], seq=8))
    unknown[52] = 30
    text = bytearray(make_record(encoding=0, factor=0, cha="LOG"))
    text[64:69], text[30:32] = b"hello", struct.pack(">H", 5)
    made = [make_record(values=[v + 0.5 for v in range(5)], encoding=e, cha=f"HH{e}", factor=-10) for e in (4, 5)]
    made += [make_record(values=[3, 90, -40000], encoding=e, cha=f"B{e}") for e in (3, 10, 11)]
    made += [little_endian(make_record(values=[7, -8])), newer_record([4, 5], second=9, encoding=3, rate=-0.5, channel="L_H_Z"), bytes(text), bytes(late)]
    contents = {"file:/a/all files": b"\x07\x07".join([*made, bytes(unknown)]), "file:/a/b/none": b"stray" * 40, "file:/a/only": bytes(unknown)}
    files = spark.createDataFrame([(p, bytearray(c)) for p, c in contents.items()], "path string, content binary").repartition(2)
    rows = {r["path"]: tuple(r)[1:] for r in convert_archive(files, str(tmp_path)).collect()}

    with open(tmp_path / "a/all files", "rb") as file:
        new = file.read()
    headers = mseed.find_records(new)
    assert sum(h.reclen for h in headers) == len(new) and {h.format_version for h in headers} == {3}
    same, got = (sorted([(c, q, t, v) for c, q, _, t, v in samples(buf)], key=str) for buf in (b"".join(made), new))
    assert got == same
    old = mseed.find_records(contents["file:/a/all files"])
    assert [(h.network, h.station, h.location, h.samplerate, h.encoding) for h in headers] == [(h.network, h.station, h.location, h.samplerate, h.encoding) for h in old]
    corrected = new[headers[8].offset:]
    assert corrected[3] == 2 and b'{"FDSN": {"Time": {"Quality": 77}}}' in corrected[:120]
    assert new[headers[9].offset:].endswith(bytes(unknown)[64:])

    times = [t for _, _, t, _ in same]
    assert rows["file:/a/all files"] == (10 + 9 + 2 + 2 + 3, 5, 1, min(times), max(times), -40000.0, 90.0, len(new))
    assert rows["file:/a/b/none"] == (0, 0, 0, None, None, None, None, 0)
    assert rows["file:/a/only"][:3] == (0, 0, 1) and rows["file:/a/only"][-1] > 448
