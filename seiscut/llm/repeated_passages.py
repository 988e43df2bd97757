"""Remove passages that occur more than once in a corpus, found with suffix arrays.

A suffix array over every byte of a corpus is many times its size. Here only the
suffixes at anchors are indexed: in any window of ``PASSAGE`` bytes, the 32 bytes
with the smallest hash. Equal windows have equal anchors, so every repeated
passage is still met, with about one entry for 185 bytes of text. An entry holds
fingerprints of the text around its anchor, and the arrays are sorted by them.

The arrays form a logarithmic family. Each new batch of documents gets a sorted
array, which is merge-scanned against the existing levels for fingerprints that
occur again; then levels of the same size are merged, so an entry is rewritten
only a logarithmic number of times.

The windows around an anchor are taken in groups. If everything that a group
covers occurs again, all its windows are repeated; if what they have in common
occurs only once, none is. Near the ends of a repeated passage neither holds, and
the group is split, down to single windows. No two occurrences are ever paired,
so a passage may be in any number of documents.

Texts are UTF-8 bytes and matches lie within one text. Null counts as empty.
Repeated rows repeat all their passages. An empty table gives an empty result.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seiscut.llm.words import Block, ByteHashes, blocks, mix
from seiscut.session import materialize, outcome_of, ship_package

#: Bytes of the shortest passage that counts as repeated, and of an anchor.
PASSAGE, ANCHOR = 400, 32
#: Windows that hold an anchor; they are told apart by the anchor's offset in them.
AROUND = PASSAGE - ANCHOR + 1
#: Offsets per group at each stage.
HALF, PART = 185, 14
#: Batches in which documents enter the index.
BATCHES = 2

_PLACE = np.uint64((1 << 24) - 1)
#: SQL for the last offset of a half, given its first.
_LAST = f"if(half = 0, {HALF - 1}, {AROUND - 1})"


def anchors(block: Block, hashes: ByteHashes) -> np.ndarray:
    """Places in the block of the smallest 32-byte hash of every window inside a document."""
    n = len(block.data)
    found = []
    step = 1 << 20
    for start in range(0, n - PASSAGE + 1, step):
        at = np.arange(start, min(start + step + AROUND - 1, n - ANCHOR + 1))
        grams = hashes.of(at, at + ANCHOR) & ~_PLACE | (at - start).astype(np.uint64)
        rows = np.full(-(-len(grams) // AROUND) * AROUND, ~np.uint64(0))
        rows[: len(grams)] = grams
        rows = rows.reshape(-1, AROUND)
        ahead = np.minimum.accumulate(rows, 1).ravel()
        behind = np.minimum.accumulate(rows[:, ::-1], 1)[:, ::-1].ravel()
        windows = len(grams) - AROUND + 1
        least = np.minimum(behind[:windows], ahead[AROUND - 1 : AROUND - 1 + windows])
        first = np.arange(start, start + windows)
        inside = first + PASSAGE <= block.offsets[np.searchsorted(block.offsets, first, side="right").clip(max=len(block))]
        least = least[inside]
        changed = np.flatnonzero(np.diff(least, prepend=~least[:1]))
        found.append(np.unique((least[changed] & _PLACE).astype(np.int64)) + start)
    return np.unique(np.concatenate(found)) if found else np.zeros(0, np.int64)


def _all_of(hashes: ByteHashes, at: np.ndarray, low: np.ndarray, high: np.ndarray, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Fingerprint of everything that the windows with offsets ``low`` to ``high`` cover, as far as they lie in the text."""
    low, high = np.maximum(low, at + PASSAGE - end), np.minimum(high, at - begin)
    there = low <= high
    low, high = np.where(there, low, 0), np.where(there, high, 0)
    start, stop = np.where(there, at - high, at), np.where(there, at - low + PASSAGE, at)
    key = mix(hashes.of(start, stop, 1) + (low * AROUND + high).astype(np.uint64), 2)
    return np.where(there, key, np.uint64(0))


def _any_of(hashes: ByteHashes, at: np.ndarray, low: np.ndarray, high: np.ndarray, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Fingerprint of what every window with offsets ``low`` to ``high`` covers; 0 where none lies in the text."""
    start, stop = at - low, at - high + PASSAGE
    there = (start >= begin) & (stop <= end)
    start, stop = np.where(there, start, at), np.where(there, stop, at)
    return np.where(there, mix(hashes.of(start, stop, 3) + (low * AROUND + high).astype(np.uint64), 4), np.uint64(0))


def _last(half: np.ndarray) -> np.ndarray:
    """The last offset of a half, given its first."""
    return np.where(half == 0, HALF, AROUND) - 1


def _entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per text: its size, digest and suffix entries, one for each half of the windows around an anchor."""
    entry = pa.struct([("at", pa.int32()), ("half", pa.int32()), ("whole", pa.int64()), ("common", pa.int64())])
    for batch in batches:
        for block in blocks(batch.column("text")):
            hashes = ByteHashes(block.data)
            at = np.repeat(anchors(block, hashes), 2)
            half = np.tile([0, HALF], len(at) // 2)
            doc = np.searchsorted(block.offsets, at, side="right") - 1
            begin, end = block.offsets[doc], block.offsets[doc + 1]
            whole, common = (f(hashes, at, half, _last(half), begin, end) for f in (_all_of, _any_of))
            there = common != 0
            values = [(at - begin).astype(np.int32), half.astype(np.int32), whole.view(np.int64), common.view(np.int64)]
            values = pa.StructArray.from_arrays([pa.array(v[there]) for v in values], fields=list(entry))
            ends = np.searchsorted(doc[there], np.arange(len(block) + 1)).astype(np.int32)
            data = block.data.tobytes()
            digests = [hashlib.sha256(data[a:b]).hexdigest() for a, b in zip(block.offsets[:-1], block.offsets[1:], strict=True)]
            ids = batch.column("doc_id").slice(block.first_row, len(block))
            yield pa.RecordBatch.from_arrays(
                [ids, pa.array([int(d[:15], 16) for d in digests]), pa.array(digests), pa.array(np.diff(block.offsets)), pa.ListArray.from_arrays(ends, values)],
                ["doc_id", "text_key", "sha256", "n_bytes", "entries"],
            )


class SuffixIndex:
    """The logarithmic family: levels of sorted fingerprints, each about twice as large as the next."""

    def __init__(self) -> None:
        self.levels: list[tuple[int, DataFrame]] = []

    def add(self, keys: DataFrame) -> DataFrame:
        """Add a batch (column ``key``); return its fingerprints that occur twice in it or in an earlier batch."""
        batch = materialize(keys.groupBy("key").agg((F.count("*") > 1).alias("again")).sort("key"))
        repeated = batch.where("again").select("key")
        for _, level in self.levels:
            repeated = repeated.unionByName(batch.join(level, "key", "left_semi").select("key"))
        repeated = materialize(repeated.distinct())
        size, merged = 1, batch.select("key")
        while self.levels and self.levels[-1][0] == size:
            merged = merged.unionByName(self.levels.pop()[1])
            size *= 2
        self.levels.append((size, merged if size == 1 else materialize(merged.distinct().sort("key"))))
        return repeated


def _repeated(keys: DataFrame) -> DataFrame:
    return keys.groupBy("key").agg(F.count("*").alias("n")).where("n > 1").select("key")


def _settle(groups: DataFrame, repeated: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Settle groups of windows (``spot``, ``whole``, ``common``), given the ``common`` keys that occur again.

    Returns the spots of groups that are repeated entirely, and those of groups to
    split. The latter include one of any entirely repeated kind that an unsettled
    group may match in part.
    """
    likely = materialize(groups.join(repeated.withColumnRenamed("key", "common"), "common", "left_semi"))
    again = _repeated(likely.select(F.col("whole").alias("key"))).select(F.col("key").alias("whole"), F.lit(True).alias("sure"))
    marked = materialize(likely.join(again, "whole", "left"))
    unsettled = marked.where("sure is null")
    partners = (
        marked.where("sure")
        .join(unsettled.select("common").distinct(), "common", "left_semi")
        .groupBy("whole", "common")
        .agg(F.min("spot").alias("spot"))
    )
    return marked.where("sure").select("spot"), unsettled.select("spot").unionByName(partners.select("spot"))


def _parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split the open halves of each text: the bytes around an anchor, with fingerprints of every part."""
    part = pa.struct([("low", pa.int32()), ("whole", pa.int64()), ("common", pa.int64())])
    steps = -(-HALF // PART)
    for batch in batches:
        for block in blocks(batch.column("text"), max_rows=1):
            spots = batch.column("open")[block.first_row].as_py()
            if not spots:
                continue
            hashes, n = ByteHashes(block.data), len(block.data)
            at, half = np.array([(s["at"], s["half"]) for s in spots], np.int64).T
            last = _last(half)
            place, low = np.repeat(at, steps), (half[:, None] + np.arange(steps) * PART).ravel()
            high = np.minimum(low + PART - 1, np.repeat(last, steps))
            there = low <= high
            low = np.minimum(low, high)
            begin, end = np.zeros_like(place), np.full_like(place, n)
            whole, common = (np.where(there, f(hashes, place, low, high, begin, end), np.uint64(0)).view(np.int64) for f in (_all_of, _any_of))
            lists = pa.ListArray.from_arrays(
                np.arange(len(at) + 1, dtype=np.int32) * steps,
                pa.StructArray.from_arrays([pa.array(low.astype(np.int32)), pa.array(whole), pa.array(common)], fields=list(part)),
            )
            data, same = block.data.tobytes(), pa.array(np.full(len(at), block.first_row))
            starts = np.maximum(at - last, 0)
            around = [data[a:b] for a, b in zip(starts, np.minimum(at - half + PASSAGE, n), strict=True)]
            names = [batch.column(c).take(same) for c in ("doc_id", "text_key")]
            yield pa.RecordBatch.from_arrays(
                [*names, pa.array(at), pa.array(half), pa.array(starts), pa.array(around, pa.binary()), lists],
                ["doc_id", "text_key", "at", "half", "start", "around", "parts"],
            )


def _windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Fingerprint the single windows of every open part."""
    for batch in batches:
        rows, starts, keys = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        places = np.stack([np.asarray(batch.column(c)) for c in ("at", "half", "start")], 1)
        for block in blocks(batch.column("around"), max_rows=1):
            at, half, start = places[block.first_row]
            offsets = (np.array(batch.column("lows")[block.first_row].as_py())[:, None] + np.arange(PART)).ravel()
            first = at - start - offsets[offsets <= _last(half)]
            first = first[(first >= 0) & (first + PASSAGE <= len(block.data))]
            rows.append(np.full(len(first), block.first_row))
            starts.append(first + start)
            found = ByteHashes(block.data).of(first, first + PASSAGE, 5)
            keys.append(mix(found + (at - start - first).astype(np.uint64), 6).view(np.int64))
        take = pa.array(np.concatenate(rows))
        names = [batch.column(c).take(take) for c in ("doc_id", "text_key")]
        yield pa.RecordBatch.from_arrays(
            [*names, pa.array(np.concatenate(starts)), pa.array(np.concatenate(keys))], ["doc_id", "text_key", "start", "key"]
        )


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Drop the covered bytes of each text."""
    for batch in batches:
        results = []
        for text, covered in zip(batch.column("text"), batch.column("covered"), strict=True):
            data, runs = text.as_py(), []
            for a, b in sorted((c["a"], min(c["b"], len(data))) for c in covered.as_py()):
                if runs and a <= runs[-1][1]:
                    runs[-1][1] = max(b, runs[-1][1])
                else:
                    runs.append([a, b])
            ends = [0, *(x for run in runs for x in run), len(data)]
            kept = b"".join(data[a:b] for a, b in zip(ends[::2], ends[1::2], strict=True))
            results.append((len(data), len(data) - len(kept), len(runs), hashlib.sha256(kept).hexdigest(), kept))
        names = ["n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"]
        types = [pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.binary()]
        columns = zip(*results, strict=True) if results else [[]] * 5
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), *(pa.array(c, t) for c, t in zip(columns, types, strict=True))], ["doc_id", *names]
        )


def _touched(source: DataFrame, texts: DataFrame, name: list[str]) -> DataFrame:
    """Texts that may hold repeated passages: runs known to be repeated (``sure``) and halves to split (``open``)."""
    entries = texts.select(*name, F.inline("entries"))
    index = SuffixIndex()
    keys = entries.select("text_key", F.col("common").alias("key"))
    found = [index.add(keys.where(F.col("text_key") % BATCHES == k).select("key")) for k in range(BATCHES)]
    repeated = reduce(DataFrame.unionByName, found).distinct()
    sure, split = _settle(entries.select(F.struct(*name, "at", "half").alias("spot"), "whole", "common"), repeated)
    runs = sure.select("spot.*").select(*name, *_run(f"at - {_LAST}", f"at - half + {PASSAGE}"))
    spots = split.select("spot.*").groupBy(*name).agg(F.collect_list(F.struct("at", "half")).alias("open"))
    spots = runs.groupBy(*name).agg(F.collect_list(F.struct("a", "b")).alias("sure")).join(spots, name, "full")
    key = F.conv(F.substring(F.sha2("text", 256), 1, 15), 16, 10).cast("long")
    return source.withColumn("text_key", key).join(spots.hint("merge"), name)


def _inside(touched: DataFrame, name: list[str], named: str) -> DataFrame:
    """The repeated runs found by splitting the open halves of each text (``more``)."""
    fields = "at long, half long, start long, around binary, parts array<struct<low: int, whole: long, common: long>>"
    around = materialize(touched.where("open is not null").select(*name, "text", "open").mapInArrow(_parts, f"{named}, {fields}"))
    place = [*name, "at", "half"]
    parts = around.select(*place, F.inline("parts")).where("common <> 0")
    parts = parts.select(F.struct(*place, "low").alias("spot"), "whole", "common")
    sure, split = _settle(parts, _repeated(parts.select(F.col("common").alias("key"))))
    high = f"least(low + {PART - 1}, {_LAST})"
    more = sure.select("spot.*").select(*name, *_run(f"at - {high}", f"at - low + {PASSAGE}"))

    lows = split.select("spot.*").groupBy(*place).agg(F.collect_set("low").alias("lows"))
    windows = around.select(*place, "start", "around").join(lows, place).select(*place, "start", "around", "lows")
    windows = materialize(windows.mapInArrow(_windows, f"{named}, start long, key long"))
    single = windows.join(_repeated(windows), "key", "left_semi").select(*name, *_run("start", f"start + {PASSAGE}"))
    return more.unionByName(single).groupBy(*name).agg(F.collect_set(F.struct("a", "b")).alias("more"))


def remove_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Remove each byte that a passage of 400 bytes covers which also starts anywhere else.

    Returns one row per document: ``doc_id``, ``n_bytes``, ``n_removed``,
    ``n_spans`` (removed runs), ``kept_sha256`` of the bytes that stay, and
    ``kept``: these bytes, or null where the whole text stays.
    """
    ship_package(docs.sparkSession)
    source = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(text_col, F.lit("")).cast("binary").alias("text"))
    doc = f"doc_id {source.schema['doc_id'].dataType.simpleString()}"
    name, named = ["doc_id", "text_key"], f"{doc}, text_key long"
    entry = "array<struct<at: int, half: int, whole: long, common: long>>"
    texts = materialize(source.mapInArrow(_entries, f"{named}, sha256 string, n_bytes long, entries {entry}"))

    touched = outcome_of(lambda: _touched(source, texts, name))
    more = outcome_of(lambda: _inside(touched, name, named))

    none = F.array().cast("array<struct<a: long, b: long>>")
    covered = F.concat(F.coalesce("sure", none), F.coalesce("more", none)).alias("covered")
    results = "n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary"
    cut = touched.select(*name, "text", "sure").join(more, name, "left").select("doc_id", "text", covered)
    zero = F.lit(0).cast("long")
    whole = texts.join(touched.select(name), name, "left_anti").select(
        "doc_id", "n_bytes", zero.alias("n_removed"), zero.alias("n_spans"), F.col("sha256").alias("kept_sha256"), F.lit(None).cast("binary").alias("kept")
    )
    return whole.unionByName(cut.mapInArrow(_cut, f"{doc}, {results}"))


def _run(start: str, end: str) -> tuple:
    """Columns of a run of bytes; what lies past the end of the text is cut off later."""
    return F.expr(f"cast(greatest({start}, 0) as long)").alias("a"), F.expr(f"cast({end} as long)").alias("b")
