"""Pack tokenised documents into training windows of fixed length with little padding.

A document longer than the window fills whole windows of its own; what is left
of it, and every shorter document, stays in one piece. These pieces are counted
by length, in steps of ``STEP`` tokens. Shallow combinations of lengths that fill
a window exactly are the columns of a non-negative least-squares problem, whose
solution says how often to use each of them. Rounded down, the counts never take
more pieces than there are; the rest is packed greedily, longest first.

The windows of every combination are spread evenly over the whole, and each takes
the next pieces of its lengths. So sequences follow the order of the documents from
start to end, whatever their lengths.

Only the histogram and the list of combinations, both bounded by the window, pass
through the driver. Pieces find their places by their number within their length.

Null texts count as empty; an empty text still has its end token. An empty table
gives an empty result.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterable, Iterator
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from seiscut.llm.numbering import positions
from seiscut.session import materialize, ship_package

#: Tokens by which piece lengths are told apart when combinations are planned.
STEP = 4
#: Words that a worker process remembers the ids of; beyond that it starts anew.
REMEMBERED_WORDS = 1_000_000
#: Bytes of text whose unknown words are encoded together, and words encoded in one call.
CHUNK_BYTES, ENCODED_WORDS = 1 << 22, 20_000

#: Windows of one combination that are listed from one row.
LISTED_WINDOWS = 10_000

_TOKENIZERS: dict[str, tuple] = {}


def _chunks(texts: Iterable[bytes]) -> Iterator[list[bytes]]:
    """Whole texts in groups of about ``CHUNK_BYTES``."""
    chunk, size = [], 0
    for text in texts:
        chunk.append(text)
        size += len(text)
        if size >= CHUNK_BYTES:
            yield chunk
            chunk, size = [], 0
    yield chunk


def _word_ids(path: str, texts: Iterable[bytes]) -> Iterator[np.ndarray]:
    """Token ids of whole texts.

    The tokenizer never joins characters across white space, so each distinct
    word between white space is encoded once and remembered. Where it lowers all
    letters itself, plain ASCII texts are lowered first, which leaves fewer words.
    """
    if path not in _TOKENIZERS:
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_file(path)
        lowers = tokenizer.normalizer is not None and tokenizer.normalizer.normalize_str(ascii_uppercase) == ascii_lowercase
        _TOKENIZERS[path] = (tokenizer, lowers, {})
    tokenizer, lowers, known = _TOKENIZERS[path]
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark already keeps every core busy
    for chunk in _chunks(texts):
        if len(known) > REMEMBERED_WORDS:
            known.clear()
        split = [(text.lower() if lowers and text.isascii() else text).split() for text in chunk]
        new = [*set().union(*split).difference(known)]
        for k in range(0, len(new), ENCODED_WORDS):
            part = new[k : k + ENCODED_WORDS]
            codes = tokenizer.encode_batch_fast([w.decode("utf-8", "replace") for w in part], add_special_tokens=False)
            known.update((w, np.array(c.ids, "<u4").tobytes()) for w, c in zip(part, codes, strict=True))
        for words in split:
            yield np.frombuffer(b"".join(map(known.__getitem__, words)), "<u4")


def token_pieces(
    docs: DataFrame, tokenizer: str, end_id: int, window: int, id_col: str = "doc_id", text_col: str = "text", order_col: str | None = None
) -> DataFrame:
    """Tokenise whole texts and cut them at multiples of ``window``.

    Returns one row per piece: ``doc_id``, ``start``, ``length``, ``ids_crc32``
    (of the piece's ids as little-endian unsigned 32-bit integers) and
    ``doc_tokens``, the document's ids in all, its end token included, and
    ``place``, the document's value of ``order_col`` (its id if not given).
    """
    place = F.col(order_col or id_col).alias("place")
    source = docs.select(F.col(id_col).alias("doc_id"), place, F.coalesce(text_col, F.lit("")).cast("binary").alias("text"))
    end = np.array([end_id], "<u4").tobytes()
    kinds = {c: source.schema[c].dataType.simpleString() for c in ("doc_id", "place")}
    schema = f"doc_id {kinds['doc_id']}, start long, length long, ids_crc32 long, doc_tokens long, place {kinds['place']}"

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, out = [], []
            for i, ids in enumerate(_word_ids(tokenizer, (t.as_py() for t in batch.column("text")))):
                ids = ids.tobytes() + end
                n = len(ids) // 4
                for start in range(0, n, window):
                    part = ids[4 * start : 4 * (start + window)]
                    rows.append(i)
                    out.append((start, len(part) // 4, zlib.crc32(part), n))
            numbers = np.array(out, np.int64).reshape(-1, 4).T
            ids, places = (batch.column(c).take(pa.array(rows, pa.int64())) for c in ("doc_id", "place"))
            columns = [ids, *map(pa.array, numbers), places]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "place"])

    ship_package(docs.sparkSession)
    return source.mapInArrow(cut, schema)


def combinations(sizes: np.ndarray, full: int) -> np.ndarray:
    """All pairs and triples of the given sizes that sum to ``full``; pairs have 0 as third size."""
    there = np.zeros(full + 1, bool)
    there[sizes] = True
    a, b = np.triu_indices(len(sizes))
    a, b = sizes[a], sizes[b]
    c = full - a - b
    fits = (c == 0) | ((c >= b) & there[np.clip(c, 0, full)])
    return np.stack([a, b, c], 1)[fits]


def repeats(columns: np.ndarray, histogram: np.ndarray, steps: int = 300) -> np.ndarray:
    """Non-negative least squares by accelerated projected gradient: how often to use each combination."""
    x = y = np.zeros(len(columns))
    real = columns > 0
    momentum = 1.0

    def used(v: np.ndarray) -> np.ndarray:
        return np.bincount(columns[real], np.repeat(v, 3)[real.ravel()], len(histogram))

    def slope(v: np.ndarray) -> np.ndarray:
        miss = used(v) - histogram
        miss[0] = 0
        return miss[columns].sum(1)

    norm = np.ones(len(columns))
    for _ in range(20):  # the largest curvature, by power iteration
        image = used(norm)
        image[0] = 0
        norm = image[columns].sum(1)
        largest = np.linalg.norm(norm)
        norm /= largest
    for _ in range(steps):
        new = np.maximum(y - slope(y) / (1.05 * largest), 0)
        following = (1 + np.sqrt(1 + 4 * momentum**2)) / 2
        y = new + (momentum - 1) / following * (new - x)
        x, momentum = new, following
    return x


def window_patterns(histogram: np.ndarray) -> list[tuple[dict[int, int], int]]:
    """Choose windows for all pieces: ``(size: pieces of it in the window, number of such windows)``.

    ``histogram[s]`` is the number of pieces of size s; the last size fills a window.
    """
    left, full = histogram.astype(np.int64).copy(), len(histogram) - 1
    chosen: list[tuple[dict[int, int], int]] = []

    def take(parts: list[int], most: int) -> None:
        pattern = {int(s): parts.count(s) for s in parts}
        times = int(min(most, *(left[s] // n for s, n in pattern.items())))
        if times > 0:
            chosen.append((pattern, times))
            for s, n in pattern.items():
                left[s] -= n * times

    if left[full]:
        take([full], left[full])
    columns = combinations(np.flatnonzero(left), full)
    if len(columns):
        x = repeats(columns, left.astype(float))
        for k in np.argsort(-x, kind="stable"):
            if x[k] < 1:
                break
            take([s for s in columns[k] if s], int(x[k]))
    while left.any():
        parts, room, free = [], full, left.copy()
        while room and (fitting := np.flatnonzero(free[: room + 1])).size:
            size = int(fitting[-1])
            n = int(min(free[size], room // size))
            parts += [size] * n
            free[size] -= n
            room -= n * size
        take(parts, int(left.max()))
    return chosen


def _openings(spark: SparkSession, patterns: list[tuple[dict[int, int], int]]) -> DataFrame:
    """Number all windows, each pattern's spread evenly, and their openings within each size.

    Returns ``sequence_id``, ``size`` and ``number``: the piece with that number among
    the pieces of its size belongs there.
    """
    listed = [
        (k, times, first, min(first + LISTED_WINDOWS, times) - 1, [s for s, n in pattern.items() for _ in range(n)])
        for k, (pattern, times) in enumerate(patterns)
        for first in range(0, times, LISTED_WINDOWS)
    ]
    rows = spark.createDataFrame(listed, "pattern long, times long, first long, last long, sizes array<int>")
    windows = rows.withColumn("turn", F.explode(F.sequence("first", "last"))).select(
        F.lit(0).alias("all"), ((F.col("turn") + 0.5) / F.col("times")).alias("at"), "pattern", "sizes"
    )
    numbered = positions(windows, "all", ["at", "pattern"], "sequence_id")
    return positions(numbered.select("sequence_id", F.explode("sizes").alias("size")), "size", ["sequence_id"], "number")


def pack(
    docs: DataFrame,
    tokenizer: str,
    *,
    end_id: int = 2,
    window: int = 4096,
    id_col: str = "doc_id",
    text_col: str = "text",
    order_col: str | None = None,
) -> DataFrame:
    """Place every token of every document in a training sequence of at most ``window`` tokens.

    ``tokenizer`` is the path of a tokenizer file that all workers can read.
    Sequences follow the documents by ascending ``order_col``, or by id if not given.
    Returns ``doc_id``, ``start``, ``length``, ``ids_crc32`` and ``doc_tokens`` of
    :func:`token_pieces` with their ``sequence_id`` and ``offset`` in it.
    """
    size = F.ceil(F.col("length") / STEP).cast("int")
    pieces = materialize(token_pieces(docs, tokenizer, end_id, window, id_col, text_col, order_col).withColumn("size", size))
    histogram = np.zeros(-(-window // STEP) + 1, np.int64)
    for row in pieces.groupBy("size").count().collect():
        histogram[row["size"]] = row["count"]
    openings = _openings(docs.sparkSession, window_patterns(histogram))
    placed = positions(pieces, "size", ["place", "doc_id", "start"], "number").join(openings, ["size", "number"])
    before = Window.partitionBy("sequence_id").orderBy("place", "doc_id", "start", "ids_crc32", "length")
    offset = F.coalesce(F.sum("length").over(before.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    return placed.withColumn("offset", offset).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"
    )
