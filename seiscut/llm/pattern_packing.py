"""Pack tokenised documents into as few windows as possible, cutting only those longer than a window.

A longer document is cut into full windows; what is over comes first, as its shorter
first piece. Pieces are counted by their exact length. Combinations of two and three
lengths that fill a window are the columns of a non-negative least-squares problem,
whose solution says how often to use each one. Rounded down, and with a small share
held back, the counts leave a mixed rest, which is packed best fit, longest first.

A combination also fixes where in the window each of its lengths begins. So a piece
finds its window and place from its number among the pieces of its length alone. Only
the histogram and the chosen combinations pass through the driver; both are bounded
by the window, not by the number of documents.

Null texts count as empty; an empty text still has its end token. Repeated rows are
packed each on their own. An empty table gives an empty result. Other columns are not read.
"""

from __future__ import annotations

import json
import re
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seiscut.llm.numbering import positions
from seiscut.llm.packing import combinations, repeats
from seiscut.llm.token_counts import PATTERN
from seiscut.session import materialize, ship_package

#: Share of the fitted repeat counts that is used; the rest keeps its mix of lengths for best fit.
PLANNED = 0.97
#: White space this long goes to the slower encoder: the faster one needs stack space for every character of it.
LONG_SPACE = re.compile(r"\s{2000}")

_ENCODERS: dict[str, Callable[[str], np.ndarray]] = {}


def byte_encoder(path: str) -> Callable[[str], np.ndarray]:
    """Token ids of a text by a byte-level tokenizer file, special tokens' names read as plain text."""
    if path not in _ENCODERS:
        import tiktoken
        from tokenizers import Tokenizer

        with open(path, encoding="utf-8") as file:
            vocabulary = json.load(file)["model"]["vocab"]
        # Such files write each byte as one character: printable Latin-1 as itself, the others from U+0100 on.
        shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
        others = [b for b in range(256) if b not in shown]
        byte = {chr(b): b for b in shown} | {chr(256 + k): b for k, b in enumerate(others)}
        ranks = {bytes(map(byte.get, token)): rank for token, rank in vocabulary.items() if all(c in byte for c in token)}
        exact = Tokenizer.from_file(path)
        exact.encode_special_tokens = True
        for special in exact.get_added_tokens_decoder().values():
            ranks.pop(special.content.encode(), None)
        fast = tiktoken.Encoding("bytes", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})

        def encode(text: str) -> np.ndarray:
            if LONG_SPACE.search(text):
                return np.array(exact.encode(text, add_special_tokens=False).ids, "<u4")
            return np.array(fast.encode_ordinary(text), "<u4")

        _ENCODERS[path] = encode
    return _ENCODERS[path]


def whole_pieces(docs: DataFrame, tokenizer: str, end_id: int, window: int, id_col: str, text_col: str) -> DataFrame:
    """Tokenise whole texts; one row per piece: ``doc_id``, ``piece``, ``start``, ``length``, ``ids_crc32``."""
    source = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(text_col, F.lit("")).cast("binary").alias("text"))
    end = np.array([end_id], "<u4")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = byte_encoder(tokenizer)
        for batch in batches:
            rows, out = [], []
            for i, text in enumerate(batch.column("text")):
                ids = np.append(encode(text.as_py().decode("utf-8", "replace")), end)
                starts = [0, *range(len(ids) % window or window, len(ids), window)]
                for piece, (start, stop) in enumerate(zip(starts, [*starts[1:], len(ids)], strict=True)):
                    rows.append(i)
                    out.append((piece, start, stop - start, zlib.crc32(ids[start:stop].tobytes())))
            piece, *others = np.array(out, np.int64).reshape(-1, 4).T
            columns = [batch.column("doc_id").take(pa.array(rows, pa.int64())), pa.array(piece, pa.int32()), *map(pa.array, others)]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "piece", "start", "length", "ids_crc32"])

    ship_package(docs.sparkSession)
    kind = source.schema["doc_id"].dataType.simpleString()
    return source.mapInArrow(cut, f"doc_id {kind}, piece int, start long, length long, ids_crc32 long")


def best_fit(left: np.ndarray) -> Iterator[tuple[list[int], int]]:
    """Fill windows longest piece first, each time with the longest one that fits; repeats alike windows. Empties ``left``."""
    while left.any():
        parts, room, free = [], len(left) - 1, left.copy()
        while (fitting := np.flatnonzero(free[: room + 1])).size:
            size = int(fitting[-1])
            n = int(min(free[size], room // size))
            parts += [size] * n
            free[size] -= n
            room -= n * size
        yield parts, _take(left, parts, int(left.max()))


def _take(left: np.ndarray, parts: list[int], most: int) -> int:
    """Use the parts up to ``most`` times, as often as pieces are left for it."""
    sizes, counts = np.unique(parts, return_counts=True)
    times = int(min(most, (left[sizes] // counts).min()))
    left[sizes] -= counts * times
    return times


def plan_windows(histogram: np.ndarray) -> list[tuple[list[int], int]]:
    """Windows for all pieces as (lengths in the window, how many such windows).

    ``histogram[n]`` is the number of pieces of n tokens; its last entry is that of full windows.
    """
    left, full = histogram.astype(np.int64).copy(), len(histogram) - 1
    plan = [([full], int(left[full]))]
    left[full] = 0
    columns = combinations(np.flatnonzero(left), full)
    if len(columns):
        fitted = np.floor(PLANNED * repeats(columns, left.astype(float))).astype(np.int64)
        for k in np.argsort(-fitted, kind="stable")[: np.count_nonzero(fitted)]:
            parts = [int(n) for n in columns[k] if n]
            plan.append((parts, _take(left, parts, int(fitted[k]))))
    return [(parts, times) for parts, times in [*plan, *best_fit(left)] if times]


def places(plan: list[tuple[list[int], int]]) -> dict[int, np.ndarray]:
    """For each length, rows of (first piece number, first window, place in the window), by piece number.

    The pieces from one row's number up to the next one's go to consecutive windows.
    """
    found: dict[int, list[tuple[int, int, int]]] = {}
    used: dict[int, int] = {}
    window = 0
    for parts, times in plan:
        at = 0
        for size in parts:
            found.setdefault(size, []).append((used.get(size, 0), window, at))
            used[size] = used.get(size, 0) + times
            at += size
        window += times
    return {size: np.array(rows, np.int64) for size, rows in found.items()}


def pack_whole(
    docs: DataFrame, tokenizer: str, *, end_id: int = 2, window: int = 1024, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Place every document in one of as few windows as possible; only longer ones are cut.

    ``tokenizer`` is the path of a byte-level tokenizer file that all workers can
    read. Returns ``doc_id``, ``piece``, ``start``, ``length``, ``ids_crc32`` (of the
    piece's ids as little-endian unsigned 32-bit integers), ``sequence_id`` and ``offset``.
    """
    pieces = materialize(whole_pieces(docs, tokenizer, end_id, window, id_col, text_col))
    histogram = np.zeros(window + 1, np.int64)
    for row in pieces.groupBy("length").count().collect():
        histogram[row["length"]] = row["count"]
    table = places(plan_windows(histogram))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths, numbers = (batch.column(c).to_numpy() for c in ("length", "number"))
            out = np.zeros((2, len(batch)), np.int64)
            for size in np.unique(lengths):
                here = np.flatnonzero(lengths == size)
                first, opened, at = table[int(size)].T
                row = np.searchsorted(first, numbers[here], side="right") - 1
                out[:, here] = opened[row] + numbers[here] - first[row], at[row]
            kept = batch.drop_columns(["number"])
            yield pa.RecordBatch.from_arrays([*kept.columns, *map(pa.array, out)], [*kept.schema.names, "sequence_id", "offset"])

    numbered = positions(pieces, "length", ["doc_id", "piece", "ids_crc32"], "number").select(*pieces.columns, "number")
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in pieces.schema)
    return numbered.mapInArrow(place, f"{schema}, sequence_id long, offset long")
