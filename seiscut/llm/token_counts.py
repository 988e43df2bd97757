"""Token counts of the sections of documents, from one encoding of each whole text.

Encoding sections one by one gives other tokens at their edges than training on the
whole text does. Here every text is encoded once. The byte span of each token is
joined with the spans of the sections, both in text order. A token that crosses a
boundary belongs to the section that holds its first byte, or its last if so asked,
so the counts of a document's sections add up to its tokens.

A section is a line with its line end. Null and empty texts have one empty section
without tokens. Repeated rows are counted each on their own. An empty table gives
an empty result.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seiscut.session import ship_package

#: How a byte-level vocabulary of this kind splits text before merging.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

_ENCODINGS: dict[str, tuple] = {}


def _encoding(path: str) -> tuple:
    """The encoding of a rank file and the number of bytes of every token."""
    if path not in _ENCODINGS:
        import tiktoken

        with open(path, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        sizes = np.zeros(max(ranks.values()) + 1, np.int64)
        sizes[list(ranks.values())] = [len(token) for token in ranks]
        name = os.path.basename(path)
        _ENCODINGS[path] = tiktoken.Encoding(name, pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={}), sizes
    return _ENCODINGS[path]


def section_tokens(text: str, path: str, owner: str = "first") -> np.ndarray:
    """Sections of a text as rows of start and end (in code points) and number of tokens."""
    encoding, sizes = _encoding(path)
    data = np.frombuffer(text.encode("utf-8", "replace"), np.uint8)
    ends = np.append(np.flatnonzero(data == 10) + 1, len(data))
    ends = ends[:-1] if len(ends) > 1 and ends[-1] == ends[-2] else ends
    stops = np.cumsum(sizes[np.array(encoding.encode_ordinary(text), np.int64)])
    deciding = np.concatenate(([0], stops[:-1])) if owner == "first" and len(stops) else stops - 1
    tokens = np.bincount(np.searchsorted(ends, deciding, side="right"), minlength=len(ends))
    points = np.concatenate(([0], np.cumsum((data & 0xC0) != 0x80)))[ends]
    return np.stack([np.concatenate(([0], points[:-1])), points, tokens], 1)


def tokens_by_section(docs: DataFrame, ranks: str, *, owner: str = "first", id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Count the tokens of every line of every text.

    ``ranks`` is the path of a token rank file that all workers can read. Returns
    ``doc_id``, ``section`` (from 0), ``start`` and ``end`` in code points,
    ``n_tokens``, and ``doc_tokens`` of the whole text.
    """
    source = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(text_col, F.lit("")).alias("text"))

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), 1000):
                part = batch.slice(start, 1000)
                found = [section_tokens(text.as_py(), ranks, owner) for text in part.column("text")]
                sizes = [len(f) for f in found]
                columns = np.concatenate(found).T
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column("doc_id").take(pa.array(np.repeat(np.arange(len(part)), sizes))),
                        pa.array(np.concatenate([np.arange(n) for n in sizes])),
                        *map(pa.array, columns),
                        pa.array(np.repeat([int(f[:, 2].sum()) for f in found], sizes)),
                    ],
                    ["doc_id", "section", "start", "end", "n_tokens", "doc_tokens"],
                )

    ship_package(docs.sparkSession)
    kind = source.schema["doc_id"].dataType.simpleString()
    return source.mapInArrow(counted, f"doc_id {kind}, section long, start long, end long, n_tokens long, doc_tokens long")
