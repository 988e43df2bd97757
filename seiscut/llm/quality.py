"""Text quality by a factorisation machine over hashed words, structure statistics and metadata.

Every text becomes a vector: its words hashed to bins, weighted by frequency, then
statistics of its structure (letter case, digits, punctuation, line and word
shapes, repetition) and, if asked for, numeric metadata columns. The machine adds
to a linear score the interactions of all pairs of features through low-rank
factors. By the identity sum_{i<j} <v_i, v_j> x_i x_j =
1/2 sum_f ((sum_i v_if x_i)^2 - sum_i v_if^2 x_i^2) its cost is linear in the
features.

Null texts count as empty and are scored like any text. Null metadata counts as 0.
Rows with a null label are not learned from; without any labelled row the score is
0.5 for all. An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seiscut.llm.words import Block, blocks, words
from seiscut.session import ship_package

BINS = 4096
FACTORS = 8
#: Most labelled rows that a model learns from, picked by the hash of their ids.
TRAINING_ROWS = 10_000
#: From this score on a text counts as good.
THRESHOLD = 0.3

_CLASSES = {
    "upper": range(65, 91),
    "lower": range(97, 123),
    "digit": range(48, 58),
    "stop": b".?",
    "loud": b"!",
    "pause": b",;:'\"()-",
    "symbol": b"#$%&*+/<=>@[\\]^_`{|}~",
    "line": b"\n",
    "beyond": range(128, 256),
}
STATISTICS = len(_CLASSES) + 5


def features(block: Block) -> np.ndarray:
    """Feature rows of the texts of a block: ``BINS`` word bins, then ``STATISTICS`` columns."""
    w, n = words(block), len(block)
    out = np.zeros((n, BINS + STATISTICS), np.float32)
    doc = np.repeat(np.arange(n), w.counts)
    place = doc * BINS + (w.hashes >> np.uint64(20)).astype(np.int64) % BINS
    tally = np.bincount(place, minlength=n * BINS).reshape(n, BINS)
    norm = np.sqrt(np.maximum((tally.astype(np.float64) ** 2).sum(1), 1))
    out[:, :BINS] = tally / norm[:, None]
    size = np.maximum(np.diff(block.offsets), 1)
    for k, members in enumerate(_CLASSES.values()):
        member = np.zeros(256, np.int64)
        member[list(members)] = 1
        total = np.concatenate(([0], np.cumsum(member[block.data])))[block.offsets]
        out[:, BINS + k] = np.sqrt(np.diff(total) / size)
    count = np.maximum(w.counts, 1)
    last = np.isin(block.data[w.ends - 1], np.frombuffer(b"!|#$%&*@~", np.uint8))
    out[:, -5] = np.bincount(doc, last, n) / count
    out[:, -4] = np.log1p(size) / 10
    out[:, -3] = np.bincount(doc, w.ends - w.starts, n) / count / 10
    out[:, -2] = (tally > 0).sum(1) / count
    out[:, -1] = tally.max(1) / count
    return out


@dataclass
class FactorisationMachine:
    """Score = sigmoid(bias + x·linear + pairwise interactions of x through ``factors``)."""

    bias: float
    linear: np.ndarray
    factors: np.ndarray

    def raw(self, x: np.ndarray) -> np.ndarray:
        pairs = ((x @ self.factors) ** 2).sum(1) - (x**2) @ (self.factors**2).sum(1)
        return self.bias + x @ self.linear + pairs / 2

    def score(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.raw(x), -30, 30)))


def fit(x: Sequence[np.ndarray], y: np.ndarray, width: int, *, epochs: int = 12, batch: int = 128, rate: float = 0.02, decay: float = 1e-5) -> FactorisationMachine:
    """Learn from feature rows, each given as its non-zero places and values, by Adam on the log loss."""
    random = np.random.default_rng(7)
    good = (y.sum() + 1) / (len(y) + 2)
    theta = [np.array([np.log(good / (1 - good))]), np.zeros(width), random.normal(0, 0.02, (width, FACTORS))]
    if not len(y):
        return FactorisationMachine(0.0, theta[1].astype(np.float32), 0 * theta[2].astype(np.float32))
    first, second, step = [np.zeros_like(t) for t in theta], [np.zeros_like(t) for t in theta], 0
    for _ in range(epochs):
        order = random.permutation(len(y))
        for rows in np.array_split(order, -(-len(order) // batch)):
            dense = np.zeros((len(rows), width))
            for k, r in enumerate(rows):
                dense[k, x[r][0]] = x[r][1]
            model = FactorisationMachine(theta[0][0], theta[1], theta[2])
            miss = (model.score(dense) - y[rows]) / len(rows)
            sums = dense @ theta[2]
            slopes = [
                np.array([miss.sum()]),
                miss @ dense + decay * theta[1],
                dense.T @ (miss[:, None] * sums) - (miss @ dense**2)[:, None] * theta[2] + decay * theta[2],
            ]
            step += 1
            for t, g, m, v in zip(theta, slopes, first, second, strict=True):
                m += 0.1 * (g - m)
                v += 0.001 * (g**2 - v)
                t -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
    return FactorisationMachine(float(theta[0][0]), theta[1].astype(np.float32), theta[2].astype(np.float32))


def _with_metadata(batch: pa.RecordBatch, block: Block, metadata: Sequence[str]) -> np.ndarray:
    rows = slice(block.first_row, block.first_row + len(block))
    more = [np.nan_to_num(np.asarray(batch.column(c).to_numpy(zero_copy_only=False), float)[rows]) for c in metadata]
    scaled = [np.sign(m) * np.log1p(np.abs(m)) / 10 for m in more]
    return np.column_stack([features(block), *scaled]).astype(np.float32)


def train(labelled: DataFrame, label_col: str, *, id_col: str = "doc_id", text_col: str = "text", metadata: Sequence[str] = ()) -> FactorisationMachine:
    """Fit a model on rows whose ``label_col`` is 1 (good) or 0.

    The rows should be few enough to take their features to the driver; see
    :func:`training_sample`.
    """

    def sparse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch.column("_text"), max_rows=256):
                dense = _with_metadata(batch, block, metadata)
                rows = [np.flatnonzero(x).astype(np.uint16) for x in dense]
                values = [d[r].tobytes() for d, r in zip(dense, rows, strict=True)]
                labels = batch.column("_label").slice(block.first_row, len(block))
                ids = batch.column("_order").slice(block.first_row, len(block))
                yield pa.RecordBatch.from_arrays(
                    [ids, labels, pa.array([r.tobytes() for r in rows]), pa.array(values)], ["order", "label", "places", "values"]
                )

    ship_package(labelled.sparkSession)
    source = labelled.select(
        F.xxhash64(id_col, text_col).alias("_order"), F.col(label_col).cast("double").alias("_label"),
        F.coalesce(text_col, F.lit("")).alias("_text"), *(F.col(c).cast("double").alias(c) for c in metadata),
    ).where("_label is not null")
    found = sorted(source.mapInArrow(sparse, "order long, label double, places binary, values binary").collect())
    x = [(np.frombuffer(r["places"], np.uint16), np.frombuffer(r["values"], np.float32)) for r in found]
    return fit(x, np.array([r["label"] for r in found]), BINS + STATISTICS + len(metadata))


def training_sample(labels: DataFrame, id_col: str = "doc_id", rows: int = TRAINING_ROWS) -> DataFrame:
    """At most ``rows`` labelled ids, the same ones on every run."""
    return labels.orderBy(F.xxhash64(id_col), id_col).limit(rows)


def score_quality(
    docs: DataFrame,
    model: FactorisationMachine,
    *,
    text_col: str = "text",
    metadata: Sequence[str] = (),
    added: tuple[str, str] = ("score", "predicted"),
) -> DataFrame:
    """Add a score (0 to 1) and the predicted label (1 from ``THRESHOLD`` on) to every row.

    All columns are kept, but for those with the names of the two that are ``added``.
    """
    docs = docs.drop(*added)
    names = docs.columns
    text_at = names.index(text_col)
    scratch = [f"_metadata_{i}" for i in range(len(metadata))]

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [model.score(_with_metadata(batch, b, scratch)) for b in blocks(batch.column(text_at), max_rows=256)]
            score = np.concatenate(scores).astype(float) if scores else np.zeros(0)
            columns = [*batch.columns[: len(names)], pa.array(score), pa.array((score >= THRESHOLD).astype(np.int32))]
            yield pa.RecordBatch.from_arrays(columns, [*names, *added])

    ship_package(docs.sparkSession)
    schema = docs.withColumns({added[0]: F.lit(0.0), added[1]: F.lit(0)}).schema
    extra = [F.col(c).cast("double").alias(s) for c, s in zip(metadata, scratch, strict=True)]
    return docs.select("*", *extra).mapInArrow(scored, schema)


def quality_of_documents(docs: DataFrame, labels: DataFrame, held_out: Column | None = None, **options) -> DataFrame:
    """Learn ``labels.quality`` from the labelled documents and score every document.

    Both tables name their documents by ``doc_id``. Rows for which ``held_out``
    holds are never learned from. ``options`` go to :func:`score_quality`.
    """
    known = labels.select("doc_id", F.col("quality").alias("_label")).where("_label is not null")
    if held_out is not None:
        known = known.where(~held_out)
    sample = F.broadcast(training_sample(known))  # at most TRAINING_ROWS ids
    labelled = docs.select("doc_id", "text", "n_chars").join(sample, "doc_id")
    model = train(labelled, "_label", metadata=["n_chars"])
    return score_quality(docs, model, metadata=["n_chars"], **options)
