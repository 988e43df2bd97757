"""Whiten embeddings along the leading components of their covariance.

Entries are first put on a grid of integers, so counts, sums and deviations are exact.
The covariance is never formed: the Jacobi-Davidson method only needs its products with
a few directions, and each such product is one pass over all vectors, centred before
multiplying, whose partial sums Spark adds up. Every outer step takes the best
components within the directions tried so far (Rayleigh-Ritz), locks those whose
residual is down to rounding error, and asks for a correction of each other one by a
few steps of MINRES on the projected equation. The corrections of all components share
their passes. Only directions, of the length of one vector, pass through the driver.

Vectors that are null or hold null or non-finite entries are dropped. A shorter vector
counts as followed by zeros; an entry beyond the grid's range is put at its edge.
Repeated rows count each. Components without variance cannot be whitened and are left
out, so equal vectors, a single one and an empty table give an empty result. Of
components with equal variance, any orthogonal choice is returned.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seiscut.session import materialize, ship_package

#: Grid of the entries: x = floor(SCALE * entry) + SHIFT, held within EDGE.
SCALE, SHIFT, EDGE = 1024, 100_000, 1 << 49
#: Directions kept at most, as a multiple of the components wanted; beyond that the search restarts from the best.
WIDEST = 10
#: Steps of MINRES for one correction, and the share of the residual at which they end sooner.
INNER_STEPS, INNER_GOAL = 3, 0.02
#: A residual counts as rounding error up to so many units in the last place of the largest variance.
ULPS = 64


def on_grid(vectors: pa.ListArray, dim: int) -> np.ndarray:
    """Vectors as rows of whole numbers."""
    sizes = np.diff(vectors.offsets.to_numpy())
    entries = np.zeros((len(vectors), dim))
    entries[np.arange(dim) < sizes[:, None]] = vectors.flatten().to_numpy(zero_copy_only=False)
    return np.clip(np.floor(SCALE * entries) + SHIFT, -EDGE, EDGE).astype(np.int64)


@dataclass(frozen=True)
class Grid:
    """The exact number and sums of all vectors of whole numbers."""

    count: int
    sums: list[int]

    def centred(self, x: np.ndarray) -> np.ndarray:
        """Distance from the mean. Its whole and broken parts are taken off in turn, which keeps all digits."""
        whole, broken = np.array([divmod(s, self.count) for s in self.sums], object).T
        return (x - whole.astype(np.int64)) - broken.astype(float) / self.count

    def deviation(self, x: np.ndarray) -> np.ma.MaskedArray:
        """Exact sum over dimensions of (count * x - sum) squared; masked where a long cannot hold it."""
        about = ((self.count * self.centred(x)) ** 2).sum(1)
        # Whole numbers wrap around silently here, so a total that fits a long is exact.
        sums = np.array([(s + 2**63) % 2**64 - 2**63 for s in self.sums], np.int64)
        total = ((np.array([self.count]) * x - sums) ** 2).sum(1)
        return np.ma.array(total, mask=about > 2.0**63 * (1 - 1e-9))


def gather(vectors: DataFrame) -> tuple[DataFrame, Grid] | None:
    """Put a column ``vector`` of sound vectors in blocks of whole numbers and add them up; None without vectors."""
    dim = vectors.agg(F.max(F.size("vector"))).first()[0]
    if not dim:
        return None

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                x = on_grid(batch.column("vector"), dim)
                columns = [pa.array([x.tobytes()]), pa.array([len(x)]), pa.array([[str(s) for s in x.sum(0)]])]
                yield pa.RecordBatch.from_arrays(columns, ["block", "rows", "sums"])

    blocks = materialize(vectors.select("vector").mapInArrow(packed, "block binary, rows long, sums array<string>"))
    sums = blocks.select("rows", F.posexplode("sums").alias("at", "sum")).groupBy("at")
    rows = sums.agg(F.sum("rows").alias("rows"), F.sum(F.col("sum").cast("decimal(28,0)")).alias("sum")).orderBy("at").collect()
    return blocks.select("block"), Grid(rows[0]["rows"], [int(r["sum"]) for r in rows])


def total(blocks: DataFrame, grid: Grid, part: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """Sum of ``part`` of the centred vectors over all blocks, in one pass; ``part`` gives a small matrix."""

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = None
        for batch in batches:
            for block in batch.column("block"):
                x = np.frombuffer(block.as_py(), np.int64).reshape(-1, len(grid.sums))
                value = part(grid.centred(x))
                found = value if found is None else found + value
        if found is not None:
            cells = [pa.array(np.arange(found.size)), pa.array(found.ravel()), pa.array(np.full(found.size, found.shape[1]))]
            yield pa.RecordBatch.from_arrays(cells, ["cell", "value", "width"])

    cells = blocks.mapInArrow(summed, "cell long, value double, width long")
    rows = cells.groupBy("cell", "width").agg(F.sum("value").alias("value")).collect()
    values = np.zeros(len(rows))
    values[[r["cell"] for r in rows]] = [r["value"] for r in rows]
    return values.reshape(-1, rows[0]["width"])


def minres(times: Callable[[np.ndarray], np.ndarray], goals: np.ndarray) -> np.ndarray:
    """Approximate solutions of symmetric equations, one per column, that take their products together."""
    norm = beta = np.linalg.norm(goals, axis=0)
    v, before = goals / norm, np.zeros_like(goals)
    w, w_before, found = np.zeros_like(goals), np.zeros_like(goals), np.zeros_like(goals)
    c, c_before, s, s_before = np.ones_like(norm), np.ones_like(norm), np.zeros_like(norm), np.zeros_like(norm)
    rest = norm.copy()
    for _ in range(INNER_STEPS):
        image = times(v)
        alpha = (v * image).sum(0)
        following = image - alpha * v - beta * before
        size = np.linalg.norm(following, axis=0)
        turned = c * alpha - c_before * s * beta
        length = np.maximum(np.hypot(turned, size), np.finfo(float).tiny)
        w, w_before = (v - s_before * beta * w_before - (s * alpha + c_before * c * beta) * w) / length, w
        c, c_before, s, s_before = turned / length, c, size / length, s
        found = found + c * rest * w
        rest = -s * rest
        if (np.abs(rest) <= INNER_GOAL * norm).all():
            break
        before, v, beta = v, following / np.maximum(size, np.finfo(float).tiny), size
    return found


def _new_directions(basis: np.ndarray, found: np.ndarray) -> np.ndarray:
    """The part of ``found`` outside the basis, as orthogonal unit columns; directions that add nothing are left out."""
    found = found / np.maximum(np.linalg.norm(found, axis=0), np.finfo(float).tiny)
    for _ in range(2):  # the second time removes what rounding left of the first
        found = found - basis @ (basis.T @ found)
        left, sizes, _ = np.linalg.svd(found, full_matrices=False)
        found = left[:, sizes > 1e-10]
    return found


def leading_components(times: Callable[[np.ndarray], np.ndarray], dim: int, wanted: int) -> tuple[np.ndarray, np.ndarray]:
    """The largest eigenvalues of a symmetric matrix, falling, and their unit eigenvectors as columns.

    ``times`` multiplies the matrix by a few columns. By the Jacobi-Davidson method, until
    every residual is down to rounding error.
    """
    wanted = min(wanted, dim)
    start = np.random.default_rng(0).standard_normal((dim, min(dim, 2 * wanted)))
    basis = np.linalg.qr(start)[0]
    images = times(basis)
    while True:
        inner = basis.T @ images
        values, turn = np.linalg.eigh((inner + inner.T) / 2)
        turn, values = turn[:, ::-1], values[::-1]
        best, products = basis @ turn[:, :wanted], images @ turn[:, :wanted]
        misses = products - best * values[:wanted]
        open_ones = np.linalg.norm(misses, axis=0) > ULPS * np.finfo(float).eps * max(values[0], 0)
        if not open_ones.any() or basis.shape[1] == dim:
            return values[:wanted], best
        if basis.shape[1] + open_ones.sum() > WIDEST * wanted:
            basis, images = basis @ turn[:, : 2 * wanted], images @ turn[:, : 2 * wanted]

        def outside(columns: np.ndarray, best: np.ndarray = best) -> np.ndarray:
            return columns - best @ (best.T @ columns)

        def projected(columns: np.ndarray, shifts: np.ndarray = values[:wanted][open_ones]) -> np.ndarray:
            return outside(times(columns) - columns * shifts)

        added = _new_directions(basis, minres(projected, outside(-misses[:, open_ones])))
        if not added.shape[1]:
            return values[:wanted], best
        basis, images = np.hstack([basis, added]), np.hstack([images, times(added)])


def whiten(vectors: DataFrame, *, components: int = 8, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """Project every sound vector on the leading components and scale each to unit variance.

    Returns per vector and component ``vec_id``, ``component`` (from 1, by falling variance),
    ``n`` (vectors in all), ``deviation`` (exact sum over dimensions of (n * x - sum of x)
    squared, null where a long cannot hold it), ``whitened``, ``explained`` (the component's
    share of the variance) and ``identity_error`` (largest departure of the whitened
    values' covariance from the identity).
    """
    entry_is_bad = F.exists("vector", lambda e: e.isNull() | F.isnan(e) | (F.abs(e) == float("inf")))
    source = vectors.select(F.col(id_col).alias("vec_id"), F.col(vector_col).cast("array<double>").alias("vector"))
    source = source.where(F.col("vector").isNotNull() & ~entry_is_bad)
    kind = source.schema["vec_id"].dataType.simpleString()
    schema = f"vec_id {kind}, component int, n long, deviation long, whitened double, explained double, identity_error double"
    ship_package(vectors.sparkSession)
    gathered = gather(source)
    if gathered is None:
        return vectors.sparkSession.createDataFrame([], schema)
    blocks, grid = gathered
    dim, n = len(grid.sums), grid.count
    values, directions = leading_components(lambda some: total(blocks, grid, lambda z: z.T @ (z @ some)) / n, dim, components)
    spread = float(total(blocks, grid, lambda z: np.array([[np.square(z).sum()]]))[0, 0]) / n
    real = values > dim * np.finfo(float).eps * spread
    values, scaled = values[real], directions[:, real] / np.sqrt(values[real])
    if not len(values):
        return vectors.sparkSession.createDataFrame([], schema)
    centre = total(blocks, grid, lambda z: (z @ scaled).sum(0, keepdims=True)) / n
    unit = total(blocks, grid, lambda z: (z @ scaled - centre).T @ (z @ scaled - centre)) / n
    error, k = float(np.abs(unit - np.eye(len(values))).max()), len(values)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = on_grid(batch.column("vector"), dim)
            m, deviation = len(x), grid.deviation(x)
            columns = {
                "vec_id": batch.column("vec_id").take(pa.array(np.repeat(np.arange(m), k))),
                "component": pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), m)),
                "n": pa.array(np.full(m * k, n)),
                "deviation": pa.array(np.repeat(deviation.data, k), mask=np.repeat(np.ma.getmaskarray(deviation), k)),
                "whitened": pa.array((grid.centred(x) @ scaled).ravel()),
                "explained": pa.array(np.tile(values / spread, m)),
                "identity_error": pa.array(np.full(m * k, error)),
            }
            yield pa.RecordBatch.from_pydict(columns)

    return source.mapInArrow(project, schema)
