"""Whitening of embedding vectors by shifted CholeskyQR.

Each entry is put on a grid of integers, so that sums are exact and do not
depend on how the rows are spread. With A the centred rows, every pass over
the data adds up the small Gram matrix of A R^-1, whose Cholesky factor
improves R. The first pass adds a shift, without which the factorisation
fails when columns almost depend on each other; two more passes make the rows
orthogonal to full precision. Then A = Q R, so the singular vectors of the
small R are the principal components of the data.

Tasks return sums whose size depends on the number of dimensions alone, and
Spark adds them up.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# An entry c becomes floor(GRID * c) + ORIGIN.
GRID, ORIGIN = 1024, 100_000
# Entries from this size on are no embeddings; their rows count as unusable.
ENTRY_LIMIT = 2.0 ** 30
PASSES = 3
# Directions with less than this share of the largest deviation hold rounding errors only.
LEAST_DEVIATION = 1e-9


@dataclass
class Whitening:
    """Principal components of ``n`` vectors, largest variance first."""

    n: int
    sums: np.ndarray          # per dimension, of the grid values
    components: np.ndarray    # one unit column per component
    variances: np.ndarray
    total_variance: float

    def centred(self, x: np.ndarray) -> np.ndarray:
        """``x - sums / n``, rounded once."""
        return (self.n * x - self.sums) / self.n

    def whitened(self, x: np.ndarray) -> np.ndarray:
        return self.centred(x) @ (self.components / np.sqrt(self.variances))


def grid_rows(vectors: pa.ListArray, length: int | None = None) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """{vector length: (row positions, grid values)} of the usable vectors, of one length if given."""
    sizes = np.asarray(vectors.value_lengths().fill_null(0))
    found = {}
    for size in [length] if length else np.unique(sizes[sizes > 0]):
        rows = np.flatnonzero(sizes == size)
        flat = vectors.take(pa.array(rows)).flatten().cast(pa.float64())
        values = flat.to_numpy(zero_copy_only=False).reshape(len(rows), size)
        good = (np.abs(values) < ENTRY_LIMIT).all(axis=1)  # null entries are NaN here
        found[int(size)] = rows[good], np.floor(GRID * values[good]).astype(np.int64) + ORIGIN
    return found


def solve_upper(rows: np.ndarray, r: np.ndarray) -> np.ndarray:
    """``rows`` times the inverse of the upper triangular ``r``, column by column."""
    out = np.empty_like(rows)
    for j in range(len(r)):
        out[:, j] = (rows[:, j] - out[:, :j] @ r[:j, j]) / r[j, j]
    return out


def _column_sums(vectors: DataFrame) -> tuple[int, np.ndarray]:
    """Row count and column sums of the usable vectors of the most frequent length."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for size, (rows, x) in grid_rows(batch.column(0)).items():
                totals[size] = totals.get(size, 0) + np.r_[len(rows), x.sum(axis=0)]
        for size, total in totals.items():
            yield pa.record_batch({"size": np.full(size + 1, size), "at": np.arange(size + 1), "total": total})

    parts = vectors.mapInArrow(run, "size bigint, at bigint, total bigint")
    sums = parts.groupBy("size", "at").agg(F.sum("total").alias("total"))
    most = sums.filter("at = 0 and total > 0").orderBy(F.desc("total"), F.desc("size")).first()
    if not most:
        return 0, np.empty(0, np.int64)
    rows = sums.filter(F.col("size") == most["size"]).orderBy("at").toArrow()
    return most["total"], rows["total"].to_numpy()[1:]


def _gram(vectors: DataFrame, size: int, columns: int, of_rows: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """Sum of ``q.T @ q`` over all rows, where ``q = of_rows(grid values)`` has ``columns`` columns."""
    upper = np.triu_indices(columns)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((columns, columns))
        for batch in batches:
            q = of_rows(grid_rows(batch.column(0), size)[size][1])
            total += q.T @ q
        yield pa.record_batch({"at": np.arange(len(upper[0])), "total": total[upper]})

    parts = vectors.mapInArrow(run, "at bigint, total double")
    rows = parts.groupBy("at").agg(F.sum("total").alias("total")).orderBy("at").toArrow()
    gram = np.zeros((columns, columns))
    gram[upper] = rows["total"].to_numpy() if rows.num_rows else 0
    return gram + np.triu(gram, 1).T


def _shifted_cholesky(gram: np.ndarray, n: int, shifted: bool) -> np.ndarray:
    """Upper Cholesky factor; with a shift above the rounding errors of ``gram`` if asked for or needed."""
    size = len(gram)
    if not shifted:
        try:
            return np.linalg.cholesky(gram).T
        except np.linalg.LinAlgError:
            pass  # dependent columns
    shift = 11 * (n * size + size * (size + 1)) * np.finfo(float).eps / 2 * np.linalg.norm(gram, 2)
    return np.linalg.cholesky(gram + shift * np.eye(size)).T


def fit_whitening(vectors: DataFrame, components: int) -> Whitening | None:
    """Principal components of a one-column DataFrame of vectors; None without any spread."""
    n, sums = _column_sums(vectors)
    size = len(sums)
    model = Whitening(n, sums, np.empty((size, 0)), np.empty(0), 0.0)
    factors: list[np.ndarray] = []

    def orthogonal(x: np.ndarray) -> np.ndarray:
        rows = model.centred(x)
        for factor in factors:
            rows = solve_upper(rows, factor)
        return rows

    r = np.eye(size)
    for number in range(PASSES if n else 0):
        gram = _gram(vectors, size, size, orthogonal)
        if not gram.any():
            return None
        factors.append(_shifted_cholesky(gram, n, shifted=number == 0))
        r = factors[-1] @ r
    if not n:
        return None
    _, deviations, directions = np.linalg.svd(r)
    kept = deviations > LEAST_DEVIATION * deviations[0]
    variances = deviations ** 2 / n
    top = np.flatnonzero(kept)[:components]
    return Whitening(n, sums, directions[top].T, variances[top], float(variances[kept].sum()))


def identity_error(vectors: DataFrame, model: Whitening) -> float:
    """Largest entry by which the whitened rows' covariance differs from the identity, measured over all rows."""
    columns = len(model.variances)
    return float(np.abs(_gram(vectors, len(model.sums), columns, model.whitened) / model.n - np.eye(columns)).max())


def _squared_deviation(x: np.ndarray, model: Whitening) -> list[int]:
    """Exact sum over dimensions of ``(n * x - sums) ** 2``, which may exceed 64 bits."""
    near = np.round(model.sums / model.n).astype(np.int64)
    x, rest = x - near, model.sums - model.n * near
    constant = sum(int(v) ** 2 for v in rest)
    n = model.n
    return [n * n * a - 2 * n * b + constant for a, b in zip((x * x).sum(axis=1).tolist(), (x @ rest).tolist())]


def whiten(embeddings: DataFrame, model: Whitening, id_column: str = "vec_id",
           vector_column: str = "embedding") -> DataFrame:
    """(id, deviation, whitened) for every usable row.

    ``whitened`` holds one double per component, ``deviation`` is the exact
    squared distance from the mean, times n squared.
    Rows are not usable, and left out, when their vector is null, has a null,
    non-finite or absurdly large entry, or another length than most vectors.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, x = grid_rows(batch.column(1), len(model.sums))[len(model.sums)]
            flat = model.whitened(x).ravel()
            offsets = np.arange(len(rows) + 1, dtype=np.int32) * len(model.variances)
            yield pa.RecordBatch.from_arrays([
                batch.column(0).take(pa.array(rows)),
                pa.array([str(v) for v in _squared_deviation(x, model)], pa.string()),
                pa.ListArray.from_arrays(pa.array(offsets), pa.array(flat)),
            ], ["id", "deviation", "whitened"])

    made = embeddings.select(F.col(id_column).cast("bigint").alias("id"), vector_column).mapInArrow(
        run, "id bigint, deviation string, whitened array<double>"
    )
    return made.select(F.col("id").alias(id_column), F.col("deviation").cast("decimal(38,0)").alias("deviation"), "whitened")


def whitened_components(embeddings: DataFrame, components: int = 8) -> DataFrame:
    """One row per usable vector and principal component, for any number of vectors.

    Columns: vec_id, component (from 1, largest variance first), n (usable
    vectors), deviation (null beyond 64 bits), whitened, explained (the component's share of all
    variance) and identity_error. Repeated rows count as often as they occur.
    There are fewer components when the vectors spread in fewer directions,
    and no rows at all when they don't spread. Other columns are ignored.
    """
    vectors = embeddings.select("embedding")
    model = fit_whitening(vectors, components)
    if model is None:
        return embeddings.sparkSession.createDataFrame([], "vec_id bigint, component int, n bigint, deviation bigint, "
                                                       "whitened double, explained double, identity_error double")
    explained = F.array(*[F.lit(float(v / model.total_variance)) for v in model.variances])
    return (
        whiten(embeddings, model)
        .select("vec_id", F.expr("try_cast(deviation as bigint)").alias("deviation"), F.posexplode("whitened").alias("at", "whitened"))
        .select("vec_id", (F.col("at") + 1).alias("component"), F.lit(model.n).cast("bigint").alias("n"), "deviation",
                "whitened", F.get(explained, F.col("at")).alias("explained"),
                F.lit(identity_error(vectors, model)).alias("identity_error"))
    )
