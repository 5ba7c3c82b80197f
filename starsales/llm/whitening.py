"""Whitening of embeddings by covariances that come from squares alone.

The covariance of two dimensions is half of what the variance of their sum has over the two single
variances.  So every task only adds up squared centred values, of whole numbers and therefore
exactly, and the sums of all tasks give the covariance matrix without any product of two columns.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starsales.llm.tables import read_table, saved

#: Components become whole numbers in units of one part in this many.
SCALE = 256
#: Principal components that are returned.
COMPONENTS = 4
#: Rows that a task centres at a time.
BLOCK_ROWS = 1024
#: Sums leave a task in two parts, so that adding them up never exceeds Spark's decimals.
_HALF = 2**62


class Whitening(NamedTuple):
    """What turns a vector of whole numbers into uncorrelated components of variance 1."""

    count: int
    sums: list[int]
    covariance: np.ndarray
    variances: np.ndarray
    directions: np.ndarray

    def centre(self) -> tuple[np.ndarray, np.ndarray]:
        """The whole number at or below every mean, and what ``count`` times the mean has beyond it."""
        whole = [total // self.count for total in self.sums]
        return (np.array(whole, np.int64),
                np.array([total - self.count * w for total, w in zip(self.sums, whole)], object))

    def apply(self, vectors: np.ndarray) -> np.ndarray:
        """One row of components for each vector; a component without variance is NaN."""
        whole, rest = self.centre()
        centred = _minus(vectors, whole).astype(float) - (rest / self.count).astype(float)
        with np.errstate(divide="ignore", invalid="ignore"):
            return np.where(self.variances > 0, centred @ self.directions / np.sqrt(self.variances), np.nan)

    def deviations(self, vectors: np.ndarray) -> list[int]:
        """The squared distance of every vector from the mean, times the square of ``count``, exactly."""
        whole, rest = self.centre()
        centred = _minus(vectors, whole)
        most = self.count * (int(np.abs(centred).max(initial=0)) + 1)
        kind = np.int64 if centred.shape[1] * most**2 < 2**63 else object
        scaled = centred.astype(kind) * self.count - rest.astype(kind)
        return [int(total) for total in (scaled * scaled).sum(1)]


def _minus(vectors: np.ndarray, whole: np.ndarray) -> np.ndarray:
    """The exact difference; very large numbers leave the 64-bit range and become Python's own."""
    if max(int(vectors.max(initial=0)), -int(vectors.min(initial=0)), *map(abs, whole.tolist()), 0) < 2**61:
        return vectors - whole
    return vectors.astype(object) - whole.astype(object)


def _matrix(column: pa.ListArray, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def whole_vectors(vectors: DataFrame) -> tuple[DataFrame, int]:
    """``vec_id`` and ``x``, the embedding in whole numbers; also the number of dimensions.

    Rows whose embedding is null or holds a null or non-finite entry are left out.  A shorter
    embedding counts as filled up with zeros.
    """
    finite = F.forall("embedding", lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    usable = vectors.where(finite)
    width = usable.agg(F.max(F.size("embedding"))).first()[0] or 0
    whole = F.transform("embedding", lambda c: F.floor(c.cast("double") * SCALE))
    filled = F.concat(whole, F.array_repeat(F.lit(0).cast("long"), F.lit(width) - F.size("embedding")))
    return usable.select(F.col("vec_id").cast("long").alias("vec_id"), filled.alias("x")), width


def _exact_sums(rows: DataFrame, *key: str) -> dict[tuple[int, ...], int]:
    """Totals by key of numbers that the tasks left in two parts."""
    parts = rows.groupBy(*key).agg(*(F.sum(F.col(c).cast("decimal(38,0)")).alias(c) for c in ("high", "low")))
    return {tuple(r[k] for k in key): int(r["high"]) * _HALF + int(r["low"]) for r in parts.collect()}


def _parts(totals: list[int]) -> list[pa.Array]:
    high, low = zip(*(divmod(total, _HALF) for total in totals))
    return [pa.array(high, pa.decimal128(38, 0)), pa.array(low, pa.int64())]


def sums_by_dimension(fit: DataFrame, width: int) -> list[int]:
    """The exact sum of every dimension of ``x``."""
    def add(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(width, object)
        for batch in batches:
            x = _matrix(batch.column("x"), width)
            # The upper and lower halves of 64-bit numbers can be added up without overflow.
            totals += (x >> 32).sum(0).astype(object) * 2**32 + (x & 0xFFFFFFFF).sum(0).astype(object)
        yield pa.RecordBatch.from_arrays([pa.array(range(width), pa.int32()), *_parts(totals.tolist())],
                                         ["i", "high", "low"])

    found = _exact_sums(fit.select("x").mapInArrow(add, "i int, high decimal(38,0), low long"), "i")
    return [found[i,] for i in range(width)]


def squares_of_pair_sums(fit: DataFrame, width: int, whole: np.ndarray) -> dict[tuple[int, int], int]:
    """For dimensions ``i <= j``: the exact sum of ``(y_i + y_j)**2``, where ``y`` is ``x - whole``."""
    def add(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = [np.zeros(width - i, object) for i in range(width)]
        for batch in batches:
            for first in range(0, batch.num_rows, BLOCK_ROWS):
                y = _minus(_matrix(batch.column("x").slice(first, BLOCK_ROWS), width), whole)
                if len(y) * (2 * int(np.abs(y).max()))**2 >= 2**63:
                    y = y.astype(object)
                for i, total in enumerate(totals):
                    pair = y[:, i:] + y[:, i:i + 1]
                    total += (pair * pair).sum(0).astype(object)
        for i, total in enumerate(totals):
            yield pa.RecordBatch.from_arrays(
                [pa.array([i] * len(total), pa.int32()), pa.array(range(i, width), pa.int32()),
                 *_parts(total.tolist())], ["i", "j", "high", "low"])

    return _exact_sums(fit.select("x").mapInArrow(add, "i int, j int, high decimal(38,0), low long"), "i", "j")


def fit_whitening(fit: DataFrame, width: int, components: int = COMPONENTS) -> Whitening | None:
    """Principal components of the rows ``x`` of ``fit``, which is read three times.

    Only sums reach Spark's driver: one number for every pair of dimensions.  Values are centred at
    the whole number below their mean; the rest, less than one unit, is taken off exactly at the
    end.  Without rows or dimensions there is nothing to fit.
    """
    count = fit.count()
    if not count or not width:
        return None
    start = Whitening(count, sums_by_dimension(fit, width), np.zeros((0, 0)), np.zeros(0), np.zeros((0, 0)))
    whole, rest = start.centre()
    squares = squares_of_pair_sums(fit, width, whole)
    # count**2 times the variance of y_i + y_j, whose values add up to rest_i + rest_j.
    spread = {(i, j): count * total - int(rest[i] + rest[j])**2 for (i, j), total in squares.items()}
    covariance = np.zeros((width, width))
    for (i, j), both in spread.items():
        # The sum of a dimension with itself has four times its variance.
        covariance[i, j] = covariance[j, i] = (4 * both - spread[i, i] - spread[j, j]) / (8 * count**2)
    variances, directions = np.linalg.eigh(covariance)
    variances, directions = variances[::-1][:components], directions[:, ::-1][:, :components]
    variances = np.where(variances > variances[0] * width * np.finfo(float).eps, variances, 0.0)
    return start._replace(covariance=covariance, variances=variances, directions=directions)


def identity_error(fit: DataFrame, width: int, whitening: Whitening) -> float | None:
    """How far the covariance of the whitened ``fit`` rows is from the identity at most.

    Measured on the rows themselves.  Components without variance don't count; without any other
    there is no error to state.
    """
    used = np.flatnonzero(whitening.variances > 0)

    def add(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(used) + 1, len(used)))
        for batch in batches:
            y = whitening.apply(_matrix(batch.column("x"), width))[:, used]
            total += np.vstack([y.T @ y, y.sum(0)])
        i, j = np.indices(total.shape)
        yield pa.RecordBatch.from_arrays([pa.array(i.ravel(), pa.int32()), pa.array(j.ravel(), pa.int32()),
                                          pa.array(total.ravel())], ["i", "j", "total"])

    if not len(used):
        return None
    found = np.zeros((len(used) + 1, len(used)))
    for i, j, total in fit.select("x").mapInArrow(add, "i int, j int, total double").groupBy("i", "j").sum("total").collect():
        found[i, j] = total / whitening.count
    covariance = found[:-1] - np.outer(found[-1], found[-1])
    return float(np.abs(covariance - np.eye(len(used))).max())


def whiten(vectors: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """The leading whitened components of every embedding, one row for each component.

    ``vectors`` has ``vec_id`` and ``embedding``; other columns are ignored.  Entries become whole
    numbers ``x = floor(256 * entry)``, and every distinct ``x`` counts once for the fit, however
    many rows repeat it.  Rows whose embedding is null or holds a null or non-finite entry are left
    out; an empty table gives no rows.

    Returns ``vec_id``, ``component`` from 1, ``n`` (distinct vectors), ``deviation`` (squared distance
    from the mean times ``n`` squared, exact; null beyond 38 digits), ``whitened``, ``explained`` (the
    component's share of the variance) and ``identity_error``.  A component in whose direction the
    vectors don't differ has a null ``whitened``.
    """
    rows, width = whole_vectors(vectors)
    # Equal vectors meet in a partial aggregation first, so a very frequent one isn't shuffled whole.
    fit = saved(rows.select("x").distinct())
    whitening = fit_whitening(fit, width, components)
    schema = ("vec_id long, component int, n long, deviation decimal(38,0), whitened double, "
              "explained double, identity_error double")
    if whitening is None:
        return vectors.sparkSession.createDataFrame([], schema)
    trace = float(np.trace(whitening.covariance))
    explained = whitening.variances / trace if trace > 0 else np.full(len(whitening.variances), np.nan)
    error, shown = identity_error(fit, width, whitening), len(whitening.variances)

    def place(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _matrix(batch.column("x"), width)
            far = [d if d < 10**38 else None for d in whitening.deviations(x)]
            row, total = np.repeat(np.arange(len(x)), shown), len(x) * shown
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id").take(pa.array(row)), pa.array(np.tile(np.arange(1, shown + 1, dtype=np.int32), len(x))),
                 pa.array(np.full(total, whitening.count)), pa.array(far, pa.decimal128(38, 0)).take(pa.array(row)),
                 pa.array(whitening.apply(x).ravel(), from_pandas=True),
                 pa.array(np.tile(explained, len(x)), from_pandas=True), pa.array([error] * total, pa.float64())],
                ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return rows.mapInArrow(place, schema)


def whitened_embeddings_job(spark: SparkSession, source: str) -> DataFrame:
    """Four whitened components of every stored embedding; a deviation beyond 64 bits is null."""
    return (whiten(read_table(spark, source, "embeddings"))
            .withColumn("deviation", F.col("deviation").try_cast("long")))
