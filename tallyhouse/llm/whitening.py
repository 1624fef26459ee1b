"""Whitening embeddings with a covariance found by polarisation.

Entries are fixed-point numbers, so all sums are exact and do not depend on how rows
are dealt to tasks. The squares of centred values are summed for every dimension and for
the sum of every two dimensions: twice a covariance is the variance of the sum less the
variances of both. The matrix of dimensions by dimensions is all that reaches the driver.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.batches import map_text

#: Fixed-point steps per unit, and what is added so that usual entries are positive.
SCALE, SHIFT = 1024, 100_000
#: Greater entries do not fit the fixed-point sums; no usual embedding has any.
GREATEST = 2.0**30
#: Rows whose exact sums of squares are taken at once.
ROWS = 4096


@dataclass(frozen=True)
class Whitening:
    """How to whiten vectors: rows and sums of the fit list, and its components."""

    n: int
    #: Sum of each dimension over the fit list.
    sums: tuple[int, ...]
    #: One unit eigenvector in each column, by falling eigenvalue.
    vectors: np.ndarray
    values: np.ndarray
    #: Share of the total variance that each component explains.
    explained: tuple[float | None, ...]

    @property
    def middle(self) -> np.ndarray:
        """The whole number nearest to each dimension's mean."""
        return np.array([(2 * s + self.n) // (2 * self.n) for s in self.sums], np.int64)

    @property
    def rest(self) -> np.ndarray:
        """What the sums exceed n times the middle by; n / 2 at most."""
        return np.array([s - self.n * int(m) for s, m in zip(self.sums, self.middle)], np.int64)


def fixed_point(column: pa.Array, dims: int | None = None) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Usable vectors of a list column as whole numbers: for each length, row numbers and matrix.

    Vectors that are missing or empty, or hold a missing, non-finite or oversized entry are left out.
    """
    lengths = pc.fill_null(pc.list_value_length(column), 0).to_numpy(zero_copy_only=False)
    values = pc.fill_null(column.flatten().cast(pa.float64()), float("nan")).to_numpy(zero_copy_only=False)
    first = np.cumsum(lengths) - lengths
    bad = ~(np.abs(values) <= GREATEST)
    usable = lengths > 0
    usable[np.repeat(np.arange(len(lengths)), lengths)[bad]] = False
    for n in np.unique(lengths[usable]) if dims is None else [dims]:
        rows = np.flatnonzero(usable & (lengths == n))
        for i in range(0, len(rows), ROWS):
            part = rows[i : i + ROWS]
            yield part, np.floor(values[first[part, None] + np.arange(n)] * SCALE).astype(np.int64) + SHIFT


def exact(values: np.ndarray, greatest: int) -> np.ndarray:
    """``values``, as Python's unbounded integers if results up to ``greatest`` exceed 64 bits."""
    return values if greatest < 2**63 else values.astype(object)


def dimension_sums(vectors: DataFrame, column: str) -> tuple[int, list[int]]:
    """Number of usable vectors and the sum of each dimension.

    The usual length counts: the most frequent one, the least of several.
    """

    def start():
        def apply(batch):
            found = [(m.shape[1], i, len(m), Decimal(int(s))) for _, m in fixed_point(batch.column(0)) for i, s in enumerate(m.sum(0))]
            return dict(zip(("dims", "i", "n", "total"), zip(*found))) if found else {c: [] for c in ("dims", "i", "n", "total")}

        return apply

    rows = map_text(vectors.select(column), start, "dims int, i int, n long, total decimal(38,0)", column=None)
    sums = rows.groupBy("dims", "i").agg(F.sum("n").alias("n"), F.sum("total").alias("total"))
    usual = sums.groupBy("dims").agg(F.max("n").alias("n"), F.collect_list(F.struct("i", "total")).alias("sums"))
    usual = usual.orderBy(F.desc("n"), "dims").first()
    return (usual["n"], [int(t) for _, t in sorted(usual["sums"])]) if usual else (0, [])


def covariance(vectors: DataFrame, column: str, n: int, sums: list[int]) -> list[list[Fraction]]:
    """Exact covariance of the usable vectors, divisor ``n``, by polarisation."""
    dims = len(sums)
    frame = Whitening(n, tuple(sums), np.empty(0), np.empty(0), ())
    middle, rest = frame.middle, [int(r) for r in frame.rest]
    upper = [(i, j) for i in range(dims) for j in range(i, dims)]

    def start():
        def apply(batch):
            total = {}
            for _, matrix in fixed_point(batch.column(0), dims):
                y = matrix - middle
                y = exact(y, 4 * int(np.abs(y).max(initial=0)) ** 2 * len(y))
                for i in range(dims):
                    both = y[:, i:] + y[:, i : i + 1]
                    both[:, 0] = y[:, i]
                    total[i] = total.get(i, 0) + (both * both).sum(0).astype(object)
            found = [Decimal(int(s)) for i in total for s in total[i]]
            return {"i": [i for i in total for _ in total[i]], "j": [j for i in total for j in range(i, dims)], "squares": found}

        return apply

    rows = map_text(vectors.select(column), start, "i int, j int, squares decimal(38,0)", column=None)
    squares = {(r["i"], r["j"]): int(r["s"]) for r in rows.groupBy("i", "j").agg(F.sum("squares").alias("s")).collect()}
    # Squares about the middle become squares about the mean: less n times the squared distance of both.
    variance = {}
    for i, j in upper:
        off = rest[i] if i == j else rest[i] + rest[j]
        variance[i, j] = Fraction(squares[i, j], n) - Fraction(off * off, n * n)
    out = [[Fraction(0)] * dims for _ in range(dims)]
    for i, j in upper:
        both = variance[i, i] if i == j else (variance[i, j] - variance[i, i] - variance[j, j]) / 2
        out[i][j] = out[j][i] = both
    return out


def fit(vectors: DataFrame, column: str = "embedding") -> Whitening | None:
    """Components of all usable vectors; None if there is no usable vector."""
    n, sums = dimension_sums(vectors, column)
    if not n:
        return None
    matrix = covariance(vectors, column, n, sums)
    values, found = np.linalg.eigh(np.array([[float(x) for x in row] for row in matrix]))
    values, found = values[::-1], found[:, ::-1]
    trace = float(sum(matrix[i][i] for i in range(len(sums))))
    # Below this, an eigenvalue is a rounding error of zero.
    values = np.where(values > 1e-12 * trace, values, 0.0)
    return Whitening(n, tuple(sums), found, values, tuple(float(v) / trace if trace else None for v in values))


def whiten(vectors: DataFrame, model: Whitening | None, components: int = 8, column: str = "embedding", key: str = "vec_id") -> DataFrame:
    """Whitened coordinates of each usable vector: the key, deviation and whitened.

    ``whitened`` holds one number per component, NULL for a component without variance.
    ``deviation`` is the exact sum over dimensions of (n * x - S)^2, where S is a dimension's
    sum: n^2 times the squared distance from the mean, NULL if that has over 38 digits.
    """
    schema = f"{key} long, deviation decimal(38,0), whitened array<double>"
    if model is None:
        return vectors.sparkSession.createDataFrame([], schema)
    dims, n, middle, rest = len(model.sums), model.n, model.middle, model.rest
    with np.errstate(divide="ignore"):
        scale = np.where(model.values > 0, 1 / np.sqrt(model.values), np.nan)[:components]
    project = np.nan_to_num(model.vectors[:, :components] * scale)
    missing = np.isnan(scale)

    def start():
        def apply(batch):
            rows, far, white = [], [], []
            for found, matrix in fixed_point(batch.column(1), dims):
                y = matrix - middle
                t = exact(y, n * (int(np.abs(y).max(initial=0)) + 1)) * n - rest
                # Sums of long squares, as three sums that fit 64 bits.
                high, low = t >> 24, t & (2**24 - 1)
                high = exact(high, dims * max(int(np.abs(high).max(initial=0)), 2**24) ** 2)
                squares = zip((high * high).sum(1), (high * low).sum(1), (low * low).sum(1))
                sums = [(int(a) << 48) + (int(b) << 25) + int(c) for a, b, c in squares]
                far += [Decimal(s) if s < 10**38 else None for s in sums]
                white.append((y - rest / n) @ project)
                rows.append(found)
            if not rows:
                return {key: [], "deviation": [], "whitened": []}
            flat = np.concatenate(white)
            entries = pa.array(flat.reshape(-1), mask=np.tile(missing, len(flat)))
            whole = pa.FixedSizeListArray.from_arrays(entries, flat.shape[1]).cast(pa.list_(pa.float64()))
            return {key: batch.column(0).take(pa.array(np.concatenate(rows))), "deviation": far, "whitened": whole}

        return apply

    return map_text(vectors.select(F.col(key).cast("long").alias(key), column), start, schema, column=None)


def identity_error(whitened: DataFrame) -> float | None:
    """Largest absolute entry of the whitened vectors' covariance minus the identity.

    Components without variance are left out; None if there are no others.
    """

    def start():
        def apply(batch):
            column = batch.column(0)
            if not len(column):
                return {"i": [], "j": [], "n": [], "total": [], "product": []}
            white = pc.fill_null(column.flatten(), float("nan")).to_numpy(zero_copy_only=False).reshape(len(column), -1)
            i, j = (x.reshape(-1) for x in np.indices((white.shape[1],) * 2))
            return {"i": i, "j": j, "n": np.full(len(i), len(white)), "total": white.sum(0)[i], "product": (white.T @ white).reshape(-1)}

        return apply

    rows = map_text(whitened.select("whitened"), start, "i int, j int, n long, total double, product double", column=None)
    sums = {(r["i"], r["j"]): r for r in rows.groupBy("i", "j").agg(*[F.sum(c).alias(c) for c in ("n", "total", "product")]).collect()}
    errors = [
        abs(r["product"] / r["n"] - r["total"] * sums[j, i]["total"] / r["n"] ** 2 - (i == j)) for (i, j), r in sums.items()
    ]
    return max((e for e in errors if e == e), default=None)
