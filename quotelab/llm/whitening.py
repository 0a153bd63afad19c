"""Whitening of embeddings: uncorrelated components of variance one.

Entries become whole numbers first, so that every sum is exact and the result
doesn't depend on how the vectors are dealt over tasks. The covariance of two
dimensions comes from variances alone: the variance of their sum, less both
variances, is twice their covariance. So one pass adds up squares, of each
dimension and of the sum of each two. Its eigenvectors are the components.

A vector is left out if it is null or empty, if an entry is null, NaN or
infinite, or if most vectors have another length (of equally frequent lengths
the greatest counts). Entries beyond a million million count as that number.
Components without variance are left out: copies of one vector have none, and
then no row has whitened values. Repeated rows count each time.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: An entry c becomes floor(SCALE * c) + OFFSET.
SCALE = 1024
OFFSET = 100_000
GREATEST_ENTRY = 1e12
COMPONENTS = 8
#: Variance of a component, as a share of the greatest one, that is more than rounding.
LEAST_VARIANCE = 1e-12


def usable(vector: Column | str) -> Column:
    """Whether a vector has entries and all of them are finite numbers."""
    vector = F.col(vector) if isinstance(vector, str) else vector
    finite = F.forall(vector, lambda c: c.isNotNull() & (F.abs(c) < float("inf")))
    return F.coalesce((F.size(vector) > 0) & finite, F.lit(False))


def whole_numbers(vector: Column | str) -> Column:
    """The entries of a usable vector as whole numbers."""

    def whole(c: Column) -> Column:
        c = F.greatest(F.least(c.cast("double"), F.lit(GREATEST_ENTRY)), F.lit(-GREATEST_ENTRY))
        return F.floor(c * SCALE) + F.lit(OFFSET).cast("long")

    return F.transform(vector, whole)


def _rows(vectors: pa.Array, width: int) -> np.ndarray:
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def _exact(values: np.ndarray, factor: int) -> np.ndarray:
    """`values`, as Python's integers where sums of so many products with a
    number up to `factor` could leave 64 bits."""
    greatest = int(abs(values).max(initial=0)) * factor * values.size
    return values if greatest < 2**62 else values.astype(object)


def _squares(width: int):
    """Sums of squares of each dimension i and of i + j for each j > i."""

    def of_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(width * (width + 1) // 2, object)
        for batch in batches:
            y = _rows(batch.column(0), width)
            y = _exact(y, 4 * int(abs(y).max(initial=0)))
            sums = []
            for i in range(width):
                both = y[:, i:] + y[:, i : i + 1]
                both[:, 0] = y[:, i]
                sums.append((both * both).sum(0))
            total = total + np.concatenate(sums).astype(object)
        yield pa.RecordBatch.from_arrays(
            [pa.array(range(len(total)), pa.int32()), pa.array(map(Decimal, total), pa.decimal128(38, 0))],
            ["place", "total"],
        )

    return of_task


@dataclass(frozen=True)
class Whitening:
    """Means and components of `n` vectors.

    The mean of a dimension is `middle` + `rest` / n, in whole numbers.
    `components` has one column for each component, by falling `variances`;
    `explained` is the share of each in the whole variance.
    """

    n: int
    middle: list[int]
    rest: list[int]
    components: np.ndarray
    variances: np.ndarray
    explained: list[float]

    def fits(self, vector: Column | str) -> Column:
        """Whether a vector is one of those that can be whitened."""
        return usable(vector) & (F.size(vector) == len(self.middle))

    def centred(self, vector: Column | str) -> Column:
        """Whole numbers of a vector less `middle`."""
        middle = F.lit(self.middle).cast("array<long>")
        return F.zip_with(whole_numbers(vector), middle, lambda x, m: x - m)

    def whiten(self, vector: Column | str) -> Column:
        """Struct of the whitened values of a vector that fits, one for each
        component, and `deviation`: the exact sum over all dimensions of
        (n * x - sum of x) squared."""
        n, width = self.n, len(self.middle)
        rest = np.array(self.rest, object)
        turned = self.components / np.sqrt(self.variances)

        @F.arrow_udf("struct<deviation: decimal(38,0), whitened: array<double>>")
        def whitened(vectors: pa.Array) -> pa.Array:
            y = _rows(vectors, width)
            values = (y - (rest / n).astype(float)) @ turned
            squares = (_exact(y, int(abs(y).max(initial=0))) ** 2).sum(1).astype(object)
            mixed = (_exact(y, n) * _exact(rest.astype(np.int64), 1)).sum(1).astype(object)
            deviations = n * n * squares - 2 * n * mixed + int((rest * rest).sum())
            places = np.arange(0, values.size + 1, max(1, values.shape[1]), dtype=np.int32)
            if not values.shape[1]:
                places = np.zeros(len(y) + 1, np.int32)
            return pa.StructArray.from_arrays(
                [
                    pa.array(map(Decimal, deviations), pa.decimal128(38, 0)),
                    pa.ListArray.from_arrays(places, pa.array(values.ravel())),
                ],
                ["deviation", "whitened"],
            )

        return whitened(self.centred(vector))

    def identity_error(self, vectors: DataFrame, vector_col: str = "embedding") -> float | None:
        """How far the covariance of the whitened vectors is from the identity,
        in its worst entry; null without components."""
        values = vectors.where(self.fits(vector_col)).select(self.whiten(vector_col)["whitened"].alias("w"))
        at = range(len(self.variances))
        errors = [F.abs(F.covar_pop(F.col("w")[i], F.col("w")[j]) - int(i == j)) for i in at for j in at if i <= j]
        return values.agg(F.array_max(F.array(*errors))).first()[0] if errors else None


def fit(vectors: DataFrame, vector_col: str = "embedding", components: int = COMPONENTS) -> Whitening:
    """Learn the whitening of a table of vectors, with at most so many components."""
    points = vectors.where(usable(vector_col)).select(whole_numbers(vector_col).alias("x"))
    sums = (
        points.select(F.size("x").alias("width"), F.posexplode("x").alias("place", "x"))
        .groupBy("width", "place")
        .agg(F.count("*").alias("n"), F.sum(F.col("x").cast("decimal(20,0)")).alias("total"))
        .groupBy("width")
        .agg(F.max("n").alias("n"), F.sort_array(F.collect_list(F.struct("place", "total"))).alias("totals"))
        .orderBy(F.desc("n"), F.desc("width"))
        .first()
    )
    if sums is None:
        return Whitening(0, [], [], np.zeros((0, 0)), np.zeros(0), [])
    n, width = sums["n"], sums["width"]
    middle, rest = zip(*(divmod(int(total), n) for _, total in sums["totals"]))
    means = Whitening(n, list(middle), list(rest), np.zeros((width, 0)), np.zeros(0), [])
    centred = vectors.where(means.fits(vector_col)).select(means.centred(vector_col).alias("y"))
    squares = (
        centred.mapInArrow(_squares(width), "place int, total decimal(38,0)")
        .groupBy("place")
        .agg(F.sum("total").alias("total"))
        .orderBy("place")
        .collect()
    )
    # n squared times the variance of each dimension and of each sum of two.
    first, second = np.triu_indices(width)
    sums_of = [rest[i] + rest[j] if i != j else rest[i] for i, j in zip(first, second)]
    spread = [n * int(row["total"]) - s * s for row, s in zip(squares, sums_of)]
    own = {i: v for i, j, v in zip(first, second, spread) if i == j}
    covariance = np.zeros((width, width))
    for i, j, v in zip(first, second, spread):
        covariance[i, j] = covariance[j, i] = v / n**2 if i == j else (v - own[i] - own[j]) / (2 * n**2)
    variances, axes = np.linalg.eigh(covariance)
    order = np.argsort(-variances, kind="stable")[:components]
    order = order[variances[order] > max(0.0, LEAST_VARIANCE * variances[-1])]
    axes = axes[:, order]
    axes = axes * np.where(axes[abs(axes).argmax(0), range(len(order))] < 0, -1.0, 1.0)
    whole = sum(own.values()) / n**2
    return Whitening(n, list(middle), list(rest), axes, variances[order], [float(v / whole) for v in variances[order]])
