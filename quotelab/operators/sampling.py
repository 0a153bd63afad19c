"""Reproducible sampling and previews.

Samples are decided by a hash of each row's content and a seed rather than
by a random stream, so the same input gives the same sample however it is
ordered, partitioned or recomputed after an executor loss. Identical copies
are kept or dropped together.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelab.functions.quote_columns import content_hash_unit

_DRAW = "__draw"


def _draw(df: DataFrame, seed: int, key: Sequence[str] | None) -> DataFrame:
    cols = list(key) if key else df.columns
    return df.withColumn(_DRAW, content_hash_unit(cols, seed))


def sample_fraction(
    df: DataFrame, fraction: float = 0.01, seed: int = 42, key: Sequence[str] | None = None
) -> DataFrame:
    """Bernoulli sample: each row is kept with probability `fraction`, decided
    by the hash of its content (or of `key` columns) and `seed`.

    A pure filter: no shuffle, and it runs inside the scan's stage.
    """
    if not 0.0 <= fraction <= 1.0:
        raise ValueError("fraction must lie in [0, 1]")
    return _draw(df, seed, key).filter(F.col(_DRAW) < F.lit(fraction)).drop(_DRAW)


def sample_n(
    df: DataFrame, n: int = 50_000, seed: int = 42, key: Sequence[str] | None = None
) -> DataFrame:
    """Exactly `min(n, rows)` rows drawn uniformly without replacement.

    Every row gets a content-hash draw in [0, 1); the sample is the `n`
    smallest draws. Instead of sorting the whole table, a map-only filter
    first keeps the rows whose draw lies below a bound chosen so that well
    over `n` rows pass (checked with a count, and widened if short); only
    those few rows are ranked. Ties between identical copies are harmless.
    """
    if n < 0:
        raise ValueError("n must be non-negative")
    drawn = _draw(df, seed, key)
    total = df.count()
    if total <= n:
        return df
    margin = 10.0 * math.sqrt(n) + 100.0
    bound = min(1.0, (n + margin) / total)
    while True:
        candidates = drawn.filter(F.col(_DRAW) < F.lit(bound))
        if bound >= 1.0 or candidates.count() >= n:
            break
        bound = min(1.0, bound * 2.0)
    return smallest_draws(candidates.drop(_DRAW), n, seed, key)


def smallest_draws(
    df: DataFrame, n: int, seed: int = 42, key: Sequence[str] | None = None
) -> DataFrame:
    """The `n` rows with the smallest draws: the sample of `sample_n`, from rows
    that are few already. Samples of parts of a table merge into that of the
    whole by drawing from their union."""
    return _draw(df, seed, key).orderBy(_DRAW, *df.columns).limit(n).drop(_DRAW)


def head_rows(df: DataFrame, n: int = 5, order_by: Sequence[str] | None = None) -> DataFrame:
    """Any `n` rows (a preview, not a random sample); the first `n` in the
    given order when `order_by` is set."""
    if order_by:
        df = df.orderBy(*order_by)
    return df.limit(n)
