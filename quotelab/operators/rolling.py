"""Rolling statistics within each (stock_id, time_id) series.

A series is the clean quotes of one instrument in one bucket, ordered by
`seconds_in_bucket` and then by tie-break columns (normally `seq`). The frame
of a row is the row and up to `n - 1` preceding rows of its series: `n`
observations, not `n` seconds. Gaps are never filled.

Two implementations are offered:

* The single-column operators (`rolling_spread`, `rolling_volatility`, ...)
  are the plain Spark window: one shuffle on the series key, one sort, and
  Catalyst merges all windows that share the spec into one `Window` node.
  A series is then sorted by one task.

* `rolling_features` cuts every series into chunks of `chunk_seconds` seconds
  and windows each chunk by itself, so a busy series is spread over tasks.
  Only the first rows of a chunk have a frame that reaches into earlier ones.
  They are computed again from the first and last rows of all chunks of the
  series, a few rows per chunk. Results are those of the plain window.
  Where all series are known to be short, leaving them whole saves that work.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotelab.functions import quote_columns as qc

SERIES = ("stock_id", "time_id")
DEFAULT_FRAME = 6
CHUNK_SECONDS = 120

ROLLING_COLUMNS = (
    "spread",
    "mid_price",
    "avg_spread_rolling",
    "avg_mid_price_rolling",
    "prev_mid_price",
    "price_change",
    "volatility",
)
STATS = ("avg_spread_rolling", "avg_mid_price_rolling", "prev_mid_price", "volatility")


def _tiebreak(df: DataFrame, tiebreak: Sequence[str]) -> list[str]:
    return [c for c in tiebreak if c in df.columns]


def series_window(df: DataFrame, tiebreak: Sequence[str] = ("seq",)) -> Window:
    """The series order: partition by (stock_id, time_id), order by second
    then the tie-break columns present in `df`."""
    return Window.partitionBy(*SERIES).orderBy("seconds_in_bucket", *_tiebreak(df, tiebreak))


def _frame(df: DataFrame, n: int, tiebreak: Sequence[str]) -> Window:
    return series_window(df, tiebreak).rowsBetween(-(n - 1), 0)


def rolling_spread(df: DataFrame, n: int = DEFAULT_FRAME, tiebreak: Sequence[str] = ("seq",),
                   name: str = "avg_spread_rolling") -> DataFrame:
    """Moving mean of the level-1 spread over the last `n` observations."""
    return df.withColumn(name, F.avg(qc.spread()).over(_frame(df, n, tiebreak)))


def rolling_mid_price(df: DataFrame, n: int = DEFAULT_FRAME, tiebreak: Sequence[str] = ("seq",),
                      name: str = "avg_mid_price_rolling") -> DataFrame:
    """Moving mean of the mid price over the last `n` observations."""
    return df.withColumn(name, F.avg(qc.mid_price()).over(_frame(df, n, tiebreak)))


def prev_mid_price(df: DataFrame, tiebreak: Sequence[str] = ("seq",),
                   name: str = "prev_mid_price") -> DataFrame:
    """Mid price of the preceding row of the series; NULL on its first row."""
    return df.withColumn(name, F.lag(qc.mid_price(), 1).over(series_window(df, tiebreak)))


def price_change(df: DataFrame, tiebreak: Sequence[str] = ("seq",),
                 name: str = "price_change") -> DataFrame:
    """Signed change of the mid price from the preceding row (not a return)."""
    prev = F.lag(qc.mid_price(), 1).over(series_window(df, tiebreak))
    return df.withColumn(name, qc.mid_price() - prev)


def rolling_volatility(df: DataFrame, n: int = DEFAULT_FRAME, tiebreak: Sequence[str] = ("seq",),
                       name: str = "volatility") -> DataFrame:
    """Sample standard deviation of mid-price levels over the last `n`
    observations; NULL while the frame holds a single value."""
    return df.withColumn(name, F.stddev_samp(qc.mid_price()).over(_frame(df, n, tiebreak)))


def _stats(frame: Window, lag_window: Window) -> list[Column]:
    return [
        F.avg("spread").over(frame).alias("avg_spread_rolling"),
        F.avg("mid_price").over(frame).alias("avg_mid_price_rolling"),
        F.lag("mid_price", 1).over(lag_window).alias("prev_mid_price"),
        F.stddev_samp("mid_price").over(frame).alias("volatility"),
    ]


def _with_change(rolled: DataFrame, keys: Sequence[str]) -> DataFrame:
    """All result columns, with the price change from the previous mid price."""
    return rolled.withColumn("price_change", F.col("mid_price") - F.col("prev_mid_price")).select(
        *keys, *ROLLING_COLUMNS
    )


def rolling_features(
    clean: DataFrame,
    n: int = DEFAULT_FRAME,
    tiebreak: Sequence[str] = ("seq",),
    chunk_seconds: int | None = CHUNK_SECONDS,
    apart: Sequence[str] = (),
) -> DataFrame:
    """One row per clean quote: spread, mid price, rolling spread and mid
    means, previous mid, price change and rolling volatility over the last
    `n` observations of its series.

    Copies of a quote are observations like any other. Quotes that tie in all
    ordering columns are taken by spread, then mid price. Quotes that differ in
    the columns `apart` form series of their own; these columns are returned too.
    Without `chunk_seconds`, series stay whole, each in one task.
    """
    if n < 1:
        raise ValueError("frame size must be at least 1")
    tb = [c for c in _tiebreak(clean, tiebreak) if c not in SERIES]
    series = [*SERIES, *apart]
    keys = [*tb[:1], *SERIES, "seconds_in_bucket", *tb[1:], *apart]
    quotes = clean.select(
        *keys,
        qc.spread().alias("spread"),
        qc.mid_price().alias("mid_price"),
    )
    order = ["seconds_in_bucket", *tb, "spread", "mid_price"]
    if chunk_seconds is None:
        # Buckets first: there are more of them than instruments, so the sort
        # mostly decides by its first column.
        whole = Window.partitionBy(*reversed(series)).orderBy(*order)
        return _with_change(quotes.select("*", *_stats(whole.rowsBetween(-(n - 1), 0), whole)), keys)
    quotes = quotes.withColumn("_chunk", F.floor(F.col("seconds_in_bucket") / chunk_seconds))
    # Rows at the start of a chunk that look back past it: `lag` needs one
    # earlier row even where the frame needs none.
    edge = max(n - 1, 1)
    within = Window.partitionBy(*series, "_chunk").orderBy(*order)
    local = quotes.select(
        "*",
        *_stats(within.rowsBetween(-(n - 1), 0), within),
        F.row_number().over(within).alias("_i"),
        F.lead(F.lit(True), edge).over(within).isNull().alias("_last"),
    )
    columns = [*keys, "spread", "mid_price", *STATS]
    across = Window.partitionBy(*series).orderBy("_chunk", "_i")
    edges = local.filter((F.col("_i") <= edge) | F.col("_last")).select(
        *keys, "spread", "mid_price", "_i", *_stats(across.rowsBetween(-(n - 1), 0), across)
    )
    rolled = local.filter(F.col("_i") > edge).select(*columns).union(
        edges.filter(F.col("_i") <= edge).select(*columns)
    )
    return _with_change(rolled, keys)
