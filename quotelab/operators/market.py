"""How quotes last, foretell prices and move together across instruments.

All functions take clean quotes. A series is the quotes of one instrument in one
bucket, ordered by second and sequence number.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotelab.functions import quote_columns as qc
from quotelab.operators.rolling import CHUNK_SECONDS, SERIES

BUCKET_SECONDS = 600
STEP_SECONDS = 10
BANDS = 10

_ORDER = ("seconds_in_bucket", "seq")


def with_next(quotes: DataFrame, columns: Sequence[str], chunk_seconds: int = CHUNK_SECONDS) -> DataFrame:
    """Add `next`, a struct of `columns` from the next row of the series, NULL on
    its last row.

    Series are cut into chunks of `chunk_seconds`, so a busy one is spread over
    tasks. The last row of a chunk finds its successor among the first and last
    rows of all chunks.
    """
    within = Window.partitionBy(*SERIES, "_chunk").orderBy(*_ORDER)
    across = Window.partitionBy(*SERIES).orderBy(*_ORDER, F.desc("_first"))
    following = F.lead(F.struct(*columns))
    chunk = F.floor(F.col("seconds_in_bucket") / chunk_seconds).alias("_chunk")
    local = quotes.select("*", chunk).select(
        "*", following.over(within).alias("next"), (F.row_number().over(within) == 1).alias("_first")
    )
    edges = local.where(F.col("_first") | F.col("next").isNull())
    edges = edges.withColumn("_last", F.col("next").isNull()).withColumn("next", following.over(across))
    found = local.where("next IS NOT NULL").unionByName(edges.where("_last").drop("_last"))
    return found.select(*quotes.columns, "next")


def daily_liquidity(clean: DataFrame, sessions: DataFrame) -> DataFrame:
    """Per trading day and instrument: `quoted_seconds`, and the mean spread and
    depth, each quote weighted by the seconds until the next one.

    The last quote of a series has no weight, nor have quotes that are replaced
    within their second. Buckets missing from `sessions` are left out.
    """
    quotes = clean.select(*SERIES, *_ORDER, qc.spread().alias("spread"), qc.liquidity().alias("depth"))
    lasting = with_next(quotes, ["seconds_in_bucket"]).withColumn(
        "seconds", F.coalesce(F.col("next.seconds_in_bucket") - F.col("seconds_in_bucket"), F.lit(0)).cast("bigint")
    )
    weighs = F.col("seconds") > 0
    per_series = lasting.groupBy(*SERIES).agg(
        F.sum("seconds").alias("seconds"),
        F.sum(F.when(weighs, F.col("spread") * F.col("seconds"))).alias("spread"),
        F.sum(F.when(weighs, F.col("depth").cast("double") * F.col("seconds"))).alias("depth"),
        F.sum(F.when(F.col("depth").isNotNull(), F.col("seconds"))).alias("depth_seconds"),
    )
    return (
        per_series.join(sessions.select("time_id", "trade_date"), "time_id")
        .groupBy("trade_date", "stock_id")
        .agg(
            F.sum("seconds").alias("quoted_seconds"),
            F.try_divide(F.sum("spread"), F.sum("seconds")).alias("avg_spread"),
            F.try_divide(F.sum("depth"), F.sum("depth_seconds")).alias("avg_depth"),
        )
    )


def imbalance_signal(clean: DataFrame, bands: int = BANDS) -> DataFrame:
    """Per band of order imbalance, from asks dominating (0) to bids dominating:
    the number of quotes and the mean change to the next mid price.

    Copies of a quote count once. Quotes without depth, with unknown or negative
    sizes, or without a next quote are left out.
    """
    quotes = clean.select(*SERIES, *_ORDER, "bid_size1", "ask_size1", qc.mid_price().alias("mid_price"))
    # Copies are neighbours: only the last one has another quote next to it.
    found = with_next(quotes, ["seq", "mid_price"]).where(F.col("next.seq") != F.col("seq"))
    counts = (F.col("bid_size1") >= 0) & (F.col("ask_size1") >= 0) & (qc.liquidity() > 0)
    band = F.least(F.expr(f"{bands} * bid_size1 DIV (bid_size1 + ask_size1)"), F.lit(bands - 1)).cast("int")
    return (
        found.where(counts)
        .groupBy(band.alias("band"))
        .agg(F.count("*").alias("n_quotes"), F.avg(F.col("next.mid_price") - F.col("mid_price")).alias("avg_next_change"))
    )


def aligned_mid_prices(clean: DataFrame, step: int = STEP_SECONDS, bucket_seconds: int = BUCKET_SECONDS) -> DataFrame:
    """The mid price of each instrument every `step` seconds of a bucket, from
    its latest quote at that time, with the age of that quote.

    An instrument has no row before its first quote in a bucket. The quotes are
    first reduced to the last one of each step, before they are shuffled, so the
    prices to carry forward are few however busy an instrument is.
    """
    seen_at = (F.ceil(F.col("seconds_in_bucket") / step) * step).cast("int")
    latest = F.max(F.struct(*_ORDER, qc.mid_price().alias("mid_price")))
    steps = clean.groupBy("time_id", "stock_id", seen_at.alias("from")).agg(latest.alias("quote"))
    end = F.lead("from", 1, bucket_seconds).over(Window.partitionBy("time_id", "stock_id").orderBy("from"))
    carried = steps.where(F.col("from") < bucket_seconds).select(
        "time_id",
        "stock_id",
        F.col("quote.mid_price").alias("mid_price"),
        F.col("quote.seconds_in_bucket").alias("quoted_at"),
        F.sequence(F.col("from"), end - step, F.lit(step)).alias("times"),
    )
    return carried.withColumn("seconds_in_bucket", F.explode("times")).select(
        "time_id",
        "seconds_in_bucket",
        "stock_id",
        "mid_price",
        (F.col("seconds_in_bucket") - F.col("quoted_at")).alias("quote_age"),
    )


def _ratio(part: Column, whole: Column, *varying: str) -> Column:
    """A quotient, NULL where one of the columns has a single value."""
    varies = F.lit(True)
    for c in varying:
        varies = varies & (F.max(c) > F.min(c))
    return F.when(varies, F.try_divide(part, whole))


def market_betas(prices: DataFrame) -> DataFrame:
    """Per instrument: number of moves between neighbouring times of
    `aligned_mid_prices`, and their slope (`beta`) on and correlation with the
    market's moves, the means over all instruments at the same times."""
    order = Window.partitionBy("time_id", "stock_id").orderBy("seconds_in_bucket")
    move = F.col("mid_price") - F.lag("mid_price").over(order)
    moves = prices.select("time_id", "seconds_in_bucket", "stock_id", move.alias("move"))
    moves = moves.where(F.abs("move") < float("inf"))
    market = moves.groupBy("time_id", "seconds_in_bucket").agg(F.avg("move").alias("market"))
    together, spread = F.covar_pop("move", "market"), F.var_pop("market")
    return (
        moves.join(market, ["time_id", "seconds_in_bucket"])
        .groupBy("stock_id")
        .agg(
            F.count("*").alias("n_moves"),
            _ratio(together, spread, "market").alias("beta"),
            _ratio(together, F.sqrt(spread) * F.stddev_pop("move"), "market", "move").alias("correlation"),
        )
    )
