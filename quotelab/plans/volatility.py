"""Volatility jobs: rolling features, instrument and bucket summaries, rankings.

All of them share one plan shape: read the book, clean it before any
window, compute the rolling features (see
`quotelab.operators.rolling`), then aggregate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelab.operators import summary as S
from quotelab.operators.quality import label_instruments
from quotelab.operators.quotes import clean_quotes
from quotelab.operators.reports import volatility_lines, write_report
from quotelab.operators.rolling import rolling_features
from quotelab.plans import common

# Per clean row, the six-observation rolling statistics of its series.
ROLLING_FEATURES_SQL = """
WITH c AS (
  SELECT seq, stock_id, time_id, seconds_in_bucket,
         ask_price1 - bid_price1 AS spread, (ask_price1 + bid_price1) / 2 AS mid_price
  FROM book_snapshots
  WHERE stock_id IS NOT NULL AND bid_price1 > 0 AND ask_price1 > 0
)
SELECT seq, stock_id, time_id, seconds_in_bucket, spread, mid_price,
       avg(spread) OVER w6 AS avg_spread_rolling,
       avg(mid_price) OVER w6 AS avg_mid_price_rolling,
       lag(mid_price) OVER w AS prev_mid_price,
       mid_price - lag(mid_price) OVER w AS price_change,
       stddev_samp(mid_price) OVER w6 AS volatility
FROM c
WINDOW w AS (PARTITION BY stock_id, time_id ORDER BY seconds_in_bucket, seq),
       w6 AS (PARTITION BY stock_id, time_id ORDER BY seconds_in_bucket, seq
              ROWS BETWEEN 5 PRECEDING AND CURRENT ROW)
"""

STOCK_SUMMARY_SQL = f"""
WITH r AS ({ROLLING_FEATURES_SQL})
SELECT stock_id, avg(avg_spread_rolling) AS mean_spread, avg(volatility) AS mean_volatility,
       avg(abs(price_change)) AS mean_price_change
FROM r GROUP BY stock_id
"""

SESSION_FEATURES_SQL = f"""
WITH r AS ({ROLLING_FEATURES_SQL})
SELECT time_id, avg(avg_spread_rolling) AS mean_spread, avg(volatility) AS mean_volatility,
       avg(abs(price_change)) AS mean_price_change
FROM r GROUP BY time_id
"""

COMPLETE_SESSION_FEATURES_SQL = f"""
WITH s AS ({SESSION_FEATURES_SQL})
SELECT * FROM s
WHERE time_id IS NOT NULL AND mean_spread IS NOT NULL AND mean_volatility IS NOT NULL
  AND mean_price_change IS NOT NULL AND NOT isnan(mean_spread) AND NOT isnan(mean_volatility)
  AND NOT isnan(mean_price_change)
"""

STOCK_SESSION_FEATURES_SQL = f"""
WITH r AS ({ROLLING_FEATURES_SQL})
SELECT stock_id, time_id, count(*) AS n_rows, avg(avg_spread_rolling) AS mean_spread,
       avg(volatility) AS mean_volatility, avg(abs(price_change)) AS mean_price_change
FROM r GROUP BY stock_id, time_id
"""

VOLATILITY_TOP_STOCKS_SQL = f"""
WITH s AS ({STOCK_SUMMARY_SQL})
SELECT CAST(row_number() OVER (ORDER BY mean_volatility DESC NULLS LAST, stock_id) AS INTEGER) AS rank,
       stock_id, mean_spread, mean_volatility, mean_price_change
FROM s ORDER BY rank LIMIT 10
"""

TOP_VOLATILE_STOCKS_BY_SESSION_SQL = f"""
WITH s AS ({STOCK_SESSION_FEATURES_SQL}),
ranked AS (
  SELECT time_id, CAST(row_number() OVER (PARTITION BY time_id
           ORDER BY mean_volatility DESC NULLS LAST, stock_id) AS INTEGER) AS rank,
         stock_id, mean_volatility
  FROM s
)
SELECT * FROM ranked WHERE rank <= 10
"""

NAMED_TOP_VOLATILE_STOCKS_SQL = f"""
WITH t AS ({VOLATILITY_TOP_STOCKS_SQL})
SELECT t.rank, t.stock_id, upper(regexp_replace(i.symbol, '^\\s+|\\s+$', '', 'g')) AS symbol,
       i.name, i.sector, t.mean_volatility
FROM t LEFT JOIN instruments i ON t.stock_id = i.stock_id
"""


def _frame(spark: SparkSession, data_dir: str) -> DataFrame:
    return rolling_features(clean_quotes(common.book(spark, data_dir)))


def rolling_features_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per clean snapshot, rolling spread and mid means, previous mid, price
    change and rolling volatility over the last six observations."""
    return rolling_features(clean_quotes(common.book(spark, data_dir)))


def stock_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean rolling spread, volatility and absolute price change per instrument."""
    return S.stock_summary(_frame(spark, data_dir))


def session_features_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three regime features per bucket, pooled over instruments."""
    return S.session_features(_frame(spark, data_dir))


def complete_session_features_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bucket features with every metric present: the clustering input."""
    return S.complete_sessions(S.session_features(_frame(spark, data_dir)))


def stock_session_features_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three features per (instrument, bucket) series."""
    return S.stock_session_features(_frame(spark, data_dir))


def top_volatile_stocks_by_session_job(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """In each bucket, the `k` most volatile instruments."""
    return S.top_volatile_stocks_by_session(S.stock_session_features(_frame(spark, data_dir)), k)


def volatility_ranking(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The `k` instruments with the highest mean rolling volatility, computed
    once and checkpointed."""
    ranked = S.top_volatile_stocks(S.stock_summary(_frame(spark, data_dir)), k)
    return common.materialise(
        ranked.select(F.col("rank").cast("int"), "stock_id", "mean_spread", "mean_volatility", "mean_price_change")
    )


def volatility_top_stocks_job(spark: SparkSession, data_dir: str, k: int = 10, out_dir: str | None = None) -> DataFrame:
    """The volatility job: rank instruments by mean rolling volatility, keep
    the top `k` and write the ranked text report (replacing the last one)."""
    ranked = volatility_ranking(spark, data_dir, k)
    write_report(volatility_lines(ranked), common.out_dir(spark, "volatility_report", data_dir, out_dir), ["rank"])
    return ranked


def volatility_report_lines_job(spark: SparkSession, data_dir: str, k: int = 10, out_dir: str | None = None) -> DataFrame:
    """The ranking rendered as report lines, written in rank order."""
    lines = common.materialise(volatility_lines(volatility_ranking(spark, data_dir, k)))
    write_report(lines, common.out_dir(spark, "volatility_report", data_dir, out_dir), ["rank"])
    return lines.select("rank", "stock_id", "line")


def named_top_volatile_stocks_job(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ranking labelled with ticker, name and sector."""
    ranked = volatility_ranking(spark, data_dir, k)
    return label_instruments(ranked, common.instruments(spark, data_dir)).select(
        "rank", "stock_id", "symbol", "name", "sector", "mean_volatility"
    )
