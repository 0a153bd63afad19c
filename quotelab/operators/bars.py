"""Price bars: the book condensed to one row per series and minute."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelab.functions import quote_columns as qc


def minute_bars(clean: DataFrame) -> DataFrame:
    """Open, high, low and close of the mid price, the mean spread and the
    number of updates per instrument, bucket and minute of a cleaned book.

    Rows count in the order of `seconds_in_bucket` and `seq`, wherever they
    stand in the feed. Minutes without quotes have no bar.
    """
    when = F.struct("seconds_in_bucket", "seq")
    minute = F.floor(F.col("seconds_in_bucket") / 60).cast("int").alias("minute")
    return clean.groupBy("stock_id", "time_id", minute).agg(
        F.min_by(qc.mid_price(), when).alias("open"),
        F.max(qc.mid_price()).alias("high"),
        F.min(qc.mid_price()).alias("low"),
        F.max_by(qc.mid_price(), when).alias("close"),
        F.avg(qc.spread()).alias("avg_spread"),
        F.count(F.lit(1)).alias("n_updates"),
    )
