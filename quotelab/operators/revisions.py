"""How much late snapshots change the features of a bucket."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelab.operators.rolling import rolling_features


def feature_revisions(clean: DataFrame, sessions: DataFrame) -> DataFrame:
    """Per bucket of `sessions` with clean quotes: `late_rows`, received after
    the bucket ended, and the three features as `known` at its end and `final`.

    Known features are those of a book without the late rows, so frames and
    previous prices step over them. They are NULL where every row was late.
    Both states go through the rolling windows together, as series of their own,
    so the book is read and shuffled once.
    """
    ends = sessions.select("time_id", "ends_at")
    late = F.coalesce(F.col("received_at") > F.col("ends_at"), F.lit(False))
    states = F.when(late, F.array(F.lit("final"))).otherwise(F.array(F.lit("final"), F.lit("known")))
    rolled = rolling_features(clean.join(ends, "time_id").withColumn("state", F.explode(states)), apart=["state"])

    def of(state: str, value) -> F.Column:
        return F.when(F.col("state") == state, value)

    def features(state: str) -> list[F.Column]:
        return [
            F.avg(of(state, F.col("avg_spread_rolling"))).alias(f"{state}_spread"),
            F.avg(of(state, F.col("volatility"))).alias(f"{state}_volatility"),
            F.avg(of(state, F.abs("price_change"))).alias(f"{state}_price_change"),
        ]

    late_rows = F.count(of("final", F.lit(1))) - F.count(of("known", F.lit(1)))
    return rolled.groupBy("time_id").agg(late_rows.alias("late_rows"), *features("known"), *features("final"))
