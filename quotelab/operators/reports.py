"""Text reports built and written by Spark.

A report is a DataFrame of sort keys and a `line` of text. Numbers are
rounded half up to a fixed number of decimals before formatting, and NULL
metrics print as the word NULL, so every line has the same shape.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fixed(x: Column | str, decimals: int = 6) -> Column:
    """`x` rounded half up to exactly `decimals` decimals, or NULL as text."""
    c = F.col(x) if isinstance(x, str) else x
    text = F.format_string(f"%.{decimals}f", F.round(c.cast("double"), decimals))
    return F.when(c.isNull(), F.lit("NULL")).otherwise(text)


def as_text(x: Column | str) -> Column:
    """Any value as text, NULL as the word NULL."""
    c = F.col(x) if isinstance(x, str) else x
    return F.coalesce(c.cast("string"), F.lit("NULL"))


def report_lines(df: DataFrame, fields: Sequence[tuple[str, Column]], keys: Sequence[str],
                 sep: str = " | ", prefix: str = "- ") -> DataFrame:
    """Render each row as `prefix label=value | label=value ...`, keeping the
    sort `keys`. `fields` pairs a label with a text column (see `fixed`)."""
    parts = [F.concat(F.lit(f"{label}="), value) for label, value in fields]
    return df.select(*keys, F.concat(F.lit(prefix), F.concat_ws(sep, *parts)).alias("line"))


def volatility_lines(ranked: DataFrame) -> DataFrame:
    """Lines of the volatility ranking, one per ranked instrument."""
    return report_lines(
        ranked,
        [
            ("stock_id", as_text("stock_id")),
            ("mean_spread", fixed("mean_spread")),
            ("mean_volatility", fixed("mean_volatility")),
            ("mean_price_change", fixed("mean_price_change")),
        ],
        keys=["rank", "stock_id"],
    )


def regime_lines(profile: DataFrame) -> DataFrame:
    """Lines of the cluster profile, one per cluster."""
    return report_lines(
        profile,
        [
            ("cluster", as_text("cluster")),
            ("regime", as_text("regime")),
            ("sessions", as_text("nb_sessions")),
            ("spread", fixed("avg_spread")),
            ("volatility", fixed("avg_volatility")),
            ("price_change", fixed("avg_price_change")),
        ],
        keys=["cluster"],
    )


def write_report(lines: DataFrame, path: str, keys: Sequence[str]) -> None:
    """Write `line`s ordered by `keys` as a text report, replacing the last one.

    All lines go to one task, which sorts them, so the one file reads back in
    order.
    Reports are summaries: a few lines per instrument, bucket or cluster.
    Write errors propagate.
    """
    lines.repartition(1).sortWithinPartitions(*keys).select("line").write.mode("overwrite").text(path)


def read_report(spark, path: str) -> DataFrame:
    """Read a written report back as its lines."""
    return spark.read.text(path).withColumnRenamed("value", "line")
