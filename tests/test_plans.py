"""Shape of the physical plans of the volatility pipeline."""

from __future__ import annotations

import contextlib
import io

from quotelab.operators import summary as S
from quotelab.operators.quotes import clean_quotes, seconds_range
from quotelab.operators.rolling import rolling_features
from quotelab.sources.book import read_book


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_volatility_plan(spark, sf001):
    book = read_book(spark, f"{sf001}/book_snapshots.parquet")
    summary = S.stock_summary(rolling_features(clean_quotes(book)))
    summary.collect()
    plan = _plan(summary)
    assert "GreaterThan(bid_price1,0.0)" in plan and "IsNotNull(stock_id)" in plan
    read_schema = [line for line in plan.splitlines() if line.startswith("ReadSchema")][0]
    for unused in ("received_at", "quote_condition", "bid_size2", "ask_price2"):
        assert unused not in read_schema
    assert "EvalPython" not in plan and "PythonUDF" not in plan
    # One scan; the book moves once, then the edges of chunks, then the means.
    tree = plan.split("Initial Plan")[0]
    assert tree.count("Scan parquet") == 1 and tree.count("ReusedExchange") == 1
    assert tree.count(" Exchange (") == 3


def test_range_filter_reaches_scan(spark, sf001):
    book = read_book(spark, f"{sf001}/book_snapshots.parquet")
    plan = _plan(seconds_range(book, 0, 59).select("bid_price1"))
    assert "GreaterThanOrEqual(seconds_in_bucket,0)" in plan
    assert "LessThanOrEqual(seconds_in_bucket,59)" in plan
