"""Cases of the market operators that the given tables may lack."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from quotelab.operators import market as M
from quotelab.operators.quotes import clean_quotes
from tests import books


@pytest.mark.parametrize("chunk_seconds", [1, 7, 1000])
def test_next_row_of_each_series(spark, chunk_seconds):
    quotes = clean_quotes(books.book(spark))
    quotes = quotes.union(quotes.where("seq IN (3, 8, 13)"))  # delivered again
    rows = quotes.select("seq", "stock_id", "time_id", "seconds_in_bucket").collect()
    expected = []
    for key in {(r.stock_id, r.time_id) for r in rows}:
        own = sorted((r.seconds_in_bucket, r.seq) for r in rows if (r.stock_id, r.time_id) == key)
        expected += [(seq, after and after[1]) for (_, seq), after in zip(own, [*own[1:], None])]
    found = M.with_next(quotes, ["seq"], chunk_seconds).select("seq", "next.seq").collect()
    assert sorted(map(tuple, found), key=str) == sorted(expected, key=str)


def test_betas_of_instruments_that_move_together(spark):
    steps = [0.0, 1.0, 3.0, 2.0, 5.0]
    own = {1: 1.0, 2: 2.0, 3: 0.0}  # instrument 3 never moves
    rows = [(5, 10 * t, stock, 100 + factor * v) for stock, factor in own.items() for t, v in enumerate(steps)]
    rows.append((6, 0, 4, 100.0))  # a single price: no move
    prices = spark.createDataFrame(rows, "time_id long, seconds_in_bucket int, stock_id long, mid_price double")
    found = {r.stock_id: tuple(r)[1:] for r in M.market_betas(prices).collect()}
    assert found == {1: (4, pytest.approx(1), pytest.approx(1)), 2: (4, pytest.approx(2), pytest.approx(1)), 3: (4, 0, None)}


def test_a_price_is_carried_to_the_end_of_its_bucket(spark):
    quotes = clean_quotes(books.book(spark)).where("stock_id = 0 AND time_id = 5")
    found = {r.seconds_in_bucket: (r.mid_price, r.quote_age) for r in M.aligned_mid_prices(quotes).collect()}
    assert len(found) == 60
    assert found[0] == (100.0, 0) and found[10] == (103.0, 4) and found[60] == (105.0, 0)
    assert found[290] == (105.0, 230) and found[590] == (110.0, 290)
    late = quotes.withColumn("seconds_in_bucket", F.lit(595))
    assert M.aligned_mid_prices(late).count() == 0
