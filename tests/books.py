"""Small hand-made books used across the tests.

BOOK rows are invented for the tests: fifteen snapshots of three instruments
covering a series start, a gap in seconds, zero depth, a NULL price, a row
that cleaning removes, a crossed quote, two rows in the same second, a
one-row instrument and a NULL size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

BOOK_DDL = (
    "seq bigint, stock_id int, time_id int, seconds_in_bucket int, bid_price1 double, "
    "ask_price1 double, bid_price2 double, ask_price2 double, bid_size1 bigint, ask_size1 bigint"
)

BOOK_ROWS = [
    (1, 0, 5, 0, 99.0, 101.0, 98.0, 102.0, 10, 30),
    (2, 0, 5, 1, 100.0, 102.0, 99.0, 103.0, 20, 20),
    (3, 0, 5, 5, 100.0, 104.0, 99.0, 105.0, 30, 10),
    (4, 0, 5, 6, 102.0, 104.0, 101.0, 105.0, 0, 0),
    (5, 0, 5, 59, 101.0, 107.0, 100.0, None, 25, 25),
    (6, 0, 5, 60, 104.0, 106.0, 103.0, 107.0, 10, 0),
    (7, 0, 5, 300, 108.0, 112.0, 107.0, 113.0, 500, 500),
    (8, 0, 11, 0, 49.0, 51.0, 48.0, 52.0, 10, 10),
    (9, 0, 11, 1, 0.0, 52.0, 0.0, 53.0, 5, 15),
    (10, 0, 11, 2, 51.0, 53.0, 50.0, 54.0, 15, 15),
    (11, 0, 16, 0, 21.0, 20.0, 19.0, 22.0, 30, 30),
    (12, 1, 5, 0, 9.0, 11.0, 8.0, 12.0, 20, 10),
    (13, 1, 5, 0, 13.0, 15.0, 12.0, 16.0, 10, 20),
    (14, 1, 5, 3, 11.0, 13.0, 10.0, 14.0, 20, 20),
    (15, 2, 31, 7, 4.0, 6.0, 3.0, 7.0, None, 10),
]

# Expected rolling values per seq after cleaning (frame of six rows):
# spread, mid_price, avg_spread_rolling, avg_mid_price_rolling, price_change, volatility.
ROLLING_EXPECTED = {
    1: (2, 100, 2, 100, None, None),
    2: (2, 101, 2, 100.5, 1, 0.707107),
    3: (4, 102, 2.666667, 101, 1, 1),
    4: (2, 103, 2.5, 101.5, 1, 1.290994),
    5: (6, 104, 3.2, 102, 1, 1.581139),
    6: (2, 105, 3, 102.5, 1, 1.870829),
    7: (4, 110, 3.333333, 104.166667, 5, 3.188521),
    8: (2, 50, 2, 50, None, None),
    10: (2, 52, 2, 51, 2, 1.414214),
    11: (-1, 20.5, -1, 20.5, None, None),
    12: (2, 10, 2, 10, None, None),
    13: (2, 14, 2, 12, 4, 2.828427),
    14: (2, 12, 2, 12, -2, 2),
    15: (2, 5, 2, 5, None, None),
}


def book(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(BOOK_ROWS, BOOK_DDL)


def session_table(spark: SparkSession) -> DataFrame:
    """Nine invented bucket feature rows in three well separated groups."""
    centres = {0: (0.0002, 0.0001, 0.00005), 1: (0.0008, 0.0004, 0.00025), 2: (0.0020, 0.0012, 0.00070)}
    rows = []
    t = 1
    for g in (0, 1, 2):
        for eps in (-0.00001, 0.0, 0.00001):
            s, v, p = centres[g]
            rows.append((t, s + eps, v + eps, p + eps))
            t += 1
    return spark.createDataFrame(
        rows, "time_id bigint, mean_spread double, mean_volatility double, mean_price_change double"
    )
