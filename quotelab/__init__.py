"""Order-book analytics on PySpark.

Composable DataFrame functions for high-frequency order-book snapshots:
load and validate the book, derive spreads, depth and imbalance, compute
rolling statistics within each (instrument, bucket) series, rank instruments
by volatility, cluster buckets into market regimes with MLlib, and produce
dashboard tables, data-quality counts and text reports.

Every function takes and returns Spark DataFrames; the caller owns the
SparkSession. Nothing is collected to Spark's driver except K-Means centres,
a few scalar statistics and, in the live jobs, the list of buckets a
micro-batch touched.
"""

__version__ = "0.1.0"
