"""Structured Streaming over the book feed.

The feed is a folder (or file) of Parquet snapshots read with `readStream`
and a schema fixed up front. Every query runs with a checkpoint location, so
progress is recorded durably and a stopped query resumes where it left off.

Ingestion appends to a Parquet table through the file sink, whose commit log
admits each micro-batch once. All other results are kept in merged tables (see
`quotelab.streaming.merged`), where a batch that runs again replaces its own
earlier output:

* Aggregates keep partial results (sums, counts, distinct keys, sketches), which
  are merged as batches come in.
* Rolling features are computed again for the series that a batch touched, from
  all their quotes so far. The new rows of a series replace its old ones, so a
  late quote revises its own series, and only the final values remain.
* Regimes are assigned again to the buckets whose features changed.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quotelab.functions import quote_columns as qc
from quotelab.operators import profile as P
from quotelab.operators import regimes as R
from quotelab.operators import rolling
from quotelab.operators import summary as S
from quotelab.operators.quotes import clean_quotes, seconds_range
from quotelab.operators.sampling import smallest_draws
from quotelab.sources.book import check_columns, conform_book
from quotelab.streaming.merged import MergedTable, added_up, newest

BATCH = "batch_id"

#: How much of the feed one micro-batch takes, in bytes of its files. A batch
#: takes whole files, at least one. Small files share a batch, because each batch
#: has a fixed cost and reads the earlier quotes of its series again.
BATCH_BYTES = 4 << 30


def source_schema(spark: SparkSession, source: str) -> T.StructType:
    """The feed's stored schema, checked for the required book columns before
    any stream starts (a source lacking one is rejected, naming it)."""
    schema = spark.read.parquet(source).schema
    check_columns(schema)
    return schema


def _located(spark: SparkSession, path: str):
    """A path and its file system, as Hadoop objects."""
    found = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return found, found.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def exists(spark: SparkSession, path: str) -> bool:
    found, fs = _located(spark, path)
    return fs.exists(found)


def _split_file(spark: SparkSession, source: str) -> tuple[str, str | None]:
    """(folder, file name) when `source` names one file, else (source, None).
    The file-stream source watches folders, so one file is watched through
    its folder with a name filter."""
    path, fs = _located(spark, source)
    if fs.exists(path) and fs.getFileStatus(path).isFile():
        return path.getParent().toString(), path.getName()
    return source, None


def book_stream(spark: SparkSession, source: str, max_bytes_per_trigger: int | None = None) -> DataFrame:
    """The feed as a streaming book: fixed, checked schema, widened types. A batch
    takes files of up to `max_bytes_per_trigger` (default `BATCH_BYTES`) together."""
    schema = source_schema(spark, source)
    folder, name = _split_file(spark, source)
    reader = spark.readStream.schema(schema).option("maxBytesPerTrigger", max_bytes_per_trigger or BATCH_BYTES)
    if name is not None:
        reader = reader.option("pathGlobFilter", name)
    return conform_book(reader.parquet(folder))


@dataclass
class StreamPaths:
    """Folders of one live query: its checkpoint and its output tables."""

    root: str

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/_checkpoint"

    def table(self, name: str) -> str:
        return f"{self.root}/{name}"


def _run(writer, paths: StreamPaths, available_now: bool) -> None:
    writer = writer.option("checkpointLocation", paths.checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    query = writer.start()
    if available_now:
        query.awaitTermination()
        if query.exception() is not None:
            raise query.exception()


def ingest(spark: SparkSession, source: str, paths: StreamPaths, available_now: bool = True) -> DataFrame:
    """Append every delivered row of the feed exactly once to the table
    `paths.table("book")` and return the table's content."""
    stream = book_stream(spark, source)
    target = paths.table("book")
    _run(stream.writeStream.format("parquet").option("path", target).outputMode("append"), paths, available_now)
    return spark.read.schema(stream.schema).parquet(target)


def run_batches(
    spark: SparkSession,
    stream: DataFrame,
    paths: StreamPaths,
    keep: Callable[[DataFrame, int], None],
    available_now: bool = True,
) -> int:
    """Call `keep(batch, batch_id)` for each micro-batch, and return how many
    there have been since the query first started."""
    done = paths.table("batches")

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        keep(batch, batch_id)
        # Two folders take turns, so one is whole whenever the other is written.
        count = spark.range(batch_id + 1, batch_id + 2, numPartitions=1)
        count.write.mode("overwrite").parquet(f"{done}/turn={batch_id % 2}")

    _run(stream.writeStream.foreachBatch(write_batch), paths, available_now)
    if not exists(spark, done):
        return 0
    return spark.read.schema("id long, turn int").parquet(done).agg(F.max("id")).first()[0] or 0


@dataclass(frozen=True)
class Partial:
    """A result that is made from parts: `of` gives that of one batch, and
    `merge` turns those of several batches into one with the same columns."""

    of: Callable[[DataFrame], DataFrame]
    merge: Callable[[DataFrame], DataFrame]


def run_partials(
    spark: SparkSession,
    source: str,
    paths: StreamPaths,
    partials: dict[str, Partial],
    available_now: bool = True,
) -> dict[str, DataFrame]:
    """Maintain partial results from the feed and return them merged."""
    stream = book_stream(spark, source)
    nothing = spark.createDataFrame([], stream.schema)
    tables = {
        name: MergedTable(spark, paths.table(name), p.of(nothing).schema, p.merge) for name, p in partials.items()
    }

    def keep(batch: DataFrame, batch_id: int) -> None:
        for name, table in tables.items():
            table.add(partials[name].of(batch), batch_id)

    batches = run_batches(spark, stream, paths, keep, available_now)
    return {name: table.read(batches) for name, table in tables.items()}


# -- live aggregates ---------------------------------------------------------


def _kpi_partial(lo: int, hi: int) -> Callable[[DataFrame], DataFrame]:
    def fn(batch: DataFrame) -> DataFrame:
        sel = seconds_range(batch, lo, hi)
        spread = qc.spread()
        return sel.agg(
            F.count(F.lit(1)).alias("n"),
            F.sum(spread).alias("s_spread"), F.count(spread).alias("n_spread"),
            F.sum("bid_price1").alias("s_bid"), F.count("bid_price1").alias("n_bid"),
            F.sum("ask_price1").alias("s_ask"), F.count("ask_price1").alias("n_ask"),
        )
    return fn


def _mean(s: str, n: str) -> Column:
    return F.try_divide(F.sum(s), F.sum(n))


def range_kpis(spark: SparkSession, source: str, paths: StreamPaths, lo: int = 0, hi: int = 59) -> DataFrame:
    """Live quote KPIs of seconds [lo, hi]: row count and mean spread, bid and ask."""
    p = run_partials(spark, source, paths, {"kpis": Partial(_kpi_partial(lo, hi), added_up())})["kpis"]
    return p.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("n_rows"),
        _mean("s_spread", "n_spread").alias("avg_spread"),
        _mean("s_bid", "n_bid").alias("avg_bid_price"),
        _mean("s_ask", "n_ask").alias("avg_ask_price"),
    )


def updates_per_second(spark: SparkSession, source: str, paths: StreamPaths) -> DataFrame:
    """Running count of updates per offset in the bucket."""
    counts = Partial(P.updates_per_second, added_up("seconds_in_bucket"))
    return run_partials(spark, source, paths, {"seconds": counts})["seconds"].orderBy("seconds_in_bucket")


def null_profile(spark: SparkSession, source: str, paths: StreamPaths) -> DataFrame:
    """Running NULL count per column of the feed."""
    by = ("position", "column_name", "data_type")
    p = run_partials(spark, source, paths, {"nulls": Partial(P.null_profile, added_up(*by))})["nulls"]
    zero = P.null_profile(spark.createDataFrame([], book_stream(spark, source).schema))
    return added_up(*by)(p.unionByName(zero)).orderBy("position")


def _overview_partial(batch: DataFrame) -> DataFrame:
    s1, s2 = qc.spread(), qc.spread_lvl2()
    return batch.agg(
        F.sum(s1).alias("s1"), F.count(s1).alias("n1"), F.sum(s2).alias("s2"), F.count(s2).alias("n2")
    )


def _keys_partial(batch: DataFrame) -> DataFrame:
    return batch.select("stock_id", "time_id").distinct()


def market_overview(spark: SparkSession, source: str, paths: StreamPaths) -> DataFrame:
    """Running mean spreads and exact distinct instruments and buckets. The
    distinct (instrument, bucket) keys are kept, and counted when read."""
    partials = {
        "spreads": Partial(_overview_partial, added_up()),
        "keys": Partial(_keys_partial, DataFrame.distinct),
    }
    p = run_partials(spark, source, paths, partials)
    spreads = p["spreads"].agg(_mean("s1", "n1").alias("avg_spread1"), _mean("s2", "n2").alias("avg_spread2"))
    keys = p["keys"].agg(
        F.countDistinct("stock_id").alias("unique_stocks"), F.countDistinct("time_id").alias("unique_times")
    )
    return spreads.select(
        "avg_spread1", "avg_spread2",
        keys.select(F.struct("unique_stocks", "unique_times")).scalar().alias("_k"),
    ).select("avg_spread1", "avg_spread2", "_k.unique_stocks", "_k.unique_times")


#: Size of the quantile sketch: ranks are off by less than 0.2 percent of all rows.
SKETCH_SIZE = 2000
#: Steps of the quantiles from which whiskers and outliers are found.
WHISKER_STEPS = 500


def _depth_partial(lo: int, hi: int) -> Callable[[DataFrame], DataFrame]:
    def fn(batch: DataFrame) -> DataFrame:
        depth = seconds_range(batch, lo, hi).select(qc.liquidity().alias("v")).where("v IS NOT NULL")
        return depth.agg(F.count("v").alias("n"), F.kll_sketch_agg_bigint("v", F.lit(SKETCH_SIZE)).alias("sketch"))
    return fn


def _merged_sketches(parts: DataFrame) -> DataFrame:
    return parts.agg(
        F.coalesce(F.sum("n"), F.lit(0)).alias("n"),
        F.kll_merge_agg_bigint("sketch", F.lit(SKETCH_SIZE)).alias("sketch"),
    )


def liquidity_box(spark: SparkSession, source: str, paths: StreamPaths, lo: int = 0, hi: int = 59) -> DataFrame:
    """Live box statistics of level-1 depth in seconds [lo, hi]: exact `n`, and
    quartiles, whiskers and outliers from a quantile sketch. Each value is one
    of the feed's, with a rank within one percent of all rows."""
    p = run_partials(spark, source, paths, {"depth": Partial(_depth_partial(lo, hi), _merged_sketches)})["depth"]
    steps = F.array(*[F.lit(i / WHISKER_STEPS) for i in range(WHISKER_STEPS + 1)])
    known = p.select("n", F.when(F.col("n") > 0, F.col("sketch")).alias("sketch")).select(
        "*", F.kll_sketch_get_quantile_bigint("sketch", steps).alias("q")
    )
    quartiles = [F.get("q", F.lit(WHISKER_STEPS * i // 4)).cast("double").alias(c) for i, c in ((1, "q1"), (2, "median"), (3, "q3"))]
    reach = 1.5 * (F.col("q3") - F.col("q1"))
    fenced = known.select("*", *quartiles).select("*", (F.col("q1") - reach).alias("low"), (F.col("q3") + reach).alias("high"))
    inside = F.filter("q", lambda v: v.between(F.col("low"), F.col("high")))
    return fenced.select(
        "n", "q1", "median", "q3",
        F.array_min(inside).cast("double").alias("whisker_lo"),
        F.array_max(inside).cast("double").alias("whisker_hi"),
        F.coalesce(F.round(F.col("n") * (1 - F.size(inside) / F.size("q"))), F.lit(0)).cast("bigint").alias("n_outliers"),
    )


def sample_fixed_size(spark: SparkSession, source: str, paths: StreamPaths, n: int = 50_000, seed: int = 42) -> DataFrame:
    """Live uniform sample of `n` rows, or all if fewer: the rows that the batch
    sample draws from everything received so far."""
    draw = Partial(lambda rows: smallest_draws(rows, n, seed), lambda rows: smallest_draws(rows, n, seed))
    return run_partials(spark, source, paths, {"sample": draw})["sample"]


# -- live rolling features ---------------------------------------------------

#: What the rolling windows need of a quote.
QUOTE_COLUMNS = ("seq", "stock_id", "time_id", "seconds_in_bucket", "bid_price1", "ask_price1")

#: Series of up to so many quotes are rolled whole. If a batch touches a longer
#: one, its series are cut into chunks, which takes longer but spreads them.
WHOLE_SERIES = 100_000


def _largest(counts: DataFrame) -> int:
    """The greatest `n`, 0 without rows."""
    return counts.agg(F.max("n")).first()[0] or 0


def _series_sums(frame: DataFrame) -> DataFrame:
    """Per series: sums and counts of the three metrics, which combine exactly
    into per-instrument or per-bucket means."""

    def parts(x, name):
        return [F.sum(x).alias(f"s_{name}"), F.count(x).alias(f"n_{name}")]

    return frame.groupBy("stock_id", "time_id").agg(
        *parts(F.col("avg_spread_rolling"), "spread"),
        *parts(F.col("volatility"), "vol"),
        *parts(F.abs(F.col("price_change")), "pc"),
    )


def _combine(sums: DataFrame, by: Sequence[str]) -> DataFrame:
    return sums.groupBy(*by).agg(
        _mean("s_spread", "n_spread").alias("mean_spread"),
        _mean("s_vol", "n_vol").alias("mean_volatility"),
        _mean("s_pc", "n_pc").alias("mean_price_change"),
    )


def run_series(
    spark: SparkSession,
    source: str,
    paths: StreamPaths,
    result: Callable[[DataFrame], DataFrame],
    then: Callable[[MergedTable, DataFrame, int], None] | None = None,
    available_now: bool = True,
) -> tuple[DataFrame, int]:
    """Maintain `result` of the rolling features, whose rows belong to a series
    (stock_id, time_id), and return it with the number of batches.

    A batch rolls its own series only, and reads their earlier quotes from the
    parts of the table that hold their buckets. `then(table, touched, batch_id)`
    runs after each batch with the result table and the series that the batch
    touched.
    """
    stream = book_stream(spark, source)
    # Done on the stream, so that each use of a batch reads these columns only.
    stream = clean_quotes(stream).select([c for c in QUOTE_COLUMNS if c in stream.columns])
    nothing = spark.createDataFrame([], stream.schema)
    quotes = MergedTable(spark, paths.table("quotes"), nothing.schema, by=["time_id"])
    schema = T.StructType([*result(rolling.rolling_features(nothing)).schema.fields, T.StructField(BATCH, T.LongType())])
    results = MergedTable(spark, paths.table("results"), schema, newest("stock_id", "time_id"))

    def keep(batch: DataFrame, batch_id: int) -> None:
        quotes.add(batch, batch_id)
        # As a table of its own, the list of series has a known size. If it is
        # small, the planner sends it to all tasks and skips the other parts.
        touched = batch.groupBy(*rolling.SERIES).agg(F.count("*").alias("n")).withColumn(BATCH, F.lit(batch_id).cast("bigint"))
        touched.write.mode("overwrite").parquet(paths.table("touched"))
        touched = spark.read.schema(touched.schema).parquet(paths.table("touched")).where(F.col(BATCH) == batch_id)
        keys = touched.select(*rolling.SERIES)
        earlier = quotes.matching(batch_id, keys)
        counts = earlier.groupBy(*rolling.SERIES).agg(F.count("*").alias("n"))
        short = _largest(touched) + _largest(counts) <= WHOLE_SERIES
        received = batch.unionByName(earlier)
        found = result(rolling.rolling_features(received, chunk_seconds=None if short else rolling.CHUNK_SECONDS))
        results.add(found.withColumn(BATCH, F.lit(batch_id).cast("bigint")), batch_id)
        if then is not None:
            then(results, touched, batch_id)

    batches = run_batches(spark, stream, paths, keep, available_now)
    return results.read(batches).drop(BATCH), batches


def rolling_features(spark: SparkSession, source: str, paths: StreamPaths) -> DataFrame:
    """Rolling features per clean row, as maintained from the feed."""
    return run_series(spark, source, paths, lambda rolled: rolled)[0]


def session_features(spark: SparkSession, source: str, paths: StreamPaths) -> DataFrame:
    """Bucket regime features, as maintained from the feed."""
    return _combine(run_series(spark, source, paths, _series_sums)[0], ["time_id"])


def top_volatile_stocks(spark: SparkSession, source: str, paths: StreamPaths, k: int = 10) -> DataFrame:
    """Top-k instruments by mean rolling volatility, as maintained from the feed."""
    summary = _combine(run_series(spark, source, paths, _series_sums)[0], ["stock_id"])
    return S.top_volatile_stocks(summary, k).select(
        F.col("rank").cast("int"), "stock_id", "mean_spread", "mean_volatility", "mean_price_change"
    )


def regime_assignments(
    spark: SparkSession, source: str, paths: StreamPaths, centers: Sequence[Sequence[float]]
) -> DataFrame:
    """Features and regime of each complete bucket, as maintained from the feed.

    Buckets whose features a batch changed are labelled again with the nearest
    of the given centres. One that is no longer complete has no row.
    """
    schema = ", ".join(["time_id bigint", *(f"{c} double" for c in R.FEATURES), "cluster int", "regime string", f"{BATCH} bigint"])
    schema = T.StructType.fromDDL(schema)
    regimes = MergedTable(spark, paths.table("regimes"), schema, newest("time_id"))

    def assign(sums: MergedTable, touched: DataFrame, batch_id: int) -> None:
        own = sums.parts(batch_id + 1).join(touched.select("time_id"), "time_id", "left_semi")
        features = _combine(sums.merge(own), ["time_id"])
        before = regimes.read(batch_id).select("time_id", *(F.col(c).alias(f"_{c}") for c in R.FEATURES), F.lit(True).alias("_known"))
        same = F.col("_known").isNotNull()
        for c in R.FEATURES:
            same = same & F.col(c).eqNullSafe(F.col(f"_{c}"))
        changed = features.join(before, "time_id", "left").where(~same)
        regimes.add(R.label_regimes(changed, centers).withColumn(BATCH, F.lit(batch_id).cast("bigint")), batch_id)

    batches = run_series(spark, source, paths, _series_sums, assign)[1]
    return S.complete_sessions(regimes.read(batches)).drop(BATCH)
