"""The forecast job: volatility of the second half of each bucket."""

from __future__ import annotations

from pyspark.ml.regression import LinearRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelab.operators.forecast import ACTUAL, PREDICTED, fit_forecast, forecast, split_features
from quotelab.operators.quotes import clean_quotes
from quotelab.operators.reports import as_text, fixed, report_lines, write_report
from quotelab.plans import common


def volatility_forecast_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Actual and predicted volatility of the second half of each bucket of the
    latest trading day, per instrument.

    The model is learned on all earlier days and saved; a text report gives its
    mean absolute error on the latest. A rerun replaces both. Raises ValueError
    if there is no earlier day to learn from.
    """
    base = common.out_dir(spark, "volatility_forecast", data_dir, out_dir)
    calendar = common.sessions(spark, data_dir).select("time_id", "trade_date").where("trade_date IS NOT NULL")
    # One row per series: small next to the book, and read several times.
    pairs = common.materialise(split_features(clean_quotes(common.book(spark, data_dir))).join(calendar, "time_id"))
    latest = pairs.agg(F.max("trade_date")).first()[0]
    is_latest = F.col("trade_date") == F.lit(latest).cast("date")
    earlier = pairs.where(~is_latest)
    if earlier.isEmpty():
        raise ValueError("no earlier trading day to learn the forecast from")
    fit_forecast(earlier).write().overwrite().save(f"{base}/model")

    model = LinearRegressionModel.load(f"{base}/model")
    found = forecast(model, pairs.where(is_latest)).select("stock_id", "time_id", ACTUAL, PREDICTED)
    error = found.agg(
        F.lit(latest).alias("day"), F.count("*").alias("forecasts"), F.avg(F.abs(F.col(ACTUAL) - F.col(PREDICTED))).alias("error")
    )
    fields = [("day", as_text("day")), ("forecasts", as_text("forecasts")), ("mean_absolute_error", fixed("error", 9))]
    write_report(report_lines(error, fields, ["day"]), f"{base}/report", ["day"])
    return found
