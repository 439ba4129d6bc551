"""Forecast table row counts."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starforge.functions.dates import date_range
from starforge.plans.quality.monitoring import TABLE

MIN_TRAINING_DAYS = 14
# Lag, in observations, used for the initial slope estimate.
SLOPE_SPAN = 7
# A row count is an outlier if its absolute residual exceeds this multiple of the median one.
OUTLIER_FACTOR = 5


def fit_growth_trends(row_counts: DataFrame, origin: date) -> DataFrame:
    """Fit a linear trend per table, returning its ``level`` at ``origin`` and daily ``slope``.

    An initial median-based fit, which is robust to spikes, identifies outliers. The final trend
    is a least squares fit on the inliers. Expects one row per table per day.
    """
    window = Window.partitionBy(TABLE)
    day, size = F.col("day"), F.col("size")
    size_delta, day_delta = (
        c - F.lag(c, SLOPE_SPAN).over(window.orderBy(day)) for c in (size, day)
    )
    detrended = size - F.col("rough_slope") * day
    inlier = F.when(F.col("error") <= OUTLIER_FACTOR * F.col("typical_error"), size)
    return (
        row_counts.withColumn("day", F.datediff("log_date", F.lit(origin)))
        .withColumn("size", F.col("row_count").cast("double"))
        .withColumn("local_slope", size_delta / day_delta)
        .withColumn("rough_slope", F.zeroifnull(F.median("local_slope").over(window)))
        .withColumn("error", F.abs(detrended - F.median(detrended).over(window)))
        .withColumn("typical_error", F.median("error").over(window))
        .groupBy(TABLE)
        .agg(
            F.count("*").cast("int").alias("training_days"),
            F.coalesce(F.regr_intercept(inlier, day), F.avg(inlier)).alias("level"),
            F.zeroifnull(F.regr_slope(inlier, day)).alias("slope"),
        )
    )


def forecast_row_counts(
    row_counts: DataFrame, start_date: date, days: int = 7
) -> DataFrame:
    """Return forecast and actual row counts from ``start_date`` for tables with enough history."""
    horizon = date_range(
        F.lit(start_date), F.lit(start_date + timedelta(days=days - 1))
    )
    is_past = F.col("log_date") < start_date
    actuals = row_counts.filter(~is_past).select(
        TABLE,
        F.col("log_date").alias("forecast_date"),
        F.col("row_count").alias("actual_rows"),
    )
    forecast = F.greatest(F.col("level") + F.col("slope") * F.col("ahead"), F.lit(0.0))
    return (
        fit_growth_trends(row_counts.filter(is_past), start_date)
        .filter(F.col("training_days") >= MIN_TRAINING_DAYS)
        .select("*", F.posexplode(horizon).alias("ahead", "forecast_date"))
        .join(actuals, [TABLE, "forecast_date"], "left")
        .withColumn("forecast_rows", forecast)
        .select(TABLE, "forecast_date", "training_days", "actual_rows", "forecast_rows")
    )
