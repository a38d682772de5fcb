"""Forecast daily invoice counts per branch."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    date_add,
    explode,
    greatest,
    lit,
    regr_intercept,
    regr_slope,
    sequence,
    try_divide,
    weekday,
    when,
)

from feedloom.functions.numbers import null_to_zero
from feedloom.plans.shop import get_latest_invoices, filter_valid_sales
from feedloom.session import materialize
from feedloom.sources.feeds import Feeds


def _compute_demand_index(
    training_counts: DataFrame, first_day: date, last_day: date, horizon: int
) -> DataFrame:
    """Return each forecast day's chain-wide demand as a multiple of the daily training mean.

    The index is day-of-week seasonality times a linear trend. Both are estimated across all
    branches, because a small branch has too few invoices for a reliable estimate of its own.
    """
    n_training_days = (last_day - first_day).days + 1
    calendar = training_counts.sparkSession.range(
        n_training_days + horizon, numPartitions=1
    ).select("id", date_add(lit(first_day), col("id").cast("int")).alias("sale_date"))
    daily_totals = training_counts.groupBy("sale_date").agg(
        F.sum("count").alias("count")
    )
    # These windows stay small because their input has only one row per calendar day.
    global_window = Window.partitionBy()
    weekday_window = Window.partitionBy(weekday("sale_date"))
    observed = when(col("id") < n_training_days, null_to_zero("count"))
    deseasonalized = try_divide("observed", "usual")
    intercept = regr_intercept(deseasonalized, "id").over(global_window)
    slope = regr_slope(deseasonalized, "id").over(global_window)
    trend = coalesce(intercept + slope * col("id"), lit(1))
    demand_index = try_divide(col("usual") * trend, avg("observed").over(global_window))
    return (
        calendar.join(daily_totals, "sale_date", "left")
        .withColumn("observed", observed)
        .withColumn("usual", avg("observed").over(weekday_window))
        .withColumn("index", greatest(coalesce(demand_index, lit(1)), lit(0)))
        .where(col("id") >= n_training_days)
        .select("sale_date", "index")
    )


def forecast_demand(
    invoices: DataFrame, first_day: date, last_day: date, horizon: int = 14
) -> DataFrame:
    """Forecast `horizon` days from the curated invoices dated `first_day` through `last_day`.

    `baseline` is the branch's mean daily invoice count over the training period, and `actual` is
    the count recorded so far for the forecast date.
    """
    valid_sales = filter_valid_sales(invoices).where("branch_id IS NOT NULL")
    daily_counts = materialize(valid_sales.groupBy("branch_id", "sale_date").count())
    training_counts = daily_counts.where(col("sale_date").between(first_day, last_day))
    baseline = F.sum("count") / ((last_day - first_day).days + 1)
    forecast_dates = sequence(
        lit(last_day + timedelta(1)), lit(last_day + timedelta(horizon))
    )
    return (
        training_counts.groupBy("branch_id")
        .agg(baseline.alias("baseline"))
        .withColumn("sale_date", explode(forecast_dates))
        .join(
            _compute_demand_index(training_counts, first_day, last_day, horizon),
            "sale_date",
        )
        .join(daily_counts, ["branch_id", "sale_date"], "left")
        .select(
            "branch_id",
            col("sale_date").alias("forecast_date"),
            null_to_zero("count").alias("actual"),
            "baseline",
            (col("baseline") * col("index")).alias("forecast"),
        )
    )


def branch_demand_forecast(
    spark: SparkSession,
    feed_dir: str,
    first_day: date = date(2025, 3, 1),
    last_day: date = date(2025, 5, 17),
) -> DataFrame:
    """Forecast daily invoices per branch for the two weeks after `last_day`, for staff planning."""
    return forecast_demand(
        get_latest_invoices(Feeds(spark, feed_dir)), first_day, last_day
    )
