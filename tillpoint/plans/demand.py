"""Forecasting the demand for each product from its weekly sales."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillpoint.operators.current import approved_current

#: How strongly a forecast follows the latest week; each product gets the one that would have served it best.
SMOOTHING = tuple(n / 10 for n in range(1, 10))
#: Mean squared errors this close count as equal; the smaller smoothing factor then wins.
TOLERANCE = 1e-6


def weekly_sales(purchases: DataFrame) -> DataFrame:
    """Current approved purchases per product and full week: product_id, week (its Monday), n, last_week.

    The last full week is the latest that ends by the day of the newest purchase in the log.
    """
    next_day = F.date_add(F.max(F.to_date("purchased_at")), 1)
    last_week = purchases.select(F.date_sub(F.trunc(next_day, "week"), 7))
    sales = approved_current(purchases).where("product_id is not null")
    counts = sales.groupBy("product_id", F.trunc(F.to_date("purchased_at"), "week").alias("week")).agg(F.count("*").alias("n"))
    return counts.withColumn("last_week", last_week.scalar()).where("week <= last_week")


def _smoothed(series: Column, factor: Column) -> Column:
    """The forecast after the series, and the mean squared error of the forecasts within it."""
    start = F.struct(F.get(series, 0).alias("forecast"), F.lit(0.0).alias("squares"))

    def step(state: Column, count: Column) -> Column:
        miss = count - state["forecast"]
        return F.struct((state["forecast"] + factor * miss).alias("forecast"), (state["squares"] + miss * miss).alias("squares"))

    later = F.slice(series, 2, F.size(series) - 1)
    return F.aggregate(later, start, step, lambda s: F.struct(s["forecast"].alias("forecast"), (s["squares"] / F.size(later)).alias("error")))


def forecast_product_demand(purchases: DataFrame) -> DataFrame:
    """Next week's expected sales of each product by simple exponential smoothing, with the typical error.

    A product's series has one number per calendar week since its first sale, so
    it stays short however much is sold.  Products sold in the last week only are left out.
    """
    series = weekly_sales(purchases).groupBy("product_id").agg(
        F.map_from_entries(F.collect_list(F.struct("week", "n"))).alias("sold"), F.min("week").alias("first_week"), F.first("last_week").alias("last_week")
    )
    weeks = F.sequence("first_week", "last_week", F.expr("interval 7 days"))
    counts = F.transform(weeks, lambda week: F.coalesce(F.try_element_at("sold", week), F.lit(0)).cast("double"))
    series = series.where("first_week < last_week").select("product_id", "last_week", counts.alias("series"))
    fits = F.transform(F.array(*map(F.lit, SMOOTHING)), lambda factor: _smoothed(F.col("series"), factor))
    least = F.array_min(F.transform("fits", lambda fit: fit["error"]))
    best = series.withColumn("fits", fits).withColumn("least", least).withColumn(
        "best", F.get(F.filter("fits", lambda fit: fit["error"] - F.col("least") <= TOLERANCE), F.lit(0))
    )
    return best.select(
        "product_id",
        F.size("series").alias("n_weeks"),
        F.date_add("last_week", 7).alias("forecast_week"),
        F.col("best.forecast").alias("forecast"),
        F.sqrt("best.error").alias("typical_error"),
    )
