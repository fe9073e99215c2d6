"""Next month's converted KPI sales per director from the monthly history.

The forecast is a least-squares linear trend over each director's recent
monthly converted sales (months without sales count as 0), computed with
grouped sums (n, sum x, sum y, sum xy, sum x^2), so it is one distributed
aggregate however long the history is.  With fewer than two months of
history the forecast is the mean.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesboard.config import ReportConfig, add_months
from salesboard.functions.dates import date_literal
from salesboard.operators.hierarchy import director_sales
from salesboard.operators.pricing import FeedSales
from salesboard.plans.history import monthly_seller_totals
from salesboard.sources.tables import Inputs


def director_month_sales(inputs: Inputs, cfg: ReportConfig, sales: FeedSales | None = None) -> DataFrame:
    """Converted sales per folded director and month (director preset)."""
    totals = monthly_seller_totals(inputs, cfg.channel, cfg.preset("director"), sales=sales)
    return director_sales(totals, cfg.directors, cfg.no_director, keys=("month",))


def sales_forecast_next_month(inputs: Inputs, cfg: ReportConfig, months: list[dt.date], window: int = 12,
                              sales: FeedSales | None = None) -> DataFrame:
    """Per director: the trend forecast of converted sales for the month after
    the last month of ``months``, from up to ``window`` months before it."""
    if not months:
        months = [cfg.as_of.replace(day=1)]
    last = months[-1]
    history = months[-window:]
    first = history[0]
    monthly = director_month_sales(inputs, cfg, sales).where(F.col("month") >= date_literal(first))
    directors = monthly.groupBy("director_key").agg(F.min("director").alias("director"))
    grid = directors.withColumn("month", F.explode(F.array(*[date_literal(m) for m in history])))
    filled = grid.join(monthly.select("director_key", "month", "converted_sales"), ["director_key", "month"], "left")
    x = F.months_between("month", date_literal(first)).cast("double")
    y = F.coalesce(F.col("converted_sales").cast("double"), F.lit(0.0))
    stats = filled.groupBy("director_key", "director").agg(
        F.count(F.lit(1)).cast("double").alias("n"), F.sum(x).alias("sx"), F.sum(y).alias("sy"),
        F.sum(x * y).alias("sxy"), F.sum(x * x).alias("sxx"),
        F.max(F.when(F.col("month") == date_literal(last), y)).alias("last_month_sales"),
    )
    denom = F.col("n") * F.col("sxx") - F.col("sx") * F.col("sx")
    slope = F.when(denom != 0, (F.col("n") * F.col("sxy") - F.col("sx") * F.col("sy")) / denom).otherwise(F.lit(0.0))
    intercept = (F.col("sy") - slope * F.col("sx")) / F.col("n")
    x_next = float(len(history))
    forecast = F.greatest(intercept + slope * F.lit(x_next), F.lit(0.0))
    target = float(cfg.director_targets.sales)
    return stats.select(
        "director_key", "director",
        date_literal(add_months(last, 1)).alias("forecast_month"),
        F.col("n").cast("int").alias("history_months"),
        "last_month_sales",
        slope.alias("monthly_trend"),
        forecast.alias("forecast_converted_sales"),
        (forecast / F.lit(target)).alias("forecast_attainment"),
    )
