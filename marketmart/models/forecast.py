"""Forecast weekly revenue per category.

Category-level sales are too noisy to fit individual trends. Instead, a linear trend is fitted to total daily revenue
by exponentially weighted least squares, and the forecast is allocated to categories by their recent revenue share.
"""

from datetime import date

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    date_add,
    datediff,
    expr,
    floor,
    greatest,
    isnotnull,
    lit,
    posexplode,
    try_divide,
    when,
    zeroifnull,
)

from marketmart.functions.numbers import money_or_zero
from marketmart.gold.star import Star
from marketmart.measures.evaluation import evaluate
from marketmart.rules import Calendar

HALF_LIFE_DAYS = 120


def forecast_weekly_revenue(
    star: Star, start: date, weeks: int = 13, calendar: Calendar = Calendar()
) -> DataFrame:
    """Return weekly forecast and actual revenue from ``start`` for each category with sales before that date."""
    history_days = (start - calendar.first_day).days
    if history_days < 2:
        raise ValueError(
            f"A forecast from {start} has too little history to fit a trend"
        )

    daily_revenue = evaluate(star, ["total_revenue"], ["product_category", "date"])
    day_offset = datediff("date", lit(start))
    weighted_revenue = when(
        day_offset < 0,
        zeroifnull("total_revenue") * F.pow(2.0, day_offset / HALF_LIFE_DAYS),
    )
    weekly_actuals = [
        expr(f"sum(total_revenue) FILTER (WHERE week = {week})")
        for week in range(weeks)
    ]
    category_stats = (
        daily_revenue.withColumn("week", floor(day_offset / 7))
        .groupBy("product_category")
        .agg(
            F.sum(weighted_revenue).alias("level_sum"),
            F.sum(weighted_revenue * day_offset).alias("slope_sum"),
            array(*weekly_actuals).alias("actual"),
        )
        .filter(isnotnull("level_sum"))
    )

    # An unpartitioned window is safe here: there is only one row per category in the translation table.
    global_window = Window.partitionBy()
    level_sum = F.sum("level_sum").over(global_window)
    slope_sum = F.sum("slope_sum").over(global_window)
    level, slope = (
        level_sum * a + slope_sum * b for a, b in _invert_normal_matrix(history_days)
    )
    recent_revenue = greatest("level_sum", lit(0.0))
    fitted = category_stats.withColumns(
        {
            "level": level,
            "slope": slope,
            "share": zeroifnull(
                try_divide(recent_revenue, F.sum(recent_revenue).over(global_window))
            ),
        }
    )
    return fitted.select("*", posexplode("actual").alias("week", "sold")).select(
        "product_category",
        date_add(lit(start), expr("week * 7")).alias("week_start"),
        money_or_zero("sold").alias("actual_revenue"),
        expr(
            "share * 7 * greatest(level + slope * (week * 7 + 3), 0) AS forecast_revenue"
        ),
    )


def _invert_normal_matrix(history_days: int) -> list[list[float]]:
    """Invert the weighted normal matrix. It depends only on the calendar, so days without sales count as zero."""
    day_offsets = np.arange(-history_days, 0)
    design_matrix = np.stack([np.ones(history_days), day_offsets])
    return np.linalg.inv(
        design_matrix * 2.0 ** (day_offsets / HALF_LIFE_DAYS) @ design_matrix.T
    ).tolist()
