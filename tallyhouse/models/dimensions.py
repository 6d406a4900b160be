"""The customer, product and date dimensions."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.business import (
    customer_tier,
    rating_band,
    recency_status,
    stock_status,
)
from tallyhouse.functions.money import rounded_ratio
from tallyhouse.functions.times import period_start
from tallyhouse.models.marts import rounded_session_minutes

# Inclusive bounds of the date dimension.
CALENDAR_START = date(2023, 1, 1)
CALENDAR_END = date(2025, 12, 31)

# Month and day names are right-padded with spaces to this width to match SQL's to_char.
NAME_WIDTH = 9


def customer_dimension(activity: DataFrame, today: date) -> DataFrame:
    """Return user activity with two-decimal metrics, a value tier and a recency status as of ``today``."""
    return activity.select(
        "user_id",
        "email",
        "segment",
        "acquisition_channel",
        F.col("created_at").alias("customer_since"),
        "total_orders",
        "lifetime_value",
        F.zeroifnull(rounded_ratio("lifetime_value", "total_orders")).alias(
            "avg_order_value"
        ),
        "first_order_at",
        "last_order_at",
        "total_sessions",
        rounded_session_minutes().alias("avg_session_min"),
        customer_tier("lifetime_value").alias("customer_tier"),
        recency_status("last_order_at", today).alias("rfm_status"),
    )


def product_dimension(staged_products: DataFrame) -> DataFrame:
    """Add a stock status and a rating band to the staged products."""
    return staged_products.withColumns(
        {"stock_status": stock_status(), "rating_band": rating_band()}
    )


def date_dimension(
    spark: SparkSession, start: date = CALENDAR_START, end: date = CALENDAR_END
) -> DataFrame:
    """Generate one row per day from ``start`` to ``end`` inclusive. Uses ISO week numbers; Sunday is day 0."""
    days = spark.range(0, (end - start).days + 1, numPartitions=1)
    day = F.date_add(F.lit(start), F.col("id").cast("int"))
    weekday = F.dayofweek(day) - 1
    return days.select(
        day.alias("date_day"),
        F.year(day).alias("year"),
        F.quarter(day).alias("quarter"),
        F.month(day).alias("month"),
        F.rpad(F.date_format(day, "MMMM"), NAME_WIDTH, " ").alias("month_name"),
        F.weekofyear(day).alias("week_of_year"),
        weekday.alias("day_of_week"),
        F.rpad(F.date_format(day, "EEEE"), NAME_WIDTH, " ").alias("day_name"),
        F.dayofmonth(day).alias("day_of_month"),
        F.dayofyear(day).alias("day_of_year"),
        (F.dayofmonth(day) == 1).alias("is_first_of_month"),
        weekday.isin(0, 6).alias("is_weekend"),
        period_start(day, "month").alias("month_start"),
        F.last_day(day).alias("month_end"),
        period_start(day, "quarter").alias("quarter_start"),
        F.date_format(day, "yyyy-'Q'Q").alias("year_quarter"),
    )
