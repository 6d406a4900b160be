"""Four-week demand forecast per product, used for restocking.

Sales of most products are too sparse for the last four weeks to be a reliable predictor. A single regression
across all products learns how to weight recent sales against the long-run rates of units and order lines.
"""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.frames import create_literal_df, union_by_name
from tallyhouse.ml.training import save_report
from tallyhouse.models.lines import explode_order_lines
from tallyhouse.sources.scratch import materialize_with_metric

PERIOD_DAYS = 28
FEATURES = ["recent_units", "units_per_period", "lines_per_period"]


def product_snapshots(completed_orders: DataFrame, days: Sequence[date]) -> DataFrame:
    """Build sales features and the next period's ``actual_units`` for products sold before each ``as_of`` date."""
    sales = explode_order_lines(completed_orders).filter(
        F.col("product_id").isNotNull() & (F.col("quantity") > 0)
    )
    sales_as_of = sales.select(
        "product_id",
        "order_date",
        "quantity",
        F.explode(F.lit(list(days))).alias("as_of"),
    )
    age_days = F.datediff("as_of", "order_date")

    def sum_units(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("quantity")).otherwise(0))

    totals = sales_as_of.groupBy("product_id", "as_of").agg(
        sum_units(age_days > 0).alias("units"),
        F.count_if(age_days > 0).alias("lines"),
        sum_units(age_days.between(1, PERIOD_DAYS)).alias("recent_units"),
        sum_units(age_days.between(1 - PERIOD_DAYS, 0)).alias("actual_units"),
        F.min("order_date").alias("first_sale"),
    )
    snapshots, first_sale_date = materialize_with_metric(
        totals.filter(F.col("lines") > 0), F.min("first_sale").cast("string")
    )
    periods = F.greatest(
        F.datediff("as_of", F.lit(first_sale_date).cast("date")) / PERIOD_DAYS, F.lit(1)
    )
    return snapshots.withColumns(
        {f"{name}_per_period": F.col(name) / periods for name in ("units", "lines")}
    )


def score(snapshots: DataFrame, model_dir: str) -> DataFrame:
    """Return ``(product_id, recent_units, actual_units, forecast_units)`` using the model in ``model_dir``."""
    model = LinearRegressionModel.load(f"{model_dir}/model")
    forecast = F.greatest("prediction", F.lit(0.0)).alias("forecast_units")
    return model.transform(_vectorize(snapshots)).select(
        "product_id", "recent_units", "actual_units", forecast
    )


def train(
    completed_orders: DataFrame, cutoff: date, model_dir: str, periods: int = 2
) -> DataFrame:
    """Train on the last periods before the cutoff, save the model, then forecast and evaluate the next period."""
    spark = completed_orders.sparkSession
    snapshot_dates = [
        cutoff - timedelta(days=PERIOD_DAYS * offset) for offset in range(periods + 1)
    ]
    snapshots = product_snapshots(completed_orders, snapshot_dates)
    is_training = F.col("as_of") < cutoff

    # Two synthetic constant-demand rows keep the fit defined without history. Weights offset the variance growing with volume.
    columns = [*FEATURES, "actual_units"]
    prior = create_literal_df(
        spark,
        [[rate] * len(columns) for rate in (0, 1)],
        ", ".join(f"{name} double" for name in columns),
    )
    train_df = union_by_name([snapshots.filter(is_training).select(*columns), prior])
    train_df = train_df.withColumn("weight", 1 / (1 + F.col("units_per_period")))
    regression = LinearRegression(
        labelCol="actual_units", weightCol="weight", solver="normal", regParam=0.01
    )
    model = regression.fit(_vectorize(train_df))
    model.save(f"{model_dir}/model")

    predictions = score(snapshots.filter(~is_training), model_dir)
    metrics = predictions.agg(
        F.count("*").alias("rows"),
        F.sum("actual_units").alias("actual_units"),
        F.sum("forecast_units").alias("forecast_units"),
        F.sum(F.abs(F.col("forecast_units") - F.col("actual_units"))).alias(
            "absolute_error"
        ),
        F.sum(F.abs(F.col("recent_units") - F.col("actual_units"))).alias(
            "absolute_error_of_repeating"
        ),
    )
    save_report(spark, model_dir, metrics.first().asDict())
    return predictions


def stock_cover(
    staged_products: DataFrame,
    forecast: DataFrame,
    future_orders: DataFrame,
    today: date,
) -> DataFrame:
    """Return each product's days of stock cover at forecast demand, with the following week's actual units.

    Cover is 0 when out of stock, and null if the stock is unknown or forecast demand is zero.
    """
    in_next_week = F.datediff("order_date", F.lit(today)).between(0, 6) & (
        F.col("quantity") > 0
    )
    next_week_lines = explode_order_lines(future_orders).filter(in_next_week)
    sales = next_week_lines.groupBy("product_id").agg(
        F.sum("quantity").alias("next_week_units")
    )
    unit_cols = [
        F.zeroifnull(name).alias(name)
        for name in ("recent_units", "next_week_units", "forecast_units")
    ]
    products = staged_products.join(forecast, "product_id", "left").join(
        sales, "product_id", "left"
    )
    stock = F.col("stock_qty")
    days_of_cover = F.when(stock <= 0, 0.0).otherwise(
        F.try_divide(float(PERIOD_DAYS) * stock, "forecast_units")
    )
    return products.select("product_id", "stock_qty", *unit_cols).withColumn(
        "days_of_cover", days_of_cover
    )


def _vectorize(snapshots: DataFrame) -> DataFrame:
    return snapshots.withColumn(
        "features", array_to_vector(F.array(*FEATURES).cast("array<double>"))
    )
