"""Sales forecasting jobs: per-store daily revenue models and their 30-day forecasts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sellerflow.operators import forecast
from sellerflow.session import new_run_dir
from sellerflow.sources.tables import read_table, write_and_reload, write_snapshot


def sales_model_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fitted trend, seasonality and holiday coefficients of every store's daily revenue, stored as a table."""
    run_dir = new_run_dir(spark, "sales_model_fit")
    history = forecast.daily_sales(read_table(spark, data_dir, "shop_orders"))
    return write_and_reload(spark, forecast.fit_sales_models(history), f"{run_dir}/models")


def sales_forecast(spark: SparkSession, data_dir: str, periods: int = 30) -> DataFrame:
    """Daily revenue forecast with an 80% interval for ``periods`` days after each store's last sales day.

    The fitted coefficients are written first and the forecast is computed from the written table; stores
    that have no model (no sales history) are written to an ``errors`` table of the same run.
    """
    run_dir = new_run_dir(spark, "sales_forecast")
    history = forecast.daily_sales(read_table(spark, data_dir, "shop_orders"))
    models = write_and_reload(spark, forecast.fit_sales_models(history), f"{run_dir}/models")
    stores = read_table(spark, data_dir, "stores").withColumnRenamed("id", "store_id")
    write_snapshot(forecast.unmodelled_series(stores, models), f"{run_dir}/errors")
    return forecast.forecast_sales(models, periods=periods)
