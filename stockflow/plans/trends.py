"""Trend jobs: where each node's stored bytes are heading."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stockflow.operators.forecast import forecast_stock, node_daily_stock
from stockflow.plans import inputs


def node_occupancy_forecast(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each node's stored bytes forecast seven days past its last dump, from the median daily change of its last 28 days."""
    return forecast_stock(node_daily_stock(inputs.snapshots(spark, base_dir)), horizon_days=7, fit_days=28)
