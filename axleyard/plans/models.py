"""Plans for imputation and anomaly detection, using models trained on the input data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from axleyard.learning.deliveries import detect_delivery_anomalies
from axleyard.learning.drive_type import predict_drive_types
from axleyard.learning.horse_power import estimate_power
from axleyard.sources.tables import read_table, read_vehicle_tables


def impute_horse_power(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate every engine's horsepower from its size and design."""
    return estimate_power(read_table(spark, folder, "engine_configs"))


def predict_drive_type(spark: SparkSession, folder: str) -> DataFrame:
    """Predict every vehicle's drive type from its other attributes."""
    return predict_drive_types(read_vehicle_tables(spark, folder))


def unusual_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Flag files whose size, keys or null rates deviate from earlier files for the same table."""
    return detect_delivery_anomalies(read_table(spark, folder, "json_files"))
