"""Estimate an engine's horsepower from its size and design."""

from __future__ import annotations

import math

from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from axleyard.functions.text import parse_as, normalize_label
from axleyard.learning.holdout import assign_split
from axleyard.scaling.sizing import spread

_CATEGORICAL_COLUMNS = (
    "aspiration",
    "cylinder_head_type",
    "engine_block_type",
    "fuel_type",
    "fuel_delivery_type",
    "fuel_delivery_sub_type",
    "ignition_system_type",
)
_NUM_HASH_FEATURES = 512
_CC_PER_CUBIC_INCH = 16.387064
_MAX_POWER = 9999


def _parse_positive_number(column: str) -> Column:
    """Parse the leading number of a dirty value like '2,0' or '8+'. Return null unless positive."""
    digits = F.regexp_extract(
        F.translate(column, ",", "."), r"^ *(\d{1,6}(?:\.\d{1,6})?)", 1
    )
    return F.nullif(digits.try_cast("double"), F.lit(0.0))


def _median_displacement_cc() -> Column:
    """Return the upper median of up to four displacement estimates, to tolerate a unit error."""
    bore = _parse_positive_number("engine_bore_metric")
    stroke = _parse_positive_number("engine_stroke_metric")
    estimates = F.array(
        _parse_positive_number("engine_cc"),
        _parse_positive_number("engine_liter") * 1000,
        _parse_positive_number("engine_cid") * _CC_PER_CUBIC_INCH,
        math.pi
        * (bore / 20) ** 2
        * (stroke / 10)
        * _parse_positive_number("engine_cylinders"),
    )
    sorted_estimates = F.sort_array(F.array_compact(estimates))
    return F.get(sorted_estimates, F.shiftright(F.size(sorted_estimates), 1))


def _with_features(engines_df: DataFrame) -> DataFrame:
    measurements = {
        "displacement": _median_displacement_cc(),
        "cylinders": _parse_positive_number("engine_cylinders"),
        "valves_per_cylinder": _parse_positive_number("valves")
        / _parse_positive_number("engine_cylinders"),
    }
    numeric_features = {}
    for name, value in measurements.items():
        numeric_features[f"log_{name}"] = F.coalesce(F.log(value), F.lit(0.0))
        numeric_features[f"lacks_{name}"] = value.isNull().cast("double")
    categorical_features = {
        name: normalize_label(name) for name in _CATEGORICAL_COLUMNS
    }
    hasher = FeatureHasher(
        inputCols=list(categorical_features),
        outputCol="labels",
        numFeatures=_NUM_HASH_FEATURES,
    )
    assembler = VectorAssembler(
        inputCols=[*numeric_features, "labels"], outputCol="features"
    )
    return assembler.transform(
        hasher.transform(
            engines_df.withColumns(numeric_features | categorical_features)
        )
    )


def estimate_power(engines_df: DataFrame) -> DataFrame:
    """Return each engine's ``split``, ``known_power`` and ``predicted_power``.

    Power is roughly a product of displacement and design factors, so its logarithm is fitted with
    ridge regression. Training takes a single pass over the data, and the model has a fixed size.
    """
    known_power = F.nullif(parse_as("horse_power", "[0-9]{1,4}", "int"), F.lit(0))
    df = _with_features(spread(engines_df)).withColumn("known_power", known_power)
    df = df.withColumn("split", assign_split("id", "known_power"))
    train_df = df.where("split = 'train'").withColumn("label", F.log("known_power"))
    predicted_power = F.lit(None).cast("double")
    if not train_df.isEmpty():
        df = (
            LinearRegression(solver="normal", regParam=0.001)
            .fit(train_df)
            .transform(df)
        )
        predicted_power = F.least(
            F.exp(F.greatest("prediction", F.lit(0))), F.lit(_MAX_POWER)
        )
    return df.select(
        "id", "split", "known_power", predicted_power.alias("predicted_power")
    )
