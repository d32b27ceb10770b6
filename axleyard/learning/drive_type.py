"""Predict each vehicle's drive type from its hub columns and other configurations.

The model is naive Bayes. The cardinality of its strongest features, such as the base vehicle,
grows with the data, so weights are stored in a distributed table instead of a fixed-size vector.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from axleyard.learning.holdout import assign_split
from axleyard.scaling.joins import lookup_join
from axleyard.scaling.scratch import ScratchSpace, materialize
from axleyard.vehicle_model import VehicleTables

_HUB_FEATURES = ("base_vehicle_id", "model_id", "sub_model_id", "make_id")
_BRANCH_FEATURES = ("engine", "transmission", "body", "bed", "mfr_body", "wheelbase")
# Constant feature present on every vehicle; its weights are the class log priors.
_BIAS_FEATURE = 0
# Additive smoothing: the pseudo-count per feature, split across labels by their priors.
_SMOOTHING = 1.0


def _label_vehicles(tables: VehicleTables) -> DataFrame:
    """Add ``split`` and ``label``. The label is the vehicle's drive, if it is unique and known."""
    drives_by_vehicle = tables.links_of("drive").groupBy("vehicle_id")
    drive_range_df = drives_by_vehicle.agg(
        F.min("config_id").alias("label"), F.max("config_id").alias("other")
    )
    known_df = tables.configs_of("drive").selectExpr("config_id AS label").distinct()
    labels_df = lookup_join(
        drive_range_df.where("label = other").drop("other"),
        known_df,
        ["label"],
        "left_semi",
    )
    vehicles_df = tables.vehicles().join(labels_df, "vehicle_id", "left")
    return vehicles_df.withColumn("split", assign_split("vehicle_id", "label"))


def _extract_features(tables: VehicleTables) -> DataFrame:
    """Return the distinct pairs of ``vehicle_id`` and hashed feature (``clue``)."""
    hub_hashes = [
        F.when(F.col(name).isNotNull(), F.xxhash64(F.lit(name), name))
        for name in _HUB_FEATURES
    ]
    hub_df = tables.hub.select(
        "id", F.explode(F.array(F.lit(_BIAS_FEATURE), *hub_hashes))
    )
    links_df = tables.links_of(*_BRANCH_FEATURES).select(
        "vehicle_id", F.xxhash64("branch", "config_id")
    )
    return hub_df.union(links_df).toDF("vehicle_id", "clue").dropna().distinct()


def _fit_feature_weights(
    features_df: DataFrame, train_df: DataFrame, scratch: ScratchSpace
) -> DataFrame:
    """Fit each feature's log-odds weights (``votes``) for the labels it co-occurs with."""
    prior = F.count("*") / max(1, train_df.count())
    priors_df = scratch.store(train_df.groupBy("label").agg(prior.alias("prior")))
    counts_df = (
        lookup_join(features_df, train_df, ["vehicle_id"])
        .groupBy("clue", "label")
        .count()
    )
    log_likelihood_ratio = F.log1p(F.col("count") / (_SMOOTHING * F.col("prior")))
    weight = F.when(F.col("clue") == _BIAS_FEATURE, F.log("prior")).otherwise(
        log_likelihood_ratio
    )
    # Fixed-point sums are order-independent, which keeps near-ties deterministic.
    label_weight = F.struct("label", (weight * 1e6).cast("bigint").alias("weight"))
    counts_with_priors_df = lookup_join(counts_df, priors_df, ["label"])
    return counts_with_priors_df.groupBy("clue").agg(
        F.collect_list(label_weight).alias("votes")
    )


def predict_drive_types(tables: VehicleTables) -> DataFrame:
    """Return each vehicle's ``split``, ``known_drive_id`` and ``predicted_drive_id``."""
    with ScratchSpace(tables.hub.sparkSession) as scratch:
        vehicles_df = scratch.store(_label_vehicles(tables))
        features_df = scratch.store(_extract_features(tables))
        weights_df = scratch.store(
            _fit_feature_weights(
                features_df, vehicles_df.where("split = 'train'"), scratch
            )
        )
        predictions_df = (
            lookup_join(features_df, weights_df, ["clue"])
            .select("vehicle_id", F.inline("votes"))
            .groupBy("vehicle_id", "label")
            .agg(F.sum("weight").alias("score"))
            .groupBy("vehicle_id")
            .agg(F.max(F.struct("score", "label"))["label"].alias("predicted_drive_id"))
        )
        result_df = vehicles_df.join(predictions_df, "vehicle_id", "left").selectExpr(
            "vehicle_id AS vehicleid",
            "split",
            "label AS known_drive_id",
            "predicted_drive_id",
        )
        return materialize(result_df, "drive-types")
