"""Detect anomalous files by comparing them with their table's historical baseline.

Each file is profiled by its size and, per key, the fraction of records that contain the key and
its null rate. Baselines use only files from earlier days, so each file is scored as it would
have been on arrival.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from axleyard.functions.records import decode_objects, field_value
from axleyard.scaling.joins import lookup_join
from axleyard.scaling.scratch import ScratchSpace, materialize
from axleyard.sources.json_files import explode_elements, inspect_files
from axleyard.sources.stacked import TABLE_KEY

_TABLE_DAY_KEY = [*TABLE_KEY, "day"]


@dataclass(frozen=True)
class AnomalyThresholds:
    """The minimum history and deviation from the baseline required to flag a file."""

    min_earlier_files: int = 5
    deviations: float = 3.5
    # Share of earlier files with a key: the minimum for a usual key, the maximum for a rare one.
    usual_key_share: float = 0.9
    rare_key_share: float = 0.05
    # Standard deviation floors, so a table with zero variance isn't flagged for a minor change.
    min_log_size_spread: float = 0.25
    min_null_share_spread: float = 0.05


def _profile_files(files_df: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Compute each file's status, size and ``keys``, a map of key to record count and null rate."""
    sized_df = files_df.withColumn("size_bytes", F.octet_length("body").cast("bigint"))
    inspected_df = scratch.store(inspect_files(sized_df).where("table_name != ''"))
    records_df = decode_objects(
        explode_elements(inspected_df.where("status = 'loadable'"), "file_id")
    )
    key_stats = F.struct(
        F.count("*").alias("records"),
        F.avg(field_value(F.col("key")).isNull().cast("int")).alias("null_share"),
    )
    key_stats_df = (
        records_df.withColumn("key", F.explode(F.array_distinct("record.names")))
        .groupBy("file_id", "key")
        .agg(key_stats.alias("usage"))
        .groupBy("file_id")
        .agg(F.map_from_entries(F.collect_list(F.struct("key", "usage"))).alias("keys"))
    )
    profiles_df = inspected_df.drop("texts", "column_names").join(
        key_stats_df, "file_id", "left"
    )
    return scratch.store(profiles_df.withColumn("day", F.to_date("received_at")))


def _compute_historical_stats(
    samples_df: DataFrame, value: Column, *keys: str
) -> DataFrame:
    """For each day, compute a value's count, mean and standard deviation over all earlier days.

    They are returned as the ``files``, ``mean`` and ``spread`` fields of ``norm``. Samples are
    pre-aggregated by day, so each window partition has at most one row per day.
    """
    moments = {
        "files": F.count(value),
        "sum": F.sum(value),
        "squares": F.sum(value * value),
    }
    daily_df = samples_df.groupBy(*_TABLE_DAY_KEY, *keys).agg(
        *(agg.alias(name) for name, agg in moments.items())
    )
    history_window = Window.partitionBy(*TABLE_KEY, *keys).orderBy("day")
    history_window = history_window.rowsBetween(Window.unboundedPreceding, -1)
    file_count, total, sum_squares = (
        F.sum(name).over(history_window) for name in moments
    )
    mean = F.try_divide(total, file_count)
    stddev = F.sqrt(
        F.greatest(F.try_divide(sum_squares, file_count) - mean * mean, F.lit(0.0))
    )
    baseline = F.struct(
        file_count.alias("files"), mean.alias("mean"), stddev.alias("spread")
    )
    return daily_df.select(*_TABLE_DAY_KEY, *keys, baseline.alias("norm"))


def _is_common_key(key_stats: Column) -> Column:
    """Check whether a key is in over half of the file's records, to exclude sparse keys."""
    return key_stats["records"] * 2 > F.col("objects")


def _compute_baselines(
    profiles_df: DataFrame, thresholds: AnomalyThresholds
) -> DataFrame:
    """Compute size (``size_norm``) and null rate (``key_norms``) baselines per table and day.

    Rare keys are excluded, which bounds the map size however many one-off keys a table has had.
    """
    log_size = F.when(F.col("status") == "loadable", F.log("size_bytes"))
    size_stats_df = _compute_historical_stats(profiles_df, log_size).withColumnRenamed(
        "norm", "size_norm"
    )
    samples_df = profiles_df.select("*", F.explode("keys").alias("key", "usage"))
    samples_df = samples_df.where(_is_common_key(F.col("usage"))).select(
        *_TABLE_DAY_KEY, "key", "usage"
    )
    # A key also needs a baseline on days when no file contained it.
    days_df = profiles_df.groupBy(*TABLE_KEY).agg(F.collect_set("day").alias("days"))
    known_keys_df = lookup_join(
        samples_df.select(*TABLE_KEY, "key").distinct(), days_df, TABLE_KEY
    )
    date_spine_df = known_keys_df.select(
        *TABLE_KEY, "key", F.explode("days").alias("day")
    )
    samples_df = samples_df.unionByName(date_spine_df, allowMissingColumns=True)
    null_stats_df = _compute_historical_stats(
        samples_df, F.col("usage.null_share"), "key"
    )
    null_stats_df = lookup_join(null_stats_df, size_stats_df, _TABLE_DAY_KEY).where(
        F.col("norm.files") > thresholds.rare_key_share * F.col("size_norm.files")
    )
    key_baselines = F.map_from_entries(F.collect_list(F.struct("key", "norm"))).alias(
        "key_norms"
    )
    return size_stats_df.join(
        null_stats_df.groupBy(*_TABLE_DAY_KEY).agg(key_baselines),
        _TABLE_DAY_KEY,
        "left",
    )


def _detect_key_anomalies(thresholds: AnomalyThresholds) -> Column:
    def check_key(key: Column, key_stats: Column, baseline: Column) -> Column:
        is_expected = baseline["files"] >= thresholds.usual_key_share * F.col(
            "size_norm.files"
        )
        is_present = F.coalesce(_is_common_key(key_stats), F.lit(False))
        # In a small file, the null rate's sampling error can exceed its historical variation.
        standard_error = F.sqrt(
            baseline["mean"] * (1 - baseline["mean"]) / key_stats["records"]
        )
        stddev = F.greatest(
            baseline["spread"], standard_error, F.lit(thresholds.min_null_share_spread)
        )
        is_outlier = (
            F.abs(key_stats["null_share"] - baseline["mean"])
            > thresholds.deviations * stddev
        )
        finding = (
            F.when(~is_present & is_expected, "missing_key")
            .when(is_present & baseline.isNull(), "new_key")
            .when(is_present & is_outlier, "null_share")
        )
        return F.concat(finding, F.lit(":"), key)

    key_baselines = F.coalesce("key_norms", F.create_map())
    return F.map_values(F.map_zip_with("keys", key_baselines, check_key))


def detect_delivery_anomalies(
    files_df: DataFrame, thresholds: AnomalyThresholds = AnomalyThresholds()
) -> DataFrame:
    """Return the anomaly ``findings``, if any, for each file that maps to a table.

    Findings are 'too_small', 'too_large', 'missing_key:K', 'new_key:K', 'null_share:K' and
    'not_loadable:<status>'. Tables with insufficient history produce no findings.
    """
    stddev = F.greatest("size_norm.spread", F.lit(thresholds.min_log_size_spread))
    size_z_score = (F.log("size_bytes") - F.col("size_norm.mean")) / stddev
    size_finding = F.when(size_z_score > thresholds.deviations, "too_large")
    size_finding = size_finding.when(size_z_score < -thresholds.deviations, "too_small")
    earlier_file_count = F.coalesce("size_norm.files", F.lit(0))
    findings = (
        F.when(earlier_file_count < max(1, thresholds.min_earlier_files), F.array())
        .when(
            F.col("status") != "loadable",
            F.array(F.concat(F.lit("not_loadable:"), "status")),
        )
        .otherwise(
            F.sort_array(
                F.array_compact(
                    F.array_append(_detect_key_anomalies(thresholds), size_finding)
                )
            )
        )
    )
    with ScratchSpace(files_df.sparkSession) as scratch:
        profiles_df = _profile_files(files_df, scratch)
        baselines_df = scratch.store(_compute_baselines(profiles_df, thresholds))
        findings_df = lookup_join(profiles_df, baselines_df, _TABLE_DAY_KEY).select(
            "file_id",
            "delivery_id",
            *TABLE_KEY,
            earlier_file_count.alias("earlier_files"),
            "size_bytes",
            F.round(F.exp("size_norm.mean")).cast("bigint").alias("usual_size_bytes"),
            findings.alias("findings"),
        )
        return materialize(
            findings_df.withColumn("is_unusual", F.size("findings") > 0), "verdicts"
        )
