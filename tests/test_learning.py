"""Models must outperform naive baselines on the test split without training on it."""

import json
import math
from dataclasses import replace
from datetime import datetime
from statistics import mean, mode

import pytest
from pyspark.sql import functions as F

from axleyard.learning.deliveries import detect_delivery_anomalies
from axleyard.learning.drive_type import predict_drive_types
from axleyard.learning.horse_power import estimate_power
from axleyard.plans import models
from axleyard.sources.tables import read_table, read_vehicle_tables
from tests.brute_force import table_name_from_path
from tests.helpers import assert_same_rows, create_input_df, read_rows, run_sql

PLANS = [
    models.impute_horse_power,
    models.predict_drive_type,
    models.unusual_deliveries,
]
SPLIT_EXPR = (
    "if(known ISNULL, 'unlabelled', if(id LIKE '%0' OR id LIKE '%5', 'test', 'train'))"
)


@pytest.fixture
def sample(data_root):
    return f"{data_root}/sf0.01"


def test_predicts_power_for_every_engine(run, folder):
    rows = run(models.impute_horse_power).rows
    labels_sql = f"""SELECT id, {SPLIT_EXPR}, known FROM (SELECT id,
        nullif(try_cast(regexp_extract(horse_power, '^ *([0-9]{{1,4}}) *$', 1) AS INT), 0) AS known
        FROM engine_configs)"""
    assert_same_rows([row[:3] for row in rows], run_sql(folder, labels_sql)[1])
    can_train = any(row.split == "train" for row in rows)
    for row in rows:
        assert (
            0 < row.predicted_power < math.inf
            if can_train
            else row.predicted_power is None
        )


def test_predicts_drive_type_seen_in_training_for_every_vehicle(run, folder):
    rows = run(models.predict_drive_type).rows
    labels_sql = f"""SELECT DISTINCT id, {SPLIT_EXPR}, known FROM vehicles LEFT JOIN (
        SELECT vehicle_id AS id, min(config_id) AS known FROM vehicle_links WHERE branch = 'drive'
        GROUP BY 1 HAVING count(DISTINCT config_id) = 1
            AND known IN (SELECT id FROM chassis_configs WHERE branch = 'drive')
        ) USING (id) WHERE id IS NOT NULL"""
    assert_same_rows([row[:3] for row in rows], run_sql(folder, labels_sql)[1])
    training_labels = {row.known_drive_id for row in rows if row.split == "train"} or {
        None
    }
    assert {row.predicted_drive_id for row in rows} <= training_labels


def test_returns_anomaly_result_for_every_table_file(run, folder):
    files = [
        file
        for file in read_rows(folder, "json_files")
        if table_name_from_path(file["file_path"])
    ]
    results = run(models.unusual_deliveries).rows
    assert sorted(row.file_id for row in results) == sorted(
        file["file_id"] for file in files
    )
    assert all(row.is_unusual == bool(row.findings) for row in results)


def test_power_model_beats_baseline_without_label_leakage(spark, sample):
    engines_df = read_table(spark, sample, "engine_configs")
    rows = estimate_power(engines_df).collect()
    baseline = mean(row.known_power for row in rows if row.split == "train")
    test_rows = [row for row in rows if row.split == "test"]
    mae = mean(abs(row.predicted_power - row.known_power) for row in test_rows)
    assert mae < 0.4 * mean(abs(baseline - row.known_power) for row in test_rows)

    masked_power = F.when(F.col("id").rlike("[05]$"), "1").otherwise(
        F.col("horse_power")
    )
    masked_df = engines_df.withColumn("horse_power", masked_power).drop(
        "kilowatt_power", "power_output_id"
    )
    predictions = sorted(
        row.predicted_power for row in estimate_power(masked_df).collect()
    )
    assert predictions == pytest.approx(sorted(row.predicted_power for row in rows))


def test_power_model_trains_on_single_engine(spark):
    engines_df = create_input_df(spark, "engine_configs", [("1",), ("5",)])
    rows = estimate_power(engines_df.withColumn("horse_power", F.lit("90"))).collect()
    assert [row.predicted_power for row in rows] == pytest.approx([90, 90])


def test_drive_type_model_beats_baseline_without_label_leakage(spark, sample):
    tables = read_vehicle_tables(spark, sample)
    rows = predict_drive_types(tables).collect()
    baseline = mode(row.known_drive_id for row in rows if row.split == "train")
    test_rows = [row for row in rows if row.split == "test"]
    accuracy = mean(row.predicted_drive_id == row.known_drive_id for row in test_rows)
    assert accuracy > 0.3 + mean(baseline == row.known_drive_id for row in test_rows)

    masked_links_df = tables.links.where(
        "branch != 'drive' OR vehicle_id NOT RLIKE '[05]$'"
    )
    predictions_df = predict_drive_types(replace(tables, links=masked_links_df))
    assert_same_rows(
        predictions_df.select("vehicleid", "predicted_drive_id"),
        [(row.vehicleid, row.predicted_drive_id) for row in rows],
    )


def test_reports_anomalies_relative_to_table_history(spark):
    def build_payload(num_records=40, **fields):
        return json.dumps(
            [{"Id": record_id, **fields} for record_id in range(num_records)]
        )

    # Synthetic data: ten days of normal deliveries, then one file for each type of finding.
    baseline_payloads = [build_payload(38 + day % 5, Name="part") for day in range(10)]
    expected_findings = {
        build_payload(Name="part"): [],
        build_payload(2, Name="part"): ["too_small"],
        build_payload(900, Name="part"): ["too_large"],
        build_payload(Name=None): ["null_share:NAME"],
        build_payload(Title="part"): ["missing_key:NAME", "new_key:TITLE"],
        "[]": ["not_loadable:empty"],
    }
    files = [
        (
            index,
            index,
            "PCDB",
            "Parts.json",
            datetime(2026, 1, min(index + 1, 11)),
            payload,
        )
        for index, payload in enumerate([*baseline_payloads, *expected_findings])
    ]
    results = (
        detect_delivery_anomalies(create_input_df(spark, "json_files", files))
        .orderBy("file_id")
        .collect()
    )
    assert [row.findings for row in results] == [[]] * 10 + list(
        expected_findings.values()
    )
