"""List the files in landing folders and select the current archives.

A *landing* DataFrame has ``file_id``, ``dataset``, ``file_name``, ``modified_at`` and ``content``.
``file_id`` is the unique key and sort key, and may have any sortable type. For file system
listings, ``path`` and ``file_bytes`` replace ``content``, and tasks open files on demand.
"""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from axleyard.datasets import DATASETS, validate_dataset
from axleyard.functions.paths import strip_extension
from axleyard.scaling.sizing import metadata_frame
from axleyard.sources.storage import (
    LISTING_SCHEMA,
    FileArrivalSource,
    list_files,
    require_folder,
)


def scan_landing_folders(
    spark: SparkSession,
    folders: str | Mapping[str, str],
    streaming: bool = False,
    by_name: bool = False,
) -> DataFrame:
    """List all files in each dataset's folder non-recursively, regardless of name or size.

    ``folders`` maps dataset names to folders, or is an existing root with a subfolder per dataset.
    ``file_id`` sorts by modification time and then name, or by name alone if ``by_name`` is set.
    In streaming mode, a modified file is treated as a new file.
    """
    if isinstance(folders, str):
        root = require_folder(folders).rstrip("/")
        folders = {dataset: f"{root}/{dataset}" for dataset in DATASETS}
    if streaming:
        spark.dataSource.register(FileArrivalSource)
        files = spark.readStream.load(
            format=FileArrivalSource.name(), folders=json.dumps(dict(folders))
        )
    else:
        files = metadata_frame(spark, list_files(folders), LISTING_SCHEMA)
    timestamp_prefix = (
        [] if by_name else [F.lpad(F.col("micros").cast("string"), 19, "0")]
    )
    return files.select(
        F.concat_ws("/", *timestamp_prefix, "dataset", "file_name").alias("file_id"),
        "dataset",
        "file_name",
        F.timestamp_micros("micros").cast("timestamp_ntz").alias("modified_at"),
        "path",
        "file_bytes",
    )


def _routing_decision() -> Column:
    file_name = F.col("file_name")
    return (
        F.when(~F.col("dataset").isin(*DATASETS), "unknown_dataset")
        .when(file_name.contains("/"), "in_subfolder")
        .when(~F.lower(file_name).contains("current"), "not_current")
        .when(~file_name.endswith(".zip"), "not_zip")
        .otherwise("selected")
    )


def route_files(landing: DataFrame) -> DataFrame:
    """Mark current archives as 'selected', and all other files with the reason they are skipped."""
    size = (
        F.col("file_bytes") if "path" in landing.columns else F.octet_length("content")
    )
    return landing.withColumn("decision", _routing_decision()).select(
        "file_id",
        "dataset",
        "file_name",
        "decision",
        F.when(F.col("decision") == "selected", strip_extension("file_name")).alias(
            "unpack_folder"
        ),
        size.cast("bigint").alias("size_bytes"),
    )


def select_current_archives(
    landing: DataFrame, datasets: Sequence[str] = DATASETS
) -> DataFrame:
    """Return the files in the given datasets that ``route_files`` marks as 'selected'."""
    in_datasets = F.col("dataset").isin(
        [validate_dataset(dataset) for dataset in datasets]
    )
    return landing.where(in_datasets & (_routing_decision() == "selected"))
