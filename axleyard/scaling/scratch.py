"""Scratch folders on shared storage, where intermediate results survive executor loss."""

from __future__ import annotations

import re
import tempfile
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession

from axleyard.scaling.folders import FolderManager
from axleyard.scaling.sizing import fits_broadcast


def get_checkpoint_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``; only a local session may leave it unset."""
    context = spark.sparkContext
    configured = (
        spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    )
    if configured:
        return configured.rstrip("/")
    if not re.fullmatch(r"local(\[.*\])?", context.master):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="axleyard-"))
    return context.getCheckpointDir()


def new_scratch_folder(spark: SparkSession, label: str) -> str:
    """Return a unique path under the checkpoint folder."""
    return f"{get_checkpoint_folder(spark)}/axleyard-{label}-{uuid4().hex}"


def store(df: DataFrame, folder: str, *partition_by: str) -> DataFrame:
    """Write ``df`` as Parquet and read it back. The folder must not already exist."""
    df.write.partitionBy(*partition_by).parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def materialize(df: DataFrame, label: str, *partition_by: str) -> DataFrame:
    """Compute ``df`` once and truncate its lineage; the files are kept to back the lazy result.

    Unlike a checkpoint, the copy gives the optimizer accurate size statistics and supports pruning.
    """
    return store(df, new_scratch_folder(df.sparkSession, label), *partition_by)


def with_accurate_size_stats(df: DataFrame, label: str) -> DataFrame:
    """Materialize ``df`` so join planning sees its true size, unless it is already broadcastable.

    The optimizer's estimate assumes that filters remove no rows.
    """
    return df if fits_broadcast(df) else materialize(df, label)


class ScratchSpace:
    """Context manager that stores a job's intermediate tables and deletes them on exit."""

    def __init__(self, spark: SparkSession) -> None:
        self._folders = FolderManager(spark)
        self._parent = f"{get_checkpoint_folder(spark)}/axleyard-staging"

    def __enter__(self) -> ScratchSpace:
        return self

    def __exit__(self, *_exc_info: object) -> None:
        self._folders.remove_all()

    def store(self, df: DataFrame, *partition_by: str) -> DataFrame:
        """Materialize ``df``; the result is only readable inside the ``with`` block."""
        return store(df, self._folders.new(self._parent), *partition_by)

    def store_counting(
        self, df: DataFrame, condition: Column | None = None
    ) -> tuple[DataFrame, int]:
        """Store ``df`` and return it with a count of all rows, or those matching ``condition``."""
        stored = self.store(df)
        return (
            stored,
            (stored if condition is None else stored.where(condition)).count(),
        )
