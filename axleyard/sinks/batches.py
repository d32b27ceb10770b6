"""Parquet tables written in numbered batches with exactly-once semantics.

Each write attempt uses its own folder, and is committed only once Spark adds the ``_SUCCESS``
marker. A batch replayed after a restart is therefore either skipped or written to a new folder,
and nothing is overwritten.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import lru_cache
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from axleyard.scaling.folders import find_paths, folder_bytes, path_basename
from axleyard.scaling.joins import (
    HotKeyFinder,
    hot_key_hashes,
    null_safe_semi_join,
    null_safe_anti_join,
)
from axleyard.scaling.scratch import ScratchSpace
from axleyard.scaling.sizing import can_broadcast_keys

BUCKETS = 4096
_METADATA_COLUMNS = ("_cleared", "_batch", "_bucket")


class _BatchStore:
    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark = spark
        self._folder = folder
        self._schema: StructType | None = None
        self._known: dict[int, str] = {}

    def _look_for(self, id_pattern: str) -> bool:
        markers = find_paths(
            self._spark, self._folder, f"batch-{id_pattern}/*/_SUCCESS"
        )
        for marker in markers:
            batch_id = int(marker.split("/")[-3].removeprefix("batch-"))
            self._known.setdefault(batch_id, marker.removesuffix("/_SUCCESS"))
        return bool(markers)

    def _finished(self) -> dict[int, str]:
        """Map committed batch IDs to folders. After one full listing, probe only the next ID."""
        while self._look_for(f"{max(self._known) + 1:08d}" if self._known else "*"):
            continue
        return self._known

    def next_batch(self) -> int:
        """Return the ID after the latest committed batch, or 0 if there is none."""
        return max(self._finished(), default=-1) + 1

    def holds(self, batch_id: int) -> bool:
        """Check whether the batch is committed."""
        return batch_id in self._finished()

    def _write(self, batch_id: int, start_id: int, df: DataFrame) -> None:
        """Write a batch that covers batch IDs ``start_id`` through ``batch_id``."""
        writer = df.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        )
        writer.parquet(
            f"{self._folder}/batch-{batch_id:08d}/since-{start_id}-{uuid4().hex}"
        )
        self._schema = df.schema
        self._look_for(f"{batch_id:08d}")

    def _read(self, folders: Sequence[str]) -> DataFrame:
        if not folders:
            raise FileNotFoundError(f"{self._folder} holds no finished batch")
        reader = (
            self._spark.read.schema(self._schema) if self._schema else self._spark.read
        )
        return reader.parquet(*folders)


class BatchLog(_BatchStore):
    """An append-only table."""

    def append(self, batch_id: int, df: DataFrame) -> None:
        """Append a batch, skipping it if it is already committed."""
        if not self.holds(batch_id):
            self._write(batch_id, batch_id, df)

    def read(self) -> DataFrame:
        """Read all committed batches."""
        return self._read(list(self._finished().values()))


def _parse_start_batch(layer_path: str) -> int:
    return int(path_basename(layer_path).split("-")[1])


class KeyedTable(_BatchStore):
    """A merge-on-read table in which each batch replaces all rows for the keys it contains.

    A batch writes only its own rows, as a *layer* that readers merge over earlier ones. Beyond
    ``max_layers``, a write also compacts the most recent layers of similar size, so a large layer
    is rewritten only once the changes reach half its size. Null is a valid key.

    If ``lookup_by`` is set, layers are sorted by a hash bucket of those key columns, so that
    ``rows_of`` reads only the Parquet pages of the buckets it needs.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        keys: Sequence[str],
        lookup_by: Sequence[str] = (),
        max_layers: int = 16,
    ) -> None:
        super().__init__(spark, folder)
        self._keys = list(keys)
        self._bucket = F.pmod(F.xxhash64(*lookup_by), BUCKETS) if lookup_by else None
        self._max_layers = max_layers
        self._hot_keys = lru_cache(
            lambda layer, keys: hot_key_hashes(self._read([layer]), keys)
        )

    def upsert(
        self, batch_id: int, df: DataFrame, cleared: DataFrame | None = None
    ) -> None:
        """Replace the rows for the keys in ``df`` or ``cleared``, unless the batch is committed."""
        committed = self._finished()
        if batch_id in committed:
            return
        if batch_id < max(committed, default=0):
            raise ValueError(
                f"batch {batch_id} comes before a batch that is already stored"
            )
        layer = df.withColumn("_cleared", F.lit(False))
        start_id = batch_id
        if committed and cleared is not None:
            tombstones = cleared.select(
                *self._keys, F.lit(True).alias("_cleared")
            ).distinct()
            layer = layer.unionByName(tombstones, allowMissingColumns=True)
        layer = layer.withColumn("_batch", F.lit(batch_id))
        if self._bucket is not None:
            layer = layer.withColumn("_bucket", self._bucket)
        if layers_to_compact := self._due_for_merging():
            base, *deltas = layers_to_compact
            changes = layer.unionByName(self._read(deltas)) if deltas else layer
            layer = self._overlay(self._read([base]), changes)
            start_id = _parse_start_batch(base)
            if start_id == min(committed):
                layer = layer.where("NOT _cleared")
        if self._bucket is not None:
            layer = layer.sortWithinPartitions("_bucket")
        self._write(batch_id, start_id, layer)

    def accumulate(
        self,
        batch_id: int,
        df: DataFrame,
        agg_funcs: Mapping[str, Callable[[str], Column]],
    ) -> None:
        """Merge rows into one stored row per key, using each column's aggregate function."""

        def aggregate(input_df: DataFrame) -> DataFrame:
            agg_exprs = (
                agg_func(name).alias(name) for name, agg_func in agg_funcs.items()
            )
            return input_df.groupBy(*self._keys).agg(*agg_exprs)

        if not self.next_batch():
            self.upsert(batch_id, aggregate(df))
        elif not self.holds(batch_id):
            with ScratchSpace(self._spark) as scratch:
                updates = scratch.store(aggregate(df))
                existing = self.rows_of(updates.select(*self._keys))
                self.upsert(batch_id, aggregate(updates.unionByName(existing)))

    def read(self, key_filter: Column | None = None) -> DataFrame:
        """Read the current snapshot, pushing ``key_filter`` (key columns only) to each scan."""
        predicate = F.lit(True) if key_filter is None else key_filter
        return self._current(None, lambda layers: self._read(layers).where(predicate))

    def read_in_place(self) -> DataFrame:
        """Read the current snapshot, broadcasting the changed keys to avoid shuffling wide rows.

        Falls back to ``read``, which shuffles the rows, if there are too many keys to broadcast.
        """
        layers = self._layers()
        if len(layers) < 2:
            return self.read()
        keys = [
            F.col(key).alias(f"_key_{index}") for index, key in enumerate(self._keys)
        ]
        latest = (
            self._read(layers[1:]).groupBy(*keys).agg(F.max("_batch").alias("_newest"))
        )
        if not can_broadcast_keys(latest):
            return self.read()
        is_outdated = [
            F.col(key).eqNullSafe(latest[index]) for index, key in enumerate(self._keys)
        ]
        is_outdated.append(F.col("_batch") < F.col("_newest"))
        df = self._read(layers).where("NOT _cleared")
        return df.join(F.broadcast(latest), is_outdated, "left_anti").drop(
            *_METADATA_COLUMNS
        )

    def rows_of(self, keys: DataFrame, before: int | None = None) -> DataFrame:
        """Look up the rows matching ``keys``, in the current snapshot or before the given batch.

        ``keys`` holds a subset of the key columns, which must include all of ``lookup_by``.
        """
        predicate = "true"
        if self._bucket is not None:
            buckets = [
                f"{bucket}L"
                for (bucket,) in keys.select(self._bucket).distinct().collect()
            ]
            # With more buckets than this, the filter would prune almost no Parquet pages.
            if len(buckets) < BUCKETS // 4:
                predicate = f"_bucket IN ({', '.join(buckets) or 'NULL'})"

        def read_matching(layers: Sequence[str]) -> DataFrame:
            df = self._read(layers).where(predicate)
            return null_safe_semi_join(
                df, keys, keys.columns, self._hot_in(layers, keys.columns)
            )

        return self._current(before, read_matching)

    def written_by(self, batch_id: int) -> DataFrame:
        """Return the rows upserted by a committed batch."""
        layer = self._read([self._finished()[batch_id]])
        return layer.where(f"_batch = {batch_id} AND NOT _cleared").drop(
            *_METADATA_COLUMNS
        )

    def groups_changed_by(self, batch_id: int, group_keys: Sequence[str]) -> DataFrame:
        """Return all rows of the groups in which the batch upserted a row."""
        if list(self._finished()) == [batch_id]:
            return self.read()
        return self.rows_of(self.written_by(batch_id).select(*group_keys))

    def _layers(self, before: int | None = None) -> list[str]:
        """Return the layer folders that make up the snapshot, oldest first."""
        layers = []
        for batch_id, folder in sorted(self._finished().items(), reverse=True):
            if before is None or batch_id < before:
                layers.append(folder)
                before = _parse_start_batch(folder)
        return layers[::-1]

    def _due_for_merging(self) -> list[str]:
        layers = self._layers()
        selected = []
        total_bytes = 0
        for layer in reversed(layers if len(layers) > self._max_layers else []):
            layer_bytes = folder_bytes(self._spark, layer)
            if selected and layer_bytes > 2 * total_bytes:
                break
            selected = [layer, *selected]
            total_bytes = total_bytes + layer_bytes
        return selected

    def _hot_in(self, layers: Sequence[str], keys: Sequence[str]) -> HotKeyFinder:
        """Return a hot key finder for the layers. They are immutable, so each is sampled once."""
        return lambda *_: sorted(
            {h for layer in layers for h in self._hot_keys(layer, (*keys,))}
        )

    def _current(
        self, before: int | None, read: Callable[[Sequence[str]], DataFrame]
    ) -> DataFrame:
        layers = self._layers(before)
        base, deltas = layers[:1], layers[1:]
        df = read(base)
        if deltas:
            changes = read(deltas)
            df = null_safe_anti_join(
                df, changes, self._keys, self._hot_in(base, self._keys)
            )
            if len(deltas) > 1:
                changes = self._newest(
                    changes, self._hot_in(deltas, [*self._keys, "_batch"])
                )
            df = df.unionByName(changes).where("NOT _cleared")
        return df.drop(*_METADATA_COLUMNS)

    def _newest(
        self, changes: DataFrame, find_hot: HotKeyFinder = hot_key_hashes
    ) -> DataFrame:
        latest = changes.groupBy(*self._keys).agg(F.max("_batch").alias("_batch"))
        return null_safe_semi_join(changes, latest, latest.columns, find_hot)

    def _overlay(self, base: DataFrame, changes: DataFrame) -> DataFrame:
        return null_safe_anti_join(base, changes, self._keys).unionByName(
            self._newest(changes)
        )
