"""Compare table versions across dated snapshots, the live layer and the history layer.

All tables are compared in one job. Rows are grouped by content, never by table alone, so a very
large table is distributed across the cluster instead of causing skew.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from axleyard.datasets import HISTORY, LIVE, SNAPSHOT
from axleyard.functions.cells import get_cells_at, find_column_indices
from axleyard.sources.stacked import TABLE_KEY, StackedTables, with_common_columns


def _build_version_pairs(entries: DataFrame, old: Column, new: Column) -> DataFrame:
    """Return pairs of catalog entries, identified by ``pair_id``, with their common columns."""
    common_columns = F.array_intersect(new["column_names"], old["column_names"])
    return entries.select(
        *TABLE_KEY,
        new["table_id"].alias("pair_id"),
        old.alias("old"),
        new.alias("new"),
        common_columns.alias("column_names"),
    )


def _pair_consecutive_versions(stack: StackedTables, *layers: str) -> DataFrame:
    successors = stack.versions(*layers).where(F.col("previous").isNotNull())
    return _build_version_pairs(
        successors, F.col("previous"), F.struct("table_id", "version", "column_names")
    )


def _align_rows(stack: StackedTables, pairs: DataFrame) -> DataFrame:
    """Project both versions onto the pair's ``column_names``; ``sign`` is -1 for old, 1 for new."""

    def build_side(side: str, sign: int) -> Column:
        positions = find_column_indices("column_names", f"{side}.column_names").alias(
            "positions"
        )
        return F.struct(f"{side}.table_id", positions, F.lit(sign).alias("sign"))

    comparable = pairs.where(F.array_size("column_names") > 0)
    sides = comparable.select(
        "pair_id", F.inline(F.array(build_side("old", -1), build_side("new", 1)))
    )
    cells = get_cells_at("cells", "positions").alias("cells")
    return stack.rows_of(sides).select("pair_id", "sign", cells)


def _compute_row_deltas(stack: StackedTables, pairs: DataFrame) -> DataFrame:
    rows = _align_rows(stack, pairs)
    return (
        rows.groupBy("pair_id", "cells")
        .agg(F.sum("sign").alias("delta"))
        .where("delta != 0")
    )


def diff_rows(stack: StackedTables) -> DataFrame:
    """Return the rows added (``delta`` > 0) or removed by each release, from snapshots to live."""
    pairs = _pair_consecutive_versions(stack, SNAPSHOT, LIVE)
    return stack.annotate(_compute_row_deltas(stack, pairs), pairs, "pair_id").select(
        *TABLE_KEY,
        F.col("old.version").alias("old_version"),
        F.col("new.version").alias("new_version"),
        "column_names",
        "cells",
        "delta",
    )


def detect_schema_drift(stack: StackedTables) -> DataFrame:
    """Return added, dropped and moved columns, with the number of non-null values affected."""

    def get_position(side: str) -> Column:
        ordinal = F.array_position(f"{side}.column_names", F.col("column_name"))
        return (F.nullif(ordinal, F.lit(0)) - 1).cast("int")

    old_pos = get_position("old")
    new_pos = get_position("new")
    names = F.explode(F.array_union("old.column_names", "new.column_names"))
    columns = _pair_consecutive_versions(stack, SNAPSHOT, LIVE, HISTORY).withColumn(
        "column_name", names
    )
    change = (
        F.when(old_pos.isNull(), "added")
        .when(new_pos.isNull(), "dropped")
        .otherwise("moved")
    )
    changes = columns.where(~old_pos.eqNullSafe(new_pos)).select(
        *TABLE_KEY,
        F.col("new.version").alias("new_version"),
        "column_name",
        F.col("old.version").alias("old_version"),
        change.alias("change"),
        old_pos.alias("old_position"),
        new_pos.alias("new_position"),
        F.nvl2(new_pos, "new.table_id", "old.table_id").alias("table_id"),
        F.coalesce(new_pos, old_pos).alias("position"),
    )
    keys = ["table_id", "position"]
    non_null_count = F.count(F.get("cells", "position")).alias("filled_cells")
    counts = (
        stack.rows_of(changes.select(*keys).distinct())
        .groupBy(*keys)
        .agg(non_null_count)
    )
    return changes.join(counts, keys, "left").fillna(0, ["filled_cells"]).drop(*keys)


def diff_pending_cells(stack: StackedTables) -> DataFrame:
    """Return the cells that the next publish would change.

    Rows are matched on the live table's first column. Only keys unique on both sides are compared.
    """
    pairs = _build_version_pairs(stack.twins(), F.col("live"), F.col("history"))
    key = F.get("old.column_names", 0)
    key_first = F.array_union(F.array(key), "column_names")
    pairs = pairs.where(F.array_contains("column_names", key)).withColumn(
        "column_names", key_first
    )
    rows = _align_rows(stack, pairs).withColumn("key_value", F.col("cells")[0])
    changed_keys = (
        rows.where(F.col("key_value").isNotNull())
        .groupBy("pair_id", "key_value")
        .agg(
            F.count("*").alias("row_count"),
            F.max(F.when(F.col("sign") < 0, F.col("cells"))).alias("old_value"),
            F.max(F.when(F.col("sign") > 0, F.col("cells"))).alias("new_value"),
        )
        .where("row_count = 2 AND old_value != new_value")
    )
    changed_rows = stack.annotate(changed_keys, pairs, "pair_id")
    cells = F.arrays_zip(
        F.col("column_names").alias("column_name"), "old_value", "new_value"
    )
    return changed_rows.select(*TABLE_KEY, "key_value", F.inline(cells)).where(
        "old_value IS DISTINCT FROM new_value"
    )


def reconcile_live_with_history(stack: StackedTables) -> DataFrame:
    """Report whether each table matches between live and history, and how many rows differ."""
    entries = stack.twins(stack.with_row_counts(stack.tables(LIVE, HISTORY)))
    deltas = _compute_row_deltas(
        stack, _build_version_pairs(stack.twins(), F.col("live"), F.col("history"))
    )
    added = (
        deltas.where("delta > 0")
        .groupBy("pair_id")
        .agg(F.sum("delta").alias("surplus"))
    )
    pairs = _build_version_pairs(entries, F.col("live"), F.col("history")).join(
        added, "pair_id", "left"
    )
    live_rows = F.col("old.row_count")
    history_rows = F.col("new.row_count")
    only_history = F.when(
        F.array_size("column_names") > 0, F.coalesce("surplus", F.lit(0))
    )
    only_live = only_history + live_rows - history_rows
    state = (
        F.when(F.col("new").isNull(), "live_only")
        .when(F.col("old").isNull(), "history_only")
        .when(F.col("old.column_names") != F.col("new.column_names"), "columns_differ")
        .when(only_live + only_history > 0, "rows_differ")
        .otherwise("identical")
    )
    return pairs.select(
        *TABLE_KEY,
        state.alias("state"),
        live_rows.alias("live_rows"),
        history_rows.alias("history_rows"),
        only_live.alias("only_live"),
        only_history.alias("only_history"),
    )


def compute_row_validity_ranges(stack: StackedTables) -> DataFrame:
    """Return each distinct row's contiguous version ranges across snapshots and live."""
    versions = with_common_columns(stack.versions(SNAPSHOT, LIVE), "version_no")
    row_versions = (
        stack.rows_of(versions)
        .groupBy("lineage_id", get_cells_at("cells", "positions").alias("cells"))
        .agg(F.sort_array(F.collect_set("version_no")).alias("held"))
    )
    range_starts = F.filter(
        "held", lambda version_no: ~F.array_contains("held", version_no - 1)
    )
    range_ends = F.filter(
        "held", lambda version_no: ~F.array_contains("held", version_no + 1)
    )
    bounds = F.inline(F.arrays_zip(range_starts, range_ends)).alias(
        "first_no", "last_no"
    )
    ranges = row_versions.select("lineage_id", "cells", bounds)
    sorted_versions = F.sort_array(F.collect_list(F.struct("version_no", "version")))
    versions_by_table = versions.groupBy("lineage_id", *TABLE_KEY, "common_columns")
    version_labels = versions_by_table.agg(sorted_versions["version"].alias("labels"))
    return stack.annotate(ranges, version_labels, "lineage_id").selectExpr(
        *TABLE_KEY,
        "common_columns AS column_names",
        "cells",
        "labels[first_no] AS first_version",
        "labels[last_no] AS last_version",
        "last_no - first_no + 1 AS versions",
        f"labels[last_no] = '{LIVE}' AS is_current",
    )


def estimate_version_similarity(
    stack: StackedTables, lg_sketch_size: int = 12
) -> DataFrame:
    """Estimate the Jaccard similarity of distinct rows for every pair of versions of a table.

    Each version is aggregated into a theta sketch in one scan, so no rows are shuffled and only
    sketches are compared. The standard error is at most ``0.5 / sqrt(2 ** lg_sketch_size)``.
    """
    versions = with_common_columns(stack.tables(), "table_id")
    # xxhash64 skips nulls, so serialise the row to JSON first to preserve their positions.
    row_hash = F.xxhash64(F.to_json(get_cells_at("cells", "positions")))
    sketches = (
        stack.rows_of(versions)
        .groupBy("table_id")
        .agg(
            F.count("*").alias("rows"),
            F.theta_sketch_agg(row_hash, lg_sketch_size).alias("sketch"),
        )
    )
    version_sketches = versions.join(sketches, "table_id", "left").fillna(0, ["rows"])
    version = F.struct("table_id", "rows", "sketch")
    tables = version_sketches.groupBy(*TABLE_KEY).agg(
        F.collect_list(version).alias("versions")
    )
    other_versions = F.filter(
        "versions", lambda other: other["table_id"] > F.col("a.table_id")
    )
    pairs = tables.withColumn("a", F.explode("versions")).withColumn(
        "b", F.explode(other_versions)
    )

    union = F.theta_union("a.sketch", "b.sketch", lg_sketch_size)
    # Intersect with the union so both use the same sampling rate and equal sets score exactly 1.
    intersection = F.theta_intersection(
        F.theta_intersection("a.sketch", "b.sketch"), union
    )
    jaccard = F.try_divide(
        F.theta_sketch_estimate(intersection), F.theta_sketch_estimate(union)
    )
    both_empty = F.col("a.rows") + F.col("b.rows") == 0
    return pairs.select(
        F.col("a.table_id").alias("table_id_a"),
        F.col("b.table_id").alias("table_id_b"),
        *TABLE_KEY,
        F.col("a.rows").alias("rows_a"),
        F.col("b.rows").alias("rows_b"),
        F.coalesce(jaccard, both_empty.cast("double")).alias("similarity"),
    )
