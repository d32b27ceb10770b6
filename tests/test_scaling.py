"""Check that skew-handling utilities return exact results and spread hot keys across partitions."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from axleyard.scaling.folders import FolderManager
from axleyard.scaling.graphs import connected_components, resolve_chains
from axleyard.scaling.joins import skew_aware_left_join, lookup_join
from axleyard.scaling.ordering import first_per_key, with_previous_row, with_prefix_sum
from axleyard.scaling.scratch import ScratchSpace, get_checkpoint_folder
from axleyard.scaling.sizing import fits_broadcast, metadata_frame
from axleyard.scaling.slicing import with_slices
from tests.brute_force import components
from tests.helpers import assert_same_rows, get_input_files, get_physical_plan


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where a third of the rows have key 0 and another third a null key."""
    key_expr = "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id END AS key"
    return spark.range(0, 6000, numPartitions=8).selectExpr("id", key_expr)


def get_max_key_count_per_partition(df):
    counts_df = (
        df.withColumn("task", F.spark_partition_id()).groupBy("task", "key").count()
    )
    return counts_df.agg(F.max("count")).first()[0]


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, as_if_large, skewed, how):
    lookup_df = spark.range(3000).selectExpr("id DIV 2 AS key", "id AS found")
    assert_same_rows(
        lookup_join(skewed, lookup_df, ["key"], how), skewed.join(lookup_df, "key", how)
    )


def test_salted_join_distributes_hot_and_null_keys(spark, as_if_large, skewed):
    joined_df = lookup_join(skewed, spark.range(3000).toDF("key"), ["key"], "left")
    assert "Broadcast" not in get_physical_plan(joined_df)
    assert get_max_key_count_per_partition(joined_df) <= 1000


def test_skew_aware_join_distributes_right_side_hot_keys(spark, as_if_large, skewed):
    left_df = spark.range(12).selectExpr("nullif(id DIV 2, 5) AS key", "id AS link")
    joined_df = skew_aware_left_join(left_df, skewed, ["key"])
    assert_same_rows(joined_df, left_df.join(skewed, "key", "left"))
    assert get_max_key_count_per_partition(joined_df) <= 2000


def test_small_lookup_is_broadcast_without_shuffling_fact_table(spark, skewed):
    plan = get_physical_plan(lookup_join(skewed, spark.range(9).toDF("key"), ["key"]))
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan


def test_large_lookup_is_not_broadcast_despite_small_file_size(spark, skewed):
    with ScratchSpace(spark) as scratch:
        lookup_df = scratch.store(spark.range(3_000_000).selectExpr("id DIV 4 AS key"))
        assert fits_broadcast(lookup_df)
        assert "Broadcast" not in get_physical_plan(
            lookup_join(skewed, lookup_df, ["key"], "left")
        )


def test_first_per_key_reduces_rows_before_shuffle(skewed):
    assert "Partial" in get_physical_plan(first_per_key(skewed, ["key"], ["id"]))


def test_slice_assignment_is_independent_of_row_order(spark):
    def assign_slices(numbers):
        df = metadata_frame(
            spark, [("hot", n) for n in numbers], "key string, number int"
        )
        sliced_df = with_slices(df.coalesce(1), "key", {"hot": [4, 2]}, side=0)
        return sliced_df.repartition("key", "slice")

    assert_same_rows(
        assign_slices(range(50)), assign_slices(random.Random(1).sample(range(50), 50))
    )


def test_prefix_sum_matches_window_sum(skewed):
    df = skewed.dropna().withColumn("id", F.col("id") - 100)
    preceding_window = (
        Window.partitionBy("key")
        .orderBy("id")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    amount = F.col("id") % 7
    expected_df = df.select(
        "key", "id", F.coalesce(F.sum(amount).over(preceding_window), F.lit(0))
    )
    assert_same_rows(
        with_prefix_sum(df, ["key"], "id", amount, block_bits=5), expected_df
    )


def test_previous_row_matches_lag_across_range_partitions(spark, as_if_large, skewed):
    df = skewed.dropna()
    expected_df = df.select(
        "*", F.lag(F.struct("id")).over(Window.partitionBy("key").orderBy("id"))
    )
    with ScratchSpace(spark) as scratch:
        assert_same_rows(with_previous_row(df, ["key"], ["id"], scratch), expected_df)


def test_resolves_long_chains_and_returns_null_for_cycles(spark):
    chain_edges = [(node, node + 1) for node in range(700)]
    cyclic_edges = [(1000 + step, 1000 + (step + 1) % 5) for step in range(5)] + [
        (999, 1000),
        (-1, -1),
    ]
    edges_df = metadata_frame(spark, chain_edges + cyclic_edges, "node int, target int")
    expected = [(*edge, 700, 700 - edge[0]) for edge in chain_edges]
    expected += [(*edge, None, None) for edge in cyclic_edges]
    with ScratchSpace(spark) as scratch:
        assert_same_rows(resolve_chains(edges_df, scratch), expected)


def test_connected_components_on_path_star_and_random_graphs(spark):
    rng = random.Random(2)
    edges = [(node, node + 1) for node in range(400)] + [
        (500, node) for node in range(501, 900)
    ]
    edges += [tuple(rng.sample(range(1000, 1400), 2)) for _ in range(200)]
    with ScratchSpace(spark) as scratch:
        labels_df = connected_components(
            metadata_frame(spark, edges, "a int, b int"), scratch
        )
        components_df = (
            labels_df.groupBy("leader")
            .agg(F.sort_array(F.collect_list("node")))
            .drop("leader")
        )
        assert_same_rows(
            components_df, [(sorted(nodes),) for nodes in components(edges)]
        )


def test_scratch_tables_use_checkpoint_directory_and_are_deleted_on_exit(spark):
    with ScratchSpace(spark) as scratch:
        files = get_input_files(scratch.store(spark.range(9)))
        checkpoint_dir = get_checkpoint_folder(spark).removeprefix("file:")
        assert files and all(
            file.exists() and file.is_relative_to(checkpoint_dir) for file in files
        )
    assert not any(file.exists() for file in files)


def test_folder_manager_does_not_remove_unmanaged_folders(spark, tmp_path):
    assert not FolderManager(spark).remove(str(tmp_path))
    assert tmp_path.exists()
