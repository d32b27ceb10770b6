"""Join helpers with size-checked broadcasts and salting for hot keys."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from functools import cache

from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from axleyard.scaling.sizing import (
    estimated_bytes,
    fits_broadcast,
    has_few_rows,
    hint_hash_join_if_small,
    shuffle_partitions,
)

SAMPLE_BYTES = 1 << 20
MIN_SAMPLE_FRACTION = 0.001

HotKeyFinder = Callable[[DataFrame, Sequence[str]], list[int]]


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames by name, as a balanced tree to keep plan analysis fast."""
    dfs = list(dfs)
    if len(dfs) < 2:
        return dfs[0]
    middle = len(dfs) // 2
    return union_all(dfs[:middle]).unionByName(union_all(dfs[middle:]))


def _sample(rows: DataFrame, keys: Sequence[str], *extra_cols: str) -> DataFrame:
    fraction = min(
        1.0, max(MIN_SAMPLE_FRACTION, SAMPLE_BYTES / max(1, estimated_bytes(rows)))
    )
    return rows.select(F.xxhash64(*keys).alias("key_hash"), *extra_cols).sample(
        fraction, seed=0
    )


def _select_hot_keys(counts: Sequence[Row], partitions: int) -> list[int]:
    """Return the key hashes whose row count exceeds the average per partition.

    The largest count is the rollup total, which has a null hash.
    """
    threshold = max([1, *(row["count"] / partitions for row in counts)])
    hot_hashes = (row.key_hash for row in counts if row["count"] > threshold)
    return [key_hash for key_hash in hot_hashes if key_hash is not None]


def hot_key_hashes(rows: DataFrame, keys: Sequence[str]) -> list[int]:
    """Sample the rows and return the hashes of keys large enough to fill a shuffle partition."""
    partitions = shuffle_partitions(rows.sparkSession)
    counts = _sample(rows, keys).rollup("key_hash").count().where("count > 1")
    return _select_hot_keys(
        counts.orderBy(F.desc("count")).take(partitions + 1), partitions
    )


def make_hot_key_finder(source: DataFrame) -> HotKeyFinder:
    """Return a finder that samples ``source``, to avoid recomputing a join derived from it."""
    return lambda _joined, keys: hot_key_hashes(source, keys)


def make_hot_key_finder_factory(
    rows: DataFrame, group_col: str, keys: Sequence[str]
) -> Callable[[str], HotKeyFinder]:
    """Return a factory of hot key finders for a few joins, one per value of ``group_col``.

    The finders share a single sample, which is computed lazily on first use.
    """
    partitions = shuffle_partitions(rows.sparkSession)

    @cache
    def top_keys() -> list[Row]:
        counts = _sample(rows, keys, group_col).rollup(group_col, "key_hash").count()
        rank = F.row_number().over(
            Window.partitionBy(group_col).orderBy(F.desc("count"))
        )
        ranked = counts.where("count > 1").withColumn("place", rank)
        return ranked.where(F.col("place") <= partitions + 1).collect()

    def make_finder(name: str) -> HotKeyFinder:
        return lambda *_: _select_hot_keys(
            [r for r in top_keys() if r[group_col] == name], partitions
        )

    return make_finder


def lookup_join(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    find_hot: HotKeyFinder = hot_key_hashes,
) -> DataFrame:
    """Join a possibly skewed fact table to a lookup table with few rows per key.

    A lookup that is small in both bytes and rows is broadcast to avoid shuffling the facts.
    Otherwise, fact rows with a hot key (including null) are salted and the matching lookup rows are
    replicated for every salt. The salt comes from the input partition ID, so it is deterministic
    across task retries. ``how`` is 'inner', 'left', 'left_semi' or 'left_anti'.
    """
    keys = list(keys)
    if fits_broadcast(lookup):
        if has_few_rows(lookup):
            return facts.join(F.broadcast(lookup), keys, how)
        lookup = lookup.hint("merge")
    hot_hashes = [] if fits_broadcast(facts) else find_hot(facts, keys)
    if not hot_hashes:
        return facts.join(lookup, keys, how)
    num_salts = shuffle_partitions(facts.sparkSession)
    is_hot = F.xxhash64(*keys).isin(hot_hashes)
    fact_salt = F.when(is_hot, F.spark_partition_id() % num_salts).otherwise(0)
    lookup_salts = F.explode(
        F.sequence(F.lit(0), F.when(is_hot, num_salts - 1).otherwise(0))
    )
    salted_facts = facts.withColumn("_salt", fact_salt)
    salted_lookup = lookup.withColumn("_salt", lookup_salts)
    return salted_facts.join(salted_lookup, [*keys, "_salt"], how).drop("_salt")


def skew_aware_left_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    find_hot_left: HotKeyFinder = hot_key_hashes,
    find_hot_right: HotKeyFinder = hot_key_hashes,
) -> DataFrame:
    """Left join two DataFrames, handling hot keys on either side.

    A key that is hot on the right always has a match, so it uses an inner join with sides swapped.
    """
    keys = list(keys)
    right = right.dropna(subset=keys)
    hashes = [] if fits_broadcast(right) else find_hot_right(right, keys)
    if not hashes:
        return lookup_join(left, right, keys, "left", find_hot_left)
    is_hot = F.xxhash64(*keys).isin(hashes)
    # Safe to broadcast: the number of hot keys is bounded by the partition count.
    hot_keys = F.broadcast(right.where(is_hot).select(*keys).distinct())
    cold_left = left.join(hot_keys, keys, "left_anti")
    cold_df = lookup_join(cold_left, right.where(~is_hot), keys, "left", find_hot_left)
    hot_df = lookup_join(
        right.where(is_hot), left.where(is_hot), keys, "inner", lambda *_: hashes
    )
    return cold_df.unionByName(hot_df)


def flag_matches(
    df: DataFrame,
    distinct_keys: DataFrame,
    flag_col: str,
    find_hot: HotKeyFinder = hot_key_hashes,
) -> DataFrame:
    """Add boolean ``flag_col``, true where a row matches ``distinct_keys`` on all its columns."""
    lookup = distinct_keys.withColumn(flag_col, F.lit(True))
    return lookup_join(df, lookup, distinct_keys.columns, "left", find_hot).fillna(
        False, [flag_col]
    )


def _filter_by_keys(
    rows: DataFrame,
    keys_df: DataFrame,
    keys: Sequence[str],
    how: str,
    find_hot: HotKeyFinder,
) -> DataFrame:
    # Wrapping the join keys in a struct makes the comparison null-safe. A struct hashes the same
    # as its fields, so ``find_hot`` can sample either form.
    join_key = F.struct(*keys).alias("_key")
    lookup = hint_hash_join_if_small(keys_df.select(join_key).distinct())
    return lookup_join(
        rows.select("*", join_key), lookup, ["_key"], how, find_hot
    ).drop("_key")


def null_safe_semi_join(
    rows: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    find_hot: HotKeyFinder = hot_key_hashes,
) -> DataFrame:
    """Return the rows whose key is in ``right``, using null-safe equality."""
    return _filter_by_keys(rows, right, keys, "left_semi", find_hot)


def null_safe_anti_join(
    rows: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    find_hot: HotKeyFinder = hot_key_hashes,
) -> DataFrame:
    """Return the rows whose key is not in ``right``, using null-safe equality."""
    return _filter_by_keys(rows, right, keys, "left_anti", find_hot)
