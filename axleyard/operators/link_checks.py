"""Check the hub, bridges and views for bad data that denormalising would hide, drop or fan out."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from axleyard.functions.evaluation import with_computed_column
from axleyard.functions.text import normalize_id
from axleyard.scaling.joins import flag_matches, make_hot_key_finder, lookup_join
from axleyard.scaling.scratch import materialize
from axleyard.vehicle_model import BRANCH_NAMES, VehicleTables

HUB = "vehicle"
LABELLED_FIELDS = ("make", "model", "sub_model", "region", "year")

_TARGET_KEY = ["view_name", "id"]


def find_orphans(tables: VehicleTables) -> DataFrame:
    """Return links whose vehicle or configuration is 'null' or 'unknown' rather than 'found'."""

    def get_match_state(side: str) -> Column:
        is_null = F.col(f"{side}_id").isNull()
        is_found = F.col(f"has_{side}")
        state = F.when(is_found, "found").when(is_null, "null").otherwise("unknown")
        return state.alias(f"{side}_state")

    links = flag_matches(tables.links, tables.config_ids(), "has_config")
    links = flag_matches(
        links, tables.vehicles(), "has_vehicle", make_hot_key_finder(tables.links)
    )
    orphans = links.where("NOT (has_vehicle AND has_config)")
    return orphans.select(
        *tables.links.columns, get_match_state("vehicle"), get_match_state("config")
    )


def _get_link_endpoints(tables: VehicleTables) -> DataFrame:
    """Unpivot each link's non-null foreign keys into (``branch``, ``view_name``, ``id``) rows."""
    unpivot_expr = (
        f"stack(2, '{HUB}', vehicle_id, branch, config_id) AS (view_name, id)"
    )
    return tables.links.selectExpr("branch", unpivot_expr).where(
        F.col("id").isNotNull()
    )


def _union_view_rows(tables: VehicleTables) -> DataFrame:
    """Union the rows with a non-null ID from all eleven views, tagged with ``view_name``."""
    configs = tables.configs.withColumnRenamed("branch", "view_name")
    hub = tables.hub.withColumn("view_name", F.lit(HUB))
    return hub.unionByName(configs, allowMissingColumns=True).where(
        F.col("id").isNotNull()
    )


def find_padding_mismatches(tables: VehicleTables) -> DataFrame:
    """Find link foreign keys that fail to match only because of padding, and suggest an ID."""
    targets = _union_view_rows(tables).select(*_TARGET_KEY).distinct()
    unmatched = lookup_join(
        _get_link_endpoints(tables), targets, _TARGET_KEY, "left_anti"
    )
    unmatched_counts = unmatched.groupBy("branch", *_TARGET_KEY).agg(
        F.count("*").alias("links")
    )

    def with_normalized_id(ids: DataFrame) -> DataFrame:
        return with_computed_column(ids, "plain", normalize_id("id")).where(
            "plain != ''"
        )

    join_keys = ["view_name", "plain"]
    suggestions = (
        with_normalized_id(targets)
        .groupBy(*join_keys)
        .agg(F.min("id").alias("suggested_id"))
    )
    return (
        with_normalized_id(unmatched_counts)
        .join(suggestions, join_keys)
        .select(
            "branch",
            F.when(F.col("view_name") == HUB, "vehicle")
            .otherwise("config")
            .alias("side"),
            F.col("id").alias("raw_id"),
            "suggested_id",
            "links",
        )
    )


def find_duplicate_ids(tables: VehicleTables) -> DataFrame:
    """Find IDs duplicated within a view, and count the links that would fan out in a join."""
    rows = _union_view_rows(tables)
    duplicates = (
        rows.groupBy(*rows.columns)
        .count()
        .groupBy(*_TARGET_KEY)
        .agg(F.sum("count").alias("row_count"), F.count("*").alias("distinct_rows"))
        .where("row_count > 1")
    )
    duplicates = materialize(duplicates, "repeated-ids")
    affected = lookup_join(
        _get_link_endpoints(tables),
        duplicates.select(*_TARGET_KEY),
        _TARGET_KEY,
        "left_semi",
    )
    link_counts = affected.groupBy(*_TARGET_KEY).agg(F.count("*").alias("links"))
    return duplicates.join(link_counts, _TARGET_KEY, "left").fillna(0, ["links"])


def find_label_conflicts(hub: DataFrame) -> DataFrame:
    """Return conflicting labels for each hub code, marking the most frequent as preferred."""
    code_key = ["field", "code"]
    stack_args = ", ".join(
        f"'{field}', {field}_id, {field}" for field in LABELLED_FIELDS
    )
    labels = (
        hub.selectExpr(
            f"stack({len(LABELLED_FIELDS)}, {stack_args}) AS (field, code, label)"
        )
        .dropna()
        .groupBy(*code_key, "label")
        .agg(F.count("*").alias("row_count"))
    )
    most_frequent = F.min(F.struct(-F.col("row_count"), "label"))["label"].alias(
        "preferred"
    )
    code_stats = labels.groupBy(*code_key).agg(
        most_frequent, F.count("*").alias("labels")
    )
    return lookup_join(labels, code_stats.where("labels > 1"), code_key).selectExpr(
        *labels.columns, "label = preferred AS is_preferred"
    )


def measure_coverage(tables: VehicleTables) -> DataFrame:
    """Count vehicles with any link, and with a known configuration, per make and branch."""
    branches = F.array(*map(F.lit, BRANCH_NAMES))
    links = flag_matches(tables.links, tables.config_ids(), "has_config").withColumn(
        "bit", F.pow(2, F.array_position(branches, F.col("branch")) - 1).cast("int")
    )
    branch_masks = links.groupBy("vehicle_id").agg(
        F.bit_or("bit").alias("linked"),
        F.bit_or(F.when(F.col("has_config"), F.col("bit"))).alias("resolved"),
    )
    vehicles = lookup_join(
        tables.vehicles("make_id"), branch_masks, ["vehicle_id"], "left"
    )

    def count_covered(mask_col: str) -> Column:
        return F.count_if(F.getbit(mask_col, "place") == 1).alias(mask_col)

    return (
        vehicles.select("*", F.posexplode(branches).alias("place", "branch"))
        .groupBy("make_id", "branch")
        .agg(
            F.count("*").alias("vehicles"),
            count_covered("linked"),
            count_covered("resolved"),
        )
        .withColumn("resolved_share", F.col("resolved") / F.col("vehicles"))
    )


def measure_config_usage(tables: VehicleTables) -> DataFrame:
    """Count the links, vehicles and makes for each configuration, including unused ones."""
    config_key = ["branch", "config_id"]
    link_counts = tables.links.groupBy(*config_key, "vehicle_id").count()
    # Give each vehicle exactly one null-make row so that it and its links are counted only once.
    make = F.explode(F.array("make_id", F.lit(None))).alias("make_id")
    hub = tables.hub.select(
        F.col("id").alias("vehicle_id"), make, F.lit(True).alias("is_known")
    )
    hub = hub.where(F.col("vehicle_id").isNotNull()).distinct()
    is_null_make = F.col("make_id").isNull()
    usage = (
        lookup_join(link_counts, hub, ["vehicle_id"], "left")
        .groupBy(*config_key)
        .agg(
            F.sum(F.when(is_null_make, F.col("count"))).alias("links"),
            F.count_if(is_null_make & F.col("is_known")).alias("vehicles"),
            F.count_distinct("make_id").alias("makes"),
        )
    )
    return tables.config_ids().join(usage, config_key, "left").fillna(0)
