"""Check that SQL-expressible plans match DuckDB and that estimates stay within error bounds."""

import json
from bisect import bisect_left, bisect_right

import pytest

from axleyard.plans import (
    archives,
    archives_sql,
    catalogs,
    catalogs_sql,
    json_files,
    json_files_sql,
    links,
    links_sql,
    profiles,
    profiles_sql,
    releases,
    releases_sql,
    staged,
    staged_sql,
    streams,
    streams_sql,
    vehicles,
    vehicles_sql,
)
from tests.helpers import assert_same_rows, run_sql

EXACT_MATCH_QUERIES = {
    archives.landing_file_selection: archives_sql.LANDING_FILE_SELECTION,
    json_files.load_json_files: json_files_sql.LOAD_JSON_FILES,
    json_files.table_name_collisions: json_files_sql.TABLE_NAME_COLLISIONS,
    json_files.json_file_checks: json_files_sql.JSON_FILE_CHECKS,
    json_files.first_record_schema: json_files_sql.FIRST_RECORD_SCHEMA,
    json_files.dropped_keys: json_files_sql.DROPPED_KEYS,
    staged.load_staged_records: staged_sql.LOAD_STAGED_RECORDS,
    staged.load_audit: staged_sql.LOAD_AUDIT,
    staged.rejected_records: staged_sql.REJECTED_RECORDS,
    staged.match_by_column_name: staged_sql.MATCH_BY_COLUMN_NAME,
    staged.union_schema: staged_sql.UNION_SCHEMA,
    staged.append_distinct: staged_sql.APPEND_DISTINCT,
    staged.upsert_staged_products: staged_sql.UPSERT_STAGED_PRODUCTS,
    staged.split_compress_records: staged_sql.SPLIT_COMPRESS_RECORDS,
    staged.load_gzip_chunks: staged_sql.LOAD_STAGED_RECORDS,
    releases.snapshot_live_tables: releases_sql.SNAPSHOT_LIVE_TABLES,
    releases.publish_history_tables: releases_sql.PUBLISH_HISTORY_TABLES,
    releases.publish_gate: releases_sql.PUBLISH_GATE,
    releases.rollback_to_snapshot: releases_sql.ROLLBACK_TO_SNAPSHOT,
    releases.expire_snapshots: releases_sql.EXPIRE_SNAPSHOTS,
    releases.tables_as_of: releases_sql.TABLES_AS_OF,
    releases.snapshot_row_diff: releases_sql.SNAPSHOT_ROW_DIFF,
    releases.snapshot_schema_drift: releases_sql.SNAPSHOT_SCHEMA_DRIFT,
    releases.release_changed_cells: releases_sql.RELEASE_CHANGED_CELLS,
    releases.reconcile_history_live: releases_sql.RECONCILE_HISTORY_LIVE,
    releases.row_lifetimes: releases_sql.ROW_LIFETIMES,
    profiles.table_inventory: profiles_sql.TABLE_INVENTORY,
    profiles.column_profile: profiles_sql.COLUMN_PROFILE,
    profiles.column_type_inference: profiles_sql.COLUMN_TYPE_INFERENCE,
    profiles.typed_live_tables: profiles_sql.TYPED_LIVE_TABLES,
    profiles.key_conflicts: profiles_sql.KEY_CONFLICTS,
    profiles.foreign_key_discovery: profiles_sql.FOREIGN_KEY_DISCOVERY,
    vehicles.full_vehicle: vehicles_sql.FULL_VEHICLE,
    vehicles.full_vehicle_incremental: vehicles_sql.FULL_VEHICLE_INCREMENTAL,
    vehicles.full_vehicle_nested: vehicles_sql.FULL_VEHICLE_NESTED,
    vehicles.vehicle_engines: vehicles_sql.VEHICLE_ENGINES,
    vehicles.full_vehicle_fanout: vehicles_sql.FULL_VEHICLE_FANOUT,
    vehicles.typed_engine_table: vehicles_sql.TYPED_ENGINE_TABLE,
    links.orphan_links: links_sql.ORPHAN_LINKS,
    links.near_miss_keys: links_sql.NEAR_MISS_KEYS,
    links.repeated_view_ids: links_sql.REPEATED_VIEW_IDS,
    links.label_conflicts: links_sql.LABEL_CONFLICTS,
    links.branch_coverage: links_sql.BRANCH_COVERAGE,
    links.config_usage: links_sql.CONFIG_USAGE,
    links.merge_link_changes: links_sql.MERGE_LINK_CHANGES,
    catalogs.vehicle_search: catalogs_sql.VEHICLE_SEARCH,
    catalogs.vehicle_facets: catalogs_sql.VEHICLE_FACETS,
    catalogs.model_year_ranges: catalogs_sql.MODEL_YEAR_RANGES,
    catalogs.identical_vehicles: catalogs_sql.IDENTICAL_VEHICLES,
    catalogs.resolve_supersessions: catalogs_sql.RESOLVE_SUPERSESSIONS,
    catalogs.product_attributes: catalogs_sql.PRODUCT_ATTRIBUTES,
    streams.stream_distinct_load: streams_sql.STREAM_DISTINCT_LOAD,
    streams.stream_reject_rates: streams_sql.STREAM_REJECT_RATES,
    streams.stream_file_completeness: streams_sql.STREAM_FILE_COMPLETENESS,
    streams.stream_schema_changes: streams_sql.STREAM_SCHEMA_CHANGES,
    streams.stream_link_state: streams_sql.STREAM_LINK_STATE,
    streams.stream_changes_by_make: streams_sql.STREAM_CHANGES_BY_MAKE,
}
PLANS = [
    *EXACT_MATCH_QUERIES,
    json_files.json_array_elements,
    profiles.approx_column_cardinality,
    releases.approx_release_overlap,
    vehicles.approx_fanout_quantiles,
    vehicles.approx_hot_configs,
]


@pytest.mark.parametrize("plan", EXACT_MATCH_QUERIES)
def test_result_matches_sql(run, folder, plan):
    columns, rows = run_sql(folder, EXACT_MATCH_QUERIES[plan])
    assert run(plan).columns == columns
    assert_same_rows(run(plan).rows, rows)


def test_array_elements_match_sql_as_parsed_json(run, folder):
    def normalize_json(rows):
        return [
            (*row[:-1], repr(json.loads(row[-1], object_pairs_hook=tuple)))
            for row in rows
        ]

    _, expected = run_sql(folder, json_files_sql.JSON_ARRAY_ELEMENTS)
    assert_same_rows(
        normalize_json(run(json_files.json_array_elements).rows),
        normalize_json(expected),
    )


def test_cardinality_estimates_are_within_tolerance(run, folder):
    _, exact_rows = run_sql(folder, profiles_sql.EXACT_COLUMN_CARDINALITY)
    estimates = run(profiles.approx_column_cardinality).rows
    for estimate, exact in zip(sorted(estimates), sorted(exact_rows), strict=True):
        assert estimate[:3] == exact[:3]
        assert estimate.distinct_estimate == pytest.approx(exact[3], rel=0.05)
        assert estimate.distinct_estimate <= estimate.filled_cells


def test_similarity_estimates_are_within_tolerance_and_exact_for_equal_sets(
    run, folder
):
    _, exact_rows = run_sql(folder, releases_sql.EXACT_RELEASE_OVERLAP)
    estimates = run(releases.approx_release_overlap).rows
    for estimate, exact in zip(sorted(estimates), sorted(exact_rows), strict=True):
        assert estimate[:6] == exact[:6]
        assert abs(estimate.similarity - exact[6]) <= (
            0 if exact[6] in (0, 1) else 0.05
        )


def test_fanout_quantiles_are_within_rank_tolerance(run, folder):
    fanouts = dict(run_sql(folder, vehicles_sql.FANOUTS_BY_MAKE)[1])
    estimates = run(vehicles.approx_fanout_quantiles).rows
    assert_same_rows(
        [(row.make_id, row.vehicles, row.max_fanout) for row in estimates],
        [(make, len(values), values[-1]) for make, values in fanouts.items()],
    )
    for row in estimates:
        values, tolerance = fanouts[row.make_id], 0.01 * row.vehicles + 1
        for quantile, estimate in [(0.5, row.p50), (0.9, row.p90), (0.99, row.p99)]:
            min_rank = bisect_left(values, estimate) + 1
            max_rank = bisect_right(values, estimate)
            assert estimate in values
            assert (
                min_rank - tolerance <= quantile * row.vehicles <= max_rank + tolerance
            )


def test_hot_configs_include_heavy_hitters_and_exclude_rare_configs(run, folder):
    hot_configs = {row[:2]: row for row in run(vehicles.approx_hot_configs).rows}
    for branch, config_id, link_count, branch_total in run_sql(
        folder, vehicles_sql.LINKS_BY_CONFIG
    )[1]:
        if row := hot_configs.pop((branch, config_id), None):
            assert (
                link_count >= 0.01 * branch_total and row.branch_links == branch_total
            )
            assert abs(row.links_estimate - link_count) <= 0.01 * branch_total
        else:
            assert link_count < 0.02 * branch_total
    assert not hot_configs
