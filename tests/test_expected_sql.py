"""Every table job agrees with its DuckDB statement, on the scaled tables and the odd copy."""

from __future__ import annotations

import pytest

from dimloom.plans import table_jobs as jobs
from dimloom.plans.expected_sql import EXPECTED_SQL
from tests.compare import assert_same_rows

JOBS = {
    "user_extract": jobs.user_extract_job,
    "user_rename": jobs.user_rename_job,
    "lowercase_columns": jobs.lowercase_columns_job,
    "fill_null_sentinel": jobs.fill_null_sentinel_job,
    "date_range_filter": jobs.date_range_filter_job,
    "delta_window_filter": jobs.delta_window_filter_job,
    "full_window_filter": jobs.full_window_filter_job,
    "extract_row_count": jobs.extract_row_count_job,
    "parse_timestamp": jobs.parse_timestamp_job,
    "code_to_string": jobs.code_to_string_job,
    "audit_column_copy": jobs.audit_column_copy_job,
    "catalog_rename": jobs.catalog_rename_job,
    "catalog_group_tag": jobs.catalog_group_tag_job,
    "lookup_build": jobs.lookup_build_job,
    "lookup_build_all_groups": jobs.lookup_build_all_groups_job,
    "lookup_recode": jobs.lookup_recode_job,
    "lookup_recode_all_strings": jobs.lookup_recode_all_strings_job,
    "user_dimension": jobs.user_dimension_job,
    "user_dimension_all_strings": jobs.user_dimension_all_strings_job,
    "user_rating_crosstab": jobs.user_rating_crosstab_job,
    "user_signups_by_month": jobs.user_signups_by_month_job,
    "user_unmatched_ratings": jobs.user_unmatched_ratings_job,
    "user_document_duplicates": jobs.user_document_duplicates_job,
    "user_column_profile": jobs.user_column_profile_job,
    "user_validation_quarantine": jobs.user_validation_quarantine_job,
    "user_dimension_latest": jobs.user_dimension_latest_job,
    "user_dimension_history": jobs.user_dimension_history_job,
    "user_incremental_extract": jobs.user_incremental_extract_job,
    "catalog_daily_delta_counts": jobs.catalog_daily_delta_counts_job,
    "catalog_group_names": jobs.catalog_group_names_job,
    "catalog_orphan_groups": jobs.catalog_orphan_groups_job,
    "catalog_label_conflicts": jobs.catalog_label_conflicts_job,
    "catalog_code_conflicts": jobs.catalog_code_conflicts_job,
    "catalog_history": jobs.catalog_history_job,
    "catalog_window_drops": jobs.catalog_window_drops_job,
    "catalog_validation_quarantine": jobs.catalog_validation_quarantine_job,
    "load_audit_counts": jobs.load_audit_counts_job,
    "load_request_resolve": jobs.load_request_resolve_job,
    "warehouse_full_load": jobs.warehouse_full_load_job,
    "warehouse_delta_load": jobs.warehouse_delta_load_job,
    "user_dimension_export": jobs.user_dimension_export_job,
    "user_dimension_delta_export": jobs.user_dimension_delta_export_job,
    "catalog_backfill_days": jobs.catalog_backfill_days_job,
    "user_recode_other_catalogs": jobs.user_recode_other_catalogs_job,
    "user_age_band": jobs.user_age_band_job,
    "catalog_passing_lines": jobs.catalog_passing_lines_job,
    "catalog_load_lag": jobs.catalog_load_lag_job,
    "user_rating_refresh": jobs.user_rating_refresh_job,
}
SLOW = {"catalog_backfill_days"}


def test_every_statement_has_a_job():
    assert set(EXPECTED_SQL) == set(JOBS)


def test_quarantine_and_passing_lines_cover_every_line(spark, data_root):
    tables = f"{data_root}/odd"
    total = jobs.read_table(spark, tables, "catalog_entries").count()
    quarantined = jobs.catalog_validation_quarantine_job(spark, tables).count()
    assert quarantined + jobs.catalog_passing_lines_job(spark, tables).count() == total


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(set(JOBS) - SLOW))
def test_job_matches_sql(spark, data_root, folder, name):
    tables = f"{data_root}/{folder}"
    assert_same_rows(JOBS[name](spark, tables), tables, EXPECTED_SQL[name])


@pytest.mark.parametrize("name", sorted(SLOW))
def test_slow_job_matches_sql(spark, data_root, name):
    tables = f"{data_root}/sf0.001"
    assert_same_rows(JOBS[name](spark, tables), tables, EXPECTED_SQL[name])
