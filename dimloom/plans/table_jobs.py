"""Jobs over a folder of tables.

Each function takes a session and the folder holding the tables (``app_users``,
``catalog_entries``, ``catalog_manifest``, ``load_requests``, one Parquet file or folder
each), reads what it needs by name and runs one plan. Parameters default to the pinned
values of :mod:`dimloom.plans.defaults`; a scheduler passes its own. Jobs that write
datasets put them in a fresh folder under the shared checkpoint folder unless an output
root is given, and return a report of what they wrote.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from dimloom import schemas as S
from dimloom.functions.parsing import normalise_code, parse_timestamp
from dimloom.functions.text import fill_null_sentinel, lowercase_columns
from dimloom.operators import filters, history, lookup, projections, quality
from dimloom.plans import catalogs, load_coverage, load_lag, loads, user_reports, users, users_graph
from dimloom.plans.defaults import (
    BACKFILL_FIRST_DAY,
    BACKFILL_LAST_DAY,
    CATALOG_LINES_TABLE,
    LOAD_DAY,
    MANIFEST_TABLE,
    RANGE_BEGIN,
    RANGE_END,
    REQUESTS_TABLE,
    USERS_TABLE,
)
from dimloom.session import new_run_dir
from dimloom.sources.csv_sink import read_csv_dataset, write_csv_dataset
from dimloom.sources.tables import read_table

# Catalog group through which each further user column is recoded: household type
# through the family-relationship catalog.
OTHER_CATALOG_COLUMNS = {"Tipo_Familia_Txt": 15}
# Catalog group holding the age bands.
AGE_BAND_GROUP = 16
# Ranks reported by the age quantiles.
AGE_QUANTILES = (0.25, 0.5, 0.75, 0.9, 0.99)


def _users(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, USERS_TABLE)


def _lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, CATALOG_LINES_TABLE)


def _manifest(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, MANIFEST_TABLE)


def conformed_full(spark: SparkSession, root: str, as_of: dt.date = LOAD_DAY) -> DataFrame:
    """Every manifest catalog conformed over the full window of ``as_of``."""
    return catalogs.catalog_load_all_from_table(_lines(spark, root), _manifest(spark, root), "full", as_of)


def rating_lookup(spark: SparkSession, root: str, as_of: dt.date = LOAD_DAY) -> DataFrame:
    return lookup.lookup_build(conformed_full(spark, root, as_of), S.RATING_GROUP)


def dimension(spark: SparkSession, root: str, as_of: dt.date = LOAD_DAY, scope: str = "ratings",
              keep: tuple[str, ...] = ()) -> DataFrame:
    return users.user_dimension(_users(spark, root), rating_lookup(spark, root, as_of), scope, keep)


# Catalog lines ---------------------------------------------------------------------------

def catalog_rename_job(spark: SparkSession, root: str) -> DataFrame:
    """Raw catalog lines under the conformed column names, text unchanged."""
    return projections.catalog_rename(_lines(spark, root))


def parse_timestamp_job(spark: SparkSession, root: str) -> DataFrame:
    """Creation dates of catalog lines parsed to zone-less timestamps."""
    lines = _lines(spark, root)
    return lines.select(S.CATALOG_FILE, S.CATALOG_CREATED, parse_timestamp(S.CATALOG_CREATED).alias("parsed"))


def code_to_string_job(spark: SparkSession, root: str) -> DataFrame:
    """Codes of catalog lines in their canonical text form."""
    lines = _lines(spark, root)
    return lines.select(S.CATALOG_FILE, S.CATALOG_CODE, normalise_code(S.CATALOG_CODE).alias("code"))


def audit_column_copy_job(spark: SparkSession, root: str) -> DataFrame:
    """Catalog lines with parsed creation and equal modification times."""
    lines = _lines(spark, root).select(S.CATALOG_FILE, S.CATALOG_LABEL, S.CATALOG_CODE, S.CATALOG_CREATED)
    parsed = projections.parse_created(lines).drop(S.CATALOG_CREATED)
    return projections.audit_column_copy(parsed)


def catalog_group_tag_job(spark: SparkSession, root: str) -> DataFrame:
    """Catalog lines of manifest files tagged with their group id."""
    return projections.catalog_group_tag(_lines(spark, root), _manifest(spark, root))


def catalog_load_all_table_job(spark: SparkSession, root: str, as_of: dt.date = LOAD_DAY) -> DataFrame:
    """All manifest catalogs conformed for a full load, from the landing table."""
    return conformed_full(spark, root, as_of)


def lookup_build_job(spark: SparkSession, root: str, as_of: dt.date = LOAD_DAY) -> DataFrame:
    """The rating lookup: one code per label of the rating catalog."""
    return rating_lookup(spark, root, as_of)


def lookup_build_all_groups_job(spark: SparkSession, root: str, as_of: dt.date = LOAD_DAY) -> DataFrame:
    """One code per (group, label) of every catalog."""
    return lookup.lookup_build_all_groups(conformed_full(spark, root, as_of))


def catalog_daily_delta_counts_job(spark: SparkSession, root: str, as_of: dt.date = LOAD_DAY) -> DataFrame:
    """Conformed rows per day and group: the size of each daily delta."""
    return catalogs.catalog_daily_delta_counts(conformed_full(spark, root, as_of))


def catalog_group_names_job(spark: SparkSession, root: str, as_of: dt.date = LOAD_DAY) -> DataFrame:
    """Every manifest group named from the group directory catalog."""
    return catalogs.catalog_group_names(conformed_full(spark, root, as_of), _manifest(spark, root))


def catalog_orphan_groups_job(spark: SparkSession, root: str, as_of: dt.date = LOAD_DAY) -> DataFrame:
    """Group directory entries without a file, and files missing from the directory."""
    return catalogs.catalog_orphan_groups(conformed_full(spark, root, as_of), _manifest(spark, root))


def catalog_label_conflicts_job(spark: SparkSession, root: str, as_of: dt.date = LOAD_DAY) -> DataFrame:
    """Labels with more than one code within a group."""
    return catalogs.catalog_label_conflicts(conformed_full(spark, root, as_of))


def catalog_code_conflicts_job(spark: SparkSession, root: str, as_of: dt.date = LOAD_DAY) -> DataFrame:
    """Codes with more than one label within a group."""
    return catalogs.catalog_code_conflicts(conformed_full(spark, root, as_of))


def catalog_history_job(spark: SparkSession, root: str, as_of: dt.date = LOAD_DAY) -> DataFrame:
    """Dated versions of every catalog label's code."""
    return history.catalog_history(conformed_full(spark, root, as_of))


def catalog_window_drops_job(spark: SparkSession, root: str, as_of: dt.date = LOAD_DAY) -> DataFrame:
    """Catalog lines left out of a full load, counted per file and reason."""
    return catalogs.catalog_window_drops(_lines(spark, root), _manifest(spark, root), as_of)


def catalog_validation_quarantine_job(spark: SparkSession, root: str, output_root: str | None = None) -> DataFrame:
    """Write catalog lines failing a check, with reasons, to a quarantine dataset.

    Returns the quarantine dataset as written.
    """
    out = f"{output_root or new_run_dir(spark, 'catalog_quarantine')}/catalog_quarantine"
    flagged = catalogs.catalog_validation_quarantine(_lines(spark, root), _manifest(spark, root))
    flagged.write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def catalog_passing_lines_job(spark: SparkSession, root: str) -> DataFrame:
    """Catalog lines passing every validation check, unchanged: the input a load takes
    after setting the quarantined lines aside."""
    return catalogs.catalog_passing_lines(_lines(spark, root), _manifest(spark, root))


# Users -----------------------------------------------------------------------------------

def user_extract_job(spark: SparkSession, root: str) -> DataFrame:
    """The eleven source columns of users with a document."""
    return filters.user_extract(_users(spark, root))


def user_rename_job(spark: SparkSession, root: str) -> DataFrame:
    """Every user row under the dimension's column names."""
    return projections.user_rename(_users(spark, root))


def lowercase_columns_job(spark: SparkSession, root: str) -> DataFrame:
    """User ids with both ratings lower-cased."""
    rows = _users(spark, root).select(S.USER_ID, *S.RATING_SOURCE_COLUMNS)
    return lowercase_columns(rows, S.RATING_SOURCE_COLUMNS)


def fill_null_sentinel_job(spark: SparkSession, root: str) -> DataFrame:
    """User ids with missing ratings replaced by ``-1``."""
    rows = _users(spark, root).select(S.USER_ID, *S.RATING_SOURCE_COLUMNS)
    return fill_null_sentinel(rows, S.RATING_SOURCE_COLUMNS, S.MISSING_RATING)


def date_range_filter_job(spark: SparkSession, root: str, begin: dt.datetime = RANGE_BEGIN,
                          end: dt.datetime = RANGE_END) -> DataFrame:
    """Users created between two instants, both inclusive."""
    return filters.date_range_filter(_users(spark, root), "created_at", begin, end)


def delta_window_filter_job(spark: SparkSession, root: str, as_of: dt.date = LOAD_DAY) -> DataFrame:
    """Users created on the day before the load day."""
    return filters.delta_window_filter(_users(spark, root), "created_at", as_of)


def full_window_filter_job(spark: SparkSession, root: str, as_of: dt.date = LOAD_DAY) -> DataFrame:
    """Users created from 2020-01-01 through the load day."""
    return filters.full_window_filter(_users(spark, root), "created_at", as_of)


def lookup_recode_job(spark: SparkSession, root: str, as_of: dt.date = LOAD_DAY) -> DataFrame:
    """Users with both stored ratings swapped for rating codes where they match exactly."""
    return lookup.recode_columns(_users(spark, root), rating_lookup(spark, root, as_of), S.RATING_SOURCE_COLUMNS)


def lookup_recode_all_strings_job(spark: SparkSession, root: str, as_of: dt.date = LOAD_DAY) -> DataFrame:
    """Users with every text column swapped through the rating lookup."""
    return lookup.recode_all_strings(_users(spark, root), rating_lookup(spark, root, as_of))


def user_dimension_job(spark: SparkSession, root: str, as_of: dt.date = LOAD_DAY) -> DataFrame:
    """The user dimension (ratings recoded)."""
    return dimension(spark, root, as_of)


def user_dimension_all_strings_job(spark: SparkSession, root: str, as_of: dt.date = LOAD_DAY) -> DataFrame:
    """The user dimension with every text column recoded through the rating lookup."""
    return dimension(spark, root, as_of, scope="all_strings")


def user_rating_crosstab_job(spark: SparkSession, root: str, as_of: dt.date = LOAD_DAY) -> DataFrame:
    """Dimension users per pair of rating codes."""
    return users.user_rating_crosstab(dimension(spark, root, as_of))


def user_signups_by_month_job(spark: SparkSession, root: str, as_of: dt.date = LOAD_DAY) -> DataFrame:
    """Dimension users per sign-up month, and how many have a development rating code."""
    return users.user_signups_by_month(dimension(spark, root, as_of), rating_lookup(spark, root, as_of))


def user_unmatched_ratings_job(spark: SparkSession, root: str, as_of: dt.date = LOAD_DAY) -> DataFrame:
    """Rating values no lookup label matches, with their user counts."""
    return users.user_unmatched_ratings(_users(spark, root), rating_lookup(spark, root, as_of))


def user_document_duplicates_job(spark: SparkSession, root: str) -> DataFrame:
    """Documents held by more than one user row."""
    return quality.user_document_duplicates(_users(spark, root))


def user_column_profile_job(spark: SparkSession, root: str) -> DataFrame:
    """Nulls, blanks and distinct values of every user column."""
    return quality.column_profile(_users(spark, root))


def user_validation_quarantine_job(spark: SparkSession, root: str, output_root: str | None = None) -> DataFrame:
    """Write ids of user rows failing a check, with reasons, to a quarantine dataset.

    Returns the quarantine dataset as written.
    """
    out = f"{output_root or new_run_dir(spark, 'user_quarantine')}/user_quarantine"
    quality.user_validation_quarantine(_users(spark, root)).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def user_dimension_latest_job(spark: SparkSession, root: str, as_of: dt.date = LOAD_DAY) -> DataFrame:
    """One current dimension row per document, with its user id."""
    return users.latest_per_document(dimension(spark, root, as_of, keep=(S.USER_ID,)))


def user_dimension_history_job(spark: SparkSession, root: str, as_of: dt.date = LOAD_DAY) -> DataFrame:
    """Dated versions of every document's dimension record."""
    return users.user_dimension_history(dimension(spark, root, as_of, keep=(S.USER_ID,)))


def user_incremental_extract_job(spark: SparkSession, root: str, as_of: dt.date = LOAD_DAY) -> DataFrame:
    """Dimension rows of users changed on the day before the load day."""
    return users.user_incremental_extract(_users(spark, root), rating_lookup(spark, root, as_of), as_of)


def user_identity_clusters_job(spark: SparkSession, root: str) -> DataFrame:
    """Each user row's identity cluster, linked by shared documents or e-mails."""
    return users_graph.user_identity_clusters(_users(spark, root))


def person_dimension_job(spark: SparkSession, root: str, as_of: dt.date = LOAD_DAY) -> DataFrame:
    """One dimension record per person, merged from all of the person's user rows."""
    return users_graph.person_dimension(_users(spark, root), rating_lookup(spark, root, as_of))


def user_rating_refresh_job(spark: SparkSession, root: str, as_of: dt.date = LOAD_DAY,
                            output_root: str | None = None) -> DataFrame:
    """Write the dimension rows whose exported rating codes went stale as a CSV dataset.

    Returns the dataset as written.
    """
    out = f"{output_root or new_run_dir(spark, 'user_rating_refresh')}/UserRatingRefresh"
    stale = users.user_rating_refresh(_users(spark, root), conformed_full(spark, root, as_of), as_of)
    write_csv_dataset(stale, out)
    return read_csv_dataset(spark, out, stale.schema)


def approx_distinct_documents_job(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct documents per document type."""
    return quality.approx_distinct_per_group(_users(spark, root), "document_type", S.USER_DOCUMENT,
                                             alias="distinct_documents")


def approx_age_quantiles_job(spark: SparkSession, root: str) -> DataFrame:
    """Approximate quartiles and upper percentiles of user age."""
    return quality.approx_quantiles(_users(spark, root), "age", AGE_QUANTILES)


def user_age_band_job(spark: SparkSession, root: str, as_of: dt.date = LOAD_DAY) -> DataFrame:
    """Dimension users with the age band and its code."""
    conformed = conformed_full(spark, root, as_of)
    age_lookup = lookup.lookup_build(conformed, AGE_BAND_GROUP)
    return users.user_age_band(dimension(spark, root, as_of, keep=(S.USER_ID,)), age_lookup)


def user_recode_other_catalogs_job(spark: SparkSession, root: str, as_of: dt.date = LOAD_DAY) -> DataFrame:
    """The user dimension with household type recoded through its own catalog."""
    all_groups = lookup.lookup_build_all_groups(conformed_full(spark, root, as_of))
    return users.recode_through_groups(dimension(spark, root, as_of, keep=(S.USER_ID,)), all_groups,
                                       OTHER_CATALOG_COLUMNS)


def extract_row_count_job(spark: SparkSession, root: str, output_root: str | None = None) -> DataFrame:
    """Write the user extract and report its row count, taken during the write."""
    out = f"{output_root or new_run_dir(spark, 'user_extract')}/{S.USER_DATASET}_extract"
    rows = write_csv_dataset(filters.user_extract(_users(spark, root)), out)
    return spark.createDataFrame([(rows,)], "rows_read bigint")


def user_dimension_export_job(spark: SparkSession, root: str, as_of: dt.date = LOAD_DAY,
                              output_root: str | None = None) -> DataFrame:
    """Write the user dimension as a CSV dataset and report the rows written."""
    out = output_root or new_run_dir(spark, "user_dimension_export")
    return loads.export_user_dimension(spark, dimension(spark, root, as_of), out)


# Loads -----------------------------------------------------------------------------------

def warehouse_full_load_job(spark: SparkSession, root: str, as_of: dt.date = LOAD_DAY,
                            output_root: str | None = None) -> DataFrame:
    """Full load of every catalog and the user dimension; rows written per dataset."""
    out = output_root or new_run_dir(spark, "warehouse_load")
    return loads.warehouse_load(spark, _lines(spark, root), _manifest(spark, root), _users(spark, root),
                                out, "full", as_of)


def warehouse_delta_load_job(spark: SparkSession, root: str, as_of: dt.date = LOAD_DAY,
                             output_root: str | None = None) -> DataFrame:
    """Daily delta load of the catalogs with a full user snapshot; rows per dataset."""
    out = output_root or new_run_dir(spark, "warehouse_load")
    return loads.warehouse_load(spark, _lines(spark, root), _manifest(spark, root), _users(spark, root),
                                out, "delta", as_of)


def catalog_backfill_days_job(spark: SparkSession, root: str, first_day: dt.date = BACKFILL_FIRST_DAY,
                              last_day: dt.date = BACKFILL_LAST_DAY, output_root: str | None = None) -> DataFrame:
    """Daily catalog deltas for every day of a range; rows per day and dataset."""
    out = output_root or new_run_dir(spark, "catalog_backfill")
    return loads.catalog_backfill_days(spark, _lines(spark, root), _manifest(spark, root), out, first_day, last_day)


def load_audit_counts_job(spark: SparkSession, root: str, as_of: dt.date = LOAD_DAY,
                          output_root: str | None = None) -> DataFrame:
    """Rows read, written and dropped per dataset of a full load, which this job runs."""
    written = warehouse_full_load_job(spark, root, as_of, output_root)
    return loads.load_audit_counts(_lines(spark, root), _manifest(spark, root), _users(spark, root), written)


def user_dimension_delta_export_job(spark: SparkSession, root: str, as_of: dt.date = LOAD_DAY,
                                    output_root: str | None = None) -> DataFrame:
    """Write the users changed on the day before the load day; report rows written."""
    out = output_root or new_run_dir(spark, "user_dimension_delta_export")
    return loads.user_dimension_delta_export(spark, user_incremental_extract_job(spark, root, as_of), out, as_of)


def load_request_resolve_job(spark: SparkSession, root: str) -> DataFrame:
    """Raw load requests resolved to mode, load day, window, status and rerun flag."""
    return loads.resolve_load_requests(read_table(spark, root, REQUESTS_TABLE))



def catalog_load_lag_job(spark: SparkSession, root: str) -> DataFrame:
    """How long dated catalog entries waited until a requested load carried them."""
    return load_lag.catalog_load_lag(_lines(spark, root), _manifest(spark, root), read_table(spark, root, REQUESTS_TABLE))


def load_coverage_gaps_job(spark: SparkSession, root: str) -> DataFrame:
    """Spans of days without a daily load, and the full load that made up for each."""
    return load_coverage.load_coverage_gaps(read_table(spark, root, REQUESTS_TABLE))


def user_name_groups_job(spark: SparkSession, root: str) -> DataFrame:
    """Full names that are one typing slip apart, in groups."""
    return users_graph.user_name_groups(_users(spark, root))


def user_column_dependencies_job(spark: SparkSession, root: str) -> DataFrame:
    """The smallest sets of user columns that determine another column."""
    return user_reports.column_dependencies(_users(spark, root))


def document_overlap_by_month_job(spark: SparkSession, root: str) -> DataFrame:
    """Identity documents that two sign-up months share."""
    return user_reports.document_overlap_by_month(_users(spark, root))


def user_stratified_sample_job(spark: SparkSession, root: str) -> DataFrame:
    """A hundred users of every document type, the same in every run."""
    return user_reports.user_stratified_sample(_users(spark, root))


def user_subtotals_job(spark: SparkSession, root: str, as_of: dt.date = LOAD_DAY) -> DataFrame:
    """Dimension users by year, document type and rating code, with all subtotals."""
    return user_reports.user_subtotals(dimension(spark, root, as_of))
