"""Default parameters of the table-folder runners.

A scheduler passes its own load day. These defaults pin one day, so that repeated runs
over one snapshot of the tables give the same datasets and reports every time.
"""

import datetime as dt

# Load day of the pinned runs: full windows end with it, and its delta covers the day before.
LOAD_DAY = dt.date(2024, 6, 16)
# Closed time range of the pinned range selection.
RANGE_BEGIN = dt.datetime(2023, 1, 1)
RANGE_END = dt.datetime(2023, 12, 31)
# First and last load day of the pinned catalog backfill.
BACKFILL_FIRST_DAY = dt.date(2024, 6, 1)
BACKFILL_LAST_DAY = dt.date(2024, 6, 30)
# Table names in a table folder.
USERS_TABLE = "app_users"
CATALOG_LINES_TABLE = "catalog_entries"
MANIFEST_TABLE = "catalog_manifest"
REQUESTS_TABLE = "load_requests"
