"""Command line for scheduled runs: ``spark-submit --py-files dimloom.zip dimloom/cli.py <command> ...``.

Commands run one load over a folder of tables and print the report as JSON lines:

``load``      full or delta warehouse load (catalogs and the user dimension)
``backfill``  daily catalog deltas for a range of days
``export``    the user dimension alone
``resolve``   validate the pending load requests

Catalog lines come from the ``catalog_entries`` table of the folder, or from the catalog
files listed in the manifest with ``--catalog-dir``. Users are read from the ``app_users``
table, or from a database through a query with ``--users-jdbc-url`` and ``--users-query``;
credentials come from the environment variables named by ``--user-env`` and
``--password-env``.
"""

from __future__ import annotations

import argparse
import datetime as dt
import json
import os

from dimloom.functions.windows import as_date
from dimloom.plans import loads
from dimloom.plans.defaults import CATALOG_LINES_TABLE, MANIFEST_TABLE, REQUESTS_TABLE, USERS_TABLE
from dimloom.plans.users import user_dimension
from dimloom.session import build_session
from dimloom.sources.catalog_files import catalog_csv_scan
from dimloom.sources.jdbc import jdbc_query_scan
from dimloom.sources.manifest import manifest_entries
from dimloom.sources.tables import read_table


def _users(spark, args):
    if not args.users_jdbc_url:
        return read_table(spark, args.tables, USERS_TABLE)
    return jdbc_query_scan(
        spark, args.users_jdbc_url, args.users_query,
        user=os.environ.get(args.user_env) if args.user_env else None,
        password=os.environ.get(args.password_env) if args.password_env else None,
        driver=args.jdbc_driver, partition_column=args.partition_column,
        lower_bound=args.lower_bound, upper_bound=args.upper_bound, num_partitions=args.num_partitions)


def _catalog_lines(spark, args, manifest):
    if not args.catalog_dir:
        return read_table(spark, args.tables, CATALOG_LINES_TABLE)
    files = [(e.file_name, e.separator) for e in manifest_entries(manifest)]
    return catalog_csv_scan(spark, args.catalog_dir, files)


def parse_args(argv=None):
    parser = argparse.ArgumentParser(prog="dimloom")
    parser.add_argument("command", choices=["load", "backfill", "export", "resolve"])
    parser.add_argument("--tables", required=True, help="folder holding the input tables")
    parser.add_argument("--output", help="output root of the written datasets")
    parser.add_argument("--catalog-dir", help="folder of the catalog files; default the catalog_entries table")
    parser.add_argument("--mode", choices=["full", "delta"], default="delta")
    parser.add_argument("--as-of", help="load day yyyy-MM-dd; default the current UTC date")
    parser.add_argument("--first-day")
    parser.add_argument("--last-day")
    parser.add_argument("--users-jdbc-url")
    parser.add_argument("--users-query", default=(
        "SELECT age, created_at, updated_at, document, document_type, email, family_type, first_name, "
        "fullname, vpc_desarrollo, vpc_fidelizacion FROM users WHERE document IS NOT NULL"))
    parser.add_argument("--jdbc-driver")
    parser.add_argument("--user-env")
    parser.add_argument("--password-env")
    parser.add_argument("--partition-column")
    parser.add_argument("--lower-bound")
    parser.add_argument("--upper-bound")
    parser.add_argument("--num-partitions", type=int)
    return parser.parse_args(argv)


def main(argv=None) -> None:
    args = parse_args(argv)
    spark = build_session("dimloom")
    manifest = read_table(spark, args.tables, MANIFEST_TABLE)
    lines = _catalog_lines(spark, args, manifest)
    as_of = as_date(args.as_of)
    if args.command in ("load", "backfill", "export") and not args.output:
        raise SystemExit("--output is required for this command")
    if args.command == "load":
        report = loads.warehouse_load(spark, lines, manifest, _users(spark, args), args.output, args.mode, as_of)
    elif args.command == "backfill":
        report = loads.catalog_backfill_days(spark, lines, manifest, args.output,
                                             dt.date.fromisoformat(args.first_day),
                                             dt.date.fromisoformat(args.last_day))
    elif args.command == "export":
        lookup = loads.rating_lookup_for(lines, manifest, as_of)
        report = loads.export_user_dimension(spark, user_dimension(_users(spark, args), lookup), args.output)
    else:
        report = loads.resolve_load_requests(read_table(spark, args.tables, REQUESTS_TABLE))
    for row in report.toLocalIterator():
        print(json.dumps(row.asDict(), default=str))


if __name__ == "__main__":
    main()
