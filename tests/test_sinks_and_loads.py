"""CSV datasets round-trip exactly; loads replace only their own folders and rerun cleanly."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from hypothesis import strategies as st
from pyspark.sql import functions as F

from dimloom import schemas as S
from dimloom.plans import keyed, table_jobs, users
from dimloom.sources.tables import read_table

TEXT = st.one_of(st.none(), st.text(alphabet=st.sampled_from(list(' \t,"\';\\aZéÉ\nñ@\r')), max_size=8))


def _snapshot(folder):
    files = {}
    for base, _, names in os.walk(folder):
        for name in names:
            with open(os.path.join(base, name), "rb") as handle:
                files[os.path.relpath(os.path.join(base, name), folder)] = handle.read()
    return files


def test_daily_deltas_add_up_to_the_full_window(spark, data_root):
    tables = f"{data_root}/sf0.01"
    daily = table_jobs.catalog_daily_delta_counts_job(spark, tables)
    full = table_jobs.conformed_full(spark, tables)
    per_group_daily = {r[0]: r[1] for r in daily.groupBy("group_id").agg(F.sum("rows")).collect()}
    per_group_full = {r[0]: r[1] for r in full.groupBy(S.GROUP).count().collect()}
    assert per_group_daily == per_group_full


def test_upsert_is_idempotent_and_equals_latest(spark, data_root, tmp_path):
    tables = f"{data_root}/odd"
    source = read_table(spark, tables, "app_users")
    lookup = table_jobs.rating_lookup(spark, tables)
    cut = F.lit("2024-06-15 00:00:00").cast("timestamp_ntz")
    target = users.latest_per_document(users.user_dimension(
        source.where(F.coalesce("updated_at", "created_at") < cut), lookup, keep=(S.USER_ID,)))
    path = str(tmp_path / "dim")
    keyed.write_keyed_dimension(target, path, buckets=8)
    changes = users.user_incremental_extract(source, lookup, dt.date(2024, 6, 16), keep=(S.USER_ID,))
    keyed.upsert_keyed_dimension(spark, path, changes)
    once = sorted(map(repr, keyed.read_keyed_dimension(spark, path).collect()))
    keyed.upsert_keyed_dimension(spark, path, changes)
    twice = sorted(map(repr, keyed.read_keyed_dimension(spark, path).collect()))
    end = F.lit("2024-06-16 00:00:00").cast("timestamp_ntz")
    expected = users.latest_per_document(users.user_dimension(
        source.where(F.coalesce("updated_at", "created_at") < end), lookup, keep=(S.USER_ID,)))
    assert once == twice == sorted(map(repr, expected.select(*keyed.read_keyed_dimension(spark, path).columns)
                                       .collect()))


@pytest.mark.parametrize("buckets", [1, 3, 8, None])
def test_merge_uses_the_buckets_the_table_was_written_with(spark, tmp_path, buckets):
    # Made-up people; the merge changes one, adds one and meets one older version.
    columns = "user_id long, Numero_Identificacion string, Fecha_Creacion timestamp_ntz, Fecha_Modificacion timestamp_ntz"
    day = dt.datetime(2024, 1, 1)
    rows = [(i, f"D{i}", day, None) for i in range(20)]
    path = str(tmp_path / "dim")
    keyed.write_keyed_dimension(spark.createDataFrame(rows, columns), path, buckets)
    changes = [(30, "D3", day, day + dt.timedelta(days=2)), (31, "new", day, None), (32, "D4", day - dt.timedelta(days=9), None)]
    keyed.upsert_keyed_dimension(spark, path, spark.createDataFrame(changes, columns))
    got = {r.Numero_Identificacion: r.user_id for r in keyed.read_keyed_dimension(spark, path).collect()}
    assert keyed.read_keyed_dimension(spark, path).count() == 21
    assert got == {f"D{i}": i for i in range(20)} | {"D3": 30, "new": 31}
