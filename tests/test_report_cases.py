"""Reports on a few made-up rows, with the rows they should give."""

from __future__ import annotations

import datetime as dt

from dimloom.operators.quality import column_profile
from dimloom.plans import users


def test_signups_count_users_with_a_known_rating(spark):
    rows = [(dt.datetime(2024, 1, 5), "3"), (dt.datetime(2024, 1, 31, 23), "-1"), (dt.datetime(2024, 1, 9), "unknown"),
            (dt.datetime(2024, 2, 1), "3")]
    dimension = spark.createDataFrame(rows, "Fecha_Creacion timestamp_ntz, Vpc_Desarrollo_Op string")
    lookup = spark.createDataFrame([("high", "3"), ("none", "-1")], "label string, code string")
    got = {(r.month, r.users, r.rated) for r in users.user_signups_by_month(dimension, lookup).collect()}
    assert got == {(dt.date(2024, 1, 1), 3, 1), (dt.date(2024, 2, 1), 1, 1)}


def test_unmatched_ratings_skip_known_labels_nulls_and_users_without_document(spark):
    rows = [("D1", "HIGH", "odd "), ("D2", "Odd", None), (None, "odd", "odd"), ("D3", "odd", "")]
    source = spark.createDataFrame(rows, "document string, vpc_desarrollo string, vpc_fidelizacion string")
    lookup = spark.createDataFrame([("high", "3")], "label string, code string")
    got = {tuple(r) for r in users.user_unmatched_ratings(source, lookup).collect()}
    assert got == {("Vpc_Desarrollo_Op", "odd", 2), ("Vpc_Fidelizacion_Op", "odd ", 1), ("Vpc_Fidelizacion_Op", "", 1)}


def test_profile_reads_one_column_at_a_time_for_distinct_values(spark, tmp_path):
    # Made-up rows.
    spark.range(40).selectExpr("id", "cast(id % 7 as string) as word", "if(id % 2 = 0, null, ' ') as blank").write.parquet(f"{tmp_path}/rows")
    profile = column_profile(spark.read.parquet(f"{tmp_path}/rows"))
    assert sorted(map(tuple, profile.collect())) == [("blank", 20, 20, 1), ("id", 0, 0, 40), ("word", 0, 0, 7)]
    plan = profile._jdf.queryExecution().executedPlan().toString()
    assert all(f"ReadSchema: struct<{c}>" in plan for c in ("id:bigint", "word:string", "blank:string"))
