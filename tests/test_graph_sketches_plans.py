"""Identity clusters against a brute-force union-find, sketch error bounds and plan shapes."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from dimloom import schemas as S
from dimloom.operators import graph
from dimloom.operators.lookup import lookup_build
from dimloom.plans import table_jobs, users
from dimloom.sources.tables import read_table


def _union_find(rows):
    parent = {uid: uid for uid, _, _ in rows}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    owners = {}
    for uid, document, email in rows:
        keys = []
        doc = document.strip(" ") if document is not None else ""
        if doc and set(doc) != {"0"}:
            keys.append(("d", doc))
        mail = email.strip(" ").lower() if email is not None else ""
        if "@" in mail:
            keys.append(("e", mail))
        for key in keys:
            if key in owners:
                a, b = find(uid), find(owners[key])
                parent[max(a, b)] = min(a, b)
            else:
                owners[key] = uid
    roots = {uid: find(uid) for uid in parent}
    sizes = Counter(roots.values())
    return {uid: (root, sizes[root]) for uid, root in roots.items()}


def test_components_settle_in_few_rounds_on_a_bad_chain(spark, monkeypatch):
    # A made-up chain whose two smallest ids lie at its ends and whose other ids descend.
    ids = [1, *range(400, 2, -1), 2]
    links = [(node, key) for key, pair in enumerate(zip(ids, ids[1:])) for node in pair]
    rounds = []
    one_round = graph._round
    monkeypatch.setattr(graph, "_round", lambda *args: rounds.append(1) or one_round(*args))
    found = graph.connected_components(spark.createDataFrame(links, "node long, key long"),
                                       spark.createDataFrame([(i,) for i in ids], "node long"))
    assert {r.component for r in found.collect()} == {1}
    assert len(rounds) <= 15


def test_band_inside_another_leaves_the_ages_around_it(spark):
    # Made-up bands.
    lookup = spark.createDataFrame([("18-60", "1"), ("24-29", "2")], "label string, code string")
    dim = spark.createDataFrame([(20,), (25,), (40,), (61,)], "Cant_Edad int")
    got = {r.Cant_Edad: r.age_band for r in users.user_age_band(dim, lookup).collect()}
    assert got == {20: "18-60", 25: "24-29", 40: "18-60", 61: None}


def test_approx_distinct_documents_within_five_percent(spark, data_root):
    tables = f"{data_root}/sf0.1"
    got = {r[0]: r[1] for r in table_jobs.approx_distinct_documents_job(spark, tables).collect()}
    exact = {r[0]: r[1] for r in read_table(spark, tables, "app_users").groupBy("document_type")
             .agg(F.count_distinct("document")).collect()}
    assert set(got) == set(exact)
    for group, count in exact.items():
        if count >= 1000:
            assert abs(got[group] - count) <= 0.05 * count
        else:
            assert abs(got[group] - count) <= max(0.05 * count, 1)


def test_age_quantiles_rank_bounds(spark, data_root):
    tables = f"{data_root}/sf0.01"
    ages = sorted(r[0] for r in read_table(spark, tables, "app_users").select("age").collect() if r[0] is not None)
    n = len(ages)
    for row in table_jobs.approx_age_quantiles_job(spark, tables).collect():
        below = sum(1 for a in ages if a < row.age_value)
        at_or_below = sum(1 for a in ages if a <= row.age_value)
        assert below <= (row.q + 0.01) * n
        assert at_or_below >= (row.q - 0.01) * n


def test_age_bands_cover_each_age_once(spark, data_root):
    tables = f"{data_root}/sf0.01"
    banded = table_jobs.user_age_band_job(spark, tables)
    dimension = table_jobs.dimension(spark, tables)
    assert banded.count() == dimension.count()
    bands = {r.age_band_code for r in banded.where(F.col("Cant_Edad").between(18, 80)).collect()}
    assert None not in bands
    young = banded.where(F.col("Cant_Edad") == 20).select("age_band").distinct().collect()
    assert [r[0] for r in young] == ["18-24"]


def test_household_type_recoded_through_its_own_catalog(spark, data_root):
    tables = f"{data_root}/sf0.01"
    lookup = lookup_build(table_jobs.conformed_full(spark, tables), 15)
    codes = {r.label: r.code for r in lookup.collect()}
    recoded = table_jobs.user_recode_other_catalogs_job(spark, tables)
    plain = table_jobs.dimension(spark, tables, keep=(S.USER_ID,))
    before = {r.user_id: r.Tipo_Familia_Txt for r in plain.collect()}
    for r in recoded.collect():
        value = before[r.user_id]
        assert r.Tipo_Familia_Txt == codes.get(value, value)


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_user_dimension_broadcasts_lookup_and_never_shuffles_users(spark, data_root):
    tables = f"{data_root}/sf0.01"
    dim = table_jobs.user_dimension_job(spark, tables)
    plan = dim._jdf.queryExecution().sparkPlan().toString()
    assert "BroadcastHashJoin" in plan
    assert "SortMergeJoin" not in plan
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan
    pushed = [line for line in dim._jdf.queryExecution().executedPlan().toString().splitlines()
              if "app_users" in line]
    assert pushed and all("IsNotNull(document)" in line for line in pushed)


def test_full_window_filter_reaches_the_scan(spark, data_root):
    df = table_jobs.full_window_filter_job(spark, f"{data_root}/sf0.01", dt.date(2024, 6, 16))
    scan = [line for line in _plan(df).splitlines() if "app_users" in line]
    assert scan and "GreaterThanOrEqual(created_at" in scan[0] and "LessThan(created_at" in scan[0]


def test_recode_keeps_row_count_with_duplicate_labels(spark):
    # A made-up catalog with one label coded twice and one label coded on two days.
    conformed = spark.createDataFrame(
        [("low", "9", dt.datetime(2022, 1, 1), 10), ("low", "10", dt.datetime(2022, 1, 1), 10),
         ("high", "5", dt.datetime(2022, 1, 1), 10), ("high", "3", dt.datetime(2022, 1, 2), 10),
         ("high", "x", dt.datetime(2022, 1, 2), 10), ("high", "1", dt.datetime(2022, 1, 2), 11)],
        "Caracteristica_Desc string, Codigo_Caracteristica_Op string, Fecha_Creacion timestamp_ntz, "
        "Grupo_Caracteristica_Id int")
    lookup = lookup_build(conformed, 10)
    assert sorted(map(tuple, lookup.collect())) == [("high", "3"), ("low", "10")]
    source = spark.createDataFrame(
        [(1, "d1", "LOW", None), (2, "d2", " low", "High"), (3, None, "low", "low"), (4, "", None, "")],
        "user_id long, document string, vpc_desarrollo string, vpc_fidelizacion string")
    for c in S.USER_SOURCE_COLUMNS:
        if c not in source.columns:
            source = source.withColumn(c, F.lit(None).cast(dict((f.name, f.dataType) for f in
                                                               S.USER_SOURCE_SCHEMA.fields)[c]))
    dim = users.user_dimension(source, lookup, keep=(S.USER_ID,))
    got = {r.user_id: (r.Vpc_Desarrollo_Op, r.Vpc_Fidelizacion_Op) for r in dim.collect()}
    assert got == {1: ("10", "-1"), 2: (" low", "3"), 4: ("-1", "")}
    assert dim.count() == 3


def test_recode_without_broadcast_splits_hot_labels(spark, data_root, monkeypatch):
    from dimloom.operators import joins, lookup as lookup_module

    tables = f"{data_root}/odd"
    source = read_table(spark, tables, "app_users")
    rating = table_jobs.rating_lookup(spark, tables)
    expected = sorted(map(repr, users.user_dimension(source, rating).collect()))
    monkeypatch.setattr(lookup_module, "broadcast_if_fits", lambda df, size: (df, False))
    monkeypatch.setattr(joins, "HOT_KEY_SHARE", 0.05)
    counts = source.groupBy(F.lower("vpc_desarrollo").alias("v")).count()
    hot = joins.hot_keys_from_counts(counts.where(F.col("v").isNotNull()), "v", "count").collect()
    assert 0 < len(hot) <= 20
    assert sorted(map(repr, users.user_dimension(source, rating).collect())) == expected


def test_jdbc_reader_needs_every_slice_bound(spark):
    from dimloom.sources.jdbc import jdbc_query_scan

    with pytest.raises(ValueError, match="partitioned read"):
        jdbc_query_scan(spark, "jdbc:unused", "SELECT 1", partition_column="age", lower_bound=0)


def test_age_bands_parse_labels_and_cut_overlaps(spark):
    # A made-up age catalog mixing label forms, with a shared edge age (24).
    lookup = spark.createDataFrame(
        [("menor de 18", "12"), ("18-24", "1"), ("24-29", "2"), ("30 - 69", "3"), ("70 o más", "11"),
         ("70+", "13"), ("under 5", "14"), ("no band", "99")], "label string, code string")
    dim = spark.createDataFrame([(a,) for a in [-1, 0, 4, 17, 18, 24, 25, 29, 30, 69, 70, 150, None]],
                                "Cant_Edad int")
    got = {r.Cant_Edad: r.age_band_code for r in users.user_age_band(dim, lookup).collect()}
    # "under 5" and "menor de 18" both start at 0: the greatest code ("14") counts for ages in both.
    assert got == {-1: None, 0: "14", 4: "14", 17: "12", 18: "1", 24: "2", 25: "2", 29: "2", 30: "3",
                   69: "3", 70: "13", 150: "13", None: None}
