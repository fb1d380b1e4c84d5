"""One key holding a third of all rows: results stay exact and the hot key is split off."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from dimloom import schemas as S
from dimloom.operators import joins, lookup
from dimloom.plans import table_jobs, users
from dimloom.sources.tables import read_table


def _skewed_users(spark, data_root):
    source = read_table(spark, f"{data_root}/odd", "app_users")
    # Every third row is given one shared made-up e-mail and one shared document.
    hot = (F.col("user_id") % 3) == 0
    return (source.withColumn("email", F.when(hot, F.lit("shared@example.org")).otherwise(F.col("email")))
            .withColumn("document", F.when(hot, F.lit("1234567890")).otherwise(F.col("document"))))


def test_hot_component_goes_through_the_broadcast_split(spark):
    components = spark.createDataFrame([(i, 1 if i % 3 == 0 else i) for i in range(1, 3001)], "node long, component long")
    sizes = components.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    hot = joins.hot_keys_from_counts(sizes, "component", "component_size", share=0.01).collect()
    assert [r.component for r in hot] == [1]


def test_latest_row_per_hot_document(spark, data_root):
    source = _skewed_users(spark, data_root)
    lookup = table_jobs.rating_lookup(spark, f"{data_root}/odd")
    dim = users.user_dimension(source, lookup, keep=(S.USER_ID,))
    latest = {r.Numero_Identificacion: r.user_id for r in users.latest_per_document(dim).collect()}
    best = {}
    for r in dim.select("user_id", "Numero_Identificacion", "Fecha_Modificacion", "Fecha_Creacion").collect():
        key = (r.Fecha_Modificacion or r.Fecha_Creacion, r.user_id)
        if r.Numero_Identificacion not in best or key > best[r.Numero_Identificacion][0]:
            best[r.Numero_Identificacion] = (key, r.user_id)
    assert latest == {doc: uid for doc, (_, uid) in best.items()}
    counts = Counter(r.Numero_Identificacion for r in dim.select("Numero_Identificacion").collect())
    assert counts["1234567890"] >= dim.count() // 3 - 1


def test_split_join_keeps_left_join_semantics(spark):
    # Made-up rows: one hot key, cold keys, a key missing from the small side, and null keys.
    big = spark.createDataFrame([(i, "hot") for i in range(60)] + [(100, "a"), (101, "b"), (102, "zz"), (103, None)],
                                "id int, k string")
    small = spark.createDataFrame([("hot", 1), ("a", 2), ("b", 3)], "k string, v int")
    hot = spark.createDataFrame([("hot",)], "k string")
    got = sorted(tuple(r) for r in joins.join_splitting_hot_keys(big, small, "k", "left", hot)
                 .select("id", "k", "v").collect())
    plain = sorted(tuple(r) for r in big.join(small, "k", "left").select("id", "k", "v").collect())
    assert got == plain
    inner = joins.join_splitting_hot_keys(big, small, "k", "inner", hot).count()
    assert inner == big.join(small, "k").count() == 62


def test_large_lookup_reads_the_table_once_for_all_columns(spark, tmp_path, monkeypatch):
    # Made-up rows of eight text columns, mostly one popular label or null.
    monkeypatch.setattr(lookup, "broadcast_if_fits", lambda df, size: (df, False))
    names = [f"c{i}" for i in range(8)]
    source = spark.range(3000).select(*(
        F.when(F.col("id") % 3 == 0, F.lit("hot")).when(F.col("id") % 3 == 1, F.concat(F.lit("v"), F.col("id") + i)).alias(name)
        for i, name in enumerate(names)))
    source.write.parquet(f"{tmp_path}/rows")
    rows = spark.read.parquet(f"{tmp_path}/rows")
    pairs = spark.createDataFrame([("hot", "1"), *((f"v{i}", f"n{i}") for i in range(0, 3000, 2))], "label string, code string")
    codes = {r.label: r.code for r in pairs.collect()}
    got = lookup.recode_columns(rows, pairs, names)
    plan = got._jdf.queryExecution().optimizedPlan().toString().splitlines()
    assert sum("Relation" in line and "c0#" in line for line in plan) == 1
    expected = sorted(repr(tuple(codes.get(v, v) for v in r)) for r in rows.collect())
    assert sorted(repr(tuple(r)) for r in got.collect()) == expected
