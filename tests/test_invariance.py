"""Results do not depend on partitioning, row order or repeated catalog lines."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from dimloom.operators.lookup import lookup_build_all_groups
from dimloom.plans import catalogs, users
from dimloom.plans.table_jobs import LOAD_DAY
from dimloom.sources.tables import read_table


def _rows(df):
    return sorted(map(repr, df.collect()))


@settings(max_examples=4, deadline=None)
@given(partitions=st.integers(1, 9), seed=st.integers(0, 1000), repeats=st.integers(1, 3))
def test_lookup_and_dimension_ignore_layout(spark, data_root, partitions, seed, repeats):
    tables = f"{data_root}/odd"
    lines = read_table(spark, tables, "catalog_entries")
    manifest = read_table(spark, tables, "catalog_manifest")
    source = read_table(spark, tables, "app_users")
    base_lookup = lookup_build_all_groups(catalogs.catalog_load_all_from_table(lines, manifest, "full", LOAD_DAY))
    shuffled = lines
    for _ in range(repeats - 1):
        shuffled = shuffled.unionByName(lines)
    shuffled = shuffled.orderBy(F.rand(seed)).repartition(partitions)
    lookup = lookup_build_all_groups(catalogs.catalog_load_all_from_table(shuffled, manifest, "full", LOAD_DAY))
    assert _rows(lookup) == _rows(base_lookup)
    rating = lookup.where(F.col("group_id") == 10).select("label", "code")
    dimension = users.user_dimension(source.repartition(partitions), rating)
    assert dimension.count() == source.where(F.col("document").isNotNull()).count()
    assert dimension.where(F.col("Vpc_Desarrollo_Op").isNull() | F.col("Vpc_Fidelizacion_Op").isNull()).count() == 0
    assert _rows(dimension) == _rows(users.user_dimension(source, base_lookup.where(F.col("group_id") == 10)
                                                          .select("label", "code")))
