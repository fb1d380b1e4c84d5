"""Intermediate results go to the shared folder the session names."""

from __future__ import annotations

from dimloom.operators.materialize import materialize
from dimloom.session import new_run_dir, shared_dir


def test_run_folders_live_under_the_shared_folder(spark):
    root = shared_dir(spark)
    configured = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    assert root == configured.rstrip("/")
    first, second = new_run_dir(spark, "unit"), new_run_dir(spark, "unit")
    assert first.startswith(f"{root}/dimloom/unit/") and first != second


def test_materialize_reads_back_the_same_rows_with_the_schema(spark):
    df = spark.createDataFrame([(1, "a"), (2, None)], "n int, s string")
    assert sorted(map(tuple, materialize(df, "unit").collect()), key=repr) == [(1, "a"), (2, None)]
    empty = materialize(df.where("n > 5"), "unit", partition_by=("n",))
    assert empty.count() == 0 and empty.columns == ["n", "s"]
