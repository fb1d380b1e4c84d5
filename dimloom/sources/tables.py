"""Tables stored as Parquet in one folder, one file or folder per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read the table ``name`` from the folder ``root``.

    Parquet keeps the schema, so projections and filters applied afterwards reach the
    scan as a pruned read schema and pushed filters.
    """
    return spark.read.parquet(table_path(root, name))
