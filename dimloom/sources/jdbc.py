"""Reading a caller-supplied query from a relational database, in parallel slices."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def jdbc_query_scan(spark: SparkSession, url: str, query: str, *,
                    user: str | None = None, password: str | None = None,
                    driver: str | None = None,
                    partition_column: str | None = None,
                    lower_bound: int | str | None = None,
                    upper_bound: int | str | None = None,
                    num_partitions: int | None = None,
                    fetch_size: int = 10_000,
                    extra_options: dict[str, str] | None = None) -> DataFrame:
    """Expose the result of ``query`` as a DataFrame.

    The query runs as a derived table, so filters and projections applied afterwards are
    pushed into the database. With ``partition_column`` and its bounds the read is split
    into ``num_partitions`` range slices read in parallel; the bounds only set the slice
    width, so rows outside them and nulls still land in the first or last slice and no
    row is lost or read twice. Zone-less timestamps stay zone-less. URL and credentials
    are arguments, never part of the code.
    """
    reader = (
        spark.read.format("jdbc")
        .option("url", url)
        .option("dbtable", f"({query}) AS src")
        .option("fetchsize", str(fetch_size))
        .option("preferTimestampNTZ", "true")
    )
    if user is not None:
        reader = reader.option("user", user)
    if password is not None:
        reader = reader.option("password", password)
    if driver is not None:
        reader = reader.option("driver", driver)
    if partition_column is not None:
        if lower_bound is None or upper_bound is None or not num_partitions:
            raise ValueError("a partitioned read needs lower_bound, upper_bound and num_partitions")
        reader = (
            reader.option("partitionColumn", partition_column)
            .option("lowerBound", str(lower_bound))
            .option("upperBound", str(upper_bound))
            .option("numPartitions", str(num_partitions))
        )
    for key, value in (extra_options or {}).items():
        reader = reader.option(key, value)
    return reader.load()
