"""Streaming queries: user dimension, catalog conform and running rating counts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.errors import AnalysisException
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from dimloom.functions.windows import full_window
from dimloom.plans.catalogs import conform_catalog_lines
from dimloom.plans.users import user_dimension


def _append_to_files(df: DataFrame, output_path: str, checkpoint_path: str,
                     available_now: bool, name: str | None) -> StreamingQuery:
    writer = (df.writeStream.format("parquet").outputMode("append")
              .option("path", output_path).option("checkpointLocation", checkpoint_path))
    if name:
        writer = writer.queryName(name)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def user_dimension_stream(users: DataFrame, rating_lookup: DataFrame, output_path: str,
                          checkpoint_path: str, available_now: bool = True,
                          name: str | None = None) -> StreamingQuery:
    """Append user-dimension rows for users as they arrive.

    ``users`` is a streaming DataFrame of source users; ``rating_lookup`` is a static
    lookup, fixed for the run and broadcast after a size check. The file sink and its
    checkpoint make every source row land exactly once, whatever the batch split or the
    number of restarts.
    """
    return _append_to_files(user_dimension(users, rating_lookup), output_path, checkpoint_path,
                            available_now, name)


def catalog_conform_stream(lines: DataFrame, manifest: DataFrame, output_path: str, checkpoint_path: str,
                           as_of: dt.date | str | None = None, available_now: bool = True,
                           name: str | None = None) -> StreamingQuery:
    """Append conformed catalog rows as raw lines arrive.

    ``lines`` is a streaming DataFrame of raw catalog lines; ``manifest`` is static.
    Rows are kept when their parsed time lies in the full window of ``as_of``; repeated
    lines stay repeated.
    """
    conformed = conform_catalog_lines(lines, manifest, full_window(as_of))
    return _append_to_files(conformed, output_path, checkpoint_path, available_now, name)


def rating_daily_counts_stream(users: DataFrame, rating_lookup: DataFrame, output_path: str,
                               checkpoint_path: str, available_now: bool = True,
                               name: str | None = None) -> StreamingQuery:
    """Keep running counts of new users per sign-up day and development rating code.

    The counts are a stateful streaming aggregation in update mode. There is no
    watermark on purpose: a user created long ago may arrive late and must still be
    counted, and the state holds one row per (day, code), which grows with days, not
    users. Each micro-batch writes the counts it changed to its own folder, replacing
    that folder if the batch is replayed after a restart; :func:`read_running_counts`
    takes the latest count of each key.
    """
    dimension = user_dimension(users, rating_lookup)
    counts = (dimension.groupBy(F.to_date("Fecha_Creacion").alias("signup_day"),
                                F.col("Vpc_Desarrollo_Op").alias("rating_code"))
              .agg(F.count(F.lit(1)).alias("users")))
    updates = f"{output_path.rstrip('/')}/{_UPDATES}"

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite").parquet(
            f"{updates}/batch={batch_id}")

    writer = (counts.writeStream.outputMode("update").foreachBatch(write_batch)
              .option("checkpointLocation", checkpoint_path))
    if name:
        writer = writer.queryName(name)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


_UPDATES = "updates"
_SNAPSHOTS = "snapshots"
_COUNT_KEY = ("signup_day", "rating_code")


def _latest_snapshot(spark: SparkSession, output_path: str) -> tuple[int, DataFrame | None]:
    try:
        snapshots = spark.read.parquet(f"{output_path.rstrip('/')}/{_SNAPSHOTS}")
    except AnalysisException:
        return -1, None
    upto = snapshots.agg(F.max("upto")).first()[0]
    if upto is None:
        return -1, None
    return int(upto), snapshots.where(F.col("upto") == upto).drop("upto")


def read_running_counts(spark: SparkSession, output_path: str) -> DataFrame:
    """Current counts written by :func:`rating_daily_counts_stream`: per key, the count
    of the latest batch that changed it.

    Starts from the latest snapshot of :func:`compact_running_counts`, if any, and reads
    only the batches written after it.
    """
    upto, snapshot = _latest_snapshot(spark, output_path)
    try:
        updates = spark.read.parquet(f"{output_path.rstrip('/')}/{_UPDATES}").where(F.col("batch") > upto)
        rows = updates.select(*_COUNT_KEY, "users", F.col("batch_id").cast("long").alias("batch_id"))
    except AnalysisException:
        rows = spark.createDataFrame([], "signup_day date, rating_code string, users bigint, batch_id long")
    if snapshot is not None:
        rows = snapshot.select(*_COUNT_KEY, "users", F.lit(upto).cast("long").alias("batch_id")).unionByName(rows)
    latest = F.max(F.struct(F.col("batch_id"), F.col("users"))).alias("_latest")
    return (rows.groupBy(*_COUNT_KEY).agg(latest)
            .select(*_COUNT_KEY, F.col("_latest.users").alias("users")))


def compact_running_counts(spark: SparkSession, output_path: str) -> int:
    """Store the current counts as a snapshot, so later reads skip the batches before it.

    Returns the id of the last batch the snapshot covers (-1 when there is nothing yet).
    Batch folders stay in place; a retention policy on the output may clear those older
    than the latest snapshot.
    """
    updates = spark.read.parquet(f"{output_path.rstrip('/')}/{_UPDATES}")
    last = updates.agg(F.max("batch")).first()[0]
    if last is None:
        return -1
    current = read_running_counts(spark, output_path)
    current.write.mode("overwrite").parquet(f"{output_path.rstrip('/')}/{_SNAPSHOTS}/upto={int(last)}")
    return int(last)


def parquet_stream(spark: SparkSession, path: str, schema: StructType,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files landing in ``path``, a bounded number per micro-batch."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)
