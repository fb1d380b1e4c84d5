"""Hourly sign-ups published once, from users that arrive as a stream.

An hour stays open for late arrivals and is then published; rows that come later still are
set aside as a dataset of their own. What closes an hour is the median sign-up time of the
latest arrivals, not the newest one seen: a few rows dated years ahead would otherwise close
every hour before them and make the ordinary rows behind them late.

Each micro-batch writes three folders, all made only from the batch and from what the batch
before it left. A batch repeated after a stop replaces its own folders, so nothing is lost or
counted twice:

- ``late/batch=N``: the rows set aside, whole;
- ``published/batch=N``: the hours that the batch closed, with their users;
- ``open/batch=N``: the hours still open, and the arrivals not yet used to close one. Written
  last; a batch counts only once it is there. Folders before the latest may be cleared.
"""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

# Hours that an hour waits for late rows after the arrivals have passed it.
OPEN_HOURS = 48
# Arrivals whose median decides which hours close.
SETTLE_ROWS = 100

_LATE, _PUBLISHED, _OPEN = "late", "published", "open"
_EPOCH, _FIRST = dt.datetime(1970, 1, 1), dt.datetime(1, 1, 1)
_HOUR_COUNTS = "signup_hour timestamp_ntz, users bigint, late_users bigint"


def _hour(column: str):
    return F.window(column, "1 hour")["start"].alias("signup_hour")


def _hour_number(column: str):
    """Hours since 1970, on the calendar of the zone-less time itself."""
    return F.datediff(F.to_date(column), F.lit(_EPOCH.date())) * 24 + F.hour(column)


def signups_per_hour_stream(users: DataFrame, output_path: str, checkpoint_path: str,
                            open_hours: int = OPEN_HOURS, settle_rows: int = SETTLE_ROWS,
                            available_now: bool = True, name: str | None = None) -> StreamingQuery:
    """Publish the users of every hour of ``created_at`` once; set aside those that come too late.

    After every ``settle_rows`` arrivals or more, the hours that end ``open_hours`` before their median
    time are closed. Rows without ``created_at`` belong to no hour and are left out.
    :func:`read_signup_hours` gives the counts. What is kept between batches has one row for
    each hour, however many users arrive.
    """
    root = output_path.rstrip("/")

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        if batch_id:
            before = spark.read.parquet(f"{root}/{_OPEN}/batch={batch_id - 1}")
        else:
            before = spark.createDataFrame([(_FIRST, _FIRST, 0, 0)], "closed_before timestamp_ntz, signup_hour timestamp_ntz, "
                                                                     "users bigint, unsettled bigint")
        closed = before.first()["closed_before"]
        in_time = F.col("created_at") >= F.lit(closed)
        batch.where(~in_time).write.mode("overwrite").parquet(f"{root}/{_LATE}/batch={batch_id}")

        arrived = batch.groupBy(_hour("created_at")).agg(F.count_if(in_time).alias("users"), F.count(F.lit(1)).alias("unsettled"))
        hours = (before.drop("closed_before").unionByName(arrived).groupBy("signup_hour")
                 .agg(F.sum("users").alias("users"), F.sum("unsettled").alias("unsettled")).cache())
        arrivals = hours.agg(F.sum("unsettled").alias("rows"),
                             F.percentile(_hour_number("signup_hour"), F.lit(0.5), F.col("unsettled")).alias("median")).first()
        settled = arrivals["rows"] >= settle_rows
        if settled:
            closed = max(closed, _EPOCH + dt.timedelta(hours=int(arrivals["median"]) - open_hours))
        is_open = F.col("signup_hour") >= F.lit(closed)
        (hours.where(~is_open & (F.col("users") > 0)).select("signup_hour", "users")
         .write.mode("overwrite").parquet(f"{root}/{_PUBLISHED}/batch={batch_id}"))

        left = hours.select("signup_hour", F.when(is_open, F.col("users")).otherwise(0).alias("users"),
                            (F.lit(0) if settled else F.col("unsettled")).cast("long").alias("unsettled"))
        # A row for the closing time itself keeps it when no hour is open.
        mark = spark.createDataFrame([(closed, 0, 0)], left.schema)
        (left.where("users > 0 OR unsettled > 0").unionByName(mark).withColumn("closed_before", F.lit(closed))
         .coalesce(1).write.mode("overwrite").parquet(f"{root}/{_OPEN}/batch={batch_id}"))
        hours.unpersist()

    writer = users.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint_path)
    if name:
        writer = writer.queryName(name)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_signup_hours(spark: SparkSession, output_path: str, ended: bool = False) -> DataFrame:
    """Users of each hour written by :func:`signups_per_hour_stream`, and how many of them came late.

    ``users`` counts the published and the late rows together. Hours still open are left out, unless
    the source has ``ended``: then they are final too.
    """
    root = output_path.rstrip("/")
    try:
        states = spark.read.parquet(f"{root}/{_OPEN}")
    except AnalysisException:
        return spark.createDataFrame([], _HOUR_COUNTS)
    last = states.agg(F.max("batch")).first()[0]

    def done(part: str) -> DataFrame:
        return spark.read.parquet(f"{root}/{part}").where(F.col("batch") <= last)

    none = F.lit(0).cast("long")
    counts = done(_PUBLISHED).select("signup_hour", "users", none.alias("late_users"))
    late = done(_LATE).groupBy(_hour("created_at")).agg(F.count(F.lit(1)).alias("users"))
    counts = counts.unionByName(late.select("signup_hour", "users", F.col("users").alias("late_users")))
    if ended:
        still_open = states.where((F.col("batch") == last) & (F.col("users") > 0))
        counts = counts.unionByName(still_open.select("signup_hour", "users", none.alias("late_users")))
    return counts.groupBy("signup_hour").agg(F.sum("users").alias("users"), F.sum("late_users").alias("late_users"))
