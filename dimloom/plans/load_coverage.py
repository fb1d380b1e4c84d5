"""Days that no daily load covered, and the full loads that made up for them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dimloom.functions.windows import FULL_LOAD_START
from dimloom.plans.loads import load_days

_MICROS_PER_DAY = 86_400_000_000


def load_coverage_gaps(requests: DataFrame) -> DataFrame:
    """Runs of days, between the first and the last that a delta load covered, without one.

    An accepted request covers the days of its window that were over, in UTC, when it was made. Returns ``first_day`` and
    ``last_day``, both inclusive, ``days``, ``open_days``, those that no full load covers either, and ``recovered_by``, the
    earliest full request that covers the whole gap, if any.

    Requests are first reduced to one row per day, so what is put in order is never longer than the calendar.
    """
    over = F.date_add(F.lit("1970-01-01").cast("date"), F.floor(F.unix_micros("requested_at") / _MICROS_PER_DAY).cast("int") - 1)
    accepted = load_days(requests).where(F.col("as_of").isNotNull()).withColumn("over", over)
    day = F.date_sub("as_of", 1)
    covered = accepted.where((F.col("mode") == "delta") & (day <= F.col("over"))).select(day.alias("day")).distinct()
    gaps = (covered.withColumn("next", F.lead("day").over(Window.orderBy("day"))).where(F.date_diff("next", "day") > 1)
            .select(F.date_add("day", 1).alias("first_day"), F.date_sub("next", 1).alias("last_day")))
    # A full load covers every day from the start of the warehouse to its last one.
    start = F.lit(FULL_LOAD_START.date())
    full = (accepted.where("mode = 'full'").select(F.least("as_of", "over").alias("last_day"), "requested_at", "request_id")
            .where(F.col("last_day") >= start).groupBy("last_day").agg(F.min(F.struct("requested_at", "request_id")).alias("load")))
    latest = full.agg(F.max("last_day").alias("latest"))
    # From the latest day back, the earliest load so far covers all days up to the one at hand.
    back = Window.orderBy(F.desc("last_day"), F.col("first_day").isNotNull()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    found = (gaps.unionByName(full, allowMissingColumns=True).withColumn("load", F.min("load").over(back)).where("first_day is not null")
             .join(F.broadcast(latest)))
    days = F.date_diff("last_day", "first_day") + 1
    made_up = F.greatest(F.lit(0), F.date_diff(F.least("last_day", "latest"), F.greatest(F.col("first_day"), start)) + 1)
    return found.select("first_day", "last_day", days.alias("days"), (days - F.when(F.col("latest").isNotNull(), made_up).otherwise(0)).alias("open_days"),
                        F.when(F.col("first_day") >= start, F.col("load.request_id")).alias("recovered_by"))
