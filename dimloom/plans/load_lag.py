"""How long catalog entries waited until a requested load carried them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dimloom import schemas as S
from dimloom.functions.parsing import parse_timestamp
from dimloom.functions.windows import FULL_LOAD_START, ntz_literal
from dimloom.operators.materialize import materialize
from dimloom.operators.projections import catalog_group_tag
from dimloom.plans.loads import load_days


def _utc_wall_clock(instant: str) -> Column:
    """The zone-less UTC time of an instant, whatever the session's time zone."""
    seconds = (F.unix_micros(instant) / F.lit(1_000_000)).cast("decimal(18,6)")
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz") + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), seconds)


def catalog_load_lag(lines: DataFrame, manifest: DataFrame, requests: DataFrame) -> DataFrame:
    """Dated entries per group and time, with the first requested load that carried them.

    A load carries an entry whose time lies in the load's window and not after the request.
    The earliest request counts, then the smaller id. ``request_id`` and ``wait_days`` (calendar
    days from entry to request) are null where no load ever carried the entries.
    """
    entries = materialize(
        catalog_group_tag(lines, manifest).select(F.col(S.GROUP).alias("group_id"), parse_timestamp(S.CATALOG_CREATED).alias("entry_time"))
        .where(F.col("entry_time").isNotNull()).groupBy("group_id", "entry_time").agg(F.count(F.lit(1)).alias("rows")), "entry_times")
    carried = first_carrying_load(entries.select("entry_time").distinct(), requests)
    return entries.join(carried, "entry_time").select(
        "group_id", "entry_time", "rows", F.col("load.request_id").alias("request_id"),
        F.datediff(F.to_date("load.at"), F.to_date("entry_time")).alias("wait_days"))


def first_carrying_load(times: DataFrame, requests: DataFrame) -> DataFrame:
    """``times`` (distinct ``entry_time``) with ``load``, the struct ``at, request_id`` of the first
    load that carried each, or null.

    Loads are matched by calendar day instead of by range. A delta covers one day. A full load
    covers its request's day up to the request, and all of every earlier day up to its load day. So
    one pass over each day's times, latest first, finds the loads of that day, and one pass over the
    calendar finds the later ones.
    """
    start = F.lit(FULL_LOAD_START.date())
    loads = load_days(requests).where(F.col("as_of").isNotNull() & F.col("requested_at").isNotNull()).select(
        "mode", "as_of", F.struct(_utc_wall_clock("requested_at").alias("at"), "request_id").alias("load"))
    asked = F.to_date("load.at")
    own_day = F.when(F.col("mode") == "delta", F.date_sub("as_of", 1)).when((F.col("as_of") >= asked) & (asked >= start), asked)
    no_load = F.lit(None).cast(loads.schema["load"].dataType)

    events = times.select("entry_time", F.to_date("entry_time").alias("day"), F.col("entry_time").alias("time"), no_load.alias("load"))
    events = events.unionByName(loads.select(F.lit(None).cast("timestamp_ntz").alias("entry_time"), own_day.alias("day"),
                                             F.col("load.at").alias("time"), "load").where(F.col("day").isNotNull()))
    latest_first = Window.partitionBy("day").orderBy(F.desc("time")).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    same_day = events.withColumn("near", F.min("load").over(latest_first)).where(F.col("entry_time").isNotNull())

    # One row per calendar day, so a single ordering of them stays small at any scale.
    last_whole_day = F.least(F.date_sub(asked, 1), F.col("as_of"))
    days = (times.select(F.to_date("entry_time").alias("day"), no_load.alias("load"))
            .unionByName(loads.where("mode = 'full'").select(last_whole_day.alias("day"), "load"))
            .groupBy("day").agg(F.min("load").alias("load")))
    downwards = Window.orderBy(F.desc("day")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    later = days.select("day", F.min("load").over(downwards).alias("later"))
    covered = F.when(F.col("entry_time") >= ntz_literal(FULL_LOAD_START), F.col("later"))
    return same_day.join(later, "day").select("entry_time", F.least("near", covered).alias("load"))
