"""Orders and trips as stretches of time: shifts, overlaps and how many were open at once.

No analysis here puts all rows of a courier or of the calendar into one task: stretches are cut at the
borders of days or hours first, and each slice is worked on by itself.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tavola.functions import rounded
from tavola.plans.delivery.prepared import PAY_PER_KM, delivered_dispatches
from tavola.sources import Source

SHIFT_GAP = "14399 seconds"  # pickups have whole seconds, so the next one comes less than 4 hours later


def _later(time: Column, minutes: Column) -> Column:
    return time + F.make_dt_interval(mins=minutes)


def courier_shifts(deliveries: DataFrame) -> DataFrame:
    """Shifts of each courier, split where 4 hours or more lie between two pickups: ``runner_id, shift_start,
    shift_end, trips, distance_km, pay``."""
    trips = delivered_dispatches(deliveries).where("runner_id is not null")
    shifts = trips.groupBy("runner_id", F.session_window("pickup_time", SHIFT_GAP)).agg(
        F.min("pickup_time").alias("shift_start"),
        F.max(_later(F.col("pickup_time"), F.coalesce("duration_min", F.lit(0)))).alias("shift_end"),
        F.count("*").alias("trips"), F.coalesce(F.sum("distance_km"), F.lit(0).cast("decimal(12,3)")).alias("km"))
    return shifts.select("runner_id", "shift_start", "shift_end", "trips", F.col("km").cast("double").alias("distance_km"),
                         rounded(F.col("km") * F.lit(PAY_PER_KM).cast("decimal(3,2)")).alias("pay"))


def overlapping_trips(deliveries: DataFrame) -> DataFrame:
    """Pairs of trips that one courier made at the same time: ``order_a, order_b, runner_id, overlap_seconds``.

    A trip is listed under every hour it touches, and looks for trips that start while it runs under the
    hour of their start, so each pair is found once and no courier's trips all meet each other. Hours after
    the last pickup of all are left out, which bounds what a mistyped duration can cost.
    """
    trips = (delivered_dispatches(deliveries).where("runner_id is not null and duration_min > 0")
             .select("order_id", "runner_id", F.col("pickup_time").alias("start"), _later(F.col("pickup_time"), F.col("duration_min")).alias("end")))
    hour = lambda time: F.date_trunc("hour", time.cast("timestamp")).cast("timestamp_ntz")
    last = trips.agg(F.max("start")).scalar()
    hours = F.sequence(hour(F.col("start")), hour(F.least(F.col("end"), last)), F.expr("interval 1 hour"))
    first = trips.select("runner_id", F.explode(hours).alias("hour"), *(F.col(name).alias(f"first_{name}") for name in ("order_id", "start", "end")))
    second = trips.withColumn("hour", hour(F.col("start")))
    starts_within = ((F.col("start") < F.col("first_end"))
                     & (F.struct("start", "order_id") > F.struct(F.col("first_start"), F.col("first_order_id"))))
    pairs = first.join(second, ["runner_id", "hour"]).where(starts_within)
    return pairs.select(F.least("order_id", "first_order_id").alias("order_a"), F.greatest("order_id", "first_order_id").alias("order_b"), "runner_id",
                        F.timestamp_diff("SECOND", F.col("start"), F.least("end", "first_end")).alias("overlap_seconds"))


def peak_open_orders(lines: DataFrame, deliveries: DataFrame) -> DataFrame:
    """The most orders waiting for pickup at one moment of each day, and the first such moment: ``day, peak_orders,
    peak_at``.

    An order open past midnight counts from midnight on in the next day's slice, so days are independent. Within
    a day, orders are first summed up by second.
    """
    placed = lines.groupBy("order_id").agg(F.min("order_time").alias("start"))
    picked = delivered_dispatches(deliveries).select("order_id", F.col("pickup_time").alias("end"))
    waits = placed.join(picked, "order_id").where("start < end")
    last_day = F.to_date(F.col("end") - F.expr("interval 1 microsecond"))
    slices = waits.select("start", "end", F.explode(F.sequence(F.to_date("start"), last_day)).alias("day"))
    midnight, next_midnight = F.col("day").cast("timestamp_ntz"), F.date_add("day", 1).cast("timestamp_ntz")
    step = lambda moment, change: F.struct(moment.alias("moment"), F.lit(change).alias("change"))
    steps = slices.select("day", F.explode(F.array(step(F.greatest("start", midnight), 1), step(F.least("end", next_midnight), -1))).alias("step"))
    moments = steps.groupBy("day", F.col("step.moment").alias("moment")).agg(F.sum("step.change").alias("change"))
    so_far = Window.partitionBy("day").orderBy("moment").rowsBetween(Window.unboundedPreceding, 0)
    open_orders = moments.withColumn("open", F.sum("change").over(so_far))
    peak = open_orders.groupBy("day").agg(F.min(F.struct((-F.col("open")).alias("open"), "moment")).alias("peak"))
    return peak.select("day", (-F.col("peak.open")).alias("peak_orders"), F.col("peak.moment").alias("peak_at"))


def courier_shifts_job(spark: SparkSession, source: str) -> DataFrame:
    return courier_shifts(Source(spark, source).pizza_deliveries)


def overlapping_trips_job(spark: SparkSession, source: str) -> DataFrame:
    return overlapping_trips(Source(spark, source).pizza_deliveries)


def peak_open_orders_job(spark: SparkSession, source: str) -> DataFrame:
    t = Source(spark, source)
    return peak_open_orders(t.pizza_lines, t.pizza_deliveries)
