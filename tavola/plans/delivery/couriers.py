"""Courier and customer experience: sign-ups, waits, trip times, speed, success and ratings.

Waits are measured per order: lines are rolled up to one row per order (earliest order time, line
count) before the join with its dispatch, so an order of many pizzas counts once unless a metric
asks for a per-pizza weighting.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tavola.functions import (cancellation_reason, exact_mean, is_delivered, percent, ratio,
                              rounded, week_from_jan1, whole_minutes)
from tavola.operators import sequence_moments, trend_slope
from tavola.plans.delivery.prepared import delivered_dispatches, dispatches, order_rollup
from tavola.sources import Source


def runner_signups_per_week(couriers: DataFrame) -> DataFrame:
    """Couriers registered per (year, week in 7-day blocks from 1 January)."""
    dated = couriers.filter(F.col("registration_date").isNotNull())
    return (dated.groupBy(F.year("registration_date").alias("year"),
                          week_from_jan1(F.col("registration_date")).alias("week_no"))
            .agg(F.count("*").alias("signups")))


def delivered_order_waits(lines: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Delivered orders that have lines and a known order time, one row each:
    order_id, runner_id, items, order_time, pickup_time, pickup_minutes."""
    orders = order_rollup(lines).filter(F.col("order_time").isNotNull())
    done = delivered_dispatches(deliveries).select("order_id", "runner_id", "pickup_time")
    joined = orders.join(done, "order_id")
    return joined.select("order_id", "runner_id", "items", "order_time", "pickup_time",
                         whole_minutes(F.col("order_time"), F.col("pickup_time"))
                         .alias("pickup_minutes"))


def runner_pickup_time(lines: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Mean minutes from order to pickup per courier, per pizza and per order."""
    waits = delivered_order_waits(lines, deliveries).filter(F.col("runner_id").isNotNull())
    per_runner = waits.groupBy("runner_id").agg(
        F.sum(F.col("pickup_minutes") * F.col("items")).alias("_weighted"),
        F.sum("items").alias("_items"),
        F.sum("pickup_minutes").alias("_total"),
        F.count("*").alias("_orders"))
    return per_runner.select(
        "runner_id",
        (F.col("_weighted").cast("double") / F.col("_items").cast("double"))
        .alias("avg_min_per_item"),
        (F.col("_total").cast("double") / F.col("_orders").cast("double"))
        .alias("avg_min_per_order"))


def prep_time_by_order_size(lines: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Mean minutes from order to pickup for each order size, each order counted once."""
    waits = delivered_order_waits(lines, deliveries)
    per_size = waits.groupBy("items").agg(F.sum("pickup_minutes").alias("_total"),
                                         F.count("*").alias("_orders"))
    return per_size.select("items", (F.col("_total").cast("double") /
                                     F.col("_orders").cast("double")).alias("avg_minutes"))


def customer_delivery_averages(lines: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Mean trip duration and distance of each customer's delivered orders, 2 places."""
    customer_orders = lines.select("customer_id", "order_id").repartition("order_id").distinct()
    trips = delivered_dispatches(deliveries).select("order_id", "duration_min", "distance_km")
    joined = customer_orders.join(trips, "order_id")
    per_customer = joined.groupBy("customer_id").agg(
        F.sum(F.col("duration_min").cast("bigint")).alias("_minutes"),
        F.count("duration_min").alias("_timed"),
        F.sum("distance_km").alias("_km"),
        F.count("distance_km").alias("_measured"))
    return per_customer.select(
        "customer_id",
        rounded(exact_mean(F.col("_minutes").cast("decimal(20,0)"), F.col("_timed")))
        .alias("avg_duration_min"),
        rounded(exact_mean(F.col("_km"), F.col("_measured"))).alias("avg_distance_km"))


def delivery_time_range(lines: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Shortest and longest trip among delivered orders that have lines, and the difference."""
    trips = delivered_dispatches(deliveries).join(lines.select("order_id"), "order_id",
                                                  "left_semi")
    bounds = trips.agg(F.min("duration_min").cast("bigint").alias("min_minutes"),
                       F.max("duration_min").cast("bigint").alias("max_minutes"))
    return bounds.withColumn("range_minutes", F.col("max_minutes") - F.col("min_minutes"))


def _speed(distance, duration):
    # Exact decimal quotient; NULL when either is NULL or the duration is 0.
    return ratio(distance, duration.cast("decimal(10,0)"))


def delivery_speed(deliveries: DataFrame) -> DataFrame:
    """Kilometres per minute of every delivered dispatch, 2 places."""
    done = delivered_dispatches(deliveries)
    return done.select("runner_id", "order_id",
                       rounded(_speed(F.col("distance_km"), F.col("duration_min")))
                       .alias("km_per_min"))


def runner_success_rate(deliveries: DataFrame) -> DataFrame:
    """Share of each courier's dispatches that were delivered (idle couriers are absent)."""
    assigned = dispatches(deliveries).filter(F.col("runner_id").isNotNull())
    counts = assigned.groupBy("runner_id").agg(F.count("*").alias("assigned"),
                                               F.count_if("delivered").alias("delivered"))
    return counts.withColumn("success_pct", percent(F.col("delivered"), F.col("assigned")))


def runner_scorecard(couriers: DataFrame, deliveries: DataFrame,
                     ratings: DataFrame) -> DataFrame:
    """One row per courier: dispatches, deliveries, success rate, mean speed and mean rating."""
    trips = dispatches(deliveries).filter(F.col("runner_id").isNotNull())
    timed = F.col("delivered") & (F.col("duration_min") > 0) & F.col("distance_km").isNotNull()
    speed = F.when(timed, F.col("distance_km").cast("double") / F.col("duration_min"))
    work = trips.groupBy("runner_id").agg(F.count("*").alias("assigned"),
                                          F.count_if("delivered").alias("delivered"),
                                          F.avg(speed).alias("avg_km_per_min"))
    valid = ratings.filter(F.col("rating").between(1, 5))
    one_each = valid.dropDuplicates(["order_id", "runner_id"])
    scores = one_each.groupBy("runner_id").agg(F.avg("rating").alias("avg_rating"))
    card = couriers.join(work, "runner_id", "left").join(scores, "runner_id", "left")
    assigned = F.coalesce(F.col("assigned"), F.lit(0))
    delivered = F.coalesce(F.col("delivered"), F.lit(0))
    return card.select("runner_id", "registration_date", assigned.alias("assigned"),
                       delivered.alias("delivered"), percent(delivered, assigned)
                       .alias("success_pct"), "avg_km_per_min", "avg_rating")


def runner_speed_trend(deliveries: DataFrame) -> DataFrame:
    """Least-squares slope of speed against delivery number per courier (negative: slowing)."""
    done = delivered_dispatches(deliveries).filter(
        F.col("runner_id").isNotNull() & F.col("distance_km").isNotNull()
        & (F.col("duration_min") > 0))
    speeds = done.withColumn("speed", F.col("distance_km").cast("double") / F.col("duration_min"))
    sums = sequence_moments(speeds, ["runner_id"],
                            [F.col("pickup_time").asc(), F.col("order_id").asc()], "speed",
                            slice_by=F.to_date("pickup_time"))
    trend = sums.filter(F.col("n") >= 2)
    return trend.select("runner_id", F.col("n").alias("deliveries"),
                        trend_slope(F.col("n"), F.col("sum_y"), F.col("sum_xy")).alias("slope"))


def cancellations_by_reason(deliveries: DataFrame) -> DataFrame:
    """Undelivered dispatches per normalised cancellation reason (NULL is its own reason)."""
    failed = deliveries.filter(~is_delivered(F.col("pickup_time")))
    return (failed.groupBy(cancellation_reason(F.col("cancellation")).alias("reason"))
            .agg(F.count("*").alias("cancelled")))


# Upper bounds (exclusive) of the pickup-wait bands, in minutes; the last band is open-ended.
WAIT_BANDS = ((15, "0-15"), (30, "15-30"), (60, "30-60"))
LAST_WAIT_BAND = "60+"


def wait_band(minutes: F.Column) -> F.Column:
    """Label of the pickup-wait band a number of whole minutes falls in."""
    band = F.lit(LAST_WAIT_BAND)
    for bound, label in reversed(WAIT_BANDS):
        band = F.when(minutes < bound, F.lit(label)).otherwise(band)
    return band


def rating_by_wait_band(lines: DataFrame, deliveries: DataFrame, ratings: DataFrame) -> DataFrame:
    """Per pickup-wait band: delivered orders, how many were rated, and their mean rating.

    Orders are delivered orders with lines and a known order time; a rating counts when it is
    1..5 and rates the order's own courier (copies count once).
    """
    waits = delivered_order_waits(lines, deliveries)
    scores = (ratings.filter(F.col("rating").between(1, 5))
              .dropDuplicates(["order_id", "runner_id"]).select("order_id", "runner_id", "rating"))
    rated = waits.join(scores, ["order_id", "runner_id"], "left")
    per_band = rated.groupBy(wait_band(F.col("pickup_minutes")).alias("wait_band")).agg(
        F.count("*").alias("orders"),
        F.count("rating").alias("rated_orders"),
        F.sum("rating").alias("_total"))
    mean = rounded(exact_mean(F.col("_total").cast("decimal(20,0)"), F.col("rated_orders")))
    return per_band.select("wait_band", "orders", "rated_orders", mean.alias("avg_rating"))


def courier_hourly_load(lines: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Dispatches and deliveries of each courier per day and hour of the order time, to size
    shifts against order peaks.

    Orders are rolled up from their lines first (earliest non-null order time); dispatches with no
    courier, and orders with no lines or no order time, are left out.
    """
    times = order_rollup(lines).filter(F.col("order_time").isNotNull()).select(
        "order_id", "order_time")
    work = dispatches(deliveries).filter(F.col("runner_id").isNotNull()).select(
        "order_id", "runner_id", "delivered")
    joined = work.join(times, "order_id")
    return (joined.groupBy("runner_id", F.to_date("order_time").alias("day"),
                           F.hour("order_time").alias("hour"))
            .agg(F.count("*").alias("dispatches"), F.count_if("delivered").alias("delivered")))


# ---------------------------------------------------------------- jobs over a data folder

def runner_signups_per_week_job(spark: SparkSession, source: str) -> DataFrame:
    return runner_signups_per_week(Source(spark, source).couriers)


def runner_pickup_time_job(spark: SparkSession, source: str) -> DataFrame:
    t = Source(spark, source)
    return runner_pickup_time(t.pizza_lines, t.pizza_deliveries)


def prep_time_by_order_size_job(spark: SparkSession, source: str) -> DataFrame:
    t = Source(spark, source)
    return prep_time_by_order_size(t.pizza_lines, t.pizza_deliveries)


def customer_delivery_averages_job(spark: SparkSession, source: str) -> DataFrame:
    t = Source(spark, source)
    return customer_delivery_averages(t.pizza_lines, t.pizza_deliveries)


def delivery_time_range_job(spark: SparkSession, source: str) -> DataFrame:
    t = Source(spark, source)
    return delivery_time_range(t.pizza_lines, t.pizza_deliveries)


def delivery_speed_job(spark: SparkSession, source: str) -> DataFrame:
    return delivery_speed(Source(spark, source).pizza_deliveries)


def runner_success_rate_job(spark: SparkSession, source: str) -> DataFrame:
    return runner_success_rate(Source(spark, source).pizza_deliveries)


def runner_scorecard_job(spark: SparkSession, source: str) -> DataFrame:
    t = Source(spark, source)
    return runner_scorecard(t.couriers, t.pizza_deliveries, t.runner_ratings)


def runner_speed_trend_job(spark: SparkSession, source: str) -> DataFrame:
    return runner_speed_trend(Source(spark, source).pizza_deliveries)


def cancellations_by_reason_job(spark: SparkSession, source: str) -> DataFrame:
    return cancellations_by_reason(Source(spark, source).pizza_deliveries)


def rating_by_wait_band_job(spark: SparkSession, source: str) -> DataFrame:
    t = Source(spark, source)
    return rating_by_wait_band(t.pizza_lines, t.pizza_deliveries, t.runner_ratings)


def courier_hourly_load_job(spark: SparkSession, source: str) -> DataFrame:
    t = Source(spark, source)
    return courier_hourly_load(t.pizza_lines, t.pizza_deliveries)
