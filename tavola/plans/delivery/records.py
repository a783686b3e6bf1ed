"""Checks of delivery records against each other."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tavola.functions import pickup_time
from tavola.sources import Source


def reconcile_delivery_records(lines: DataFrame, deliveries: DataFrame, couriers: DataFrame, ratings: DataFrame) -> DataFrame:
    """Orders whose lines, dispatch, courier and ratings contradict each other: ``order_id, issue``.

    ``no_dispatch`` and ``no_lines``: the other record is missing. ``no_courier`` and ``unknown_courier``: a
    delivery without a courier, a dispatch whose courier isn't registered. ``early_pickup``: picked up before it
    was ordered. ``rated_undelivered``, ``wrong_rating_courier`` and ``rating_without_dispatch``: a rating that
    the dispatch doesn't bear out.

    Lines and ratings are reduced to one row per order, then joined once on the order.
    """
    ordered = lines.groupBy("order_id").agg(F.min("order_time").alias("ordered_at"), F.lit(True).alias("has_lines"))
    rated = ratings.groupBy("order_id").agg(F.count("rating").alias("ratings"), F.min("runner_id").alias("first_rated"),
                                            F.max("runner_id").alias("last_rated"), F.count_if(F.col("runner_id").isNull()).alias("unnamed"),
                                            F.lit(True).alias("has_ratings"))
    registered = couriers.select("runner_id", F.lit(True).alias("registered"))
    dispatched = deliveries.select("order_id", "runner_id", pickup_time(F.col("pickup_time")).alias("picked_up"), F.lit(True).alias("has_dispatch"))
    known = dispatched.join(registered, "runner_id", "left")
    orders = known.join(ordered, "order_id", "full").join(rated, "order_id", "full")

    has_dispatch, has_lines, has_ratings = (F.col(name).isNotNull() for name in ("has_dispatch", "has_lines", "has_ratings"))
    courier, picked_up = F.col("runner_id"), F.col("picked_up")
    other_courier = F.when(courier.isNull(), F.col("first_rated").isNotNull()).otherwise(
        (F.col("unnamed") > 0) | (F.col("first_rated") != courier) | (F.col("last_rated") != courier))
    issues: dict[str, Column] = {
        "no_dispatch": has_lines & ~has_dispatch,
        "no_lines": has_dispatch & ~has_lines,
        "no_courier": picked_up.isNotNull() & courier.isNull(),
        "unknown_courier": courier.isNotNull() & F.col("registered").isNull(),
        "early_pickup": picked_up < F.col("ordered_at"),
        "rated_undelivered": has_dispatch & picked_up.isNull() & (F.col("ratings") > 0),
        "wrong_rating_courier": has_dispatch & has_ratings & other_courier,
        "rating_without_dispatch": has_ratings & ~has_dispatch,
    }
    found = F.array_compact(F.array(*[F.when(holds, F.lit(name)) for name, holds in issues.items()]))
    return orders.select("order_id", F.explode(found).alias("issue"))


def reconcile_delivery_records_job(spark: SparkSession, source: str) -> DataFrame:
    t = Source(spark, source)
    return reconcile_delivery_records(t.pizza_lines, t.pizza_deliveries, t.couriers, t.runner_ratings)
