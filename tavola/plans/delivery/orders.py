"""Order volume metrics: how many pizzas and orders, what was delivered, when people order."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tavola.functions import hour_start, month_start, percent, ratio, rounded, weekday_name
from tavola.plans.delivery.prepared import (delivered_lines, delivered_order_ids, dispatches,
                                            order_rollup, product_names, typed_lines)
from tavola.sources import Source


def items_ordered(lines: DataFrame) -> DataFrame:
    """Total pizzas ordered, cancelled orders and unknown products included: ``items``."""
    return lines.agg(F.count("*").alias("items"))


def orders_placed(lines: DataFrame) -> DataFrame:
    """Number of distinct orders: ``orders``."""
    return lines.agg(F.count_distinct("order_id").alias("orders"))


def deliveries_per_runner(deliveries: DataFrame) -> DataFrame:
    """Delivered dispatches per courier: ``runner_id, delivered``."""
    done = dispatches(deliveries).filter(F.col("delivered") & F.col("runner_id").isNotNull())
    return done.groupBy("runner_id").agg(F.count("*").alias("delivered"))


def distinct_pickups(deliveries: DataFrame) -> DataFrame:
    """Distinct real pickup times among delivered dispatches: ``pickups``."""
    done = dispatches(deliveries).filter(F.col("delivered"))
    return done.agg(F.count_distinct("pickup_time").alias("pickups"))


def delivered_per_product(lines: DataFrame, deliveries: DataFrame, types: DataFrame) -> DataFrame:
    """Delivered pizzas per product: ``pizza_id, pizza_name, items``."""
    delivered = lines.join(delivered_order_ids(deliveries), "order_id", "left_semi")
    counts = delivered.groupBy("pizza_id").agg(F.count("*").alias("items"))
    named = counts.join(product_names(types), "pizza_id", "left")
    return named.select("pizza_id", "pizza_name", "items")


def customer_product_mix(lines: DataFrame, types: DataFrame) -> DataFrame:
    """Pizzas of each product per customer, all lines counted: ``customer_id, pizza_id,
    pizza_name, items``."""
    counts = lines.groupBy("customer_id", "pizza_id").agg(F.count("*").alias("items"))
    named = counts.join(product_names(types), "pizza_id", "left")
    return named.select("customer_id", "pizza_id", "pizza_name", "items")


def largest_delivery(lines: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Most pizzas in one delivered order: ``max_items`` (NULL when none)."""
    sizes = lines.groupBy("order_id").agg(F.count("*").alias("items"))
    delivered = sizes.join(delivered_order_ids(deliveries), "order_id", "left_semi")
    return delivered.agg(F.max("items").alias("max_items"))


def modified_items_per_customer(lines: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Delivered pizzas per customer with and without a change: ``customer_id, status, items``."""
    typed = typed_lines(delivered_lines(lines, deliveries))
    changed = (F.size("exclusion_ids") > 0) | (F.size("extra_ids") > 0)
    status = F.when(changed, F.lit("modified")).otherwise(F.lit("unmodified"))
    return typed.groupBy("customer_id", status.alias("status")).agg(F.count("*").alias("items"))


def items_with_both_changes(lines: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Delivered pizzas with at least one exclusion and at least one extra: ``items``."""
    typed = typed_lines(delivered_lines(lines, deliveries))
    return typed.agg(F.count_if((F.size("exclusion_ids") > 0) & (F.size("extra_ids") > 0)).alias("items"))


def _timed(lines: DataFrame) -> DataFrame:
    return lines.filter(F.col("order_time").isNotNull())


def volume_per_hour(lines: DataFrame) -> DataFrame:
    """Pizzas per calendar hour of order time: ``hour_start, items``."""
    return (_timed(lines).groupBy(hour_start(F.col("order_time")).alias("hour_start"))
            .agg(F.count("*").alias("items")))


def volume_per_hour_of_day(lines: DataFrame) -> DataFrame:
    """Pizzas per hour of day 0..23 over all dates: ``hour, items``."""
    return (_timed(lines).groupBy(F.hour("order_time").alias("hour"))
            .agg(F.count("*").alias("items")))


def volume_per_weekday(lines: DataFrame) -> DataFrame:
    """Pizzas and distinct orders per day of the week: ``weekday, items, orders``."""
    return (_timed(lines).groupBy(weekday_name(F.col("order_time")).alias("weekday"))
            .agg(F.count("*").alias("items"), F.count_distinct("order_id").alias("orders")))


def weekday_hour_volume(lines: DataFrame) -> DataFrame:
    """Pizzas and distinct orders per weekday and hour of day: ``weekday, hour, items, orders``."""
    cells = _timed(lines).groupBy(weekday_name(F.col("order_time")).alias("weekday"),
                                  F.hour("order_time").alias("hour"))
    return cells.agg(F.count("*").alias("items"), F.count_distinct("order_id").alias("orders"))


def _orders_with_dispatch(lines: DataFrame, deliveries: DataFrame) -> DataFrame:
    # One row per order of the lines, with the dispatch outcome when there is a dispatch row.
    outcome = dispatches(deliveries).select("order_id", F.lit(True).alias("dispatched"),
                                            "delivered")
    return order_rollup(lines).join(outcome, "order_id", "left")


def order_size_profile(lines: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Orders of each size split into delivered, cancelled and never dispatched."""
    orders = _orders_with_dispatch(lines, deliveries)
    dispatched = F.coalesce(F.col("dispatched"), F.lit(False))
    delivered = F.coalesce(F.col("delivered"), F.lit(False))
    return orders.groupBy("items").agg(
        F.count("*").alias("orders"),
        F.count_if(delivered).alias("delivered"),
        F.count_if(dispatched & ~delivered).alias("cancelled"),
        F.count_if(~dispatched).alias("undispatched"))


def daily_order_kpis(lines: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Per day of the order's earliest time: orders, pizzas, delivered and cancelled orders and
    base revenue of delivered orders."""
    orders = _orders_with_dispatch(lines, deliveries).filter(F.col("order_time").isNotNull())
    dispatched = F.coalesce(F.col("dispatched"), F.lit(False))
    delivered = F.coalesce(F.col("delivered"), F.lit(False))
    daily = orders.groupBy(F.to_date("order_time").alias("day")).agg(
        F.count("*").alias("orders"),
        F.sum("items").alias("items"),
        F.count_if(delivered).alias("delivered_orders"),
        F.count_if(dispatched & ~delivered).alias("cancelled_orders"),
        F.sum(F.when(delivered, F.col("revenue")).otherwise(F.lit(0))).alias("revenue"))
    return daily


def customer_order_frequency(lines: DataFrame) -> DataFrame:
    """Per delivery customer: orders, pizzas, first and last order day and the mean number of
    days between orders (over orders with a known time; NULL with fewer than two)."""
    per_order = lines.groupBy("customer_id", "order_id").agg(
        F.count("*").alias("items"), F.min("order_time").alias("first"), F.max("order_time").alias("last"))
    timed_order = F.when(F.col("first").isNotNull(), F.col("order_id"))
    per_customer = per_order.groupBy("customer_id").agg(
        F.count("order_id").alias("orders"),
        F.sum("items").alias("items"),
        F.count(timed_order).alias("_timed_orders"),
        F.min(F.to_date("first")).alias("first_order_day"),
        F.max(F.to_date("last")).alias("last_order_day"))
    span = F.datediff("last_order_day", "first_order_day").cast("decimal(20,0)")
    gaps = F.when(F.col("_timed_orders") >= 2, F.col("_timed_orders") - 1)
    return per_customer.select("customer_id", "orders", "items", "first_order_day",
                               "last_order_day", rounded(ratio(span, gaps.cast("decimal(18,0)")))
                               .alias("mean_days_between"))


FORECAST_FROM = dt.date(2025, 12, 4)
FORECAST_DAYS = 28


def forecast_pizza_demand(lines: DataFrame, types: DataFrame, first_day: dt.date = FORECAST_FROM, days: int = FORECAST_DAYS,
                          weeks: int = 8) -> DataFrame:
    """Expected and actual pizzas of each product on each of ``days`` days from ``first_day``.

    The forecast is the product's mean on the same weekday over the ``weeks`` weeks before ``first_day``; a
    day without a line counts as 0. Nothing from ``first_day`` on enters it.
    """
    day = F.to_date("order_time").alias("day")
    start, since, until = F.lit(first_day), first_day - dt.timedelta(weeks=weeks), first_day + dt.timedelta(days=days)
    recent = lines.where((F.col("order_time") >= F.lit(since).cast("timestamp_ntz")) & (F.col("order_time") < F.lit(until).cast("timestamp_ntz")))
    daily = recent.groupBy("pizza_id", day).agg(F.count("*").alias("actual"))
    weekday = F.pmod(F.datediff("day", start), F.lit(7)).alias("weekday")
    usual = daily.where(F.col("day") < start).groupBy("pizza_id", weekday).agg((F.sum("actual") / weeks).alias("forecast"))
    calendar = types.select("pizza_id", F.explode(F.sequence(start, F.lit(until - dt.timedelta(days=1)))).alias("day"))
    expected = calendar.select("*", weekday).join(usual, ["pizza_id", "weekday"], "left")
    return expected.join(daily, ["pizza_id", "day"], "left").select(
        "pizza_id", "day", F.coalesce("actual", F.lit(0)).cast("bigint").alias("actual"), F.coalesce("forecast", F.lit(0.0)).alias("forecast"))


def repeat_customer_share_by_month(lines: DataFrame) -> DataFrame:
    """Per month: customers who ordered, and how many of them had ordered in an earlier month.

    Lines are collapsed to one row per customer and month before anything is compared.
    """
    months = lines.where("order_time is not null").select("customer_id", month_start(F.col("order_time")).alias("month")).distinct()
    first = F.min("month").over(Window.partitionBy("customer_id"))
    returned = F.when(F.col("month") > F.col("first"), F.col("customer_id"))
    per_month = months.withColumn("first", first).groupBy("month").agg(
        F.count("customer_id").alias("customers"), F.count(returned).alias("repeat_customers"))
    return per_month.withColumn("repeat_pct", percent(F.col("repeat_customers"), F.col("customers")))


# ---------------------------------------------------------------- jobs over a data folder

def items_ordered_job(spark: SparkSession, source: str) -> DataFrame:
    return items_ordered(Source(spark, source).pizza_lines)


def orders_placed_job(spark: SparkSession, source: str) -> DataFrame:
    return orders_placed(Source(spark, source).pizza_lines)


def deliveries_per_runner_job(spark: SparkSession, source: str) -> DataFrame:
    return deliveries_per_runner(Source(spark, source).pizza_deliveries)


def distinct_pickups_job(spark: SparkSession, source: str) -> DataFrame:
    return distinct_pickups(Source(spark, source).pizza_deliveries)


def delivered_per_product_job(spark: SparkSession, source: str) -> DataFrame:
    t = Source(spark, source)
    return delivered_per_product(t.pizza_lines, t.pizza_deliveries, t.pizza_types)


def customer_product_mix_job(spark: SparkSession, source: str) -> DataFrame:
    t = Source(spark, source)
    return customer_product_mix(t.pizza_lines, t.pizza_types)


def largest_delivery_job(spark: SparkSession, source: str) -> DataFrame:
    t = Source(spark, source)
    return largest_delivery(t.pizza_lines, t.pizza_deliveries)


def modified_items_per_customer_job(spark: SparkSession, source: str) -> DataFrame:
    t = Source(spark, source)
    return modified_items_per_customer(t.pizza_lines, t.pizza_deliveries)


def items_with_both_changes_job(spark: SparkSession, source: str) -> DataFrame:
    t = Source(spark, source)
    return items_with_both_changes(t.pizza_lines, t.pizza_deliveries)


def volume_per_hour_job(spark: SparkSession, source: str) -> DataFrame:
    return volume_per_hour(Source(spark, source).pizza_lines)


def volume_per_hour_of_day_job(spark: SparkSession, source: str) -> DataFrame:
    return volume_per_hour_of_day(Source(spark, source).pizza_lines)


def volume_per_weekday_job(spark: SparkSession, source: str) -> DataFrame:
    return volume_per_weekday(Source(spark, source).pizza_lines)


def weekday_hour_volume_job(spark: SparkSession, source: str) -> DataFrame:
    return weekday_hour_volume(Source(spark, source).pizza_lines)


def order_size_profile_job(spark: SparkSession, source: str) -> DataFrame:
    t = Source(spark, source)
    return order_size_profile(t.pizza_lines, t.pizza_deliveries)


def daily_order_kpis_job(spark: SparkSession, source: str) -> DataFrame:
    t = Source(spark, source)
    return daily_order_kpis(t.pizza_lines, t.pizza_deliveries)


def customer_order_frequency_job(spark: SparkSession, source: str) -> DataFrame:
    return customer_order_frequency(Source(spark, source).pizza_lines)


def repeat_customer_share_by_month_job(spark: SparkSession, source: str) -> DataFrame:
    return repeat_customer_share_by_month(Source(spark, source).pizza_lines)


def forecast_pizza_demand_job(spark: SparkSession, source: str) -> DataFrame:
    t = Source(spark, source)
    return forecast_pizza_demand(t.pizza_lines, t.pizza_types)
