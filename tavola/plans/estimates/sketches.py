"""Approximate distinct counts and quantiles.

Dashboards refresh often and can accept a small, bounded error in exchange for not shuffling
every distinct key. Distinct counts use HyperLogLog sketches (``hll_sketch_agg``), which merge
map-side so each task ships one small sketch per group; small groups stay exact because the
sketch keeps a plain list of hashes until it fills. Quantiles use Spark's ``percentile_approx``
sketch, which returns values that occur in the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tavola.plans.delivery.couriers import delivered_order_waits
from tavola.sources import Source

# Size of the distinct-count sketches, 2**14 buckets: a relative standard error below 1 %, so
# estimates stay well inside a 5 % error band.
SKETCH_LG_K = 14
# Rank accuracy of the quantile sketch: the returned rank is within n / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000


def distinct_estimate(column: str, lg_k: int = SKETCH_LG_K) -> F.Column:
    """Aggregate: estimated number of distinct values of ``column``."""
    return F.hll_sketch_estimate(F.hll_sketch_agg(column, lg_k))


def approx_orders_placed(lines: DataFrame, lg_k: int = SKETCH_LG_K) -> DataFrame:
    """Estimated number of distinct orders: ``orders``."""
    return lines.agg(distinct_estimate("order_id", lg_k).alias("orders"))


def approx_daily_customers(lines: DataFrame, lg_k: int = SKETCH_LG_K) -> DataFrame:
    """Estimated distinct customers per day of order time: ``day, customers``."""
    timed = lines.filter(F.col("order_time").isNotNull())
    return (timed.groupBy(F.to_date("order_time").alias("day"))
            .agg(distinct_estimate("customer_id", lg_k).alias("customers")))


def approx_pickup_minutes_quantiles(lines: DataFrame, deliveries: DataFrame,
                                    accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per courier: exact number of delivered orders and approximate median and 90th percentile
    of the whole-minute wait from order to pickup."""
    waits = delivered_order_waits(lines, deliveries).filter(F.col("runner_id").isNotNull())
    per_runner = waits.groupBy("runner_id").agg(
        F.count("*").alias("orders"),
        F.percentile_approx("pickup_minutes", [0.5, 0.9], accuracy).alias("_q"))
    return per_runner.select("runner_id", "orders", F.col("_q")[0].alias("p50"),
                             F.col("_q")[1].alias("p90"))


def approx_orders_placed_job(spark: SparkSession, source: str) -> DataFrame:
    return approx_orders_placed(Source(spark, source).pizza_lines)


def approx_daily_customers_job(spark: SparkSession, source: str) -> DataFrame:
    return approx_daily_customers(Source(spark, source).pizza_lines)


def approx_pickup_minutes_quantiles_job(spark: SparkSession, source: str) -> DataFrame:
    t = Source(spark, source)
    return approx_pickup_minutes_quantiles(t.pizza_lines, t.pizza_deliveries)
