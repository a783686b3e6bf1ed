"""What follows a visit to the restaurant: how soon the next one comes, and which dishes it has."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tavola.plans.restaurant.queries import WALK_IN
from tavola.sources import Source


def return_visit_curve(sales: DataFrame) -> DataFrame:
    """Share of visits followed by another within so many days: ``days, at_risk, returned, returned_share``.

    Customers who haven't come back yet count for as long as they could have been seen to (Kaplan-Meier). Waits
    are counted by length before the curve is drawn, so it has a row for each number of days at most.
    """
    visits = sales.where((F.col("customer_id") != WALK_IN) & F.col("order_date").isNotNull()).select("customer_id", "order_date").distinct()
    last = sales.agg(F.max(F.when(F.col("customer_id") != WALK_IN, F.col("order_date")))).scalar()
    following = F.lead("order_date").over(Window.partitionBy("customer_id").orderBy("order_date"))
    waits = visits.select("order_date", following.alias("next")).select(F.datediff(F.coalesce("next", last), "order_date").alias("days"),
                                                                        F.col("next").isNotNull().alias("back"))
    counts = waits.groupBy("days").agg(F.count("*").alias("visits"), F.count_if("back").alias("returned"))
    kind = "struct<days:int,at_risk:bigint,returned:bigint,returned_share:double>"
    total = counts.agg(F.sum("visits").alias("total"), F.array_sort(F.collect_list(F.struct("days", "visits", "returned"))).alias("counts"))
    start = F.struct(F.coalesce("total", F.lit(0)).cast("bigint").alias("left"), F.lit(1.0).alias("away"), F.array().cast(f"array<{kind}>").alias("rows"))

    def step(state, count):
        away = state["away"] * (1 - count["returned"] / state["left"])
        row = F.struct(count["days"].alias("days"), state["left"].alias("at_risk"), count["returned"].alias("returned"), (1 - away).alias("returned_share"))
        return F.struct((state["left"] - count["visits"]).alias("left"), away.alias("away"), F.array_append(state["rows"], row).alias("rows"))

    return total.select(F.aggregate("counts", start, step).alias("curve")).select(F.inline("curve.rows")).where("returned > 0")


def next_visit_dishes(sales: DataFrame, menu: DataFrame) -> DataFrame:
    """Dishes chosen on the visit after one with a given dish, against how often they are chosen on any next visit:
    ``product_id, next_product_id, product_name, next_product_name, times, visits, lift``.

    Visits with the same dishes followed by the same dishes are counted together before pairs are formed.
    """
    carded = sales.where((F.col("customer_id") != WALK_IN) & F.col("order_date").isNotNull())
    visits = (carded.join(menu.select("product_id"), "product_id", "left_semi").groupBy("customer_id", "order_date")
              .agg(F.sort_array(F.collect_set("product_id")).alias("dishes")))
    following = F.lead("dishes").over(Window.partitionBy("customer_id").orderBy("order_date"))
    steps = visits.select("dishes", following.alias("next")).where("next is not null").groupBy("dishes", "next").agg(F.count("*").alias("visits"))
    had = steps.select("visits", F.explode("dishes").alias("product_id")).groupBy("product_id").agg(F.sum("visits").alias("visits"))
    chosen = steps.select("visits", F.explode("next").alias("next_product_id")).groupBy("next_product_id").agg(F.sum("visits").alias("chosen"))
    pairs = (steps.select("visits", "next", F.explode("dishes").alias("product_id")).select("visits", "product_id", F.explode("next").alias("next_product_id"))
             .groupBy("product_id", "next_product_id").agg(F.sum("visits").alias("times")))
    names = menu.select("product_id", "product_name")
    total = steps.agg(F.sum("visits").cast("double")).scalar()
    joined = (pairs.join(had, "product_id").join(chosen, "next_product_id").join(names, "product_id")
              .join(names.select(F.col("product_id").alias("next_product_id"), F.col("product_name").alias("next_product_name")), "next_product_id"))
    return joined.select("product_id", "next_product_id", "product_name", "next_product_name", "times", "visits",
                         (F.col("times") / F.col("visits") / (F.col("chosen") / total)).alias("lift"))


def return_visit_curve_job(spark: SparkSession, source: str) -> DataFrame:
    return return_visit_curve(Source(spark, source).diner_sales)


def next_visit_dishes_job(spark: SparkSession, source: str) -> DataFrame:
    t = Source(spark, source)
    return next_visit_dishes(t.diner_sales, t.diner_menu)
