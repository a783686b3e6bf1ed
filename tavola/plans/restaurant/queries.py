"""Restaurant purchase and loyalty analyses.

Inputs are the raw tables: ``sales`` (one row per item bought; identical rows are separate
purchases), ``menu`` (one row per dish, with a price that may be NULL) and ``members`` (loyalty
enrolments, possibly repeated or incomplete).

Conventions shared by all analyses:

* a sale is priced when its ``product_id`` is on the menu; a NULL price adds nothing to sums;
* a member's join date is the earliest non-null ``join_date`` of its enrolment rows;
* ties between dishes go to the lowest ``product_id``, so results never depend on row order.

Scale: sales are the fact table and one account (walk-in guests) can hold a large share of it.
Per-customer results are plain aggregates, which Spark combines map-side before the shuffle, and
joins to the members table run on sales pre-aggregated to (customer, day, dish) counts, so no
single task ever receives one customer's raw rows. The menu is a catalogue table; Spark broadcasts
it when its measured size is under the broadcast threshold and falls back to a shuffle join above.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tavola.functions import month_start
from tavola.operators import expand_bag, first_by, rows_at_max, top_k
from tavola.sources import Source

RATE = 10            # points per unit spent
BONUS_PRODUCT = 1    # dish that earns the multiplier
MULTIPLIER = 2
PROMOTION_DAYS = 7   # first days of membership in which every dish earns double
WALK_IN = "GUEST"    # customer of till sales without a card
PROMOTION_THROUGH = dt.date(2025, 1, 31)


# ---------------------------------------------------------------- shared steps

def priced_sales(sales: DataFrame, menu: DataFrame) -> DataFrame:
    """Sales of dishes on the menu, with ``product_name`` and ``price``."""
    dishes = menu.select("product_id", "product_name", "price")
    return sales.join(dishes, "product_id")


def member_join_dates(members: DataFrame) -> DataFrame:
    """One row per member: ``customer_id`` and its earliest non-null ``join_date``."""
    valid = members.filter(F.col("customer_id").isNotNull() & F.col("join_date").isNotNull())
    return valid.groupBy("customer_id").agg(F.min("join_date").alias("join_date"))


def daily_dish_counts(sales: DataFrame) -> DataFrame:
    """Dated sales collapsed to (customer_id, order_date, product_id, n).

    The bag of identical rows becomes a count, computed with a map-side partial aggregate, so a
    customer with a huge share of sales reaches later joins as a few rows per day and dish.
    """
    dated = sales.filter(F.col("order_date").isNotNull() & F.col("product_id").isNotNull())
    return dated.groupBy("customer_id", "order_date", "product_id").agg(F.count("*").alias("n"))


def member_daily_sales(sales: DataFrame, menu: DataFrame, members: DataFrame) -> DataFrame:
    """Members' dated, priced sales as daily counts, with the member's ``join_date``."""
    counts = priced_sales(daily_dish_counts(sales), menu)
    return counts.join(member_join_dates(members), "customer_id")


def points_earned(price: F.Column, product_id: F.Column, rate: int, bonus_product: int,
                  multiplier: int) -> F.Column:
    """Points of one sale: ``price * rate``, times ``multiplier`` for the bonus dish."""
    factor = F.when(product_id == bonus_product, F.lit(multiplier)).otherwise(F.lit(1))
    return price.cast("bigint") * rate * factor


# ---------------------------------------------------------------- analyses

def customer_spend(sales: DataFrame, menu: DataFrame) -> DataFrame:
    """Total amount each customer spent: ``customer_id, total_spent``."""
    return (priced_sales(sales, menu).groupBy("customer_id")
            .agg(F.sum(F.col("price").cast("bigint")).alias("total_spent")))


def customer_visit_days(sales: DataFrame) -> DataFrame:
    """Distinct days each customer visited: ``customer_id, visit_days`` (0 when no date)."""
    return sales.groupBy("customer_id").agg(F.count_distinct("order_date").alias("visit_days"))


def first_purchase(sales: DataFrame, menu: DataFrame) -> DataFrame:
    """First dish of each customer: earliest date, ties to the lowest ``product_id``."""
    dated = priced_sales(sales.filter(F.col("order_date").isNotNull()), menu)
    return first_by(dated, ["customer_id"], ["order_date", "product_id"], ["product_name"])


def top_product(sales: DataFrame, menu: DataFrame) -> DataFrame:
    """The most purchased dish and its count; ties to the lowest ``product_id``."""
    counts = sales.groupBy("product_id").agg(F.count("*").alias("purchases"))
    named = counts.join(menu.select("product_id", "product_name"), "product_id")
    best = top_k(named, [F.col("purchases").desc(), F.col("product_id").asc()], 1)
    return best.select("product_id", "product_name", "purchases")


def top_product_buyers(sales: DataFrame, menu: DataFrame) -> DataFrame:
    """How often each customer bought the most purchased dish."""
    best = F.broadcast(top_product(sales, menu).select("product_id"))  # one row at most
    return (sales.join(best, "product_id").groupBy("customer_id", "product_id")
            .agg(F.count("*").alias("purchases")))


def favorite_products(sales: DataFrame) -> DataFrame:
    """Each customer's most bought dishes, all ties kept: ``customer_id, product_id, purchases``."""
    counts = (sales.filter(F.col("product_id").isNotNull())
              .groupBy("customer_id", "product_id").agg(F.count("*").alias("purchases")))
    return rows_at_max(counts, ["customer_id"], "purchases")


def first_purchase_as_member(sales: DataFrame, menu: DataFrame, members: DataFrame) -> DataFrame:
    """First dish each member bought on or after the join date (the join day counts)."""
    after = member_daily_sales(sales, menu, members).filter(
        F.col("order_date") >= F.col("join_date"))
    return first_by(after, ["customer_id"], ["join_date", "order_date", "product_id"],
                    ["product_name"])


def last_purchases_before_joining(sales: DataFrame, menu: DataFrame,
                                  members: DataFrame) -> DataFrame:
    """Every sale of each member's last visit before joining, identical rows repeated (a bag)."""
    before = member_daily_sales(sales, menu, members).filter(
        F.col("order_date") < F.col("join_date"))
    rows = rows_at_max(before, ["customer_id"], "order_date")
    return expand_bag(rows.select("customer_id", "order_date", "product_id", "product_name", "n"),
                      "n")


def last_purchase_before_joining(sales: DataFrame, menu: DataFrame,
                                 members: DataFrame) -> DataFrame:
    """One last sale before joining per member (latest day, lowest ``product_id``), with details."""
    before = member_daily_sales(sales, menu, members).filter(
        F.col("order_date") < F.col("join_date"))
    picked = (before.groupBy("customer_id", "join_date")
              .agg(F.max(F.struct(F.col("order_date"), (-F.col("product_id")).alias("neg_id"),
                                  F.col("product_name"), F.col("price"))).alias("_last")))
    return picked.select("customer_id", "join_date", F.col("_last.order_date").alias("order_date"),
                         (-F.col("_last.neg_id")).alias("product_id"),
                         F.col("_last.product_name").alias("product_name"),
                         F.col("_last.price").alias("price"))


def spend_before_joining(sales: DataFrame, menu: DataFrame, members: DataFrame) -> DataFrame:
    """Items and amount each member bought before joining; members with none are absent."""
    before = member_daily_sales(sales, menu, members).filter(
        F.col("order_date") < F.col("join_date"))
    return before.groupBy("customer_id").agg(
        F.sum("n").alias("items"),
        F.sum(F.col("n") * F.col("price")).alias("total_spent"))


def loyalty_points(sales: DataFrame, menu: DataFrame, rate: int = RATE,
                   bonus_product: int = BONUS_PRODUCT, multiplier: int = MULTIPLIER) -> DataFrame:
    """Points per customer: ``rate`` per unit spent, the bonus dish times ``multiplier``."""
    priced = priced_sales(sales, menu)
    earned = points_earned(F.col("price"), F.col("product_id"), rate, bonus_product, multiplier)
    return priced.groupBy("customer_id").agg(F.sum(earned).alias("points"))


def promotion_points(sales: DataFrame, menu: DataFrame, members: DataFrame, rate: int = RATE,
                     bonus_product: int = BONUS_PRODUCT, multiplier: int = MULTIPLIER,
                     days: int = PROMOTION_DAYS,
                     through: dt.date = PROMOTION_THROUGH) -> DataFrame:
    """Members' points through ``through`` when every dish earns double in the first ``days``.

    A sale dated from the join date to ``days - 1`` days after it earns ``price * rate * 2``;
    other sales earn the normal rate, the bonus dish doubled. Multipliers never stack.
    """
    counted = member_daily_sales(sales, menu, members).filter(
        F.col("order_date") <= F.lit(through))
    in_first_week = F.col("order_date").between(F.col("join_date"),
                                                F.date_add(F.col("join_date"), days - 1))
    normal = points_earned(F.col("price"), F.col("product_id"), rate, bonus_product, multiplier)
    earned = F.when(in_first_week, F.col("price").cast("bigint") * rate * 2).otherwise(normal)
    return counted.groupBy("customer_id").agg(F.sum(earned * F.col("n")).alias("points"))


def member_spend_before_after(sales: DataFrame, menu: DataFrame, members: DataFrame) -> DataFrame:
    """Per member: items and spend before the join date and from it on (0 / NULL when none)."""
    joined = member_daily_sales(sales, menu, members)
    before = F.col("order_date") < F.col("join_date")
    spent = F.col("n") * F.col("price")
    per_member = joined.groupBy("customer_id").agg(
        F.sum(F.when(before, F.col("n"))).alias("items_before"),
        F.sum(F.when(before, spent)).alias("spent_before"),
        F.sum(F.when(~before, F.col("n"))).alias("items_after"),
        F.sum(F.when(~before, spent)).alias("spent_after"))
    everyone = member_join_dates(members).select("customer_id")
    result = everyone.join(per_member, "customer_id", "left")
    return result.select(
        "customer_id",
        F.coalesce("items_before", F.lit(0)).cast("bigint").alias("items_before"),
        F.col("spent_before").cast("bigint").alias("spent_before"),
        F.coalesce("items_after", F.lit(0)).cast("bigint").alias("items_after"),
        F.col("spent_after").cast("bigint").alias("spent_after"))


def customer_summary(sales: DataFrame, menu: DataFrame, members: DataFrame,
                     rate: int = RATE, bonus_product: int = BONUS_PRODUCT,
                     multiplier: int = MULTIPLIER) -> DataFrame:
    """One profile row per customer: items, visit days, spend, points and membership."""
    prices = menu.select("product_id", "price")
    priced = sales.join(prices, "product_id", "left")
    earned = points_earned(F.col("price"), F.col("product_id"), rate, bonus_product, multiplier)
    profile = priced.groupBy("customer_id").agg(
        F.count("*").alias("items"),
        F.count_distinct("order_date").alias("visit_days"),
        F.sum(F.col("price").cast("bigint")).alias("total_spent"),
        F.sum(earned).alias("points"))
    joined = profile.join(member_join_dates(members), "customer_id", "left")
    return joined.select("customer_id", "items", "visit_days", "total_spent", "points",
                         F.col("join_date").isNotNull().alias("is_member"), "join_date")


def menu_sales_by_month(sales: DataFrame, menu: DataFrame) -> DataFrame:
    """Per month and dish: purchases, revenue and distinct buyers."""
    dated = priced_sales(sales.filter(F.col("order_date").isNotNull()), menu)
    monthly = dated.withColumn("month", month_start(F.col("order_date")))
    return monthly.groupBy("month", "product_id", "product_name").agg(
        F.count("*").alias("purchases"),
        F.sum(F.col("price").cast("bigint")).alias("revenue"),
        F.count_distinct("customer_id").alias("buyers"))


def member_visit_frequency(sales: DataFrame, members: DataFrame) -> DataFrame:
    """Visit days of each member per month, split into before and from the join date.

    A visit day is a distinct dated sale day (any dish). The sales are first reduced to distinct
    (customer, day) pairs with a map-side partial aggregate, so the join with members never
    carries raw sales rows. ``period`` is 'before' or 'after' (the join day counts as after).
    """
    days = (sales.filter(F.col("order_date").isNotNull())
            .select("customer_id", "order_date").distinct())
    dated = days.join(member_join_dates(members), "customer_id")
    period = F.when(F.col("order_date") < F.col("join_date"), F.lit("before")).otherwise(
        F.lit("after"))
    return (dated.groupBy("customer_id", month_start(F.col("order_date")).alias("month"),
                          period.alias("period"))
            .agg(F.count("*").alias("visit_days")))


def customer_value_scores(sales: DataFrame, menu: DataFrame) -> DataFrame:
    """Recency, frequency and spend of each customer, each scored 1 to 5 against all others.

    A score is ``5 - floor(5 * k / n)``, with ``k`` of ``n`` customers strictly better. It drops by one
    at each fifth of the customers, so customers are compared with the values at those four places, not
    with each other. The places are found on counts per distinct value, never by sorting all customers.
    """
    carded = sales.where((F.col("customer_id") != WALK_IN) & F.col("order_date").isNotNull())
    customers = carded.join(menu.select("product_id", "price"), "product_id", "left").groupBy("customer_id").agg(
        F.unix_date(F.max("order_date")).cast("bigint").alias("last_day"),
        F.count_distinct("order_date").alias("visit_days"),
        F.coalesce(F.sum(F.col("price").cast("bigint")), F.lit(0)).cast("bigint").alias("total_spent"))
    measures = ["last_day", "visit_days", "total_spent"]
    values = customers.unpivot([], measures, "measure", "value").groupBy("measure", "value").agg(F.count("*").alias("n"))
    whole = Window.partitionBy("measure")
    ranked = values.select("measure", "value", F.sum("n").over(whole.orderBy(F.col("value").desc())).alias("reached"),
                           F.sum("n").over(whole).alias("of"))

    def place(measure: str, fifth: int) -> F.Column:
        return F.max(F.when((F.col("measure") == measure) & (F.col("reached") * 5 >= F.col("of") * fifth), F.col("value")))

    places = ranked.agg(F.struct(
        F.max(F.when(F.col("measure") == "last_day", F.col("value"))).alias("latest"),
        *[F.array(*[place(measure, fifth) for fifth in range(1, 5)]).alias(measure) for measure in measures]).alias("places"))
    scored = customers.withColumn("places", places.scalar())

    def score(measure: str) -> F.Column:
        return F.lit(5) - F.size(F.filter(F.col("places")[measure], lambda value: value > F.col(measure)))

    return scored.select("customer_id", (F.col("places.latest") - F.col("last_day")).cast("int").alias("recency_days"), "visit_days", "total_spent",
                         score("last_day").alias("recency_score"), score("visit_days").alias("frequency_score"),
                         score("total_spent").alias("spend_score"))


def dish_pairs(sales: DataFrame, menu: DataFrame) -> DataFrame:
    """Pairs of dishes bought on one visit, with how much more often than chance (``lift``).

    Visits with the same dishes are counted together before pairs are formed, and a visit holds each dish
    of the menu once at most, so the pairs grow with the menu and not with the sales.
    """
    carded = sales.where((F.col("customer_id") != WALK_IN) & F.col("order_date").isNotNull())
    visits = (carded.join(menu.select("product_id"), "product_id", "left_semi").groupBy("customer_id", "order_date")
              .agg(F.sort_array(F.collect_set("product_id")).alias("dishes")))
    baskets = visits.groupBy("dishes").agg(F.count("*").alias("visits"))
    firsts = baskets.select("visits", "dishes", F.explode("dishes").alias("product_a"))
    both = firsts.select("visits", "product_a", F.explode(F.filter("dishes", lambda dish: dish >= F.col("product_a"))).alias("product_b"))
    together = both.groupBy("product_a", "product_b").agg(F.sum("visits").alias("visits_together"))
    # a dish paired with itself counts the visits that have it
    single = together.where("product_a = product_b").join(menu.select(F.col("product_id").alias("product_a"), "product_name"), "product_a")
    a = single.select("product_a", F.col("product_name").alias("name_a"), F.col("visits_together").alias("visits_a"))
    b = single.select("product_b", F.col("product_name").alias("name_b"), F.col("visits_together").alias("visits_b"))
    pairs = together.where("product_a < product_b").join(a, "product_a").join(b, "product_b")
    total = baskets.agg(F.sum("visits").cast("double")).scalar()
    return pairs.select("product_a", "product_b", "name_a", "name_b", "visits_together", "visits_a", "visits_b",
                        (F.col("visits_together") * total / (F.col("visits_a") * F.col("visits_b"))).alias("lift"))


# ---------------------------------------------------------------- jobs over a data folder

def customer_spend_job(spark: SparkSession, source: str) -> DataFrame:
    t = Source(spark, source)
    return customer_spend(t.diner_sales, t.diner_menu)


def customer_visit_days_job(spark: SparkSession, source: str) -> DataFrame:
    return customer_visit_days(Source(spark, source).diner_sales)


def first_purchase_job(spark: SparkSession, source: str) -> DataFrame:
    t = Source(spark, source)
    return first_purchase(t.diner_sales, t.diner_menu)


def top_product_job(spark: SparkSession, source: str) -> DataFrame:
    t = Source(spark, source)
    return top_product(t.diner_sales, t.diner_menu)


def top_product_buyers_job(spark: SparkSession, source: str) -> DataFrame:
    t = Source(spark, source)
    return top_product_buyers(t.diner_sales, t.diner_menu)


def favorite_products_job(spark: SparkSession, source: str) -> DataFrame:
    return favorite_products(Source(spark, source).diner_sales)


def first_purchase_as_member_job(spark: SparkSession, source: str) -> DataFrame:
    t = Source(spark, source)
    return first_purchase_as_member(t.diner_sales, t.diner_menu, t.diner_members)


def last_purchases_before_joining_job(spark: SparkSession, source: str) -> DataFrame:
    t = Source(spark, source)
    return last_purchases_before_joining(t.diner_sales, t.diner_menu, t.diner_members)


def last_purchase_before_joining_job(spark: SparkSession, source: str) -> DataFrame:
    t = Source(spark, source)
    return last_purchase_before_joining(t.diner_sales, t.diner_menu, t.diner_members)


def spend_before_joining_job(spark: SparkSession, source: str) -> DataFrame:
    t = Source(spark, source)
    return spend_before_joining(t.diner_sales, t.diner_menu, t.diner_members)


def loyalty_points_job(spark: SparkSession, source: str) -> DataFrame:
    t = Source(spark, source)
    return loyalty_points(t.diner_sales, t.diner_menu)


def promotion_points_job(spark: SparkSession, source: str) -> DataFrame:
    t = Source(spark, source)
    return promotion_points(t.diner_sales, t.diner_menu, t.diner_members)


def member_spend_before_after_job(spark: SparkSession, source: str) -> DataFrame:
    t = Source(spark, source)
    return member_spend_before_after(t.diner_sales, t.diner_menu, t.diner_members)


def customer_summary_job(spark: SparkSession, source: str) -> DataFrame:
    t = Source(spark, source)
    return customer_summary(t.diner_sales, t.diner_menu, t.diner_members)


def menu_sales_by_month_job(spark: SparkSession, source: str) -> DataFrame:
    t = Source(spark, source)
    return menu_sales_by_month(t.diner_sales, t.diner_menu)


def member_visit_frequency_job(spark: SparkSession, source: str) -> DataFrame:
    t = Source(spark, source)
    return member_visit_frequency(t.diner_sales, t.diner_members)


def customer_value_scores_job(spark: SparkSession, source: str) -> DataFrame:
    t = Source(spark, source)
    return customer_value_scores(t.diner_sales, t.diner_menu)


def dish_pairs_job(spark: SparkSession, source: str) -> DataFrame:
    t = Source(spark, source)
    return dish_pairs(t.diner_sales, t.diner_menu)
