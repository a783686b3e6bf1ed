"""How demand changes: active customers, unusual days, and extras that go together."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tavola.functions import id_array
from tavola.plans.delivery.prepared import dealt_by, tasks_for
from tavola.session import checkpointed
from tavola.sources import Source

ACTIVE_DAYS = 30
SEASON_WEEKS = 8
UNUSUAL_SCORE = 3.5
LEAST_SHARE = "0.005"
REORDER_START = dt.date(2025, 12, 2)
REORDER_DAYS = 30
PAST_STARTS = 6
MOST_RECENT = 12
PRIOR = 10


def _calendar(days: DataFrame) -> DataFrame:
    """Every date from the first ``day`` to the last one."""
    return days.agg(F.min("day").alias("first"), F.max("day").alias("last")).where("first is not null").select(
        F.explode(F.sequence("first", "last")).alias("day"))


def daily_customer_base(lines: DataFrame) -> DataFrame:
    """Customers who ordered within 30 days, per date, and how they changed since the day before: ``day,
    active_customers, new_customers, returned_customers, lapsed_customers``.

    Each order day says by itself whether its customer came or came back on it, and when they lapse if
    nothing follows. Only these changes are added up over the calendar, a row for each date.
    """
    days = lines.where("order_time is not null").select("customer_id", F.to_date("order_time").alias("day")).distinct()
    own = Window.partitionBy("customer_id").orderBy("day")
    visits = days.select("day", F.datediff("day", F.lag("day").over(own)).alias("since"), F.datediff(F.lead("day").over(own), "day").alias("until"))
    away = F.col("until").isNull() | (F.col("until") > ACTIVE_DAYS)
    change = lambda day, new, returned, lapsed: F.struct(day.alias("day"), new.alias("new"), returned.alias("returned"), lapsed.alias("lapsed"))
    no = F.lit(False)
    changes = visits.select(F.inline(F.array(
        change(F.col("day"), F.col("since").isNull(), F.coalesce(F.col("since") > ACTIVE_DAYS, no), no),
        change(F.date_add("day", ACTIVE_DAYS), no, no, away))))
    counted = changes.groupBy("day").agg(*(F.count_if(name).alias(name) for name in ("new", "returned", "lapsed")))
    names = ("new", "returned", "lapsed")
    daily = _calendar(days).join(counted, "day", "left").fillna(0, list(names))
    fields = F.struct("day", *names)
    seen = F.aggregate(
        F.array_sort(F.collect_list(fields)),
        F.struct(F.lit(0).cast("bigint").alias("active"), F.array().cast("array<struct<day:date,active:bigint,new:bigint,returned:bigint,lapsed:bigint>>").alias("rows")),
        lambda total, row: F.struct(
            (total["active"] + row["new"] + row["returned"] - row["lapsed"]).alias("active"),
            F.array_append(total["rows"], F.struct(row["day"].alias("day"), (total["active"] + row["new"] + row["returned"] - row["lapsed"]).alias("active"),
                                                   *(row[name].alias(name) for name in names))).alias("rows")))
    rows = daily.agg(seen.alias("seen")).select(F.inline("seen.rows"))
    return rows.select("day", F.col("active").alias("active_customers"), *(F.col(name).alias(f"{name}_customers") for name in names))


def unusual_demand_days(lines: DataFrame) -> DataFrame:
    """Pizzas per date against the median of the same weekday in the weeks around it: ``day, items, expected, score,
    unusual``. The score is measured in typical deviations, themselves a median, so that outliers don't hide."""
    counted = lines.where("order_time is not null").groupBy(F.to_date("order_time").alias("day")).agg(F.count("*").alias("items"))
    daily = _calendar(counted).join(counted, "day", "left").fillna(0, ["items"])
    weeks = F.array(*(F.lit(7 * week) for week in range(-SEASON_WEEKS, SEASON_WEEKS + 1) if week))
    around = daily.select(F.explode(weeks).alias("shift"), "day", "items").select(F.date_add("day", F.col("shift")).alias("day"), "items")
    usual = daily.join(around.groupBy("day").agg(F.median("items").alias("expected")), "day", "left")
    apart = F.col("items") - F.col("expected")
    typical = usual.agg(F.median(F.abs(apart))).scalar()
    scored = usual.withColumn("score", F.try_divide(apart, typical * 1.4826))
    return scored.select("day", "items", "expected", "score", F.coalesce(F.abs("score") > UNUSUAL_SCORE, F.lit(False)).alias("unusual"))


def extras_combinations(lines: DataFrame, toppings: DataFrame, least_share: str = LEAST_SHARE) -> DataFrame:
    """Sets of two or more extras that at least ``least_share`` of the pizzas with extras have: ``ingredient_ids,
    ingredient_names, size, items``.

    Lines with the same extras are counted together first. A set can only be frequent if it is a smaller
    frequent set and one more extra, so each level starts from the sets that the one before kept, and the
    search ends with the first level that keeps none.
    """
    known = toppings.agg(F.collect_set("topping_id")).scalar()
    extras = F.sort_array(F.array_intersect(F.array_distinct(id_array(F.col("extras"))), known))
    kinds = checkpointed(lines.groupBy("extras").agg(F.count("*").alias("items")).select(extras.alias("extras"), "items").where(F.size("extras") > 0)
                         .groupBy("extras").agg(F.sum("items").alias("items")))
    least = (kinds.agg(F.sum("items")).first()[0] or 0) * F.lit(least_share).cast("decimal(10,6)")
    level = kinds.select("extras", "items", F.array().cast("array<int>").alias("ids"))
    found = None
    while True:
        # the next extra has a higher id than those before, so each set is built in one way
        more = F.filter("extras", lambda extra: F.coalesce(extra > F.element_at("ids", -1), F.lit(True)) if found is not None else F.lit(True))
        longer = level.select("extras", "items", "ids", F.explode(more).alias("extra")).select("extras", "items", F.array_append("ids", F.col("extra")).alias("ids"))
        frequent = checkpointed(longer.groupBy("ids").agg(F.sum("items").alias("items")).where(F.col("items") >= least))
        found = frequent if found is None else found.union(frequent)
        if frequent.isEmpty():
            break
        level = longer.join(frequent.select("ids"), "ids", "left_semi")
    places = found.where(F.size("ids") > 1).select("ids", "items", F.posexplode("ids").alias("place", "topping_id"))
    named = places.join(toppings.select("topping_id", "topping_name"), "topping_id").groupBy("ids", "items").agg(
        F.array_sort(F.collect_list(F.struct("place", "topping_name"))).alias("names"))
    return named.select(F.array_join(F.col("ids").cast("array<string>"), ",").alias("ingredient_ids"), F.array_join("names.topping_name", ", ").alias("ingredient_names"),
                        F.size("ids").alias("size"), "items")


def predict_reorders(lines: DataFrame, start: dt.date = REORDER_START) -> DataFrame:
    """The chance that each delivery customer orders within 30 days from ``start``, and whether they did: ``customer_id,
    ordered, probability``.

    Customers are compared with those who were alike at ``PAST_STARTS`` earlier dates, 30 days apart: as long
    since the last order (in doubling steps), and as many order days in the 90 days before. The share of these who
    ordered again is the estimate, drawn towards the share of all by ``PRIOR`` customers' worth. Nothing from
    ``start`` on is learned from.
    """
    # Dealt by customer once, which both groupings reuse.
    dated = lines.where("order_time is not null").select("customer_id", F.to_date("order_time").alias("day"))
    days = dealt_by(dated, "customer_id", tasks_for(lines)).distinct()
    starts = F.array(*(F.lit(start - dt.timedelta(REORDER_DAYS * back)) for back in range(PAST_STARTS + 1)))
    seen = days.select("customer_id", "day", F.explode(starts).alias("start")).where(F.col("day") < F.date_add("start", REORDER_DAYS))
    before = F.col("day") < F.col("start")
    known = seen.groupBy("customer_id", "start").agg(
        F.max(F.when(before, F.col("day"))).alias("last"), F.count_if(before & (F.col("day") >= F.date_sub("start", 90))).alias("recent"),
        F.bool_or(~before).alias("ordered")).where("last is not null")
    alike = known.select("customer_id", "start", "ordered", F.floor(F.log2(F.datediff("start", "last"))).alias("away"),
                         F.least("recent", F.lit(MOST_RECENT)).alias("recent"))
    past = alike.where(F.col("start") < F.lit(start))
    share = F.coalesce(past.agg(F.avg(F.col("ordered").cast("int"))).scalar(), F.lit(0.5))
    groups = past.groupBy("away", "recent").agg(F.count("*").alias("customers"), F.count_if("ordered").alias("back"))
    asked = alike.where(F.col("start") == F.lit(start)).join(groups, ["away", "recent"], "left").fillna(0, ["customers", "back"])
    return asked.select("customer_id", "ordered", ((F.col("back") + share * PRIOR) / (F.col("customers") + PRIOR)).alias("probability"))


def predict_reorders_job(spark: SparkSession, source: str) -> DataFrame:
    return predict_reorders(Source(spark, source).pizza_lines)


def daily_customer_base_job(spark: SparkSession, source: str) -> DataFrame:
    return daily_customer_base(Source(spark, source).pizza_lines)


def unusual_demand_days_job(spark: SparkSession, source: str) -> DataFrame:
    return unusual_demand_days(Source(spark, source).pizza_lines)


def extras_combinations_job(spark: SparkSession, source: str) -> DataFrame:
    t = Source(spark, source)
    return extras_combinations(t.pizza_lines, t.pizza_toppings)
