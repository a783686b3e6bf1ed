"""Table jobs: load raw tables into typed tables, clean them, and maintain stored tables.

Each job writes through a :class:`~tavola.sources.TableStore` that all jobs on one data folder share,
below the session's shared folder (``spark.checkpoint.dir`` on a cluster), and returns the stored table
read back, so what a caller sees is what later jobs will read. Writes never delete: replacing a
table publishes a new version and re-points the catalog entry.
"""

from __future__ import annotations

import zlib
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tavola.functions import ratio, rounded, slot_digits
from tavola.operators import delete_where
from tavola.plans.delivery.prepared import (delivered_dispatches, dispatches, numbered_lines,
                                             product_names)
from tavola.plans.delivery.recipes import (LINE_KEYS, counted_ingredients, list_names,
                                           recipe_ingredients, with_list_names)
from tavola.session import shared_root
from tavola.sources import DELIVERY_TABLES, RESTAURANT_TABLES, Source, TableStore, read_table

RESTAURANT_DB = "restaurant"
DELIVERY_DB = "delivery"


def table_store(spark: SparkSession, source: str, database: str, root: str | None = None) -> TableStore:
    """The lasting store for what jobs make from the data folder ``source``.

    Every job on that folder gets the same place and the same catalog database, so a rerun replaces or
    merges into the tables of the run before, and later jobs read them by name. Other data folders
    have stores of their own. ``root`` defaults to the session's shared folder.
    """
    name = f"{database}_{zlib.crc32(source.rstrip('/').encode()):08x}"
    return TableStore(spark, f"{(root or shared_root(spark)).rstrip('/')}/tables/{name}", name)


def row_counts(store: TableStore, names: Sequence[str]) -> DataFrame:
    """``table, rows`` for stored tables, counted by scanning what was written."""
    parts = [store.read(n).agg(F.count("*").alias("rows")).select(F.lit(n).alias("table"), "rows")
             for n in names]
    return reduce(DataFrame.unionByName, parts)


# ---------------------------------------------------------------- loading

def load_tables(spark: SparkSession, source: str, store: TableStore,
                names: Sequence[str]) -> DataFrame:
    """Copy raw tables into the store with their declared schemas, every row kept as it is."""
    for name in names:
        store.create(name, read_table(spark, source, name))
    return row_counts(store, names)


def load_diner_tables_job(spark: SparkSession, source: str, root: str | None = None) -> DataFrame:
    """Load the restaurant tables into typed stored tables; report rows written per table."""
    store = table_store(spark, source, RESTAURANT_DB, root)
    return load_tables(spark, source, store, list(RESTAURANT_TABLES))


def load_delivery_tables_job(spark: SparkSession, source: str,
                             root: str | None = None) -> DataFrame:
    """Load the seven delivery tables (dirty text kept as text); report rows written."""
    store = table_store(spark, source, DELIVERY_DB, root)
    return load_tables(spark, source, store, list(DELIVERY_TABLES))


# ---------------------------------------------------------------- cleaning

CLEAN_LINE_COLUMNS = ["order_id", "line_no", "customer_id", "pizza_id", "exclusion_ids",
                      "extra_ids", "order_time", "received_at"]


def clean_order_lines(lines: DataFrame) -> DataFrame:
    """Typed lines: id arrays (empty when missing) and a stable ``line_no`` per order."""
    return numbered_lines(lines).select(*CLEAN_LINE_COLUMNS)


def clean_order_lines_job(spark: SparkSession, source: str, root: str | None = None) -> DataFrame:
    store = table_store(spark, source, DELIVERY_DB, root)
    return store.create("order_lines", clean_order_lines(Source(spark, source).pizza_lines))


def clean_deliveries_job(spark: SparkSession, source: str, root: str | None = None) -> DataFrame:
    """Typed dispatches (pickup time, distance, duration, reason, delivered flag), stored."""
    store = table_store(spark, source, DELIVERY_DB, root)
    return store.create("deliveries", dispatches(Source(spark, source).pizza_deliveries))


# ---------------------------------------------------------------- ratings

def valid_rating(rating) -> F.Column:
    """A rating is valid when it is 1..5, or NULL (the order was cancelled)."""
    return rating.isNull() | rating.between(1, 5)


def delivery_ratings(ratings: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(validated ratings, one per (order_id, runner_id); out-of-range rows as they are)."""
    valid = ratings.filter(valid_rating(F.col("rating")))
    rejected = ratings.filter(~valid_rating(F.col("rating")))
    return valid.dropDuplicates(["order_id", "runner_id"]), rejected


def build_delivery_ratings(store: TableStore, ratings: DataFrame) -> DataFrame:
    """Replace the stored ``ratings`` table and quarantine out-of-range ratings."""
    valid, rejected = delivery_ratings(ratings)
    store.replace("ratings_quarantine", rejected)
    return store.replace("ratings", valid)


def build_delivery_ratings_job(spark: SparkSession, source: str,
                               root: str | None = None) -> DataFrame:
    store = table_store(spark, source, DELIVERY_DB, root)
    return build_delivery_ratings(store, Source(spark, source).runner_ratings)


def delete_invalid_ratings(ratings: DataFrame) -> DataFrame:
    """Ratings without the known out-of-range ones; NULL ratings and copies are kept."""
    return delete_where(ratings, ~F.col("rating").between(1, 5))


def delete_invalid_ratings_job(spark: SparkSession, source: str,
                               root: str | None = None) -> DataFrame:
    store = table_store(spark, source, DELIVERY_DB, root)
    return store.create("ratings_kept",
                        delete_invalid_ratings(Source(spark, source).runner_ratings))


# ---------------------------------------------------------------- delivery report

def delivery_report(lines: DataFrame, deliveries: DataFrame, ratings: DataFrame) -> DataFrame:
    """One row per delivered order with lines: customer, courier, rating, times, trip, items."""
    orders = lines.groupBy("order_id").agg(F.min("customer_id").alias("customer_id"),
                                           F.count("*").alias("items"),
                                           F.min("order_time").alias("order_time"))
    trips = delivered_dispatches(deliveries).select("order_id", "runner_id", "pickup_time",
                                                    "duration_min", "distance_km")
    scores = (ratings.filter(F.col("rating").between(1, 5))
              .dropDuplicates(["order_id", "runner_id"]).select("order_id", "runner_id", "rating"))
    report = orders.join(trips, "order_id").join(scores, ["order_id", "runner_id"], "left")
    speed = rounded(ratio(F.col("distance_km"), F.col("duration_min").cast("decimal(10,0)")))
    return report.select(
        "customer_id", "order_id", "runner_id", "rating", "order_time", "pickup_time",
        F.timestamp_diff("MINUTE", F.col("order_time"), F.col("pickup_time"))
        .alias("pickup_minutes"),
        "duration_min", "distance_km", speed.alias("km_per_min"), "items")


def build_delivery_report_job(spark: SparkSession, source: str,
                              root: str | None = None) -> DataFrame:
    """One report row per delivered order (customer, courier, rating, times, trip), stored."""
    t = Source(spark, source)
    store = table_store(spark, source, DELIVERY_DB, root)
    return store.create("delivery_report",
                        delivery_report(t.pizza_lines, t.pizza_deliveries, t.runner_ratings))


# ---------------------------------------------------------------- staged ingredient job

def stage_ingredient_tables(store: TableStore, lines: DataFrame, recipes: DataFrame,
                            toppings: DataFrame, types: DataFrame,
                            quantities_table: str = "line_quantities") -> DataFrame:
    """Store recipe ingredients, the names in each distinct id list, resolved lines (with product names)
    and per-line quantities; each stage is read back from the store by the next one. Returns the stored
    quantity table."""
    store.create("recipe_ingredients", recipe_ingredients(recipes, toppings))
    names = store.create("list_names", list_names(lines, toppings))
    resolved = (with_list_names(numbered_lines(lines), names).join(product_names(types), "pizza_id", "left")
                .withColumnRenamed("pizza_name", "product_name"))
    stored_lines = store.create("resolved_lines", resolved)
    quantities = counted_ingredients(stored_lines, recipes, toppings, LINE_KEYS).select(
        "order_id", "line_no", "ingredient_id", "ingredient_name", "quantity")
    return store.create(quantities_table, quantities)


def stage_ingredient_tables_job(spark: SparkSession, source: str,
                                root: str | None = None) -> DataFrame:
    t = Source(spark, source)
    store = table_store(spark, source, DELIVERY_DB, root)
    return stage_ingredient_tables(store, t.pizza_lines, t.pizza_recipes, t.pizza_toppings,
                                   t.pizza_types)


# ---------------------------------------------------------------- full rebuild

REBUILT_TABLES = ("recipe_ingredients", "resolved_lines", "line_ingredients", "delivery_ratings", "delivery_report")


def rebuild_delivery_tables(store: TableStore, lines: DataFrame, deliveries: DataFrame, ratings: DataFrame,
                            types: DataFrame, recipes: DataFrame, toppings: DataFrame) -> DataFrame:
    """Replace all stored delivery tables, then read each by name: ``table_name, rows, orders``."""
    stage_ingredient_tables(store, lines, recipes, toppings, types, quantities_table="line_ingredients")
    store.replace("delivery_ratings", delivery_ratings(ratings)[0])
    store.replace("delivery_report", delivery_report(lines, deliveries, ratings))

    def held(name: str) -> DataFrame:
        table = store.read(name)
        orders = F.count_distinct("order_id") if "order_id" in table.columns else F.lit(None).cast("bigint")
        return table.agg(F.count("*").alias("rows"), orders.alias("orders")).select(F.lit(name).alias("table_name"), "rows", "orders")

    return reduce(DataFrame.unionByName, map(held, REBUILT_TABLES))


def rebuild_delivery_tables_job(spark: SparkSession, source: str, root: str | None = None) -> DataFrame:
    t = Source(spark, source)
    return rebuild_delivery_tables(table_store(spark, source, DELIVERY_DB, root), t.pizza_lines, t.pizza_deliveries,
                                   t.runner_ratings, t.pizza_types, t.pizza_recipes, t.pizza_toppings)


# ---------------------------------------------------------------- catalogue changes

class ProductIdInUse(ValueError):
    """Raised when a new product would reuse an id already in the catalogue."""


def add_product(store: TableStore, product_id: int, name: str,
                ingredient_ids: Sequence[int]) -> bool:
    """Append a product and its recipe to the stored ``pizza_types`` and ``pizza_recipes``.

    Rejected (nothing changes, False returned) when the id is already used by either table.
    """
    spark = store.spark
    types, recipes = store.read("pizza_types"), store.read("pizza_recipes")
    used = (types.filter(F.col("pizza_id") == product_id).limit(1).count()
            + recipes.filter(F.col("pizza_id") == product_id).limit(1).count())
    if used:
        return False
    recipe_text = ", ".join(str(i) for i in ingredient_ids)
    store.append("pizza_types", spark.createDataFrame([(product_id, name)], types.schema))
    store.append("pizza_recipes", spark.createDataFrame([(product_id, recipe_text)],
                                                        recipes.schema))
    return True


NEW_PRODUCT_ID = 13
NEW_PRODUCT_NAME = "Supreme"
NEW_PRODUCT_INGREDIENTS = tuple(range(1, 13))


def add_product_job(spark: SparkSession, source: str, root: str | None = None) -> DataFrame:
    """Copy the catalogue into the store, add the new product, and list every recipe's
    ingredients afterwards."""
    store = table_store(spark, source, DELIVERY_DB, root)
    for name in ("pizza_types", "pizza_recipes", "pizza_toppings"):
        store.create(name, read_table(spark, source, name))
    add_product(store, NEW_PRODUCT_ID, NEW_PRODUCT_NAME, NEW_PRODUCT_INGREDIENTS)
    return recipe_ingredients(store.read("pizza_recipes"), store.read("pizza_toppings"))


# ---------------------------------------------------------------- members

def merge_members(target: DataFrame, batch: DataFrame) -> DataFrame:
    """Members after merging enrolment rows: rows missing the id or the date are rejected, a new
    customer is inserted, an existing one keeps the earlier join date. Idempotent."""
    valid = batch.filter(F.col("customer_id").isNotNull() & F.col("join_date").isNotNull())
    both = target.select("customer_id", "join_date").unionByName(
        valid.select("customer_id", "join_date"))
    return both.groupBy("customer_id").agg(F.min("join_date").alias("join_date"))


def upsert_members(store: TableStore, batch: DataFrame) -> DataFrame:
    """Merge ``batch`` into the stored ``members`` table (created empty when absent)."""
    if not store.exists("members"):
        empty = store.spark.createDataFrame([], RESTAURANT_TABLES["diner_members"])
        store.create("members", empty)
    merged = merge_members(store.read("members"), batch)
    return store.replace("members", merged)


def upsert_members_job(spark: SparkSession, source: str, root: str | None = None) -> DataFrame:
    store = table_store(spark, source, RESTAURANT_DB, root)
    return upsert_members(store, Source(spark, source).diner_members)


# ---------------------------------------------------------------- layout changes

def split_change_slots(lines: DataFrame) -> DataFrame:
    """The first two slots of exclusions and extras as ints, in the old two-slot layout."""
    return lines.select("order_id", "customer_id", "pizza_id",
                        slot_digits(F.col("exclusions"), 1).alias("exc1"),
                        slot_digits(F.col("exclusions"), 2).alias("exc2"),
                        slot_digits(F.col("extras"), 1).alias("ext1"),
                        slot_digits(F.col("extras"), 2).alias("ext2"))


def split_change_slots_job(spark: SparkSession, source: str, root: str | None = None) -> DataFrame:
    store = table_store(spark, source, DELIVERY_DB, root)
    return store.create("line_change_slots", split_change_slots(Source(spark, source).pizza_lines))


def unpivot_recipe_slots(recipes: DataFrame) -> DataFrame:
    """One row per comma piece of each recipe, trimmed, blanks kept: ``pizza_id, slot, value``."""
    pieces = recipes.select("pizza_id", F.posexplode(F.split(F.col("toppings"), ",", -1))
                            .alias("pos", "piece"))
    return pieces.select("pizza_id", (F.col("pos") + 1).cast("int").alias("slot"),
                         F.trim(F.col("piece")).alias("value"))


def unpivot_recipe_slots_job(spark: SparkSession, source: str) -> DataFrame:
    return unpivot_recipe_slots(Source(spark, source).pizza_recipes)
