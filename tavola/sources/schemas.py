"""Declared schemas of the raw tables.

Sources are always read with these schemas, never inferred. Every field is nullable because the
feeds declare no constraints; text fields that carry dirty values (id lists, pickup times,
distances, durations, cancellation reasons, recipe lists) stay text here and are interpreted by
``tavola.functions``.
"""

from __future__ import annotations

from pyspark.sql import types as T


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


# Restaurant with a loyalty programme.
DINER_SALES = _schema(("customer_id", T.StringType()), ("order_date", T.DateType()),
                      ("product_id", T.IntegerType()))
DINER_MENU = _schema(("product_id", T.IntegerType()), ("product_name", T.StringType()),
                     ("price", T.IntegerType()))
DINER_MEMBERS = _schema(("customer_id", T.StringType()), ("join_date", T.DateType()))

# Pizza delivery service.
PIZZA_LINES = _schema(("order_id", T.LongType()), ("customer_id", T.LongType()),
                      ("pizza_id", T.IntegerType()), ("exclusions", T.StringType()),
                      ("extras", T.StringType()), ("order_time", T.TimestampNTZType()),
                      ("received_at", T.TimestampNTZType()))
PIZZA_DELIVERIES = _schema(("order_id", T.LongType()), ("runner_id", T.LongType()),
                           ("pickup_time", T.StringType()), ("distance", T.StringType()),
                           ("duration", T.StringType()), ("cancellation", T.StringType()))
COURIERS = _schema(("runner_id", T.LongType()), ("registration_date", T.DateType()))
RUNNER_RATINGS = _schema(("order_id", T.LongType()), ("runner_id", T.LongType()),
                         ("rating", T.IntegerType()))
PIZZA_TYPES = _schema(("pizza_id", T.IntegerType()), ("pizza_name", T.StringType()))
PIZZA_RECIPES = _schema(("pizza_id", T.IntegerType()), ("toppings", T.StringType()))
PIZZA_TOPPINGS = _schema(("topping_id", T.IntegerType()), ("topping_name", T.StringType()))

# What a portion costs, in hundredths of the unit of pizza prices.
TOPPING_COSTS = _schema(("topping_id", T.LongType()), ("unit_cost", T.IntegerType()))

# Dispatches and ratings as they arrive, for streams that must know when a row came.
FEED_TABLES = {
    "dispatch_feed": _schema(("order_id", T.LongType()), ("runner_id", T.LongType()), ("pickup_time", T.StringType()),
                             ("received_at", T.TimestampNTZType())),
    "rating_feed": _schema(("order_id", T.LongType()), ("rating", T.IntegerType()), ("rated_at", T.TimestampNTZType())),
}

RESTAURANT_TABLES = {
    "diner_sales": DINER_SALES,
    "diner_menu": DINER_MENU,
    "diner_members": DINER_MEMBERS,
}

DELIVERY_TABLES = {
    "pizza_lines": PIZZA_LINES,
    "pizza_deliveries": PIZZA_DELIVERIES,
    "couriers": COURIERS,
    "runner_ratings": RUNNER_RATINGS,
    "pizza_types": PIZZA_TYPES,
    "pizza_recipes": PIZZA_RECIPES,
    "pizza_toppings": PIZZA_TOPPINGS,
}

ALL_TABLES = {**RESTAURANT_TABLES, **DELIVERY_TABLES, **FEED_TABLES, "topping_costs": TOPPING_COSTS}

# Catalogue tables: a handful of rows that do not grow with the business. Spark broadcasts joins
# to them when their measured size is under ``spark.sql.autoBroadcastJoinThreshold`` (and adaptive
# execution re-checks with the real size at run time); above it, joins shuffle.
CATALOGUE_TABLES = ("diner_menu", "pizza_types", "pizza_recipes", "pizza_toppings", "topping_costs")
