"""Small hand-checkable tables: a restaurant with 15 sales and a delivery service with 14 pizzas.

The rows are the seed rows of a public SQL case study on a diner and a pizza service; the people and
orders in them are fictitious.

The rows are written out in the shapes of the raw tables, dirty values included (id lists such as
'2, 6', 'null' for missing text, distances with and without units), so the expected answers in the
tests can be worked out by hand.
"""

from __future__ import annotations

import datetime as dt

from tavola.sources.schemas import ALL_TABLES

D = dt.date
T = dt.datetime.fromisoformat

DINER_SALES = [
    ("A", D(2021, 1, 1), 1), ("A", D(2021, 1, 1), 2), ("A", D(2021, 1, 7), 2),
    ("A", D(2021, 1, 10), 3), ("A", D(2021, 1, 11), 3), ("A", D(2021, 1, 11), 3),
    ("B", D(2021, 1, 1), 2), ("B", D(2021, 1, 2), 2), ("B", D(2021, 1, 4), 1),
    ("B", D(2021, 1, 11), 1), ("B", D(2021, 1, 16), 3), ("B", D(2021, 2, 1), 3),
    ("C", D(2021, 1, 1), 3), ("C", D(2021, 1, 1), 3), ("C", D(2021, 1, 7), 3),
]
DINER_MENU = [(1, "sushi", 10), (2, "curry", 15), (3, "ramen", 12)]
DINER_MEMBERS = [("A", D(2021, 1, 7)), ("B", D(2021, 1, 9))]


def _line(order_id, customer_id, pizza_id, exclusions, extras, order_time):
    ts = T(order_time)
    return (order_id, customer_id, pizza_id, exclusions, extras, ts, ts)


PIZZA_LINES = [
    _line(1, 101, 1, "", "", "2020-01-01 18:05:02"),
    _line(2, 101, 1, "", "", "2020-01-01 19:00:52"),
    _line(3, 102, 1, "", "", "2020-01-02 23:51:23"),
    _line(3, 102, 2, "", None, "2020-01-02 23:51:23"),
    _line(4, 103, 1, "4", "", "2020-01-04 13:23:46"),
    _line(4, 103, 1, "4", "", "2020-01-04 13:23:46"),
    _line(4, 103, 2, "4", "", "2020-01-04 13:23:46"),
    _line(5, 104, 1, "null", "1", "2020-01-08 21:00:29"),
    _line(6, 101, 2, "null", "null", "2020-01-08 21:03:13"),
    _line(7, 105, 2, "null", "1", "2020-01-08 21:20:29"),
    _line(8, 102, 1, "null", "null", "2020-01-09 23:54:33"),
    _line(9, 103, 1, "4", "1, 5", "2020-01-10 11:22:59"),
    _line(10, 104, 1, "null", "null", "2020-01-11 18:34:49"),
    _line(10, 104, 1, "2, 6", "1, 4", "2020-01-11 18:34:49"),
]
PIZZA_DELIVERIES = [
    (1, 1, "2020-01-01 18:15:34", "20km", "32 minutes", ""),
    (2, 1, "2020-01-01 19:10:54", "20km", "27 minutes", ""),
    (3, 1, "2020-01-03 00:12:37", "13.4km", "20 mins", None),
    (4, 2, "2020-01-04 13:53:03", "23.4", "40", None),
    (5, 3, "2020-01-08 21:10:57", "10", "15", None),
    (6, 3, "null", "null", "null", "Restaurant Cancellation"),
    (7, 2, "2020-01-08 21:30:45", "25km", "25mins", "null"),
    (8, 2, "2020-01-10 00:15:02", "23.4 km", "15 minute", "null"),
    (9, 2, "null", "null", "null", "Customer Cancellation"),
    (10, 1, "2020-01-11 18:50:20", "10km", "10minutes", "null"),
]
COURIERS = [(1, D(2021, 1, 1)), (2, D(2021, 1, 3)), (3, D(2021, 1, 8)), (4, D(2021, 1, 15))]
RUNNER_RATINGS = [(1, 1, 3), (2, 1, 4), (3, 1, 5), (4, 2, 3), (5, 3, 4), (6, 3, None),
                  (7, 2, 5), (8, 2, 4), (9, 2, None), (10, 1, 5)]
PIZZA_TYPES = [(1, "Meatlovers"), (2, "Vegetarian")]
PIZZA_RECIPES = [(1, "1, 2, 3, 4, 5, 6, 8, 10"), (2, "4, 6, 7, 9, 11, 12")]
PIZZA_TOPPINGS = [(1, "Bacon"), (2, "BBQ Sauce"), (3, "Beef"), (4, "Cheese"), (5, "Chicken"),
                  (6, "Mushrooms"), (7, "Onions"), (8, "Pepperoni"), (9, "Peppers"),
                  (10, "Salami"), (11, "Tomatoes"), (12, "Tomato Sauce")]

ROWS = {
    "diner_sales": DINER_SALES, "diner_menu": DINER_MENU, "diner_members": DINER_MEMBERS,
    "pizza_lines": PIZZA_LINES, "pizza_deliveries": PIZZA_DELIVERIES, "couriers": COURIERS,
    "runner_ratings": RUNNER_RATINGS, "pizza_types": PIZZA_TYPES, "pizza_recipes": PIZZA_RECIPES,
    "pizza_toppings": PIZZA_TOPPINGS,
}


def frame(spark, table: str, rows=None):
    """The seed rows (or ``rows``) of ``table`` as a DataFrame with its declared schema."""
    return spark.createDataFrame(ROWS[table] if rows is None else rows, ALL_TABLES[table])


def write_folder(spark, folder: str, overrides: dict | None = None) -> str:
    """Write every seed table as ``<folder>/<table>.parquet`` and return the folder."""
    for table in ROWS:
        rows = (overrides or {}).get(table)
        frame(spark, table, rows).coalesce(1).write.parquet(f"{folder}/{table}.parquet")
    return folder
