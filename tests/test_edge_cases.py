"""Cases the seed tables do not cover: boundaries, dirty values, empty inputs.

Every row here is made up for the test, including the deliberately malformed list texts.
"""

import datetime as dt

from seed import DINER_MENU, PIZZA_RECIPES, PIZZA_TOPPINGS, PIZZA_TYPES, frame
from tavola.plans.delivery import couriers, orders, recipes
from tavola.plans.restaurant import queries as restaurant
from tavola.plans.tables import jobs as tables

D = dt.date
T = dt.datetime.fromisoformat


def lines(spark, rows):
    full = [(o, c, p, exc, ext, T(ts) if ts else None, T("2024-01-01 00:00:00"))
            for o, c, p, exc, ext, ts in rows]
    return frame(spark, "pizza_lines", full)


def dispatch(spark, rows):
    return frame(spark, "pizza_deliveries", rows)


def test_sales_out_of_order_give_same_firsts(spark):
    rows = [("A", D(2021, 1, 11), 3), ("A", D(2021, 1, 1), 2), ("A", D(2021, 1, 1), 1),
            ("A", D(2021, 1, 7), 2)]
    sales, menu = frame(spark, "diner_sales", rows), frame(spark, "diner_menu", DINER_MENU)
    members = frame(spark, "diner_members", [("A", D(2021, 1, 7))])
    assert restaurant.first_purchase(sales, menu).first().product_id == 1
    assert restaurant.first_purchase_as_member(sales, menu, members).first().product_id == 2
    assert restaurant.last_purchase_before_joining(sales, menu, members).first().product_id == 1


def test_promotion_window_is_days_zero_to_six(spark):
    join = D(2021, 1, 10)
    # Dish 2 (price 15, not the bonus dish) on membership days -1, 0, 6 and 7.
    rows = [("A", join + dt.timedelta(days=d), 2) for d in (-1, 0, 6, 7)]
    sales, menu = frame(spark, "diner_sales", rows), frame(spark, "diner_menu", DINER_MENU)
    members = frame(spark, "diner_members", [("A", join), ("A", D(2021, 3, 1)), (None, join)])
    points = restaurant.promotion_points(sales, menu, members, through=D(2021, 12, 31)).first()
    assert points.points == 150 + 300 + 300 + 150


def test_bonus_dish_twice_in_first_week_counts_each_sale_once(spark):
    rows = [("A", D(2021, 1, 10), 1), ("A", D(2021, 1, 10), 1)]
    sales, menu = frame(spark, "diner_sales", rows), frame(spark, "diner_menu", DINER_MENU)
    members = frame(spark, "diner_members", [("A", D(2021, 1, 10))])
    assert restaurant.promotion_points(sales, menu, members, through=D(2021, 1, 31)).first()[1] == 400


def test_member_without_earlier_purchase_is_absent(spark):
    sales = frame(spark, "diner_sales", [("A", D(2021, 1, 10), 1)])
    menu = frame(spark, "diner_menu", DINER_MENU)
    members = frame(spark, "diner_members", [("A", D(2021, 1, 1)), ("B", None)])
    assert restaurant.spend_before_joining(sales, menu, members).count() == 0
    assert restaurant.last_purchases_before_joining(sales, menu, members).count() == 0
    assert restaurant.member_spend_before_after(sales, menu, members).collect()[0][1:] == (
        0, None, 1, 10)


def test_shared_pickup_time_and_null_lists(spark):
    deliveries = dispatch(spark, [(1, 1, "2024-01-01 12:00:00", "5km", "10", None),
                                  (2, 1, " 2024-01-01 12:00:00 ", "5km", "10", None),
                                  (3, 1, "", None, None, "Customer Cancelled")])
    assert orders.deliveries_per_runner(deliveries).first().delivered == 2
    assert orders.distinct_pickups(deliveries).first().pickups == 1
    pizza = lines(spark, [(1, 7, 1, None, None, "2024-01-01 11:00:00"),
                          (2, 7, 1, "NULL", " , ", "2024-01-01 11:00:00")])
    got = orders.modified_items_per_customer(pizza, deliveries).collect()
    assert [(r.status, r.items) for r in got] == [("unmodified", 2)]
    assert orders.items_with_both_changes(pizza, deliveries).first().items == 0


def test_waits_keep_their_hours(spark):
    pizza = lines(spark, [(1, 7, 1, "", "", "2024-01-01 11:00:59")])
    deliveries = dispatch(spark, [(1, 3, "2024-01-01 12:15:58", "5km", "10", None)])
    got = couriers.runner_pickup_time(pizza, deliveries).first()
    assert got.avg_min_per_order == 74.0


def test_runner_with_only_cancellations_and_large_counts(spark):
    rows = [(i, 1, "null", "null", "null", "Kitchen Cancellation") for i in range(3)]
    rows += [(100 + i, 2, "2024-01-01 12:00:00", "5", "10", None) for i in range(1500)]
    got = {r.runner_id: (r.assigned, r.delivered, r.success_pct)
           for r in couriers.runner_success_rate(dispatch(spark, rows)).collect()}
    assert got == {1: (3, 0, 0.0), 2: (1500, 1500, 100.0)}


def test_long_lists_are_never_cut(spark):
    recipe = frame(spark, "pizza_recipes", [(1, "1,2,3,4,5,6,7,8,9,10,11,12")])
    toppings = frame(spark, "pizza_toppings", PIZZA_TOPPINGS)
    pizza = lines(spark, [(1, 7, 1, "", "1, 2, 3", "2024-01-01 11:00:00")])
    assert recipes.longest_recipe(recipe).first()[0] == 12
    q = {r.ingredient_id: r.quantity
         for r in recipes.line_ingredient_quantities(pizza, recipe, toppings).collect()}
    assert q == {**{i: 1 for i in range(4, 13)}, 1: 2, 2: 2, 3: 2}


def test_everything_excluded_and_unknown_ids(spark):
    recipe = frame(spark, "pizza_recipes", [(2, "4, 99")])
    toppings = frame(spark, "pizza_toppings", PIZZA_TOPPINGS)
    types = frame(spark, "pizza_types", PIZZA_TYPES)
    pizza = lines(spark, [(1, 7, 2, "4", "99", "2024-01-01 11:00:00"),
                          (1, 7, 13, "x1, 2;5", "31, 4", "2024-01-01 11:00:00")])
    q = recipes.line_ingredient_quantities(pizza, recipe, toppings).collect()
    assert [(r.line_no, r.ingredient_id, r.quantity) for r in q] == [(2, 4, 1)]
    lists = recipes.line_ingredient_lists(pizza, recipe, toppings, types).collect()
    assert [r.description for r in lists] == [": Cheese"]
    resolved = {r.line_no: (r.product_name, r.exclusion_names, r.extra_names)
                for r in recipes.resolved_order_lines(pizza, types, toppings).collect()}
    assert resolved == {1: ("Vegetarian", "Cheese", ""), 2: (None, "", "Cheese")}


def test_zero_duration_and_unknown_distance_give_null_speed(spark):
    deliveries = dispatch(spark, [(1, 1, "2024-01-01 12:00:00", "unknown", "10 mins", None),
                                  (2, 1, "2024-01-01 12:00:00", "7.5km", "0", None)])
    got = {r.order_id: r.km_per_min for r in couriers.delivery_speed(deliveries).collect()}
    assert got == {1: None, 2: None}


def test_product_id_in_use_is_rejected(spark, tmp_path):
    from tavola.sources import TableStore
    store = TableStore(spark, str(tmp_path), "catalogue_test")
    store.create("pizza_types", frame(spark, "pizza_types", PIZZA_TYPES))
    store.create("pizza_recipes", frame(spark, "pizza_recipes", PIZZA_RECIPES))
    assert tables.add_product(store, 2, "Twice", [1, 2]) is False
    assert store.read("pizza_types").count() == 2 and store.read("pizza_recipes").count() == 2
    assert tables.add_product(store, 3, "Supreme", list(range(1, 13))) is True
    assert store.read("pizza_recipes").filter("pizza_id = 3").first().toppings == (
        "1, 2, 3, 4, 5, 6, 7, 8, 9, 10, 11, 12")


def test_delete_keeps_null_condition_rows(spark):
    ratings = frame(spark, "runner_ratings", [(1, 1, None), (1, 1, None), (2, 1, 6), (3, 1, 0),
                                              (4, 1, 5)])
    kept = sorted((r.order_id, r.rating) for r in tables.delete_invalid_ratings(ratings).collect())
    assert kept == [(1, None), (1, None), (4, 5)]


def test_merge_members_is_idempotent(spark):
    batch = frame(spark, "diner_members", [("A", D(2021, 1, 9)), ("A", D(2021, 1, 7)),
                                           ("a ", D(2020, 1, 1)), (None, D(2020, 1, 1)),
                                           ("B", None)])
    empty = frame(spark, "diner_members", [])
    once = tables.merge_members(empty, batch)
    twice = tables.merge_members(once, batch)
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.collect())) == [
        ("A", D(2021, 1, 7)), ("a ", D(2020, 1, 1))]
