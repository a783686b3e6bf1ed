"""Every analysis on the small seed tables, against answers worked out by hand."""

import datetime as dt
import decimal

import pytest

from seed import frame, write_folder
from tavola.plans.delivery import couriers, orders, recipes
from tavola.plans.estimates import sketches
from tavola.plans.restaurant import queries as restaurant
from tavola.plans.tables import jobs as tables


@pytest.fixture(scope="module")
def t(spark):
    class Tables:
        def __getattr__(self, name):
            return frame(spark, name)
    return Tables()


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    return write_folder(spark, str(tmp_path_factory.mktemp("seed")))


def as_dict(df, key, value):
    return {r[key]: r[value] for r in df.collect()}


def one(df):
    rows = df.collect()
    assert len(rows) == 1
    return rows[0][0]


# ---------------------------------------------------------------- restaurant

def test_customer_spend_and_visits(t):
    assert as_dict(restaurant.customer_spend(t.diner_sales, t.diner_menu),
                   "customer_id", "total_spent") == {"A": 76, "B": 74, "C": 36}
    assert as_dict(restaurant.customer_visit_days(t.diner_sales),
                   "customer_id", "visit_days") == {"A": 4, "B": 6, "C": 2}


def test_first_purchase_breaks_ties_by_lowest_id(t):
    got = as_dict(restaurant.first_purchase(t.diner_sales, t.diner_menu),
                  "customer_id", "product_name")
    assert got == {"A": "sushi", "B": "curry", "C": "ramen"}


def test_top_product_and_its_buyers(t):
    best = restaurant.top_product(t.diner_sales, t.diner_menu).collect()
    assert [(r.product_name, r.purchases) for r in best] == [("ramen", 8)]
    assert as_dict(restaurant.top_product_buyers(t.diner_sales, t.diner_menu),
                   "customer_id", "purchases") == {"A": 3, "B": 2, "C": 3}


def test_favorite_products_keep_ties(t):
    got = sorted(tuple(r) for r in restaurant.favorite_products(t.diner_sales).collect())
    assert got == [("A", 3, 3), ("B", 1, 2), ("B", 2, 2), ("B", 3, 2), ("C", 3, 3)]


def test_membership_anchored_purchases(t):
    args = (t.diner_sales, t.diner_menu, t.diner_members)
    assert as_dict(restaurant.first_purchase_as_member(*args), "customer_id",
                   "product_name") == {"A": "curry", "B": "sushi"}
    bag = sorted((r.customer_id, r.product_name)
                 for r in restaurant.last_purchases_before_joining(*args).collect())
    assert bag == [("A", "curry"), ("A", "sushi"), ("B", "sushi")]
    assert as_dict(restaurant.last_purchase_before_joining(*args), "customer_id",
                   "product_name") == {"A": "sushi", "B": "sushi"}
    spend = {r.customer_id: (r.items, r.total_spent)
             for r in restaurant.spend_before_joining(*args).collect()}
    assert spend == {"A": (2, 25), "B": (3, 40)}


def test_points(t):
    assert as_dict(restaurant.loyalty_points(t.diner_sales, t.diner_menu), "customer_id",
                   "points") == {"A": 860, "B": 940, "C": 360}
    promo = restaurant.promotion_points(t.diner_sales, t.diner_menu, t.diner_members,
                                        through=dt.date(2021, 1, 31))
    assert as_dict(promo, "customer_id", "points") == {"A": 1370, "B": 820}


def test_member_spend_before_after_and_summary(t):
    args = (t.diner_sales, t.diner_menu, t.diner_members)
    got = {r.customer_id: tuple(r)[1:] for r in restaurant.member_spend_before_after(*args).collect()}
    assert got == {"A": (2, 25, 4, 51), "B": (3, 40, 3, 34)}
    summary = {r.customer_id: r for r in restaurant.customer_summary(*args).collect()}
    assert (summary["C"].items, summary["C"].is_member, summary["C"].join_date) == (3, False, None)
    assert summary["A"].points == 860 and summary["B"].join_date == dt.date(2021, 1, 9)


def test_member_visit_frequency(t):
    got = {(r.customer_id, r.month.month, r.period): r.visit_days for r in
           restaurant.member_visit_frequency(t.diner_sales, t.diner_members).collect()}
    assert got == {("A", 1, "before"): 1, ("A", 1, "after"): 3, ("B", 1, "before"): 3,
                   ("B", 1, "after"): 2, ("B", 2, "after"): 1}


# ---------------------------------------------------------------- orders

def test_order_counts(t):
    lines, deliveries = t.pizza_lines, t.pizza_deliveries
    assert one(orders.items_ordered(lines)) == 14
    assert one(orders.orders_placed(lines)) == 10
    assert as_dict(orders.deliveries_per_runner(deliveries), "runner_id",
                   "delivered") == {1: 4, 2: 3, 3: 1}
    assert one(orders.distinct_pickups(deliveries)) == 8
    assert as_dict(orders.delivered_per_product(lines, deliveries, t.pizza_types), "pizza_name",
                   "items") == {"Meatlovers": 9, "Vegetarian": 3}
    assert one(orders.largest_delivery(lines, deliveries)) == 3


def test_customer_product_mix(t):
    got = {(r.customer_id, r.pizza_name): r.items
           for r in orders.customer_product_mix(t.pizza_lines, t.pizza_types).collect()}
    assert got == {(101, "Meatlovers"): 2, (101, "Vegetarian"): 1, (102, "Meatlovers"): 2,
                   (102, "Vegetarian"): 1, (103, "Meatlovers"): 3, (103, "Vegetarian"): 1,
                   (104, "Meatlovers"): 3, (105, "Vegetarian"): 1}


def test_changes(t):
    got = {(r.customer_id, r.status): r.items for r in
           orders.modified_items_per_customer(t.pizza_lines, t.pizza_deliveries).collect()}
    assert got == {(101, "unmodified"): 2, (102, "unmodified"): 3, (103, "modified"): 3,
                   (104, "modified"): 2, (104, "unmodified"): 1, (105, "modified"): 1}
    assert one(orders.items_with_both_changes(t.pizza_lines, t.pizza_deliveries)) == 1


def test_volumes(t):
    hours = orders.volume_per_hour(t.pizza_lines).orderBy("hour_start").collect()
    assert [r.items for r in hours] == [1, 1, 2, 3, 3, 1, 1, 2]
    assert as_dict(orders.volume_per_hour_of_day(t.pizza_lines), "hour", "items") == {
        11: 1, 13: 3, 18: 3, 19: 1, 21: 3, 23: 3}
    days = {r.weekday: (r.items, r.orders) for r in orders.volume_per_weekday(t.pizza_lines).collect()}
    assert days == {"wednesday": (5, 5), "thursday": (3, 2), "friday": (1, 1),
                    "saturday": (5, 2)}


def test_order_size_profile_parts_sum(t):
    rows = orders.order_size_profile(t.pizza_lines, t.pizza_deliveries).collect()
    got = {r.items: (r.orders, r.delivered, r.cancelled, r.undispatched) for r in rows}
    assert got == {1: (7, 5, 2, 0), 2: (2, 2, 0, 0), 3: (1, 1, 0, 0)}


# ---------------------------------------------------------------- couriers

def test_signups(t):
    got = {(r.year, r.week_no): r.signups for r in couriers.runner_signups_per_week(t.couriers).collect()}
    assert got == {(2021, 1): 2, (2021, 2): 1, (2021, 3): 1}


def test_waits(t):
    waits = {r.runner_id: (r.avg_min_per_item, r.avg_min_per_order) for r in
             couriers.runner_pickup_time(t.pizza_lines, t.pizza_deliveries).collect()}
    assert waits[1] == pytest.approx((92 / 6, 14))
    assert waits[2] == pytest.approx((23.4, 59 / 3))
    assert waits[3] == pytest.approx((10, 10))
    assert as_dict(couriers.prep_time_by_order_size(t.pizza_lines, t.pizza_deliveries), "items",
                   "avg_minutes") == {1: 12.0, 2: 18.0, 3: 29.0}


def test_trips(t):
    got = {r.customer_id: (r.avg_duration_min, r.avg_distance_km) for r in
           couriers.customer_delivery_averages(t.pizza_lines, t.pizza_deliveries).collect()}
    assert got == {101: (29.5, 20.0), 102: (17.5, 18.4), 103: (40.0, 23.4), 104: (12.5, 10.0),
                   105: (25.0, 25.0)}
    assert tuple(couriers.delivery_time_range(t.pizza_lines, t.pizza_deliveries).first()) == (
        10, 40, 30)


def test_speed_rounds_half_away_from_zero(t):
    got = as_dict(couriers.delivery_speed(t.pizza_deliveries), "order_id", "km_per_min")
    assert got == {1: 0.63, 2: 0.74, 3: 0.67, 10: 1.0, 4: 0.59, 7: 1.0, 8: 1.56, 5: 0.67}


def test_success_and_scorecard(t):
    assert as_dict(couriers.runner_success_rate(t.pizza_deliveries), "runner_id",
                   "success_pct") == {1: 100.0, 2: 75.0, 3: 50.0}
    card = {r.runner_id: r for r in
            couriers.runner_scorecard(t.couriers, t.pizza_deliveries, t.runner_ratings).collect()}
    assert (card[4].assigned, card[4].delivered, card[4].success_pct) == (0, 0, None)
    assert card[3].avg_rating == 4.0 and card[2].success_pct == 75.0


def test_rating_by_wait_band(t):
    got = {r.wait_band: (r.orders, r.rated_orders, r.avg_rating) for r in
           couriers.rating_by_wait_band(t.pizza_lines, t.pizza_deliveries, t.runner_ratings)
           .collect()}
    assert got == {"0-15": (4, 4, 4.0), "15-30": (4, 4, 4.25)}


def test_courier_hourly_load(t):
    got = {(r.runner_id, r.day.day, r.hour): (r.dispatches, r.delivered) for r in
           couriers.courier_hourly_load(t.pizza_lines, t.pizza_deliveries).collect()}
    assert got[(2, 8, 21)] == (1, 1) and got[(3, 8, 21)] == (2, 1)
    assert sum(d for d, _ in got.values()) == 10 and sum(n for _, n in got.values()) == 8


def test_customer_order_frequency(t):
    got = {r.customer_id: (r.orders, r.items, r.mean_days_between)
           for r in orders.customer_order_frequency(t.pizza_lines).collect()}
    assert got == {101: (3, 3, 3.5), 102: (2, 3, 7.0), 103: (2, 4, 6.0), 104: (2, 3, 3.0),
                   105: (1, 1, None)}


def test_cancellations(t):
    got = as_dict(couriers.cancellations_by_reason(t.pizza_deliveries), "reason", "cancelled")
    assert got == {"restaurant cancellation": 1, "customer cancellation": 1}


# ---------------------------------------------------------------- recipes

def test_recipes(t):
    assert one(recipes.longest_recipe(t.pizza_recipes)) == 8
    rows = recipes.recipe_ingredients(t.pizza_recipes, t.pizza_toppings).collect()
    assert len(rows) == 14 and sum(r.product_id == 1 for r in rows) == 8
    shared = as_dict(recipes.shared_ingredients(t.pizza_recipes, t.pizza_toppings),
                     "ingredient_name", "recipes")
    assert shared["Cheese"] == 2 and shared["Mushrooms"] == 2 and len(shared) == 12
    assert sum(shared.values()) == 14


def test_top_requests(t):
    extra = recipes.top_extra(t.pizza_lines, t.pizza_toppings).collect()
    assert [(r.ingredient_name, r.times) for r in extra] == [("Bacon", 4)]
    excluded = recipes.top_exclusion(t.pizza_lines, t.pizza_toppings).collect()
    assert [(r.ingredient_name, r.times) for r in excluded] == [("Cheese", 4)]


def test_resolved_lines_and_labels(t):
    resolved = recipes.resolved_order_lines(t.pizza_lines, t.pizza_types, t.pizza_toppings).collect()
    assert len(resolved) == 14
    nine = [r for r in resolved if r.order_id == 9][0]
    assert (nine.exclusion_names, nine.extra_names) == ("Cheese", "Bacon, Chicken")
    labels = sorted(r.label for r in recipes.order_line_labels(
        t.pizza_lines, t.pizza_types, t.pizza_toppings).collect() if r.order_id == 10)
    assert labels == ["Meatlovers",
                      "Meatlovers - Exclude BBQ Sauce, Mushrooms - Extra Bacon, Cheese"]


def test_line_quantities_and_lists(t):
    q = recipes.line_ingredient_quantities(t.pizza_lines, t.pizza_recipes, t.pizza_toppings)
    nine = {r.ingredient_name: r.quantity for r in q.collect() if r.order_id == 9}
    assert nine == {"Bacon": 2, "Chicken": 2, "BBQ Sauce": 1, "Beef": 1, "Mushrooms": 1,
                    "Pepperoni": 1, "Salami": 1}
    lists = recipes.line_ingredient_lists(t.pizza_lines, t.pizza_recipes, t.pizza_toppings,
                                          t.pizza_types).collect()
    assert len(lists) == 14
    assert [r.description for r in lists if r.order_id == 9] == [
        "Meatlovers: 2xBacon, BBQ Sauce, Beef, 2xChicken, Mushrooms, Pepperoni, Salami"]


def test_ingredient_usage(t):
    usage = recipes.ingredient_usage(t.pizza_lines, t.pizza_deliveries, t.pizza_recipes,
                                     t.pizza_toppings).collect()
    got = {r.ingredient_name: r.quantity for r in usage}
    assert got == {"Bacon": 12, "Mushrooms": 11, "Cheese": 10, "Beef": 9, "Chicken": 9,
                   "Pepperoni": 9, "Salami": 9, "BBQ Sauce": 8, "Onions": 3, "Peppers": 3,
                   "Tomatoes": 3, "Tomato Sauce": 3}
    assert [r.quantity for r in usage] == sorted((r.quantity for r in usage), reverse=True)


# ---------------------------------------------------------------- pricing


# ---------------------------------------------------------------- counts by period

def test_menu_sales_by_month(t):
    january, february = dt.date(2021, 1, 1), dt.date(2021, 2, 1)
    rows = restaurant.menu_sales_by_month(t.diner_sales, t.diner_menu).collect()
    assert {tuple(r) for r in rows} == {(january, 1, "sushi", 3, 30, 2), (january, 2, "curry", 4, 60, 2),
                                        (january, 3, "ramen", 7, 84, 3), (february, 3, "ramen", 1, 12, 1)}


def test_weekday_hours(t):
    rows = orders.weekday_hour_volume(t.pizza_lines).collect()
    assert {tuple(r) for r in rows} == {("wednesday", 18, 1, 1), ("wednesday", 19, 1, 1), ("wednesday", 21, 3, 3), ("thursday", 23, 3, 2),
                                        ("friday", 11, 1, 1), ("saturday", 13, 3, 1), ("saturday", 18, 2, 1)}


def test_daily_figures(t):
    days = {r.day.day: tuple(r)[1:] for r in orders.daily_order_kpis(t.pizza_lines, t.pizza_deliveries).collect()}
    assert days == {1: (2, 2, 2, 0, 24), 2: (1, 2, 1, 0, 22), 4: (1, 3, 1, 0, 34), 8: (3, 3, 2, 1, 22),
                    9: (1, 1, 1, 0, 12), 10: (1, 1, 0, 1, 0), 11: (1, 2, 1, 0, 24)}


def test_weekly_ingredients(t):
    rows = recipes.weekly_ingredient_demand(t.pizza_lines, t.pizza_deliveries, t.pizza_recipes, t.pizza_toppings).collect()
    used = {(r.year, r.week_no, r.ingredient_name): r.quantity for r in rows}
    assert len(used) == 24
    for name, first, second in (("Bacon", 5, 7), ("Cheese", 4, 6), ("Mushrooms", 7, 4), ("Tomatoes", 2, 1)):
        assert (used[2020, 1, name], used[2020, 2, name]) == (first, second)


# ---------------------------------------------------------------- table jobs

def test_clean_deliveries(spark, folder):
    rows = {r.order_id: tuple(r)[1:] for r in tables.clean_deliveries_job(spark, folder).collect()}
    assert len(rows) == 10
    assert rows[3] == (1, dt.datetime(2020, 1, 3, 0, 12, 37), decimal.Decimal("13.4"), 20, None, True)
    assert rows[6] == (3, None, None, None, "Restaurant Cancellation", False)
    assert rows[8] == (2, dt.datetime(2020, 1, 10, 0, 15, 2), decimal.Decimal("23.4"), 15, None, True)


def test_recipe_slots_keep_blanks(spark):
    rows = tables.unpivot_recipe_slots(frame(spark, "pizza_recipes", [(1, "4, ,6,"), (2, "7")])).collect()
    assert sorted(tuple(r) for r in rows) == [(1, 1, "4"), (1, 2, ""), (1, 3, "6"), (1, 4, ""), (2, 1, "7")]


def test_ratings_and_report(spark, folder):
    ratings = tables.build_delivery_ratings_job(spark, folder).collect()
    assert len(ratings) == 10
    assert {r.order_id for r in ratings if r.rating is None} == {6, 9}
    report = {r.order_id: r for r in tables.build_delivery_report_job(spark, folder).collect()}
    assert sorted(report) == [1, 2, 3, 4, 5, 7, 8, 10]
    four = report[4]
    assert (four.customer_id, four.runner_id, four.rating, four.pickup_minutes,
            four.duration_min, float(four.distance_km), four.km_per_min, four.items) == (
        103, 2, 3, 29, 40, 23.4, 0.59, 3)


def test_add_product(spark, folder):
    rows = tables.add_product_job(spark, folder).collect()
    assert len(rows) == 26 and sum(r.product_id == 13 for r in rows) == 12


def test_estimates_are_exact_on_small_data(t):
    assert one(sketches.approx_orders_placed(t.pizza_lines)) == 10
    quantiles = {r.runner_id: (r.orders, r.p50, r.p90) for r in
                 sketches.approx_pickup_minutes_quantiles(t.pizza_lines, t.pizza_deliveries)
                 .collect()}
    assert quantiles[1] == (4, 10, 21)
