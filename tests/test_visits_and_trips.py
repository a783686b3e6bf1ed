"""Shifts, overlaps, waiting orders, customer activity and follow-up visits on a few hand-worked rows.

All rows are made up for the tests.
"""

import datetime as dt

import pytest

from compare import data_dir
from seed import frame
from tavola.plans.delivery import demand, trips
from tavola.plans.restaurant import visits
from tavola.plans.tables import refresh
from tavola.sources import Source

T = dt.datetime.fromisoformat


def dispatched(spark, rows):
    return frame(spark, "pizza_deliveries", [(order, runner, pickup, km, duration, None) for order, runner, pickup, duration, km in rows])


def ordered(spark, rows):
    """Lines of (order, customer, time, extras)."""
    return frame(spark, "pizza_lines", [(order, customer, 1, "", extras, T(time) if time else None, T("2024-01-01")) for order, customer, time, extras in rows])


def found(df):
    return sorted(tuple(row) for row in df.collect())


def test_shifts_split_at_four_hours(spark):
    rows = [(1, 7, "2024-05-01 20:00:00", "30", "1.5km"), (2, 7, "2024-05-01 23:59:59", "x", "0.85"), (3, 7, "2024-05-02 03:59:59", "600 min", None),
            (4, 7, "2024-05-02 04:00:00", "5", "null"), (5, None, "2024-05-01 20:00:00", "5", "1"), (6, 7, "null", "5", "9")]
    assert found(trips.courier_shifts(dispatched(spark, rows))) == [
        (7, T("2024-05-01 20:00:00"), T("2024-05-01 23:59:59"), 2, 2.35, 0.71), (7, T("2024-05-02 03:59:59"), T("2024-05-02 13:59:59"), 2, 0.0, 0.0)]


def test_overlaps_of_one_courier(spark):
    rows = [(1, 7, "2024-05-01 23:50:00", "30", "1"), (9, 7, "2024-05-01 23:50:00", "30", "1"), (3, 7, "2024-05-02 00:20:00", "10", "1"),
            (2, 7, "2024-05-02 00:19:00", "2147483647", "1"), (5, 8, "2024-05-01 23:50:00", "30", "1"), (6, 7, "2024-05-02 00:00:00", "0", "1")]
    assert found(trips.overlapping_trips(dispatched(spark, rows))) == [(1, 2, 7, 60), (1, 9, 7, 1800), (2, 3, 7, 600), (2, 9, 7, 60)]


def test_open_orders_past_midnight(spark):
    lines = ordered(spark, [(1, 1, "2024-05-01 23:00:00", ""), (1, 1, None, ""), (2, 1, "2024-05-01 23:30:00", ""), (3, 1, "2024-05-03 10:00:00", ""),
                            (4, 1, "2024-05-03 10:10:00", ""), (5, 1, "2024-05-03 09:00:00", "")])
    rows = [(1, 7, "2024-05-02 00:00:00", "1", "1"), (2, 7, "2024-05-03 00:00:01", "1", "1"), (3, 7, "2024-05-03 10:10:00", "1", "1"),
            (4, 7, "2024-05-03 10:20:00", "1", "1"), (5, 7, "2024-05-03 08:00:00", "1", "1")]
    assert found(trips.peak_open_orders(lines, dispatched(spark, rows))) == [
        (dt.date(2024, 5, 1), 2, T("2024-05-01 23:30:00")), (dt.date(2024, 5, 2), 1, T("2024-05-02 00:00:00")), (dt.date(2024, 5, 3), 1, T("2024-05-03 00:00:00"))]


def test_customers_lapse_after_thirty_days(spark):
    start = dt.date(2024, 1, 1)
    day = lambda number: (start + dt.timedelta(number)).isoformat() + " 12:00:00"
    lines = ordered(spark, [(1, 1, day(0), ""), (2, 1, day(0), ""), (3, 1, day(30), ""), (4, 2, day(5), ""), (5, 2, day(36), ""), (6, 3, day(40), "")])
    rows = {(row.day - start).days: tuple(row)[1:] for row in demand.daily_customer_base(lines).collect()}
    assert len(rows) == 41
    assert {number: rows[number] for number in (0, 5, 30, 34, 35, 36, 40)} == {
        0: (1, 1, 0, 0), 5: (2, 1, 0, 0), 30: (2, 0, 0, 0), 34: (2, 0, 0, 0), 35: (1, 0, 0, 1), 36: (2, 0, 1, 0), 40: (3, 1, 0, 0)}


def test_one_unusual_day(spark):
    start, rows = dt.date(2024, 1, 1), []
    for number in range(70):
        rows += [(number, 1, (start + dt.timedelta(number)).isoformat() + " 12:00:00", "")] * (40 if number == 35 else 0 if number == 36 else 10 + number % 3)
    days = {(row.day - start).days: row for row in demand.unusual_demand_days(ordered(spark, rows)).collect()}
    assert len(days) == 70 and [number for number in sorted(days) if days[number].unusual] == [35, 36]
    assert (days[35].items, days[35].expected, days[36].items, days[0].expected) == (40, 11.0, 0, 11.0)
    assert days[35].score == pytest.approx(29 / 1.4826)


def test_extras_in_sets_of_three(spark):
    texts = ["1,2,3"] * 3 + ["3, 2", "1", "1,1", "2,9,x", "4,1"]
    toppings = frame(spark, "pizza_toppings", [(number, f"t{number}") for number in (1, 2, 3, 4)])
    lines = ordered(spark, [(number, 1, None, text) for number, text in enumerate(texts + ["", None, "9"])])
    assert found(demand.extras_combinations(lines, toppings, least_share="0.25")) == [
        ("1,2", "t1, t2", 2, 3), ("1,2,3", "t1, t2, t3", 3, 3), ("1,3", "t1, t3", 2, 3), ("2,3", "t2, t3", 2, 4)]
    assert demand.extras_combinations(lines.limit(0), toppings).count() == 0


@pytest.mark.parametrize("scale", ["odd", "sf0.001", "sf0.01"])
def test_reorder_chances_beat_last_months_share(spark, scale):
    lines = Source(spark, data_dir(scale)).pizza_lines
    start = demand.REORDER_START
    rows = {row.customer_id: row for row in demand.predict_reorders(lines).collect()}
    recent = {row.customer_id for row in lines.where(f"order_time >= '{start - dt.timedelta(30)}' and order_time < '{start}'").select("customer_id").distinct().collect()}
    share = len(recent) / len(rows)
    error = lambda chance: sum((chance(row) - row.ordered) ** 2 for row in rows.values())
    assert error(lambda row: row.probability) < error(lambda row: share)
    earlier = demand.predict_reorders(lines.where(f"order_time < '{start}'")).collect()
    assert {row.customer_id: row.probability for row in earlier} == {number: row.probability for number, row in rows.items()}


SALES = [("A", 1, 1), ("A", 1, 1), ("A", 1, 2), ("A", 3, 2), ("A", 9, 1), ("B", 1, 1), ("B", 3, 1), ("C", 4, 2), ("C", 5, 44), ("GUEST", 1, 1), ("GUEST", 30, 1), ("A", None, 1)]


def sold(spark):
    return frame(spark, "diner_sales", [(who, dt.date(2024, 1, day) if day else None, dish) for who, day, dish in SALES])


def test_time_until_the_next_visit(spark):
    rows = found(visits.return_visit_curve(sold(spark)))
    # waits: A 2, 6, then 0 without a return; B 2, then 6 without; C 1, then 4 without
    assert [row[:3] for row in rows] == [(1, 6, 1), (2, 5, 2), (6, 2, 1)]
    assert [row[3] for row in rows] == pytest.approx([1 / 6, 1 / 2, 3 / 4])


def test_dishes_of_the_next_visit(spark):
    menu = frame(spark, "diner_menu", [(1, "a", 1), (2, "b", 1)])
    rows = found(visits.next_visit_dishes(sold(spark), menu))
    # steps: {1, 2} then {2}; {2} then {1}; {1} then {1}
    assert [row[:6] for row in rows] == [(1, 1, "a", "a", 1, 2), (1, 2, "a", "b", 1, 2), (2, 1, "b", "a", 1, 2), (2, 2, "b", "b", 1, 2)]
    assert [row[6] for row in rows] == pytest.approx([0.75, 1.5, 0.75, 1.5])


def test_refresh_rewrites_only_changed_days(spark, tmp_path):
    early, late = T("2024-05-01 00:00:00"), T("2024-06-01 00:00:00")
    line = lambda order, time, at: (order, 1, 1, "", "", T(time), at)
    lines = frame(spark, "pizza_lines", [line(1, "2024-05-01 10:00:00", early), line(2, "2024-05-02 10:00:00", early), line(3, "2024-05-03 10:00:00", early),
                                         line(2, "2024-05-01 23:00:00", late), line(4, "2024-05-04 10:00:00", late)])
    feed = frame(spark, "dispatch_feed", [(order, 7, "2024-05-05 00:00:00", early) for order in (1, 2, 3, 4)])
    ratings = frame(spark, "rating_feed", [(3, 9, late), (1, 5, early)])
    report = refresh.DailyReport(spark, str(tmp_path))
    assert report.read().count() == 0
    first = refresh.reported_orders(lines.where("received_at < '2024-05-15'"), feed, ratings)
    report.write_days(first.select("day").distinct(), first)
    arrived = lines.where("received_at > '2024-05-15'").select("order_id").union(ratings.select("order_id"))
    assert refresh.refresh(report, lines, feed, ratings, arrived) == 3  # order 2 moves to day 1 and leaves day 2 empty; order 4 is new; an invalid rating changes nothing
    state = found(report.read().select("order_id", "day", "rating", "version"))
    assert state == [(1, dt.date(2024, 5, 1), 5, 2), (2, dt.date(2024, 5, 1), None, 2), (3, dt.date(2024, 5, 3), None, 1), (4, dt.date(2024, 5, 4), None, 2)]
    assert refresh.refresh(report, lines, feed, ratings, arrived) == 0
    assert report.latest_days().agg({"version": "max"}).first()[0] == 2
