"""Streaming jobs over a landing folder, and the changelog they upsert through."""

import datetime as dt
import json
import sys

import pandas as pd
import pytest
from pyspark.sql import functions as F

from seed import DINER_MENU, DINER_SALES, ROWS, frame
from tavola.plans.restaurant import queries as restaurant
from tavola.streaming import jobs as S


def test_replayed_changelog_batch_changes_nothing(spark, tmp_path):
    log = str(tmp_path / "log")
    rows = [("a", 1, 0), ("b", 2, 0), ("a", 5, 1), ("a", 5, 1)]  # batch 1 written twice
    spark.createDataFrame(rows, "k string, v long, _batch long").write.parquet(log)
    current = {r.k: r.v for r in S.read_changelog(spark, log, ["k"]).collect()}
    assert current == {"a": 5, "b": 2}


def test_loyalty_stream_survives_a_restart(spark, tmp_path):
    landing, root = str(tmp_path / "landing"), str(tmp_path / "out")
    sales = frame(spark, "diner_sales", DINER_SALES)
    menu = frame(spark, "diner_menu", DINER_MENU)
    first, second = sales.filter(F.col("order_date") < dt.date(2021, 1, 8)), sales.filter(
        F.col("order_date") >= dt.date(2021, 1, 8))
    for part in (first, second):
        part.coalesce(1).write.mode("append").parquet(f"{landing}/diner_sales")
        S.run(S.loyalty_points(spark, landing, menu, f"{root}/log", f"{root}/checkpoint"))
    # A third start with nothing new must not change the result.
    S.run(S.loyalty_points(spark, landing, menu, f"{root}/log", f"{root}/checkpoint"))
    streamed = {r.customer_id: r.points for r in S.read_loyalty_points(spark, f"{root}/log").collect()}
    batch = {r.customer_id: r.points for r in restaurant.loyalty_points(sales, menu).collect()}
    assert streamed == batch == {"A": 860, "B": 940, "C": 360}


def land(spark, landing, table, rows):
    frame(spark, table, rows).coalesce(1).write.mode("append").parquet(f"{landing}/{table}")


def in_two_starts(spark, landing, tables, start):
    """Land every other row of each table, drain them, land the rest, and start again."""
    for part in (0, 1):
        for table in tables:
            land(spark, landing, table, ROWS[table][part::2])
        S.run(start())


def test_ingested_lines_have_parsed_ids_and_keep_repeats(spark, tmp_path):
    landing, table = str(tmp_path / "landing"), str(tmp_path / "lines")
    in_two_starts(spark, landing, ["pizza_lines"], lambda: S.ingest_order_lines(spark, landing, table, f"{table}-progress"))
    rows = S.read_ingested_lines(spark, table).collect()
    assert sorted(r.order_id for r in rows) == [1, 2, 3, 3, 4, 4, 4, 5, 6, 7, 8, 9, 10, 10]
    assert sorted((r.exclusion_ids, r.extra_ids) for r in rows if r.order_id == 10) == [([], []), ([2, 6], [1, 4])]


def test_courier_success_stream(spark, tmp_path):
    landing, log = str(tmp_path / "landing"), str(tmp_path / "log")
    in_two_starts(spark, landing, ["pizza_deliveries"], lambda: S.runner_success(spark, landing, log, f"{log}-progress"))
    counts = {r.runner_id: (r.assigned, r.delivered, float(r.success_pct)) for r in S.read_runner_success(spark, log).collect()}
    assert counts == {1: (4, 4, 100.0), 2: (4, 3, 75.0), 3: (2, 1, 50.0)}


def test_ingredient_stream_joins_lines_and_dispatches_across_starts(spark, tmp_path):
    landing, log = str(tmp_path / "landing"), str(tmp_path / "log")
    recipes, toppings = frame(spark, "pizza_recipes"), frame(spark, "pizza_toppings")
    in_two_starts(spark, landing, ["pizza_lines", "pizza_deliveries"],
                  lambda: S.ingredient_usage(spark, landing, recipes, toppings, log, f"{log}-progress"))
    used = {r.ingredient_id: r.quantity for r in S.read_ingredient_usage(spark, log).collect()}
    assert used == {1: 12, 2: 8, 3: 9, 4: 10, 5: 9, 6: 11, 7: 3, 8: 9, 9: 3, 10: 9, 11: 3, 12: 3}


def test_delivery_report_stream(spark, tmp_path):
    landing, log = str(tmp_path / "landing"), str(tmp_path / "log")
    in_two_starts(spark, landing, ["pizza_lines", "pizza_deliveries", "runner_ratings"],
                  lambda: S.delivery_report(spark, landing, log, f"{log}-progress"))
    report = {r.order_id: (r.customer_id, r.runner_id, r["items"], r.pickup_minutes, r.rating)
              for r in S.read_delivery_report(spark, log).collect()}
    assert report == {1: (101, 1, 1, 10, 3), 2: (101, 1, 1, 10, 4), 3: (102, 1, 2, 21, 5), 4: (103, 2, 3, 29, 3),
                      5: (104, 3, 1, 10, 4), 7: (105, 2, 1, 10, 5), 8: (102, 2, 1, 20, 4), 10: (104, 1, 2, 15, 5)}


def test_hourly_streams_ignore_clock_changes(spark, tmp_path):
    """Clocks in New York skip 02:00 to 03:00 on that day; the orders' wall-clock hours must stay."""
    landing, log, closed = (str(tmp_path / name) for name in ("landing", "log", "closed"))
    starts = [["01:10", "01:50", "04:05"],  # the watermark passes 02:00, which closes the hour from 01:00
              ["01:55", "02:30", "07:01"]]  # 01:55 is too late; the hours from 02:00 and 04:00 close
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        for times in starts:
            placed = [dt.datetime.fromisoformat(f"2024-03-10 {time}") for time in times]
            land(spark, landing, "pizza_lines", [(1, 1, 1, "", "", time, time) for time in placed])
            S.run(S.volume_per_hour(spark, landing, log, f"{log}-progress"))
            S.run(S.late_lines_dropped(spark, landing, closed, f"{closed}-progress"))
        volume = {r.hour_start.hour: r["items"] for r in S.read_volume_per_hour(spark, log).collect()}
        on_time = {r.hour_start.hour: r["items"] for r in spark.read.parquet(closed).collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert volume == {1: 3, 2: 1, 4: 1, 7: 1}
    assert on_time == {1: 2, 2: 1, 4: 1}


# Orders made up for the test, in two parts by arrival: (order, order time, received), (order, pickup time, received) and (order, stars, rated).
EARLY = {
    "pizza_lines": [(1, "01-01 10:00:00", "01-01 10:00:00"), (1, "01-01 10:00:00", "01-01 10:00:00"),
                    (3, "01-01 13:00:00", "01-01 13:00:00"),  # cancelled
                    (4, None, "01-01 14:00:00"),  # no order time until 8 days later
                    (5, "01-01 15:00:00", "01-01 15:00:00"),  # dispatched 8 days later
                    (6, "01-02 09:00:00", "01-02 09:00:00"),  # rated 31 days later
                    (7, "01-03 00:10:00", "01-03 00:10:00")],
    "dispatch_feed": [(1, "2024-01-01 10:20:30", "01-01 10:20:30"), (2, "2024-01-01 12:10:00", "01-01 12:10:00"),
                      (3, "null", "01-01 13:10:00"), (4, "2024-01-01 14:10:00", "01-01 14:10:00"),
                      (6, "2024-01-02 09:05:59", "01-02 09:05:59"), (7, " 2024-01-03 00:20:00 ", "01-03 00:20:00")],
    "rating_feed": [(1, 4, "01-01 11:00:00"), (1, 4, "01-01 11:00:00"), (2, 9, "01-01 13:00:00")],
}
LATE = {
    "pizza_lines": [(2, "01-01 12:00:00", "01-03 12:00:00"),  # after its dispatch
                    (7, "01-02 23:50:00", "01-03 12:00:00"),  # moves its order to the day before
                    (4, "01-01 14:00:00", "01-09 15:00:00")],
    "dispatch_feed": [(5, "2024-01-09 16:00:00", "01-09 16:00:00")],
    "rating_feed": [(6, 5, "02-02 10:00:00")],
}


def land_feeds(spark, landing, part):
    time = lambda text: text and dt.datetime.fromisoformat(f"2024-{text}")
    land(spark, landing, "pizza_lines", [(order, 1, 1, "", "", time(placed), time(at)) for order, placed, at in part["pizza_lines"]])
    land(spark, landing, "dispatch_feed", [(order, 1, pickup, time(at)) for order, pickup, at in part["dispatch_feed"]])
    land(spark, landing, "rating_feed", [(order, stars, time(at)) for order, stars, at in part["rating_feed"]])


def test_service_levels_do_not_depend_on_batches_or_compaction(spark, tmp_path):
    expected = {dt.date(2024, 1, 1): (2, 15.0, 1, 4.0, 39.0), dt.date(2024, 1, 2): (2, 17.5, 0, None, None)}
    for name, parts in (("once", [{table: EARLY[table] + LATE[table] for table in EARLY}]), ("twice", [EARLY, LATE])):
        landing, log = str(tmp_path / name / "landing"), str(tmp_path / name / "log")
        progress = f"{log}-progress"
        for number, part in enumerate(parts):
            land_feeds(spark, landing, part)
            S.run(S.service_levels(spark, landing, log, progress, buckets=3))
            S.compact_log(spark, log, ["day"], S.batch_totals, f"{log}-{number}")
            log = f"{log}-{number}"
        assert {r.day: tuple(r)[1:] for r in S.read_service_levels(spark, log).collect()} == expected


def test_service_levels_forget_orders_that_nothing_can_change():
    class State:
        getOption = ([1, 2], [S.LINE, S.LINE], [0, 30 * S.DAY], [0, 30 * S.DAY])

        def getCurrentWatermarkMs(self):
            return 40 * S.DAY // 1000

        def update(self, value):
            self.kept = value

    state = State()
    assert sum(map(len, S._order_changes((0,), iter([]), state))) == 0
    assert state.kept == ([2], [S.LINE], [30 * S.DAY], [30 * S.DAY])


def test_service_levels_make_no_python_call_for_each_order():
    class State:
        getOption = None

        def getCurrentWatermarkMs(self):
            return 0

        def update(self, value):
            pass

    def calls(orders):
        """Calls within the module while so many orders, made up for the test, each bring a line and a dispatch."""
        made = []
        events = pd.DataFrame([(order, kind, S.DAY, S.DAY) for order in range(orders) for kind in (S.LINE, S.DISPATCH)],
                              columns=["order_id", "kind", "at", "value"])
        sys.setprofile(lambda frame, event, _: made.append(event) if event == "call" and frame.f_code.co_filename == S.__file__ else None)
        try:
            changes = list(S._order_changes((0,), iter([events]), State()))
        finally:
            sys.setprofile(None)
        assert sum(map(len, changes)) == orders
        return len(made)

    assert calls(10) == calls(1000)


def test_compacted_changelog_has_the_same_values(spark, tmp_path):
    log, short = str(tmp_path / "log"), str(tmp_path / "short")
    rows = [("a", 1, 0), ("b", 2, 0), ("a", 4, 1), ("a", 5, 2)]
    spark.createDataFrame(rows, "k string, v long, _batch long").write.parquet(log)
    S.compact_log(spark, log, ["k"], S.latest_values, short)
    assert spark.read.parquet(short).count() == 3
    assert {r.k: r.v for r in S.read_changelog(spark, short, ["k"]).collect()} == {"a": 5, "b": 2}


def state_partitions(query):
    return {operator["numShufflePartitions"] for progress in query.recentProgress for operator in json.loads(progress.json)["stateOperators"]}


STATEFUL = {
    "ingredient_usage": (["pizza_lines", "pizza_deliveries"], ["pizza_recipes", "pizza_toppings"]),
    "volume_per_hour": (["pizza_lines"], []),
    "delivery_report": (["pizza_lines", "pizza_deliveries", "runner_ratings"], []),
    "runner_success": (["pizza_deliveries"], []),
    "loyalty_points": (["diner_sales"], ["diner_menu"]),
    "late_lines_dropped": (["pizza_lines"], []),
    "service_levels": (["pizza_lines", "dispatch_feed", "rating_feed"], []),
}


@pytest.mark.parametrize("name", STATEFUL)
def test_state_partitions_do_not_follow_shuffle_partitions(spark, tmp_path, name):
    landing, log = str(tmp_path / "landing"), str(tmp_path / "log")
    streamed, fixed = STATEFUL[name]
    for table in streamed:
        land(spark, landing, table, ROWS.get(table, []))
    configured = spark.conf.get(S.SHUFFLE_PARTITIONS)
    spark.conf.set(S.SHUFFLE_PARTITIONS, "40")
    try:
        query = S.run(getattr(S, name)(spark, landing, *[frame(spark, table) for table in fixed], log, f"{log}-progress"))
        assert state_partitions(query) == {spark.sparkContext.defaultParallelism}
        assert spark.conf.get(S.SHUFFLE_PARTITIONS) == "40"
    finally:
        spark.conf.set(S.SHUFFLE_PARTITIONS, configured)
