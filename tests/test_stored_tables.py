"""Stored tables keep their place between runs, and hours don't depend on the session's time zone."""

import pytest
from pyspark.sql import functions as F

from tavola.functions import as_instant, as_wall_time, hour_start
from tavola.plans.delivery import orders, recipes
from tavola.plans.tables import jobs
from tavola.session import shared_root
from tavola.sources import Source, TableStore

from compare import data_dir

FOLDER = data_dir("sf0.001")


def test_second_run_replaces_ratings(spark, tmp_path):
    root = str(tmp_path)
    first = jobs.build_delivery_ratings_job(spark, FOLDER, root).count()
    assert jobs.build_delivery_ratings_job(spark, FOLDER, root).count() == first
    store = jobs.table_store(spark, FOLDER, jobs.DELIVERY_DB, root)
    assert store.read("ratings").count() == first
    raw = Source(spark, FOLDER).runner_ratings
    wrong = raw.where("rating is not null and rating not between 1 and 5")
    kept = store.read("ratings_quarantine").where("rating is not null")
    assert kept.exceptAll(wrong).count() == 0 and wrong.exceptAll(kept).count() == 0


def test_second_merge_changes_nothing(spark, tmp_path):
    first = jobs.upsert_members_job(spark, FOLDER, str(tmp_path)).collect()
    assert sorted(map(str, jobs.upsert_members_job(spark, FOLDER, str(tmp_path)).collect())) == sorted(map(str, first))


def test_stages_are_read_by_name(spark, tmp_path):
    jobs.stage_ingredient_tables_job(spark, FOLDER, str(tmp_path))
    store, t = jobs.table_store(spark, FOLDER, jobs.DELIVERY_DB, str(tmp_path)), Source(spark, FOLDER)
    expected = recipes.resolved_order_lines(t.pizza_lines, t.pizza_types, t.pizza_toppings)
    stored = store.read("resolved_lines").select(expected.columns)
    assert stored.exceptAll(expected).count() == 0 and stored.count() == t.pizza_lines.count()
    assert store.read("recipe_ingredients").count() == recipes.recipe_ingredients(t.pizza_recipes, t.pizza_toppings).count()


def test_a_later_session_reads_rebuilt_tables_by_name(spark, tmp_path):
    first = sorted(map(str, jobs.rebuild_delivery_tables_job(spark, FOLDER, str(tmp_path)).collect()))
    assert sorted(map(str, jobs.rebuild_delivery_tables_job(spark, FOLDER, str(tmp_path)).collect())) == first
    store = jobs.table_store(spark, FOLDER, jobs.DELIVERY_DB, str(tmp_path))
    held = {name: store.read(name).count() for name in jobs.REBUILT_TABLES}
    for name in jobs.REBUILT_TABLES:  # as in a session whose catalog is empty
        spark.sql(f"DROP TABLE {store.qualified(name)}")
    later = jobs.table_store(spark, FOLDER, jobs.DELIVERY_DB, str(tmp_path))
    assert {name: later.read(name).count() for name in jobs.REBUILT_TABLES} == held


def test_demand_forecast_beats_the_day_four_weeks_before(spark):
    t = Source(spark, FOLDER)
    forecast = orders.forecast_pizza_demand(t.pizza_lines, t.pizza_types)
    daily = t.pizza_lines.groupBy("pizza_id", F.date_add(F.to_date("order_time"), 28).alias("day")).agg(F.count("*").alias("earlier"))
    errors = forecast.join(daily, ["pizza_id", "day"], "left").agg(
        F.sum((F.col("forecast") - F.col("actual")) ** 2), F.sum((F.coalesce("earlier", F.lit(0)) - F.col("actual")) ** 2)).first()
    assert errors[0] < errors[1]
    earlier = t.pizza_lines.where("order_time < timestamp_ntz'2025-12-04 00:00:00'")
    alone = orders.forecast_pizza_demand(earlier, t.pizza_types).select("pizza_id", "day", "forecast")
    assert alone.exceptAll(forecast.select(alone.columns)).count() == 0


def test_loaded_tables_equal_the_raw_ones(spark, tmp_path):
    jobs.load_diner_tables_job(spark, FOLDER, str(tmp_path))
    jobs.load_delivery_tables_job(spark, FOLDER, str(tmp_path))
    for database, names in ((jobs.RESTAURANT_DB, jobs.RESTAURANT_TABLES), (jobs.DELIVERY_DB, jobs.DELIVERY_TABLES)):
        store = jobs.table_store(spark, FOLDER, database, str(tmp_path))
        for name in names:
            stored, raw = store.read(name), jobs.read_table(spark, FOLDER, name)
            assert stored.exceptAll(raw).count() == 0 and raw.exceptAll(stored).count() == 0


def test_names_are_joined_without_broadcast(spark):
    t = Source(spark, FOLDER)
    args = (t.pizza_lines, t.pizza_types, t.pizza_toppings)
    expected = sorted(map(str, recipes.order_line_labels(*args).collect()))
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        assert sorted(map(str, recipes.order_line_labels(*args).collect())) == expected
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)


def test_hours_ignore_the_session_time_zone(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")  # clocks skip 02:00-03:00 on 2024-03-10
    try:
        times = spark.sql("select timestamp_ntz'2024-03-10 02:30:15.25' t union all select timestamp_ntz'1969-07-20 20:17:40'")
        got = times.select(F.col("t").cast("string"), hour_start(F.col("t")).cast("string"), as_wall_time(as_instant(F.col("t"))).cast("string"))
        assert {tuple(r) for r in got.collect()} == {("2024-03-10 02:30:15.25", "2024-03-10 02:00:00", "2024-03-10 02:30:15.25"),
                                                     ("1969-07-20 20:17:40", "1969-07-20 20:00:00", "1969-07-20 20:17:40")}
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_a_cluster_needs_a_shared_folder():
    class Context:
        master = "spark://somewhere:7077"

        def getCheckpointDir(self):
            return None

    class Session:
        conf = {}
        sparkContext = Context()

    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        shared_root(Session())


def test_a_known_table_follows_its_latest_version(spark, tmp_path):
    store = TableStore(spark, str(tmp_path), "followed")
    store.create("numbers", spark.range(3))
    old = store.location("numbers")
    store.replace("numbers", spark.range(5))
    store._register("numbers", old)  # as a session sees it that has not heard of the new version
    assert store.read("numbers").count() == 3
    assert TableStore(spark, str(tmp_path), "followed").read("numbers").count() == 5
