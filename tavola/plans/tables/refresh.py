"""The delivery report kept by day, and brought up to date by rewriting only the days that change.

Orders, dispatches and ratings reach the platform late and in any order, so a refresh can touch any day. The
report is stored as versions: each refresh writes the days that changed, whole, under a new version, and
a list of these days. A day is read from its latest version. Nothing is overwritten or deleted, so readers see
whole days at all times, and a refresh that fails half-way leaves the report as it was.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tavola.functions import pickup_time
from tavola.session import checkpointed, run_folder
from tavola.sources import Source

FIRST_REPORT = dt.datetime(2025, 12, 1)
REPORT = "order_id bigint, day date, customer_id bigint, runner_id bigint, items bigint, order_time timestamp_ntz, pickup_time timestamp_ntz, rating int"
COLUMNS = [part.split()[0] for part in REPORT.split(", ")]


def reported_orders(lines: DataFrame, dispatches: DataFrame, ratings: DataFrame) -> DataFrame:
    """One row per delivered order that has an order time, with its courier and its valid rating."""
    orders = lines.groupBy("order_id").agg(F.min("customer_id").alias("customer_id"), F.count("*").alias("items"), F.min("order_time").alias("order_time"))
    trips = dispatches.select("order_id", "runner_id", pickup_time(F.col("pickup_time")).alias("pickup_time")).where("pickup_time is not null")
    scores = ratings.where("rating between 1 and 5").groupBy("order_id").agg(F.min("rating").alias("rating"))
    report = orders.where("order_time is not null").join(trips, "order_id").join(scores, "order_id", "left")
    return report.withColumn("day", F.to_date("order_time")).select(COLUMNS)


class DailyReport:
    """A stored report in ``folder``: ``days`` lists the days of each version, ``rows`` holds their rows."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.days_path, self.rows_path = spark, f"{folder}/days", f"{folder}/rows"
        spark.createDataFrame([], "day date, version int").write.mode("ignore").parquet(self.days_path)

    def latest_days(self) -> DataFrame:
        """The latest version of every day, days without rows included."""
        return self.spark.read.parquet(self.days_path).groupBy("day").agg(F.max("version").alias("version"))

    def read(self) -> DataFrame:
        """The report as it stands, with the version that wrote each row."""
        latest = self.latest_days()
        if latest.isEmpty():
            return self.spark.createDataFrame([], f"{REPORT}, version int")
        stored = self.spark.read.schema(f"{REPORT}, version int").parquet(self.rows_path)
        return stored.join(latest, ["day", "version"]).select(*COLUMNS, "version")

    def write_days(self, days: DataFrame, rows: DataFrame) -> int:
        """Replace ``days`` by ``rows`` under a new version, and return its number. The days are listed last, which makes
        the version count."""
        version = 1 + (self.latest_days().agg(F.max("version")).first()[0] or 0)
        rows.withColumn("version", F.lit(version)).repartition("day").write.mode("append").partitionBy("version", "day").parquet(self.rows_path)
        days.select("day", F.lit(version).alias("version")).coalesce(1).write.mode("append").parquet(self.days_path)
        return version


def refresh(report: DailyReport, lines: DataFrame, dispatches: DataFrame, ratings: DataFrame, arrived: DataFrame) -> int:
    """Bring the stored report up to date for the orders in ``arrived(order_id)``; returns the number of days rewritten.

    The tables hold all that has been received. Only the orders named are worked out anew and compared with
    their stored rows; a day is rewritten if one of its orders came, went or changed. The rest of such a day
    is taken from the store.
    """
    touched = checkpointed(arrived.distinct())
    only = lambda table: table.join(touched, "order_id", "left_semi")
    fresh, stored = checkpointed(reported_orders(only(lines), only(dispatches), only(ratings))), report.read().select(COLUMNS)
    changed = checkpointed(fresh.exceptAll(only(stored)).select("day").union(only(stored).exceptAll(fresh).select("day")).distinct())
    count = changed.count()
    if count:
        kept = stored.join(changed, "day", "left_semi").join(touched, "order_id", "left_anti")
        report.write_days(changed, kept.union(fresh.join(changed, "day", "left_semi").select(COLUMNS)))
    return count


def refresh_delivery_report_job(spark: SparkSession, source: str, root: str | None = None) -> DataFrame:
    """Store the report of what had been received before ``FIRST_REPORT``, then refresh it with all later arrivals; ``refreshed``
    marks the days that changed."""
    t = Source(spark, source)
    feeds = [(t.pizza_lines, "received_at"), (t.dispatch_feed, "received_at"), (t.rating_feed, "rated_at")]
    report = DailyReport(spark, run_folder(spark, "delivery-report", root))
    first = checkpointed(reported_orders(*(table.where(F.col(time) < F.lit(FIRST_REPORT).cast("timestamp_ntz")) for table, time in feeds)))
    report.write_days(first.select("day").distinct(), first)
    late = [table.where(F.col(time) >= F.lit(FIRST_REPORT).cast("timestamp_ntz")).select("order_id") for table, time in feeds]
    refresh(report, *(table for table, _ in feeds), arrived=late[0].union(late[1]).union(late[2]))
    return report.read().select(*COLUMNS, (F.col("version") > 1).alias("refreshed"))
