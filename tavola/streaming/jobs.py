"""Structured Streaming versions of the jobs that must stay current as data arrives.

Sources are folders into which Parquet files of the raw tables land (``<landing>/<table>/``); they
are read with the declared schemas, a few files per micro-batch. Every query keeps its progress in
a checkpoint folder, so a stopped query restarts where it left off, and writes one of two sinks:

* an **append table** (Spark's file sink), exactly-once through the sink's own commit log, for
  row-level outputs (ingested lines, joined ingredient copies, closed hourly windows);
* a **changelog** for running aggregates: each micro-batch appends the groups it changed, with
  the batch id, and :func:`read_changelog` keeps the newest row per key;
* a **log of sums** for totals over joined or per-order results: each micro-batch appends what it
  adds to each group, with the batch id, and :func:`read_sums` adds the batches up.

A batch that is replayed after a failure appends the same rows with the same batch id again, which
changes neither log's result, and no file is ever rewritten or deleted.

State: aggregates keep one row per key. Service levels read feeds that carry arrival times, so they
forget an order once nothing that arrives can change it. The stream-stream join of lines and
dispatches, and the per-order report state, keep every order, because the plain dispatch table
carries no event time to bound them with a watermark; on a cluster use the RocksDB state store
(``spark.sql.streaming.stateStore.providerClass``), which keeps state on local disk and
checkpoints it incrementally.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from tavola.functions import (as_instant, as_wall_time, hour_start, is_delivered, percent, pickup_time,
                              whole_minutes)
from tavola.plans.delivery.prepared import typed_lines
from tavola.plans.delivery.recipes import LINE_KINDS, usage_of_kinds
from tavola.plans.restaurant.queries import BONUS_PRODUCT, MULTIPLIER, RATE, points_earned
from tavola.sources import ALL_TABLES, read_table

AVAILABLE_NOW = {"availableNow": True}
BATCH_COLUMN = "_batch"
SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"


# ---------------------------------------------------------------- sources and sinks

def start(writer: DataStreamWriter, spark: SparkSession, trigger: dict) -> StreamingQuery:
    """Start a query with at most one state partition for each core of the cluster.

    Every micro-batch commits every state partition, however few rows it brings, so their number must not
    follow ``spark.sql.shuffle.partitions``, which large batch jobs raise. A checkpoint keeps the number of
    its first start.
    """
    configured = spark.conf.get(SHUFFLE_PARTITIONS)
    spark.conf.set(SHUFFLE_PARTITIONS, min(int(configured), spark.sparkContext.defaultParallelism))
    try:
        return writer.trigger(**trigger).start()  # takes a copy of the session's settings
    finally:
        spark.conf.set(SHUFFLE_PARTITIONS, configured)


def landing_stream(spark: SparkSession, landing: str, table: str,
                   files_per_batch: int | None = 1) -> DataFrame:
    """Stream of the rows of ``table`` as its files land in ``<landing>/<table>/``.

    A micro-batch takes ``files_per_batch`` files, or all that have landed if that is None.
    """
    reader = spark.readStream.schema(ALL_TABLES[table])
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(f"{landing.rstrip('/')}/{table}")


def append_table(stream: DataFrame, table: str, checkpoint: str,
                 trigger: dict = AVAILABLE_NOW) -> StreamingQuery:
    """Append every row of ``stream`` to the Parquet table at ``table``, exactly once."""
    writer = (stream.writeStream.format("parquet").outputMode("append")
              .option("path", table).option("checkpointLocation", checkpoint))
    return start(writer, stream.sparkSession, trigger)


def _log_batches(stream: DataFrame, summary: Callable[[DataFrame], DataFrame], log: str, checkpoint: str,
                 output_mode: str, trigger: dict) -> StreamingQuery:
    """Append the ``summary`` of each micro-batch, tagged with the batch id, to ``log``."""
    def write(batch: DataFrame, batch_id: int) -> None:
        summary(batch).withColumn(BATCH_COLUMN, F.lit(batch_id).cast("long")).write.mode("append").parquet(log)

    # The log exists from the start, with its schema, so it can be read before the first batch.
    write(stream.sparkSession.createDataFrame([], stream.schema), 0)
    writer = stream.writeStream.outputMode(output_mode).foreachBatch(write).option("checkpointLocation", checkpoint)
    return start(writer, stream.sparkSession, trigger)


def changelog(stream: DataFrame, log: str, checkpoint: str,
              trigger: dict = AVAILABLE_NOW) -> StreamingQuery:
    """Append each micro-batch's changed aggregate rows, tagged with the batch id, to ``log``."""
    return _log_batches(stream, lambda batch: batch, log, checkpoint, "update", trigger)


def latest_values(entries: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The row of every key from its latest batch."""
    values = [c for c in entries.columns if c not in keys and c != BATCH_COLUMN]
    latest = entries.groupBy(*keys).agg(
        F.max_by(F.struct(*values), F.col(BATCH_COLUMN)).alias("_v"))
    return latest.select(*keys, "_v.*")


def read_changelog(spark: SparkSession, log: str, keys: Sequence[str]) -> DataFrame:
    """Current value of every key in a changelog: its row from the latest batch."""
    return latest_values(spark.read.parquet(log), keys)


def log_of_sums(stream: DataFrame, keys: Sequence[str], sums: dict[str, Column], log: str, checkpoint: str,
                output_mode: str = "append", trigger: dict = AVAILABLE_NOW) -> StreamingQuery:
    """Append what each micro-batch adds to the ``sums`` of each key to ``log``."""
    def summary(batch: DataFrame) -> DataFrame:
        return batch.groupBy(*keys).agg(*[total.alias(name) for name, total in sums.items()])

    return _log_batches(stream, summary, log, checkpoint, output_mode, trigger)


def batch_totals(entries: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The sums of every key over all batches; a batch that was written twice counts once."""
    totals = [c for c in entries.columns if c not in keys and c != BATCH_COLUMN]
    return (entries.dropDuplicates([*keys, BATCH_COLUMN])
            .groupBy(*keys).agg(*[F.sum(c).alias(c) for c in totals]))


def read_sums(spark: SparkSession, log: str, keys: Sequence[str]) -> DataFrame:
    """Current sums of every key in a log of sums."""
    return batch_totals(spark.read.parquet(log), keys)


def compact_log(spark: SparkSession, log: str, keys: Sequence[str],
                combine: Callable[[DataFrame, Sequence[str]], DataFrame], into: str) -> None:
    """Write a long log as a new, short one with the same result.

    ``combine`` is :func:`latest_values` for a changelog and :func:`batch_totals` for a log of sums.
    Stop the query first, then restart it with the new log and its old checkpoint. The rows of the last
    batch keep their batch id, because a query that stopped within that batch writes it again.
    """
    entries = spark.read.parquet(log)
    last = entries.agg(F.max(BATCH_COLUMN)).first()[0]
    in_last = F.col(BATCH_COLUMN) == F.lit(last)
    before = combine(entries.filter(~in_last), keys).withColumn(BATCH_COLUMN, F.lit(-1).cast("long"))
    before.unionByName(entries.filter(in_last)).write.parquet(into)


def run(query: StreamingQuery) -> StreamingQuery:
    """Wait for a query started with an ``availableNow`` trigger to drain its input."""
    query.awaitTermination()
    return query


# ---------------------------------------------------------------- ingest

INGESTED_COLUMNS = ["order_id", "customer_id", "pizza_id", "exclusion_ids", "extra_ids",
                    "order_time", "received_at"]


def ingest_order_lines(spark: SparkSession, landing: str, table: str, checkpoint: str,
                       trigger: dict = AVAILABLE_NOW, files_per_batch: int | None = 1) -> StreamingQuery:
    """Typed lines with parsed id lists appended to ``table``; identical rows are all kept."""
    lines = typed_lines(landing_stream(spark, landing, "pizza_lines", files_per_batch))
    return append_table(lines.select(*INGESTED_COLUMNS), table, checkpoint, trigger)


def read_ingested_lines(spark: SparkSession, table: str) -> DataFrame:
    return spark.read.parquet(table)


# ---------------------------------------------------------------- hourly volume

def volume_per_hour(spark: SparkSession, landing: str, log: str, checkpoint: str,
                    trigger: dict = AVAILABLE_NOW, files_per_batch: int | None = 1) -> StreamingQuery:
    """Running pizzas per calendar hour of order time; late lines update their hour."""
    lines = landing_stream(spark, landing, "pizza_lines", files_per_batch)
    counts = (lines.filter(F.col("order_time").isNotNull())
              .groupBy(hour_start(F.col("order_time")).alias("hour_start"))
              .agg(F.count("*").alias("items")))
    return changelog(counts, log, checkpoint, trigger)


def read_volume_per_hour(spark: SparkSession, log: str) -> DataFrame:
    return read_changelog(spark, log, ["hour_start"])


def late_lines_dropped(spark: SparkSession, landing: str, table: str, checkpoint: str,
                       watermark: str = "2 hours", trigger: dict = AVAILABLE_NOW,
                       files_per_batch: int | None = 1) -> StreamingQuery:
    """Hourly pizza counts on order time with an event-time watermark.

    A window is written once the watermark (latest order time seen, less ``watermark``) passes
    its end; lines arriving after that are dropped, and windows still open when the input ends
    are not written. The output therefore depends on arrival order, by design.
    """
    lines = landing_stream(spark, landing, "pizza_lines", files_per_batch)
    # An event time must be an instant; read as UTC, each wall-clock value keeps its hour.
    timed = (lines.filter(F.col("order_time").isNotNull())
             .withColumn("event_time", as_instant(F.col("order_time")))
             .withWatermark("event_time", watermark))
    windows = timed.groupBy(F.window("event_time", "1 hour")).agg(F.count("*").alias("items"))
    closed = windows.select(as_wall_time(F.col("window.start")).alias("hour_start"),
                            "items")
    return append_table(closed, table, checkpoint, trigger)


# ---------------------------------------------------------------- couriers and loyalty

def runner_success(spark: SparkSession, landing: str, log: str, checkpoint: str,
                   trigger: dict = AVAILABLE_NOW, files_per_batch: int | None = 1) -> StreamingQuery:
    """Running assigned and delivered dispatch counts per courier."""
    rows = landing_stream(spark, landing, "pizza_deliveries", files_per_batch)
    counts = (rows.filter(F.col("runner_id").isNotNull()).groupBy("runner_id")
              .agg(F.count("*").alias("assigned"),
                   F.count_if(is_delivered(F.col("pickup_time"))).alias("delivered")))
    return changelog(counts, log, checkpoint, trigger)


def read_runner_success(spark: SparkSession, log: str) -> DataFrame:
    current = read_changelog(spark, log, ["runner_id"])
    return current.withColumn("success_pct", percent(F.col("delivered"), F.col("assigned")))


def loyalty_points(spark: SparkSession, landing: str, menu: DataFrame, log: str, checkpoint: str,
                   trigger: dict = AVAILABLE_NOW, files_per_batch: int | None = 1) -> StreamingQuery:
    """Running loyalty points per customer; the menu is a fixed lookup (a stream-static join)."""
    sales = landing_stream(spark, landing, "diner_sales", files_per_batch)
    priced = sales.join(menu.select("product_id", "price"), "product_id")
    earned = points_earned(F.col("price"), F.col("product_id"), RATE, BONUS_PRODUCT, MULTIPLIER)
    points = priced.groupBy("customer_id").agg(F.sum(earned).alias("points"))
    return changelog(points, log, checkpoint, trigger)


def read_loyalty_points(spark: SparkSession, log: str) -> DataFrame:
    return read_changelog(spark, log, ["customer_id"])


# ---------------------------------------------------------------- ingredient usage

def ingredient_usage(spark: SparkSession, landing: str, recipes: DataFrame, toppings: DataFrame, log: str,
                     checkpoint: str, trigger: dict = AVAILABLE_NOW, files_per_batch: int | None = 1) -> StreamingQuery:
    """Running quantity per ingredient: lines joined with delivered dispatches as both stream in, in
    either order. Each micro-batch counts the pairs it completed by kind of line, so that id lists are
    parsed once for each kind, and logs one sum per ingredient."""
    lines = landing_stream(spark, landing, "pizza_lines", files_per_batch)
    dispatched = landing_stream(spark, landing, "pizza_deliveries", files_per_batch)
    delivered = dispatched.filter(is_delivered(F.col("pickup_time"))).select(
        F.col("order_id").alias("delivered_order_id"))
    joined = lines.join(delivered, F.col("order_id") == F.col("delivered_order_id"))

    def used(batch: DataFrame) -> DataFrame:
        return usage_of_kinds(batch.groupBy(*LINE_KINDS).agg(F.count("*").alias("n")), recipes, toppings, [])

    return _log_batches(joined.select(*LINE_KINDS), used, log, checkpoint, "append", trigger)


def read_ingredient_usage(spark: SparkSession, log: str) -> DataFrame:
    return read_sums(spark, log, ["ingredient_id", "ingredient_name"])


# ---------------------------------------------------------------- delivery report

def delivery_report(spark: SparkSession, landing: str, log: str, checkpoint: str,
                    trigger: dict = AVAILABLE_NOW, files_per_batch: int | None = 1) -> StreamingQuery:
    """One report row per delivered order with lines, upserted as lines, dispatches and ratings
    stream in.

    The three streams are brought to one shape and aggregated per ``order_id`` in a single
    stateful step; an order is written once it has a delivered dispatch and a line, and again
    whenever a later line or rating changes it.
    """
    def shaped(df: DataFrame, kind: str, **cols) -> DataFrame:
        fields = {"customer_id": "bigint", "order_time": "timestamp_ntz", "runner_id": "bigint",
                  "pickup_time": "timestamp_ntz", "rating": "int"}
        return df.select("order_id", F.lit(kind).alias("kind"),
                         *[(cols[n] if n in cols else F.lit(None)).cast(t).alias(n)
                           for n, t in fields.items()])

    lines = landing_stream(spark, landing, "pizza_lines", files_per_batch)
    dispatched = landing_stream(spark, landing, "pizza_deliveries", files_per_batch)
    ratings = landing_stream(spark, landing, "runner_ratings", files_per_batch)
    events = shaped(lines, "line", customer_id=F.col("customer_id"),
                    order_time=F.col("order_time")).unionByName(
        shaped(dispatched.filter(is_delivered(F.col("pickup_time"))), "dispatch",
               runner_id=F.col("runner_id"), pickup_time=pickup_time(F.col("pickup_time"))))
    events = events.unionByName(
        shaped(ratings.filter(F.col("rating").between(1, 5)), "rating",
               runner_id=F.col("runner_id"), rating=F.col("rating")))
    is_line, is_dispatch, is_rating = (F.col("kind") == k for k in ("line", "dispatch", "rating"))
    per_order = events.groupBy("order_id").agg(
        F.min(F.when(is_line, F.col("customer_id"))).alias("customer_id"),
        F.count_if(is_line).alias("items"),
        F.min(F.when(is_line, F.col("order_time"))).alias("order_time"),
        F.max(F.when(is_dispatch, F.col("runner_id"))).alias("runner_id"),
        F.max(F.when(is_dispatch, F.col("pickup_time"))).alias("pickup_time"),
        F.collect_set(F.when(is_rating, F.struct("runner_id", "rating"))).alias("_ratings"))
    reportable = per_order.filter(F.col("pickup_time").isNotNull() & (F.col("items") > 0))
    matching = F.filter(F.col("_ratings"), lambda r: r["runner_id"] == F.col("runner_id"))
    report = reportable.select(
        "order_id", "customer_id", "runner_id", "items", "order_time", "pickup_time",
        whole_minutes(F.col("order_time"), F.col("pickup_time")).alias("pickup_minutes"),
        F.array_min(F.transform(matching, lambda r: r["rating"])).alias("rating"))
    return changelog(report, log, checkpoint, trigger)


def read_delivery_report(spark: SparkSession, log: str) -> DataFrame:
    return read_changelog(spark, log, ["order_id"])


# ---------------------------------------------------------------- service levels

DAY = 24 * 60 * 60 * 1_000_000  # all times below are microseconds
ORDER_SPAN = 7 * DAY  # lines and the dispatch count this long around an order's first line
RATING_SPAN = 30 * DAY  # and a rating this long around the dispatch
NO_TIME = 2**63 - 1  # stands for a missing order time; later than every real one
LINE, DISPATCH, RATING = range(3)

EVENT = ["order_id", "kind", "at", "value"]  # at: arrival; value: order time, pickup time or stars
SERVED = ["order_time", "pickup_time", "stars", "rated_at"]


def served_orders(events: pd.DataFrame) -> pd.DataFrame:
    """``order_id`` and the times and stars of each order that counts.

    An order starts with its earliest line. If several dispatches or ratings count, the first one is taken;
    an order without a rating has no stars, and its pickup time for a rating time.
    """
    events = events.sort_values(["at", "value"])  # the first row of an order is now its earliest
    lines, dispatches, ratings = (events.loc[events["kind"] == kind, ["order_id", "at", "value"]] for kind in (LINE, DISPATCH, RATING))
    lines = lines.merge(lines.drop_duplicates("order_id")[["order_id", "at"]].rename(columns={"at": "start"}), on="order_id")
    lines = lines[(lines["at"] - lines["start"] <= ORDER_SPAN) & (lines["value"] != NO_TIME)]
    orders = lines.groupby("order_id", as_index=False).agg(order_time=("value", "min"), start=("start", "min"))

    sent = dispatches.rename(columns={"at": "sent", "value": "pickup_time"}).merge(orders, on="order_id")
    sent = sent[(sent["sent"] - sent["start"]).abs() <= ORDER_SPAN].drop_duplicates("order_id")
    rated = ratings.rename(columns={"at": "rated_at", "value": "stars"}).merge(sent, on="order_id")
    rated = rated[(rated["rated_at"] - rated["sent"]).abs() <= RATING_SPAN].drop_duplicates("order_id")
    unrated = sent[~sent["order_id"].isin(rated["order_id"])].assign(stars=0, rated_at=lambda order: order["pickup_time"])
    return pd.concat([frame[["order_id", *SERVED]] for frame in (rated, unrated)])


def _order_changes(bucket: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Take back what each order with news counted for so far (weight -1) and count it anew (weight 1).

    The state holds the distinct events of a bucket's orders. An order is dropped from it once the
    watermark is so far past its last event that none that counts with it can still come.
    """
    known = pd.DataFrame(dict(zip(EVENT, state.getOption or ([], [], [], []))), dtype="int64")
    events = pd.concat([known, *(frame[EVENT].astype("int64") for frame in frames)], ignore_index=True)
    with_news = events["order_id"].isin(events["order_id"].iloc[len(known):])
    now, earlier = served_orders(events[with_news]), events.iloc[:len(known)][with_news.iloc[:len(known)]]
    before = now.iloc[:0] if earlier.empty else served_orders(earlier)
    # An order that counts as before is in both, and left out.
    changes = pd.concat([before.assign(weight=-1), now.assign(weight=1)]).drop_duplicates(["order_id", *SERVED], keep=False)

    oldest = state.getCurrentWatermarkMs() * 1000 - RATING_SPAN - ORDER_SPAN
    kept = events[events.groupby("order_id")["at"].transform("max") >= oldest].drop_duplicates()
    state.update(tuple(kept[name].tolist() for name in EVENT))
    yield changes[[*SERVED, "weight"]]


def service_levels(spark: SparkSession, landing: str, log: str, checkpoint: str, lateness: str = "1 hour",
                   buckets: int = 256, trigger: dict = AVAILABLE_NOW, files_per_batch: int | None = 1) -> StreamingQuery:
    """Daily pickup waits and ratings of delivered orders, as lines, dispatches and ratings stream in.

    Lines and the dispatch count within 7 days of the order's first line, a rating of 1 to 5 within 30
    days of the dispatch. Each feed must arrive in the order of its arrival times, up to ``lateness``; an
    order is forgotten once all feeds are 37 days past its last event. Each micro-batch logs what it adds
    to, or takes back from, each day.

    State is kept for ``buckets`` of orders, whose events are worked on as columns: a Python call for each
    order would cost far more than its work. A task holds one bucket at a time: choose so many that 37 days of orders fit, and keep the number
    for the life of the checkpoint.
    """
    def micros(time: str) -> Column:
        return F.unix_micros(as_instant(F.col(time)))

    def feed(table: str, kind: int, arrival: str, value: Column, counts: Column) -> DataFrame:
        rows = landing_stream(spark, landing, table, files_per_batch).filter(counts & F.col("order_id").isNotNull())
        return rows.select("order_id", F.lit(kind).alias("kind"), micros(arrival).alias("at"), value.cast("long").alias("value"),
                           as_instant(F.col(arrival)).alias("arrival")).withWatermark("arrival", lateness)

    lines = feed("pizza_lines", LINE, "received_at", F.coalesce(micros("order_time"), F.lit(NO_TIME)), F.col("received_at").isNotNull())
    dispatches = feed("dispatch_feed", DISPATCH, "received_at", F.unix_micros(as_instant(pickup_time(F.col("pickup_time")))),
                      F.col("received_at").isNotNull() & is_delivered(F.col("pickup_time")))
    ratings = feed("rating_feed", RATING, "rated_at", F.col("rating"), F.col("rated_at").isNotNull() & F.col("rating").between(1, 5))
    events = lines.unionByName(dispatches).unionByName(ratings).withColumn("bucket", F.pmod(F.xxhash64("order_id"), F.lit(buckets)))
    changes = events.groupBy("bucket").applyInPandasWithState(
        _order_changes, "order_time long, pickup_time long, stars long, rated_at long, weight long",
        "order_ids array<long>, kinds array<long>, arrivals array<long>, values array<long>", "update", GroupStateTimeout.NoTimeout)

    order_time, pickup, rated_at = (as_wall_time(F.timestamp_micros(name)) for name in ("order_time", "pickup_time", "rated_at"))
    weight, is_rated = F.col("weight"), F.col("stars") > 0
    sums = {"delivered": F.sum(weight), "wait_minutes": F.sum(weight * whole_minutes(order_time, pickup)),
            "rated": F.sum(F.when(is_rated, weight).otherwise(0)), "stars": F.sum(weight * F.col("stars")),
            "rating_minutes": F.sum(weight * whole_minutes(pickup, rated_at))}
    return log_of_sums(changes.withColumn("day", F.to_date(order_time)), ["day"], sums, log, checkpoint, "update", trigger)


def read_service_levels(spark: SparkSession, log: str) -> DataFrame:
    def mean(total: str, count: str) -> Column:
        return F.try_divide(F.col(total).cast("double"), F.col(count))

    return read_sums(spark, log, ["day"]).filter("delivered > 0").select(
        "day", "delivered", mean("wait_minutes", "delivered").alias("avg_wait_minutes"), "rated",
        mean("stars", "rated").alias("avg_rating"), mean("rating_minutes", "rated").alias("avg_rating_minutes"))


def static_table(spark: SparkSession, source: str, name: str) -> DataFrame:
    """A fixed lookup table for stream-static joins."""
    return read_table(spark, source, name)

