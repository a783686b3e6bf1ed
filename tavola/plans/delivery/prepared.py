"""Typed views of the raw delivery tables, shared by every delivery analysis.

* :func:`dispatches` - one row per dispatch with parsed pickup time, distance and duration and the
  ``delivered`` flag (an order is delivered exactly when its pickup time parses);
* :func:`typed_lines` - order lines with their exclusion and extra ids as ``array<int>``;
* :func:`numbered_lines` - typed lines with a stable ``line_no`` per order;
* :func:`order_rollup` - lines collapsed to one row per order (customer, size, time, price);
* :func:`delivered_lines` - lines of delivered orders.

Order lines are the largest table. Analyses that need order-level facts roll lines up to orders
first (a partial aggregate per task, then one shuffle on ``order_id``) and only then join the
dispatches, so no join ever fans lines out and then collapses them again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tavola.functions import (distance_km, duration_min, id_array, is_delivered, missing_to_null,
                              pickup_time)

# Prices of a pizza: the flagship product and everything else (unknown or NULL ids included).
PREMIUM_PRODUCT = 1
PREMIUM_PRICE = 12
STANDARD_PRICE = 10
EXTRA_FEE = 1          # charged per extra ingredient id on a line
SURCHARGE_INGREDIENT = 4
SURCHARGE = 1          # once per line whose extras include SURCHARGE_INGREDIENT
PAY_PER_KM = "0.30"    # courier pay, exact decimal

# Order in which the lines of one order are numbered: raw fields, text by code point, NULLs last.
LINE_ORDER = ("pizza_id", "exclusions", "extras", "order_time", "received_at", "customer_id")


def line_price(pizza_id: Column, premium_product: int = PREMIUM_PRODUCT,
               premium_price: int = PREMIUM_PRICE, standard_price: int = STANDARD_PRICE) -> Column:
    """Base price of one pizza; a NULL or unknown product costs the standard price."""
    return F.when(pizza_id == premium_product, F.lit(premium_price)).otherwise(
        F.lit(standard_price)).cast("bigint")


def dispatches(deliveries: DataFrame) -> DataFrame:
    """Typed dispatch rows: order_id, runner_id, pickup_time, distance_km, duration_min,
    cancellation, delivered."""
    typed = deliveries.select(
        "order_id", "runner_id",
        pickup_time(F.col("pickup_time")).alias("pickup_time"),
        distance_km(F.col("distance")).alias("distance_km"),
        duration_min(F.col("duration")).alias("duration_min"),
        missing_to_null(F.col("cancellation")).alias("cancellation"))
    # Delivered exactly when the pickup time parsed; read from the parsed column.
    return typed.withColumn("delivered", F.col("pickup_time").isNotNull())


def delivered_dispatches(deliveries: DataFrame) -> DataFrame:
    """Dispatches whose pickup time parses."""
    return dispatches(deliveries).filter(F.col("delivered"))


def delivered_order_ids(deliveries: DataFrame) -> DataFrame:
    """``order_id`` of every delivered dispatch (one row per order)."""
    return deliveries.filter(is_delivered(F.col("pickup_time"))).select("order_id")


# Rows that one task holds at a time when a table is dealt out by a key. A task's memory then stays the same
# as the table grows, and its sorts and groups need not spill.
ROWS_PER_TASK = 100_000


def tasks_for(rows: DataFrame) -> int | None:
    """Into how many tasks to deal ``rows``; None while the session's number of shuffle partitions is enough."""
    needed = -(-rows.count() // ROWS_PER_TASK)
    return needed if needed > int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")) else None


def dealt_by(rows: DataFrame, key: str, tasks: int | None) -> DataFrame:
    """``rows`` dealt by ``key`` into so many tasks, or as the session does it."""
    return rows.repartition(tasks, key) if tasks else rows.repartition(key)


def delivered_lines(lines: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Lines of delivered orders. The join deals lines as its other side is dealt."""
    delivered, tasks = delivered_order_ids(deliveries), tasks_for(lines)
    return lines.join(dealt_by(delivered, "order_id", tasks) if tasks else delivered, "order_id", "left_semi")


def typed_lines(lines: DataFrame) -> DataFrame:
    """Order lines with ``exclusion_ids`` and ``extra_ids`` parsed (empty arrays when missing)."""
    return lines.withColumns({
        "exclusion_ids": id_array(F.col("exclusions")),
        "extra_ids": id_array(F.col("extras")),
    })


# Copies of one line are expanded back at most this many per generated array.
COPY_CHUNK = 1 << 16


def numbered_lines(lines: DataFrame) -> DataFrame:
    """Typed lines with ``line_no`` 1.. per order, ordered by those raw fields that they have, NULLs last.

    Identical lines take consecutive numbers; since they are identical, which copy takes which
    number cannot change any result. Lines are dealt by ``order_id`` once; collapsing copies into one
    row with a count, and the window that numbers the distinct lines of each order, both reuse that.
    Id lists are parsed once per distinct line, and copies are expanded back in chunks of at most
    ``COPY_CHUNK``.
    """
    kinds = typed_lines(dealt_by(lines, "order_id", tasks_for(lines)).groupBy(*lines.columns).agg(F.count("*").alias("_copies")))
    order = [F.col(c).asc_nulls_last() for c in LINE_ORDER if c in lines.columns]
    before = Window.partitionBy("order_id").orderBy(*order).rowsBetween(
        Window.unboundedPreceding, -1)
    started = kinds.withColumn("_start", F.coalesce(F.sum("_copies").over(before), F.lit(0)))
    chunk = F.lit(COPY_CHUNK).cast("long")
    chunked = started.withColumn("_chunk", F.explode(F.sequence(
        F.lit(0).cast("long"), F.floor((F.col("_copies") - 1) / chunk).cast("long"))))
    in_chunk = F.least(chunk, F.col("_copies") - F.col("_chunk") * chunk)
    copies = chunked.withColumn("_k", F.explode(F.sequence(F.lit(1).cast("long"), in_chunk)))
    line_no = (F.col("_start") + F.col("_chunk") * chunk + F.col("_k")).cast("int")
    return copies.withColumn("line_no", line_no).drop("_copies", "_start", "_chunk", "_k")


def order_rollup(lines: DataFrame) -> DataFrame:
    """One row per order: lowest customer_id, items (line count), earliest order_time and the
    sum of base prices (``revenue``)."""
    return lines.groupBy("order_id").agg(
        F.min("customer_id").alias("customer_id"),
        F.count("*").alias("items"),
        F.min("order_time").alias("order_time"),
        F.sum(line_price(F.col("pizza_id"))).alias("revenue"))


def product_names(types: DataFrame) -> DataFrame:
    """``pizza_id, pizza_name``; a catalogue table, which Spark broadcasts when its measured
    size is under the broadcast threshold."""
    return types.select("pizza_id", "pizza_name")
