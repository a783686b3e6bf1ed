"""Column expressions on hand-made values, including deliberately malformed text (made up for the
tests)."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from tavola.functions import (cancellation_reason, distance_km, duration_min, id_array,
                              is_delivered, missing_to_null, pickup_time,
                              slot_digits, week_from_jan1, weekday_name, whole_minutes)


def values(spark, column, data, dtype="string"):
    df = spark.createDataFrame([(v,) for v in data], f"v {dtype}")
    return [r[0] for r in df.select(column).collect()]


def test_id_lists(spark):
    data = ["", "null", None, "7", "3, 11", "5,9", " 1 ,9", "4,", "5,,6", "none", "n/a", "2;5",
            "x1", "NULL", "2, 2", "1,2,3,4,5,6,7,8,9,10,11,12,13,14,15,16"]
    got = values(spark, id_array(F.col("v")), data)
    assert got == [[], [], [], [7], [3, 11], [5, 9], [1, 9], [4], [5, 6], [], [], [], [], [],
                   [2, 2], list(range(1, 17))]


def test_slots(spark):
    data = ["3, 11", "null", None, "x1", "4,", "7"]
    assert values(spark, slot_digits(F.col("v"), 1), data) == [3, None, None, 1, 4, 7]
    assert values(spark, slot_digits(F.col("v"), 2), data) == [11, None, None, None, None, None]


def test_dispatch_text(spark):
    assert values(spark, distance_km(F.col("v")),
                  ["18km", "7.5km", "12.3 km", "9", "7KM", "3km ", "null", "", None, "unknown"]) == [
        Decimal("18.000"), Decimal("7.500"), Decimal("12.300"), Decimal("9.000"),
        Decimal("7.000"), Decimal("3.000"), None, None, None, None]
    assert values(spark, duration_min(F.col("v")),
                  ["27 minutes", "14 mins", "31mins", "8 minute", "45", "9 Minutes", "0", "null",
                   None]) == [27, 14, 31, 8, 45, 9, 0, None, None]
    texts = ["2024-01-01 18:15:34", " 2024-01-01 18:15:34 ", "null", "", None, "2024-02-30 10:00:00"]
    assert values(spark, pickup_time(F.col("v")), texts) == [
        dt.datetime(2024, 1, 1, 18, 15, 34), dt.datetime(2024, 1, 1, 18, 15, 34), None, None, None,
        None]
    assert values(spark, is_delivered(F.col("v")), texts) == [True, True, False, False, False,
                                                                False]
    assert values(spark, missing_to_null(F.col("v")), [" a ", "null", "", None]) == [
        "a", None, None, None]
    assert values(spark, cancellation_reason(F.col("v")),
                  [" Customer  Cancelled ", "customer cancelled", "NULL", ""]) == [
        "customer cancelled", "customer cancelled", None, None]


def test_calendar(spark):
    days = [dt.date(2024, 1, 1), dt.date(2024, 1, 7), dt.date(2024, 1, 8), dt.date(2024, 12, 31),
            dt.date(2023, 12, 31)]
    assert values(spark, week_from_jan1(F.col("v")), days, "date") == [1, 1, 2, 53, 53]
    assert values(spark, weekday_name(F.col("v")), days[:2], "date") == ["monday", "sunday"]
    df = spark.createDataFrame([(dt.datetime(2024, 1, 1, 11, 0, 59), dt.datetime(2024, 1, 1, 12, 15, 58))],
                               "a timestamp_ntz, b timestamp_ntz")
    assert df.select(whole_minutes(F.col("a"), F.col("b"))).first()[0] == 74
