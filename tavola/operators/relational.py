"""Relational building blocks shared by the analyses.

They are written so that a key holding a large share of the rows (a walk-in ``GUEST`` account, an
office customer) never lands whole in one task: picking a first or last row is an aggregate with
a map-side partial step, not a window over the raw rows, and bags are pre-aggregated before they
are shuffled to a join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def first_by(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str],
             values: Sequence[str] = ()) -> DataFrame:
    """One row per key: the smallest by ``order`` (then ``values``), as an aggregate.

    ``order`` entries may be expressions (negate one to take its largest). The result holds the
    keys, the ``order`` fields under their own names and the ``values``.
    """
    fields = [F.col(c) if isinstance(c, str) else c for c in order] + [F.col(v) for v in values]
    picked = df.groupBy(*keys).agg(F.min(F.struct(*fields)).alias("_first"))
    return picked.select(*keys, "_first.*")


def rows_at_max(df: DataFrame, keys: Sequence[str], measure: str) -> DataFrame:
    """Rows whose ``measure`` equals the maximum of their key group, every tie kept.

    Meant for already aggregated frames (a few rows per key), where the window is cheap.
    """
    top = F.max(measure).over(Window.partitionBy(*keys))
    return df.withColumn("_top", top).filter(F.col(measure) == F.col("_top")).drop("_top")


def top_k(df: DataFrame, order: Sequence[Column], k: int = 1) -> DataFrame:
    """The first ``k`` rows in ``order``; Spark plans it as a per-task top-k, then a merge."""
    return df.orderBy(*order).limit(k)


def delete_where(df: DataFrame, condition: Column) -> DataFrame:
    """Rows for which ``condition`` is not true; a NULL condition keeps the row."""
    return df.filter(~F.coalesce(condition, F.lit(False)))


# Largest number of copies generated from one array when a bag is expanded.
EXPAND_CHUNK = 1 << 16


def expand_bag(df: DataFrame, count: str, chunk: int | None = None) -> DataFrame:
    """Undo a pre-aggregation: repeat each row ``count`` times and drop the count column.

    Copies are generated in chunks of at most ``chunk`` per array, so a row standing for a huge
    number of copies never builds one huge array.
    """
    size = F.lit(chunk or EXPAND_CHUNK).cast("long")
    n = F.col(count).cast("long")
    chunks = df.withColumn("_chunk", F.explode(F.sequence(F.lit(0).cast("long"),
                                                          F.floor((n - 1) / size).cast("long"))))
    in_chunk = F.least(size, n - F.col("_chunk") * size)
    copies = chunks.withColumn("_copy", F.explode(F.sequence(F.lit(1).cast("long"), in_chunk)))
    return copies.drop("_chunk", "_copy", count)


def sequence_moments(df: DataFrame, keys: Sequence[str], order: Sequence[Column], value: str,
                     slice_by: Column) -> DataFrame:
    """Per key: ``n``, ``sum_y`` and ``sum_xy`` where ``x`` numbers the key's rows 1..n in
    ``order`` and ``y`` is ``value``; rows with a NULL ``value`` must be removed beforehand.

    This is what a least-squares trend over "the k-th event of a key" needs, computed without
    putting all rows of one key into one task. ``slice_by`` cuts each key's rows into ordered
    slices (for example the day of the ordering time; it must never decrease along ``order``).
    Each (key, slice) is numbered on its own, in parallel, and the slices are stitched together
    with the row counts of the slices before them, from a small per-slice table.
    """
    sliced = df.withColumn("_slice", slice_by)
    local = Window.partitionBy(*keys, "_slice").orderBy(*order)
    numbered = sliced.withColumn("_x", F.row_number().over(local).cast("double"))
    y = F.col(value).cast("double")
    per_slice = numbered.groupBy(*keys, "_slice").agg(
        F.count("*").alias("_n"), F.sum(y).alias("_sy"), F.sum(F.col("_x") * y).alias("_sxy"))
    before = Window.partitionBy(*keys).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    offset = F.coalesce(F.sum("_n").over(before), F.lit(0)).cast("double")
    stitched = per_slice.withColumn("_sxy", F.col("_sxy") + offset * F.col("_sy"))
    return stitched.groupBy(*keys).agg(F.sum("_n").alias("n"), F.sum("_sy").alias("sum_y"),
                                       F.sum("_sxy").alias("sum_xy"))


def trend_slope(n: Column, sum_y: Column, sum_xy: Column) -> Column:
    """Least-squares slope of y on x = 1..n from the sums of :func:`sequence_moments`."""
    nd = n.cast("double")
    sum_x = nd * (nd + 1) / 2
    sum_xx = nd * (nd + 1) * (2 * nd + 1) / 6
    return (nd * sum_xy - sum_x * sum_y) / (nd * sum_xx - sum_x * sum_x)
