"""Shards that each hold the mixture of the whole corpus, by proportional stratified interleaving."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tavola.llm.texts import settled

SPREAD = 4096


def _numbered(rows: DataFrame, groups: list[str], part: str, order: list[str], into: str) -> DataFrame:
    """Number the rows of each group from 0, by ``part`` and then ``order``.

    Rows are numbered within each part, and the counts of the parts before are added, so that a
    group of any size is spread over many tasks.
    """
    counts = rows.groupBy(*groups, part).agg(F.count("*").alias("_rows"))
    whole = Window.partitionBy(*groups)
    earlier = whole.orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    before = counts.select(*groups, part, F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_before"),
                           F.sum("_rows").over(whole).alias(f"{into}_of"))
    own = F.row_number().over(Window.partitionBy(*groups, part).orderBy(*order))
    return (rows.withColumn(into, own).join(before, [*groups, part])
            .withColumn(into, F.col(into) - 1 + F.col("_before")).drop("_before"))


def interleave(rows: DataFrame, shards: int, source_column: str = "source", seed: int = 7) -> DataFrame:
    """``rows`` with ``shard`` (from 0) and ``slot`` (from 0, without gaps, in each shard).

    Each source is shuffled by a seeded hash of the row; the row ranked ``r`` of ``n`` gets the
    fractional rank ``(r + 1/2) / n``. All rows are sorted by fractional rank and cut into equal
    runs. So row counts of shards differ by one at most, and each source gives each shard its
    share, to within a row or so. Rows without a source are a source of their own. Repeated rows
    are placed one by one. Existing columns named ``shard`` and ``slot`` are replaced. Texts move
    with their rows, so pass only the columns that are needed.
    """
    rows = rows.drop("shard", "slot")
    columns = rows.columns
    turned = rows.select(F.struct(*columns).alias("row"), F.xxhash64(F.lit(seed), *(F.col(name) for name in columns)).alias("_turn"),
                         F.coalesce(F.concat(F.lit("="), F.col(source_column).cast("string")), F.lit("")).alias("_source"))
    turned = turned.withColumn("_part", F.shiftrightunsigned("_turn", 52))
    ranked = _numbered(turned, ["_source"], "_part", ["_turn"], "_rank").drop("_part")
    # in whole numbers: the slice of the fractional rank, and the rank itself for the order inside
    twice = F.col("_rank") * 2 + 1
    ranked = settled(ranked.withColumn("_slice", F.expr(f"(_rank * 2 + 1) * {SPREAD} div (_rank_of * 2)"))
                     .withColumn("_share", twice / (F.col("_rank_of") * 2)).withColumn("_all", F.lit(0)))
    placed = _numbered(ranked, ["_all"], "_slice", ["_share", "_source", "_turn"], "_place")
    shard = F.expr(f"_place * {shards} div _place_of")
    start = F.expr(f"(shard * _place_of + {shards - 1}) div {shards}")
    return placed.withColumn("shard", shard).withColumn("slot", F.col("_place") - start).select(
        "row.*", F.col("shard").cast("int").alias("shard"), "slot")
