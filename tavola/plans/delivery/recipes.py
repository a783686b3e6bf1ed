"""Recipes and ingredients: standard recipes, requested changes and what each pizza carries.

A line's quantity of an ingredient is its count in the product's recipe ids plus the line's extra
ids, set to 0 when the line's exclusions name it; only ids known to the toppings table count and a
product without a recipe contributes its extras only. Per-line quantities explode each line's
carried ids and count them per (line, ingredient); names of a line's listed ids come from a join with
the toppings catalogue. While Spark can broadcast that, neither needs a shuffle beyond the one that
numbers the lines.

Totals over many lines (usage, demand, top requests) first collapse lines to their distinct
(product, exclusions, extras) texts with a count - a map-side partial aggregate - and only then
parse and explode, so the parsing work grows with the variety of orders, not their number.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tavola.functions import id_array, week_from_jan1
from tavola.operators import top_k
from tavola.plans.delivery.prepared import delivered_order_ids, numbered_lines, product_names
from tavola.sources import Source


# What decides the ingredients of a line.
LINE_KINDS = ("pizza_id", "exclusions", "extras")


def _no_ids() -> Column:
    return F.array().cast("array<int>")


def ingredient_names(toppings: DataFrame) -> DataFrame:
    """``ingredient_id, ingredient_name`` of the toppings catalogue."""
    return toppings.select(F.col("topping_id").alias("ingredient_id"),
                           F.col("topping_name").alias("ingredient_name"))


def recipe_ids(recipes: DataFrame) -> DataFrame:
    """``pizza_id, recipe_ids``: each recipe's parsed id list (any length, repeats kept)."""
    return recipes.select("pizza_id", id_array(F.col("toppings")).alias("recipe_ids"))


def carried_ids(lines: DataFrame, recipes: DataFrame) -> DataFrame:
    """Lines with ``recipe_ids`` (the product's recipe, NULL without one), ``exclusion_ids`` and
    ``carried_ids`` = recipe ids followed by extra ids (an extra already in the recipe counts
    twice)."""
    with_recipe = lines.join(recipe_ids(recipes), "pizza_id", "left")
    return with_recipe.withColumns({
        "exclusion_ids": id_array(F.col("exclusions")),
        "carried_ids": F.concat(F.coalesce(F.col("recipe_ids"), _no_ids()),
                                id_array(F.col("extras")))})


def carried_ingredients(lines: DataFrame, recipes: DataFrame, toppings: DataFrame,
                        keep: list[str]) -> DataFrame:
    """One row per carried id copy of every line that is not excluded and names a known
    ingredient: the ``keep`` columns, ``ingredient_id`` and ``ingredient_name``.

    Every copy of an excluded id is dropped, so an id both added and excluded is absent. Counting
    these rows per line and ingredient gives the quantity.
    """
    ids = carried_ids(lines, recipes)
    copies = ids.select(*keep, "exclusion_ids", F.explode("carried_ids").alias("ingredient_id"))
    kept = copies.filter(~F.array_contains(F.col("exclusion_ids"), F.col("ingredient_id")))
    return kept.drop("exclusion_ids").join(ingredient_names(toppings), "ingredient_id")


# ---------------------------------------------------------------- recipes

def longest_recipe(recipes: DataFrame) -> DataFrame:
    """Largest number of ids parsed from any recipe, known or not: ``max_ingredients``."""
    return recipes.agg(F.max(F.size(id_array(F.col("toppings")))).alias("max_ingredients"))


def recipe_ingredients(recipes: DataFrame, toppings: DataFrame) -> DataFrame:
    """One row per known ingredient id of each recipe, with its 1-based place in the list."""
    slots = recipes.select(F.col("pizza_id").alias("product_id"),
                           F.posexplode(id_array(F.col("toppings"))).alias("pos", "ingredient_id"))
    known = slots.join(ingredient_names(toppings), "ingredient_id")
    return known.select("product_id", (F.col("pos") + 1).cast("int").alias("position"),
                        "ingredient_id", "ingredient_name")


def shared_ingredients(recipes: DataFrame, toppings: DataFrame) -> DataFrame:
    """How many products' recipes use each known ingredient."""
    used = recipe_ingredients(recipes, toppings)
    return (used.groupBy("ingredient_id", "ingredient_name")
            .agg(F.count_distinct("product_id").alias("recipes")))


def _top_requested(lines: DataFrame, toppings: DataFrame, column: str) -> DataFrame:
    # Distinct list texts with their line counts, then parsed once each.
    texts = lines.groupBy(column).agg(F.count("*").alias("n"))
    ids = texts.select(F.explode(id_array(F.col(column))).alias("ingredient_id"), "n")
    counted = (ids.join(ingredient_names(toppings), "ingredient_id")
               .groupBy("ingredient_id", "ingredient_name").agg(F.sum("n").alias("times")))
    return top_k(counted, [F.col("times").desc(), F.col("ingredient_id").asc()], 1)


def top_extra(lines: DataFrame, toppings: DataFrame) -> DataFrame:
    """The most requested extra ingredient over all lines: ``ingredient_id, ingredient_name,
    times``; ties to the lowest id."""
    return _top_requested(lines, toppings, "extras")


def top_exclusion(lines: DataFrame, toppings: DataFrame) -> DataFrame:
    """The most often excluded ingredient over all lines; ties to the lowest id."""
    return _top_requested(lines, toppings, "exclusions")


def counted_ingredients(lines: DataFrame, recipes: DataFrame, toppings: DataFrame, keep: list[str]) -> DataFrame:
    """What :func:`carried_ingredients` gives, with a ``quantity`` in place of repeated rows.

    Copies are counted inside each line's own list, so nothing is grouped or shuffled. Ids are taken out of
    the list before they are checked and counted: Spark compiles expressions over rows, but interprets
    functions that it applies inside arrays, which took most of the time for long tables.
    """
    item = F.col("ingredient_id")
    ids = carried_ids(lines, recipes).select(*keep, "exclusion_ids", "carried_ids", F.explode(F.array_distinct("carried_ids")).alias("ingredient_id"))
    quantity = (F.size("carried_ids") - F.size(F.array_remove("carried_ids", item))).cast("bigint")
    counts = ids.filter(~F.array_contains("exclusion_ids", item)).select(*keep, "ingredient_id", quantity.alias("quantity"))
    return counts.join(ingredient_names(toppings), "ingredient_id")


# ---------------------------------------------------------------- per line

# Lines that name no ingredient are spread over this many join keys, so they never meet in one task.
IDLE_KEYS = 1024


def named_lists(numbered: DataFrame, toppings: DataFrame) -> DataFrame:
    """Numbered lines with ``exclusion_names`` and ``extra_names`` ('' when none).

    Ids are exploded with their place in the list, named by a join and gathered back per line; the
    lines arrive hash-partitioned by ``order_id`` (from numbering). Lines without ids get negative
    keys, which no ingredient has.
    """
    keys = [c for c in numbered.columns if c not in ("exclusion_ids", "extra_ids")]
    tagged = F.concat(
        F.transform(F.col("exclusion_ids"), lambda i, p: F.struct(F.lit(0).alias("kind"),
                                                                  p.alias("pos"),
                                                                  i.alias("ingredient_id"))),
        F.transform(F.col("extra_ids"), lambda i, p: F.struct(F.lit(1).alias("kind"),
                                                              p.alias("pos"),
                                                              i.alias("ingredient_id"))))
    exploded = numbered.select(*keys, F.explode_outer(tagged).alias("_id")).select(
        *keys, "_id.*")
    idle = -1 - F.pmod(F.xxhash64("order_id", "line_no"), F.lit(IDLE_KEYS)).cast("int")
    keyed = exploded.withColumn("ingredient_id", F.coalesce("ingredient_id", idle))
    named = keyed.join(ingredient_names(toppings), "ingredient_id", "left")

    def gathered(kind: int) -> Column:
        picked = F.when((F.col("kind") == kind) & F.col("ingredient_name").isNotNull(),
                        F.struct("pos", "ingredient_name"))
        return F.array_join(F.transform(F.array_sort(F.collect_list(picked)),
                                        lambda s: s["ingredient_name"]), ", ")

    return named.groupBy(*keys).agg(gathered(0).alias("exclusion_names"),
                                    gathered(1).alias("extra_names"))


def list_names(lines: DataFrame, toppings: DataFrame) -> DataFrame:
    """``ids_text, names``: the names of known ingredients in each distinct list text of the lines that has any."""
    texts = lines.select(F.explode(F.array("exclusions", "extras")).alias("ids_text")).distinct()
    ids = texts.select("ids_text", F.posexplode(id_array(F.col("ids_text"))).alias("pos", "ingredient_id"))
    found = F.sort_array(F.collect_list(F.struct("pos", "ingredient_name")))
    return (ids.join(ingredient_names(toppings), "ingredient_id").groupBy("ids_text")
            .agg(F.array_join(F.transform(found, lambda s: s["ingredient_name"]), ", ").alias("names")))


def with_list_names(numbered: DataFrame, names: DataFrame) -> DataFrame:
    """What :func:`named_lists` gives, from stored :func:`list_names`.

    People write few different lists, so Spark can broadcast their names once it knows the size of the table.
    Lines then need no explosion, grouping or shuffle. Lines without ids get keys that no list has.
    """
    idle = F.concat(F.lit("-"), F.pmod(F.xxhash64("order_id", "line_no"), F.lit(IDLE_KEYS)))
    for text, ids, name in (("exclusions", "exclusion_ids", "exclusion_names"), ("extras", "extra_ids", "extra_names")):
        keyed = numbered.withColumn("_list", F.when(F.size(ids) > 0, F.col(text)).otherwise(idle))
        named = keyed.join(names.select(F.col("ids_text").alias("_list"), F.col("names").alias(name)), "_list", "left")
        numbered = named.drop("_list", ids).withColumn(name, F.coalesce(name, F.lit("")))
    return numbered


def resolved_order_lines(lines: DataFrame, types: DataFrame, toppings: DataFrame) -> DataFrame:
    """Every line numbered, with its product name and the names of its excluded and extra
    ingredients in written order (unknown ids skipped, '' when none). The customer is given if the
    lines have one."""
    named = named_lists(numbered_lines(lines), toppings)
    with_product = named.join(product_names(types), "pizza_id", "left")
    customer = [c for c in ("customer_id",) if c in lines.columns]
    return with_product.select("order_id", "line_no", *customer, "pizza_id",
                               F.col("pizza_name").alias("product_name"), "exclusion_names",
                               "extra_names")


def line_label(product: Column, excluded: Column, added: Column) -> Column:
    """``Name - Exclude a, b - Extra c, d`` with empty parts left out."""
    return F.concat(F.coalesce(product, F.lit("")),
                    F.when(excluded != "", F.concat(F.lit(" - Exclude "), excluded))
                    .otherwise(F.lit("")),
                    F.when(added != "", F.concat(F.lit(" - Extra "), added)).otherwise(F.lit("")))


def order_line_labels(lines: DataFrame, types: DataFrame, toppings: DataFrame) -> DataFrame:
    """A readable label per line, such as 'Carnivore - Exclude Fior di Latte - Extra Nduja'.

    Lines are numbered by their kind before anything else, and lines of one kind have the same label. So
    times and customers can't change which label a number gets, and are not shuffled.
    """
    resolved = resolved_order_lines(lines.select("order_id", *LINE_KINDS), types, toppings)
    return resolved.select("order_id", "line_no",
                           line_label(F.col("product_name"), F.col("exclusion_names"),
                                      F.col("extra_names")).alias("label"))


LINE_KEYS = ["order_id", "line_no", "customer_id", "pizza_id"]


def _line_quantities(lines: DataFrame, recipes: DataFrame, toppings: DataFrame) -> DataFrame:
    return counted_ingredients(numbered_lines(lines), recipes, toppings, LINE_KEYS)


def line_ingredient_quantities(lines: DataFrame, recipes: DataFrame,
                               toppings: DataFrame) -> DataFrame:
    """Quantity of each known ingredient on every line, after extras and exclusions."""
    counted = _line_quantities(lines, recipes, toppings)
    return counted.select("order_id", "line_no", "ingredient_id", "ingredient_name", "quantity")


def line_ingredient_lists(lines: DataFrame, recipes: DataFrame, toppings: DataFrame,
                          types: DataFrame, separator: str = ", ") -> DataFrame:
    """Per line: ``Name: 2xa, b, c``, ingredients sorted by lower-cased name, 'Nx' when N > 1."""
    counted = _line_quantities(lines, recipes, toppings)
    item = F.struct(F.lower("ingredient_name").alias("sort_key"),
                    F.col("ingredient_name").alias("name"), F.col("quantity"))
    per_line = counted.groupBy(*LINE_KEYS).agg(F.array_sort(F.collect_list(item)).alias("_items"))
    text = F.transform(F.col("_items"), lambda s: F.when(
        s["quantity"] > 1, F.concat(s["quantity"].cast("string"), F.lit("x"), s["name"]))
        .otherwise(s["name"]))
    with_product = per_line.join(product_names(types), "pizza_id", "left")
    description = F.concat(F.coalesce(F.col("pizza_name"), F.lit("")), F.lit(": "),
                           F.array_join(text, separator))
    return with_product.select("order_id", "line_no", "customer_id",
                               description.alias("description"))


# ---------------------------------------------------------------- totals

def usage_of_kinds(kinds_with_counts: DataFrame, recipes: DataFrame, toppings: DataFrame,
                   keys: list[str]) -> DataFrame:
    """Quantity per ``keys`` and ingredient from kinds of lines, each with its number of lines ``n``."""
    # Each carried copy of an ingredient on a kind of line counts once per line of that kind.
    copies = carried_ingredients(kinds_with_counts, recipes, toppings, [*keys, "n"])
    return (copies.groupBy(*keys, "ingredient_id", "ingredient_name")
            .agg(F.sum("n").alias("quantity")))


def ingredient_usage(lines: DataFrame, deliveries: DataFrame, recipes: DataFrame,
                     toppings: DataFrame) -> DataFrame:
    """Total quantity of each ingredient in delivered pizzas, largest first."""
    delivered = lines.join(delivered_order_ids(deliveries), "order_id", "left_semi")
    collapsed = delivered.groupBy(*LINE_KINDS).agg(F.count("*").alias("n"))
    usage = usage_of_kinds(collapsed, recipes, toppings, [])
    return usage.filter(F.col("quantity") > 0).orderBy(F.col("quantity").desc(),
                                                       F.col("ingredient_id").asc())


def weekly_ingredient_demand(lines: DataFrame, deliveries: DataFrame, recipes: DataFrame,
                             toppings: DataFrame) -> DataFrame:
    """Quantity of each ingredient used by delivered pizzas per (year, week from 1 January),
    the week being that of the order's earliest order time."""
    # The join deals the lines by order_id, which the window reuses.
    delivered = lines.join(delivered_order_ids(deliveries), "order_id", "left_semi")
    first_time = F.min("order_time").over(Window.partitionBy("order_id"))
    dated = delivered.select(*LINE_KINDS, first_time.alias("first_time")).where(F.col("first_time").isNotNull())
    collapsed = dated.groupBy(F.year("first_time").alias("year"), week_from_jan1(F.col("first_time")).alias("week_no"),
                              *LINE_KINDS).agg(F.count("*").alias("n"))
    usage = usage_of_kinds(collapsed, recipes, toppings, ["year", "week_no"])
    return usage.filter(F.col("quantity") > 0).select("year", "week_no", "ingredient_id",
                                                      "ingredient_name", "quantity")


# ---------------------------------------------------------------- jobs over a data folder

def longest_recipe_job(spark: SparkSession, source: str) -> DataFrame:
    return longest_recipe(Source(spark, source).pizza_recipes)


def recipe_ingredients_job(spark: SparkSession, source: str) -> DataFrame:
    t = Source(spark, source)
    return recipe_ingredients(t.pizza_recipes, t.pizza_toppings)


def shared_ingredients_job(spark: SparkSession, source: str) -> DataFrame:
    t = Source(spark, source)
    return shared_ingredients(t.pizza_recipes, t.pizza_toppings)


def top_extra_job(spark: SparkSession, source: str) -> DataFrame:
    t = Source(spark, source)
    return top_extra(t.pizza_lines, t.pizza_toppings)


def top_exclusion_job(spark: SparkSession, source: str) -> DataFrame:
    t = Source(spark, source)
    return top_exclusion(t.pizza_lines, t.pizza_toppings)


def resolved_order_lines_job(spark: SparkSession, source: str) -> DataFrame:
    t = Source(spark, source)
    return resolved_order_lines(t.pizza_lines, t.pizza_types, t.pizza_toppings)


def order_line_labels_job(spark: SparkSession, source: str) -> DataFrame:
    t = Source(spark, source)
    return order_line_labels(t.pizza_lines, t.pizza_types, t.pizza_toppings)


def line_ingredient_quantities_job(spark: SparkSession, source: str) -> DataFrame:
    t = Source(spark, source)
    return line_ingredient_quantities(t.pizza_lines, t.pizza_recipes, t.pizza_toppings)


def line_ingredient_lists_job(spark: SparkSession, source: str) -> DataFrame:
    t = Source(spark, source)
    return line_ingredient_lists(t.pizza_lines, t.pizza_recipes, t.pizza_toppings, t.pizza_types)


def ingredient_usage_job(spark: SparkSession, source: str) -> DataFrame:
    t = Source(spark, source)
    return ingredient_usage(t.pizza_lines, t.pizza_deliveries, t.pizza_recipes, t.pizza_toppings)


def weekly_ingredient_demand_job(spark: SparkSession, source: str) -> DataFrame:
    t = Source(spark, source)
    return weekly_ingredient_demand(t.pizza_lines, t.pizza_deliveries, t.pizza_recipes,
                                    t.pizza_toppings)
