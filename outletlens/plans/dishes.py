"""Dishes: what goes into a portion, and what is ordered together."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from outletlens.operators.lookup import UNKNOWN_OUTLET
from outletlens.plans import loads as L
from outletlens.plans.reports import _with
from outletlens.plans.units import in_base_units


RECIPE = ["item_name", "raw_material"]


def _portions(consumption: DataFrame, units: DataFrame) -> DataFrame:
    """Usage rows that tell how much of a material went into how many portions, in base units."""
    rows = in_base_units(consumption.select(F.trim("outlet").alias("outlet"), "item_name", "item_qty", "raw_material",
                                            "unit", "rm_qty"), "rm_qty", units, "quantity")
    return rows.where("item_name IS NOT NULL AND raw_material IS NOT NULL AND quantity IS NOT NULL AND item_qty > 0")


def _usual_quantities(portions: DataFrame) -> DataFrame:
    """``usual``: the median quantity per portion of each dish and material, over all outlets.

    Of an even number of rows it is the lower of the two middle ones.  It is found from the
    counts of equal values, so rows are reduced before any sorting.
    """
    per_portion = F.col("quantity").cast("double") / F.col("item_qty").cast("double")
    values = portions.groupBy(*RECIPE, per_portion.alias("value")).agg(F.count(F.lit(1)).alias("n"))
    upto = F.sum("n").over(Window.partitionBy(*RECIPE).orderBy("value"))
    return values.select(*RECIPE, "value", upto.alias("upto"), F.sum("n").over(Window.partitionBy(*RECIPE)).alias("all")) \
                 .where(F.col("upto") * 2 >= F.col("all")).groupBy(*RECIPE).agg(F.min("value").alias("usual"))


def recipe_differences(consumption: DataFrame, units: DataFrame) -> DataFrame:
    """Each outlet's material per portion of a dish, next to the chain's usual quantity.

    Rows without a dish, material, quantity or positive number of portions are left out.
    """
    rows = _portions(consumption, units)
    outlets = rows.groupBy("outlet", *RECIPE).agg(F.sum("item_qty").cast("decimal(28,4)").alias("portions"),
                                                  F.sum("quantity").alias("quantity"))
    per_portion = F.col("quantity").cast("double") / F.col("portions").cast("double")
    return outlets.withColumn("per_portion", per_portion).join(_usual_quantities(rows), RECIPE).select(
        "outlet", *RECIPE, "portions", "per_portion", "usual",
        F.when(F.col("usual") != 0, F.col("per_portion") / F.col("usual")).alias("ratio"))


def dish_portions_left(stock: DataFrame, consumption: DataFrame, units: DataFrame) -> DataFrame:
    """How many portions of each dish an outlet can still cook, and which material ends first.

    The outlet's latest count is divided by the usual quantity per portion of every material that
    the dish takes at any outlet.  ``unjudged`` counts the materials for which that cannot be done:
    without a usual quantity, not in the count, or counted in a unit that cannot be converted.  One
    row per outlet with a count and dish that it has cooked.  ``stock`` needs its exported ``unit``
    and its zero counts.
    """
    counted = in_base_units(stock.select(F.trim("outlet").alias("outlet"), "snapshot_time", "raw_material", "unit",
                                         "existing_stock"), "existing_stock", units, "quantity")
    counts = counted.where(F.col("outlet") != UNKNOWN_OUTLET).groupBy("outlet", "snapshot_time", "raw_material").agg(
        F.sum("quantity").alias("quantity"), F.count(F.when(F.col("quantity").isNull(), 1)).alias("unconverted"))
    latest = counts.groupBy("outlet").agg(F.max("snapshot_time").alias("snapshot_time"))
    left = counts.where("unconverted = 0").select(
        "outlet", "snapshot_time", "raw_material", F.greatest("quantity", F.lit(0)).cast("double").alias("left"))

    dishes = consumption.where("item_name IS NOT NULL").groupBy(F.trim("outlet").alias("outlet"), *RECIPE).agg(
        F.lit(True).alias("cooked"))
    usual = _usual_quantities(_portions(consumption, units)).where("usual > 0")
    recipes = dishes.where("raw_material IS NOT NULL").select(*RECIPE).distinct().join(usual, RECIPE, "left")
    rows = dishes.select("outlet", "item_name").distinct().join(latest, "outlet").join(recipes, "item_name", "left") \
                 .join(left, ["outlet", "snapshot_time", "raw_material"], "left")
    portions = F.col("left") / F.col("usual")
    first = F.min(F.when(portions.isNotNull(), F.struct(portions.alias("portions"), "raw_material")))
    return rows.groupBy("outlet", "item_name", "snapshot_time").agg(
        first.alias("first"), F.count(F.when(F.col("raw_material").isNotNull() & portions.isNull(), 1)).alias("unjudged")) \
        .select("outlet", "item_name", "snapshot_time", F.col("first")["portions"].alias("portions"),
                F.col("first")["raw_material"].alias("limited_by"), "unjudged")


def dishes_ordered_together(consumption: DataFrame) -> DataFrame:
    """Pairs of dishes that an order contains both of, and how much more often than by chance.

    Orders with the same dishes are counted first, so pairs are made once per distinct menu
    choice and not once per order.  ``lift`` is 1 for dishes that have nothing to do with each
    other.
    """
    orders = consumption.where("item_name IS NOT NULL").groupBy("order_no").agg(
        F.array_sort(F.collect_set("item_name")).alias("dishes"))
    choices = orders.groupBy("dishes").agg(F.count(F.lit(1)).alias("n"))
    single = choices.select(F.explode("dishes").alias("dish"), "n").groupBy("dish").agg(F.sum("n").alias("orders"))
    pairs = choices.select("dishes", "n", F.posexplode("dishes").alias("place", "dish_a")).select(
        "dish_a", F.explode(F.slice("dishes", F.col("place") + 2, F.size("dishes"))).alias("dish_b"), "n").groupBy(
        "dish_a", "dish_b").agg(F.sum("n").alias("orders_both"))
    everything = choices.agg(F.sum("n").alias("n"))
    joined = pairs.join(single.toDF("dish_a", "orders_a"), "dish_a").join(single.toDF("dish_b", "orders_b"), "dish_b") \
                  .join(F.broadcast(everything))
    lift = F.col("orders_both").cast("double") * F.col("n") / (F.col("orders_a").cast("double") * F.col("orders_b"))
    return joined.select("dish_a", "dish_b", "orders_both", "orders_a", "orders_b", lift.alias("lift"))


_C = _with(consumption=L.CLEAN_CONSUMPTION_SQL)

RECIPE_DIFFERENCES_SQL = _C + """
, portions AS (
  SELECT trim(outlet) AS outlet, item_name, c.raw_material, item_qty, rm_qty * factor AS quantity,
         CAST(rm_qty * factor AS DOUBLE) / CAST(item_qty AS DOUBLE) AS value
  FROM consumption c JOIN material_unit u ON c.raw_material = u.raw_material AND c.unit = u.unit
  WHERE item_name IS NOT NULL AND rm_qty IS NOT NULL AND item_qty > 0),
usual AS (SELECT item_name, raw_material, quantile_disc(value, 0.5) AS usual FROM portions GROUP BY 1, 2)
SELECT p.outlet, item_name, raw_material, sum(item_qty) AS portions,
       CAST(sum(quantity) AS DOUBLE) / CAST(sum(item_qty) AS DOUBLE) AS per_portion, any_value(usual) AS usual,
       CASE WHEN any_value(usual) <> 0
            THEN CAST(sum(quantity) AS DOUBLE) / CAST(sum(item_qty) AS DOUBLE) / any_value(usual) END AS ratio
FROM portions p JOIN usual u USING (item_name, raw_material)
GROUP BY 1, 2, 3
"""

_COUNTED_SQL = f"""
SELECT trim(COALESCE(outlet_name, '0')) AS outlet, date_trunc('minute', file_modified) AS snapshot_time, raw_material, unit,
       TRY_CAST(existing_stock AS DECIMAL(18,4)) AS quantity
FROM stock_export s LEFT JOIN outlet_directory d ON d.outlet_id = TRY_CAST(
  split_part(split_part(regexp_extract(source_file, '([^/]*)$', 1), '_', 2), '-', 1) AS INTEGER)
WHERE TRY_CAST(existing_stock AS DECIMAL(18,4)) IS NOT NULL"""

DISH_PORTIONS_LEFT_SQL = _with(consumption=L.CLEAN_CONSUMPTION_SQL, counted=_COUNTED_SQL) + """
, latest AS (
  SELECT * FROM counted WHERE outlet <> '0' QUALIFY snapshot_time = max(snapshot_time) OVER (PARTITION BY outlet)),
remaining AS (
  SELECT outlet, l.raw_material, CASE WHEN bool_and(factor IS NOT NULL) THEN greatest(sum(quantity * factor), 0) END AS amount
  FROM latest l LEFT JOIN material_unit u ON l.raw_material = u.raw_material AND l.unit = u.unit GROUP BY 1, 2),
usual AS (
  SELECT item_name, c.raw_material, quantile_disc(CAST(rm_qty * factor AS DOUBLE) / CAST(item_qty AS DOUBLE), 0.5) AS usual
  FROM consumption c JOIN material_unit u ON c.raw_material = u.raw_material AND c.unit = u.unit
  WHERE rm_qty IS NOT NULL AND item_qty > 0 GROUP BY 1, 2),
judged AS (
  SELECT o.outlet, o.item_name, r.raw_material,
         CASE WHEN usual > 0 THEN CAST(amount AS DOUBLE) / usual END AS portions
  FROM (SELECT DISTINCT trim(outlet) AS outlet, item_name FROM consumption WHERE item_name IS NOT NULL) o
  LEFT JOIN (SELECT DISTINCT item_name, raw_material FROM consumption WHERE raw_material IS NOT NULL) r
    ON r.item_name = o.item_name
  LEFT JOIN usual u ON u.item_name = r.item_name AND u.raw_material = r.raw_material
  LEFT JOIN remaining s ON s.outlet = o.outlet AND s.raw_material = r.raw_material)
SELECT j.outlet, item_name, snapshot_time, min(portions) AS portions,
       first(raw_material ORDER BY portions, raw_material) FILTER (WHERE portions IS NOT NULL) AS limited_by,
       count(*) FILTER (WHERE raw_material IS NOT NULL AND portions IS NULL) AS unjudged
FROM judged j JOIN (SELECT DISTINCT outlet, snapshot_time FROM latest) l ON l.outlet = j.outlet
GROUP BY 1, 2, 3
"""

DISHES_ORDERED_TOGETHER_SQL = _C + """
, dishes AS (SELECT DISTINCT order_no, item_name FROM consumption WHERE item_name IS NOT NULL),
single AS (SELECT item_name, count(*) AS orders FROM dishes GROUP BY 1)
SELECT a.item_name AS dish_a, b.item_name AS dish_b, count(*) AS orders_both,
       any_value(x.orders) AS orders_a, any_value(y.orders) AS orders_b,
       CAST(count(*) AS DOUBLE) * (SELECT count(DISTINCT order_no) FROM dishes)
         / (any_value(x.orders) * any_value(y.orders)) AS lift
FROM dishes a JOIN dishes b ON a.order_no = b.order_no AND a.item_name < b.item_name
JOIN single x ON x.item_name = a.item_name JOIN single y ON y.item_name = b.item_name
GROUP BY 1, 2
"""
