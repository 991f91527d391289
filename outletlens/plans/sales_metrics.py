"""Order and material-usage analytics over the cleaned orders and consumption tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from outletlens.functions import timeparts as TP
from outletlens.operators.dedup import keep_first
from outletlens.operators.lookup import broadcast_if_small, join_category
from outletlens.plans import loads as L
from outletlens.plans.reports import _with

# Relative standard deviation asked of the distinct-customer sketch (HyperLogLog++).
DISTINCT_CUSTOMERS_RSD = 0.01


def order_channel_mix_daily(orders: DataFrame) -> DataFrame:
    """Orders, order value, discount and cancellations per outlet, day and sales channel."""
    return orders.groupBy("outlet", "order_date", "channel").agg(
        F.count(F.lit(1)).cast("bigint").alias("orders"),
        F.sum("my_amount").cast("decimal(28,4)").alias("amount"),
        F.sum("total_discount").cast("decimal(28,4)").alias("discount"),
        F.count(F.when(F.col("status") == "Cancelled", 1)).cast("bigint").alias("cancelled"))


def order_status_daily(orders: DataFrame) -> DataFrame:
    """Orders per outlet, day and order status (null its own group)."""
    return orders.groupBy("outlet", "order_date", "status") \
                 .agg(F.count(F.lit(1)).cast("bigint").alias("orders"))


def order_hourly_profile(orders: DataFrame) -> DataFrame:
    """Orders and order value per outlet, weekday (1 = Monday) and hour of creation."""
    rows = orders.where(F.col("created").isNotNull()).select(
        "outlet", TP.iso_weekday("created").alias("weekday"),
        F.hour("created").cast("int").alias("hour"), "my_amount")
    return rows.groupBy("outlet", "weekday", "hour").agg(
        F.count(F.lit(1)).cast("bigint").alias("orders"),
        F.sum("my_amount").cast("decimal(28,4)").alias("amount"))


def dish_orders_daily(consumption: DataFrame) -> DataFrame:
    """Distinct orders containing each dish per trimmed outlet and day.

    Usage rows are first reduced to one row per (outlet, day, dish, order) by an aggregation
    that combines on the map side, so a dish with many material rows per order, or one very
    popular dish, costs no more than its distinct orders.
    """
    rows = consumption.select(F.trim("outlet").alias("outlet"), "order_date", "item_name",
                              "order_no")
    per_order = rows.distinct()
    return per_order.groupBy("outlet", "order_date", "item_name").agg(
        F.count("order_no").cast("bigint").alias("orders"))


def consumption_daily_material(consumption: DataFrame) -> DataFrame:
    """Usage and row count per trimmed outlet, day, material and unit."""
    rows = consumption.select(F.trim("outlet").alias("outlet"), "order_date", "raw_material",
                              "unit", "rm_qty")
    return rows.groupBy("outlet", "order_date", "raw_material", "unit").agg(
        F.sum("rm_qty").cast("decimal(28,4)").alias("rm_qty"),
        F.count(F.lit(1)).cast("bigint").alias("rows"))


def consumption_by_category_daily(consumption: DataFrame, categories: DataFrame) -> DataFrame:
    """Usage per trimmed outlet, day, material category and unit.

    Rows are first summed per material, so the category join runs on the daily totals
    rather than on every usage row.
    """
    per_material = (consumption.select(F.trim("outlet").alias("outlet"), "order_date",
                                       "raw_material", "unit", "rm_qty")
                    .groupBy("outlet", "order_date", "raw_material", "unit")
                    .agg(F.sum("rm_qty").alias("rm_qty")))
    joined = join_category(per_material, categories)
    return joined.groupBy("outlet", "order_date", "category", "unit") \
                 .agg(F.sum("rm_qty").cast("decimal(28,4)").alias("rm_qty"))


def top_materials_by_outlet(consumption: DataFrame, start: dt.date, end: dt.date,
                            k: int = 10) -> DataFrame:
    """The ``k`` most used materials per trimmed outlet between two dates (both included).

    Ties go to the alphabetically smaller material; ranks run 1..k without gaps.
    """
    totals = (consumption.where(F.col("order_date").between(F.lit(start), F.lit(end)))
              .select(F.trim("outlet").alias("outlet"), "raw_material", "rm_qty")
              .groupBy("outlet", "raw_material").agg(F.sum("rm_qty").alias("rm_qty")))
    w = Window.partitionBy("outlet").orderBy(F.col("rm_qty").desc_nulls_last(),
                                             F.col("raw_material").asc_nulls_last())
    ranked = totals.withColumn("rank", F.row_number().over(w).cast("int")) \
                   .where(F.col("rank") <= k)
    return ranked.select("outlet", "rank", "raw_material",
                         F.col("rm_qty").cast("decimal(28,4)").alias("rm_qty"))


def uncategorised_materials(consumption: DataFrame, stock: DataFrame,
                            categories: DataFrame) -> DataFrame:
    """Materials of the usage and stock tables with no exact category name, and their rows."""
    names = broadcast_if_small(categories.select(F.col("name").alias("_cname")).distinct())
    used = consumption.select(F.lit("consumption").alias("feed"), "raw_material")
    counted = stock.select(F.lit("stock").alias("feed"), "raw_material")
    per_material = used.unionByName(counted).groupBy("feed", "raw_material") \
                       .agg(F.count(F.lit(1)).cast("bigint").alias("rows"))
    return per_material.join(names, per_material["raw_material"] == names["_cname"], "left_anti")


def material_unit_conflicts(consumption: DataFrame, stock_with_unit: DataFrame) -> DataFrame:
    """Materials reported in two or more units across usage and stock, with the units sorted.

    ``stock_with_unit`` is the cleaned stock table with its ``unit`` column kept.
    """
    rows = consumption.select("raw_material", "unit") \
                      .unionByName(stock_with_unit.select("raw_material", "unit"))
    per_unit = rows.groupBy("raw_material", "unit").agg(F.count(F.lit(1)).alias("_n"))
    out = per_unit.groupBy("raw_material").agg(
        F.sort_array(F.collect_list("unit")).alias("units"),
        F.sum("_n").cast("bigint").alias("rows"))
    return out.where(F.size("units") >= 2)


def orders_with_phone(raw_orders: DataFrame) -> DataFrame:
    """The orders table with the kept row's raw customer phone."""
    parsed = L.order_summary_parsed(raw_orders)
    return keep_first(parsed, ["order_no"], ["source_file", "sheet_row"]) \
        .select(*L.ORDER_COLUMNS, "customer_phone")


def approx_distinct_customers(orders_phone: DataFrame,
                              rsd: float = DISTINCT_CUSTOMERS_RSD) -> DataFrame:
    """Estimated distinct customer phones per outlet and month, from a mergeable sketch."""
    phone = F.nullif(F.trim("customer_phone"), F.lit(""))
    rows = orders_phone.select("outlet", TP.month_start("order_date").alias("month_start"),
                               phone.alias("phone"))
    return rows.groupBy("outlet", "month_start").agg(
        F.approx_count_distinct("phone", rsd=rsd).cast("bigint").alias("customers"))


# ---------------------------------------------------------------- the same results in SQL

_O = _with(orders=L.CLEAN_ORDER_SUMMARY_SQL)
_C = _with(consumption=L.CLEAN_CONSUMPTION_SQL)

ORDER_CHANNEL_MIX_DAILY_SQL = _O + """
SELECT outlet, order_date, channel, count(*) AS orders,
       CAST(sum(my_amount) AS DECIMAL(28,4)) AS amount,
       CAST(sum(total_discount) AS DECIMAL(28,4)) AS discount,
       count(*) FILTER (WHERE status = 'Cancelled') AS cancelled
FROM orders GROUP BY 1, 2, 3
"""

ORDER_STATUS_DAILY_SQL = _O + """
SELECT outlet, order_date, status, count(*) AS orders FROM orders GROUP BY 1, 2, 3
"""

ORDER_HOURLY_PROFILE_SQL = _O + """
SELECT outlet, CAST(isodow(created) AS INTEGER) AS weekday, CAST(hour(created) AS INTEGER) AS hour,
       count(*) AS orders, CAST(sum(my_amount) AS DECIMAL(28,4)) AS amount
FROM orders WHERE created IS NOT NULL GROUP BY 1, 2, 3
"""

DISH_ORDERS_DAILY_SQL = _C + """
SELECT trim(outlet) AS outlet, order_date, item_name, count(DISTINCT order_no) AS orders
FROM consumption GROUP BY 1, 2, 3
"""

CONSUMPTION_DAILY_MATERIAL_SQL = _C + """
SELECT trim(outlet) AS outlet, order_date, raw_material, unit,
       CAST(sum(rm_qty) AS DECIMAL(28,4)) AS rm_qty, count(*) AS rows
FROM consumption GROUP BY 1, 2, 3, 4
"""

CONSUMPTION_BY_CATEGORY_DAILY_SQL = _C + """
SELECT trim(c.outlet) AS outlet, c.order_date, m.category, c.unit,
       CAST(sum(c.rm_qty) AS DECIMAL(28,4)) AS rm_qty
FROM consumption c JOIN material_category m ON m.name = c.raw_material
GROUP BY 1, 2, 3, 4
"""

TOP_MATERIALS_BY_OUTLET_SQL = _C + """
, totals AS (
  SELECT trim(outlet) AS outlet, raw_material, sum(rm_qty) AS rm_qty FROM consumption
  WHERE order_date BETWEEN $start AND $end GROUP BY 1, 2)
SELECT outlet, CAST(rank AS INTEGER) AS rank, raw_material, CAST(rm_qty AS DECIMAL(28,4)) AS rm_qty
FROM (SELECT *, row_number() OVER (PARTITION BY outlet
                                   ORDER BY rm_qty DESC NULLS LAST, raw_material ASC NULLS LAST) AS rank
      FROM totals)
WHERE rank <= $k
"""

UNCATEGORISED_MATERIALS_SQL = _with(consumption=L.CLEAN_CONSUMPTION_SQL,
                                    stock=L.CLEAN_STOCK_SQL) + """
, rows AS (SELECT 'consumption' AS feed, raw_material FROM consumption
           UNION ALL SELECT 'stock', raw_material FROM stock)
SELECT feed, raw_material, count(*) AS rows FROM rows r
WHERE NOT EXISTS (SELECT 1 FROM material_category m WHERE m.name = r.raw_material)
GROUP BY 1, 2
"""

MATERIAL_UNIT_CONFLICTS_SQL = _with(
    consumption=L.CLEAN_CONSUMPTION_SQL,
    stock=f"SELECT * FROM ({L.STOCK_PARSED_SQL}) p WHERE existing_stock IS NOT NULL") + """
, rows AS (SELECT raw_material, unit FROM consumption UNION ALL SELECT raw_material, unit FROM stock)
SELECT raw_material, list_sort(list(DISTINCT unit) FILTER (WHERE unit IS NOT NULL)) AS units,
       count(*) AS rows
FROM rows GROUP BY 1
HAVING count(DISTINCT unit) >= 2
"""
