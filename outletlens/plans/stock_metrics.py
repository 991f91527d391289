"""Stock analytics over the cleaned stock table."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from outletlens.operators.lookup import semi_join_latest
from outletlens.plans import loads as L
from outletlens.plans.reports import _with


def stock_latest_by_outlet(stock: DataFrame) -> DataFrame:
    """Each outlet's most recent count, per material (rows sharing that minute add up).

    The latest time per outlet is a small aggregate joined back through a size-checked
    broadcast, so a very large outlet is never gathered into one task.
    """
    latest = semi_join_latest(stock.select("outlet", "raw_material", "snapshot_time",
                                           "existing_stock"),
                              "snapshot_time", partition=["outlet"])
    return latest.groupBy("outlet", "raw_material", "snapshot_time") \
                 .agg(F.sum("existing_stock").cast("decimal(28,4)").alias("existing_stock"))


def stock_negative_rows(stock: DataFrame) -> DataFrame:
    """Counts recorded below zero, for correction."""
    return stock.where(F.col("existing_stock") < 0).select(
        "source_file", "row_no", "outlet", "raw_material", "snapshot_time", "existing_stock")


def stock_vs_consumption_daily(stock: DataFrame, consumption: DataFrame,
                               day: dt.date) -> DataFrame:
    """For one day, each outlet's closing stock (its last count of the day) next to usage.

    Outlets match by exact name; a material on only one side has a null on the other.
    """
    lo = F.lit(day).cast("timestamp_ntz")
    hi = F.lit(day + dt.timedelta(days=1)).cast("timestamp_ntz")
    counts = stock.where((F.col("snapshot_time") >= lo) & (F.col("snapshot_time") < hi)) \
                  .select("outlet", "raw_material", "snapshot_time", "existing_stock")
    closing = semi_join_latest(counts, "snapshot_time", partition=["outlet"]) \
        .groupBy("outlet", "raw_material").agg(F.sum("existing_stock").alias("stock"))
    used = consumption.where(F.col("order_date") == F.lit(day)) \
        .select(F.trim("outlet").alias("outlet"), "raw_material", "rm_qty") \
        .groupBy("outlet", "raw_material").agg(F.sum("rm_qty").alias("consumed"))
    both = closing.join(used, ["outlet", "raw_material"], "full")
    return both.select("outlet", "raw_material",
                       F.col("stock").cast("decimal(28,4)").alias("stock"),
                       F.col("consumed").cast("decimal(28,4)").alias("consumed"))


def stock_days_of_cover(latest_stock: DataFrame, forecast: DataFrame) -> DataFrame:
    """Days each outlet's latest stock of a material lasts at the forecast daily usage.

    ``latest_stock`` is ``stock_latest_by_outlet``; ``forecast`` is the demand forecast.
    Daily usage is the forecast total over the forecast days (units as reported);
    materials without a forecast, or with none expected, have a null cover.  Sorted by
    cover, the most urgent first.
    """
    usage = (forecast.select(F.trim("outlet").alias("outlet"), "raw_material",
                             "forecast_date", "forecast_rm_qty")
             .groupBy("outlet", "raw_material")
             .agg((F.sum("forecast_rm_qty") / F.count_distinct("forecast_date"))
                  .alias("daily_usage")))
    joined = latest_stock.join(usage, ["outlet", "raw_material"], "left")
    cover = F.when(F.col("daily_usage") > 0,
                   F.col("existing_stock").cast("double") / F.col("daily_usage"))
    return joined.select("outlet", "raw_material", "snapshot_time", "existing_stock",
                         "daily_usage", cover.alias("days_of_cover")) \
                 .orderBy(F.col("days_of_cover").asc_nulls_last(), "outlet", "raw_material")


# ---------------------------------------------------------------- the same results in SQL

_S = _with(stock=L.CLEAN_STOCK_SQL)

STOCK_LATEST_BY_OUTLET_SQL = _S + """
, latest AS (SELECT outlet, max(snapshot_time) AS t FROM stock GROUP BY 1)
SELECT s.outlet, s.raw_material, s.snapshot_time,
       CAST(sum(s.existing_stock) AS DECIMAL(28,4)) AS existing_stock
FROM stock s JOIN latest l ON s.outlet = l.outlet AND s.snapshot_time = l.t
GROUP BY 1, 2, 3
"""

STOCK_NEGATIVE_ROWS_SQL = _S + """
SELECT source_file, row_no, outlet, raw_material, snapshot_time, existing_stock
FROM stock WHERE existing_stock < 0
"""

STOCK_VS_CONSUMPTION_DAILY_SQL = _with(stock=L.CLEAN_STOCK_SQL,
                                       consumption=L.CLEAN_CONSUMPTION_SQL) + """
, on_day AS (SELECT * FROM stock WHERE CAST(snapshot_time AS DATE) = $day),
closing AS (
  SELECT s.outlet, s.raw_material, sum(s.existing_stock) AS stock
  FROM on_day s JOIN (SELECT outlet, max(snapshot_time) AS t FROM on_day GROUP BY 1) l
    ON s.outlet = l.outlet AND s.snapshot_time = l.t
  GROUP BY 1, 2),
used AS (SELECT trim(outlet) AS outlet, raw_material, sum(rm_qty) AS consumed
         FROM consumption WHERE order_date = $day GROUP BY 1, 2)
SELECT COALESCE(c.outlet, u.outlet) AS outlet, COALESCE(c.raw_material, u.raw_material) AS raw_material,
       CAST(c.stock AS DECIMAL(28,4)) AS stock, CAST(u.consumed AS DECIMAL(28,4)) AS consumed
FROM closing c FULL OUTER JOIN used u ON c.outlet = u.outlet AND c.raw_material = u.raw_material
"""
