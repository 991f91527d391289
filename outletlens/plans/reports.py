"""The chain's standing reports: bill-of-materials export, usage and stock reports,
freshness checks and load summaries.

Every report is one lazy plan from the cleaned tables to the result; nothing is fetched to
Spark's driver between steps (the freshness checks filter by a scalar subquery instead of
asking for the latest date first).  Writing a report out is left to ``outletlens.sources.sinks``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from outletlens.functions import timeparts as TP
from outletlens.plans import loads as L
from outletlens.session import shared_folder
from outletlens.sources import sinks
from outletlens.operators.lookup import (
    broadcast_if_small, join_category, left_join_spreading_nulls, small_side,
)
from outletlens.operators.summary import load_summary, number_distinct

# Accounting import template of the composite-item export: column name and fixed value,
# in the template's order.  '' marks a column the import leaves empty.
COMPOSITE_ITEM_TEMPLATE = [
    ("sales_description", ""), ("selling_price", ""), ("sales_account", "Sales"),
    ("tax_name", "GST"), ("tax_percentage", 5), ("tax_type", ""), ("product_types", "goods"),
    ("source", 1), ("reference_id", ""), ("last_sync_time", ""), ("status", "Active"),
    ("unit", "pcs"), ("sku", ""), ("upc", ""), ("ean", ""), ("isbn", ""), ("part_number", ""),
    ("purchase_price", ""), ("purchase_account", "Materials"), ("purchase_description", ""),
    ("inventory_account", "Finished Goods"), ("reorder_point", ""), ("preferred_vendor", ""),
    ("opening_stock", ""), ("opening_stock_value", ""),
]

# Headers the accounting import expects, in the same order as the output columns.
COMPOSITE_ITEM_HEADERS = [
    "Composite Item Name", "Sales Description", "Selling Price", "Sales Account", "Tax Name",
    "Tax Percentage", "Tax Type", "Product types", "Source", "Reference ID", "Last Sync Time",
    "Status", "unit", "SKU", "UPC", "EAN", "ISBN", "Part Number", "purchase price",
    "purchase account", "Purchase Description", "Inventory Account", "Reorder Point",
    "Preferred Vendor", "Opening Stock", "Opening Stock Value", "mapped items",
    "mapped quantity", "Outlet",
]

COMPOSITE_ITEM_COLUMNS = (["composite_item_name"] + [n for n, _ in COMPOSITE_ITEM_TEMPLATE]
                          + ["mapped_items", "mapped_quantity", "outlet"])

DEFAULT_PAYMENT_LABEL = "online"


def _composite_usage(orders: DataFrame, consumption: DataFrame, delivery: DataFrame,
                     broadcast_orders: bool = False) -> DataFrame:
    """Material usage per consumption outlet, payment mode, date, material and channel.

    An order has many usage rows, so orders get their payment modes first and the usage rows
    are shuffled for one join only.  ``broadcast_orders`` says that the orders are few and
    broadcast: they then join the usage rows first, which stay where they lie.
    """
    o = orders.select("order_no", "client_order_id", "order_date", "channel")
    c = consumption.select("order_no", F.col("outlet").alias("_usage_outlet"),
                           "raw_material", "rm_qty")
    d = delivery.select("order_id", "payment_mode")

    def paid(rows: DataFrame) -> DataFrame:
        return left_join_spreading_nulls(rows, d, "client_order_id", "order_id", ["payment_mode"])

    joined = paid(o.join(c, "order_no")) if broadcast_orders else paid(o).join(c, "order_no")
    return (joined.groupBy("_usage_outlet", "payment_mode", "order_date", "raw_material", "channel")
                  .agg(F.sum("rm_qty").alias("mapped_quantity")))


def composite_item_name() -> Column:
    return F.concat(F.date_format("order_date", "ddMMyy"), F.lit(" Food item - "),
                    F.col("channel"), F.lit("_"),
                    F.coalesce(F.col("payment_mode"), F.lit(DEFAULT_PAYMENT_LABEL)))


def _composite_template(usage: DataFrame) -> DataFrame:
    name = composite_item_name()
    fixed = [F.lit(v).cast("int" if isinstance(v, int) else "string").alias(n)
             for n, v in COMPOSITE_ITEM_TEMPLATE]
    return usage.select(name.alias("composite_item_name"), *fixed,
                        F.col("raw_material").alias("mapped_items"),
                        F.col("mapped_quantity").cast("decimal(28,4)").alias("mapped_quantity"),
                        F.trim("_usage_outlet").alias("outlet"), "order_date")


def composite_item_report(orders: DataFrame, consumption: DataFrame, delivery: DataFrame,
                          day: dt.date) -> DataFrame:
    """One day's material usage per outlet, sales channel and payment mode, in the
    accounting import template, sorted by material.

    Orders of ``day`` join their usage rows on the order number (the outlet plays no part)
    and then their delivery rows on the platform order id; repeated delivery rows multiply
    quantities.  Rows are grouped before the labels are made, so two rows may carry equal
    labels (a null payment mode and 'online' both print as 'online').
    """
    # One day's orders are few: once a bounded count proves it, they are broadcast, so the
    # usage table (the largest feed) is joined where it lies instead of being shuffled.
    todays = small_side(orders.where(F.col("order_date") == F.lit(day)))
    # Only deliveries of the day's platform ids can match: a broadcast semi join against
    # that id set (once a bounded count shows it small) keeps the whole delivery table from
    # being shuffled for the left join.
    ids = broadcast_if_small(todays.where(F.col("client_order_id").isNotNull())
                             .select(F.col("client_order_id").alias("_day_id")).distinct())
    deliveries = delivery.join(ids, delivery["order_id"] == ids["_day_id"], "left_semi")
    usage = _composite_usage(todays, consumption, deliveries, broadcast_orders=True)
    return (_composite_template(usage)
            .orderBy(F.col("mapped_items").asc_nulls_last())
            .select(*COMPOSITE_ITEM_COLUMNS))


def composite_item_backfill(orders: DataFrame, consumption: DataFrame,
                            delivery: DataFrame) -> DataFrame:
    """The composite-item export for every order date at once, with ``order_date`` kept so
    that a sink can write one file per date."""
    usage = _composite_usage(orders.where(F.col("order_date").isNotNull()), consumption, delivery)
    return (_composite_template(usage)
            .orderBy("order_date", F.col("mapped_items").asc_nulls_last())
            .select(*COMPOSITE_ITEM_COLUMNS, "order_date"))


CONSUMPTION_REPORT_ORDER = ("raw_material", "outlet")
STOCK_REPORT_ORDER = ("outlet", "raw_material")


def consumption_report(consumption: DataFrame, categories: DataFrame, start: dt.date,
                       end: dt.date) -> DataFrame:
    """Usage per material, outlet and category between two dates, both included.

    Materials without an exact category name drop out; a name listed under two categories
    counts under both.  Units are not converted.
    """
    rows = consumption.where(F.col("order_date").between(F.lit(start), F.lit(end)))
    rows = join_category(rows.select("raw_material", "outlet", "rm_qty"), categories)
    return (rows.groupBy("raw_material", "outlet", "category")
                .agg(F.sum("rm_qty").cast("decimal(28,4)").alias("rm_qty"))
                .orderBy(*[F.col(c).asc_nulls_last() for c in CONSUMPTION_REPORT_ORDER])
                .select("raw_material", "rm_qty", "outlet", "category"))


def day_range_filter(col: str, start: dt.date, end: dt.date) -> Column:
    """From 00:00 on ``start`` up to, not including, 00:00 on the day after ``end``."""
    lo = F.lit(start).cast("timestamp_ntz")
    hi = F.lit(end + dt.timedelta(days=1)).cast("timestamp_ntz")
    return (F.col(col) >= lo) & (F.col(col) < hi)


def stock_report(stock: DataFrame, categories: DataFrame, start: dt.date,
                 end: dt.date) -> DataFrame:
    """Stock per material, outlet and category, summed over every count between two days.

    Two counts of 10 and 8 in range report 18: the sheet adds snapshots, it does not pick
    the latest one.
    """
    rows = stock.where(day_range_filter("snapshot_time", start, end))
    rows = join_category(rows.select("raw_material", "outlet", "existing_stock"), categories)
    return (rows.groupBy("raw_material", "outlet", "category")
                .agg(F.sum("existing_stock").cast("decimal(28,4)").alias("existing_stock"))
                .orderBy(*[F.col(c).asc_nulls_last() for c in STOCK_REPORT_ORDER])
                .select("raw_material", "existing_stock", "outlet", "category"))


def _latest_with_outlets(df: DataFrame, value_col: str, value_name: str,
                         outlet: Column) -> DataFrame:
    """The greatest non-null ``value_col`` and the outlets with rows at it, numbered by name.

    The feed is reduced once to its distinct (value, outlet) pairs, at most days x outlets
    rows, which are written with a reliable checkpoint to the shared checkpoint folder; the
    maximum (a scalar subquery) and the outlets at it are then read from that small table,
    so the feed is cleaned and shuffled once and no value travels through Python.  Only the
    outlets of the latest day reach the numbering.
    """
    shared_folder(df.sparkSession)
    pairs = (df.where(F.col(value_col).isNotNull())
               .select(F.col(value_col).alias("_v"), outlet.alias("outlet")).distinct()
               .checkpoint(eager=True))
    latest = pairs.select(F.max("_v")).scalar()
    numbered = number_distinct(pairs.where(F.col("_v") == latest), "outlet")
    return numbered.select(latest.alias(value_name), "position", "outlet")


def order_freshness(orders: DataFrame) -> DataFrame:
    """Latest loaded order date and the outlets with orders on it, numbered by name."""
    return _latest_with_outlets(orders, "order_date", "latest_date", F.col("outlet"))


def consumption_freshness(consumption: DataFrame) -> DataFrame:
    """Latest usage date and the (trimmed) outlets with usage rows on it."""
    return _latest_with_outlets(consumption, "order_date", "latest_date", F.trim("outlet"))


def _month_freshness(df: DataFrame, month: str, year: int | None) -> DataFrame:
    label = TP.normalize_month(month)
    rows = df.where(F.col("month") == F.lit(label))
    if year is not None:
        rows = rows.where(F.col("year") == F.lit(year))
    return _latest_with_outlets(rows, "day", "latest_day", F.col("outlet"))


def delivery_freshness(delivery: DataFrame, month: str, year: int | None = None) -> DataFrame:
    """Latest delivery day within a month (of one year, or of all years) and its outlets.

    Days compare as numbers, so day 25 beats day 2.
    """
    return _month_freshness(delivery, month, year)


def packing_freshness(packing: DataFrame, month: str, year: int | None = None) -> DataFrame:
    """Latest packing day within a month and the outlets with packing records on it."""
    return _month_freshness(packing, month, year)


def export_composite_item_report(report: DataFrame, folder: str, day: dt.date) -> str:
    """Write one day's composite-item export as a single CSV with the import headers."""
    path = f"{folder.rstrip('/')}/{sinks.report_file_name('composite_items', day, day)}"
    sinks.write_report_csv(report, path, COMPOSITE_ITEM_HEADERS, sort_by=["mapped_items"])
    return path


def export_composite_item_backfill(backfill: DataFrame, folder: str) -> str:
    """Write the back-filled export as one CSV folder per order date."""
    path = f"{folder.rstrip('/')}/composite_items_by_date"
    sinks.write_per_date(backfill, path, "order_date", headers=COMPOSITE_ITEM_HEADERS,
                         sort_by=["mapped_items"])
    return path


def export_range_report(report: DataFrame, folder: str, prefix: str, start: dt.date,
                        end: dt.date, sort_by: tuple[str, ...]) -> str:
    """Write a usage or stock report as one CSV whose name carries the two dates, with the
    report's own column names as headers and its own order (``STOCK_REPORT_ORDER`` or
    ``CONSUMPTION_REPORT_ORDER``)."""
    path = f"{folder.rstrip('/')}/{sinks.report_file_name(prefix, start, end)}"
    headers = [c.replace("_", " ").title() for c in report.columns]
    sinks.write_report_csv(report, path, headers, sort_by=sort_by)
    return path


def delivery_load_summary(delivery: DataFrame) -> DataFrame:
    return load_summary(delivery, "created_at", "outlet")


def packing_load_summary(packing: DataFrame) -> DataFrame:
    return load_summary(packing, "accepted_time", "outlet")


def order_summary_load_summary(orders: DataFrame) -> DataFrame:
    return load_summary(orders, "order_date", "outlet")


def consumption_load_summary(consumption: DataFrame) -> DataFrame:
    return load_summary(consumption, "order_date", "outlet")


def stock_load_summary(stock: DataFrame) -> DataFrame:
    return load_summary(stock, "snapshot_time", "outlet")


# ---------------------------------------------------------------- the same results in SQL
#
# The reports written as plain SQL over the raw feed tables (DuckDB dialect), for the tests.
# ``$day``, ``$start``, ``$end``, ``$month`` and ``$year_filter`` are placeholders that a
# caller replaces with literals.

def _with(**tables: str) -> str:
    return "WITH " + ",\n".join(f"{name} AS ({sql})" for name, sql in tables.items())


_TEMPLATE_SQL = ", ".join(
    (f"CAST({v} AS INTEGER)" if isinstance(v, int) else f"'{v}'") + f" AS {n}"
    for n, v in COMPOSITE_ITEM_TEMPLATE)

_COMPOSITE_BODY = f"""
usage AS (
  SELECT c.outlet AS usage_outlet, d.payment_mode, o.order_date, c.raw_material, o.channel,
         sum(c.rm_qty) AS mapped_quantity
  FROM picked o
  JOIN consumption c ON o.order_no = c.order_no
  LEFT JOIN delivery d ON o.client_order_id = d.order_id
  GROUP BY ALL
)
SELECT strftime(order_date, '%d%m%y') || ' Food item - ' || channel || '_'
         || COALESCE(payment_mode, 'online') AS composite_item_name,
       {_TEMPLATE_SQL},
       raw_material AS mapped_items, CAST(mapped_quantity AS DECIMAL(28,4)) AS mapped_quantity,
       trim(usage_outlet) AS outlet
FROM usage
"""

COMPOSITE_ITEM_REPORT_SQL = _with(
    orders=L.CLEAN_ORDER_SUMMARY_SQL, consumption=L.CLEAN_CONSUMPTION_SQL,
    delivery=L.CLEAN_DELIVERY_SQL,
    picked="SELECT * FROM orders WHERE order_date = $day") + "," + _COMPOSITE_BODY

COMPOSITE_ITEM_BACKFILL_SQL = _with(
    orders=L.CLEAN_ORDER_SUMMARY_SQL, consumption=L.CLEAN_CONSUMPTION_SQL,
    delivery=L.CLEAN_DELIVERY_SQL,
    picked="SELECT * FROM orders WHERE order_date IS NOT NULL") + "," + _COMPOSITE_BODY

CONSUMPTION_REPORT_SQL = _with(consumption=L.CLEAN_CONSUMPTION_SQL) + """
SELECT c.raw_material, CAST(sum(c.rm_qty) AS DECIMAL(28,4)) AS rm_qty, c.outlet, m.category
FROM consumption c JOIN material_category m ON m.name = c.raw_material
WHERE c.order_date BETWEEN $start AND $end
GROUP BY c.raw_material, c.outlet, m.category
"""

STOCK_REPORT_SQL = _with(stock=L.CLEAN_STOCK_SQL) + """
SELECT s.raw_material, CAST(sum(s.existing_stock) AS DECIMAL(28,4)) AS existing_stock,
       s.outlet, m.category
FROM stock s JOIN material_category m ON m.name = s.raw_material
WHERE s.snapshot_time >= CAST($start AS TIMESTAMP)
  AND s.snapshot_time < CAST($end AS TIMESTAMP) + INTERVAL 1 DAY
GROUP BY s.raw_material, s.outlet, m.category
"""


def _freshness_sql(value: str, value_name: str, outlet: str, source: str) -> str:
    return f"""
, present AS (SELECT {value} AS v, {outlet} AS outlet FROM {source} WHERE {value} IS NOT NULL),
on_latest AS (SELECT DISTINCT v, outlet FROM present WHERE v = (SELECT max(v) FROM present))
SELECT v AS {value_name},
       CAST(row_number() OVER (ORDER BY outlet ASC NULLS LAST) AS INTEGER) AS position, outlet
FROM on_latest
"""


ORDER_FRESHNESS_SQL = (_with(orders=L.CLEAN_ORDER_SUMMARY_SQL)
                       + _freshness_sql("order_date", "latest_date", "outlet", "orders"))

CONSUMPTION_FRESHNESS_SQL = (_with(consumption=L.CLEAN_CONSUMPTION_SQL)
                             + _freshness_sql("order_date", "latest_date", "trim(outlet)",
                                              "consumption"))

DELIVERY_FRESHNESS_SQL = (_with(delivery=L.CLEAN_DELIVERY_SQL,
                                in_month="SELECT * FROM delivery WHERE month = $month $year_filter")
                          + _freshness_sql("day", "latest_day", "outlet", "in_month"))

PACKING_FRESHNESS_SQL = (_with(packing=L.CLEAN_PACKING_SQL,
                               in_month="SELECT * FROM packing WHERE month = $month $year_filter")
                         + _freshness_sql("day", "latest_day", "outlet", "in_month"))


def _summary_sql(table_sql: str, date_expr: str) -> str:
    return _with(t=table_sql) + f"""
SELECT 'date' AS level, strftime(CAST({date_expr} AS DATE), '%Y-%m-%d') AS value,
       count(*) AS row_count FROM t GROUP BY 2
UNION ALL SELECT 'outlet', outlet, count(*) FROM t GROUP BY 2
UNION ALL SELECT 'total', NULL, count(*) FROM t
"""


DELIVERY_LOAD_SUMMARY_SQL = _summary_sql(L.CLEAN_DELIVERY_SQL, "created_at")
PACKING_LOAD_SUMMARY_SQL = _summary_sql(L.CLEAN_PACKING_SQL, "accepted_time")
ORDER_SUMMARY_LOAD_SUMMARY_SQL = _summary_sql(L.CLEAN_ORDER_SUMMARY_SQL, "order_date")
CONSUMPTION_LOAD_SUMMARY_SQL = _summary_sql(L.CLEAN_CONSUMPTION_SQL, "order_date")
STOCK_LOAD_SUMMARY_SQL = _summary_sql(L.CLEAN_STOCK_SQL, "snapshot_time")
