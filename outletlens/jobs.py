"""Ready-to-run jobs: each takes a Spark session and the folder of stored tables.

A job reads the raw feeds it needs from ``<folder>/<table>.parquet``, cleans them with the
feed loads and returns the report as a lazy DataFrame; the caller decides whether to show,
count or write it.  The ``*_SQL`` constants state the same results as plain SQL over the
raw tables (DuckDB dialect), with the job's parameters filled in.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from outletlens.plans import data_quality as Q
from outletlens.plans import corrections as CO
from outletlens.plans import daily_load as DL
from outletlens.plans import delay_model as DM
from outletlens.plans import forecast as FC
from outletlens.plans import delivery_metrics as D
from outletlens.plans import dishes as DI
from outletlens.plans import kitchen_metrics as K
from outletlens.plans import kitchen_peaks as KP
from outletlens.plans import loads as L
from outletlens.plans import reports as R
from outletlens.plans import order_follow_up as OF
from outletlens.plans import sales_journal as SJ
from outletlens.plans import sales_metrics as S
from outletlens.plans import scorecard as SC
from outletlens.plans import stock_metrics as ST
from outletlens.plans import stock_variance as SV
from outletlens.plans import units as U
from outletlens.operators.dedup import keep_last
from outletlens.plans.feeds import Feeds
from outletlens.sources import tables as TB
from outletlens.streaming.storage import run_folder

# Parameters of the scheduled reports.
REPORT_DAY = dt.date(2022, 8, 5)
USAGE_START, USAGE_END = dt.date(2022, 8, 1), dt.date(2022, 8, 15)
STOCK_START, STOCK_END = dt.date(2022, 1, 1), dt.date(2023, 6, 30)
FRESHNESS_MONTH = "august"
PACKING_FRESHNESS_MONTH, PACKING_FRESHNESS_YEAR = "AUG", 2022
TOP_K = 10
LEAST_MISSED_ORDERS = 5
RECALLED_DAY = dt.date(2022, 8, 6)
LAST_ACCOUNTING_EXPORT = dt.datetime(2022, 9, 1)


def _sql_date(d: dt.date) -> str:
    return f"DATE '{d.isoformat()}'"


# ---------------------------------------------------------------- loads

def delivery_load(spark: SparkSession, folder: str) -> DataFrame:
    """Delivery exports to the typed delivery table: one row per input row, none removed."""
    return Feeds(spark, folder).delivery


def packing_load(spark: SparkSession, folder: str) -> DataFrame:
    """Kitchen timing exports to the packing table."""
    return Feeds(spark, folder).packing


def order_summary_load(spark: SparkSession, folder: str) -> DataFrame:
    """Order-summary workbooks to the orders table: one row per order number."""
    return Feeds(spark, folder).orders


def consumption_load(spark: SparkSession, folder: str) -> DataFrame:
    """Order-wise usage workbooks to the consumption table."""
    return Feeds(spark, folder).consumption


def stock_load(spark: SparkSession, folder: str) -> DataFrame:
    """Closing-stock uploads to the stock table: one row per counted, non-zero stock line."""
    return Feeds(spark, folder).stock


FEED_TABLES = {"orders": TB.ORDER_FEED, "consumption": TB.CONSUMPTION_FEED, "delivery": TB.DELIVERY_FEED,
               "packing": TB.PACKING_FEED, "stock": TB.STOCK_FEED}


def daily_load(spark: SparkSession, folder: str) -> DataFrame:
    """All feeds' export files loaded into one new store, and the ledger of what was loaded."""
    f = Feeds(spark, folder)
    return DL.load_new_files({name: f.raw(table) for name, table in FEED_TABLES.items()}, f.outlets,
                             run_folder(spark, "daily_load"))


def export_recall(spark: SparkSession, folder: str, files: Sequence[str] | None = None) -> DataFrame:
    """Load all export files into a new store, take ``files`` back, and list the rows that this changes.

    Without ``files``, those of all feeds that were exported on ``RECALLED_DAY`` are taken back.
    """
    f, store = Feeds(spark, folder), run_folder(spark, "export_recall")
    exports = {name: f.raw(table) for name, table in FEED_TABLES.items()}
    DL.load_new_files(exports, f.outlets, store)
    if files is not None:
        return DL.take_back_files(spark.createDataFrame([(name,) for name in files], "source_file string"), store)
    of_day = [raw.where(F.to_date("file_modified") == F.lit(RECALLED_DAY)).select("source_file") for raw in exports.values()]
    return DL.take_back_files(reduce(DataFrame.union, of_day), store)


EXPORT_RECALL_SQL = DL.EXPORT_RECALL_SQL.replace("$day", _sql_date(RECALLED_DAY))
DAILY_LOAD_SQL = DL.DAILY_LOAD_SQL
DELIVERY_LOAD_SQL = L.CLEAN_DELIVERY_SQL
PACKING_LOAD_SQL = L.CLEAN_PACKING_SQL
ORDER_SUMMARY_LOAD_SQL = L.CLEAN_ORDER_SUMMARY_SQL
CONSUMPTION_LOAD_SQL = L.CLEAN_CONSUMPTION_SQL
STOCK_LOAD_SQL = L.CLEAN_STOCK_SQL


# ---------------------------------------------------------------- standing reports

def composite_item_report(spark: SparkSession, folder: str) -> DataFrame:
    """One day's material usage per outlet, sales channel and payment mode, in the accounting
    import template, sorted by material.
    """
    f = Feeds(spark, folder)
    orders = L.clean_orders_of_day(f.raw(TB.ORDER_FEED), REPORT_DAY)
    return R.composite_item_report(orders, f.consumption, f.delivery, REPORT_DAY)


def composite_item_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """The composite-item export for every order date at once, sorted by date and material."""
    f = Feeds(spark, folder)
    return R.composite_item_backfill(f.orders, f.consumption, f.delivery).drop("order_date")


def consumption_report(spark: SparkSession, folder: str) -> DataFrame:
    """Usage per material, outlet and category between two dates, both included."""
    f = Feeds(spark, folder)
    return R.consumption_report(f.consumption, f.categories, USAGE_START, USAGE_END)


def stock_report(spark: SparkSession, folder: str) -> DataFrame:
    """Stock per material, outlet and category, summed over every count between two days."""
    f = Feeds(spark, folder)
    return R.stock_report(f.stock, f.categories, STOCK_START, STOCK_END)


def order_freshness(spark: SparkSession, folder: str) -> DataFrame:
    """Latest loaded order date and the outlets with orders on it, numbered by name."""
    return R.order_freshness(Feeds(spark, folder).orders)


def consumption_freshness(spark: SparkSession, folder: str) -> DataFrame:
    """Latest usage date and the (trimmed) outlets with usage rows on it."""
    return R.consumption_freshness(Feeds(spark, folder).consumption)


def delivery_freshness(spark: SparkSession, folder: str) -> DataFrame:
    """Latest delivery day within a month (of one year, or of all years) and its outlets."""
    return R.delivery_freshness(Feeds(spark, folder).delivery, FRESHNESS_MONTH)


def packing_freshness(spark: SparkSession, folder: str) -> DataFrame:
    """Latest packing day within a month and the outlets with packing records on it."""
    return R.packing_freshness(Feeds(spark, folder).packing, PACKING_FRESHNESS_MONTH,
                               PACKING_FRESHNESS_YEAR)


def delivery_load_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Dates, rows per outlet and total rows of the loaded delivery table."""
    return R.delivery_load_summary(Feeds(spark, folder).delivery)


def packing_load_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Dates, rows per outlet and total rows of the loaded packing table."""
    return R.packing_load_summary(Feeds(spark, folder).packing)


def order_summary_load_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Dates, rows per outlet and total rows of the loaded order summary table."""
    return R.order_summary_load_summary(Feeds(spark, folder).orders)


def consumption_load_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Dates, rows per outlet and total rows of the loaded consumption table."""
    return R.consumption_load_summary(Feeds(spark, folder).consumption)


def stock_load_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Dates, rows per outlet and total rows of the loaded stock table."""
    return R.stock_load_summary(Feeds(spark, folder).stock)


COMPOSITE_ITEM_REPORT_SQL = R.COMPOSITE_ITEM_REPORT_SQL.replace("$day", _sql_date(REPORT_DAY))
COMPOSITE_ITEM_BACKFILL_SQL = R.COMPOSITE_ITEM_BACKFILL_SQL
CONSUMPTION_REPORT_SQL = (R.CONSUMPTION_REPORT_SQL.replace("$start", _sql_date(USAGE_START))
                          .replace("$end", _sql_date(USAGE_END)))
STOCK_REPORT_SQL = (R.STOCK_REPORT_SQL.replace("$start", _sql_date(STOCK_START))
                    .replace("$end", _sql_date(STOCK_END)))
ORDER_FRESHNESS_SQL = R.ORDER_FRESHNESS_SQL
CONSUMPTION_FRESHNESS_SQL = R.CONSUMPTION_FRESHNESS_SQL
DELIVERY_FRESHNESS_SQL = (R.DELIVERY_FRESHNESS_SQL.replace("$month", "'Aug'")
                          .replace("$year_filter", ""))
PACKING_FRESHNESS_SQL = (R.PACKING_FRESHNESS_SQL.replace("$month", "'Aug'")
                         .replace("$year_filter", f"AND year = {PACKING_FRESHNESS_YEAR}"))
DELIVERY_LOAD_SUMMARY_SQL = R.DELIVERY_LOAD_SUMMARY_SQL
PACKING_LOAD_SUMMARY_SQL = R.PACKING_LOAD_SUMMARY_SQL
ORDER_SUMMARY_LOAD_SUMMARY_SQL = R.ORDER_SUMMARY_LOAD_SUMMARY_SQL
CONSUMPTION_LOAD_SUMMARY_SQL = R.CONSUMPTION_LOAD_SUMMARY_SQL
STOCK_LOAD_SUMMARY_SQL = R.STOCK_LOAD_SUMMARY_SQL


# ---------------------------------------------------------------- deliveries

def delivery_punctuality_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Late, on-time and unknown deliveries per trimmed outlet and day of order creation."""
    return D.delivery_punctuality_daily(Feeds(spark, folder).delivery)


def delivery_stage_times(spark: SparkSession, folder: str) -> DataFrame:
    """Count and mean of each stage gap per trimmed outlet and month of creation."""
    return D.delivery_stage_times(Feeds(spark, folder).delivery)


def delivery_agent_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Deliveries, late deliveries and mean in-range ride seconds per agent and day."""
    return D.delivery_agent_daily(Feeds(spark, folder).delivery)


def delivery_late_by_channel(spark: SparkSession, folder: str) -> DataFrame:
    """Late share per sales channel and month; deliveries without an order have no channel."""
    f = Feeds(spark, folder)
    return D.delivery_late_by_channel(f.delivery, f.orders)


def payment_mode_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Deliveries and billed total per outlet, month and normalised payment mode."""
    return D.payment_mode_mix(Feeds(spark, folder).delivery)


def coupon_usage(spark: SparkSession, folder: str) -> DataFrame:
    """Uses, discount and billed total per coupon code (trimmed, case kept) and month."""
    return D.coupon_usage(Feeds(spark, folder).delivery)


def cancelled_deliveries_monthly(spark: SparkSession, folder: str) -> DataFrame:
    """Cancelled deliveries (a cancel time is set) per outlet and month, with stated reasons."""
    return D.cancelled_deliveries_monthly(Feeds(spark, folder).delivery)


def delivery_hourly_load(spark: SparkSession, folder: str) -> DataFrame:
    """Deliveries and late deliveries per outlet, weekday (1 = Monday) and hour of creation."""
    return D.delivery_hourly_load(Feeds(spark, folder).delivery)


def delivery_gap_seconds(spark: SparkSession, folder: str) -> DataFrame:
    """Per loaded row, the four clock-style gaps as signed seconds with whole days kept."""
    return D.delivery_gap_seconds(Feeds(spark, folder).delivery)


def duplicate_delivery_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Order ids exported in more than one row, with how many distinct versions and files."""
    return D.duplicate_delivery_rows(Feeds(spark, folder).raw(TB.DELIVERY_FEED))


def approx_ride_time_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Exact count and approximate median and 90th percentile of ride seconds (0 to < 1 day)
    per trimmed outlet and month.
    """
    return K.approx_ride_time_quantiles(Feeds(spark, folder).delivery)


def delivery_platform_weekly(spark: SparkSession, folder: str) -> DataFrame:
    """On-time share and mean true lateness per delivery platform and week of creation."""
    return D.delivery_platform_weekly(Feeds(spark, folder).delivery)


DELIVERY_PLATFORM_WEEKLY_SQL = D.DELIVERY_PLATFORM_WEEKLY_SQL
DELIVERY_PUNCTUALITY_DAILY_SQL = D.DELIVERY_PUNCTUALITY_DAILY_SQL
DELIVERY_STAGE_TIMES_SQL = D.DELIVERY_STAGE_TIMES_SQL
DELIVERY_AGENT_DAILY_SQL = D.DELIVERY_AGENT_DAILY_SQL
DELIVERY_LATE_BY_CHANNEL_SQL = D.DELIVERY_LATE_BY_CHANNEL_SQL
PAYMENT_MODE_MIX_SQL = D.PAYMENT_MODE_MIX_SQL
COUPON_USAGE_SQL = D.COUPON_USAGE_SQL
CANCELLED_DELIVERIES_MONTHLY_SQL = D.CANCELLED_DELIVERIES_MONTHLY_SQL
DELIVERY_HOURLY_LOAD_SQL = D.DELIVERY_HOURLY_LOAD_SQL
DELIVERY_GAP_SECONDS_SQL = D.DELIVERY_GAP_SECONDS_SQL
DUPLICATE_DELIVERY_ROWS_SQL = D.DUPLICATE_DELIVERY_ROWS_SQL


# ---------------------------------------------------------------- kitchen

def packing_bucket_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Packed orders per outlet and ten-minute packing-time bucket."""
    return K.packing_bucket_histogram(Feeds(spark, folder).packing)


def packing_daily_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Orders and true (unwrapped) packing seconds per outlet and day of acceptance."""
    return K.packing_daily_stats(Feeds(spark, folder).packing)


def packing_slow_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Orders in the top bucket (over three hours once wrapped, so ready-before-accepted too)."""
    return K.packing_slow_orders(Feeds(spark, folder).packing)


def unknown_outlet_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Raw kitchen and stock rows whose outlet id is null or missing from the directory."""
    f = Feeds(spark, folder)
    return K.unknown_outlet_rows(f.raw(TB.PACKING_FEED), f.raw(TB.STOCK_FEED), f.outlets)


def packing_rows_dropped(spark: SparkSession, folder: str) -> DataFrame:
    """Kitchen rows the packing load does not keep: 'repeat' or 'missing time'."""
    return K.packing_rows_dropped(Feeds(spark, folder).raw(TB.PACKING_FEED))


def approx_packing_time_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Exact order count and approximate median and 90th percentile of true packing seconds."""
    return K.approx_packing_time_quantiles(Feeds(spark, folder).packing)


PACKING_BUCKET_HISTOGRAM_SQL = K.PACKING_BUCKET_HISTOGRAM_SQL
PACKING_DAILY_STATS_SQL = K.PACKING_DAILY_STATS_SQL
PACKING_SLOW_ORDERS_SQL = K.PACKING_SLOW_ORDERS_SQL
UNKNOWN_OUTLET_ROWS_SQL = K.UNKNOWN_OUTLET_ROWS_SQL
PACKING_ROWS_DROPPED_SQL = K.PACKING_ROWS_DROPPED_SQL


# ---------------------------------------------------------------- orders and usage

def order_channel_mix_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Orders, order value, discount and cancellations per outlet, day and sales channel."""
    return S.order_channel_mix_daily(Feeds(spark, folder).orders)


def order_status_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Orders per outlet, day and order status (null its own group)."""
    return S.order_status_daily(Feeds(spark, folder).orders)


def order_hourly_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Orders and order value per outlet, weekday (1 = Monday) and hour of creation."""
    return S.order_hourly_profile(Feeds(spark, folder).orders)


def dish_orders_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct orders containing each dish per trimmed outlet and day."""
    return S.dish_orders_daily(Feeds(spark, folder).consumption)


def consumption_daily_material(spark: SparkSession, folder: str) -> DataFrame:
    """Usage and row count per trimmed outlet, day, material and unit."""
    return S.consumption_daily_material(Feeds(spark, folder).consumption)


def consumption_by_category_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Usage per trimmed outlet, day, material category and unit."""
    f = Feeds(spark, folder)
    return S.consumption_by_category_daily(f.consumption, f.categories)


def top_materials_by_outlet(spark: SparkSession, folder: str) -> DataFrame:
    """The ``k`` most used materials per trimmed outlet between two dates (both included)."""
    return S.top_materials_by_outlet(Feeds(spark, folder).consumption, USAGE_START, USAGE_END,
                                     TOP_K)


def uncategorised_materials(spark: SparkSession, folder: str) -> DataFrame:
    """Materials of the usage and stock tables with no exact category name, and their rows."""
    f = Feeds(spark, folder)
    return S.uncategorised_materials(f.consumption, f.stock, f.categories)


def material_unit_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Materials reported in two or more units across usage and stock, with the units sorted."""
    f = Feeds(spark, folder)
    stock = L.clean_stock(f.raw(TB.STOCK_FEED), f.outlets, keep_unit=True)
    return S.material_unit_conflicts(f.consumption, stock)


def approx_distinct_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct customer phones per outlet and month, from a mergeable sketch."""
    f = Feeds(spark, folder)
    return S.approx_distinct_customers(S.orders_with_phone(f.raw(TB.ORDER_FEED)))


ORDER_CHANNEL_MIX_DAILY_SQL = S.ORDER_CHANNEL_MIX_DAILY_SQL
ORDER_STATUS_DAILY_SQL = S.ORDER_STATUS_DAILY_SQL
ORDER_HOURLY_PROFILE_SQL = S.ORDER_HOURLY_PROFILE_SQL
DISH_ORDERS_DAILY_SQL = S.DISH_ORDERS_DAILY_SQL
CONSUMPTION_DAILY_MATERIAL_SQL = S.CONSUMPTION_DAILY_MATERIAL_SQL
CONSUMPTION_BY_CATEGORY_DAILY_SQL = S.CONSUMPTION_BY_CATEGORY_DAILY_SQL
TOP_MATERIALS_BY_OUTLET_SQL = (S.TOP_MATERIALS_BY_OUTLET_SQL
                               .replace("$start", _sql_date(USAGE_START))
                               .replace("$end", _sql_date(USAGE_END)).replace("$k", str(TOP_K)))
UNCATEGORISED_MATERIALS_SQL = S.UNCATEGORISED_MATERIALS_SQL
MATERIAL_UNIT_CONFLICTS_SQL = S.MATERIAL_UNIT_CONFLICTS_SQL


# ---------------------------------------------------------------- stock

def stock_latest_by_outlet(spark: SparkSession, folder: str) -> DataFrame:
    """Each outlet's most recent count, per material (rows sharing that minute add up)."""
    return ST.stock_latest_by_outlet(Feeds(spark, folder).stock)


def stock_negative_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Counts recorded below zero, for correction."""
    return ST.stock_negative_rows(Feeds(spark, folder).stock)


def stock_vs_consumption_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Closing stock against usage on the day of the most recent stock count."""
    f = Feeds(spark, folder)
    day = f.stock.select(F.max(F.to_date("snapshot_time"))).scalar()
    return ST.stock_vs_consumption_daily(f.stock, f.consumption, day)


STOCK_LATEST_BY_OUTLET_SQL = ST.STOCK_LATEST_BY_OUTLET_SQL
STOCK_NEGATIVE_ROWS_SQL = ST.STOCK_NEGATIVE_ROWS_SQL
STOCK_VS_CONSUMPTION_DAILY_SQL = ST.STOCK_VS_CONSUMPTION_DAILY_SQL.replace(
    "$day", "(SELECT max(CAST(snapshot_time AS DATE)) FROM stock)")


# ---------------------------------------------------------------- quality and scorecard

def _raw_feeds(f: Feeds) -> dict[str, DataFrame]:
    return {"orders": f.raw(TB.ORDER_FEED), "consumption": f.raw(TB.CONSUMPTION_FEED),
            "delivery": f.raw(TB.DELIVERY_FEED), "packing": f.raw(TB.PACKING_FEED),
            "stock": f.raw(TB.STOCK_FEED)}


def order_consumption_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Order numbers found in only one of the orders and usage tables, with that side's date
    (the earliest usage date on the usage side).
    """
    f = Feeds(spark, folder)
    return Q.order_consumption_reconciliation(f.orders, f.consumption)


def delivery_order_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Delivery ids with no order, and platform ids of delivery orders with no delivery row."""
    f = Feeds(spark, folder)
    return Q.delivery_order_reconciliation(f.delivery, f.orders)


def order_duplicates_dropped(spark: SparkSession, folder: str) -> DataFrame:
    """Order rows that first-row deduplication sets aside, with the file of the kept row."""
    return Q.order_duplicates_dropped(Feeds(spark, folder).raw(TB.ORDER_FEED))


def consumption_rows_dropped(spark: SparkSession, folder: str) -> DataFrame:
    """Usage rows the consumption load discards, counted per workbook and reason."""
    return Q.consumption_rows_dropped(Feeds(spark, folder).raw(TB.CONSUMPTION_FEED))


def late_arriving_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Rows exported one or more days after their business date, per feed and delay."""
    return Q.late_arriving_rows(_raw_feeds(Feeds(spark, folder)))


def export_file_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """One line per exported file: feed, data rows, modification time and business dates."""
    return Q.export_file_inventory(_raw_feeds(Feeds(spark, folder)))


def parse_failures(spark: SparkSession, folder: str) -> DataFrame:
    """Raw rows of every feed with non-empty cells that fail to parse, and which cells."""
    return Q.parse_failures(_raw_feeds(Feeds(spark, folder)))


def outlet_freshness_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Latest business date and row count per feed and trimmed outlet."""
    f = Feeds(spark, folder)
    return Q.outlet_freshness_matrix(f.orders, f.consumption, f.delivery, f.packing, f.stock)


def missing_outlet_days(spark: SparkSession, folder: str) -> DataFrame:
    """Days between the first and last order date on which a directory outlet has no orders."""
    f = Feeds(spark, folder)
    return Q.missing_outlet_days(f.orders, f.outlets)


def outlet_daily_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """One row per trimmed outlet and day present in any feed."""
    f = Feeds(spark, folder)
    return SC.outlet_daily_kpis(f.orders, f.delivery, f.packing, f.consumption)


ORDER_CONSUMPTION_RECONCILIATION_SQL = Q.ORDER_CONSUMPTION_RECONCILIATION_SQL
DELIVERY_ORDER_RECONCILIATION_SQL = Q.DELIVERY_ORDER_RECONCILIATION_SQL
ORDER_DUPLICATES_DROPPED_SQL = Q.ORDER_DUPLICATES_DROPPED_SQL
CONSUMPTION_ROWS_DROPPED_SQL = Q.CONSUMPTION_ROWS_DROPPED_SQL
LATE_ARRIVING_ROWS_SQL = Q.LATE_ARRIVING_ROWS_SQL
EXPORT_FILE_INVENTORY_SQL = Q.EXPORT_FILE_INVENTORY_SQL
OUTLET_FRESHNESS_MATRIX_SQL = Q.OUTLET_FRESHNESS_MATRIX_SQL
PARSE_FAILURES_SQL = Q.PARSE_FAILURES_SQL
MISSING_OUTLET_DAYS_SQL = Q.MISSING_OUTLET_DAYS_SQL
OUTLET_DAILY_KPIS_SQL = SC.OUTLET_DAILY_KPIS_SQL


# ---------------------------------------------------------------- models

def material_demand_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Next week's daily usage per outlet and material from each outlet's recent history."""
    f = Feeds(spark, folder)
    return FC.material_demand_forecast(f.consumption, f.orders)


def delivery_delay_model(spark: SparkSession, folder: str) -> DataFrame:
    """Late-delivery probabilities from a model trained on the earlier 80% of deliveries."""
    f = Feeds(spark, folder)
    return DM.delivery_delay_model(f.delivery, f.orders)


def stock_days_of_cover(spark: SparkSession, folder: str) -> DataFrame:
    """How many days each outlet's latest stock lasts at next week's forecast usage."""
    f = Feeds(spark, folder)
    return ST.stock_days_of_cover(ST.stock_latest_by_outlet(f.stock),
                                  FC.material_demand_forecast(f.consumption, f.orders))


# ---------------------------------------------------------------- stock, kitchens and dishes compared

def composite_item_corrections(spark: SparkSession, folder: str) -> DataFrame:
    """Exported bill-of-materials quantities that files received since have changed."""
    f = Feeds(spark, folder)
    return CO.composite_item_corrections(f.raw(TB.ORDER_FEED), f.raw(TB.CONSUMPTION_FEED), f.raw(TB.DELIVERY_FEED),
                                         LAST_ACCOUNTING_EXPORT)


def stock_variance_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Each stock count next to the stock expected from the previous count less usage since."""
    f = Feeds(spark, folder)
    return SV.stock_variance_daily(f.stock_with_unit, f.consumption, f.units)


def materials_without_factor(spark: SparkSession, folder: str) -> DataFrame:
    """Materials and units of stock and usage that cannot be converted to base units."""
    f = Feeds(spark, folder)
    return U.materials_without_factor([f.stock_with_unit, f.consumption], f.units)


def kitchen_peak_load_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Greatest number of orders in preparation at once per kitchen and day, and when."""
    return KP.kitchen_peak_load_daily(Feeds(spark, folder).packing)


def recipe_differences(spark: SparkSession, folder: str) -> DataFrame:
    """Each outlet's material quantity per portion of a dish next to the chain's usual one."""
    f = Feeds(spark, folder)
    return DI.recipe_differences(f.consumption, f.units)


def dishes_ordered_together(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of dishes bought in one order, and how much more often than by chance."""
    return DI.dishes_ordered_together(Feeds(spark, folder).consumption)


def dish_portions_left(spark: SparkSession, folder: str) -> DataFrame:
    """Portions of each dish that every outlet can still cook from its latest stock count."""
    f = Feeds(spark, folder)
    stock = L.clean_stock(f.raw(TB.STOCK_FEED), f.outlets, keep_unit=True, keep_zero=True)
    return DI.dish_portions_left(stock, f.consumption, f.units)


DISH_PORTIONS_LEFT_SQL = DI.DISH_PORTIONS_LEFT_SQL
COMPOSITE_ITEM_CORRECTIONS_SQL = CO.COMPOSITE_ITEM_CORRECTIONS_SQL.replace(
    "$cutoff", f"TIMESTAMP '{LAST_ACCOUNTING_EXPORT}'")
STOCK_VARIANCE_DAILY_SQL = SV.STOCK_VARIANCE_DAILY_SQL
MATERIALS_WITHOUT_FACTOR_SQL = SV.STOCK_AND_USAGE_SQL + U.MATERIALS_WITHOUT_FACTOR_SQL
KITCHEN_PEAK_LOAD_DAILY_SQL = KP.KITCHEN_PEAK_LOAD_DAILY_SQL
RECIPE_DIFFERENCES_SQL = DI.RECIPE_DIFFERENCES_SQL
DISHES_ORDERED_TOGETHER_SQL = DI.DISHES_ORDERED_TOGETHER_SQL


# ---------------------------------------------------------------- orders followed up

def order_journey(spark: SparkSession, folder: str) -> DataFrame:
    """Seconds of each order in the kitchen, waiting for its rider and on the road."""
    f = Feeds(spark, folder)
    return OF.order_journey(f.orders, f.packing, OF.latest_deliveries(f.raw(TB.DELIVERY_FEED)))


def platform_settlement(spark: SparkSession, folder: str) -> DataFrame:
    """What each delivery order was billed next to what its delivery platform charged."""
    f = Feeds(spark, folder)
    orders = keep_last(L.order_summary_parsed(f.raw(TB.ORDER_FEED), extra=("grand_total",)), ["order_no"],
                       ["file_modified", "source_file", "sheet_row"])
    return OF.platform_settlement(orders, OF.latest_deliveries(f.raw(TB.DELIVERY_FEED)))


def order_outages(spark: SparkSession, folder: str) -> DataFrame:
    """Times without orders at outlets and channels that usually have some then."""
    return OF.order_outages(Feeds(spark, folder).orders, LEAST_MISSED_ORDERS)


def sales_journal_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Balanced sales entries per outlet and day, also written as one CSV per order date."""
    orders = L.clean_order_summary(Feeds(spark, folder).raw(TB.ORDER_FEED), extra=SJ.JOURNAL_COLUMNS)
    run = run_folder(spark, "sales_journal_daily")
    journal = SJ.sales_journal_daily(orders).checkpoint()
    SJ.write_sales_journal(journal, f"{run}/journal")
    return journal


ORDER_JOURNEY_SQL = OF.ORDER_JOURNEY_SQL
PLATFORM_SETTLEMENT_SQL = OF.PLATFORM_SETTLEMENT_SQL
ORDER_OUTAGES_SQL = OF.ORDER_OUTAGES_SQL.replace("$least", str(LEAST_MISSED_ORDERS))
SALES_JOURNAL_DAILY_SQL = SJ.SALES_JOURNAL_DAILY_SQL
