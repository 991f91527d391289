"""Cleaning pipelines of the five export feeds.

Each ``clean_*`` function takes the raw feed (every cell as text, plus ``source_file``, the
row position and ``file_modified``) and returns the typed table that reports read.  They are
pure DataFrame transformations: one projection per feed, plus a windowed first-row filter
where a feed is deduplicated and a broadcast lookup where an outlet id is named.  Nothing is
collected and no Python runs per row.

``quarantine_*`` functions return the rows whose non-empty cells did not parse, so that a
load can keep them aside instead of silently storing nulls.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from outletlens.functions import text as T
from outletlens.functions import timeparts as TP
from outletlens.operators.dedup import keep_first
from outletlens.operators.lookup import outlet_lookup, small_side

MONEY = T.MONEY
FIRST_DATA_SHEET_ROW = 6
BANNER_SHEET_ROW = 2
# Workbooks whose banners may be broadcast to every task (about 100 bytes each).
BANNER_BROADCAST_MAX_ROWS = 1_000_000

# Columns of each raw export, in export order.
RAW_DELIVERY_COLUMNS = [
    "order_id", "quantity", "customer_name", "customer_mobile", "store_name", "subtotal",
    "total", "discount", "distance_m", "delivery_charge", "packing_charge", "coupon",
    "payment_mode", "service_mode", "status", "platform", "delivery_slot_start",
    "delivery_slot_end", "cancel_reason", "created_at", "accepted_at", "cancelled_at",
    "started_preapring_at", "expected_prepared_at", "prepared_at", "ready_for_pickup_at",
    "dispatched_at", "delivered_at", "delivery_agent",
]
RAW_PACKING_COLUMNS = ["order_id", "restaurant_id", "accepted_time", "mark_ready_time"]
RAW_ORDER_COLUMNS = [
    "order_no", "client_order_id", "order_type", "sub_order_type", "customer_name",
    "customer_phone", "gstin", "customer_address", "delivery_boy", "delivery_boy_number",
    "items", "my_amount", "total_discount", "delivery_charge", "container_charge", "total_tax",
    "round_off", "grand_total", "payment_type", "payment_description", "status", "created",
    "sequence_name",
]
RAW_CONSUMPTION_COLUMNS = [
    "order_no", "order_type", "payment_type", "order_date", "item_name", "item_qty",
    "total_selling_price", "raw_material", "rm_qty", "unit", "total_avg", "purchase_price",
    "unnamed_11", "unnamed_12",
]
RAW_STOCK_COLUMNS = ["raw_material", "existing_stock", "unit", "current_stock", "comments"]

# Delivery export columns, by header name, in stored order.
DELIVERY_TEXT = ["order_id", "customer_name", "customer_mobile", "store_name", "coupon",
                 "payment_mode", "service_mode", "platform", "cancel_reason", "delivery_agent"]
DELIVERY_MONEY = ["subtotal", "total", "discount", "distance_m", "delivery_charge",
                  "packing_charge"]
DELIVERY_TIMES = ["delivery_slot_start", "delivery_slot_end", "created_at", "accepted_at",
                  "cancelled_at", "started_preapring_at", "expected_prepared_at", "prepared_at",
                  "ready_for_pickup_at", "dispatched_at", "delivered_at"]

DELIVERY_COLUMNS = [
    "order_id", "quantity", "customer_name", "customer_mobile", "outlet", "subtotal", "total",
    "discount", "distance_m", "delivery_charge", "packing_charge", "coupon", "payment_mode",
    "service_mode", "status", "platform", "delivery_slot_start", "delivery_slot_end",
    "cancel_reason", "created_at", "accepted_at", "cancelled_at", "started_preparing_at",
    "expected_prepared_at", "prepared_at", "ready_for_pickup_at", "dispatched_at",
    "delivered_at", "delivery_agent", "year", "month", "day", "td_slo_del", "td_dip_del",
    "td_dip_slo", "td_rpick_dip", "source_file", "row_no",
]

PACKING_COLUMNS = ["order_id", "restaurant_id", "accepted_time", "mark_ready_time", "day",
                   "year", "month", "time_diff", "outlet", "time_range"]

ORDER_COLUMNS = ["order_no", "client_order_id", "order_type", "channel", "customer_name",
                 "customer_address", "my_amount", "total_discount", "delivery_charge",
                 "container_charge", "status", "order_date", "created", "outlet"]
ORDER_MONEY = ["my_amount", "total_discount", "delivery_charge", "container_charge"]

CONSUMPTION_COLUMNS = ["order_no", "outlet", "order_type", "payment_type", "order_date",
                       "item_name", "item_qty", "total_selling_price", "raw_material", "rm_qty",
                       "unit", "source_file", "sheet_row"]

STOCK_COLUMNS = ["raw_material", "existing_stock", "snapshot_time", "outlet", "source_file",
                 "row_no"]


def _failed(raw, parsed):
    """A present, non-empty cell whose parsed value is null."""
    return raw.isNotNull() & (raw != F.lit("")) & parsed.isNull()


# ---------------------------------------------------------------- delivery

def delivery_parsed(raw: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Typed delivery cells, before the derived columns; ``extra`` raw columns pass through."""
    cols = [T.blank_to_null(c).alias(c) for c in DELIVERY_TEXT]
    # An empty cell is neither a number nor a time, so these come out null as well.
    cols.append(T.to_int("quantity").alias("quantity"))
    cols += [T.to_decimal(c).alias(c) for c in DELIVERY_MONEY]
    cols += [TP.parse_timestamp(c).alias(c) for c in DELIVERY_TIMES]
    cols += [F.col("source_file"), F.col("row_no").cast("int").alias("row_no"), *extra]
    return raw.select(*cols).withColumnRenamed("started_preapring_at", "started_preparing_at")


def clean_delivery(raw: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Delivery exports to the typed delivery table: one row per input row, none removed.

    Adds the year, month label and day of ``created_at``, the four clock-style stage
    durations and an on-time status computed from the slot end (the exported status is
    replaced).  A missing time gives null durations and a null status.  ``extra`` raw
    columns (such as ``file_modified``) are passed through after the table's columns.
    """
    # Each gap is a column first, as the clock values need it several times.
    p = delivery_parsed(raw, extra).select(
        "*",
        TP.gap_seconds("delivery_slot_end", "delivered_at").alias("_slo_del"),
        TP.gap_seconds("dispatched_at", "delivered_at").alias("_dip_del"),
        TP.gap_seconds("delivery_slot_end", "dispatched_at").alias("_dip_slo"),
        TP.gap_seconds("dispatched_at", "ready_for_pickup_at").alias("_rpick_dip"),
    )
    out = p.select(
        "*",
        F.year("created_at").alias("year"),
        TP.month_label("created_at").alias("month"),
        F.dayofmonth("created_at").alias("day"),
        TP.signed_clock_hours("_slo_del").alias("td_slo_del"),
        TP.ride_clock("_dip_del").alias("td_dip_del"),
        TP.dispatch_clock("_dip_slo").alias("td_dip_slo"),
        TP.dispatch_clock("_rpick_dip").alias("td_rpick_dip"),
    )
    out = out.withColumn("status", TP.delivery_status("td_slo_del")) \
             .withColumnRenamed("store_name", "outlet")
    return out.select(*DELIVERY_COLUMNS, *extra)


def quarantine_delivery(raw: DataFrame) -> DataFrame:
    """Delivery rows with at least one non-empty cell that failed to parse, and which."""
    checks = [("quantity", T.to_int(F.col("quantity")))]
    checks += [(c, T.to_decimal(F.col(c))) for c in DELIVERY_MONEY]
    checks += [(c, TP.parse_timestamp(F.col(c))) for c in DELIVERY_TIMES]
    return _quarantine(raw, checks, ["source_file", "row_no"])


def _quarantine(raw: DataFrame, checks, position) -> DataFrame:
    bad = F.array_compact(F.array(*[F.when(_failed(F.col(c), parsed), F.lit(c))
                                    for c, parsed in checks]))
    return raw.select(*position, bad.alias("failed_columns")) \
              .where(F.size("failed_columns") > 0)


# ---------------------------------------------------------------- packing

def packing_parsed(raw: DataFrame) -> DataFrame:
    """Packing rows with both times parsed ('d MMM yyyy HH:mm:ss'), before deduplication."""
    return raw.select(
        T.blank_to_null("order_id").alias("order_id"),
        F.col("restaurant_id").try_cast("int").alias("restaurant_id"),
        F.col("accepted_time").alias("_accepted_text"),
        TP.parse_timestamp(F.col("accepted_time"), TP.DAY_MONTH_NAME_TIMESTAMP).alias("accepted_time"),
        TP.parse_timestamp(F.col("mark_ready_time"), TP.DAY_MONTH_NAME_TIMESTAMP).alias("mark_ready_time"),
        "source_file", F.col("row_no").cast("int").alias("row_no"),
    )


def packing_candidates(raw: DataFrame, outlets: DataFrame) -> DataFrame:
    """Every kitchen row with its derived columns, before deduplication and completeness.

    The derived columns depend on the row alone, so deriving them before the first-row rule
    gives the same table while letting a stream keep candidates across batches.
    """
    p = packing_parsed(raw)
    wrapped = TP.wrapped_gap("accepted_time", "mark_ready_time")
    shaped = p.select(
        "order_id", "restaurant_id", "accepted_time", "mark_ready_time",
        F.dayofmonth("accepted_time").alias("day"),
        F.year("accepted_time").alias("year"),
        F.when(F.col("accepted_time").isNotNull(),
               F.split_part(F.col("_accepted_text"), F.lit(" "), F.lit(2))).alias("month"),
        TP.clock_hours(wrapped).alias("time_diff"),
        TP.duration_bucket(wrapped).alias("time_range"),
        "source_file", "row_no",
    )
    return outlet_lookup(shaped, "restaurant_id", outlets)


def complete_packing(candidates: DataFrame) -> DataFrame:
    """Kept candidates that have both times, in the packing table's columns."""
    return candidates.where(F.col("accepted_time").isNotNull()
                            & F.col("mark_ready_time").isNotNull()).select(*PACKING_COLUMNS)


def clean_packing(raw: DataFrame, outlets: DataFrame) -> DataFrame:
    """Kitchen timing exports to the packing table.

    The first row per order in file order is kept (all null ids count as one id), and only
    then are rows lacking either time dropped: an order whose first row is incomplete is
    lost, as the stored history has always done.  Adds the day, year and month word of the
    accepted time, the wrapped clock-style packing duration, its ten-minute bucket and the
    outlet name ('0' for ids missing from the directory).
    """
    first = keep_first(packing_candidates(raw, outlets), ["order_id"], ["source_file", "row_no"])
    return complete_packing(first)


def quarantine_packing(raw: DataFrame) -> DataFrame:
    """Kitchen rows whose non-empty accepted or ready time is not a 'd MMM yyyy HH:mm:ss' time."""
    checks = [(c, TP.parse_timestamp(F.col(c), TP.DAY_MONTH_NAME_TIMESTAMP))
              for c in ("accepted_time", "mark_ready_time")]
    return _quarantine(raw, checks, ["source_file", "row_no"])


# ---------------------------------------------------------------- workbooks

def attach_banner_outlet(raw: DataFrame, banner_col: str) -> DataFrame:
    """Data rows of each workbook with the outlet its banner names.

    The banner is the ``banner_col`` cell of sheet row 2.  Banners are one short row per
    workbook, read by a narrow scan and materialised once; up to
    ``BANNER_BROADCAST_MAX_ROWS`` workbooks (a bounded count) they are broadcast, so the
    data rows are labelled where they lie and never shuffled.  Beyond that the join is a shuffle join whose skewed partitions adaptive
    execution splits, so one very large workbook does not land in a single task.
    """
    # Copies of a banner row are identical, so the distinct pairs hold one banner per
    # workbook; a keys-only aggregation stays a hash aggregate.
    banners = (raw.where(F.col("sheet_row") == BANNER_SHEET_ROW)
                  .select(F.col("source_file").alias("_banner_file"),
                          F.col(banner_col).alias("_banner"))
                  .distinct())
    banners = small_side(banners, BANNER_BROADCAST_MAX_ROWS)
    data = raw.where(F.col("sheet_row") >= FIRST_DATA_SHEET_ROW)
    joined = data.join(banners, data["source_file"] == banners["_banner_file"], "left")
    return joined.withColumn("outlet", T.banner_outlet(F.col("_banner"))) \
                 .drop("_banner_file", "_banner")


def order_summary_parsed(raw: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Order-summary data rows typed and labelled, before first-row deduplication.

    ``extra`` raw columns are passed through, as exported, after the others.
    """
    rows = attach_banner_outlet(raw, "client_order_id")
    created = TP.truncate_to_minute(
        TP.parse_timestamp(T.blank_to_null("created")))
    text = ["order_no", "client_order_id", "order_type", "customer_name", "customer_address",
            "status"]
    return rows.select(
        *[T.blank_to_null(c).alias(c) for c in text],
        T.classify_channel(T.blank_to_null("sub_order_type")).alias("channel"),
        *[T.to_decimal(T.blank_to_null(c)).alias(c) for c in ORDER_MONEY],
        F.to_date(created).alias("order_date"),
        created.alias("created"),
        "outlet", "source_file", F.col("sheet_row").cast("int").alias("sheet_row"),
        "file_modified", T.blank_to_null("customer_phone").alias("customer_phone"), *extra,
    )


def clean_order_summary(raw: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Order-summary workbooks to the orders table: one row per order number.

    Outlet from the banner, sales channel, minute-precision creation time and its date; then
    the first row per order number in file and sheet-row order.  Cancelled orders stay.
    ``extra`` raw columns are passed through, as exported, after the table's columns.
    """
    parsed = order_summary_parsed(raw, extra)
    return keep_first(parsed, ["order_no"], ["source_file", "sheet_row"]).select(*ORDER_COLUMNS, *extra)


def clean_orders_of_day(raw: DataFrame, day) -> DataFrame:
    """The rows of ``clean_order_summary`` whose order date is ``day``, computed cheaply.

    Whether an order's first row falls on ``day`` depends on all of that order's rows, but
    only on those: the order numbers seen on ``day`` are found first and, once a bounded
    count shows them small, broadcast; only their rows are then shuffled and deduplicated.
    The whole orders table is scanned twice but never shuffled.
    """
    parsed = order_summary_parsed(raw)
    numbers = small_side(parsed.where(F.col("order_date") == F.lit(day))
                         .select(F.col("order_no").alias("_day_order_no")).distinct())
    rows = parsed.join(numbers, parsed["order_no"].eqNullSafe(numbers["_day_order_no"]),
                       "left_semi")
    first = keep_first(rows, ["order_no"], ["source_file", "sheet_row"])
    return first.where(F.col("order_date") == F.lit(day)).select(*ORDER_COLUMNS)


def quarantine_order_summary(raw: DataFrame) -> DataFrame:
    """Order data rows whose amounts or creation time are present but do not parse."""
    data = raw.where(F.col("sheet_row") >= FIRST_DATA_SHEET_ROW)
    checks = [(c, T.to_decimal(F.col(c))) for c in ORDER_MONEY]
    checks.append(("created", TP.parse_timestamp(F.col("created"))))
    return _quarantine(data, checks, ["source_file", "sheet_row"])


def consumption_parsed(raw: DataFrame) -> DataFrame:
    """Consumption data rows typed, with the outlet from the banner, before any filter."""
    rows = attach_banner_outlet(raw, "order_type")
    return rows.select(
        "order_no",
        T.replace_alias(F.col("outlet"), T.CONSUMPTION_OUTLET_ALIASES).alias("outlet"),
        "order_type", "payment_type",
        TP.parse_date(F.col("order_date")).alias("order_date"),
        "item_name",
        T.to_decimal(F.col("item_qty")).alias("item_qty"),
        T.amount_or_zero(F.col("total_selling_price")).alias("total_selling_price"),
        "raw_material",
        T.to_decimal(F.col("rm_qty")).alias("rm_qty"),
        "unit", "source_file", F.col("sheet_row").cast("int").alias("sheet_row"),
        "file_modified",
    )


def clean_consumption(raw: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Order-wise usage workbooks to the consumption table.

    Drops rows with no order number or one marked ``Cancelled`` (case-sensitive), with no
    forward fill and no deduplication; a ``-`` or missing price becomes zero.  Text is kept
    as exported.  ``extra`` parsed columns are passed through after the table's columns.
    """
    parsed = consumption_parsed(raw)
    kept = parsed.where(F.col("order_no").isNotNull() & ~T.contains_marker(F.col("order_no")))
    return kept.select(*CONSUMPTION_COLUMNS, *extra)


def quarantine_consumption(raw: DataFrame) -> DataFrame:
    """Usage data rows whose quantities, date or price are present but do not parse."""
    data = raw.where(F.col("sheet_row") >= FIRST_DATA_SHEET_ROW)
    checks = [("item_qty", T.to_decimal(F.col("item_qty"))),
              ("rm_qty", T.to_decimal(F.col("rm_qty"))),
              ("order_date", TP.parse_date(F.col("order_date"))),
              ("total_selling_price", T.amount_or_zero(F.col("total_selling_price")))]
    return _quarantine(data, checks, ["source_file", "sheet_row"])


# ---------------------------------------------------------------- stock

def stock_parsed(raw: DataFrame, outlets: DataFrame, keep_zero: bool = False) -> DataFrame:
    """Stock rows with outlet id, outlet name, typed stock and snapshot minute; none dropped.

    A stock of zero counts as missing unless ``keep_zero``.
    """
    quantity = T.to_decimal if keep_zero else T.quantity_or_null
    rows = raw.select(
        "raw_material",
        quantity(F.col("existing_stock")).alias("existing_stock"),
        TP.truncate_to_minute(F.col("file_modified")).alias("snapshot_time"),
        T.filename_outlet_id(F.col("source_file")).alias("outlet_id"),
        "source_file", F.col("row_no").cast("int").alias("row_no"), "unit",
    )
    return outlet_lookup(rows, "outlet_id", outlets)


def clean_stock(raw: DataFrame, outlets: DataFrame, keep_unit: bool = False,
                keep_zero: bool = False) -> DataFrame:
    """Closing-stock uploads to the stock table: one row per counted, non-zero stock line.

    The outlet id comes from the file name and is named from the directory ('0' when unknown
    or unreadable); '-', missing, non-numeric and zero stock rows are dropped while negative
    counts stay; the snapshot time is the file's modification minute.  ``keep_zero`` keeps
    materials that were counted as used up.
    """
    rows = stock_parsed(raw, outlets, keep_zero).where(F.col("existing_stock").isNotNull())
    cols = STOCK_COLUMNS + (["unit"] if keep_unit else [])
    return rows.select(*cols)


def quarantine_stock(raw: DataFrame) -> DataFrame:
    """Stock rows whose outlet id cannot be read from the file name or whose stock is not a number."""
    stock_text = F.col("existing_stock")
    bad_stock = stock_text.isNotNull() & (stock_text != F.lit("-")) \
        & stock_text.try_cast(MONEY).isNull()
    bad = F.array_compact(F.array(
        F.when(T.filename_outlet_id(F.col("source_file")).isNull(), F.lit("outlet_id")),
        F.when(bad_stock, F.lit("existing_stock"))))
    return raw.select("source_file", "row_no", bad.alias("failed_columns")) \
              .where(F.size("failed_columns") > 0)


# ---------------------------------------------------------------- the same results in SQL
#
# The same cleaning rules written as plain SQL over the raw feed tables (DuckDB dialect),
# used by the tests as an independent statement of what each load returns.

def _sql_iso_ts(x: str) -> str:
    return (rf"CASE WHEN regexp_full_match({x}, '\d{{4}}-\d{{2}}-\d{{2}} \d{{2}}:\d{{2}}:\d{{2}}') "
            rf"THEN try_strptime({x}, '%Y-%m-%d %H:%M:%S') END")


def _sql_day_month_ts(x: str) -> str:
    return (rf"CASE WHEN regexp_full_match({x}, '\d{{1,2}} [A-Za-z]{{3}} \d{{4}} \d{{2}}:\d{{2}}:\d{{2}}') "
            rf"THEN try_strptime({x}, '%d %b %Y %H:%M:%S') END")


def _sql_units(x: str) -> str:
    """Clock units (hours * 100 + minutes) of a non-negative number of seconds."""
    return f"((({x}) % 86400) // 3600 * 100 + (({x}) % 3600) // 60)"


def _sql_signed(d: str) -> str:
    return (f"(CASE WHEN ({d}) < 0 THEN -{_sql_units(f'-({d})')} "
            f"ELSE {_sql_units(d)} END) / 100.0")


def _sql_wrap(d: str) -> str:
    return f"((({d}) % 86400 + 86400) % 86400)"


_DELIVERY_GAPS = {
    "slo_del": "date_diff('second', delivery_slot_end, delivered_at)",
    "dip_del": "date_diff('second', dispatched_at, delivered_at)",
    "dip_slo": "date_diff('second', delivery_slot_end, dispatched_at)",
    "rpick_dip": "date_diff('second', dispatched_at, ready_for_pickup_at)",
}

def _clean_delivery_sql(extra: str = "") -> str:
    return f"""
SELECT order_id, quantity, customer_name, customer_mobile, outlet, subtotal, total, discount,
       distance_m, delivery_charge, packing_charge, coupon, payment_mode, service_mode,
       CASE WHEN td_slo_del >= 0.01 THEN 'Delay' WHEN td_slo_del <= 0 THEN 'Deliver on time' END
         AS status,
       platform, delivery_slot_start, delivery_slot_end, cancel_reason, created_at, accepted_at,
       cancelled_at, started_preparing_at, expected_prepared_at, prepared_at,
       ready_for_pickup_at, dispatched_at, delivered_at, delivery_agent,
       CAST(year(created_at) AS INTEGER) AS year, strftime(created_at, '%b') AS month,
       CAST(day(created_at) AS INTEGER) AS day,
       td_slo_del, td_dip_del, td_dip_slo, td_rpick_dip, source_file, row_no{extra}
FROM (
  SELECT p.*,
    {_sql_signed(_DELIVERY_GAPS['slo_del'])} AS td_slo_del,
    CASE WHEN {_DELIVERY_GAPS['dip_del']} >= 0 AND {_DELIVERY_GAPS['dip_del']} < 86400
         THEN {_sql_units(_DELIVERY_GAPS['dip_del'])} / 100.0 END AS td_dip_del,
    CASE WHEN {_DELIVERY_GAPS['dip_slo']} < 86400
         THEN {_sql_signed(_DELIVERY_GAPS['dip_slo'])} END AS td_dip_slo,
    CASE WHEN {_DELIVERY_GAPS['rpick_dip']} < 86400
         THEN {_sql_signed(_DELIVERY_GAPS['rpick_dip'])} END AS td_rpick_dip
  FROM (
    SELECT {', '.join(f"NULLIF({c}, '') AS {'outlet' if c == 'store_name' else c}" for c in DELIVERY_TEXT)},
      TRY_CAST(NULLIF(quantity, '') AS INTEGER) AS quantity,
      {', '.join(f"TRY_CAST(NULLIF({c}, '') AS DECIMAL(18,4)) AS {c}" for c in DELIVERY_MONEY)},
      {', '.join(_sql_iso_ts(f"NULLIF({c}, '')") + " AS " + ('started_preparing_at' if c == 'started_preapring_at' else c) for c in DELIVERY_TIMES)},
      source_file, CAST(row_no AS INTEGER) AS row_no{extra}
    FROM delivery_export
  ) p
) q
"""


CLEAN_DELIVERY_SQL = _clean_delivery_sql()
DELIVERY_WITH_EXPORT_TIME_SQL = _clean_delivery_sql(", file_modified")

_BUCKET_LIST = "[" + ", ".join(f"'{x}'" for x in TP.DURATION_BUCKET_LABELS) + "]"

PACKING_PARSED_SQL = f"""
SELECT NULLIF(order_id, '') AS order_id, CAST(restaurant_id AS INTEGER) AS restaurant_id,
       accepted_time AS accepted_text,
       {_sql_day_month_ts('accepted_time')} AS accepted_time,
       {_sql_day_month_ts('mark_ready_time')} AS mark_ready_time,
       source_file, CAST(row_no AS INTEGER) AS row_no
FROM packing_export
"""

CLEAN_PACKING_SQL = f"""
WITH parsed AS ({PACKING_PARSED_SQL}),
first_rows AS (
  SELECT * FROM parsed
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY source_file, row_no) = 1
),
complete AS (
  SELECT *, {_sql_wrap("date_diff('second', accepted_time, mark_ready_time)")} AS w
  FROM first_rows WHERE accepted_time IS NOT NULL AND mark_ready_time IS NOT NULL
)
SELECT order_id, restaurant_id, accepted_time, mark_ready_time,
       CAST(day(accepted_time) AS INTEGER) AS day, CAST(year(accepted_time) AS INTEGER) AS year,
       split_part(accepted_text, ' ', 2) AS month,
       {_sql_units('w')} / 100.0 AS time_diff,
       COALESCE(d.outlet_name, '0') AS outlet,
       {_BUCKET_LIST}[CAST(least(greatest(ceil((w // 60) / 10), 1), 19) AS INTEGER)] AS time_range
FROM complete c LEFT JOIN outlet_directory d ON c.restaurant_id = d.outlet_id
"""


def _sql_banner_rows(table: str, banner_col: str) -> str:
    return f"""
SELECT r.*, COALESCE(ltrim(regexp_extract(b.banner, '\\(([^)]*)\\)', 1)), '') AS outlet
FROM {table} r
LEFT JOIN (SELECT source_file AS banner_file, min({banner_col}) AS banner
           FROM {table} WHERE sheet_row = 2 GROUP BY source_file) b
  ON r.source_file = b.banner_file
WHERE r.sheet_row >= 6
"""


def order_summary_parsed_sql(extra: str = "") -> str:
    return f"""
SELECT NULLIF(order_no, '') AS order_no, NULLIF(client_order_id, '') AS client_order_id,
       NULLIF(order_type, '') AS order_type,
       CASE WHEN contains(NULLIF(sub_order_type, ''), 'Zomato') THEN 'Zomato'
            WHEN contains(NULLIF(sub_order_type, ''), 'Swiggy') THEN 'Swiggy'
            ELSE 'Autiler' END AS channel,
       NULLIF(customer_name, '') AS customer_name,
       NULLIF(customer_address, '') AS customer_address,
       {', '.join(f"TRY_CAST(NULLIF({c}, '') AS DECIMAL(18,4)) AS {c}" for c in ORDER_MONEY)},
       NULLIF(status, '') AS status,
       CAST(date_trunc('minute', {_sql_iso_ts("NULLIF(created, '')")}) AS DATE) AS order_date,
       date_trunc('minute', {_sql_iso_ts("NULLIF(created, '')")}) AS created,
       outlet, source_file, CAST(sheet_row AS INTEGER) AS sheet_row, file_modified,
       NULLIF(customer_phone, '') AS customer_phone{extra}
FROM ({_sql_banner_rows('order_export', 'client_order_id')}) rows_with_outlet
"""


ORDER_SUMMARY_PARSED_SQL = order_summary_parsed_sql()

CLEAN_ORDER_SUMMARY_SQL = f"""
SELECT {', '.join(ORDER_COLUMNS)}
FROM ({ORDER_SUMMARY_PARSED_SQL}) parsed
QUALIFY row_number() OVER (PARTITION BY order_no ORDER BY source_file, sheet_row) = 1
"""

CONSUMPTION_PARSED_SQL = f"""
SELECT order_no,
       CASE WHEN outlet = 'Harbour-E' THEN 'Harbour East' ELSE outlet END AS outlet,
       order_type, payment_type,
       CASE WHEN regexp_full_match(order_date, '\\d{{4}}-\\d{{2}}-\\d{{2}}')
            THEN CAST(try_strptime(order_date, '%Y-%m-%d') AS DATE) END AS order_date,
       item_name, TRY_CAST(item_qty AS DECIMAL(18,4)) AS item_qty,
       CASE WHEN total_selling_price IS NULL OR total_selling_price = '-' THEN CAST(0 AS DECIMAL(18,4))
            ELSE TRY_CAST(total_selling_price AS DECIMAL(18,4)) END AS total_selling_price,
       raw_material, TRY_CAST(rm_qty AS DECIMAL(18,4)) AS rm_qty, unit,
       source_file, CAST(sheet_row AS INTEGER) AS sheet_row, file_modified
FROM ({_sql_banner_rows('consumption_export', 'order_type')}) rows_with_outlet
"""

CLEAN_CONSUMPTION_SQL = f"""
SELECT {', '.join(CONSUMPTION_COLUMNS)}
FROM ({CONSUMPTION_PARSED_SQL}) parsed
WHERE order_no IS NOT NULL AND NOT contains(order_no, 'Cancelled')
"""

STOCK_PARSED_SQL = """
SELECT raw_material, existing_stock, snapshot_time, COALESCE(d.outlet_name, '0') AS outlet,
       source_file, row_no, unit, s.outlet_id
FROM (
  SELECT raw_material,
         CASE WHEN TRY_CAST(existing_stock AS DECIMAL(18,4)) <> 0
              THEN TRY_CAST(existing_stock AS DECIMAL(18,4)) END AS existing_stock,
         date_trunc('minute', file_modified) AS snapshot_time,
         TRY_CAST(split_part(split_part(regexp_extract(source_file, '([^/]*)$', 1), '_', 2), '-', 1)
                  AS INTEGER) AS outlet_id,
         source_file, CAST(row_no AS INTEGER) AS row_no, unit
  FROM stock_export
) s LEFT JOIN outlet_directory d ON s.outlet_id = d.outlet_id
"""

CLEAN_STOCK_SQL = f"""
SELECT {', '.join(STOCK_COLUMNS)} FROM ({STOCK_PARSED_SQL}) parsed WHERE existing_stock IS NOT NULL
"""
