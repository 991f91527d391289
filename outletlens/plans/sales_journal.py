"""Daily sales entries for the accounts, balanced to zero per outlet and day."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from outletlens.functions import text as T
from outletlens.plans import loads as L
from outletlens.plans.reports import _with
from outletlens.sources import sinks

# Exported order columns that the journal needs besides the orders table.
JOURNAL_COLUMNS = ("total_tax", "round_off", "grand_total", "payment_type")
# Each account, the order column it adds up and its side: credits are positive.
ACCOUNTS = [("Sales", "my_amount", 1), ("Discount", "total_discount", -1), ("Delivery charge", "delivery_charge", 1),
            ("Container charge", "container_charge", 1), ("GST", "total_tax", 1), ("Rounding", "round_off", 1)]


def sales_journal_daily(orders: DataFrame) -> DataFrame:
    """Amount per outlet, order date and account of the successful orders.

    ``orders`` is the orders table with ``JOURNAL_COLUMNS`` as exported.  Payments are debits on an
    account per payment type; 'Difference' is whatever the other entries lack to add up to zero.
    Missing amounts count as zero, and orders without a date are booked together.
    """
    def amount(column):
        value = T.to_decimal(column) if column in JOURNAL_COLUMNS else F.col(column)
        return F.coalesce(F.sum(value), F.lit(0)).alias(column)

    kind = F.coalesce(F.nullif(F.trim("payment_type"), F.lit("")), F.lit("unknown"))
    paid = orders.where("status = 'Success'").groupBy(
        F.trim("outlet").alias("outlet"), "order_date", F.concat(F.lit("Paid "), kind).alias("paid")).agg(
        *[amount(column) for _, column, _ in ACCOUNTS], amount("grand_total"))
    entries = [(F.lit(account), F.col(column) * side) for account, column, side in ACCOUNTS]
    entries.append((F.col("paid"), -F.col("grand_total")))
    entries.append((F.lit("Difference"), -sum((value for _, value in entries), F.lit(0))))
    rows = paid.select("outlet", "order_date", F.inline(F.array(*[
        F.struct(account.alias("account"), value.cast("decimal(28,4)").alias("amount")) for account, value in entries])))
    return rows.groupBy("outlet", "order_date", "account").agg(F.sum("amount").cast("decimal(28,4)").alias("amount"))


def write_sales_journal(journal: DataFrame, path: str) -> None:
    """Write the journal as one CSV per order date under ``path``, by outlet and account."""
    sinks.write_per_date(journal, path, "order_date", sort_by=["outlet", "account"])


_ENTRIES_SQL = [(f"'{account}'", f"{'-' if side < 0 else ''}COALESCE(TRY_CAST({column} AS DECIMAL(18,4)), 0)")
                for account, column, side in ACCOUNTS]
_ENTRIES_SQL.append(("'Paid ' || COALESCE(NULLIF(trim(payment_type), ''), 'unknown')",
                     "-COALESCE(TRY_CAST(grand_total AS DECIMAL(18,4)), 0)"))

SALES_JOURNAL_DAILY_SQL = _with(parsed=L.order_summary_parsed_sql(", " + ", ".join(JOURNAL_COLUMNS))) + f"""
, orders AS (SELECT * FROM parsed QUALIFY row_number() OVER (PARTITION BY order_no ORDER BY source_file, sheet_row) = 1),
entries AS ({" UNION ALL ".join(
    f"SELECT trim(outlet) AS outlet, order_date, {account} AS account, {value} AS amount FROM orders WHERE status = 'Success'"
    for account, value in _ENTRIES_SQL)})
SELECT outlet, order_date, account, sum(amount) AS amount FROM entries GROUP BY ALL
UNION ALL SELECT outlet, order_date, 'Difference', -sum(amount) FROM entries GROUP BY ALL
"""
