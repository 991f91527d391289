"""Every version of an order's amounts and status, with its period of validity."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from outletlens.plans import loads as L

AUDITED = [*L.ORDER_MONEY, "status"]
EXPORT_ORDER = ["file_modified", "source_file", "sheet_row"]


def order_states(raw: DataFrame) -> DataFrame:
    """What each exported row says of its order: the input of ``order_versions``."""
    return L.order_summary_parsed(raw).where("order_no IS NOT NULL").select("order_no", *AUDITED, *EXPORT_ORDER)


def order_versions(states: DataFrame) -> DataFrame:
    """One row per order and version, numbered from 1 in the order of the exports.

    A row opens a version when an amount or the status differs from the row just before it;
    going back to earlier values opens another.  ``valid_to`` is when the next version begins,
    null for the last.  All rows are needed, also those that change nothing: a workbook that
    arrives late may put a change between two of them.
    """
    by_order = Window.partitionBy("order_no").orderBy(*EXPORT_ORDER)
    values = F.struct(*AUDITED)
    before = F.lag(values).over(by_order)
    opened = states.withColumn("opens", before.isNull() | ~before.eqNullSafe(values)).where("opens")
    return opened.select(
        "order_no", F.row_number().over(by_order).alias("version"), F.col("file_modified").alias("valid_from"),
        F.lead("file_modified").over(by_order).alias("valid_to"), *AUDITED, "source_file")


ORDER_HISTORY_SQL = f"""
WITH states AS (
  SELECT *, row_number() OVER by_order AS place,
         lag(hash({', '.join(f"COALESCE(CAST({c} AS VARCHAR), '-')" for c in AUDITED)})) OVER by_order AS before,
         hash({', '.join(f"COALESCE(CAST({c} AS VARCHAR), '-')" for c in AUDITED)}) AS now
  FROM ({L.ORDER_SUMMARY_PARSED_SQL}) parsed WHERE order_no IS NOT NULL
  WINDOW by_order AS (PARTITION BY order_no ORDER BY file_modified, source_file, sheet_row)),
opened AS (SELECT * FROM states WHERE place = 1 OR before <> now)
SELECT order_no, CAST(row_number() OVER v AS INTEGER) AS version, file_modified AS valid_from,
       lead(file_modified) OVER v AS valid_to, {', '.join(AUDITED)}, source_file
FROM opened WINDOW v AS (PARTITION BY order_no ORDER BY place)
"""
