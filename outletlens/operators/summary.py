"""Batch summaries and numbered distinct lists."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def load_summary(df: DataFrame, date_col: str | Column, outlet_col: str) -> DataFrame:
    """Rows per date, rows per outlet and the total of a loaded batch, in one pass.

    One grouping-sets aggregation (an ``Expand`` feeding a partial and a final hash
    aggregate) instead of three scans.  Output: ``level`` ('date', 'outlet' or 'total'),
    ``value`` (the date as ``yyyy-MM-dd`` or the outlet; null for the total and for null
    dates or outlets) and ``row_count``.
    """
    d = F.col(date_col) if isinstance(date_col, str) else date_col
    base = df.select(F.date_format(F.to_date(d), "yyyy-MM-dd").alias("_date"),
                     F.col(outlet_col).cast("string").alias("_outlet"))
    grouped = base.groupingSets([["_date"], ["_outlet"], []], "_date", "_outlet") \
                  .agg(F.count(F.lit(1)).alias("row_count"), F.grouping_id().alias("_gid"))
    level = (F.when(F.col("_gid") == 1, F.lit("date"))
              .when(F.col("_gid") == 2, F.lit("outlet"))
              .otherwise(F.lit("total")))
    value = F.when(F.col("_gid") == 1, F.col("_date")).when(F.col("_gid") == 2, F.col("_outlet"))
    return grouped.select(level.alias("level"), value.alias("value"),
                          F.col("row_count").cast("bigint").alias("row_count"))


def number_distinct(df: DataFrame, col: str, position_col: str = "position") -> DataFrame:
    """Distinct values of ``col`` numbered 1, 2, ... in ascending order, nulls last.

    Call it only on a frame already reduced to a bounded list (outlets on one day): the
    numbering window has no partition key and runs in one task.
    """
    distinct = df.select(col).distinct()
    w = Window.orderBy(F.col(col).asc_nulls_last())
    return distinct.withColumn(position_col, F.row_number().over(w).cast("int"))
