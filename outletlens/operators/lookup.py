"""Joins against small dimensions and skew-safe left joins.

A table is broadcast only after a bounded count proves it small: ``limit(n + 1).count()``
reads at most ``n + 1`` rows.  Beyond the bound the join falls back to a shuffle join.
This covers stored dimensions (the outlet directory, the material categories) and small
derived tables whose size the data does not fix in advance (per-workbook banners, one
day's orders, the latest time per outlet).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from outletlens.session import shared_folder

# Rows a dimension may have and still be broadcast to every executor.
BROADCAST_MAX_ROWS = 200_000

UNKNOWN_OUTLET = "0"


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """``F.broadcast(df)`` when it has at most ``max_rows`` rows, else ``df`` unchanged."""
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


def small_side(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Materialise a derived table once, then broadcast it if it proves small.

    For a side that is itself computed from a large table (the day's order numbers, the
    banners of all workbooks), counting it and then joining it would compute it twice.  It
    is written once with a reliable checkpoint to the shared checkpoint folder; the bounded
    count and the join both read that small copy.
    """
    shared_folder(df.sparkSession)
    return broadcast_if_small(df.checkpoint(eager=True), max_rows)


def outlet_lookup(df: DataFrame, id_col: str, outlets: DataFrame,
                  out_col: str = "outlet", default: str = UNKNOWN_OUTLET) -> DataFrame:
    """Name each row's outlet id from the directory; unknown or null ids get ``default``.

    ``outlets`` has columns ``outlet_id`` and ``outlet_name`` with unique ids.  No row is lost.
    """
    names = broadcast_if_small(outlets.select(F.col("outlet_id").alias("_oid"),
                                              F.col("outlet_name").alias("_oname")))
    joined = df.join(names, df[id_col] == names["_oid"], "left")
    return joined.withColumn(out_col, F.coalesce(F.col("_oname"), F.lit(default))) \
                 .drop("_oid", "_oname")


def join_category(df: DataFrame, categories: DataFrame, material_col: str = "raw_material",
                  how: str = "inner") -> DataFrame:
    """Attach each material's category by exact name (case and spaces matter).

    A name listed twice matches twice; with ``how='inner'`` uncategorised materials drop out.
    """
    cats = broadcast_if_small(categories.select(F.col("name").alias("_cname"), "category"))
    return df.join(cats, df[material_col] == cats["_cname"], how).drop("_cname")


def left_join_spreading_nulls(left: DataFrame, right: DataFrame, left_key: str,
                              right_key: str, right_cols: Sequence[str]) -> DataFrame:
    """Left equi-join on a string key whose null keys are spread over all reducers.

    A null key never matches, yet a hash shuffle would send every such row to the same
    reducer; when nulls are common (walk-in orders have no platform id) that reducer would
    hold most of the data.  Null keys are therefore replaced, for the join only, by distinct
    values that no real key can equal (they start with a NUL character), which spreads them
    evenly and still matches nothing.  The plan keeps a single join and a single scan.
    """
    spread = F.coalesce(F.col(left_key),
                        F.concat(F.lit("\u0000"), F.monotonically_increasing_id().cast("string")))
    keyed = left.withColumn("_join_key", spread)
    right_sel = right.select(F.col(right_key).alias("_join_key"), *right_cols)
    return keyed.join(right_sel, "_join_key", "left").drop("_join_key")


def semi_join_latest(df: DataFrame, col: str | Column, partition: Sequence[str] = (),
                     max_groups: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Rows whose ``col`` equals the greatest non-null value of ``col`` (per ``partition``).

    The per-partition maxima come from a partial-then-final aggregation, one row per
    partition value (one row per outlet, say).  Up to ``max_groups`` of them (a bounded
    count) they are broadcast into a semi join, so the rows are filtered where they lie;
    beyond that the semi join shuffles, and adaptive execution splits skewed partitions, so
    a very large partition value is never gathered into one task.
    """
    c = F.col(col) if isinstance(col, str) else col
    tagged = df.withColumn("_latest_value", c)
    maxima = tagged.groupBy(*partition).agg(F.max("_latest_value").alias("_latest_value"))
    maxima = small_side(maxima, max_groups)
    return tagged.join(maxima, [*partition, "_latest_value"], "left_semi").drop("_latest_value")
