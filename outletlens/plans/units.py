"""Quantities in base units (grams, millilitres or pieces), so that amounts in different units add up."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from outletlens.operators.lookup import broadcast_if_small

BASE_QUANTITY = "decimal(28,4)"


def in_base_units(rows: DataFrame, quantity: str, units: DataFrame, out: str) -> DataFrame:
    """``rows`` with ``quantity`` times the factor of exactly their ``raw_material`` and ``unit``.

    ``out`` is null where the quantity or the factor is missing.  ``units`` holds
    ``raw_material``, ``unit`` and ``factor``, one row per material and unit.
    """
    factors = broadcast_if_small(units.select("raw_material", "unit", F.col("factor").cast("decimal(15,0)")
                                              .alias("_factor")).distinct())
    joined = rows.join(factors, ["raw_material", "unit"], "left")
    return joined.withColumn(out, (F.col(quantity) * F.col("_factor")).cast(BASE_QUANTITY)).drop("_factor")


def materials_without_factor(tables: Sequence[DataFrame], units: DataFrame) -> DataFrame:
    """Materials and units of ``tables`` that ``units`` cannot convert, with how many rows have them."""
    def pairs(table: DataFrame) -> DataFrame:
        return table.groupBy("raw_material", "unit").agg(F.count(F.lit(1)).alias("rows"))

    found = pairs(tables[0])
    for table in tables[1:]:
        found = found.unionByName(pairs(table))
    known = broadcast_if_small(units.select(F.col("raw_material").alias("_material"), F.col("unit").alias("_unit")))
    same: Column = F.col("raw_material").eqNullSafe(F.col("_material")) & F.col("unit").eqNullSafe(F.col("_unit"))
    return found.join(known, same, "left_anti").groupBy("raw_material", "unit").agg(F.sum("rows").alias("rows"))


MATERIALS_WITHOUT_FACTOR_SQL = """
SELECT raw_material, unit, count(*) AS rows
FROM (SELECT raw_material, unit FROM stock UNION ALL SELECT raw_material, unit FROM consumption) r
WHERE NOT EXISTS (SELECT 1 FROM material_unit u
                  WHERE u.raw_material IS NOT DISTINCT FROM r.raw_material AND u.unit IS NOT DISTINCT FROM r.unit)
GROUP BY 1, 2
"""
