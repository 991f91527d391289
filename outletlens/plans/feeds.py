"""The raw feeds and cleaned tables of one table folder, built lazily and reused.

A report that needs the orders table and the deliveries table asks this object for them;
each is a lazy DataFrame built once per folder, so a plan that uses a table twice shares one
definition and Spark's exchange reuse can share its shuffles.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from outletlens.plans import loads as L
from outletlens.sources import tables as TB


class Feeds:
    """Raw and cleaned feed tables stored as ``<folder>/<name>.parquet``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def raw(self, name: str) -> DataFrame:
        return TB.read_table(self.spark, self.folder, name)

    @cached_property
    def outlets(self) -> DataFrame:
        return TB.read_table(self.spark, self.folder, TB.OUTLET_DIRECTORY)

    @cached_property
    def categories(self) -> DataFrame:
        return TB.read_table(self.spark, self.folder, TB.MATERIAL_CATEGORY)

    @cached_property
    def units(self) -> DataFrame:
        return TB.read_table(self.spark, self.folder, TB.MATERIAL_UNIT)

    @cached_property
    def delivery(self) -> DataFrame:
        return L.clean_delivery(self.raw(TB.DELIVERY_FEED))

    @cached_property
    def packing(self) -> DataFrame:
        return L.clean_packing(self.raw(TB.PACKING_FEED), self.outlets)

    @cached_property
    def orders(self) -> DataFrame:
        return L.clean_order_summary(self.raw(TB.ORDER_FEED))

    @cached_property
    def consumption(self) -> DataFrame:
        return L.clean_consumption(self.raw(TB.CONSUMPTION_FEED))

    @cached_property
    def stock(self) -> DataFrame:
        return L.clean_stock(self.raw(TB.STOCK_FEED), self.outlets)

    @cached_property
    def stock_with_unit(self) -> DataFrame:
        return L.clean_stock(self.raw(TB.STOCK_FEED), self.outlets, keep_unit=True)
