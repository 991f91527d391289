"""Stored tables: the raw feed tables and dimensions kept as Parquet in one folder.

Each table lives at ``<folder>/<name>.parquet``.  The raw feeds keep every exported cell as
text next to the file it came from (``source_file``), the row's position in that file
(``row_no`` for CSV lines, ``sheet_row`` for workbook rows) and the file's modification time
(``file_modified``), which is what the CSV and workbook sources produce as well.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

ORDER_FEED = "order_export"
CONSUMPTION_FEED = "consumption_export"
DELIVERY_FEED = "delivery_export"
PACKING_FEED = "packing_export"
STOCK_FEED = "stock_export"
OUTLET_DIRECTORY = "outlet_directory"
MATERIAL_CATEGORY = "material_category"
MATERIAL_UNIT = "material_unit"


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one stored table; column pruning and filters reach the Parquet scan."""
    return spark.read.parquet(table_path(folder, name))


def read_jdbc_table(spark: SparkSession, url: str, table: str, properties: dict | None = None,
                    partition_column: str | None = None, lower: int | None = None,
                    upper: int | None = None, partitions: int = 1) -> DataFrame:
    """Read a database table through JDBC; filters and projections are pushed to the database.

    With ``partition_column`` and its bounds the read is split into ``partitions`` parallel
    range queries.
    """
    if partition_column is None:
        return spark.read.jdbc(url, table, properties=properties or {})
    return spark.read.jdbc(url, table, column=partition_column, lowerBound=lower,
                           upperBound=upper, numPartitions=partitions,
                           properties=properties or {})
