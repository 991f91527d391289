"""Export folders as streams: new files become rows of a raw feed table as they arrive.

Structured Streaming's CSV source binds columns by position, which would silently swap
cells of a file whose header lists the columns in another order.  These streams therefore
take each new file whole through the ``binaryFile`` source and cut it into cells inside a
Python task (``mapInPandas``), binding CSV cells by the file's own header names (or by
position) and workbook cells by position.  Each file is parsed by one task; files are
spread over the cluster.  The output has the same columns as the batch sources:
the cells as text, ``source_file``, ``row_no`` / ``sheet_row`` and ``file_modified``.
"""

from __future__ import annotations

import csv
import io
from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from outletlens.sources.csv_folder import snake_case
from outletlens.sources.workbook import _expand

_BINARY_SCHEMA = "path string, modificationTime timestamp, length long, content binary"


def _csv_cells(columns: Sequence[str], by_name: bool):
    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = {c: [] for c in columns}
            out.update(source_file=[], row_no=[], file_modified=[])
            for path, content, mtime in zip(batch["path"], batch["content"],
                                            batch["modificationTime"]):
                reader = csv.reader(io.StringIO(bytes(content).decode("utf-8-sig")))
                header = next(reader, None)
                if header is None:
                    continue
                names = [snake_case(h) for h in header] if by_name else list(columns)
                where = {n: i for i, n in reversed(list(enumerate(names)))}
                for number, record in enumerate(reader, start=2):
                    if not record:
                        continue
                    for c in columns:
                        i = where.get(c)
                        cell = record[i] if i is not None and i < len(record) else None
                        out[c].append(None if cell == "" else cell)
                    out["source_file"].append(path)
                    out["row_no"].append(number)
                    out["file_modified"].append(mtime)
            yield pd.DataFrame(out)
    return parse


def csv_file_stream(spark: SparkSession, folder: str, columns: Sequence[str],
                    by_name: bool = True, glob: str = "*.csv") -> DataFrame:
    """A stream of raw feed rows from CSV files arriving in ``folder``."""
    files = (spark.readStream.format("binaryFile").schema(_BINARY_SCHEMA)
             .option("pathGlobFilter", glob).load(folder))
    schema = ", ".join(f"`{c}` string" for c in columns) + \
        ", source_file string, row_no int, file_modified timestamp"
    rows = files.select("path", "content", "modificationTime") \
                .mapInPandas(_csv_cells(list(columns), by_name), schema)
    return rows.select(*columns, F.col("source_file"), "row_no",
                       F.col("file_modified").cast("timestamp_ntz").alias("file_modified"))


def workbook_file_stream(spark: SparkSession, folder: str, columns: Sequence[str],
                         glob: str = "*.xlsx") -> DataFrame:
    """A stream of raw feed rows from report workbooks arriving in ``folder``."""
    files = (spark.readStream.format("binaryFile").schema(_BINARY_SCHEMA)
             .option("pathGlobFilter", glob).load(folder))
    rows = files.select("path", "content", "modificationTime").mapInPandas(
        _expand, "source_file string, sheet_row int, cells array<string>, file_modified timestamp")
    cells = [F.get(F.col("cells"), i).alias(c) for i, c in enumerate(columns)]
    return rows.select(*cells, F.col("source_file"), "sheet_row",
                       F.col("file_modified").cast("timestamp_ntz").alias("file_modified"))
