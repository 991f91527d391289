"""What the text operators share: reading tables, words, storing shared results, row-wise Python.

A word is a run of characters other than ASCII white space.  In UTF-8 every byte of a
non-ASCII character is 0x80 or above, so ``bytes.split()`` finds exactly these words.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from outletlens.session import shared_folder

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame) -> DataFrame:
    """``df`` written once to the cluster's shared checkpoint folder and read back.

    Cuts the lineage: a lost executor costs no recomputation of what came before, and several
    later steps read the same rows.  Like Spark's own checkpoints the files stay in that
    folder for as long as results may still be read from them.  What was shuffled on the way is not
    needed again, so Spark removes it once the rows are written.
    """
    path = f"{shared_folder(df.sparkSession).rstrip('/')}/corpus-{uuid.uuid4().hex}"
    before = df.sparkSession.conf.get(SHUFFLE_CLEANUP)
    df.sparkSession.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        df.write.parquet(path)
    finally:
        df.sparkSession.conf.set(SHUFFLE_CLEANUP, before)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def map_texts(df: DataFrame, columns: dict[str, object], convert: Callable[[bytes], tuple],
              schema: str) -> DataFrame:
    """One output row per input row: ``columns`` as they are, then what ``convert`` makes of the text.

    ``columns`` maps output names to column expressions; ``schema`` describes all output
    columns.  The text (column ``text``) reaches ``convert`` as UTF-8 bytes, null as none.
    """
    names = list(columns)

    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [convert(bytes(t) if t is not None else b"") for t in batch["__text"]]
            kept = {c: batch[c] for c in names}
            width = len(found[0]) if found else 0
            out = pd.DataFrame(kept)
            for i in range(width):
                out[f"__{i}"] = pd.Series([f[i] for f in found], index=out.index)
            if found:
                yield out.set_axis(fields, axis=1)

    fields = df.sparkSession.createDataFrame([], schema).columns
    picked = [F.lit(c).alias(n) if isinstance(c, str) else c.alias(n) for n, c in columns.items()]
    return df.select(*picked, F.col("text").cast("binary").alias("__text")).mapInPandas(rows, schema)
