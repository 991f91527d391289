"""First-row and latest-row selection per key, with the rows they set aside.

Both are expressed as a ``row_number() == 1`` filter over a window.  Spark plans that as a
partial ``WindowGroupLimit`` before the shuffle and a final one after it, so every map task
forwards at most one row per key: a key that holds a third of all rows costs no more shuffle
than any other.  ``dropDuplicates`` would be cheaper still but keeps an arbitrary row, and the
loads must keep the first row in file order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _order(cols: Sequence[str | Column], descending: bool) -> list[Column]:
    out = []
    for c in cols:
        c = F.col(c) if isinstance(c, str) else c
        out.append(c.desc_nulls_last() if descending else c.asc_nulls_last())
    return out


def keep_first(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column]) -> DataFrame:
    """Keep the first row per key in ``order``; null keys count as one key.

    Exact copies of the winning row are collapsed to one row as well.
    """
    w = Window.partitionBy(*keys).orderBy(*_order(order, descending=False))
    return df.withColumn("_rank", F.row_number().over(w)).where("_rank = 1").drop("_rank")


def keep_last(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column]) -> DataFrame:
    """Keep the last row per key in ``order`` (the greatest), null keys counting as one."""
    w = Window.partitionBy(*keys).orderBy(*_order(order, descending=True))
    return df.withColumn("_rank", F.row_number().over(w)).where("_rank = 1").drop("_rank")


def set_aside_by_first(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                       kept_prefix: str = "kept_") -> DataFrame:
    """Rows that ``keep_first`` removes, each with the order columns of the row that was kept.

    The winner per key comes from a partial-then-final aggregation (a hot key is reduced on
    the map side), and the join back to the rows is planned as a sort-merge join that adaptive
    execution splits when one key is skewed.  A row that sorts after its key's winner is set
    aside; of ``n`` exact copies at the winning position, ``n - 1`` are.
    """
    winner = F.min(F.struct(*[F.col(c) for c in order]))
    winners = df.groupBy(*keys).agg(winner.alias("_win"))
    joined = df.join(winners, on=[df[k].eqNullSafe(winners[k]) for k in keys], how="inner") \
               .drop(*[winners[k] for k in keys])
    position = F.struct(*[F.col(c) for c in order])
    later = joined.where(position > F.col("_win"))
    # Copies sitting exactly at the winning position: all but one are set aside.
    at_win = (joined.where(position == F.col("_win"))
                    .groupBy(*keys, *order).agg(F.count(F.lit(1)).alias("_copies"))
                    .where("_copies > 1")
                    .withColumn("_n", F.explode(F.sequence(F.lit(2), F.col("_copies").cast("int"))))
                    .withColumn("_win", F.struct(*[F.col(c) for c in order]))
                    .drop("_copies", "_n"))
    later = later.select(*keys, *order, "_win")
    out = later.unionByName(at_win)
    return out.select(*keys, *order, *[F.col("_win")[c].alias(kept_prefix + c) for c in order])
