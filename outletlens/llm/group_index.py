"""Searching rows against others of their group, with bounded memory however many rows ask."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

ASKS = "asks"


def search_in_groups(rows: DataFrame, keys: Sequence[str], build: Callable[[pd.DataFrame], object],
                     search: Callable[[object, pd.DataFrame], pd.DataFrame], schema: str) -> DataFrame:
    """What ``search`` finds for the asking rows of each group in the index ``build`` makes of the others.

    ``rows`` has a boolean column ``asks``.  One sort brings each group's other rows before
    its asking ones, so a task holds a single index and one batch of questions.  Callers keep
    groups small by splitting the indexed rows of large ones and asking each part.
    """
    by = [*keys, ASKS]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        group, held, index = None, [], None
        for batch in batches:
            if batch.empty:
                continue
            values = batch[by].to_numpy()
            starts = np.flatnonzero((values[1:] != values[:-1]).any(axis=1)) + 1
            for start, end in zip([0, *starts], [*starts, len(batch)]):
                piece = batch.iloc[start:end]
                if group != tuple(values[start, :-1]):
                    group, held, index = tuple(values[start, :-1]), [], None
                if not values[start, -1]:
                    held.append(piece)
                    continue
                if held:
                    index, held = build(pd.concat(held, ignore_index=True)), []
                if index is not None:
                    yield search(index, piece.reset_index(drop=True))

    return rows.repartition(*keys).sortWithinPartitions(*by).mapInPandas(run, schema)
