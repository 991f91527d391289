"""Exact search for the vectors of greatest inner product, by distance to pivots.

Each vector belongs to its nearest pivot, and a pivot's vectors are sorted by their distance
to it.  A query first searches the pivots nearest to it.  The scores found there and the
triangle inequality then tell which other pivots, and which annuli around them, can hold
anything better; only those are searched.  Pivots are a bounded sample; every vector is
indexed, and the result is exact whatever the pivots are.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from outletlens.llm.corpus import stored
from outletlens.llm.group_index import search_in_groups

LARGEST_COMPONENT = 2**31 - 1
VECTORS_PER_PIVOT = 100_000
FEWEST_PIVOTS, MOST_PIVOTS = 16, 1024
VECTORS_PER_PART = 200_000
ANNULUS = 2048
QUERIES_AT_ONCE = 256
#: Distances are rounded, scores are not: a bound is raised by this share before it excludes anything.
SLACK = 1e-9

POINT = "id long, pivot int, distance double, norm double, vector binary"
HIT = "query_id long, vec_id long, score long"


def integer_vectors(df: DataFrame, scale: int) -> DataFrame:
    """``vec_id`` and ``vector``: every component times ``scale``, rounded down.

    Rows without an id or a vector, and vectors with a null or non-finite component, are left
    out.  Components beyond 2^31 in size count as 2^31.
    """
    limit = float(LARGEST_COMPONENT)
    scaled = F.transform("embedding", lambda x: F.greatest(F.lit(-limit), F.least(
        F.lit(limit), F.floor(x.cast("double") * scale).cast("double"))).cast("int"))
    usable = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return df.where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & usable).select(
        F.col("vec_id").cast("long").alias("vec_id"), scaled.alias("vector"))


def nearest_vectors(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """The ``k`` vectors of greatest inner product with each query, never the query's own id.

    Both frames hold ``vec_id`` and an integer ``vector``.  Returns ``query_id``, ``rank`` from
    1, ``vec_id`` and ``score``; equal scores go by the smaller id, and a query with fewer
    candidates gets them all.  Vectors of different lengths are compared as if the shorter one
    ended in zeros.  Scores beyond the range of a long are the nearest long.  Repeated ids are
    candidates of their own.  Without vectors or queries the result is empty.
    """
    vectors = stored(vectors.select("vec_id", "vector"))
    wanted = min(MOST_PIVOTS, max(FEWEST_PIVOTS, vectors.count() // VECTORS_PER_PIVOT))
    sample = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(wanted).collect()
    pivots = _matrix([np.array(row["vector"], dtype="i4") for row in sample] or [np.zeros(0, "i4")])
    pivots = np.unique(pivots, axis=0).astype("f8")

    placed = stored(_placed(vectors, pivots))
    # One row per pivot, so at most MOST_PIVOTS of them.
    tiles = placed.groupBy("pivot").agg(
        F.count(F.lit(1)).alias("size"), F.min("distance").alias("low"), F.max("distance").alias("high"),
        F.max("norm").alias("norm")).orderBy("pivot").toPandas()
    asked = _placed(queries.select("vec_id", "vector"), pivots).select("id", "vector").withColumn(
        "floor", F.lit(float("-inf")))

    first = stored(_search(placed, asked, pivots, tiles, k, near=True))
    floors = first.groupBy("query_id").agg(F.count(F.lit(1)).alias("found"), F.min("score").alias("least"))
    raised = asked.drop("floor").join(floors, F.col("id") == F.col("query_id"), "left").select(
        "id", "vector", F.when(F.col("found") >= k, F.col("least").cast("double"))
        .otherwise(F.lit(float("-inf"))).alias("floor"))
    second = _search(placed, raised, pivots, tiles, k, near=False)
    return _best(first.unionByName(second), k).select(
        "query_id", F.col("rank").cast("int").alias("rank"), "vec_id", "score")


def _best(hits: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return hits.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def _matrix(vectors: list[np.ndarray]) -> np.ndarray:
    """One row per vector, the shorter ones followed by zeros."""
    out = np.zeros((len(vectors), max(map(len, vectors))), dtype="i4")
    for row, vector in zip(out, vectors):
        row[:len(vector)] = vector
    return out


def _same_width(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    width = max(a.shape[1], b.shape[1])
    return tuple(np.pad(m, ((0, 0), (0, width - m.shape[1]))) for m in (a, b))


def _distances(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    vectors, pivots = _same_width(vectors.astype("f8"), pivots)
    squares = (vectors**2).sum(1)[:, None] + (pivots**2).sum(1) - 2 * vectors @ pivots.T
    return np.sqrt(np.maximum(squares, 0))


def _placed(vectors: DataFrame, pivots: np.ndarray) -> DataFrame:
    """Vectors as bytes, with their nearest pivot, the distance to it and their length."""
    def place(batches):
        for batch in batches:
            if batch.empty:
                continue
            matrix = _matrix([np.asarray(v, dtype="i4") for v in batch["vector"]])
            away = _distances(matrix, pivots)
            yield pd.DataFrame({"id": batch["vec_id"], "pivot": away.argmin(1), "distance": away.min(1),
                                "norm": np.sqrt((matrix.astype("f8")**2).sum(1)),
                                "vector": [np.asarray(v, dtype="i4").tobytes() for v in batch["vector"]]})
    return vectors.mapInPandas(place, POINT)


def _ceiling(query_norms, away, low, high, norm):
    """The greatest score a vector can have that is ``low`` to ``high`` from a pivot and at most ``norm`` long."""
    gap = np.maximum(0, np.maximum(low - away, away - high))
    return (query_norms**2 + norm**2 - gap**2) / 2 + SLACK * (query_norms**2 + norm**2 + gap**2) + 1e-3


def _search(placed: DataFrame, asked: DataFrame, pivots: np.ndarray, tiles: pd.DataFrame, k: int,
            near: bool) -> DataFrame:
    """The best of each pivot that a query searches: the nearest ones (``near``), or any other that can matter."""
    numbers, sizes = tiles["pivot"].to_numpy(int), tiles["size"].to_numpy(int)
    parts = -(-sizes // VECTORS_PER_PART)
    low, high, norm = (tiles[c].to_numpy("f8") for c in ("low", "high", "norm"))

    def route(batches):
        for batch in batches:
            if batch.empty or not len(numbers):
                continue
            matrix = _matrix([np.frombuffer(v, dtype="i4") for v in batch["vector"]])
            away = _distances(matrix, pivots)[:, numbers]
            norms = np.sqrt((matrix.astype("f8")**2).sum(1))[:, None]
            order = away.argsort(1, kind="stable")
            # Nearest pivots until they hold more vectors than are asked for, the query's own included.
            held = sizes[order].cumsum(1) - sizes[order]
            nearest = np.zeros(away.shape, dtype=bool)
            np.put_along_axis(nearest, order, held <= k, 1)
            wanted = nearest if near else ~nearest & (
                _ceiling(norms, away, low, high, norm) >= batch["floor"].to_numpy()[:, None])
            rows, columns = wanted.nonzero()
            copies = parts[columns]
            rows, columns = rows.repeat(copies), columns.repeat(copies)
            part = np.arange(len(rows)) - (copies.cumsum() - copies).repeat(copies)
            yield pd.DataFrame({
                "pivot": numbers[columns], "part": part, "asks": True, "id": batch["id"].to_numpy()[rows],
                "distance": away[rows, columns], "floor": batch["floor"].to_numpy()[rows],
                "vector": batch["vector"].to_numpy()[rows]})

    fields = "pivot int, part int, asks boolean, id long, distance double, floor double, vector binary"
    split = dict(zip(numbers.tolist(), parts.tolist()))
    of_pivot = F.coalesce(*[F.when(F.col("pivot") == p, F.lit(n)) for p, n in split.items() if n > 1], F.lit(1))
    indexed = placed.select(
        "pivot", F.pmod(F.xxhash64("id"), of_pivot).cast("int").alias("part"), F.lit(False).alias("asks"), "id",
        "distance", F.lit(None).cast("double").alias("floor"), "vector")
    rows = indexed.unionByName(asked.mapInPandas(route, fields))
    return search_in_groups(rows, ["pivot", "part"], _annuli, lambda index, batch: _answers(index, batch, k), HIT)


def _annuli(rows: pd.DataFrame) -> list[tuple]:
    """A pivot's vectors in rings of growing distance: ids, vectors, and the ring's bounds."""
    rows = rows.sort_values("distance", kind="stable")
    rings = []
    for start in range(0, len(rows), ANNULUS):
        ring = rows.iloc[start:start + ANNULUS]
        matrix = _matrix([np.frombuffer(v, dtype="i4") for v in ring["vector"]])
        rings.append((ring["id"].to_numpy(), matrix, ring["distance"].iloc[0], ring["distance"].iloc[-1],
                      np.sqrt((matrix.astype("f8")**2).sum(1).max())))
    return rings


def _products(a: np.ndarray, b: np.ndarray, largest: float) -> np.ndarray:
    """Exact inner products; ``largest`` bounds their size."""
    a, b = _same_width(a, b)
    if largest < 2**23:
        return (a.astype("f4") @ b.astype("f4").T).astype("i8")
    if largest < 2**52:
        return (a.astype("f8") @ b.astype("f8").T).astype("i8")
    return np.clip(a.astype(object) @ b.astype(object).T, -2**63 + 1, 2**63 - 1).astype("i8")


def _answers(rings: list[tuple], batch: pd.DataFrame, k: int) -> pd.DataFrame:
    """The ``k`` best vectors of the rings for each query, as far as they reach its floor."""
    batch = batch.sort_values("distance", kind="stable")
    found = []
    for start in range(0, len(batch), QUERIES_AT_ONCE):
        some = batch.iloc[start:start + QUERIES_AT_ONCE]
        ids, away, floor = (some[c].to_numpy() for c in ("id", "distance", "floor"))
        floor = floor.copy()
        matrix = _matrix([np.frombuffer(v, dtype="i4") for v in some["vector"]])
        norms = np.sqrt((matrix.astype("f8")**2).sum(1))
        best = pd.DataFrame({"row": [], "vec_id": [], "score": []}, dtype="i8")
        middle = float(np.median(away))
        for ring_ids, ring, low, high, norm in sorted(rings, key=lambda r: max(r[2] - middle, middle - r[3])):
            open_rows = np.flatnonzero(_ceiling(norms, away, low, high, norm) >= floor)
            if not len(open_rows):
                continue
            scores = _products(matrix[open_rows], ring, float(norms[open_rows].max() * norm))
            other = ids[open_rows][:, None] != ring_ids
            limit = floor[open_rows]
            if len(ring_ids) > k:
                # The (k+1)th best of a ring is beaten by k others, the query itself aside.
                limit = np.maximum(limit, np.partition(scores, -k - 1, axis=1)[:, -k - 1].astype("f8"))
            rows, columns = ((scores >= limit[:, None]) & other).nonzero()
            new = pd.DataFrame({"row": open_rows[rows], "vec_id": ring_ids[columns], "score": scores[rows, columns]})
            best = pd.concat([best, new]).sort_values(["row", "score", "vec_id"], ascending=[True, False, True])
            best = best[best.groupby("row").cumcount() < k]
            full = best.groupby("row")["score"].agg(["size", "min"])
            full = full[full["size"] == k]
            floor[full.index] = np.maximum(floor[full.index], full["min"].astype("f8"))
        found.append(pd.DataFrame({"query_id": ids[best["row"].to_numpy()], "vec_id": best["vec_id"].to_numpy(),
                                   "score": best["score"].to_numpy()}))
    return pd.concat(found)
