"""Near-duplicate documents by bottom-k sketches of their word shingles.

One hash function orders all shingles; a document's sketch is its smallest hashes.  Documents
whose shingle sets are equal are one class from the start, and only one of each class is
compared.  Inverted lists of the retained hashes show which classes overlap, the sketch of a
pair's union estimates its similarity, and the full sets decide.

Classes that share few hashes with anyone leave first.  The others are listed under their rarest
shared hashes only: a similar pair has so much in common that one of these is among it, while
passages that thousands of documents share are seldom needed.  Each list is first compared with
one of its members, which joins large groups of copies after few comparisons.  What lists still
hold of different groups is then compared in full.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from outletlens.llm.components import connected_components
from outletlens.llm.corpus import map_texts, stored

SKETCH = 256
# Hashes counted to see whether a document shares enough with others.  A pair of similarity 0.75
# has 24 of 32 in common on average, and fewer than 9 once in 10^8.
COUNTED = 32
LEAST_SHARED = 9
# Estimates from 256 hashes are off by 0.027 on average; one in 10^5 is too low by more than this.
MARGIN = 0.115
# A document's likeliest pairs, read in full while lists are compared with one member each.
BEST = 4
_FACTORS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9,
                     0x27D4EB2F165667C5, 0x85EBCA77C2B2AE63, 0xD6E8FEB86659FD93], np.uint64)


def shingles(text: bytes, words: int = 5) -> np.ndarray:
    """Sorted distinct hashes of the text's word shingles; a shorter text is one shingle."""
    tokens = text.lower().split()
    if not tokens:
        return np.empty(0, np.int64)
    if len(tokens) < words:
        return np.array([xxhash.xxh64_intdigest(b" ".join(tokens)) >> 1], np.int64)
    seen: dict[bytes, int] = {}
    ids = np.fromiter((seen.setdefault(t, len(seen)) for t in tokens), np.int64, len(tokens))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, seen), np.uint64, len(seen))[ids]
    mixed = np.zeros(len(tokens) - words + 1, np.uint64)
    for i in range(words):
        mixed = (mixed ^ hashes[i:i + len(mixed)]) * _FACTORS[i % 5]
        mixed ^= mixed >> np.uint64(29)
    mixed = (mixed * _FACTORS[5]) ^ (mixed >> np.uint64(32))
    return np.unique((mixed >> np.uint64(1)).astype(np.int64))


def summary(text: bytes) -> tuple:
    """The number of shingles, a 128-bit digest of their set in two halves, and the first hashes."""
    found = shingles(text)
    digest = xxhash.xxh128_intdigest(found.tobytes())
    return len(found), (digest >> 64) - (1 << 63), (digest & (1 << 64) - 1) - (1 << 63), found[:COUNTED].tolist()


def sketch(text: bytes) -> tuple:
    found = shingles(text)
    return len(found), found[:SKETCH].tolist()


def _similarity(pairs: DataFrame, live: DataFrame) -> DataFrame:
    """``pairs`` with the similarity that sketches show, and whether it is ``exact``.

    It is the part of shared hashes in the union's sketch; sketches of small sets hold all of them.
    """
    for end in "ab":
        pairs = pairs.join(live.select(F.col("node").alias(end), F.col("n").alias(f"n_{end}"),
                                       F.col("sketch").alias(f"sketch_{end}")), end)
    exact = F.greatest("n_a", "n_b") <= SKETCH
    union = F.array_union("sketch_a", "sketch_b")
    seen = F.when(exact, union).otherwise(F.slice(F.array_sort(union), 1, SKETCH))
    shared = F.array_intersect("sketch_a", "sketch_b")
    return pairs.select("a", "b", "of_a", "of_b", exact.alias("exact"), (
        F.when(exact, F.size(shared)).otherwise(F.size(F.array_intersect(seen, shared))) / F.size(seen)).alias("similarity"))


def _sharing(classes: DataFrame, least: float) -> DataFrame:
    """The ``node`` of classes that share enough retained hashes with others to have a similar one."""
    lists = classes.select("node", "n", F.explode("sketch").alias("hash"))
    common = lists.groupBy("hash").agg(F.count("*").alias("documents")).where("documents > 1")
    enough = lists.join(common, "hash").groupBy("node").agg(F.count("*").alias("shared"), F.max("n").alias("n")).where(
        F.col("shared") >= F.least(F.lit(LEAST_SHARED), F.ceil(least * F.col("n"))))
    return enough.select("node").distinct()


def _listed(live: DataFrame, least: float) -> DataFrame:
    """The lists (``hash``, ``node``, ``n``, ``after``) in which every similar pair has a hash in common.

    A set that shares at least m of its s hashes with another shares one of any s - m + 1; the
    rarest are taken, in one order for all sets.  ``after`` counts a set's hashes after this one.
    """
    every = live.select("node", "n", F.explode("sketch").alias("hash"))
    common = every.groupBy("hash").agg(F.count("*").alias("documents")).where("documents > 1")
    size = F.least("n", F.lit(SKETCH))
    # Sets that are whole in the sketches share ``least`` of their hashes; of larger ones' sketches
    # this part varies, and is smaller by ``MARGIN`` once in 10^5 pairs.
    shared = F.when(F.col("n") <= least * SKETCH, F.ceil(least * F.col("n") - 1e-9)).otherwise(
        F.floor((least - MARGIN) * size))
    rarest = every.join(common, "hash").groupBy("node", "n").agg(
        F.array_sort(F.collect_list(F.struct("documents", "hash"))).alias("common"))
    # Hashes that no other set has are the rarest of all and need no list.
    alone = size - F.size("common")
    return rarest.select("node", "n", F.size("common").alias("listed"), F.posexplode(F.slice(
        "common", F.lit(1), F.greatest(size - shared + 1 - alone, F.lit(0)).cast("int"))).alias("place", "item")).select(
        "node", "n", F.col("item.hash").alias("hash"), (F.col("listed") - F.col("place") - 1).alias("after"))


def _pairs(low: DataFrame, high: DataFrame, least: float) -> DataFrame:
    """Distinct pairs (``a``, ``b``) of both tables' members that share a list, not a component.

    ``of_a`` and ``of_b`` are the components that the two belong to.  A pair may be left out of lists
    after the first that it shares, where the hashes that follow are too few to make it similar.
    """
    x, y = low.alias("x"), high.alias("y")
    needed = F.ceil(least / (1 + least) * (F.col("x.n") + F.col("y.n")) - 1e-9)
    enough = (F.greatest("x.n", "y.n") > SKETCH) | (F.least("x.after", "y.after") + 1 >= needed)
    end = lambda at: F.struct(F.col(f"{at}.node").alias("node"), F.col(f"{at}.component").alias("component"))
    return x.join(y, "hash").where(
        enough & (F.col("x.component") != F.col("y.component"))
        & (F.least("x.n", "y.n") >= least * F.greatest("x.n", "y.n"))).select(
        F.least(end("x"), end("y")).alias("low"), F.greatest(end("x"), end("y")).alias("high")).distinct().select(
        F.col("low.node").alias("a"), F.col("high.node").alias("b"),
        F.col("low.component").alias("of_a"), F.col("high.component").alias("of_b"))


def _confirmed(pairs: DataFrame, texts: DataFrame, least: float) -> DataFrame:
    """Links (``a``, ``b``) between the components of pairs whose full shingle sets are similar."""
    pairs = stored(pairs)
    known = pairs.where("exact").where(F.col("similarity") >= least).select(F.col("of_a").alias("a"), F.col("of_b").alias("b"))
    pairs = pairs.where("not exact")

    def similar(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            kept = []
            for x, y in zip(batch["x"], batch["y"]):
                x, y = shingles(bytes(x)), shingles(bytes(y))
                both = len(np.intersect1d(x, y, assume_unique=True))
                kept.append(both >= least * (len(x) + len(y) - both))
            yield batch.loc[kept, ["of_a", "of_b"]].set_axis(["a", "b"], axis=1)

    return stored(pairs.join(texts.select(F.col("node").alias("a"), F.col("text").alias("x")), "a")
                  .join(texts.select(F.col("node").alias("b"), F.col("text").alias("y")), "b")
                  .mapInPandas(similar, "a long, b long").unionByName(known))


def _best(pairs: DataFrame, most: int) -> DataFrame:
    """Each node's ``most`` likeliest pairs."""
    ends = pairs.select("*", F.explode(F.array("a", "b")).alias("node"))
    order = Window.partitionBy("node").orderBy(F.desc("similarity"), "a", "b")
    return ends.withColumn("place", F.row_number().over(order)).where(F.col("place") <= most).select(
        "a", "b", "of_a", "of_b", "exact", "similarity").distinct()


def _merged(labels: DataFrame, links: DataFrame) -> DataFrame:
    """``labels`` (``node``, ``component``) after ``links`` between components."""
    merged = connected_components(links).select(F.col("node").alias("component"), F.col("component").alias("into"))
    return stored(labels.join(merged, "component", "left").select("node", F.coalesce("into", "component").alias("component")))


def near_duplicates(docs: DataFrame, least: float = 0.75) -> DataFrame:
    """Every document with its shingle count and the group of similar documents it belongs to.

    Two documents are linked where the Jaccard similarity of their sets of five-word shingles
    is ``least`` or more; ``component_id`` is the smallest ``doc_id`` that links lead to, and
    ``kept`` marks that document.  Letter case (A-Z) and white space do not matter.

    Null and empty texts have no shingles and are linked with nothing; a text of fewer than
    five words is one shingle.  Rows that share a ``doc_id`` count as one document where they are linked,
    by the smallest of their texts.
    """
    sketches = stored(map_texts(docs, {"doc_id": F.col("doc_id").cast("long")}, summary,
                                "doc_id long, n_shingles long, high long, low long, sketch array<long>"))
    classes = stored(sketches.where("n_shingles > 0").groupBy("high", "low").agg(
        F.min(F.struct("doc_id", "n_shingles", "sketch")).alias("first")).select(
        "high", "low", F.col("first.doc_id").alias("node"), F.col("first.n_shingles").alias("n"), "first.sketch"))
    texts = stored(docs.select(F.col("doc_id").cast("long").alias("node"), F.col("text").cast("binary").alias("text")).join(
        _sharing(classes, least), "node").groupBy("node").agg(F.min("text").alias("text")))
    live = stored(map_texts(texts, {"node": F.col("node")}, sketch, "node long, n long, sketch array<long>"))
    lists = stored(_listed(live, least))

    labels = live.select("node", F.col("node").alias("component"))
    for whole in (False, True):
        placed = lists.join(labels, "node")
        order = F.xxhash64("node", "hash")
        heads = placed.groupBy("hash").agg(
            F.min(F.struct(order.alias("order"), "node", "n", "after", "component")).alias("head"),
            F.min("component").alias("low"), F.max("component").alias("high")).where("low != high")
        if whole:
            placed = stored(placed.join(heads.select("hash"), "hash"))
            pairs = _pairs(placed, placed, least)
        else:
            pairs = _pairs(placed, heads.select("hash", "head.node", "head.n", "head.after", "head.component"), least)
        likely = _similarity(pairs, live).where(F.col("similarity") >= F.when(F.col("exact"), least).otherwise(least - MARGIN))
        labels = _merged(labels, _confirmed(likely if whole else _best(likely, BEST), texts, least))

    grouped = classes.join(labels, "node", "left").select(
        "high", "low", F.coalesce("component", "node").alias("component_id"))
    # Large classes of equal documents are split over tasks by the join, as one side is unique.
    found = sketches.join(grouped, ["high", "low"], "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
    return found.withColumn("kept", F.col("doc_id") == F.col("component_id"))
