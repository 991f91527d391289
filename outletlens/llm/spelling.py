"""Spelling variants: words one letter apart, found through a tree of letter counts.

A word is placed by how often it has letters of each group, one group per level.  A single
edit adds a letter to one group, takes one from another, or both, so the search for a word's
neighbours goes down the tree with one surplus and one deficit to spend.  The words of the
leaves it reaches are then compared letter by letter.  The first levels also deal the words
over tasks: a word is stored once and asks in every task that its two allowances reach.
"""

from __future__ import annotations

import re
from collections import Counter
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from outletlens.llm.corpus import stored
from outletlens.llm.group_index import ASKS, search_in_groups

#: Letters from A to Z and from U+00C0 to U+00FF, which are single bytes in Latin-1.
WORD = re.compile(rb"[A-Za-z\xC0-\xFF]+")
#: Letter groups by level; all other letters share one more level.
LEVELS = [b"e", b"n", b"t", b"i", b"a", b"r", b"h", b"o", b"u", b"s", b"cl", b"dg", b"bm", b"fwv", b"pkyzxqj"]
#: Levels that deal words over tasks, with counts from this one on taken together.
DEALT, MOST_COUNTED = 3, 15
WORDS_PER_TREE = 50_000
WORDS_HELD = 500_000
BYTES_COMPARED = 32_000_000

LEVEL_OF = np.full(256, len(LEVELS), dtype="i8")
for _level, _letters in enumerate(LEVELS):
    LEVEL_OF[list(_letters)] = _level


def count_words(docs: DataFrame, shortest: int, fewest: int) -> DataFrame:
    """``word`` and ``n`` of all words of ``text`` with enough letters and occurrences.

    Only A-Z is lower-cased.  Null and empty texts have no words.
    """
    def count(batches):
        held = Counter()
        for batch in batches:
            for text in batch["text"]:
                if text:
                    # Characters outside Latin-1 become question marks, which end words as they do.
                    held.update(WORD.findall(text.encode("latin-1", "replace").lower()))
            if len(held) > WORDS_HELD:
                yield listed(held)
                held = Counter()
        yield listed(held)

    def listed(held):
        long = [(word.decode("latin-1"), n) for word, n in held.items() if len(word) >= shortest]
        return pd.DataFrame(long, columns=["word", "n"])

    counts = docs.select("text").mapInPandas(count, "word string, n long")
    return counts.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= fewest)


def spelling_variants(docs: DataFrame, shortest: int = 6, fewest: int = 5, ratio: int = 5) -> DataFrame:
    """Every frequent word of ``docs`` with the more common word it is a variant of.

    Words have at least ``shortest`` letters and ``fewest`` occurrences (``n``).  Two are near
    if one inserted, deleted or replaced letter tells them apart; ``n_near`` counts a word's.
    ``form`` is the most frequent near word (the first in code-point order among equals) if it
    is at least ``ratio`` times as frequent, and ``form_n`` its count; else both are null.
    ``root`` is where following forms ends, the word itself if it has none.  Repeated rows
    count again; documents without such words, or no documents, give an empty result.
    """
    words = stored(count_words(docs, shortest, fewest))
    near = _near_words(words).groupBy("word").agg(
        F.sum("n_near").alias("n_near"), F.min(F.struct(-F.col("form_n"), "form")).alias("best"))
    best_n = -F.col("best")["col1"]
    usual = best_n >= F.col("n") * ratio
    judged = stored(words.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(usual, F.col("best")["form"]).alias("form"), F.when(usual, best_n).alias("form_n")))
    return judged.join(_roots(judged), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def _roots(judged: DataFrame) -> DataFrame:
    """Where each variant's forms lead.  Every round doubles the steps taken at once."""
    steps = stored(judged.where("form IS NOT NULL").select("word", F.col("form").alias("root")))
    while True:
        ahead = steps.select(F.col("word").alias("root"), F.col("root").alias("further"))
        moved = stored(steps.join(ahead, "root", "left"))
        if moved.where("further IS NOT NULL").isEmpty():
            return steps
        steps = moved.select("word", F.coalesce("further", "root").alias("root"))


def _near_words(words: DataFrame) -> DataFrame:
    """Per word and tree: how many near words, and the most frequent of them."""
    counts = [F.least(F.lit(MOST_COUNTED), F.length("word") - F.length(F.replace("word", F.lit(g.decode()))))
              for g in LEVELS[:DEALT]]

    def place(change: tuple[int, ...]):
        return sum((F.greatest(F.lit(0), F.least(F.lit(MOST_COUNTED), F.col(f"c{i}") + d)) * 16**i
                    for i, d in enumerate(change)), F.lit(0))

    still = (0,) * DEALT
    changes = {still} | {
        tuple((i == up) - (i == down) for i in range(DEALT)) for up in range(-1, DEALT) for down in range(-1, DEALT)}
    counted = words.select("word", "n", *[c.alias(f"c{i}") for i, c in enumerate(counts)])
    # At most 16^3 places, whatever the number of words.
    sizes = F.broadcast(counted.groupBy(place(still).alias("place")).agg(
        F.ceil(F.count(F.lit(1)) / WORDS_PER_TREE).cast("int").alias("parts")))
    indexed = counted.withColumn("place", place(still)).join(sizes, "place").select(
        "place", F.pmod(F.xxhash64("word"), "parts").cast("int").alias("part"), F.lit(False).alias(ASKS), "word", "n")
    asking = counted.select("word", "n", F.explode(F.array_distinct(F.array(*map(place, sorted(changes))))).alias(
        "place")).join(sizes, "place").select(
        "place", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"), F.lit(True).alias(ASKS), "word", "n")
    return search_in_groups(indexed.unionByName(asking), ["place", "part"], LetterTree, LetterTree.near,
                            "word string, n_near long, form string, form_n long")


def letter_counts(words: list[bytes]) -> np.ndarray:
    """How many letters of each level every word has."""
    lengths = np.fromiter(map(len, words), "i8", len(words))
    levels = LEVEL_OF[np.frombuffer(b"".join(words), dtype="u1")]
    size = len(LEVELS) + 1
    return np.bincount(np.arange(len(words)).repeat(lengths) * size + levels,
                       minlength=len(words) * size).reshape(-1, size)


def one_edit_apart(a: list[bytes], b: list[bytes]) -> np.ndarray:
    """Which pairs differ by exactly one inserted, deleted or replaced letter."""
    lengths = np.array([[len(x), len(y)] for x, y in zip(a, b)])
    width = int(lengths.max()) + 1
    swapped = lengths[:, 0] > lengths[:, 1]
    short, long = (np.array(words, dtype=f"S{width}").view("u1").reshape(-1, width) for words in (a, b))
    short, long = np.where(swapped[:, None], long, short), np.where(swapped[:, None], short, long)
    different = short != long
    first = np.where(different.any(1), different.argmax(1), width)
    shifted = short[:, :-1] != long[:, 1:]
    last = np.where(shifted.any(1), width - 2 - shifted[:, ::-1].argmax(1), -1)
    gap = abs(lengths[:, 0] - lengths[:, 1])
    return ((gap == 0) & (different.sum(1) == 1)) | ((gap == 1) & (last < first))


class LetterTree:
    """Words under their letter counts; a leaf is the place of its words in one sorted list."""

    def __init__(self, rows: pd.DataFrame):
        words = [w.encode("latin-1") for w in rows["word"]]
        vectors, leaf = np.unique(letter_counts(words), axis=0, return_inverse=True)
        order = leaf.argsort(kind="stable")
        self.words = [words[i] for i in order]
        self.n = rows["n"].to_numpy()[order]
        ends = np.bincount(leaf, minlength=len(vectors)).cumsum()
        self.root: dict = {}
        for vector, start, end in zip(vectors.tolist(), [0, *ends[:-1].tolist()], ends.tolist()):
            node = self.root
            for count in vector[:-1]:
                node = node.setdefault(count, {})
            node[vector[-1]] = range(start, end)
        self.reached = lru_cache(maxsize=10_000)(self._reached)

    def _reached(self, vector: tuple[int, ...]) -> list[int]:
        """The words whose counts differ by at most one letter more and one letter less."""
        found, depth = [], len(vector) - 1
        open_nodes = [(self.root, 0, 1, 1)]
        while open_nodes:
            node, level, surplus, deficit = open_nodes.pop()
            count = vector[level]
            steps = [(count, surplus, deficit)]
            if surplus:
                steps.append((count + 1, 0, deficit))
            if deficit:
                steps.append((count - 1, surplus, 0))
            for value, more, less in steps:
                below = node.get(value)
                if below is not None:
                    if level == depth:
                        found.extend(below)
                    else:
                        open_nodes.append((below, level + 1, more, less))
        return found

    def near(self, rows: pd.DataFrame) -> pd.DataFrame:
        """For each asking word that has near ones here: how many, and the most frequent."""
        words = [w.encode("latin-1") for w in rows["word"]]
        vectors = letter_counts(words)
        asking, reached, width, hits = [], [], 0, []

        def compare():
            near = one_edit_apart([words[i] for i in asking], [self.words[j] for j in reached])
            hits.append(np.array([asking, reached])[:, near])
            asking.clear()
            reached.clear()

        for number in vectors.sum(1).argsort(kind="stable").tolist():
            found = self.reached(tuple(vectors[number].tolist()))
            width = len(words[number]) + 2
            for start in range(0, len(found), BYTES_COMPARED // width + 1):
                some = found[start:start + BYTES_COMPARED // width + 1]
                asking.extend([number] * len(some))
                reached.extend(some)
                if len(asking) * width >= BYTES_COMPARED:
                    compare()
        if asking:
            compare()
        pairs = np.concatenate([np.zeros((2, 0), dtype="i8"), *hits], axis=1)
        if not pairs.size:
            return pd.DataFrame(columns=["word", "n_near", "form", "form_n"])
        found = pd.DataFrame({"asking": pairs[0], "form": [self.words[j].decode("latin-1") for j in pairs[1]],
                              "form_n": self.n[pairs[1]]})
        found = found.sort_values(["asking", "form_n", "form"], ascending=[True, False, True])
        best = found.drop_duplicates("asking")
        return pd.DataFrame({"word": rows["word"].to_numpy()[best["asking"]],
                             "n_near": found.groupby("asking").size().to_numpy(),
                             "form": best["form"].to_numpy(), "form_n": best["form_n"].to_numpy()})
