"""Benchmark contamination: passages of test questions and answers inside training documents.

Texts are compared as lower-case words of letters and digits.  The benchmark's words become
single symbols and its passages short symbol strings in one Aho-Corasick automaton, which finds
all of them in a single scan of each document, however many there are.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import ahocorasick
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from outletlens.llm.corpus import stored

# A-Z to lower case; other ASCII characters than letters and digits to a space.
_NORMAL = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122
                else 32 for b in range(256))
_WORD = re.compile(rb"[^ ]+")
# Symbols start behind the surrogates, which no string may hold.
_FIRST = 0xE000
RESULT = ("doc_id long, n_words long, n_hit long, items array<string>, "
          "spans array<struct<start:long,end:long>>")


def normal_words(text: bytes | None) -> list[bytes]:
    return (text or b"").translate(_NORMAL).split()


class PassageFinder:
    """Finds every ``window``-word passage of the given items (shorter items whole)."""

    def __init__(self, items: list[tuple[str, bytes]], window: int):
        self.symbols: dict[bytes, str] = {}
        passages: dict[str, set[str]] = {}
        for item, text in items:
            coded = "".join(self.symbols.setdefault(w, chr(_FIRST + len(self.symbols)))
                            for w in normal_words(text))
            for i in range(max(1, len(coded) - window + 1) if coded else 0):
                passages.setdefault(coded[i:i + window], set()).add(item)
        self.automaton = ahocorasick.Automaton()
        for passage, owners in passages.items():
            self.automaton.add_word(passage, (len(passage), owners))
        if passages:
            self.automaton.make_automaton()

    def find(self, text: bytes) -> tuple[int, int, list[str], list[tuple[int, int]]]:
        """Words, words hit, items found, and the hit spans in the text's code points."""
        words = normal_words(text)
        if not len(self.automaton):
            return len(words), 0, [], []
        coded = "".join(map(self.symbols.get, words, "\0" * len(words)))
        runs: list[list[int]] = []
        owners: set[str] = set()
        for last, (length, items) in self.automaton.iter(coded):
            owners |= items
            first = last - length + 1
            while runs and runs[-1][1] >= first - 1:
                first = min(first, runs.pop()[0])
            runs.append([first, last])
        spans = []
        if runs:
            places = [m.span() for m in _WORD.finditer(text.translate(_NORMAL))]
            for first, last in runs:
                start = len(text[:places[first][0]].decode())
                end = start + len(text[places[first][0]:places[last][1]].decode())
                spans.append((start, end))
        return len(words), sum(b - a + 1 for a, b in runs), sorted(owners), spans


def _blocks(items: DataFrame, max_bytes: int) -> Iterator[list[tuple[str, bytes]]]:
    """The benchmark in blocks of at most ``max_bytes`` of text (or one item)."""
    block, held = [], 0
    for row in items.toLocalIterator():
        if block and held + len(row.text) > max_bytes:
            yield block
            block, held = [], 0
        block.append((row.item_id, bytes(row.text)))
        held += len(row.text)
    yield block


def find_contamination(docs: DataFrame, benchmark: DataFrame, window: int = 13,
                       least_share: float = 0.05, max_block_bytes: int = 500_000) -> DataFrame:
    """Per document the words inside benchmark passages, the items they come from and the spans.

    A passage is ``window`` consecutive words of an item, or the whole of a shorter item.
    ``contaminated``: at least ``least_share`` of the words lie in passages, and at least one.
    Only blocks of ``max_block_bytes`` of the benchmark travel to the executors; a larger
    benchmark takes one scan of the documents per block, and the spans of all are merged.

    Null and empty texts have no words and are clean; an empty benchmark leaves all clean.
    Items without an id count under the empty id.  Rows with the same ``doc_id``, or none, are judged one by one.
    """
    items = benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item_id"),
                             F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).cast("binary").alias("text"))

    def scan(texts: DataFrame, block: list[tuple[str, bytes]]) -> DataFrame:
        def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            finder = PassageFinder(block, window)
            for batch in batches:
                found = [finder.find(bytes(t)) for t in batch["text"]]
                out = pd.DataFrame(found, columns=["n_words", "n_hit", "items", "spans"])
                out.insert(0, "doc_id", batch["doc_id"].to_numpy())
                out["spans"] = [[{"start": a, "end": b} for a, b in s] for s in out["spans"]]
                yield out
        return texts.mapInPandas(rows, RESULT)

    blocks = list(_blocks(items, max_block_bytes))
    if len(blocks) == 1:
        found = scan(texts, blocks[0])
    else:
        # Rows get keys of their own, stored so that every scan sees the same ones.
        keyed = stored(texts.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text"))
        rows = keyed.select(F.col("row").alias("doc_id"), "text")
        merged = _merged(rows, [scan(rows, block) for block in blocks]).withColumnRenamed("doc_id", "row")
        found = merged.join(keyed.select("row", "doc_id"), "row").select("doc_id", "n_words", "n_hit", "items", "spans")
    return found.withColumn("contaminated", (F.col("n_hit") > 0)
                            & (F.col("n_hit") / F.greatest("n_words", F.lit(1)) >= least_share))


def _merged(texts: DataFrame, scans: list[DataFrame]) -> DataFrame:
    """Scans of several blocks as one: united items and spans, their words counted anew."""
    every = scans[0]
    for scan in scans[1:]:
        every = every.unionByName(scan)
    marked = every.groupBy("doc_id").agg(
        F.max("n_words").alias("n_words"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items"),
        F.array_sort(F.flatten(F.collect_list("spans"))).alias("spans"))

    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            hits, spans = [], []
            for text, own in zip(batch["text"], batch["spans"]):
                joined: list[list[int]] = []
                whole = bytes(text).decode()
                for s in own:
                    if joined and s["start"] <= joined[-1][1]:
                        joined[-1][1] = max(joined[-1][1], s["end"])
                    else:
                        joined.append([s["start"], s["end"]])
                hits.append(sum(len(normal_words(whole[a:b].encode())) for a, b in joined))
                spans.append([{"start": a, "end": b} for a, b in joined])
            yield batch.drop(columns="text").assign(n_hit=hits, spans=spans)[
                ["doc_id", "n_words", "n_hit", "items", "spans"]]

    return marked.join(texts, "doc_id").select(
        "doc_id", "text", "n_words", "items", "spans").mapInPandas(rows, RESULT)


def items_digest(items: list[str]) -> str:
    """The SHA-256 of the item ids, sorted and joined by commas."""
    return hashlib.sha256(",".join(sorted(items)).encode()).hexdigest()
