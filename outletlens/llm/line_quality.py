"""Quality rules over documents, with boilerplate found by how many documents share a line.

Each document's lines are normalised (white space, letter case and digits do not matter) and
hashed.  A line that stands in many documents of one host is boilerplate and leaves the text; a
document left with too few of its own words is depleted and rejected.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from outletlens.llm.corpus import map_texts, stored

SYMBOLS = b"#*$%&|<>"
_STARTS = np.array([b < 0x80 or b >= 0xC0 for b in range(256)])
_BLANK = np.array([b == 0x20 or 0x09 <= b <= 0x0D for b in range(256)])
_DIGITS = bytes.maketrans(b"123456789", b"000000000")


def repeated_words(words: list[bytes]) -> int:
    """Words inside three-word windows that the text holds at least twice."""
    if len(words) < 4:
        return 0
    seen: dict[bytes, int] = {}
    ids = np.fromiter((seen.setdefault(w, len(seen)) for w in words), np.int64, len(words))
    _, pairs = np.unique(ids[:-1] * len(seen) + ids[1:], return_inverse=True)
    _, at, times = np.unique(pairs[:-1] * len(seen) + ids[2:], return_inverse=True,
                             return_counts=True)
    twice = times[at] > 1
    hit = np.zeros(len(words), bool)
    for i in range(3):
        hit[i:len(words) - 2 + i] |= twice
    return int(hit.sum())


def line_key(line: bytes) -> int:
    return xxhash.xxh64_intdigest(b" ".join(line.lower().translate(_DIGITS).split())) - (1 << 63)


def describe(text: bytes) -> tuple:
    """Counts of a text, and each distinct line that is not blank with all words it stands for."""
    words = text.split()
    counts = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    lines = [line for line in text.split(b"\n") if line.strip()]
    held: dict[int, int] = {}
    for line in lines:
        key = line_key(line)
        held[key] = held.get(key, 0) + len(line.split())
    return (len(words), int(counts[_STARTS & ~_BLANK].sum()), int(counts[list(SYMBOLS)].sum()),
            len(lines) - len(set(lines)), repeated_words(words), [{"line": k, "words": n} for k, n in held.items()])


COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def _described(docs: DataFrame, host: str) -> DataFrame:
    own = {"doc_id": F.col("doc_id"), "host": F.xxhash64(F.coalesce(F.col(host).cast("string"), F.lit("\0")))}
    counted = map_texts(docs, own, describe, "doc_id long, host long, " + ", ".join(f"{c} long" for c in COUNTS)
                        + ", lines array<struct<line: long, words: long>>")
    return stored(counted.withColumn("row", F.monotonically_increasing_id()))


def _boilerplate(described: DataFrame, max_documents: int) -> DataFrame:
    """Lines (``host``, ``line``) that more than ``max_documents`` documents of a host hold."""
    lines = described.select("doc_id", "host", F.explode("lines.line").alias("line"))
    often = lines.groupBy("host", "line").agg(F.count("*").alias("rows")).where(F.col("rows") > max_documents)
    held = lines.join(often.select("host", "line"), ["host", "line"]).distinct()
    return stored(held.groupBy("host", "line").agg(F.count("*").alias("documents")).where(
        F.col("documents") > max_documents).select("host", "line"))


def judge_quality(docs: DataFrame, host: str = "source", max_documents: int = 20, least_left: float = 0.3,
                  min_words: int = 50, max_repeated: float = 0.5) -> DataFrame:
    """Every document with its counts and its verdict; ``without_boilerplate`` gives the texts.

    A line is boilerplate where more than ``max_documents`` documents of its host hold it, however
    large the host is.  ``kept`` is false for documents of under ``min_words`` words, with more than
    ``max_repeated`` of their words in repeated three-word windows, or with less than ``least_left``
    of their words outside boilerplate.

    Null or empty texts have no words and fail.  A null host is a host of its own.  Rows with
    the same ``doc_id`` are judged one by one and count as one document where a line is in both.
    Other columns of ``docs`` are ignored.  Texts are read once; only line hashes and counts move
    between tasks.
    """
    described = _described(docs, host)
    lines = described.select("row", "host", F.explode("lines").alias("x")).select("row", "host", "x.line", "x.words")
    lost = lines.join(_boilerplate(described, max_documents), ["host", "line"]).groupBy("row").agg(
        F.sum("words").alias("boilerplate_words"))
    failed = (F.col("n_words") < min_words) | (F.col("n_repeat_words") > max_repeated * F.col("n_words"))
    left = F.col("n_words") - F.col("boilerplate_words")
    return described.drop("lines").join(lost, "row", "left").withColumn(
        "boilerplate_words", F.coalesce("boilerplate_words", F.lit(0))).select(
        "doc_id", *COUNTS, failed.alias("base_failed"),
        (~failed & (left >= least_left * F.col("n_words"))).alias("kept"), "boilerplate_words")


def without_boilerplate(docs: DataFrame, host: str = "source", max_documents: int = 20) -> DataFrame:
    """``doc_id`` and ``text`` of every document, without the lines that ``judge_quality`` calls boilerplate.

    Null texts stay null.  Rows with the same ``doc_id`` lose the same lines.
    """
    described = _described(docs, host)
    lost = described.select("doc_id", "host", F.explode("lines.line").alias("line")).join(
        _boilerplate(described, max_documents), ["host", "line"]).groupBy("doc_id", "host").agg(
        F.collect_set("line").alias("lost"))

    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = []
            for text, lines in zip(batch["text"], batch["lost"]):
                if text is not None and lines is not None:
                    known = set(lines)
                    text = b"\n".join(x for x in bytes(text).split(b"\n") if not x.strip() or line_key(x) not in known)
                texts.append(text)
            yield pd.DataFrame({"doc_id": batch["doc_id"], "text": pd.Series(texts, batch.index, object)})

    own = F.xxhash64(F.coalesce(F.col(host).cast("string"), F.lit("\0"))).alias("host")
    texts = docs.select("doc_id", own, F.col("text").cast("binary").alias("text")).join(lost, ["doc_id", "host"], "left")
    return texts.select("doc_id", "text", "lost").mapInPandas(rows, "doc_id long, text binary").withColumn(
        "text", F.col("text").cast("string"))
