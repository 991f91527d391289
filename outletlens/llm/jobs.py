"""Ready-made jobs of the text operators over a folder of stored tables.

Each takes a Spark session and the folder and covers the whole of its tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from outletlens.llm.contamination import find_contamination
from outletlens.llm.corpus import read_table
from outletlens.llm.line_dedup import drop_repeated_lines
from outletlens.llm.line_quality import judge_quality
from outletlens.llm.mixing import mix_sources
from outletlens.llm.near_dedup import near_duplicates
from outletlens.llm.perplexity import judge_perplexity
from outletlens.llm.privacy import PATTERNS, find_personal_data, span_list
from outletlens.llm.toxicity import score_toxicity
from outletlens.llm.url_rules import judge_urls
from outletlens.llm.vector_search import integer_vectors, nearest_vectors

URL_RULES = [("net", "/", "block"), ("example.net", "/en/", "allow"),
             ("example.com", "/de/", "block"), ("org", "/fr/", "allow")]


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Documents judged by length, repetition and what is left of them without boilerplate."""
    return judge_quality(read_table(spark, folder, "documents"))


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document is taken from the benchmark, and from which items."""
    found = find_contamination(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    items = F.array_sort("items")
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join(items, ","), 256).alias("items_sha256"), "contaminated")


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Every page's URL allowed or blocked by host and path rules."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return judge_urls(read_table(spark, folder, "pages"), rules)


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document go into a mix in which sources weigh 1, 2 and 3 in turn."""
    mixed = mix_sources(read_table(spark, folder, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target",
                        (F.col("size") * F.col("copies")).alias("taken"), "rate")


def held_out(doc_id: F.Column) -> F.Column:
    """A third of all documents, never learned from."""
    return F.crc32(doc_id.cast("string")) % 3 == 1


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's probability of being toxic, learned without the held-out third."""
    scores = score_toxicity(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"),
                            ~held_out(F.col("doc_id")))
    return scores.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", "predicted")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the group of near duplicates it belongs to."""
    return near_duplicates(read_table(spark, folder, "documents"))


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's text without lines that repeat an earlier document's or its own."""
    docs = drop_repeated_lines(read_table(spark, folder, "documents").select("doc_id", "text"))
    return docs.select("doc_id", "removed_lines", "text")


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """How much personal data of each kind every document holds, and where."""
    found = find_personal_data(read_table(spark, folder, "documents"))
    kinds = F.transform("base", lambda s: s["kind"])
    counts = [(F.size("base") - F.size(F.array_remove(kinds, i))).cast("long").alias(f"n_{kind}")
              for i, kind in enumerate(PATTERNS)]
    return found.select("doc_id", *counts, F.sha2(span_list("base"), 256).alias("base_sha256"),
                        span_list("spans").alias("spans"))


def perplexity_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Every document judged by how well documents labelled as good predict it."""
    trusted = read_table(spark, folder, "labels").where("quality = 1")
    return judge_perplexity(read_table(spark, folder, "documents"), trusted)


def top_inner_products(spark: SparkSession, folder: str) -> DataFrame:
    """The five vectors most alike to every fiftieth one, by inner product in steps of 1/256."""
    vectors = integer_vectors(read_table(spark, folder, "embeddings"), 256)
    return nearest_vectors(vectors, vectors.where("vec_id % 50 = 0"), 5)
