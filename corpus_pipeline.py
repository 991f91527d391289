"""From raw documents to a training mix: toxic texts, repeated lines, near copies and test questions go, then sources are weighed.

Each stage is a function ``(spark, docs, folder) -> DataFrame`` over all documents that the
stage before it kept, written as Parquet in between.  Null and empty texts pass every stage
but the last, which takes no copies of them.  Rows with one ``doc_id`` go or stay together; an
empty table gives an empty one.  Further columns of the documents are kept, whatever their
names; only ``copies``, which the last stage adds, replaces a column of that name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from outletlens.llm.contamination import find_contamination
from outletlens.llm.corpus import read_table, stored
from outletlens.llm.line_dedup import drop_repeated_lines
from outletlens.llm.mixing import mix_sources
from outletlens.llm.near_dedup import near_duplicates
from outletlens.llm.toxicity import score_toxicity


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the toxicity model does not reject."""
    toxic = score_toxicity(docs, read_table(spark, folder, "labels")).where("predicted = 1")
    return docs.join(toxic.select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def drop_line_repeats(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without lines that repeat earlier ones; those with nothing else go."""
    lines = drop_repeated_lines(docs, counted_as="__removed_lines")
    left = lines.where("__removed_lines = 0 or trim(text) != ''")
    return left.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates."""
    others = near_duplicates(docs).where("not kept")
    return docs.join(others.select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that are not taken from benchmark items to a notable part."""
    found = find_contamination(docs, read_table(spark, folder, "benchmark")).where("contaminated")
    return docs.join(found.select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents of the mix with the number of ``copies`` to take of each."""
    copies = mix_sources(docs).where("copies > 0").select("doc_id", "copies")
    return docs.drop("copies").join(copies, "doc_id")


STAGES = [
    ("toxicity", drop_toxic),
    ("line deduplication", drop_line_repeats),
    ("near-duplicate removal", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("mixing sources", mix),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages in turn over the stored documents."""
    docs = read_table(spark, folder, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, folder))
    return docs
