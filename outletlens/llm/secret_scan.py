"""Secrets in texts: long tokens, told from harmless ones by a random forest.

Every token of 16 or more key-like characters is a candidate, also several in one word.  Its length, changes between kinds
of characters, the part that ordinary words cover, signs of a path and the words before it are
what the forest, trained on labelled findings, decides by.  Everything is built from Spark's
own expressions and learners.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from outletlens.llm.corpus import stored

VALUE = r"[A-Za-z0-9+/_-]{16,}"
# What a value is assigned to, up to the value; possessive repeats keep long runs cheap.
ASSIGNED = r"(?<![A-Za-z0-9_.+/-])([A-Za-z0-9_.+/-]++)[\"'\]\\]*+[=:]++[\"'\[({\\]*+$"
# Between the values of one list, or before the first one.
LISTED = r"^[\"'\[({\\]*+$|^[\"'\\]*+[,;|][\"'\\]*+$"
NAMES = r"(?i)key|token|secret|passw|pwd|credential|auth"
FEATURES = ["length", "changes", "digits", "capitals", "covered", "path", "named", "assigned"]


def _values(word: str, before: str) -> F.Column:
    """All key-like tokens of a word: ``value``, the text ``lead`` before it and the ``name`` it is assigned to.

    A name may itself be key-like; all values of a list belong to the list's name.
    """
    parts = F.arrays_zip(F.split(word, VALUE, -1).alias("gap"), F.regexp_extract_all(word, F.lit(VALUE), F.lit(0)).alias("value"))

    def step(done: F.Column, x: F.Column) -> F.Column:
        lead = F.concat(done["last"], x["gap"])
        own = F.regexp_extract(lead, ASSIGNED, 1)
        name = F.when(x["value"].startswith("//"), "").when(own != "", own).when(x["gap"].rlike(LISTED), done["name"]).otherwise("")
        return F.struct(x["value"].alias("last"), name.alias("name"), F.array_append(done["found"], F.struct(
            x["value"].alias("value"), lead.alias("lead"), name.alias("name"))).alias("found"))

    return F.aggregate(
        F.filter(parts, lambda x: x["value"].isNotNull()),
        F.struct(F.lit("").alias("last"), F.when(F.col(before).rlike("[=:]$"), F.col(before)).otherwise("").alias("name"),
                 F.array().cast("array<struct<value:string,lead:string,name:string>>").alias("found")),
        step, lambda done: done["found"])


def find_candidates(docs: DataFrame) -> DataFrame:
    """Key-like tokens with the ``place`` of their word, their ``part`` of it, the text before them and their features."""
    words = docs.where(F.col("text").rlike(VALUE)).select("doc_id", F.split("text", r"[\x20\x09-\x0D]+").alias("words"))
    places = F.filter(F.sequence(F.lit(0), F.size("words") - 1), lambda i: F.get("words", i).rlike(VALUE))
    found = words.select("doc_id", "words", F.explode(places).alias("place")).select(
        "doc_id", "place", F.get("words", F.col("place")).alias("word"),
        F.concat_ws(" ", *[F.get("words", F.col("place") - i) for i in (2, 1)]).alias("before"))
    found = stored(found.select("doc_id", "place", "before", F.col("word").rlike(r"/.*/|\.[a-z]{2,4}$|@").alias("path"),
                                F.posexplode(_values("word", "before")).alias("part", "x")).select(
        "doc_id", "place", "part", "before", "path", "x.*"))
    share = lambda pattern: F.regexp_count("value", F.lit(pattern)) / F.length("value")
    assigned = F.col("name") != ""
    return found.select(
        "doc_id", "place", "part", "value", "before", F.length("value").cast("double").alias("length"),
        share(r"(?<=[a-z])(?=[^a-z])|(?<=[A-Z])(?=[^A-Z])|(?<=[0-9])(?=[^0-9])").alias("changes"),
        share("[0-9]").alias("digits"), share("[A-Z]").alias("capitals"),
        F.lit(0.0).alias("covered"), F.when(assigned, F.col("value").rlike("/.*/")).otherwise(F.col("path")).cast("double").alias("path"),
        F.when(assigned, F.col("name")).otherwise(F.concat_ws(" ", "before", "lead")).rlike(NAMES).cast("double").alias("named"),
        assigned.cast("double").alias("assigned"))


def cover_by_words(candidates: DataFrame, docs: DataFrame, min_documents: int = 5) -> DataFrame:
    """``candidates`` with the share of characters in runs of letters that are words of the corpus.

    Words are counted before they meet the candidates, so a task sends each word once.
    """
    runs = candidates.select("value", F.explode(F.regexp_extract_all(F.lower("value"), F.lit("[a-z]{3,}"), F.lit(0))).alias("run"))
    known = docs.select(F.explode(F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(r"\b[a-z]{3,}\b"), F.lit(0)))).alias("run")).groupBy("run").agg(F.count("*").alias("documents")).where(F.col("documents") >= min_documents)
    covered = runs.distinct().join(known, "run").groupBy("value").agg(F.sum(F.length("run")).alias("letters"))
    return candidates.drop("covered").join(covered, "value", "left").withColumn(
        "covered", F.least(F.lit(1.0), F.coalesce("letters", F.lit(0)) / F.length("value"))).drop("letters")


def find_secrets(docs: DataFrame, findings: DataFrame, max_findings: int = 20_000, threshold: float = 0.5) -> DataFrame:
    """All candidates with their ``probability`` of being secrets and the verdict ``secret``.

    ``findings`` are reviewed candidates: ``value`` and ``label`` (1 secret, 0 harmless), of
    which ``max_findings`` at most are learned from.  If they are all of one kind, every
    candidate counts as a secret.  Null and empty texts have no candidates.
    """
    candidates = stored(cover_by_words(find_candidates(docs), docs))
    reviewed = findings.where("label in (0, 1)").groupBy("value").agg(F.max("label").cast("double").alias("label")).orderBy(
        F.xxhash64("value"), "value").limit(max_findings)
    learned = stored(candidates.join(F.broadcast(reviewed), "value").dropDuplicates(["value"]))
    if learned.select("label").distinct().count() < 2:
        judged = candidates.withColumn("probability", F.lit(1.0))
    else:
        forest = Pipeline(stages=[VectorAssembler(inputCols=FEATURES, outputCol="features"), RandomForestClassifier(
            labelCol="label", numTrees=30, maxDepth=6, seed=1, probabilityCol="chances")]).fit(learned)
        judged = forest.transform(candidates).withColumn("probability", vector_to_array("chances")[1])
    return judged.select("doc_id", "place", "part", "value", "probability", (F.col("probability") >= threshold).alias("secret"))
