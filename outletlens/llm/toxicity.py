"""Toxicity scores: gradient-boosted trees over dense features, with calibrated probabilities.

A list of insults is extended by words and word stems that labelled toxic documents hold far
more often than others.  How dense these are, how close to a second-person word, and how much a
text shouts, exclaims or hides letters are the features of the trees; isotonic regression on
documents that the trees have not seen turns their output into probabilities.
"""

from __future__ import annotations

import math
import re
from collections.abc import Callable

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from outletlens.llm.corpus import map_texts, stored

# Insults in English, German, French and Spanish.
INSULTS = frozenset("""
    idiot moron stupid loser pathetic worthless disgusting scum trash clown imbecile dumb
    dummkopf trottel abschaum widerlich wertlos versager
    imbécile crétin minable ordure dégoûtant abruti
    imbécil estúpido basura patético inútil asqueroso
""".split())
SECOND_PERSON = frozenset("you your yours you're ur du dich dir dein deine ihr euch tu toi te vous ton tú ti usted tus".split())
# Digits and signs that stand in for letters.
STAND_INS = str.maketrans("013457@$!", "oieastasi")
FEATURES = ("length", "insults", "learned", "weight", "strongest", "distinct", "near_you",
            "capitals", "exclaiming", "punctuation", "hidden", "hidden_insults")
_TOKEN = re.compile(r"[^\W_](?:[^\s,.;:?()\"]*[^\W_])?")


def terms(word: str) -> tuple[str, ...]:
    """The word and its stems; stems end in an asterisk."""
    return (word, f"{word[:4]}*", f"{word[:5]}*") if len(word) > 5 else (word, f"{word[:4]}*")


def feature_maker(learned: dict[str, float]) -> Callable[[bytes], tuple]:
    """A function from a text to its features, given learned terms and their weights."""
    def features(raw: bytes) -> tuple:
        text = raw.decode()
        words = _TOKEN.findall(text)
        n = max(len(words), 1)
        insults = near = hidden = hidden_insults = 0
        last_you = last_bad = -9
        found: dict[str, float] = {}
        hits, weight = 0, 0.0
        for i, word in enumerate(words):
            low = word.lower()
            plain = low if low.isalpha() else low.translate(STAND_INS)
            if plain != low and not low.isdigit():
                hidden += 1
                hidden_insults += plain in INSULTS or plain in learned
            best = max((learned.get(t, 0.0) for t in terms(plain)), default=0.0)
            bad = plain in INSULTS
            insults += bad
            if best:
                hits += 1
                weight += best
                found[plain] = best
            if low in SECOND_PERSON:
                near += i - last_bad <= 4
                last_you = i
            if bad or best:
                near += i - last_you <= 4
                last_bad = i
        letters = sum(map(str.isalpha, text)) or 1
        size = max(len(text), 1)
        return ([math.log1p(len(words)), insults / n, hits / n, weight / n, max(found.values(), default=0.0),
                 float(len(found)), near / n, sum(map(str.isupper, text)) / letters, text.count("!") / size,
                 sum(map(text.count, ".,;:?*#$%&|<>")) / size, hidden / n, hidden_insults / n],)
    return features


def learn_terms(labelled: DataFrame, at_most: int = 2000, least_documents: int = 3,
                least_weight: float = 2.0) -> dict[str, float]:
    """Terms that toxic documents hold far more often than others, with their log odds."""
    spread = map_texts(labelled, {"toxic": F.col("toxic")},
                       lambda text: (sorted({t for w in _TOKEN.findall(text.decode().lower()) for t in terms(w)}),),
                       "toxic int, terms array<string>")
    counts = spread.select("toxic", F.explode("terms").alias("term")).groupBy("term").agg(
        F.sum("toxic").alias("toxic"), F.sum(1 - F.col("toxic")).alias("other"))
    totals = labelled.agg(F.sum("toxic"), F.sum(1 - F.col("toxic"))).first()
    odds = F.log((F.col("toxic") + 0.1) / ((totals[0] or 0) + 1)) - F.log((F.col("other") + 0.1) / ((totals[1] or 0) + 1))
    best = counts.where(F.col("toxic") >= least_documents).withColumn("weight", odds).where(
        F.col("weight") >= least_weight).orderBy(F.desc(F.col("weight") * F.sqrt("toxic")), "term").limit(at_most)
    return {r.term: r.weight for r in best.collect()}


def score_toxicity(docs: DataFrame, labels: DataFrame, learn_from: F.Column | None = None,
                   max_labelled: int = 20_000, threshold: float = 0.7) -> DataFrame:
    """Every document with its probability of being toxic and whether it reaches ``threshold``.

    ``labels`` marks some documents (``doc_id``, ``toxic`` 0 or 1; null is no label).  Of those
    for which ``learn_from`` holds, ``max_labelled`` at most are learned from: half for the
    terms, three eighths for the trees, one eighth for the calibration.  Every document is scored, and
    only its text counts.  With too few labels for trees, a text scores by its insults alone.

    Null and empty texts are scored as texts without words.  Repeated rows get the same score.
    """
    marked = labels.where("toxic in (0, 1)")
    if learn_from is not None:
        marked = marked.where(learn_from)
    marked = marked.groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic")).orderBy(
        F.xxhash64("doc_id"), "doc_id").limit(max_labelled)
    part = F.pmod(F.xxhash64("doc_id", F.lit("part")), F.lit(8))
    labelled = stored(docs.select("doc_id", "text").join(F.broadcast(marked), "doc_id").withColumn("part", part))
    learned = learn_terms(labelled.where("part < 4"))
    described = stored(map_texts(docs, {"doc_id": F.col("doc_id")}, feature_maker(learned),
                                 f"doc_id {dict(docs.dtypes)['doc_id']}, features array<double>"))
    points = map_texts(labelled.where("part >= 4"), {"toxic": F.col("toxic").cast("double"), "part": F.col("part").cast("int")},
                       feature_maker(learned), "toxic double, part int, features array<double>")
    points = stored(points).withColumn("features", array_to_vector("features"))
    trained, held = points.where("part < 7"), points.where("part = 7")
    kinds = lambda rows: rows.select("toxic").distinct().count()
    if kinds(trained) < 2 or kinds(held) < 2:
        scored = described.withColumn("score", F.least(F.lit(1.0), 20 * F.col("features")[1]))
    else:
        trees = GBTClassifier(labelCol="toxic", maxIter=20, maxDepth=3, stepSize=0.3, seed=1,
                              minInstancesPerNode=5).fit(trained)
        raw = vector_to_array("probability")[1]
        steps = IsotonicRegression(labelCol="toxic", featuresCol="raw", predictionCol="level").fit(
            trees.transform(held).select("toxic", raw.alias("raw")))
        scored = steps.transform(trees.transform(described.withColumn("features", array_to_vector("features")))
                                 .withColumn("raw", raw))
        # A hundredth of the trees' own output keeps the order among documents of one level.
        scored = scored.withColumn("score", 0.99 * F.col("level") + 0.01 * F.col("raw"))
    return scored.select("doc_id", "score", (F.col("score") >= threshold).cast("int").alias("predicted"))
