"""Personal data in texts: fixed patterns, and terms that give away whom they stand next to.

E-mail addresses, IP addresses, card and phone numbers are found by pattern.  Each distinct
value is an entity to protect.  A word discloses an entity if seeing the word tells most of what
there is to know about the entity being there: their pointwise mutual information over all
documents, relative to the entity's own information.  Such words are removed with the entity.
Everything is built from Spark's own expressions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from outletlens.llm.corpus import stored

# Possessive repeats and the look-behinds only spare the matcher useless attempts on long runs.
PATTERNS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
KINDS = (*PATTERNS, "term")
CONTEXT_WORDS = r"[\p{L}]{4,}"


def _digits(value: F.Column) -> F.Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _luhn(digits: F.Column) -> F.Column:
    """Whether a card number's check digit is right."""
    places = F.transform(F.split(F.reverse(digits), ""), lambda d, i: F.when(
        i % 2 == 0, d.cast("int")).otherwise(2 * d.cast("int") - F.when(d.cast("int") > 4, 9).otherwise(0)))
    return F.aggregate(places, F.lit(0), lambda a, b: a + b) % 10 == 0


VALID = {
    "email": lambda value: F.lit(True),
    "ip": lambda value: F.forall(F.split(value, r"\."), lambda part: part.cast("double") <= 255),
    "card": lambda value: F.when(F.length(_digits(value)).between(14, 19), _luhn(_digits(value))).otherwise(False),
    "phone": lambda value: F.length(_digits(value)).between(10, 15),
}


def _matches(text: str, pattern: str, kind: str) -> F.Column:
    """All matches with start and end: the text between matches tells where each begins."""
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    pairs = F.arrays_zip(F.split(text, pattern, -1).alias("before"), found.alias("value"))
    placed = F.aggregate(
        F.filter(pairs, lambda x: x["value"].isNotNull()),
        F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int,value:string>>").alias("spans")),
        lambda done, x: F.struct(
            (done["at"] + F.length(x["before"]) + F.length(x["value"])).alias("at"),
            F.when(VALID[kind](x["value"]), F.array_append(done["spans"], F.struct(
                (done["at"] + F.length(x["before"])).alias("start"),
                (done["at"] + F.length(x["before"]) + F.length(x["value"])).alias("end"), x["value"].alias("value"))))
            .otherwise(done["spans"]).alias("spans")),
        lambda done: done["spans"])
    return F.transform(placed, lambda s: F.struct(
        s["start"].alias("start"), F.lit(KINDS.index(kind)).alias("kind"), s["end"].alias("end"), s["value"].alias("value")))


def pattern_spans(docs: DataFrame) -> DataFrame:
    """``docs`` with ``spans``: start, kind (its place in ``KINDS``), end and value of each match."""
    probes = {"email": F.col("text").contains("@"), "ip": F.col("text").rlike(r"[0-9]\.[0-9]"),
              "card": F.col("text").rlike(r"[0-9](?:[\x20-]?[0-9]){13}"), "phone": F.col("text").rlike(r"\+[0-9]")}
    none = F.array().cast("array<struct<start:int,kind:int,end:int,value:string>>")
    return docs.withColumn("spans", F.array_sort(F.concat(*[
        F.when(probes[k], _matches("text", p, k)).otherwise(none) for k, p in PATTERNS.items()])))


def disclosing_terms(found: DataFrame, texts: DataFrame, disclosure: float, min_documents: int, reach: int) -> DataFrame:
    """Terms near an entity that give it away, as (``doc_id``, ``terms``).

    Only entities in ``min_documents`` documents or more have statistics to speak of.  Terms
    are counted over all documents, once in each.
    """
    total = texts.count()
    near = found.select("doc_id", "text", F.explode("spans").alias("s")).select(
        "doc_id", F.lower("s.value").alias("entity"), F.lower(F.concat_ws(
            " ", F.substring("text", F.greatest(F.col("s.start") - reach, F.lit(0)) + 1, F.least("s.start", F.lit(reach))),
            F.substring("text", F.col("s.end") + 1, F.lit(reach)))).alias("context"))
    near = stored(near.select("doc_id", "entity", F.explode(F.regexp_extract_all(
        "context", F.lit(CONTEXT_WORDS), F.lit(0))).alias("term")).distinct())
    entities = near.select("doc_id", "entity").distinct().groupBy("entity").agg(F.count("*").alias("with_entity")).where(
        F.col("with_entity") >= min_documents)
    both = stored(near.groupBy("entity", "term").agg(F.count("*").alias("with_both")).where(
        F.col("with_both") >= min_documents).join(entities, "entity"))
    terms = texts.select(F.explode(F.array_distinct(F.regexp_extract_all(
        F.lower("text"), F.lit(CONTEXT_WORDS), F.lit(0)))).alias("term")).groupBy("term").agg(
        F.count("*").alias("with_term")).where(F.col("with_term") >= min_documents)
    information = F.log(total * F.col("with_both") / (F.col("with_entity") * F.col("with_term")))
    telling = both.join(terms, "term").where(
        information >= disclosure * F.log(F.lit(float(max(total, 2))) / F.col("with_entity"))).select("entity", "term")
    return near.join(telling, ["entity", "term"]).groupBy("doc_id").agg(F.collect_set("term").alias("terms"))


def find_personal_data(docs: DataFrame, disclosure: float = 0.8, min_documents: int = 3, reach: int = 60) -> DataFrame:
    """Every document with the ``spans`` of its personal data, terms that disclose it included.

    A term counts if it stands within ``reach`` characters of an entity and its mutual
    information with it is at least ``disclosure`` of the entity's own.  Spans are ordered by
    start, then kind; positions are code points.  Null and empty texts have none.  Rows that
    share a ``doc_id`` share their terms.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    spotted = pattern_spans(texts)
    found = stored(spotted.where(F.size("spans") > 0))
    terms = disclosing_terms(found, texts, disclosure, min_documents, reach)
    # Terms are looked for as whole words; they consist of letters only.
    marked = found.join(terms, "doc_id", "left").withColumn("words", F.when(
        F.col("terms").isNotNull(), F.split("text", r"(?<=\p{L})(?!\p{L})|(?<!\p{L})(?=\p{L})")))
    hidden = F.aggregate(
        "words", F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,kind:int,end:int,value:string>>").alias("spans")),
        lambda done, w: F.struct((done["at"] + F.length(w)).alias("at"), F.when(
            F.array_contains("terms", F.lower(w)), F.array_append(done["spans"], F.struct(
                done["at"].alias("start"), F.lit(KINDS.index("term")).alias("kind"),
                (done["at"] + F.length(w)).alias("end"), w.alias("value")))).otherwise(done["spans"]).alias("spans")),
        lambda done: done["spans"])
    outside = F.filter(F.coalesce(hidden, F.array().cast("array<struct<start:int,kind:int,end:int,value:string>>")),
                       lambda t: ~F.exists("spans", lambda s: (s["start"] < t["end"]) & (t["start"] < s["end"])))
    full = marked.select("doc_id", "text", "spans", outside.alias("hidden")).select(
        "doc_id", F.col("spans").alias("base"), F.array_sort(F.concat("spans", "hidden")).alias("spans"))
    rest = spotted.where(F.size("spans") == 0).select("doc_id", F.col("spans").alias("base"), "spans")
    return full.unionByName(rest)


def span_list(spans: str) -> F.Column:
    """Spans as ``kind:start:end``, joined by commas."""
    names = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.get(names, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))), ",")
