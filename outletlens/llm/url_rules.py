"""Allow and block rules for URLs, matched by one sorted sweep instead of a lookup per rule.

Hosts are written from the top-level domain down (``www.example.net`` -> ``net.example.www.``),
so a rule's host and all its subdomains form one interval of the sorted hosts, and the intervals
of two rules are nested or apart.  URLs and rules are range-partitioned and sorted together; a
sweep keeps the stack of rules whose interval is open.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
SAMPLED_PER_PARTITION = 50
# Sorts behind whatever may follow in a host.
LAST = "\U0010ffff"


def url_parts(url: F.Column) -> tuple[F.Column, F.Column]:
    """Host (A-Z lower-cased) and path of a URL; both empty without ``://``."""
    text = F.coalesce(url, F.lit(""))
    host = F.regexp_extract(text, r"(?s)^.*?://([^/?#]*)", 1)
    path = F.regexp_extract(text, r"(?s)^.*?://[^/?#]*([^?#]*)", 1)
    return F.translate(host, UPPER, LOWER), path


def host_key(host: F.Column) -> F.Column:
    """The host's labels from the top-level domain down, each ended by a dot."""
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), "."), F.lit("."))


def _sweep(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Rows sorted by part and key, rules first: give each URL the longest open rule that fits."""
    part, open_rules = None, []
    for batch in batches:
        rules, verdicts = [], []
        for at, key, is_rule, path, rule, verdict in zip(
                batch["part"], batch["key"], batch["is_rule"], batch["path"], batch["rule"],
                batch["verdict"]):
            if at != part:
                part, open_rules = at, []
            while open_rules and not key.startswith(open_rules[-1][0]):
                open_rules.pop()
            if is_rule:
                open_rules.append((key, path, rule, verdict))
                continue
            fits = max((r for r in open_rules if path.startswith(r[1])),
                       key=lambda r: (len(r[2]), r[2]), default=(None, None, None, None))
            rules.append(fits[2])
            verdicts.append(fits[3])
        found = batch[~batch["is_rule"]]
        yield pd.DataFrame({"page_id": found["page_id"], "host": found["host"],
                            "path": found["path"], "rule": pd.Series(rules, found.index, object),
                            "verdict": pd.Series(verdicts, found.index, object)})


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow",
               url: str = "url") -> DataFrame:
    """Every page with its host, path, the rule that decides and the verdict.

    ``rules`` has ``host``, ``path`` (starting with a slash) and ``verdict``.  A rule fits its
    host and every subdomain where the URL's path starts with the rule's; the longest fitting
    rule (host and path together, ties by text) wins, and ``default`` holds where none fits.
    Rules with a null host, path or verdict are ignored.

    URLs that are null or have no ``://`` have an empty host and path and get the default.
    Repeated rows stay.  A host with a large share of all pages is split by path and page over
    several partitions, and its rules are given to each of them.
    """
    spark = pages.sparkSession
    host, path = url_parts(F.col(url))
    # Rule rows have no id, and pandas would turn a column of integers and nulls into floats.
    keyed = pages.select(F.col("page_id").cast("string").alias("page_id"), host.alias("host"), path.alias("path")).withColumn(
        "key", host_key(F.col("host")))
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    order = F.struct("key", "path", F.xxhash64("page_id").alias("page"))
    sample = keyed.select(order.alias("at")).orderBy(F.xxhash64("at")).limit(
        SAMPLED_PER_PARTITION * parts).select("at.*").collect()
    bounds = sorted(set(sorted(map(tuple, sample))[SAMPLED_PER_PARTITION::SAMPLED_PER_PARTITION]))
    keys = [b[0] for b in bounds]

    @F.pandas_udf("int")
    def page_part(key: pd.Series, path: pd.Series, page: pd.Series) -> pd.Series:
        return pd.Series([bisect_right(bounds, x) for x in zip(key, path, page)])

    @F.pandas_udf("array<int>")
    def rule_parts(key: pd.Series) -> pd.Series:
        return pd.Series([list(range(bisect_left(keys, k), bisect_right(keys, k + LAST) + 1))
                          for k in key])

    given = rules.dropna(subset=["host", "path", "verdict"]).select(
        host_key(F.translate("host", UPPER, LOWER)).alias("key"), "path", "verdict",
        F.concat("host", "path").alias("rule")).dropDuplicates(["key", "path"])
    given = given.withColumn("part", F.explode(rule_parts("key")))
    both = keyed.withColumn("part", page_part("key", "path", F.xxhash64("page_id"))).withColumn(
        "is_rule", F.lit(False)).unionByName(given.withColumn("is_rule", F.lit(True)),
                                             allowMissingColumns=True)
    swept = both.repartition(parts, "part").sortWithinPartitions(
        "part", "key", F.desc("is_rule"), "path").mapInPandas(
        _sweep, "page_id string, host string, path string, rule string, verdict string")
    return swept.withColumn("page_id", F.col("page_id").cast(dict(pages.dtypes)["page_id"])).withColumn(
        "verdict", F.coalesce("verdict", F.lit(default)))

