"""The text operators on small tables made up for the tests, against plain Python."""

from __future__ import annotations

import glob
import os
import random
import tempfile
import time

import pytest
from outletlens.llm.contamination import find_contamination
from outletlens.llm.corpus import stored
from outletlens.llm.jobs import personal_data
from outletlens.llm.line_quality import repeated_words
from outletlens.llm.mixing import mix_sources
from outletlens.llm.near_dedup import near_duplicates
from outletlens.llm.privacy import find_personal_data
from outletlens.llm.url_rules import judge_urls

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, kept string, n long"


def words(seed: int, n: int) -> list[str]:
    pick = random.Random(seed)
    return ["".join(pick.choices("abcdefghij", k=pick.randint(2, 7))) for _ in range(n)]


def documents(spark, texts: dict[int, str | None]):
    """Rows with columns whose names the operators also use."""
    return spark.createDataFrame([(i, t, None if i % 5 == 0 else "en", f"s{i % 3}" if i % 7 else None, 0, "x", 1)
                                  for i, t in texts.items()], SCHEMA)


@pytest.fixture(scope="module")
def odd(spark):
    texts = {0: None, 1: "", 2: " \n ", 3: "one", 4: "long " * 30_000, 5: "a b c d e f", 6: "a b c d e f", 7: "ÄÖ ü\u00a0ß!"}
    texts |= {10 + i: " ".join(words(i, 80)) for i in range(12)}
    return documents(spark, texts)


def test_repeated_words_against_plain_windows():
    for seed in range(30):
        tokens = [w.encode() for w in random.Random(seed).choices("abc", k=seed)]
        windows = [tuple(tokens[i:i + 3]) for i in range(len(tokens) - 2)]
        hit = {i + j for i, w in enumerate(windows) if windows.count(w) > 1 for j in range(3)}
        assert repeated_words(tokens) == len(hit)


def test_near_duplicates_against_all_pairs(spark):
    texts = {}
    passage = words(99, 55)
    for group in range(14):
        # Some sets are larger than a sketch, and some groups share a long passage.
        base = words(group, 60 + group if group < 9 else 400) + passage * (group % 2)
        for copy in range(8):
            changed = list(base)
            for at in random.Random(copy).sample(range(len(base)), copy * len(base) // 150):
                changed[at] = f"x{group}{copy}"
            texts[group * 10 + copy] = " ".join(changed)
    sets = {i: {tuple(t.split()[j:j + 5]) for j in range(len(t.split()) - 4)} for i, t in texts.items()}
    label = {i: i for i in texts}
    for _ in texts:
        for a in texts:
            for b in texts:
                if 4 * len(sets[a] & sets[b]) >= 3 * len(sets[a] | sets[b]):
                    label[a] = label[b] = min(label[a], label[b])
    found = {r.doc_id: r.component_id for r in near_duplicates(documents(spark, texts)).collect()}
    assert found == label


def test_contamination_marks_whole_passages(spark):
    item = words(1, 20)
    texts = {1: " ".join(words(2, 30) + item[3:17] + words(3, 10)), 2: " ".join(item[:12]), 3: "Short ITEM, here"}
    bench = spark.createDataFrame([("q1", " ".join(item)), ("q2", "short item"), (None, None)], "item_id string, text string")
    docs = documents(spark, texts)
    for block in (500_000, 1):
        found = {r.doc_id: (r.n_words, r.n_hit, r.items) for r in find_contamination(docs, bench, max_block_bytes=block).collect()}
        assert found == {1: (54, 14, ["q1"]), 2: (12, 0, []), 3: (3, 2, ["q2"])}


def word_edits(a: list[str], b: list[str]) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_stored_rows_leave_no_shuffled_files(spark):
    folder = spark.conf.get("spark.local.dir", os.environ.get("SPARK_LOCAL_DIRS", tempfile.gettempdir()))
    shuffled = lambda: set(glob.glob(f"{folder}/blockmgr-*/*/shuffle_*.data"))
    before = shuffled()
    assert len(stored(spark.range(1000).repartition(3, "id")).collect()) == 1000
    # Spark removes them shortly after.
    until = time.time() + 20
    while shuffled() - before and time.time() < until:
        time.sleep(0.2)
    assert not shuffled() - before


def test_url_rules_prefer_the_longest(spark):
    rules = spark.createDataFrame([("net", "/", "block"), ("example.net", "/en/", "allow")], "host string, path string, verdict string")
    urls = {1: "http://www.example.NET/en/a?b", 2: "https://example.net/de", 3: "http://internet/en/", 4: None, 5: "x.net/a"}
    pages = spark.createDataFrame(list(urls.items()), "page_id long, url string")
    found = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in judge_urls(pages, rules).collect()}
    assert found == {1: ("www.example.net", "/en/a", "example.net/en/", "allow"), 2: ("example.net", "/de", "net/", "block"),
                     3: ("internet", "/en/", None, "allow"), 4: ("", "", None, "allow"), 5: ("", "", None, "allow")}


def test_large_page_ids_stay_exact(spark):
    pages = spark.createDataFrame([(2**53 + i, "http://a.net/") for i in range(5)], "page_id long, url string")
    rules = spark.createDataFrame([("net", "/", "block"), ("a.net", "/x", "allow")], "host string, path string, verdict string")
    assert sorted(r.page_id for r in judge_urls(pages, rules).collect()) == [2**53 + i for i in range(5)]


def test_mix_meets_its_targets(spark):
    texts = {i: " ".join(["w"] * random.Random(i).randint(5, 200)) for i in range(1, 400)}
    rows = mix_sources(documents(spark, texts)).collect()
    for target, size in {(r.target, r.source_size) for r in rows}:
        group = [r for r in rows if (r.target, r.source_size) == (target, size)]
        assert abs(sum(r.size * r.copies for r in group) - target) <= 0.02 * target
    assert max(r.copies for r in rows) <= 3


def test_personal_data_counts_by_kind(spark, scratch_dir):
    # Addresses and numbers made up for the test.
    texts = {1: "a@x.org b@y.org c@z.org 10.0.0.1", 2: "+1 (582) 555-6677", 3: None, 4: "10.0.0.1 10.0.0.2, 4111 1111 1111 1111"}
    documents(spark, texts).write.parquet(f"{scratch_dir}/documents.parquet")
    found = {r.doc_id: (r.n_email, r.n_ip, r.n_card, r.n_phone) for r in personal_data(spark, scratch_dir).collect()}
    assert found == {1: (3, 1, 0, 0), 2: (0, 0, 0, 1), 3: (0, 0, 0, 0), 4: (0, 2, 1, 0)}


def test_personal_data_spans(spark):
    # Addresses and numbers made up for the test.
    text = "é a.b@x.example.org_c@y.org 10.0.0.255 10.0.0.256, 4111 1111 1111 1111, +1 (582) 555-6677, 12"
    [row] = find_personal_data(documents(spark, {1: text})).collect()
    assert [(s.kind, text[s.start:s.end]) for s in row.base] == [
        (0, "a.b@x.example.org"), (0, "_c@y.org"), (1, "10.0.0.255"), (2, "4111 1111 1111 1111"), (3, "+1 (582) 555-6677")]
