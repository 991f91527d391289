"""Boilerplate lines are found on hosts of any size and leave the text."""

from __future__ import annotations

import re

from outletlens.llm.line_quality import judge_quality, without_boilerplate


def test_boilerplate_leaves_the_text_on_a_large_host(spark):
    notice = " ".join(f"word{'abcdefghijklmnopqrstuvwxyz'[i % 26]}{'abc'[i // 26]}" for i in range(60))
    texts = [(i, f"{notice}\nown {chr(97 + i)}" if i < 25 else None, "large") for i in range(30_000)]
    # One document in many rows is still one document.
    texts += [(50_000, f"{notice}\nown", "small")] * 25
    docs = spark.createDataFrame(texts, "doc_id long, text string, source string")
    texts = {r.doc_id: r.text for r in without_boilerplate(docs).where("text is not null").collect()}
    assert texts == {i: f"own {chr(97 + i)}" for i in range(25)} | {50_000: f"{notice}\nown"}
    found = judge_quality(docs).where("n_words > 0").collect()
    assert len(found) == 50
    assert {(r.doc_id, r.kept) for r in found} == {(i, False) for i in range(25)} | {(50_000, True)}
    # The verdict and the text agree on what is left of a document.
    assert all(r.n_words - r.boilerplate_words == len(texts[r.doc_id].split()) for r in found)


def test_contract_columns_against_plain_python(spark):
    texts = ["a b c a b c\na b c a b c\n\n \n#x", "é $ é\n" * 30, " ".join(map(str, range(60))), "", None, "x " * 49, "一 二\u00a0三"]
    docs = spark.createDataFrame([(i, t, None, 5) for i, t in enumerate(texts)], "doc_id long, text string, source string, row long")
    for row in judge_quality(docs).collect():
        text = texts[row.doc_id] or ""
        words = [w for w in re.split("[\x20\x09-\x0D]+", text) if w]
        windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
        repeated = {i + j for i, w in enumerate(windows) if windows.count(w) > 1 for j in range(3)}
        lines = [x for x in text.split("\n") if x.strip(" \t\n\v\f\r")]
        assert tuple(row)[1:7] == (
            len(words), sum(map(len, words)), sum(text.count(c) for c in "#*$%&|<>"), len(lines) - len(set(lines)),
            len(repeated), len(words) < 50 or 2 * len(repeated) > len(words))
