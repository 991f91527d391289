"""Spelling variants against a comparison of all pairs of words."""

import random

import pytest

from outletlens.llm import spelling
from outletlens.llm.spelling import spelling_variants

SCHEMA = "doc_id long, text string, word string"


def one_edit(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def brute_force(counts):
    kept = {w: n for w, n in counts.items() if len(w) >= 6 and n >= 5}
    near = {w: sorted((v for v in kept if one_edit(w, v)), key=lambda v: (-kept[v], v)) for w in kept}
    form = {w: found[0] if found and kept[found[0]] >= 5 * kept[w] else None for w, found in near.items()}

    def root(word):
        return root(form[word]) if form[word] else word

    return sorted((w, form[w] or "", root(w), n, len(near[w]), kept.get(form[w], -1)) for w, n in kept.items())


def found(df):
    return sorted(map(tuple, spelling_variants(df).fillna({"form": "", "form_n": -1}).collect()))


@pytest.mark.parametrize("per_tree", [50_000, 6])
def test_equals_all_pairs(spark, monkeypatch, per_tree):
    monkeypatch.setattr(spelling, "WORDS_PER_TREE", per_tree)
    draw = random.Random(2)
    counts = {"kitchen": 700, "kitchens": 130, "kitchenss": 24, "xkitchenss": 5, "short": 99, "rare" * 3: 4}
    counts |= {"a" * 3000: 50, "a" * 3001: 5, "ééééßÿ": 30, "Éééßÿÿ": 6, "ééééßÿÿ": 6}
    for _ in range(150):
        counts.setdefault("".join(draw.choices("abe", k=draw.randrange(6, 9))), draw.randrange(3, 60))
    words = [w for w, n in counts.items() for _ in range(n)]
    draw.shuffle(words)
    # Made-up texts; characters outside the letters separate words.
    rows = [(i, " ".join(words[i::7]) + "- 漢 end", "extra") for i in range(7)] + [(8, None, None), (9, "", None)]
    assert found(spark.createDataFrame(rows, SCHEMA)) == brute_force(counts)


def test_only_ascii_is_lower_cased(spark):
    rows = [(1, "KÉBABS kÉbabs kébabs " * 5, None)]
    assert [r[0] for r in found(spark.createDataFrame(rows, SCHEMA))] == ["kÉbabs", "kébabs"]
    assert found(spark.createDataFrame([], SCHEMA)) == []
