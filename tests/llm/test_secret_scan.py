"""Which key-like tokens are candidates, and what they are assigned to."""

from __future__ import annotations

from outletlens.llm.secret_scan import find_candidates


def test_every_token_of_a_word_is_a_candidate(spark):
    # Keys made up for the test.
    one, two, three = "aB3dE6gH9jK2mN5pQ8", "Zy8Xw7Vu6Ts5Rq4Po3", "q1W2e3R4t5Y6u7I8o9"
    texts = {
        1: f"export AWS_SECRET_ACCESS_KEY={one}", 2: f'{{"api_key":"{one}","colour":"{two}"}}',
        3: f"https://files.example.org/a/very/long/path/to/things?token={one}", 4: f"API_KEYS={one},{two},{three}",
        5: f"password: {one}", 6: f"see {one}",
    }
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    found = {(r.doc_id, r.value): (r.named, r.assigned) for r in find_candidates(docs).collect()}
    assert {k: v for k, v in found.items() if k[1] in (one, two, three)} == {
        (1, one): (1, 1), (2, one): (1, 1), (2, two): (0, 1), (3, one): (1, 1),
        (4, one): (1, 1), (4, two): (1, 1), (4, three): (1, 1), (5, one): (1, 1), (6, one): (0, 0)}
    assert found[1, "AWS_SECRET_ACCESS_KEY"][1] == 0
