"""Documents are judged row by row, however large the benchmark is."""

from __future__ import annotations

from outletlens.llm.contamination import find_contamination


def test_rows_that_share_an_id_or_have_none_stay_apart(spark):
    docs = spark.createDataFrame([(1, "red green blue"), (1, "nothing here"), (None, "one two three"), (None, "red green blue")],
                                 "doc_id long, text string")
    bench = spark.createDataFrame([("q1", "red green blue"), ("q2", "one two three")], "item_id string, text string")
    for block in (500_000, 1):
        found = [(r.doc_id, r.n_words, r.items) for r in find_contamination(docs, bench, max_block_bytes=block).collect()]
        assert sorted(found, key=str) == sorted(
            [(1, 3, ["q1"]), (1, 2, []), (None, 3, ["q2"]), (None, 3, ["q1"])], key=str)
