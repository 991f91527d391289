"""All stages of the corpus pipeline on odd rows, with columns whose names the stages also use."""

from __future__ import annotations

import random

import corpus_pipeline


def test_stages_keep_clean_documents_and_all_columns(spark, scratch_dir):
    def text(seed):
        pick = random.Random(seed)
        return " ".join("".join(pick.choices("abcdefghij", k=pick.randint(3, 8))) for _ in range(80))

    # Made-up texts: clean ones, a copy, a near copy, a test question, a repeated line, and odd rows.
    texts = {i: text(i) for i in range(40)}
    texts |= {50: texts[0], 51: texts[1] + " changed", 52: text(99), 53: f"{text(53)}\n{texts[2]}", 54: None, 55: ""}
    schema = "doc_id long, text string, lang string, source string, n_chars long, copies string, removed_lines int"
    docs = spark.createDataFrame([(i, t, "en", "a" if i % 2 else None, 0, "own", 7) for i, t in texts.items()], schema)
    docs.write.parquet(f"{scratch_dir}/documents.parquet")
    spark.createDataFrame([("q1", text(99))], "item_id string, text string").write.parquet(f"{scratch_dir}/benchmark.parquet")
    spark.createDataFrame([(1, 1, 0), (2, 1, 0)], "doc_id long, quality int, toxic int").write.parquet(
        f"{scratch_dir}/labels.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.stored(stage(spark, docs, scratch_dir))
        assert docs.columns == [c.split()[0] for c in schema.split(", ")], name
        assert docs.where("copies = 'own' AND removed_lines = 7").count() == docs.count()
    kept = {r.doc_id: r.text for r in docs.collect()}
    assert set(kept) == {*range(40), 53, 54, 55}
    assert kept[53].strip() == texts[53].split("\n")[0]
    mixed = corpus_pipeline.run(spark, scratch_dir)
    assert {r.doc_id for r in mixed.select("doc_id").collect()} <= set(kept) - {54, 55}
