"""All stages of the corpus pipeline on a few documents. The texts are made up for the test."""

from __future__ import annotations

import random

import corpus_pipeline

WORDS = [a + b for a in "ka lo mi ne ru sa ti vo".split() for b in "bar den fol gim hup lek".split()]


def passage(seed: int, size: int) -> str:
    return " ".join(random.Random(seed).choices(WORDS, k=size))


def write(spark, folder, documents, labels=()):
    spark.createDataFrame(documents, "doc_id bigint, text string, lang string, source string, n_chars int, _digest string").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(list(labels), "doc_id bigint, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, passage(99, 12)), (2, None)], "item_id bigint, text string").write.parquet(f"{folder}/benchmark.parquet")


def test_each_stage_drops_its_own_documents(spark, tmp_path):
    plain, long = passage(1, 60), passage(2, 400)
    texts = {1: plain, 2: plain.upper(), 3: long, 4: long + " end", 5: passage(3, 20) + ", " + passage(99, 12) + ".",
             6: "They will kill you. " * 12, 7: None, 8: "", 9: passage(4, 30)}
    rows = [(i, t, "en", None, None, "x") for i, t in texts.items()]
    write(spark, tmp_path, rows + rows[-1:])
    folder = str(tmp_path)
    docs, kept = spark.read.parquet(f"{folder}/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        columns, docs = docs.columns, stage(spark, docs, folder)
        assert docs.columns == columns
        kept[name] = sorted(r.doc_id for r in docs.collect())
    assert kept == {"toxicity": [1, 2, 3, 4, 5, 7, 8, 9, 9], "exact dedup": [2, 3, 4, 5, 8, 9],
                    "near dedup": [2, 3, 5, 8, 9], "decontamination": [2, 3, 8, 9]}
    decoded = {r.doc_id: r.decoded for r in corpus_pipeline.run(spark, folder).collect()}
    assert decoded == {2: texts[2], 3: texts[3], 8: "", 9: texts[9]}


def test_empty_tables_give_an_empty_result(spark, tmp_path):
    write(spark, tmp_path, [])
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
