"""The corpus pipeline on tables with odd rows, without rows, and with columns that clash with its own."""

from __future__ import annotations

import pytest

import corpus_pipeline
from tests.llm.test_text_operators import TEXTS, prose

SCHEMA = "doc_id long, text string, kept string, starts int, ends int, row long, n_chars long, component_id long"


def tables(spark, folder: str, docs: list, labels: list) -> str:
    rows = [(i, t, "own", 1, 2, 3, len(t or ""), 4) for i, t in docs]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return folder


def test_each_stage_keeps_the_columns_and_what_is_clean(spark, tmp_path):
    # Two no-break spaces at the start, as web pages have them; made up for the test.
    texts = [*TEXTS, "\xa0\xa0Home", prose(1, 60)]
    folder = tables(spark, str(tmp_path), [*enumerate(texts), (1, texts[1])], [(0, 1, 0), (1, 1, 0)])
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    kept = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder)
        assert docs.columns == SCHEMA.replace(" string", "").replace(" long", "").replace(" int", "").split(", ")
        kept[name] = docs.collect()
        assert all(tuple(r)[2:6] == ("own", 1, 2, 3) for r in kept[name])
    assert len(kept["toxicity"]) == len(texts) + 1
    copies = {7, len(texts) - 1}
    assert sorted(r.doc_id for r in kept["near_duplicates"]) == [i for i in range(len(texts)) if i not in copies]
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, folder)
    assert packed.select("doc_id").distinct().count() == len(texts) - len(copies)


@pytest.mark.parametrize("labels", [[], [(1, 1, 1), (2, 0, 0)]])
def test_no_documents(spark, tmp_path, labels):
    assert corpus_pipeline.run(spark, tables(spark, str(tmp_path), [], labels)).count() == 0


def test_no_labels(spark, tmp_path):
    folder = tables(spark, str(tmp_path), [(1, "a text"), (2, None)], [])
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    assert corpus_pipeline.drop_toxic(spark, docs, folder).count() == 2
