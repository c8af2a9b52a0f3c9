"""Tests for the corpus pipeline stages. The credential in this file is fake."""

from collections import Counter

import corpus_pipeline
from quayside.llm.secret_scan import PLACEHOLDER
from tests.llm import corpus


def write_folder(spark, folder, rows, labels):
    corpus.create_documents_df(spark, rows).write.parquet(f"{folder}/documents.parquet")
    labels_df = spark.createDataFrame(labels, "doc_id long, quality int")
    labels_df.write.parquet(f"{folder}/labels.parquet")
    return folder


def test_pipeline_applies_every_stage(spark, output, library_tokenizer):
    texts = [
        (
            corpus.generate_prose(100 + n)
            if n % 5
            else corpus.generate_corrupted_text(100 + n)
        )
        for n in range(300)
    ]
    texts += [texts[1], corpus.replace_random_words(texts[2], 0, 1), "too short", None]
    texts += [corpus.generate_prose(999) + "password=made-up-value"]
    rows = [
        (n, text, "en", "a" if n >= 290 else "b", 0) for n, text in enumerate(texts)
    ]
    labels = [(n, int(n % 5 > 0)) for n in range(300)]

    result = corpus_pipeline.run(
        spark, write_folder(spark, output, rows, labels)
    ).collect()
    copies = Counter(row.doc_id for row in result)
    assert set(copies) <= {n for n in range(300) if n % 5} | {304}
    assert (copies[291], copies[304], copies.total()) == (3, 3, 241)
    texts[304] = f"{corpus.generate_prose(999)}password={PLACEHOLDER}"
    for row in result:
        assert library_tokenizer.decode(row.ids) == texts[row.doc_id]
        assert row.n_chars == len(texts[row.doc_id])


def test_each_stage_handles_edge_cases(spark, odd_documents, output):
    folder = write_folder(spark, output, [], [(1, 1), (1, 1), (None, None)])
    for name, stage in corpus_pipeline.STAGES:
        result = stage(spark, odd_documents, folder)
        assert result.columns == odd_documents.columns or name == "bpe_encoding"
        assert {row.key for row in result.collect()} == {"mine"}


def test_empty_input_returns_no_rows(spark, output):
    assert (
        corpus_pipeline.run(spark, write_folder(spark, output, [], [])).collect() == []
    )
