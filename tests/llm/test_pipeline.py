"""Tests for the corpus pipeline, running each stage on the previous stage's output."""

from random import Random

import corpus_pipeline
from hiremill.scratch import materialize
from tests.llm.texts import assert_extra_columns_preserved, documents, random_prose


def write_tables(spark, folder, docs, labels, benchmark_items):
    tables = {
        "documents": docs,
        "labels": spark.createDataFrame(labels, "doc_id LONG, quality INT"),
        "benchmark": spark.createDataFrame(
            benchmark_items, "item_id LONG, text STRING"
        ),
    }
    for name, df in tables.items():
        df.write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


def test_each_stage_drops_expected_documents_and_keeps_clean_ones(spark, tmp_path):
    random = Random(16)
    benchmark_text = random_prose(random, 30)
    footer = random_prose(random, 9)
    clean = {
        i: random_prose(random, random.randint(50, 250)).replace(". ", ".\n", i % 9)
        for i in range(90)
    }
    clean |= {
        90: None,
        91: "",
        92: random_prose(random, 30_000),
        93: f"{random_prose(random, 60)}\n{footer}",
    }
    low_quality = {
        i: random_prose(random, 80).replace(" ", " ### ") for i in range(100, 140)
    }
    words = clean[0].split()
    rewrapped = "\n".join(
        " ".join(words[start : start + 25]) for start in range(0, len(words), 25)
    )
    unique_text = random_prose(random, 70)
    injected = {
        200: clean[1],
        201: rewrapped,
        202: f"{random_prose(random, 90)} {benchmark_text}",
    }
    injected[203] = f"{unique_text}\n{footer}"
    rows = [
        (i, text, ("a", "b", None)[i % 3])
        for i, text in (clean | low_quality | injected).items()
    ]
    docs = documents(
        spark, [*rows, rows[2], (None, random_prose(random, 90), "a")], "source"
    )
    docs = docs.selectExpr("*", "bigint(length(text)) AS n_chars")
    labels = [(i, int(i in clean)) for i in clean | low_quality]
    folder = write_tables(spark, tmp_path, docs, labels, [(1, benchmark_text)])
    expected_ids = {row.doc_id for row in docs.collect()}
    for (_, stage), dropped_ids in zip(
        corpus_pipeline.STAGES, (set(low_quality), {200}, {201}, {202})
    ):
        input_docs, docs = docs, materialize(stage(spark, docs, folder))
        expected_ids -= dropped_ids
        assert (
            docs.dtypes == input_docs.dtypes
            and {row.doc_id for row in docs.collect()} == expected_ids
        )
    assert docs.count() == len(expected_ids)
    deduped_row = docs.filter("doc_id = 203").first()
    assert (deduped_row.text, deduped_row.n_chars) == (unique_text, len(unique_text))
    mixed = corpus_pipeline.STAGES[-1][1](spark, docs, folder).collect()
    assert {row.doc_id for row in mixed} <= expected_ids - {90, 91}
    assert {row.copy for row in mixed} == {0, 1, 2}
    assert_extra_columns_preserved(mixed)


def test_empty_input_returns_no_rows(spark, tmp_path):
    folder = write_tables(spark, tmp_path, documents(spark, [], "source"), [], [])
    assert corpus_pipeline.run(spark, folder).collect() == []
