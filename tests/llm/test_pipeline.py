"""All stages of the corpus pipeline on a small folder, and on one without documents."""

from __future__ import annotations

import os

import pytest

import corpus_pipeline


@pytest.fixture(scope="module")
def stages(spark, data_root, tmp_path_factory):
    """What each stage returns for the given documents and some made up for the test."""
    source, folder = os.path.join(data_root, "sf0.001"), str(tmp_path_factory.mktemp("corpus"))
    docs = spark.read.parquet(f"{source}/documents.parquet")
    items = spark.read.parquet(f"{source}/benchmark.parquet")
    item = max((r.text for r in items.collect() if r.text), key=len)
    plain = max((r.text for r in docs.where("lang = 'en'").collect() if r.text), key=len)
    made = [
        (9001, "Przykładowy tekst napisany w zupełnie innym języku, którego nikt tutaj nie oznaczył. " * 5),
        (9002, plain + " one more word"), (9003, f"Some words before it. {item} Some words after it."),
        (9004, "The harbour office opens early and my password = hunter2secret9 is on the door. " + "Nobody minds. " * 3),
    ]
    rows = [(i, text, "en", "web", len(text)) for i, text in made]
    columns = ["doc_id", "text", "lang", "source", "n_chars"]
    made = spark.createDataFrame(rows, docs.select(*columns).schema)
    docs.select(*columns).union(made).write.parquet(f"{folder}/documents.parquet")
    items.write.parquet(f"{folder}/benchmark.parquet")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    results = {"": docs}
    for name, stage in corpus_pipeline.STAGES:
        results[name] = docs = corpus_pipeline.stored(stage(spark, docs, folder), f"test-{name}")
    return results


def ids(frame):
    return {r.doc_id for r in frame.select("doc_id").collect()}


def test_each_stage_takes_out_its_own(stages):
    assert 9001 not in ids(stages["language"]) and {9002, 9003, 9004} <= ids(stages["language"])
    assert 9002 not in ids(stages["near_duplicates"])
    assert 9003 in ids(stages["near_duplicates"]) and 9003 not in ids(stages["benchmarks"])
    text = stages["secrets"].where("doc_id = 9004").first().text
    assert "hunter2secret9" not in text and text.startswith("The harbour office opens early")


def test_clean_documents_stay_and_columns_too(stages):
    assert len(ids(stages["secrets"])) > 0.5 * len(ids(stages[""]))
    for name in ("language", "near_duplicates", "benchmarks", "secrets"):
        assert stages[name].dtypes == stages[""].dtypes
    assert ids(stages["packing"]) == ids(stages["secrets"])


def test_no_documents(spark, data_root, scratch):
    source = os.path.join(data_root, "sf0.001")
    for name in ("documents", "benchmark"):
        spark.read.parquet(f"{source}/{name}.parquet").limit(0).write.parquet(f"{scratch}/{name}.parquet")
    assert corpus_pipeline.run(spark, scratch).count() == 0
