"""End-to-end corpus pipeline tests. The toxic terms and the credential are synthetic."""

import hashlib

import pytest

import corpus_pipeline
from tests.llm.corpus import (
    make_documents,
    make_edge_case_documents,
    generate_text,
    with_conflicting_columns,
)
from tests.tables import make_df

SECRET = hashlib.sha1(b"made up").hexdigest()


@pytest.fixture
def folder(spark, tmp_path):
    labels = [(n, int(n >= 300)) for n in range(100, 400) if n % 10]
    make_df(spark, "doc_id long, toxic int", labels).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    return str(tmp_path)


def test_each_stage_affects_only_expected_documents(spark, folder):
    clean = [(n, generate_text(n, 100)) for n in range(100, 300)]
    toxic = [(n, f"{generate_text(n, 100)} grot snib") for n in range(300, 400)]
    original = generate_text(1, 3000)
    injected = [
        (400, generate_text(2, 100).replace(" ", "### ")),
        (401, original),
        (402, f"{original} ta"),
    ]
    injected += [
        (403, clean[0][1]),
        (404, f"{generate_text(3, 100)} token = '{SECRET}'"),
    ]
    docs = make_documents(spark, clean + toxic + injected).union(
        make_edge_case_documents(spark)
    )
    docs = with_conflicting_columns(docs)
    expected_ids = [row.doc_id for row in docs.collect()]
    dropped_ids_by_stage = {
        "toxicity": range(300, 400),
        "quality_rules": [0, 1, 2, 3, 4, 5, 400, None],
        "near_dedup": [50, 402, 403],
        "secret_scans": [],
    }
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage(spark, docs, folder).write.parquet(f"{folder}/{name}")
        assert spark.read.parquet(f"{folder}/{name}").dtypes == docs.dtypes
        docs = spark.read.parquet(f"{folder}/{name}")
        for doc_id in dropped_ids_by_stage[name]:
            expected_ids.remove(doc_id)
        assert sorted((row.doc_id for row in docs.collect()), key=str) == sorted(
            expected_ids, key=str
        )
    assert docs.filter("doc_id = 404").first().text.endswith("token = '[REDACTED]'")
    first_pieces = (
        corpus_pipeline.packing(spark, docs, folder).filter("piece = 0").collect()
    )
    assert sorted((row.doc_id for row in first_pieces), key=str) == sorted(
        expected_ids, key=str
    )


def test_pipeline_handles_empty_corpus(spark, folder):
    make_documents(spark, []).write.parquet(f"{folder}/documents.parquet")
    packed_df = corpus_pipeline.run(spark, folder)
    assert packed_df.isEmpty() and {"doc_id", "ids", "sequence_id", "offset"} <= set(
        packed_df.columns
    )
