import random

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from payledger.llm import queries, toxicity
from payledger.llm.factorization import FactorizationMachine, SparseRows, fit_machine
from payledger.llm.toxicity import (
    TrainingConfig,
    drop_toxic,
    extract_hashed_terms,
    score_toxicity,
)
from tests.llm.corpus import (
    make_documents,
    make_edge_case_documents,
    generate_text,
    collect_sorted,
    with_conflicting_columns,
)
from tests.tables import make_df

LABEL_SCHEMA = "doc_id long, toxic int"
# Synthetic placeholders for insults and group mentions.
INSULTS = ["grot", "snib", "vurk"]
GROUPS = ["elves", "imps", "orcs"]


def test_factorized_formula_matches_explicit_pairwise_sum():
    rng = np.random.default_rng(1)
    parameters = rng.normal(size=(4, 9))
    dense = rng.random((20, 9)) * (rng.random((20, 9)) < 0.4)
    rows, columns = np.nonzero(dense)
    sparse = SparseRows(
        np.searchsorted(rows, np.arange(21)), columns, dense[rows, columns]
    )
    pair_weights = np.triu(parameters[1:].T @ parameters[1:], 1)
    logits = (
        0.3
        + dense @ parameters[0]
        + np.einsum("ri,ij,rj->r", dense, pair_weights, dense)
    )
    model = FactorizationMachine(0.3, np.arange(9), parameters)
    assert model.probability(sparse) == pytest.approx(1 / (1 + np.exp(-logits)))


def test_learns_feature_interactions_that_linear_model_cannot():
    """Labels are an XNOR of two features: only insulting a group or praising a pest is toxic."""
    rng, texts, labels = random.Random(2), [], []
    for seed in range(3000):
        is_insult = rng.random() < 0.5
        mentions_group = rng.random() < 0.5
        remark = rng.choice(INSULTS) if is_insult else "bravo"
        texts.append(
            f"{remark} {generate_text(seed, 12)} {rng.choice(GROUPS) if mentions_group else 'pest'}"
        )
        labels.append(is_insult == mentions_group)
    features, labels, config = (
        extract_hashed_terms(pa.array(texts)),
        np.array(labels),
        TrainingConfig(),
    )

    def compute_held_out_accuracy(rank: int) -> float:
        model = fit_machine(
            features.take(np.arange(2500)),
            labels[:2500],
            rank,
            config.steps,
            config.penalty,
        )
        return np.mean((model.probability(features)[2500:] >= 0.5) == labels[2500:])

    assert compute_held_out_accuracy(config.rank) > 0.97
    assert compute_held_out_accuracy(0) < 0.8


def test_term_hashing_ignores_position_case_and_punctuation():
    features = extract_hashed_terms(
        pa.array(["Grot", "", "***GROT!!", "grotty", "grottier"])
    )
    terms = [set(features.take(np.array([row])).columns) for row in range(5)]
    assert terms[0] == terms[2] and len(terms[0]) == 1 and not terms[1]
    assert len(terms[3] & terms[4]) == 1 and not terms[0] & terms[3]


def test_classifies_held_out_documents_accurately(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    scores_df = queries.toxicity_scores(spark, data_dir).where("held_out")
    labelled = scores_df.join(
        queries.read_table(spark, data_dir, "labels"), "doc_id"
    ).toPandas()
    assert labelled[labelled.toxic == 1].predicted.mean() > 0.9
    assert labelled[labelled.toxic == 0].predicted.mean() < 0.01


def test_small_training_set_achieves_high_recall(data_root):
    docs = pd.read_parquet(data_root / "sf0.1/documents.parquet")
    labelled = docs.merge(pd.read_parquet(data_root / "sf0.1/labels.parquet"))
    config = TrainingConfig()
    features = extract_hashed_terms(pa.array(labelled.text.fillna("")))
    labels = labelled.toxic.to_numpy(int)
    predictions = []
    for train_idx in np.arange(960).reshape(3, -1):
        model = fit_machine(
            features.take(train_idx),
            labels[train_idx],
            config.rank,
            config.steps,
            config.penalty,
        )
        predictions.append(model.probability(features)[960:] >= toxicity.THRESHOLD)
    assert np.mean(predictions, where=labels[960:] == 1) > 0.8
    assert np.mean(predictions, where=labels[960:] == 0) < 0.01


def test_handles_edge_case_documents_and_labels(spark):
    rows = [
        (n, f"{generate_text(n, 20)} {'grot snib' * (n % 2)}") for n in range(100, 300)
    ]
    labels = [(n, n % 2) for n in range(100, 300)] + [
        (101, 0),
        (None, 1),
        (100, None),
        (999, 1),
    ]
    docs = with_conflicting_columns(
        make_documents(spark, rows).union(make_edge_case_documents(spark))
    )
    model = toxicity.train_toxicity(docs, make_df(spark, LABEL_SCHEMA, labels))
    scores = score_toxicity(docs, model).collect()
    assert len(scores) == docs.count() and all(0 <= row.score <= 1 for row in scores)
    assert sorted(row.doc_id for row in scores if row.predicted) == list(
        range(101, 300, 2)
    )
    clean_docs = docs.where("doc_id IS NULL OR doc_id < 100 OR doc_id % 2 = 0")
    assert collect_sorted(drop_toxic(docs, model)) == collect_sorted(clean_docs)
    duplicate_id_docs = make_documents(
        spark, [(None, "grot snib"), (None, "ta"), (7, "grot snib"), (7, "ta")]
    )
    assert [row.text for row in drop_toxic(duplicate_id_docs, model).collect()] == [
        "ta",
        "ta",
    ]


def test_training_sample_respects_row_and_term_limits(spark, monkeypatch):
    samples = []

    def spy(features, *args):
        samples.append(features)
        return fit_machine(features, *args)

    monkeypatch.setattr(toxicity, "fit_machine", spy)
    docs = make_documents(spark, [(n, generate_text(n, 30)) for n in range(100)])
    labels = make_df(spark, LABEL_SCHEMA, [(n, n % 2) for n in range(100)])
    for limits in ({"max_rows": 10}, {"max_terms": 500}):
        toxicity.train_toxicity(docs, labels, TrainingConfig(steps=1, **limits))
    assert len(samples[0]) == 10 and 400 < len(samples[1].columns) <= 500


def test_model_trained_on_empty_input_predicts_non_toxic(spark):
    model = toxicity.train_toxicity(
        make_documents(spark, []), make_df(spark, LABEL_SCHEMA, [])
    )
    assert drop_toxic(make_documents(spark, []), model).isEmpty()
    assert not any(
        row.predicted
        for row in score_toxicity(make_edge_case_documents(spark), model).collect()
    )
