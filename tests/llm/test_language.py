import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from payledger.llm import language, queries
from payledger.llm.language import (
    sum_trigram_vectors,
    identify_languages,
    letter_bits,
    train_profiles,
)
from tests.llm.corpus import (
    make_documents,
    make_edge_case_documents,
    generate_text,
    with_conflicting_columns,
)
from tests.tables import collect_tuples


def reference_vector(text: str, dimensions: int) -> np.ndarray:
    letters = re.sub(r"[\W\d_]", "\0", f" {text.lower()} ")
    trigram_counts = Counter(
        gram for gram in zip(letters, letters[1:], letters[2:]) if gram[1] != "\0"
    )
    total = np.zeros(dimensions)
    for trigram, count in trigram_counts.items():
        bits = np.unpackbits(
            letter_bits(np.array([*map(ord, trigram)]), dimensions), axis=1
        )
        first, second, third = 1 - 2 * bits.astype(int)
        total += count.bit_length() * np.roll(first, 16) * np.roll(second, 8) * third
    return total


def test_trigram_vector_sums_match_reference_implementation():
    random_text = generate_text(1, 900, "a b c d e f g h i j")
    texts = ["abc", "cba", "", "Ünï cödé, 日本語 12 a", "ab " * 70, random_text]
    expected = np.array([reference_vector(text, 256) for text in texts])
    assert np.array_equal(
        sum_trigram_vectors(pa.array(texts), np.arange(6), 256), expected
    )
    assert np.array_equal(
        sum_trigram_vectors(pa.array(texts), np.zeros(6, int), 256),
        [expected.sum(axis=0)],
    )
    assert not np.array_equal(expected[0], expected[1])


def test_predicts_language_of_held_out_documents(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    predictions = queries.predicted_languages(spark, data_dir).where("held_out")
    labeled = predictions.join(
        queries.read_table(spark, data_dir, "documents"), "doc_id"
    ).toPandas()
    assert (labeled.lang == labeled.lang_pred).mean() > 0.97
    assert labeled.score.between(0, 1).all()


def test_profiles_are_independent_of_partitioning_and_ties_break_alphabetically(spark):
    docs = make_documents(
        spark,
        [(n, generate_text(n, 50), lang) for n in range(20) for lang in ("zu", "af")],
    )
    profiles, repartitioned_profiles = (
        train_profiles(docs.repartition(num_partitions), 64)
        for num_partitions in (1, 7)
    )
    assert np.array_equal(profiles.prototypes, repartitioned_profiles.prototypes)
    assert collect_tuples(
        identify_languages(docs, profiles).select("lang_pred").distinct()
    ) == [("af",)]


def test_handles_edge_cases_and_empty_input(spark):
    docs = with_conflicting_columns(make_edge_case_documents(spark))
    predictions = collect_tuples(identify_languages(docs, train_profiles(docs)))
    assert [doc_id for doc_id, lang, _ in predictions if lang == "en"] == [
        None,
        3,
        4,
        6,
        50,
        50,
    ]
    assert [row[0] for row in predictions if row[1:] == ("und", 0)] == [
        None,
        0,
        1,
        2,
        5,
    ]
    empty_profiles = train_profiles(make_documents(spark, []))
    assert {
        row.lang_pred for row in identify_languages(docs, empty_profiles).collect()
    } == {"und"}
    assert identify_languages(make_documents(spark, []), empty_profiles).isEmpty()


def test_training_rejects_too_many_languages(spark, monkeypatch):
    monkeypatch.setattr(language, "MAX_LANGUAGES", 2)
    with pytest.raises(ValueError, match="more than 2"):
        train_profiles(make_documents(spark, [(n, "a", str(n)) for n in range(3)]), 8)
