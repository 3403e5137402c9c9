import random
from collections import Counter
from itertools import combinations

import pytest

from payledger.llm.order_minhash import fingerprint_documents, signature_to_hex
from tests.compare import get_physical_plan
from tests.llm.corpus import (
    LONG_TEXT,
    make_documents,
    make_edge_case_documents,
    generate_text,
    with_conflicting_columns,
)
from tests.tables import make_df, collect_tuples


def collision_probability(left: str, right: str, kmer_size: int) -> float:
    """Return the fraction of occurrence-indexed k-mer pairs both texts share in the same order."""

    def get_kmer_positions(text: str) -> dict:
        words = text.split()
        counts = Counter()
        positions = {}
        for end in range(1, len(words) + kmer_size):
            kmer = tuple(words[max(end - kmer_size, 0) : end])
            counts[kmer] += 1
            positions[kmer, counts[kmer]] = end
        return positions

    left_pos = get_kmer_positions(left)
    right_pos = get_kmer_positions(right)
    pairs = combinations(left_pos.keys() & right_pos.keys(), 2)
    concordant = sum(
        (left_pos[a] < left_pos[b]) == (right_pos[a] < right_pos[b]) for a, b in pairs
    )
    union_size = len(left_pos.keys() | right_pos.keys())
    return concordant / (union_size * (union_size - 1) / 2)


def compute_similarities(spark, pairs: list[tuple[str, str]], **options) -> list[float]:
    rows = [(doc_id, *pair) for doc_id, pair in enumerate(pairs)]
    pairs_df = make_df(spark, "doc_id long, text string, other string", rows)
    result_df = fingerprint_documents(pairs_df, versions=["other"], **options)
    return [
        similarity
        for _, similarity in collect_tuples(result_df, "doc_id", "near_other")
    ]


@pytest.mark.parametrize("length", [1, 5])
def test_similarity_approximates_exact_collision_probability(spark, length):
    words = generate_text(1, 1500).split()
    text = " ".join(words)
    edited = [word if i % 40 else "edit" for i, word in enumerate(words)]
    versions = [
        words,
        edited,
        words[750:] + words[:750],
        random.Random(1).sample(words, 1500),
    ]
    pairs = [(text, " ".join(version)) for version in versions]
    pairs += [(text, generate_text(2, 1500)), ("a " * 1500, "a " * 750)]
    pairs += [("a " * 700 + "b " * 700, "b " * 700 + "a " * 700)]
    exact = [collision_probability(*pair, length) for pair in pairs]
    estimates = compute_similarities(spark, pairs, kmer_words=length, orders=1024)
    assert estimates == pytest.approx(exact, abs=0.07)
    assert exact[0] == 1 and exact[2] < 0.6


def test_truncating_long_text_reduces_similarity(spark):
    truncated = LONG_TEXT[: len(LONG_TEXT) * 9 // 10]
    assert 0.6 < compute_similarities(spark, [(LONG_TEXT, truncated)])[0] < 1


def test_computes_edge_case_signatures_without_python_udfs_or_shuffle(spark):
    docs = with_conflicting_columns(make_edge_case_documents(spark))
    result_df = fingerprint_documents(docs).select(
        "doc_id", signature_to_hex("signature")
    )
    rows = result_df.collect()
    signatures = dict(map(tuple, rows))
    assert len(rows) == docs.count() and {len(sig) for _, sig in rows} == {1024}
    assert (
        signatures[0] == signatures[1] == signatures[2]
        and len({sig for _, sig in rows}) == 7
    )
    assert not any(
        op in get_physical_plan(result_df) for op in ("Python", "Arrow", "Exchange")
    )
    assert fingerprint_documents(make_documents(spark, [])).isEmpty()
