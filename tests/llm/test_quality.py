import random
import re
from collections import Counter

from payledger.llm import queries
from payledger.llm.quality import (
    drop_low_quality,
    evaluate_quality,
    compute_text_metrics,
    build_signal_sketches,
)
from tests.compare import get_physical_plan
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    make_edge_case_documents,
    generate_text,
    collect_sorted,
    with_conflicting_columns,
)
from tests.tables import collect_tuples

COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def reference_counts(text: str) -> tuple:
    word_pattern = r"[^\x20\x09-\x0D]+"
    words = re.findall(word_pattern, text)
    lines = [line for line in text.split("\n") if re.search(word_pattern, line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated = {
        i + n
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for n in range(3)
    }
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall("[#*$%&|<>]", text)),
        len(lines) - len(set(lines)),
        len(repeated),
        len(words) < 50 or 2 * len(repeated) > len(words),
    )


def code(seed: int) -> str:
    return generate_text(seed, 100).replace(" ", "&& ")


def test_text_metrics_match_reference_implementation(spark):
    rng = random.Random(4)
    parts = [
        "a",
        "b",
        "é\U0001f600",
        "#<",
        " ",
        " ",
        "\n",
        "\r\n",
        "\t\v\f",
        "\u00a0",
        "\x1c",
    ]
    texts = ["".join(rng.choices(parts, k=rng.randrange(400))) for _ in range(200)]
    boundary_texts = [
        "x " * repeats + " ".join(map(str, range(25))) for repeats in (24, 25, 26)
    ]
    texts += [*EDGE_CASE_TEXTS, "a a a", "a a a a", "go " * 30_000, *boundary_texts]
    metrics_df = compute_text_metrics(make_documents(spark, list(enumerate(texts))))
    expected = [(n, *reference_counts(text or "")) for n, text in enumerate(texts)]
    assert collect_tuples(metrics_df, "doc_id", *COUNT_COLUMNS) == expected
    assert [failed for *_, failed in expected[-3:]] == [True, False, True]


def test_uses_per_group_thresholds_with_fallback_for_small_groups(spark):
    def generate_long_words(seed: int) -> str:
        return generate_text(seed, 100, "schaft keits unger lichen")

    groups = {
        ("en", "news"): [generate_text(n, 100) for n in range(600)],
        ("en", "code"): [code(n) for n in range(120)],
        ("de", "news"): [generate_long_words(n) for n in range(120)],
    }
    rows = [(0, text, *group) for group, texts in groups.items() for text in texts]
    test_rows = [
        (1, code(1), "en", "news"),
        (2, generate_text(2, 100).upper(), "en", "news"),
        (3, generate_long_words(3), "en", "news"),
        (4, generate_text(4, 100) + "\nmenu" * 8, "en", "news"),
        (5, generate_long_words(5), "de", "blog"),
        (6, generate_text(6, 100), "de", "blog"),
        (7, generate_long_words(7), None, None),
        (8, generate_text(8, 100), None, None),
    ]
    result_df = evaluate_quality(make_documents(spark, rows + test_rows))
    assert collect_tuples(result_df.where("NOT kept"), "doc_id", "outliers") == [
        (1, ["word_length", "symbols"]),
        (2, ["capitals"]),
        (3, ["word_length"]),
        (4, ["duplicate_lines"]),
        (6, ["word_length"]),
        (7, ["word_length"]),
    ]
    assert not any(
        op in get_physical_plan(result_df)
        for op in ("Python", "Arrow", "Nested", "Cartesian")
    )


def test_thresholds_are_robust_to_one_third_outliers(spark):
    clean = [(n, generate_text(n, 100)) for n in range(200)]
    outliers = [(n, code(0)) for n in range(200, 300)]
    filtered_df = drop_low_quality(make_documents(spark, clean + outliers))
    assert collect_tuples(filtered_df, "doc_id", "text") == clean


def test_high_variance_group_has_wider_outlier_bounds(spark):
    def generate_symbol_text(seed: int, count: int) -> str:
        return generate_text(seed, 200).replace(" ", "& ", count)

    rows = [(0, generate_symbol_text(n, n % 80), "en", "forum") for n in range(160)]
    rows += [(0, generate_symbol_text(n, 40), "en", "manual") for n in range(160)]
    test_rows = [
        (1, generate_symbol_text(1, 100), "en", "forum"),
        (2, generate_symbol_text(1, 100), "en", "manual"),
    ]
    result_df = evaluate_quality(make_documents(spark, rows + test_rows))
    assert collect_tuples(result_df.where("NOT kept"), "doc_id", "outliers") == [
        (2, ["symbols"])
    ]


def test_merges_sketches_from_previous_batches(spark):
    first, second = (
        build_signal_sketches(
            compute_text_metrics(
                make_documents(spark, [(n, generate_text(n, 100)) for n in batch])
            )
        )
        for batch in (range(60), range(60, 120))
    )
    new_docs = make_documents(
        spark, [(1, code(1)), (2, generate_text(2, 100)), (3, code(3), "xx", "new")]
    )
    results = collect_tuples(
        evaluate_quality(new_docs, first.union(second)), "doc_id", "kept"
    )
    assert results == [(1, False), (2, True), (3, True)]


def test_quality_filter_agrees_with_labels(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    result_df = queries.quality_verdicts(spark, data_dir).where("NOT base_failed")
    labelled = result_df.join(
        queries.read_table(spark, data_dir, "labels"), "doc_id"
    ).toPandas()
    assert labelled[labelled.quality == 1].kept.mean() > 0.995
    assert labelled[labelled.quality == 0].kept.mean() < 0.02


def test_filter_handles_edge_cases_and_preserves_columns(spark):
    docs = with_conflicting_columns(make_edge_case_documents(spark))
    assert collect_sorted(drop_low_quality(docs)) == collect_sorted(
        docs.where("n_chars > 100")
    )
    assert drop_low_quality(make_documents(spark, [])).isEmpty()
