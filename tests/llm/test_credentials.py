"""All credentials in these tests are fake and grant no access."""

import hashlib
import random
import re

from payledger.llm import queries
from payledger.llm.credentials import OwnershipConfig, redact_secrets, scan_secrets
from tests.llm.corpus import (
    LONG_TEXT,
    make_documents,
    make_edge_case_documents,
    collect_sorted,
    with_conflicting_columns,
)
from tests.tables import make_df, collect_tuples

TUTORIAL, LEAKED = (hashlib.sha1(word).hexdigest() for word in (b"tutorial", b"leaked"))
OPAQUE_TOKEN = "zz_Qw7RtY2uIo9PlK4jHg6FdS1xCv"
ASSIGNMENT_PREFIX = (
    r"""(?ai:(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?)"""
)
BASELINE_PATTERNS = [
    ("assign", ASSIGNMENT_PREFIX + "([A-Za-z0-9+/_.=-]+)", 6),
    ("access", "(AKIA[A-Z0-9]+)", 20),
    ("hex", "([0-9a-f]+)", 24),
]


def find_baseline_spans(text: str) -> list[str]:
    matches = [
        (match.start(), rank, f"{kind}:{match.start()}:{match.end()}")
        for rank, (kind, pattern, min_length) in enumerate(BASELINE_PATTERNS)
        for match in re.finditer(pattern, text)
        if len(match[1]) >= min_length
    ]
    return [span for *_, span in sorted(matches)]


def test_baseline_spans_match_brute_force(spark, tmp_path):
    rng = random.Random(5)
    fragments = [
        "Token",
        "API_KEY=",
        "paſſword=",
        "secret: '",
        "=",
        " ",
        '"',
        "\U0001f600",
        "\n",
        "x",
    ]
    fragments += ["AKIA", "QRSTUVWX", "0a1b2c3d4e5f", "abc"]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(80))) for _ in range(600)]
    texts += [None, "", f"{LONG_TEXT} token={LEAKED}"]
    make_documents(spark, list(enumerate(texts))).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    rows = queries.secret_spans(spark, str(tmp_path)).orderBy("doc_id").collect()
    for row, text in zip(rows, texts, strict=True):
        expected_spans = find_baseline_spans(text or "")
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(expected_spans).encode()).hexdigest()
        )
        assert re.findall(r"(?:assign|access|hex):\d+:\d+", row.spans) == expected_spans
        assert list(row[1:4]) == [
            sum(span.startswith(kind) for span in expected_spans)
            for kind, *_ in BASELINE_PATTERNS
        ]
    assert all(sum(row[column] for row in rows) for column in (1, 2, 3))


def test_reports_full_assignment_but_redacts_only_value(spark, tmp_path):
    rows = [(1, f'\U0001f600 Token = "{LEAKED}"'), (2, "secret=short passwd:hunter")]
    docs = make_documents(spark, rows)
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    assert collect_tuples(
        queries.secret_spans(spark, str(tmp_path)), "doc_id", "spans"
    ) == [
        (1, "assign:2:51,hex:11:51,live:11:51"),
        (2, "assign:13:26"),
    ]
    assert collect_tuples(redact_secrets(docs, placeholder="#"), "doc_id", "text") == [
        (1, '\U0001f600 Token = "#"'),
        (2, "secret=short passwd:#"),
    ]


def test_detects_secrets_in_every_slice_of_large_batch(spark):
    rows = [(n, f"{'é' * n} {LEAKED} {LONG_TEXT}") for n in range(20)]
    results = collect_tuples(scan_secrets(make_documents(spark, rows).coalesce(1)))
    assert [spans[0].start for _, spans in results] == [n + 1 for n in range(20)]


def test_classifies_examples_by_owner_count_not_occurrence_count(
    spark, many_partitions
):
    rows = [(n, f"see {TUTORIAL}", "en", f"owner{n % 3}") for n in range(5)]
    rows += [
        (n, f"key {LEAKED}", "en", "careless" if n % 2 else None) for n in range(5, 300)
    ]
    rows += [
        (
            300,
            f"{OPAQUE_TOKEN} db://app:w8Hq2zLp5v@db.test password=changeme1",
            "en",
            "other",
        )
    ]
    docs = make_documents(spark, rows)
    spans_by_doc = dict(map(tuple, scan_secrets(docs).collect()))
    assert [tuple(span) for span in spans_by_doc[0]] == [(4, 44, "hex", True, 3, 5)]
    assert list(map(tuple, spans_by_doc[5])) == [
        (4, 44, kind, False, 1, 295) for kind in ("hex", "live")
    ]
    assert [span.kind for span in spans_by_doc[300]] == ["live", "live", "assign"]
    assert collect_tuples(
        redact_secrets(docs, placeholder="#").select("text", "n_chars").distinct()
    ) == [
        ("# db://app:#@db.test password=#", 31),
        ("key #", 5),
        (f"see {TUTORIAL}", 44),
    ]


def test_owner_and_repository_columns_are_configurable(spark):
    rows = [(n, TUTORIAL, f"org{n % 4}", f"repo{n % 2}") for n in range(40)]
    docs = make_df(spark, "doc_id long, text string, org string, repo string", rows)
    span, _ = scan_secrets(docs, OwnershipConfig("org", "repo")).first().spans
    assert (span.owners, span.repositories, span.example) == (4, 4, False)


def test_redaction_preserves_schema_and_non_secret_data(spark):
    text = f"{LEAKED}\U0001f600 token='x{LEAKED}.y' end"
    edge_cases = with_conflicting_columns(make_edge_case_documents(spark))
    docs_with_secrets = with_conflicting_columns(
        make_documents(spark, [(None, text), (50, text), (50, text)])
    )
    redacted = redact_secrets(edge_cases.union(docs_with_secrets))
    expected_text = "[REDACTED]\U0001f600 token='[REDACTED]' end"
    expected_docs = with_conflicting_columns(
        make_documents(
            spark, [(None, expected_text), (50, expected_text), (50, expected_text)]
        )
    )
    assert redacted.dtypes == edge_cases.dtypes and collect_sorted(
        redacted
    ) == collect_sorted(edge_cases.union(expected_docs))
    assert (
        scan_secrets(edge_cases.union(docs_with_secrets)).count()
        == edge_cases.count() + 3
    )
    assert scan_secrets(make_documents(spark, [])).isEmpty()


def test_redacts_all_secrets_in_very_long_text(spark):
    docs = make_documents(spark, [(1, f"é {LEAKED} " * 20_000 + "7" * 500_000)])
    assert redact_secrets(docs, placeholder="#").first().text == "é # " * 20_000 + "#"
