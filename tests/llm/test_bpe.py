import json
import os
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from payledger.llm import bpe
from payledger.llm.merges import Merges
from tests.llm.corpus import (
    make_documents,
    make_edge_case_documents,
    generate_text,
    with_conflicting_columns,
)
from tests.tables import make_df, collect_tuples

FRAGMENTS = [
    "<|endoftext|>",
    "<|startoftext|>",
    "<|END",
    "</w>",
    "'s",
    "'LL",
    " ",
    "\n",
    "\u00a0",
]
FRAGMENTS += [
    "ΑΣ",
    "İ",
    "e\u0301",
    "\x1c",
    "12",
    "the",
    "aaa",
    "日本語",
    "\U0001f600",
    "!!",
]
edge_case_texts = st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=4)).map(
    "".join
)


def vocabulary_path(name: str = bpe.DEFAULT_VOCABULARY) -> Path:
    return Path(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module", params=[bpe.DEFAULT_VOCABULARY, "byte_bpe_50k.json"])
def agree(request):
    tokenizer_json = vocabulary_path(request.param).read_text(encoding="utf-8")
    codec = bpe.Codec(tokenizer_json)
    reference = Tokenizer.from_str(tokenizer_json)

    def assert_matches_reference(texts: list[str]) -> None:
        expected_ids = [
            reference.encode(text, add_special_tokens=False).ids for text in texts
        ]
        ids = codec.encode(pa.array(texts, pa.string()))
        assert [
            np.frombuffer(row, "<u4").tolist() for row in ids.to_pylist()
        ] == expected_ids
        expected_texts = [
            reference.decode(row, skip_special_tokens=False) for row in expected_ids
        ]
        assert codec.decode(ids).to_pylist() == expected_texts

    return assert_matches_reference


@settings(deadline=None, max_examples=200)
@given(st.lists(edge_case_texts, min_size=1))
def test_encode_and_decode_match_reference_tokenizer(agree, texts):
    agree(texts)


def test_long_words_match_reference_tokenizer(agree):
    agree(
        ["a" * size for size in (63, 64, 65, 20_001)]
        + [generate_text(1, 5000).replace(" ", "")]
    )


def test_full_cache_does_not_affect_results(agree, monkeypatch):
    monkeypatch.setattr(bpe, "_MEMO_BYTES", 3000)
    for seed in range(6):
        agree([generate_text(seed, 100), generate_text(seed + 1, 100)])


def test_splits_words_where_no_token_spans_adjacent_bytes():
    tokens = ["a", "b", "c", "a$", "b$", "c$", "ab", "ab$", "abc$"]
    pairs = [("a", "b"), ("a", "b$"), ("ab", "c$")]
    merges = Merges(
        {token: token_id for token_id, token in enumerate(tokens)}, pairs, "$"
    )
    assert merges.forced_boundaries(np.frombuffer(b"abcabab", np.uint8)).tolist() == [
        3,
        5,
    ]


def test_edge_cases_round_trip_with_byte_level_vocabulary(spark):
    docs = with_conflicting_columns(make_edge_case_documents(spark))
    path = str(vocabulary_path("byte_bpe_50k.json"))
    decoded = bpe.decode_ids(
        bpe.encode_texts(docs, vocabulary=path), "doc_id", vocabulary=path
    )
    assert collect_tuples(decoded) == collect_tuples(
        docs.selectExpr("doc_id", "coalesce(text, '')")
    )
    assert collect_tuples(bpe.decode_ids(make_df(spark, "ids binary", [(None,)]))) == [
        ("",)
    ]
    assert bpe.encode_texts(make_documents(spark, [])).isEmpty()


def test_sample_documents_match_reference_tokenizer(spark, data_root):
    docs = spark.read.parquet(str(data_root / "sf0.01/documents.parquet"))
    reference = Tokenizer.from_file(str(vocabulary_path()))
    for row in bpe.round_trip(docs, docs["text"].alias("given")).collect():
        expected_ids = reference.encode(row.given, add_special_tokens=False).ids
        assert np.frombuffer(row.ids, "<u4").tolist() == expected_ids
        assert row.decoded == reference.decode(expected_ids, skip_special_tokens=False)


def test_rejects_unsupported_tokenizer_config():
    spec = json.loads(vocabulary_path().read_text(encoding="utf-8"))
    spec["model"]["dropout"] = 0.1
    with pytest.raises(ValueError, match="dropout"):
        bpe.Codec(json.dumps(spec))
