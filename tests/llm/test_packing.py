import math
import os
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from payledger.llm.bpe import DEFAULT_VOCABULARY
from payledger.llm.linear_grouping import (
    plan_runs,
    round_up_lengths,
    solve_configurations,
)
from payledger.llm.packing import (
    MAX_SIZE_GROUPS,
    LARGE_PIECE_FRACTION,
    build_sequences,
    split_into_pieces,
    pack_pieces,
)
from tests.llm.corpus import (
    make_documents,
    make_edge_case_documents,
    collect_sorted,
    with_conflicting_columns,
)
from tests.tables import make_df


def sequence_lengths(pieces: list) -> list[int]:
    """Return the length of each sequence, asserting that its pieces are contiguous."""
    lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == lengths[piece.sequence_id]
        lengths[piece.sequence_id] += piece.length
    return [lengths[sequence_id] for sequence_id in range(len(lengths))]


def test_rounds_up_lengths_in_equal_sized_groups():
    groups = round_up_lengths({90: 1, 80: 4, 70: 1, 60: 3}, groups=3)
    assert {size: list(queue) for size, queue in groups.items()} == {
        90: [(90, 1), (80, 2)],
        80: [(80, 2), (70, 1)],
        60: [(60, 3)],
    }


def test_linear_program_finds_optimum_missed_by_best_fit():
    demand = {51: 600, 27: 600, 26: 600, 23: 1200}
    assert sum(
        count for _, count in solve_configurations(demand, 100)
    ) == pytest.approx(900)
    for large_fraction, expected in ((0.2, 900), (1, 1100)):
        assert (
            sum(run.sequences for run in plan_runs(demand, 100, 5, large_fraction))
            == expected
        )


@settings(deadline=None)
@given(
    st.dictionaries(st.integers(1, 64), st.integers(1, 9) | st.integers(1, 10**11)),
    st.integers(1, 20),
    st.sampled_from([0, 0.1, LARGE_PIECE_FRACTION, 1]),
)
def test_plan_assigns_each_piece_exactly_once(histogram, num_groups, large_fraction):
    assigned = Counter()
    for run in plan_runs(histogram, 64, num_groups, large_fraction):
        assert (
            0 <= run.room == 64 - sum(run.contents.elements()) < 64
            and run.sequences > 0
        )
        assigned.update(
            {size: count * run.sequences for size, count in run.contents.items()}
        )
    assert assigned == histogram


def test_plan_for_billions_of_pieces_is_compact_and_near_optimal():
    lengths = np.random.default_rng(0).lognormal(6.5, 1, 300_000).astype(int) % 4096 + 1
    histogram = {
        size: count * 100_003 for size, count in Counter(lengths.tolist()).items()
    }
    runs = plan_runs(histogram, 4096, MAX_SIZE_GROUPS, LARGE_PIECE_FRACTION)
    lower_bound = sum(size * count for size, count in histogram.items()) / 4096
    assert sum(run.sequences for run in runs) < 1.003 * lower_bound
    assert len(runs) < 4 * 4096


def test_packs_pieces_contiguously_with_skewed_lengths(spark, many_partitions):
    lengths = [*np.random.default_rng(1).integers(1, 101, 2000).tolist(), *[7] * 1000]
    rows = [(length, "old") for length in [*lengths, None, 0, 101]]
    pieces_df = make_df(spark, "length int, offset string", rows)
    packed = pack_pieces(
        pieces_df.selectExpr("*", "1 AS row", "2 AS position"), 100
    ).collect()
    assert {piece.length for piece in packed if piece.sequence_id is None} == {
        None,
        0,
        101,
    }
    assert {(piece.row, piece.position) for piece in packed} == {(1, 2)}
    seq_lengths = sequence_lengths(
        [piece for piece in packed if piece.sequence_id is not None]
    )
    assert (
        0 < min(seq_lengths)
        and max(seq_lengths) <= 100
        and sum(seq_lengths) == sum(lengths)
    )
    assert len(seq_lengths) <= 1.01 * math.ceil(sum(lengths) / 100)


def test_splits_only_oversized_documents_and_packs_pieces_intact(spark):
    boundary_docs = make_documents(spark, [(60, "a " * 511), (61, "a " * 512)])
    docs = with_conflicting_columns(
        make_edge_case_documents(spark).union(boundary_docs)
    )
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
    )
    expected = []
    for row in docs.collect():
        ids = np.array(
            [*tokenizer.encode(row.text or "", add_special_tokens=False).ids, 1], "<u4"
        )
        for piece, start in enumerate(range(0, len(ids), 512)):
            piece_ids = ids[start : start + 512]
            expected.append(
                (row.doc_id, piece, start, len(piece_ids), piece_ids.tobytes())
            )
    packed_df = pack_pieces(split_into_pieces(docs, 512), 512)
    assert collect_sorted(packed_df.drop("sequence_id", "offset")) == sorted(
        expected, key=repr
    )
    sequences = {
        row.sequence_id: row.ids for row in build_sequences(packed_df).collect()
    }
    for piece in packed_df.collect():
        assert sequences[piece.sequence_id][4 * piece.offset :].startswith(piece.ids)


def test_empty_input_produces_no_pieces(spark):
    assert pack_pieces(split_into_pieces(make_documents(spark, []))).isEmpty()
