"""Test bin completion against exhaustive search and document packing against the reference tokenizer."""

import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from spinledger.llm.bin_completion import best_fit_decreasing, lower_bound, pack_bins
from spinledger.llm.packing import assemble_sequences, split_into_pieces, pack_pieces
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    reference_token_ids,
    random_text,
    with_conflicting_columns,
)
from tests.support import make_df


def optimal_bin_count(lengths: list[int], capacity: int) -> int:
    best = [(1, 0)]
    for mask in range(1, 1 << len(lengths)):
        candidates = []
        for index, length in enumerate(lengths):
            if mask >> index & 1:
                n_bins, used = best[mask ^ 1 << index]
                fits = used + length <= capacity
                candidates.append(
                    (n_bins, used + length) if fits else (n_bins + 1, length)
                )
        best.append(min(candidates))
    return best[-1][0]


def get_sequence_lengths(packed_pieces, capacity: int) -> dict[int, int]:
    sequence_lengths = defaultdict(int)
    for piece in sorted(packed_pieces, key=lambda piece: piece.offset):
        assert piece.offset == sequence_lengths[piece.sequence_id]
        sequence_lengths[piece.sequence_id] += piece.length
    assert max(sequence_lengths.values()) <= capacity
    return sequence_lengths


def test_pack_bins_is_optimal_and_often_beats_best_fit():
    rng, n_improved = random.Random(1), 0
    for _ in range(400):
        lengths = [
            rng.randint(*rng.choice([(8, 20), (8, 20), (1, 40)])) for _ in range(10)
        ]
        bins = pack_bins(lengths, 40)
        assert sorted(index for members in bins for index in members) == list(range(10))
        assert all(sum(lengths[index] for index in members) <= 40 for members in bins)
        assert lower_bound(lengths, 40) <= len(bins) == optimal_bin_count(lengths, 40)
        n_improved += len(bins) < len(best_fit_decreasing(lengths, 40))
    assert n_improved >= 10


@pytest.mark.parametrize("max_steps", [0, 50, 100_000])
@pytest.mark.parametrize("sizes", [(400, 1000), (300, 700)])
def test_pack_bins_assigns_all_items_when_step_limit_is_reached(sizes, max_steps):
    rng = random.Random(2)
    lengths = [rng.randint(*sizes) for _ in range(2000)]
    bins = pack_bins(lengths, 2048, max_steps)
    assert sorted(index for members in bins for index in members) == list(range(2000))
    n_saved = len(best_fit_decreasing(lengths, 2048)) - len(bins)
    assert n_saved > 0 if max_steps > 50 else n_saved >= 0


def test_pack_bins_improves_large_group_by_repacking_emptiest_bins():
    rng = random.Random(1)
    lengths = [rng.randint(400, 1000) for _ in range(16_384)]
    bins = pack_bins(lengths, 2048, 25 * len(lengths))
    assert all(sum(lengths[index] for index in members) <= 2048 for members in bins)
    assert len(bins) < 0.99 * len(best_fit_decreasing(lengths, 2048))


def test_documents_are_split_only_over_capacity_and_can_be_reassembled(spark):
    rows = list(
        enumerate([*EDGE_CASE_TEXTS, "a " * 63, "a " * 64, random_text(1, 20_000)])
    )
    rows += [(100 + seed, random_text(seed, seed % 25)) for seed in range(200)] + [
        (None, "no id")
    ]
    pieces_df = split_into_pieces(
        documents(spark, rows, "piece", "length"), end_id=0, capacity=64
    )
    packed_df = pack_pieces(pieces_df, capacity=64, group_size=50)

    expected = {}
    for doc_id, text in rows:
        ids = [*reference_token_ids(text), 0]
        expected |= {
            (doc_id, start // 64): ids[start : start + 64]
            for start in range(0, len(ids), 64)
        }
    actual = {}
    for sequence in assemble_sequences(packed_df).collect():
        ids = np.frombuffer(sequence.token_ids, "<u4").tolist()
        actual |= {
            (p.doc_id, p.piece): ids[p.offset : p.offset + p.length]
            for p in sequence.pieces
        }
    assert actual == expected
    packed_pieces = packed_df.collect()
    assert all(piece.start == 64 * piece.piece for piece in packed_pieces)
    assert (
        len(get_sequence_lengths(packed_pieces, 64))
        <= sum(map(len, expected.values())) / 64 + 4
    )


@pytest.mark.parametrize("length", [1, 3])
def test_pack_pieces_preserves_duplicates_and_extra_columns(spark, length):
    pieces_df = make_df(spark, [(length,)] * 90, "length long")
    pieces_df = with_conflicting_columns(pieces_df, "row", "content", "group", "offset")
    packed_pieces = pack_pieces(pieces_df, capacity=30, group_size=20).collect()
    assert Counter(piece[:4] for piece in packed_pieces) == {
        (length, "clash", "clash", "clash"): 90
    }
    assert len(get_sequence_lengths(packed_pieces, 30)) <= 3 * length + 2


def test_empty_input_produces_no_pieces(spark):
    assert (
        pack_pieces(split_into_pieces(documents(spark, []), end_id=0)).collect() == []
    )


@pytest.mark.parametrize("length", [None, 11])
def test_pack_pieces_rejects_null_or_oversized_length(spark, length):
    with pytest.raises(Exception, match="length must be from 1 to 10"):
        pack_pieces(make_df(spark, [(length,)], "length long"), capacity=10)
