"""Test Lyndon arrays and periodic runs against brute-force references. All texts are synthetic."""

import random
import re
from itertools import product

import numpy as np
import pytest

from spinledger.llm.lyndon import lyndon_arrays
from spinledger.llm.periodic_runs import RepetitionThresholds, find_runs, summarise_runs
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, random_text
from tests.support import make_df, get_physical_plan


def reference_runs(
    words: list, thresholds: RepetitionThresholds = RepetitionThresholds()
) -> list[tuple[int, int, int]]:
    """Return ``(start, length, period)`` for every run by checking each period at each position."""
    codes = np.unique(np.array(words, object), return_inverse=True)[1]
    period_by_span = {}
    for period in range(1, int(len(words) / thresholds.min_periods) + 1):
        is_repeat = np.concatenate(
            [[False], codes[period:] == codes[:-period], [False]]
        )
        for start, stop in np.flatnonzero(np.diff(is_repeat)).reshape(-1, 2).tolist():
            length = stop - start + period
            if length >= max(thresholds.min_words, thresholds.min_periods * period):
                period_by_span.setdefault((start, length), period)
    return sorted(
        [(*span, period) for span, period in period_by_span.items()],
        key=lambda run: run[::2],
    )


def reference_run_summary(words: list[str]) -> tuple:
    """Return the expected ``summarise_runs`` row, excluding the ID column."""
    runs = reference_runs(words)
    dropped_positions = {
        i
        for start, length, period in runs
        for i in range(start + period, start + length)
    }
    collapsed = " ".join(
        word for i, word in enumerate(words) if i not in dropped_positions
    )
    longest_run = max(runs, key=lambda run: run[1], default=None)
    longest_run_stats = (
        (*longest_run, 1000 * longest_run[1] // longest_run[2]) if runs else (None,) * 4
    )
    return len(runs), *longest_run_stats, runs, collapsed


def split_words(text: str | None) -> list[str]:
    """Split text into words on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def make_repetitive_sequence(rng: random.Random, depth: int = 3) -> list[int]:
    if not depth:
        return [rng.randrange(3)]
    parts = [
        make_repetitive_sequence(rng, depth - 1) * rng.randint(1, 4)
        for _ in range(rng.randint(1, 2))
    ]
    return sum(parts, [])[rng.randint(0, 1) :] or [3]


def make_test_sequences() -> list[list[int]]:
    rng = random.Random(1)
    short_sequences = [
        list(symbols) for n in range(8) for symbols in product(range(3), repeat=n)
    ]
    previous, fibonacci = [0], [0, 1]
    while len(fibonacci) < 200:
        previous, fibonacci = fibonacci, fibonacci + previous
    random_sequences = [rng.choices(range(rng.randint(2, 9)), k=60) for _ in range(200)]
    return [
        *short_sequences,
        fibonacci,
        *random_sequences,
        *[make_repetitive_sequence(rng) for _ in range(200)],
    ]


def test_lyndon_words_end_at_next_smaller_suffix():
    for sequence in make_test_sequences():
        n = len(sequence)
        for lengths, sign in zip(lyndon_arrays(np.array(sequence, int)), (1, -1)):
            text = [sign * symbol for symbol in sequence]
            expected_ends = [
                next(j for j in range(i + 1, n + 1) if text[j:] < text[i:])
                for i in range(n)
            ]
            assert (lengths + np.arange(n)).tolist() == expected_ends


@pytest.mark.parametrize(
    "repetition",
    [RepetitionThresholds(), RepetitionThresholds(1, 2), RepetitionThresholds(5, 2.5)],
)
def test_find_runs_returns_each_run_exactly_once(repetition):
    for sequence in make_test_sequences():
        actual = find_runs(np.array(sequence, int), repetition).T.tolist()
        assert list(map(tuple, actual)) == reference_runs(sequence, repetition)


def test_summarise_runs_handles_edge_case_texts_and_duplicate_rows(spark):
    rng = random.Random(2)
    texts = [
        *EDGE_CASE_TEXTS,
        "a a a",
        "a a a",
        " a\ta\na\x0ba\x0ca\ra ",
        "a A a A a A",
        "a\xa0a " * 6,
    ]
    texts += [
        "x x x x x x o y y y y y y",
        f"{random_text(1, 50)} {'la di da ' * 9}la {random_text(2, 50)}",
    ]
    texts += [" ".join(map(str, make_repetitive_sequence(rng, 4))) for _ in range(40)]
    rows = [*enumerate(texts), (9, texts[9]), (None, "b " * 7)]
    actual = summarise_runs(
        documents(spark, rows, "found", "start", "runs", "longest")
    ).collect()
    expected = {
        doc_id: (doc_id, *reference_run_summary(split_words(text)))
        for doc_id, text in rows
    }
    assert len(actual) == len(rows) and all(
        row == expected[row.doc_id] for row in actual
    )


def test_very_long_runs_do_not_take_quadratic_time(spark):
    k = 50_000
    summary = summarise_runs(documents(spark, [(1, ("a " * k + "b ") * 4)])).first()
    inner_runs = [((k + 1) * n, k, 1) for n in range(4)]
    assert summary.runs == [inner_runs[0], (0, 4 * (k + 1), k + 1), *inner_runs[1:]]
    assert (summary.period, summary.exponent_milli, summary.collapsed) == (
        k + 1,
        4000,
        "a b",
    )


def test_empty_input_shuffle_free_plan_and_threshold_validation(spark):
    summary_df = summarise_runs(make_df(spark, [], "doc_id long, text string"))
    plan = get_physical_plan(summary_df)
    assert (
        summary_df.collect() == []
        and "Exchange" not in plan
        and plan.count("find(") <= 1
    )
    with pytest.raises(ValueError):
        RepetitionThresholds(min_periods=1.5)
