"""Test DivideSkip and the Jaccard similarity join against brute-force pairwise comparison."""

import random
import re
from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from spinledger.llm.batches import lengths_to_offsets
from spinledger.llm.divide_skip import InvertedIndex, merge_skip
from spinledger.llm.jaccard import SimilarityConfig, drop_near_duplicates, jaccard_join
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, random_text
from tests.support import collect_sorted, session_settings


def reference_shingles(text: str | None, width: int) -> set[tuple]:
    words = re.findall(rb"[^\x20\x09-\x0d]+", (text or "").encode().lower())
    return {
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    }


def reference_similarity_join(
    rows: list[tuple], similarity: SimilarityConfig
) -> list[tuple]:
    shingles = {
        doc_id: reference_shingles(text, similarity.width) for doc_id, text in rows
    }
    components, n_links = {doc_id: {doc_id} for doc_id in shingles}, Counter()
    threshold = Fraction(str(similarity.threshold))
    for a, b in combinations(shingles, 2):
        overlap = len(shingles[a] & shingles[b])
        if overlap and overlap >= threshold * (
            len(shingles[a]) + len(shingles[b]) - overlap
        ):
            n_links.update([a, b])
            components |= dict.fromkeys(
                components[a] | components[b], components[a] | components[b]
            )
    return sorted(
        (doc_id, len(shingles[doc_id]), min(components[doc_id]), n_links[doc_id])
        for doc_id in shingles
    )


def apply_random_edits(text: str, n_edits: int, rng: random.Random) -> str:
    words = text.split()
    for _ in range(n_edits):
        pos = rng.randrange(len(words))
        words[pos : pos + rng.randint(0, 1)] = [
            f"edit{rng.randrange(5)}"
        ] * rng.randint(0, 1)
    return " ".join(words)


def make_near_duplicate_corpus() -> list[tuple]:
    """Build a corpus with large clusters of exact and near duplicates.

    Also includes a long chain of overlapping texts, a shared passage and pairs near the threshold.
    """
    rng = random.Random(1)
    chain_words = random_text(2, 500).split()
    numbered_words = [f"w{i}" for i in range(24)]
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, "One two", "one\tTWO ", "É", "é"] + [
        random_text(3, 40)
    ] * 50
    texts += [
        apply_random_edits(random_text(4, 150), rng.randint(0, 6), rng)
        for _ in range(120)
    ]
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 400, 6)]
    texts += [
        f"{random_text(5, 80)} {random_text(seed, seed % 30)}" for seed in range(10, 70)
    ]
    texts += [" ".join(numbered_words[:length]) for length in (19, 20, 23, 24)]
    texts += [random_text(seed, 60) for seed in range(100, 140)]
    texts += [
        random_text(6, 20_000),
        apply_random_edits(random_text(6, 20_000), 200, rng),
    ]
    return list(zip(rng.sample(range(-50, 1000), len(texts)), texts))


@given(
    st.lists(st.sets(st.integers(0, 30), min_size=1), max_size=12), st.integers(1, 6)
)
def test_merge_skip_returns_values_meeting_count_threshold(posting_lists, threshold):
    counts = Counter(value for values in posting_lists for value in values)
    expected = sorted(item for item in counts.items() if item[1] >= threshold)
    assert (
        merge_skip([sorted(values) for values in posting_lists], threshold) == expected
    )


@settings(deadline=None)
@given(st.integers(), st.integers(1, 150), st.integers(0, 10), st.integers(10, 30))
def test_divide_skip_returns_sets_meeting_overlap_threshold(
    seed, threshold, start, end
):
    rng = random.Random(seed)
    query, *sets = (
        sorted(rng.sample(range(200), rng.randint(1, 200))) for _ in range(31)
    )
    index = InvertedIndex(
        np.concatenate(sets), lengths_to_offsets(np.array([*map(len, sets)]))
    )
    overlaps = {
        set_id: len(set(query) & set(sets[set_id])) for set_id in range(start, end)
    }
    actual = dict(zip(*index.search(np.array(query), threshold, start, end)))
    assert actual == {set_id: n for set_id, n in overlaps.items() if n >= threshold}


@pytest.mark.parametrize(
    ("similarity", "block_shingles"),
    [
        (SimilarityConfig(4, 0.85), 1500),
        (SimilarityConfig(), 1 << 16),
        (SimilarityConfig(2, 0.4), 4000),
    ],
    ids=["many blocks", "default", "loose"],
)
def test_jaccard_join_matches_brute_force(spark, similarity, block_shingles):
    rows = make_near_duplicate_corpus()
    docs = documents(spark, rows, "n_shingles", "block", "class_id")
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        actual = collect_sorted(jaccard_join(docs, similarity, block_shingles))
    assert actual == reference_similarity_join(rows, similarity)


def test_deduplication_keeps_one_document_per_cluster_and_preserves_columns(spark):
    text = random_text(1, 100)
    other_text = random_text(2, 100)
    expected_rows = [
        (None, text),
        (1, text),
        (4, None),
        (5, None),
        (6, other_text),
        (6, other_text),
        (6, "short"),
    ]
    duplicate_rows = [
        (2, text + " more"),
        (3, text.upper()),
        (7, other_text),
        (7, other_text),
    ]
    deduplicated = drop_near_duplicates(
        documents(spark, expected_rows + duplicate_rows, "component_id")
    )
    assert Counter(collect_sorted(deduplicated)) == Counter(
        (*row, "clash") for row in expected_rows
    )


def test_empty_input_returns_no_rows(spark):
    assert jaccard_join(documents(spark, [])).collect() == []
