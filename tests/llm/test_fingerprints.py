"""Test fingerprints against a scalar reference parser, and similarity estimates on edited texts."""

from collections import defaultdict
from itertools import groupby

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from spinledger.llm import fingerprints
from spinledger.llm.batches import splitmix64
from spinledger.llm.fingerprints import (
    fingerprint,
    estimate_similarity,
    extract_phrases,
)
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, random_text
from tests.support import make_df, collect_sorted


def reference_landmarks(symbols: list[int]) -> list[int]:
    colours = symbols
    for _ in range(4):
        next_colours = [colours[0] & 1]
        for previous, current in zip(colours, colours[1:]):
            bit = next(bit for bit in range(64) if (previous ^ current) >> bit & 1)
            next_colours.append(2 * bit + (current >> bit & 1))
        colours = next_colours
    assert max(colours) < 6
    interior = range(2, len(colours) - 1)
    return [0, *(i for i in interior if colours[i - 1] < colours[i] > colours[i + 1])]


def hash_value(value: int) -> int:
    return int(splitmix64(np.array([value % 2**64], np.uint64))[0])


def plain_sketch(text: str, n_bins: int = 128) -> tuple[int, list[int]]:
    """Return the root hash and sketch bins, parsing the text one symbol at a time."""
    symbols, levels = list(text.encode()), []
    while len(symbols) > bool(levels):
        runs = [(symbol, len(list(run)) - 1) for symbol, run in groupby(symbols)]
        symbols = [
            (symbol + n * int(fingerprints._RUN_SALT)) % 2**64 for symbol, n in runs
        ]
        boundaries = [*reference_landmarks(symbols), len(symbols)]
        phrases = [
            enumerate(symbols[start:end], 1)
            for start, end in zip(boundaries, boundaries[1:])
        ]
        symbols = [
            hash_value(sum((hash_value(pos) | 1) * (s + 1) for pos, s in phrase))
            for phrase in phrases
        ]
        levels.append(symbols)
    bins = [0] * n_bins
    for phrase_hash in sorted(sum(levels[1:], symbols), reverse=True):
        bins[phrase_hash % 2**32 * n_bins >> 32] = max(phrase_hash % 2**16, 1)
    return sum(symbols), bins


def test_fingerprints_and_similarity_match_reference(spark):
    texts = [
        *EDGE_CASE_TEXTS[1:],
        *[random_text(1, n_words) for n_words in (1, 9, 200, 260)],
    ]
    expected, (_, last_bins) = [], plain_sketch(texts[-1])
    for root, bins in map(plain_sketch, texts):
        hex_digest = f"{root:016x}" + "".join(f"{bin_value:04x}" for bin_value in bins)
        expected.append(
            (hex_digest, np.mean([a == b for a, b in zip(bins, last_bins) if a or b]))
        )
    actual = documents(spark, enumerate(texts)).select(
        "doc_id", fingerprint("text").alias("own")
    )
    actual = actual.withColumn("near", estimate_similarity("own", lit(expected[-1][0])))
    assert [row[1:] for row in collect_sorted(actual)] == expected


@given(
    st.lists(st.lists(st.integers(0, 2**64 - 1), min_size=1), min_size=1, max_size=4)
)
def test_batched_landmarks_match_per_text_reference(texts):
    texts = [[symbol for symbol, _ in groupby(text)] for text in texts]
    offsets = np.cumsum([0, *map(len, texts)])[:-1]
    expected = [
        offset + landmark
        for offset, text in zip(offsets, texts)
        for landmark in reference_landmarks(text)
    ]
    symbols = np.array([symbol for text in texts for symbol in text], np.uint64)
    assert fingerprints._find_landmarks(symbols, offsets).tolist() == expected


def test_passage_has_same_phrases_at_any_offset(spark):
    passage = random_text(1, 400) + "!" * 70 + random_text(2, 400)
    prefixes = ["", "x", random_text(3, 37) + "é"]
    texts = [
        (prefix + passage + random_text(len(prefix), 50)).encode()
        for prefix in prefixes
    ]
    rows = [*enumerate(text.decode() for text in texts), (7, None), (8, "")]
    interior_phrases = defaultdict(set)
    contents_by_hash = defaultdict(set)
    covered_bytes = defaultdict(int)
    for row in extract_phrases(
        documents(spark, rows, "name", "start"), min_level=1
    ).collect():
        contents_by_hash[row.name].add(
            texts[row.doc_id][row.start : row.start + row.length]
        )
        covered_bytes[row.doc_id, row.level] += row.length
        start = row.start - len(prefixes[row.doc_id].encode())
        if row.level <= 4 and 600 < start < len(passage) - 900:
            interior_phrases[row.doc_id].add((row.level, start, row.name))
    assert (
        len(interior_phrases[0]) > 500
        and interior_phrases[0] == interior_phrases[1] == interior_phrases[2]
    )
    assert all(len(contents) == 1 for contents in contents_by_hash.values())
    assert all(
        length == len(texts[doc_id]) for (doc_id, _), length in covered_bytes.items()
    )


def test_similarity_approximates_fraction_of_shared_text(spark):
    a, b, c = (random_text(seed, 1500) for seed in range(3))
    pairs = [
        (a, a),
        (a, "x" + a),
        (a + b, b + a),
        (a + b, a + c),
        (a, b),
        ("", None),
        (a, ""),
    ]
    similarities = make_df(spark, pairs, "a string, b string").select(
        estimate_similarity(fingerprint("a"), fingerprint("b"))
    )
    actual = [row[0] for row in similarities.collect()]
    assert actual == pytest.approx([1, 1, 1, 1 / 3, 0, 1, 0], abs=0.13)


def test_fingerprints_are_equal_iff_texts_are_equal(spark):
    long_text = random_text(4, 200_000)
    texts = [
        *EDGE_CASE_TEXTS,
        "z" * 3001,
        "\0",
        "\0\0",
        long_text,
        long_text[:-1] + "?",
    ]
    docs = documents(spark, enumerate(texts + texts[::-1]), "fingerprint")
    actual = {
        (row[0] or "", row[1])
        for row in docs.select("text", fingerprint("text")).collect()
    }
    assert (
        len(actual) == len({hex_digest for _, hex_digest in actual}) == len(texts) - 1
    )
    assert {len(hex_digest) for _, hex_digest in actual} == {528}
    assert ("", "0" * 528) in actual


def test_empty_input_returns_no_rows(spark):
    empty_df = documents(spark, [])
    assert (
        empty_df.select(fingerprint("text")).collect()
        == extract_phrases(empty_df).collect()
        == []
    )
