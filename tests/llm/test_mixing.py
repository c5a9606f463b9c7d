"""Test fitted sampling rates against mix targets, and the domain classifier on held-out texts."""

from collections import Counter
from itertools import product

import numpy as np
import pytest
from pyspark.sql.functions import lit

from spinledger import FolderStore
from spinledger.llm import queries
from spinledger.llm.domains import fit_domain_classifier
from spinledger.llm.mixing import (
    DomainMemberships,
    MixTargets,
    sample_mix,
    fit_rates,
    compute_memberships,
    compute_tempered_targets,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    documents,
    reference_token_ids,
    random_text,
)
from tests.support import make_df, collect_sorted, get_sample_tables_path

SYLLABLES_BY_LANGUAGE = {"north": SYLLABLES[:7], "south": SYLLABLES[7:]}
MEMBERSHIPS_SCHEMA = (
    "doc_id long, source string, n_tokens long, posteriors array<double>"
)


@pytest.fixture(scope="module")
def memberships(spark):
    """Return soft memberships over three domains, with half of the documents from one source."""
    rng = np.random.default_rng(1)
    sources = ["hot", "hot", "cold", None] * 750
    columns = (
        rng.integers(1, 500, 3000).tolist(),
        rng.dirichlet([0.6, 0.3, 0.2], 3000).tolist(),
    )
    df = make_df(
        spark, zip(range(3000), sources, *columns), MEMBERSHIPS_SCHEMA
    ).coalesce(2)
    return DomainMemberships(df, ("a", "b", "c"))


def compute_domain_totals(rates, column: str = "rate") -> np.ndarray:
    return (rates.n_tokens * rates[column]).to_numpy() @ np.stack(rates.posteriors)


def test_expected_totals_meet_domain_and_source_targets(memberships):
    targets = MixTargets(
        600_000, {"a": 1, "b": 1, "c": 2}, {"hot": 1, "cold": 1, None: 1}
    )
    rates = fit_rates(memberships, targets, max_rate=3).toPandas()
    assert rates.rate.between(0, 3).all()
    assert compute_domain_totals(rates) == pytest.approx(
        [150_000, 150_000, 300_000], rel=0.005
    )
    tokens_per_source = (
        (rates.n_tokens * rates.rate).groupby(rates.source, dropna=False).sum()
    )
    assert tokens_per_source.tolist() == pytest.approx([200_000] * 3, rel=0.005)
    assert ((rates.n_copies - rates.rate).abs() < 1).all()
    assert compute_domain_totals(rates, "n_copies") == pytest.approx(
        compute_domain_totals(rates), rel=0.06
    )


def test_infeasible_target_returns_closest_feasible_mix(spark):
    rows = [
        (1, "x", 100, [1.0, 0.0, 0.0]),
        (2, "x", 10, [0.0, 1.0, 0.0]),
        (3, "x", 5, [0, 0, 1]),
    ]
    domain_memberships = DomainMemberships(
        make_df(spark, rows, MEMBERSHIPS_SCHEMA).coalesce(1), ("a", "b", "c")
    )
    rates = fit_rates(
        domain_memberships, MixTargets(150, {"a": 1, "b": 1, "absent": 1}), max_rate=2
    )
    assert [row.rate for row in rates.collect()] == pytest.approx([0.5, 2, 0], abs=1e-3)
    with pytest.raises(ValueError):
        MixTargets(100, {"a": -1})


def test_tempering_pools_small_sources_with_null_source(memberships):
    targets = compute_tempered_targets(
        memberships, exponent=1, size=2, boosts={"c": 0}, min_source_share=0.4
    )
    assert (
        list(targets.source_weights) == ["hot", None]
        and targets.domain_weights["c"] == 0
    )
    assert 2 * sum(targets.source_weights.values()) == targets.n_tokens


def test_classifies_unlabelled_texts_and_assigns_mixed_text_to_both_domains(spark):
    domains = [*SYLLABLES_BY_LANGUAGE] * 60
    texts = [
        random_text(seed, 40, SYLLABLES_BY_LANGUAGE[domain])
        for seed, domain in enumerate(domains)
    ]
    texts += [f"{texts[0]} {texts[1]}", *EDGE_CASE_TEXTS, random_text(1, 100_000)]
    docs = documents(spark, enumerate(texts), "domain", "n_tokens")
    docs = docs.withColumn("source", lit(None))
    labels = make_df(
        spark, [*enumerate(domains[:60]), (61, None)], "doc_id long, domain string"
    )
    classifier = fit_domain_classifier(docs, labels, max_examples=40)

    actual = compute_memberships(docs, classifier).rows.orderBy("doc_id").toPandas()
    posteriors = np.stack(actual.posteriors)
    assert [classifier.domains[i] for i in posteriors[:120].argmax(axis=1)] == domains
    assert posteriors[120].min() > 0.1 and np.allclose(posteriors.sum(axis=1), 1)
    assert actual.n_tokens.tolist() == [
        len(reference_token_ids(text)) + 1 for text in texts
    ]


def test_sample_mix_repeats_and_drops_whole_rows(spark):
    ids = [1, 2, 2, 3, None]
    docs = documents(spark, zip(ids, ["a", None, None, "c", "d"]), "n_copies", "row")
    rates = make_df(spark, zip(ids, [3, 1, 1, 0, 2]), "doc_id long, n_copies int")
    sampled = sample_mix(docs, rates)
    assert sampled.columns == docs.columns
    assert Counter(row[:2] for row in collect_sorted(sampled)) == {
        (1, "a"): 3,
        (2, None): 2,
        (None, "d"): 2,
    }


@pytest.mark.parametrize(
    "rows", [[], [(1, None), (1, None)]], ids=["empty", "unlabelled"]
)
def test_unlabelled_corpus_has_single_domain(spark, rows):
    docs = documents(spark, rows, "source")
    classifier = fit_domain_classifier(
        docs, make_df(spark, [], "doc_id long, domain string")
    )
    domain_memberships = compute_memberships(docs, classifier)
    rates = fit_rates(domain_memberships, compute_tempered_targets(domain_memberships))
    assert collect_sorted(rates.select("domain", "rate", "n_copies")) == [
        ("unknown", 1.0, 1)
    ] * len(rows)


def test_tempering_weights_dominant_source_and_many_small_sources_individually(spark):
    sizes = {"hot": 200_000, None: 50} | {
        f"small{i}": 10 + 15 * (i % 2) for i in range(20_000)
    }
    rows = [(i, source, n, [1.0]) for i, (source, n) in enumerate(sizes.items())]
    skewed_memberships = DomainMemberships(
        make_df(spark, rows, MEMBERSHIPS_SCHEMA).coalesce(2), ("a",)
    )
    total_weight = sum(n**0.7 for n in sizes.values())

    targets = compute_tempered_targets(skewed_memberships)
    assert targets.source_weights.count() == len(sizes)
    rates = fit_rates(skewed_memberships, targets).toPandas()
    expected = sum(sizes.values()) * rates.n_tokens**0.7 / total_weight / rates.n_tokens
    assert np.allclose(rates.rate, expected, atol=0.002)
    pooled_weights = compute_tempered_targets(
        skewed_memberships, min_source_share=0.01
    ).source_weights
    assert pooled_weights == pytest.approx(
        {"hot": 200_000**0.7, None: total_weight - 200_000**0.7}
    )


def solve_bounded_least_squares(
    tokens: np.ndarray, target_totals: np.ndarray, max_rate: float
) -> np.ndarray:
    """Return the feasible group totals closest to the targets, using bounded least squares.

    ``tokens`` is a group-by-document matrix. Every combination of active bounds is tried.
    """
    scale = np.sqrt(tokens.sum(axis=1))
    solutions = []
    for bounds in product([0, max_rate, np.nan], repeat=tokens.shape[1]):
        rates = np.nan_to_num(bounds)
        is_free = np.isnan(bounds)
        residual = (target_totals - tokens @ rates) / scale
        rates[is_free] = np.linalg.lstsq(tokens[:, is_free] / scale[:, None], residual)[
            0
        ]
        solutions.append(tokens @ np.clip(rates, 0, max_rate))
    return min(
        solutions, key=lambda totals: np.linalg.norm((totals - target_totals) / scale)
    )


@pytest.mark.parametrize(
    "as_table", [False, True], ids=["listed sources", "joined sources"]
)
def test_closest_feasible_mix_matches_dense_solver(spark, as_table):
    posteriors = np.array(
        [[0.9, 0.1], [0.6, 0.4], [0.2, 0.8], [1, 0], [0.7, 0.3], [0.5, 0.5]]
    )
    sources = np.array(["x", "x", "x", None, None, None])
    sizes = np.array([50, 80, 20, 90, 30, 10])
    rows = zip(range(6), sources, sizes.tolist(), posteriors.tolist())
    domain_memberships = DomainMemberships(
        make_df(spark, rows, MEMBERSHIPS_SCHEMA).coalesce(1), ("a", "b")
    )
    weights = {"x": 1.0, None: 2.0}
    if as_table:
        weights = make_df(spark, weights.items(), "source string, weight double")
    rates = fit_rates(
        domain_memberships,
        MixTargets(300, {"a": 1, "b": 4}, weights),
        1.5,
        tolerance=0.01,
    ).toPandas()

    tokens = np.vstack([posteriors.T, sources == "x", sources != "x"]) * sizes
    expected = solve_bounded_least_squares(tokens, np.array([60, 240, 100, 200]), 1.5)
    assert tokens @ rates.sort_values("doc_id").rate == pytest.approx(
        expected, rel=0.005
    )
    assert rates.domain[rates.doc_id == 5].item() == "a"


def test_feasible_target_is_met_despite_slow_convergence(spark):
    rows = [(1, "x", 100, [0.508, 0.492]), (2, "x", 100, [0.492, 0.508])]
    similar_memberships = DomainMemberships(
        make_df(spark, rows, MEMBERSHIPS_SCHEMA).coalesce(1), ("a", "b")
    )
    rates = fit_rates(
        similar_memberships, MixTargets(200, {"a": 101.4, "b": 98.6})
    ).toPandas()
    assert compute_domain_totals(rates) == pytest.approx([101.4, 98.6], abs=0.1)


def test_sample_corpus_is_tempered_by_source_and_domain(spark):
    corpus_path = get_sample_tables_path("sf0.01")
    rates = queries.mixing_rates(spark, corpus_path).toPandas()
    assert len(rates) == FolderStore(spark, corpus_path)["documents"].count()
    sizes = rates.n_tokens.groupby(rates.source).sum()
    mixed_sizes = (rates.n_tokens * rates.rate).groupby(rates.source).sum()
    assert np.allclose(
        mixed_sizes / sizes, sizes.sum() * sizes**-0.3 / (sizes**0.7).sum(), atol=1e-3
    )

    sizes = compute_domain_totals(rates.assign(rate=1))
    low_quality_index = np.argmax(
        rates.posteriors[rates.domain == queries.LOW_QUALITY].iloc[0]
    )
    weights = sizes**0.7 / (1 + (np.arange(len(sizes)) == low_quality_index))
    target_totals = sizes.sum() * weights / weights.sum()
    assert np.allclose(
        compute_domain_totals(rates) / sizes, target_totals / sizes, atol=1e-3
    )
