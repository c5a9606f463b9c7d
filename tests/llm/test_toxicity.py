"""Test Viterbi decoding against exhaustive search and the toxicity classifier on unseen texts.

The insults and their obfuscated spellings are synthetic test data.
"""

import gc
import random
import unicodedata
from collections import Counter
from itertools import permutations, product

import numpy as np
import pyarrow as pa
import pytest

from spinledger.llm import deobfuscation, viterbi
from spinledger.llm.char_model import (
    WORD_END,
    advance_contexts,
    fit_char_model,
    encode_letter,
)
from spinledger.llm.count_tables import PagedCountTable
from spinledger.llm.toxicity import (
    drop_toxic,
    fit_toxicity,
    deobfuscate_text,
    toxicity_score,
)
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, random_text
from tests.support import make_df, collect_sorted

INSULTS = ["idiot", "loser", "worthless", "buffoon"]
LABELS_SCHEMA = "doc_id long, toxic int"
OBFUSCATED_INSULTS = {
    "1d10t": "idiot",
    "L0$3R!!": "loser",
    "w o r t h l e s s": "worthless",
    "b.u.f.f.o.o.n": "buffoon",
    "buff oon": "buffoon",
    "w0r thl ess": "worthless",
    "loooooser": "loser",
    "bufffffoooon": "buffoon",
    "id*ot": "idiot",
    "l 0 s 3 r.": "loser",
    "іdіоt": "idiot",
    "wor​thless": "worthless",
    "ｌｏｓｅｒ": "loser",
}


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    rows = []
    labels = [(0, None), (1, 0), (None, 1), (9999, 1)]
    for doc_id in range(400):
        is_toxic = doc_id % 4 == 0
        insults = " ".join(rng.sample(INSULTS, rng.randint(1, 2) * is_toxic))
        rows.append(
            (
                doc_id,
                f"{random_text(doc_id, 30)} {insults} {random_text(-doc_id - 500, 30)} book.",
            )
        )
        labels.append((doc_id, int(is_toxic)))
    rows += [*enumerate(EDGE_CASE_TEXTS, 1000), rows[0], (None, "no id")]
    docs_df = documents(spark, rows, "toxic", "word", "row")
    return fit_toxicity(
        docs_df, make_df(spark, labels, LABELS_SCHEMA), max_examples=300
    )


def test_char_model_probabilities_sum_to_one(model):
    symbols = np.array(
        [WORD_END, *(encode_letter(chr(code_point)) for code_point in range(4095))],
        np.uint64,
    )
    context = np.zeros(1, np.uint64)
    for letter in "bade":
        context = advance_contexts(
            context, np.array([encode_letter(letter)], np.uint64)
        )
        total = np.exp(
            -model.characters.cost(context.repeat(len(symbols)), symbols)
        ).sum()
        assert total == pytest.approx(1, abs=1e-3)


def test_deobfuscate_text_restores_obfuscated_words_and_preserves_plain_text(
    spark, model
):
    plain_cases = {
        random_text(7, 300) + " book": None,
        "in 1999": None,
        "": None,
        None: "",
    }
    expected = {
        f"bade {text} bade": f"bade {word} bade"
        for text, word in OBFUSCATED_INSULTS.items()
    }
    expected |= {
        text: text if restored is None else restored
        for text, restored in plain_cases.items()
    }
    docs_df = documents(spark, enumerate(expected))
    assert (
        dict(
            docs_df.select("text", deobfuscate_text("text", model.characters)).collect()
        )
        == expected
    )


@pytest.mark.parametrize("room", [40, 100_000])
def test_viterbi_finds_min_cost_path_for_any_hypothesis_limit(model, monkeypatch, room):
    monkeypatch.setattr(viterbi, "_HYPOTHESES_PER_STEP", room)
    rng = random.Random(2)
    spans = [
        "b" + "".join(rng.choices("adeo013$!.*", k=rng.randint(1, 4)))
        for _ in range(60)
    ]
    restorer = deobfuscation.Restorer(model.characters)
    for span, decoded in zip(spans, restorer.decode(pa.array(spans)).to_pylist()):
        lattice = deobfuscation._build_lattice(
            np.array([*map(ord, span + "\n")], np.uint32)
        )
        paths = np.array(
            [*product(*map(range, lattice.firsts, lattice.firsts + lattice.counts))]
        )
        costs = lattice.costs[paths].sum(axis=1)
        contexts = np.zeros(len(paths), np.uint64)
        for edges in paths.T:
            is_emitted = lattice.points[edges] > 0
            symbols = lattice.symbols[edges]
            costs += is_emitted * model.characters.cost(contexts, symbols)
            contexts = np.where(
                is_emitted, advance_contexts(contexts, symbols), contexts
            )
        best_decodings = lattice.points[paths[costs < costs.min() + 1e-6]]
        assert decoded.split() in [
            "".join(map(chr, filter(None, p))).split() for p in best_decodings
        ]


def test_drop_toxic_removes_unseen_obfuscated_insults_and_preserves_clean_rows(
    spark, model
):
    toxic_texts = [
        f"{random_text(900, 20)} {text} {random_text(901, 20)}"
        for text in OBFUSCATED_INSULTS
    ]
    toxic_texts.append(random_text(902, 100_000) + " 1d10t")
    clean_texts = [
        *EDGE_CASE_TEXTS,
        "x1" * 20_000,
        *[random_text(seed, 5 * seed) for seed in range(500, 530)] * 2,
    ]
    docs_df = documents(spark, enumerate(clean_texts + toxic_texts), "score")
    assert collect_sorted(drop_toxic(docs_df, model)) == [
        (*row, "clash") for row in enumerate(clean_texts)
    ]


def test_model_fit_on_empty_data_flags_nothing_as_toxic(spark):
    empty_df = documents(spark, [])
    model = fit_toxicity(empty_df, make_df(spark, [], LABELS_SCHEMA))
    scores_df = documents(spark, [(1, "l0ser"), (2, None)]).select(
        toxicity_score("text", model)
    )
    assert [row[0] for row in scores_df.collect()] == pytest.approx([0.25, 0.25])
    assert drop_toxic(empty_df, model).collect() == []
    assert not fit_char_model(documents(spark, [(1, None), (2, "42")])).counts.keys.size


@pytest.fixture(scope="module")
def used_to_splits(spark):
    """Return a restorer trained on both the intact insults and all their single-space splits."""
    splits = [f"{word[:i]} {word[i:]}" for word in INSULTS for i in range(1, len(word))]
    variants = splits * 3 + INSULTS * 40
    texts = [
        f"{random_text(seed, 60)} {variant} book"
        for seed, variant in enumerate(variants)
    ]
    return deobfuscation.Restorer(fit_char_model(documents(spark, enumerate(texts))))


def test_split_words_are_merged_even_if_seen_in_training(used_to_splits):
    # These corrupted spellings are synthetic test data.
    splits = {
        f"{word[:i]} {word[i:]}": word for word in INSULTS for i in range(1, len(word))
    }
    splits |= {"lo s er": "loser", "l0 53r": "loser", "wo rt hl ess": "worthless"}
    restored = used_to_splits.restore(
        pa.array([f"book {text} book 1999 3.5" for text in splits])
    )
    assert restored.to_pylist() == [
        f"book {word} book 1999 3 5" for word in splits.values()
    ]


def test_restore_matches_decode_with_all_spaces_optional(used_to_splits):
    # Synthetic texts with random corruption.
    rng = random.Random(3)

    def corrupt(letter: str) -> str:
        leet = {"o": "0", "e": "3", "s": "$", "i": "1"}.get(letter, letter)
        return rng.choices([letter, letter + " ", letter * 2, leet], [14, 4, 1, 1])[0]

    plain_texts = [
        f"{random_text(seed, 12)} {rng.choice(INSULTS)}, {random_text(-seed, 3)}"
        for seed in range(300)
    ]
    texts = pa.array(
        [" ".join("".join(map(corrupt, text)).split()) for text in plain_texts]
    )
    assert (
        used_to_splits.restore(texts).to_pylist()
        == used_to_splits.decode(texts).to_pylist()
    )


def test_unmergeable_words_do_not_affect_adjacent_words(used_to_splits):
    texts = pa.array(["bade... lo ser", "## id iot ...", "", "wo rthless book?.."])
    expected = ["bade loser", "idiot", "", "worthless book"]
    assert used_to_splits.restore(texts).to_pylist() == expected
    assert used_to_splits.restore(texts[2:3]).to_pylist() == [""]


def test_unseen_letters_have_zero_counts_in_high_cardinality_corpus(spark):
    # Synthetic corpus of random letters.
    rng = random.Random(4)
    letters = [chr(code_point) for code_point in range(0x4E00, 0x4E00 + 3000)]
    seen, unseen = letters[:2000], letters[2000:]
    texts = [
        " ".join("".join(rng.choices(seen, k=9)) for _ in range(1000))
        for _ in range(20)
    ]
    char_model = fit_char_model(documents(spark, enumerate(texts)))
    symbols = np.array([encode_letter(letter) for letter in unseen], np.uint64)
    expected = -np.log(2.0**-12 * 4 / (200_000 + 4) * (4 / (20_000 + 4)) ** 4)
    assert char_model.cost(np.zeros_like(symbols), symbols) == pytest.approx(
        expected, abs=1e-3
    )


def test_classifier_learns_hundreds_of_distinct_toxic_words(spark):
    # The toxic words are synthetic; no two share a stem.
    words = ["".join(stem) + "ozark" for stem in permutations("cjqxyzbdf", 3)]
    texts = [f"{random_text(seed, 6)} {word}" for seed, word in enumerate(words * 8)]
    labels = [(doc_id, int(doc_id < len(texts))) for doc_id in range(3 * len(texts))]
    texts += [random_text(seed, 7) for seed in range(len(texts), len(labels))]
    fitted_model = fit_toxicity(
        documents(spark, enumerate(texts)), make_df(spark, labels, LABELS_SCHEMA)
    )
    assert drop_toxic(documents(spark, enumerate(words)), fitted_model).count() == 0


def reference_decode(char_model, text: str) -> tuple[float, str]:
    """Return the cost and text of the minimum-cost path, decoded in one pass with all spaces optional."""
    normalised = unicodedata.normalize("NFKC", text).lower()
    lattice = deobfuscation._build_lattice(
        deobfuscation._to_code_points(pa.array([normalised]))
    )
    best = {0: (0.0, "")}
    for first, count in zip(lattice.firsts, lattice.counts):
        previous = best
        contexts = np.array(list(best), np.uint64)
        best = {}
        for code_point, symbol, edge_cost in zip(
            *(field[first : first + count] for field in lattice[2:])
        ):
            symbols = symbol.repeat(len(contexts))
            step_costs = edge_cost + (code_point > 0) * char_model.cost(
                contexts, symbols
            ).astype(float)
            next_contexts = (
                advance_contexts(contexts, symbols) if code_point else contexts
            )
            for (path_cost, prefix), step_cost, context in zip(
                previous.values(), step_costs, next_contexts.tolist()
            ):
                candidate = path_cost + step_cost, prefix + chr(code_point).strip("\0")
                best[context] = min(best.get(context, candidate), candidate)
    return best[0][0], " ".join(best[0][1].split())


@pytest.mark.parametrize("room", [300, 100_000])
def test_viterbi_is_exact_on_long_spans(model, monkeypatch, room):
    monkeypatch.setattr(viterbi, "_HYPOTHESES_PER_STEP", room)
    # Synthetic noise in which the hypotheses never converge.
    rng = random.Random(5)
    spans = [" ".join(rng.choices(letters, k=400)) for letters in ("badefigo", "a0135")]
    spans += [
        "x1" * 300,
        "l" + "0" * 700 + "s3r",
        "".join(letter * 130 for letter in "1d10t"),
    ]
    spans += ["".join(rng.choices("ab01$.*", k=900)), "b a d e f i g " * 50 + "o"]
    lattice = deobfuscation._build_lattice(
        deobfuscation._to_code_points(pa.array(spans))
    )
    path = viterbi.best_path(model.characters, lattice)
    cost = lattice.costs[path].sum()
    context = np.zeros(1, np.uint64)
    for symbol in lattice.symbols[path[lattice.points[path] > 0], None]:
        cost += model.characters.cost(context, symbol).item()
        context = advance_contexts(context, symbol)
    assert cost == sum(reference_decode(model.characters, span)[0] for span in spans)


def test_obfuscated_word_is_restored_at_every_offset_in_long_span(model):
    words = {"1d10t": "idiot", "w0rthl3ss": "worthless"}
    cases = [(offset, word) for offset in range(1000) for word in words]
    spans = [("bade/" * 200)[offset:] + word + "/bade" * 20 for offset, word in cases]
    restored = (
        deobfuscation.Restorer(model.characters).restore(pa.array(spans)).to_pylist()
    )
    assert all(words[word] in text.split() for (_, word), text in zip(cases, restored))


def test_scores_match_reference_decoder_and_classifier(spark, model):
    texts = [
        f"{random_text(n, 15)} {text} {text} book"
        for n, text in enumerate(["ka", *OBFUSCATED_INSULTS])
    ]
    weights = dict(zip(model.classifier.terms, model.classifier.weights))
    expected = []
    for text in texts:
        words = reference_decode(model.characters, text)[1].split()
        stems = [
            f"{word[:n]}-" for word in words for n in range(3, min(len(word), 8) + 1)
        ]
        term_counts = Counter(words + stems)
        weighted_sum = sum(
            weights.get(term, 0) * np.log2(1 + n) for term, n in term_counts.items()
        )
        expected.append(1 / (1 + np.exp(-model.classifier.intercept - weighted_sum)))
    scores_df = documents(spark, enumerate(texts)).select(
        "doc_id", toxicity_score("text", model)
    )
    assert [score for _, score in collect_sorted(scores_df)] == pytest.approx(expected)


def test_paged_model_matches_in_memory_model(spark):
    # Use synthetic random letters so the count table spans many pages.
    rng = random.Random(6)
    noise = " ".join("".join(rng.choices("абвгдежзиклмн", k=7)) for _ in range(9000))
    docs_df = documents(
        spark,
        enumerate(
            [noise, random_text(1, 900), " ".join(INSULTS * 30), *OBFUSCATED_INSULTS]
        ),
    )
    in_memory = fit_char_model(docs_df)
    paged = fit_char_model(docs_df, max_held=1000)
    assert isinstance(paged.counts, PagedCountTable) and paged.counts.n_pages > 10
    keys = np.append(in_memory.counts.keys, in_memory.counts.keys + 1)
    assert (paged.counts.look_up(keys) == in_memory.counts.look_up(keys)).all()
    results = [
        collect_sorted(docs_df.select(deobfuscate_text("text", char_model)))
        for char_model in (in_memory, paged)
    ]
    assert results[0] == results[1] and ("worthless",) in results[1]


def test_workers_release_restorer_after_task_completes(spark, model):
    def count_restorers(batches):
        list(batches)
        n = sum(type(obj).__name__ == "Restorer" for obj in gc.get_objects())
        yield pa.record_batch({"n": [n]})

    texts_df = spark.range(0, 32, numPartitions=32).selectExpr("'l0ser' AS text")
    texts_df.select(toxicity_score("text", model)).collect()
    assert collect_sorted(
        texts_df.mapInArrow(count_restorers, "n long").distinct()
    ) == [(0,)]
