"""Check the edit-distance join against a brute-force all-pairs comparison. Names are fictional."""

import random
import unicodedata
from functools import cache
from itertools import combinations

import pytest
from pyspark.sql.functions import col

from spinledger import Store
from spinledger.operators.edit_distance import edit_distance_join
from spinledger.reports.accounts import near_duplicate_accounts
from tests.support import make_df, collect_sorted, write_store

ALPHABET = "ab é漢\n\U0001f3b5"


@cache
def levenshtein(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for char_a in a:
        prev_row, row = row, [row[0] + 1]
        for j, char_b in enumerate(b):
            row.append(
                min(prev_row[j] + (char_a != char_b), prev_row[j + 1] + 1, row[j] + 1)
            )
    return row[-1]


def add_typos(rng: random.Random, text: str, n_edits: int) -> str:
    for _ in range(n_edits):
        pos = rng.randint(0, len(text))
        text = (
            text[:pos]
            + rng.choice(["", rng.choice(ALPHABET)])
            + text[pos + rng.randint(0, 1) :]
        )
    return text


def reference_matches(accounts: list[tuple]) -> list[tuple]:
    def normalize(text: str | None) -> str:
        return unicodedata.normalize(
            "NFC", (text or "").strip(" ").lower().replace("ς", "σ")
        )

    normalized = [
        (row[0], *(normalize(row[i]) for i in (1, 2, 4, 6))) for row in accounts
    ]
    results = []
    for customer_id, first_name, last_name, city, country in normalized:
        candidates = [
            (
                levenshtein(first_name, other[1]) + levenshtein(last_name, other[2]),
                city != other[3],
                other[0],
            )
            for other in normalized
            if other[0] != customer_id and other[4] == country
        ]
        counts = [
            sum(candidate[0] == distance for candidate in candidates)
            for distance in range(3)
        ]
        if any(counts):
            distance, is_different_city, nearest_id = min(candidates)
            results.append(
                (customer_id, *counts, nearest_id, distance, not is_different_city)
            )
    return sorted(results)


@pytest.mark.parametrize("max_edits", [0, 1, 2, 3])
def test_join_finds_all_pairs_across_string_lengths(spark, max_edits):
    rng, names = random.Random(max_edits), []
    for length in [0, 1, 2, 5, 12, *range(20, 30), 47, 200]:
        text, split_pos = "".join(rng.choices(ALPHABET, k=length)), rng.randint(
            0, length
        )
        for _ in range(14):
            misspelled_parts = [
                add_typos(rng, part, rng.randint(0, 2))
                for part in (text[:split_pos], text[split_pos:])
            ]
            names.append((length // 10, *misspelled_parts))
    records = [(item_id, *name) for item_id, name in enumerate(names)]
    distances = [
        (a[0], b[0], levenshtein(a[2], b[2]) + levenshtein(a[3], b[3]))
        for a, b in combinations(records, 2)
        if a[1] == b[1]
    ]
    names_df = make_df(spark, records, "item long, zone int, first string, last string")
    result_df = edit_distance_join(
        names_df, ["first", "last"], max_edits, ["zone"], tile_items=8
    )
    assert collect_sorted(result_df) == [
        pair for pair in distances if pair[2] <= max_edits
    ]


def test_near_duplicate_accounts_match_brute_force(spark, tmp_path):
    rng = random.Random(5)
    names = [
        ("Zoë", "Li"),
        ("ZOË ", "li"),
        ("ΟΔΟΣ", "Wu"),
        ("οδος", "Wu"),
        ("", ""),
        ("A", "B"),
    ]
    accounts = []
    for customer_id in rng.sample(range(-200, 200), 240):
        first_name, last_name = (
            add_typos(rng, part, rng.choice([0, 0, 1, 2])) for part in rng.choice(names)
        )
        first_name, last_name = (
            ("Ann", "Lee") if customer_id % 3 == 0 else (first_name, last_name)
        )
        city, country = map(
            rng.choice, (["Alba", " alba", "Brig", "", None], ["us", "US ", None])
        )
        accounts.append((customer_id, first_name, last_name, None, city, None, country))
    accounts.append((900, "Anne", "Le", None, "Brig", None, "us"))
    accounts.append((901, "An", "nLee", None, "Cork", None, ""))
    store_dir = write_store(tmp_path, store_customer=accounts)
    assert collect_sorted(
        near_duplicate_accounts(spark, store_dir)
    ) == reference_matches(accounts)


def test_identical_names_do_not_cause_join_explosion(spark):
    first_name_expr = "CASE id WHEN 7 THEN 'Gust' ELSE 'Guest' END AS first_name"
    accounts_df = spark.range(200_000).selectExpr(
        "id AS customer_id",
        first_name_expr,
        "'X' AS last_name",
        "string(id % 2) AS city",
        "'USA' AS country",
    )
    result_df = near_duplicate_accounts(
        spark, Store.from_frames(store_customer=accounts_df)
    )
    assert collect_sorted(result_df.filter(col("customer_id").isin(1, 7, 9))) == [
        (1, 199_998, 1, 0, 3, 0, True),
        (7, 0, 199_999, 0, 1, 1, True),
        (9, 199_998, 1, 0, 1, 0, True),
    ]
