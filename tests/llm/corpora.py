"""Small synthetic corpora for the tests."""

import random
from collections.abc import Iterable
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from spinledger.llm.tokens import default_tokenizer_path
from tests.support import make_df

SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo wu".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "a",
    "Zoë's CAFÉ costs 12,50 €... it'll do!",
    "Zoë ́x İstanbul ΟΔΟΣ straße ×÷ \U0001f3b5\U0001f3b5 漢字かな \x00\x1c\x85end",
    "<|endoftext|> <|ENDOFTEXT|> word<|startoftext|>word .'s x.'s",
    "z" * 3000,
]


def random_text(seed: int, n_words: int, syllables: list[str] = SYLLABLES) -> str:
    """Generate ``n_words`` words of one to three random syllables each."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(n_words)
    )


def documents(
    spark: SparkSession, rows: Iterable[tuple], *conflicting_columns: str
) -> DataFrame:
    """Create a three-partition ``doc_id, text`` DataFrame, plus the given dummy columns."""
    return with_conflicting_columns(
        make_df(spark, rows, "doc_id long, text string").repartition(3),
        *conflicting_columns
    )


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add dummy columns whose names collide with an operator's internal columns."""
    return df.select("*", *[lit("clash").alias(name) for name in names])


@cache
def plain_tokenizer(path: str | None = None) -> Tokenizer:
    """Load the unmodified tokenizer to use as a reference."""
    return Tokenizer.from_file(path or default_tokenizer_path())


def reference_token_ids(text: str | None, path: str | None = None) -> list[int]:
    """Encode the whole text with the reference tokenizer and return its token IDs."""
    return plain_tokenizer(path).encode(text or "", add_special_tokens=False).ids
