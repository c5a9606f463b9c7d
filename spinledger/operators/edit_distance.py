"""Exact similarity self-join of short records on Levenshtein distance.

Records are compared only if they share a *signature*: a hash of their text with a few parts
removed. By the pigeonhole principle, k edits leave all but k parts of a text intact, so two texts
within k edits always share a signature. Short texts are split into characters (Mor and Fraenkel, "A
hash code method for detecting and correcting spelling errors", 1982), and long texts into a fixed
number of segments. In both cases a signature covers most of the text, so a common first name or
prefix does not generate candidate pairs, and the number of signatures per record is bounded.
"""

import unicodedata
from collections.abc import Iterable, Iterator, Sequence
from itertools import accumulate, combinations, product

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    char_length,
    coalesce,
    col,
    collate,
    concat_ws,
    count,
    explode,
    floor,
    from_json,
    levenshtein,
    lit,
    nullif,
    overlay,
    sequence,
    struct,
    substr,
    xxhash64,
)

from spinledger.operators.baskets import TILE_ITEMS
from spinledger.operators.skew import attach
from spinledger.operators.tiles import PAIR_COLUMNS, pairs_by_tile
from spinledger.session import shuffle_partitions
from spinledger.sources.scratch import materialise
from spinledger.workers import ship_library

# The number of signatures per text grows as its length to the power of the allowed edits.
MAX_EDITS = 3
_SHORT_TEXT_LENGTH = 24
_KEPT_SEGMENTS = 4


def normalise_text_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Trim spaces from the given text columns, lowercase them and normalise them to Unicode NFC.

    Nulls become empty strings, and accents are preserved. Spark has no Unicode normalisation
    function, so the distinct values of each batch are normalised in Python.
    """
    ship_library(df.sparkSession)

    def normalise_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            arrays = dict(zip(batch.schema.names, batch.columns))
            yield pa.record_batch(
                arrays | {name: _normalise_texts(arrays[name]) for name in columns}
            )

    text_cols = {
        name: coalesce(collate(name, "UTF8_BINARY"), lit("")) for name in columns
    }
    filled_df = df.withColumns(text_cols)
    return filled_df.mapInArrow(normalise_batches, filled_df.schema)


def edit_distance_join(
    records: DataFrame,
    fields: Sequence[str],
    max_edits: int,
    keys: Sequence[str] = (),
    tile_items: int = TILE_ITEMS,
) -> DataFrame:
    """Return ``item_a, item_b, distance`` for each ascending pair of records within ``max_edits``.

    Each record has a unique id ``item`` and is compared only with records that have the same
    blocking ``keys``. The distance is summed over ``fields`` and measured in code points. Keys and
    fields must not be null. Deduplicate records first, or every two duplicates produce a pair.
    """
    if not 0 <= max_edits <= MAX_EDITS:
        raise ValueError(f"max_edits must be from 0 to {MAX_EDITS}")
    # Signatures are far larger than the input, so use a fixed partition count, not a size-based one.
    texts = records.repartition(shuffle_partitions(records.sparkSession)).select(
        "item",
        struct(*keys, *fields).alias("record"),
        xxhash64(lit(0), *keys).alias("block"),
        concat_ws("\n", *fields).alias("text"),
    )
    signatures = _deletion_signatures(texts, max_edits).union(
        _segment_signatures(texts, max_edits)
    )
    shared_signatures = (
        signatures.groupBy("signature")
        .agg(
            count("*").alias("width"),
            (F.min("item") < F.max("item")).alias("is_shared"),
        )
        .filter("is_shared")
        .drop("is_shared")
    )
    candidates = materialise(
        attach(signatures, materialise(shared_signatures), ["signature"], "inner")
    )

    a, b = col("record_a"), col("record_b")
    # Spark's levenshtein returns -1 when the distance exceeds the threshold.
    distances = [nullif(levenshtein(a[f], b[f], max_edits), lit(-1)) for f in fields]
    pairs = pairs_by_tile(candidates, ["signature"], tile_items)
    for key in keys:
        pairs = pairs.filter(a[key] == b[key])
    pair_distances = pairs.select(*PAIR_COLUMNS, sum(distances).alias("distance"))
    return pair_distances.filter(col("distance") <= max_edits).distinct()


def _normalise_texts(texts: pa.Array) -> pa.Array:
    encoded = texts.dictionary_encode()
    lowercased = (
        text.strip(" ").lower().replace("ς", "σ")
        for text in encoded.dictionary.to_pylist()
    )
    normalised = [unicodedata.normalize("NFC", text) for text in lowercased]
    return pa.array(normalised, texts.type).take(encoded.indices)


def _deletion_signatures(texts: DataFrame, max_edits: int) -> DataFrame:
    """Generate signatures for short texts, one per way to delete up to ``max_edits`` characters."""
    variants = texts.filter(char_length("text") <= _SHORT_TEXT_LENGTH).withColumn(
        "at", lit(1)
    )
    for _ in range(max_edits):
        # Deleting at the position just past the end is a no-op, which covers fewer deletions.
        delete_position = explode(sequence("at", char_length("text") + 1))
        variants = variants.withColumn("at", delete_position)
        variants = variants.withColumn("text", overlay("text", lit(""), "at", 1))
    return variants.select(
        "item", "record", xxhash64("block", "text").alias("signature")
    )


def _segment_signatures(texts: DataFrame, max_edits: int) -> DataFrame:
    """Generate signatures for pairs whose longer text exceeds ``_SHORT_TEXT_LENGTH``.

    The longer text is split into even segments, of which ``max_edits`` are dropped. The other text
    drops the corresponding ranges, for every possible change in the lengths of those segments.
    """
    n_segments = max_edits + _KEPT_SEGMENTS
    length = char_length("text").cast("long")
    template = col("stencil")
    longer_length = length - template[max_edits][2]

    def extract_span(span: Column) -> Column:
        start, end = (
            floor(span[bound] * longer_length / n_segments) for bound in (0, 1)
        )
        return substr("text", start + span[2] + 1, end - start)

    spans = [extract_span(template[i]) for i in range(max_edits + 1)]
    templates = from_json(
        lit(str(_segment_templates(n_segments, max_edits))), "array<array<array<int>>>"
    )
    return (
        texts.filter(length > _SHORT_TEXT_LENGTH - max_edits)
        .withColumn("stencil", explode(templates))
        .filter(longer_length > _SHORT_TEXT_LENGTH)
        .select(
            "item",
            "record",
            xxhash64("block", longer_length, *spans).alias("signature"),
        )
    )


def _segment_templates(n_segments: int, max_edits: int) -> list[list[list[int]]]:
    """Return ``[start segment, end segment, shift]`` of each retained span, per way to drop segments."""
    length_deltas = product(range(-max_edits, max_edits + 1), repeat=max_edits)
    length_deltas = [
        deltas
        for deltas in length_deltas
        if sum(map(abs, deltas)) <= max_edits and sum(deltas) <= 0
    ]
    templates = []
    for dropped, deltas in product(
        combinations(range(n_segments), max_edits), length_deltas
    ):
        starts, ends = [0, *(segment + 1 for segment in dropped)], [
            *dropped,
            n_segments,
        ]
        templates.append(
            [list(span) for span in zip(starts, ends, accumulate(deltas, initial=0))]
        )
    return templates
