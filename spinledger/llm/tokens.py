"""Tokenize text inside Spark tasks using a ``tokenizers`` vocabulary file."""

import json
import os
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer, pre_tokenizers

from spinledger.llm.batches import (
    MemoCache,
    to_list_array,
    lengths_to_offsets,
    split_words,
)
from spinledger.llm.workers import prepare_workers, get_or_create_cached

DEFAULT_VOCABULARY = "word_bpe_49k.json"

# Config of a tokenizer that lowercases, drops whitespace and encodes each word independently.
_WORD_NORMALISERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORD_PRE_TOKENIZERS = [
    {
        "type": "Split",
        "pattern": {"Regex": _WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]
_LATIN_WORD_PATTERN = "^[A-Za-zÀ-ÖØ-öø-ÿ]+$"
_TRAILING_PUNCTUATION = '.,;:!?)"#$%&*'
_WORDS_PER_CALL = 256


def default_tokenizer_path() -> str:
    """Return the path of the default vocabulary file under ``$TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)


def broadcast_tokenizer(spark: SparkSession, path: str | None = None) -> Broadcast:
    """Broadcast a vocabulary file, which has a fixed size, so executors need no local copy."""
    prepare_workers(spark)
    return spark.sparkContext.broadcast(
        Path(path or default_tokenizer_path()).read_text("utf-8")
    )


def ids_to_binary(ids: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Pack each segment of ``ids`` into a binary value of little-endian uint32 integers."""
    offsets_buffer = pa.array(4 * offsets, pa.int32()).buffers()[1]
    data = pa.py_buffer(np.ascontiguousarray(ids, "<u4"))
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, offsets_buffer, data]
    )


def get_encoder(tokenizer_json: str) -> "Encoder":
    """Return the current worker's cached encoder for a broadcast vocabulary file."""
    # Each task gets one core, so disable the tokenizer's own multithreading.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return get_or_create_cached(tokenizer_json, lambda: Encoder(tokenizer_json))


class Encoder:
    """Produces exactly the same ids as ``Tokenizer.encode(text, add_special_tokens=False)``.

    If the tokenizer's config guarantees that words are encoded independently, each distinct word
    is tokenized once and texts are assembled from the results. Otherwise, texts are tokenized in
    full.
    """

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        vocabulary = self._tokenizer.get_vocab()
        self.n_ids = max(vocabulary.values()) + 1
        self._id_type = np.min_scalar_type(self.n_ids - 1)
        self._by_word = _supports_per_word_encoding(json.loads(tokenizer_json))
        if self._by_word:
            self._ends_word = np.zeros(self.n_ids, bool)
            self._ends_word[
                [i for token, i in vocabulary.items() if token.endswith("</w>")]
            ] = True
            self._bare = Tokenizer(self._tokenizer.model)
            self._bare.pre_tokenizer = pre_tokenizers.Sequence(
                [
                    pre_tokenizers.CharDelimiterSplit(" "),
                    pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False),
                ]
            )
            self._stems = MemoCache(self._encode_stems)
            self._others = MemoCache(self._encode_whole, max_bytes=8 << 20)

    def encode(
        self, texts: pa.StringArray, eos_token_id: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return flat 32-bit ids, with ``eos_token_id`` after each text, and per-text offsets."""
        id_lists = (
            self._encode_by_word(texts) if self._by_word else self._encode_whole(texts)
        )
        offsets = id_lists.offsets.to_numpy()
        ids = np.insert(
            id_lists.values.to_numpy().astype("<u4"), offsets[1:], eos_token_id
        )
        return ids, offsets + np.arange(len(offsets))

    def count(self, texts: pa.StringArray) -> np.ndarray:
        """Return each text's token count, without materialising its ids where possible."""
        if not self._by_word:
            return self._encode_whole(texts).value_lengths().to_numpy().astype(np.int64)
        words = split_words(texts)
        tokens_per_word = self._encode_words(words.distinct).value_lengths().to_numpy()
        return np.diff(lengths_to_offsets(tokens_per_word[words.codes])[words.offsets])

    def _encode_by_word(self, texts: pa.StringArray) -> pa.ListArray:
        words = split_words(texts)
        ids_per_word = self._encode_words(words.distinct).take(words.codes)
        return to_list_array(
            ids_per_word.values, ids_per_word.offsets.to_numpy()[words.offsets]
        )

    def _encode_words(self, words: pa.StringArray) -> pa.ListArray:
        """Encode each word as a Latin-letter stem plus trailing punctuation, or else as a whole."""
        stems = pc.ascii_rtrim(words, _TRAILING_PUNCTUATION)
        is_latin = pc.match_substring_regex(stems, _LATIN_WORD_PATTERN)
        stem_bytes = pc.if_else(is_latin, pc.binary_length(stems), 0).to_numpy()
        offsets = np.repeat(lengths_to_offsets(pc.binary_length(words).to_numpy()), 2)[
            :-1
        ]
        offsets[1::2] += stem_bytes
        word_parts = pa.StringArray.from_buffers(
            2 * len(words), pa.py_buffer(offsets.astype(np.int32)), words.buffers()[2]
        )
        encoded = pa.concat_arrays(
            [
                self._stems(pc.utf8_lower(word_parts[0::2])),
                self._others(word_parts[1::2]),
            ]
        )
        interleaved = encoded.take(np.arange(len(word_parts)).reshape(2, -1).T.ravel())
        return to_list_array(interleaved.values, interleaved.offsets.to_numpy()[::2])

    def _encode_stems(self, stems: pa.StringArray) -> pa.ListArray:
        """Encode already normalised stems in batches, splitting the ids at end-of-word tokens."""
        batch_offsets = np.append(np.arange(0, len(stems), _WORDS_PER_CALL), len(stems))
        ids = self._run(
            self._bare, pc.binary_join(to_list_array(stems, batch_offsets), " ")
        ).values
        ends = np.append(0, np.flatnonzero(self._ends_word[ids.to_numpy()]) + 1)
        return to_list_array(
            ids, ends[lengths_to_offsets(pc.binary_length(stems).to_numpy() > 0)]
        )

    def _encode_whole(self, texts: pa.StringArray) -> pa.ListArray:
        return self._run(self._tokenizer, texts)

    def _run(self, tokenizer: Tokenizer, texts: pa.StringArray) -> pa.ListArray:
        ids = [
            tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids
            for text in texts.to_numpy(zero_copy_only=False)
        ]
        offsets = lengths_to_offsets(np.fromiter(map(len, ids), np.int64, len(ids)))
        return to_list_array(
            np.fromiter(chain.from_iterable(ids), self._id_type, offsets[-1]), offsets
        )


def _supports_per_word_encoding(config: dict) -> bool:
    model = config["model"]
    added_tokens = [token["content"] for token in config["added_tokens"]]
    return (
        (config["normalizer"] or {}).get("normalizers") == _WORD_NORMALISERS
        and (config["pre_tokenizer"] or {}).get("pretokenizers") == _WORD_PRE_TOKENIZERS
        and model.get("end_of_word_suffix") == "</w>"
        and not model.get("dropout")
        and all(
            f"{byte}</w>" in model["vocab"]
            for byte in pre_tokenizers.ByteLevel.alphabet()
        )
        and all("<" in token and token.split() == [token] for token in added_tokens)
    )
