"""Store token ids as fixed-length sequences in Arrow files, for zero-copy random access in training.

A shard is an Arrow IPC file: a stream of uncompressed record batches with a footer that indexes
them. Each row is one sequence, with the columns

- ``input_ids``, a fixed-size list of the smallest unsigned integer type that fits the vocabulary;
- ``attention_mask``, a fixed-size list of booleans, false only for padding at the end of a shard;
- ``document_start``, a fixed-size list of booleans, true on the first token of each document;
- ``doc_ids``, the documents that start in the sequence, in order.

Documents are packed contiguously and may span sequences, but never shards.
"""

from collections.abc import Iterable, Iterator
from itertools import chain, groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, left, lit

from spinledger.llm import shards
from spinledger.llm.batches import to_list_array, lengths_to_offsets, iter_row_chunks
from spinledger.llm.tokens import ids_to_binary, get_encoder, broadcast_tokenizer
from spinledger.sources import files

SEQUENCES_PER_BATCH = 256

# Length of the text prefix in the partition key, which spreads a skewed or null doc_id over tasks.
_TIE_BREAK_CHARS = 64
_SHARD_SCHEMA = "file string, n_documents long, n_tokens long, n_sequences long"
_DOCUMENT_SCHEMA = "doc_id long, start long, n_tokens long, token_ids binary"


class _Stretch(NamedTuple):
    """A span of token ids, with a document-start mask and the ids of documents that start in it."""

    ids: np.ndarray
    starts: np.ndarray
    doc_ids: pa.Array

    def followed_by(self, other: "_Stretch") -> "_Stretch":
        return _Stretch(
            np.concatenate([self.ids, other.ids]),
            np.concatenate([self.starts, other.starts]),
            pa.concat_arrays([self.doc_ids, other.doc_ids]),
        )

    def cut(self, offset: int) -> tuple["_Stretch", "_Stretch"]:
        n_documents = np.count_nonzero(self.starts[:offset])
        return (
            _Stretch(
                self.ids[:offset], self.starts[:offset], self.doc_ids[:n_documents]
            ),
            _Stretch(
                self.ids[offset:], self.starts[offset:], self.doc_ids[n_documents:]
            ),
        )


_EMPTY_SPAN = _Stretch(
    np.empty(0, np.uint8), np.empty(0, bool), pa.array([], pa.int64())
)


def write_token_files(
    docs: DataFrame,
    folder: str,
    eos_token_id: int,
    sequence_length: int = 2048,
    tokenizer_path: str | None = None,
    tokens_per_shard: int = 1 << 28,
) -> DataFrame:
    """Tokenize ``doc_id, text`` in ascending ``doc_id`` order and write shards to a new ``folder``.

    Returns the manifest, with one row per shard: its ``file``, its counts, and ``first_token`` and
    ``first_sequence``, the total tokens and sequences in all preceding shards. A task rolls over to
    a new shard after about ``tokens_per_shard`` tokens.

    Every document ends with ``eos_token_id``. A null or empty text yields only that token, and a
    long text spans as many sequences as needed. Null ids sort first, and rows with duplicate ids
    are all written, ordered by text. Other columns are ignored. Empty input produces an empty
    manifest.
    """
    spark = docs.sparkSession
    folder = shards.prepare_output_folder(spark, folder)
    tokenizer = broadcast_tokenizer(spark, tokenizer_path)

    def encode_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[tuple[int, _Stretch]]:
        encoder = get_encoder(tokenizer.value)
        dtype = np.min_scalar_type(max(encoder.n_ids - 1, eos_token_id))
        n_tokens = 0
        for rows, texts in iter_row_chunks(batches):
            ids, offsets = encoder.encode(texts, eos_token_id)
            starts = np.zeros(len(ids), bool)
            starts[offsets[:-1]] = True
            yield n_tokens // tokens_per_shard, _Stretch(
                ids.astype(dtype), starts, rows["doc_id"]
            )
            n_tokens += len(ids)

    def write_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard_index, group in groupby(
            encode_batches(batches), key=lambda pair: pair[0]
        ):
            sequences = _sequence_batches((span for _, span in group), sequence_length)
            yield _write_shard(
                folder, shards.attempt_file_name(shard_index, ".arrow"), sequences
            )

    sorted_docs = (
        docs.select(col("doc_id").cast("long"), col("text").cast("string"))
        .repartitionByRange("doc_id", left("text", lit(_TIE_BREAK_CHARS)))
        .sortWithinPartitions("doc_id", "text")
    )
    # File names sort in document order. The unpartitioned window has only one small row per shard.
    file_window = Window.orderBy("file")
    manifest = sorted_docs.mapInArrow(write_partition, _SHARD_SCHEMA).withColumns(
        {
            "first_token": F.sum("n_tokens").over(file_window) - col("n_tokens"),
            "first_sequence": F.sum("n_sequences").over(file_window)
            - col("n_sequences"),
        }
    )
    return shards.commit_manifest(manifest, folder)


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read the shards in ``folder`` as one ``doc_id, start, n_tokens, token_ids`` row per document.

    ``start`` is the document's global token offset, excluding padding. ``token_ids`` holds its
    token ids, including the EOS token, as little-endian unsigned 32-bit integers.
    """
    folder = files.qualify_path(spark, folder)

    def read_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for entry in batch.to_pylist():
                with TokenShard(files.join_path(folder, entry["file"])) as shard:
                    yield from shard.documents(entry["first_token"])

    manifest = shards.read_manifest(spark, folder).select("file", "first_token")
    return shards.distribute_files(manifest).mapInArrow(
        read_partition, _DOCUMENT_SCHEMA
    )


class TokenShard:
    """Reads one shard without Spark. ``shard[i]`` returns sequence ``i`` in constant time."""

    def __init__(self, path: str):
        self._file = shards.open_file(path)
        self._reader = pa.ipc.open_file(self._file)
        last_index = self._reader.num_record_batches - 1
        self._batch_rows = self._reader.get_batch(0).num_rows
        self._length = (
            last_index * self._batch_rows + self._reader.get_batch(last_index).num_rows
        )

    def __enter__(self) -> "TokenShard":
        return self

    def __exit__(self, *_) -> None:
        self._file.close()

    def __len__(self) -> int:
        return self._length

    def __getitem__(self, index: int) -> dict[str, pa.Array]:
        """Return the sequence's columns as zero-copy views of the memory-mapped file."""
        if not 0 <= index < self._length:
            raise IndexError(index)
        batch_index, row_index = divmod(index, self._batch_rows)
        batch = self._reader.get_batch(batch_index)
        return {name: batch[name][row_index].values for name in batch.schema.names}

    def documents(self, first_token: int = 0) -> Iterator[pa.RecordBatch]:
        """Yield the shard's documents in order, using the schema of ``read_token_files``."""
        for span in self._whole_documents():
            offsets = np.append(np.flatnonzero(span.starts), len(span.ids))
            yield pa.record_batch(
                {
                    "doc_id": span.doc_ids,
                    "start": first_token + offsets[:-1],
                    "n_tokens": np.diff(offsets),
                    "token_ids": ids_to_binary(span.ids, offsets),
                }
            )
            first_token += len(span.ids)

    def _whole_documents(self) -> Iterator[_Stretch]:
        pending = _EMPTY_SPAN
        for batch_index in range(self._reader.num_record_batches):
            batch = self._reader.get_batch(batch_index)
            n_tokens = batch["attention_mask"].flatten().true_count
            starts = (
                batch["document_start"]
                .flatten()
                .to_numpy(zero_copy_only=False)[:n_tokens]
            )
            ids = batch["input_ids"].flatten().to_numpy()[:n_tokens]
            pending = pending.followed_by(
                _Stretch(ids, starts, batch["doc_ids"].flatten())
            )
            complete, pending = pending.cut(np.flatnonzero(pending.starts)[-1])
            yield complete
        yield pending


def _sequence_batches(
    spans: Iterable[_Stretch], length: int
) -> Iterator[pa.RecordBatch]:
    """Pack spans into fixed-size batches of sequences; only the last may be smaller or padded."""
    pending = _EMPTY_SPAN
    for span in spans:
        pending = pending.followed_by(span)
        while len(pending.ids) > SEQUENCES_PER_BATCH * length:
            full_span, pending = pending.cut(SEQUENCES_PER_BATCH * length)
            yield _to_sequence_batch(full_span, length)
    yield _to_sequence_batch(pending, length)


def _to_sequence_batch(span: _Stretch, length: int) -> pa.RecordBatch:
    def pad(values: np.ndarray) -> np.ndarray:
        return np.pad(values, (0, -len(values) % length))

    def to_fixed_size_list(values: np.ndarray) -> pa.FixedSizeListArray:
        return pa.FixedSizeListArray.from_arrays(pa.array(pad(values)), length)

    starts_per_sequence = np.count_nonzero(pad(span.starts).reshape(-1, length), axis=1)
    return pa.record_batch(
        {
            "input_ids": to_fixed_size_list(span.ids),
            "attention_mask": to_fixed_size_list(np.ones(len(span.ids), bool)),
            "document_start": to_fixed_size_list(span.starts),
            "doc_ids": to_list_array(
                span.doc_ids, lengths_to_offsets(starts_per_sequence)
            ),
        }
    )


def _write_shard(
    folder: str, name: str, batches: Iterator[pa.RecordBatch]
) -> pa.RecordBatch:
    """Write the batches to a shard file and return its manifest row."""
    entry = {"file": name, "n_documents": 0, "n_tokens": 0, "n_sequences": 0}
    first_batch = next(batches)
    with shards.create(folder, name) as sink, pa.ipc.new_file(
        sink, first_batch.schema
    ) as writer:
        for batch in chain([first_batch], batches):
            writer.write_batch(batch)
            entry["n_documents"] += batch["document_start"].flatten().true_count
            entry["n_tokens"] += batch["attention_mask"].flatten().true_count
            entry["n_sequences"] += batch.num_rows
    return pa.RecordBatch.from_pylist([entry])
