"""Test token IDs against the reference tokenizer and their round trip through Arrow files."""

import os
import shutil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from spinledger.llm.batches import MemoCache, iter_text_chunks
from spinledger.llm.token_files import TokenShard, read_token_files, write_token_files
from spinledger.llm.tokens import Encoder
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    reference_token_ids,
    plain_tokenizer,
    random_text,
)
from tests.support import session_settings

EOS_TOKEN_ID = 1


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def vocabulary(request):
    path = os.path.join(os.environ["TOKENIZER_DIR"], request.param)
    return path, Encoder(plain_tokenizer(path).to_str())


@settings(deadline=None, max_examples=60)
@given(
    st.lists(
        st.text()
        | st.text("aZÉßÿ'stll .,!$7\ń")
        | st.sampled_from(EDGE_CASE_TEXTS[1:-1])
    )
)
def test_per_word_encoding_matches_full_text_encoding(vocabulary, texts):
    path, encoder = vocabulary
    expected = [reference_token_ids(text, path) for text in ["", *texts]]
    (chunk,) = iter_text_chunks(pa.array(["skipped", None, *texts])[1:])
    ids, offsets = encoder.encode(chunk, EOS_TOKEN_ID)
    assert [tokens.tolist() for tokens in np.split(ids, offsets[1:-1])] == [
        [*x, EOS_TOKEN_ID] for x in expected
    ]
    assert encoder.count(chunk).tolist() == [len(tokens) for tokens in expected]


def test_cache_eviction_does_not_change_results():
    cache = MemoCache(pc.utf8_upper, max_bytes=400)
    for seed in range(20):
        words = random_text(seed, 60).split()
        assert cache(pa.array(words)).to_pylist() == [word.upper() for word in words]


def test_round_trip_returns_documents_in_order_with_offsets(spark, tmp_path):
    texts = [
        *EDGE_CASE_TEXTS,
        random_text(1, 30_000),
        *(random_text(seed, seed) for seed in range(40)),
    ]
    rows = [(7 * index % 53 - 9, text) for index, text in enumerate(texts)]
    rows += [(None, "no id"), (5, "twin"), (5, "twin")]
    output_dir = str(tmp_path / "with space")
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        manifest_df = write_token_files(
            documents(spark, rows, "start", "file"), output_dir, EOS_TOKEN_ID, 16
        )
    assert manifest_df.count() == 3

    expected, start = [], 0
    for doc_id, text in sorted(
        rows, key=lambda row: (row[0] is not None, row[0], row[1] or "")
    ):
        ids = np.array([*reference_token_ids(text), EOS_TOKEN_ID], "<u4")
        expected.append((doc_id, start, len(ids), ids.tobytes()))
        start += len(ids)
    # The reader must ignore orphan files left by uncommitted task attempts.
    shutil.copy(
        f"{output_dir}/{manifest_df.first().file}",
        f"{output_dir}/part-000000-00000-lost.arrow",
    )
    assert read_token_files(spark, output_dir).orderBy("start").collect() == expected


@pytest.mark.parametrize("doc_id", [None, 7])
def test_rows_with_same_id_are_distributed_across_shards_in_order(
    spark, tmp_path, doc_id
):
    texts = [random_text(seed, 30) for seed in range(90)]
    docs_df = documents(spark, [(doc_id, text) for text in texts])
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        manifest = write_token_files(docs_df, str(tmp_path), EOS_TOKEN_ID).collect()
    assert max(shard.n_documents for shard in manifest) < 45
    actual = read_token_files(spark, str(tmp_path)).orderBy("start").collect()
    expected = [
        np.array([*reference_token_ids(text), EOS_TOKEN_ID], "<u4").tobytes()
        for text in sorted(texts)
    ]
    assert [row.token_ids for row in actual] == expected


def test_token_shard_supports_zero_copy_random_access(spark, tmp_path):
    texts = [random_text(seed, 700) for seed in range(5)]
    docs_df = documents(spark, [(0, text) for text in texts])
    (shard,) = write_token_files(
        docs_df, str(tmp_path), EOS_TOKEN_ID, sequence_length=11
    ).collect()
    token_stream = [
        token
        for text in sorted(texts)
        for token in [*reference_token_ids(text), EOS_TOKEN_ID]
    ]
    assert (shard.n_documents, shard.n_tokens, shard.first_sequence) == (
        5,
        len(token_stream),
        0,
    )

    with TokenShard(str(tmp_path / shard.file)) as reader:
        allocated_bytes = pa.total_allocated_bytes()
        sequences = {
            index: reader[index] for index in (len(reader) - 1, 0, 256, 255, 300)
        }
        assert pa.total_allocated_bytes() == allocated_bytes
        assert len(reader) == shard.n_sequences == -(-len(token_stream) // 11)
        for index, sequence in sequences.items():
            assert (
                sequence["input_ids"].type == pa.uint16()
                and len(sequence["input_ids"]) == 11
            )
            unpadded_ids = sequence["input_ids"].filter(sequence["attention_mask"])
            assert (
                unpadded_ids.to_pylist() == token_stream[11 * index : 11 * (index + 1)]
            )
        with pytest.raises(IndexError):
            reader[len(reader)]


def test_empty_input_writes_no_shards_and_overwrite_is_rejected(spark, tmp_path):
    assert write_token_files(
        documents(spark, []), str(tmp_path), EOS_TOKEN_ID
    ).isEmpty()
    assert read_token_files(spark, str(tmp_path)).collect() == []
    with pytest.raises(FileExistsError):
        write_token_files(documents(spark, []), str(tmp_path), EOS_TOKEN_ID)
