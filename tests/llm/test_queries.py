"""Test the queries and the corpus pipeline on the sample corpus."""

import duckdb
import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from spinledger import FolderStore
from spinledger.crosscheck import load_check_sql
from spinledger.llm import queries
from spinledger.sources.scratch import materialise
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    reference_token_ids,
    random_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, make_df, get_sample_tables_path


@pytest.fixture(scope="module")
def corpus():
    return get_sample_tables_path("sf0.01")


@pytest.mark.parametrize(
    "query", [queries.nearest_embeddings, queries.near_duplicate_groups]
)
def test_query_matches_reference_sql(spark, corpus, query):
    connection = duckdb.connect(config={"temp_directory": ""})
    for table in ("documents", "embeddings"):
        connection.read_parquet(f"{corpus}/{table}.parquet").to_view(table)
    expected = connection.sql(load_check_sql(query))
    result_df = query(spark, corpus)
    assert result_df.columns == expected.columns
    assert_same_rows(result_df.collect(), expected.fetchall())


def test_toxicity_is_accurate_on_held_out_set_without_label_leakage(spark, corpus):
    store = FolderStore(spark, corpus)
    labels_df = store["labels"]
    held_out_df = labels_df.join(
        queries.filter_training_labels(labels_df), "doc_id", "left_anti"
    )
    corrupted_labels_df = queries.filter_training_labels(labels_df).union(
        held_out_df.withColumn("toxic", lit(1))
    )
    scores_df = queries.toxicity_scores(
        spark, store.replace(labels=corrupted_labels_df)
    )
    predictions = scores_df.join(held_out_df, "doc_id").toPandas()
    assert (
        predictions.held_out.all()
        and (predictions.predicted == predictions.toxic).mean() > 0.97
    )


def test_each_pipeline_stage_transforms_dirty_corpus(spark, corpus):
    sample_df = FolderStore(spark, corpus)["documents"]
    long_text = random_text(1, 30_000)
    injected_texts = {
        -1: "you w0rthl3ss 1d10t, s c u m and tr@sh",
        -2: f"{long_text} more",
        -3: long_text,
        -4: long_text,
    }
    rows = [
        *injected_texts.items(),
        *enumerate(EDGE_CASE_TEXTS, -100),
        *[(-5, "twice")] * 2,
        (None, "x"),
    ]
    extra_df = make_df(spark, rows, "doc_id long, text string")
    docs_df = sample_df.unionByName(extra_df, allowMissingColumns=True)
    docs_df = with_conflicting_columns(
        docs_df, "score", "component_id", "n_copies", "domain", "length"
    )

    results = [docs_df]
    for _, stage in corpus_pipeline.STAGES:
        results.append(materialise(stage(spark, results[-1], corpus)))
    assert all(result.dtypes == docs_df.dtypes for result in results[:-1])
    raw, filtered, deduplicated, mixed, packed = (
        result.collect() for result in results
    )

    assert {row.doc_id for row in filtered} & injected_texts.keys() == {-2, -3, -4}
    assert {row.doc_id for row in deduplicated} & injected_texts.keys() == {-4}
    assert 0.8 * len(raw) < len(filtered) < 0.95 * len(raw)
    assert set(mixed) < set(deduplicated) < set(filtered) < set(raw)
    assert len(mixed) == pytest.approx(
        corpus_pipeline.MIX_SIZE_RATIO * len(deduplicated), rel=0.15
    )
    n_tokens = sum(len(reference_token_ids(row.text)) + 1 for row in mixed)
    assert sum(piece.length for piece in packed) == n_tokens
    assert len({piece.sequence_id for piece in packed}) <= n_tokens / 2048 + 2


def test_pipeline_handles_empty_tables(spark, corpus, tmp_path):
    for table in ("documents", "labels"):
        FolderStore(spark, corpus)[table].limit(0).write.parquet(
            f"{tmp_path}/{table}.parquet"
        )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
