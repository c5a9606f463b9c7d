"""Queries that run the operators on a corpus directory's tables with production parameters."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import char_length, coalesce, col, crc32, length, lit, when

from spinledger.llm.domains import fit_domain_classifier
from spinledger.llm.extraction import fit_block_classifier, extract_main_text
from spinledger.llm.jaccard import SimilarityConfig, jaccard_join
from spinledger.llm.mixing import (
    fit_rates,
    compute_memberships,
    compute_tempered_targets,
)
from spinledger.llm.neighbours import nearest_neighbours
from spinledger.llm.packing import split_into_pieces, pack_pieces
from spinledger.llm.sharding import assign_shards, read_shards, write_shards
from spinledger.llm.token_files import read_token_files, write_token_files
from spinledger.llm.toxicity import fit_toxicity, toxicity_score
from spinledger.sources.scratch import new_scratch_path
from spinledger.sources.store import Source, open_store

FILE_END_ID = 1
PACKING_END_ID = 0
LOW_QUALITY = "low_quality"
SHARD_DIMENSIONS = ("source", "lang", "n_chars")
# Per-document overhead of a data loader's index, in addition to the text.
INDEX_ENTRY_BYTES = 8


def token_file_audit(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Write all documents as Arrow token files and read back their locations and checksums."""
    output_dir = output or new_scratch_path(spark, "tokens")
    write_token_files(open_store(spark, source)["documents"], output_dir, FILE_END_ID)
    return _with_checksum(read_token_files(spark, output_dir))


def toxicity_scores(spark: SparkSession, source: Source) -> DataFrame:
    """Score every document for toxicity, holding out 20% of the labels as a test set."""
    store = open_store(spark, source)
    model = fit_toxicity(store["documents"], filter_training_labels(store["labels"]))
    scored = store["documents"].select(
        "doc_id",
        _is_held_out().alias("held_out"),
        toxicity_score("text", model).alias("score"),
    )
    return scored.withColumn("predicted", (col("score") >= 0.5).cast("int"))


def nearest_embeddings(
    spark: SparkSession, source: Source, query_step: int = 20
) -> DataFrame:
    """Find the 20 nearest other vectors for each one whose id is a multiple of ``query_step``."""
    vectors = open_store(spark, source)["embeddings"]
    return nearest_neighbours(
        vectors, vectors.filter(col("vec_id") % query_step == 0), k=20
    )


def mixing_rates(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each document's sampling rate, capped at 4, for a balanced, corpus-sized mix."""
    store = open_store(spark, source)
    return compute_sampling_rates(
        store["documents"], store["labels"], size=1.0, max_rate=4.0
    )


def near_duplicate_groups(spark: SparkSession, source: Source) -> DataFrame:
    """Return each document's group and links at Jaccard similarity >= 0.85 on 4-word shingles."""
    return jaccard_join(
        open_store(spark, source)["documents"],
        SimilarityConfig(width=4, threshold=0.85),
    )


def packed_pieces(spark: SparkSession, source: Source) -> DataFrame:
    """Pack documents into 2048-token sequences and return each piece's position and checksum."""
    pieces = split_into_pieces(open_store(spark, source)["documents"], PACKING_END_ID)
    return pack_pieces(_with_checksum(pieces))


def page_articles(spark: SparkSession, source: Source) -> DataFrame:
    """Extract the main text of every page, removing boilerplate."""
    pages = open_store(spark, source)["pages"]
    text = extract_main_text("html", fit_block_classifier(pages))
    articles = pages.select("page_id", "url", text.alias("text"))
    return articles.withColumn("n_chars", char_length("text").cast("long"))


def sharded_documents(
    spark: SparkSession, source: Source, output: str | None = None, n_shards: int = 24
) -> DataFrame:
    """Write all documents to shards balanced by row count and read back their locations.

    Documents are clustered by source, language and length. ``grown_shard`` is null because adding
    a shard moves the boundaries, so a document's new shard cannot be derived from its row alone.
    """
    output_dir = output or new_scratch_path(spark, "shards")
    docs = open_store(spark, source)["documents"]
    sharded = assign_shards(docs, SHARD_DIMENSIONS, n_shards, size=col("n_chars"))
    write_shards(sharded, output_dir, SHARD_DIMENSIONS)
    text_bytes = coalesce("text", lit("")).cast("binary")
    return read_shards(spark, output_dir).select(
        "doc_id",
        (length(text_bytes).cast("long") + INDEX_ENTRY_BYTES).alias("size"),
        crc32(text_bytes).alias("text_crc32"),
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def filter_training_labels(labels: DataFrame) -> DataFrame:
    """Return the training split of the labels, excluding the held-out test set."""
    return labels.filter(~_is_held_out())


def compute_sampling_rates(
    docs: DataFrame, labels: DataFrame, size: float, max_rate: float
) -> DataFrame:
    """Compute rates that flatten the source and language mix and weight low-quality text by 0.5.

    High-quality documents form one domain per language; all low-quality ones share a single domain.
    """
    domain = when(col("quality") == 0, LOW_QUALITY).when(
        col("quality") == 1, col("lang")
    )
    labelled = docs.select("doc_id", "lang").join(
        filter_training_labels(labels).select("doc_id", "quality"), "doc_id"
    )
    classifier = fit_domain_classifier(docs, labelled.withColumn("domain", domain))
    memberships = compute_memberships(docs, classifier)
    targets = compute_tempered_targets(
        memberships, size=size, boosts={LOW_QUALITY: 0.5}
    )
    return fit_rates(memberships, targets, max_rate)


def _is_held_out() -> Column:
    return crc32(col("doc_id").cast("string").cast("binary")) % 5 == 0


def _with_checksum(df: DataFrame) -> DataFrame:
    return df.withColumn("ids_crc32", crc32("token_ids")).drop("token_ids")
