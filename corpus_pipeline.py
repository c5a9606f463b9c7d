"""Build packed training sequences from raw documents: filter toxicity, deduplicate, mix and pack.

Every stage takes ``(spark, docs, sf_dir)``, where ``docs`` is the previous stage's output and
``sf_dir`` is the directory containing ``documents.parquet`` and ``labels.parquet``. All stages
except the last preserve the schema of ``docs``. Empty input produces empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from spinledger import build_session
from spinledger.llm.jaccard import SimilarityConfig, drop_near_duplicates
from spinledger.llm.mixing import sample_mix
from spinledger.llm.packing import assemble_sequences, split_into_pieces, pack_pieces
from spinledger.llm.queries import (
    PACKING_END_ID,
    compute_sampling_rates,
    filter_training_labels,
)
from spinledger.llm.toxicity import drop_toxic, fit_toxicity
from spinledger.sources.scratch import cleans_up
from spinledger.sources.store import open_store

# Mixing follows deduplication, so it never upsamples. Leave headroom to downsample large groups.
MIX_SIZE_RATIO = 0.65


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with a predicted toxicity probability of 0.5 or higher.

    Null text is treated as empty and kept. Long text is scored without truncation. Duplicate rows
    are either all kept or all dropped.
    """
    labels = filter_training_labels(open_store(spark, sf_dir)["labels"])
    return drop_toxic(docs, fit_toxicity(docs, labels))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each cluster of near-duplicates.

    Texts are compared without truncation, and the similarity threshold is inclusive. Rows with null
    or empty text or a null id are always kept. Duplicate rows are either all kept or all dropped.
    """
    return drop_near_duplicates(docs, SimilarityConfig(width=5, threshold=0.8))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample overrepresented sources and languages, and low-quality text.

    A null source forms its own group. Null or empty text counts as one token, and long text counts
    in full. Rows with the same attributes have the same sampling probability, and duplicate rows
    are either all kept or all dropped.
    """
    labels = open_store(spark, sf_dir)["labels"]
    return sample_mix(
        docs, compute_sampling_rates(docs, labels, size=MIX_SIZE_RATIO, max_rate=1.0)
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document piece with its token ids and position in a 2048-token sequence.

    Null or empty text yields only the end token. Text is split only if it exceeds the sequence
    length. Duplicate rows and rows with a null id are all packed; pieces of equal length are
    interchangeable.
    """
    return pack_pieces(split_into_pieces(docs, PACKING_END_ID))


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materialising each result as Parquet."""
    return _run_stages(spark, sf_dir, STAGES)


@cleans_up
def _run_stages(spark: SparkSession, sf_dir: str, stages: list) -> DataFrame:
    """Run the stages recursively, deleting each intermediate result once the next is written."""
    *upstream_stages, (_, stage) = stages
    if not upstream_stages:
        return stage(spark, open_store(spark, sf_dir)["documents"], sf_dir)
    return stage(spark, _run_stages(spark, sf_dir, upstream_stages), sf_dir)


def main() -> None:
    """Run the pipeline and write one row per training sequence."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "source", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="new folder for the sequences")
    parser.add_argument("--master", help='such as "local[*]"; omit under spark-submit')
    args = parser.parse_args()
    spark = build_session("corpus pipeline", args.master)
    assemble_sequences(run(spark, args.source)).write.parquet(args.output)


if __name__ == "__main__":
    main()
