"""Size-limited samples of labelled rows for training classifiers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, lit, pmod, struct, xxhash64


def sample_labelled_rows(
    df: DataFrame, labels: DataFrame, key: str, max_examples: int
) -> DataFrame:
    """Sample up to ``max_examples`` rows by key hash, one per key, joined to their labels.

    Label rows containing a null are dropped. Both inputs are deduplicated by key, keeping the
    greatest row. Only the sampled labels are broadcast, and only matching rows are shuffled.
    """
    labels = labels.dropna()
    hash_bucket = pmod(xxhash64(key), lit(max(labels.count(), 1)))
    candidates = _deduplicate_by_key(labels.filter(hash_bucket < 2 * max_examples), key)
    sampled_labels = candidates.orderBy(hash_bucket, key).limit(max_examples)
    return _deduplicate_by_key(df.join(broadcast(sampled_labels), key), key)


def _deduplicate_by_key(df: DataFrame, key: str) -> DataFrame:
    return df.groupBy(key).agg(F.max(struct("*")).alias("row")).select("row.*")
