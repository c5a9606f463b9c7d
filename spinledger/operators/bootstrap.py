"""Confidence intervals for means using a Poisson bootstrap.

Instead of drawing a sample, each replicate gives every cluster of rows an independent Poisson
weight with mean 1 (Hanley and MacGibbon, "Creating non-parametric bootstrap samples using Poisson
frequencies", 2006). Weights are derived from hashes and sums are exact, so all replicates are
computed in one aggregation and results are deterministic across reruns and task retries.
"""

import math
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    greatest,
    lit,
    sequence,
    sqrt,
    stddev,
    xxhash64,
)

from spinledger.functions.numbers import or_zero, safe_divide
from spinledger.operators.skew import attach

# The probability of a Poisson weight above this is less than one in a billion.
_MAX_WEIGHT = 11
# Polynomial in 1 / degrees of freedom approximating Student's t 97.5% quantile to within 1%.
_T_COEFFICIENTS = (1.959964, 2.3723, 2.8225, 2.5558, 1.5895, 1.4061)
_DECIMALS = 6


def bootstrap_mean_intervals(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    cluster_col: str,
    n_replicates: int = 200,
) -> DataFrame:
    """Return each group's ``mean`` with a 95% confidence interval from ``low`` to ``high``.

    ``value_col`` must be a decimal column. Rows with the same ``cluster_col`` may be correlated and
    are resampled together. Resampling few clusters underestimates the standard error, so it is
    floored at the standard error for independent rows. A single row gives a zero-width interval.
    """
    clusters = df.groupBy(*keys, cluster_col).agg(
        F.count("*").alias("n"), F.sum(value_col).alias("sum")
    )
    replicates = (
        clusters.withColumn("replicate", explode(sequence(lit(1), lit(n_replicates))))
        .withColumn("lot", xxhash64(*keys, cluster_col, "replicate") / 2.0**64 + 0.5)
        .withColumn("weight", _poisson_weight(col("lot")))
        .groupBy(*keys, "replicate")
        .agg(
            safe_divide(
                *[F.sum(col("weight") * col(name)) for name in ("sum", "n")]
            ).alias("mean")
        )
    )
    bootstrap_errors = replicates.groupBy(*keys).agg(
        stddev("mean").alias("resampled_error")
    )
    observed = df.groupBy(*keys).agg(
        F.count("*").alias("n"),
        safe_divide(F.sum(value_col), F.count("*")).alias("mean"),
        (stddev(value_col) / sqrt(F.count("*"))).alias("error"),
    )
    std_error = or_zero(greatest("error", "resampled_error"))
    # Round because stddev sums doubles, so its least significant bits depend on row order.
    margin = F.round(_t_quantile(greatest(col("n") - 1, lit(1))) * std_error, _DECIMALS)
    mean = col("mean")
    joined = attach(observed, bootstrap_errors, keys)
    return joined.select(
        *keys, mean, (mean - margin).alias("low"), (mean + margin).alias("high")
    )


def _poisson_weight(uniform: Column) -> Column:
    probabilities = (
        math.exp(-1) / math.factorial(count) for count in range(_MAX_WEIGHT)
    )
    return sum(
        (uniform > threshold).cast("int") for threshold in accumulate(probabilities)
    )


def _t_quantile(dof: Column) -> Column:
    return sum(
        coefficient / dof**power for power, coefficient in enumerate(_T_COEFFICIENTS)
    )
