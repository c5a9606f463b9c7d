"""Propensity score matching of treated units to untreated controls for observational studies.

Each row has a ``study``, a ``unit`` and an ``is_treated`` flag. The fitted model and the matches
for a study do not depend on other studies' rows or on how the rows are partitioned.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    explode,
    inline,
    lit,
    sequence,
    size,
    stddev,
    struct,
    transform,
    when,
    xxhash64,
)

from spinledger.functions.numbers import safe_divide
from spinledger.operators.sequences import (
    RunningValuesFn,
    look_back_in_slices,
    look_back_in_window,
)
from spinledger.operators.skew import attach, split_heavy_groups
from spinledger.sources.scratch import materialise
from spinledger.workers import ship_library

# Decimal sums are exact, so the result does not depend on aggregation order.
_COVARIATE_TYPE = "decimal(7, 3)"
# Added to the scatter matrix diagonal to keep the weights finite with few or near-identical units.
_L2_PENALTY = 1.0


def with_propensity(df: DataFrame, covariates: Sequence[Column]) -> DataFrame:
    """Add ``score``: the log-odds of treatment given the covariates, up to a constant per study.

    Uses Fisher's linear discriminant, which needs one aggregation pass for any number of studies.
    Covariates are rounded to three decimals and must be below 10,000. A study with only treated or
    only untreated units scores 0.
    """
    ship_library(df.sparkSession)
    names = [f"trait_{i}" for i in range(len(covariates))]
    covariates_df = df.withColumns(
        {
            name: covariate.cast(_COVARIATE_TYPE)
            for name, covariate in zip(names, covariates)
        }
    )
    products = [F.sum(col(min(a, b)) * col(max(a, b))) for a in names for b in names]
    moments = covariates_df.groupBy("study", "is_treated").agg(
        count("*").alias("n"),
        array(*map(F.sum, names)).cast("array<double>").alias("sums"),
        array(*products).cast("array<double>").alias("products"),
    )
    schema = f"{df.select('study').schema.toDDL()}, weights array<double>"
    weights = materialise(
        moments.groupBy("study").applyInArrow(_fit_discriminant, schema)
    )
    score = sum(col("weights")[i] * col(name) for i, name in enumerate(names))
    return attach(covariates_df, weights, ["study"]).select(
        *df.columns, score.alias("score")
    )


def match_controls(df: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Return each treated row with its ``control``: a struct of unit, score and ``carry`` columns.

    ``bands`` is an array of coarsened covariates, most important first. The control is the unit with
    the nearest ``score`` among the study's untreated units that share the longest ``bands`` prefix
    with the treated unit. Matching is with replacement; ties in score are broken by hash so that
    they do not all go to one control. A study without untreated units returns no rows.
    """
    pooled = attach(
        df,
        materialise(_assign_matching_pools(df)),
        ["study", "bands", "is_treated"],
        "inner",
    )
    candidate = when(~col("is_treated"), struct("unit", "score", *carry))
    pooled = pooled.withColumns({"offer": candidate, "lot": xxhash64("study", "unit")})
    light_df, heavy_df = split_heavy_groups(pooled, ["study", "pool"])
    matched = _match_nearest_score(light_df, look_back_in_window)
    if heavy_df is not None:
        matched = matched.unionByName(
            _match_nearest_score(heavy_df, look_back_in_slices)
        )
    return matched.select(*df.columns, "control")


def covariate_balance(
    df: DataFrame, pairs: DataFrame, covariates: Sequence[str]
) -> DataFrame:
    """Return ``study, trait, n_pairs, gap_before, gap_after``; ``pairs`` must carry the covariates.

    Each gap is a standardised mean difference: the treated mean minus the mean of all untreated
    units (before) or of the matched controls (after), divided by the treated standard deviation.
    It is null if the treated units have no variance.
    """

    def group_by_covariate(units: DataFrame, **sides: str) -> GroupedData:
        values = [
            struct(
                lit(covariate),
                *[col(prefix + covariate).cast("double") for prefix in sides.values()],
            )
            for covariate in covariates
        ]
        return (
            units.select("study", inline(array(*values)))
            .toDF(*keys, *sides)
            .groupBy(*keys)
        )

    keys = ["study", "trait"]
    untreated = df.filter(~col("is_treated"))
    untreated_means = group_by_covariate(untreated, other="").agg(
        avg("other").alias("before")
    )
    matched_stats = group_by_covariate(pairs, own="", other="control.").agg(
        count("*").alias("n_pairs"),
        avg("own").alias("own"),
        stddev("own").alias("spread"),
        avg("other").alias("after"),
    )
    mean_diffs = [
        safe_divide(col("own") - col(stage), "spread").alias(f"gap_{stage}")
        for stage in ("before", "after")
    ]
    return attach(matched_stats, untreated_means, keys).select(
        *keys, "n_pairs", *mean_diffs
    )


def _fit_discriminant(sides: pa.Table) -> pa.Table:
    sides = sides.sort_by("is_treated")
    n, sums, products = (
        np.array(sides[name].to_pylist()) for name in ("n", "sums", "products")
    )
    means = sums / n[:, None]
    identity = np.eye(sums.shape[1])
    scatter = products.sum(axis=0).reshape(identity.shape) - sums.T @ means
    weights = np.linalg.solve(
        (scatter + _L2_PENALTY * identity) / n.sum(), means[-1] - means[0]
    )
    return sides.select(["study"])[:1].append_column("weights", pa.array([weights]))


def _assign_matching_pools(df: DataFrame) -> DataFrame:
    """Return ``study, bands, is_treated, pool``, where ``pool`` is the ``bands`` prefix to match on."""
    lengths = sequence(lit(0), size("bands"))
    prefixes = transform(lengths, lambda length: F.slice("bands", 1, length))
    strata = materialise(df.select("study", "bands", "is_treated").distinct())
    strata = strata.withColumn("pool", explode(prefixes))
    untreated = strata.filter(~col("is_treated"))
    treated = (
        strata.filter("is_treated")
        .join(untreated, ["study", "pool"], "left_semi")
        .groupBy("study", "bands", "is_treated")
        .agg(F.max("pool").alias("pool"))
    )
    return treated.unionByName(untreated.join(treated, ["study", "pool"], "left_semi"))


def _match_nearest_score(
    df: DataFrame, running_values_fn: RunningValuesFn
) -> DataFrame:
    """Match each treated row to the untreated unit with the nearest score.

    Avoids a pairwise join by forward- and backward-filling candidate controls in score order.
    """

    def score_distance(candidate_col: str) -> Column:
        return F.abs(col(candidate_col)["score"] - col("score"))

    keys = ["study", "pool"]
    forward_filled = running_values_fn(
        df, keys, ["score", "lot", "unit"], carry=["offer"]
    )
    forward_filled = forward_filled.withColumn("descent", -col("position")).drop(
        "position"
    )
    forward_filled = forward_filled.withColumnRenamed("previous_offer", "below")
    with_neighbours = running_values_fn(
        forward_filled, keys, ["descent"], carry=["offer"]
    )
    with_neighbours = with_neighbours.withColumnRenamed("previous_offer", "above")
    above_if_nearer = when(
        score_distance("above") < score_distance("below"), col("above")
    )
    return with_neighbours.filter("is_treated").withColumn(
        "control", coalesce(above_if_nearer, "below", "above")
    )
