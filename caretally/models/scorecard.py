"""Logistic regression on categorical features, stored as a table of weights that a clinician can read.

Examples are aggregated by combination of feature levels before fitting, so the solver iterates over the counts
and the input is scanned only once.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    broadcast,
    coalesce,
    col,
    count_if,
    desc,
    exp,
    format_string,
    lit,
    map_from_arrays,
    pmod,
    sequence,
    transform,
    try_divide,
    try_element_at,
    xxhash64,
)

from caretally.operators.frames import literal_table, with_computed
from caretally.runtime import materialize

INTERCEPT = "intercept"
UNKNOWN_LEVEL = "unknown"

# The most frequent levels get their own weights. The rest share hash buckets, which bounds the scorecard's size.
MAX_NAMED_LEVELS = 500
_NUM_HASH_BUCKETS = 32

# L2 regularisation shrinks weights towards zero with a prior worth about this many examples, which limits
# overfitting on rare levels.
_PRIOR_EXAMPLES = 20
_MIN_PENALTY = 1e-9

# Weights are rounded so that scores do not depend on the floating-point summation order across tasks.
_WEIGHT_DIGITS = 4
_SCHEMA = "feature string, level string, weight double"


def fit_scorecard(
    examples: DataFrame,
    features: Sequence[str],
    label: str,
    max_named_levels: int = MAX_NAMED_LEVELS,
) -> DataFrame:
    """Fit the model and return the log-odds ``weight`` of each ``feature`` and ``level``, plus the intercept."""
    spark = examples.sparkSession
    grouped = examples.groupBy(*(_feature_level(name).alias(name) for name in features))
    counts = materialize(
        grouped.agg(F.count("*").alias("examples"), count_if(label).alias("positives"))
    )
    total, positives = (
        count or 0
        for count in counts.agg(F.sum("examples"), F.sum("positives")).first()
    )
    if not 0 < positives < total:
        return literal_table(
            spark,
            [(INTERCEPT, "", math.log((positives + 1) / (total - positives + 1)))],
            _SCHEMA,
        )

    levels = _collect_model_levels(counts, features, max_named_levels)
    level_indices = (
        _lookup_level_value(
            name,
            {level: i for i, (feature, level) in enumerate(levels) if feature == name},
        )
        for name in features
    )
    one_hot = transform(
        sequence(lit(0), lit(len(levels) - 1)), lambda i: array_contains("places", i)
    )
    training_df = with_computed(counts, places=array(*level_indices)).select(
        array_to_vector(one_hot.cast("array<double>")).alias("features"),
        try_divide("positives", "examples").alias("label"),
        "examples",
    )
    penalty = max(_PRIOR_EXAMPLES / total, _MIN_PENALTY)
    regression = GeneralizedLinearRegression(
        family="binomial", weightCol="examples", regParam=penalty
    )
    model = regression.fit(materialize(training_df))
    weights = zip(
        [(INTERCEPT, ""), *levels],
        [model.intercept, *model.coefficients.toArray().tolist()],
    )
    return literal_table(
        spark,
        [(*key, round(weight, _WEIGHT_DIGITS)) for key, weight in weights],
        _SCHEMA,
    )


def risk(scorecard: DataFrame) -> Column:
    """Return the scorecard's predicted probability for a row's feature columns. The result is never null."""
    weights: dict[str, dict[str, float]] = {}
    for feature, level, weight in sorted(scorecard.collect()):
        weights.setdefault(feature, {})[level] = weight
    log_odds = lit(weights.pop(INTERCEPT)[""])
    for feature, level_weights in weights.items():
        log_odds += coalesce(_lookup_level_value(feature, level_weights), lit(0.0))
    return 1 / (1 + exp(-log_odds))


def quality(predictions: DataFrame, label: str) -> DataFrame:
    """Return one row of evaluation metrics for ``risk``: ROC AUC, Brier score and calibration.

    Risks are rounded to four decimals for ranking, which limits the AUC calculation to about ten thousand bins.
    """
    outcome = col(label).cast("int")
    bins = predictions.groupBy(F.round("risk", 4).alias("step")).agg(
        F.sum(outcome).alias("positives"),
        F.sum(1 - outcome).alias("negatives"),
        F.sum("risk").alias("risk"),
        F.sum((col("risk") - outcome) ** 2).alias("squared_error"),
    )
    negatives_below = (
        F.sum("negatives").over(Window.orderBy("step")) - col("negatives") / 2
    )
    positives = F.sum("positives")
    negatives = F.sum("negatives")
    row_count = positives + negatives
    return bins.withColumn("wins", col("positives") * negatives_below).agg(
        coalesce(row_count, lit(0)).alias("scored_rows"),
        try_divide(try_divide(F.sum("wins"), positives), negatives).alias("auc"),
        try_divide(F.sum("squared_error"), row_count).alias("brier_score"),
        try_divide(F.sum("risk"), row_count).alias("mean_risk"),
        try_divide(positives, row_count).alias("observed_share"),
    )


def _feature_level(feature: str) -> Column:
    return coalesce(col(feature).cast("string"), lit(UNKNOWN_LEVEL))


def _hashed_level(level: Column) -> Column:
    return format_string("other %d", pmod(xxhash64(level), lit(_NUM_HASH_BUCKETS)))


def _lookup_level_value(feature: str, level_values: Mapping[str, float]) -> Column:
    """Look up the value for a row's feature level, falling back to the level's hash bucket."""
    lookup = map_from_arrays(lit(list(level_values)), lit(list(level_values.values())))
    return coalesce(
        *(
            try_element_at(lookup, key)
            for key in (_feature_level(feature), _hashed_level(_feature_level(feature)))
        )
    )


def _collect_model_levels(
    counts: DataFrame, features: Sequence[str], max_named_levels: int
) -> list[tuple[str, str]]:
    level_counts = (
        counts.unpivot("examples", list(features), "feature", "level")
        .groupBy("feature", "level")
        .sum("examples")
    )
    top_levels = (
        level_counts.orderBy(desc("sum(examples)"), "feature", "level")
        .limit(max_named_levels)
        .select("feature", "level")
    )
    rare_levels = level_counts.join(
        broadcast(top_levels), ["feature", "level"], "left_anti"
    )
    return sorted(
        map(
            tuple,
            top_levels.union(rare_levels.select("feature", _hashed_level(col("level"))))
            .distinct()
            .collect(),
        )
    )
