"""Log-linear regression for skewed, non-negative targets such as durations and customer counts.

The log of the target is modelled as a sum of effects. Ridge regression fits a coefficient for every
feature, however rare: scope, regional, time of day and the words in the caller's note. Asset groups
have too high a cardinality for one coefficient vector, so their effects are joined from a lookup
table of regularised mean residuals.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.feature import CountVectorizer, SQLTransformer
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_repeat,
    col,
    concat,
    concat_ws,
    count,
    expm1,
    flatten,
    floor,
    greatest,
    lit,
    log1p,
    log2,
    lower,
    percentile,
    pmod,
    regexp_extract_all,
    stddev_pop,
    transform,
    upper,
    when,
    zeroifnull,
)

from faultwatch.functions.instants import DAY, HOUR, period_index
from faultwatch.primitives.joins import lookup_join
from faultwatch.session import checkpoint, materialize

# Feature hashing bounds the model size without dropping features. Categorical features use a
# separate bucket range, so they never collide with words.
CATEGORICAL_BUCKETS = 1 << 20
WORD_BUCKETS = 1 << 18
# Up to this many features, the normal equations solve the regression in one pass. Above it, their
# quadratic cost is too high, and L-BFGS reaches the same solution in several passes.
MAX_DIRECT_SOLVER_FEATURES = 1000
# Pseudo-counts: each effect is shrunk toward 0 as if this many zero-effect rows had been observed.
TERM_PRIOR_ROWS = 5.0
GROUP_PRIOR_ROWS = 8.0
# Categorical features are scaled by this weight, which divides their L2 penalty by its square.
# Otherwise, incidental words in a rare scope's few notes would absorb much of the scope's effect.
CATEGORICAL_WEIGHT = 2


def opening_feature_indices(use_impact: bool) -> Column:
    """Return the hashed indices of the features known when a cleaned occurrence opens."""
    categoricals = {
        "scope": col("scope"),
        "regional": col("regional"),
        "hour": pmod(period_index("opened_at", HOUR), lit(24)),
        "weekday": pmod(period_index("opened_at", DAY), lit(7)),
        # The date feature absorbs storm delays, so they are not attributed to the weekday.
        "date": period_index("opened_at", DAY),
    }
    if use_impact:
        categoricals["impact"] = floor(log2("impact"))
    tokens = (
        concat_ws("", lit(f"{name}="), value) for name, value in categoricals.items()
    )
    # When the scope is null, the note acts as a proxy for it. Its words are repeated in upper
    # case so that they get separate coefficients.
    text = concat_ws(" ", lower("note"), when(col("scope").isNull(), upper("note")))
    words = regexp_extract_all(text, lit(r"\p{L}+"), 0)
    categorical_indices = (
        WORD_BUCKETS + pmod(F.hash(token), lit(CATEGORICAL_BUCKETS)) for token in tokens
    )
    word_indices = transform(words, lambda word: pmod(F.hash(word), lit(WORD_BUCKETS)))
    weighted_categoricals = flatten(
        array_repeat(array(*categorical_indices), CATEGORICAL_WEIGHT)
    )
    return concat(weighted_categoricals, array_distinct(word_indices)).cast(
        "array<string>"
    )


@dataclass(frozen=True)
class LogLinearModel:
    """A model that predicts ``ln(1 + target)``. Create instances with `fit`."""

    terms: Column
    term_effects: PipelineModel
    group_effects: DataFrame
    error_spread: float
    """The standard deviation of the errors, on the log scale."""
    error_median: float
    error_p90: float

    @classmethod
    def fit(
        cls, occurrences: DataFrame, target: Column, terms: Column
    ) -> LogLinearModel:
        """Fit the model on cleaned occurrences with a non-null ``target``."""
        label = log1p(target).alias("label")
        training_df = checkpoint(
            occurrences.where(target.isNotNull()).select(
                "asset_group", terms.alias("terms"), label
            )
        )
        # Index only the hash buckets in use to keep the feature vectors short.
        vectorizer = CountVectorizer(
            inputCol="terms",
            outputCol="features",
            vocabSize=CATEGORICAL_BUCKETS + WORD_BUCKETS,
        ).fit(training_df)
        features_df = vectorizer.transform(training_df).drop("terms")
        regression = _fit_regression(features_df)
        residual = (col("label") - col("term_score")).alias("residual")
        residuals = checkpoint(
            regression.transform(features_df).select("asset_group", residual)
        )
        group_stats = materialize(
            residuals.groupBy("asset_group").agg(
                F.sum("residual").alias("total"), count("*").alias("rows")
            )
        )
        residual_sum = col("total")
        smoothed_count = col("rows") + GROUP_PRIOR_ROWS
        # Use leave-one-out group effects; including the row itself would underestimate the error.
        error = col("residual") - (residual_sum - col("residual")) / (
            smoothed_count - 1
        )
        # Rounding to 0.001 leaves few distinct values, so exact percentiles are cheap. Unlike
        # approximate percentiles, they do not depend on the partitioning.
        rounded_error = floor(error * 1000 + 0.5) / 1000
        stddev, quantiles = (
            lookup_join(residuals, group_stats, ["asset_group"])
            .agg(stddev_pop(error), percentile(rounded_error, [0.5, 0.9]))
            .first()
        )
        group_effects = group_stats.select(
            "asset_group", (residual_sum / smoothed_count).alias("group_effect")
        )
        term_effects = PipelineModel([vectorizer, regression])
        return cls(
            terms,
            term_effects,
            group_effects,
            stddev or 0.0,
            *(quantiles or (0.0, 0.0)),
        )

    def score(self, occurrences: DataFrame) -> DataFrame:
        """Add ``log_estimate``, the predicted median. Unseen features and groups contribute 0."""
        scored_df = self.term_effects.transform(
            occurrences.withColumn("terms", self.terms)
        )
        estimate = col("term_score") + zeroifnull("group_effect") + self.error_median
        joined_df = lookup_join(scored_df, self.group_effects, ["asset_group"], "left")
        return joined_df.select(*occurrences.columns, estimate.alias("log_estimate"))


def inverse_log1p(value: Column) -> Column:
    """Invert ``ln(1 + x)``, clipping negative results to 0."""
    return greatest(expm1(value), lit(0.0))


def _fit_regression(features_df: DataFrame) -> Transformer:
    """Fit a pipeline stage that adds ``term_score``, which is 0 if the training set is empty."""
    num_rows = features_df.count()
    if not num_rows:
        return SQLTransformer(statement="SELECT *, 0D AS term_score FROM __THIS__")
    num_features = features_df.schema["features"].metadata["ml_attr"]["num_attrs"]
    return LinearRegression(
        predictionCol="term_score",
        regParam=TERM_PRIOR_ROWS / num_rows,
        standardization=False,
        solver="normal" if num_features <= MAX_DIRECT_SOLVER_FEATURES else "l-bfgs",
    ).fit(features_df)
