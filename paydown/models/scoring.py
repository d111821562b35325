"""Logistic regression models represented as lists of terms and scored with native Spark expressions.

Stored and fitted models share one representation, so downstream code works with either.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paydown.execution import collect_at_most, create_local_dataframe
from paydown.functions.constants import constant_array, lookup_index
from paydown.functions.numeric import logistic
from paydown.schemas import (
    CATEGORICAL_FEATURES,
    NUMERIC_FEATURES,
    get_existing_columns,
    require_columns,
)

INTERCEPT = "intercept"
MAX_TERMS = 1_000_000

_TERMS_SCHEMA = (
    "feature string, feature_mean double, feature_std double, coefficient double"
)


class Term(NamedTuple):
    """A model term that adds ``coefficient * (value - feature_mean) / feature_std`` to the logit.

    The value is 1 for the intercept, the column value for a numeric feature, and a 0/1 indicator
    for a categorical level such as ``state_CA``. Terms matching none of these are ignored.
    """

    feature: str
    feature_mean: float
    feature_std: float
    coefficient: float

    @property
    def slope(self) -> float:
        """The change in logit per unit of the feature. A standard deviation of 0 is treated as 1."""
        return self.coefficient / (self.feature_std or 1.0)


@dataclass(frozen=True)
class LogisticModel:
    """A logistic regression model of the probability that a loan prepays next month."""

    terms: tuple[Term, ...]

    def score(self, df: DataFrame) -> DataFrame:
        """Add the ``logit`` and predicted probability ``smm_pred`` columns."""
        return score_by_model_index(df, [self], F.lit(0))

    def restricted_to(self, features: Collection[str]) -> LogisticModel:
        """Return a copy of the model with only the intercept and the given features."""
        return LogisticModel(
            tuple(t for t in self.terms if t.feature in {INTERCEPT, *features})
        )

    def shifted(self, logit_offset: float) -> LogisticModel:
        """Return a copy of the model with `logit_offset` added to the intercept."""
        intercept = sum(
            t.slope * (1 - t.feature_mean) for t in self.terms if t.feature == INTERCEPT
        )
        feature_terms = (term for term in self.terms if term.feature != INTERCEPT)
        return LogisticModel(
            (Term(INTERCEPT, 0.0, 1.0, intercept + logit_offset), *feature_terms)
        )

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Return the terms as a DataFrame in the stored model format."""
        return create_local_dataframe(spark, self.terms, _TERMS_SCHEMA)


def load_models(model_terms: DataFrame) -> dict[str, LogisticModel]:
    """Load all models from a terms table, keyed by model name."""
    terms_by_model = defaultdict(list)
    terms_df = model_terms.select("model_name", *Term._fields)
    for name, *term_values in sorted(
        collect_at_most(terms_df, MAX_TERMS, "model terms")
    ):
        terms_by_model[name].append(Term(*term_values))
    return {name: LogisticModel(tuple(terms)) for name, terms in terms_by_model.items()}


def load_model(model_terms: DataFrame, name: str) -> LogisticModel:
    """Load the named model from a terms table."""
    models = load_models(model_terms.filter(F.col("model_name") == name))
    if not models:
        raise ValueError(f"There is no stored model named {name!r}")
    return models[name]


def score_with_each_model(
    df: DataFrame, models: Mapping[str, LogisticModel]
) -> DataFrame:
    """Score every row once per model in a single pass, labelling each output row with ``model_name``."""
    exploded_names = F.posexplode(constant_array(models, "string")).alias(
        "model_no", "model_name"
    )
    return score_by_model_index(
        df.select("*", exploded_names), list(models.values()), F.col("model_no")
    )


def score_by_model_index(
    df: DataFrame, models: Sequence[LogisticModel], model_index: Column
) -> DataFrame:
    """Score each row with the model at the zero-based `model_index`.

    The weights are stored in a constant array, so the query plan does not grow with the model count.
    """
    means = {
        term.feature: term.feature_mean for model in models for term in model.terms
    }
    numeric_means = {name: means[name] for name in NUMERIC_FEATURES if name in means}
    require_columns(df, numeric_means, "The table to score")
    levels_by_column = {
        column: [
            name.removeprefix(f"{column}_")
            for name in means
            if name.startswith(f"{column}_")
        ]
        for column in get_existing_columns(df, CATEGORICAL_FEATURES)
    }
    fields = [f"{name}: double" for name in ("constant", *numeric_means)]
    fields += [f"{column}: array<double>" for column in levels_by_column]
    weights = constant_array(
        (_extract_weights(model, numeric_means, levels_by_column) for model in models),
        f"struct<{', '.join(fields)}>",
    )
    numeric_terms = (
        f"weights.{name} * ({name} - double('{mean}'))"
        for name, mean in numeric_means.items()
    )
    categorical_terms = (
        F.zeroifnull(F.get(f"weights.{column}", lookup_index(levels, F.col(column))))
        for column, levels in levels_by_column.items()
    )
    return (
        df.withColumn("weights", F.get(weights, model_index))
        .withColumn(
            "logit",
            sum(
                categorical_terms,
                F.expr(" + ".join(["weights.constant", *numeric_terms])),
            ),
        )
        .withColumn("smm_pred", logistic(F.col("logit")))
        .drop("weights")
    )


def rank_coefficients(terms: DataFrame) -> DataFrame:
    """Add a one-based ``importance_rank`` by descending absolute coefficient (null for the intercept)."""
    is_intercept = F.col("feature") == INTERCEPT
    rank = F.row_number().over(
        Window.partitionBy(is_intercept).orderBy(*importance_order())
    )
    return terms.withColumn("importance_rank", F.when(~is_intercept, rank))


def top_coefficients(terms: DataFrame, k: int = 25) -> DataFrame:
    """Return one model's top `k` features by absolute coefficient, including the signed values."""
    require_columns(terms, ["feature", "coefficient"], "The coefficient table")
    top_terms = (
        terms.filter(F.col("feature") != INTERCEPT)
        .orderBy(*importance_order())
        .limit(k)
    )
    return rank_coefficients(top_terms).select(
        "importance_rank",
        "feature",
        "coefficient",
        F.abs("coefficient").alias("abs_coefficient"),
    )


def importance_order() -> list[Column]:
    """Return sort keys for descending absolute coefficient, breaking ties by feature name."""
    return [F.abs("coefficient").desc(), F.col("feature")]


def _extract_weights(
    model: LogisticModel,
    numeric_means: Mapping[str, float],
    levels_by_column: Mapping[str, Sequence[str]],
) -> dict:
    """Return a model's baseline logit, numeric slopes and categorical level weights.

    The baseline logit is evaluated at `numeric_means` with all categorical indicators set to 0.
    """
    slopes = {term.feature: term.slope for term in model.terms}
    baseline_logit = 0.0
    for term in model.terms:
        column, separator, _ = term.feature.partition("_")
        if separator and column in CATEGORICAL_FEATURES:
            value = 0.0
        elif term.feature == INTERCEPT:
            value = 1.0
        elif term.feature in numeric_means:
            value = numeric_means[term.feature]
        else:
            continue
        baseline_logit += term.slope * (value - term.feature_mean)
    level_weights = {
        column: [slopes.get(f"{column}_{level}", 0.0) for level in levels]
        for column, levels in levels_by_column.items()
    }
    return {
        "constant": baseline_logit,
        **{name: slopes.get(name, 0.0) for name in numeric_means},
        **level_weights,
    }
