"""Random forest challenger: learns interactions that the logistic model needs as explicit terms."""

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paydown.execution import broadcast_if_small, small_scans
from paydown.functions.aggregates import count_positive, count_rows
from paydown.functions.numeric import clip
from paydown.models.periods import Period, class_weight
from paydown.operators.sampling import DEFAULT_SEED
from paydown.schemas import CATEGORICAL_FEATURES, NUMERIC_FEATURES, get_existing_columns

# Prepayment pseudo-count that smooths each category level's rate toward the overall rate.
PRIOR_PREPAYMENTS = 50


def train_and_score_challenger(
    panel: DataFrame, n_trees: int = 24, max_depth: int = 5, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Fit on a materialized panel's training months and return its test rows with a ``score``."""
    train, test = Period.of(panel).split()
    train.require_both_labels()
    categories = get_existing_columns(panel, CATEGORICAL_FEATURES)
    feature_cols = [*NUMERIC_FEATURES, *(f"{column}_rate" for column in categories)]
    features_df = VectorAssembler(
        inputCols=feature_cols, outputCol="features"
    ).transform(_target_encode(panel, categories, train))
    # On a 0/1 label, regression trees split like Gini trees and predict the probability directly.
    forest = RandomForestRegressor(
        labelCol="y_next",
        weightCol="weight",
        numTrees=n_trees,
        maxDepth=max_depth,
        minWeightFractionPerNode=0.01,
        featureSubsetStrategy="sqrt",
        # A 50% subsample per tree has the same variance as a bootstrap sample and is cheaper.
        bootstrap=False,
        subsamplingRate=0.5,
        seed=seed,
    )
    # MLlib caches each partition as one block (about 300 bytes per row) and rereads it per level.
    with small_scans(panel.sparkSession):
        model = forest.fit(
            features_df.filter(train.holds_row()).withColumn(
                "weight", class_weight(train)
            )
        )
    scored_df = model.transform(features_df.filter(test.holds_row()))
    return scored_df.select(
        *panel.columns, clip(F.col("prediction"), 0.0, 1.0).alias("score")
    )


def _target_encode(panel: DataFrame, categories: list[str], train: Period) -> DataFrame:
    """Encode each category level as its smoothed prepayment rate on the training rows.

    Works at any cardinality. Null and unseen levels fall back to the overall rate.
    """
    if not categories:
        return panel
    overall_rate = train.n_positive / train.n_rows
    smoothed_rate = (count_positive() + PRIOR_PREPAYMENTS) / (
        count_rows() + PRIOR_PREPAYMENTS / overall_rate
    )
    levels = panel.filter(train.holds_row()).unpivot(
        "y_next", categories, "column", "level"
    )
    rates = broadcast_if_small(
        levels.groupBy("column", "level").agg(smoothed_rate.alias("rate"))
    )
    for column in categories:
        column_rates = rates.filter(F.col("column") == column)
        column_rates = column_rates.selectExpr(
            f"level as {column}", f"rate as {column}_rate"
        )
        panel = panel.join(column_rates, column, "left").fillna(
            overall_rate, f"{column}_rate"
        )
    return panel
