"""Generalised linear models, fitted with MLlib and applied as column expressions."""

from collections.abc import Sequence

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, floor, lit

from tillstock.functions.measures import as_double

# Minimal L2 penalty that keeps the fit defined under collinearity or perfect separation.
RIDGE = 1e-4
# The weight of each pseudo-observation supporting the baseline; a real example has weight 1.
PRIOR_WEIGHT = 0.5

# Two labels per family whose mean equals the prediction at a linear predictor of 0.
_NEUTRAL_OUTCOMES = {"gaussian": [-1.0, 1.0], "binomial": [0.0, 1.0]}


def fit_glm(
    train_df: DataFrame,
    label: str,
    features: Sequence[Column],
    family: str,
    baseline: Column,
) -> Column:
    """Fit a ``gaussian`` or ``binomial`` GLM offset by ``baseline`` and return its linear predictor.

    A prior shrinks every coefficient toward 0, so the model equals the baseline without training
    data and departs from it as evidence grows. Each iteration aggregates the examples into one
    small matrix, and a few iterations are enough to converge.
    """
    feature_cols = [as_double(feature) for feature in features]
    observations = train_df.select(
        array(*feature_cols), as_double(label), as_double(baseline), lit(1.0)
    )
    augmented_df = (
        observations.union(
            _build_pseudo_observations(train_df.sparkSession, len(feature_cols), family)
        )
        .toDF("features", "label", "baseline", "weight")
        .withColumn("features", array_to_vector("features"))
        .persist()
    )
    try:
        model = GeneralizedLinearRegression(
            family=family,
            regParam=RIDGE,
            tol=1e-4,
            offsetCol="baseline",
            weightCol="weight",
        ).fit(augmented_df)
    finally:
        augmented_df.unpersist()
    terms = (
        feature * float(coef) for feature, coef in zip(feature_cols, model.coefficients)
    )
    return sum(terms, baseline + model.intercept)


def _build_pseudo_observations(
    spark: SparkSession, num_features: int, family: str
) -> DataFrame:
    """Build rows with both neutral labels at the origin and at each feature's unit vector."""
    axis = floor(col("id") / 2)
    label_index = (col("id") % 2).cast("int")
    feature_vector = array(*(as_double(axis == i) for i in range(num_features)))
    label = lit(_NEUTRAL_OUTCOMES[family])[label_index]
    row_ids = spark.range(2 * (num_features + 1), numPartitions=1)
    return row_ids.select(feature_vector, label, lit(0.0), lit(PRIOR_WEIGHT))
