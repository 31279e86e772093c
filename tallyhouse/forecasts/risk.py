"""Logistic regression on categorical features, shared by the churn and claim risk models."""

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.session import materialize

# Prior standard deviation of each coefficient, in log odds. The resulting L2 regularization
# shrinks rare categories toward the average and weakens as the training set grows.
PRIOR_STDDEV = 0.3

_NUM_HASH_FEATURES = 2**14
_RISK_DECIMALS = 6


def score_risk(
    training_df: DataFrame,
    scoring_df: DataFrame,
    feature_cols: Sequence[str],
    label_col: str,
) -> DataFrame:
    """Fit on ``training_df`` and add the probability of ``label_col`` to ``scoring_df`` as ``risk``.

    The label is boolean. Rows with identical features and label are first aggregated into one
    weighted row, so the optimizer doesn't iterate over the full dataset. Null and unseen feature
    values don't affect the score. If the training set is empty, every risk is 0.5.
    """
    hasher = FeatureHasher(
        inputCols=list(feature_cols),
        categoricalCols=list(feature_cols),
        outputCol="features",
        numFeatures=_NUM_HASH_FEATURES,
    )
    label = F.col(label_col).cast("double").alias("label")
    weighted_df = materialize(training_df.groupBy(*feature_cols, label).count())
    (example_count,) = weighted_df.agg(F.sum("count")).first()
    if not example_count:
        return scoring_df.withColumn("risk", F.lit(0.5))
    model = LogisticRegression(
        family="binomial",
        weightCol="count",
        regParam=1 / (PRIOR_STDDEV**2 * example_count),
        standardization=False,
        tol=1e-5,
    ).fit(hasher.transform(weighted_df))
    # Round off the last digits, which vary with floating-point summation order.
    risk = F.round(F.get(vector_to_array("probability"), 1), _RISK_DECIMALS)
    return model.transform(hasher.transform(scoring_df)).select(
        *scoring_df.columns, risk.alias("risk")
    )
