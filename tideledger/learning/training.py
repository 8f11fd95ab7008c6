"""Shared training utilities: the holdout split and a binary classifier over categorical features."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tideledger.sources.scratch import materialize

# Round predictions so they don't depend on the floating-point summation order across tasks.
PREDICTION_PLACES = 6


def is_held_out() -> Column:
    """Flag every fifth review as held out from training for model evaluation."""
    return F.col("review_id") % 5 == 0


@dataclass(frozen=True)
class OddsModel:
    """Logistic regression on string features. ``fitted`` is None unless the training data had both classes."""

    hasher: FeatureHasher
    fitted: LogisticRegressionModel | None
    base_rate: float

    @classmethod
    def fit(
        cls,
        examples: DataFrame,
        feature_cols: Sequence[str],
        label_col: str,
        prior_weight: float,
    ) -> "OddsModel":
        """Fit the model to a boolean ``label_col``; ``prior_weight`` sets the L2 regularization strength.

        Identical examples are aggregated into weighted rows first, so optimizer iterations cost the same at any scale.
        """
        weighted_examples = examples.groupBy(
            *feature_cols, F.col(label_col).cast("double").alias("label")
        ).count()
        weighted_examples = materialize(weighted_examples, "training-patterns")
        label_counts = dict(weighted_examples.groupBy("label").sum("count").collect())
        total = sum(label_counts.values())
        hasher = FeatureHasher(
            inputCols=list(feature_cols), outputCol="features", numFeatures=1 << 14
        )
        fitted = None
        if len(label_counts) == 2:
            regression = LogisticRegression(
                weightCol="count",
                regParam=prior_weight / total,
                standardization=False,
                maxIter=30,
                tol=1e-4,
            )
            fitted = regression.fit(hasher.transform(weighted_examples))
        return cls(
            hasher, fitted, base_rate=(label_counts.get(1.0, 0) + 1) / (total + 2)
        )

    def with_probability(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add the positive-class probability as ``output_col``, or null if no model could be fitted."""
        if self.fitted is None:
            return df.withColumn(output_col, F.lit(None).cast("double"))
        probability = F.round(
            vector_to_array(F.col("probability"))[1], PREDICTION_PLACES
        )
        return self.fitted.transform(self.hasher.transform(df)).select(
            *df.columns, probability.alias(output_col)
        )
