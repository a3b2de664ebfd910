"""Feature engineering and scoring helpers shared by the forecasting models."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegressionModel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import array, avg, coalesce, col, lit

from borrowdesk.functions.borrow import history
from borrowdesk.functions.numeric import ColumnOrName, finite


class Predictions(NamedTuple):
    """A model's predictions, with the ``method`` that produced them and the training row count."""

    rows: DataFrame
    method: str
    training_rows: int

    def described(self, quality_df: DataFrame) -> DataFrame:
        """Prepend the ``method`` and ``training_rows`` columns to a quality report."""
        return quality_df.select(
            lit(self.method).alias("method"),
            lit(self.training_rows).alias("training_rows"),
            "*",
        )


def expanding_mean(column: ColumnOrName) -> Column:
    """Return the per-symbol mean up to and including the current row, avoiding look-ahead bias."""
    return avg(column).over(
        history().rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )


def feature_array(features: Sequence[ColumnOrName]) -> Column:
    """Build the ``features`` array column. Missing values are imputed as 0, so define each feature accordingly."""
    return array(*(coalesce(finite(feature), lit(0.0)) for feature in features)).alias(
        "features"
    )


def build_training_set(
    df: DataFrame, label: Column, weight: Column | float = 1.0
) -> DataFrame:
    features = array_to_vector(col("features")).alias("features")
    return df.select(
        features, label.cast("double").alias("label"), lit(weight).alias("weight")
    )


def linear_score(model: LinearRegressionModel | LogisticRegressionModel) -> Column:
    """Return the linear predictor over ``features`` as a column expression, so executors do not need the model."""
    terms = (
        col("features")[i] * float(weight)
        for i, weight in enumerate(model.coefficients.toArray())
    )
    return sum(terms, lit(model.intercept))
