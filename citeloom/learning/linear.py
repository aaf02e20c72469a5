"""Scoring with fitted linear models."""

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.ml.feature import ElementwiseProduct
from pyspark.ml.linalg import DenseVector
from pyspark.ml.regression import LinearRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def with_margin(
    df: DataFrame, model: LinearRegressionModel | LogisticRegressionModel
) -> DataFrame:
    """Add a `margin` column: the model's intercept plus the dot product of its coefficients and `features`.

    Only the coefficients are sent to executors. The model's own `transform` would also capture its training
    summary and therefore the session, which Spark 4.1 cannot serialize once it has observed metrics.
    """
    weights = DenseVector(model.coefficients.toArray())
    weighted_df = ElementwiseProduct(
        scalingVec=weights, inputCol="features", outputCol="weighted"
    ).transform(df)
    margin = F.aggregate(
        F.unwrap_udt("weighted")["values"],
        F.lit(model.intercept),
        lambda acc, x: acc + x,
    )
    return weighted_df.withColumn("margin", margin).drop("weighted")
