"""MLlib random forests and gradient-boosted trees for binary classification."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Estimator, Model
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from tidemill.models.logistic import with_decision
from tidemill.workspace import get_or_create_app_dir

# Declaring both classes saves MLlib a pass and yields both probabilities even if the training data has only one class.
BINARY_LABEL_METADATA = {"ml_attr": {"type": "nominal", "num_vals": 2}}


@dataclass(frozen=True)
class TreeModel:
    """A fitted MLlib classifier and its input feature array column."""

    model: Model
    features: Column

    @property
    def importances(self) -> list[float]:
        """Normalised impurity decrease for each feature, averaged over the trees."""
        return self.model.featureImportances.toArray().tolist()

    def score(self, df: DataFrame) -> DataFrame:
        """Add ``probability`` (of class 1) and ``prediction`` columns."""
        model = (
            self.model.setFeaturesCol("_vector")
            .setProbabilityCol("_chances")
            .setPredictionCol("_class")
        )
        scored_df = model.transform(
            df.withColumn("_vector", array_to_vector(self.features))
        )
        return with_decision(
            scored_df.select(
                *df.columns, vector_to_array(col("_chances"))[1].alias("probability")
            )
        )


def fit_trees(
    estimator: Estimator, train_df: DataFrame, features: Column, label: str
) -> TreeModel:
    """Fit an MLlib tree classifier. ``train_df`` must be non-empty, with deterministic partitioning and row order."""
    # Boosting truncates its growing lineage by checkpointing, but only if a checkpoint directory is set.
    get_or_create_app_dir(train_df.sparkSession)
    labels = col(label).cast("double").alias("label", metadata=BINARY_LABEL_METADATA)
    return TreeModel(
        estimator.fit(
            train_df.select(array_to_vector(features).alias("features"), labels)
        ),
        features,
    )
