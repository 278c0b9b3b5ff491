"""Classify specimens: malignancy from 30 measurements, and tissue type from four cell size features."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.ml import Estimator
from pyspark.ml.classification import GBTClassifier, RandomForestClassifier
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, get, lit, try_divide, when

from tidemill.functions.arrays import is_finite_vector, standardise
from tidemill.functions.numeric import all_finite
from tidemill.models.logistic import fit_logistic, fit_logistic_folds, with_decision
from tidemill.models.moments import compute_moments
from tidemill.models.network import Perceptron
from tidemill.models.shallow_tree import NODE_SCHEMA, ShallowTree, fit_shallow_tree
from tidemill.models.training import CONVERGED, class_probabilities, train_full_batch
from tidemill.models.trees import TreeModel, fit_trees
from tidemill.operators.metrics import (
    accuracy,
    binary_metrics,
    confusion_matrix,
    with_class_totals,
)
from tidemill.operators.partitioning import (
    repartition_deterministically,
    repartition_if_small,
)
from tidemill.operators.sampling import (
    Split,
    assign_folds,
    split_rows,
    split_stratified,
)
from tidemill.reporting import log, report
from tidemill.sources.store import TableStore, Target, open_store
from tidemill.sources.tables import read_table
from tidemill.workspace import (
    run_concurrently_by_name,
    materialize,
    create_small_dataframe,
)

NUM_MEASUREMENTS = 30
SIZE_COLUMNS = ("cell_length", "cell_width", "core_length", "core_width")
DIAGNOSES = (0, 1)
TISSUES = (0, 1, 2)
OVERLAPPING_TISSUES = (1, 2)

DIAGNOSIS_SEED = 2026
TISSUE_SEED = 42
MODEL_SEED = 0
TREE_DEPTH = 3

SCORES_SCHEMA = "specimen_id bigint, split string, malignant int, probability double, prediction int"


def tree_estimators(seed: int = MODEL_SEED) -> dict[str, Estimator]:
    """Return the three tree ensembles. Both GBTs are first-order; the second is regularised by a low learning rate."""
    return {
        "forest": RandomForestClassifier(
            numTrees=50,
            maxDepth=5,
            minInstancesPerNode=4,
            featureSubsetStrategy="10",
            seed=seed,
        ),
        "boosting": GBTClassifier(
            maxIter=200,
            maxDepth=2,
            stepSize=0.1,
            subsamplingRate=0.8,
            minInstancesPerNode=4,
            seed=seed,
        ),
        "regularised_boosting": GBTClassifier(
            maxIter=100, maxDepth=3, stepSize=0.05, seed=seed
        ),
    }


def filter_diagnosed(specimens: DataFrame) -> DataFrame:
    """Return specimens with a valid diagnosis label and a complete, finite feature vector."""
    is_valid = col("malignant").isin(*DIAGNOSES) & is_finite_vector(
        col("features"), NUM_MEASUREMENTS
    )
    return specimens.where(is_valid).select("specimen_id", "features", "malignant")


def build_size_features(specimens: DataFrame, tissues: Sequence[int]) -> DataFrame:
    """Select specimens of the given tissues with four finite sizes, and assemble the sizes into ``features``."""
    valid_df = specimens.where(col("tissue").isin(*tissues) & all_finite(SIZE_COLUMNS))
    return valid_df.select(
        "specimen_id", array(*SIZE_COLUMNS).alias("features"), "tissue"
    )


def _read_specimens(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "specimens")


def _repartition_training_rows(split: Split) -> DataFrame:
    return repartition_deterministically(split.train, split.train_size, "specimen_id")


def _fit_tree_model(split: Split, name: str) -> ShallowTree | TreeModel:
    if name == "tree":
        return fit_shallow_tree(
            _repartition_training_rows(split), col("features"), "malignant", TREE_DEPTH
        )
    return fit_trees(
        tree_estimators()[name],
        _repartition_training_rows(split),
        col("features"),
        "malignant",
    )


def _diagnosis_split(specimens: DataFrame) -> Split:
    return split_rows(filter_diagnosed(specimens), ["specimen_id"], MODEL_SEED)


def _format_scores(predictions_df: DataFrame) -> DataFrame:
    scores_df = materialize(
        predictions_df.select(
            "specimen_id", "split", "malignant", "probability", "prediction"
        )
    )
    report("accuracy", accuracy(scores_df, "malignant", by=["split"]))
    return scores_df


def score_with_trees(specimens: DataFrame, estimator: Estimator) -> DataFrame:
    """Train a tree model on 75% of the diagnosed specimens, score all of them and log its accuracy."""
    split = _diagnosis_split(specimens)
    if not split.train_size:
        return create_small_dataframe(specimens.sparkSession, [], SCORES_SCHEMA)
    return _format_scores(
        fit_trees(
            estimator, _repartition_training_rows(split), col("features"), "malignant"
        ).score(split.rows)
    )


def compare_tree_models(specimens: DataFrame, store: TableStore) -> DataFrame:
    """Compare four tree models trained concurrently on one split, and save the decision tree as ``tree_nodes``."""
    spark = specimens.sparkSession
    split = _diagnosis_split(specimens)
    if not split.train_size:
        store.replace("tree_nodes", create_small_dataframe(spark, [], NODE_SCHEMA))
        return create_small_dataframe(
            spark,
            [],
            "model string, split string, n bigint, correct bigint, accuracy double",
        )
    models = run_concurrently_by_name(
        spark, ["tree", *tree_estimators()], lambda name: _fit_tree_model(split, name)
    )
    store.replace("tree_nodes", models["tree"].node_table(spark))

    def add_prediction(df: DataFrame, name: str) -> DataFrame:
        return (
            models[name]
            .score(df)
            .drop("probability")
            .withColumnRenamed("prediction", name)
        )

    predictions_df = reduce(add_prediction, models, split.rows)
    unpivoted_df = predictions_df.unpivot(
        ["split", "malignant"], list(models), "model", "prediction"
    )
    return accuracy(unpivoted_df, "malignant", by=["model", "split"])


def cross_validate_tissue_classifier(
    specimens: DataFrame, tissues: Sequence[int], num_folds: int = 5
) -> DataFrame:
    """Cross-validate logistic regression on stratified, unshuffled folds and return the accuracy per fold."""
    df = assign_folds(
        build_size_features(specimens, tissues),
        "specimen_id",
        "tissue",
        tissues,
        num_folds,
    )
    features = col("features")
    models = fit_logistic_folds(
        repartition_if_small(df, "specimen_id"),
        features,
        "tissue",
        tissues,
        col("fold"),
        num_folds,
    )
    fold_predictions = (
        when(col("fold") == fold, model.predict(features))
        for fold, model in models.items()
    )
    fold_metrics = accuracy(
        df.withColumn("prediction", coalesce(*fold_predictions, lit(None))),
        "tissue",
        by=["fold"],
    ).collect()
    total_rows = sum(row["n"] for row in fold_metrics)
    return create_small_dataframe(
        specimens.sparkSession,
        [
            (fold, total_rows - n, n, correct, fold_accuracy)
            for fold, n, correct, fold_accuracy in sorted(fold_metrics)
        ],
        "fold int, train_rows bigint, test_rows bigint, correct bigint, accuracy double",
    )


def logistic_binary(spark: SparkSession, folder: str) -> DataFrame:
    """Predict malignancy on the test set with regularised logistic regression, and log class counts and metrics."""
    df = filter_diagnosed(_read_specimens(spark, folder))
    features = col("features")
    split = split_rows(
        df, ["specimen_id"], DIAGNOSIS_SEED, label="malignant", classes=DIAGNOSES
    )
    log.info(
        "rows per class: %s for training, %s held out",
        split.train_sizes,
        split.test_sizes,
    )
    if not split.trains_on(DIAGNOSES):
        return create_small_dataframe(spark, [], SCORES_SCHEMA).drop("split")
    model = fit_logistic(
        repartition_if_small(split.train, "specimen_id"),
        features,
        "malignant",
        c=0.5,
        standardise=True,
    )
    scored_df = split.test.select(
        "specimen_id", "malignant", model.probability(features).alias("probability")
    )
    predictions_df = materialize(with_decision(scored_df))
    report("test metrics", binary_metrics(predictions_df, "malignant"))
    return predictions_df


def logistic_class_pair(spark: SparkSession, folder: str) -> DataFrame:
    """Evaluate logistic regression on tissue 1 (the positive class) versus the overlapping tissue 2."""
    df = build_size_features(_read_specimens(spark, folder), OVERLAPPING_TISSUES)
    features = col("features")
    split = split_rows(df, ["specimen_id"], TISSUE_SEED)
    model = fit_logistic(
        repartition_if_small(split.train, "specimen_id"),
        features,
        "tissue",
        OVERLAPPING_TISSUES,
    )
    if model is None or len(model.classes) < len(OVERLAPPING_TISSUES):
        return binary_metrics(
            df.withColumn("prediction", col("tissue")), "tissue"
        ).limit(0)
    return binary_metrics(
        split.test.withColumn("prediction", model.predict(features)),
        "tissue",
        positive=1,
    )


def logistic_multiclass(spark: SparkSession, folder: str) -> DataFrame:
    """Return the test set confusion matrix of softmax regression on the three tissues, and log the accuracy."""
    split = split_rows(
        build_size_features(_read_specimens(spark, folder), TISSUES),
        ["specimen_id"],
        TISSUE_SEED,
    )
    model = fit_logistic(
        repartition_if_small(split.train, "specimen_id"),
        col("features"),
        "tissue",
        TISSUES,
    )
    if model is None:
        return create_small_dataframe(
            spark, [], "tissue int, prediction int, n bigint, class_rows bigint"
        )
    predictions_df = split.test.withColumn("prediction", model.predict(col("features")))
    confusion_df = report(
        "confusion matrix", confusion_matrix(predictions_df, "tissue", TISSUES)
    )
    num_correct = F.sum(when(col("tissue") == col("prediction"), col("n")))
    report(
        "test accuracy",
        confusion_df.agg(try_divide(num_correct, F.sum("n")).alias("accuracy")),
    )
    return with_class_totals(confusion_df, "tissue")


def logistic_cross_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Run five-fold cross-validation of the three-tissue model to check that accuracy is stable across splits."""
    return cross_validate_tissue_classifier(_read_specimens(spark, folder), TISSUES)


def class_pair_cross_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Run five-fold cross-validation of the model for the two overlapping tissues."""
    return cross_validate_tissue_classifier(
        _read_specimens(spark, folder), OVERLAPPING_TISSUES
    )


def decision_grid(
    spark: SparkSession, folder: str, steps: int = 300, padding: float = 1.0
) -> DataFrame:
    """Compute the decision surface of a logistic model trained on the first two features.

    ``margin`` is the log-odds at each point of a regular grid over the padded range of the data, so the decision
    boundary is where it is 0. ``score`` is the margin min-max scaled to [0, 1].
    """
    df = filter_diagnosed(_read_specimens(spark, folder)).withColumn(
        "features", F.slice("features", 1, 2)
    )
    model = fit_logistic(
        repartition_if_small(df, "specimen_id"),
        col("features"),
        "malignant",
        c=0.5,
        standardise=True,
    )
    if model is None or len(model.classes) < len(DIAGNOSES):
        return create_small_dataframe(
            spark, [], "i int, j int, x double, y double, margin double, score double"
        )
    axes = (get("features", 0), get("features", 1))
    bounds = df.agg(
        *(array(F.min(axis) - padding, F.max(axis) + padding) for axis in axes)
    ).first()
    x, y = (
        low + col(index) * ((high - low) / (steps - 1))
        for index, (low, high) in zip("ij", bounds, strict=True)
    )
    grid_df = (
        spark.range(steps * steps)
        .selectExpr(f"int(id DIV {steps}) AS i", f"int(id % {steps}) AS j")
        .withColumns({"x": x, "y": y})
        .withColumn("margin", model.margin(array("x", "y")))
    )
    min_margin, max_margin = grid_df.agg(F.min("margin"), F.max("margin")).first()
    return grid_df.withColumn(
        "score", try_divide(col("margin") - min_margin, lit(max_margin - min_margin))
    )


def stratified_split(
    spark: SparkSession, folder: str, seed: int = DIAGNOSIS_SEED
) -> DataFrame:
    """Hold out a random 25% of the specimens, stratified by tissue."""
    return split_stratified(
        _read_specimens(spark, folder).select("specimen_id", "tissue"),
        "specimen_id",
        "tissue",
        seed,
    )


def specimen_perceptron(
    spark: SparkSession,
    folder: str,
    max_iterations: int = 325,
    tolerance: float = CONVERGED,
) -> DataFrame:
    """Score every diagnosed specimen with a regularised MLP with 100 hidden units, and log its accuracy."""
    split = _diagnosis_split(_read_specimens(spark, folder))
    moments = compute_moments(split.train, col("features"))
    if moments is None:
        return create_small_dataframe(spark, [], SCORES_SCHEMA)
    scaled_features = standardise(col("features"), moments.mean, moments.scale)
    network = Perceptron((NUM_MEASUREMENTS, 100, 2))
    train_df = _repartition_training_rows(split).select(
        scaled_features.alias("x"), col("malignant").alias("y")
    )
    stopping_criteria = {"max_iterations": max_iterations, "tolerance": tolerance}
    parameters = train_full_batch(
        train_df, network, penalty=2.5, seed=MODEL_SEED, **stopping_criteria
    )
    probability = class_probabilities(spark, network, parameters, scaled_features)[1]
    return _format_scores(
        with_decision(split.rows.withColumn("probability", probability))
    )


def decision_tree_nodes(spark: SparkSession, folder: str) -> DataFrame:
    """Fit a depth-3 diagnosis tree and return each node's split, training row count, entropy and prediction."""
    split = _diagnosis_split(_read_specimens(spark, folder))
    if not split.train_size:
        return create_small_dataframe(spark, [], NODE_SCHEMA)
    return _fit_tree_model(split, "tree").node_table(spark)


def random_forest_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each diagnosed specimen's probability of malignancy with a 50-tree random forest."""
    return score_with_trees(_read_specimens(spark, folder), tree_estimators()["forest"])


def gradient_boosting_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each diagnosed specimen's probability of malignancy with stochastic gradient boosting (200 trees)."""
    return score_with_trees(
        _read_specimens(spark, folder), tree_estimators()["boosting"]
    )


def tree_model_comparison(
    spark: SparkSession, folder: str, target: Target = None
) -> DataFrame:
    """Return the training and test accuracy of a decision tree, a random forest and two GBTs on the same split."""
    return compare_tree_models(
        _read_specimens(spark, folder), open_store(spark, target)
    )
