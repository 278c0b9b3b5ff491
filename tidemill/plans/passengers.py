"""Passenger survival: profile the table, prepare five features, and tune, fit and apply a random forest.

Rows with ``survived`` 0 or 1 form the training set. All other rows are scored but never used for fitting.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, count, desc, lit, log1p, when

from tidemill.functions.arrays import has_nulls
from tidemill.models.forest import Forest, cross_validate_forests, fit_forest
from tidemill.operators.features import (
    encode,
    fit_label_encoding,
    fit_medians,
    fit_min_max_scaling,
    impute,
)
from tidemill.operators.ordering import top_rows
from tidemill.operators.profiling import (
    profile_columns,
    count_values,
    label_rate,
    count_missing_values,
)
from tidemill.operators.sampling import TEST, TRAIN, assign_folds
from tidemill.reporting import report
from tidemill.sources.csv import read_csv, write_csv
from tidemill.sources.store import TableStore, Target, open_store
from tidemill.sources.tables import SCHEMAS, read_table
from tidemill.workspace import (
    run_concurrently,
    materialize,
    new_temp_path,
    create_small_dataframe,
)

FEATURES = ("pclass", "sex", "age", "family_size", "fare")
CLASSES = (0, 1)
SEED = 0

# Default random forest hyperparameters, followed by the grid search values.
TREES, MAX_DEPTH = 300, 10
GRID_TREES = (20, 50, 200, 300, 500)
GRID_DEPTHS = (3, 5, 10, 15, 20)


def is_training() -> Column:
    """Return a boolean column that is true for passengers with a valid ``survived`` label."""
    return col("survived").isin(*CLASSES).eqNullSafe(True)


def family_size() -> Column:
    """Return the number of relatives aboard, excluding the passenger."""
    return col("sibsp").cast("bigint") + col("parch")


def prepare_features(passengers: DataFrame) -> DataFrame:
    """Derive family size, label-encode sex, median-impute age and fare, log-transform fare, and min-max scale."""
    train_df = passengers.where(is_training())
    sex_encoding, medians = run_concurrently(
        passengers.sparkSession,
        lambda: fit_label_encoding(train_df, "sex"),
        lambda: fit_medians(train_df, ["age", "fare"]),
    )
    unscaled_df = impute(
        encode(passengers, sex_encoding, row_id="passenger_id"), medians
    ).select(
        "passenger_id",
        "survived",
        is_training().alias("is_training"),
        "pclass",
        col("sex_code").alias("sex"),
        "age",
        family_size().alias("family_size"),
        log1p("fare").alias("fare"),
    )
    return fit_min_max_scaling(unscaled_df.where("is_training"), FEATURES).apply(
        unscaled_df
    )


def _training_rows(features_df: DataFrame) -> DataFrame:
    return features_df.where("is_training").dropna(subset=FEATURES)


def _fit(features_df: DataFrame, trees: int, max_depth: int) -> Forest | None:
    return fit_forest(
        _training_rows(features_df),
        "passenger_id",
        FEATURES,
        "survived",
        trees,
        max_depth,
        SEED,
    )


def _feature_importances(spark: SparkSession, forest: Forest | None) -> DataFrame:
    importances = forest.importances if forest else [0.0] * len(FEATURES)
    return create_small_dataframe(
        spark,
        zip(FEATURES, importances, strict=True),
        "feature string, importance double",
    )


def predict_survival(
    passengers: DataFrame,
    store: TableStore,
    trees: int = TREES,
    max_depth: int = MAX_DEPTH,
) -> DataFrame:
    """Score every passenger and write the predictions for unlabelled rows to ``survival_predictions``.

    Rows with a null feature after preparation, such as an unseen ``sex`` category, are flagged ``rejected`` and not
    scored. Logs missing value counts before and after preparation, and the feature importances.
    """
    return _predict(
        passengers, materialize(prepare_features(passengers)), store, trees, max_depth
    )


def _predict(
    passengers: DataFrame,
    features_df: DataFrame,
    store: TableStore,
    trees: int,
    max_depth: int,
) -> DataFrame:
    spark = passengers.sparkSession
    missing_before_df = count_missing_values(
        passengers.withColumn("is_training", is_training()),
        passengers.columns,
        "is_training",
    )
    forest, *_ = run_concurrently(
        spark,
        lambda: _fit(features_df, trees, max_depth),
        lambda: report("missing before preparation", missing_before_df),
        lambda: report(
            "missing after preparation",
            count_missing_values(features_df, FEATURES, "is_training"),
        ),
    )
    report("feature importances", _feature_importances(spark, forest))
    flagged_df = features_df.withColumn("rejected", has_nulls(array(*FEATURES)))
    scored_df = flagged_df.withColumns(
        {"probability": lit(None).cast("double"), "prediction": lit(None).cast("int")}
    )
    if forest:
        scored_df = forest.score(flagged_df.where(~col("rejected"))).unionByName(
            scored_df.where("rejected")
        )
    predictions_df = materialize(
        scored_df.select(
            "passenger_id", "is_training", "rejected", "probability", "prediction"
        )
    )
    store.replace(
        "survival_predictions",
        predictions_df.where(~col("is_training")).drop("is_training"),
    )
    return predictions_df


def tune_forest(
    passengers: DataFrame,
    sizes: Sequence[int] = GRID_TREES,
    depths: Sequence[int] = GRID_DEPTHS,
) -> DataFrame:
    """Return the mean stratified 5-fold accuracy for each tree count and depth. Ties go to the simplest model."""
    return _tune(
        materialize(_training_rows(prepare_features(passengers))), sizes, depths
    )


def _tune(
    train_df: DataFrame, sizes: Sequence[int], depths: Sequence[int]
) -> DataFrame:
    folds_df = assign_folds(train_df, "passenger_id", "survived", CLASSES)
    cv_results_df = (
        cross_validate_forests(
            folds_df, "passenger_id", FEATURES, "survived", sizes, depths, SEED
        )
        .groupBy("trees", "max_depth")
        .agg(
            count("*").alias("folds"),
            F.sum("n").alias("rows_scored"),
            F.round(avg("accuracy"), 12).alias("mean_accuracy"),
        )
    )
    ranked_df = top_rows(
        cv_results_df,
        [desc("mean_accuracy"), "max_depth", "trees"],
        len(sizes) * len(depths),
    )
    return ranked_df.withColumn("is_best", col("place") == 1).drop("place")


def select_and_predict(
    passengers: DataFrame,
    store: TableStore,
    sizes: Sequence[int] = GRID_TREES,
    depths: Sequence[int] = GRID_DEPTHS,
) -> DataFrame:
    """Run a grid search, refit the best model on all labelled rows, and score every passenger with it.

    Writes each candidate's accuracy to ``forest_candidates``, plus the table written by :func:`predict_survival`.
    With fewer than two evaluated folds, no model is selected and the result is empty.
    """
    features_df = materialize(prepare_features(passengers))
    candidates_df = store.replace(
        "forest_candidates",
        _tune(_training_rows(features_df), sizes, depths).where("folds > 1"),
    )
    best_candidate = (
        candidates_df.where("is_best")
        .select("trees", "max_depth", "mean_accuracy")
        .first()
    )
    trees, max_depth, mean_accuracy = best_candidate or (min(sizes), min(depths), 0.0)
    if not best_candidate:
        passengers = passengers.limit(0)
        features_df = features_df.limit(0)
    predictions_df = _predict(passengers, features_df, store, trees, max_depth)
    model_columns = {
        "trees": lit(trees),
        "max_depth": lit(max_depth),
        "mean_accuracy": lit(mean_accuracy),
    }
    return predictions_df.withColumns(model_columns).select(
        *predictions_df.columns[:3], *model_columns, *predictions_df.columns[3:]
    )


def run_survival_prediction(
    spark: SparkSession,
    labelled: str,
    unlabelled: str,
    target: Target,
    trees: int = TREES,
    max_depth: int = MAX_DEPTH,
) -> DataFrame:
    """Predict survival from a labelled CSV input and an unlabelled one that needs no ``survived`` column."""
    schema = SCHEMAS["passengers"]
    unused_columns = ["ticket", "cabin", "embarked"]
    labelled_df = read_csv(
        spark, labelled, schema, optional=unused_columns, keep_empty_text=True
    )
    unlabelled_df = read_csv(
        spark,
        unlabelled,
        schema,
        optional=["survived", *unused_columns],
        keep_empty_text=True,
    ).drop("survived")
    passengers = materialize(
        labelled_df.unionByName(unlabelled_df, allowMissingColumns=True)
    )
    return predict_survival(passengers, open_store(spark, target), trees, max_depth)


def _read_passengers(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "passengers")


def survival_prediction(
    spark: SparkSession,
    folder: str,
    target: Target = None,
    trees: int = TREES,
    max_depth: int = MAX_DEPTH,
) -> DataFrame:
    """Export the labelled and unlabelled passengers to CSV and run the end-to-end prediction job on them."""
    passengers = _read_passengers(spark, folder)
    export_dir = new_temp_path(spark, "passenger-exports")
    labelled = f"{export_dir}/labelled"
    unlabelled = f"{export_dir}/unlabelled"
    run_concurrently(
        spark,
        lambda: write_csv(passengers.where(is_training()), labelled),
        lambda: write_csv(
            passengers.where(~is_training()).drop("survived"), unlabelled
        ),
    )
    return run_survival_prediction(
        spark, labelled, unlabelled, target, trees, max_depth
    )


def passenger_features(spark: SparkSession, folder: str) -> DataFrame:
    """Return each passenger's five model features, min-max scaled so that the training set spans 0 to 1."""
    return prepare_features(_read_passengers(spark, folder)).drop("survived")


def forest_grid_search(
    spark: SparkSession,
    folder: str,
    sizes: Sequence[int] = GRID_TREES,
    depths: Sequence[int] = GRID_DEPTHS,
) -> DataFrame:
    """Cross-validate a grid of forests (by default 20 to 500 trees and depths 3 to 20) and flag the best."""
    return tune_forest(_read_passengers(spark, folder), sizes, depths).drop("folds")


def survival_model_selection(
    spark: SparkSession,
    folder: str,
    sizes: Sequence[int] = GRID_TREES,
    depths: Sequence[int] = GRID_DEPTHS,
    target: Target = None,
) -> DataFrame:
    """Run the end-to-end tuning job: select the best forest by cross-validation and score every passenger."""
    return select_and_predict(
        _read_passengers(spark, folder), open_store(spark, target), sizes, depths
    )


def feature_importance(
    spark: SparkSession, folder: str, trees: int = TREES, max_depth: int = MAX_DEPTH
) -> DataFrame:
    """Return each feature's importance in the survival model, as its share of the decrease in Gini impurity."""
    train_df = materialize(
        _training_rows(prepare_features(_read_passengers(spark, folder)))
    )
    return _feature_importances(spark, _fit(train_df, trees, max_depth))


def null_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Return each column's data type, non-null count and distinct count for the train and test splits."""
    split = when(is_training(), TRAIN).otherwise(TEST)
    return profile_columns(
        _read_passengers(spark, folder).withColumn("split", split), by="split"
    )


def value_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Return value counts for the four string columns, ranked by descending frequency."""
    return count_values(
        _read_passengers(spark, folder), ["sex", "embarked", "cabin", "ticket"]
    )


def survival_rate_by_family(spark: SparkSession, folder: str) -> DataFrame:
    """Return the survival rate by family size, to assess whether that feature is predictive."""
    train_df = (
        _read_passengers(spark, folder)
        .where(is_training())
        .withColumn("family_size", family_size())
    )
    return label_rate(train_df, "family_size", "survived", "survival_rate")


def label_encode(spark: SparkSession, folder: str) -> DataFrame:
    """Label-encode sex and ticket using the sorted training set values; ``unseen`` flags any other non-null value."""
    passengers = _read_passengers(spark, folder)
    train_df = passengers.where(is_training())
    for encoding in run_concurrently(
        spark,
        lambda: fit_label_encoding(train_df, "ticket"),
        lambda: fit_label_encoding(train_df, "sex"),
    ):
        passengers = encode(passengers, encoding, row_id="passenger_id")
    is_unseen_sex, is_unseen_ticket = (
        col(name).isNotNull() & col(f"{name}_code").isNull()
        for name in ("sex", "ticket")
    )
    return passengers.select(
        "passenger_id",
        "sex_code",
        "ticket_code",
        (is_unseen_sex | is_unseen_ticket).alias("unseen"),
    )
