"""Machine learning queries: failure prediction, regime clustering and multivariate sensor analysis."""

from pyspark.sql import DataFrame, SparkSession

from yieldloom.models import importance, linear_structure, regimes, training
from yieldloom.models.normal_operation import NormalOperation
from yieldloom.sources.scratch import new_scratch_path
from yieldloom.sources.tables import read_table


def failure_logistic_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict failure probabilities for the last three months of runs with a class-weighted logistic regression."""
    runs_df = read_table(spark, data_dir, "stored_runs")
    scores_df = training.train_and_evaluate(
        runs_df, "logistic", new_scratch_path(spark, "logistic")
    )
    return scores_df.withColumnRenamed("score", "failure_probability")


def failure_random_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict failure scores for the last three months of runs with a class-weighted random forest."""
    runs_df = read_table(spark, data_dir, "stored_runs")
    scores_df = training.train_and_evaluate(
        runs_df, "forest", new_scratch_path(spark, "forest")
    )
    return scores_df.withColumnRenamed("score", "failure_score")


def failure_model_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the logistic model on each of the last six months, retraining monthly."""
    return training.backtest(read_table(spark, data_dir, "stored_runs"))


def failure_model_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare weighted and undersampled logistic and forest models by time-ordered validation, and save the best."""
    return training.select_model(
        read_table(spark, data_dir, "stored_runs"),
        new_scratch_path(spark, "model-selection"),
    )


def failure_sensor_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all raw sensors by random forest feature importance, for root cause analysis."""
    return importance.compute_sensor_importance(
        read_table(spark, data_dir, "wide_runs")
    )


def stepwise_sensor_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select twelve sensors stepwise to best explain the outcome, as an alternative to variance-based selection."""
    return linear_structure.select_sensors_stepwise(
        read_table(spark, data_dir, "wide_runs")
    )


def sensor_principal_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the top ten principal components of the eligible raw sensors."""
    return linear_structure.compute_principal_components(
        read_table(spark, data_dir, "wide_runs")
    )


def operating_regimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the stored runs into four operating regimes, since anonymous sensors have no documented states."""
    return regimes.find_regimes(
        read_table(spark, data_dir, "stored_runs"), new_scratch_path(spark, "regimes")
    )


def multivariate_outlier_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a multivariate outlier score for each incoming run, using historical passed runs as the baseline."""
    model = NormalOperation.fit(read_table(spark, data_dir, "stored_runs"))
    model.save(spark, new_scratch_path(spark, "normal-operation"))
    return model.score(read_table(spark, data_dir, "tool_runs"))
