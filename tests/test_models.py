"""Tests for the ML jobs, using closed-form or brute-force reference solutions and held-out runs."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tests.support import data_dir, read_pandas, rows, to_pandas, usable_readings
from yieldloom.models import logistic, regimes
from yieldloom.models.evaluation import compute_classification_metrics
from yieldloom.models.features import UNDERSAMPLING, NotConvergedError, TrainingSet
from yieldloom.models.importance import compute_sensor_importance
from yieldloom.models.linear_structure import select_sensors_stepwise
from yieldloom.models.normal_operation import NormalOperation
from yieldloom.models.regimes import find_regimes
from yieldloom.models.training import MODEL_FAMILIES, select_model, train_and_evaluate
from yieldloom.plans import learning, streams
from yieldloom.schema import make_sensor_names
from yieldloom.session import create_small_dataframe
from yieldloom.sources.tables import read_table, write_table

SENSORS = make_sensor_names(12)


def feature_stddevs(features: pd.DataFrame) -> pd.Series:
    """Return the standard deviation of each column, or NaN for constant columns."""
    return features.std().where(features.nunique() > 1)


def newton_probabilities(
    train_runs: pd.DataFrame, test_runs: pd.DataFrame, features: list[str]
) -> np.ndarray:
    """Predict failure probabilities by minimising the class-balanced, L2-regularised log loss with Newton's method."""
    mean = train_runs[features].mean()
    scale = feature_stddevs(train_runs[features])
    x, x_test = (
        ((runs[features] - mean) / scale).fillna(0).assign(one=1).to_numpy()
        for runs in (train_runs, test_runs)
    )
    failed = 1 - train_runs.passed.to_numpy()
    weight = np.where(failed, 0.5 / failed.sum(), 0.5 / (1 - failed).sum())
    ridge = np.diag([0.01] * len(features) + [0])
    beta = np.zeros(x.shape[1])
    for _ in range(25):
        p = 1 / (1 + np.exp(-x @ beta))
        beta -= np.linalg.solve(
            x.T * (weight * p * (1 - p)) @ x + ridge,
            x.T @ (weight * (p - failed)) + ridge @ beta,
        )
    return 1 / (1 + np.exp(-x_test @ beta))


def pairwise_auc(scores, passed) -> float:
    scores = np.asarray(scores)
    passed = np.asarray(passed)
    return (np.sign(scores[passed == 0, None] - scores[passed == 1]).mean() + 1) / 2


def with_read_counter(df: DataFrame, column: str):
    """Return a DataFrame with the same rows and an accumulator that counts evaluations of `column`."""
    read_counter = df.sparkSession.sparkContext.accumulator(0)

    def count_read(value):
        read_counter.add(1)
        return value

    return (
        df.withColumn(column, F.udf(count_read, df.schema[column].dataType)(column)),
        read_counter,
    )


def read_history(dataset_dir: str) -> pd.DataFrame:
    runs = read_pandas(dataset_dir, "stored_runs").sort_values(["run_time", "run_id"])
    return runs.assign(month=runs.run_time.dt.strftime("%Y-%m"))


def test_logistic_model_matches_newton_solution(spark, plant_dir):
    runs = read_history(plant_dir)
    readings = runs[SENSORS[:4]]
    rolling_means = (
        pd.concat([readings.shift(lag) for lag in range(10)]).groupby(level=0).mean()
    )
    runs = runs.join(rolling_means.add_suffix("_mean")).join(
        (readings - readings.shift()).fillna(0).add_suffix("_change")
    )
    held_out = runs.month >= runs.month.unique()[-3]
    expected = newton_probabilities(
        runs[~held_out], runs[held_out], list(runs.filter(like="sensor_"))
    )
    result = to_pandas(learning.failure_logistic_model(spark, plant_dir)).set_index(
        "run_id"
    )
    assert len(result) == held_out.sum()
    np.testing.assert_allclose(
        result.failure_probability[runs.run_id[held_out]], expected, atol=1e-6
    )


def test_stream_scoring_uses_model_trained_on_full_history(spark, plant_dir):
    feed = read_pandas(plant_dir, "tool_runs").sort_values("run_id")
    result = to_pandas(streams.stream_failure_scoring(spark, plant_dir)).sort_values(
        "run_id"
    )
    assert list(result.missing_readings) == list(feed[SENSORS].isna().sum(axis=1))
    expected = newton_probabilities(read_history(plant_dir), feed, SENSORS)
    np.testing.assert_allclose(result.failure_probability, expected, atol=1e-6)


def test_backtest_trains_only_on_earlier_months(spark, plant_dir):
    runs = read_history(plant_dir)
    result = sorted(learning.failure_model_backtest(spark, plant_dir).collect())
    assert [row.month for row in result] == list(runs.month.unique()[-6:])
    for row in result:
        train_runs = runs[runs.month < row.month]
        test_runs = runs[runs.month == row.month]
        metrics = (None, None)
        if train_runs.passed.nunique() == test_runs.passed.nunique() == 2:
            p = newton_probabilities(train_runs, test_runs, SENSORS)
            loss = (
                -(
                    np.log(p[test_runs.passed == 0]).mean()
                    + np.log(1 - p[test_runs.passed == 1]).mean()
                )
                / 2
            )
            metrics = (pairwise_auc(p, test_runs.passed), loss)
        assert row[1:] == pytest.approx(
            (len(train_runs), len(test_runs), (test_runs.passed == 0).sum(), *metrics),
            abs=1e-5,
        )


def test_forest_outperforms_best_single_sensor_on_held_out_runs(spark, tmp_path):
    dataset_dir = data_dir("sf0.1")
    scores = to_pandas(
        train_and_evaluate(
            read_table(spark, dataset_dir, "stored_runs"), "forest", str(tmp_path)
        )
    )
    runs = read_history(dataset_dir).merge(scores[["run_id", "score"]])
    assert runs.month.nunique() == 3 and runs.score.between(0, 1).all()
    auc = pairwise_auc(runs.score, runs.passed)
    assert auc > 0.5 + max(
        abs(pairwise_auc(runs[sensor], runs.passed) - 0.5) for sensor in SENSORS
    )
    assert spark.read.parquet(f"{tmp_path}/metrics").first().auc == pytest.approx(auc)


def test_forest_scores_are_independent_of_partitioning_and_held_out_labels(
    spark, tmp_path
):
    runs_df = read_table(spark, data_dir("sf0.01"), "stored_runs")
    scores_df = train_and_evaluate(runs_df, "forest", f"{tmp_path}/first")
    flipped_df = runs_df.join(scores_df.select("run_id", "score"), "run_id", "left")
    flipped_df = flipped_df.withColumn(
        "passed", F.expr("nvl2(score, 1 - passed, passed)")
    ).drop("score")
    rescored_df = train_and_evaluate(
        write_table(flipped_df.repartition(16), f"{tmp_path}/runs"),
        "forest",
        f"{tmp_path}/second",
    )
    assert rows(rescored_df, "run_id", "score") == rows(scores_df, "run_id", "score")


def test_fit_raises_when_not_converged(spark, odd_dir, tmp_path, monkeypatch):
    monkeypatch.setattr(logistic, "MAX_ITERATIONS", 2)
    monkeypatch.setattr(regimes, "MAX_STEPS", 1)
    runs_df = read_table(spark, odd_dir, "stored_runs")
    with pytest.raises(NotConvergedError):
        logistic.LogisticModel.fit(TrainingSet.of(runs_df, SENSORS))
    with pytest.raises(NotConvergedError):
        find_regimes(runs_df, str(tmp_path), starts=1)


@pytest.mark.parametrize("family", MODEL_FAMILIES)
def test_scores_are_null_when_training_set_has_no_failures(
    spark, odd_dir, tmp_path, family
):
    runs_df = read_table(spark, odd_dir, "stored_runs")
    runs_df = runs_df.withColumn(
        "passed", F.expr("if(run_time < TIMESTAMP_NTZ '2024-03-01', 1, passed)")
    )
    assert rows(
        train_and_evaluate(runs_df, family, str(tmp_path)).select("score").distinct()
    ) == [(None,)]


def test_model_selection_saves_candidate_with_highest_mean_auc(spark, tmp_path):
    runs_df = read_table(spark, data_dir("sf0.01"), "stored_runs")
    comparison = select_model(runs_df, str(tmp_path), months=2).collect()
    (selected,) = [row for row in comparison if row.selected]
    assert len(comparison) == 4 and all(row.folds == 2 for row in comparison)
    assert selected.mean_auc == max(row.mean_auc for row in comparison) > 0.7
    assert (
        len(
            MODEL_FAMILIES[selected.model]
            .load(spark, f"{tmp_path}/{selected.model}")
            .scaling.features
        )
        == 20
    )


def test_all_model_families_share_one_shuffle_of_training_data(spark):
    runs_df = spark.range(400).selectExpr(
        "id AS run_id", "int(id % 10 > 0) AS passed", "sin(id) + id % 10 AS sensor_01"
    )
    runs_df, read_counter = with_read_counter(runs_df, "run_id")
    training_set = TrainingSet.of(runs_df, ["sensor_01"])
    for family in MODEL_FAMILIES.values():
        family.fit(training_set)
    assert read_counter.value == 400


def test_undersampling_keeps_all_failures_and_balances_classes(spark):
    training_set = TrainingSet.of(
        read_table(spark, data_dir("sf0.01"), "stored_runs"), SENSORS
    )
    counts = dict(
        training_set.examples(UNDERSAMPLING).groupBy("label").count().collect()
    )
    assert counts[1.0] == training_set.failures
    assert counts[0.0] == pytest.approx(training_set.failures, rel=0.2)


def test_auc_counts_tied_scores_as_half(spark):
    scores = [(0, 0.9), (0, 0.4), (1, 0.4), (1, 0.1), (1, 0.6), (0, None)]
    scores_df = create_small_dataframe(spark, scores, "passed int, score double")
    assert tuple(compute_classification_metrics(scores_df).first()) == pytest.approx(
        (4.5 / 6, 0.5, 0.5)
    )


def make_noise_export(spark, is_failure) -> DataFrame:
    """Build 15 independent sensors of decreasing variance (one with missing values) plus a constant, labelled by `is_failure`."""
    raw = pd.DataFrame(
        np.random.default_rng(0).normal(size=(1500, 15)) * np.arange(15, 0, -1)
    ).add_prefix("s")
    raw = raw.assign(
        pass_fail=np.where(is_failure(raw), 1, -1),
        flat=3.0,
        s3=raw.s3.mask(raw.index % 3 == 0),
    )
    return spark.createDataFrame(
        raw.assign(run_time=pd.date_range("2024-01-01", periods=len(raw), freq="min"))
    )


def test_importance_detects_low_variance_sensor_with_u_shaped_effect(spark):
    ranking_df = compute_sensor_importance(
        make_noise_export(spark, lambda raw: raw.s14.abs() > 1.7)
    )
    result = {row.column_name: row for row in ranking_df.collect()}
    assert (result["s14"].importance_rank, result["s14"].sensor_id) == (1, None)
    assert result["s14"].importance > 0.5 and result["flat"].importance == 0
    assert sum(row.importance for row in result.values()) == pytest.approx(1)
    assert result["s14"].held_out_auc > 0.95


def test_importance_is_independent_of_held_out_share_and_partitioning(spark, tmp_path):
    raw_df = make_noise_export(spark, lambda raw: raw.s5 + raw.s9 > 12)
    single_file_df, multi_file_df = (
        write_table(raw_df.repartition(n_files), f"{tmp_path}/{n_files}")
        for n_files in (1, 16)
    )
    ranking = rows(
        compute_sensor_importance(single_file_df), "column_name", "importance"
    )
    assert (
        rows(
            compute_sensor_importance(multi_file_df, held_out_share=0.6),
            "column_name",
            "importance",
        )
        == ranking
    )


def test_importance_shuffles_runs_once_per_forest(spark):
    raw_df, read_counter = with_read_counter(
        make_noise_export(spark, lambda raw: raw.s5 > 12), "run_time"
    )
    assert compute_sensor_importance(raw_df).first().column_name == "s5"
    # run_time is read by each forest's shuffle, and by the hold-out filter for counting, fitting and scoring.
    assert read_counter.value <= 5 * raw_df.count()


def test_importance_reports_chance_level_auc_when_no_sensor_is_predictive(spark):
    noise_df = make_noise_export(spark, lambda raw: raw.index % 4 == 0)
    assert compute_sensor_importance(
        noise_df.union(noise_df)
    ).first().held_out_auc == pytest.approx(0.5, abs=0.12)


def test_principal_components_are_eigenvectors_of_correlation_matrix(spark, plant_dir):
    readings = usable_readings(plant_dir)
    corr_matrix = np.corrcoef(readings.fillna(readings.mean()), rowvar=False)
    eigenvalues = np.linalg.eigvalsh(corr_matrix)[::-1][:10]
    result = to_pandas(learning.sensor_principal_components(spark, plant_dir))
    eigenvectors = result.pivot(
        index="column_name", columns="component", values="loading"
    ).to_numpy()
    np.testing.assert_allclose(
        result.groupby("component").eigenvalue.first(), eigenvalues, atol=1e-7
    )
    np.testing.assert_allclose(
        result.explained_share, result.eigenvalue / len(corr_matrix)
    )
    np.testing.assert_allclose(
        corr_matrix @ eigenvectors, eigenvectors * eigenvalues, atol=1e-7
    )
    np.testing.assert_allclose(
        eigenvectors.T @ eigenvectors, np.eye(len(eigenvalues)), atol=1e-9
    )


def test_stepwise_selection_matches_refitting_every_candidate(spark, plant_dir):
    readings = usable_readings(plant_dir)
    x = ((readings - readings.mean()) / readings.std()).fillna(0).assign(one=1)
    y = (read_pandas(plant_dir, "wide_runs").pass_fail == -1).to_numpy(float)

    def compute_r_squared(columns: list[str]) -> float:
        design_matrix = x[["one", *columns]].to_numpy()
        return (
            1
            - (
                y - design_matrix @ np.linalg.lstsq(design_matrix, y, rcond=1e-9)[0]
            ).var()
            / y.var()
        )

    selected, r2_history = [], [0.0]
    while len(selected) < 12:
        r2_by_candidate = {
            name: compute_r_squared([*selected, name]) for name in readings
        }
        best_r2 = max(r2_by_candidate.values())
        if best_r2 - r2_history[-1] <= 1e-9:
            break
        selected.append(
            min(name for name, r2 in r2_by_candidate.items() if r2 >= best_r2 - 1e-10)
        )
        r2_history.append(r2_by_candidate[selected[-1]])
    result = sorted(learning.stepwise_sensor_selection(spark, plant_dir).collect())
    assert [row.column_name for row in result] == selected
    assert [row.r_squared for row in result] == pytest.approx(r2_history[1:])


def test_stepwise_selection_is_empty_when_all_runs_pass(spark, odd_dir):
    assert (
        select_sensors_stepwise(
            read_table(spark, odd_dir, "wide_runs").withColumn("pass_fail", F.lit(-1))
        ).count()
        == 0
    )


def test_regimes_are_near_optimal_k_means_clusters(spark, plant_dir):
    runs = read_history(plant_dir).merge(
        to_pandas(learning.operating_regimes(spark, plant_dir))
    )
    points = (
        (runs[SENSORS] - runs[SENSORS].mean()) / feature_stddevs(runs[SENSORS])
    ).fillna(0)

    def compute_squared_distances(labels) -> np.ndarray:
        return np.square(
            points.to_numpy()[:, None] - points.groupby(labels).mean().to_numpy()
        ).sum(axis=2)

    sizes = runs.regime.value_counts().sort_index()
    assert list(sizes.index) == [1, 2, 3, 4] and sizes.is_monotonic_decreasing
    np.testing.assert_allclose(
        runs.squared_distance,
        compute_squared_distances(runs.regime)[runs.index, runs.regime - 1],
        atol=1e-6,
    )
    assert (
        compute_squared_distances(runs.regime).argmin(axis=1) == runs.regime - 1
    ).mean() >= 0.99
    for seed in range(10):
        labels = np.random.default_rng(seed).integers(0, 4, len(runs))
        for _ in range(20):
            labels = compute_squared_distances(labels).argmin(axis=1)
        assert (
            runs.squared_distance.sum()
            <= 1.03 * compute_squared_distances(labels).min(axis=1).sum()
        )


def test_regime_count_is_capped_at_number_of_distinct_points(spark, tmp_path):
    runs = [
        (run_id, reading, int(reading < 5))
        for run_id, reading in enumerate([0.1] * 5 + [7.3] * 2)
    ]
    runs_df = create_small_dataframe(
        spark, runs, "run_id long, sensor_01 double, passed int"
    )
    assert rows(
        find_regimes(runs_df, f"{tmp_path}/summary").groupBy("regime").count()
    ) == [(1, 5), (2, 2)]
    summary_df = spark.read.parquet(f"{tmp_path}/summary")
    assert rows(summary_df, "regime", "runs", "failure_rate_pct") == [
        (1, 5, 0.0),
        (2, 2, 100.0),
    ]


def test_outlier_scores_are_squared_mahalanobis_distances(spark):
    dataset_dir = data_dir("sf0.01")
    baseline = read_history(dataset_dir).query("passed == 1")[SENSORS]
    deviations = (
        (
            read_pandas(dataset_dir, "tool_runs").sort_values("run_id")[SENSORS]
            - baseline.mean()
        )
        .fillna(0)
        .to_numpy()
    )
    expected = (deviations @ np.linalg.inv(baseline.cov()) * deviations).sum(axis=1)
    result = to_pandas(
        learning.multivariate_outlier_scores(spark, dataset_dir)
    ).sort_values("run_id")
    np.testing.assert_allclose(result.score, expected, rtol=1e-7)
    assert list(result.flagged) == list(expected > 32.909)


@pytest.mark.parametrize("dependent", ["100.3D", "0.3D * sensor_01 - sensor_02"])
def test_saved_model_with_singular_covariance_returns_null_scores(
    spark, tmp_path, dependent
):
    runs_df = read_table(spark, data_dir("sf0.001"), "stored_runs").withColumn(
        "sensor_03", F.expr(dependent)
    )
    NormalOperation.fit(runs_df).save(spark, f"{tmp_path}/model")
    scores_df = NormalOperation.load(spark, f"{tmp_path}/model").score(runs_df)
    assert rows(scores_df.select("score", "flagged").distinct()) == [(None, False)]
