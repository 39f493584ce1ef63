"""Train, evaluate and select failure models. Every model is evaluated on runs later than its training data."""

import logging
from datetime import date
from functools import partial, reduce
from itertools import product
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yieldloom.config import DEFAULTS, Settings
from yieldloom.functions.readings import all_not_null
from yieldloom.models.evaluation import (
    balanced_log_loss,
    compute_classification_metrics,
)
from yieldloom.models.features import (
    UNDERSAMPLING,
    WEIGHTING,
    TrainingSet,
    get_active_months,
    is_before,
    build_feature_table,
    hold_out_last_months,
)
from yieldloom.models.forest import ForestModel
from yieldloom.models.logistic import LogisticModel
from yieldloom.schema import get_sensor_columns
from yieldloom.session import run_concurrently, create_small_dataframe
from yieldloom.sources.tables import write_table

log = logging.getLogger(__name__)

MODEL_FAMILIES = {"logistic": LogisticModel, "forest": ForestModel}

_BACKTEST_SCHEMA = "month string, train_runs long, test_runs long, test_failures long, auc double, balanced_loss double"
_SELECTION_SCHEMA = (
    "model string, balancing string, folds int, mean_auc double, worst_auc double, "
    "mean_precision double, mean_recall double, selected boolean"
)


class _ValidationResult(NamedTuple):
    """A candidate's validation metrics, aggregated over the folds with a non-null AUC."""

    folds: int = 0
    mean_auc: float | None = None
    worst_auc: float | None = None
    mean_precision: float | None = None
    mean_recall: float | None = None


def train_and_evaluate(
    runs: DataFrame, family: str, output_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Train one of `MODEL_FAMILIES` with the last three months held out, then score them with the saved model.

    Writes `model`, `scores` and `metrics` under a new `output_dir`, and returns `run_id`, `passed` and `score`.
    """
    spark = runs.sparkSession
    features_df, features = build_feature_table(runs, settings)
    train_df, test_df = hold_out_last_months(features_df)
    MODEL_FAMILIES[family].fit(TrainingSet.of(train_df, features)).save(
        spark, f"{output_dir}/model"
    )

    model = MODEL_FAMILIES[family].load(spark, f"{output_dir}/model")
    scores_df = write_table(
        model.score(test_df, "run_id", "passed"), f"{output_dir}/scores"
    )
    metrics = write_table(
        compute_classification_metrics(scores_df), f"{output_dir}/metrics"
    ).first()
    log.info("Held-out %s model: AUC %s, precision %s, recall %s", family, *metrics)
    return scores_df


def backtest(runs: DataFrame, months: int = 6) -> DataFrame:
    """Evaluate the logistic model on each of the last `months` months, training each time on all earlier runs."""
    spark = runs.sparkSession
    folds = _build_monthly_folds(runs, months)
    if not folds:
        return create_small_dataframe(spark, [], _BACKTEST_SCHEMA)

    def score_month(month: str) -> DataFrame:
        train_df, test_df = folds[month]
        training_set = TrainingSet.of(train_df, get_sensor_columns(runs))
        return test_df.select(
            F.lit(month).alias("month"),
            F.lit(training_set.passes + training_set.failures)
            .cast("long")
            .alias("train_runs"),
            "passed",
            LogisticModel.fit(training_set).log_odds.alias("score"),
        )

    scores_df = reduce(
        DataFrame.unionByName,
        run_concurrently(spark, [partial(score_month, month) for month in folds]),
    )
    losses_df = scores_df.groupBy("month", "train_runs").agg(
        F.count("*").alias("test_runs"),
        F.count_if(F.col("passed") == 0).alias("test_failures"),
        balanced_log_loss(F.col("score")).alias("balanced_loss"),
    )
    metrics_df = losses_df.join(
        compute_classification_metrics(scores_df, ["month"]), "month", "left"
    )
    return metrics_df.select(
        "month", "train_runs", "test_runs", "test_failures", "auc", "balanced_loss"
    )


def select_model(
    runs: DataFrame, output_dir: str, months: int = 3, settings: Settings = DEFAULTS
) -> DataFrame:
    """Cross-validate every model family with class weighting and with undersampling, and save the best model.

    Each candidate is evaluated on each of the last `months` months after training on all earlier runs. The one with
    the highest mean AUC is marked `selected`, retrained on all runs and saved to `<output_dir>/<family>`. The
    comparison, one row per candidate, is written to `<output_dir>/comparison` and returned.
    """
    spark = runs.sparkSession
    features_df, features = build_feature_table(runs, settings)
    folds = _build_monthly_folds(features_df, months)
    training_sets = run_concurrently(
        spark,
        [partial(TrainingSet.of, train_df, features) for train_df, _ in folds.values()],
    )
    training_set_by_month = dict(zip(folds, training_sets, strict=True))
    balancing_strategies = (WEIGHTING, UNDERSAMPLING)
    candidates = list(product(MODEL_FAMILIES, balancing_strategies))
    # Prepare each fold's examples before the concurrent fits start, so that all model families reuse the shuffle.
    trainable_folds = [fold for fold in training_sets if fold.has_both_outcomes]
    run_concurrently(
        spark,
        [
            partial(fold.examples, balancing)
            for fold, balancing in product(trainable_folds, balancing_strategies)
        ],
    )

    def score_fold(family: str, balancing: str, month: str) -> DataFrame:
        scores_df = (
            MODEL_FAMILIES[family]
            .fit(training_set_by_month[month], balancing)
            .score(folds[month][1], "passed")
        )
        return scores_df.withColumns(
            {
                "model": F.lit(family),
                "balancing": F.lit(balancing),
                "month": F.lit(month),
            }
        )

    trials = [
        partial(score_fold, *candidate, month)
        for candidate in candidates
        for month in folds
    ]
    results = (
        _average_over_folds(
            reduce(DataFrame.unionByName, run_concurrently(spark, trials))
        )
        if trials
        else {}
    )
    best = max(
        sorted(results), key=lambda candidate: results[candidate].mean_auc, default=None
    )
    if best:
        family, balancing = best
        MODEL_FAMILIES[family].fit(
            TrainingSet.of(features_df, features), balancing
        ).save(spark, f"{output_dir}/{family}")
        log.info(
            "Selected the %s model with %s: mean AUC %.3f",
            family,
            balancing,
            results[best].mean_auc,
        )
    rows = [
        (*candidate, *results.get(candidate, _ValidationResult()), candidate == best)
        for candidate in candidates
    ]
    return write_table(
        create_small_dataframe(spark, rows, _SELECTION_SCHEMA).coalesce(1),
        f"{output_dir}/comparison",
    )


def _build_monthly_folds(
    runs: DataFrame, months: int
) -> dict[str, tuple[DataFrame, DataFrame]]:
    """Build an expanding-window (train, test) fold for each of the last `months` months with runs, keyed by yyyy-MM."""
    month_starts = get_active_months(runs)[-months:]
    return {
        start.isoformat()[:7]: (
            runs.filter(is_before(start)),
            runs.filter(~is_before(start) & is_before(end)),
        )
        for start, end in zip(month_starts, [*month_starts[1:], date.max])
    }


def _average_over_folds(
    scores_df: DataFrame,
) -> dict[tuple[str, str], _ValidationResult]:
    """Aggregate per-fold metrics into a validation result for each (model, balancing) pair."""
    fold_metrics_df = compute_classification_metrics(
        scores_df, ["model", "balancing", "month"]
    ).filter(all_not_null("auc"))
    summary_df = fold_metrics_df.groupBy("model", "balancing").agg(
        F.count("*"), F.avg("auc"), F.min("auc"), F.avg("precision"), F.avg("recall")
    )
    return {
        (family, balancing): _ValidationResult(*metrics)
        for family, balancing, *metrics in summary_df.collect()
    }
