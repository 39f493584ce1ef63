"""Binary classification metrics for separating failed runs from passed runs."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from yieldloom.functions.readings import all_not_null
from yieldloom.operators.ordering import with_running_totals
from yieldloom.sources.scratch import checkpoint


def compute_classification_metrics(
    scored_df: DataFrame, group_columns: Sequence[str] = (), threshold: float = 0.5
) -> DataFrame:
    """Compute `auc`, `precision` and `recall` per group from the `passed` and `score` columns.

    Failure is the positive class, predicted when the score exceeds `threshold`. ROC AUC is exact: the fraction of
    (failure, pass) pairs in which the failure scores higher, with ties counting as half. It is computed from a
    cumulative count of passes over the distinct scores, without materializing the pairs.
    """
    counts_df = (
        scored_df.filter(all_not_null("score"))
        .groupBy(*group_columns, "score")
        .agg(
            F.count_if(F.col("passed") == 1).alias("passes"),
            F.count_if(F.col("passed") == 0).alias("failures"),
        )
    )
    cumulative_df = with_running_totals(
        checkpoint(counts_df),
        ["score"],
        {"passes_through": F.col("passes")},
        group_columns,
    )
    mann_whitney_u = F.sum(
        F.col("failures") * (F.col("passes_through") - F.col("passes") / 2)
    )
    is_predicted_failure = F.col("score") > threshold
    true_positives = F.sum(F.when(is_predicted_failure, F.col("failures")).otherwise(0))
    return cumulative_df.groupBy(*group_columns).agg(
        F.try_divide(
            mann_whitney_u, F.sum("failures").cast("double") * F.sum("passes")
        ).alias("auc"),
        F.try_divide(
            true_positives,
            F.sum(F.when(is_predicted_failure, F.col("failures") + F.col("passes"))),
        ).alias("precision"),
        F.try_divide(true_positives, F.sum("failures")).alias("recall"),
    )


def balanced_log_loss(log_odds: Column) -> Column:
    """Return an aggregate for log loss with both classes weighted equally. It is null if either class is missing."""
    negative_margin = F.when(F.col("passed") == 1, log_odds).otherwise(-log_odds)
    # Numerically stable softplus, log(1 + e^x), to avoid overflow.
    loss = F.greatest(negative_margin, F.lit(0.0)) + F.log1p(
        F.exp(-F.abs(negative_margin))
    )
    return (
        F.avg(F.when(F.col("passed") == 0, loss))
        + F.avg(F.when(F.col("passed") == 1, loss))
    ) / 2
