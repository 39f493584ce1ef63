"""Change point detection by binary segmentation of each sensor's daily means."""

from itertools import pairwise

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yieldloom.functions.readings import aggregate_per_sensor
from yieldloom.schema import get_sensor_columns

# Treat gains within this relative tolerance as tied, so floating-point error does not determine the split order.
TIE_TOLERANCE = 1e-12


def detect_level_shifts(runs: DataFrame, max_splits: int = 5) -> DataFrame:
    """Find up to `max_splits` change points per sensor, greedily splitting between days to minimise squared error.

    The gain of a split depends only on the counts and means on either side. Spark aggregates the runs to one row
    per sensor and day, then segments each sensor's daily series independently with `applyInPandas`.
    """

    def find_change_points(daily_pdf: pd.DataFrame) -> pd.DataFrame:
        daily_pdf = daily_pdf.sort_values("day", ignore_index=True)
        counts = daily_pdf["readings"].to_numpy(float)
        daily_means = daily_pdf["level"].to_numpy()

        def score_splits(start: int, stop: int) -> pd.DataFrame:
            cum_counts = np.cumsum(counts[start:stop])
            cum_sums = np.cumsum(
                counts[start:stop] * (daily_means[start:stop] - daily_means[start])
            )
            n_left = cum_counts[:-1]
            n_right = cum_counts[-1] - cum_counts[:-1]
            left_offset = cum_sums[:-1] / n_left
            right_offset = (cum_sums[-1] - cum_sums[:-1]) / n_right
            gain = n_left * n_right / cum_counts[-1] * (left_offset - right_offset) ** 2
            means = {
                "mean_before": daily_means[start] + left_offset,
                "mean_after": daily_means[start] + right_offset,
            }
            return pd.DataFrame({"gain": gain, **means}, index=range(start + 1, stop))

        bounds, change_points = [0, len(daily_pdf)], []
        for step in range(1, max_splits + 1):
            candidates = pd.concat(
                score_splits(start, stop) for start, stop in pairwise(bounds)
            )
            if not candidates["gain"].max() > 0:
                break
            split = (
                candidates["gain"] >= candidates["gain"].max() * (1 - TIE_TOLERANCE)
            ).idxmax()
            change_points.append(
                (
                    daily_pdf.sensor_id[0],
                    step,
                    daily_pdf.day[split],
                    candidates.mean_before[split],
                    candidates.mean_after[split],
                )
            )
            bounds = sorted([*bounds, split])
        return pd.DataFrame(
            change_points,
            columns=["sensor_id", "step", "change_day", "mean_before", "mean_after"],
        )

    # Averaging identical readings can introduce floating-point error, which would look like a shift in a constant sensor.
    aggregations = {
        "readings": "count({})",
        "level": "if(min({}) = max({}), min({}), avg({}))",
    }
    runs_with_day = runs.withColumn("day", F.col("run_time").cast("date"))
    daily_stats = aggregate_per_sensor(
        runs_with_day, get_sensor_columns(runs), aggregations, ["day"]
    ).where(F.col("readings") > 0)
    return daily_stats.groupBy("sensor_id").applyInPandas(
        find_change_points,
        "sensor_id string, step int, change_day date, mean_before double, mean_after double",
    )
