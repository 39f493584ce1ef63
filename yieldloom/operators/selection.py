"""Select a subset of sensors from the hundreds in a raw export.

Sensors are anonymous, so selection is statistical: a sensor is eligible if it has few missing readings and
is not constant. The eligible sensors with the highest variance are selected.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from yieldloom.config import DEFAULTS, Settings
from yieldloom.functions.readings import SLOT, unpivot_readings, slot_name
from yieldloom.functions.stats import round_for_ranking, sample_variance
from yieldloom.schema import get_raw_sensor_columns, make_sensor_names
from yieldloom.session import create_small_dataframe

# Text for the `selection_rule` and `note` columns of the sensor dimension.
SELECTION_RULE_TEMPLATE = "lowest missing % (<{percent:g}%) among {candidates} raw sensors, then highest variance"
ANONYMITY_NOTE = (
    "sensor identities are anonymous: the export gives no names, units or limits"
)


class SelectedSensor(NamedTuple):
    """A selected sensor's assigned ID, source column in the export and sample variance."""

    sensor_id: str
    source_column: str | None
    variance: float | None


@dataclass(frozen=True)
class Selection:
    """The selected sensors in rank order, and a description of the selection rule."""

    sensors: tuple[SelectedSensor, ...]
    rule: str

    @classmethod
    def made_earlier(cls, sensor_ids: Sequence[str]) -> "Selection":
        """Rebuild a previous load's selection from its sensor IDs when the raw export is unavailable."""
        sensors = tuple(
            SelectedSensor(sensor_id, None, None) for sensor_id in sensor_ids
        )
        return cls(sensors, "selected by an earlier load for completeness and variance")

    @property
    def sensor_ids(self) -> list[str]:
        """The assigned sensor IDs, starting at `sensor_01`."""
        return [sensor.sensor_id for sensor in self.sensors]

    @property
    def source_columns(self) -> list[str]:
        """The column names in the export, in the same order as `sensor_ids`."""
        return [sensor.source_column for sensor in self.sensors]

    def dimension(self, spark: SparkSession) -> DataFrame:
        """Build the sensor dimension table, listing each selected sensor with the selection rule."""
        return create_small_dataframe(
            spark,
            [(*sensor, self.rule, ANONYMITY_NOTE) for sensor in self.sensors],
            "sensor_id string, source_column string, variance double, selection_rule string, note string",
        ).coalesce(1)


def profile_sensors(
    raw_df: DataFrame,
    group_cols: Sequence[str] = (),
    settings: Settings = DEFAULTS,
    columnar: bool = True,
) -> DataFrame:
    """Compute `runs`, the `reading_moments` aggregates and eligibility per group and raw sensor (`column_name`).

    The input is scanned once, and each task shuffles one row per group and sensor. `raw_df` may be a streaming
    DataFrame. See `unpivot_readings` for `columnar`.
    """
    sensor_cols = get_raw_sensor_columns(raw_df)
    readings_df = unpivot_readings(raw_df, sensor_cols, group_cols, columnar)
    moments_df = readings_df.groupBy(*group_cols, SLOT).agg(
        F.count("*").alias("runs"), *reading_moments()
    )
    return with_eligibility(
        moments_df.withColumn("column_name", slot_name(sensor_cols)).drop(SLOT),
        settings,
    )


def reading_moments() -> list[Column]:
    """Return aggregates for long-format readings: `known_count`, `lowest`, `highest`, `mean` and `variance`."""
    reading = F.col("reading")
    return [
        F.count(reading).alias("known_count"),
        F.min(reading).alias("lowest"),
        F.max(reading).alias("highest"),
        F.avg(reading).alias("mean"),
        sample_variance(reading).alias("variance"),
    ]


def merge_profiles(profiles_df: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Merge the profiles of disjoint groups of runs into an overall profile without rescanning the runs."""
    sensor_window = Window.partitionBy("column_name")
    count, mean = F.col("known_count"), F.col("mean")
    with_mean_df = profiles_df.withColumn(
        "centre",
        F.try_divide(
            F.sum(count * mean).over(sensor_window), F.sum(count).over(sensor_window)
        ),
    )
    sum_of_squares = F.sum(
        F.zeroifnull("variance") * (count - 1) + count * (mean - F.col("centre")) ** 2
    )
    variance = F.when(
        F.max("highest") > F.min("lowest"), sum_of_squares / (F.sum(count) - 1)
    ).when(F.sum(count) > 1, 0.0)
    merged_df = with_mean_df.groupBy("column_name").agg(
        F.sum("runs").alias("runs"),
        F.sum(count).alias("known_count"),
        variance.alias("variance"),
    )
    return with_eligibility(merged_df, settings)


def with_eligibility(moments_df: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Add `missing_count`, `missing_fraction` and `eligible`, derived from `runs` and the `reading_moments` columns."""
    missing_count = F.col("runs") - F.col("known_count")
    missing_fraction = F.try_divide(missing_count, F.col("runs"))
    is_eligible = F.coalesce(
        (missing_fraction < settings.max_missing)
        & (F.nanvl("variance", F.lit(0.0)) > 0),
        F.lit(False),
    )
    return moments_df.withColumns(
        {
            "missing_count": missing_count,
            "missing_fraction": missing_fraction,
            "eligible": is_eligible,
        }
    )


def selection_sort_key() -> Column:
    """Return the sort key for profiled sensors: variance descending, then column name ascending."""
    return F.struct(
        (-round_for_ranking(F.col("variance"))).alias("descending"),
        "column_name",
        "variance",
    )


def with_sensor_ids(
    profile_df: DataFrame, group_cols: Sequence[str] = (), settings: Settings = DEFAULTS
) -> DataFrame:
    """Add a rank-based `sensor_id` to each profiled sensor, or null if the sensor is not selected."""
    # Window partitions are small: one row per column of the export.
    rank = F.row_number().over(
        Window.partitionBy(*group_cols).orderBy(
            F.desc("eligible"), selection_sort_key()
        )
    )
    is_selected = F.col("eligible") & (
        settings.n_sensors is None or rank <= settings.n_sensors
    )
    return profile_df.withColumn(
        "sensor_id", F.when(is_selected, F.format_string("sensor_%02d", rank))
    )


def select_sensors(profile_df: DataFrame, settings: Settings = DEFAULTS) -> Selection:
    """Collect the selected sensors from an ungrouped profile. The driver needs them to plan the extract."""
    # The collected list stays small even when headers vary between files: the number of nearly complete
    # columns can only slightly exceed the average number of readings per run.
    eligible_agg = F.sort_array(
        F.collect_list(F.when(F.col("eligible"), selection_sort_key()))
    )
    candidate_count, eligible_sensors = profile_df.agg(
        F.count("*"), eligible_agg
    ).first()
    top_sensors = eligible_sensors[: settings.n_sensors]
    id_sensor_pairs = zip(make_sensor_names(len(top_sensors)), top_sensors, strict=True)
    selected = tuple(
        SelectedSensor(sensor_id, sensor.column_name, sensor.variance)
        for sensor_id, sensor in id_sensor_pairs
    )
    return Selection(
        selected,
        SELECTION_RULE_TEMPLATE.format(
            percent=settings.max_missing * 100, candidates=candidate_count
        ),
    )
