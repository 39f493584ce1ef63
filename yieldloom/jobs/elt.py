"""ELT variant of the batch job: land the raw feed unchanged, then clean it inside the store."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yieldloom.config import DEFAULTS, Settings
from yieldloom.functions.readings import SLOT, unpivot_readings, slot_name
from yieldloom.operators.fill import FILLED_SLOTS
from yieldloom.operators.transform import (
    interpolate_and_add_features,
    recode_feed,
    split_valid_and_rejected,
)
from yieldloom.schema import get_sensor_columns
from yieldloom.sources.publication import Publication

LANDED_TABLE = "landed_runs"
CLEANED_TABLE = "cleaned_runs"
MART_TABLE = "monthly_sensor_mart"


def build_layers(
    feed_df: DataFrame, root: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Replace the landed, cleaned and monthly mart tables under `root`, building each from the previous layer.

    Returns the stored monthly mart.
    """
    with Publication(feed_df.sparkSession, root).new_edition() as snapshot:
        valid_df, _ = split_valid_and_rejected(snapshot.write(LANDED_TABLE, feed_df))
        cleaned_table = snapshot.monthly(CLEANED_TABLE)
        runs_df = recode_feed(valid_df, settings=settings)
        cleaned_table.write(
            interpolate_and_add_features(
                runs_df, settings=replace(settings, record_fills=True)
            )
        )
        return snapshot.write(
            MART_TABLE, monthly_imputation_impact(cleaned_table.read_with_month())
        )


def monthly_imputation_impact(cleaned_df: DataFrame) -> DataFrame:
    """Return the missing reading count and the mean before and after imputation, per sensor and month."""
    sensors = get_sensor_columns(cleaned_df)
    is_imputed = F.array_contains(FILLED_SLOTS, F.col(SLOT))
    stats_df = (
        unpivot_readings(cleaned_df, sensors, ["month", FILLED_SLOTS])
        .groupBy(SLOT, "month")
        .agg(
            F.count("*").alias("runs"),
            F.count_if(is_imputed).alias("missing_count"),
            F.avg(F.when(~is_imputed, F.col("reading"))).alias("known_mean"),
            F.avg("reading").alias("filled_mean"),
        )
    )
    return stats_df.withColumn(SLOT, slot_name(sensors)).withColumnRenamed(
        SLOT, "sensor_id"
    )
