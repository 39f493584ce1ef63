"""Column names and naming conventions shared across the package."""

import re

from pyspark.sql import DataFrame
from pyspark.sql.types import NumericType

# Sort key for production order. The run id breaks ties between equal timestamps.
RUN_ORDER = ("run_time", "run_id")

# Sort key for arrival order in the feed.
ARRIVAL_ORDER = ("arrived_at", "run_id")

# Run metadata columns in a raw export, as opposed to sensor readings.
RUN_COLUMNS = ("run_id", "run_time", "pass_fail")

# The selected sensor with the highest variance, used by the standard reports.
LEADING_SENSOR = "sensor_01"

_SENSOR_NAME_PATTERN = re.compile(r"sensor_\d+")


def make_sensor_names(count: int) -> list[str]:
    """Return column names for the top `count` selected sensors, in rank order."""
    return [f"sensor_{rank:02d}" for rank in range(1, count + 1)]


def get_sensor_columns(runs: DataFrame) -> list[str]:
    """Return the selected sensor columns, excluding derived features."""
    return [name for name in runs.columns if _SENSOR_NAME_PATTERN.fullmatch(name)]


def get_raw_sensor_columns(raw_df: DataFrame) -> list[str]:
    """Return the sorted numeric column names of a raw export, excluding the id, time and outcome."""
    numeric_columns = (
        field.name for field in raw_df.schema if isinstance(field.dataType, NumericType)
    )
    return sorted(name for name in numeric_columns if name not in RUN_COLUMNS)


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier, since raw names may contain dots, slashes or spaces."""
    return "`" + name.replace("`", "``") + "`"
