"""Build SQL that compares time periods in the fact table, with partition pruning on month."""

from collections.abc import Mapping, Sequence
from datetime import datetime, timedelta
from typing import NamedTuple

from yieldloom.sources.store import FACT_TABLE


class Period(NamedTuple):
    """A range of run times from `start` (inclusive) to `end` (exclusive)."""

    start: datetime
    end: datetime

    @property
    def condition(self) -> str:
        """The period as a SQL predicate on the fact table. The `month` filter enables partition pruning."""
        inclusive_end = self.end - timedelta(microseconds=1)
        return (
            f"(month BETWEEN '{self.start:%Y-%m}' AND '{inclusive_end:%Y-%m}'"
            f" AND run_time >= TIMESTAMP_NTZ '{self.start}' AND run_time < TIMESTAMP_NTZ '{self.end}')"
        )


def comparison_sql(periods: Mapping[str, Period], sensors: Sequence[str]) -> str:
    """Build a query for each named period's run count, failure count and mean reading, by tool and sensor.

    Only tools with runs in at least one of the periods are included.
    """
    aggregates_sql = ", ".join(
        f"""count_if({period.condition}) AS {name}_runs,
            count_if({period.condition} AND passed = 0) AS {name}_failures,
            avg(reading) FILTER (WHERE {period.condition}) AS {name}_mean"""
        for name, period in periods.items()
    )
    return f"""
        SELECT tool_id, sensor_id, {aggregates_sql}
        FROM (SELECT * FROM {FACT_TABLE} WHERE {" OR ".join(period.condition for period in periods.values())})
        UNPIVOT INCLUDE NULLS (reading FOR sensor_id IN ({", ".join(sensors)}))
        GROUP BY tool_id, sensor_id"""
