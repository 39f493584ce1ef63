"""Check that each named query matches its reference SQL statement, if it has one."""

import pytest

from tests.support import assert_same_table, run_sql
from yieldloom.cli import named_queries
from yieldloom.plans import (
    control_sql,
    loads_sql,
    outcomes_sql,
    quality_sql,
    sensors_sql,
    series_sql,
    streams_sql,
)

QUERIES = named_queries()
STATEMENTS = {
    name: getattr(module, name.upper())
    for module in (
        loads_sql,
        quality_sql,
        series_sql,
        outcomes_sql,
        sensors_sql,
        control_sql,
        streams_sql,
    )
    for name, query in QUERIES.items()
    if f"{query.__module__}_sql" == module.__name__ and hasattr(module, name.upper())
}


@pytest.mark.parametrize("name", STATEMENTS)
def test_query_matches_reference_sql(spark, plant_dir, name):
    assert_same_table(
        QUERIES[name](spark, plant_dir).toArrow(), run_sql(STATEMENTS[name], plant_dir)
    )
