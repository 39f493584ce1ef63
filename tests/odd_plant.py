"""Small synthetic test tables covering edge cases and data quality issues in plant data.

The data is skewed: one tool and one timestamp each account for a third of the runs. Sensor columns are all-null,
constant or duplicated, or have long gaps or leading and trailing missing values. Some timestamps fall in a
daylight-saving gap, and one month has no runs.
"""

from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from yieldloom.schema import make_sensor_names

SENSORS = make_sensor_names(12)
HOUR = np.timedelta64(3600, "s")
STUCK_CLOCK_TIME = np.datetime64("2024-03-10T02:30:00", "us")
EDGE_CASE_TIMES = [
    "2024-01-31T23:59:59.999999",
    "2024-03-09T20:30:00",
    "2024-03-10T08:30:00.000001",
    "2024-06-30T23:30:00.250000",
]

# Synthetic remarks containing characters that break naive CSV handling.
REMARKS = [
    'a "quoted", text',
    "two\nlines",
    "ends in \\",
    "cr\r\nlf",
    "lone\rreturn",
    "",
    None,
]

# Synthetic CSV files that are intentionally malformed.
CSV_FILES = {
    "only_header.csv": ["Time,0,unused,Pass/Fail"],
    "no_time.csv": ["time,0,1,Pass/Fail", "2024-01-01 00:00:00,1,2,-1"],
    "no_outcome.csv": [" 1 , Time ,0,2", "5,2024-03-10 02:30:00,6,7"],
    "broken.csv": [
        "Pass/Fail,Time,0,1,2,Note",
        "-1.0,2024-01-02 03:04:05, +1.5E+2 ,.5,3.,größe",
        "-1.0,2024-01-02 03:04:05, +1.5E+2 ,.5,3.,größe",
        "",
        "   ",
        "Pass/Fail,Time,0,1,2,Note",
        "-1,2024-02-30 00:00:00,1,2,3,",
        "-1,2024-1-2 3:04:05,1,2,3,",
        "-1,2024-01-02 03:04:06,1,2,3,a,b",
        "-1",
        "1,2024-01-02 03:04:07,NA,4",
        "x,2024-01-02 03:04:08,9,nan,Infinity,",
        ",2024-01-02 03:04:09,9,8,1d,",
    ],
}


def write_tables(output_dir: Path) -> None:
    """Write all seven tables as multi-file `<name>.parquet` directories to exercise merging of partial results."""
    builders = (
        tool_runs,
        stored_runs,
        run_updates,
        wide_runs,
        csv_lines,
        quality_findings,
        fab_tools,
    )
    for seed, build in enumerate(builders):
        table = build(np.random.default_rng(seed))
        path = output_dir / f"{build.__name__}.parquet"
        path.mkdir()
        for part_index, row_indices in enumerate(
            np.array_split(np.arange(table.num_rows), [11, 58, 141])
        ):
            pq.write_table(table.take(row_indices), path / f"part-{part_index}.parquet")


def tool_runs(rng: np.random.Generator, n: int = 420) -> pa.Table:
    times = _random_times(rng, n)
    values = _random_readings(rng, n)
    missing_mask = rng.random(values.shape) < 0.08
    missing_mask[:4, 0] = missing_mask[-4:, 0] = True
    missing_mask[n // 10 : 3 * n // 4, 1] = True
    missing_mask[: np.searchsorted(times, STUCK_CLOCK_TIME), 2] = True
    missing_mask[:, 2] |= rng.random(n) < 0.9
    missing_mask[:, 10] = True
    nan_mask = missing_mask & (rng.random(values.shape) < 0.3)
    values[nan_mask] = np.nan
    arrival_delays = (
        np.where(rng.random(n) < 0.2, rng.integers(0, 45 * 24, n), 0) * HOUR
    )
    table = pa.table(
        {
            "tool_id": _random_tool_ids(rng, n),
            "run_time": pa.array(times, mask=rng.random(n) < 0.03),
            **{
                name: pa.array(values[:, i], mask=(missing_mask & ~nan_mask)[:, i])
                for i, name in enumerate(SENSORS)
            },
            "pass_fail": _random_outcome_codes(rng, n),
            "arrived_at": times + arrival_delays,
        }
    )
    return _add_duplicates_and_ids(table, rng)


def stored_runs(rng: np.random.Generator, n: int = 380) -> pa.Table:
    values = _random_readings(rng, n)
    times = _random_times(rng, n)
    times[:30] -= np.timedelta64(230, "D")
    failure_prob = 1 / (
        1
        + np.exp(1.5 - 1.5 * (values[:, 0] - values[:, 0].mean()) / values[:, 0].std())
    )
    table = pa.table(
        {
            "tool_id": _random_tool_ids(rng, n),
            "run_time": times,
            **dict(zip(SENSORS, values.T, strict=True)),
            "passed": (rng.random(n) > failure_prob).astype("int32"),
        }
    )
    return _add_duplicates_and_ids(table, rng)


def run_updates(rng: np.random.Generator) -> pa.Table:
    versions = tool_runs(rng, 180).drop_columns(["run_id", "arrived_at"])
    n = versions.num_rows
    table = pa.table(
        {
            "update_id": np.arange(n),
            "run_id": np.where(rng.random(n) < 1 / 3, 5, rng.integers(380, 460, n)),
            **{name: versions[name] for name in versions.column_names},
            "withdrawn": rng.random(n) < 0.3,
            "issued_at": STUCK_CLOCK_TIME + rng.integers(0, 4, n) * HOUR,
        }
    )
    return table.take(rng.permutation([*range(n), *range(20)]))


def wide_runs(rng: np.random.Generator, n: int = 280) -> pa.Table:
    base = np.round(rng.normal(size=(n, 6)) * [900, 500, 70, 30, 8, 2], 2)
    with_spike = np.full(n, 100.3)
    missing_at_spike = base[:, 5].copy()
    with_spike[100], missing_at_spike[100] = 1e7, np.nan
    two_percent_missing = base[:, 0] * 100
    with_gaps = base[:, 1].copy()
    two_percent_missing[50:56] = with_gaps[[120, 121, n - 2, n - 1]] = np.nan
    sensors = [
        base[:, 0],
        with_gaps,
        base[:, 2],
        base[:, 2] + base[:, 3] * 0.6,
        base[:, 2] + base[:, 3] * 1.3,
        base[:, 4] + 2.7e7,
        with_spike,
        missing_at_spike,
        two_percent_missing,
        np.full(n, 100.3),
        pa.nulls(n, pa.float64()),
        pa.array(base[:, 3], mask=np.arange(n) != 70),
    ]
    table = pa.table(
        {
            "run_time": _random_times(rng, n),
            **{f"s{index:03d}": readings for index, readings in enumerate(sensors)},
            "recipe": rng.integers(0, 10**6, n).astype(str),
            "remark": pa.array(rng.choice(REMARKS, n)),
            "pass_fail": _random_outcome_codes(rng, n),
        }
    )
    return _add_duplicates_and_ids(table, rng)


def csv_lines(rng: np.random.Generator) -> pa.Table:
    times = _random_times(rng, 200).astype("datetime64[s]").astype(str)
    readings = np.round(rng.normal(size=(200, 3)) * [3, 40, 500], 2)
    large_file_lines = [
        f"{time.replace('T', ' ')},{a},{b},{c},-1"
        for time, (a, b, c) in zip(times, readings, strict=True)
    ]
    files = CSV_FILES | {"large.csv": ["Time,0,1,2,Pass/Fail", *large_file_lines]}
    lines = [(name, text) for name, texts in files.items() for text in texts]
    records = [
        {"line_id": 3 * i, "file_name": name, "line_text": text}
        for i, (name, text) in enumerate(lines)
    ]
    return pa.Table.from_pylist(records).take(rng.permutation(len(records)))


def quality_findings(rng: np.random.Generator, n: int = 240) -> pa.Table:
    check_names = [
        "null_sensor_01",
        "outlier_sensor_02",
        "freshness_gaps",
        "NULL_x",
        " null",
        "dérive",
        "😀",
        "ｚ",
        "",
        None,
    ]
    load_ids = rng.integers(0, 150, n)
    table = pa.table(
        {
            "load_id": load_ids,
            "tool_id": _random_tool_ids(rng, n),
            "loaded_at": STUCK_CLOCK_TIME + load_ids % 40 * HOUR,
            "check_name": pa.array(rng.choice(check_names, n)),
            "severity": pa.array(
                rng.choice(["warning", "warning", "Warning", "error", None], n)
            ),
            "finding_count": pa.array(rng.integers(1, 5, n), mask=rng.random(n) < 0.1),
            "action_text": pa.array(rng.choice(["kept", "long " * 3000, None], n)),
        }
    )
    return table.take(rng.permutation([*range(n), *[0] * (n // 2)]))


def fab_tools(_: np.random.Generator) -> pa.Table:
    sites = ["North", "north", None, "South"]
    return pa.table(
        {"tool_id": [1, 2, 3, 9], "tool_name": ["a", "a", "b", None], "site": sites}
    )


def _random_times(rng: np.random.Generator, n: int) -> np.ndarray:
    """Generate sorted timestamps for January to June 2024, skipping April and the days around `STUCK_CLOCK_TIME`."""
    days = rng.choice([*range(67), *range(71, 91), *range(121, 181)], n)
    times = (
        np.datetime64("2024-01-01", "us") + (days * 24 + rng.integers(0, 24, n)) * HOUR
    )
    times[: n // 3] = STUCK_CLOCK_TIME
    times[-len(EDGE_CASE_TIMES) :] = EDGE_CASE_TIMES
    return np.sort(times)


def _random_readings(rng: np.random.Generator, n: int) -> np.ndarray:
    values = np.round(rng.standard_t(3, (n, 12)) * np.arange(12, 0, -1) * 16) / 4
    values[:, 8] += 98_000
    values[:, 9] = 100.3
    values[:, 11] *= rng.random(n) < 0.1
    return values


def _random_tool_ids(rng: np.random.Generator, n: int) -> pa.Array:
    tool_ids = rng.choice([1, 1, 2, 3, 4], n)
    tool_ids[n // 2] = 77
    return pa.array(tool_ids, mask=rng.random(n) < 0.04)


def _random_outcome_codes(rng: np.random.Generator, n: int) -> pa.Array:
    return pa.array(rng.choice([-1] * 7 + [1, 1, 0, None], n), pa.int32())


def _add_duplicates_and_ids(table: pa.Table, rng: np.random.Generator) -> pa.Table:
    """Duplicate the first 20 rows, shuffle, and add a sequential `run_id` starting at -10."""
    shuffled = table.take(rng.permutation([*range(table.num_rows), *range(20)]))
    return shuffled.add_column(0, "run_id", pa.array(np.arange(shuffled.num_rows) - 10))
