"""Outlier detection and per-run data quality flags for the raw feed."""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from yieldloom.config import DEFAULTS, Settings
from yieldloom.functions.readings import (
    SLOT,
    count_true,
    unpivot_readings,
    missing_readings,
    slot_name,
    is_unknown_outcome,
)
from yieldloom.functions.times import micros_between
from yieldloom.operators.blocks import partition_into_blocks, drop_overlap_rows
from yieldloom.operators.ordering import with_running_totals
from yieldloom.operators.outliers import (
    classify_readings,
    compute_exact_fences,
    fence_limits,
    build_outlier_conditions,
)
from yieldloom.operators.quantiles import (
    BRACKET_SKETCH_K,
    join_sensor_table,
    sketch_quantile,
    sketch_readings,
)
from yieldloom.schema import RUN_ORDER, get_sensor_columns
from yieldloom.session import create_small_dataframe
from yieldloom.sources.scratch import checkpoint, stage

# Initial fraction of a sensor's readings to rank exactly in each tail and on each side of Q1 and Q3.
TRIMMING_MARGIN = 1 / 64


def outlier_readings(feed: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Return the readings outside their sensor's IQR fences, with the `side` and the `excess` beyond that fence."""
    sensors = get_sensor_columns(feed)
    fences = compute_exact_fences(feed, sensors, settings=settings)
    reading = F.col("reading")
    lower = F.col("lower_fence")
    upper = F.col("upper_fence")
    readings = classify_readings(
        feed, sensors, fences, keep=["run_id", "tool_id", "run_time"]
    )
    return readings.filter(~reading.between(lower, upper)).select(
        "run_id",
        slot_name(sensors).alias("sensor_id"),
        "tool_id",
        "run_time",
        "reading",
        F.col("state").alias("side"),
        F.greatest(lower - reading, reading - upper).alias("excess"),
    )


def flag_runs(feed: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Return the data quality flags for each run. Readings are reduced to counts before the shuffle."""
    sensors = get_sensor_columns(feed)
    is_outlier = build_outlier_conditions(
        compute_exact_fences(feed, sensors, settings=settings), sensors
    )
    run_metrics = feed.select(
        *RUN_ORDER,
        missing_readings(sensors).alias("missing_readings"),
        count_true(list(is_outlier.values())).alias("outlier_readings"),
        is_unknown_outcome(settings).alias("unknown_outcome"),
    )
    # Null timestamps sort first, so elapsed time is null for those runs and for the first timestamped run.
    blocks = partition_into_blocks(run_metrics, RUN_ORDER, lookback=1)
    elapsed = micros_between(F.lag("run_time").over(blocks.window), F.col("run_time"))
    return drop_overlap_rows(blocks.gather().withColumn("elapsed", elapsed)).select(
        "run_id",
        F.col("elapsed").eqNullSafe(0).alias("duplicate_time"),
        F.coalesce(F.col("elapsed") > settings.gap_micros, F.lit(False)).alias(
            "after_gap"
        ),
        "missing_readings",
        "outlier_readings",
        "unknown_outcome",
    )


@dataclass
class _TrimState:
    """Tracks a sensor's retained readings as the half-open rank range [`start`, `stop`) of its sorted readings."""

    known: int = 0
    start: int = 0
    stop: int = 0
    trims: int = 0
    fences: tuple[float | None, float | None] = (None, None)

    @property
    def kept(self) -> int:
        return max(0, self.stop - self.start)

    def quartile_positions(self) -> list[float]:
        return [self.start + quantile * (self.kept - 1) for quantile in (0.25, 0.75)]

    def trim_to(self, start: int, stop: int) -> bool:
        """Restrict the retained ranks to [`start`, `stop`) and return whether any readings were removed."""
        previous_count = self.kept
        self.start, self.stop = max(self.start, start), min(self.stop, stop)
        self.trims += self.kept < previous_count
        return self.kept < previous_count


def compute_iterative_fences(
    feed: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Iteratively remove outliers and recompute each sensor's fences until no outliers remain.

    The retained readings are always a contiguous range in sort order, and outliers are rare, so the quartiles barely
    shift. It is therefore enough to rank the tails and the readings near the quartiles once. Each iteration reads up
    to four of those rows per sensor, plus the tails beyond its fences. Sensors that need exact ranks outside these
    margins are re-ranked with wider ones.
    """
    sensors = get_sensor_columns(feed)
    sketches = checkpoint(sketch_readings(feed, sensors, BRACKET_SKETCH_K))
    counts = dict(sketches.select(SLOT, "known_count").collect())
    states = [
        _TrimState(known=counts.get(slot, 0), stop=counts.get(slot, 0))
        for slot in range(len(sensors))
    ]
    pending = {slot: state for slot, state in enumerate(states) if state.known}
    margin = TRIMMING_MARGIN
    while pending:
        rank_ranges = _build_rank_ranges(
            feed, sensors, sketches.filter(F.col(SLOT).isin(*pending)), margin
        )
        pending = _trim_outliers(rank_ranges, pending, settings)
        margin = 4 * margin

    return create_small_dataframe(
        feed.sparkSession,
        [
            (sensor, s.trims, s.kept, s.known - s.kept, *s.fences)
            for sensor, s in zip(sensors, states, strict=True)
        ],
        "sensor_id string, rounds int, kept long, set_aside long, lower_fence double, upper_fence double",
    )


def _build_rank_ranges(
    feed: DataFrame, sensors: Sequence[str], sketches: DataFrame, margin: float
) -> DataFrame:
    """Map value ranges [`low`, `high`] to rank ranges [`start`, `stop`) for each sensor in `sketches`.

    Within `margin` of the minimum, Q1, Q3 or the maximum, each distinct value gets its own row. The three intervals
    in between are each aggregated into a single bucket.
    """
    buckets = [
        (low + margin, high - margin)
        for low, high in ((0, 0.25), (0.25, 0.75), (0.75, 1))
    ]
    buckets = [bucket for bucket in buckets if bucket[0] < bucket[1]]
    bucket_edges = sketches.select(
        SLOT,
        F.array(*(sketch_quantile(q) for bucket in buckets for q in bucket)).alias(
            "edges"
        ),
    )
    reading, edges = F.col("reading"), F.col("edges")
    bucket_cases = (
        F.when((reading > edges[2 * i]) & (reading < edges[2 * i + 1]), i)
        for i in range(len(buckets))
    )
    bucket_id = F.coalesce(*bucket_cases, F.lit(-1))
    readings = join_sensor_table(unpivot_readings(feed, sensors).dropna(), bucket_edges)
    histogram = readings.groupBy(SLOT, bucket_id, F.when(bucket_id < 0, reading)).agg(
        F.min(reading).alias("low"),
        F.max(reading).alias("high"),
        F.count("*").alias("count"),
    )
    histogram = stage(histogram.select(SLOT, "low", "high", "count"), "reading-counts")
    ranked = with_running_totals(histogram, ["low"], {"stop": F.col("count")}, [SLOT])
    return stage(
        ranked.withColumn("start", F.col("stop") - F.col("count")).drop("count"),
        "reading-ranks",
    )


def _trim_outliers(
    rank_ranges: DataFrame, pending: Mapping[int, _TrimState], settings: Settings
) -> dict[int, _TrimState]:
    """Trim outliers until each sensor converges. Return the sensors that need exact ranks within a bucket to proceed."""
    unresolved = {}
    while pending:
        quartiles = _interpolate_at_ranks(
            rank_ranges,
            {slot: state.quartile_positions() for slot, state in pending.items()},
        )
        fences = {
            slot: fence_limits(*pair, settings) for slot, pair in quartiles.items()
        }
        outlier_counts = _count_outliers(rank_ranges, fences)
        trimmed = {}
        for slot, state in pending.items():
            if slot not in outlier_counts:
                unresolved[slot] = state
                continue
            state.fences, (below, above) = fences[slot], outlier_counts[slot]
            if state.trim_to(below, state.known - above) and state.kept:
                trimmed[slot] = state
        pending = trimmed
    return unresolved


def _interpolate_at_ranks(
    rank_ranges: DataFrame, positions: Mapping[int, Sequence[float]]
) -> dict[int, list[float]]:
    """Interpolate each slot's readings at fractional ranks, omitting slots with a rank in a multi-value bucket."""
    predicate = " OR ".join(
        f"({SLOT} = {slot} AND start <= {math.ceil(position)} AND stop > {math.floor(position)})"
        for slot in positions
        for position in positions[slot]
    )
    rows = rank_ranges.filter(predicate).collect()
    unresolved_slots = {row[SLOT] for row in rows if row.low < row.high}

    def interpolate(slot: int, position: float) -> float:
        lower, upper = (
            next(
                row.low
                for row in rows
                if row[SLOT] == slot and row.start <= rank < row.stop
            )
            for rank in (math.floor(position), math.ceil(position))
        )
        return lower + (upper - lower) * (position % 1)

    return {
        slot: [interpolate(slot, position) for position in positions[slot]]
        for slot in positions.keys() - unresolved_slots
    }


def _count_outliers(
    rank_ranges: DataFrame, fences: Mapping[int, tuple[float, float]]
) -> dict[int, tuple[int, int]]:
    """Count each slot's readings below and above its fences, omitting slots where a fence falls inside a bucket."""
    if not fences:
        return {}

    def build_fence_predicate(template: str) -> Column:
        clauses = (
            f"({SLOT} = {slot} AND {template.format(*map(repr, limits))})"
            for slot, limits in fences.items()
        )
        return F.expr(" OR ".join(clauses))

    size = F.col("stop") - F.col("start")
    side_aggs = (
        F.sum(F.when(build_fence_predicate(side), size).otherwise(0))
        for side in ("high < {0}D", "low > {1}D")
    )
    outlier_counts = dict.fromkeys(fences, (0, 0))
    tails = (
        rank_ranges.filter(build_fence_predicate("(low < {0}D OR high > {1}D)"))
        .groupBy(SLOT)
        .agg(F.sum(size), *side_aggs)
    )
    for slot, candidate_count, below, above in tails.collect():
        outlier_counts[slot] = (below, above)
        if candidate_count > below + above:
            del outlier_counts[slot]
    return outlier_counts
