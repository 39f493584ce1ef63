"""Reports on the data quality log, which grows with every load and is treated as a large table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yieldloom.functions.readings import all_not_null
from yieldloom.operators.blocks import partition_into_blocks, drop_overlap_rows
from yieldloom.operators.joins import join_lookup
from yieldloom.operators.ordering import with_position, with_rank
from yieldloom.sources.scratch import checkpoint, stage

REPORT_ORDER = ("severity", "check_name")


def rank_findings(quality_log: DataFrame) -> DataFrame:
    """Rank findings by severity and check name. Ties share a `position`."""
    return with_rank(quality_log, REPORT_ORDER, "position").select(
        "position", *quality_log.columns
    )


def number_findings(quality_log: DataFrame) -> DataFrame:
    """Assign each finding a unique `position`, ordered by severity, check name and count."""
    # The log has no primary key. Staging it with a surrogate key lets exact duplicates be split across tasks.
    keyed_log = stage(
        quality_log.withColumn("_entry", F.monotonically_increasing_id()), "quality-log"
    )
    return with_position(keyed_log, [*REPORT_ORDER, "finding_count", "_entry"]).drop(
        "_entry"
    )


def totals_by_category(quality_log: DataFrame) -> DataFrame:
    """Sum finding counts by category (the check name's leading lowercase letters), numbered by ascending total."""
    category = F.regexp_extract("check_name", "^[a-z]*", 0).alias("category")
    totals = quality_log.groupBy(category).agg(
        F.sum(F.zeroifnull("finding_count")).alias("total")
    )
    numbered = with_position(
        checkpoint(totals).filter(F.col("category") != ""), ["total", "category"]
    )
    return numbered.withColumn("position", F.col("position").cast("int"))


def changes_between_loads(quality_log: DataFrame) -> DataFrame:
    """Return the checks whose total changed since the tool's previous load, labelled new, gone, worse or better.

    Each count is emitted twice: for its own load, and as the previous total for the tool's next load. This avoids
    an outer join for checks that appear in only one of the two loads.
    """
    load_key = ["tool_id", "loaded_at", "load_id"]
    entries = quality_log.filter(all_not_null("tool_id"))
    blocks = partition_into_blocks(
        checkpoint(entries.select(*load_key).distinct()),
        load_key[1:],
        load_key[:1],
        lookback=1,
        lookahead=1,
    )
    window_cols = {
        "is_first": F.lag("load_id").over(blocks.window).isNull(),
        "next_at": F.lead("loaded_at").over(blocks.window),
        "next_id": F.lead("load_id").over(blocks.window),
    }
    loads = checkpoint(drop_overlap_rows(blocks.gather().withColumns(window_cols)))

    checks = (
        entries.filter(all_not_null("check_name"))
        .distinct()
        .withColumn("cases", F.zeroifnull("finding_count"))
    )
    stacked_counts = join_lookup(checks, loads, load_key).selectExpr(
        "tool_id",
        "check_name",
        """stack(2, loaded_at, if(is_first, NULL, load_id), 0L, cases,
                    next_at, next_id, cases, 0L) AS (loaded_at, load_id, previous_total, total)""",
    )
    previous = F.col("previous_total")
    current = F.col("total")
    trend = (
        F.when(previous == 0, "new")
        .when(current == 0, "gone")
        .when(current > previous, "worse")
        .otherwise("better")
    )
    return (
        stacked_counts.filter(all_not_null("load_id"))
        .groupBy(*load_key, "check_name")
        .agg(F.sum(previous).alias("previous_total"), F.sum(current).alias("total"))
        .filter(previous != current)
        .withColumn("trend", trend)
    )
