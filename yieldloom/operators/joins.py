"""Joins and key lookups that tolerate data skew."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yieldloom.session import broadcast_bytes, rows_per_task
from yieldloom.sources.scratch import checkpoint


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on `keys` using null-safe equality, keeping the left side's key columns."""
    aliases = {key: f"_right_{key}" for key in keys}
    condition = [F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()]
    return left.join(right.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def join_lookup(df: DataFrame, lookup: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Inner-join `df` to a checkpointed `lookup` that has one row per key.

    The lookup is broadcast if its measured size is within the threshold. Otherwise only the entries for the hottest
    keys are broadcast, as many as fit, to avoid shuffling their rows. The remaining keys use a shuffle join.
    """
    spark = df.sparkSession
    broadcast_threshold = broadcast_bytes(spark)
    row_bytes = F.octet_length(F.to_json(F.struct("*"), {"ignoreNullFields": "false"}))
    total_bytes, max_row_bytes = (
        lookup.select(row_bytes.alias("bytes"))
        .agg(F.sum("bytes"), F.max("bytes"))
        .first()
    )
    if total_bytes is None or total_bytes <= broadcast_threshold:
        return join_null_safe(df, F.broadcast(lookup), keys)

    hot_keys = df.groupBy(*keys).count().filter(F.col("count") > rows_per_task(spark))
    hot_keys = checkpoint(
        hot_keys.orderBy(F.desc("count"))
        .limit(broadcast_threshold // max_row_bytes)
        .drop("count")
    )
    hot_lookup = join_null_safe(lookup, F.broadcast(hot_keys), keys, "left_semi")
    remaining_rows = join_null_safe(df, F.broadcast(hot_keys), keys, "left_anti")
    return join_null_safe(df, F.broadcast(hot_lookup), keys).unionByName(
        join_null_safe(remaining_rows, lookup, keys)
    )


def get_latest_per_key(
    df: DataFrame, keys: Sequence[str], version_cols: Sequence[str]
) -> DataFrame:
    """Return the latest row for each key, ordered by `version_cols`. Nulls sort lowest.

    Uses an aggregation rather than a window, so partial aggregation deduplicates each key before the shuffle.
    """
    value_cols = [column for column in df.columns if column not in keys]
    latest = df.groupBy(*keys).agg(
        F.max_by(F.struct(*value_cols), F.struct(*version_cols)).alias("_latest")
    )
    return latest.select(*keys, "_latest.*").select(*df.columns)
