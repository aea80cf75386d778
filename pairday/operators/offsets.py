"""Topic offsets: audits of stored records, committed offsets and consumer lag."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    greatest,
    lag,
    lit,
    shiftright,
    struct,
    zeroifnull,
)

from pairday.operators.skew import salted_join
from pairday.schemas import RECORD_ID

GROUP_PARTITION = ("consumer_group", "partition_id")
_BLOCK_BITS = 16


def get_latest_commits(commits: DataFrame) -> DataFrame:
    """Return the latest commit per consumer group and partition, even if it rewinds the offset."""
    latest = F.max(struct("committed_at", "next_offset")).alias("latest")
    return (
        commits.groupBy(*GROUP_PARTITION)
        .agg(latest)
        .select(*GROUP_PARTITION, "latest.next_offset", "latest.committed_at")
    )


def get_next_offsets(records: DataFrame) -> DataFrame:
    """Return each partition's ``next_offset`` after consuming ``records``."""
    return records.groupBy("partition_id").agg(
        (F.max("log_offset") + 1).alias("next_offset")
    )


def compute_consumer_lag(commits: DataFrame, topic: DataFrame) -> DataFrame:
    """Return the latest commits with the count and earliest arrival time of unconsumed records."""
    latest_commits = get_latest_commits(commits)
    records = topic.select(*RECORD_ID, "arrived_at").distinct()
    backlog = (
        salted_join(records, latest_commits, ["partition_id"], ["log_offset"])
        .filter(col("log_offset") >= col("next_offset"))
        .groupBy(*GROUP_PARTITION)
        .agg(
            count("*").alias("records_behind"),
            F.min("arrived_at").alias("oldest_waiting_at"),
        )
    )
    return latest_commits.join(backlog, list(GROUP_PARTITION), "left").fillna(
        {"records_behind": 0}
    )


def audit_offsets(topic: DataFrame) -> DataFrame:
    """Report the offset range, duplicate rows and offset gaps of each partition.

    To avoid sorting an entire partition, gaps are detected within blocks of adjacent offsets first,
    and then between blocks.
    """
    offset_counts = topic.groupBy(*RECORD_ID).agg(count("*").alias("rows"))
    offset_ranges = offset_counts.select(
        "partition_id",
        shiftright("log_offset", _BLOCK_BITS).alias("block"),
        col("log_offset").alias("first_offset"),
        col("log_offset").alias("last_offset"),
        lit(1).alias("records"),
        (col("rows") - 1).alias("repeated_rows"),
        *(lit(0).alias(name) for name in ("missing_offsets", "gaps", "longest_gap")),
    )
    return _merge_range_audits(
        _merge_range_audits(offset_ranges, "partition_id", "block"), "partition_id"
    )


def _merge_range_audits(ranges: DataFrame, *keys: str) -> DataFrame:
    """Merge the audits of disjoint offset ranges, counting the gaps between them."""
    previous_end = lag("last_offset").over(
        Window.partitionBy(*keys).orderBy("first_offset")
    )
    gap = col("gap")
    return (
        ranges.withColumn("gap", zeroifnull(col("first_offset") - previous_end - 1))
        .groupBy(*keys)
        .agg(
            F.min("first_offset").alias("first_offset"),
            F.max("last_offset").alias("last_offset"),
            F.sum("records").alias("records"),
            F.sum("repeated_rows").alias("repeated_rows"),
            F.sum(col("missing_offsets") + gap).alias("missing_offsets"),
            (F.sum("gaps") + count_if(gap > 0)).alias("gaps"),
            F.max(greatest("longest_gap", gap)).alias("longest_gap"),
        )
    )
