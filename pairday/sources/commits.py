"""Consumer group offsets: resuming a source from them and committing progress."""

import logging
import uuid
from contextlib import closing
from dataclasses import dataclass, replace
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    current_timestamp,
    greatest,
    lit,
    timestamp_micros,
    unix_micros,
)

from pairday.operators.offsets import get_latest_commits
from pairday.schemas import TABLE_SCHEMAS
from pairday.sinks.tables import read_parquet, write_once
from pairday.sources.streams import BrokerTopic, FolderTopic
from pairday.storage import Folder

log = logging.getLogger(__name__)

_KAFKA_END = -1
_START_OFFSETS_NAME = "start_offsets"


class CommitLog(Protocol):
    """A store for a consumer group's committed offsets."""

    def advance(self, offsets_df: DataFrame) -> None:
        """Commit the ``next_offset`` of each ``partition_id``. Safe to retry."""


@dataclass(frozen=True)
class FolderCommitLog:
    """An append-only, file-backed log of offset commits, used in place of a broker."""

    path: str
    group: str

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all commits for all consumer groups."""
        paths = [self.path] if Folder(spark, self.path).exists() else []
        return spark.read.schema(TABLE_SCHEMAS["offset_commits"]).parquet(
            *paths, recursiveFileLookup=True
        )

    def current(self, spark: SparkSession) -> DataFrame:
        """Return the group's latest commit for each partition."""
        return get_latest_commits(
            self.read(spark).filter(col("consumer_group") == self.group)
        )

    def advance(self, offsets_df: DataFrame) -> None:
        """Append commits timestamped after the group's previous ones, regardless of clock skew.

        Offsets never decrease, so a batch of late-written records cannot rewind the group.
        """
        current_df = self.current(offsets_df.sparkSession).withColumnRenamed(
            "next_offset", "so_far"
        )
        min_commit_time = timestamp_micros(unix_micros("committed_at") + 1)
        commits_df = offsets_df.join(current_df, "partition_id", "left").select(
            lit(self.group).alias("consumer_group"),
            "partition_id",
            greatest("next_offset", "so_far").alias("next_offset"),
            greatest(current_timestamp(), min_commit_time).alias("committed_at"),
        )
        write_once(commits_df.repartition(1), self.path, f"commit-{uuid.uuid4().hex}")


@dataclass(frozen=True)
class BrokerCommitLog:
    """Kafka-backed offset storage for the consumer group of ``topic``."""

    topic: BrokerTopic

    def advance(self, offsets_df: DataFrame) -> None:
        """Set the group's offsets. Kafka allows this as Spark's readers are not group members."""
        spark = offsets_df.sparkSession
        kafka = _kafka(spark)
        partition_cls = kafka.common.TopicPartition
        offset_cls = kafka.clients.consumer.OffsetAndMetadata
        rows = offsets_df.select("partition_id", "next_offset").collect()
        if offsets := {
            partition_cls(self.topic.topic, partition): offset_cls(offset)
            for partition, offset in rows
        }:
            with closing(_admin_client(spark, self.topic)) as admin:
                admin.alterConsumerGroupOffsets(self.topic.group, offsets).all().get()


def resume_folder_topic(
    topic: FolderTopic, commits_df: DataFrame, group: str, checkpoint: str
) -> FolderTopic:
    """Return a copy of ``topic`` that skips the records ``group`` has already consumed.

    Starting offsets are resolved on the first call and saved under the job's ``checkpoint``, so
    later commits do not affect a running job.
    """
    spark = commits_df.sparkSession
    offsets_dir = Folder(spark, checkpoint) / _START_OFFSETS_NAME
    if not offsets_dir.exists():
        max_offsets_df = (
            topic.snapshot(spark)
            .groupBy("partition_id")
            .agg(F.max("log_offset").alias("last"))
        )
        committed_df = get_latest_commits(
            commits_df.filter(col("consumer_group") == group)
        )
        start_offsets_df = max_offsets_df.join(
            committed_df, "partition_id", "full"
        ).select(
            "partition_id",
            "next_offset",
            coalesce("next_offset", col("last") + 1).alias("start_offset"),
        )
        write_once(start_offsets_df, checkpoint, _START_OFFSETS_NAME)
        start_offsets_df = read_parquet(
            spark, [offsets_dir.path], start_offsets_df.schema
        )
        uncommitted_df = start_offsets_df.filter(col("next_offset").isNull()).select(
            "partition_id"
        )
        _warn_uncommitted_partitions(
            [partition for (partition,) in uncommitted_df.collect()], group
        )
    return replace(topic, start_offsets=offsets_dir.path)


def resume_broker_topic(spark: SparkSession, topic: BrokerTopic) -> BrokerTopic:
    """Return a copy of ``topic`` that starts from its consumer group's committed offsets.

    Spark uses these offsets only on a job's first run. Later runs resume from the checkpoint.
    """
    with closing(_admin_client(spark, topic)) as admin:
        description = (
            admin.describeTopics([topic.topic]).allTopicNames().get()[topic.topic]
        )
        commits = (
            admin.listConsumerGroupOffsets(topic.group)
            .partitionsToOffsetAndMetadata()
            .get()
        )
    offsets = {info.partition(): _KAFKA_END for info in description.partitions()}
    for topic_partition, commit in commits.items():
        if topic_partition.topic() == topic.topic and commit is not None:
            offsets[topic_partition.partition()] = commit.offset()
    _warn_uncommitted_partitions(
        [p for p, offset in offsets.items() if offset == _KAFKA_END], topic.group
    )
    return replace(topic, start_offsets=offsets)


def _kafka(spark: SparkSession):
    """Return the Kafka Java client package bundled with Spark's Kafka connector."""
    return spark._jvm.org.apache.kafka


def _admin_client(spark: SparkSession, topic: BrokerTopic):
    client_config = {**topic.consumer, "bootstrap.servers": topic.servers}
    return _kafka(spark).clients.admin.AdminClient.create(client_config)


def _warn_uncommitted_partitions(partitions: list[int], group: str) -> None:
    if partitions:
        log.warning("%s has no commit for partitions %s", group, sorted(partitions))
