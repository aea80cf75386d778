"""Replay stored records through a streaming job in arrival order."""

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import datetime
from functools import partial, reduce
from typing import Protocol

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, unix_millis
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from pairday.session import get_shuffle_partitions
from pairday.settings import StreamSettings
from pairday.sinks.tables import write_once
from pairday.storage import Folder
from pairday.streaming.runner import Job, run_job

BATCH_BYTES_CONF = "spark.pairday.replay.batchBytes"
_BYTES_PER_PARTITION = 64 * 2**20
_MIN_SPANS = 2


class StoredSource(Protocol):
    """A bounded source stored under ``path``. Records may be unordered or duplicated."""

    path: str
    record_id: tuple[str, ...]

    def snapshot(self, spark: SparkSession) -> DataFrame:
        """Read the records as a batch DataFrame."""


@dataclass(frozen=True)
class _StagedTopic:
    """A streaming source for one topic's partition of the spans staged in the inbox."""

    path: str
    schema: StructType
    record_id: tuple[str, ...]

    def read(self, spark: SparkSession) -> DataFrame:
        return spark.readStream.schema(self.schema).parquet(
            self.path, recursiveFileLookup=True
        )


class Replay:
    """A bounded run of a job over stored topics that behaves the same at any data volume.

    The topics are deduplicated and split into spans (time ranges) at quantiles of ``time``, so
    spans are evenly sized and records with the same timestamp stay together. There is one span for
    every 64 MB of stored data per shuffle partition, or ``spark.pairday.replay.batchBytes``, plus
    one for each split point in ``cuts``. A single query processes one span per micro-batch: after
    each batch, the next span is moved into the input directory and the previous one is moved out.
    Spans are stored with the checkpoint, so an interrupted replay resumes where it stopped.

    Attributes:
        sources: Staged sources that the job must read in place of the given topics.
    """

    def __init__(
        self,
        spark: SparkSession,
        topics: Sequence[StoredSource],
        settings: StreamSettings,
        time: str = "arrived_at",
        cuts: Sequence[datetime] = (),
    ) -> None:
        self._spark = spark
        self._time = time
        self._cuts = cuts
        self._work = Folder(spark, settings.checkpoint) / "replay"
        self._tables = [topic.snapshot(spark).drop("record_key") for topic in topics]

        total_bytes = sum(Folder(spark, topic.path).size() for topic in topics)
        shuffle_partitions = get_shuffle_partitions(spark)
        batch_bytes = int(
            spark.conf.get(
                BATCH_BYTES_CONF, str(shuffle_partitions * _BYTES_PER_PARTITION)
            )
        )
        self._spans = max(_MIN_SPANS, math.ceil(total_bytes / batch_bytes))
        max_tasks = max(
            spark.sparkContext.defaultParallelism, total_bytes // _BYTES_PER_PARTITION
        )
        self._tasks = settings.state_partitions or min(shuffle_partitions, max_tasks)

        self.settings = replace(settings, state_partitions=self._tasks)
        self.sources = [
            _StagedTopic(
                f"{self._work.path}/inbox/*/topic={index}",
                table.schema,
                topic.record_id,
            )
            for index, (topic, table) in enumerate(zip(topics, self._tables))
        ]

    def run(self, job: Job) -> StreamingQuery:
        """Run ``job`` until it has read every record."""
        pending_dir, inbox_dir, done_dir = (
            self._work / name for name in ("waiting", "inbox", "done")
        )
        if not pending_dir.exists():
            write_once(
                self._with_spans(), self._work.path, "waiting", ["span", "topic"]
            )
        spans = [
            name
            for folder in (pending_dir, inbox_dir, done_dir)
            for name in folder.names("span=")
        ]
        if not spans:
            # Run one batch even on empty input, so the job still creates its outputs and state.
            spans = ["span=0"]
            write_once(self._tables[0].limit(0), pending_dir.path, "span=0/topic=0")
        spans.sort(key=lambda name: int(name.removeprefix("span=")))

        def move_span(index: int, source: Folder, target: Folder) -> None:
            if 0 <= index < len(spans) and (source / spans[index]).exists():
                (source / spans[index]).move_to(target / spans[index])

        def rotate_spans(batch_id: int) -> None:
            move_span(batch_id + 1, pending_dir, inbox_dir)
            move_span(batch_id - 1, inbox_dir, done_dir)

        move_span(0, pending_dir, inbox_dir)
        interval = self.settings.trigger_interval or "0 seconds"
        settings = replace(
            self.settings, trigger_interval=interval, after_batch=rotate_spans
        )
        return run_job(self._spark, job, settings, until_caught_up=True)

    def _with_spans(self) -> DataFrame:
        tables = (
            table.withColumn("topic", lit(index))
            for index, table in enumerate(self._tables)
        )
        records = reduce(
            partial(DataFrame.unionByName, allowMissingColumns=True), tables
        )
        records = records.withColumn("millis", unix_millis(self._time).cast("double"))
        probabilities = [index / self._spans for index in range(1, self._spans)]
        boundaries = {
            *records.approxQuantile(
                "millis", probabilities, relativeError=0.01 / self._spans
            ),
            *(split_time.timestamp() * 1000 for split_time in self._cuts),
        }
        splits = [-math.inf, *sorted(boundaries or {0.0}), math.inf]
        bucketed = Bucketizer(
            splits=splits, inputCol="millis", outputCol="span"
        ).transform(records)
        span = col("span").cast("int")
        # Each shuffle partition becomes one file of one span, read by a single task of the job.
        file_id = span * self._tasks + pmod(
            F.hash(*self.sources[0].record_id), lit(self._tasks)
        )
        return (
            bucketed.withColumns({"span": span, "file": file_id})
            .repartitionById((len(splits) - 1) * self._tasks, "file")
            .distinct()
            .drop("millis", "file")
        )
