"""Helpers for running a streaming job one micro-batch at a time, restarting it between batches."""

import os
from datetime import datetime
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from pairday.schemas import topic_schema
from pairday.settings import StreamSettings
from pairday.sinks.tables import read_parquet
from pairday.sinks.topics import FolderSink
from pairday.sources.streams import FolderTopic
from pairday.streaming.runner import Job, run_job
from tests.made_up import write_rows


class Deployment:
    """Streaming test harness with a landing directory, sink and checkpoint under one directory."""

    def __init__(
        self, spark: SparkSession, base_dir: Path, lateness: str = "1 hour"
    ) -> None:
        self.spark, self.folder = spark, base_dir
        (base_dir / "topic").mkdir(parents=True)
        self.topic = FolderTopic(self.path("topic"))
        self.sink = FolderSink(self.path("published"))
        self.settings = StreamSettings(
            self.path("checkpoint"), None, lateness, state_partitions=2
        )
        self._files = 0

    def path(self, name: str) -> str:
        return str(self.folder / name)

    def land(self, *records: tuple, time: datetime | None = None) -> None:
        """Write ``records`` to a new source file, with modification time ``time`` if given."""
        self._files += 1
        file_path = self.folder / "topic" / f"{self._files}.parquet"
        write_rows(file_path, topic_schema(), list(records))
        if time:
            os.utime(file_path, (time.timestamp(), time.timestamp()))

    def run(self, job: Job, *records: tuple) -> StreamingQuery:
        """Write ``records`` as one micro-batch and run ``job`` until it has consumed them."""
        if records:
            self.land(*records)
        return run_job(self.spark, job, self.settings)

    def forget_last_commit(self) -> None:
        """Delete the latest commit to simulate a crash between writing and committing a batch."""
        commits_dir = self.folder / "checkpoint" / "commits"
        last_batch_id = max(
            int(file.name) for file in commits_dir.iterdir() if file.name.isdigit()
        )
        (commits_dir / str(last_batch_id)).unlink()
        (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)

    def table(self, name: str, schema_ddl: str) -> DataFrame:
        return read_parquet(self.spark, [self.path(name)], schema_ddl)

    def published_offsets(self) -> list[int]:
        return sorted(
            row[0] for row in self.table("published", "log_offset long").collect()
        )


def count_state_rows(query: StreamingQuery, operator_name: str) -> int:
    """Return the number of state rows in the named operator after the query's last batch."""
    (state,) = (
        s for s in query.lastProgress.stateOperators if s.operatorName == operator_name
    )
    return state.numRowsTotal


def get_cache_sizes(spark: SparkSession) -> dict[int, int]:
    """Return the size in bytes (memory plus disk) of each cached RDD, keyed by RDD ID."""
    context = spark.sparkContext._jsc.sc()
    context.listenerBus().waitUntilEmpty()
    return {
        info.id(): info.memSize() + info.diskSize()
        for info in context.getRDDStorageInfo()
    }
