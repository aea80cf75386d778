"""Replay stored topics in an isolated working directory."""

import logging
from collections.abc import Sequence

from pyspark.sql import SparkSession

from pairday.settings import StreamSettings
from pairday.sources.streams import FolderTopic
from pairday.sources.tables import table_path
from pairday.storage import work_folder
from pairday.streaming.replay import Replay, StoredSource

log = logging.getLogger(__name__)


class Trial(Replay):
    """Replay ``topics`` with a new checkpoint, passing any extra options to ``Replay``."""

    def __init__(
        self,
        spark: SparkSession,
        topics: Sequence[StoredSource],
        lateness: str = StreamSettings.lateness,
        **options,
    ) -> None:
        self._root = work_folder(spark, "trial")
        log.info("the outputs and reports of this run go to %s", self._root)
        settings = StreamSettings(self.folder("checkpoint"), lateness=lateness)
        super().__init__(spark, topics, settings, **options)

    @classmethod
    def of(
        cls, spark: SparkSession, data_dir: str, *topic_names: str, **options
    ) -> "Trial":
        """Create a trial from the named topics in ``data_dir``."""
        return cls(
            spark, [get_stored_topic(data_dir, name) for name in topic_names], **options
        )

    def folder(self, name: str) -> str:
        """Return the path for a job output under the working directory."""
        return f"{self._root}/{name}"


def get_stored_topic(data_dir: str, name: str) -> FolderTopic:
    """Return a topic in ``data_dir``; the sink topic uses ``published_at`` as its time column."""
    time_column = "published_at" if name == "promo_topic" else "arrived_at"
    return FolderTopic(table_path(data_dir, name), time_column)
