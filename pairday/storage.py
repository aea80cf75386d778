"""Path utilities and scratch space on the cluster's shared file system."""

import tempfile
import uuid
from contextlib import closing
from dataclasses import dataclass
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from pairday.session import session_settings

CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP_CONFIG = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
_MIN_SPLIT_BYTES = 4 * 2**20


@dataclass(frozen=True)
class Folder:
    """A path resolved through the session's Hadoop configuration."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path.rstrip('/')}/{name}")

    def _resolve(self):
        hadoop_path = self.spark._jvm.org.apache.hadoop.fs.Path(self.path)
        hadoop_conf = self.spark._jsparkSession.sessionState().newHadoopConf()
        return hadoop_path.getFileSystem(hadoop_conf), hadoop_path

    def exists(self) -> bool:
        """Return whether the path exists."""
        fs, hadoop_path = self._resolve()
        return fs.exists(hadoop_path)

    def is_file(self) -> bool:
        """Return whether the path is a single file."""
        fs, hadoop_path = self._resolve()
        return fs.isFile(hadoop_path)

    def size(self) -> int:
        """Return the total size in bytes under the path, which may be a glob."""
        fs, hadoop_path = self._resolve()
        statuses = fs.globStatus(hadoop_path) or []
        return sum(
            fs.getContentSummary(status.getPath()).getLength() for status in statuses
        )

    def is_read_by_few_tasks(self) -> bool:
        """Return whether a scan would leave most cores idle, given Spark's minimum split size."""
        return (
            self.size()
            < _MIN_SPLIT_BYTES * self.spark.sparkContext.defaultParallelism / 2
        )

    def names(self, prefix: str = "") -> list[str]:
        """Return sorted entry names starting with ``prefix``, or ``[]`` if the path is missing."""
        fs, hadoop_path = self._resolve()
        statuses = fs.listStatus(hadoop_path) if fs.exists(hadoop_path) else []
        names = (status.getPath().getName() for status in statuses)
        return sorted(name for name in names if name.startswith(prefix))

    def read_text(self) -> str:
        """Read the whole file as text. Intended for small files."""
        fs, hadoop_path = self._resolve()
        with closing(fs.open(hadoop_path)) as stream:
            return stream.readAllBytes().decode()

    def touch(self) -> None:
        """Create an empty file at the path."""
        fs, hadoop_path = self._resolve()
        fs.createNewFile(hadoop_path)

    def move_to(self, target: "Folder") -> None:
        """Rename to ``target``, which must not exist yet."""
        fs, source_path = self._resolve()
        _, target_path = target._resolve()
        if fs.exists(target_path):
            raise FileExistsError(target.path)
        fs.mkdirs(target_path.getParent())
        if not fs.rename(source_path, target_path):
            raise OSError(f"could not move {self.path} to {target.path}")


@cache
def _local_work_root() -> str:
    return tempfile.mkdtemp(prefix="pairday-")


def work_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path under ``spark.checkpoint.dir``, accessible to all executors.

    The setting is optional only in local mode, which falls back to a temporary directory.
    """
    root = (
        spark.conf.get(CHECKPOINT_DIR_CONF, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not root:
        if spark.sparkContext.master.partition("[")[0] != "local":
            raise ValueError(
                f"set {CHECKPOINT_DIR_CONF} to a folder that all executors share"
            )
        root = _local_work_root()
    return f"{root.rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to shared storage and read it back, so the result survives executor loss.

    Upstream shuffle files are no longer needed after the write, so Spark may remove them at once.
    """
    path = work_folder(df.sparkSession, "rows")
    with session_settings(df.sparkSession, _SHUFFLE_CLEANUP_CONFIG):
        df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
