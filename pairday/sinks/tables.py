"""Idempotent writes to Parquet tables.

Rows are staged under ``_pending``, which readers ignore, and committed with a single rename.
Nothing is deleted: orphaned and superseded directories are left to the storage retention policy.
"""

import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from math import inf

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import max_by, struct
from pyspark.sql.types import StructType

from pairday.session import session_settings
from pairday.storage import Folder

Schema = StructType | str | None

# Coalescing small day partitions would serialize the writes without reducing the file count.
_MAX_PARALLELISM_CONFIG = {
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1"
}
_REPLACE_MARKER = "_replacing"


def read_parquet(
    spark: SparkSession, paths: Sequence[str], schema: Schema = None
) -> DataFrame:
    """Read Parquet paths. With a ``schema``, return only its columns, even if no files exist."""
    if schema is None:
        return spark.read.parquet(*paths)
    read_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    existing_paths = [path for path in paths if Folder(spark, path).exists()]
    return (
        spark.read.schema(read_schema)
        .parquet(*existing_paths)
        .select(*read_schema.fieldNames())
    )


def _write_pending(
    df: DataFrame, table_dir: Folder, partition_by: Sequence[str]
) -> Folder:
    staging_dir = table_dir / "_pending" / uuid.uuid4().hex
    df.write.partitionBy(*partition_by).parquet(staging_dir.path)
    return staging_dir


def write_once(
    df: DataFrame, path: str, name: str, partition_by: Sequence[str] = ()
) -> None:
    """Write ``df`` to the directory ``name`` under ``path``, unless it is already committed.

    A streaming query marks its directories with its query ID. Batch IDs restart at 0 with a new
    checkpoint, so the marker keeps a query from mistaking another run's output for its own.
    """
    table_dir = Folder(df.sparkSession, path)
    target_dir = table_dir / name
    query_id = df.sparkSession.sparkContext.getLocalProperty("sql.streaming.queryId")
    writer_marker = f"_writer-{query_id or 'batch'}"
    if not target_dir.exists():
        staging_dir = _write_pending(df, table_dir, partition_by)
        (staging_dir / writer_marker).touch()
        staging_dir.move_to(target_dir)
    elif not (target_dir / writer_marker).exists():
        raise FileExistsError(f"{target_dir.path} was written under another checkpoint")
    elif query_id:
        # A retried micro-batch must still be evaluated so that its state is committed.
        df.write.format("noop").mode("append").save()


def append_batch(
    df: DataFrame,
    path: str,
    batch_id: int,
    partition_by: Sequence[str] = (),
    writer: str = "",
) -> None:
    """Append a micro-batch to ``path`` exactly once. Batch IDs are scoped to each ``writer``."""
    write_once(df, path, f"batch={writer}{batch_id:010d}", partition_by)


def overwrite_day_partitions(
    df: DataFrame, path: str, days_df: DataFrame, also_by: Sequence[str] = ()
) -> None:
    """Overwrite the day partitions listed in ``days_df`` with the rows of ``df``.

    ``days_df`` has one column, the table's day partition column. Unlike a dynamic partition
    overwrite, this also clears listed days with no rows. Old partitions move to ``_replaced``.

    A single rename commits the overwrite before any partition changes. If the job fails after it,
    ``complete_pending_overwrite`` finishes the swap. Concurrent writers are not supported.
    """
    (day_col,) = days_df.columns
    prefix = f"{day_col}="
    table_dir = Folder(df.sparkSession, path)
    complete_pending_overwrite(table_dir.spark, path)
    with session_settings(table_dir.spark, _MAX_PARALLELISM_CONFIG):
        staging_dir = _write_pending(
            df.hint("rebalance", day_col, *also_by), table_dir, [day_col, *also_by]
        )

    if unwritten := set(table_dir.names(prefix)) - set(staging_dir.names(prefix)):
        for name in unwritten & {
            f"{prefix}{row[day_col]}" for row in days_df.distinct().collect()
        }:
            (staging_dir / "emptied" / name).touch()
    staging_dir.move_to(table_dir / _REPLACE_MARKER)
    complete_pending_overwrite(table_dir.spark, path)


def complete_pending_overwrite(spark: SparkSession, path: str) -> None:
    """Swap in any remaining partitions committed by ``overwrite_day_partitions``. Idempotent.

    A job that reads the table it overwrites must call this first, or it could miss a partition.
    """
    table_dir = Folder(spark, path)
    commit_dir = table_dir / _REPLACE_MARKER
    if not commit_dir.exists():
        return
    staged_partitions = [name for name in commit_dir.names() if "=" in name]
    for name in (*staged_partitions, *(commit_dir / "emptied").names()):
        if (table_dir / name).exists():
            (table_dir / name).move_to(commit_dir / "old" / name)
        if name in staged_partitions:
            (commit_dir / name).move_to(table_dir / name)
    commit_dir.move_to(table_dir / "_replaced" / uuid.uuid4().hex)


def merge_by_max(
    keys: Sequence[str], measure_col: str
) -> Callable[[DataFrame], DataFrame]:
    """Build a merge function for running totals: keep each key's row with max ``measure_col``."""

    def merge(df: DataFrame) -> DataFrame:
        max_row = max_by(struct(*df.columns), measure_col)
        return df.groupBy(*keys).agg(max_row.alias("newest")).select("newest.*")

    return merge


@dataclass(frozen=True)
class UpsertTable:
    """A keyed merge-on-read table whose upsert cost scales with the changes, not the table size.

    Each version stores only a delta, and ``merge`` reduces the deltas to one row per key on read.
    Every ``fold_every`` versions are compacted into one directory, and those are compacted in turn,
    which limits read amplification. ``merge`` must return the same columns as its input and must
    not depend on how that input is ordered or grouped. It receives each version once.
    """

    path: str
    merge: Callable[[DataFrame], DataFrame]
    fold_every: int = 16

    def upsert(self, updates_df: DataFrame, version: int) -> None:
        """Write ``updates_df`` as the zero-based ``version``. Retrying a version is idempotent."""
        num_versions = 1
        while (version + 1) % (num_versions * self.fold_every) == 0:
            num_versions *= self.fold_every
        start_version = version + 1 - num_versions
        if num_versions > 1:
            spark = updates_df.sparkSession
            existing_df = read_parquet(
                spark, self._current_folders(spark, start_version), updates_df.schema
            )
            updates_df = updates_df.unionByName(existing_df)
        write_once(
            self.merge(updates_df), self.path, f"versions-{start_version}-{version}"
        )

    def exists(self, spark: SparkSession) -> bool:
        """Return whether any version has been written."""
        return bool(self._current_folders(spark))

    def read(
        self, spark: SparkSession, schema: Schema = None, before: float = inf
    ) -> DataFrame:
        """Return one merged row per key, optionally using only versions lower than ``before``."""
        paths = self._current_folders(spark, before=before)
        df = read_parquet(spark, paths, schema)
        return self.merge(df) if len(paths) > 1 else df

    def _current_folders(
        self, spark: SparkSession, start_version: int = 0, before: float = inf
    ) -> list[str]:
        """Return the fewest directories that cover the versions in ``[start_version, before)``."""
        table_dir = Folder(spark, self.path)
        version_ranges = [
            tuple(map(int, name.split("-")[1:]))
            for name in table_dir.names("versions-")
        ]
        paths = []
        for start, end in sorted(
            version_ranges, key=lambda bounds: (bounds[0], -bounds[1])
        ):
            if start >= start_version and end < before:
                paths.append((table_dir / f"versions-{start}-{end}").path)
                start_version = end + 1
        return paths
