"""Settings shared by the batch and streaming jobs."""

from collections.abc import Callable
from dataclasses import dataclass
from enum import StrEnum
from zoneinfo import ZoneInfo, ZoneInfoNotFoundError


class Codec(StrEnum):
    """Encoding of an order's JSON payload in a source."""

    BASE64 = "base64"
    GZIP = "gzip"


class Emit(StrEnum):
    """Which orders to emit once a customer has bought both products."""

    ALL = "all"
    FIRST = "first"


class ValueFormat(StrEnum):
    """Serialization of a published order: JSON string literal, raw payload or gzip."""

    JSON_STRING = "json_string"
    RAW = "raw"
    GZIP = "gzip"


@dataclass(frozen=True)
class Promotion:
    """A promotion earned by a customer who buys both SKUs on the same day in ``zone``."""

    # Default to the SKU pair that the shop promotes.
    sku_a: str = "542"
    sku_b: str = "723"
    zone: str = "UTC"
    emit: Emit = Emit.ALL

    def __post_init__(self) -> None:
        if not self.sku_a or not self.sku_b:
            raise ValueError("a promotion needs two non-empty skus")
        if self.emit not in tuple(Emit):
            raise ValueError(f"unknown emit mode: {self.emit!r}")
        try:
            ZoneInfo(self.zone)
        except ZoneInfoNotFoundError as error:
            raise ValueError(f"unknown time zone: {self.zone!r}") from error


STANDARD_PROMOTION = Promotion()


@dataclass(frozen=True)
class StreamSettings:
    """Runtime settings for a streaming job.

    Attributes:
        checkpoint: Shared directory for offsets and state. Restarting with it resumes the job.
        trigger_interval: Micro-batch interval for a long-running job. If unset, the job processes
            all available data and stops.
        lateness: How far out of arrival order a source may deliver records. State retention is
            extended by this duration.
        state_partitions: Number of state partitions, fixed on the first run. Defaults to
            ``spark.sql.shuffle.partitions``.
        after_batch: Callback invoked with the batch ID after the output is written and before the
            job polls for more input. It is invoked again if the batch is retried after a crash.
    """

    checkpoint: str
    trigger_interval: str | None = None
    lateness: str = "1 hour"
    state_partitions: int | None = None
    after_batch: Callable[[int], None] | None = None
