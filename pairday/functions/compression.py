"""Gzip compression for column values. Uses Arrow UDFs because Spark has no built-in for it."""

import zlib

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import BinaryType

_GZIP_WBITS = 16 + zlib.MAX_WBITS


def from_gzip(data: Column | str) -> Column:
    """Decompress and concatenate one or more complete gzip members; null for any other input."""
    return arrow_udf(_decompress_batch, BinaryType())(data)


def to_gzip(data: Column | str) -> Column:
    """Compress bytes into a single gzip member; null for null or empty input."""
    return arrow_udf(_compress_batch, BinaryType())(data)


def _compress_batch(values: pa.Array) -> pa.Array:
    compressed = [
        zlib.compress(data, wbits=_GZIP_WBITS) if data else None
        for data in values.to_pylist()
    ]
    return pa.array(compressed, pa.binary())


def _decompress_batch(values: pa.Array) -> pa.Array:
    return pa.array(
        [_decompress(data) if data else None for data in values.to_pylist()],
        pa.binary(),
    )


def _decompress(data: bytes) -> bytes | None:
    chunks = []
    while data:
        decompressor = zlib.decompressobj(_GZIP_WBITS)
        try:
            chunks.append(decompressor.decompress(data))
        except zlib.error:
            return None
        if not decompressor.eof:
            return None
        data = decompressor.unused_data
    return b"".join(chunks)
