"""Exact deduplication with Patricia tries.

Texts are partitioned by length and content hash, and their bytes are inserted into a compressed
radix trie whose terminal nodes track the preferred id. Hash collisions cannot cause false matches:
two texts are duplicates only if they reach the same terminal node.

Keys are prefixed with the length and hash, so texts that share both form one subtree. Spark's
external sort, which spills to disk, orders each partition by subtree, and completed subtrees are
freed after every batch. The same trie also pre-aggregates each batch before the shuffle, so even a
heavily duplicated text is shuffled only once per batch, without the ids of its duplicates.
"""

import math
import struct
from collections.abc import Iterator
from functools import partial
from os.path import commonprefix

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    lit,
    monotonically_increasing_id,
    posexplode,
    sha2,
    xxhash64,
)

from pairday.llm.batches import release_memory
from pairday.llm.documents import doc_id, exact_column
from pairday.storage import materialize

_BUCKET_KEYS = ("length", "hash")


class TrieNode:
    """A compressed radix trie node. ``label`` holds the bytes on the edge from its parent."""

    __slots__ = ("children", "label", "owner")

    def __init__(self, label: bytes = b"") -> None:
        self.label = label
        self.children: dict[int, TrieNode] = {}
        self.owner = None

    def insert(self, key: bytes, owner) -> "TrieNode":
        """Insert ``key`` and return its terminal node, which retains the smallest ``owner`` seen."""
        node, depth = self, 0
        while depth < len(key):
            child = node.children.get(key[depth]) or TrieNode(key[depth:])
            if not key.startswith(child.label, depth):
                split_node = TrieNode(
                    commonprefix([child.label, key[depth : depth + len(child.label)]])
                )
                child.label = child.label[len(split_node.label) :]
                split_node.children[child.label[0]] = child
                child = split_node
            node.children[key[depth]] = child
            node, depth = child, depth + len(child.label)
        node.owner = owner if node.owner is None else min(node.owner, owner)
        return node


def find_exact_duplicates(docs: DataFrame, keep_largest: bool = False) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``sha256`` for each input row.

    Texts are compared byte for byte, with null treated as empty. Each group keeps the row with the
    smallest id, or the largest if ``keep_largest`` is set; null ids rank last either way.
    Identical rows count as duplicates, and exactly one row per group is marked ``kept``.
    """
    singletons_df = _to_singleton_groups(docs, array(doc_id()))
    # Materialize so that a group's member ids and its text come from the same task attempt.
    groups = materialize(
        _merge_within_batches(singletons_df, keep_largest).withColumns(
            {
                "group": monotonically_increasing_id(),
                "sha256": sha2(_bytes("content"), 256),
            }
        )
    )
    representatives_df = groups.withColumn("members", array("group")).select(
        *singletons_df.columns
    )
    group_mapping_df = _merge_across_batches(representatives_df, keep_largest).select(
        col("doc_id").alias("keep_id"),
        col("copies").alias("group_size"),
        posexplode("members").alias("group_place", "group"),
    )
    return (
        groups.select("group", "members", "sha256")
        .join(group_mapping_df, "group")
        .select("*", posexplode("members").alias("place", "doc_id"))
        .withColumn("kept", (col("group_place") == 0) & (col("place") == 0))
        .select("doc_id", "keep_id", "group_size", "kept", "sha256")
    )


def drop_exact_duplicates(docs: DataFrame, keep_largest: bool = False) -> DataFrame:
    """Return the rows that ``find_exact_duplicates`` would keep, using one shuffle and no join."""
    aliases = {
        name: f"other_{index}" for index, name in enumerate(docs.drop("text").columns)
    }
    passthrough_columns = (
        exact_column(name).alias(alias) for name, alias in aliases.items()
    )
    singletons_df = _to_singleton_groups(
        docs, array().cast("array<long>"), *passthrough_columns
    )
    deduplicated_df = _merge_across_batches(
        _merge_within_batches(singletons_df, keep_largest), keep_largest
    )
    text = col("content").cast("string")
    return deduplicated_df.select(
        *(
            (col(aliases[name]) if name in aliases else text).alias(name)
            for name in docs.columns
        )
    )


def _bytes(name: str) -> Column:
    return coalesce(col(name).cast("binary"), lit(b""))


def _content_hash(content: Column) -> Column:
    return xxhash64(content)


def _to_singleton_groups(
    docs: DataFrame, members: Column, *passthrough_columns: Column
) -> DataFrame:
    """Convert each row to a group of size one."""
    return docs.select(
        F.length(_bytes("text")).alias("length"),
        _content_hash(_bytes("text")).alias("hash"),
        col("text").cast("binary").alias("content"),
        doc_id(),
        lit(1).cast("long").alias("copies"),
        members.alias("members"),
        *passthrough_columns,
    )


def _merge_within_batches(groups: DataFrame, keep_largest: bool) -> DataFrame:
    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from map(partial(_merge_duplicate_groups, keep_largest), batches)
        release_memory()

    return groups.mapInArrow(merge, groups.schema.toNullable())


def _merge_across_batches(groups: DataFrame, keep_largest: bool) -> DataFrame:
    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending = []
        for batch in batches:
            merged = _merge_duplicate_groups(
                keep_largest, pa.concat_batches([*pending, batch])
            )
            in_last_bucket = pc.and_(
                *(pc.equal(merged[name], batch[name][-1]) for name in _BUCKET_KEYS)
            )
            pending = [merged.filter(in_last_bucket)]
            yield merged.slice(0, len(merged) - len(pending[0]))
        yield from pending
        release_memory()

    sorted_df = groups.repartition(*_BUCKET_KEYS).sortWithinPartitions(*_BUCKET_KEYS)
    return sorted_df.mapInArrow(merge, groups.schema.toNullable())


def _merge_duplicate_groups(
    keep_largest: bool, groups: pa.RecordBatch
) -> pa.RecordBatch:
    """Return one canonical row per text, with summed ``copies`` and all members, its own first."""
    root, terminals = TrieNode(), []
    rows = zip(
        *(groups[name].to_pylist() for name in (*_BUCKET_KEYS, "doc_id")),
        groups["content"],
    )
    for row_index, (length, content_hash, document_id, content) in enumerate(rows):
        rank = (
            math.inf
            if document_id is None
            else -document_id if keep_largest else document_id
        )
        key = struct.pack(">iq", length, content_hash) + (content.as_py() or b"")
        terminals.append(root.insert(key, (rank, row_index)))

    row_to_canonical = np.array([node.owner[1] for node in terminals], np.int64)
    order = np.lexsort(
        (row_to_canonical != np.arange(len(row_to_canonical)), row_to_canonical)
    )
    canonical_indices, starts = np.unique(row_to_canonical[order], return_index=True)
    members = groups["members"].take(order)
    offsets = members.offsets.take(np.append(starts, len(order)))
    columns = dict(zip(groups.column_names, groups.take(canonical_indices).columns))
    columns["copies"] = np.add.reduceat(groups["copies"].to_numpy()[order], starts)
    columns["members"] = pa.ListArray.from_arrays(offsets, members.values, members.type)
    return pa.record_batch(columns, schema=groups.schema)
