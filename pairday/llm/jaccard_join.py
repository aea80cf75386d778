"""An exact Jaccard self-join on word shingles, using T-occurrence search.

Spark groups candidate documents, and DivideSkip finds the links among them, i.e. the pairs that
meet the similarity threshold. Each step prunes only candidates that provably have no link:

1. Deduplicate identical texts, and prune any text with too many shingles exclusive to it.
2. Reduce the remaining texts to their shared shingles, rarest first. Texts with the same shared
   shingles and set size form an equivalence class (keyed by ``twins``): they are equally similar
   to every other text, so one node represents them all. This collapses any number of documents
   generated from the same template.
3. Apply prefix filtering: two linked nodes share one of their rarest shingles. Nodes with such a
   shingle are assigned to a bucket, or *cell*, keyed by their smallest id, and each pair belongs
   to the first cell that contains both nodes. A cell is redundant, and is pruned, if all of its
   nodes have the same other cell as their largest.
4. Split each cell into blocks of bounded size, and search each pair of blocks, or *tile*,
   independently. A task returns a link count and a representative per node, never the pairs.

In cells that span multiple blocks, pairs with a known outcome are skipped:

- When counting links, the nodes close to the cell's majority shingle set form its *core*. The core
  is provably a clique, so its links are computed as a sum and only the other nodes are searched.
- When only connected components are needed, one block is searched against the others first,
  followed by only those nodes that are still outside the cell's largest component.

Shingles are compared by 64-bit hashes, and texts and equivalence classes by 128-bit hashes.
"""

from collections import defaultdict
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    explode_outer,
    first,
    greatest,
    isnull,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from pairday.llm import batches
from pairday.llm.divide_skip import InvertedIndex
from pairday.llm.documents import (
    deduplicate_by_document_key,
    document_key,
    clean_text_column,
)
from pairday.operators.components import (
    connected_components,
    local_connected_components,
)
from pairday.operators.skew import lookup_join, salted_join, with_group_aggregates
from pairday.session import get_shuffle_partitions
from pairday.storage import materialize

BLOCK_NODES = 400
BLOCK_SHINGLES = 1_000_000
# Oversampling factor: step 1 samples this multiple of the shingles needed to prune a document.
_NUM_WITNESSES = 3


@dataclass(frozen=True)
class SimilarityConfig:
    """The shingle length (``words``) and minimum Jaccard similarity (``percent``) for a link."""

    words: int = 5
    percent: int = 80

    def __post_init__(self) -> None:
        if self.words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "shingles need a word or more, and percent must be from 1 to 100"
            )

    def least_overlap(self, size: Column) -> Column:
        """Return the minimum overlap that a set of ``size`` shingles needs to link to another."""
        return ceil(size * self.percent / 100).cast("int")


DEFAULT_SIMILARITY = SimilarityConfig()


def shingles(words: int) -> Column:
    """Return the sorted hashes of the distinct ``words``-word shingles in ``text``.

    ASCII letters are lowercased first. A shorter text yields its whole word sequence as one
    shingle, and a text without words yields none.
    """
    return batches.map_text_batches(
        partial(_build_shingle_sets, words), "array<long>", clean_text_column()
    )


def find_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = DEFAULT_SIMILARITY,
    count_links: bool = True,
) -> DataFrame:
    """Assign each row of ``docs`` to a connected component of near-duplicates.

    Returns one row per input row, with ``doc_id``, ``n_shingles``, ``component_id`` (the smallest
    id in the component), ``n_links`` (the number of other rows linked directly, only with
    ``count_links``), ``kept`` (true for one row per component, which has that smallest id) and
    ``identity``. Texts that are null or have no words link to nothing. Duplicate rows link like any
    other identical texts, and null ids sort last.
    """
    rows = materialize(
        docs.select(
            monotonically_increasing_id().alias("row"), document_key(), _digest()
        )
    )
    shingle_sets = materialize(_build_candidate_sets(docs, rows, similarity))
    candidates = materialize(_find_shared_shingles(shingle_sets, similarity))
    nodes = materialize(
        candidates.groupBy("twins").agg(
            F.min("node").alias("node"),
            F.sum("copies").alias("weight"),
            *(first(name).alias(name) for name in ("n_shingles", "shared")),
        )
    )
    assignments = materialize(_assign_cells(nodes, similarity))
    search = _search_all_links if count_links else _search_until_connected
    linked_groups = materialize(
        _summarize_linked_groups(
            nodes, search(assignments, nodes, similarity), similarity
        )
    )

    members = lookup_join(
        candidates.select("node", "twins"), linked_groups, ["twins"], ["node"]
    )
    exact_duplicate_links = when(col("n_shingles") > 0, col("copies") - 1).otherwise(0)
    results_by_digest = shingle_sets.join(members, "node", "left").select(
        *("digest", "n_shingles"),
        coalesce("n_links", exact_duplicate_links).alias("n_links"),
        coalesce("root", "node").alias("root"),
    )
    root = when(col("n_links") > 0, col("root")).otherwise(col("row"))
    clustered = lookup_join(rows, materialize(results_by_digest), ["digest"], ["row"])
    clustered = materialize(clustered.withColumn("root", root).drop("digest"))
    representative = F.min(struct(isnull("identity.doc_id"), "identity", "row"))
    return with_group_aggregates(
        clustered, ["root"], {"first": representative}, ["row"]
    ).select(
        "identity.doc_id",
        "n_shingles",
        col("first.identity.doc_id").alias("component_id"),
        *(["n_links"] if count_links else []),
        (col("row") == col("first.row")).alias("kept"),
        "identity",
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = DEFAULT_SIMILARITY
) -> DataFrame:
    """Return the rows that ``find_near_duplicates`` marks as kept, deduplicated by id and text."""
    kept_keys = (
        find_near_duplicates(docs, similarity, count_links=False)
        .filter("kept")
        .select("identity")
    )
    return (
        deduplicate_by_document_key(docs)
        .join(kept_keys, "identity", "left_semi")
        .select("document.*")
    )


def _hash128(*values: Column | str) -> Column:
    return struct(
        *(xxhash64(lit(half), *values).alias(half) for half in ("high", "low"))
    )


def _digest() -> Column:
    return _hash128(col("text").cast("string")).alias("digest")


def _count_exclusive_shingles(
    docs: DataFrame, rows: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return, per ``digest``, a lower bound on the number of shingles exclusive to that text.

    Sampling one range of hash values is enough for a bound and avoids most of the shuffle. Sending
    only half of the digest shrinks it further; texts that collide on just that half get no bound.
    """
    is_sampled = pmod("shingle", lit(100)) < _NUM_WITNESSES * max(
        100 - similarity.percent, 1
    )

    def unique_or_null(name: str) -> Column:
        return when(F.min(name) == F.max(name), F.min(name)).alias(name)

    digests = (
        rows.select("digest.*").groupBy("high").agg(unique_or_null("low")).dropna()
    )
    return (
        docs.select(
            _digest()["high"].alias("high"),
            shingles(similarity.words).alias("shingles"),
        )
        .select("high", explode_outer("shingles").alias("shingle"))
        .filter(is_sampled)
        .groupBy("shingle")
        .agg(unique_or_null("high"))
        .groupBy("high")
        .agg(count("*").alias("own"))
        .join(digests, "high")
        .select(struct("high", "low").alias("digest"), "own")
    )


def _build_candidate_sets(
    docs: DataFrame, rows: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return each distinct text's shingle count, plus its shingle set if it may have links."""
    exclusive_counts = materialize(_count_exclusive_shingles(docs, rows, similarity))
    copy_counts = rows.groupBy("digest").agg(
        F.min("row").alias("node"), count("*").alias("copies")
    )
    size = F.size("shingles").cast("long")
    is_candidate = size - zeroifnull("own") >= similarity.least_overlap(size)
    return (
        docs.select(_digest(), "text")
        .dropDuplicates(["digest"])
        .join(copy_counts, "digest")
        .join(exclusive_counts, "digest", "left")
        .withColumn("shingles", shingles(similarity.words))
        .select(
            *("digest", "node", "copies"),
            size.alias("n_shingles"),
            when(is_candidate, col("shingles")).alias("shingles"),
        )
    )


def _find_shared_shingles(
    shingle_sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the texts that share enough shingles to have links.

    ``shared`` lists those shingles rarest first, and ``twins`` is the equivalence class key.
    """
    postings = shingle_sets.select("node", explode("shingles").alias("shingle"))
    frequency_agg = {"uses": count("*")}
    rarest_first = sort_array(collect_list(struct("uses", "shingle")))["shingle"]
    return (
        with_group_aggregates(
            postings, ["shingle"], frequency_agg, ["node"], col("uses") > 1
        )
        .groupBy("node")
        .agg(rarest_first.alias("shared"))
        .join(shingle_sets.select("node", "copies", "n_shingles"), "node")
        .filter(F.size("shared") >= similarity.least_overlap(col("n_shingles")))
        .withColumn("twins", _hash128("n_shingles", "shared"))
    )


def _assign_cells(nodes: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Assign nodes to cells by prefix filtering, returning one row per ``node`` and ``cell``.

    ``size`` is the node's shared shingle count, ``blocks`` is the cell's block count, and ``home``
    is the node's largest cell. The search functions take these assignments as ``seats``.
    """
    size = F.size("shared")
    prefix = F.slice(
        "shared", 1, size - similarity.least_overlap(col("n_shingles")) + 1
    )
    postings = nodes.select(
        "node", size.alias("size"), explode(prefix).alias("shingle")
    )
    shingle_aggs = {"cell": F.min("node"), "uses": count("*")}
    assignments = materialize(
        with_group_aggregates(
            postings, ["shingle"], shingle_aggs, ["node"], col("uses") > 1
        )
        .select("node", "size", "cell")
        .distinct()
    )
    cell_size_aggs = {"blocks": _count_blocks(lit(True)), "seats": count("*")}
    largest_cell = F.max(struct("blocks", "seats", "cell")).over(
        Window.partitionBy("node")
    )
    assignments = materialize(
        with_group_aggregates(
            assignments, ["cell"], cell_size_aggs, ["node"]
        ).withColumn("home", largest_cell["cell"])
    )
    adds_pairs = (F.min("home") != F.max("home")) | (F.min("home") == col("cell"))
    return with_group_aggregates(
        assignments, ["cell"], {"needed": adds_pairs}, ["node"], col("needed")
    )


def _count_blocks(condition: Column) -> Column:
    """Build an aggregate counting the blocks needed for a cell's nodes that match ``condition``."""
    total_shingles = F.sum(when(condition, col("size")))
    return ceil(
        greatest(count_if(condition) / BLOCK_NODES, total_shingles / BLOCK_SHINGLES)
    )


def _tiles(seats: DataFrame, nodes: DataFrame) -> DataFrame:
    """Replicate each node to every tile (block pair ``low``, ``high``) in which it is searched.

    Within a cell, blocks of nodes flagged by ``leads`` are numbered first and paired with every
    block. The remaining blocks are not paired with each other.
    """
    is_leading = col("leads")
    leading_blocks = col("leading")
    following_blocks = col("following")
    block_count_aggs = {
        "leading": _count_blocks(is_leading),
        "following": _count_blocks(~is_leading),
    }
    block_hash = xxhash64("node", "cell")
    block = when(is_leading, pmod(block_hash, leading_blocks)).otherwise(
        leading_blocks + pmod(block_hash, following_blocks)
    )
    num_tiles = when(is_leading, leading_blocks + following_blocks).otherwise(
        leading_blocks
    )
    assignment = struct("cell", block.alias("block"), num_tiles.alias("meets"))
    return (
        with_group_aggregates(
            seats, ["cell"], block_count_aggs, ["node"], leading_blocks > 0
        )
        .groupBy("node", "root")
        .agg(sort_array(collect_list(assignment)).alias("cells"))
        .join(nodes, "node")
        .select("*", posexplode("cells").alias("place", "seat"))
        .select(
            *(
                "seat.cell",
                "seat.block",
                "node",
                "root",
                "weight",
                "n_shingles",
                "shared",
            ),
            F.slice("cells.cell", 1, col("place")).alias("earlier_cells"),
            explode(sequence(lit(0), col("seat.meets") - 1)).alias("other"),
        )
        .withColumns(
            {"low": least("block", "other"), "high": greatest("block", "other")}
        )
        .drop("other")
    )


def _find_cores(
    seats: DataFrame, nodes: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return each core ``node``, its in-core ``links`` and the core's smallest node as ``parent``.

    A node can only belong to the core of its largest cell, so no pair is counted twice. If two sets
    contain a and b of the c shingles found in a majority of these nodes, their overlap is at least
    a + b - c. Sets that each contribute their half of the required overlap are therefore linked.
    """
    members = materialize(
        seats.filter("cell = home").select("cell", "node").join(nodes, "node")
    )
    majority_sets = (
        with_group_aggregates(members, ["cell"], {"voters": count("*")}, ["node"])
        .select("cell", "voters", explode("shared").alias("shingle"))
        .groupBy("cell", "voters", "shingle")
        .count()
        .filter(2 * col("count") > col("voters"))
        # The collected list is bounded by twice the average set size of the cell's members.
        .groupBy("cell")
        .agg(collect_list("shingle").alias("centre"))
    )
    overlap_contribution = 2 * F.size(array_intersect("shared", "centre")).cast(
        "long"
    ) - F.size("centre")
    core = materialize(
        salted_join(members, majority_sets, ["cell"], ["node"])
        .filter(
            (100 + similarity.percent) * overlap_contribution
            >= 2 * similarity.percent * col("n_shingles")
        )
        .select("cell", "node", "weight")
    )
    core_aggs = {"parent": F.min("node"), "total": F.sum("weight")}
    return with_group_aggregates(core, ["cell"], core_aggs, ["node"]).select(
        "node", "parent", (col("total") - col("weight")).alias("links")
    )


def _search_all_links(
    seats: DataFrame, nodes: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Count all links, summing those within a core and running ``_search`` for the rest."""
    multi_block_assignments = seats.filter("blocks > 1")
    if multi_block_assignments.isEmpty():
        return _search_first_blocks(seats, nodes, similarity)
    cores = materialize(_find_cores(multi_block_assignments, nodes, similarity))
    return cores.union(_search_between(cores.drop("links"), seats, nodes, similarity))


def _search_until_connected(
    seats: DataFrame, nodes: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Run ``_search`` on only enough pairs to determine the connected components."""
    link_counts = _search_first_blocks(seats, nodes, similarity)
    multi_block_assignments = seats.filter("blocks > 1")
    if multi_block_assignments.isEmpty():
        return link_counts
    return link_counts.union(
        _search_between(
            _find_component_roots(link_counts),
            multi_block_assignments,
            nodes,
            similarity,
        )
    )


def _search_first_blocks(
    seats: DataFrame, nodes: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Search one block of each cell against the whole cell; exhaustive for single-block cells."""
    is_leading = pmod(xxhash64("node"), "blocks") == 0
    return _search(
        seats.withColumns({"leads": is_leading, "root": col("node")}), nodes, similarity
    )


def _search_between(
    groups: DataFrame, seats: DataFrame, nodes: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Search all pairs in each cell, skipping those that share a ``parent`` in ``groups``."""
    with_roots = seats.join(groups, "node", "left")
    with_roots = materialize(with_roots.withColumn("root", coalesce("parent", "node")))
    largest_group_root = F.max(struct("count", "root"))["root"].alias("main")
    group_sizes = with_roots.filter("blocks > 1").groupBy("cell", "root").count()
    largest_groups = materialize(group_sizes.groupBy("cell").agg(largest_group_root))
    with_largest_group = lookup_join(
        with_roots, largest_groups, ["cell"], ["node"], "left"
    )
    outside_largest_group = ~col("root").eqNullSafe(col("main"))
    return _search(
        with_largest_group.withColumn("leads", outside_largest_group), nodes, similarity
    )


def _find_component_roots(link_counts: DataFrame) -> DataFrame:
    return connected_components(link_counts.filter("node != parent"))


def _search(
    seats: DataFrame, nodes: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Search each tile and materialize one row per tile and linked ``node``.

    ``links`` counts the rows that the node links to, and ``parent`` is a node in its component.
    """

    def search_tile(tile: pa.Table) -> pa.Table:
        left, right = _find_tile_links(tile, similarity.percent)
        node_ids = tile["node"].to_numpy()
        weights = tile["weight"].to_numpy()
        link_counts = np.zeros_like(weights)
        np.add.at(link_counts, np.append(left, right), weights[np.append(right, left)])
        parents = node_ids[local_connected_components(len(node_ids), left, right)]
        return pa.table(
            {"node": node_ids, "parent": parents, "links": link_counts}
        ).filter(link_counts > 0)

    tile_keys = "cell", "low", "high"
    # Tiles are compute-heavy for their size, so Spark must not coalesce their partitions.
    tiles = _tiles(seats, nodes).repartition(
        get_shuffle_partitions(nodes.sparkSession), *tile_keys
    )
    schema = "node long, parent long, links long"
    return materialize(tiles.groupBy(*tile_keys).applyInArrow(search_tile, schema))


def _find_tile_links(tile: pa.Table, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Return row indices of links from a tile's low to high block, skipping same-root pairs."""
    shingle_sets, earlier_cells = (
        tile[name].to_numpy() for name in ("shared", "earlier_cells")
    )
    sizes, block, roots = (
        tile[name].to_numpy() for name in ("n_shingles", "block", "root")
    )
    low = tile["low"][0].as_py()
    high = tile["high"][0].as_py()
    queries = np.flatnonzero(block == low)
    indexed = np.flatnonzero(block == high)
    positions_by_cell = defaultdict(list)
    for position, member in enumerate(indexed):
        for cell in earlier_cells[member].tolist():
            positions_by_cell[cell].append(position)

    index, left, right = None, [], []
    for query in queries:
        min_overlap = -(-percent * (sizes[query] + sizes[indexed]) // (100 + percent))
        impossible_overlap = len(shingle_sets[query]) + 1
        min_overlap[roots[indexed] == roots[query]] = impossible_overlap
        for cell in earlier_cells[query].tolist():
            min_overlap[positions_by_cell[cell]] = impossible_overlap
        if low == high:
            min_overlap[indexed <= query] = impossible_overlap
        if (min_overlap < impossible_overlap).any():
            index = index or InvertedIndex(list(shingle_sets[indexed]))
            matches = indexed[index.search(shingle_sets[query], min_overlap)].tolist()
            left += [query] * len(matches)
            right += matches
    return np.array(left, np.int64), np.array(right, np.int64)


def _summarize_linked_groups(
    nodes: DataFrame, link_counts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the per-row link count and component ``root`` of each linked equivalence class."""
    overlap = F.size("shared").cast("long")
    has_internal_links = 100 * overlap >= similarity.percent * (
        2 * col("n_shingles") - overlap
    )
    n_links = zeroifnull("links") + when(
        has_internal_links, col("weight") - 1
    ).otherwise(0)
    return (
        nodes.join(
            link_counts.groupBy("node").agg(F.sum("links").alias("links")),
            "node",
            "left",
        )
        .join(_find_component_roots(link_counts), "node", "left")
        .select(
            "twins", n_links.alias("n_links"), coalesce("parent", "node").alias("root")
        )
        .filter("n_links > 0")
    )


def _build_shingle_sets(width: int, part: pa.RecordBatch) -> pa.Array:
    words = batches.tokenize_words(pc.ascii_lower(part["text"]))
    # Trailing zeros stop shingles from crossing text boundaries and pad short texts.
    text_starts = words.counts.cumsum() - words.counts + width * np.arange(len(part))
    padded = np.zeros(len(words.ids) + width * len(part), np.uint64)
    padded[np.arange(len(words.ids)) + width * words.rows] = words.hashes()
    hashes = padded
    for shift in range(1, width):
        hashes = hashes[:-1] * batches.GOLDEN_GAMMA + padded[shift:]

    counts = np.maximum(words.counts - width + 1, words.counts > 0)
    offsets = np.append(0, counts.cumsum())
    shingle_starts = np.arange(offsets[-1]) + np.repeat(
        text_starts - offsets[:-1], counts
    )
    hashes = batches.mix_hashes(hashes[shingle_starts]).view(np.int64)
    for start, end in pairwise(offsets):
        hashes[start:end].sort()
    is_new = np.append(True, hashes[1:] != hashes[:-1])[: len(hashes)]
    is_new[offsets[:-1][counts > 0]] = True
    offsets = np.append(0, is_new.cumsum())[offsets]
    return pa.ListArray.from_arrays(offsets.astype(np.int32), hashes[is_new])
