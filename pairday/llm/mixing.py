"""Mix sources according to target weights into shards of fixed-length word blocks.

1. Concatenate each source's documents and split them into blocks.
2. Sample the number of slots each source gets in each shard. The distribution is multinomial,
   conditioned on the totals across shards, so sampling never misses a target or overdraws a source.
3. Assign a source's n-th slot the n-th block of a pseudorandom permutation, reshuffled every epoch.
4. Join slots to blocks on source and block index.

Everything runs as Spark SQL expressions, and all randomness is hash-based, so reruns and task
retries are deterministic. No step collects all sources, or all of a source's documents or blocks,
into a single task.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    call_function,
    coalesce,
    col,
    collect_list,
    explode,
    flatten,
    greatest,
    inline,
    isnull,
    least,
    length,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    regexp_count,
    regexp_extract_all,
    sequence,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from pairday.functions.expressions import bind
from pairday.llm.documents import (
    SPACE,
    WORD,
    deduplicate_by_document_key,
    document_key,
    clean_text_column,
)
from pairday.operators.skew import lookup_join, with_running_aggregates
from pairday.session import get_shuffle_partitions
from pairday.storage import materialize

_SHUFFLE_ROUNDS = 24
# Sum weights as decimals so that targets do not depend on summation order.
_DECIMAL_TYPE = "decimal(28,12)"


@dataclass(frozen=True)
class MixConfig:
    """Configuration for source mixing.

    Attributes:
        weights: Either a mapping from source name to weight, which excludes unlisted sources, or a
            sequence of weights assigned round-robin to the sources sorted by name, nulls last.
        volume: The output size as a multiple of the total size of all sources.
        max_epochs: The maximum number of passes over a source. Any shortfall is redistributed to
            the other sources by weight.
        block_words: The number of words per block. A source's last block, and the last block
            sampled from it, can be shorter.
        shard_blocks: The number of slots in a shard; the last shard can have fewer.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    volume: float = 1.0
    max_epochs: int = 3
    block_words: int = 1024
    shard_blocks: int = 1024
    seed: int = 0

    def __post_init__(self) -> None:
        weights = (
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if not any(weights) or min(weights) < 0:
            raise ValueError("no weight may be negative, and one must be positive")
        if min(self.volume, self.max_epochs, self.block_words, self.shard_blocks) <= 0:
            raise ValueError(
                "volume, epochs and the sizes of blocks and shards must be positive"
            )

    def weight(self, source: Column, rank: Column) -> Column:
        """Return the weight of ``source``, given its zero-based ``rank``."""
        if isinstance(self.weights, Mapping):
            cases = (
                when(source.eqNullSafe(name), float(w))
                for name, w in self.weights.items()
            )
            return coalesce(*cases, lit(0.0))
        return lit(list(map(float, self.weights)))[rank % len(self.weights)]


@dataclass(frozen=True)
class Mix:
    """A sampled mix of ``docs``.

    Attributes:
        layout: One row per row of ``docs``, with ``row``, ``identity``, ``source``, ``size``,
            ``source_size`` and ``target``.
        spans: One row per document span assigned to a slot, with ``shard``, ``slot``, ``epoch``,
            ``row``, ``identity``, the ``offset`` in the block, ``first_word`` and ``words``.
    """

    docs: DataFrame
    layout: DataFrame
    spans: DataFrame

    def usage(self) -> DataFrame:
        """Return the number of words sampled from each input row.

        The columns are ``doc_id``, ``size``, ``source_size``, ``target``, ``taken`` and ``source``.
        """
        sampled_counts = self.spans.groupBy("row").agg(F.sum("words").alias("taken"))
        return self.layout.join(sampled_counts, "row", "left").select(
            *("identity.doc_id", "size", "source_size", "target"),
            zeroifnull("taken").alias("taken"),
            "source",
        )

    def blocks(self) -> DataFrame:
        """Return one row per block: ``shard``, ``slot``, ``source``, ``epoch`` and ``words``."""

        def extract_spans(words: Column) -> Column:
            return transform(
                "spans", lambda span: span.withField("words", _slice_words(words, span))
            )

        spans = collect_list(struct(*self.spans.drop("row", "identity").columns))
        words = regexp_extract_all("document.text", lit(WORD), 0)
        ordered_words = sort_array(collect_list(struct("offset", "words")))["words"]
        return (
            self._with_documents(
                self.spans.groupBy("identity").agg(spans.alias("spans"))
            )
            .select("document.source", inline(bind(words, extract_spans)))
            .groupBy("shard", "slot", "source", "epoch")
            .agg(flatten(ordered_words).alias("words"))
        )

    def documents(self) -> DataFrame:
        """Return the mix as rows of ``docs``, one per document and epoch in which it is sampled.

        If an epoch samples only some of a document's blocks, ``text`` contains just those words,
        with their original whitespace, and any ``n_chars`` column is updated to match.
        """

        def build_excerpt(words: Column) -> Column:
            span_words = transform("spans", lambda span: _slice_words(words, span))
            return array_join(flatten(span_words), "")

        epoch_spans = self.spans.groupBy("row", "identity", "size", "epoch").agg(
            sort_array(collect_list(struct("first_word", "words"))).alias("spans"),
            F.sum("words").alias("taken"),
        )
        spaced_words = regexp_extract_all("document.text", lit(f"{WORD}{SPACE}*"), 0)
        excerpt = when(col("taken") < col("size"), bind(spaced_words, build_excerpt))
        overrides = {"text": col("excerpt"), "n_chars": length("excerpt")}

        def resolve_column(name: str) -> Column:
            original = col("document")[name]
            return (
                coalesce(overrides[name], original) if name in overrides else original
            ).alias(name)

        sampled_docs = self._with_documents(epoch_spans).select(
            "document", excerpt.alias("excerpt")
        )
        return sampled_docs.select(*map(resolve_column, self.docs.columns))

    def _with_documents(self, df: DataFrame) -> DataFrame:
        return df.join(deduplicate_by_document_key(self.docs, "source"), "identity")


def mix_sources(docs: DataFrame, config: MixConfig) -> Mix:
    """Sample a mix of ``docs`` weighted by ``source``, treating null as a regular source.

    A document's size is its word count. Each source contributes its target, rounded to the nearest
    word, and no word is used more than ``max_epochs`` times. Documents without words, including
    null ones, contribute nothing. Duplicate rows count once per occurrence.
    """
    # Wrap the source in a struct to get a null-safe join and grouping key.
    source_key = struct(col("source").cast("string").alias("source")).alias("origin")
    size = regexp_count(clean_text_column(), lit(WORD)).cast("long").alias("size")
    doc_sizes = materialize(docs.select(document_key("source"), source_key, size))
    sources = materialize(_allocate_quotas(_compute_targets(doc_sizes, config), config))
    layout = materialize(_build_layout(doc_sizes, sources, config))

    block_size = config.block_words
    doc_start = col("end") - col("size")
    block_indices = sequence(
        _div(doc_start, block_size), _div(col("end") - 1, block_size)
    )
    doc_blocks = layout.filter("size > 0").withColumn("block", explode(block_indices))
    block_start = col("block") * block_size
    span_start = greatest(doc_start, block_start)
    span_end = least("end", block_start + col("filled"))
    spans = doc_blocks.join(_fill_slots(sources, config), ["rank", "block"]).select(
        *("shard", "slot", "epoch", "row", "identity", "size"),
        (span_start - block_start).alias("offset"),
        (span_start - doc_start).alias("first_word"),
        (span_end - span_start).alias("words"),
    )
    return Mix(docs, layout, spans.filter("words > 0"))


def permute_index(index: Column, size: Column, *key: Column) -> Column:
    """Map ``index`` through a pseudorandom permutation of ``[0, size)``.

    Uses the swap-or-not shuffle (Hoang, Morris and Rogaway, 2012), which needs no lookup table and
    works for any size: each round pairs up all indices and swaps some of the pairs.
    """

    def swap_or_not(current: Column, round_number: Column) -> Column:
        partner = pmod(pmod(xxhash64(round_number, *key), size) - current, size)
        should_swap = xxhash64(greatest(current, partner), round_number, *key) < 0
        return when(should_swap, partner).otherwise(current)

    return aggregate(
        sequence(lit(1), lit(_SHUFFLE_ROUNDS)), index.cast("long"), swap_or_not
    )


def _div(dividend: Column, divisor: Column | int) -> Column:
    return call_function("div", dividend, lit(divisor))


def _slice_words(words: Column, span: Column) -> Column:
    return F.slice(
        words, (span["first_word"] + 1).cast("int"), span["words"].cast("int")
    )


def _global_aggregate(df: DataFrame, agg_expr: Column) -> Column:
    """Return an aggregate over all rows of the materialized ``df`` as a scalar subquery."""
    return df.agg(agg_expr).scalar()


def _assign_weights(doc_sizes: DataFrame, config: MixConfig) -> DataFrame:
    """Return one row per source with its ``source_size``, ``rank`` by name and ``weight``."""
    sources = doc_sizes.groupBy("origin").agg(
        F.sum("size").alias("source_size"), isnull("origin.source").alias("unnamed")
    )
    return (
        with_running_aggregates(sources, [], ["unnamed", "origin"], {"rank": lit(1)})
        .select("origin", "source_size", (col("rank") - 1).cast("int").alias("rank"))
        .withColumn(
            "weight",
            config.weight(col("origin.source"), col("rank")).cast(_DECIMAL_TYPE),
        )
    )


def _compute_targets(doc_sizes: DataFrame, config: MixConfig) -> DataFrame:
    """Return one row per source with its ``target`` word count, computed by water-filling.

    Sources are exhausted in order of capacity per unit weight. Assuming that any prefix of that
    order is exhausted gives a lower bound on the level (words per unit weight) of the remaining
    sources. The bound is exact for the correct prefix, so the true level is the maximum.
    """
    capacity = col("source_size") * config.max_epochs
    weight = col("weight")
    capacity_ratio = coalesce(
        try_divide(capacity, weight.cast("double")), lit(math.inf)
    )
    weighted_sources = _assign_weights(doc_sizes, config).withColumn(
        "lasts", capacity_ratio
    )
    running_sums = {"used_words": capacity, "used_weight": weight}
    sources = materialize(
        with_running_aggregates(weighted_sources, [], ["lasts", "rank"], running_sums)
    )

    remaining_words = _global_aggregate(
        sources, F.sum("source_size")
    ) * config.volume - (col("used_words") - capacity)
    remaining_weight = _global_aggregate(sources, F.sum(weight)) - (
        col("used_weight") - weight
    )
    level = try_divide(remaining_words, remaining_weight.cast("double")).alias("level")
    levels = sources.filter(weight > 0).select(level)
    allocation = weight.cast("double") * zeroifnull(
        _global_aggregate(levels, F.max("level"))
    )
    return sources.select(
        "origin", "source_size", "rank", least(capacity, allocation).alias("target")
    )


def _allocate_quotas(sources: DataFrame, config: MixConfig) -> DataFrame:
    """Add each source's integer word quota, block and slot counts, and first global draw index."""
    block_size = config.block_words
    source_size = greatest("source_size", lit(1))
    quota = col("quota")
    n_blocks = _div(source_size + block_size - 1, block_size)
    n_draws = _div(quota, source_size) * n_blocks + _div(
        quota % source_size + block_size - 1, block_size
    )
    quotas = sources.withColumn("quota", F.round("target").cast("long"))
    quotas = quotas.withColumns({"blocks": n_blocks, "draws": n_draws})
    running_totals = with_running_aggregates(
        quotas, [], ["rank"], {"so_far": col("draws")}
    )
    return running_totals.withColumn("first_ticket", col("so_far") - col("draws")).drop(
        "so_far"
    )


def _build_layout(
    doc_sizes: DataFrame, sources: DataFrame, config: MixConfig
) -> DataFrame:
    """Assign each row an id and its end offset in its source's shuffled, concatenated documents."""
    shuffled = doc_sizes.withColumn("place", xxhash64("identity", lit(config.seed)))
    doc_offsets = with_running_aggregates(
        shuffled, ["origin"], ["place", "identity"], {"end": col("size")}
    )
    source_lookup = sources.select("origin", "rank", "source_size", "target")
    return lookup_join(doc_offsets, source_lookup, ["origin"], ["place"]).select(
        monotonically_increasing_id().alias("row"),
        *("identity", "origin.source", "rank", "size", "end", "source_size", "target"),
    )


def _allocate_shard_slots(sources: DataFrame, config: MixConfig) -> DataFrame:
    """Return the ``slots`` assigned to each source, identified by ``rank``, in each ``shard``.

    Every draw from a source gets a global index, and a permutation maps those indices to slots.
    This is equivalent to independent multinomial draws conditioned on the totals.
    """
    shard_size = config.shard_blocks
    last_draw = col("draws") - 1
    chunk_start = col("bundle")
    draw_index = col("first_ticket") + col("ticket")
    position = permute_index(draw_index, col("tickets"), lit(config.seed))
    return (
        sources.filter("draws > 0")
        .withColumn("tickets", _global_aggregate(sources, F.sum("draws")))
        .withColumn("bundle", explode(sequence(lit(0), last_draw, lit(shard_size))))
        .repartition(get_shuffle_partitions(sources.sparkSession), "rank", "bundle")
        .withColumn(
            "ticket",
            explode(
                sequence(chunk_start, least(chunk_start + shard_size - 1, last_draw))
            ),
        )
        .select("rank", position.alias("position"))
        .groupBy("rank", _div(col("position"), shard_size).alias("shard"))
        .agg(sort_array(collect_list(col("position") % shard_size)).alias("slots"))
    )


def _fill_slots(sources: DataFrame, config: MixConfig) -> DataFrame:
    """Return each slot's source ``rank``, ``epoch``, ``block`` and word count (``filled``)."""
    shards = with_running_aggregates(
        _allocate_shard_slots(sources, config),
        ["rank"],
        ["shard"],
        {"drawn": F.size("slots")},
    )
    source_lookup = sources.select("rank", "source_size", "quota", "blocks")
    slots = (
        lookup_join(shards, source_lookup, ["rank"], ["shard"])
        .select("*", posexplode("slots").alias("place", "slot"))
        .withColumn("draw", col("drawn") - F.size("slots") + col("place"))
    )
    block_size = config.block_words
    source_size = col("source_size")
    epoch = _div(col("draw"), col("blocks"))
    index_in_epoch = col("draw") % col("blocks")
    # A partial final block stays last in every epoch, so all earlier draws in it are full blocks.
    n_full_blocks = _div(source_size, block_size)
    shuffled_index = permute_index(
        index_in_epoch, n_full_blocks, lit(config.seed), col("rank"), epoch
    )
    remaining_words = (
        least(source_size, col("quota") - epoch * source_size)
        - index_in_epoch * block_size
    )
    return slots.select(
        *("shard", "slot", "rank"),
        epoch.alias("epoch"),
        when(index_in_epoch < n_full_blocks, shuffled_index)
        .otherwise(index_in_epoch)
        .alias("block"),
        least(remaining_words, lit(block_size)).alias("filled"),
    )
