import random
from collections import Counter
from dataclasses import replace
from statistics import variance

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from pairday.llm.mixing import MixConfig, mix_sources, permute_index
from tests.compare import assert_rows_equal, collect_rows
from tests.llm.corpus import documents, make_edge_case_rows, words

RECIPE = MixConfig((1, 2, 3), block_words=16, shard_blocks=20)


def compute_capped_targets(sizes):
    """Compute source targets for cyclic weights 1, 2, 3, redistributing any excess over three epochs."""
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    uncapped_weights = {source: 1 + i % 3 for i, source in enumerate(sorted_sources)}
    targets = {}
    while True:
        scale = (sum(sizes.values()) - sum(targets.values())) / sum(
            uncapped_weights.values()
        )
        capped_sources = [
            source
            for source, weight in uncapped_weights.items()
            if weight * scale > 3 * sizes[source]
        ]
        if not capped_sources:
            return targets | {
                source: weight * scale for source, weight in uncapped_weights.items()
            }
        for source in capped_sources:
            targets[source] = 3 * sizes[source]
            del uncapped_weights[source]


def assert_on_target(usage_df, rows):
    sizes, sampled_counts = Counter(), Counter()
    for _, text, _, source in rows:
        sizes[source] += len(words(text))
    targets = compute_capped_targets(sizes)
    usage_rows = usage_df.collect()
    assert Counter(row[:2] for row in usage_rows) == Counter(
        (r[0], len(words(r[1]))) for r in rows
    )
    for row in usage_rows:
        assert row.source_size == sizes[row.source] and 0 <= row.taken <= 3 * row.size
        assert row.target == pytest.approx(targets[row.source])
        sampled_counts[row.source] += row.taken
    assert all(
        abs(sampled_counts[source] - target) <= 0.5
        for source, target in targets.items()
    )


@pytest.fixture(scope="module")
def rows():
    """Return document rows in which each word encodes its document ID and position."""
    rng = random.Random(0)
    sources = (
        ["hot"] * 300 + ["Z", "é", "a", None] * 60 + ["tiny", "small", "small", "small"]
    )
    return [
        (
            doc_id,
            " ".join(f"{doc_id}:{position}" for position in range(rng.randrange(90))),
            "en",
            source,
        )
        for doc_id, source in enumerate(sources)
    ]


@pytest.fixture(scope="module")
def mix(spark, rows):
    return mix_sources(documents(spark, rows), RECIPE)


@pytest.mark.parametrize("size", [1, 2, 7, 1000])
def test_permute_index_produces_permutation(spark, size):
    permuted_df = spark.range(size).select(permute_index(col("id"), lit(size), lit(5)))
    positions = [position for (position,) in permuted_df.collect()]
    assert sorted(positions) == list(range(size))
    assert sum(position == i for i, position in enumerate(positions)) < 8


def test_each_source_meets_its_target(mix, rows):
    assert_on_target(mix.usage(), rows)


def test_meets_targets_with_thousands_of_sources(spark, as_if_large):
    rng = random.Random(1)
    rows = [
        (n, "a " * rng.choice([0, 1, 3, 20, 200]), "en", f"s{n % 2500}")
        for n in range(3000)
    ]
    assert_on_target(mix_sources(documents(spark, rows), RECIPE).usage(), rows)


def test_blocks_and_documents_match_reported_usage(mix, rows):
    blocks = mix.blocks().collect()
    word_counts = Counter(word for block in blocks for word in block.words)

    assert word_counts == Counter(
        word for row in mix.documents().collect() for word in words(row.text)
    )
    sampled_counts = Counter(int(word.split(":")[0]) for word in word_counts.elements())
    assert_rows_equal(
        mix.usage().select("doc_id", "taken"),
        ((doc_id, sampled_counts[doc_id]) for doc_id, *_ in rows),
    )
    counts_per_epoch = Counter(
        (word, block.epoch) for block in blocks for word in block.words
    )
    assert max(counts_per_epoch.values()) == 1 and max(word_counts.values()) == 3

    assert sorted(20 * block.shard + block.slot for block in blocks) == list(
        range(len(blocks))
    )
    partial_block_counts = Counter(
        (block.source, block.epoch) for block in blocks if len(block.words) != 16
    )
    assert max(partial_block_counts.values()) == 1
    assert mix.documents().filter("n_chars != length(text)").isEmpty()


def test_per_shard_counts_have_multinomial_variance(mix):
    blocks = mix.blocks().collect()
    counts = Counter(block.shard for block in blocks if block.source == "hot")
    proportion = counts.total() / len(blocks)
    sample_variance = variance(counts[shard] for shard in range(len(blocks) // 20))
    assert sample_variance == pytest.approx(20 * proportion * (1 - proportion), rel=0.4)


def test_mix_depends_on_seed_not_row_order_or_partitioning(
    spark, rows, mix, as_if_large
):
    docs_df = documents(spark, rows[::-1]).repartition(3)
    assert_rows_equal(mix_sources(docs_df, RECIPE).blocks(), collect_rows(mix.blocks()))
    reseeded = mix_sources(docs_df, replace(RECIPE, seed=1))
    assert set(collect_rows(reseeded.usage())) != set(collect_rows(mix.usage()))


def test_named_weights_exclude_unlisted_sources(spark, rows):
    config = replace(RECIPE, weights={"hot": 3, None: 1}, volume=0.5)
    usage_df = mix_sources(documents(spark, rows), config).usage()
    total_words = sum(len(words(text)) for _, text, *_ in rows)
    sampled_counts = dict(
        usage_df.filter("taken > 0").groupBy("source").sum("taken").collect()
    )
    assert sampled_counts == pytest.approx(
        {"hot": total_words * 3 / 8, None: total_words / 8}, abs=0.5
    )


def test_mixes_edge_case_rows(odd_docs):
    mix = mix_sources(odd_docs, MixConfig((1, 2, 3)))
    assert_on_target(mix.usage(), make_edge_case_rows())
    mixed_df = mix.documents()
    assert mixed_df.dtypes == odd_docs.dtypes
    total_sampled = mix.usage().agg(F.sum("taken")).first()[0]
    assert sum(len(words(row.text)) for row in mixed_df.collect()) == total_sampled
