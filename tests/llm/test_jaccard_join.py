import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pairday.llm import jaccard_join
from pairday.llm.divide_skip import InvertedIndex, merge_skip
from pairday.llm.jaccard_join import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicates,
)
from tests.compare import assert_rows_equal
from tests.llm.corpus import documents, make_edge_case_rows, generate_text, words

RESULT_COLUMNS = "doc_id", "n_shingles", "component_id", "n_links"
SETS_STRATEGY = st.lists(
    st.sets(st.integers(0, 25), min_size=1), min_size=1, max_size=12
)


def brute_force_similarity_join(rows, similarity):
    """Yield the expected result for ``(id, text)`` rows using an all-pairs comparison."""
    shingle_sets = []
    for _, text, *_ in rows:
        tokens = [word.encode().lower() for word in words(text)]
        starts = range(max(len(tokens) - similarity.words + 1, bool(tokens)))
        shingle_sets.append(
            {tuple(tokens[start : start + similarity.words]) for start in starts}
        )
    neighbors = [
        [
            j
            for j, b in enumerate(shingle_sets)
            if i != j and a and b
            if 100 * (overlap := len(a & b))
            >= similarity.percent * (len(a) + len(b) - overlap)
        ]
        for i, a in enumerate(shingle_sets)
    ]
    for i, (doc_id, *_) in enumerate(rows):
        visited, frontier = {i}, {i}
        while frontier := {j for k in frontier for j in neighbors[k]} - visited:
            visited |= frontier
        ids = [rows[j][0] for j in visited if rows[j][0] is not None]
        yield doc_id, len(shingle_sets[i]), min(ids, default=None), len(neighbors[i])


def make_near_duplicate_chains(rng, num_docs, num_words):
    """Generate chains of near-duplicates by applying small edits to earlier texts."""
    texts = [generate_text(rng, num_words).split()]
    while len(texts) < num_docs:
        variant = list(rng.choice(texts))
        for _ in range(rng.choice([0, 1, 1, 2])):
            position = rng.randrange(len(variant) + 1)
            variant[position : position + rng.randint(0, 1)] = rng.choices(
                "xyz", k=rng.randint(0, 2)
            )
        texts.append(variant)
    return [" ".join(text) for text in texts]


def make_edited_copies(rng, num_docs, num_words, edit_counts):
    """Yield copies of one text, each with some words replaced by a token unique to that copy.

    The number of replacements per copy is drawn from ``edit_counts``.
    """
    original = generate_text(rng, num_words).split()
    for doc_id in range(num_docs):
        positions = rng.sample(range(num_words), rng.choice(edit_counts))
        yield " ".join(
            f"own{doc_id}" if i in positions else word
            for i, word in enumerate(original)
        )


@settings(deadline=None, derandomize=True)
@given(SETS_STRATEGY, st.integers(1, 12), st.integers(0, 9))
def test_merge_skip_finds_ids_meeting_weight_threshold(sets, min_weight, min_id):
    weights = [1 + len(ids) % 3 for ids in sets]
    totals = Counter(n for ids, weight in zip(sets, weights) for n in [*ids] * weight)
    expected = sorted(
        (n, total) for n, total in totals.items() if total >= min_weight and n >= min_id
    )
    assert (
        list(merge_skip([sorted(ids) for ids in sets], weights, min_weight, min_id))
        == expected
    )


@settings(max_examples=300, deadline=None, derandomize=True)
@given(SETS_STRATEGY, st.sets(st.integers(-3, 30)), st.randoms())
def test_inverted_index_finds_sets_meeting_overlap_threshold(sets, query, rng):
    min_overlaps = [rng.randint(1, 8) for _ in sets]
    index = InvertedIndex([np.array([*tokens]) for tokens in sets])
    matches = index.search(np.array([*query], np.int64), np.array(min_overlaps))
    assert list(matches) == [
        n for n, tokens in enumerate(sets) if len(tokens & query) >= min_overlaps[n]
    ]


@pytest.mark.parametrize("extras", [0, 6])
def test_inverted_index_searches_full_block_of_near_duplicates(extras):
    rng = random.Random(0)
    sets = [
        {*rng.sample(range(100), 90), *rng.sample(range(100, 130), extras)}
        for _ in range(410)
    ]
    index = InvertedIndex([np.array([*tokens]) for tokens in sets[:400]])
    for query in [sets[0], *sets[400:]]:
        matches = index.search(np.array([*query]), np.full(400, 82))
        assert list(matches) == [
            n for n, tokens in enumerate(sets[:400]) if len(tokens & query) >= 82
        ]


@pytest.mark.parametrize(
    "similarity",
    [SimilarityConfig(3, 90), SimilarityConfig(5, 80), SimilarityConfig(1, 50)],
)
def test_join_with_small_blocks_matches_brute_force(
    spark, as_if_large, monkeypatch, similarity
):
    monkeypatch.setattr(jaccard_join, "BLOCK_NODES", 12)
    rng = random.Random(similarity.words)
    shapes = [
        (150, 120),
        (30, 300),
        (30, 40),
        (20, 4),
        *[(3, 60)] * 20,
        *[(1, 50)] * 30,
    ]
    texts = [
        text for shape in shapes for text in make_near_duplicate_chains(rng, *shape)
    ]
    template = generate_text(rng, 100)
    texts += [
        f"{template} {generate_text(rng, length, 'de')}"
        for length in (1, 4, 7, 10, 15, 22) * 4
    ]
    rng.shuffle(texts)
    rows = list(enumerate(texts))

    result_df = find_near_duplicates(documents(spark, rows), similarity)
    components_df = find_near_duplicates(
        documents(spark, rows), similarity, count_links=False
    )

    expected = list(brute_force_similarity_join(rows, similarity))
    assert_rows_equal(result_df.select(*RESULT_COLUMNS), expected)
    assert_rows_equal(
        components_df.select(*RESULT_COLUMNS[:-1]), (row[:-1] for row in expected)
    )


def test_link_counts_include_core_and_non_core_links(spark, as_if_large, monkeypatch):
    monkeypatch.setattr(jaccard_join, "BLOCK_NODES", 25)
    rng = random.Random(3)
    similarity = SimilarityConfig(3, 90)
    texts = [
        *make_edited_copies(rng, 200, 173, range(7)),
        *make_edited_copies(rng, 120, 116, range(1, 4)),
    ]
    rows = list(enumerate(texts + rng.choices(texts, k=60)))

    result_df = find_near_duplicates(documents(spark, rows), similarity)

    assert_rows_equal(
        result_df.select(*RESULT_COLUMNS), brute_force_similarity_join(rows, similarity)
    )


def test_dense_cluster_links_are_counted_without_search(spark, monkeypatch):
    tile_row_counts = []
    original_tiles = jaccard_join._tiles
    num_docs = 3000

    def spy_on_tiles(assignments_df, nodes):
        tiles_df = original_tiles(assignments_df, nodes)
        tile_row_counts.append(tiles_df.count())
        return tiles_df

    monkeypatch.setattr(jaccard_join, "_tiles", spy_on_tiles)
    docs_df = documents(spark, make_edited_copies(random.Random(4), num_docs, 200, [3]))

    result_df = (
        find_near_duplicates(docs_df, SimilarityConfig(3, 80))
        .groupBy("component_id", "n_links")
        .count()
    )

    assert_rows_equal(result_df, [(0, num_docs - 1, num_docs)])
    assert sum(tile_row_counts) < num_docs


def test_similarity_threshold_is_inclusive(spark):
    texts = [" ".join(f"w{n}" for n in range(length)) for length in (11, 12, 14)]
    result_df = find_near_duplicates(
        documents(spark, [*texts, "É a", "é A", "É  A"]), SimilarityConfig(3, 90)
    )
    assert_rows_equal(
        result_df.select("doc_id", "component_id"), enumerate([0, 0, 2, 3, 4, 3])
    )


def test_large_templated_cluster_is_linked_without_pairwise_comparison(spark):
    template = generate_text(random.Random(5), 60)
    num_docs = 30_000
    docs_df = spark.range(num_docs).selectExpr(
        "id AS doc_id", f"concat('{template} no', id) AS text"
    )
    result_df = find_near_duplicates(docs_df).groupBy("component_id", "n_links").count()
    assert_rows_equal(result_df, [(0, num_docs - 1, num_docs)])


def test_edge_case_rows_match_brute_force(odd_docs):
    similarity = SimilarityConfig(3, 90)
    result_df = find_near_duplicates(odd_docs, similarity)
    assert_rows_equal(
        result_df.select(*RESULT_COLUMNS),
        brute_force_similarity_join(make_edge_case_rows(), similarity),
    )

    deduplicated_df = drop_near_duplicates(odd_docs, similarity)
    assert deduplicated_df.columns == odd_docs.columns
    assert_rows_equal(
        deduplicated_df.select("doc_id"),
        zip([*range(1, 9), *range(20, 30), None, -(2**63)]),
    )
