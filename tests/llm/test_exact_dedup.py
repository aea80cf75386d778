import random
from collections import defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import xxhash64

from pairday.llm import exact_dedup
from pairday.llm.exact_dedup import (
    TrieNode,
    drop_exact_duplicates,
    find_exact_duplicates,
)
from tests.compare import assert_rows_equal, collect_rows
from tests.llm.corpus import documents, make_edge_case_rows


def expected_duplicate_groups(rows, keep_largest):
    ids_by_text = defaultdict(list)
    for doc_id, text, *_ in rows:
        ids_by_text[text or ""].append(doc_id)
    for ids in ids_by_text.values():
        ids.sort(key=lambda n: (n is None, n and (-n if keep_largest else n)))
        yield from (
            (doc_id, ids[0], len(ids), rank == 0) for rank, doc_id in enumerate(ids)
        )


def assert_deduplicated(docs_df, rows, keep_largest):
    expected = list(expected_duplicate_groups(rows, keep_largest))
    assert_rows_equal(
        find_exact_duplicates(docs_df, keep_largest).drop("sha256"), expected
    )

    deduplicated_df = drop_exact_duplicates(docs_df, keep_largest)
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert set(collect_rows(deduplicated_df)) <= set(collect_rows(docs_df))
    assert_rows_equal(
        deduplicated_df.select("doc_id"), [(row[0],) for row in expected if row[-1]]
    )


@settings(deadline=None, derandomize=True)
@given(st.lists(st.text("ab", max_size=6).map(str.encode), max_size=40))
def test_trie_is_compressed_and_keeps_min_owner_per_key(keys):
    root = TrieNode()
    terminals = [root.insert(key, -i) for i, key in enumerate(keys)]

    min_owner_by_key = {key: -i for i, key in enumerate(keys)}
    assert [node.owner for node in terminals] == [min_owner_by_key[key] for key in keys]
    nodes = list(root.children.values())
    for node in nodes:
        assert node.owner is not None or len(node.children) > 1
        nodes += node.children.values()


@pytest.mark.parametrize("keep_largest", [False, True])
@pytest.mark.parametrize("collide", [False, True])
def test_only_byte_identical_texts_are_duplicates(
    spark, as_if_large, monkeypatch, keep_largest, collide
):
    if collide:
        monkeypatch.setattr(
            exact_dedup, "_content_hash", lambda content: xxhash64(content) % 2
        )
    rng = random.Random(0)
    texts = ["".join(rng.choices("aA é", k=rng.randint(0, 4))) for _ in range(600)] + [
        "hot"
    ] * 300
    rng.shuffle(texts)
    rows = list(enumerate(texts))
    assert_deduplicated(documents(spark, rows), rows, keep_largest)


@pytest.mark.parametrize("keep_largest", [False, True])
def test_deduplicates_edge_case_rows(odd_docs, keep_largest):
    assert_deduplicated(odd_docs, make_edge_case_rows(), keep_largest)
