import random
import re

import pytest
from pyspark.sql.functions import col

from pairday.llm.line_dedup import (
    DedupUnits,
    find_duplicate_spans,
    normalise,
    remove_duplicate_spans,
)
from tests.compare import assert_rows_equal
from tests.llm.corpus import documents, make_edge_case_rows, generate_text

BOILERPLATE_LINE = "All rights reserved by the Example Company."
LINES_ONLY = DedupUnits(passage_chars=None)


def collect_deduplicated(spark, texts, *args):
    return (
        remove_duplicate_spans(documents(spark, texts), *args)
        .orderBy("doc_id")
        .collect()
    )


def make_normalized_words(rng, num_words):
    return generate_text(rng, num_words).lower().replace(".", "").split()


def find_repeated_word_offsets(texts, window_size=51):
    """For each text, yield the start offsets of words in a previously seen window of words."""
    seen = set()
    for text in texts:
        words = list(re.finditer(r"\S+", text))
        offsets = set()
        for start in range(len(words) - window_size + 1):
            window = words[start : start + window_size]
            if (ngram := tuple(word[0].casefold() for word in window)) in seen:
                offsets.update(word.start() for word in window)
            seen.add(ngram)
        yield offsets


def get_removed_word_offsets(row, text):
    removed_offsets = {
        offset for start, end in row.removed for offset in range(start, end)
    }
    return {
        word.start()
        for word in re.finditer(r"\S+", text)
        if removed_offsets >= set(range(*word.span()))
    }


def test_removes_duplicate_lines_ignoring_case_and_whitespace(spark):
    variant = "  ＡＬＬ rights  reserved by the example company.\r"
    first, second = collect_deduplicated(
        spark,
        [f"{BOILERPLATE_LINE}\nok\n{BOILERPLATE_LINE}\nok", f"😀\n{variant}\nok"],
        LINES_ONLY,
    )

    assert first.text == f"{BOILERPLATE_LINE}\nok\nok"
    assert second.text == "😀\nok"
    assert [tuple(span) for span in second.removed] == [(2, 3 + len(variant))]


@pytest.mark.parametrize("tasks", [1, 3])
def test_keeps_first_occurrence_by_rank(spark, tasks):
    rows = [
        (1, BOILERPLATE_LINE, "en", "web"),
        (2, BOILERPLATE_LINE, "en", None),
        (3, f"x\n{BOILERPLATE_LINE}", "en", "books"),
    ]
    duplicates_df = find_duplicate_spans(
        documents(spark, rows).coalesce(tasks), rank=col("source")
    )
    spans_df = duplicates_df.select("identity.doc_id", "start", "end")
    assert_rows_equal(
        spans_df, [(1, 0, len(BOILERPLATE_LINE)), (2, 0, len(BOILERPLATE_LINE))]
    )


def test_paragraph_mode_compares_whole_paragraphs(spark):
    texts = [
        f"{BOILERPLATE_LINE}\nfirst\n\nend",
        f"{BOILERPLATE_LINE}\nsecond\n \n{BOILERPLATE_LINE} first\n\n\nend",
    ]
    results = collect_deduplicated(
        spark, texts, DedupUnits(paragraphs=True, passage_chars=None)
    )
    assert [row.text for row in results] == [
        texts[0],
        f"{BOILERPLATE_LINE}\nsecond\n \nend",
    ]


def test_removes_duplicate_passage_within_line(spark):
    rng = random.Random(2)
    passage = generate_text(rng, 55)
    contexts = [
        (f"{generate_text(rng, 30)} and {n}", f"as {n} {generate_text(rng, 30)}")
        for n in range(4)
    ]
    texts = [f"{prefix} {passage} {suffix}" for prefix, suffix in contexts] + [
        generate_text(rng, 300)
    ]

    actual = [row.text for row in collect_deduplicated(spark, texts)]

    # Every suffix starts with "as", so that word is part of the duplicate span.
    remaining_texts = [
        f"{prefix} {suffix.removeprefix('as ')}" for prefix, suffix in contexts[1:]
    ]
    assert actual == [texts[0], *remaining_texts, texts[-1]]


@pytest.mark.parametrize("length", [50, 51, 52, 200])
def test_fully_removes_unpunctuated_duplicates_over_50_words(spark, length):
    passage = " ".join(make_normalized_words(random.Random(length), length))
    variants = [passage, passage, passage.upper(), passage.replace(" ", " \u00a0")]
    texts = [f"😀 ﬁ{n} {variant} end{n}" for n, variant in enumerate(variants)]

    expected = (
        [texts[0], *(f"😀 ﬁ{n} end{n}" for n in (1, 2, 3))] if length > 50 else texts
    )
    assert [row.text for row in collect_deduplicated(spark, texts)] == expected


def test_removes_duplicate_spanning_partial_sentences_by_rank(spark):
    rng = random.Random(4)
    passage = f"{' '.join(make_normalized_words(rng, 30))}. Then {' '.join(make_normalized_words(rng, 30))}"
    texts = [f"It starts at {n} {passage} {n} ends it." for n in range(2)]

    results = collect_deduplicated(spark, texts, DedupUnits(), -col("doc_id"))

    assert [row.text for row in results] == ["It starts at 0 0 ends it.", texts[1]]


def test_removes_duplicate_in_script_without_spaces(spark):
    # Synthetic passage of random Han characters.
    passage = "".join(map(chr, random.Random(5).sample(range(0x5000, 0x6000), 51)))
    texts = [f"一{passage}二", f"三{passage}五"]
    assert [row.text for row in collect_deduplicated(spark, texts)] == [
        texts[0],
        "三五",
    ]


@pytest.mark.parametrize("punctuated", [False, True])
@pytest.mark.parametrize("tasks", [1, 5])
def test_removes_all_words_found_by_brute_force_window_search(
    spark, as_if_large, punctuated, tasks
):
    rng = random.Random(6)
    pool = [
        (
            generate_text(rng, 200).split()
            if punctuated
            else make_normalized_words(rng, 200)
        )
        for _ in range(30)
    ]
    pool += [["la"] * 200, ["tick", "tock", "tack"] * 70, rng.choices("01", k=200)]
    texts = []
    for doc_id in range(200):
        parts = [
            rng.choice(pool)[rng.randrange(120) :][: rng.randint(40, 110)]
            for _ in range(3)
        ]
        texts.append(
            " ".join([f"text{doc_id}", *(word for part in parts for word in part)])
        )

    results = (
        remove_duplicate_spans(documents(spark, texts).repartition(tasks))
        .orderBy("doc_id")
        .collect()
    )

    expected = list(find_repeated_word_offsets(texts))
    assert sum(map(bool, expected)) > 100
    for row, text, expected_offsets in zip(results, texts, expected, strict=True):
        # Duplicate runs of whole sentences are removed even when shorter than the window.
        assert (
            get_removed_word_offsets(row, text) >= expected_offsets
            if punctuated
            else get_removed_word_offsets(row, text) == expected_offsets
        )


@pytest.mark.parametrize("units", [LINES_ONLY, DedupUnits()])
def test_removed_spans_match_sequential_scan(spark, as_if_large, units):
    rng = random.Random(3)
    pool = (
        [generate_text(rng, rng.randint(1, 30)) for _ in range(150)]
        + [BOILERPLATE_LINE] * 75
        + [""] * 10
    )
    texts = [
        rng.choice("\n ").join(rng.choices(pool, k=rng.randint(0, 9)))
        for _ in range(600)
    ]

    seen = set()
    for row, text in zip(collect_deduplicated(spark, texts, units), texts, strict=True):
        duplicate_offsets = set()
        for content, start, end in units.of(text):
            duplicate_offsets.update(range(start, end) if content in seen else ())
            seen.add(content)
        assert {
            offset for start, end in row.removed for offset in range(start, end)
        } == duplicate_offsets
        assert row.text == "".join(
            c for offset, c in enumerate(text) if offset not in duplicate_offsets
        )
        assert row.removed_chars == len(duplicate_offsets)
    assert normalise(BOILERPLATE_LINE) in seen


def test_returns_one_result_per_edge_case_row(odd_docs):
    rows = make_edge_case_rows()
    duplicate_text = next(text for doc_id, text, *_ in rows if doc_id == 4)
    expected = [
        (doc_id, "" if text == duplicate_text and doc_id != 4 else text)
        for doc_id, text, *_ in rows
    ]
    assert_rows_equal(
        remove_duplicate_spans(odd_docs).select("doc_id", "text"), expected
    )
