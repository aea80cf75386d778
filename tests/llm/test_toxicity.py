"""Tests for toxicity scoring. All insults are synthetic test data and target no one."""

import random

from pyspark.sql.functions import col, concat, isnotnull, lit, when

from pairday.llm import plans
from pairday.llm.folding import fold
from pairday.llm.toxicity import Lexicon, learn_lexicon, score_toxicity
from pairday.sources.tables import read_table
from tests.compare import assert_rows_equal, collect_rows
from tests.llm.corpus import documents, generate_text

LEXICON = Lexicon(
    {"idiot": 1.0, "trash": 0.5, "loser": 1.0, "stupid*": 1.0, "stupid fool": 2.0}
)
LABELS_SCHEMA = "doc_id long, toxic int"


def collect_toxicity_scores(spark, texts, lexicon=LEXICON):
    return score_toxicity(documents(spark, texts), lexicon).orderBy("doc_id").collect()


def test_fold_preserves_numbers_and_strips_punctuation():
    assert (
        fold("Room 455, 2024! T3st!!! $tuff$$$ a\u200bb")
        == "room 455 2024 test stuff ab"
    )


def test_detects_obfuscated_terms(spark):
    obfuscated = [
        "1d10t",
        "іdіоt",
        "ＩＤＩＯＴ",
        "id\u00adiot",
        "ídiöt",
        "id!ot!",
        "ΙDΙΟΤ",
        "idiot$$$",
    ]
    rows = collect_toxicity_scores(spark, [*obfuscated, "1o53r", "tr@sh"])
    assert [row.terms for row in rows] == [["idiot"]] * len(obfuscated) + [
        ["loser"],
        ["trash"],
    ]


def test_matches_whole_words_and_prefers_longest_term(spark):
    rows = collect_toxicity_scores(
        spark, ["closer idiotic", "stupidity", "stupid fool", "idiot idiot, idiot"]
    )
    assert [(row.terms, row.n_hits) for row in rows] == [
        ([], 0),
        (["stupid*"], 1),
        (["stupid fool"], 1),
        (["idiot"], 3),
    ]


def test_exception_phrase_suppresses_only_terms_it_contains(spark):
    rows = collect_toxicity_scores(
        spark, ["the Trash-can is full", "take out the trash, you trash", "idiot proof"]
    )
    assert [row.n_hits for row in rows] == [0, 1, 0]


def test_score_is_normalised_by_length(spark):
    short, long = collect_toxicity_scores(
        spark, ["idiot trash" + " word" * 8, "idiot trash" + " word" * 4998]
    )
    assert (short.density, long.density) == (1.5 / 40, 1.5 / 5030)
    assert long.score < 0.01 and short.score > 0.9


def test_learn_lexicon_finds_injected_terms_without_overfitting_duplicates(
    spark, as_if_large
):
    rng = random.Random(1)
    insults = ["zork", "blarg", "quux"]

    def make_toxic_text():
        return " ".join(
            f"{generate_text(rng, 25)} {rng.choice(insults)}" for _ in range(3)
        )

    toxic_texts = [make_toxic_text() for _ in range(20)] + [make_toxic_text()] * 30
    texts = toxic_texts + [generate_text(rng, 80) for _ in range(200)]
    labels = [(doc_id, int(doc_id < len(toxic_texts))) for doc_id in range(len(texts))]

    lexicon = learn_lexicon(
        documents(spark, texts), spark.createDataFrame(labels, LABELS_SCHEMA)
    )

    assert {term for term, weight in lexicon.weights.items() if weight > 0.9} == set(
        insults
    )
    assert (
        len(lexicon.weights.keys() & fold(toxic_texts[-1]).split()) <= len(insults) + 1
    )
    toxic, clean = collect_toxicity_scores(
        spark, [make_toxic_text(), generate_text(rng, 80)], lexicon
    )
    assert toxic.score > 0.8 and clean.score == 0


def test_classifies_held_out_documents_accurately(spark, large_sample_data):
    labelled_df = plans.toxicity_scores(spark, large_sample_data).join(
        read_table(spark, large_sample_data, "labels"), "doc_id"
    )
    positive_rates = dict(
        labelled_df.filter("held_out").groupBy("toxic").avg("predicted").collect()
    )
    assert positive_rates[1] > 0.9 and positive_rates[0] < 0.01


def test_held_out_labels_do_not_leak_into_scores(spark, sample_data, tmp_path):
    flipped_label = when(plans.is_held_out(), 1 - col("toxic")).otherwise(col("toxic"))
    labels_df = read_table(spark, sample_data, "labels").withColumn(
        "toxic", flipped_label
    )
    labels_df.write.parquet(f"{tmp_path}/labels.parquet")
    read_table(spark, sample_data, "documents").write.parquet(
        f"{tmp_path}/documents.parquet"
    )

    expected = collect_rows(plans.toxicity_scores(spark, sample_data))
    assert_rows_equal(plans.toxicity_scores(spark, str(tmp_path)), expected)


def test_edge_case_rows_are_scored_and_edge_case_labels_yield_empty_lexicon(
    spark, odd_docs
):
    labels_df = spark.createDataFrame(
        [(None, 1), (1, 1), (2, None), (5, 0), (5, 0), (99, 1)], LABELS_SCHEMA
    )
    assert learn_lexicon(odd_docs, labels_df).weights == {}

    toxic_docs = odd_docs.withColumn("text", concat("text", lit(" idiot")))
    expected = collect_rows(odd_docs.select("doc_id", isnotnull("text").cast("int")))
    assert_rows_equal(
        score_toxicity(toxic_docs, LEXICON).select("doc_id", "n_hits"), expected
    )
    assert {
        row.score for row in score_toxicity(odd_docs, Lexicon({}, ())).collect()
    } == {0}
