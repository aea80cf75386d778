import random

import pyarrow as pa
from pyspark.sql.functions import avg, col, when

from pairday.llm import plans
from pairday.llm.language_id import fit_filters, identify_languages
from pairday.sources.tables import read_table
from tests.compare import assert_rows_equal, collect_rows
from tests.llm.corpus import documents, make_edge_case_rows, generate_text


def collect_language_predictions(spark, texts, filters):
    return (
        identify_languages(documents(spark, texts), filters).orderBy("doc_id").collect()
    )


def test_identifies_languages_despite_mixed_language_training_data(spark):
    rng = random.Random(0)
    languages = ["en", "de", "ru"]
    rows = [
        (
            doc_id,
            f"{generate_text(rng, 200, lang)} {generate_text(rng, 20, rng.choice(languages))}",
            lang,
        )
        for doc_id, lang in enumerate(languages * 30)
    ]
    filters = fit_filters(documents(spark, rows))

    predictions = collect_language_predictions(
        spark, [generate_text(rng, 4, lang).upper() for lang in languages * 20], filters
    )

    assert [row.lang_pred for row in predictions] == languages * 20


def test_supports_language_masks_wider_than_one_byte(spark):
    rng = random.Random(1)
    alphabets = {
        f"l{n}": [chr(0x4E00 + 5 * n + k) for k in range(8)] for n in range(20)
    }

    def sample_text(lang):
        return "".join(rng.choices(alphabets[lang], k=2000))

    filters = fit_filters(
        documents(spark, [(0, sample_text(lang), lang) for lang in alphabets])
    )

    predictions = collect_language_predictions(
        spark, list(map(sample_text, alphabets)), filters
    )
    assert [row.lang_pred for row in predictions] == list(alphabets)


def test_coverage_corrects_for_false_positives_in_saturated_filter(spark):
    rng = random.Random(2)
    high_entropy_text = "".join(chr(rng.randint(0x4E00, 0x9000)) for _ in range(1500))
    rows = [(0, high_entropy_text, "varied"), (1, generate_text(rng, 20, "de"), "de")]
    filters = fit_filters(documents(spark, rows), slot_bits=12)
    assert (
        filters.languages == ["varied", "de"] and filters.false_positive_rates[0] > 0.6
    )

    ((saturated_coverage, german_coverage),) = filters.coverage(
        pa.array([generate_text(rng, 3000, "de")])
    )

    assert saturated_coverage < 0.25 < german_coverage


def test_classifies_held_out_documents_without_label_leakage(
    spark, sample_data, tmp_path
):
    docs_df = read_table(spark, sample_data, "documents")
    masked_df = docs_df.withColumn(
        "lang", when(plans.is_held_out(), "xx").otherwise(col("lang"))
    )
    masked_df.write.parquet(f"{tmp_path}/documents.parquet")

    predictions_df = plans.document_languages(spark, sample_data)

    assert_rows_equal(
        plans.document_languages(spark, str(tmp_path)), collect_rows(predictions_df)
    )
    is_correct = (col("lang") == col("lang_pred")).cast("int")
    assert (
        predictions_df.filter("held_out")
        .join(docs_df, "doc_id")
        .agg(avg(is_correct))
        .first()[0]
        > 0.99
    )


def test_edge_case_rows_get_trained_language_unless_text_has_no_letters(
    spark, odd_docs, no_docs
):
    filters = fit_filters(odd_docs)
    predictions_df = identify_languages(odd_docs, filters)
    expected = [
        (doc_id, not (text or "").strip(), True)
        for doc_id, text, *_ in make_edge_case_rows()
    ]
    assert_rows_equal(
        predictions_df.selectExpr(
            "doc_id", "lang_pred = 'und'", "score BETWEEN 0 AND 1"
        ),
        expected,
    )

    fallback_predictions = collect_language_predictions(
        spark, ["12 + 3 😀", "שלום"], filters
    )
    assert [tuple(row) for row in fallback_predictions] == [(0, "und", 0), (1, "en", 0)]
    assert tuple(
        collect_language_predictions(spark, ["word"], fit_filters(no_docs))[0]
    ) == (0, "und", 0)
