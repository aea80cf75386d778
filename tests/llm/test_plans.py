"""Tests for invariants shared by all corpus plans and for the pipeline that chains them."""

import random

import duckdb
import pytest
from pyspark.sql import DataFrameWriter

import corpus_pipeline
from pairday.llm import plans, plans_sql
from pairday.llm.pieces import decode, load_model
from pairday.storage import materialize
from tests.compare import assert_rows_equal
from tests.llm.corpus import documents, generate_text, with_conflicting_columns, words

PLANS = [
    plans.toxicity_scores,
    plans.texts_without_repeats,
    plans.piece_ids,
    plans.similar_documents,
    plans.document_languages,
    plans.secret_findings,
    plans.url_verdicts,
    plans.exact_copies,
    plans.quality_verdicts,
    plans.source_mix,
]


def write_corpus(docs, data_dir):
    tables = {
        "documents": docs,
        "labels": docs.selectExpr("doc_id", "CAST(doc_id % 2 AS int) AS toxic"),
        "pages": docs.selectExpr(
            "doc_id AS page_id", "'x://' || source AS url", "text AS html"
        ),
    }
    for name, df in tables.items():
        with_conflicting_columns(df).write.parquet(f"{data_dir}/{name}.parquet")
    return str(data_dir)


@pytest.fixture(scope="module")
def corpora(spark, odd_docs, no_docs, tmp_path_factory):
    """Return the directories of the edge-case, all-null and empty corpora, keyed by row count."""
    null_docs = documents(spark, [(None, None, None, None)] * 2)
    return {
        docs.count(): write_corpus(docs, tmp_path_factory.mktemp("corpus"))
        for docs in (odd_docs, null_docs, no_docs)
    }


@pytest.mark.parametrize("plan", PLANS)
def test_plan_preserves_row_count_and_has_stable_schema(spark, corpora, plan):
    results = {
        row_count: plan(spark, data_dir) for row_count, data_dir in corpora.items()
    }
    assert [len(result.toArrow()) for result in results.values()] == list(results)
    assert len({tuple(result.dtypes) for result in results.values()}) == 1


@pytest.mark.parametrize(
    "plan, sql",
    [
        (plans.exact_copies, plans_sql.EXACT_DUPLICATES_SQL),
        (plans.similar_documents, plans_sql.SIMILAR_DOCUMENTS_SQL),
    ],
    ids=["exact_copies", "similar_documents"],
)
def test_plan_matches_reference_sql(spark, sample_data, plan, sql):
    conn = duckdb.connect()
    conn.read_parquet(f"{sample_data}/documents.parquet").create_view("documents")
    assert_rows_equal(plan(spark, sample_data), conn.sql(sql).fetchall())


@pytest.mark.parametrize("plan", [plans.secret_findings, plans.source_mix])
def test_secret_scan_and_source_mix_avoid_python_udfs(
    spark, sample_data, monkeypatch, capsys, plan
):
    write_parquet = DataFrameWriter.parquet

    def explain_and_write(writer, path):
        writer._df.explain()
        write_parquet(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", explain_and_write)
    plan(spark, sample_data).explain()

    output = capsys.readouterr().out
    assert output.count("Physical Plan") > 2
    assert not any(
        node in output for node in ("Python", "Arrow", "Pandas", "RDD", "NestedLoop")
    )


def test_each_pipeline_stage_produces_expected_output(spark, tmp_path):
    rng = random.Random(0)
    clean_rows = [(n, generate_text(rng, 300), "en", "ab"[n % 2]) for n in range(60)]
    dirty_rows = [
        (100, "Too short.", "en", "a"),
        (101, clean_rows[0][1].replace(" ", "### "), "en", "a"),
        (102, *clean_rows[1][1:]),
        (103, clean_rows[2][1] + " One more remark.", "en", "a"),
    ]
    data_dir = write_corpus(documents(spark, clean_rows + dirty_rows), tmp_path)

    stage_dfs = [plans.read_documents(spark, data_dir)]
    for _, stage in corpus_pipeline.STAGES:
        stage_dfs.append(materialize(stage(spark, stage_dfs[-1], data_dir)))

    assert all(df.dtypes == stage_dfs[0].dtypes for df in stage_dfs[:-1])
    ids = [{row.doc_id for row in df.collect()} for df in stage_dfs[:4]]
    assert [before - after for before, after in zip(ids, ids[1:])] == [
        {100, 101},
        {1},
        {103},
    ]
    mixed_rows = stage_dfs[4].collect()
    sizes = [
        sum(len(words(row.text)) for row in mixed_rows if row.source == name)
        for name in "ab"
    ]
    assert sizes == [6000, 12_000]
    decoded_text = decode("ids", load_model(plans.PIECE_MODEL_FILE))
    actual_df = corpus_pipeline.run(spark, data_dir).select("doc_id", decoded_text)
    assert_rows_equal(actual_df, ((row.doc_id, row.text) for row in mixed_rows))


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stage_handles_edge_case_and_empty_tables(spark, corpora, name, stage):
    for row_count, data_dir in corpora.items():
        docs = plans.read_documents(spark, data_dir)
        result = materialize(stage(spark, docs, data_dir))
        assert result.dtypes == docs.dtypes or name == "sentencepiece"
        assert result.count() <= 3 * row_count
