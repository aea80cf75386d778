"""End-to-end tests for every CLI command. The password and hosts are fake test values."""

import os
import random

import pytest

from pairday.llm.cli import main
from pairday.llm.plans import PIECE_MODEL_FILE
from tests.compare import assert_rows_equal
from tests.llm.corpus import documents, generate_text

ORIGINAL = generate_text(random.Random(0), 200)
TEXTS = [ORIGINAL, ORIGINAL, f"{ORIGINAL} More.", "password=madeup123"]


@pytest.fixture(scope="module")
def source(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("cli") / "docs")
    url_expr = "concat('x://', if(doc_id = 3, 'casino', 'news'), '.test/') AS url"
    extra_columns = "doc_id AS page_id", url_expr, "text AS html", "0 AS toxic"
    documents(spark, TEXTS).selectExpr("*", *extra_columns).coalesce(1).write.parquet(
        path
    )
    return path


@pytest.fixture
def run(spark, source, tmp_path):
    def run_command(name, *options, source=source):
        main([name, "--source", source, "--table", f"{tmp_path}/{name}", *options])
        return spark.read.parquet(f"{tmp_path}/{name}")

    return run_command


@pytest.mark.parametrize(
    "name, kept",
    [("quality", [0, 1, 2]), ("exact-copies", [0, 2, 3]), ("near-copies", [0, 3])],
)
def test_filter_commands_write_retained_documents(run, name, kept):
    assert_rows_equal(
        run(name).select("doc_id", "text"), ((doc_id, TEXTS[doc_id]) for doc_id in kept)
    )


def test_scores_and_findings_are_written_for_every_row(run, source, tmp_path):
    assert_rows_equal(run("languages").select("lang_pred"), zip(["en"] * 4))
    assert_rows_equal(run("toxicity", "--labels", source).select("score"), zip([0] * 4))
    assert_rows_equal(run("repeats").filter("text = ''").select("doc_id"), [(1,)])
    assert_rows_equal(run("urls").filter("verdict = 'block'").select("page_id"), [(3,)])
    secrets_df = run("secrets", "--ledger", f"{tmp_path}/ledger")
    assert_rows_equal(
        secrets_df.selectExpr("path.doc_id", "size(findings)"), enumerate([0, 0, 0, 1])
    )


def test_mix_writes_requested_volume(run):
    blocks_df = run("mix", "--weight", "web=2", "--volume", "0.5")
    assert_rows_equal(blocks_df.selectExpr("sum(size(words))"), [(301,)])


def test_encode_decode_round_trip(run, tmp_path):
    model_args = "--model", os.path.join(os.environ["TOKENIZER_DIR"], PIECE_MODEL_FILE)
    run("encode", *model_args)
    assert_rows_equal(
        run("decode", *model_args, source=f"{tmp_path}/encode"), enumerate(TEXTS)
    )
