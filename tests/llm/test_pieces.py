import os
import random
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from pairday.llm import plans
from pairday.llm.pieces import Segmenter, decode, encode, load_model
from pairday.sources.tables import read_table
from tests.compare import assert_rows_equal
from tests.llm.corpus import documents, make_edge_case_rows, generate_text

MODEL_FILE = Path(os.environ["TOKENIZER_DIR"], plans.PIECE_MODEL_FILE)
MODEL = load_model(plans.PIECE_MODEL_FILE)
REFERENCE_PROCESSOR = SentencePieceProcessor(model_file=str(MODEL_FILE))
SEGMENTER = Segmenter(MODEL)
EDGE_CASE_TEXTS = [
    *(" " * length + "x" + " " * length for length in range(40)),
    *(unit * 333 for unit in ("a", "ab", "=", "-_", "0", "the", "字", "😀", "\n")),
    "<s> </s> <unk> <0x41> \x00\t\r\n",
    "Zażółć gęślą jaźń. Привет, мир! こんにちは世界 ｆｕｌｌ",
    generate_text(random.Random(0), 400).replace(" ", ""),
]


def load_modified_model(tmp_path, modify_proto):
    """Apply ``modify_proto`` to a copy of the model and load it with both pairday and SentencePiece."""
    proto = ModelProto.FromString(MODEL_FILE.read_bytes())
    modify_proto(proto)
    (tmp_path / "variant.model").write_bytes(proto.SerializeToString())
    reference_processor = SentencePieceProcessor(model_proto=proto.SerializeToString())
    return load_model("variant.model", str(tmp_path)), reference_processor


def test_sample_document_token_ids_match_sentencepiece(spark, sample_data):
    texts = dict(
        read_table(spark, sample_data, "documents").select("doc_id", "text").collect()
    )
    encoded = zip(texts, REFERENCE_PROCESSOR.encode(list(texts.values())))
    expected = [(doc_id, ids, len(ids), True) for doc_id, ids in encoded]
    assert_rows_equal(plans.piece_ids(spark, sample_data), expected)


def test_edge_case_token_ids_match_sentencepiece(spark):
    encoded_df = encode(documents(spark, EDGE_CASE_TEXTS), MODEL).select(
        "doc_id", "ids", "round_trip"
    )
    assert_rows_equal(
        encoded_df,
        [
            (doc_id, ids, True)
            for doc_id, ids in enumerate(REFERENCE_PROCESSOR.encode(EDGE_CASE_TEXTS))
        ],
    )


@settings(max_examples=300, deadline=None, derandomize=True)
@given(st.text("aeinst =-é", min_size=1, max_size=150))
def test_best_path_matches_bpe_across_word_boundaries(text):
    pieces = [piece for chunk in SEGMENTER.best_path(f" {text}") for piece in chunk]
    assert [MODEL.ids[piece] for piece in pieces] == REFERENCE_PROCESSOR.encode(text)


def test_best_path_emits_pieces_incrementally_for_long_words():
    text = generate_text(random.Random(1), 5000).replace(" ", "")
    chunks = ["".join(chunk) for chunk in SEGMENTER.best_path(text)]
    assert "".join(chunks) == text
    assert max(map(len, chunks)) <= 3 * max(map(len, MODEL.ids))


def test_unigram_model_selects_highest_scoring_path(spark, tmp_path):
    def convert_to_unigram(proto):
        rng = random.Random(2)
        proto.trainer_spec.model_type = TrainerSpec.UNIGRAM
        for piece in proto.pieces:
            # Limit score precision so that SentencePiece's float32 sums are exact.
            piece.score = -rng.randint(64, 640) / 64

    model, reference_processor = load_modified_model(tmp_path, convert_to_unigram)
    texts = [*EDGE_CASE_TEXTS, generate_text(random.Random(3), 300, "de")]
    encoded_df = encode(documents(spark, texts), model).select("doc_id", "ids")
    assert_rows_equal(encoded_df, enumerate(reference_processor.encode(texts)))


def test_rejects_model_with_lossy_normalization(tmp_path):
    def enable_whitespace_removal(proto):
        proto.normalizer_spec.remove_extra_whitespaces = True

    with pytest.raises(ValueError, match="lossless"):
        load_modified_model(tmp_path, enable_whitespace_removal)


def test_edge_case_rows_round_trip(odd_docs):
    decoded_df = encode(odd_docs, MODEL).select(
        "doc_id", decode("ids", MODEL), "round_trip"
    )
    assert_rows_equal(
        decoded_df,
        [(doc_id, text or "", True) for doc_id, text, *_ in make_edge_case_rows()],
    )


def test_decode_handles_null_special_and_invalid_ids(spark):
    word_ids = REFERENCE_PROCESSOR.encode("word")
    id_lists = [
        None,
        [],
        [1, *word_ids, 2],
        [*word_ids, None, -1, 10**6],
        [MODEL.byte_ids[0xFF]],
    ]
    ids_df = spark.createDataFrame(
        [(ids,) for ids in id_lists], "ids array<int>"
    ).coalesce(1)
    expected_texts = [None, "", "word", "word" + " ⁇ " * 3, "\ufffd"]
    assert_rows_equal(ids_df.select(decode("ids", MODEL)), zip(expected_texts))
