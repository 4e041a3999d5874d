import random
import struct

import pyarrow.parquet as pq
import pytest
from sentencepiece import SentencePieceProcessor

from groundtime.llm import piece_lattice, queries
from groundtime.llm.piece_model import PieceModel, get_tokenizer_path
from tests.llm.corpus import make_documents_df, edge_case_rows, text_array
from tests.support import sort_rows, values


@pytest.fixture(scope="module")
def model_file():
    return get_tokenizer_path(queries.PIECE_MODEL)


@pytest.fixture
def unigram_file(tmp_path):
    """Write a synthetic unigram model with a three-letter alphabet, no byte fallback and many tied scores."""

    def encode_field(field_number, payload):
        return bytes([field_number << 3 | 2, len(payload)]) + payload

    def encode_piece(text, score, piece_type=1):
        return encode_field(
            1,
            encode_field(1, text.encode())
            + b"\x15"
            + struct.pack("<f", score)
            + bytes([0x18, piece_type]),
        )

    rng = random.Random(0)
    multi_char_pieces = {
        rng.choice("▁abc") + "".join(rng.choices("abc", k=rng.randint(1, 4)))
        for _ in range(60)
    }
    pieces = [
        encode_piece(text, -rng.randint(4, 24) / 4)
        for text in [*"▁abc", *sorted(multi_char_pieces)]
    ]
    path = tmp_path / "unigram.model"
    path.write_bytes(
        encode_piece("<unk>", 0, piece_type=2)
        + b"".join(pieces)
        + encode_field(3, encode_field(1, b"identity"))
    )
    return str(path)


def assert_encoding_matches_library(spark, rows, model_path):
    reference_tokenizer = SentencePieceProcessor(model_file=model_path)
    expected = [
        (
            (doc_id, None, True)
            if text is None
            else (
                doc_id,
                ids := reference_tokenizer.encode(text),
                reference_tokenizer.decode(ids) == text,
            )
        )
        for doc_id, text in rows
    ]
    encoded_df = piece_lattice.encode(
        make_documents_df(spark, rows), PieceModel.load(model_path), block_bytes=200_000
    )
    assert values(encoded_df) == sort_rows(expected)


def test_bpe_encoding_matches_sentencepiece(spark, data_root, model_file):
    rng = random.Random(0)
    pieces = list(PieceModel.load(model_file).pieces)
    texts = pq.read_table(data_root / "sf0.001" / "documents.parquet")[
        "text"
    ].to_pylist()
    texts += [
        "\n".join(pieces),
        "".join(rng.choices(pieces, k=5000)),
        "x".join(" " * n for n in range(70)),
    ]
    texts += [
        "a▁b",
        " a",
        "a ",
        "<s> <0x41> <unk>",
        "ﬁ１２\r\n\r\r",
        "=" * 700,
        "ab" * 400,
    ]
    assert_encoding_matches_library(
        spark, [*enumerate(texts), *edge_case_rows(1000)], model_file
    )


def test_viterbi_encoding_matches_sentencepiece(spark, unigram_file):
    rng = random.Random(1)
    texts = ["".join(rng.choices("aaabbbccc x", k=60)) for _ in range(200)] + [
        "".join(rng.choices("abc", k=900))
    ]
    assert not PieceModel.load(unigram_file).ranks_merges
    assert_encoding_matches_library(
        spark, list(enumerate([*texts, "axyzb", "", None])), unigram_file
    )


@pytest.mark.parametrize("model", ["model_file", "unigram_file"])
def test_very_long_words_are_chunked_without_changing_token_ids(spark, request, model):
    model_path = request.getfixturevalue(model)
    rng = random.Random(2)
    texts = [
        "a" * 1_000_001,
        f"b{' ' * 300_003}c",
        "".join(rng.choices("abc", k=50_000)),
    ]
    texts += [f"🛠 é\x00 {'=' * 70_001}{'ab' * 900} cab 🛠"]
    chunks = (
        PieceModel.load(model_path).splitter()(text_array(texts[:3])).values.to_pylist()
    )
    assert max(map(len, chunks)) <= 1024
    assert_encoding_matches_library(spark, list(enumerate(texts)), model_path)


@pytest.mark.parametrize(
    "rows", [[], [(1, ""), (2, None)]], ids=["no rows", "no words"]
)
def test_encodes_empty_input_and_empty_texts(spark, model_file, rows):
    assert_encoding_matches_library(spark, rows, model_file)


def test_decodes_token_ids_to_text(spark, model_file):
    reference_tokenizer = SentencePieceProcessor(model_file=model_file)
    texts = ["", " two  spaces\n", "🛠 点検"]
    cases = [(reference_tokenizer.encode(text), text) for text in texts] + [
        (None, None),
        ([1, *reference_tokenizer.encode("a"), 2], "a"),
    ]
    cases += [
        ([*reference_tokenizer.encode("a"), -1, None, 99_999], "a ⁇  ⁇  ⁇ "),
        ([reference_tokenizer.piece_to_id("<0xFF>")], "�"),
    ]
    cases_df = spark.createDataFrame(cases, "ids array<int>, text string").coalesce(1)
    decoded = cases_df.select(
        "text", piece_lattice.decode("ids", PieceModel.load(model_file))
    ).collect()
    assert [actual for _, actual in decoded] == [text for text, _ in decoded]
