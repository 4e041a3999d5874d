"""All documents in these tests are synthetic, including the personal data they contain."""

import pyarrow.parquet as pq
import pytest
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from groundtime.llm import queries
from groundtime.llm.piece_model import get_tokenizer_path
from groundtime.sources.scratch import stage
from tests.llm.corpus import SYLLABLES, make_documents_df, make_text
from tests.support import arrow_table, sort_rows, values

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
ITEM_TEXT = make_text("item", 30)


@pytest.fixture
def data_dir(tmp_path):
    pq.write_table(
        arrow_table([(1, ITEM_TEXT), (2, None)], "item_id bigint, text string"),
        tmp_path / "benchmark.parquet",
    )
    pq.write_table(arrow_table([], DOCUMENTS_SCHEMA), tmp_path / "documents.parquet")
    return str(tmp_path)


def test_each_stage_affects_only_its_target_rows(spark, data_dir):
    clean = [
        (doc_id, make_text(doc_id, 80, lang), lang)
        for doc_id, lang in enumerate(list(SYLLABLES) * 15)
    ]
    clean += [
        (100, make_text("unlabelled", 50, "de"), None),
        (None, make_text("no id", 50), "en"),
    ]
    clean += [(101, make_text("long", 40_000), "en")]
    rejected = [
        (200, None, "en"),
        (201, "", None),
        (202, "12 + 34", "fr"),
        (203, "точка и запятая", None),
    ]
    duplicates = [(300, clean[0][1], "en"), (301, clean[1][1] + " ein", "de")]
    contaminated_row = (
        400,
        f"{make_text('a', 100)} {ITEM_TEXT} {make_text('b', 100)}",
        "en",
    )
    pii_row = (500, f"{make_text('c', 50)} someone@example.org", "en")
    rows = [*clean, clean[5], *rejected, *duplicates, contaminated_row, pii_row]

    docs_df = make_documents_df(
        spark,
        [(*row, None, None, "extra") for row in rows],
        f"{DOCUMENTS_SCHEMA}, score string",
    )
    dropped_ids = {}
    for name, transform in corpus_pipeline.STAGES[:-1]:
        input_df, docs_df = docs_df, stage(transform(spark, docs_df, data_dir))
        assert docs_df.dtypes == input_df.dtypes
        dropped_ids[name] = sorted(
            doc_id
            for (doc_id,) in set(values(input_df, "doc_id"))
            - set(values(docs_df, "doc_id"))
        )
    assert dropped_ids == {
        "language_id": [200, 201, 202, 203],
        "near_dedup": [300, 301],
        "decontamination": [400],
        "personal_data": [],
    }

    retained_rows = sort_rows([*clean, (500, f"{make_text('c', 50)} <EMAIL>", "en")])
    updated_n_chars = {500: len(retained_rows[-1][1])}
    expected = [
        (doc_id, text, lang or "de", updated_n_chars.get(doc_id), "extra")
        for doc_id, text, lang in retained_rows
    ]
    assert values(docs_df, "doc_id", "text", "lang", "n_chars", "score") == expected
    reference_tokenizer = SentencePieceProcessor(
        model_file=get_tokenizer_path(queries.PIECE_MODEL)
    )
    encoded = values(
        corpus_pipeline.STAGES[-1][1](spark, docs_df, data_dir),
        "doc_id",
        "token_ids",
        "round_trip",
    )
    assert encoded == [
        (doc_id, reference_tokenizer.encode(text), True)
        for doc_id, text, _ in retained_rows
    ]


def test_empty_input_returns_no_rows(spark, data_dir):
    result_df = corpus_pipeline.run(spark, data_dir)
    assert result_df.columns == ["doc_id", "token_ids", "round_trip", "n_tokens"]
    assert values(result_df) == []
