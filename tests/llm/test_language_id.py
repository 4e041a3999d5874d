import zlib

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from groundtime.llm import language_id, queries
from tests.llm.corpus import SYLLABLES, make_documents_df, edge_case_rows, make_text
from tests.support import get_executed_plan, values

LABELLED_SCHEMA = "doc_id bigint, text string, lang string"


def labelled_rows(count):
    languages = list(SYLLABLES) * (count // len(SYLLABLES))
    return [
        (doc_id, make_text(doc_id, 40, language), language)
        for doc_id, language in enumerate(languages)
    ]


@pytest.fixture(scope="module")
def model(spark):
    invalid_rows = [(900, None, "xx"), (901, "12 34", "yy"), (902, "no label", None)]
    return language_id.fit(
        make_documents_df(spark, labelled_rows(400) + invalid_rows, LABELLED_SCHEMA),
        sample_per_side=40,
    )


def test_predicts_language_of_held_out_documents(spark, sample_dir):
    labels = {
        row["doc_id"]: row["lang"]
        for row in pq.read_table(f"{sample_dir}/documents.parquet").to_pylist()
    }
    actual = queries.document_languages(spark, sample_dir).collect()
    assert sorted(row.doc_id for row in actual) == sorted(labels)
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2)
        for row in actual
    )
    is_correct = [row.lang_pred == labels[row.doc_id] for row in actual if row.held_out]
    assert sum(is_correct) >= 0.99 * len(is_correct)


def test_held_out_labels_do_not_leak_into_training(spark):
    docs_df = make_documents_df(spark, labelled_rows(80), LABELLED_SCHEMA)
    relabelled_df = docs_df.withColumn(
        "lang", F.when(queries.held_out(4), "secret").otherwise(F.col("lang"))
    )
    assert values(
        queries.with_languages(relabelled_df), "doc_id", "lang_pred"
    ) == values(docs_df, "doc_id", "lang")


def test_classifies_between_language_families_then_within_each_family(model):
    germanic, romance = ("de", "en"), ("es", "fr")
    assert set(model.machines) == {
        (germanic, romance),
        (("de",), ("en",)),
        (("es",), ("fr",)),
    }


def test_handles_edge_cases_and_scores_long_text_without_truncation(spark, model):
    mostly_french = f"{make_text(1, 2000, 'de')} {make_text(2, 20_000, 'fr')}"
    docs_df = make_documents_df(
        spark,
        [
            *edge_case_rows(0),
            (10, "12 ½ ?!"),
            (11, mostly_french),
            (12, "точка и запятая"),
        ],
    )
    predictions_df = language_id.identify_languages(
        docs_df.withColumn("score", F.lit("extra")), model
    )
    actual = predictions_df.collect()
    predictions = {row.doc_id: (row.lang_pred, row.score) for row in actual}
    assert len(actual) == docs_df.count()
    assert [predictions[doc_id] for doc_id in (0, 1, 2, 10)] == [("und", 0.0)] * 4
    assert (predictions[5][0], predictions[11][0]) == ("en", "fr")
    assert predictions[12][0] in SYLLABLES
    assert 0 < predictions[12][1] < 0.35 < 0.9 < predictions[5][1] <= 1
    assert (
        get_executed_plan(predictions_df.filter("score > 0.5")).count("ArrowEvalPython")
        == 1
    )


@pytest.mark.parametrize(
    ("rows", "expected"), [([], ("und", 0.0)), ([(1, "abc", "tlh")], ("tlh", 1.0))]
)
def test_handles_fewer_than_two_languages(spark, rows, expected):
    model = language_id.fit(make_documents_df(spark, rows, LABELLED_SCHEMA))
    assert values(
        language_id.identify_languages(make_documents_df(spark, [(1, "text")]), model),
        "lang_pred",
        "score",
    ) == [expected]
    assert (
        values(language_id.identify_languages(make_documents_df(spark, []), model))
        == []
    )
