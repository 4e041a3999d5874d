import random
import re

import pytest

from groundtime.llm import decontamination
from groundtime.llm.decontamination import ContainmentConfig
from tests.llm.corpus import make_documents_df, edge_case_rows, make_text, words
from tests.support import sort_rows, limits, get_executed_plan, values

pytestmark = pytest.mark.usefixtures("no_python_in_tasks")

ITEMS_SCHEMA = "item_id bigint, text string"


def shingles(text, width):
    tokens = re.findall(r"[^\W_]+", (text or "").lower())
    return {
        tuple(tokens[start : start + width]) for start in range(len(tokens) - width + 1)
    }


def brute_force(docs, items, threshold_percent):
    doc_shingles = {
        (doc, width): shingles(doc[1], width) for doc in set(docs) for width in (2, 5)
    }
    matches = []
    for item_id, text in set(items):
        width = 5 if shingles(text, 5) else 2
        item_shingles = shingles(text, width)
        for doc in set(docs):
            overlap = len(item_shingles & doc_shingles[doc, width])
            if item_shingles and 100 * overlap >= threshold_percent * len(
                item_shingles
            ):
                matches.append(
                    (
                        doc[0],
                        item_id,
                        len(item_shingles),
                        overlap,
                        overlap / len(item_shingles),
                    )
                )
    return sort_rows(matches)


@pytest.fixture(scope="module")
def planted():
    """Build synthetic items of varying length and documents with full, partial, edited or repunctuated quotes."""
    rng = random.Random(0)
    items = [words(rng, count) for count in [5, 6, 9, 14, 14, 24, 40, 59, 120, 400]]
    texts = [make_text(seed, 200) for seed in range(20)]
    for item in items:
        quotes = [
            item[: len(item) - trim]
            for trim in range(0, len(item) // 2, max(len(item) // 30, 1))
        ]
        quotes += [
            [word.upper() + "," for word in item],
            [*item[:7], "changed", *item[8:]],
            item[:5] * 9,
        ]
        texts += [
            " ".join([*words(rng, 30), *quote, *words(rng, rng.choice([0, 300]))])
            for quote in quotes
        ]
    texts += [
        f"{make_text('long', 50_000)} {' '.join(items[3])}",
        "it says: Quite short!",
        "quite shortly",
    ]
    doc_rows = [
        *enumerate(texts),
        (20, texts[20]),
        (None, texts[21]),
        *edge_case_rows(1000),
    ]
    item_rows = [
        *enumerate(map(" ".join, items)),
        (90, "quite short"),
        (91, None),
        (92, "?!"),
        (None, " ".join(items[2])),
    ]
    return doc_rows, [*item_rows, item_rows[0]]


@pytest.mark.parametrize(
    ("percent", "sizes"),
    [(80, {}), (50, {"broadcast_bytes": 0})],
    ids=["broadcast", "shuffled"],
)
def test_contained_items_match_brute_force(spark, planted, percent, sizes):
    docs, items = planted
    with limits(spark, **sizes):
        matches_df = decontamination.find_contained_items(
            make_documents_df(spark, docs),
            make_documents_df(spark, items, ITEMS_SCHEMA),
            ContainmentConfig(threshold=percent / 100),
        )
        assert values(matches_df) == brute_force(docs, items, percent)


def test_skewed_item_is_salted_without_losing_matches(spark):
    item = make_text("quoted everywhere", 20)
    docs = [
        (doc_id, f"{make_text(doc_id, 30)} {item if doc_id % 4 else ''}")
        for doc_id in range(400)
    ]
    with limits(spark, broadcast_bytes=0, crowded_rows=50):
        matches_df = decontamination.find_contained_items(
            make_documents_df(spark, docs),
            make_documents_df(spark, [(1, item)], ITEMS_SCHEMA),
        )
        assert re.search(
            r"hashpartitioning\(coalesce\(item#.*_salt", get_executed_plan(matches_df)
        )
        assert values(matches_df) == brute_force(docs, [(1, item)], 80)


def test_drop_contaminated_preserves_clean_documents_and_schema(spark, planted):
    rows, items = planted
    docs_df = make_documents_df(spark, rows)
    clean_df = decontamination.drop_contaminated(
        docs_df, make_documents_df(spark, items, ITEMS_SCHEMA)
    )
    contaminated_ids = {doc_id for doc_id, *_ in brute_force(rows, items, 80)}
    assert clean_df.dtypes == docs_df.dtypes
    assert values(clean_df, "doc_id", "text") == sort_rows(
        row for row in rows if row[0] not in contaminated_ids
    )


@pytest.mark.parametrize(
    ("docs", "items"),
    [([], [(1, "a b")]), ([(1, "a b")], [])],
    ids=["no documents", "no items"],
)
def test_empty_input_returns_no_matches(spark, docs, items):
    assert (
        values(
            decontamination.find_contained_items(
                make_documents_df(spark, docs),
                make_documents_df(spark, items, ITEMS_SCHEMA),
            )
        )
        == []
    )
