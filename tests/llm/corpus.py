"""Helpers for building small synthetic corpora and the edge-case rows that every operator must handle."""

import random
import re

import pyarrow as pa
from pyspark.sql import functions as F

from tests.support import make_df

DOCS_SCHEMA = "doc_id bigint, text string"

# Syllables used to generate synthetic text resembling four different languages.
SYLLABLES = {
    "en": "th he in er an ing ed wh ly ou",
    "de": "sch ein ung ei ch ü keit ver en ß",
    "es": "ción os ll ñ que ar ue do ó ra",
    "fr": "eau é oi que ment è aux ç ier le",
}

# Column names that the operators use internally.
_CLASHING_NAMES = "row kept word count node block part position end kind value item digest spans payload lot".split()


def words(rng, count, language="en"):
    return [
        "".join(rng.choices(SYLLABLES[language].split(), k=rng.randint(1, 4)))
        for _ in range(count)
    ]


def make_text(seed, count, language="en"):
    return " ".join(words(random.Random(seed), count, language))


def edge_case_rows(first_id):
    """Return rows covering null, empty and very long texts, a duplicate row and a null ID."""
    texts = [
        None,
        "",
        " \t\n",
        "one",
        "🛠 点検\x00 İß",
        make_text("long", 60_000),
        "a" * 30_000,
    ]
    rows = list(enumerate(texts, first_id))
    return [*rows, rows[3], (None, "a row without an id")]


def make_documents_df(spark, rows, schema=DOCS_SCHEMA):
    """Build a DataFrame with up to three partitions and extra columns that expose name collisions."""
    return with_clashing_columns(make_df(spark, rows, schema).coalesce(3))


def with_clashing_columns(df):
    return df.withColumns({name: F.lit("extra") for name in _CLASHING_NAMES})


def lowercase_words(text):
    return re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )


def components(ids, edges):
    """Map each ID to the smallest ID in its connected component."""
    component_ids = {node: node for node in ids}
    while unmerged_edges := [
        (a, b) for a, b in edges if component_ids[a] != component_ids[b]
    ]:
        for a, b in unmerged_edges:
            component_ids[a] = component_ids[b] = min(
                component_ids[a], component_ids[b]
            )
    return component_ids


def text_array(texts):
    return pa.array(texts, pa.string())
