"""All addresses and numbers in these tests are synthetic."""

import hashlib
import random
import re

import pytest

from groundtime.llm import personal_data, queries
from groundtime.llm.personal_data import BootstrapConfig
from tests.llm.corpus import make_documents_df, edge_case_rows
from tests.support import make_df, sort_rows, limits, values

pytestmark = pytest.mark.usefixtures("no_python_in_tasks")


def digits(value):
    return [int(digit) for digit in re.findall("[0-9]", value)]


def is_card(value):
    luhn_terms = [
        digit * (1 + i % 2) for i, digit in enumerate(reversed(digits(value)))
    ]
    return (
        16 <= len(luhn_terms) <= 19
        and sum(term // 10 + term % 10 for term in luhn_terms) % 10 == 0
    )


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([\x20-]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: 8 <= len(digits(value)) <= 15,
    ),
}


def reference_seeds(text):
    return [
        [
            f"{kind}:{match.start()}:{match.end()}"
            for match in re.finditer(pattern, text or "")
            if is_valid(match[0])
        ]
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
    ]


def discover_values(spark, texts, **options):
    spans_df = personal_data.find_spans(
        make_documents_df(spark, list(enumerate(texts))), **options
    )
    identifier_spans = values(
        spans_df.filter("kind = 'identifier'"), "doc_id", "start", "end"
    )
    return sorted(texts[doc_id][start:end] for doc_id, start, end in identifier_spans)


def test_seed_spans_match_reference_rules(spark, tmp_path):
    rng = random.Random(0)
    parts = [
        "a@b.co",
        "x.y+z",
        "@",
        "1.2.3.4",
        "256",
        "0" * 12,
        ".",
        "-",
        " ",
        "+1 (555) 010-0199",
        "+",
    ]
    parts += [
        "é",
        "🛠",
        "7",
        "4111 1111 1111 1111",
        "4111-1111-1111-1112",
        "_",
        "\n",
        "9" * 12 + ".1.1.1",
    ]
    texts = ["".join(rng.choices(parts, k=12)) for _ in range(400)]
    texts += ["a@b.c_d@e.f", "1 " * 50_000, "a@b.co " * 3000]
    rows = [
        *enumerate(texts),
        *edge_case_rows(1000),
        (0, texts[0]),
        (1, "the same id: c@d.org"),
        (None, "e@f.org"),
    ]
    make_documents_df(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))

    actual = queries.personal_data_spans(spark, str(tmp_path)).collect()
    expected = []
    for doc_id, text in rows:
        spans_by_kind = reference_seeds(text)
        joined_spans = ",".join(span for spans in spans_by_kind for span in spans)
        expected.append(
            (
                doc_id,
                *map(len, spans_by_kind),
                hashlib.sha256(joined_spans.encode()).hexdigest(),
                joined_spans,
            )
        )
    assert sort_rows(
        (*row[:6], re.sub(r",?identifier:\d+:\d+", "", row.spans)) for row in actual
    ) == sort_rows(expected)


def test_bootstrapping_learns_patterns_iteratively_from_seeds(spark):
    handles = [f"user{number}x" for number in range(100, 120)]
    texts = [f"Contact: person{number}@example.org" for number in range(200)]
    texts += [f"contact {handle}" for handle in handles] + [
        f"Login {handle}" for handle in handles
    ]
    texts += [
        "é login K-77-1234.",
        "model B-52H-900 and release 1.10.2",
        "contact us or login later",
    ]
    assert (
        discover_values(spark, texts, bootstrap=BootstrapConfig(iterations=1))
        == handles
    )
    assert discover_values(spark, texts) == sorted([*handles, *handles, "K-77-1234"])
    with limits(spark, broadcast_bytes=0, crowded_rows=50):
        assert discover_values(spark, texts) == sorted(
            [*handles, *handles, "K-77-1234"]
        )


def test_learns_patterns_from_known_values_but_not_duplicates_or_common_words(spark):
    badges = [f"ID-{number}" for number in range(1000, 1012)]
    texts = ["write to one@example.org"] * 50 + ["write to room101"]
    texts += [f"the a{n}@example.org the part-{n}0" for n in range(20)] + [
        f"badge {badge}" for badge in badges
    ]
    assert (
        discover_values(
            spark,
            texts,
            known=make_df(spark, [(badge,) for badge in badges[1:]], "value string"),
        )
        == badges
    )


def test_learned_pattern_matches_digit_groups_as_one_span(spark):
    numbers = [
        "555 010 0199",
        "(555) 010-0198",
        "555 [010] 0197",
        "4111 1111 1111 1112",
        "555010 019600",
    ]
    texts = [f"Contact: person{number}@example.org" for number in range(60)]
    texts += [f"é contact {number}." for number in numbers]
    texts += [
        "contact 555 010 0195 10.0.0.1",
        "contact 4111 1111 1111 1111",
        "contact 1 2",
        "sizes 100 200 300",
    ]
    assert discover_values(spark, texts) == sorted([*numbers, "555 010 0195"])


def test_detects_known_values_regardless_of_format(spark):
    known_values = [
        "555 010 0199",
        "X7",
        "Zoë Roe",
        "Roe",
        "山田",
        r"(a\E*$)",
        "a@b.org",
        "Kim c@d.org",
        "",
        " ",
        None,
    ]
    cases = {
        "🛠 555 010 0199 12, X7 X7.": "🛠 <IDENTIFIER> 12, <IDENTIFIER> <IDENTIFIER>.",
        "Zoë Roe's Roebuck, Roe, AX7, x7": "<IDENTIFIER>'s Roebuck, <IDENTIFIER>, AX7, x7",
        r"山田さん key(a\E*$)s": "<IDENTIFIER>さん key<IDENTIFIER>s",
        "a@b.org or Kim c@d.org": "<EMAIL> or <IDENTIFIER>",
        None: None,
    }
    docs_df = make_documents_df(spark, [*enumerate(cases), (None, "X7"), (None, "X7")])
    spans_df = personal_data.find_spans(
        docs_df, make_df(spark, [(value,) for value in known_values], "value string")
    )
    expected = [*enumerate(cases.values()), *[(None, "<IDENTIFIER>")] * 2]
    assert values(
        personal_data.redact(docs_df, spans_df), "doc_id", "text"
    ) == sort_rows(expected)
    assert spans_df.filter("kind = 'identifier'").count() == 9


def test_learn_patterns_returns_patterns_with_confidence(spark):
    docs_df = make_documents_df(
        spark, [(doc_id, f"Mail: a{doc_id}@example.org") for doc_id in range(9)]
    )
    assert values(personal_data.learn_patterns(docs_df)) == [("mail _", 0.9)]


def test_redaction_changes_only_detected_spans(spark):
    cases = {
        "🛠 a@b.org, é 10.0.0.1.": "🛠 <EMAIL>, é <IP>.",
        "root@10.0.0.1 or +44 20 7946 0000": "<EMAIL> or <PHONE>",
        "4111 1111 1111 1111@b.org!": "<CARD>!",
    }
    docs_df = make_documents_df(
        spark, [*enumerate(cases), (0, next(iter(cases))), *edge_case_rows(10)]
    )
    redacted_df = personal_data.redact(docs_df, personal_data.find_spans(docs_df))
    assert redacted_df.dtypes == docs_df.dtypes
    expected = [
        *enumerate(cases.values()),
        (0, next(iter(cases.values()))),
        *edge_case_rows(10),
    ]
    assert values(redacted_df, "doc_id", "text") == sort_rows(expected)


def test_empty_input_returns_no_rows(spark):
    docs_df = make_documents_df(spark, [])
    assert (
        values(personal_data.redact(docs_df, personal_data.find_spans(docs_df))) == []
    )
