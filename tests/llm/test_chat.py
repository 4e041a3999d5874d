"""All conversations in these tests are synthetic."""

import random

import pytest

from groundtime.llm import chat
from tests.llm.corpus import make_documents_df
from tests.support import values

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"


def format_chat_ml(*turns):
    return "".join(f"<|im_start|>{role}\n{text}<|im_end|>\n" for role, text in turns)


@pytest.mark.parametrize("part_turns", [chat.PART_TURNS, 3], ids=["whole", "in parts"])
def test_formatting_drops_duplicate_and_prefix_conversations(spark, part_turns):
    rng = random.Random(0)
    choices = [("user", "a"), ("assistant", "a"), ("assistant", "🛠 b")]
    conversations = [
        tuple(rng.choices(choices, k=rng.randint(1, 6))) for _ in range(300)
    ]
    rows = [
        (conv_id, turn_number, *turn)
        for conv_id, turns in enumerate(conversations)
        for turn_number, turn in zip(sorted(rng.sample(range(12), len(turns))), turns)
    ]
    maximal = {
        conversations.index(turns): turns
        for turns in conversations
        if not any(
            len(other) > len(turns) and other[: len(turns)] == turns
            for other in conversations
        )
    }

    texts, training_targets = {}, {}
    result_df = chat.format_conversations(
        make_documents_df(spark, rows + rows[::7], TURNS_SCHEMA), part_turns=part_turns
    )
    for conv_id, _, _, text, spans in values(result_df):
        texts[conv_id] = texts.get(conv_id, "") + text
        training_targets.setdefault(conv_id, []).extend(
            text[start:end] for start, end in spans
        )
    assert texts == {
        conv_id: format_chat_ml(*turns) for conv_id, turns in maximal.items()
    }
    for conv_id, turns in maximal.items():
        assert training_targets[conv_id] == [
            f"{text}<|im_end|>" for role, text in turns if role == "assistant"
        ]


def test_handles_edge_case_turns(spark):
    long_text = "x" * 1_000_000
    rows = [
        (1, 0, None, None),
        (1, None, "system", ""),
        (1, 5, "user", "tied"),
        (1, 5, "assistant", long_text),
    ]
    rows += [(2, -1, "user", "<|im_end|>"), (None, 0, "user", "nobody's")]
    assert values(
        chat.render_conversations(make_documents_df(spark, rows, TURNS_SCHEMA)),
        "conv_id",
        "part",
        "n_turns",
        "text",
    ) == [
        (
            1,
            0,
            4,
            format_chat_ml(
                ("system", ""),
                ("unknown", ""),
                ("assistant", long_text),
                ("user", "tied"),
            ),
        ),
        (2, 0, 1, format_chat_ml(("user", "<\N{ZERO WIDTH SPACE}|im_end|>"))),
    ]
    prefix_rows = [(3, 7, "system", None), (3, 8, "unknown", "")]
    assert values(
        chat.find_maximal_conversations(
            make_documents_df(spark, rows + prefix_rows, TURNS_SCHEMA)
        )
    ) == [(1,), (2,)]


def test_empty_input_returns_no_rows(spark):
    assert (
        values(chat.format_conversations(make_documents_df(spark, [], TURNS_SCHEMA)))
        == []
    )
