"""Round-trip tests for chat formatting and parsing, using synthetic turns."""

import hashlib
import random
import re
from dataclasses import astuple

import pytest
from pyspark.sql.functions import col, inline

from reeltally.llm.chat import (
    ChatTemplate,
    format_chats,
    format_whole_chats,
    parse_turns,
)
from reeltally.llm.chat_audit import chat_digests
from tests.llm.corpus import with_extra_columns
from tests.support import assert_same_rows, get_physical_plan

TURN_SCHEMA = "conv_id long, turn long, role string, text string"


def compute_expected_digests(rows: list[tuple]) -> list[tuple]:
    """Compute the expected digests directly from the input rows, without a template."""
    chats: dict = {}
    for conv_id, turn, role, text in rows:
        chats.setdefault(conv_id, []).append(
            (turn is None, turn or 0, role or "", text or "")
        )
    expected = []
    for conv_id, turns in chats.items():
        lines = "".join(f"{role}\n{text}\n" for *_, role, text in sorted(turns))
        loss_text = "".join(
            text for *_, role, text in sorted(turns) if role == "assistant"
        )
        hashes = [
            hashlib.sha256(text.encode()).hexdigest() for text in (lines, loss_text)
        ]
        expected.append((conv_id, len(turns), hashes[0], len(loss_text), hashes[1]))
    return expected


def test_turns_are_sorted_merged_escaped_and_masked(spark):
    rows = [
        (1, 2, "assistant", "a</s>"),
        (1, 0, "user", "é <b>"),
        (1, 1, "user", r"[\INST]"),
    ]

    [chat] = format_chats(spark.createDataFrame(rows, TURN_SCHEMA)).collect()

    prompt = r"<s>[INST]user[/INST]é <b><sep>[\\INST]</s>[INST]assistant[/INST]"
    answer = r"a<\/s>"
    assert chat.text == f"{prompt}{answer}</s>"
    assert [tuple(span) for span in chat.loss] == [(len(prompt.encode()), len(answer))]


def test_adversarial_and_edge_case_turns_round_trip(spark):
    rng = random.Random(0)
    fragments = [
        *astuple(ChatTemplate()),
        "<",
        "[",
        "\\",
        "/s>",
        "INST]",
        "s>",
        "\n",
        "😀",
        "$1",
        " ",
    ]
    roles = ["user", "assistant", "assistant", None, "[/INST]<"]
    rows = [
        (
            rng.choice([None, *range(60)]),
            rng.choice([None, -1, 5000, *range(6)]),
            rng.choice(roles),
            (
                "".join(rng.choices(fragments, k=rng.randrange(8)))
                if rng.random() < 0.9
                else None
            ),
        )
        for _ in range(600)
    ]
    rows += rows[:20] + [(100, 0, "assistant", "long\\" * 300_000)]
    rows += [(101, turn, rng.choice(roles), str(turn)) for turn in range(10_000)]
    turns = with_extra_columns(
        spark.createDataFrame(rows, TURN_SCHEMA), "turns segment loss"
    )

    result = chat_digests(turns)

    assert_same_rows(
        result.drop("formatted_chars").collect(), compute_expected_digests(rows)
    )
    assert not re.search("Python|Pandas|Arrow", get_physical_plan(result))
    assert chat_digests(turns.limit(0)).collect() == []


def test_output_depends_only_on_relative_turn_order(spark):
    numberings = [(0, 1, 2), (-1, 0, 1), (4095, 4096, 10**12), (5, 9000, None)]
    messages = [("user", "Hello"), ("user", "Anyone?"), ("assistant", "Yes.")]
    rows = [
        (n, turn, *msg)
        for n, turns in enumerate(numberings)
        for turn, msg in zip(turns, messages)
    ]

    chats = format_chats(spark.createDataFrame(rows, TURN_SCHEMA)).collect()

    text = "<s>[INST]user[/INST]Hello<sep>Anyone?</s>[INST]assistant[/INST]Yes.</s>"
    assert [(chat.segment, chat.text) for chat in chats] == [(0, text)] * len(
        numberings
    )


def test_bounded_segments_concatenate_to_full_text_for_any_turn_numbering(spark):
    roles = ["user", "user", "assistant", "assistant", "assistant"]
    rows = [(None, n % 3 or None, roles[n % 5], f"é{n % 90:02}") for n in range(300)]
    rows += [(1, 0, "assistant", "the same")] * 96 + [
        (2, turn, "user", "fine") for turn in range(16)
    ]
    rows += [(3, turn * 10**6, roles[turn % 5], "</s>") for turn in range(81)]
    turns = spark.createDataFrame(rows, TURN_SCHEMA)
    full_chats = format_chats(turns).drop("segment").collect()

    segments = format_chats(turns, segment_turns=16).orderBy("segment").collect()

    for chat in full_chats:
        chat_segments = [row for row in segments if row.conv_id == chat.conv_id]
        assert [row.segment for row in chat_segments] == list(
            range({None: 19, 1: 6, 2: 1, 3: 6}[chat.conv_id])
        )
        assert "".join(row.text for row in chat_segments) == chat.text
    assert (
        max(row.text.count("<sep>") + row.text.count("[INST]") for row in segments)
        == 16
    )
    assert_same_rows(format_whole_chats(turns, segment_turns=16).collect(), full_chats)


def test_digests_very_long_conversation_without_python_udfs(spark):
    rows = [
        (None, turn, "assistant", f"é{turn}</s>") for turn in (None, *range(-9, 20_000))
    ]
    rows += [(1, turn * 500, "user", None) for turn in range(200)] + [
        (2, 0, "assistant", "short")
    ]

    result = chat_digests(spark.createDataFrame(rows, TURN_SCHEMA))

    digests = {row.conv_id: row for row in result.collect()}
    assert not re.search("Python|Pandas|Arrow", get_physical_plan(result))
    assert_same_rows(
        [row[:-1] for row in digests.values()], compute_expected_digests(rows)
    )
    body = "<sep>".join(row[3].replace("<", "<\\") for row in rows if row[0] is None)
    assert digests[None].formatted_chars == len(f"<s>[INST]assistant[/INST]{body}</s>")


def test_typical_conversations_require_one_shuffle(spark):
    turns = spark.createDataFrame(
        [(1, 0, "user", "a"), (1, 1, "assistant", "b")], TURN_SCHEMA
    )
    assert get_physical_plan(chat_digests(turns)).count("hashpartitioning") == 1


def test_custom_template_round_trips(spark):
    template = ChatTemplate("<|begin|>", "<|role|>", "<|says|>", "<|and|>", "<|end|>")
    turns = spark.createDataFrame(
        [(1, 0, "user", "<|end|>"), (1, 1, "user", "")], TURN_SCHEMA
    )
    parsed = format_chats(turns, template).select(
        inline(parse_turns(col("text"), template))
    )
    assert list(map(tuple, parsed.collect())) == [("user", "<|end|>"), ("user", "")]


@pytest.mark.parametrize("end", ["<s>", "<s>>", "\n", "a<b", "<\\e>"])
def test_rejects_ambiguous_templates(end):
    with pytest.raises(ValueError):
        ChatTemplate(end=end)
