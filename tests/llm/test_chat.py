"""Tests for chat formatting. All conversations are synthetic."""

import re
from dataclasses import replace
from random import Random

import pytest
from pyspark.sql import functions as F

from marketlens.llm import chat
from tests.comparing import records, to_sorted_rows
from tests.llm.corpus import with_conflicting_columns

ROLES = {"s": "system", "u": "user", "a": "assistant", "t": "tool", "-": None}

HEADER_TEMPLATE = chat.ChatTemplate(
    states={
        "user": chat.RoleState("<|user|>\n", "<|end|>", next_roles=("assistant",)),
        "assistant": chat.RoleState(
            "<|bot|>\n", "<|end|>", ("user",), True, True, closing_loss=True
        ),
    },
    first_roles=("user",),
)


def create_turns_df(spark, rows):
    return spark.createDataFrame(
        rows, "conv_id long, turn long, role string, text string"
    )


def test_segments_and_loss_flags_follow_template(spark):
    turns = create_turns_df(
        spark, [(1, 5, "assistant", "a\\</s>"), (1, 2, "user", "[INST]<|end|>")]
    )
    (default_row,) = records(chat.format_conversations(turns))
    assert default_row["text"] == r"[INST][\INST]<|end|>[/INST][REPLY]a\\<\/s></s>"
    assert [segment["loss"] for segment in default_row["segments"]] == [False] * 4 + [
        True,
        False,
    ]
    (custom_row,) = records(chat.format_conversations(turns, HEADER_TEMPLATE))
    assert (
        custom_row["text"]
        == "<|user|>\n[INST]<\\|end|><|end|><|bot|>\na\\\\</s><|end|>"
    )
    assert [segment["loss"] for segment in custom_row["segments"]] == [False] * 4 + [
        True,
        True,
    ]


def test_arbitrary_text_and_roles_round_trip(spark):
    rng = Random(0)
    fragments = [
        *chat.INSTRUCTION_TEMPLATE.controls(),
        *"\\\n[]</$é\U0001fae8 ",
        "INST",
        "s>",
    ]

    def generate_fuzz_text():
        return "".join(rng.choices(fragments, k=rng.randrange(6)))

    rows = [
        (
            conv_id,
            turn,
            rng.choice([*ROLES.values(), generate_fuzz_text()]),
            generate_fuzz_text() or None,
        )
        for conv_id in range(80)
        for turn in rng.choices([0, 1, 2, 3, None], k=5)
    ]
    rows += rows[:7]
    formatted = chat.format_conversations(create_turns_df(spark, rows))
    parsed = formatted.select(
        "conv_id",
        chat.parse_turns(F.col("text")),
        chat.extract_loss_text(F.col("segments")),
    )
    for conv_id, turns, loss_text in parsed.collect():
        input_turns = [
            (n is None, n, role or "", text or "")
            for c, n, role, text in rows
            if c == conv_id
        ]
        expected = [turn[2:] for turn in sorted(input_turns)]
        assert list(map(tuple, turns)) == expected
        assert loss_text == "".join(
            text for role, text in expected if role == "assistant"
        )


def test_turn_order_validation_reports_first_error(spark):
    cases = {
        "ua": (None, None),
        "suaua": (None, None),
        "au": ("unexpected_role", 0),
        "uua": ("unexpected_role", 10),
        "uasua": ("unexpected_role", 20),
        "uta": ("unknown_role", 10),
        "u-": ("unknown_role", 10),
        "uau": ("unfinished", 20),
    }
    rows = [
        (conv_id, 10 * position, ROLES[role_code], "hi")
        for conv_id, role_codes in enumerate(cases)
        for position, role_code in enumerate(role_codes)
    ]
    rows += [(8, 0, "user", "hi")] * 2 + [(8, 1, "assistant", "ho")]
    rows += [(9, 0, "user", "hi"), (9, None, "assistant", "ho")]
    validated = chat.validate_turn_order(create_turns_df(spark, rows))
    expected = [
        *cases.values(),
        ("repeated_turn_number", 0),
        ("missing_turn_number", None),
    ]
    actual = to_sorted_rows(validated, "conv_id", "valid", "error", "error_turn")
    assert actual == [
        (index, error[0] is None, *error) for index, error in enumerate(expected)
    ]


def test_long_conversation_is_validated_without_collect_list_or_udfs(
    spark, set_conf, capsys
):
    set_conf("spark.sql.adaptive.coalescePartitions.enabled", False)
    role = F.when((F.col("id") % 2 == 0) | (F.col("id") == 70_001), "user").otherwise(
        "assistant"
    )
    columns = {
        "conv_id": F.lit(1),
        "turn": F.col("id"),
        "role": role,
        "text": F.lit("hi"),
    }
    formatted = chat.format_turns(spark.range(100_000).withColumns(columns))
    counts = formatted.groupBy("n_turns", "error_turn").count()
    assert to_sorted_rows(counts) == [(100_000, 70_001, 100_000)]
    formatted.explain()
    assert not re.search("collect_list|Python|Arrow", capsys.readouterr().out)


def test_handles_null_ids_conflicting_columns_and_empty_input(spark):
    turns = create_turns_df(
        spark, [(None, 0, "user", "x" * 2_000_000), (None, 1, "assistant", None)]
    )
    turns = with_conflicting_columns(
        turns, "valid", "segments", "count", "conversation", "previous"
    )
    actual = to_sorted_rows(chat.format_turns(turns), "turn", "valid", "count")
    assert actual == [(0, True, "mine"), (1, True, "mine")]
    formatted = chat.format_conversations(turns)
    assert to_sorted_rows(
        formatted.select("conv_id", F.size(chat.parse_turns(formatted["text"])))
    ) == [(None, 2)]
    assert chat.format_conversations(create_turns_df(spark, [])).collect() == []


@pytest.mark.parametrize("reserved", ["#", "a\\b", "]x", "[INST]x"])
def test_rejects_template_that_cannot_round_trip(reserved):
    with pytest.raises(ValueError):
        replace(chat.INSTRUCTION_TEMPLATE, reserved=(reserved,))
