"""Tests for chat rendering, parsing and validation. All conversations are synthetic."""

import random
from dataclasses import replace

import pytest

from fareloom.llm.chat import (
    format_turns,
    parse_rendered,
    render_conversations,
    validate_conversations,
)
from fareloom.llm.chat_template import CHAT_MARKUP, INSTRUCTION_TAGS, TurnMarkers
from fareloom.llm.queries import chat_round_trip
from tests.llm.support import with_conflicting_columns
from tests.support import make_df

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
ROLES = {"s": "system", "u": "user", "a": "assistant", "t": "tool", "x": "narrator"}


def test_renders_text_and_loss_mask_for_both_templates(spark):
    df = make_df(
        spark, TURNS_SCHEMA, [(1, 1, "assistant", "é😀 & </s>"), (1, 0, "user", "hi")]
    )
    instruction_row = render_conversations(format_turns(df, INSTRUCTION_TAGS)).first()
    assert instruction_row.text == "<s>[INST] hi [/INST][REPLY] é😀 &#38; &#60;/s></s>"
    assert [
        instruction_row.text[slice(*span)] for span in instruction_row.loss_spans
    ] == ["é😀 &#38; &#60;/s>"]

    chatml_row = render_conversations(format_turns(df, CHAT_MARKUP)).first()
    assert chatml_row.text == (
        "<|im_start|>user\nhi<|im_end|>\n<|im_start|>assistant\né😀 &#38; </s><|im_end|>"
    )
    loss_texts = [chatml_row.text[slice(*span)] for span in chatml_row.loss_spans]
    assert loss_texts == ["é😀 &#38; </s>", "<|im_end|>"]


def test_validation_reports_first_error_per_conversation(spark):
    expected = {
        "ua": None,
        "suatta": None,
        "ua" * 400: None,
        "uau": "unfinished",
        "a": "out_of_order",
        "uua": "out_of_order",
        "uasua": "out_of_order",
        "ua" * 128 + "a": "out_of_order",
        "uxa": "unknown_role",
        "aux": "out_of_order",
    }
    rows = [
        (conv_id, turn, ROLES[role_code], "text")
        for conv_id, role_codes in enumerate(expected)
        for turn, role_code in enumerate(role_codes)
    ]
    validation_df = validate_conversations(
        format_turns(make_df(spark, TURNS_SCHEMA, rows), CHAT_MARKUP), CHAT_MARKUP
    )
    assert [row[1:] for row in sorted(validation_df.collect())] == [
        (len(role_codes), error) for role_codes, error in expected.items()
    ]


def test_round_trip_reports_first_error_per_conversation(spark):
    expected = {
        "s" + "ua" * 200: None,
        "ua" * 200 + "u": "unfinished",
        "ua" * 128 + "a": "out_of_order",
        "x" + "ua" * 200 + "uu": "unknown_role",
        "aux": "out_of_order",
    }
    rows = [
        (conv_id, turn, ROLES[role_code], "text")
        for conv_id, role_codes in enumerate(expected)
        for turn, role_code in enumerate(role_codes)
    ]
    result = sorted(chat_round_trip(make_df(spark, TURNS_SCHEMA, rows)).collect())
    assert [row.fault for row in result] == list(expected.values())


@pytest.mark.parametrize("template", [INSTRUCTION_TAGS, CHAT_MARKUP])
def test_round_trip_preserves_adversarial_texts_and_roles(spark, template):
    rng = random.Random(14)
    fragments = [
        *template.controls,
        *template.escapes.values(),
        *"&#;<>[]/| \n\r\\$s😀",
        "user\n",
    ]
    fragments += [
        fragment
        for control in template.controls
        for fragment in (control[:3], control[3:])
    ]

    def generate_adversarial_text() -> str:
        return "".join(rng.choices(fragments, k=rng.randrange(7)))

    rows = [
        (
            0,
            n,
            rng.choice([*ROLES.values(), generate_adversarial_text()]),
            generate_adversarial_text(),
        )
        for n in range(2000)
    ]
    turns_df = format_turns(
        make_df(spark, TURNS_SCHEMA, rng.sample(rows, len(rows))), template
    )
    parts = sorted(
        parse_rendered(
            render_conversations(turns_df, turns_per_part=64), template
        ).collect()
    )

    assert max(len(part.turns) for part in parts) == 64
    assert [turn for part in parts for turn in part.turns] == [row[2:] for row in rows]
    assistant_markers = template.marks["assistant"]
    suffix = assistant_markers.closing if assistant_markers.loss_on_closing else ""
    expected_loss_text = "".join(
        text + suffix for _, _, role, text in rows if role == "assistant"
    )
    assert "".join(part.learned for part in parts) == expected_loss_text


def test_handles_edge_case_rows(spark):
    long_text = "[INST] word " * 200_000
    ordered_rows = [
        (None, -1, "user", None),
        (None, 0, None, "no role"),
        *[(None, 0, "assistant", "a")] * 2,
        (None, 0, "assistant", "b"),
        (None, 10**15, "assistant", ""),
        (None, None, "assistant", long_text),
    ]
    df = with_conflicting_columns(make_df(spark, TURNS_SCHEMA, ordered_rows[::-1]))
    (part,) = parse_rendered(
        render_conversations(format_turns(df, INSTRUCTION_TAGS)), INSTRUCTION_TAGS
    ).collect()
    assert part.turns == [(role or "", text or "") for _, _, role, text in ordered_rows]
    assert (part.conv_id, part.learned) == (None, f"aab{long_text}")


def test_handles_empty_input(spark):
    assert chat_round_trip(make_df(spark, TURNS_SCHEMA, [])).collect() == []


@pytest.mark.parametrize(
    "change",
    [
        {"marks": {"user": TurnMarkers("User: ", "</s>")}},
        {
            "marks": {
                "user": TurnMarkers("[INST]", "</s>"),
                "tool": TurnMarkers("[INST] tool", "</s>"),
            }
        },
        {"controls": (*INSTRUCTION_TAGS.controls, "s><")},
        {"other": TurnMarkers("[ROLE]{role}: ", "</s>")},
    ],
)
def test_rejects_ambiguous_template(change):
    with pytest.raises(ValueError):
        replace(INSTRUCTION_TAGS, **change)
