"""Tests for chat layout conversion and template formatting. All conversations are synthetic."""

from __future__ import annotations

import json
import random
from hashlib import sha256
from itertools import batched

import pytest

from freightpaths.llm.chat_layouts import (
    LAYOUTS,
    RepeatedTurns,
    explode_turns,
    convert_records,
    summarize_layouts,
)
from freightpaths.llm.chat_report import format_and_verify
from freightpaths.llm.chat_template import (
    ChatTemplate,
    format_conversations,
    parse_conversations,
)
from tests.support.sql import collect_sorted_rows
from tests.support.world import frame

RECORDS_SCHEMA = "conv_id long, position long, record string"
TURNS_SCHEMA = "conv_id long, position long, index int, role string, text string"


def converted(spark, records: list, layouts=LAYOUTS) -> list[tuple]:
    payloads = [
        json.dumps(record) if isinstance(record, dict | list) else record
        for record in records
    ]
    converted_df = convert_records(
        frame(
            spark,
            RECORDS_SCHEMA,
            *((i, 0, payload) for i, payload in enumerate(payloads)),
        ),
        layouts,
    )
    return [
        (row.layout, list(map(tuple, row.turns)), row.fingerprint)
        for row in converted_df.orderBy("conv_id").collect()
    ]


def test_all_layouts_convert_to_same_turns(spark):
    turns = [("system", "Be brief."), ("user", "Add.\n\n2 and 2"), ("assistant", "4")]
    parts = [
        {"type": "text", "text": "Add."},
        {"type": "image"},
        {"type": "text", "text": "2 and 2"},
    ]
    system_prompt = turns[0][1]
    user_prompt = turns[1][1]
    records = [
        {
            "messages": [{"role": role, "content": text} for role, text in turns],
            "meta": {"source": "x"},
        },
        {
            "system": system_prompt,
            "messages": [
                {"role": "user", "content": parts},
                {"role": "assistant", "content": "4"},
            ],
        },
        {
            "system": system_prompt,
            "conversations": [
                {"from": "human", "value": user_prompt},
                {"from": "gpt", "value": "4"},
            ],
        },
        {
            "system": system_prompt,
            "instruction": "Add.",
            "input": "2 and 2",
            "output": "4",
            "prompt": "rendered",
        },
        {"system": system_prompt, "prompt": user_prompt, "completion": "4"},
        {"system_prompt": system_prompt, "question": user_prompt, "answer": 4},
    ]
    actual = converted(spark, records)
    assert [row[0] for row in actual] == [
        "messages",
        "messages",
        "speakers",
        "instruction",
        "prompt",
        "question",
    ]
    assert all(row[1] == turns for row in actual)
    assert len({row[2] for row in actual}) == len(records)


def test_fingerprint_depends_only_on_field_paths(spark):
    record_a = {"messages": [{"role": "user", "content": "a"}], "id": 1}
    record_b = {
        "id": None,
        "messages": [
            {"content": None, "role": "tool"},
            {"role": None, "content": "\ud800"},
        ],
    }
    (_, _, fingerprint_a), (_, turns, fingerprint_b) = converted(
        spark, [record_a, record_b]
    )
    assert fingerprint_a == fingerprint_b
    assert turns == [("tool", ""), ("", "?")]


def test_unknown_layouts_are_reported_until_declared(spark):
    record = {"log": {"lines": [{"who": {"kind": "bot"}, "said": "hi"}]}}
    actual = converted(spark, [record, [1], None, "", "{broken", "[" * 100_000])
    assert [
        (layout, turns, bool(fingerprint)) for layout, turns, fingerprint in actual
    ] == [(None, [], i < 2) for i in range(6)]
    custom_layouts = {
        "log": [
            RepeatedTurns("log.lines[]", "who.kind", ["said"], {"bot": "assistant"})
        ]
    }
    assert converted(spark, [record], custom_layouts)[0][:2] == (
        "log",
        [("assistant", "hi")],
    )

    converted_df = convert_records(
        frame(
            spark,
            RECORDS_SCHEMA,
            (1, 0, '{"prompt": "a"}'),
            (2, 0, '{"prompt": "b"}'),
            (3, 0, "{}"),
        )
    )
    assert collect_sorted_rows(summarize_layouts(converted_df).drop("fingerprint")) == [
        (None, 1, 0, 3),
        ("prompt", 2, 2, 1),
    ]


def test_formats_text_and_computes_loss_spans(spark):
    turns_df = frame(
        spark,
        TURNS_SCHEMA,
        (1, 1, 0, "assistant", "🙂\\"),
        (1, 0, 0, "user", "</s>[INST]"),
    )
    (row,) = format_conversations(turns_df).collect()
    assert (
        row.formatted
        == r"<|turn|>user<|text|><\/s>[\INST]</s><|turn|>assistant<|text|>🙂\\</s>"
    )
    assert [row.formatted[span.start : span.stop] for span in row.loss_spans] == [
        "🙂\\\\"
    ]


@pytest.mark.parametrize(
    "template", [ChatTemplate(), ChatTemplate("[INST]", "[/INST]", "$.'")]
)
def test_adversarial_texts_and_roles_round_trip(spark, template):
    rng = random.Random(13)
    control_tokens = [
        template.start,
        template.separator,
        template.end,
        *template.reserved,
    ]
    fragments = [
        *control_tokens,
        *(partial for token in control_tokens for partial in (token[:-1], token[1:])),
        *"\\\\<[$1\né🙂",
    ]

    def random_text() -> str:
        return "".join(rng.choices(fragments, k=rng.randint(0, 8)))

    conversations = [
        [
            (rng.choice(["user", "assistant", random_text()]), random_text())
            for _ in range(1 + i % 7)
        ]
        for i in range(150)
    ]
    rows = [
        (conv_id, position, 0, *turn)
        for conv_id, conversation in enumerate(conversations)
        for position, turn in enumerate(conversation)
    ]
    formatted_df = format_conversations(
        frame(spark, TURNS_SCHEMA, *reversed(rows)).repartition(3), template
    )
    for row, conversation in zip(
        parse_conversations(formatted_df, template).orderBy("conv_id").collect(),
        conversations,
        strict=True,
    ):
        assert list(map(tuple, row.turns)) == conversation
        assert row.loss_text == "".join(
            text for role, text in conversation if role == "assistant"
        )
        assert "<s>" not in row.formatted


def test_keeps_edge_case_rows_and_splits_long_conversations(spark, no_broadcast):
    edge_rows = [
        (1, 0, 0, None, None),
        (1, 0, 0, "user", "a"),
        (1, 0, 0, "user", "a"),
        (1, None, 0, "user", "last" * 50_000),
    ]
    long_conv_rows = [
        (conv_id, i, 0, "user", str(i)) for conv_id in (None, 2) for i in range(25)
    ] + [(2, 99, 0, "user", "same")] * 9
    turns_df = (
        frame(spark, TURNS_SCHEMA, *reversed(edge_rows + long_conv_rows))
        .selectExpr("*", "0 AS part")
        .repartition(3)
    )
    parts = (
        parse_conversations(format_conversations(turns_df, max_turns=10))
        .orderBy("conv_id", "part")
        .collect()
    )
    expected_sizes = [
        (None, 0, 10),
        (None, 1, 10),
        (None, 2, 5),
        (1, 0, 4),
        (2, 0, 10),
        (2, 1, 10),
        (2, 2, 10),
        (2, 3, 4),
    ]
    assert [(row.conv_id, row.part, row.n_turns) for row in parts] == expected_sizes
    assert {(row.conv_id, row.n_parts) for row in parts} == {(None, 3), (1, 1), (2, 4)}
    assert [turn.text for row in parts for turn in row.turns] == [
        row[4] or "" for row in long_conv_rows[:25] + edge_rows + long_conv_rows[25:]
    ]


@pytest.mark.parametrize("max_turns", [2, 10])
def test_turns_are_shuffled_once(spark, max_turns):
    turns_df = frame(
        spark,
        TURNS_SCHEMA,
        (0, 0, 0, "user", "a"),
        *((1, i, 0, "user", "b") for i in range(5)),
    )
    plan = (
        format_conversations(turns_df, max_turns=max_turns)
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert plan.count("Exchange hashpartitioning") == 1


def test_empty_input_returns_no_conversations(spark):
    assert (
        format_conversations(
            explode_turns(convert_records(frame(spark, RECORDS_SCHEMA)))
        ).count()
        == 0
    )


def test_stored_text_digests_match_source_records(spark, tmp_path):
    roles = ["user", "assistant", "tool"]
    texts = ["", "</s>[INST] ok [/INST]", "a\\🙂\n", ChatTemplate().end]
    conversations = {
        size: [(roles[i % 3], texts[i % 4]) for i in range(size)]
        for size in (1, 2, 9, 2500)
    }
    conversations[0] = [("assistant", "very long " * 200_000)]
    records = [
        (
            conv_id,
            position,
            json.dumps(
                {"messages": [{"role": role, "content": text} for role, text in turns]}
            ),
        )
        for conv_id, conversation in conversations.items()
        for position, turns in enumerate(batched(conversation, 7))
    ]
    expected = []
    for conv_id, conversation in sorted(conversations.items()):
        transcript = "".join(
            f"{role}\n{text}\n" for role, text in conversation
        ).encode()
        loss_text = "".join(text for role, text in conversation if role == "assistant")
        expected.append(
            (
                conv_id,
                len(conversation),
                sha256(transcript).hexdigest(),
                len(loss_text),
                sha256(loss_text.encode()).hexdigest(),
            )
        )
    report_df = format_and_verify(
        frame(spark, RECORDS_SCHEMA, *records[::-1]), str(tmp_path / "chats")
    )
    assert collect_sorted_rows(report_df.drop("formatted_chars")) == expected
    stored_df = spark.read.parquet(str(tmp_path / "chats"))
    assert (
        stored_df.selectExpr("sum(length(formatted))").first()
        == report_df.selectExpr("sum(formatted_chars)").first()
    )
