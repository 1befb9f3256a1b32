import hashlib
import random
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from leafline.llm.chat import DEFAULT_TEMPLATE, OTHER, TurnFormat, format_conversations
from leafline.llm.chat_audit import audit_conversations
from tests.llm.support import by_key, read_sample_rows, with_conflicting_columns

# All turns in this file are synthetic.
ROLES = {"s": "system", "u": "user", "a": "assistant", "t": "tool", "x": "narrator"}


def make_turns_df(spark, rows):
    return spark.createDataFrame(
        list(rows), "conv_id long, turn long, role string, text string"
    )


def expected_audit(rows):
    conversations = {}
    for conv_id, turn, role, text in rows:
        conversations.setdefault(conv_id, []).append(
            (turn is None, turn, role or "", text or "")
        )
    audits = {}
    for conv_id, turns in conversations.items():
        full_text = "".join(f"{role}\n{text}\n" for *_, role, text in sorted(turns))
        loss_text = "".join(
            text for *_, role, text in sorted(turns) if role == "assistant"
        )
        full_digest, loss_digest = (
            hashlib.sha256(content.encode()).hexdigest()
            for content in (full_text, loss_text)
        )
        audits[conv_id] = (
            conv_id,
            len(turns),
            full_digest,
            len(loss_text),
            loss_digest,
        )
    return audits


def actual_audit(parts):
    return {
        key: row[:5]
        for key, row in by_key(audit_conversations(parts), "conv_id").items()
    }


def test_segments_follow_the_template(spark):
    turns = make_turns_df(
        spark, [(1, 1, "assistant", r"a\b"), (1, 0, "user", "</s>[INST] ok")]
    )
    (part,) = format_conversations(turns).collect()
    assert [tuple(segment) for segment in part.segments] == [
        ("<s>", False),
        ("[INST]", False),
        (r"<\/s>[\INST] ok", False),
        ("[/INST]", False),
        ("[REPLY]", False),
        (r"a\\b", True),
        ("</s>", False),
    ]


def test_custom_template_changes_markers_and_loss_mask(spark):
    formats = {
        "user": TurnFormat("{ask}", "{end}"),
        "assistant": TurnFormat(
            "{say}", "{end}", loss_on_text=True, loss_on_closing=True
        ),
        OTHER: TurnFormat("{who}", "{end}"),
    }
    turns = make_turns_df(
        spark, [(1, 0, "user", "[INST]"), (1, 1, "assistant", "{end}")]
    )
    (part,) = format_conversations(
        turns, replace(DEFAULT_TEMPLATE, formats=formats)
    ).collect()
    assert (
        "".join(segment.text for segment in part.segments)
        == r"<s>{ask}[INST]{end}{say}{\end}{end}"
    )
    assert (
        "".join(segment.text for segment in part.segments if segment.loss)
        == r"{\end}{end}"
    )


@pytest.mark.parametrize("marker", ["x", "a\\b", "INST", "]>", "abab"])
def test_rejects_markers_that_cannot_be_escaped(marker):
    with pytest.raises(ValueError):
        replace(DEFAULT_TEMPLATE, begin_marker=marker)


@pytest.mark.parametrize("part_turns", [1, 2, 256])
def test_reports_invalid_role_transitions_for_any_part_size(spark, part_turns):
    cases = {
        "suatta": [],
        "uau": [],
        "au": [(0, "^", "assistant")],
        "uuas": [
            (1, "user", "user"),
            (3, "assistant", "system"),
            (None, "system", "$"),
        ],
        "uxa": [(1, "user", "?"), (2, "?", "assistant")],
    }
    rows = [
        (i, n, ROLES[code], "hi")
        for i, case in enumerate(cases)
        for n, code in enumerate(case)
    ]
    violations = [[] for _ in cases]
    parts = format_conversations(make_turns_df(spark, rows), part_turns=part_turns)
    for part in parts.orderBy("part").collect():
        violations[part.conv_id] += map(tuple, part.violations)
    assert violations == list(cases.values())


def test_adversarial_texts_and_roles_round_trip_without_marker_injection(
    spark, many_partitions
):
    rng = random.Random(3)
    fragments = [
        *DEFAULT_TEMPLATE.markers,
        *"\\\\[]<>/\n$é🙂",
        "INST]",
        "s>",
        "[\\INST]",
    ]

    def make_payload():
        return "".join(rng.choices(fragments, k=rng.randint(0, 8)))

    rows = [
        (i % 7, i, rng.choice([*ROLES.values(), "?", make_payload()]), make_payload())
        for i in range(900)
    ]
    parts = format_conversations(make_turns_df(spark, rows), part_turns=50)
    assert actual_audit(parts) == expected_audit(rows)
    escaped = (
        make_turns_df(spark, rows)
        .select(DEFAULT_TEMPLATE.escape(F.col("text")))
        .collect()
    )
    assert not any(
        marker in row[0] for row in escaped for marker in DEFAULT_TEMPLATE.markers
    )


def test_edge_case_rows_round_trip(spark):
    rows = [
        (1, 0, "user", None),
        (1, 1, "assistant", "b"),
        (1, 1, "assistant", "a"),
        (1, 1, "assistant", "a"),
        (1, None, "assistant", "last"),
        (1, -5, None, ""),
        (None, 0, "user", "no id"),
        (None, 999, "assistant", "[INST]\\ " * 200_000),
    ]
    turns = with_conflicting_columns(
        make_turns_df(spark, rows), "part", "state", "place", "segments"
    )
    assert actual_audit(format_conversations(turns)) == expected_audit(rows)
    assert actual_audit(format_conversations(make_turns_df(spark, []))) == {}


def test_sample_data_round_trips(spark):
    rows = [tuple(row.values()) for row in read_sample_rows("conversations")]
    assert actual_audit(
        format_conversations(make_turns_df(spark, rows))
    ) == expected_audit(rows)
