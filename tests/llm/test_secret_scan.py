import hashlib
import re

import pytest
from hypothesis import given
from hypothesis import strategies as st

from leafline.llm.queries import report_secret_findings
from leafline.llm.secret_scan import (
    STRONG_KINDS,
    find_secrets,
    redact_secrets,
    scan_secrets,
)
from tests.llm.support import (
    by_key,
    make_documents_df,
    make_text,
    read_sample_rows,
    with_conflicting_columns,
)
from tests.support import sample_dir

# All credentials in this file are fake.
FAKE_ACCESS_KEY = "AKIA" + "MADEUP0123456789"
HIGH_ENTROPY_STRING = "Zq8/Xw3+Lm5Nb7Vc1Kj9Hg2Fd4Sa6Pz0OiUyTrEe"
HEX_STRING = "0123456789abcdef01234567"


def detected_secrets(text, reach=200):
    return [
        (finding.kind, text[finding.value_start : finding.value_end])
        for finding in find_secrets(text, reach)
    ]


def reference_spans(text):
    """Return regex match spans for the strong patterns, checking minimum length after matching."""
    keywords = "password|passwd|secret|token|api_?key"
    assignment_pattern = (
        rf"""(?ai)({keywords})["']?\x20*[:=]\x20*["']?([A-Z0-9+/_.=-]+)"""
    )
    rules = [(assignment_pattern, 2, 6), ("AKIA[A-Z0-9]+", 0, 20), ("[0-9a-f]+", 0, 24)]
    spans = [
        (match.start(), rule_index, match.end())
        for rule_index, (pattern, group, min_length) in enumerate(rules)
        for match in re.finditer(pattern, text)
        if len(match[group]) >= min_length
    ]
    return [
        (STRONG_KINDS[rule_index], start, end)
        for start, rule_index, end in sorted(spans)
    ]


@given(
    st.lists(
        st.sampled_from(
            [
                *"=: '\"é\nK",
                "Token",
                "api_key",
                "abc",
                FAKE_ACCESS_KEY,
                "AKIA",
                HEX_STRING,
            ]
        )
    )
)
def test_strong_findings_match_reference_regexes(parts):
    text = "".join(parts)
    strong_spans = [
        finding[:3]
        for finding in find_secrets(text, 200)
        if finding.kind in STRONG_KINDS
    ]
    assert strong_spans == reference_spans(text)


@pytest.mark.parametrize(
    "text",
    [
        HIGH_ENTROPY_STRING,
        "user=robin",
        "pwd=x!y?z",
        "https://example.org",
        "user=robin host=db.example.org",
    ],
)
def test_ignores_weak_matches_without_complementary_credential_part(text):
    assert detected_secrets(text) == []


def test_links_complementary_credential_parts():
    assert detected_secrets(f"{FAKE_ACCESS_KEY} and {HIGH_ENTROPY_STRING}") == [
        ("access", FAKE_ACCESS_KEY),
        ("random", HIGH_ENTROPY_STRING),
    ]
    assert detected_secrets("postgres://robin:s3!x@db.example.org:5432/a") == [
        ("endpoint", "db.example.org:5432"),
        ("userinfo", "s3!x"),
    ]
    findings = find_secrets("host=db.example.org\nuser=robin\npwd=x!y?z", 200)
    assert [finding.linked_roles for finding in findings] == [
        ("secret",),
        ("secret",),
        ("identifier", "endpoint"),
    ]


def test_does_not_link_beyond_max_distance_or_across_blank_line():
    for first, second in (
        (FAKE_ACCESS_KEY, HIGH_ENTROPY_STRING),
        (HIGH_ENTROPY_STRING, FAKE_ACCESS_KEY),
    ):
        assert len(detected_secrets(first + " " * 10 + second, reach=10)) == 2
        assert detected_secrets(first + " " * 11 + second, reach=10) == [
            ("access", FAKE_ACCESS_KEY)
        ]
        assert detected_secrets(f"{first}\n \n{second}") == [
            ("access", FAKE_ACCESS_KEY)
        ]


def test_scans_edge_case_rows_without_truncation(spark):
    long_text = f"🙂 {make_text(200_000, 1)} passwd: abcdef"
    rows = [
        (1, None),
        (2, ""),
        (None, HEX_STRING),
        (None, HEX_STRING),
        (3, long_text),
        (4, "user=a pwd=1234 " * 20_000),
    ]
    scanned = scan_secrets(
        with_conflicting_columns(make_documents_df(spark, rows), "secrets")
    ).collect()
    assert [len(row.secrets) for row in scanned] == [0, 0, 1, 1, 1, 40_000]
    assert scanned[4].secrets[0][:3] == ("assign", len(long_text) - 14, len(long_text))
    assert scan_secrets(make_documents_df(spark, [])).collect() == []


def test_redaction_replaces_only_values_and_rescan_finds_no_secrets(spark):
    texts = [
        f'é token = "{HEX_STRING}" ok',
        f"{FAKE_ACCESS_KEY} {HIGH_ENTROPY_STRING}",
        "user=robin",
        "",
        None,
    ]
    texts.append(make_text(200_000, 1))
    redacted_df = redact_secrets(
        make_documents_df(spark, enumerate(texts * 3)).coalesce(1)
    )
    expected = ['é token = "[REDACTED]" ok', "[REDACTED] [REDACTED]", *texts[2:]]
    assert [row.text for row in redacted_df.collect()] == expected * 3
    assert not any(row.secrets for row in scan_secrets(redacted_df).collect())


def test_matches_reference_regexes_on_sample_data(spark):
    result = by_key(report_secret_findings(spark, sample_dir("sf0.01")))
    for doc in read_sample_rows("documents"):
        spans, row = reference_spans(doc["text"]), result[doc["doc_id"]]
        formatted_spans = [f"{kind}:{start}:{end}" for kind, start, end in spans]
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(formatted_spans).encode()).hexdigest()
        )
        assert list(row[1:4]) == [
            sum(span[0] == kind for span in spans) for kind in STRONG_KINDS
        ]
        assert set(formatted_spans) <= set(row.spans.split(","))
