"""Tests for PII detection and redaction. All names, addresses, numbers and keys are synthetic."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pytest

from tests.llm.corpora import (
    create_documents_df,
    get_executed_plan,
    make_edge_case_rows,
    generate_text,
    add_conflicting_columns,
)
from tests.support import to_multiset, read_rows
from tidyroster.llm.personal_data import find_personal_data, redact_personal_data
from tidyroster.llm.queries import personal_data_spans
from tidyroster.llm.weak_supervision import estimate_reliabilities


def extract_digits(value):
    return [int(character) for character in value if character.isdigit()]


def is_card(value):
    luhn_terms = (
        sum(divmod(digit << i % 2, 10))
        for i, digit in enumerate(reversed(extract_digits(value)))
    )
    return 13 <= len(extract_digits(value)) <= 19 and sum(luhn_terms) % 10 == 0


RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([\x20-]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: 9 <= len(extract_digits(value)) <= 15,
    ),
}


def find_certain_spans(text):
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def test_certain_spans_match_reference_regexes(spark):
    fragments = [
        *"@@..+-( )\n😀é_a1",
        "a@b.c",
        "10.0.",
        "255",
        "256",
        "0007",
        "1.2.3.4",
    ]
    fragments += ["+1 555", "9" * 12]
    fragments += ["4111 1111 1111 1111", "4111-1111-1111-1112", "+49 (30) 1234-567"]
    rng = random.Random(0)
    rows = [
        (doc_id, "".join(rng.choices(fragments, k=rng.randrange(25))))
        for doc_id in range(1500)
    ]
    spans_by_doc = dict(find_personal_data(create_documents_df(spark, rows)).collect())
    for doc_id, text in rows:
        spans = [
            (span.kind, span.start, span.end)
            for span in spans_by_doc[doc_id]
            if span.certain
        ]
        assert sorted(spans) == sorted(find_certain_spans(text)), text


def test_labeling_functions_detect_pii_missed_by_certain_patterns(spark):
    cases = {
        "Dear Maria Schmidt, hello": "Dear [NAME], hello",
        "met Dr. Zorvath Quill today": "met Dr. [NAME] today",
        "write to jo [at] example [dot] org": "write to [EMAIL]",
        "call (202) 555-0143 now": "call [PHONE] now",
        "or +1 (202) 555-0143.": "or [PHONE].",
        "SSN: 123-45-6789": "SSN: [NATIONAL_ID]",
        "IBAN GB82 WEST 1234 5698 7654 32 please": "IBAN [IBAN] please",
        'token = "0f3a9c1d77be4a0f9d2c55e1"': 'token = "[SECRET]"',
        "born on 1990-02-17 here": "born on [BIRTH_DATE] here",
        "lives at 12 Quince Street now": "lives at [ADDRESS] now",
        "4111111111111111 5555555555554444": "[CARD] [CARD]",
        "1.2.3.4@example.com": "[EMAIL]",
    }
    non_pii_texts = [
        "the GNU General Public License, version 3.",
        "at John Quill University",
        "Und Und Und Und",
        "released on 2020-02-17",
        "commit 0f3a9c1d77be4a0f9d2c55e1",
        "number 4111111111111112",
        "Over Yonder Hills",
    ]
    cases |= {text: text for text in non_pii_texts}
    rows = [*enumerate(cases), *((100 + i, non_pii_texts[i % 3]) for i in range(3000))]
    redacted_df = redact_personal_data(create_documents_df(spark, rows))
    assert not re.search("Python|Pandas|Arrow", get_executed_plan(redacted_df))
    assert to_multiset(row[:2] for row in redacted_df.collect()) == to_multiset(
        (i, cases[text]) for i, text in rows
    )


def test_handles_edge_case_rows_and_long_repetitive_text(spark):
    lines = [f"{generate_text(i, i % 40)} 🙂" for i in range(3000)]
    non_pii_rows = [
        *make_edge_case_rows(),
        (1, "7" * 100_000),
        (2, "1 " * 50_000),
        (3, "a" * 100_000 + "@"),
    ]
    pii_rows = [(doc_id, "x@example.com") for doc_id in (None, 9007, 9007)]
    pii_rows.append((4, " x@example.com\n".join(lines)))
    expected = [
        (doc_id, text.replace("x@example.com", "[EMAIL]")) for doc_id, text in pii_rows
    ]
    pii_rows.append((5, "a@b" + ".c" * 50_000))
    redacted_df = redact_personal_data(
        create_documents_df(spark, non_pii_rows + pii_rows)
    )
    assert to_multiset(redacted_df) == to_multiset(
        add_conflicting_columns([*non_pii_rows, *expected, (5, "[EMAIL]")])
    )


def test_handles_empty_input(spark):
    assert find_personal_data(create_documents_df(spark, [])).count() == 0


def test_estimates_reliabilities_without_labels():
    rng = np.random.default_rng(0)
    true_labels = rng.choice([-1, 1], (20_000, 1))
    reliabilities = np.array([0.95, 0.85, 0.7, 0.6])
    votes = np.where(rng.random((20_000, 4)) < reliabilities, true_labels, -true_labels)
    votes[rng.random(votes.shape) < 0.3] = 0
    estimated = estimate_reliabilities(*np.unique(votes, axis=0, return_counts=True))
    assert estimated == pytest.approx(reliabilities, abs=0.02)


def test_query_matches_reference_regexes(spark, sample_export):
    results_by_doc = {
        row.doc_id: row for row in personal_data_spans(spark, sample_export).collect()
    }
    for row in read_rows(sample_export, "documents"):
        spans, result = find_certain_spans(row["text"]), results_by_doc.pop(
            row["doc_id"]
        )
        serialized_spans = [":".join(map(str, span)) for span in spans]
        counts = [sum(span[0] == kind for span in spans) for kind in RULES]
        assert result[1:6] == (
            *counts,
            hashlib.sha256(",".join(serialized_spans).encode()).hexdigest(),
        )
        assert [
            span for span in result.spans.split(",") if span in serialized_spans
        ] == serialized_spans
        assert re.search("[0-9]", row["text"]) or not result.spans
    assert not results_by_doc
