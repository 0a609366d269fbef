"""Tests for PII detection and redaction. All names, numbers and keys are synthetic."""

import random
import re

import numpy as np
import pytest

from taxonloom.llm.personal_data import find_personal_data, redact_personal_data
from taxonloom.llm.weak_supervision import estimate_reliabilities


def digits(value):
    return [int(c) for c in value if c.isdigit()]


def is_card(value):
    luhn_terms = (
        sum(divmod(d * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits(value)))
    )
    return 16 <= len(digits(value)) <= 19 and sum(luhn_terms) % 10 == 0


REFERENCE_RULES = [
    ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    (
        "ip",
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    ("card", r"[0-9]([ -]?[0-9])+", is_card),
    ("phone", r"\+[0-9][ ().0-9-]+[0-9]", lambda value: 8 <= len(digits(value)) <= 15),
]


def reference_spans(text):
    return [
        (kind, *match.span())
        for kind, pattern, is_valid in REFERENCE_RULES
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def test_base_spans_match_reference_regexes(documents):
    rng = random.Random(2)
    parts = [
        "a@b.c",
        "_x",
        "@",
        ".",
        "-",
        " ",
        "\n",
        "+",
        "1",
        "0255",
        "256",
        "10.0.0.",
        "é",
        "😀",
    ]
    parts += ["4111 1111 1111 1111", "+44 (20) 7946 0000", "1.2.3.4", "9" * 25]
    texts = ["".join(rng.choices(parts, k=rng.randrange(14))) for _ in range(1500)]
    texts += [None, "", "a@b.c_d@e.f", "x@y.org 8.8.8.8, " * 3000]
    spans = dict(find_personal_data(documents(enumerate(texts))).collect())
    for doc_id, text in enumerate(texts):
        assert [span[:3] for span in spans[doc_id] if span.base] == reference_spans(
            text
        ), text
        assert len({span[:3] for span in spans[doc_id]}) == len(spans[doc_id])


def test_long_repetitive_text_does_not_hang_or_overflow(documents):
    texts = [
        "a" * 500_000 + " @",
        "1" * 200_000,
        "1 " * 100_000,
        "me@" + "a." * 100_000 + "org",
    ]
    spans = dict(find_personal_data(documents(enumerate(texts))).collect())
    assert [len(spans[i]) for i in range(4)] == [0, 0, 0, 1]
    assert spans[3][0].end == len(texts[3])


def test_classifier_adds_spans_supported_by_labelling_functions(documents):
    cases = {
        "My name is Maria Quell, hello.": "My name is [NAME], hello.",
        "We met Dr. Ostrander there.": "We met [NAME] there.",
        "Please call (212) 555-0147 soon.": "Please call [PHONE] soon.",
        "Mail jo [at] example [dot] com now.": "Mail [EMAIL] now.",
        "SSN: 219-09-9999": "SSN: [NATIONAL_ID]",
        "She lives at 12 Alder Street now.": "She lives at [ADDRESS] now.",
        "amex 3782 822463 10005 thanks": "amex [CARD] thanks",
        "é😀 7.7.7.171 4111111111111111 é": "é😀 [IP] [CARD] é",
        f'API_TOKEN = "{"3fa9" * 10}"': 'API_TOKEN = "[SECRET]"',
        f"Use ghp_{'x1Y2' * 9} there.": "Use [SECRET] there.",
        "Write to +4930123456@example.org!": "Write to [PHONE]!",
    }
    clean = [
        "Under the Apache License, Version 2.0.",
        "Blue Whale",
        "order 000-12-3456",
    ]
    clean += [
        f"commit {'3fa9' * 10}",
        "ten-best-walks-of-2024",
        f"http://a.example/{'b2' * 12}",
    ]
    cases |= {text: text for text in [*clean, "tracking 9000 1234 5678 9012"]}
    redacted = (
        redact_personal_data(documents(enumerate(cases))).sort("doc_id").collect()
    )
    assert [row.text for row in redacted] == list(cases.values())


def test_redaction_preserves_rows_and_columns(documents):
    docs_df = documents([(None, None), (1, ""), (2, "a@b.org"), (2, "a@b.org")])
    redacted_df = redact_personal_data(docs_df)
    assert redacted_df.columns == docs_df.columns
    rows = redacted_df.sort("doc_id").select("doc_id", "text", "spans").collect()
    assert rows == [
        (None, None, "extra"),
        (1, "", "extra"),
        *[(2, "[EMAIL]", "extra")] * 2,
    ]


def test_handles_no_candidates_and_empty_input(documents):
    assert find_personal_data(documents([(1, "nothing here")])).collect() == [(1, [])]
    assert redact_personal_data(documents([])).count() == 0


def test_estimates_reliabilities_without_ground_truth():
    rng = np.random.default_rng(4)
    true_rates = np.array([0.95, 0.85, 0.75, 0.6])
    true_labels = np.where(rng.random((40_000, 1)) < 0.3, 1, -1)
    votes = np.where(rng.random((40_000, 4)) < true_rates, true_labels, -true_labels)
    votes *= rng.random(votes.shape) < 0.7
    patterns, counts = np.unique(votes, axis=0, return_counts=True)
    assert estimate_reliabilities(patterns, counts, 0.3)[0] == pytest.approx(
        true_rates, abs=0.02
    )
