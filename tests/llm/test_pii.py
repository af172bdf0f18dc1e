"""Tests for PII detection and redaction against reference regexes and on held-out sentences.

All addresses, numbers and keys are synthetic test data.
"""

import random
import re

import numpy as np
import pytest

from gridloom.llm.pii import redaction
from gridloom.llm.pii.boosting import BoostedTrees
from gridloom.llm.pii.candidates import (
    RULE_BASED_KINDS,
    FEATURES,
    PII_KINDS,
    candidates,
)
from gridloom.llm.pii.examples import generate_synthetic_examples
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted,
    documents,
    prose,
    with_clashing_columns,
)
from tests.support import collect_tuples


def extract_digits(value: str) -> list[int]:
    return [int(char) for char in value if char.isdigit()]


def is_card(value: str) -> bool:
    digits = extract_digits(value)[::-1]
    return (
        16 <= len(digits) <= 19
        and (sum(digits[::2]) + sum(sum(divmod(2 * d, 10)) for d in digits[1::2])) % 10
        == 0
    )


REFERENCE_DETECTORS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: all(int(octet) <= 255 for octet in value.split(".")),
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 8 <= len(extract_digits(value)) <= 15,
    ),
}


def plain_spans(text: str | None) -> list[tuple]:
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_DETECTORS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


@pytest.fixture(scope="module")
def model(spark):
    return redaction.fit(generate_synthetic_examples(spark))


def test_rule_based_spans_match_reference_regexes(spark, model):
    rng = random.Random(0)
    fragments = [
        *"@..--+_ ()\n😀é٣",
        "a@b.c",
        "ab",
        "1",
        "25",
        "256",
        "007",
        "10.0.0.1",
        "4111 1111 1111 1111",
        "+45 3312",
    ]
    texts = [
        None,
        "",
        *("".join(rng.choices(fragments, k=size % 30)) for size in range(1500)),
    ]
    rows = collect_sorted(
        documents(spark, texts)
        .repartition(4)
        .withColumn("spans", redaction.find_spans(model))
    )
    assert [
        [span for span in row.spans if span.kind in RULE_BASED_KINDS] for row in rows
    ] == list(map(plain_spans, texts))
    assert {span.kind for row in rows for span in row.spans} >= set(RULE_BASED_KINDS)


def test_redaction_depends_on_context(spark, model):
    expected_redactions = {
        "😀 Write to ann.lee@example.org﻿ or ring +44 20 7946 0018.": "😀 Write to [EMAIL]﻿ or ring [PHONE].",
        "Ask zoë.ek@example.com, or bob [at] example [dot] net": "Ask [MAILBOX], or [MAILBOX]",
        "Reach us on (202) 555-0143 today": "Reach us on [LOCAL_PHONE] today",
        "paid with 4111-1111-1111-1111 from 192.0.2.7": "paid with [CARD] from [IP]",
        "mistyped as 4111111111111112 once": "mistyped as [ACCOUNT] once",
        "+1 (202) 555-0143 4111111111111111 side by side": "[LOCAL_PHONE] [ACCOUNT] side by side",
        "Their SSN is 900-12-3456.": "Their SSN is [NATIONAL_ID].",
        "Send it to BE71 0961 2345 6769 soon": "Send it to [IBAN] soon",
        "seen at 2001:db8::8a2e:370:7334 twice": "seen at [IPV6] twice",
        f'token = "{"0123abcd" * 5}" ok': 'token = "[SECRET]" ok',
    }
    unchanged = [
        "Your order 4111111111111112 has shipped, with part 202-555-0143.",
        f"Fixed in commit {'0123abcd' * 5} on 2021-03-14 12:30:45.",
        "ISBN 978-3-161-48410-0 costs € 12.500.000, and pi is 3.1415926535897932.",
        "Note: nevertheless, Donaudampfschifffahrtsgesellschaft is one word.",
        "Licensed under CC BY-NC 4.0, version 3.",
        prose(0, 50_000),
        *EDGE_CASE_TEXTS,
    ]
    docs = with_clashing_columns(documents(spark, [*expected_redactions, *unchanged]))
    redacted = redaction.redact(docs, model)
    assert [row.text for row in collect_sorted(redacted)] == [
        *expected_redactions.values(),
        *unchanged,
    ]
    assert collect_tuples(redacted.drop("text")) == collect_tuples(docs.drop("text"))


def test_high_recall_and_low_false_positive_rate_on_held_out_examples(spark, model):
    examples = (
        generate_synthetic_examples(spark, count=2000, seed=1)
        .withColumn("found", redaction.find_spans(model))
        .collect()
    )
    true_positives = [
        any(
            span.start <= row.spans[0].start and row.spans[0].end <= span.end
            for span in row.found
        )
        for row in examples
        if row.spans
    ]
    false_positives = [
        any(span.kind not in RULE_BASED_KINDS for span in row.found)
        for row in examples
        if not row.spans
    ]
    assert np.mean(true_positives) > 0.95 and np.mean(false_positives) < 0.03


def test_span_selection_matches_python_reference(spark, model):
    def is_accepted(span) -> bool:
        margin = model.trees.margin(np.array([span.features or 0]))
        return (
            span.features is None
            or model.calibration.probability(margin)[0] >= model.thresholds[span.kind]
        )

    examples = generate_synthetic_examples(spark, count=400, seed=2).selectExpr(
        "text", f"{candidates('text')} AS proposed"
    )
    for row in examples.withColumn("found", redaction.find_spans(model)).collect():
        expected, accepted = [], filter(is_accepted, row.proposed)
        for span in sorted(
            accepted, key=lambda s: (s.start, -s.end, PII_KINDS.index(s.kind))
        ):
            if span.kind in RULE_BASED_KINDS or not any(
                end >= span.end for *_, end in expected
            ):
                expected.append((span.kind, span.start, span.end))
        assert sorted(row.found) == sorted(expected)


def test_long_repetitive_texts_and_many_spans_do_not_overflow_or_hang(spark, model):
    repetitive_texts = [
        "1" * 200_000,
        "1 " * 100_000,
        "a" * 200_000 + "@",
        "1." * 100_000,
        "x@y" + ".z" * 100_000,
    ]
    texts = [*repetitive_texts, "é a@b.c " * 20_000]
    redacted = collect_sorted(
        redaction.redact(documents(spark, texts).repartition(4), model)
    )
    assert [row.text for row in redacted[-2:]] == ["[EMAIL]", "é [EMAIL] " * 20_000]


def test_redacts_only_rule_based_spans_without_training_data(spark):
    untrained_model = redaction.fit(generate_synthetic_examples(spark, count=0))
    docs = documents(spark, ["a@b.c or (202) 555-0143"])
    assert (
        redaction.redact(docs, untrained_model).first().text
        == "[EMAIL] or (202) 555-0143"
    )


def test_boosted_trees_learn_interactions_and_sql_margins_match_numpy(spark):
    masks = np.arange(64) << (len(FEATURES) - 6)
    labels = np.array([(n & 1) ^ (n >> 3 & 1) if n & 32 else n & 1 for n in range(64)])
    trees = BoostedTrees.fit(masks, 10 * labels, 10 - 10 * labels)
    assert list(trees.margin(masks) > 0) == list(labels)
    margins_df = spark.range(64).selectExpr(
        "id", trees.sql(f"shiftleft(id, {len(FEATURES) - 6})")
    )
    assert [margin for _, margin in collect_tuples(margins_df)] == pytest.approx(
        trees.margin(masks)
    )
