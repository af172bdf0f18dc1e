"""Test document signals against a Python reference, and host filtering against hand-computed cases."""

import random
from collections import Counter

import numpy as np
import pytest

from gridloom.llm import quality_rules
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted,
    documents,
    prose,
    with_clashing_columns,
    split_words,
)
from tests.support import make_df, collect_tuples, without_broadcasts


def plain_signals(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    symbol_count = sum(char in "#*$%&|<>" for char in text or "")
    return (
        len(words),
        sum(map(len, words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(lines),
    )


def test_signals_match_reference(spark):
    rng = random.Random(0)
    fragments = ["a", "b", "É", "#|", " ", " ", " ", "\n", "\t"]
    texts = [
        *EDGE_CASE_TEXTS,
        prose(0, 200_000),
        *("".join(rng.choices(fragments, k=size)) for size in range(150)),
    ]
    results = collect_sorted(quality_rules.evaluate_documents(documents(spark, texts)))
    assert [
        tuple(row[name] for name in quality_rules.SIGNALS) for row in results
    ] == list(map(plain_signals, texts))


def test_rule_threshold_boundaries(spark):
    cases = {
        prose(1, 50): [],
        prose(1, 49): ["too_short"],
        "so " * 30 + prose(2, 30): [],
        "so " * 31 + prose(2, 30): ["repetitive"],
        prose(3, 60) + "#" * 15: [],
        prose(3, 60) + "#" * 16: ["symbol_heavy"],
        prose(4, 60) + "\nmore" * 5: [],
        prose(4, 60) + "\nmore" * 6: ["repeated_lines"],
    }
    results = collect_sorted(quality_rules.evaluate_documents(documents(spark, cases)))
    assert [(row.failed_rules, row.kept) for row in results] == [
        (rules, not rules) for rules in cases.values()
    ]


def test_rejects_low_quality_host_only_with_enough_documents(spark):
    # `spam` and `tiny` have the same failure rate, but only `spam` has enough documents to be rejected.
    counts_by_source = {
        "https://WWW.Spam.example:8080/a": (36, 4),
        "spam.example": (0, 5),
        "tiny": (4, 1),
        None: (30, 2),
    }
    counts_by_source |= {f"good{i}": (i, 30) for i in range(8)}
    rows = [
        (source, passes)
        for source, (n_failed, n_passed) in counts_by_source.items()
        for passes in [False] * n_failed + [True] * n_passed
    ]
    texts = [
        prose(doc_id) if passes else "short" for doc_id, (_, passes) in enumerate(rows)
    ]
    docs = with_clashing_columns(
        documents(spark, texts, source=[source for source, _ in rows])
    )
    expected_ids = [
        doc_id
        for doc_id, (source, passes) in enumerate(rows)
        if passes and "spam" not in str(source).lower()
    ]

    with without_broadcasts(spark):
        evaluated_df = quality_rules.evaluate_documents(docs)
        assert [
            row.doc_id for row in collect_sorted(evaluated_df) if row.kept
        ] == expected_ids
    rates = dict(
        collect_tuples(evaluated_df.select("host", "host_failure_rate").distinct())
    )
    assert (
        rates["tiny"] < rates["spam.example"] < 0.8
        and rates["good0"] > 0
        and rates[None] is None
    )
    assert collect_sorted(quality_rules.filter_documents(docs)) == [
        row for row in collect_sorted(docs) if row.doc_id in expected_ids
    ]


def test_fit_prior_recovers_parameters_with_skewed_host_sizes(spark):
    rng = np.random.default_rng(0)
    doc_counts = np.append(rng.integers(1, 60, 5000), 10**9)
    failure_counts = rng.binomial(doc_counts, rng.beta(2, 8, len(doc_counts)))
    hosts_df = make_df(
        spark,
        "n_docs long, n_failed long",
        [{"n_docs": n, "n_failed": k} for n, k in zip(doc_counts, failure_counts)],
    )
    assert quality_rules.fit_prior(hosts_df) == pytest.approx((2, 8), rel=0.1)


def test_evaluate_hosts_matches_numerically_integrated_posterior(spark):
    rng = np.random.default_rng(1)
    doc_counts = rng.integers(2, 80, 150)
    failure_counts = 1 + rng.binomial(doc_counts - 2, rng.beta(3, 4, len(doc_counts)))
    rows = [
        {"host": h, "failed_rules": ["x"] * int(n < failure_counts[h])}
        for h in range(150)
        for n in range(doc_counts[h])
    ]
    hosts_df = quality_rules.evaluate_hosts(
        make_df(spark, "host int, failed_rules array<string>", rows)
    )
    (alpha, beta), rates = quality_rules.fit_prior(hosts_df), np.linspace(0, 1, 20_001)
    for row in hosts_df.collect():
        density = rates ** (alpha + failure_counts[row.host] - 1) * (1 - rates) ** (
            beta + (doc_counts - failure_counts)[row.host] - 1
        )
        mean = np.average(rates, weights=density)
        stddev = np.average((rates - mean) ** 2, weights=density) ** 0.5
        assert (row.shrunk_rate, row.rejected) == (
            pytest.approx(mean),
            mean - 2 * stddev > 0.5,
        )
    assert 5 < hosts_df.where("rejected").count() < 50


def test_handles_duplicate_rows_null_ids_and_empty_input(spark):
    docs = documents(spark, [prose(0)] * 3, doc_id=[1, 1, None])
    assert collect_tuples(quality_rules.evaluate_documents(docs), "doc_id", "kept") == [
        (None, True),
        (1, True),
        (1, True),
    ]
    assert quality_rules.evaluate_documents(docs.limit(0)).isEmpty()
