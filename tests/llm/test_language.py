"""Tests for language identification on synthetic languages and for Viterbi decoding against exhaustive search."""

from collections import Counter
from itertools import pairwise, product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from gridloom.llm import language
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted,
    documents,
    prose,
    with_clashing_columns,
)
from tests.support import collect_tuples

SYLLABLES = {
    "aa": "ba de la me ni sa te",
    "bb": "sch ung la ke it te ör",
    "cc": "ра по не ст ов",
}


def generate_text(lang: str, n_words: int, seed: int = 1000) -> str:
    return prose(seed, n_words, SYLLABLES[lang])


def identify_languages(spark, model, texts) -> list:
    return [
        row.it
        for row in collect_sorted(
            documents(spark, texts).withColumn(
                "it", language.identify_language(F.col("text"), model)
            )
        )
    ]


@pytest.fixture(scope="module")
def model(spark):
    labels = ["aa"] * 60 + ["bb"] * 10 + ["cc"] * 5
    texts = [generate_text(lang, 80, seed) for seed, lang in enumerate(labels)]
    return language.fit(
        documents(
            spark, [*texts, "ελληνικά", "123", None], lang=[*labels, None, "dd", "dd"]
        )
    )


@settings(deadline=None, max_examples=50)
@given(
    st.lists(st.integers(0, 6), min_size=1, max_size=5),
    st.integers(0, 10**6),
    st.sampled_from([0, 1, 4]),
)
def test_viterbi_finds_optimal_path_for_each_text(lengths, seed, penalty):
    rng = np.random.default_rng(seed)
    scores = rng.integers(-5, 1, (sum(lengths), 3)).astype(float)
    prior = rng.integers(-3, 1, 3)
    labels = language.viterbi_decode(scores, np.array(lengths), prior, penalty)
    for start, stop in pairwise(np.unique(np.cumsum([0, *lengths]))):
        path_scores = {
            path: prior[path[0]]
            + scores[range(start, stop), path].sum()
            - penalty * np.count_nonzero(np.diff(path))
            for path in product(range(3), repeat=stop - start)
        }
        assert path_scores[tuple(labels[start:stop])] == max(path_scores.values())


def test_word_predictions_match_unhashed_ngram_reference(spark):
    def extract_ngrams(word: str) -> list[tuple[int, str]]:
        padded = f" {word} "
        return [
            (size, padded[max(end - size, 0) : end])
            for size in range(1, 5)
            for end in range(2, len(padded) + 1)
        ]

    texts = {lang: generate_text(lang, 12) for lang in ("aa", "bb")}
    ngram_counts = [
        Counter(ngram for word in text.split() for ngram in extract_ngrams(word))
        for text in texts.values()
    ]
    words = ["late", "tela", "lateit", "teba", "kesa", "xla"]
    expected = []
    for word in words:
        freqs = np.array(
            [
                [counts[ngram] / counts.total() for counts in ngram_counts]
                for ngram in extract_ngrams(word)
            ]
        )
        freqs = freqs[freqs.any(axis=1)]
        log_scores = (
            np.log(0.99 * freqs / freqs.mean(axis=1, keepdims=True) + 0.01).sum(axis=0)
            / 4
        )
        confidence = 1 / (1 + np.exp(-min(np.ptp(log_scores), 6)))
        expected.append(
            (list(texts)[log_scores.argmax()], pytest.approx(confidence, abs=2e-3))
        )
    fitted_model = language.fit(documents(spark, texts.values(), lang=texts))
    assert [
        (pred.lang, pred.score)
        for pred in identify_languages(spark, fitted_model, words)
    ] == expected


def test_identifies_language_of_unseen_texts(spark, model):
    assert model.languages == ["aa", "bb", "cc"]
    cases = [
        (lang, generate_text(lang, n_words, 2000 + n_words).upper())
        for lang in SYLLABLES
        for n_words in (3, 10, 50, 30_000)
    ]
    predictions = identify_languages(spark, model, [text for _, text in cases])
    assert [(pred.lang, pred.spans) for pred in predictions] == [
        (lang, [(0, len(text), lang)]) for lang, text in cases
    ]
    assert all(0.9 < pred.score <= 1 for pred in predictions)


def test_new_span_requires_foreign_passage_or_script_change(spark, model):
    first = generate_text("aa", 20)
    second = generate_text("bb", 60)
    texts = [
        f"😀 {first}. {second}",
        f"{first} schungör {first}",
        f"{first} ра {first}",
    ]
    mixed, loanword, other_script = identify_languages(spark, model, texts)
    assert mixed.spans == [
        (2, 2 + len(first), "aa"),
        (4 + len(first), len(texts[0]), "bb"),
    ]
    letter_counts = [len(part.replace(" ", "")) for part in (first, second)]
    assert (mixed.lang, mixed.score) == (
        "bb",
        pytest.approx(letter_counts[1] / sum(letter_counts)),
    )
    assert [
        [span.lang for span in pred.spans] for pred in (loanword, other_script)
    ] == [["aa"], ["aa", "cc", "aa"]]


def test_only_texts_without_letters_are_undetermined(spark, model):
    texts = [*EDGE_CASE_TEXTS, "́", "ελληνικά"]
    for text, pred in zip(texts, identify_languages(spark, model, texts)):
        assert (
            (pred == ("und", 0, []))
            if not any(map(str.isalpha, text or ""))
            else pred.lang in SYLLABLES
        )
        assert 0 <= pred.score <= 1
    assert identify_languages(spark, model, [None]) == [("und", 0, [])]


def test_fit_handles_zero_and_hundreds_of_languages(spark):
    assert identify_languages(spark, language.fit(documents(spark, [])), ["abc"]) == [
        ("und", 0, [])
    ]
    texts = [f"{chr(0x4E00 + n) * 3} " * 5 for n in range(210)]
    fitted_model = language.fit(documents(spark, texts, lang=map(str, range(210))))
    assert [
        pred.lang for pred in identify_languages(spark, fitted_model, texts)
    ] == list(map(str, range(210)))


def test_handles_ties_duplicates_clashing_columns_and_empty_input(spark, model):
    docs = with_clashing_columns(
        documents(spark, ["рапонест badelame", "badelame рапонест"])
    )
    predictions_df = docs.union(docs).withColumn(
        "it", language.identify_language(F.col("text"), model)
    )
    assert collect_tuples(predictions_df, "it.lang", "spans") == [("aa", "mine")] * 4
    assert identify_languages(spark, model, []) == []
