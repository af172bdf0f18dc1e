"""Tests for WAND retrieval against brute-force scoring and for leak detection. All benchmark items are synthetic."""

import math
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from gridloom.llm.decontamination import (
    LeakThresholds,
    drop_contaminated,
    find_leaks,
    split_items,
)
from gridloom.llm.wand import PostingLists
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted,
    documents,
    prose,
    with_clashing_columns,
)
from tests.support import executed_plans, make_df, collect_tuples


def make_items_df(spark, items):
    rows = [dict(zip(("item_id", "question", "answer"), item)) for item in items]
    return make_df(spark, "item_id long, question string, answer string", rows)


@settings(deadline=None, max_examples=40)
@given(
    st.integers(0, 10**6),
    st.sampled_from([1, 7, 8, 9, 3000]),
    st.sampled_from([0.25, 1.0, 2.5]),
)
def test_wand_matches_brute_force_scoring(seed, n_entries, threshold):
    rng = np.random.default_rng(seed)
    term_probs = np.geomspace(0.005, 0.5, 30)[:, None]
    impacts = (
        rng.integers(1, 9, (30, n_entries))
        / 8
        * (rng.random((30, n_entries)) < term_probs)
    )
    impacts[-1, -1] = 1
    queries = rng.random((50, 30)) < rng.random((50, 1))
    index = PostingLists.build(*np.nonzero(impacts), impacts[impacts > 0])
    hits = [
        hit
        for batch in index.search(*np.nonzero(queries), threshold)
        for hit in zip(*batch)
    ]
    scores = queries @ impacts
    assert sorted(hits) == list(
        zip(*np.nonzero(scores >= threshold), scores[scores >= threshold])
    )


def test_scores_are_normalized_by_entry_bm25_self_score(spark):
    texts = ["a b c d e f f f g", "a b c x y z", "a q r s t u v w"]
    tf = Counter(texts[0].split())
    doc_freq = Counter(word for text in texts for word in set(text.split()))
    weights = {
        word: math.log(1 + (3.5 - doc_freq[word]) / (doc_freq[word] + 0.5))
        * n
        * 2.2
        / (n + 1.2 * (0.25 + 0.75 * 27 / 23))
        for word, n in tf.items()
    }
    items_df = make_items_df(
        spark, [(item_id, text, None) for item_id, text in enumerate(texts)]
    )
    (row,) = find_leaks(
        documents(spark, ["a b c d e f"]), items_df, LeakThresholds(evidence_words=5)
    ).collect()
    assert row.leaks == [
        (
            0,
            pytest.approx(1 - weights["g"] / sum(weights.values()), abs=1e-5),
            6 / 9,
            None,
        )
    ]


def test_finds_items_regardless_of_offset_and_shard_count(spark):
    items = [
        (item_id, prose(item_id, length), prose(50 + item_id, 3))
        for item_id, length in enumerate((4, 20, 61, 300))
    ]
    cases = [(offset, item) for offset in range(0, 140, 3) for item in items]
    texts = [
        " ".join([prose(99, offset), *item[1:], prose(98, offset % 70)])
        for offset, item in cases
    ]
    docs = documents(spark, texts)
    unsharded, sharded = (
        collect_sorted(find_leaks(docs, make_items_df(spark, items), index_words=size))
        for size in (10_000, 150)
    )
    assert [row.leaks for row in unsharded] == [
        [(item[0], 1, 1, 1)] for _, item in cases
    ]
    assert sharded == unsharded


def test_leak_requires_ngram_overlap(spark):
    question, answer = prose(1, 20), prose(2, 50)
    edited = question.split()
    edited[10] = "changed"
    cases = {
        f"«{question.upper().replace(' ', ', ')}»?\n{answer}!": [(1, 1)],
        f"{' '.join(edited)} {answer}": [(0.95, 1)],
        f"{prose(3)} {question} {prose(4)}": [(1, 0)],
        f"{prose(3)} {answer}": [(0, 1)],
        f"{question} {prose(5, 100_000)} {answer}": [(1, 1)],
        " ".join(sorted(f"{question} {answer}".split())): [],
        f"{prose(3)} {prose(1, 6)}": [],
        "众所周知，天空为什么是蓝色的？因为散射。": [(1, 1)],
        **{text: [] for text in EDGE_CASE_TEXTS},
        "one": [(1, None)],
        "one of many words": [],
        "Name the capital: Paris.": [(1, 1)],
        f"{prose(3)} name the capital Paris {prose(4)}": [(1, 1)],
        "Paris, name the capital": [],
    }
    items = [(7, question, answer)] * 2 + [
        (None, "天空为什么是蓝色的", "因为散射"),
        (8, "one", None),
        (9, None, None),
    ]
    items.append((10, "Name the capital", "Paris"))
    docs, items = with_clashing_columns(documents(spark, cases)), make_items_df(
        spark, items
    )
    actual = [
        [leak[2:] for leak in row.leaks]
        for row in collect_sorted(find_leaks(docs, items))
    ]
    assert actual == list(cases.values())
    assert collect_sorted(drop_contaminated(docs, items)) == [
        row for row in collect_sorted(docs) if not cases[row.text]
    ]


def test_short_question_or_answer_alone_is_a_leak(spark):
    items_df = make_items_df(
        spark, [(1, prose(1, 12), prose(2, 40)), (2, prose(3, 40), prose(4, 9))]
    )
    quotes = [prose(1, 12), prose(4, 9), prose(1, 8)]
    docs = documents(spark, [f"{prose(5)} {quote} {prose(6)}" for quote in quotes])
    assert [row.leaks for row in collect_sorted(find_leaks(docs, items_df))] == [
        [(1, 1, 1, 0)],
        [(2, 1, 0, 1)],
        [],
    ]
    assert collect_tuples(drop_contaminated(docs, items_df), "doc_id") == [(2,)]


@pytest.mark.parametrize(
    "limits",
    [LeakThresholds(), LeakThresholds(0, 0.3, 3, evidence_words=4, passage_words=64)],
)
def test_find_leaks_matches_all_pairs_comparison(spark, limits):
    def reference_overlaps(question, answer, text):
        item, n = question + answer, limits.run_words
        covered = np.zeros(len(item), bool)
        for i in range(len(item) - n + 1):
            covered[i : i + n] |= f" {' '.join(item[i : i + n])} " in f" {text} "
        parts = np.split(covered, [len(question)])
        min_words = min(limits.evidence_words, len(item))
        if any(
            part.sum() >= max(min_words, limits.overlap * len(part))
            for part in (covered, *parts)
        ):
            return tuple(part.mean() if len(part) else None for part in parts)

    def sample_words(n_words):
        return [f"w{rank}" for rank in rng.zipf(1.3, n_words)]

    rng = np.random.default_rng(0)
    items = [
        (sample_words(q_len), sample_words(a_len))
        for q_len in (5, 9, 15, 70, 150)
        for a_len in (0, 3, 12, 40)
    ]
    items.append((["w1"] * 10, sample_words(50)))
    texts = []
    for question, answer in items * 8:
        words = []
        for start in rng.integers(0, len(question + answer), rng.integers(1, 12)):
            words += (
                sample_words(rng.choice([1, 30, 400]))
                + (question + answer)[start : start + rng.integers(4, 25)]
            )
        texts.append(" ".join(words))
    expected = [
        {
            n: overlaps
            for n, item in enumerate(items)
            if (overlaps := reference_overlaps(*item, text))
        }
        for text in texts
    ]
    docs = documents(spark, texts)
    items_df = make_items_df(
        spark, [(n, *map(" ".join, item)) for n, item in enumerate(items)]
    )
    unsharded, sharded = (
        collect_sorted(find_leaks(docs, items_df, limits, index_words=size))
        for size in (10_000, 1500)
    )
    assert any(expected) and not all(expected)
    assert [
        {leak.item_id: leak[2:] for leak in row.leaks} for row in unsharded
    ] == expected
    assert sharded == unsharded


def test_only_retrieved_candidates_are_verified(spark):
    question = prose(1, 20).split()
    texts = [
        prose(1, 20),
        prose(1, 11),
        " ".join([*question[:6], prose(2, 3000), *question[-6:]]),
    ]
    docs = documents(spark, texts)
    items_df = make_items_df(spark, [(1, prose(1, 20), None)])
    cases = {
        LeakThresholds(): [],
        LeakThresholds(scattered=False): [2],
        LeakThresholds(bm25_share=0.9): [1, 2],
    }
    for thresholds, clean_ids in cases.items():
        assert [
            doc_id
            for (doc_id,) in collect_tuples(
                drop_contaminated(docs, items_df, thresholds), "doc_id"
            )
        ] == clean_ids


def test_shards_do_not_copy_corpus_and_empty_input_returns_no_rows(spark):
    docs = documents(spark, [prose(n, 30) for n in range(9)])
    items = [(n, prose(n, 30), None) for n in range(8)]
    with executed_plans(spark) as plans:
        assert collect_tuples(
            drop_contaminated(docs, make_items_df(spark, items), index_words=60),
            "doc_id",
        ) == [(8,)]
    written_columns = re.findall(
        r"InsertIntoHadoopFsRelationCommand .*\[(.*)\]", "".join(plans)
    )
    assert written_columns.count("digest, leak") > 1 and not re.search(
        "text|row", str(written_columns)
    )
    assert find_leaks(docs.limit(0), make_items_df(spark, items)).isEmpty()


def test_empty_benchmark_keeps_all_rows(spark):
    docs = documents(spark, ["a", "a", None], doc_id=[1, 1, None])
    assert collect_tuples(
        drop_contaminated(docs, make_items_df(spark, []))
    ) == collect_tuples(docs)


def test_split_items_uses_last_sentence_as_answer(spark):
    texts = ["A b. What is 1.5 + 1?\nIt is 2.5. ", "No stop", None]
    benchmark = make_df(
        spark,
        "item_id long, text string",
        [{"item_id": n, "text": t} for n, t in enumerate(texts)],
    )
    assert collect_tuples(split_items(benchmark)) == [
        (0, "A b. What is 1.5 + 1?\n", "It is 2.5. "),
        (1, "No stop", ""),
        (2, None, None),
    ]
