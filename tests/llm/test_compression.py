"""Test the compression classifier on held-out texts. Negative examples are deliberately corrupted prose."""

import numpy as np
import pytest
import zstandard

from gridloom.llm import compression
from gridloom.llm.calibration import Calibration, sigmoid
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted,
    documents,
    prose,
    with_clashing_columns,
)
from tests.support import make_df


def text_for(number: int) -> str:
    text = prose(number, 60 + number % 200)
    return (
        text
        if number % 3
        else (text.upper().replace(" ", "!! "), text.replace(" ", " | "))[number % 2]
    )


def labels(spark, pairs):
    return make_df(
        spark,
        "doc_id long, quality int",
        [{"doc_id": doc_id, "quality": label} for doc_id, label in pairs],
    )


@pytest.fixture(scope="module")
def labelled(spark):
    return documents(spark, map(text_for, range(300))), labels(
        spark, [(n, int(n % 3 > 0)) for n in range(300)]
    )


def test_classifies_held_out_texts_of_any_length(spark, labelled):
    model = compression.fit(*labelled)
    long_corrupted_text = prose(1, 2000) + prose(2, 40_000).replace(" ", " | ")
    texts = [*map(text_for, range(300, 400)), prose(1, 40_000), long_corrupted_text]
    scored = collect_sorted(compression.score(documents(spark, texts), model))
    assert [row.score >= 0.5 for row in scored] == [
        number % 3 > 0 for number in range(300, 400)
    ] + [True, False]


def test_size_difference_matches_compressing_with_each_dictionary(spark, labelled):
    def get_compressed_size(text: str, dictionary: bytes) -> int:
        zstd_dict = zstandard.ZstdCompressionDict(dictionary)
        return len(
            zstandard.ZstdCompressor(
                compression._COMPRESSION_LEVEL, zstd_dict, write_dict_id=False
            ).compress(text.encode())
        )

    model = compression.fit(*labelled)
    texts = [*map(text_for, range(400, 420))] * 2
    scored = collect_sorted(compression.score(documents(spark, texts), model))
    prior = compression._PRIOR_BYTES
    bytes_saved = [
        row.size_difference * (len(row.text) + prior) - model.typical * prior
        for row in scored
    ]
    assert bytes_saved == pytest.approx(
        [
            get_compressed_size(text, model.bad) - get_compressed_size(text, model.good)
            for text in texts
        ]
    )
    assert compression.score(documents(spark, []), model).isEmpty()


def test_training_sample_is_bounded_and_independent_of_row_order(spark, labelled):
    docs_df, labels_df = labelled
    bounded_model = compression.fit(
        docs_df, labels_df, sample_rows=200, sample_bytes=100_000
    )
    assert bounded_model == compression.fit(
        docs_df.repartition(3),
        labels_df.union(labels_df),
        sample_rows=200,
        sample_bytes=100_000,
    )
    assert bounded_model != compression.fit(docs_df, labels_df, sample_rows=200)


@pytest.mark.parametrize(
    "marks",
    [[], [(1, 1)], [(0, 0), (3, 1), (3, 0), (4, None), (None, 1), (10, 0), (99, 1)]],
)
def test_edge_case_texts_get_valid_probabilities_with_few_or_no_labels(spark, marks):
    docs_df = with_clashing_columns(documents(spark, EDGE_CASE_TEXTS)).selectExpr(
        "*", "'mine' AS score"
    )
    scores = [
        row.score
        for row in collect_sorted(
            compression.score(docs_df, compression.fit(docs_df, labels(spark, marks)))
        )
    ]
    assert all(0 <= score <= 1 for score in scores) and scores[0] == scores[1]
    assert marks or set(scores) == {0.5}


def test_calibration_recovers_true_slope_and_intercept():
    rng = np.random.default_rng(0)
    scores = rng.normal(0.1, 0.02, 50_000)
    is_positive = (rng.random(len(scores)) < sigmoid(80 * scores - 7)).astype(int)
    calibration = Calibration.fit(scores, is_positive, 1 - is_positive)
    assert (calibration.slope, calibration.intercept) == pytest.approx(
        (80, -7), rel=0.03
    )
