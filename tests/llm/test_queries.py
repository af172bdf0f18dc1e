"""Test the queries on the sample tables against Python references and held-out labels."""

import hashlib
import html
import re
import zlib

import numpy as np
import pandas as pd
import pytest
from tokenizers import Tokenizer

from gridloom.llm import queries
from gridloom.llm.token_ids import load_tokenizer_definition
from tests.llm.test_hard_negatives import reference_triplets
from tests.llm.test_packing import compute_gaps, reference_gaps
from tests.llm.test_pii import plain_spans
from tests.llm.test_quality_rules import plain_signals
from tests.llm.test_simhash import (
    reference_components,
    plain_fingerprint,
    reference_edges,
)
from tests.llm.test_whitening import reference_whitening
from tests.support import executed_plans, collect_tuples


@pytest.fixture(scope="module")
def docs(medium_dir) -> pd.DataFrame:
    documents, labels = (
        pd.read_parquet(f"{medium_dir}/{name}.parquet")
        for name in ("documents", "labels")
    )
    return documents.merge(labels, how="left").sort_values("doc_id", ignore_index=True)


@pytest.fixture
def run(spark, medium_dir, docs):
    def run_and_join_documents(query) -> pd.DataFrame:
        rows = docs.merge(
            query(spark, medium_dir).toPandas(), on="doc_id", validate="one_to_one"
        )
        assert len(rows) == len(docs)
        return rows

    return run_and_join_documents


def assign_folds(rows: pd.DataFrame, num_folds: int) -> pd.Series:
    return rows.doc_id.map(lambda doc_id: zlib.crc32(str(doc_id).encode()) % num_folds)


def test_quality_rules_keep_high_quality_documents_passing_base_rules(run):
    rows = run(queries.host_quality_rules)
    counts = rows[
        ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    ]
    assert list(counts.itertuples(index=False)) == [
        plain_signals(text)[:5] for text in rows.text
    ]
    assert rows.base_failed.equals(
        (rows.n_words < 50) | (2 * rows.n_repeat_words > rows.n_words)
    )
    assert rows.query("quality == 1 and not base_failed").kept.all()
    assert not rows.query("quality == 0 or base_failed").kept.any()


def test_contamination_flags_exactly_the_documents_containing_benchmark_items(
    run, medium_dir
):
    def normalize(text: str) -> str:
        return " ".join(re.findall(r"[^\W_]+", text.upper().lower()))

    benchmark_items = list(
        map(normalize, pd.read_parquet(f"{medium_dir}/benchmark.parquet").text)
    )
    rows = run(queries.benchmark_leaks)
    assert rows.contaminated.any()
    assert list(rows.contaminated) == [
        any(item in text for item in benchmark_items)
        for text in map(normalize, rows.text)
    ]


def test_quality_classifier_is_accurate_on_held_out_labels(run):
    rows = run(queries.compression_quality)
    assert (
        rows.held_out.equals(assign_folds(rows, 3) == 1)
        and (rows.predicted == (rows.score >= 0.5)).all()
    )
    for label, held_out in rows[rows.held_out].groupby("quality"):
        assert (held_out.predicted == label).mean() >= 0.85


def test_near_duplicate_groups(run):
    rows = run(queries.simhash_groups)
    fingerprints = list(map(plain_fingerprint, rows.text))
    assert list(rows.fingerprint) == [f"{bits:016x}" for bits in fingerprints]
    assert list(rows.component_id) == list(
        rows.doc_id[reference_components(len(rows), reference_edges(fingerprints, 3))]
    )


def test_tokenization_has_parity_and_round_trips(run):
    rows = run(queries.sentencepiece_tokens)
    assert (
        rows.parity.all()
        and rows.round_trip.all()
        and (rows.n_tokens == rows.token_ids.map(len)).all()
    )


def test_main_text_matches_article_content(spark, medium_dir):
    def extract_article_text(page: str) -> str:
        blocks = re.split(
            "</?(?:p|h1)>", re.search("(?s)<article>(.*)</article>", page)[1]
        )
        return "\n\n".join(
            filter(
                None,
                (
                    " ".join(html.unescape(re.sub("<.*?>", " ", b)).split())
                    for b in blocks
                ),
            )
        )

    pages = pd.read_parquet(f"{medium_dir}/pages.parquet")
    rows = pages.merge(queries.page_main_text(spark, medium_dir).toPandas(), "left")
    assert list(rows.text) == list(
        map(extract_article_text, rows.html)
    ) and rows.n_chars.equals(rows.text.str.len())


def test_detects_pii_without_python_udfs(spark, run):
    with executed_plans(spark) as plans:
        rows = run(queries.personal_data_spans)
    assert plans and not re.search("Python|Pandas|Arrow|ExistingRDD", "".join(plans))
    for row in rows.itertuples():
        base_spans = [":".join(map(str, span)) for span in plain_spans(row.text)]
        assert (
            row.base_sha256 == hashlib.sha256(",".join(base_spans).encode()).hexdigest()
        )
        assert row.n_email + row.n_ip + row.n_card + row.n_phone == len(base_spans)
        assert row.spans.split(",")[: len(base_spans)] == base_spans
        assert bool(row.spans) == bool(
            re.search(r'@|\d{4}|\d\.\d+\.\d|"\w{40}"', row.text)
        )


def test_language_detection_is_accurate_on_held_out_documents(run):
    rows = run(queries.document_languages)
    assert (
        rows.held_out.equals(assign_folds(rows, 5) == 0)
        and rows.score.between(0, 1).all()
    )
    assert (rows.lang == rows.lang_pred)[rows.held_out].mean() >= 0.98


def test_balances_shards_without_python_udfs(spark, run):
    with executed_plans(spark) as plans:
        rows = run(queries.minimax_shards)
    assert plans and not re.search(
        "Python|Pandas|Arrow|ExistingRDD|SinglePartition", "".join(plans)
    )
    encoded = rows.text.str.encode("utf-8")
    assert rows["size"].equals(encoded.map(len) + 1) and rows.text_crc32.equals(
        encoded.map(zlib.crc32)
    )
    shard_sizes = rows.groupby("shard")["size"].sum()
    assert (
        list(shard_sizes.index) == list(range(8))
        and shard_sizes.max() - shard_sizes.min()
        <= rows.groupby("text")["size"].sum().max()
    )


def test_hard_negatives_match_reference_for_every_hundredth_embedding(
    spark, medium_dir
):
    table = pd.read_parquet(f"{medium_dir}/embeddings.parquet")
    rows = list(zip(table.vec_id, table.embedding, table.label))
    expected = reference_triplets(
        rows, [vec_id for vec_id in table.vec_id if vec_id % 100 == 0]
    )
    assert (
        expected
        and collect_tuples(queries.hard_negative_triples(spark, medium_dir)) == expected
    )


def test_packed_pieces_cover_documents_with_low_padding(spark, medium_dir, docs):
    tokenizer = Tokenizer.from_str(load_tokenizer_definition(spark))
    expected = []
    for doc_id, text in zip(docs.doc_id, docs.text):
        token_ids = np.array(
            [*tokenizer.encode(text, add_special_tokens=False).ids, 2], "<u4"
        )
        end_offsets = range(len(token_ids), 0, -1024)[::-1]
        for piece, (start, end) in enumerate(zip([0, *end_offsets], end_offsets)):
            expected.append(
                (doc_id, piece, start, end - start, zlib.crc32(token_ids[start:end]))
            )
    pieces_df = queries.packed_pieces(spark, medium_dir)
    assert collect_tuples(pieces_df.drop("sequence_id", "offset")) == expected
    gaps = compute_gaps(
        collect_tuples(pieces_df, "sequence_id", "offset", "length"), 1024
    )
    assert (
        gaps == reference_gaps([length for *_, length, _ in expected], 1024)
        and np.mean(gaps) < 0.03 * 1024
    )


def test_whitened_embeddings(spark, medium_dir):
    table = pd.read_parquet(f"{medium_dir}/embeddings.parquet").sort_values("vec_id")
    vectors = (
        np.floor(64 * np.stack(table.embedding).astype(float)).astype(int) + 1_000_000
    )
    distinct, (whitened, explained_variance_ratio) = np.unique(
        vectors, axis=0
    ), reference_whitening(vectors, 16)
    rows = (
        queries.whitened_embeddings(spark, medium_dir)
        .toPandas()
        .pivot(index="vec_id", columns="component")
    )
    assert list(rows.whitened.columns) == list(range(1, 17))
    assert rows.whitened.values == pytest.approx(whitened, abs=1e-7)
    assert list(rows.deviation[16]) == list(
        ((len(distinct) * vectors - distinct.sum(axis=0)) ** 2).sum(axis=1)
    )
    assert rows.explained.values[0] == pytest.approx(explained_variance_ratio)
    assert (rows.n == len(distinct)).all(axis=None) and (
        rows.identity_error < 1e-9
    ).all(axis=None)


@pytest.mark.parametrize(
    "query",
    [queries.hard_negative_triples, queries.packed_pieces, queries.whitened_embeddings],
)
def test_empty_tables_return_no_rows(spark, small_dir, tmp_path, query):
    for name in ("documents", "embeddings"):
        queries.read_table(spark, small_dir, name).limit(0).write.parquet(
            f"{tmp_path}/{name}.parquet"
        )
    assert query(spark, str(tmp_path)).collect() == []
