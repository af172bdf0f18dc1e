"""End-to-end pipeline tests on a corpus that exercises every stage. All PII is synthetic."""

from pyspark.sql import functions as F

import corpus_pipeline
from gridloom.llm.subwords import PieceModel
from gridloom.workspace import materialize
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, prose, with_clashing_columns
from tests.support import make_df, collect_tuples

BENCHMARK_ITEM = f"{prose(100, 20)}? {prose(101, 5)}."


def write_tables(spark, data_dir, docs) -> str:
    docs.write.parquet(f"{data_dir}/documents.parquet")
    benchmark = make_df(
        spark, "item_id long, text string", [{"item_id": 0, "text": BENCHMARK_ITEM}]
    )
    benchmark.write.parquet(f"{data_dir}/benchmark.parquet")
    return str(data_dir)


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    pii_text = f"{prose(3)} ann@example.org"
    docs = documents(
        spark,
        [
            prose(0),
            prose(0).upper(),
            f"{prose(1)} {BENCHMARK_ITEM}",
            prose(2, 20_000),
            pii_text,
            *EDGE_CASE_TEXTS,
        ],
    )
    docs = with_clashing_columns(
        docs.union(docs).withColumn("n_chars", F.length("text").cast("long"))
    )
    data_dir = write_tables(spark, tmp_path, docs)
    input_dtypes = docs.dtypes
    doc_ids_by_stage = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize(stage(spark, docs, data_dir))
        assert docs.dtypes == input_dtypes
        doc_ids_by_stage.append(
            [doc_id for (doc_id,) in collect_tuples(docs, "doc_id")]
        )
    assert doc_ids_by_stage == [
        [0, 0, 1, 1, 2, 2, 3, 3, 4, 4],
        [0, 2, 3, 4],
        [0, 3, 4],
        [0, 3, 4],
    ]
    assert docs.where("n_chars = length(text)").count() == 3

    tokens = corpus_pipeline.run(spark, data_dir)
    assert collect_tuples(
        tokens.select("doc_id", PieceModel.load(spark).decode(F.col("token_ids")))
    ) == [
        (0, prose(0)),
        (3, prose(2, 20_000)),
        (4, f"{prose(3)} [EMAIL]"),
    ]


def test_each_stage_handles_edge_case_rows_in_isolation(spark, tmp_path):
    edge_case_docs = documents(
        spark,
        [None, "", prose(0), prose(0), "ann@example.org"],
        doc_id=[1, 2, 3, 3, None],
    )
    docs = with_clashing_columns(edge_case_docs)
    data_dir = write_tables(spark, tmp_path, edge_case_docs)
    doc_ids_by_stage = [
        [doc_id for (doc_id,) in collect_tuples(stage(spark, docs, data_dir), "doc_id")]
        for _, stage in corpus_pipeline.STAGES
    ]
    assert doc_ids_by_stage == [[3, 3], [None, 1, 3], *[[None, 1, 2, 3, 3]] * 3]
    redacted = corpus_pipeline.redact_personal_data(
        spark, docs.union(docs), data_dir
    ).where("NOT doc_id <=> 3")
    assert collect_tuples(redacted, "text") == [
        (text,) for text in (None, "", "[EMAIL]") for _ in range(2)
    ]
    tokens = collect_tuples(
        corpus_pipeline.encode_tokens(spark, docs, data_dir), "doc_id", "token_ids"
    )
    assert tokens[1:3] == [(1, []), (2, [])] and tokens[3] == tokens[4]


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert corpus_pipeline.run(
        spark, write_tables(spark, tmp_path, documents(spark, []))
    ).isEmpty()
