"""Pipeline from raw documents to token IDs: filter, deduplicate, decontaminate, redact and encode.

Each stage consumes the output of the previous one. All stages accept extra columns, and all but the last preserve the
input columns. Texts are never truncated, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridloom.llm import decontamination, quality_rules, simhash
from gridloom.llm.pii import redaction
from gridloom.llm.pii.examples import generate_synthetic_examples
from gridloom.llm.queries import read_table
from gridloom.llm.subwords import PieceModel
from gridloom.llm.texts import limit_arrow_batch_size
from gridloom.workspace import Scratch, materialize


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule (including null or empty texts) or come from a rejected host."""
    limit_arrow_batch_size(spark)
    return quality_rules.filter_documents(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate with SimHash (3-word shingles, Hamming distance <= 3), keeping the smallest ID in each cluster.

    Null and empty texts form one cluster. One row is kept per duplicate ID, and all rows with a null ID are kept.
    """
    limit_arrow_batch_size(spark)
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the `benchmark` table in `sf_dir`.

    Null and empty texts never match and are kept. Duplicate rows are either all kept or all dropped.
    """
    return decontamination.drop_contaminated(
        docs, decontamination.split_items(read_table(spark, sf_dir, "benchmark"))
    )


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholders and adjust `n_chars`, if present, by the change in length.

    No documents are dropped. Null and empty texts are unchanged, and duplicate rows are redacted identically.
    """
    model = redaction.fit(generate_synthetic_examples(spark))
    if "n_chars" not in docs.columns:
        return redaction.redact(docs, model)
    n_chars = F.col("n_chars")
    length = F.zeroifnull(F.length("text"))
    return redaction.redact(
        docs.withColumn("n_chars", n_chars - length), model
    ).withColumn("n_chars", n_chars + length)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents, returning `doc_id`, `token_ids`, `parity` (with SentencePiece), `round_trip` and `n_tokens`.

    Null and empty texts produce no tokens. Duplicate rows are encoded independently.
    """
    limit_arrow_batch_size(spark)
    tokens = PieceModel.load(spark).encode(F.col("text"))
    encoded = docs.select("doc_id", tokens.alias("tokens")).select("doc_id", "tokens.*")
    return encoded.withColumn("n_tokens", F.size("token_ids"))


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("simhash_near_dedup", drop_near_duplicates),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("pii_redaction", redact_personal_data),
    ("sentencepiece_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`, writing each result as Parquet to the shared folder.

    A stage's intermediate tables are deleted as soon as the next stage has written its output.
    """
    docs = read_table(spark, sf_dir, "documents")
    previous_scratch = Scratch()
    for _, stage in STAGES:
        with Scratch() as stage_scratch:
            docs = materialize(stage(spark, docs, sf_dir))
        previous_scratch.release()
        previous_scratch = stage_scratch
    return docs
