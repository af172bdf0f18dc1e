"""Queries that run each operator with default settings on the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridloom.functions.columns import named
from gridloom.llm import (
    compression,
    decontamination,
    extraction,
    hard_negatives,
    language,
    packing,
    quality_rules,
    sharding,
    simhash,
    whitening,
)
from gridloom.llm.pii import redaction
from gridloom.llm.pii.candidates import RULE_BASED_KINDS
from gridloom.llm.pii.examples import generate_synthetic_examples
from gridloom.llm.subwords import PieceModel
from gridloom.llm.texts import limit_arrow_batch_size
from gridloom.llm.token_ids import load_tokenizer_definition
from gridloom.llm.vectors import quantise
from gridloom.workspace import materialize


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read `{name}.parquet` from `data_dir`. Every query calls this, so it also limits the Arrow batch size."""
    limit_arrow_batch_size(spark)
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def host_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, failed rules, host-level result and `kept` flag.

    `base_failed` flags either basic failure: fewer than 50 words, or more than half the words in repeated trigrams.
    """
    return quality_rules.evaluate_documents(
        read_table(spark, data_dir, "documents")
    ).selectExpr(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "arrays_overlap(failed_rules, array('too_short', 'repetitive')) AS base_failed",
        "kept",
        "array_join(failed_rules, ',') AS failed_rules",
        "host",
        "host_failure_rate",
        "host_rejected",
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, matched benchmark items and best-match scores."""
    items = decontamination.split_items(read_table(spark, data_dir, "benchmark"))
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    best_match_exprs = (
        f"get(leaks, 0).{name} AS {name}"
        for name in ("bm25_share", "question_overlap", "answer_overlap")
    )
    return decontamination.find_leaks(docs, items).selectExpr(
        "doc_id",
        "size(leaks) > 0 AS contaminated",
        "size(leaks) AS n_items",
        "array_join(cast(sort_array(leaks.item_id) AS array<string>), ',') AS items",
        *best_match_exprs,
    )


def compression_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of being high quality. A third of the labels is held out for evaluation."""
    docs = read_table(spark, data_dir, "documents")
    is_holdout = _holdout_predicate(folds=3, fold=1)
    model = compression.fit(
        docs, read_table(spark, data_dir, "labels").where(f"NOT {is_holdout}")
    )
    return compression.score(docs, model).selectExpr(
        "doc_id",
        f"{is_holdout} AS held_out",
        "score",
        "int(score >= 0.5) AS predicted",
        "size_difference",
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex fingerprint and the smallest id in its near-duplicate group."""
    return simhash.find_near_duplicate_groups(
        read_table(spark, data_dir, "documents")
    ).selectExpr(
        "doc_id",
        "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint",
        "component_id",
    )


def sentencepiece_tokens(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Return each document's token ids with the results of the SentencePiece parity and round-trip checks."""
    tokens = PieceModel.load(spark, model_path).encode(F.col("text"))
    encoded_df = read_table(spark, data_dir, "documents").select(
        "doc_id", tokens.alias("tokens")
    )
    return encoded_df.selectExpr(
        "doc_id", "tokens.*", "size(tokens.token_ids) AS n_tokens"
    )


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each web page's main content as plain text and count its site template blocks."""
    return extraction.extract_main_text(
        read_table(spark, data_dir, "pages")
    ).selectExpr(
        "page_id", "url", "text", "bigint(length(text)) AS n_chars", "n_template_blocks"
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans as `kind:start:end`, with counts and a digest of the rule-based spans."""
    model = redaction.fit(generate_synthetic_examples(spark))
    spans_template = "array_join(transform({}, span -> concat_ws(':', span.kind, span.start, span.end)), ',')"
    rule_based_spans = f"filter(spans, span -> span.kind IN {RULE_BASED_KINDS})"
    return (
        read_table(spark, data_dir, "documents")
        .select("doc_id", redaction.find_spans(model).alias("spans"))
        .selectExpr(
            "doc_id",
            *(
                f"bigint(size(filter(spans, span -> span.kind = '{kind}'))) AS n_{kind}"
                for kind in RULE_BASED_KINDS
            ),
            f"sha2({spans_template.format(rule_based_spans)}, 256) AS base_sha256",
            f"{spans_template.format('spans')} AS spans",
            "bigint(size(spans)) AS n_spans",
        )
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's main language and `lang:start:end` spans. A fifth is held out for evaluation."""
    docs = read_table(spark, data_dir, "documents")
    is_holdout = _holdout_predicate(folds=5, fold=0)
    model = language.fit(docs.where(f"NOT {is_holdout}"))
    return docs.select(
        "doc_id", language.identify_language(F.col("text"), model).alias("verdict")
    ).selectExpr(
        "doc_id",
        f"{is_holdout} AS held_out",
        "verdict.lang AS lang_pred",
        "verdict.score",
        "array_join(transform(verdict.spans, span -> concat_ws(':', span.lang, span.start, span.end)), ',') AS spans",
    )


def minimax_shards(spark: SparkSession, data_dir: str, shards: int = 8) -> DataFrame:
    """Assign each document a shard and slot, co-locating identical texts and minimising the largest shard.

    `law` names the balancing metric, bytes. Adding a shard moves every boundary, so `grown_shard` is always null.
    """
    sized_df = read_table(spark, data_dir, "documents").select(
        "doc_id",
        *named(
            size=sharding.text_size(F.col("text")),
            text_crc32="crc32(coalesce(text, ''))",
            digest="xxhash64(text)",
        ),
    )
    return sharding.assign_shards(
        sized_df, shards, F.col("size"), F.col("digest"), F.col("doc_id")
    ).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
    )


def hard_negative_triples(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every hundredth embedding, mine five hard negatives for each of its five nearest same-label neighbours."""
    return hard_negatives.mine(
        read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 100 == 0
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_path: str | None = None
) -> DataFrame:
    """Return each document piece's position in the packed training sequences, with a checksum of its token ids."""
    pieces = packing.tokenize_and_split(
        read_table(spark, data_dir, "documents"),
        load_tokenizer_definition(spark, tokenizer_path),
    )
    return packing.place(
        pieces.selectExpr("* EXCEPT (tokens)", "crc32(tokens) AS ids_crc32")
    )


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per embedding and principal component, with the whitened value and fit statistics.

    Values are quantised to fixed-point integers so that `deviation`, the squared distance from the mean times the
    squared number of fitted vectors, is exact.
    """
    embeddings = read_table(spark, data_dir, "embeddings")
    fixed_point = quantise(F.col("embedding"), scale=64, shift=1_000_000)
    embeddings = materialize(
        embeddings.select("vec_id", fixed_point.alias("embedding"))
    )
    model = whitening.fit(embeddings)
    return (
        whitening.transform(
            embeddings.withColumn("deviation", model.deviation(F.col("embedding"))),
            model,
        )
        .selectExpr("vec_id", "deviation", "posexplode(whitened) AS (place, whitened)")
        .select(
            "vec_id",
            *named(component="place + 1", n=f"{model.count}L"),
            "deviation",
            "whitened",
            F.get(F.lit(model.explained), F.col("place")).alias("explained"),
            F.lit(model.identity_error).alias("identity_error"),
        )
    )


def _holdout_predicate(folds: int, fold: int) -> str:
    return f"(crc32(string(doc_id)) % {folds} = {fold})"
