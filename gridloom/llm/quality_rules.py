"""Rule-based quality filtering for documents and hosts.

When most of a host's documents fail a rule, the rest are rarely good. Failures are counted per host, and each
host's failure rate is shrunk towards a beta prior fitted to all hosts, so no host is rejected on a small sample.
"""

from collections.abc import Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridloom.functions.columns import formulas, named
from gridloom.llm.hosts import extract_host
from gridloom.llm.texts import Pieces, factorize, map_texts, struct_array, words
from gridloom.operators.skew import salted_join
from gridloom.tasks import register_pickle_by_value
from gridloom.workspace import materialize

register_pickle_by_value(__name__)

SIGNALS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
)

# Failure conditions, as SQL predicates over a document's quality signals.
RULES = {
    "too_short": "n_words < 50",
    "repetitive": "100 * n_repeat_words > 50 * n_words",
    "symbol_heavy": "100 * n_symbols > 25 * n_words",
    "repeated_lines": "100 * n_dup_lines > 70 * n_lines",
}
MAX_FAILURE_RATE = 0.5

_SYMBOLS = b"#*$%&|<>"
# Lower and upper bounds on the prior's effective sample size, in documents.
_PRIOR_STRENGTH_BOUNDS = (4.0, 1000.0)
_NUM_STD_DEVS = 2


def signals(text: Column) -> Column:
    """Compute a struct of quality signals over the full text. All counts are 0 for null or empty text.

    Words are split on ASCII whitespace. `word_chars` counts code points in words, `n_lines` counts non-blank lines,
    and `n_dup_lines` counts non-blank lines that duplicate an earlier one. `n_repeat_words` counts words in any
    trigram that occurs more than once.
    """
    return map_texts(
        text, ", ".join(f"{name} long" for name in SIGNALS), lambda: _count_signals
    )


def evaluate_documents(
    docs: DataFrame,
    host_col: str = "source",
    rules: Mapping[str, str] = RULES,
    max_failure_rate: float = MAX_FAILURE_RATE,
) -> DataFrame:
    """Return `doc_id`, `host`, the quality signals, `failed_rules`, the host-level results and `kept` for each row.

    A document is kept if it passes every rule and its host is not rejected. `host_col` names a column of URLs or
    hostnames; rows without a host are evaluated on the rules alone. Duplicate rows are counted separately, other
    columns are ignored, and empty input returns no rows.
    """
    signals_df = materialize(_with_quality_signals(docs, host_col, rules, "doc_id"))
    host_results_df = materialize(
        evaluate_hosts(signals_df, max_failure_rate)
    ).selectExpr(
        "host", "shrunk_rate AS host_failure_rate", "rejected AS host_rejected"
    )
    return (
        salted_join(
            signals_df,
            host_results_df,
            ["host"],
            spread_by=["doc_id", "word_chars"],
            how="left",
        )
        .fillna({"host_rejected": False})
        .withColumn("kept", F.expr("size(failed_rules) = 0 AND NOT host_rejected"))
    )


def filter_documents(
    docs: DataFrame,
    host_col: str = "source",
    rules: Mapping[str, str] = RULES,
    max_failure_rate: float = MAX_FAILURE_RATE,
) -> DataFrame:
    """Return the rows that `evaluate_documents` marks as kept, with all columns unchanged.

    Signals are computed twice, for host evaluation and for filtering, which is cheaper than storing or shuffling text.
    """
    host_results_df = evaluate_hosts(
        _with_quality_signals(docs, host_col, rules), max_failure_rate
    )
    rejected_hosts_df = materialize(host_results_df.where("rejected").select("host"))
    passing_df = _with_quality_signals(
        docs, host_col, rules, F.struct("*").alias("row")
    ).where("size(failed_rules) = 0")
    return salted_join(
        passing_df,
        rejected_hosts_df,
        ["host"],
        ["row.doc_id", "word_chars"],
        "left_anti",
    ).select("row.*")


def evaluate_hosts(
    rule_results_df: DataFrame, max_failure_rate: float = MAX_FAILURE_RATE
) -> DataFrame:
    """Aggregate rows of `host` and `failed_rules` into `n_docs`, `n_failed`, `shrunk_rate` and `rejected` per host.

    `shrunk_rate` is the posterior mean failure rate. A host is rejected only if it exceeds `max_failure_rate` by
    more than two posterior standard deviations, so a host exactly at the threshold is kept.
    """
    host_counts_df = materialize(
        rule_results_df.where("host IS NOT NULL")
        .groupBy("host")
        .agg(*named(n_docs="count(*)", n_failed="count_if(size(failed_rules) > 0)"))
    )
    alpha, beta = fit_prior(host_counts_df)
    stddev_sql = (
        f"sqrt(shrunk_rate * (1 - shrunk_rate) / (n_docs + {alpha + beta + 1}D))"
    )
    return host_counts_df.withColumn(
        "shrunk_rate", (F.col("n_failed") + alpha) / (F.col("n_docs") + alpha + beta)
    ).withColumns(
        formulas(
            rejected=f"shrunk_rate - {_NUM_STD_DEVS} * {stddev_sql} > {max_failure_rate}"
        )
    )


def fit_prior(host_counts_df: DataFrame) -> tuple[float, float]:
    """Estimate the prior's alpha and beta from host failure rates, using the beta-binomial method of moments.

    Hosts are weighted equally regardless of size. Sampling variance is subtracted from the observed variance, and
    a smaller remainder gives a stronger prior. The prior is uniform if there are no hosts.
    """
    failure_rate_sql = "n_failed / n_docs"
    mean, variance, mean_inverse_size = host_counts_df.selectExpr(
        f"avg({failure_rate_sql})", f"var_pop({failure_rate_sql})", "avg(1 / n_docs)"
    ).first()
    if mean is None:
        return 1.0, 1.0
    min_strength, max_strength = _PRIOR_STRENGTH_BOUNDS
    bernoulli_variance = mean * (1 - mean)
    between_host_variance = variance - bernoulli_variance * mean_inverse_size
    strength = (
        bernoulli_variance * (1 - mean_inverse_size) / between_host_variance - 1
        if between_host_variance > 1e-12
        else max_strength
    )
    strength = min(max(strength, min_strength), max_strength)
    return mean * strength, (1 - mean) * strength


def _with_quality_signals(
    docs: DataFrame,
    host_col: str,
    rules: Mapping[str, str],
    *passthrough_cols: str | Column,
) -> DataFrame:
    failed_rules = F.array_compact(
        F.array(*(F.when(F.expr(rule), name) for name, rule in rules.items()))
    )
    return (
        docs.select(
            *passthrough_cols,
            *named(host=extract_host(F.col(host_col)), signals=signals(F.col("text"))),
        )
        .select("*", "signals.*")
        .drop("signals")
        .withColumn("failed_rules", failed_rules.cast("array<string>"))
    )


def _count_signals(texts: pa.Array) -> pa.Array:
    def count_per_text(
        text_indices: np.ndarray, weights: np.ndarray | None = None
    ) -> np.ndarray:
        return np.bincount(text_indices, weights, len(texts)).astype(np.int64)

    tokens = words(texts)
    lines = Pieces.of(pc.split_pattern(texts, "\n"))
    lines = lines.where(pc.not_equal(pc.ascii_trim_whitespace(lines.values), ""))
    _, unique_line_indices = np.unique(_codes_within_text(lines), return_index=True)
    return struct_array(
        n_words=count_per_text(tokens.owner),
        word_chars=count_per_text(
            tokens.owner, pc.utf8_length(tokens.values).to_numpy()
        ),
        n_symbols=[
            len(text) - len(text.translate(None, _SYMBOLS))
            for text in texts.cast("binary").to_pylist()
        ],
        n_dup_lines=count_per_text(lines.owner)
        - count_per_text(lines.owner[unique_line_indices]),
        n_repeat_words=count_per_text(tokens.owner[_repeated_trigram_mask(tokens)]),
        n_lines=count_per_text(lines.owner),
    )


def _codes_within_text(pieces: Pieces) -> np.ndarray:
    return pieces.owner * len(pieces.owner) + factorize(pieces.values)


def _repeated_trigram_mask(tokens: Pieces) -> np.ndarray:
    """Return a mask of the words in any trigram that repeats within its text. Uses exact codes rather than hashes."""
    n_tokens = len(tokens.owner)
    token_codes = factorize(tokens.values)
    starts = np.flatnonzero(tokens.owner[:-2] == tokens.owner[2:])
    ngram_codes = tokens.owner[starts]
    # An n-gram can only repeat if its prefix does, so pruning unique prefixes leaves few to extend at each step.
    for offset in range(3):
        ngram_codes = factorize(ngram_codes * n_tokens + token_codes[starts + offset])
        is_repeated = np.bincount(ngram_codes)[ngram_codes] > 1
        starts = starts[is_repeated]
        ngram_codes = ngram_codes[is_repeated]
    mask = np.zeros(n_tokens, bool)
    mask[starts[:, None] + np.arange(3)] = True
    return mask
