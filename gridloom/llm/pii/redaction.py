"""Train the PII model, detect spans and redact them. Text is never shuffled and never leaves the JVM."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridloom.functions.columns import named
from gridloom.llm.calibration import Calibration
from gridloom.llm.pii.boosting import BoostedTrees
from gridloom.llm.pii.candidates import RULE_BASED_KINDS, PII_KINDS, candidates
from gridloom.llm.pii.sql import substring_utf32, let, prefix_scan, encode_utf32

# A candidate is labeled positive if its overlap with an annotated span covers at least this fraction of each.
_MIN_AGREEMENT = 0.8
_THRESHOLD_GRID = sorted(
    (step / 20 for step in range(1, 20)), key=lambda threshold: abs(threshold - 0.5)
)


@dataclass(frozen=True)
class SpanModel:
    """A span classifier: boosted trees, their score calibration, and a probability threshold per PII kind."""

    trees: BoostedTrees
    calibration: Calibration
    thresholds: dict[str, float]


def fit(
    annotated_df: DataFrame,
    false_negative_cost: float = 2.0,
    max_patterns: int = 50_000,
) -> SpanModel:
    """Train a model on rows of `text` and its PII `spans`, each with a `start` and an `end`.

    Spark counts positive and negative candidates per feature bitmask, and the trees are fitted on a deterministic
    sample of at most `max_patterns` of those counts. Candidates with a nonzero overlap below `_MIN_AGREEMENT` are
    ignored. A third of the texts are held out for calibration and to choose the lowest-cost threshold per kind, where
    a false negative costs `false_negative_cost` false positives. A kind with no holdout examples is never selected.
    """
    overlap_sql = "least(span.end, found.end) - greatest(span.start, found.start)"
    max_length_sql = "greatest(span.end - span.start, found.end - found.start)"
    overlap_ratio_sql = f"coalesce(array_max(transform(spans, span -> ({overlap_sql}) / {max_length_sql})), 0)"
    counts = (
        annotated_df.selectExpr(
            "spans",
            "pmod(hash(text), 3) = 0 AS held_out",
            f"explode({_candidates_sql('text')}) AS found",
        )
        .where("found.features IS NOT NULL")
        .selectExpr(
            "held_out",
            "found.kind",
            "found.features",
            f"{overlap_ratio_sql} AS agreement",
        )
        .groupBy("held_out", "kind", "features")
        .agg(
            *named(
                right=f"count_if(agreement >= {_MIN_AGREEMENT})",
                wrong="count_if(agreement <= 0)",
            )
        )
        .orderBy(F.xxhash64("features", "held_out"))
        .take(max_patterns)
    )
    is_holdout, kinds, features, positives, negatives = (
        np.array([row[index] for row in counts], dtype)
        for index, dtype in enumerate((bool, str, int, int, int))
    )
    trees = BoostedTrees.fit(
        features[~is_holdout], positives[~is_holdout], negatives[~is_holdout]
    )
    margin = trees.margin(features)
    calibration = Calibration.fit(
        margin[is_holdout], positives[is_holdout], negatives[is_holdout]
    )

    def find_best_threshold(mask: np.ndarray) -> float:
        probability = calibration.probability(margin[mask])
        rejection_cost = false_negative_cost * positives[mask]
        return min(
            _THRESHOLD_GRID,
            key=lambda threshold: np.where(
                probability >= threshold, negatives[mask], rejection_cost
            ).sum(),
        )

    holdout_kinds = sorted(set(kinds[is_holdout].tolist()))
    return SpanModel(
        trees,
        calibration,
        {
            kind: find_best_threshold(is_holdout & (kinds == kind))
            for kind in holdout_kinds
        },
    )


def find_spans(model: SpanModel, text_col: str = "text") -> Column:
    """Return all PII spans in a text column as structs of `kind`, `start` and `end`, ordered by kind and then start.

    Offsets are in code points, and `end` is exclusive. Spans of `RULE_BASED_KINDS` are always included and may
    overlap. The model adds candidates that meet their threshold and are not contained in an already selected span;
    for identical offsets, the kind listed first takes precedence. Null text yields no spans.
    """
    ranked_span_sql = (
        f"struct(array_position(array{PII_KINDS}, span.kind) AS rank, span AS span)"
    )
    return F.expr(
        f"sort_array(transform({_selected_spans_sql(model, text_col)}, span -> {ranked_span_sql})).span"
    )


def redact(docs: DataFrame, model: SpanModel) -> DataFrame:
    """Replace each PII span in `text` with a placeholder such as `[EMAIL]`, preserving all rows and other columns.

    Overlapping spans are merged and use the first span's placeholder. Text without spans, including null, is
    unchanged. Duplicate rows are redacted identically, and empty input returns no rows.
    """
    replacement_sql = f"concat({substring_utf32('wide', 'done[at]', 'span.start')}, '[', upper(span.kind), ']')"
    segments_sql = f"transform(spans, (span, at) -> if(span.start >= done[at], {replacement_sql}, ''))"
    redacted_sql = let(
        f"concat(array_join({segments_sql}, ''), {substring_utf32('wide', 'done[size(spans)]', 'int(length(wide) / 4)')})",
        wide=encode_utf32("make_valid_utf8(text)"),
        done=_running_max_end_sql("spans"),
    )
    return docs.withColumn(
        "text",
        F.expr(
            let(
                f"if(size(spans) = 0, text, {redacted_sql})",
                spans=_selected_spans_sql(model, "text"),
            )
        ),
    )


def _candidates_sql(text_col: str) -> str:
    return candidates(f"make_valid_utf8(coalesce(`{text_col}`, ''))")


def _running_max_end_sql(spans: str) -> str:
    """Build SQL for the running maximum end offset before each span, followed by the overall maximum."""
    return prefix_scan(f"array_prepend({spans}.end, 0)", "greatest")


def _selected_spans_sql(model: SpanModel, text_col: str) -> str:
    """Build SQL for the spans returned by `find_spans`, ordered by start and then by descending length."""
    probability_sql = model.calibration.sql(model.trees.sql("span.features"))
    threshold_cases = " ".join(
        f"WHEN '{kind}' THEN {model.thresholds.get(kind, 2)}D" for kind in PII_KINDS
    )
    is_accepted_sql = f"if(span.features IS NULL, true, {probability_sql} >= CASE span.kind {threshold_cases} END)"
    rank_sql = f"array_position(array{PII_KINDS}, span.kind)"
    sort_key_sql = f"struct(span.start AS start, -span.end AS reach, {rank_sql} AS rank, span.kind AS kind, span.end AS end)"
    deduplicated_sql = f"filter(accepted, (span, at) -> span.kind IN {RULE_BASED_KINDS} OR span.end > covered[at])"
    return let(
        f"transform({deduplicated_sql}, span -> struct(span.kind AS kind, span.start AS start, span.end AS end))",
        accepted=f"sort_array(transform(filter({_candidates_sql(text_col)}, span -> {is_accepted_sql}), span -> {sort_key_sql}))",
        covered=_running_max_end_sql("accepted"),
    )
