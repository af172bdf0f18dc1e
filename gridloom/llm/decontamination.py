"""Detect benchmark contamination in training documents.

Spark builds a BM25 inverted index of the benchmark items. Each document passage queries it with all its terms inside
the task that read the document, so the corpus is not shuffled. Retrieval ignores word order and only yields candidates.
A candidate counts as leaked if the n-grams it shares with the document cover enough of its question or answer.

Each index entry's threshold is the minimum score of any match that passes verification, so retrieval loses no recall.
"""

import math
from collections import defaultdict
from collections.abc import Container, Iterator
from dataclasses import dataclass
from functools import lru_cache, partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridloom.functions.columns import named
from gridloom.llm.texts import (
    Pieces,
    factorize,
    list_array,
    map_texts,
    offsets,
    concat_ranges,
    sanitize_text,
    run_starts,
    words,
)
from gridloom.llm.wand import PostingLists
from gridloom.operators.skew import salted_join
from gridloom.operators.stacking import union_by_name
from gridloom.tasks import register_pickle_by_value
from gridloom.workspace import materialize

register_pickle_by_value(__name__)

MAX_INDEX_WORDS = 1_000_000

_K1, _B = 1.2, 0.75
# Prevents floating-point error from rejecting a score that equals its threshold.
_ROUNDING_TOLERANCE = 1e-5

_LEAK_ARROW_TYPE = pa.struct(
    [
        ("item_id", pa.int64()),
        *(
            (name, pa.float64())
            for name in ("bm25_share", "question_overlap", "answer_overlap")
        ),
    ]
)
_LEAKS_SCHEMA = "array<struct<item_id: long, bm25_share: double, question_overlap: double, answer_overlap: double>>"


@dataclass(frozen=True)
class LeakThresholds:
    """Thresholds for flagging a benchmark item as leaked.

    Shared n-grams of at least `run_words` words must cover at least the fraction `overlap` of the question, the answer
    or both combined. They must also cover at least `evidence_words` words, or the entire item. Items shorter than
    `phrase_words` are indistinguishable from ordinary text and only count when they match the entire document.

    Passages have up to `passage_words` words and overlap by one eighth. If `scattered` is set, longer texts are also
    queried in full to catch items split across passages. Setting `bm25_share` above 0 trades recall for speed: an
    entry is then retrieved only if the query reaches at least that fraction of the entry's maximum score.
    """

    bm25_share: float = 0.0
    overlap: float = 0.5
    run_words: int = 5
    evidence_words: int = 9
    phrase_words: int = 4
    passage_words: int = 1024
    scattered: bool = True


class _IndexShard(NamedTuple):
    vocabulary: pa.Array
    # Item n-gram hashes, keyed by n-gram size. Items shorter than `run_words` are hashed in full.
    run_hashes: dict[int, np.ndarray]
    # Scores are normalized by each entry's retrieval threshold, so a single cutoff applies to all entries.
    postings: PostingLists
    least_share: np.ndarray
    item_of_entry: np.ndarray
    item_ids: list[int | None]
    question_words: np.ndarray
    item_terms: pa.ListArray


def split_items(benchmark: DataFrame) -> DataFrame:
    """Split (`item_id`, `text`) rows into question and answer. The answer is the last sentence if there are several."""
    question = r"coalesce(nullif(regexp_extract(text, r'(?s)^.*[.?!:\n]\s++(?=\S)', 0), ''), text)"
    return benchmark.select(
        "item_id",
        *named(question=question, answer=f"substr(text, length({question}) + 1)"),
    )


def find_leaks(
    docs: DataFrame,
    items: DataFrame,
    thresholds: LeakThresholds = LeakThresholds(),
    index_words: int = MAX_INDEX_WORDS,
) -> DataFrame:
    """Add or replace the `leaks` column, listing all items found anywhere in `text` by descending score.

    `items` has an integer `item_id`, a `question` and an `answer`. Matching ignores case and punctuation and treats
    null as empty. Items with no words never match, and duplicate items are reported once. Ties are broken by item ID.
    The overlap of an empty question or answer is null. Duplicate rows and other columns are preserved, and empty
    input produces empty output.

    Each task holds an index of at most roughly `index_words` words. Larger benchmarks are searched shard by shard, with
    the same result. Each pass then materializes only its hits, which are joined back to the documents once.
    """
    hits = []
    shard_leaks = F.array().cast(_LEAKS_SCHEMA)
    digest = F.md5(sanitize_text(F.col("text")))
    for shard_idx, shard in enumerate(
        _iter_index_shards(items, thresholds, index_words)
    ):
        if shard_idx:
            hits.append(
                materialize(
                    docs.select(
                        digest.alias("digest"), F.explode(shard_leaks).alias("leak")
                    )
                )
            )
        shard_leaks = map_texts(
            F.col("text"), _LEAKS_SCHEMA, partial(_ShardSearcher, shard, thresholds)
        )
    if hits:
        previous_hits = materialize(
            union_by_name(*hits)
            .groupBy("digest")
            .agg(F.collect_set("leak").alias("earlier"))
        )
        keyed_docs = docs.select(
            *named(
                row=F.struct("*"),
                found=shard_leaks,
                digest=digest,
                copy=F.spark_partition_id(),
            )
        )
        merged_row = F.col("row").withField(
            "leaks", F.expr("concat(found, coalesce(earlier, array()))")
        )
        docs = (
            salted_join(keyed_docs, previous_hits, ["digest"], ["copy"], "left")
            .select(merged_row.alias("row"))
            .select("row.*")
        )
    else:
        docs = docs.withColumn("leaks", shard_leaks)
    sorted_leaks = "sort_array(transform(leaks, leak -> struct(-leak.bm25_share AS rank, leak AS leak))).leak"
    return docs.withColumn("leaks", F.expr(sorted_leaks))


def drop_contaminated(
    docs: DataFrame,
    items: DataFrame,
    thresholds: LeakThresholds = LeakThresholds(),
    index_words: int = MAX_INDEX_WORDS,
) -> DataFrame:
    """Drop documents in which `find_leaks` detects a leak, leaving all columns unchanged."""
    with_leaks = find_leaks(
        docs.select("text", F.struct("*").alias("row")), items, thresholds, index_words
    )
    return with_leaks.where("size(leaks) = 0").select("row.*")


def _iter_index_shards(
    items: DataFrame, thresholds: LeakThresholds, index_words: int
) -> Iterator[_IndexShard]:
    """Compute BM25 posting weights for all items in Spark, then collect them one size-bounded shard at a time."""
    token_columns = {
        name: map_texts(F.col(name), "array<string>", lambda: _tokenize_to_lists)
        for name in ("question", "answer")
    }
    items = materialize(
        items.select(*named(item_id="bigint(item_id)", **token_columns))
        .selectExpr(
            "item_id",
            "size(question) AS question_words",
            "concat(question, answer) AS terms",
        )
        .where("size(terms) > 0")
        .distinct()
        .withColumn("item", F.xxhash64("item_id", "question_words", "terms"))
    )
    entries = _build_index_entries(items, thresholds)
    n_entries, n_words = entries.selectExpr("count(*)", "sum(size(terms))").first()
    if not n_entries:
        return
    term_counts = entries.selectExpr(
        "item", "entry", "size(terms) AS length", "explode(terms) AS term"
    )
    term_counts = term_counts.groupBy(*term_counts.columns).agg(
        *named(frequency="count(*)")
    )
    idf = f"ln(1 + ({n_entries} - count(*) + 0.5D) / (count(*) + 0.5D))"
    saturation = (
        f"frequency + {_K1}D * (1 - {_B}D + {_B}D * length / {n_words / n_entries}D)"
    )
    postings = materialize(
        salted_join(
            term_counts,
            materialize(term_counts.groupBy("term").agg(*named(idf=idf))),
            ["term"],
            ["item"],
        ).select(
            "item",
            "entry",
            "term",
            *named(weight=f"idf * frequency * {_K1 + 1}D / ({saturation})"),
        )
    )
    n_shards = math.ceil(n_words / index_words)
    for shard_idx in range(n_shards):
        in_shard = f"pmod(item, {n_shards}) = {shard_idx}"
        if len(shard_items := items.where(in_shard).toArrow()):
            yield _build_index_shard(
                shard_items,
                entries.where(in_shard).toArrow(),
                postings.where(in_shard).toArrow(),
                thresholds,
            )


def _build_index_entries(items: DataFrame, thresholds: LeakThresholds) -> DataFrame:
    """Build an index entry for each item, and for each question or answer long enough to be a leak on its own."""
    question_and_answer = "array(slice(terms, 1, question_words), slice(terms, question_words + 1, size(terms)))"
    is_standalone = f"size(part) >= {max(thresholds.evidence_words, 1)} AND size(part) < size(terms)"
    parts = (
        f"concat(array(terms), filter({question_and_answer}, part -> {is_standalone}))"
    )
    exploded = items.selectExpr("item", f"posexplode({parts}) AS (part, terms)")
    return exploded.selectExpr("item", "xxhash64(item, part) AS entry", "terms")


def _build_index_shard(
    items: pa.Table, entries: pa.Table, postings: pa.Table, thresholds: LeakThresholds
) -> _IndexShard:
    items = items.sort_by("item")
    entries = entries.sort_by([("item", "ascending"), ("entry", "ascending")])
    terms = postings["term"].combine_chunks().dictionary_encode()
    term_ids = factorize(terms)
    n_terms = len(terms.dictionary)
    entry_idx = (
        pc.index_in(postings["entry"], entries["entry"]).to_numpy().astype(np.int64)
    )
    weights = postings["weight"].to_numpy()
    normalized_weights = weights / np.bincount(entry_idx, weights)[entry_idx]

    entry_tokens = Pieces.of(entries["terms"].combine_chunks())
    entry_term_ids = pc.index_in(entry_tokens.values, terms.dictionary).to_numpy()
    posting_idx = pc.index_in(
        entry_tokens.owner * n_terms + entry_term_ids,
        pa.array(entry_idx * n_terms + term_ids),
    ).to_numpy()
    # Split each term's weight across its occurrences, since it scores once however many of them a match covers.
    token_weights = np.split(
        (normalized_weights / np.bincount(posting_idx))[posting_idx],
        offsets(np.bincount(entry_tokens.owner))[1:-1],
    )
    min_scores = np.array(
        [
            max(_min_leak_score(entry_weights, thresholds), thresholds.bm25_share)
            for entry_weights in token_weights
        ]
    )

    item_terms = items["terms"].combine_chunks()
    lengths = item_terms.value_lengths().to_numpy()
    item_tokens = Pieces.of(item_terms)
    item_term_ids = pc.index_in(item_tokens.values, terms.dictionary).to_numpy()
    ngram_sizes = np.minimum(lengths, thresholds.run_words)[item_tokens.owner]
    return _IndexShard(
        vocabulary=terms.dictionary,
        run_hashes={
            size: np.unique(
                _hash_ngrams(
                    np.where(ngram_sizes == size, item_term_ids, -1),
                    item_tokens.owner,
                    size,
                )[1]
            )
            for size in np.unique(ngram_sizes).tolist()
        },
        postings=PostingLists.build(
            term_ids, entry_idx, normalized_weights / min_scores[entry_idx]
        ),
        least_share=min_scores,
        item_of_entry=pc.index_in(entries["item"], items["item"])
        .to_numpy()
        .astype(np.int64),
        item_ids=items["item_id"].to_pylist(),
        question_words=items["question_words"].to_numpy(),
        item_terms=list_array(pa.array(item_term_ids), lengths),
    )


def _min_leak_score(weights: np.ndarray, thresholds: LeakThresholds) -> float:
    """Return the minimum total weight of a leak. Spans may be shorter than `run_words` only at the entry boundaries."""
    min_tokens = min(
        len(weights),
        max(thresholds.evidence_words, math.ceil(thresholds.overlap * len(weights)), 1),
    )
    # Dynamic programming table indexed by [current span length, matched token count]. Both indices are capped.
    min_scores = np.full((thresholds.run_words + 1, min_tokens + 1), np.inf)
    min_scores[-1, 0] = 0
    for weight in weights:
        with_token = min_scores + weight
        with_token[-2] = np.minimum(with_token[-2], with_token[-1])
        with_token[:, -2] = np.minimum(with_token[:, -2], with_token[:, -1])
        min_scores[0] = np.minimum(min_scores[0], min_scores[-1])
        min_scores[1:, 0], min_scores[1:, 1:] = np.inf, with_token[:-1, :-1]
    return min_scores[:, -1].min()


def _hash_ngrams(
    term_ids: np.ndarray, text_idx: np.ndarray, ngram_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start position and hash of each n-gram of in-vocabulary terms that lies within a single text."""
    known_positions = np.flatnonzero(term_ids >= 0)
    ends = known_positions[ngram_size - 1 :]
    starts = known_positions[: len(ends)]
    starts = starts[(ends - starts < ngram_size) & (text_idx[starts] == text_idx[ends])]
    hashes = np.zeros(len(starts), np.uint64)
    for offset in range(ngram_size):
        hashes = hashes * np.uint64(0x9E3779B97F4A7C15) + term_ids[
            starts + offset
        ].astype(np.uint64)
    return starts, hashes


def _tokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Tokenize texts, returning the term strings and, for each token in order, its term index and text index.

    Terms are lowercase alphanumeric sequences, or single characters in scripts written without spaces. The
    regexes are applied only to distinct words.
    """
    raw_words = words(texts)
    encoded_words = raw_words.values.dictionary_encode()
    spaced_words = pc.replace_substring_regex(
        encoded_words.dictionary, r"[\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}]", r" \0 "
    )
    terms = Pieces.of(
        pc.split_pattern_regex(pc.utf8_lower(spaced_words), r"[^\pL\pM\pN]+")
    )
    terms = terms.where(pc.not_equal(terms.values, ""))
    word_ids = factorize(encoded_words)
    n_terms = np.bincount(terms.owner, minlength=len(spaced_words))
    return (
        terms.values,
        concat_ranges(offsets(n_terms)[word_ids], n_terms[word_ids]),
        np.repeat(raw_words.owner, n_terms[word_ids]),
    )


def _tokenize_to_lists(texts: pa.Array) -> pa.Array:
    terms, term_idx, text_idx = _tokenize(texts)
    return list_array(terms.take(term_idx), np.bincount(text_idx, minlength=len(texts)))


class _ShardSearcher:
    """Retrieves and verifies candidate items from one index shard for each batch of texts."""

    def __init__(self, shard: _IndexShard, thresholds: LeakThresholds):
        self.shard, self.thresholds = shard, thresholds
        self.item_terms = lru_cache(4096)(
            lambda item_idx: tuple(shard.item_terms[item_idx].as_py())
        )

    def __call__(self, texts: pa.Array) -> pa.Array:
        terms, term_idx, text_idx = _tokenize(texts)
        term_ids = (
            pc.index_in(terms, self.shard.vocabulary)
            .fill_null(-1)
            .to_numpy()
            .astype(np.int64)[term_idx]
        )
        lengths = np.bincount(text_idx, minlength=len(texts))
        candidates = self._retrieve(term_ids, lengths)
        matched_ngrams = self._quoted_runs(
            np.where(np.isin(text_idx, list(candidates)), term_ids, -1), text_idx
        )
        leaks = [[] for _ in range(len(texts))]
        for row_idx, ngrams in matched_ngrams.items():
            for item_idx, (_, bm25_share) in candidates[row_idx].items():
                if overlaps := self._verify(item_idx, ngrams, lengths[row_idx]):
                    leaks[row_idx].append(
                        (self.shard.item_ids[item_idx], round(bm25_share, 5), *overlaps)
                    )
        return pa.array(leaks, pa.list_(_LEAK_ARROW_TYPE))

    def _passages(
        self, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the text index, start offset within that text and token count of each query."""
        passage_size = self.thresholds.passage_words
        stride = passage_size - passage_size // 8
        counts = 1 + -(-np.maximum(lengths - passage_size, 0) // stride)
        text_idx = np.repeat(np.arange(len(lengths)), counts)
        starts = concat_ranges(np.zeros_like(counts), counts) * stride
        full_text_idx = np.flatnonzero((counts > 1) & self.thresholds.scattered)
        sizes = np.minimum(lengths[text_idx] - starts, passage_size)
        return (
            np.append(text_idx, full_text_idx),
            np.append(starts, np.zeros_like(full_text_idx)),
            np.append(sizes, lengths[full_text_idx]),
        )

    def _retrieve(
        self, term_ids: np.ndarray, lengths: np.ndarray
    ) -> dict[int, dict[int, tuple[bool, float]]]:
        """Return the best `(is_passage, bm25_share)` per text and candidate item, preferring single-passage hits."""
        shard = self.shard
        n_terms = len(self.shard.vocabulary)
        text_idx, starts, sizes = self._passages(lengths)
        known_positions = np.flatnonzero(term_ids >= 0)
        lo, hi = np.searchsorted(
            known_positions, offsets(lengths)[text_idx] + [starts, starts + sizes]
        )
        query_term_keys = (
            np.repeat(np.arange(len(text_idx)) * n_terms, hi - lo)
            + term_ids[known_positions][concat_ranges(lo, hi - lo)]
        )
        query_term_keys.sort()
        candidates = defaultdict(dict)
        for query_idx, entry_idx, scores in shard.postings.search(
            *np.divmod(query_term_keys[run_starts(query_term_keys)], n_terms),
            1 - _ROUNDING_TOLERANCE,
        ):
            is_passage, bm25_share = (
                sizes[query_idx] <= self.thresholds.passage_words,
                scores * shard.least_share[entry_idx],
            )
            hits = zip(
                *(
                    column.tolist()
                    for column in (
                        text_idx[query_idx],
                        shard.item_of_entry[entry_idx],
                        is_passage,
                        bm25_share,
                    )
                )
            )
            for row_idx, item_idx, *rank_key in hits:
                candidates[row_idx][item_idx] = max(
                    tuple(rank_key), candidates[row_idx].get(item_idx, ())
                )
        return candidates

    def _quoted_runs(
        self, term_ids: np.ndarray, text_idx: np.ndarray
    ) -> dict[int, set[tuple]]:
        """Return the n-grams in each text whose hash matches an indexed item n-gram."""
        matched_ngrams = defaultdict(set)
        for ngram_size, item_hashes in self.shard.run_hashes.items():
            starts, hashes = _hash_ngrams(term_ids, text_idx, ngram_size)
            starts = starts[
                item_hashes.take(np.searchsorted(item_hashes, hashes), mode="clip")
                == hashes
            ]
            for row_idx, ngram in zip(
                text_idx[starts].tolist(),
                term_ids[starts[:, None] + np.arange(ngram_size)].tolist(),
                strict=True,
            ):
                matched_ngrams[row_idx].add(tuple(ngram))
        return matched_ngrams

    def _verify(
        self, item_idx: int, text_ngrams: Container[tuple], n_text_tokens: int
    ) -> list[float | None] | None:
        """Return the question and answer overlap ratios if the item meets the leak thresholds, otherwise None."""
        thresholds = self.thresholds
        terms = self.item_terms(item_idx)
        ngram_size = min(thresholds.run_words, len(terms))
        is_shared = [
            terms[start : start + ngram_size] in text_ngrams
            for start in range(len(terms) - ngram_size + 1)
        ]
        if not any(is_shared) or len(terms) < min(
            thresholds.phrase_words, n_text_tokens
        ):
            return None
        is_covered = np.convolve(is_shared, np.ones(ngram_size)) > 0
        parts = np.split(is_covered, [self.shard.question_words[item_idx]])
        min_tokens = min(thresholds.evidence_words, len(terms))
        if not any(
            part.sum() >= max(min_tokens, thresholds.overlap * len(part))
            for part in (is_covered, *parts)
        ):
            return None
        return [part.mean() if len(part) else None for part in parts]
