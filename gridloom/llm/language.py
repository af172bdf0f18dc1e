"""Language identification with support for mixed-language (code-switched) text.

A word's script restricts its candidate languages, which are then scored using character n-grams. Viterbi decoding
finds the best label sequence over all words, with a penalty for each language switch.
"""

from collections import defaultdict
from collections.abc import Iterator
from functools import cache, partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridloom.functions.columns import named
from gridloom.llm.texts import (
    iter_text_chunks,
    list_array,
    map_texts,
    offsets,
    sanitize_text,
    run_starts,
    struct_array,
)
from gridloom.tasks import register_pickle_by_value
from gridloom.workspace import materialize

register_pickle_by_value(__name__)

UNDETERMINED = "und"
SWITCH_PENALTY = 12.0

# Inclusive code point ranges of the major Unicode scripts. All other letters share one fallback script.
SCRIPTS = {
    "Latin": (
        (0x0041, 0x02FF),
        (0x1E00, 0x1EFF),
        (0xA720, 0xA7FF),
        (0xFB00, 0xFB06),
        (0xFF21, 0xFF5A),
    ),
    "Greek": ((0x0370, 0x03FF), (0x1F00, 0x1FFF)),
    "Cyrillic": ((0x0400, 0x052F),),
    "Armenian": ((0x0530, 0x058F),),
    "Hebrew": ((0x0590, 0x05FF),),
    "Arabic": ((0x0600, 0x06FF), (0x0750, 0x077F), (0xFB50, 0xFDFF), (0xFE70, 0xFEFF)),
    "Devanagari": ((0x0900, 0x097F),),
    "Bengali": ((0x0980, 0x09FF),),
    "Gurmukhi": ((0x0A00, 0x0A7F),),
    "Gujarati": ((0x0A80, 0x0AFF),),
    "Tamil": ((0x0B80, 0x0BFF),),
    "Telugu": ((0x0C00, 0x0C7F),),
    "Kannada": ((0x0C80, 0x0CFF),),
    "Malayalam": ((0x0D00, 0x0D7F),),
    "Sinhala": ((0x0D80, 0x0DFF),),
    "Thai": ((0x0E00, 0x0E7F),),
    "Myanmar": ((0x1000, 0x109F),),
    "Georgian": ((0x10A0, 0x10FF),),
    "Hangul": ((0x1100, 0x11FF), (0x3130, 0x318F), (0xAC00, 0xD7AF)),
    "Ethiopic": ((0x1200, 0x139F),),
    "Khmer": ((0x1780, 0x17FF),),
    "Kana": ((0x3040, 0x30FF), (0xFF66, 0xFF9F)),
    "Han": ((0x3005, 0x3007), (0x3400, 0x9FFF), (0xF900, 0xFAFF), (0x20000, 0x323AF)),
}
# Reserved codes for characters outside the listed scripts. The codes for `SCRIPTS` start after these.
_SEPARATOR, _MARK, _OTHER_SCRIPT = range(3)
_NUM_SCRIPT_CODES = _OTHER_SCRIPT + 1 + len(SCRIPTS)

_BUCKET_BITS = 18
_NUM_BUCKETS = 1 << _BUCKET_BITS
_MAX_NGRAM_LENGTH = 4
_LANGUAGES_PER_FETCH = 8
# Minimum fraction of a language's words that must use a script for it to count as one of that language's scripts.
_MIN_SCRIPT_SHARE = 0.02
_SMOOTHING = 0.01
# Cap each word's evidence against a language, so a single name or loanword does not start a new span.
_MAX_WORD_EVIDENCE = 6.0
_EXCLUDED_SCORE = -1e4
_CHUNK_BYTES = 4 << 20
_PREDICTION_SCHEMA = "lang string, score double, spans array<struct<start: long, end: long, lang: string>>"


class LanguageModel(NamedTuple):
    """Per-language names, log priors, n-gram log probabilities and allowed scripts, most frequent language first."""

    languages: list[str]
    log_prior: np.ndarray
    weights: np.ndarray
    written_in: np.ndarray


class _TokenizedWords(NamedTuple):
    letters: np.ndarray
    start: np.ndarray
    end: np.ndarray
    script: np.ndarray


def fit(docs: DataFrame) -> LanguageModel:
    """Train a model by counting hashed n-grams and scripts in every `text` with a non-null `lang`.

    The model uses half a megabyte per language, regardless of corpus size. Languages whose texts contain no letters
    are skipped, and empty input produces a model with no languages. Rows are not deduplicated.
    """
    examples = docs.where("lang IS NOT NULL").select(
        *named(lang="string(lang)", text=sanitize_text(F.col("text")))
    )
    feature_counts = examples.mapInArrow(
        partial(_count_features, _build_script_table()),
        "lang string, feature int, count long",
    )
    feature_counts = materialize(
        feature_counts.groupBy("lang", "feature").agg(F.sum("count").alias("count"))
    )
    lang_totals = (
        feature_counts.groupBy("lang")
        .agg(F.sum("count").alias("size"))
        .orderBy(F.desc("size"), "lang")
    )
    languages = [row.lang for row in lang_totals.collect()]

    counts = np.zeros((len(languages), _NUM_BUCKETS + _NUM_SCRIPT_CODES), np.float32)
    for start in range(0, len(languages), _LANGUAGES_PER_FETCH):
        lang_position = F.array_position(
            F.lit(languages[start : start + _LANGUAGES_PER_FETCH]), F.col("lang")
        )
        rows = (
            feature_counts.select(lang_position.alias("place"), "feature", "count")
            .where("place > 0")
            .toArrow()
        )
        counts[start + rows["place"].to_numpy() - 1, rows["feature"].to_numpy()] = rows[
            "count"
        ].to_numpy()
    ngram_counts = counts[:, :_NUM_BUCKETS]
    script_counts = counts[:, _NUM_BUCKETS:]

    ngram_probs = ngram_counts / ngram_counts.sum(axis=1, keepdims=True)
    background_probs = ngram_probs.sum(axis=0) / max(len(languages), 1) + 1e-12
    weights = (
        np.log((1 - _SMOOTHING) * ngram_probs / background_probs + _SMOOTHING)
        * ngram_counts.any(axis=0)
        / _MAX_NGRAM_LENGTH
    )
    n_words = script_counts.sum(axis=1)
    allowed_scripts = script_counts >= _MIN_SCRIPT_SHARE * n_words[:, None]
    allowed_scripts |= ~allowed_scripts.any(axis=0)
    return LanguageModel(
        languages,
        np.log(n_words / n_words.sum()),
        weights.astype(np.float16),
        allowed_scripts,
    )


def identify_language(
    text: Column, model: LanguageModel, switch_penalty: float = SWITCH_PENALTY
) -> Column:
    """Predict the language of the full text, returning a struct of `lang`, `score` and `spans`.

    Span offsets are in code points, with an exclusive end. `lang` is the language whose spans contain the most
    letters, with ties broken by training frequency. `score` is its fraction of the letters multiplied by its
    posterior probability given the words assigned to it.

    A script not seen in training allows every language. Null text, text with no letters, or a model with no languages
    yields `und`, a score of 0 and no spans. Rows are scored independently, so duplicates get the same prediction, and
    no other column is read or modified.
    """
    kernel = partial(_identify_batch, _build_script_table(), model, switch_penalty)
    return map_texts(
        text,
        _PREDICTION_SCHEMA,
        lambda: kernel,
        _CHUNK_BYTES // max(1, len(model.languages) // 4),
    )


def viterbi_decode(
    scores: np.ndarray, lengths: np.ndarray, log_prior: np.ndarray, penalty: float
) -> np.ndarray:
    """Run batched Viterbi decoding. `scores` has shape (words, languages), with the texts concatenated in order."""
    text_idx = np.repeat(np.arange(len(lengths)), lengths)
    position = np.arange(len(text_idx)) - offsets(lengths)[text_idx]
    # Sort texts by descending length, so those active at each step are a prefix of those at the previous step.
    rank = np.argsort(np.argsort(-lengths))
    bounds = offsets(np.bincount(position, minlength=1))
    packed_idx = bounds[position] + rank[text_idx]
    steps = [
        (slice(prev_start, prev_start + stop - start), slice(start, stop))
        for prev_start, start, stop in zip(
            bounds.tolist(), bounds[1:].tolist(), bounds[2:].tolist(), strict=False
        )
    ]

    path_scores = np.empty_like(scores)
    path_scores[packed_idx] = scores
    path_scores[: bounds[1]] += log_prior
    for prev, curr in steps:
        path_scores[curr] += np.maximum(
            path_scores[prev] - path_scores[prev].max(axis=1, keepdims=True), -penalty
        )

    labels = path_scores.argmax(axis=1)
    row_idx = np.arange(len(path_scores))
    keep_label = path_scores - path_scores[row_idx, labels][:, None] >= -penalty
    for prev, curr in reversed(steps):
        np.copyto(
            labels[prev], labels[curr], where=keep_label[row_idx[prev], labels[curr]]
        )
    return labels[packed_idx]


@cache
def _build_script_table() -> np.ndarray:
    """Build a lookup table from code point to script code."""
    by_block = np.full(0x110000, _OTHER_SCRIPT, np.uint8)
    for code, blocks in enumerate(SCRIPTS.values(), _OTHER_SCRIPT + 1):
        for first, last in blocks:
            by_block[first : last + 1] = code
    table = np.full_like(by_block, _SEPARATOR)
    for run in regex.finditer(r"(\p{L}+)|\p{M}+", "".join(map(chr, range(len(table))))):
        table[run.start() : run.end()] = (
            by_block[run.start() : run.end()] if run[1] else _MARK
        )
    return table


def _split_words(texts: pa.Array, script_table: np.ndarray) -> _TokenizedWords:
    """Split texts into runs of same-script letters. Offsets index the concatenated texts, with a space around each."""
    joined = " ".join(["", *pc.utf8_lower(texts).to_pylist(), ""])
    code_points = np.frombuffer(joined.encode("utf-32-le"), "<u4")
    script = script_table[code_points]
    mark_idx = np.flatnonzero(script == _MARK)
    first_mark_idx = np.maximum.accumulate(
        np.where(script[mark_idx - 1] == _MARK, 0, mark_idx)
    )
    script[mark_idx] = script[first_mark_idx - 1]
    runs = run_starts(script)
    word_idx = np.flatnonzero(script[runs] != _SEPARATOR)
    return _TokenizedWords(
        code_points * (script != _SEPARATOR),
        runs[word_idx],
        runs[word_idx + 1],
        script[runs[word_idx]],
    )


def _hash_ngrams(letters: np.ndarray) -> Iterator[np.ndarray]:
    """For each n-gram length, yield the hash bucket of the n-gram ending at each character, or 0 between words.

    N-grams include a word's leading and trailing space, but never extend past them.
    """
    is_letter = letters != 0
    in_word = is_letter | np.roll(is_letter, 1)
    hashes = np.zeros_like(letters)
    for length in range(1, _MAX_NGRAM_LENGTH + 1):
        hashes = (
            np.roll(hashes * is_letter, 1) + letters + (length << 24)
        ) * np.uint32(0x9E3779B1)
        yield ((hashes >> (32 - _BUCKET_BITS)) * in_word).astype(np.intp)


def _count_features(
    script_table: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    counts = defaultdict(lambda: np.zeros(_NUM_BUCKETS + _NUM_SCRIPT_CODES, np.int64))

    def flush_counts(lang: str) -> pa.RecordBatch:
        lang_counts = counts.pop(lang)
        feature_ids = np.flatnonzero(lang_counts[1:]).astype(np.int32) + 1
        return pa.record_batch(
            [pa.repeat(lang, len(feature_ids)), feature_ids, lang_counts[feature_ids]],
            ["lang", "feature", "count"],
        )

    for batch in batches:
        for lang in batch["lang"].unique().to_pylist():
            for texts in iter_text_chunks(
                batch["text"].filter(pc.equal(batch["lang"], lang))
            ):
                words = _split_words(texts, script_table)
                counts[lang][_NUM_BUCKETS:] += np.bincount(
                    words.script, minlength=_NUM_SCRIPT_CODES
                )
                for buckets in _hash_ngrams(words.letters):
                    counts[lang][:_NUM_BUCKETS] += np.bincount(
                        buckets, minlength=_NUM_BUCKETS
                    )
            if len(counts) > 32:
                yield flush_counts(lang)
    yield from map(flush_counts, list(counts))


def _score_words(words: _TokenizedWords, model: LanguageModel) -> np.ndarray:
    """Return a (words, languages) score matrix, shifted so each word's best score is 0.

    Languages whose scripts do not occur in the batch are not scored.
    """
    allowed = model.written_in[:, words.script]
    scores = np.zeros(allowed.shape, np.float32)
    for buckets in _hash_ngrams(words.letters):
        for lang_idx in np.flatnonzero(allowed.any(axis=1)):
            scores[lang_idx] += np.add.reduceat(
                model.weights[lang_idx].astype(np.float32)[buckets], words.start
            )
    scores -= scores.max(axis=0, where=allowed, initial=-np.inf)
    return np.ascontiguousarray(
        np.where(allowed, np.maximum(scores, -_MAX_WORD_EVIDENCE), _EXCLUDED_SCORE).T
    )


def _identify_batch(
    script_table: np.ndarray, model: LanguageModel, penalty: float, texts: pa.Array
) -> pa.Array:
    if not model.languages:
        return pa.array(
            [{"lang": UNDETERMINED, "score": 0.0, "spans": []}] * len(texts)
        )
    n_texts = len(texts)
    n_languages = len(model.languages)
    words = _split_words(texts, script_table)
    text_starts = offsets(pc.utf8_length(texts).to_numpy() + 1) + 1
    n_words = np.diff(np.searchsorted(words.start, text_starts))
    text_idx = np.repeat(np.arange(n_texts), n_words)
    scores = _score_words(words, model)
    labels = viterbi_decode(scores, n_words, model.log_prior, penalty)

    text_lang_keys = text_idx * n_languages + labels
    letter_counts = np.bincount(
        text_lang_keys, words.end - words.start, n_texts * n_languages
    ).reshape(n_texts, -1)
    primary_lang = letter_counts.argmax(axis=1)
    is_primary = labels == primary_lang[text_idx]
    logits = np.column_stack(
        [
            np.bincount(text_idx, lang_scores * is_primary, n_texts)
            for lang_scores in scores.T
        ]
    )
    logits = logits + model.log_prior
    posterior = np.exp(
        logits[np.arange(n_texts), primary_lang] - np.logaddexp.reduce(logits, axis=1)
    )

    lang_names = pa.array([*model.languages, UNDETERMINED])
    first_word = run_starts(text_lang_keys)
    last_word = np.append(first_word, len(labels))[1:] - 1
    text_offset = text_starts[text_idx[first_word]]
    spans = struct_array(
        start=words.start[first_word] - text_offset,
        end=words.end[last_word] - text_offset,
        lang=lang_names.take(labels[first_word]),
    )
    return struct_array(
        lang=lang_names.take(np.where(n_words > 0, primary_lang, n_languages)),
        score=posterior
        * letter_counts.max(axis=1)
        / np.maximum(letter_counts.sum(axis=1), 1),
        spans=list_array(spans, np.bincount(text_idx[first_word], minlength=n_texts)),
    )
