"""Span-level language identification for mixed-language text.

Each word's candidate languages are those that use its script. Character n-gram counts score the
word for each candidate, and the Viterbi algorithm finds the label sequence with the highest total
score, applying a penalty for every language switch.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from almoner.llm.columns import text_or_empty, with_struct_fields
from almoner.llm.letters import NUM_SCRIPTS, Vocabulary, Words, mix64, split_words
from almoner.llm.workers import (
    CHUNK_BYTES,
    make_batch_udf,
    lengths_to_offsets,
    chunk_texts,
    positions_within_runs,
    ship_library,
)

UNDETERMINED = "und"
MAX_NGRAM_LENGTH = 4
FEATURE_BITS = 17
# At this many languages, the broadcast model reaches 128 MB.
MAX_LANGUAGES = 256
# A language is a candidate for any script that makes up at least this fraction of its letters.
MIN_SCRIPT_SHARE = 0.02
# Weight for interpolating each language's n-gram probabilities with the all-language average.
SMOOTHING = 0.02
# Cap on the score gap from one word, in nats, so that a name or loanword can't force a switch.
MAX_WORD_EVIDENCE = 6.0
SWITCH_PENALTY = 9.0
SEGMENT_WORDS = 512

_NO_LABEL = -1
_RESULT_SCHEMA = "lang_pred string, score double, spans array<struct<start long, end long, lang string>>"


@dataclass(frozen=True)
class LanguageModel:
    """N-gram log probabilities and script usage for `languages`, ordered most frequent first."""

    languages: tuple[str, ...]
    log_chances: np.ndarray
    uses_script: np.ndarray

    @property
    def labels(self) -> tuple[str, ...]:
        """The languages, followed by a fallback label for scripts that none of them uses."""
        return (*self.languages, UNDETERMINED)

    @property
    def chunk_bytes(self) -> int:
        """Bytes of text to score per chunk, scaled so memory doesn't grow with language count."""
        return 8 * CHUNK_BYTES // max(len(self.labels), 8)

    def word_scores(self, vocabulary: Vocabulary) -> np.ndarray:
        """Score each word's labels relative to its best label. Non-candidates score -inf."""
        letter_scores = sum(
            self.log_chances.take(ngrams, axis=0) for ngrams in _hash_ngrams(vocabulary)
        )
        scores = (
            np.add.reduceat(
                letter_scores, lengths_to_offsets(vocabulary.lengths + 1)[:-1]
            )
            / MAX_NGRAM_LENGTH
        )
        candidates = self.uses_script[vocabulary.scripts]
        best = scores.max(axis=1, keepdims=True, where=candidates, initial=-np.inf)
        rel_scores = np.where(
            candidates, np.maximum(scores - best, -MAX_WORD_EVIDENCE), -np.inf
        )
        unknown_scores = np.where(candidates.any(axis=1), -np.inf, 0)
        return np.column_stack([rel_scores, unknown_scores]).astype(np.float32)

    def whole_text_labels(self, words: Words) -> np.ndarray:
        """Predict a single label per text, which is cheaper than computing spans."""
        scores = np.maximum(self.word_scores(words.vocabulary), -2 * MAX_WORD_EVIDENCE)
        best = _sum_by_text(scores.take(words.entries, axis=0), words.counts).argmax(
            axis=1
        )
        return np.where(words.counts > 0, best, len(self.languages))


def fit_language_model(
    docs: DataFrame, *, rows_per_language: int | None = 5000
) -> LanguageModel:
    """Fit a model on the ``text`` of rows with a non-null ``lang``.

    Languages with more than `rows_per_language` rows are downsampled to about that many using a
    hash of id and text; pass None to use all rows. Texts are not truncated. Languages whose texts
    contain no letters are skipped, and the model is empty if no rows are labelled. Raises
    `ValueError` if there are more than `MAX_LANGUAGES` languages.
    """
    labelled = docs.where(F.col("lang").isNotNull())
    ranked_languages = labelled.groupBy("lang").count().orderBy(F.desc("count"), "lang")
    row_counts = dict(ranked_languages.take(MAX_LANGUAGES + 1))
    if len(row_counts) > MAX_LANGUAGES:
        raise ValueError(f"lang has over {MAX_LANGUAGES} different values")
    counts = np.zeros((2**FEATURE_BITS + NUM_SCRIPTS, len(row_counts)), np.float32)
    if row_counts:
        lang_id = (F.array_position(F.lit(list(row_counts)), F.col("lang")) - 1).cast(
            "int"
        )
        sample_key = F.pmod(
            F.xxhash64("doc_id", "text"), F.lit(list(row_counts.values()))[lang_id]
        )
        if rows_per_language is not None:
            labelled = labelled.where(sample_key < rows_per_language)
        ship_library(docs.sparkSession)
        totals = (
            labelled.select(lang_id.alias("language"), text_or_empty().alias("text"))
            .mapInArrow(_count_features, "feature long, language int, count double")
            .groupBy("feature", "language")
            .agg(F.sum("count").alias("count"))
            .toArrow()
        )
        counts[totals["feature"].to_numpy(), totals["language"].to_numpy()] = totals[
            "count"
        ]
    has_letters = counts.any(axis=0)
    ngram_counts, script_counts = np.split(counts[:, has_letters], [2**FEATURE_BITS])
    probs = ngram_counts / ngram_counts.sum(axis=0)
    smoothing_term = (
        SMOOTHING * probs.sum(axis=1, keepdims=True) / max(len(row_counts), 1)
    )
    return LanguageModel(
        tuple(name for name, has_data in zip(row_counts, has_letters) if has_data),
        np.ascontiguousarray(np.log((1 - SMOOTHING) * probs + smoothing_term + 1e-12)),
        script_counts >= MIN_SCRIPT_SHARE * script_counts.sum(axis=0),
    )


def identify_languages(
    docs: DataFrame, model: LanguageModel, *, switch_penalty: float = SWITCH_PENALTY
) -> DataFrame:
    """Add ``spans`` (start, end and lang, in zero-based code points), ``lang_pred`` and ``score``.

    ``lang_pred`` is the trained language whose spans contain the most letters, with ties going to
    the more frequent language. ``score`` is its fraction of all letters times the model's
    confidence on those words. Each row is scored independently, using only its own text.

    Texts that are null or have no letters get ``und``, score 0 and no spans. With an empty model,
    all other texts also get ``und`` and score 0, but still have spans. Words in a script that no
    language uses form ``und`` spans, and a text with only such words gets the most frequent
    language with score 0.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def predict_batch(texts: pa.Array) -> Iterator[pa.Array]:
        # Texts in a chunk are decoded in lockstep, so group texts of similar length.
        order = pc.sort_indices(pc.binary_length(texts))
        predictions = [
            _label_texts(broadcast_model.value, split_words(chunk), switch_penalty)
            for chunk in chunk_texts(
                texts.take(order), broadcast_model.value.chunk_bytes
            )
        ]
        yield pa.concat_arrays(predictions).take(pc.sort_indices(order))

    return with_struct_fields(
        docs,
        make_batch_udf(docs.sparkSession, predict_batch, _RESULT_SCHEMA)(
            text_or_empty()
        ),
    )


def filter_by_language_score(
    docs: DataFrame, model: LanguageModel, *, min_score: float = 0.5
) -> DataFrame:
    """Return the rows whose `identify_languages` score is at least `min_score`, unchanged.

    Mixed-language text passes if one language makes up that fraction of it. An empty model cannot
    score texts, so it rejects only those with no letters.
    """
    packed = docs.select("text", F.struct("*").alias("row"))
    meets_threshold = F.col("score") >= (min_score if model.languages else 0)
    return (
        identify_languages(packed, model)
        .where(meets_threshold & (F.size("spans") > 0))
        .select("row.*")
    )


def viterbi(scores: np.ndarray, word_counts: np.ndarray, penalty: float) -> np.ndarray:
    """Return each word's label on its text's best path. `word_counts` gives the text lengths."""

    def forward_step(path_scores: np.ndarray, positions: np.ndarray) -> np.ndarray:
        path_scores = np.maximum(path_scores, -penalty) + scores[positions]
        return path_scores - path_scores.max(axis=1, keepdims=True)

    # For each word, the score of the best path ending in each label, relative to the overall best.
    rel_scores = _scan(
        forward_step, np.zeros(scores.shape[1], scores.dtype), word_counts
    )
    best_labels = rel_scores.argmax(axis=1)[::-1]
    can_keep_label = (rel_scores >= -penalty)[::-1]

    def backtrack_step(next_labels: np.ndarray, positions: np.ndarray) -> np.ndarray:
        keep_label = (next_labels != _NO_LABEL) & can_keep_label[
            positions[:, None], next_labels
        ]
        return np.where(keep_label, next_labels, best_labels[positions, None])

    return _scan(backtrack_step, np.array([_NO_LABEL]), word_counts[::-1])[::-1, 0]


def _scan(
    step: Callable[[np.ndarray, np.ndarray], np.ndarray],
    initial: np.ndarray,
    word_counts: np.ndarray,
) -> np.ndarray:
    """Return the state after each word, applying ``step(states, positions)`` along each text.

    Long texts are split into segments that are processed in lockstep, each starting from `initial`.
    A segment is recomputed until its start state matches the previous segment's end state, so the
    result is exact. The effect of the start state decays quickly, so two passes usually suffice.
    """
    segment_counts = -(-word_counts // SEGMENT_WORDS)
    offsets = positions_within_runs(segment_counts) * SEGMENT_WORDS
    starts = np.repeat(lengths_to_offsets(word_counts)[:-1], segment_counts) + offsets
    lengths = np.minimum(
        np.repeat(word_counts, segment_counts) - offsets, SEGMENT_WORDS
    )
    states = np.empty((word_counts.sum(), len(initial)), initial.dtype)
    start_states = np.tile(initial, (len(starts), 1))
    pending = np.arange(len(starts))
    non_first = np.flatnonzero(offsets)
    while len(pending):
        pending = pending[np.argsort(-lengths[pending], kind="stable")]
        state = start_states[pending]
        positions = starts[pending] - 1
        for num_active in np.searchsorted(
            -lengths[pending], -np.arange(lengths[pending[0]])
        ):
            positions = positions[:num_active] + 1
            states[positions] = state = step(state[:num_active], positions)
        mismatch = states[starts[non_first] - 1].view(np.uint8) != start_states[
            non_first
        ].view(np.uint8)
        pending = non_first[mismatch.any(axis=1)]
        start_states[pending] = states[starts[pending] - 1]
    return states


def _label_texts(model: LanguageModel, words: Words, penalty: float) -> pa.StructArray:
    scores = model.word_scores(words.vocabulary)[words.entries]
    labels = viterbi(scores, words.counts, penalty)
    names = pa.array(model.labels)
    text_ids = np.arange(len(words.counts))
    word_text_ids = words.owners
    lengths = words.vocabulary.lengths[words.entries]

    letter_counts = np.bincount(
        word_text_ids * len(names) + labels, lengths, len(text_ids) * len(names)
    )
    letter_counts = letter_counts.reshape(len(text_ids), len(names))
    total_letters = letter_counts.sum(axis=1)
    letter_counts[:, -1] = 0
    preds = np.where(
        words.counts > 0, letter_counts.argmax(axis=1), len(model.languages)
    )
    logits = _sum_by_text(
        np.where((labels == preds[word_text_ids])[:, None], scores, 0), words.counts
    )
    odds = np.exp(logits - logits.max(axis=1, keepdims=True))
    score = (
        letter_counts[text_ids, preds]
        / np.maximum(total_letters, 1)
        * odds[text_ids, preds]
        / odds.sum(axis=1)
    )

    span_keys = word_text_ids * len(names) + labels
    first_idx = np.flatnonzero(np.diff(span_keys, prepend=-1))
    last_idx = np.flatnonzero(np.diff(span_keys, append=-1))
    spans = pa.StructArray.from_arrays(
        [
            words.starts[first_idx],
            words.starts[last_idx] + lengths[last_idx],
            names.take(labels[first_idx]),
        ],
        ["start", "end", "lang"],
    )
    span_offsets = lengths_to_offsets(
        np.bincount(word_text_ids[first_idx], minlength=len(text_ids))
    )
    return pa.StructArray.from_arrays(
        [names.take(preds), score, pa.ListArray.from_arrays(span_offsets, spans)],
        ["lang_pred", "score", "spans"],
    )


def _sum_by_text(values: np.ndarray, counts: np.ndarray) -> np.ndarray:
    sums = np.zeros((len(counts), values.shape[1]))
    sums[counts > 0] = np.add.reduceat(
        values, lengths_to_offsets(counts)[:-1][counts > 0]
    )
    return sums


def _hash_ngrams(vocabulary: Vocabulary) -> Iterator[np.ndarray]:
    """For each n, yield the hashes of the n-grams ending at each letter and end-of-word marker."""
    letters = np.insert(vocabulary.letters, np.cumsum(vocabulary.lengths), 0)
    in_word, hashes = letters[:-1] != 0, np.uint64(0)
    for _ in range(MAX_NGRAM_LENGTH):
        hashes = mix64(hashes ^ letters)
        # Shift letters right by one position, without going past the end-of-word marker.
        letters[1:] = letters[:-1] * in_word
        letters[:1] = 0
        yield (hashes >> (64 - FEATURE_BITS)).view(np.int64)


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count n-grams and scripts per batch and language. Script feature ids follow n-gram ids."""
    for batch in batches:
        for language in batch["language"].unique():
            counts = np.zeros(2**FEATURE_BITS + NUM_SCRIPTS)
            for chunk in chunk_texts(
                batch["text"].filter(pc.equal(batch["language"], language))
            ):
                words = split_words(chunk)
                lengths = words.vocabulary.lengths
                word_freqs = np.bincount(words.entries, minlength=len(lengths))
                for ngrams in _hash_ngrams(words.vocabulary):
                    counts += np.bincount(
                        ngrams, np.repeat(word_freqs, lengths + 1), len(counts)
                    )
                counts[-NUM_SCRIPTS:] += np.bincount(
                    words.vocabulary.scripts, word_freqs * lengths, NUM_SCRIPTS
                )
            feature_ids = np.flatnonzero(counts)
            columns = [
                feature_ids,
                pa.repeat(language, len(feature_ids)),
                counts[feature_ids],
            ]
            yield pa.record_batch(columns, ["feature", "language", "count"])
