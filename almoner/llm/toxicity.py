"""Toxicity scoring with a convolutional network and per-language thresholds.

The network is trained on Spark by parameter averaging (McDonald, Hall and Mann, 2010): each epoch
trains one replica per shard of the examples, and their average initializes the next epoch.

Logits are distributed differently in languages with few examples, so a threshold is calibrated for
each language from out-of-fold predictions, and scores are shifted to put that threshold at 0.5.
The language is always detected from the text, never read from a column.
"""

import pickle
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame

from almoner.llm.columns import text_or_empty, with_struct_fields
from almoner.llm.convnet import (
    PADDING,
    ConvNet,
    ConvNetConfig,
    count_document_frequencies,
    sigmoid,
    to_embedding_indices,
)
from almoner.llm.examples import Shard, store_examples, sum_over_shards
from almoner.llm.language import LanguageModel
from almoner.llm.letters import split_words
from almoner.llm.workers import make_batch_udf, chunk_texts
from almoner.scratch import scratch_scope

CALIBRATION_FOLDS = 3
# L1 penalty: the reduction in errors needed to shift a language's threshold by one logit unit.
THRESHOLD_REGULARIZATION = 1.0

# Logit histogram bins, much finer and wider in range than the candidate thresholds.
_LOGIT_BINS = np.linspace(-32, 32, 2**14 + 1)
# Updates are summed in fixed point so that weights don't depend on task completion order.
_FIXED_POINT_UNIT = 2.0**-22
_RESULT_SCHEMA = "score double, predicted int, lang_pred string, logit double"


@dataclass(frozen=True)
class ToxicityModel:
    """A network, a language detector, and a logit threshold for each language."""

    net: ConvNet
    languages: LanguageModel
    thresholds: np.ndarray


def fit_toxicity_model(
    docs_df: DataFrame,
    labels_df: DataFrame,
    language_model: LanguageModel,
    *,
    shard_bytes: int = 16 << 20,
    settings: ConvNetConfig = ConvNetConfig(),
) -> ToxicityModel:
    """Train on all documents that have a ``toxic`` label of 0 or 1 in `labels_df`.

    Every such text is used in full for both training and calibration. A task trains on about
    `shard_bytes` of text at a time, and only model-sized aggregates reach the driver. Null labels
    and ids are ignored. An id or text labeled more than once is deduplicated, and is toxic if any
    of its labels is. With no toxic examples, the model never predicts toxic.
    """
    with scratch_scope(docs_df.sparkSession):
        examples_df = store_examples(
            docs_df, labels_df, language_model, settings.buckets, shard_bytes
        )
        nets, train_sizes = _init_networks(examples_df, settings)
        for epoch in range(settings.epochs):
            _train_epoch(examples_df, nets, train_sizes, epoch)
        thresholds = _calibrate_thresholds(
            examples_df, nets[:-1], len(language_model.labels)
        )
    return ToxicityModel(nets[-1], language_model, thresholds)


def score_toxicity(docs_df: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a ``score`` from 0 to 1, and ``predicted``, which is 1 if the score is at least 0.5.

    Also adds the detected ``lang_pred`` and the network's uncalibrated ``logit``. Texts are never
    truncated. A null or empty text is scored as a text with no words.
    The result depends only on the row's text, not on its id.
    """
    broadcast_model = docs_df.sparkSession.sparkContext.broadcast(model)

    def score_batch(texts: pa.Array) -> Iterator[pa.Array]:
        net = broadcast_model.value.net
        language_model = broadcast_model.value.languages
        for chunk in chunk_texts(texts, language_model.chunk_bytes):
            words = split_words(chunk)
            language_ids = language_model.whole_text_labels(words)
            logits = net.logits(to_embedding_indices(words, net.settings.buckets))
            scores = sigmoid(logits - broadcast_model.value.thresholds[language_ids])
            language_names = pa.array(language_model.labels).take(language_ids)
            yield pa.StructArray.from_arrays(
                [scores, (scores >= 0.5).astype(np.int32), language_names, logits],
                ["score", "predicted", "lang_pred", "logit"],
            )

    return with_struct_fields(
        docs_df,
        make_batch_udf(docs_df.sparkSession, score_batch, _RESULT_SCHEMA)(
            text_or_empty()
        ),
    )


def best_threshold(
    logits: np.ndarray,
    is_toxic: np.ndarray,
    default: float,
    counts: np.ndarray | int = 1,
) -> float:
    """Return the error-minimizing threshold, regularized toward `default` when data is sparse.

    Errors are smoothed by distance from the threshold, which centers it in a gap between classes.
    Each logit is weighted by its number of examples in `counts`.
    """
    if not is_toxic.any():
        return default
    shifts = np.linspace(-6, 6, 241)
    signed_errors = np.where(is_toxic, -1, 1) * (logits - default - shifts[:, None])
    costs = (counts * sigmoid(2 * signed_errors)).sum(
        axis=1
    ) + THRESHOLD_REGULARIZATION * np.abs(shifts)
    return float(default + shifts[costs.argmin()])


def _assign_folds(shard: Shard) -> np.ndarray:
    return np.arange(len(shard.texts)) % CALIBRATION_FOLDS


def _broadcast_networks(examples_df: DataFrame, nets: list[ConvNet]) -> Broadcast:
    """Broadcast the networks pickled separately, so a task deserializes only the one it needs."""
    return examples_df.sparkSession.sparkContext.broadcast(
        [pickle.dumps(net) for net in nets]
    )


def _init_networks(
    examples_df: DataFrame, settings: ConvNetConfig
) -> tuple[list[ConvNet], list[int]]:
    """Return a network per held-out fold, then one for all data, and their training set sizes."""

    def count_by_fold(shard: Shard) -> Iterator[tuple[list[int], np.ndarray]]:
        for fold in range(CALIBRATION_FOLDS):
            fold_data = shard.where(_assign_folds(shard) == fold)
            yield [fold], count_document_frequencies(
                fold_data.texts, fold_data.toxic, settings.buckets
            )

    held_out_freqs = np.zeros((CALIBRATION_FOLDS + 1, settings.buckets, 2), np.int64)
    for (fold,), rows, counts in sum_over_shards(examples_df, count_by_fold):
        held_out_freqs[fold, rows] = counts
    nets = [ConvNet(settings) for _ in held_out_freqs]
    total_freqs = held_out_freqs.sum(axis=0)
    for net, fold_freqs in zip(nets, held_out_freqs):
        net.start_from_evidence(total_freqs - fold_freqs)
    return (
        nets,
        (total_freqs[PADDING] - held_out_freqs[:, PADDING]).sum(axis=1).tolist(),
    )


def _train_epoch(
    examples_df: DataFrame, nets: list[ConvNet], train_sizes: list[int], epoch: int
) -> None:
    """Update each network with the mean of the per-shard deltas, weighted by example count."""
    broadcast_nets = _broadcast_networks(examples_df, nets)

    def compute_fold_deltas(
        train_data: Shard, fold: int
    ) -> Iterator[tuple[list[int], np.ndarray]]:
        net = pickle.loads(broadcast_nets.value[fold])
        net.train_epoch(train_data.texts, train_data.toxic, epoch)
        initial_net = pickle.loads(broadcast_nets.value[fold])
        for param_index, (delta, initial) in enumerate(
            zip(net.parameters, initial_net.parameters)
        ):
            delta -= initial
            delta *= (
                len(train_data.texts) / max(train_sizes[fold], 1) / _FIXED_POINT_UNIT
            )
            yield [fold, param_index], np.rint(delta, out=delta)

    def compute_deltas(shard: Shard) -> Iterator[tuple[list[int], np.ndarray]]:
        # One fold's networks are freed before the next fold's are deserialized.
        for fold in range(len(train_sizes)):
            yield from compute_fold_deltas(
                shard.where(_assign_folds(shard) != fold), fold
            )

    for (fold, param_index), rows, scaled_deltas in sum_over_shards(
        examples_df, compute_deltas
    ):
        weights = nets[fold].parameters[param_index]
        weights[rows] += (
            scaled_deltas.reshape(-1, *weights.shape[1:]) * _FIXED_POINT_UNIT
        )
    broadcast_nets.destroy()


def _calibrate_thresholds(
    examples_df: DataFrame, nets: list[ConvNet], num_languages: int
) -> np.ndarray:
    """Calibrate each language's threshold from the out-of-fold logits of all examples."""
    broadcast_nets = _broadcast_networks(examples_df, nets)

    def build_histograms(shard: Shard) -> Iterator[tuple[list[int], np.ndarray]]:
        held_out_logits = np.zeros(len(shard.texts))
        for fold, net in enumerate(map(pickle.loads, broadcast_nets.value)):
            indices, batch_size = (
                np.flatnonzero(_assign_folds(shard) == fold),
                net.settings.batch_texts,
            )
            for batch in (
                indices[start : start + batch_size]
                for start in range(0, len(indices), batch_size)
            ):
                held_out_logits[batch] = net.logits(shard.texts.take(batch))
        bins = np.searchsorted(
            (_LOGIT_BINS[:-1] + _LOGIT_BINS[1:]) / 2, held_out_logits
        )
        for language_id in np.unique(shard.spoken).tolist():
            flat_bins = (2 * bins + shard.toxic)[shard.spoken == language_id]
            yield [language_id], np.bincount(
                flat_bins, minlength=2 * len(_LOGIT_BINS)
            ).reshape(-1, 2)

    def fit_threshold(histogram: np.ndarray, default: float) -> float:
        bins, is_toxic = np.nonzero(histogram)
        return best_threshold(
            _LOGIT_BINS[bins], is_toxic, default, histogram[bins, is_toxic]
        )

    histograms = np.zeros((num_languages, len(_LOGIT_BINS), 2), np.int64)
    for (language_id,), bins, counts in sum_over_shards(examples_df, build_histograms):
        histograms[language_id, bins] = counts
    broadcast_nets.destroy()
    global_threshold = (
        fit_threshold(histograms.sum(axis=0), 0.0)
        if histograms[:, :, 1].any()
        else np.inf
    )
    return np.array(
        [fit_threshold(histogram, global_threshold) for histogram in histograms]
    )
