"""A convolutional network over hashed words with max pooling (Kim, 2014), in NumPy.

Each word vector concatenates several rows of one embedding table: one indexed by the hash of the
whole word, and the rest by hashes of its prefixes. Unseen inflections and compounds therefore get
vectors similar to those of related words, and a single hash collision has little effect.
"""

import sys
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise
from math import ceil

import numpy as np

from almoner.llm.letters import Words, mix64
from almoner.llm.workers import lengths_to_offsets

STEM_LENGTHS = (3, 4, 5, 6)
ROWS_PER_WORD = 1 + len(STEM_LENGTHS)
# Row 0 of the embedding table is always zero and pads both ends of every text.
PADDING = 0
_WORDS_PER_BATCH = 1024
# Windows per strip. Max pooling finds the best strip first, then the best window within it.
_STRIP_WINDOWS = 16


@dataclass(frozen=True)
class ConvNetConfig:
    buckets: int = 2**20
    dimensions: int = 6
    widths: tuple[int, ...] = (1, 2, 3)
    filters_per_width: int = 8
    batch_texts: int = 32
    # Training runs for this many epochs, with at least `min_steps` steps in total.
    epochs: int = 3
    min_steps: int = 300
    rate: float = 0.01
    embedding_rate: float = 0.01
    seed: int = 0


@dataclass(frozen=True)
class Texts(Sequence):
    """Texts stored as vocabulary ids and expanded to embedding indices on access."""

    rows: np.ndarray
    entries: list[np.ndarray]

    @classmethod
    def of(cls, texts: Sequence[np.ndarray]) -> "Texts":
        """Wrap arrays of embedding indices, assigning a vocabulary id to each word occurrence."""
        if isinstance(texts, cls):
            return texts
        offsets = lengths_to_offsets(np.array([len(text) for text in texts]))
        return cls(
            np.concatenate(texts), [np.arange(*bounds) for bounds in pairwise(offsets)]
        )

    def __len__(self) -> int:
        return len(self.entries)

    def __getitem__(self, number: int) -> np.ndarray:
        return self.rows.take(self.entries[number], axis=0)

    def take(self, indices: np.ndarray) -> "Texts":
        return Texts(self.rows, [self.entries[index] for index in indices.tolist()])

    def joined(self, pad_lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the vocabulary rows in use and the concatenated texts as indices into them.

        `pad_lengths` gives the number of padding tokens before each text and after the last one.
        """
        padding = np.full(pad_lengths.max(), len(self.rows))
        parts = zip(
            (padding[:size] for size in pad_lengths.tolist()),
            [*self.entries, padding[:0]],
        )
        word_ids = np.concatenate([part for pair in parts for part in pair])
        id_map = np.empty(len(self.rows) + 1, np.int32)
        positions = np.arange(len(word_ids), dtype=np.int32)
        # Deduplicate without sorting: the scatter retains exactly one position per word id.
        id_map[word_ids] = positions
        unique_ids = word_ids.compress(id_map.take(word_ids) == positions)
        id_map[unique_ids] = positions[: len(unique_ids)]
        rows = np.full((len(unique_ids), ROWS_PER_WORD), PADDING, np.int32)
        if len(self.rows):
            self.rows.take(unique_ids, axis=0, out=rows, mode="clip")
            rows[id_map[-1]] = PADDING
        return rows, id_map.take(word_ids)


def hash_vocabulary(words: Words, num_buckets: int) -> np.ndarray:
    """Return the embedding indices of each distinct word: the whole word, then its stems."""
    word_hashes, *prefixes = words.vocabulary.hashes((sys.maxsize, *STEM_LENGTHS))
    stem_hashes = (
        mix64(prefix + np.uint64(size)) for prefix, size in zip(prefixes, STEM_LENGTHS)
    )
    hashes = np.column_stack([word_hashes, *stem_hashes])
    return (hashes % np.uint64(num_buckets - 1)).astype(np.int32) + 1


def to_embedding_indices(words: Words, num_buckets: int) -> Texts:
    """Encode each text as the `hash_vocabulary` indices of its words."""
    word_ids = np.split(words.entries, np.cumsum(words.counts)[:-1])
    return Texts(hash_vocabulary(words, num_buckets), word_ids)


def count_document_frequencies(
    texts: Sequence[np.ndarray], labels: np.ndarray, num_buckets: int
) -> np.ndarray:
    """Count the texts containing each embedding index, by label. Padding counts in every text."""
    doc_freqs = np.zeros((num_buckets, 2), np.int64)
    for text, label in zip(texts, labels):
        # An index repeated within a text is incremented only once.
        doc_freqs[:, int(label)][text] += 1
        doc_freqs[PADDING, int(label)] += 1
    return doc_freqs


def nonzero_row_indices(table: np.ndarray) -> np.ndarray:
    """Return the indices of rows with at least one nonzero value."""
    rows = np.flatnonzero(table != 0) // table[0].size
    return rows[np.diff(rows, prepend=-1) > 0].astype(np.int32)


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)


class ConvNet:
    """A classifier with embeddings, multi-width filters, global max pooling and a logistic output.

    All filters are zero-padded to the maximum width.
    """

    def __init__(self, settings: ConvNetConfig):
        self.settings = settings
        rng = np.random.default_rng(settings.seed)
        widths = np.repeat(settings.widths, settings.filters_per_width)
        self.reach = int(widths.max())
        self.taps = (np.arange(self.reach) < widths[:, None])[:, :, None, None]
        shape = (len(widths), self.reach, ROWS_PER_WORD, settings.dimensions)
        self.embeddings = np.zeros((settings.buckets, settings.dimensions), np.float32)
        self.kernels = (rng.normal(0, 0.1, shape) * self.taps).astype(np.float32)
        self.biases = np.zeros(len(widths), np.float32)
        self.weights = np.full(len(widths), 1 / len(widths), np.float32)
        self.intercept = np.zeros(1, np.float32)

    def __getstate__(self) -> dict:
        """Serialize only the nonzero embedding rows to reduce the data sent to executors."""
        indices = nonzero_row_indices(self.embeddings)
        return {**vars(self), "embeddings": (indices, self.embeddings[indices])}

    def __setstate__(self, state: dict) -> None:
        vars(self).update(state)
        indices, vectors = state["embeddings"]
        self.embeddings = np.zeros(
            (self.settings.buckets, vectors.shape[1]), vectors.dtype
        )
        self.embeddings[indices] = vectors
        # Unpickled arrays carry a copy of their dtype, which makes `ufunc.at` many times slower.
        self.embeddings, self.kernels, self.biases, self.weights, self.intercept = (
            param.view(param.dtype.type) for param in self.parameters
        )

    @property
    def parameters(self) -> list[np.ndarray]:
        return [
            self.embeddings,
            self.kernels,
            self.biases,
            self.weights,
            self.intercept,
        ]

    def logits(self, texts: Sequence[np.ndarray]) -> np.ndarray:
        """Return the log odds for each text encoded by `to_embedding_indices`."""
        return self._forward(self._strongest_windows(texts))[1].astype(np.float64)

    def fit(self, texts: Sequence[np.ndarray], labels: np.ndarray) -> None:
        """Initialize and train the model on an in-memory dataset."""
        self.start_from_evidence(
            count_document_frequencies(texts, labels, self.settings.buckets)
        )
        for epoch in range(self.settings.epochs):
            self.train_epoch(texts, labels, epoch)

    def train_epoch(
        self, texts: Sequence[np.ndarray], labels: np.ndarray, epoch: int
    ) -> None:
        """Minimize log loss for one epoch: Adam for dense parameters, SGD for sparse embeddings."""
        if not len(texts):
            return
        texts = Texts.of(texts)
        settings = self.settings
        dense_params = self.parameters[1:]
        means, mean_squares = (
            [np.zeros_like(param) for param in dense_params] for _ in range(2)
        )
        steps = ceil(
            max(len(texts) / settings.batch_texts, settings.min_steps / settings.epochs)
        )
        shuffled = np.random.default_rng([settings.seed, epoch]).permutation(len(texts))
        batches = np.resize(shuffled, (steps, settings.batch_texts))
        for step, batch in enumerate(map(np.unique, batches), 1):
            windows = self._strongest_windows(texts.take(batch))
            embedding_grads, *dense_grads = self.gradients(windows, labels[batch])
            decay = 1 - (epoch * steps + step) / (settings.epochs * steps + 1)
            # NumPy scatters into a flat array several times faster than into rows.
            flat_idx = windows.reshape(-1, 1) * settings.dimensions + np.arange(
                settings.dimensions
            )
            updates = decay * settings.embedding_rate * embedding_grads
            np.subtract.at(
                self.embeddings.reshape(-1), flat_idx.ravel(), updates.ravel()
            )
            self.embeddings[PADDING] = 0
            for param, grad, mean, mean_sq in zip(
                dense_params, dense_grads, means, mean_squares
            ):
                mean += 0.1 * (grad - mean)
                mean_sq += 0.01 * (grad**2 - mean_sq)
                denom = np.sqrt(mean_sq / (1 - 0.99**step)) + 1e-6
                param -= decay * settings.rate * mean / (1 - 0.9**step) / denom

    def gradients(self, windows: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Return the gradients of the summed loss.

        The order is window embeddings, kernels, biases, weights and intercept. With max pooling,
        each filter receives a gradient only from its highest-activation window in each text.
        """
        pooled, logits = self._forward(windows)
        errors = (sigmoid(logits) - labels).astype(pooled.dtype)
        activation_grads = errors[:, None] * self.weights * (pooled > 0)
        return [
            activation_grads[:, :, None, None, None] * self.kernels,
            np.einsum(
                "tf,tfwrd->fwrd", activation_grads, self.embeddings.take(windows, 0)
            )
            * self.taps,
            activation_grads.sum(axis=0),
            errors @ pooled,
            errors.sum(keepdims=True),
        ]

    def _forward(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        activations = np.einsum(
            "tfwrd,fwrd->tf", self.embeddings.take(windows, 0), self.kernels
        )
        pooled = np.maximum(activations + self.biases, 0)
        return pooled, (pooled * self.weights).sum(axis=1) + self.intercept

    def _strongest_windows(self, texts: Sequence[np.ndarray]) -> np.ndarray:
        """Return the embedding indices of the highest-activation window per text and filter."""
        texts = Texts.of(texts)
        lengths = np.array([len(entries) for entries in texts.entries])
        num_strips = -(-(lengths + self.reach) // _STRIP_WINDOWS)
        # Padding to whole strips only repeats the all-padding window that starts every text.
        rows, word_ids = texts.joined(
            np.append(num_strips * _STRIP_WINDOWS - lengths, self.reach)
        )
        offsets = lengths_to_offsets(num_strips)
        starts = []
        positions = np.arange(_STRIP_WINDOWS + self.reach - 1)[:, None]
        strips = word_ids.take(
            positions + _STRIP_WINDOWS * np.arange(offsets[-1])
        ).astype(np.intp)
        for taps in self._word_responses(rows):
            activations = taps[0].take(strips[:_STRIP_WINDOWS], axis=0)
            for tap, contributions in enumerate(taps[1:], 1):
                activations += contributions.take(
                    strips[tap : tap + _STRIP_WINDOWS], axis=0
                )
            starts.append(_argmax_windows(activations, offsets))
        return rows.take(
            word_ids.take(np.hstack(starts)[:, :, None] + np.arange(self.reach)), axis=0
        )

    def _word_responses(self, rows: np.ndarray) -> list[np.ndarray]:
        """Precompute activation contributions as one (tap, word, filter) array per filter width.

        Each word is looked up and multiplied only once, however often it occurs in the texts.
        """
        widths = self.settings.widths
        num_filters = self.settings.filters_per_width
        groups = zip(
            widths, self.kernels.reshape(len(widths), num_filters, self.reach, -1)
        )
        taps = np.array(
            [group[:, tap].T for width, group in groups for tap in range(width)]
        )
        contributions = np.empty((len(taps), len(rows), num_filters), np.float32)
        for start in range(0, len(rows), _WORDS_PER_BATCH):
            block = slice(start, start + _WORDS_PER_BATCH)
            vectors = self.embeddings.take(rows[block], axis=0)
            np.matmul(
                vectors.reshape(len(vectors), -1), taps, out=contributions[:, block]
            )
        return np.split(contributions, np.cumsum(widths)[:-1])

    def start_from_evidence(self, doc_freqs: np.ndarray) -> None:
        """Initialize the first embedding dimension to smoothed log-count ratios, clipped at zero.

        With random initialization, pooling would rarely pass a gradient to the one predictive word
        among thousands. Positive counts are reduced by one, so a feature gains no weight from
        appearing in a single positive text.
        """
        positive_rate = (doc_freqs[PADDING, 1] + 1) / (doc_freqs[PADDING].sum() + 2)
        positive = np.maximum(doc_freqs[:, 1] - 1, 0)
        negative = doc_freqs[:, 0]
        prior = 1 / positive_rate
        ratio = (positive / positive_rate + prior) / (
            negative / (1 - positive_rate) + prior
        )
        self.embeddings[:, 0] = np.maximum(np.log(ratio), 0)
        self.kernels[:, 0, :, 0] += 0.4
        self.intercept[:] = np.log(positive_rate / (1 - positive_rate))


def _argmax_windows(activations: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the index of the first window with the maximum activation per text and filter.

    `activations` has axes (position in strip, strip, filter). `offsets` gives the text boundaries
    as strip indices.
    """
    strip_size, strips, filters = activations.shape
    strip_max = np.ascontiguousarray(activations.max(axis=0).T)
    text_max = np.maximum.reduceat(strip_max, offsets[:-1], axis=1)
    max_idx = np.flatnonzero(~(strip_max < text_max.repeat(np.diff(offsets), axis=1)))
    best = (
        max_idx[max_idx.searchsorted(offsets[:-1, None] + strips * np.arange(filters))]
        % strips
    )
    candidates = activations.reshape(strip_size, -1).take(
        best * filters + np.arange(filters), axis=1
    )
    return best * strip_size + candidates.argmax(axis=0)
