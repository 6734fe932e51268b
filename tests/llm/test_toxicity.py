import pickle
from itertools import product

import numpy as np
import pytest

from almoner.llm import queries
from almoner.llm.convnet import ConvNet, ConvNetConfig, sigmoid, to_embedding_indices
from almoner.llm.language import fit_language_model
from almoner.llm.letters import split_words
from almoner.llm.toxicity import best_threshold, fit_toxicity_model, score_toxicity
from tests.llm.corpora import (
    make_documents,
    make_numbered_documents,
    make_edge_case_rows,
    generate_text,
    with_clashing_columns,
)
from tests.support import make_df, collect_sorted_rows

SMALL_NET_SETTINGS = ConvNetConfig(buckets=2**16, min_steps=120)
# Synthetic words used as placeholders for insults.
INSULTS = {"aa": "grobnik", "bb": "flurzig"}


def labels(spark, rows):
    return make_df(spark, "doc_id long, toxic int", rows)


def encode_texts(
    texts: list[str], settings: ConvNetConfig = SMALL_NET_SETTINGS
) -> list[np.ndarray]:
    return to_embedding_indices(split_words(texts), settings.buckets)


@pytest.fixture(scope="module")
def model(spark):
    rows, label_rows = [], []
    for n in range(240):
        language, toxic = ("aa", "bb")[n % 2], n % 5 == 0
        text = f"{generate_text(language, 20, n)} {INSULTS[language] * toxic} {generate_text(language, 9, -n)}"
        rows.append((n, text, language))
        label_rows.append((n, int(toxic)))
    docs = make_documents(spark, rows)
    return fit_toxicity_model(
        docs,
        labels(spark, label_rows),
        fit_language_model(docs),
        settings=SMALL_NET_SETTINGS,
    )


def test_gradients_match_finite_differences():
    settings = ConvNetConfig(buckets=50, dimensions=2, filters_per_width=2)
    rng = np.random.default_rng(9)
    net = ConvNet(settings)
    texts = encode_texts(["a b c d", "e", "b f a"], settings)
    net.embeddings, net.kernels = rng.normal(size=(50, 2)), net.kernels.astype(float)
    targets = np.array([1, 0, 1])
    windows = net._strongest_windows(texts)
    row_grads, kernel_grads, *_ = net.gradients(windows, targets)
    embedding_grads = np.zeros_like(net.embeddings)
    np.add.at(embedding_grads, windows, row_grads)

    def compute_loss() -> float:
        return -np.log(np.abs(1 - targets - sigmoid(net.logits(texts)))).sum()

    parameters = (net.embeddings, embedding_grads, 1), (
        net.kernels,
        kernel_grads,
        net.taps,
    )
    for values, grads, trainable_mask in parameters:
        base_loss = compute_loss()
        delta = 1e-7 * rng.normal(size=values.shape) * trainable_mask
        values += delta
        assert compute_loss() - base_loss == pytest.approx(
            (grads * delta).sum(), rel=1e-3
        )


def test_wide_filters_learn_toxic_phrase_made_of_benign_words():
    texts = [
        f"{generate_text('aa', 2, n)} {'wug dax' if n % 2 else 'dax wug'} {generate_text('aa', 2, -n)}"
        for n in range(1000)
    ]
    targets = np.arange(1000) % 2
    settings = ConvNetConfig(buckets=2**16, min_steps=600)
    net = ConvNet(settings)
    net.fit(encode_texts(texts[:800]), targets[:800])
    assert np.mean((net.logits(encode_texts(texts[800:])) > 0) == targets[800:]) > 0.95


def test_classifies_unseen_word_by_short_stem():
    words = [
        f"{'wug' if n % 4 == 0 else 'dax'}{generate_text('bb', 1, n)}"
        for n in range(300)
    ]
    texts = [f"{generate_text('aa', 15, n)} {word}" for n, word in enumerate(words)]
    net = ConvNet(SMALL_NET_SETTINGS)
    net.fit(encode_texts(texts), (np.arange(300) % 4 == 0).astype(int))
    toxic_logit, benign_logit = net.logits(
        encode_texts(["kalo wugyos mina", "kalo daxyos mina"])
    )
    assert toxic_logit > 0 > benign_logit


def test_logits_are_independent_of_batching(model):
    texts = ["grobnik", "", "kalo mina", "flurzig ett"]
    unbatched = [model.net.logits(encode_texts([text]))[0] for text in texts]
    assert model.net.logits(encode_texts(texts)) == pytest.approx(unbatched, abs=1e-5)


def test_embeddings_are_looked_up_once_per_distinct_word():
    lookup_sizes = []

    class LookupCountingArray(np.ndarray):
        def take(self, indices, axis):
            lookup_sizes.append(indices.size)
            return np.asarray(self).take(indices, axis)

    net = ConvNet(SMALL_NET_SETTINGS)
    net.embeddings = net.embeddings.view(LookupCountingArray)

    def count_lookups(repeats: int) -> int:
        lookup_sizes.clear()
        net.logits(encode_texts(["kalo mina " * repeats, "mina ett " * repeats]))
        return sum(lookup_sizes)

    assert count_lookups(5000) == count_lookups(1) > 0


def test_unpickled_network_uses_canonical_dtype_for_fast_numpy_scatter():
    net = pickle.loads(pickle.dumps(ConvNet(SMALL_NET_SETTINGS)))
    row_grads, *_ = net.gradients(
        net._strongest_windows(encode_texts(["kalo mina"])), np.array([1])
    )
    assert all(
        values.dtype is np.dtype(np.float32) for values in (*net.parameters, row_grads)
    )


@pytest.mark.parametrize("widths", [(1, 2, 3), (1,), (20, 2)])
def test_each_filter_selects_first_window_with_max_activation(widths):
    settings = ConvNetConfig(buckets=500, widths=widths, filters_per_width=3)
    net = ConvNet(settings)
    rng = np.random.default_rng(4)
    # Small integer weights avoid rounding error and produce frequent ties.
    net.embeddings[1:] = rng.integers(-1, 2, net.embeddings[1:].shape)
    net.kernels[:] = rng.integers(-1, 2, net.kernels.shape) * net.taps
    texts = encode_texts(
        [generate_text("aa", size, size) for size in (*range(35), 4000, 0)], settings
    )
    expected = []
    for text in texts:
        padded = np.pad(text, ((net.reach, net.reach), (0, 0)))
        windows = np.array(
            [padded[i : i + net.reach] for i in range(net.reach + len(text))]
        )
        activations = np.einsum("nwrd,fwrd->nf", net.embeddings[windows], net.kernels)
        expected.append(windows[activations.argmax(axis=0)])
    assert np.array_equal(net._strongest_windows(texts), expected)
    assert np.array_equal(net._strongest_windows(list(texts)), expected)


@pytest.mark.parametrize("beside", ["", "Ñu", "Жук", "\U00020000"])
def test_embedding_indices_are_independent_of_other_scripts_in_batch(beside):
    indices = encode_texts([beside, "KALO, kalomina… kalo"])[1]
    assert np.array_equal(
        indices, np.concatenate(encode_texts(["kalo", "kalomina", "kalo"]))
    )
    assert (indices[0] == indices[1]).tolist() == [False, True, True, False, False]


def test_detects_toxic_word_at_end_of_very_long_text(spark, model):
    long_text = generate_text("bb", 150_000, 1)
    texts = [
        long_text,
        f"{long_text} FLURZIG!",
        generate_text("aa", 30, 999),
        f"grobnik {generate_text('aa', 30, 999)}",
    ]
    scored = score_toxicity(make_numbered_documents(spark, texts), model)
    actual = collect_sorted_rows(scored, "doc_id", "predicted", "lang_pred")
    assert actual == [(0, 0, "bb"), (1, 1, "bb"), (2, 0, "aa"), (3, 1, "aa")]


def test_language_threshold_deviates_from_default_only_with_enough_examples():
    toxic = np.arange(60) % 2
    assert -4 < best_threshold(np.where(toxic, -2.0, -5.0), toxic, 0.0) < -2
    assert best_threshold(np.array([-5.0, -2.0]), toxic[:2], 0.0) == 0
    assert best_threshold(np.empty(0), toxic[:0], 0.7) == 0.7


def test_precision_and_recall_on_held_out_sample_documents(spark, sample_data):
    data_dir = str(sample_data / "sf0.1")
    scored = queries.document_toxicity(spark, data_dir).where("held_out")
    labelled = scored.join(queries.read_table(spark, data_dir, "labels"), "doc_id")
    rows = collect_sorted_rows(labelled, "toxic", "predicted", "score")
    toxic, predicted, scores = map(np.array, zip(*rows))
    assert (
        np.array_equal(predicted, scores >= 0.5)
        and 0 <= scores.min() <= scores.max() <= 1
    )
    assert predicted[toxic == 1].mean() > 0.85 and toxic[predicted == 1].mean() > 0.9


def test_edge_case_rows(spark, model):
    rows = make_edge_case_rows()
    docs = with_clashing_columns(make_documents(spark, rows))
    actual = collect_sorted_rows(
        score_toxicity(docs, model), "predicted", "score BETWEEN 0 AND 0.5", "label[1]"
    )
    assert actual == [(0, True, "label")] * len(rows)
    labels_df = labels(
        spark, [(None, 1), (1, None), (3, 0), (3, 1), (30, 1), (2, 0), (6, 7), (99, 1)]
    )
    refitted = fit_toxicity_model(
        docs, labels_df, model.languages, settings=SMALL_NET_SETTINGS
    )
    assert collect_sorted_rows(
        score_toxicity(docs, refitted), "score BETWEEN 0 AND 1"
    ) == [(True,)] * len(rows)


def test_model_fitted_on_empty_input_scores_zero(spark):
    docs = make_numbered_documents(spark, [])
    model = fit_toxicity_model(
        docs, labels(spark, []), fit_language_model(docs), settings=SMALL_NET_SETTINGS
    )
    assert score_toxicity(docs, model).isEmpty()
    scored = score_toxicity(make_numbered_documents(spark, ["grobnik", None]), model)
    assert collect_sorted_rows(scored, "score") == [(0,), (0,)]


def test_training_uses_every_labelled_document(spark, model):
    # Each synthetic word appears in only three texts, so dropped training data is detectable.
    words = [
        "".join(letters) for letters in product("bcdfghjklmnpqrstvwxzae", repeat=3)
    ]
    texts = [f"{word}{punctuation}" for word in words for punctuation in ".!?"]
    labels_df = labels(spark, [(n, int(n // 3 % 4 == 0)) for n in range(len(texts))])
    zero_epoch_settings = ConvNetConfig(epochs=0)
    net = fit_toxicity_model(
        make_numbered_documents(spark, texts),
        labels_df,
        model.languages,
        settings=zero_epoch_settings,
    ).net
    insult_indices = np.concatenate(encode_texts(words[::4], zero_epoch_settings))
    assert (net.embeddings[insult_indices, 0] > 0).any(axis=1).all()


def test_sharded_training_is_independent_of_partitioning(spark, model):
    texts = [
        f"{generate_text('aa', 20, n)} {INSULTS['aa'] * (n % 5 == 0)}"
        for n in range(400)
    ]
    docs = make_numbered_documents(spark, texts)
    labels_df = labels(spark, [(n, int(n % 5 == 0)) for n in range(300)])
    baseline_model, repartitioned_model = (
        fit_toxicity_model(
            df,
            labels_df,
            model.languages,
            shard_bytes=16_000,
            settings=SMALL_NET_SETTINGS,
        )
        for df in (docs, docs.repartition(3))
    )
    assert all(
        map(
            np.array_equal,
            baseline_model.net.parameters,
            repartitioned_model.net.parameters,
        )
    )
    actual = collect_sorted_rows(
        score_toxicity(docs, baseline_model), "doc_id", "predicted"
    )
    assert actual == [(n, int(n % 5 == 0)) for n in range(400)]
