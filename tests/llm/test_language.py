from itertools import pairwise, product

import numpy as np
import pytest
from pyspark.sql import functions as F

from almoner.llm import queries
from almoner.llm.columns import is_held_out
from almoner.llm.language import (
    fit_language_model,
    identify_languages,
    filter_by_language_score,
    viterbi,
)
from almoner.llm.letters import split_words
from tests.llm.corpora import (
    SYLLABLES,
    collect_by_id,
    make_documents,
    make_numbered_documents,
    make_edge_case_rows,
    generate_text,
    with_clashing_columns,
)
from tests.support import collect_sorted_rows


@pytest.fixture(scope="module")
def model(spark):
    languages = ["aa", *list(SYLLABLES) * 10]
    rows = [
        (n, generate_text(language, 80, n), language)
        for n, language in enumerate(languages)
    ]
    return fit_language_model(make_documents(spark, rows))


def extract_language_spans(text: str, row: dict) -> list[tuple[str, str]]:
    return [(span["lang"], text[span["start"] : span["end"]]) for span in row["spans"]]


def test_splits_words_by_script_and_keeps_combining_marks():
    texts = ["😀 Ab, aB1да", "", "\u0301e\u0301t हिन्दी"]
    words = split_words(texts)
    lengths = words.vocabulary.lengths[words.entries]
    word_texts = [
        texts[n][start : start + length]
        for n, start, length in zip(words.owners, words.starts, lengths)
    ]
    assert word_texts == ["Ab", "aB", "да", "e\u0301t", "हिन्दी"]
    assert words.entries.tolist() == [0, 0, 1, 2, 3] and words.counts.tolist() == [
        3,
        0,
        2,
    ]


@pytest.mark.parametrize("penalty", [0.0, 1.5, 50.0])
def test_viterbi_matches_brute_force_search(penalty):
    rng = np.random.default_rng(8)
    counts = rng.integers(0, 7, 40)
    scores = rng.normal(size=(counts.sum(), 3))
    scores[rng.random(len(scores)) < 0.2, 1] = -np.inf
    split_indices = np.cumsum(counts)[:-1]
    predicted_labels = viterbi(scores, counts, penalty)
    for doc_scores, labels in zip(
        np.split(scores, split_indices), np.split(predicted_labels, split_indices)
    ):
        path_scores = {
            path: sum(doc_scores[pos, label] for pos, label in enumerate(path))
            - penalty * sum(a != b for a, b in pairwise(path))
            for path in product(range(3), repeat=len(doc_scores))
        }
        assert path_scores[tuple(labels)] == pytest.approx(max(path_scores.values()))


@pytest.mark.parametrize("evidence", [0.0, 0.05, 3.0])
def test_segmenting_long_texts_preserves_labels(monkeypatch, evidence):
    counts = np.array([0, 500, 7, 8, 0, 1, 14, 333, 0])
    scores = (
        np.random.default_rng(5)
        .normal(0, evidence, (counts.sum(), 4))
        .astype(np.float32)
    )
    scores[[3, 300, 600], [1, 2, 3]] = 20
    unsegmented_labels = viterbi(scores, counts, 9.0)
    monkeypatch.setattr("almoner.llm.language.SEGMENT_WORDS", 7)
    assert np.array_equal(viterbi(scores, counts, 9.0), unsegmented_labels)


def test_splits_multilingual_text_into_spans_but_ignores_single_loanword(spark, model):
    parts = {
        "aa": generate_text("aa", 10, 90),
        "cc": generate_text("cc", 30, 91),
        "ru": generate_text("ru", 1, 92),
    }
    texts = [" ".join(parts.values()), f"{parts['aa']} schürberg {parts['aa']}"]
    multilingual_row, loanword_row = map(
        collect_by_id(
            identify_languages(make_numbered_documents(spark, texts), model)
        ).get,
        (0, 1),
    )
    assert extract_language_spans(texts[0], multilingual_row) == [
        (lang, part[:-1]) for lang, part in parts.items()
    ]
    assert (
        multilingual_row["lang_pred"] == "cc" and 0.6 < multilingual_row["score"] < 0.9
    )
    assert (
        extract_language_spans(texts[1], loanword_row) == [("aa", texts[1][:-1])]
        and loanword_row["score"] > 0.99
    )


def test_script_restricts_candidate_languages(spark, model):
    texts = ["Щф", "Καλημέρα κόσμε", "kalo Καλημέρα"]
    actual = collect_by_id(
        identify_languages(make_numbered_documents(spark, texts), model)
    )
    assert (actual[0]["lang_pred"], actual[0]["score"]) == ("ru", 1)
    assert (actual[1]["lang_pred"], actual[1]["score"]) == ("aa", 0)
    assert extract_language_spans(texts[2], actual[2]) == [
        ("aa", "kalo"),
        ("und", "Καλημέρα"),
    ]


def test_classifies_held_out_documents_without_label_leakage(spark, sample_data):
    folder = str(sample_data / "sf0.01")
    docs_df = queries.read_table(spark, folder)
    held_out_df = (
        queries.document_languages(spark, folder)
        .join(docs_df, "doc_id")
        .where("held_out")
    )
    assert held_out_df.selectExpr("avg(int(lang = lang_pred))").first()[0] > 0.96
    relabelled_df = docs_df.withColumn(
        "lang", F.when(is_held_out(), "xx").otherwise(F.col("lang"))
    )
    original_model = queries.train_language_detector(docs_df)
    relabelled_model = queries.train_language_detector(relabelled_df.repartition(3))
    assert original_model.languages == relabelled_model.languages and np.array_equal(
        original_model.log_chances, relabelled_model.log_chances
    )


def test_handles_edge_case_rows(spark):
    rows = make_edge_case_rows()
    docs_df = with_clashing_columns(make_documents(spark, rows))
    model = fit_language_model(docs_df)
    actual = collect_sorted_rows(
        identify_languages(docs_df, model), "doc_id", "lang_pred", "round(score, 2)"
    )
    assert len(actual) == len(rows) and actual.count((3, "aa", 1)) == 3
    undetermined = [(doc_id, score) for doc_id, lang, score in actual if lang == "und"]
    assert undetermined == [(doc_id, 0) for doc_id in (None, 30, 31, 32, 33)]
    filtered_df = filter_by_language_score(docs_df, model)
    assert (
        filtered_df.columns == docs_df.columns and filtered_df.count() == len(rows) - 5
    )


def test_without_labels_only_texts_without_letters_are_rejected(spark):
    docs_df = make_documents(spark, [(0, "kalo"), (1, "42", "aa"), (2, None)])
    model = fit_language_model(docs_df)
    assert (
        collect_sorted_rows(identify_languages(docs_df, model), "lang_pred", "score")
        == [("und", 0)] * 3
    )
    assert collect_sorted_rows(filter_by_language_score(docs_df, model), "doc_id") == [
        (0,)
    ]


def test_handles_empty_input(spark):
    docs_df = make_numbered_documents(spark, [])
    assert identify_languages(docs_df, fit_language_model(docs_df)).isEmpty()
