import random

import pytest

from almoner.llm import queries
from almoner.llm.line_dedup import RunThreshold, remove_repeated_runs
from tests.llm.corpora import (
    collect_by_id,
    make_documents,
    make_numbered_documents,
    make_edge_case_rows,
    with_clashing_columns,
)
from tests.support import collect_sorted_rows


def brute_force_dedup(texts: dict[int, str], threshold: RunThreshold) -> dict[int, str]:
    """Remove repeated line runs that meet the threshold, comparing them without fingerprints."""
    seen, cleaned = set(), {}
    for doc_id, text in sorted(texts.items()):
        lines, removed = text.split("\n"), set()
        tokenized = (tuple(line.encode().split()) for line in lines)
        non_blank = [
            (line_number, words) for line_number, words in enumerate(tokenized) if words
        ]
        for start in range(len(non_blank)):
            for stop in range(
                start + 1, min(start + 2 * threshold.lines, len(non_blank)) + 1
            ):
                line_numbers, run = zip(*non_blank[start:stop])
                if len(run) >= threshold.lines or sum(map(len, run)) >= threshold.words:
                    if run in seen:
                        with_blanks = range(line_numbers[0], line_numbers[-1] + 1)
                        removed.update(
                            with_blanks if len(run) <= threshold.lines else line_numbers
                        )
                    seen.add(run)
        cleaned[doc_id] = "\n".join(
            line for n, line in enumerate(lines) if n not in removed
        )
    return cleaned


def test_removes_repeated_run_and_keeps_first_occurrence(spark):
    texts = ["a\nb\nc\nd\ne", "x\nb\nc\n\n d \ne\ny\na\nb", "a\nb\nz"]
    result = collect_by_id(remove_repeated_runs(make_numbered_documents(spark, texts)))
    assert [result[n]["text"] for n in range(3)] == [texts[0], "x\ny\na\nb", texts[2]]
    assert result[1]["removed_runs"] == [{"first": 1, "last": 5}]
    assert (result[1]["n_lines"], result[1]["n_removed_lines"]) == (9, 5)


def test_removes_single_repeated_line_at_word_threshold(spark):
    long_line, short_line = "word " * 50, "word " * 49
    texts = [f"a\n{long_line}\nb\n{short_line}", f"c\n{long_line}\nd\n{short_line}"]
    cleaned = collect_sorted_rows(
        remove_repeated_runs(make_numbered_documents(spark, texts)), "doc_id", "text"
    )
    assert cleaned == [(0, texts[0]), (1, f"c\nd\n{short_line}")]


@pytest.mark.parametrize(
    "length", [RunThreshold(1, 9), RunThreshold(3, 5), RunThreshold(5, 50)]
)
def test_winnowing_matches_brute_force(spark, length):
    rng = random.Random(1)
    lines = ["a", "b", "c c", "d d d", " a", "", "e e e e e"]
    texts = ["\n".join(rng.choices(lines, k=rng.randrange(25))) for _ in range(120)]
    cleaned = remove_repeated_runs(make_numbered_documents(spark, texts), length)
    assert dict(collect_sorted_rows(cleaned, "doc_id", "text")) == brute_force_dedup(
        dict(enumerate(texts)), length
    )


def test_run_shared_by_all_documents_is_kept_once(spark, as_if_large):
    texts = [f"own {n}\nhead\nof every\npage" for n in range(200)]
    cleaned = dict(
        collect_sorted_rows(
            remove_repeated_runs(make_numbered_documents(spark, texts)),
            "doc_id",
            "text",
        )
    )
    assert cleaned == {0: texts[0]} | {n: f"own {n}" for n in range(1, 200)}


def test_deduplicates_very_long_document(spark):
    half = "\n".join(map(str, range(60_000)))
    cleaned = remove_repeated_runs(make_numbered_documents(spark, [f"{half}\n{half}"]))
    assert collect_sorted_rows(cleaned, "text", "n_removed_lines") == [(half, 60_000)]


def test_sample_corpus_matches_brute_force(spark, sample_data):
    data_dir = str(sample_data / "sf0.01")
    texts = dict(
        collect_sorted_rows(queries.read_table(spark, data_dir), "doc_id", "text")
    )
    cleaned = dict(
        collect_sorted_rows(queries.repeated_lines(spark, data_dir), "doc_id", "text")
    )
    assert cleaned == brute_force_dedup(texts, RunThreshold()) and cleaned != texts


def test_edge_case_rows(spark):
    rows = make_edge_case_rows()
    result = remove_repeated_runs(with_clashing_columns(make_documents(spark, rows)))
    actual = collect_sorted_rows(result, "doc_id", "text", "lines[1]")
    assert len(actual) == len(rows) and actual.count((3, rows[3][1], "lines")) == 3
    assert {(30, None, "lines"), (31, "", "lines"), (5, "", "lines")} <= set(actual)
    assert (2**63 - 1, rows[-1][1], "lines") in actual


def test_empty_input(spark):
    assert remove_repeated_runs(make_numbered_documents(spark, [])).isEmpty()
