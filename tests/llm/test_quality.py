import random

from pyspark.sql import functions as F

from almoner.llm import queries
from almoner.llm.quality import (
    QualityRules,
    first_failed_rule,
    clean_and_assess_quality,
)
from tests.llm.corpora import (
    collect_by_id,
    run_reference_sql,
    make_documents,
    make_numbered_documents,
    make_edge_case_rows,
    generate_text,
    with_clashing_columns,
)
from tests.support import collect_sorted_rows

METRIC_COLUMNS = (
    "doc_id n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed".split()
)
# Synthetic lines, some deliberately low quality, mapped to the first rule they fail.
EXPECTED_VERDICTS = {
    "It rained all day.": None,
    "She asked, “Is it over?”": None,
    "The bridge opened in spring. [3]": None,
    "雨が降った。": None,
    "Either a | b holds or the whole of the second condition does, as | shows here too.": None,
    "The terms of use were discussed " + "at great length " * 15 + "that day.": None,
    " \t": None,
    "Home | News | Sport | About the club": "navigation",
    "Shop > Garden > Tools": "navigation",
    "« Previous page": "navigation",
    "This site uses cookies.": "boilerplate",
    "ALL RIGHTS RESERVED.": "boilerplate",
    "cheap shoes best price": "punctuation",
    "See www.example.org": "punctuation",
    "BUY!! NOW!! CHEAP!!": "punctuation",
}


def test_each_rule_flags_expected_lines(spark):
    verdicts = make_numbered_documents(spark, EXPECTED_VERDICTS).select(
        "text", first_failed_rule(F.col("text"), QualityRules())
    )
    assert dict(collect_sorted_rows(verdicts)) == EXPECTED_VERDICTS


def test_document_quality_depends_on_how_much_cleaning_removes(spark):
    body = generate_text("aa", 60, 1)
    menu = " | ".join(generate_text("bb", 60, 2).split())
    texts = [
        f"Home\n{body}\n\nAll rights reserved.",
        f"{body}\n{menu}",
        "Short.",
        "a b c. " * 20,
    ]
    actual = collect_by_id(
        clean_and_assess_quality(make_numbered_documents(spark, texts))
    )
    assert [actual[n]["kept"] for n in range(4)] == [True, False, False, False]
    assert [actual[n]["base_failed"] for n in range(4)] == [False, False, True, True]
    assert (actual[0]["cleaned_text"], actual[1]["cleaned_text"]) == (f"{body}\n", body)
    assert actual[0]["n_navigation_lines"] == actual[0]["n_boilerplate_lines"] == 1


def test_metrics_match_reference_sql_on_edge_case_texts(spark):
    rng = random.Random(6)
    parts = ["a", "b", "😀", "a\u00a0b", "#|", " ", " ", "\n", "\r\n", "\x0b"]
    texts = ["".join(rng.choices(parts, k=size % 90)) for size in range(300)]
    docs = make_numbered_documents(
        spark, [None, "a a a", "a a a a", "a b c x a b c", *texts]
    )
    actual = collect_by_id(clean_and_assess_quality(docs).select(METRIC_COLUMNS))
    assert actual == run_reference_sql("text_measures", docs.toArrow())
    assert [actual[n]["n_repeat_words"] for n in range(4)] == [0, 0, 4, 6]


def test_sample_corpus_matches_reference_metrics_and_quality_labels(spark, sample_data):
    data_dir = str(sample_data / "sf0.01")
    actual = collect_by_id(queries.document_quality(spark, data_dir))
    expected = run_reference_sql(
        "text_measures", queries.read_table(spark, data_dir).toArrow()
    )
    assert {
        n: {name: row[name] for name in METRIC_COLUMNS} for n, row in actual.items()
    } == expected
    labels = collect_sorted_rows(
        queries.read_table(spark, data_dir, "labels"), "doc_id", "quality"
    )
    correct = [
        actual[n]["kept"] == label
        for n, label in labels
        if not actual[n]["base_failed"]
    ]
    assert sum(correct) >= 0.98 * len(correct)


def test_quality_filter_avoids_recomputation_python_udfs_and_shuffles(
    spark, sample_data, capsys
):
    def get_physical_plan(df) -> str:
        df.explain()
        return capsys.readouterr().out

    assessed = clean_and_assess_quality(
        queries.read_table(spark, str(sample_data / "sf0.001"))
    )
    plan = get_physical_plan(assessed.where("kept"))
    assert "Python" not in plan and "Exchange" not in plan
    assert (
        plan.count("sort_array") == get_physical_plan(assessed).count("sort_array") > 0
    )


def test_edge_case_rows(spark):
    rows = [
        *make_edge_case_rows(),
        (40, "." * 300_000),
        (41, "a " * 200_000),
        (42, " " * 300_000 + "x"),
    ]
    assessed = clean_and_assess_quality(
        with_clashing_columns(make_documents(spark, rows))
    )
    actual = collect_sorted_rows(assessed, "doc_id", "n_words", "kept", "lines[1]")
    assert len(actual) == len(rows) and actual.count((3, 70, True, "lines")) == 3
    assert {(30, 0, False, "lines"), (2**63 - 1, 160_000, True, "lines")} <= set(actual)


def test_empty_input(spark):
    assert clean_and_assess_quality(make_numbered_documents(spark, [])).isEmpty()
