from collections import Counter

import pytest

import corpus_pipeline
from almoner.scratch import materialize
from tests.llm.corpora import (
    make_documents,
    make_edge_case_rows,
    generate_text,
    with_clashing_columns,
)
from tests.support import collect_sorted_rows


def collect_ids_per_stage(spark, docs_df) -> list[list[int]]:
    columns, ids_per_stage = docs_df.columns, []
    for _, stage in corpus_pipeline.STAGES:
        assert docs_df.columns == columns
        docs_df = materialize(stage(spark, docs_df, "unused"))
        ids_per_stage.append(
            [doc_id for (doc_id,) in collect_sorted_rows(docs_df, "doc_id")]
        )
    return ids_per_stage


def test_each_stage_removes_expected_documents(spark, tmp_path):
    languages = ["aa", "bb"] * 20
    clean_rows = [
        (n, generate_text(lang, 3000, n), lang, f"site{n % 2}")
        for n, lang in enumerate(languages)
    ]
    dirty_rows = [
        (40, "404 --- 404", "aa", "site0"),
        (41, "Καλημέρα κόσμε", None, "site0"),
        (42, clean_rows[0][1].replace(" ", "\n"), "aa", "site1"),
        (43, f"{clean_rows[1][1]} ettberg", "bb", "site1"),
    ]
    docs_df = make_documents(spark, clean_rows + dirty_rows)
    language_filtered_ids, exact_dedup_ids, near_dedup_ids, mixed_ids, encoded_ids = (
        collect_ids_per_stage(spark, docs_df)
    )
    assert language_filtered_ids == [*range(40), 42, 43]
    assert exact_dedup_ids == [*range(40), 43]
    assert near_dedup_ids == list(range(40))
    assert (
        Counter(mixed_ids) == {n: 2 - n % 2 for n in range(40)}
        and encoded_ids == mixed_ids
    )

    docs_df.write.parquet(str(tmp_path / "documents.parquet"))
    assert collect_sorted_rows(
        corpus_pipeline.run(spark, str(tmp_path)), "doc_id"
    ) == list(zip(encoded_ids))


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_each_stage_handles_edge_case_rows(spark, name, stage):
    rows = make_edge_case_rows()
    ids = collect_sorted_rows(
        stage(spark, with_clashing_columns(make_documents(spark, rows)), "unused"),
        "doc_id",
    )
    assert {(3,), (2**63 - 1,)} <= set(ids) <= {row[:1] for row in rows}


def test_handles_empty_input(spark):
    assert collect_ids_per_stage(spark, make_documents(spark, [])) == [[]] * 5
