"""Tests for model quality on held-out data and for handling of edge cases and missing data."""

from datetime import date, timedelta
from decimal import Decimal

import numpy as np
import pyarrow.parquet as pq
import pytest

from almoner.jobs import identity, learning
from almoner.jobs.identity import linkage
from tests.odd_tables import generate_edge_case_tables
from tests.support import (
    connect_duckdb,
    make_person,
    make_record,
    collect_sorted_rows,
    write_small_source,
    write_tables,
)


@pytest.fixture(scope="module")
def sample(sample_data):
    return str(sample_data / "sf0.01")


def test_imputed_vulnerability_beats_mean_baseline(spark, sample):
    people = learning.impute_vulnerability(spark, sample).toPandas()
    labelled = people.dropna()
    assert people.estimate.between(0, 1).all() and len(labelled) < len(people)
    assert (
        np.sqrt(((labelled.estimate - labelled.observed) ** 2).mean())
        < 0.6 * labelled.observed.std()
    )


def test_imputation_has_no_target_leakage(spark, tmp_path):
    visits = [
        {"visit_id": n, "beneficiary_id": n, "members": 1 + n % 9} for n in range(30)
    ]

    def compute_estimates(own_score: int) -> list:
        scores = [own_score, *(20 * (n % 9) for n in range(1, 30))]
        people = [
            make_person(n, raw_score=Decimal(score)) for n, score in enumerate(scores)
        ]
        source = write_tables(
            tmp_path / str(own_score), beneficiaries=people, home_visits=visits
        )
        return [
            row[2]
            for row in collect_sorted_rows(learning.impute_vulnerability(spark, source))
        ]

    low = compute_estimates(0)
    high = compute_estimates(200)
    assert low[0] == pytest.approx(high[0]) and low != pytest.approx(high)


def test_classifier_predicts_aid_types_of_later_records(spark, sample):
    predictions = learning.classify_aid_type(spark, sample).toPandas()
    has_note_sql = "SELECT aid_id FROM aid_records GROUP BY 1 HAVING arg_max(note NOTNULL, revision)"
    labelled = predictions.merge(connect_duckdb(sample).sql(has_note_sql).df()).dropna()
    assert predictions.confidence.between(0, 1).all() and len(labelled) > 500
    assert (labelled.predicted_type == labelled.known_type).mean() > 0.85


def test_classifier_uses_end_of_long_notes(spark, tmp_path):
    codes = [
        {"code_set": "aid_type", "variant": code, "standard": code} for code in "AB"
    ]
    filler = "nota " * 6000
    records = [
        make_record(1, aid_label="a", note=filler + "leche"),
        make_record(2, aid_label="b", note=filler + "techo"),
        make_record(3, aid_label="?", note=filler + "TECHO."),
    ]
    predictions_df = learning.classify_aid_type(
        spark, write_small_source(tmp_path, records, code_map=codes)
    )
    assert collect_sorted_rows(predictions_df, "aid_id", "predicted_type") == [(3, "B")]


def test_household_segments_have_low_within_cluster_variance(spark, sample):
    features_sql = (
        "SELECT visit_id, members, rooms, income::DOUBLE AS income FROM home_visits"
    )
    visits = learning.segment_households(spark, sample).toPandas()
    visits = visits.merge(connect_duckdb(sample).sql(features_sql).df())
    points = np.c_[
        visits.members, visits.rooms, np.log1p(visits.income), visits.need_count
    ]
    points = points.astype(float)
    points = (points - points.mean(0)) / points.std(0)
    centroids = np.array(
        [points[visits.segment == segment].mean(0) for segment in range(5)]
    )
    distances = ((points[:, None] - centroids) ** 2).sum(2)
    assert (distances.argmin(1) == visits.segment).mean() > 0.97
    assert (
        distances[np.arange(len(points)), visits.segment].sum()
        < 0.45 * (points**2).sum()
    )


def test_forecast_beats_monthly_mean_baseline(spark, sample):
    connection = connect_duckdb(sample)
    connection.register(
        "forecasts", learning.forecast_monthly_demand(spark, sample).toArrow()
    )
    [(error_ratio, min_forecast)] = connection.sql(
        """SELECT sum(abs(forecast - actual)) / sum(abs(baseline - actual)), min(lowest)
           FROM (SELECT sum(forecast) AS forecast, sum(baseline) AS baseline,
                        coalesce(sum(grants), 0) AS actual, min(forecast) AS lowest
                 FROM forecasts NATURAL LEFT JOIN (
                     SELECT place_sk, aid_type, count(*) AS grants,
                            date_trunc('month', granted_on)::DATE AS forecast_month
                     FROM mart_aid GROUP BY ALL)
                 GROUP BY aid_type, forecast_month)"""
    ).fetchall()
    assert error_ratio < 0.8 and min_forecast >= 0


def test_injected_anomalies_rank_highest(spark, tmp_path):
    normal_records = [make_record(n, amount=str(70 + n % 50)) for n in range(10, 400)]
    anomalies = [
        make_record(1, amount="10000", channel="alquiler", beneficiary_id=404),
        make_record(2, amount="0"),
        make_record(3, granted_on=date(2034, 1, 1)),
    ]
    ranked_df = learning.score_unusual_records(
        spark, write_small_source(tmp_path, normal_records + anomalies)
    )
    top_rows = collect_sorted_rows(ranked_df, "rank_no", "aid_id", "main_reason")[:3]
    assert top_rows[0][1] == 1
    assert {row[1:] for row in top_rows[1:]} == {(2, "amount"), (3, "entry_delay")}
    assert collect_sorted_rows(ranked_df, "rank_no") == [(n + 1,) for n in range(393)]


def test_linkage_precision_and_recall_without_document_numbers(spark, sample, tmp_path):
    ground_truth = connect_duckdb(sample).sql(
        """CREATE MACRO digits(x) AS nullif(ltrim(regexp_replace(x, '[^0-9]', '', 'g'), '0'), '');
           SELECT entry_id, list(beneficiary_id) FROM town_rolls t
           JOIN beneficiaries b ON digits(t.document_no) = digits(b.document_no) GROUP BY 1"""
    )
    true_matches = dict(ground_truth.fetchall())
    entries = (
        pq.read_table(f"{sample}/town_rolls.parquet")
        .drop_columns("document_no")
        .to_pylist()
    )
    people = pq.read_table(f"{sample}/beneficiaries.parquet").to_pylist()
    source = write_tables(tmp_path, town_rolls=entries, beneficiaries=people)

    links_df = identity.link_town_rolls(spark, source).where("decision = 'linked'")
    labelled = [
        link
        for link in collect_sorted_rows(links_df, "entry_id", "beneficiary_id")
        if link[0] in true_matches
    ]
    num_correct = sum(
        beneficiary in true_matches[entry] for entry, beneficiary in labelled
    )
    assert num_correct > 0.97 * len(labelled) and num_correct > 0.93 * len(true_matches)


def test_common_name_and_placeholder_document_do_not_link(spark, tmp_path):
    # The people, document numbers and typos are synthetic.
    people = [
        make_person(n, document_no="99", birth_date=date(1900 + n, 1, 2))
        for n in range(120)
    ]
    people += [
        make_person(500, full_name="Íñigo Rarísimo", birth_date=date(1980, 5, 6))
    ]
    entries = [
        {"entry_id": 1, "full_name": "Paz, Ana", "document_no": "99"},
        {"entry_id": 2, "full_name": "RARISMO,  inigo", "born": "06/05/1980"},
        {"entry_id": 3},
    ]
    source = write_tables(tmp_path, beneficiaries=people, town_rolls=entries * 2)
    links = [
        link[:3]
        for link in collect_sorted_rows(identity.link_town_rolls(spark, source))
    ]
    assert links == [(1, None, "new"), (2, 500, "linked"), (3, None, "new")]


@pytest.mark.parametrize("sign", [1, -1])
def test_linkage_tolerates_typos_and_sends_ties_to_review_for_any_id_order(
    spark, tmp_path, sign
):
    # The people, document numbers and typos are synthetic. 300 people share the same name.
    people = [
        make_person(
            sign * n,
            document_no=str(20_000_000 + 104_729 * n),
            birth_date=date(1700 + n, 1, 2),
        )
        for n in range(1, 301)
    ]
    ambiguous_fields = {"full_name": "Rosa Quiroga", "birth_date": date(1980, 5, 6)}
    people += [
        make_person(sign * n, document_no=str(n) * 3, **ambiguous_fields)
        for n in (401, 402)
    ]
    duplicate_fields = {"full_name": "Lino Yapura", "document_no": "31999555"}
    people += [make_person(sign * n, **duplicate_fields) for n in (501, 502)]
    entries = [
        {
            "entry_id": 1,
            "full_name": "Paz, Ana",
            "document_no": "35.709.351",
            "born": "x/x/1850",
        },
        {"entry_id": 2, "full_name": "Rosa Quiroga", "born": "06/05/1980"},
        {"entry_id": 3, "full_name": "Rosa Quiroga", "document_no": "402402402"},
        {"entry_id": 4, **duplicate_fields},
    ]
    source = write_tables(tmp_path, beneficiaries=people, town_rolls=entries)
    links = identity.link_town_rolls(spark, source)
    links = collect_sorted_rows(links, "entry_id", "decision", "abs(beneficiary_id)")
    assert [link[1] for link in links] == ["linked", "review", "linked", "linked"]
    assert (links[0][2], links[2][2]) == (150, 402)


def test_candidate_pairs_stay_bounded_for_common_name(spark, tmp_path, monkeypatch):
    # The people are synthetic.
    birth_dates = [date(1950, 1, 1) + timedelta(days=11 * n) for n in range(1500)]
    people = [make_person(n, birth_date=day) for n, day in enumerate(birth_dates)]
    entries = [
        {"entry_id": n, "full_name": "Ana Paz", "born": str(birth_dates[n])}
        for n in range(1500)
    ]
    pair_counts = []
    original_propose = linkage._propose

    def propose_spy(*args):
        candidates_df, rarities = original_propose(*args)
        pair_counts.append(candidates_df.count())
        return candidates_df, rarities

    monkeypatch.setattr(linkage, "_propose", propose_spy)
    source = write_tables(tmp_path, beneficiaries=people, town_rolls=entries)
    links_df = identity.link_town_rolls(spark, source)
    assert (
        set(collect_sorted_rows(links_df, "entry_id = beneficiary_id")) == {(True,)}
        and pair_counts[0] < 20 * 1500
    )


def test_imputation_uses_rare_features(spark, tmp_path):
    common_needs = [f"need {n}" for n in range(40)]
    visits = [
        {
            "visit_id": n,
            "beneficiary_id": n,
            "needs": common_needs + ["shelter"] * (n < 20),
        }
        for n in range(60)
    ]
    people = [
        make_person(n, raw_score=Decimal(180 if n < 20 else 20)) for n in range(60)
    ]
    source = write_tables(tmp_path, beneficiaries=people, home_visits=visits)
    errors = collect_sorted_rows(
        learning.impute_vulnerability(spark, source), "abs(estimate - observed)"
    )
    assert max(errors)[0] < 0.05


def test_anomaly_scores_ignore_duplicates_and_superseded_revisions(spark, tmp_path):
    records = [make_record(n, 2, beneficiary_id=n) for n in range(200)]
    people = [make_person(n) for n in range(200)]

    def compute_scores(dir_name: str, extra_records: list[dict]) -> list:
        source = write_small_source(
            tmp_path / dir_name, records + extra_records, beneficiaries=people
        )
        return collect_sorted_rows(learning.score_unusual_records(spark, source))

    redundant_records = records[-1:] * 3 + [make_record(199, beneficiary_id=199)]
    assert compute_scores("resent", redundant_records) == compute_scores("once", [])


def test_forecast_tracks_steep_growth(spark, tmp_path):
    months = [date(2021, n, 1) for n in range(1, 13)] * 10
    months += [month.replace(year=2022) for month in months] * 9
    defaults = {"revision": 1, "place_sk": 1, "aid_type": "RENT"}
    facts = [
        {"aid_id": n, "granted_on": month, **defaults} for n, month in enumerate(months)
    ]
    forecast_df = learning.forecast_monthly_demand(
        spark, write_tables(tmp_path, mart_aid=facts)
    )
    assert collect_sorted_rows(forecast_df, "avg(forecast)") == [
        (pytest.approx(90, rel=0.02),)
    ]


def test_segmentation_logs_non_convergence(spark, sample, caplog):
    learning.segment_households(spark, sample, max_passes=1)
    assert "had not settled after 1 passes" in caplog.text


@pytest.mark.parametrize("copies", [1, 6])
def test_models_handle_identical_training_examples(spark, tmp_path, copies):
    visit = {"members": 2, "rooms": 1, "income": Decimal("0.1")}
    source = write_small_source(
        tmp_path,
        [*(make_record(n) for n in range(copies)), make_record(99, aid_label=None)],
        beneficiaries=[make_person(n) for n in range(copies)],
        home_visits=[
            {"visit_id": n, "beneficiary_id": n, **visit} for n in range(copies)
        ],
    )
    assert collect_sorted_rows(learning.classify_aid_type(spark, source)) == [
        (99, None, "RENT", 1.0)
    ]
    assert (
        collect_sorted_rows(learning.segment_households(spark, source), "segment")
        == [(0,)] * copies
    )
    assert (
        collect_sorted_rows(learning.impute_vulnerability(spark, source), "estimate")
        == [(0.5,)] * copies
    )


@pytest.mark.parametrize(
    "job, is_sound",
    [
        (learning.impute_vulnerability, "estimate BETWEEN 0 AND 1"),
        (
            learning.classify_aid_type,
            "predicted_type <> '' AND confidence BETWEEN 0 AND 1",
        ),
        (learning.segment_households, "segment BETWEEN 0 AND 4"),
        (learning.forecast_monthly_demand, "forecast BETWEEN 0 AND 100"),
        (learning.score_unusual_records, "abs(score) < 100 AND main_reason <> ''"),
        (identity.link_town_rolls, "probability BETWEEN 0 AND 1"),
    ],
)
def test_models_handle_edge_case_and_empty_tables(spark, tmp_path, job, is_sound):
    edge_case_df = job(
        spark, write_tables(tmp_path / "odd", **generate_edge_case_tables(seed=1))
    )
    assert set(collect_sorted_rows(edge_case_df, is_sound)) == {(True,)}
    empty_df = job(spark, write_tables(tmp_path / "empty"))
    assert empty_df.isEmpty() and empty_df.dtypes == edge_case_df.dtypes
