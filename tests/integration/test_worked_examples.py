"""Test reports on small datasets against manually calculated results."""

import logging
from datetime import date, timedelta
from decimal import Decimal

import pytest

from almoner.jobs import curation, quality, reports
from tests.support import (
    TOWN,
    day,
    make_person,
    make_record,
    collect_sorted_rows,
    write_small_source,
    write_tables,
)


def make_fact(
    aid_id: int, granted_on: date, amount: int | None, person_sk: int = 1
) -> dict:
    decimal_amount = None if amount is None else Decimal(amount)
    keys = {"aid_id": aid_id, "revision": 1, "person_sk": person_sk, "place_sk": 1}
    return {
        **keys,
        "granted_on": granted_on,
        "aid_type": "RENT",
        "amount": decimal_amount,
    }


def write_small_mart(folder, facts: list[dict], **extra_tables) -> str:
    """Write a mart where surrogate keys 1 and 2 map to person 10 and key 3 to person 30."""
    people = [
        {"person_sk": key, "beneficiary_id": n}
        for key, n in {1: 10, 2: 10, 3: 30}.items()
    ]
    places = [
        {"place_sk": 1, "locality_id": TOWN, "locality": "Town", "department": "North"}
    ]
    return write_tables(
        folder, mart_aid=facts, mart_people=people, mart_places=places, **extra_tables
    )


@pytest.fixture
def mart(tmp_path) -> str:
    """Person 10 has grants in January and December 2023 and January 2024; person 30 has one a year."""
    facts = [
        {**make_fact(1, date(2023, 1, 31), 10), "vulnerability": Decimal("0.2")},
        {
            **make_fact(2, date(2023, 1, 1), 30, person_sk=3),
            "vulnerability": Decimal("0.5"),
        },
        {
            **make_fact(3, date(2023, 12, 1), 60, person_sk=2),
            "vulnerability": Decimal("0.8"),
        },
        make_fact(4, date(2024, 1, 15), 50),
        make_fact(5, date(2024, 3, 1), None, person_sk=3),
    ]
    town = {"locality_id": TOWN, "locality": "Town", "population": 500}
    return write_small_mart(tmp_path, facts, localities=[town])


def test_subtotals_count_person_with_two_surrogate_keys_once(spark, mart):
    totals_df = reports.star_aggregate(spark, mart).where("depth < 2")
    assert collect_sorted_rows(
        totals_df, "grant_year", "grants", "people", "total_amount"
    ) == [
        (None, 5, 2, 150),
        (2023, 3, 2, 100),
        (2024, 2, 2, 50),
    ]


def test_top_recipients_aggregate_across_surrogate_keys(spark, mart):
    recipients_df = reports.top_recipients(spark, mart)
    assert collect_sorted_rows(
        recipients_df, "grant_year", "rank_no", "beneficiary_id", "amount_share"
    ) == [
        (2023, 1, 10, 0.7),
        (2023, 2, 30, 0.3),
        (2024, 1, 10, 1.0),
    ]


def test_assistance_spell_spans_year_boundary(spark, mart):
    spells_df = reports.assistance_spells(spark, mart).where("beneficiary_id = 10")
    assert collect_sorted_rows(
        spells_df, "first_month", "month_count", "total_amount"
    ) == [
        (date(2023, 1, 1), 1, 10),
        (date(2023, 12, 1), 2, 110),
    ]


def test_trend_resets_year_to_date_and_computes_year_over_year_growth(spark, mart):
    trend_df = reports.monthly_spending_trend(spark, mart)
    assert [
        row[1:]
        for row in collect_sorted_rows(
            trend_df, "grant_month", "year_to_date", "growth"
        )
    ] == [
        (40, None),
        (100, None),
        (50, 0.25),
        (50, None),
    ]


def test_coverage_uses_rolling_twelve_month_window(spark, mart):
    coverage_df = reports.rolling_coverage(spark, mart)
    actual = collect_sorted_rows(
        coverage_df, "grant_month", "people_month", "people_year", "per_1000"
    )
    assert [row[1:] for row in actual] == [(2, 2, 4), (1, 2, 4), (1, 1, 2), (1, 2, 4)]


def test_deciles_use_max_vulnerability_per_person(spark, mart):
    deciles_df = reports.targeting_by_decile(spark, mart)
    assert collect_sorted_rows(
        deciles_df, "decile", "string(max_score)", "amount_share"
    ) == [
        (1, "0.50", 0.3),
        (6, "0.80", 0.7),
    ]


def test_vulnerability_is_averaged_over_records_and_not_people(spark, tmp_path):
    people = [
        make_person(1, raw_score=Decimal(29)),
        make_person(2, raw_score=Decimal(250)),
    ]
    records = [
        make_record(1),
        make_record(2),
        make_record(3),
        make_record(4, beneficiary_id=2),
        make_record(5, amount="-1"),
    ]
    source = write_small_source(tmp_path, records, beneficiaries=people)
    [row] = collect_sorted_rows(reports.aid_by_locality_year(spark, source))
    assert row == (TOWN, 2024, "Town", 4, 2, 400, pytest.approx((3 * 0.15 + 1) / 4))


def test_ledger_posts_only_changed_amounts(spark, tmp_path):
    amounts = {1: "10", 2: "10.00", 4: "12.5", 5: "?", 6: "0"}
    revisions = [
        make_record(1, n, changed=9 - n, amount=amount) for n, amount in amounts.items()
    ]
    ledger_df = reports.correction_ledger(
        spark, write_small_source(tmp_path, revisions * 2)
    )
    assert collect_sorted_rows(ledger_df, "revision", "posting", "amount") == [
        (1, "entry", 10),
        (4, "entry", 12.5),
        (4, "reversal", -10),
        (5, "reversal", -12.5),
        (6, "entry", 0),
    ]


def test_aid_between_visits_includes_start_date_and_excludes_end_date(spark, tmp_path):
    columns = "visit_id", "visited_on", "income", "needs"
    visits = [
        (1, date(2024, 1, 1), Decimal(100), ["food", "roof", "roof", None]),
        (2, date(2024, 1, 11), Decimal(999), []),
        (3, date(2024, 1, 11), Decimal(130), ["food", "Roof"]),
        (4, date(2024, 2, 1), Decimal(-1), None),
    ]
    facts = [
        make_fact(1, date(2023, 12, 31), 1),
        make_fact(2, date(2024, 1, 1), 20),
        make_fact(3, date(2024, 1, 10), 300, person_sk=2),
        make_fact(4, date(2024, 1, 11), None),
        make_fact(5, date(2024, 2, 1), 4000),
    ]
    rows = [dict(zip(columns, visit), beneficiary_id=10) for visit in visits]
    source = write_small_mart(tmp_path, facts, home_visits=rows)
    assert collect_sorted_rows(reports.aid_between_visits(spark, source)) == [
        (3, 10, 1, 10, 2, 320, 30, 1, 1),
        (4, 10, 3, 21, 1, 0, None, None, None),
    ]


def test_lookback_coverage_counts_only_late_rows(spark, tmp_path):
    delays = [*[0] * 96, 1, 2, 3, 4, 100]
    records = [
        make_record(n, arrived_at=day(1) + timedelta(hours=h))
        for n, h in enumerate(delays)
    ]
    actual = collect_sorted_rows(
        quality.lookback_coverage(spark, write_small_source(tmp_path, records))
    )
    assert actual == [(2, 1, 0.25), (4, 2, 0.75), (128, 1, 1.0)]


def test_suggests_no_code_for_missing_value_placeholders_or_ties(spark, tmp_path):
    variants = {"SAL": "MEDICINE", "PAN": "FOOD", "PANES": "FOOD", "PAZ": "OTHER"}
    codes = [
        {"code_set": "aid_type", "variant": v, "standard": s}
        for v, s in variants.items()
    ]
    records = [
        make_record(n, aid_label=label)
        for n, label in enumerate(["s/d", "pane", "pax"])
    ]
    suggestions_df = curation.suggest_code_mappings(
        spark, write_small_source(tmp_path, records, code_map=codes)
    )
    assert collect_sorted_rows(suggestions_df, "variant", "standard", "candidates") == [
        ("PANE", "FOOD", 2),
        ("PAX", None, 2),
    ]


def test_reconciliation_logs_source_and_mart_totals(spark, tmp_path, caplog):
    records = [
        make_record(1, changed=None),
        make_record(2, changed=None, amount="0.0001"),
    ]
    source = write_small_source(
        tmp_path, records, mart_aid=[make_fact(1, date(2024, 1, 1), 99)]
    )
    with caplog.at_level(logging.INFO, "almoner"):
        findings_df = quality.reconcile_source_and_mart(spark, source)
    assert dict(collect_sorted_rows(findings_df, "aid_id", "finding")) == {
        1: "amount_differs",
        2: "missing",
    }
    [totals] = (
        entry.args for entry in caplog.records if entry.name.startswith("almoner")
    )
    assert list(totals.values()) == [2, Decimal("100.0001"), 1, 99]
