"""Tests that approximate aggregations stay within their documented error bounds."""

from bisect import bisect_left, bisect_right
from collections import defaultdict
from datetime import date
from decimal import Decimal

import pytest

from almoner.jobs import quality, reports
from tests.odd_tables import generate_edge_case_tables
from tests.support import make_record, collect_sorted_rows, write_tables

FACTS = generate_edge_case_tables(seed=1)["mart_aid"] + [
    {
        "aid_id": 10_000 + n,
        "person_sk": n * n % 30_011,
        "place_sk": n % 3,
        "granted_on": date(2020 + n % 2, 6, 1),
        "aid_type": "LONG" if n < 2000 else "PLAIN",
        "amount": Decimal(9 * 10**14 if n < 2000 else 0)
        + Decimal(n * 7 % 9973) / 10_000,
    }
    for n in range(40_000)
]


@pytest.fixture(scope="module")
def mart(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("mart"), mart_aid=FACTS)


def test_approx_people_reached_is_within_tolerance(spark, mart):
    groups = defaultdict(list)
    for fact in FACTS:
        if None not in (fact["person_sk"], fact["place_sk"], fact["granted_on"]):
            place = fact["place_sk"]
            year = fact["granted_on"].year
            grains = (
                ("place_year", place, year),
                ("place", place, None),
                ("year", None, year),
            )
            for grain in (*grains, ("all", None, None)):
                groups[grain].append(fact["person_sk"])

    actual = {
        row[:3]: row[3:]
        for row in collect_sorted_rows(reports.approx_people_reached(spark, mart))
    }
    assert actual == {
        grain: (len(people), pytest.approx(len(set(people)), rel=0.05, abs=2))
        for grain, people in groups.items()
    }


def test_approx_quantiles_are_input_values_within_rank_tolerance(spark, mart):
    groups = defaultdict(list)
    for fact in FACTS:
        if None not in (fact["amount"], fact["granted_on"]):
            groups[fact["aid_type"], fact["granted_on"].year].append(fact["amount"])

    actual = collect_sorted_rows(reports.approx_amount_quantiles(spark, mart))
    assert {row[:2]: row[2] for row in actual} == {
        key: len(rows) for key, rows in groups.items()
    }
    for aid_type, year, n, *estimates in actual:
        amounts = sorted(groups[aid_type, year])
        tolerance = 0.002 * n + 1
        assert estimates == sorted(estimates)
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            min_rank = bisect_left(amounts, estimate) + 1
            max_rank = bisect_right(amounts, estimate)
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= quantile * n <= max_rank + tolerance
            )


def test_approx_frequent_values_handles_long_tail(spark, tmp_path):
    amounts = (
        ["early"] * 40 + [str(n) for n in range(19_901)] + ["rare"] * 19 + ["late"] * 40
    )
    rows = (
        make_record(n, amount=text, aid_label=None) for n, text in enumerate(amounts)
    )
    result_df = quality.approx_frequent_values(
        spark, write_tables(tmp_path, aid_records=rows)
    )
    assert collect_sorted_rows(result_df) == [
        ("amount", "early", 40),
        ("amount", "late", 40),
        ("beneficiary_id", "1", 20_000),
    ]


def test_empty_mart_returns_no_estimates(spark, tmp_path):
    assert reports.approx_people_reached(spark, str(tmp_path)).isEmpty()
    assert reports.approx_amount_quantiles(spark, str(tmp_path)).isEmpty()
