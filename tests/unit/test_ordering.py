"""Check that operators for very large groups match a standard window function or sort."""

import math
import random
from decimal import Decimal
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from almoner.operators.ordering import rank_descending, with_positions, with_previous
from almoner.operators.quantiles import exact_quantile
from almoner.operators.subtotals import cube, rollup, compute_subtotals
from tests.support import make_df, collect_sorted_rows


@pytest.fixture
def rows(spark, as_if_large):
    rng = random.Random(0)
    groups = ["hot"] * 200 + [None] * 60 + [f"g{n // 3}" for n in range(60)]
    ids = rng.sample(range(-(10**6), 10**6), len(groups))
    values = (rng.choice([0, 0, rng.randrange(50)]) for _ in groups)
    return make_df(spark, "id long, g string, v int", zip(ids, groups, values))


def test_global_positions_match_row_number(rows):
    expected = collect_sorted_rows(
        rows, "id", "row_number() OVER (ORDER BY v DESC, id)", "count(*) OVER ()"
    )
    numbered_df = with_positions(rows, [F.desc("v"), "id"])
    assert collect_sorted_rows(numbered_df, "id", "position", "group_size") == expected


def test_grouped_positions_match_partitioned_row_number(rows):
    row_number_expr = "row_number() OVER (PARTITION BY g ORDER BY v, id)"
    expected = collect_sorted_rows(
        rows, "id", row_number_expr, "count(*) OVER (PARTITION BY g)"
    )
    numbered_df = with_positions(rows, ["v", "id"], group_by=["g"])
    assert collect_sorted_rows(numbered_df, "id", "position", "group_size") == expected


def test_ties_share_a_rank(rows):
    ranked_df = rank_descending(rows, "v", "place", tie_break="id")
    assert collect_sorted_rows(ranked_df, "id", "place") == collect_sorted_rows(
        rows, "id", "rank() OVER (ORDER BY v DESC)"
    )


def test_with_previous_matches_lag_across_ranges_of_skewed_group(rows):
    expected = collect_sorted_rows(
        rows, "id", "lag(id) OVER (PARTITION BY g ORDER BY v, id)"
    )
    assert (
        collect_sorted_rows(
            with_previous(rows, ["g"], ["v", "id"]), "id", "previous.id AS p"
        )
        == expected
    )


@pytest.mark.parametrize("quantile", [Fraction(0), Fraction(1, 2), Fraction(99, 100)])
def test_quantiles_are_exact_beyond_double_precision(spark, quantile):
    rng = random.Random(0)
    step = Decimal("0.0001")
    large_value = Decimal(9 * 10**14)
    groups = {
        None: [rng.randrange(-(10**8), 10**8) * step for _ in range(200)],
        "close": [large_value + n * step for n in range(101)] + [large_value + 10**9],
        "one": [Decimal(-3)],
        "tied": [Decimal(1)] * 5 + [Decimal(2)] * 5,
    }
    df = make_df(
        spark, "g string, v decimal(19,4)", [(g, v) for g in groups for v in groups[g]]
    )
    expected = [
        (g, sorted(v)[max(math.ceil(quantile * len(v)), 1) - 1])
        for g, v in groups.items()
    ]
    assert (
        collect_sorted_rows(exact_quantile(df, ["g"], "v", quantile, "q")) == expected
    )


@pytest.mark.parametrize("levels", [rollup, cube])
def test_subtotals_have_exact_distinct_counts(spark, levels):
    rng = random.Random(0)
    ids = [None, -(2**63), -65, -64, -1, 0, 63, 64, 2**63 - 1]
    records = [
        (rng.choice([None, 1]), rng.randrange(4), rng.choice(ids), n) for n in range(60)
    ]
    df = make_df(spark, "a int, b int, id long, x long", [*records, (7, 7, None, 1)])
    expected_df = getattr(df, levels.__name__)("a", "b").agg(
        F.expr("2 - bit_count(grouping_id()) AS depth"),
        F.count_distinct("id"),
        F.sum("x"),
    )
    subtotals_df = compute_subtotals(df, levels(["a", "b"]), ["x"], "id")
    assert collect_sorted_rows(
        subtotals_df, "a", "b", "depth", "distinct_ids", "x"
    ) == collect_sorted_rows(expected_df)
