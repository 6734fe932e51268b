"""Check that nearest-neighbor searches match a brute-force comparison of all pairs."""

import math
import random

import pytest

from almoner.operators.nearest import nearest_site, nearest_spelling
from tests.support import make_df, collect_sorted_rows


def edit_distance(source: str, target: str) -> int:
    row = list(range(len(target) + 1))
    for i, a in enumerate(source, 1):
        prev_row, row = row, [i]
        for j, b in enumerate(target, 1):
            row.append(min(prev_row[j] + 1, row[-1] + 1, prev_row[j - 1] + (a != b)))
    return row[-1]


@pytest.mark.parametrize("max_edits", [0, 1, 2, 3])
def test_nearest_spelling_matches_brute_force(spark, max_edits):
    rng = random.Random(max_edits)
    texts = ["".join(rng.choices("AB Ñ😀", k=rng.randrange(11))) for _ in range(560)]
    queries = texts[:500]
    candidates = list(enumerate(texts[500:] + texts[550:]))

    expected = []
    for text in sorted(set(queries) - {""}):
        distances = [(edit_distance(text, name), n) for n, name in candidates if name]
        min_distance, best_id = min(distances)
        if min_distance <= max_edits:
            tie_count = sum(distance == min_distance for distance, _ in distances)
            expected.append((text, min_distance, best_id, tie_count, tie_count == 1))

    result_df = nearest_spelling(
        make_df(spark, "name string", [(None,), *zip(queries)]),
        make_df(spark, "id int, name string", candidates),
        "name",
        "id",
        max_edits,
    )
    assert collect_sorted_rows(result_df) == expected


def great_circle_km(point_a: tuple, point_b: tuple) -> float:
    def to_unit_vector(lat, lon):
        lat, lon = math.radians(lat), math.radians(lon)
        return (
            math.cos(lat) * math.cos(lon),
            math.cos(lat) * math.sin(lon),
            math.sin(lat),
        )

    return (
        2
        * 6371
        * math.asin(math.dist(to_unit_vector(*point_a), to_unit_vector(*point_b)) / 2)
    )


def test_nearest_site_matches_brute_force_including_pole_and_date_line(spark):
    rng = random.Random(0)

    def sample_coordinates() -> tuple[float, float]:
        near_pole = rng.uniform(89.3, 90), rng.uniform(-180, 180)
        near_date_line = rng.uniform(-0.6, 0.6), rng.choice([-1, 1]) * rng.uniform(
            179.4, 180
        )
        inland = rng.uniform(-25, -24), rng.uniform(-66, -64)
        return rng.choice([near_pole, near_date_line, inland])

    points = list(enumerate(sample_coordinates() for _ in range(400)))
    sites = list(enumerate([sample_coordinates() for _ in range(30)] * 2))
    expected = []
    for n, point in points:
        distance, site_id = min(
            (great_circle_km(point, coords), site_id) for site_id, coords in sites
        )
        expected.append(
            (n, site_id, pytest.approx(distance)) if distance <= 25 else (n, None, None)
        )

    result_df = nearest_site(
        make_df(
            spark,
            "id int, lat double, lon double",
            [(n, *coords) for n, coords in points],
        ),
        make_df(
            spark,
            "site int, lat double, lon double",
            [(n, *coords) for n, coords in sites],
        ),
        "site",
        25.0,
    )
    assert collect_sorted_rows(result_df, "id", "site", "distance_km") == expected
