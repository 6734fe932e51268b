from collections import Counter
from itertools import groupby

import duckdb
from hypothesis import given, settings
from hypothesis import strategies as st

from almoner.sources.paging import (
    HistogramBucket,
    build_page_predicates,
    compute_page_boundaries,
)

clustered_keys = st.one_of(st.integers(-30, 30), st.integers(-(2**63), 2**63 - 1))


@given(
    st.lists(clustered_keys, min_size=1, max_size=120).map(sorted), st.integers(1, 40)
)
@settings(deadline=None, database=None)
def test_page_size_and_page_count_are_bounded(keys, page_rows):
    def build_histogram(bucket: HistogramBucket, width: int) -> list[HistogramBucket]:
        bucket_keys = (key for key in keys if bucket.first <= key <= bucket.last)
        groups = (
            list(group) for _, group in groupby(bucket_keys, lambda key: key // width)
        )
        return [HistogramBucket(group[0], group[-1], len(group)) for group in groups]

    boundaries = compute_page_boundaries(
        HistogramBucket(keys[0], keys[-1], len(keys)), build_histogram, page_rows
    )
    pages = [
        list(page)
        for _, page in groupby(keys, lambda key: sum(key >= b for b in boundaries))
    ]
    assert all(len(page) <= page_rows or len(set(page)) == 1 for page in pages)
    assert len(pages) == len(boundaries) + 1 <= 2 * len(keys) // page_rows + 1


def test_every_key_matches_exactly_one_page_predicate():
    keys_sql = "unnest([NULL, -99, -5, -4, 9, 10, 99]) keys(k)"
    for boundaries in ([], [10], [-5, 0, 10]):
        queries = (
            f"SELECT k FROM {keys_sql} WHERE {predicate}"
            for predicate in build_page_predicates("k", boundaries)
        )
        match_counts = Counter(duckdb.sql(" UNION ALL ".join(queries)).fetchall())
        assert list(match_counts.values()) == [1] * 7
