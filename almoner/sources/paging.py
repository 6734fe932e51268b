"""Split a database table into pages of bounded size by ranges of an integer key.

Ids are very sparse, so equal-width ranges would give a few huge pages and many empty ones, while
``OFFSET`` would rescan the table for each page. Instead, the database computes a coarse histogram
of the keys, and only oversized buckets are split further.
"""

from collections.abc import Callable, Iterator
from itertools import pairwise
from typing import NamedTuple

MAX_BUCKETS = 512


class HistogramBucket(NamedTuple):
    """The minimum key, maximum key and row count of a key range."""

    first: int
    last: int
    rows: int


# Counts a bucket's rows in sub-ranges of the given width.
Histogram = Callable[[HistogramBucket, int], list[HistogramBucket]]


def compute_page_boundaries(
    root_bucket: HistogramBucket, histogram: Histogram, page_rows: int
) -> list[int]:
    """Return the keys at which a new page starts. Only a single-key page can exceed `page_rows`."""
    boundaries, rows_in_page = [], 0
    for bucket in _split_bucket(root_bucket, histogram, page_rows):
        if rows_in_page and rows_in_page + bucket.rows > page_rows:
            boundaries.append(bucket.first)
            rows_in_page = 0
        rows_in_page += bucket.rows
    return boundaries


def build_page_predicates(key_column: str, boundaries: list[int]) -> list[str]:
    """Build one SQL predicate per page. Every key, even a null or new one, matches exactly one."""
    if not boundaries:
        return ["1 = 1"]
    inner_predicates = [
        f"{key_column} >= {start} AND {key_column} < {end}"
        for start, end in pairwise(boundaries)
    ]
    return [
        f"({key_column} < {boundaries[0]} OR {key_column} IS NULL)",
        *inner_predicates,
        f"{key_column} >= {boundaries[-1]}",
    ]


def _split_bucket(
    bucket: HistogramBucket, histogram: Histogram, page_rows: int
) -> Iterator[HistogramBucket]:
    if bucket.rows <= page_rows or bucket.first == bucket.last:
        yield bucket
        return
    num_buckets = min(MAX_BUCKETS, 4 * (bucket.rows // page_rows + 1))
    width = max(1, (bucket.last - bucket.first) // num_buckets)
    for sub_bucket in sorted(histogram(bucket, width)):
        yield from _split_bucket(sub_bucket, histogram, page_rows)
