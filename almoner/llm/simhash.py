"""Near-duplicate detection with SimHash (Charikar, 2002) and an inverted index on bytes.

Fingerprints within Hamming distance d match in at least 8 - d of their 8 bytes. An inverted index
from (position, byte) to fingerprints counts the bytes that each pair shares, and only candidate
pairs that reach this minimum are verified.

A single index has just 2,048 posting lists, which would grow with the corpus, so it is partitioned
into cells. At least half of a pair's shared bytes fall in the same half of the fingerprint, so each
value of each such byte combination is a cell key. Each cell indexes the positions not in its key.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from almoner.llm.columns import row_key, select_rows_by_key, text_or_empty
from almoner.llm.workers import (
    make_batch_udf,
    positions_within_runs,
    ship_library,
    slice_by_size,
)
from almoner.operators.graph import connected_components
from almoner.operators.joins import lookup
from almoner.scratch import materialize

HASH_SEED = 42
FINGERPRINT_BYTES = 8
# Larger cells are split into parts of about this size. Each pair of parts is compared in one tile.
PART_ROWS = 2048
_SHINGLES_PER_BATCH = 2**16 - 1
_PAIRS_PER_BATCH = 2**20


def near_duplicate_groups(
    docs_df: DataFrame, *, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Group documents into connected components of similar fingerprints.

    Fingerprints match if at most `max_distance` bits differ. Returns one row per input row:
    ``doc_id``, the 64-bit ``fingerprint``, the group's smallest id as ``component_id``, and a
    ``row_key``. A text that is null or has no words gets fingerprint 0, which is matched as usual.
    Rows with a null id are matched too; a group of only such rows has a null ``component_id``.
    """
    fingerprints_df, representatives_df = _find_group_representatives(
        docs_df, shingle_words, max_distance
    )
    return lookup(
        fingerprints_df, representatives_df, "fingerprint", spread_by="row_key"
    ).select(
        "doc_id", "fingerprint", F.col("leader.doc_id").alias("component_id"), "row_key"
    )


def drop_near_duplicates(
    docs_df: DataFrame, *, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep exactly one row per group in `near_duplicate_groups`: the smallest id, nulls last."""
    _, representatives_df = _find_group_representatives(
        docs_df, shingle_words, max_distance
    )
    retained_keys_df = (
        representatives_df.select("leader.row_key")
        .distinct()
        .withColumn("copies", F.lit(1))
    )
    return select_rows_by_key(docs_df, row_key("text"), retained_keys_df)


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Compute the SimHash: the bits set in over half of the word shingles' XXH64 hashes.

    Only ASCII letters are lowercased. A text with too few words is treated as a single shingle.
    """
    words = text.lower().split()
    shifted = (
        islice(words, shift, None) for shift in range(min(shingle_words, len(words)))
    )
    hashes = map(xxh64_intdigest, map(b" ".join, zip(*shifted)), repeat(HASH_SEED))
    bit_counts = np.zeros(64, np.int64)
    num_shingles = 0
    while len(batch := np.fromiter(islice(hashes, _SHINGLES_PER_BATCH), "<u8")):
        bit_counts += (
            np.unpackbits(batch.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
        num_shingles += len(batch)
    return int.from_bytes(
        np.packbits(2 * bit_counts > num_shingles), "little", signed=True
    )


def link_fingerprints(fingerprints_df: DataFrame, max_distance: int) -> DataFrame:
    """Return edges ``(a, b)`` that connect distinct fingerprints within `max_distance` bits.

    Each task drops redundant edges while preserving connectivity, so dense groups yield few edges.
    """
    if not 0 <= max_distance <= FINGERPRINT_BYTES - 2:
        raise ValueError(f"max_distance must be from 0 to {FINGERPRINT_BYTES - 2}")
    ship_library(fingerprints_df.sparkSession)
    entries_df = fingerprints_df.select(
        "fingerprint", F.explode(_cell_masks(max_distance)).alias("mask")
    )
    entries_df = entries_df.withColumn("cell", F.expr("fingerprint & mask"))
    oversized_cells_df = (
        entries_df.groupBy("mask", "cell")
        .agg(F.expr(f"ceil(count(*) / {PART_ROWS}) AS parts"))
        .where("parts > 1")
    )
    tiled_df = (
        entries_df.join(materialize(oversized_cells_df), ["mask", "cell"], "left")
        .fillna({"parts": 1})
        .withColumn("own", F.expr("pmod(xxhash64(fingerprint), parts)"))
        .withColumn("other", F.expr("explode(sequence(0, parts - 1))"))
        .withColumn("tile", F.expr("least(own, other) * parts + greatest(own, other)"))
    )
    return (
        tiled_df.select("mask", "cell", "tile", "fingerprint")
        .repartition("mask", "cell", "tile")
        .sortWithinPartitions("mask", "cell", "tile")
        .mapInArrow(partial(_link_tiles, max_distance=max_distance), "a long, b long")
        .distinct()
    )


def _find_group_representatives(
    docs_df: DataFrame, shingle_words: int, max_distance: int
) -> tuple[DataFrame, DataFrame]:
    """Return per-row fingerprints and each distinct one's ``leader``: its group's first row."""
    fingerprint_col = _compute_fingerprints(docs_df.sparkSession, shingle_words).alias(
        "fingerprint"
    )
    fingerprints_df = materialize(
        docs_df.select("doc_id", row_key("text"), fingerprint_col)
    )
    sort_key = F.struct(F.isnull("doc_id").alias("nameless"), "doc_id", "row_key")
    distinct_df = materialize(
        fingerprints_df.groupBy("fingerprint").agg(F.min(sort_key).alias("first"))
    )
    components_df = connected_components(link_fingerprints(distinct_df, max_distance))
    components_df = components_df.withColumnRenamed("node", "fingerprint")
    labeled_df = distinct_df.join(components_df, "fingerprint", "left")
    labeled_df = materialize(
        labeled_df.withColumn("component", F.coalesce("component", "fingerprint"))
    )
    first_rows_df = materialize(
        labeled_df.groupBy("component").agg(F.min("first").alias("leader"))
    )
    representatives_df = lookup(
        labeled_df, first_rows_df, "component", spread_by="fingerprint"
    )
    return fingerprints_df, representatives_df.select("fingerprint", "leader")


def _compute_fingerprints(spark: SparkSession, shingle_words: int) -> Column:
    if shingle_words < 1:
        raise ValueError("a shingle has at least one word")

    def fingerprint_batch(texts: pa.Array) -> Iterator[pa.Array]:
        yield pa.array(
            [fingerprint(text.as_py(), shingle_words) for text in texts], pa.int64()
        )

    return make_batch_udf(spark, fingerprint_batch, "long")(
        text_or_empty().cast("binary")
    )


def _min_shared_bytes(max_distance: int) -> int:
    """Return how many bytes a matching pair must share within one half of the fingerprint."""
    return (FINGERPRINT_BYTES - max_distance + 1) // 2


def _cell_masks(max_distance: int) -> Column:
    masks = [
        int.from_bytes(
            bytes(255 * (pos in key_positions) for pos in range(FINGERPRINT_BYTES)),
            "little",
            signed=True,
        )
        for half in (
            range(FINGERPRINT_BYTES // 2),
            range(FINGERPRINT_BYTES // 2, FINGERPRINT_BYTES),
        )
        for key_positions in combinations(half, _min_shared_bytes(max_distance))
    ]
    return F.array(*(F.lit(mask).cast("long") for mask in masks))


def _link_tiles(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    for rows in _rebatch_by_tile(batches):
        if edges := _spanning_edges(_find_similar_pairs(rows, max_distance)):
            yield pa.record_batch(
                [pa.array(endpoints, pa.int64()) for endpoints in zip(*edges)],
                ["a", "b"],
            )


def _find_similar_pairs(
    rows: np.ndarray, max_distance: int
) -> Iterator[tuple[int, int]]:
    """Yield fingerprint pairs that share enough bytes and pass the Hamming distance check."""
    masks = rows[:, 0].astype("<i8")
    fingerprints = rows[:, 3].astype("<i8")
    for a, b, shared_bytes in _count_shared_bytes(
        _tile_numbers(rows), masks, fingerprints
    ):
        is_candidate = (
            shared_bytes + _min_shared_bytes(max_distance)
            >= FINGERPRINT_BYTES - max_distance
        )
        left = fingerprints[a[is_candidate]]
        right = fingerprints[b[is_candidate]]
        is_match = np.bitwise_count((left ^ right).view(np.uint64)) <= max_distance
        yield from zip(left[is_match].tolist(), right[is_match].tolist())


def _rebatch_by_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Rebatch sorted rows so that no tile is split across batches."""
    pending = np.empty((0, 4), np.int64)
    for batch in batches:
        batch_rows = np.column_stack([column.to_numpy() for column in batch.columns])
        rows = np.concatenate([pending, batch_rows])
        tiles = _tile_numbers(rows)
        complete, pending = np.split(rows, [np.searchsorted(tiles, tiles[-1])])
        if len(complete):
            yield complete
    if len(pending):
        yield pending


def _tile_numbers(rows: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum((rows[1:, :3] != rows[:-1, :3]).any(axis=1))])


def _count_shared_bytes(
    tiles: np.ndarray, masks: np.ndarray, fingerprints: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield pairs of row indices that share posting lists in their tile, and how many they share.

    Rows are processed in chunks. Each row is paired with the preceding rows in its posting lists.
    """
    mask_bytes, byte_values = (
        column.view(np.uint8).reshape(-1, FINGERPRINT_BYTES)
        for column in (masks, fingerprints)
    )
    row_ids, positions = np.nonzero(mask_bytes == 0)
    posting_keys = (tiles[row_ids] * FINGERPRINT_BYTES + positions) * 256 + byte_values[
        row_ids, positions
    ]
    order = np.argsort(posting_keys, kind="stable")
    postings = row_ids[order]
    list_starts = np.searchsorted(posting_keys[order], posting_keys).reshape(
        len(fingerprints), -1
    )
    num_preceding = np.argsort(order).reshape(list_starts.shape) - list_starts
    pairs_per_row = num_preceding.sum(axis=1)
    for chunk in slice_by_size(pairs_per_row, _PAIRS_PER_BATCH):
        counts = num_preceding[chunk].ravel()
        left_ids = postings[
            np.repeat(list_starts[chunk], counts) + positions_within_runs(counts)
        ]
        right_ids = np.repeat(np.arange(chunk.start, chunk.stop), pairs_per_row[chunk])
        pairs, shared_bytes = np.unique(
            left_ids * len(fingerprints) + right_ids, return_counts=True
        )
        yield *np.divmod(pairs, len(fingerprints)), shared_bytes


def _spanning_edges(pairs: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    """Build a spanning forest with union-find, skipping pairs that are already connected."""
    parents: dict[int, int] = {}

    def find_root(node: int) -> int:
        while (parent := parents.get(node, node)) != node:
            parents[node] = parents.get(parent, parent)
            node = parent
        return node

    edges = []
    for a, b in pairs:
        if (root_a := find_root(a)) != (root_b := find_root(b)):
            parents[root_a] = root_b
            edges.append((min(a, b), max(a, b)))
    return edges
