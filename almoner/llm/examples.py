"""Labelled texts, encoded once and stored in size-bounded shards for reuse across epochs."""

from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from almoner.llm.columns import text_or_empty
from almoner.llm.convnet import (
    ROWS_PER_WORD,
    Texts,
    nonzero_row_indices,
    hash_vocabulary,
)
from almoner.llm.language import LanguageModel
from almoner.llm.letters import split_words
from almoner.llm.workers import chunk_texts, ship_library
from almoner.operators.versions import deduplicate_by_key
from almoner.scratch import materialize, materialize_with_metrics

# Size of the bitmap that filters out most unlabelled texts before the join with the labels.
FILTER_BITS = 2**24
# Tables are summed in bands of this many rows, so no task receives an entire large table.
BAND_ROWS = 2**15

_ARRAYS = ("rows", "entries", "lengths", "toxic", "spoken")
_WORD_TYPE = pa.binary(4 * ROWS_PER_WORD)
_BAND_SCHEMA = "name array<long>, start long, rows binary, values binary"


class Shard(NamedTuple):
    """Encoded texts with their toxicity labels and detected languages."""

    texts: Texts
    toxic: np.ndarray
    spoken: np.ndarray

    def where(self, mask: np.ndarray) -> "Shard":
        indices = np.flatnonzero(mask)
        return Shard(
            self.texts.take(indices), self.toxic[indices], self.spoken[indices]
        )


def store_examples(
    docs: DataFrame,
    labels: DataFrame,
    lang_model: LanguageModel,
    num_buckets: int,
    shard_bytes: int,
) -> DataFrame:
    """Encode and store distinct labelled texts, one row per shard of about `shard_bytes` of text.

    A text's hash determines its shard and position, regardless of the input partitioning.
    """
    doc_labels = (
        labels.where("doc_id IS NOT NULL AND CAST(toxic AS INT) IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.expr("max(CAST(toxic AS INT)) AS toxic"))
    )
    texts = _prefilter_labelled(
        docs.select("doc_id", text_or_empty().alias("text")), doc_labels
    )
    texts = texts.selectExpr("*", "unhex(sha2(text, 256)) AS digest")
    digest_labels, metrics = materialize_with_metrics(
        texts.selectExpr("doc_id", "digest", "octet_length(text) AS size")
        .join(doc_labels, "doc_id")
        .groupBy("digest", "size")
        .agg(F.min("doc_id").alias("doc_id"), F.max("toxic").alias("toxic")),
        total="coalesce(sum(size + length(digest)), 0)",
    )

    def encode_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("draw")
        parts = []
        offset = 0
        for chunk in chunk_texts(shard["text"], lang_model.chunk_bytes):
            words = split_words(chunk)
            rows = hash_vocabulary(words, num_buckets)
            lang_ids = lang_model.whole_text_labels(words)
            parts.append(
                (rows, offset + words.entries.astype(np.int32), words.counts, lang_ids)
            )
            offset += len(rows)
        rows, word_ids, lengths, lang_ids = map(np.concatenate, zip(*parts))
        parts.clear()
        rows, inverse_indices = _deduplicate_words(rows)
        arrays = (
            rows,
            inverse_indices[word_ids],
            lengths,
            shard["toxic"].to_numpy(),
            lang_ids,
        )
        return pa.table([[_pack(array)] for array in arrays], list(_ARRAYS))

    ship_library(docs.sparkSession)
    num_shards = 1 + metrics["total"] // shard_bytes
    join_keys = ["doc_id", "digest"]
    return materialize(
        deduplicate_by_key(texts, join_keys)
        .join(digest_labels, join_keys)
        .selectExpr("text", "toxic", "xxhash64(digest) AS draw")
        .withColumn("shard", F.pmod("draw", F.lit(num_shards)).cast("int"))
        .repartitionById(num_shards, "shard")
        .groupBy("shard")
        .applyInArrow(encode_shard, ", ".join(f"{name} binary" for name in _ARRAYS))
    )


def sum_over_shards(
    examples: DataFrame,
    map_func: Callable[[Shard], Iterator[tuple[list[int], np.ndarray]]],
) -> Iterator[tuple[list[int], np.ndarray, np.ndarray]]:
    """Sum the integer tables that `map_func` yields for each shard, grouped by name.

    Yields (name, row indices, flattened row values) for each band. All-zero rows are never shuffled
    or collected.
    """

    def compute_bands(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for encoded_shard in (row for batch in batches for row in zip(*batch.columns)):
            for name, table in map_func(_decode_shard(encoded_shard)):
                for start in range(0, len(table), BAND_ROWS):
                    band = table[start : start + BAND_ROWS]
                    if len(indices := nonzero_row_indices(band)):
                        yield _build_band_batch(name, start, indices, band[indices])

    sums_rdd = (
        examples.mapInArrow(compute_bands, _BAND_SCHEMA)
        .groupBy("name", "start")
        .applyInArrow(_add, _BAND_SCHEMA)
        .rdd
    )
    sums = sums_rdd.collect()
    # Clean up now so that shuffle files don't accumulate across training passes.
    sums_rdd.cleanShuffleDependencies(blocking=True)
    for name, start, indices, values in sums:
        indices = _unpack(indices)
        yield name, start + indices, _unpack(values).reshape(len(indices), -1)


def _prefilter_labelled(texts: DataFrame, labels: DataFrame) -> DataFrame:
    """Select labelled texts with a single-hash Bloom filter on id. May include false positives."""
    slot = f"pmod(xxhash64(doc_id), {FILTER_BITS})"
    word_index = f"{slot} div 64 AS word"
    bit_mask = f"shiftleft(1L, int({slot} % 64))"
    ids = labels.select(
        F.col("doc_id").try_cast(texts.schema["doc_id"].dataType).alias("doc_id")
    )
    bitmap = ids.groupBy(F.expr(word_index)).agg(F.expr(f"bit_or({bit_mask}) AS bits"))
    candidates = texts.selectExpr("*", word_index).join(F.broadcast(bitmap), "word")
    return candidates.where(f"(bits & {bit_mask}) <> 0").select(*texts.columns)


def _deduplicate_words(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct rows of embedding indices and each input word's index into them."""
    words = pa.Array.from_buffers(
        _WORD_TYPE, len(rows), [None, pa.py_buffer(rows.ravel())]
    )
    encoded = words.dictionary_encode()
    inverse_indices = encoded.indices.to_numpy()
    unique_indices = np.empty(len(encoded.dictionary), np.int64)
    unique_indices[inverse_indices] = np.arange(len(inverse_indices))
    return rows.take(unique_indices, axis=0), inverse_indices


def _decode_shard(encoded: Sequence[pa.Scalar]) -> Shard:
    rows, word_ids, lengths, toxic, lang_ids = (
        _unpack(array.as_buffer()) for array in encoded
    )
    texts = Texts(
        rows.reshape(-1, ROWS_PER_WORD), np.split(word_ids, np.cumsum(lengths)[:-1])
    )
    return Shard(texts, toxic, lang_ids)


def _add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = None
    for band in (row for batch in batches for row in batch.to_pylist()):
        indices = _unpack(band["rows"])
        values = _unpack(band["values"]).reshape(len(indices), -1)
        if total is None:
            total = np.zeros((BAND_ROWS, values.shape[1]), np.int32)
        total[indices] += values
    if len(indices := nonzero_row_indices(total)):
        yield _build_band_batch(band["name"], band["start"], indices, total[indices])


def _build_band_batch(
    name: list[int], start: int, indices: np.ndarray, values: np.ndarray
) -> pa.RecordBatch:
    band = {
        "name": name,
        "start": start,
        "rows": _pack(indices),
        "values": _pack(values),
    }
    return pa.RecordBatch.from_pylist([band])


def _pack(array: np.ndarray) -> bytes:
    return array.astype(np.int32, copy=False).tobytes()


def _unpack(packed: bytes | pa.Buffer) -> np.ndarray:
    return np.frombuffer(packed, np.int32)
