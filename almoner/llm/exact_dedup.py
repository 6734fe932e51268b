"""Exact deduplication using Grace hashing. Matches compare full content, never just a hash.

Records are spilled to the shared directory and partitioned into buckets by hash prefix. Each bucket
is processed with a bounded open-addressing hash table. Overflow records are spilled again and
repartitioned by a longer prefix until every bucket fits.

Duplicates within a batch are merged before the shuffle to limit skew. A text that makes up a third
of the corpus reaches its bucket once per batch and uses one table entry, while its document ids
stay in the spill files.
"""

from collections.abc import Iterator
from functools import partial, reduce

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from xxhash import xxh3_64_intdigest

from almoner.llm.columns import row_key, select_rows_by_key, text_or_empty
from almoner.llm.workers import ship_library, slice_by_size
from almoner.scratch import materialize, materialize_with_metrics, materialize_result
from almoner.sizes import get_shuffle_partitions

TABLE_BYTES = 16 << 20
# Estimated overhead per table entry, excluding its content.
ENTRY_BYTES = 256
HASH_BITS = 63
# A bucket that overflows is split into 16 sub-buckets.
SPLIT_BITS = 4
BUCKETS_PER_TASK = 16

# One distinct content value and the ids of its duplicates within a batch. The remaining fields
# describe the top-ranked duplicate.
_RECORD = pa.schema(
    {
        "hash": pa.int64(),
        "content": pa.binary(),
        "members": pa.list_(pa.int64()),
        "doc_id": pa.int64(),
        "code_points": pa.int32(),
        "row_key": pa.string(),
    }
)


class ContentTable:
    """A linear-probing hash table that rejects new content once it holds `room` bytes."""

    def __init__(self, room: int):
        self._room = room
        self._slots: list[tuple | None] = [None] * (2 * (room // ENTRY_BYTES) + 3)

    def label(self, content_hash: int, content: bytes, new_label: int) -> int | None:
        """Return the content's label. If absent, insert `new_label`, or return None when full."""
        slot = content_hash % len(self._slots)
        while (entry := self._slots[slot]) is not None:
            if entry[0] == content_hash and entry[1] == content:
                return entry[2]
            slot = (slot + 1) % len(self._slots)
        if self._room <= 0:
            return None
        self._room -= len(content) + ENTRY_BYTES
        self._slots[slot] = content_hash, content, new_label
        return new_label


def exact_duplicate_groups(
    docs: DataFrame, *, table_bytes: int = TABLE_BYTES
) -> DataFrame:
    """Group documents whose texts are identical after removing all ASCII whitespace.

    Each group keeps the row with the most code points, breaking ties by smallest id, nulls last.
    Returns one row per input row: ``doc_id``, ``keep_id`` (the id of the kept row), ``group_size``,
    ``kept`` and ``text_sha256`` (the hash of the text without whitespace). Null text is treated as
    empty. Identical rows count as duplicates: exactly one row per group is kept.
    """
    records, labelled = _label_records(docs, table_bytes)
    return (
        labelled.select("record", "label")
        .join(materialize(_aggregate_groups(labelled)), "label")
        .join(records.select("record", "members", "text_sha256"), "record")
        .select("*", F.posexplode("members").alias("place", "doc_id"))
        .selectExpr(
            "doc_id",
            "best.doc_id AS keep_id",
            "group_size",
            "record = best.record AND place = 0 AS kept",
            "text_sha256",
        )
    )


def drop_exact_duplicates(
    docs: DataFrame, *, table_bytes: int = TABLE_BYTES
) -> DataFrame:
    """Return the rows that `exact_duplicate_groups` keeps, unchanged."""

    def get_retained_keys() -> DataFrame:
        _, labelled = _label_records(docs, table_bytes)
        return _aggregate_groups(labelled).selectExpr("best.row_key", "1 AS copies")

    return select_rows_by_key(
        docs, row_key("text"), materialize_result(docs.sparkSession, get_retained_keys)
    )


def _label_records(docs: DataFrame, table_bytes: int) -> tuple[DataFrame, DataFrame]:
    """Return the spilled records and a version in which identical content shares a ``label``."""
    if table_bytes < 1:
        raise ValueError("table_bytes must be positive")
    ship_library(docs.sparkSession)
    projected = docs.select(
        F.col("doc_id").cast("long"),
        row_key("text"),
        F.length(text_or_empty()).alias("code_points"),
        text_or_empty().cast("binary").alias("utf8"),
    )
    merged = projected.mapInArrow(
        partial(_merge_duplicates, room=table_bytes), from_arrow_schema(_RECORD)
    )
    records, metrics = materialize_with_metrics(
        merged.selectExpr(
            "*",
            "size(members) AS copies",
            "sha2(content, 256) AS text_sha256",
            "monotonically_increasing_id() AS record",
        ),
        size=f"coalesce(sum(length(content) + {ENTRY_BYTES}L), 0)",
    )
    num_partitions = get_shuffle_partitions(docs.sparkSession)
    bits = max(
        metrics["size"] // table_bytes, BUCKETS_PER_TASK * num_partitions
    ).bit_length()
    pending = records.drop("members", "text_sha256").withColumn(
        "label", F.lit(None).cast("long")
    )
    levels = _partition(pending, bits, table_bytes)
    return records, reduce(DataFrame.unionByName, levels)


def _partition(pending: DataFrame, bits: int, room: int) -> Iterator[DataFrame]:
    """Yield the records labelled at each level, recursively repartitioning any overflow."""
    bucketed = pending.withColumn(
        "bucket", F.shiftright("hash", max(HASH_BITS - bits, 0))
    )
    probed, metrics = materialize_with_metrics(
        bucketed.repartition("bucket")
        .sortWithinPartitions("bucket")
        .mapInArrow(partial(_label_buckets, room=room), bucketed.schema),
        overflow="count_if(label IS NULL)",
    )
    yield probed.where("label IS NOT NULL")
    if metrics["overflow"]:
        yield from _partition(probed.where("label IS NULL"), bits + SPLIT_BITS, room)


def _aggregate_groups(labelled: DataFrame) -> DataFrame:
    sort_key = (
        "-code_points AS shortness, doc_id IS NULL AS nameless, doc_id, row_key, record"
    )
    return labelled.groupBy("label").agg(
        F.expr(f"min(struct({sort_key})) AS best"), F.expr("sum(copies) AS group_size")
    )


def _merge_duplicates(
    batches: Iterator[pa.RecordBatch], room: int
) -> Iterator[pa.RecordBatch]:
    sort_keys = [
        ("code_points", "descending"),
        ("doc_id", "ascending"),
        ("row_key", "ascending"),
    ]
    for batch in batches:
        for chunk in slice_by_size(
            pc.binary_length(batch["utf8"]).to_numpy() + ENTRY_BYTES, room
        ):
            table, records = ContentTable(room), []
            for row in batch[chunk].sort_by(sort_keys).to_pylist():
                content = row.pop("utf8").translate(None, b" \t\n\v\f\r")
                content_hash = xxh3_64_intdigest(content) >> (64 - HASH_BITS)
                label = table.label(content_hash, content, len(records))
                if label == len(records):
                    records.append(
                        {**row, "hash": content_hash, "content": content, "members": []}
                    )
                records[label]["members"].append(row["doc_id"])
            yield pa.RecordBatch.from_pylist(records, _RECORD)


def _label_buckets(
    batches: Iterator[pa.RecordBatch], room: int
) -> Iterator[pa.RecordBatch]:
    """Label each record with the id of the first record that has the same content.

    Only overflow records retain their content; it is set to null for all others.
    """
    current_bucket, table = None, None
    for batch in batches:
        labels = []
        columns = (batch[name].to_pylist() for name in ("bucket", "hash", "record"))
        for bucket, content_hash, record_id, content in zip(*columns, batch["content"]):
            if bucket != current_bucket:
                current_bucket, table = bucket, ContentTable(room)
            labels.append(table.label(content_hash, content.as_py(), record_id))
        labelled = dict(
            zip(batch.column_names, batch.columns), label=pa.array(labels, pa.int64())
        )
        labelled["content"] = pc.if_else(
            labelled["label"].is_null(), batch["content"], None
        )
        yield pa.record_batch(labelled)
