"""Helpers for running Python over texts on the executors, in size-bounded chunks."""

import io
import uuid
import zipfile
from collections.abc import Callable, Iterator
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from almoner.scratch import create_temporary_folder

CHUNK_BYTES = 1 << 20


def ship_library(spark: SparkSession) -> None:
    """Make this library importable on the executors, whether or not it is installed there."""
    _add_py_file(spark.sparkContext)


@cache
def _add_py_file(context: SparkContext) -> None:
    package_dir = Path(__file__).resolve().parents[1]
    if not package_dir.is_dir():
        # Running from an archive submitted with the job, so the executors already have it.
        return
    archive = io.BytesIO()
    with zipfile.ZipFile(archive, "w") as zip_file:
        for module in sorted(package_dir.rglob("*.py")):
            zip_file.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    folder = create_temporary_folder(SparkSession.active(), "library")
    folder.write(name := f"almoner-{uuid.uuid4().hex}.zip", archive.getvalue())
    context.addPyFile(f"{folder.uri}/{name}")


def make_batch_udf(
    spark: SparkSession,
    batch_fn: Callable[[pa.Array], Iterator[pa.Array]],
    return_type: str,
) -> Callable[[Column], Column]:
    """Create an Arrow UDF that applies `batch_fn` to each batch of values.

    `batch_fn` must yield the batch's results in order, in any number of chunks.
    """
    ship_library(spark)

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield from batch_fn(batch)

    return F.arrow_udf(process_batches, return_type)


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices of total size at most `limit`. A larger item gets its own slice."""
    ends = np.cumsum(sizes, dtype=np.int64)
    start = 0
    while start < len(sizes):
        cutoff = np.searchsorted(ends, ends[start] - sizes[start] + limit, side="right")
        stop = max(int(cutoff), start + 1)
        yield slice(start, stop)
        start = stop


def chunk_texts(texts: pa.Array, limit: int = CHUNK_BYTES) -> Iterator[list[str]]:
    """Yield the texts in lists of about `limit` bytes. Texts must not be null.

    Individual texts are never split. Invalid UTF-8 bytes are decoded as U+FFFD.
    """
    for chunk in slice_by_size(pc.binary_length(texts).to_numpy(), limit):
        encoded = texts[chunk].cast(pa.large_binary()).to_pylist()
        yield [text.decode(errors="replace") for text in encoded]


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert consecutive run lengths to start offsets, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def positions_within_runs(lengths: np.ndarray) -> np.ndarray:
    """Return each element's zero-based index within its run, given consecutive run lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], lengths)
