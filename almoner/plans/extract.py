"""The extract stage: select an incremental window, read its records and parse exact amounts."""

from dataclasses import replace
from datetime import datetime, time, timedelta
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from almoner.functions.parsing import parse_money
from almoner.schema import Table
from almoner.scratch import HIGH_COMPRESSION_CODEC, materialize_with_metrics
from almoner.sizes import get_broadcast_threshold
from almoner.sources import Span, Store
from almoner.tables import AID_RECORDS, MONEY

CURSOR_COLUMN = "updated_at"
RECORDS = AID_RECORDS.without("note")
# Keep the raw amount string alongside the parsed value, because curators need the original input.
EXTRACTED_RECORDS = Table(
    "extracted records", {**RECORDS.types, "exact_amount": MONEY}, RECORDS.key
)
_BYTES_PER_KEY = 8
_EXTENT_AGGREGATES = {
    "rows": "count(*)",
    "first_id": "min(aid_id)",
    "last_id": "max(aid_id)",
}


def get_next_window(
    source: Store,
    cursor: datetime | None,
    until: datetime | None = None,
    lookback: timedelta = timedelta(0),
    include_nulls: bool = True,
) -> Span:
    """Return the next extraction window after `cursor`.

    If `include_nulls` is set, the initial window also includes rows with a null timestamp.

    The upper bound is fixed before extraction and defaults to the source's latest change unless
    `until` is given. `lookback` rereads an interval before the cursor to catch late-committed rows.
    """
    window = Span(
        CURSOR_COLUMN,
        cursor and cursor - lookback,
        nulls=include_nulls and cursor is None,
    )
    until = until or source.greatest(RECORDS, window)
    return replace(window, until=max(filter(None, (cursor, until)), default=None))


def get_quarterly_cutoffs(source: Store) -> list[datetime | None]:
    """Return a batch upper bound for each calendar quarter with changed records, oldest first.

    The last bound is None: that quarter may not be over, and a cursor at its end would skip rows.
    """
    quarter_end_sql = (
        f"last_day(add_months(trunc(to_date({CURSOR_COLUMN}), 'quarter'), 2))"
    )
    quarter_ends = (
        source.read(RECORDS.only(CURSOR_COLUMN))
        .selectExpr(quarter_end_sql)
        .distinct()
        .collect()
    )
    cutoffs = sorted(datetime.combine(day, time.max) for (day,) in quarter_ends if day)
    return [*cutoffs[:-1], None] if cutoffs else []


def extract(source: Store, window: Span | None = None) -> DataFrame:
    """Read the rows in `window`, or all rows, including every revision and duplicate."""
    return with_exact_amount(source.read(RECORDS, window))


def with_exact_amount(records_df: DataFrame) -> DataFrame:
    """Add ``exact_amount``, which is null where ``amount`` cannot be parsed as money."""
    return EXTRACTED_RECORDS.conform(
        records_df.withColumn("exact_amount", parse_money("amount"))
    )


class Extent:
    """A batch's row count and keys, used to avoid shuffling large tables for a small batch."""

    def __init__(self, batch: DataFrame):
        self.batch = batch

    @classmethod
    def stored(cls, batch: DataFrame) -> "Extent":
        """Materialize the batch and collect its metrics in one pass, reading the source once."""
        materialized_df, metrics = materialize_with_metrics(
            batch, "true", HIGH_COMPRESSION_CODEC, **_EXTENT_AGGREGATES
        )
        extent = cls(materialized_df)
        extent._measured = metrics
        return extent

    @cached_property
    def _measured(self) -> dict[str, int | None]:
        return dict(
            zip(
                _EXTENT_AGGREGATES,
                self.batch.selectExpr(*_EXTENT_AGGREGATES.values()).first(),
            )
        )

    @property
    def rows(self) -> int:
        return self._measured["rows"]

    def narrow(self, df: DataFrame, key: str) -> DataFrame:
        """Semi-join `df` to the batch's `key` values if they fit within the broadcast threshold."""
        if self.rows * _BYTES_PER_KEY > get_broadcast_threshold(df.sparkSession):
            return df
        return df.join(F.broadcast(self.batch.select(key)), key, "semi")

    def stored_in(self, mart: Store, table: Table) -> DataFrame:
        """Read the rows of `table` that match the batch. Other rows are pruned only where cheap."""
        if mart.fetches_rows or mart.is_small(table):
            return mart.read_for(table, self.batch.select("aid_id"))
        min_id, max_id = (
            self._measured[bound] or 0 for bound in ("first_id", "last_id")
        )
        return self.narrow(
            mart.read(table, Span.between("aid_id", min_id, max_id)), "aid_id"
        )
