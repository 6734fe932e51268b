"""Streaming results are the same regardless of arrival order or restarts."""

from datetime import datetime, timedelta
from decimal import Decimal
from functools import partial

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from almoner import streaming
from almoner.sources import open_store
from almoner.streaming.late_parents import EXPIRED_RECORDS, WAITING_RECORDS
from almoner.streaming.loads import REGISTERED_PEOPLE
from almoner.streaming.monitoring import CONTROL_TOTALS, CURATION_FEED
from almoner.tables import AID_RECORDS, AUDIT, BENEFICIARIES, CURATION, FACTS
from tests.support import (
    day,
    make_person,
    make_record,
    collect_sorted_rows,
    write_small_source,
)


class StreamHarness:
    """Two input streams and a mart. Each `run` starts a query, processes available data and stops."""

    def __init__(self, spark, folder):
        self.folder = folder
        self.source = open_store(spark, write_small_source(folder / "source", []))
        self.mart = open_store(spark, folder / "mart")
        self.records, self.registry = (
            streaming.read_feed(
                spark, str(self._inbox(table)), table, files_per_increment=1
            )
            for table in (AID_RECORDS, BENEFICIARIES)
        )

    def deliver(self, *rows: dict) -> None:
        table = AID_RECORDS if "aid_id" in rows[0] else BENEFICIARIES
        input_dir = self._inbox(table)
        pq.write_table(
            table.arrow(rows), input_dir / f"{len(list(input_dir.iterdir()))}.parquet"
        )

    def run(self, start_query, *args, progress: str = "progress") -> None:
        sink = streaming.Sink(self.mart, str(self.folder / progress))
        start_query(*args, sink).awaitTermination()

    def _inbox(self, table):
        (self.folder / table.name).mkdir(exist_ok=True)
        return self.folder / table.name


@pytest.fixture
def rig(spark, tmp_path):
    return StreamHarness(spark, tmp_path)


def test_stale_revision_does_not_overwrite_or_restore_fact(rig):
    rig.deliver(
        make_record(1, 2, amount="2"),
        make_record(2, 2, amount="?"),
        make_record(3, 2, beneficiary_id=3),
    )
    rig.run(streaming.load_mart, rig.records, rig.source)
    facts = collect_sorted_rows(rig.mart.read(FACTS))
    rig.deliver(
        make_record(1), make_record(2), make_record(3), make_record(1, 2, amount="2")
    )
    rig.run(streaming.load_mart, rig.records, rig.source)
    assert collect_sorted_rows(rig.mart.read(FACTS)) == facts and len(facts) == 1
    assert collect_sorted_rows(rig.mart.read(CURATION), "aid_id", "revision") == [
        (2, 2)
    ]
    assert collect_sorted_rows(rig.mart.read(AUDIT), "extracted", "superseded") == [
        (3, 0),
        (4, 4),
    ]


def test_replayed_micro_batch_is_committed_once(rig):
    rig.deliver(make_record(1))
    rig.run(streaming.load_mart, rig.records, rig.source)
    # Simulate a crash after the mart commit but before Spark's checkpoint commit.
    for commit_file in (rig.folder / "progress" / "commits").iterdir():
        commit_file.unlink()
    rig.deliver(make_record(2))
    rig.run(streaming.load_mart, rig.records, rig.source)
    assert collect_sorted_rows(rig.mart.read(AUDIT), "facts_after") == [(1,), (2,)]


def test_restart_after_checkpoint_loss_does_not_double_count(rig):
    rig.deliver(make_record(1))
    rig.run(streaming.keep_control_totals, rig.records)
    rig.deliver(make_record(2))
    full_feed_df = streaming.read_feed(
        rig.mart.spark, str(rig.folder / "aid_records"), AID_RECORDS
    )
    rig.run(streaming.keep_control_totals, full_feed_df, progress="elsewhere")
    assert collect_sorted_rows(rig.mart.read(CONTROL_TOTALS), "revisions") == [(2,)]


def test_person_surrogate_key_is_stable_across_updates_and_restarts(rig):
    people_table = REGISTERED_PEOPLE.table
    rig.deliver(make_person(5, 2), make_person(6, 2))
    rig.run(streaming.maintain_people, rig.registry)
    keys = collect_sorted_rows(
        rig.mart.read(people_table), "person_sk", "beneficiary_id"
    )
    rig.deliver(
        make_person(5, 1, full_name="Old"),
        make_person(6, 3, full_name=" "),
        make_person(1),
    )
    rig.run(streaming.maintain_people, rig.registry)
    assert (
        collect_sorted_rows(rig.mart.read(people_table), "person_sk", "beneficiary_id")[
            :2
        ]
        == keys
    )
    names = collect_sorted_rows(
        rig.mart.read(people_table), "beneficiary_id", "full_name"
    )
    assert names == [(1, "Ana Paz"), (5, "Ana Paz"), (6, None)]


def test_curation_feed_emits_each_invalid_revision_once(rig):
    orphan = make_record(1, beneficiary_id=None)
    rig.deliver(
        orphan,
        orphan,
        make_record(1, 2, amount="1,5"),
        make_record(2, beneficiary_id=3, amount=""),
    )
    rig.deliver(orphan, make_record(1, 3))
    rig.run(streaming.feed_curation, rig.records, rig.source)
    assert collect_sorted_rows(
        rig.mart.read(CURATION_FEED), "revision", "reason", "amount"
    ) == [
        (1, "orphan_beneficiary", "100"),
        (2, "invalid_amount", "1,5"),
    ]


def test_control_totals_deduplicate_and_count_late_rows_by_event_date(rig):
    rig.deliver(
        make_record(1),
        make_record(2, changed=20),
        make_record(3, changed=None, amount=None),
    )
    rig.run(streaming.keep_control_totals, rig.records)
    late_record = make_record(4, arrived_at=day(30), amount="0.5")
    on_time_record = make_record(5, arrived_at=day(2))
    rig.deliver(make_record(1), late_record, on_time_record)
    rig.run(streaming.keep_control_totals, rig.records)
    assert collect_sorted_rows(rig.mart.read(CONTROL_TOTALS)) == [
        (None, 1, 0, 1, 0),
        (day(1).date(), 3, 1, 0, Decimal("200.5")),
        (day(20).date(), 1, 0, 0, 100),
    ]


def test_pending_records_persist_across_restarts_until_released_or_expired(rig):
    def collect_outcomes() -> dict:
        return dict(
            collect_sorted_rows(streaming.held_outcomes(rig.mart), "aid_id", "outcome")
        )

    records = [make_record(n, beneficiary_id=n) for n in (1, 2, 3, 4)]
    rig.deliver(
        *records,
        make_record(5, changed=9, beneficiary_id=5),
        make_record(6, beneficiary_id=None),
    )
    rig.run(streaming.hold_for_parents, rig.records, rig.registry)
    assert rig.mart.read(WAITING_RECORDS).count() == 5

    past_deadline = day(15) + timedelta(microseconds=1)
    registration_times = {1: day(1), 2: day(15), 3: past_deadline}
    registrations = [
        make_person(n, updated_at=time) for n, time in registration_times.items()
    ]
    rig.deliver(*registrations, make_person(4, revision=2, updated_at=day(1)))
    rig.deliver(*records)
    rig.deliver(*records)
    rig.run(streaming.hold_for_parents, rig.records, rig.registry)
    assert collect_outcomes() == {2: "released", 3: "expired"}

    streaming.expire_waiting(rig.mart, registry_complete_until=datetime(2024, 1, 20))
    assert collect_outcomes() == {2: "released", 3: "expired", 4: "expired"}
    streaming.expire_waiting(rig.mart)
    assert collect_sorted_rows(rig.mart.read(EXPIRED_RECORDS), "aid_id") == [
        (3,),
        (4,),
        (5,),
    ]
    assert rig.mart.read(WAITING_RECORDS).isEmpty()


def test_file_with_missing_column_fails_without_retracting_facts(rig):
    rig.deliver(make_record(1), make_record(2))
    rig.deliver(make_record(2, 2, amount=None))
    rig.run(streaming.load_mart, rig.records, rig.source)
    malformed = AID_RECORDS.arrow([make_record(1, 2)]).drop_columns("amount")
    pq.write_table(malformed, rig.folder / AID_RECORDS.name / "from town hall.parquet")
    with pytest.raises(
        StreamingQueryException, match="lacks the declared columns amount"
    ):
        rig.run(streaming.load_mart, rig.records, rig.source)
    assert collect_sorted_rows(rig.mart.read(FACTS), "aid_id", "revision") == [(1, 1)]
    assert collect_sorted_rows(rig.mart.read(AUDIT), "status") == [
        ("FAILED",),
        ("SUCCESS",),
        ("SUCCESS",),
    ]


def test_pending_records_are_not_rewritten_until_registry_watermark_reaches_deadline(
    rig,
):
    def run_with_watermark(watermark: datetime) -> None:
        start_query = partial(
            streaming.hold_for_parents, registry_complete_until=lambda: watermark
        )
        rig.run(start_query, rig.records, rig.registry)

    rig.deliver(
        make_record(1, beneficiary_id=7), make_record(2, changed=10, beneficiary_id=8)
    )
    run_with_watermark(day(1))
    files_before = rig.mart.read(WAITING_RECORDS).inputFiles()
    rig.deliver(make_person(5, updated_at=day(14)))
    run_with_watermark(day(14))
    assert rig.mart.read(WAITING_RECORDS).inputFiles() == files_before
    rig.deliver(make_person(6, updated_at=day(15)))
    run_with_watermark(day(15))
    assert collect_sorted_rows(rig.mart.read(EXPIRED_RECORDS), "aid_id") == [(1,)]
    assert collect_sorted_rows(rig.mart.read(WAITING_RECORDS), "aid_id") == [(2,)]
