"""Check that folder and database stores satisfy the same contract."""

from dataclasses import replace
from datetime import datetime
from decimal import Decimal

import pyarrow.parquet as pq
import pytest
from py4j.protocol import Py4JJavaError

from almoner.errors import ConcurrentWriteError, SchemaError
from almoner.schema import Table
from almoner.scratch import materialize
from almoner.sources import DatabaseStore, FolderStore, Span, Throttle, open_store
from almoner.tables import LONG, MONEY, TEXT, TIMESTAMP
from tests.support import make_df, collect_sorted_rows

ITEMS = Table("items", {"id": LONG, "name": TEXT}, key=("id",), optional=True)
EVENTS = Table(
    "events",
    {"id": LONG, "seen_at": TIMESTAMP, "amount": MONEY},
    ("id",),
    optional=True,
)


@pytest.fixture(params=["folder", "database"])
def location(request, tmp_path, new_database):
    return str(tmp_path / "a mart") if request.param == "folder" else new_database()


def items(spark, names_by_id: dict):
    return make_df(spark, "id long, name string", names_by_id.items())


def populate_store(store, names_by_id: dict):
    with store.transaction() as transaction:
        transaction.write(ITEMS, items(store.spark, names_by_id))
    return store


def test_missing_table_reads_as_empty_only_if_optional(spark, location):
    store = open_store(spark, location)
    assert store.read(ITEMS).schema == ITEMS.schema and store.read(ITEMS).isEmpty()
    with pytest.raises(SchemaError, match="does not exist"):
        store.read(replace(ITEMS, optional=False))


def test_rows_are_upserted_deleted_and_overwritten(spark, location):
    store = populate_store(
        open_store(spark, location), {1: "kept", 2: "old", 3: "gone"}
    )
    with store.transaction() as transaction:
        transaction.write(
            ITEMS, items(spark, {2: None, 4: "new"}), items(spark, {2: "", 3: ""})
        )
    assert collect_sorted_rows(store.read(ITEMS)) == [
        (1, "kept"),
        (2, None),
        (4, "new"),
    ]
    with store.transaction() as transaction:
        transaction.overwrite(ITEMS, items(spark, {}))
    assert open_store(spark, location).read(ITEMS).isEmpty()


def test_multi_table_transaction_is_atomic(spark, location):
    store = populate_store(open_store(spark, location), {1: "before"})
    with pytest.raises(ZeroDivisionError), store.transaction() as transaction:
        transaction.overwrite(ITEMS, items(spark, {1: "after"}))
        transaction.log(EVENTS, {"id": 1})
        assert collect_sorted_rows(open_store(spark, location).read(ITEMS)) == [
            (1, "before")
        ]
        raise ZeroDivisionError
    reader = open_store(spark, location)
    assert (
        collect_sorted_rows(reader.read(ITEMS)) == [(1, "before")]
        and reader.read(EVENTS).isEmpty()
    )


def test_concurrent_writer_is_rejected_until_refreshed(spark, location):
    second_writer = open_store(spark, location)
    populate_store(open_store(spark, location), {1: "first"})
    with pytest.raises(ConcurrentWriteError):
        populate_store(second_writer, {2: "second"})
    second_writer.refresh()
    assert collect_sorted_rows(
        populate_store(second_writer, {3: "third"}).read(ITEMS), "id"
    ) == [(1,), (3,)]


def test_range_reads_respect_bounds_and_preserve_precision(spark, location):
    store = open_store(spark, location)
    amount = Decimal("922337203685477.5807")
    times = [
        None,
        datetime(2024, 9, 8),
        datetime(2024, 9, 8, 0, 0, 0, 1),
        datetime(2024, 9, 9),
    ]
    with store.transaction() as transaction:
        rows = [(n, time, amount) for n, time in enumerate(times)]
        transaction.write(EVENTS, make_df(spark, EVENTS.schema.toDDL(), rows))
    assert collect_sorted_rows(
        store.read(EVENTS, Span("seen_at", times[1], times[2]))
    ) == [rows[2]]
    assert (
        collect_sorted_rows(
            store.read(EVENTS, Span("seen_at", None, times[1], nulls=True))
        )
        == rows[:2]
    )
    assert (
        collect_sorted_rows(store.read(EVENTS, Span.between("id", -(2**63), 0)))
        == rows[:1]
    )
    assert store.greatest(EVENTS, Span("seen_at", until=times[2])) == times[2]
    assert store.greatest(EVENTS, Span("seen_at", after=times[3])) is None


def test_transaction_rejects_second_write_to_same_table(spark, tmp_path):
    with pytest.raises(ValueError, match="already changed"):
        with FolderStore(spark, str(tmp_path)).transaction() as transaction:
            transaction.log(ITEMS, {"id": 1})
            transaction.log(ITEMS, {"id": 2})
    assert not list(tmp_path.rglob("*.parquet"))


def test_folder_store_provides_snapshot_isolation(spark, tmp_path):
    writer = populate_store(FolderStore(spark, str(tmp_path)), {1: "a"})
    reader = FolderStore(spark, str(tmp_path))
    populate_store(writer, {2: "b"})
    assert reader.read(ITEMS).count() == 1


def test_delete_rewrites_only_files_with_affected_keys(spark, tmp_path, as_if_large):
    store = populate_store(
        FolderStore(spark, str(tmp_path / "a mart")), dict.fromkeys(range(80), "old")
    )
    original_files = set(store.read(ITEMS).inputFiles())
    with store.transaction() as transaction:
        transaction.remove(ITEMS, items(spark, {78: "", 79: ""}))
    assert (
        len(original_files) == 8
        and len(original_files - set(store.read(ITEMS).inputFiles())) == 1
    )
    assert collect_sorted_rows(store.read(ITEMS), "id") == [(n,) for n in range(78)]


def test_time_range_read_prunes_date_partitions(spark, tmp_path):
    rows = [(n, datetime(2024, 1, 1 + n // 10), None) for n in range(80)]
    events_df = make_df(spark, EVENTS.schema.toDDL(), rows).selectExpr(
        "*", "date(seen_at) AS seen_on"
    )
    events_df.write.partitionBy("seen_on").parquet(str(tmp_path / "events.parquet"))
    # Add a deliberately corrupt file so the read fails unless its partition is pruned.
    (tmp_path / "events.parquet" / "seen_on=2024-01-03" / "spoilt.parquet").write_text(
        "spoilt"
    )
    store = FolderStore(spark, str(tmp_path))
    partitioned_table = replace(EVENTS, day_folders={"seen_at": "seen_on"})
    last_day = Span("seen_at", after=datetime(2024, 1, 7))
    assert collect_sorted_rows(store.read(partitioned_table, last_day)) == rows[70:]
    assert store.greatest(partitioned_table, last_day) == datetime(2024, 1, 8)
    assert store.read(
        partitioned_table, Span("seen_at", after=datetime(2025, 1, 1))
    ).isEmpty()


def test_write_preserves_partition_layout_and_unaffected_files(spark, tmp_path):
    existing_df = items(spark, {1: "a: 5%", 2: "b", 3: None})
    existing_df.write.partitionBy("name").parquet(str(tmp_path / "items.parquet"))
    store = FolderStore(spark, str(tmp_path))
    original_files = set(store.read(ITEMS).inputFiles())
    [added_file] = (
        set(populate_store(store, {4: "b"}).read(ITEMS).inputFiles()) ^ original_files
    )
    assert "/name=b/" in added_file
    with store.transaction() as transaction:
        transaction.write(
            ITEMS, items(spark, {1: None}), replacing=items(spark, {1: ""})
        )
    [replaced_file] = (original_files | {added_file}) - set(
        store.read(ITEMS).inputFiles()
    )
    assert "/name=a" in replaced_file
    assert collect_sorted_rows(store.read(ITEMS)) == [
        (1, None),
        (2, "b"),
        (3, None),
        (4, "b"),
    ]


@pytest.mark.parametrize("divided_by", [None, "name"])
@pytest.mark.parametrize("least_bytes", [1, 2**30])
def test_files_are_sorted_by_key_regardless_of_size(
    spark, tmp_path, monkeypatch, divided_by, least_bytes
):
    monkeypatch.setattr("almoner.sources.folder.LEAST_FILE_BYTES", least_bytes)
    store = FolderStore(spark, str(tmp_path))
    table = replace(ITEMS, divided_by=divided_by)
    with store.transaction() as transaction:
        df = spark.range(500).selectExpr(
            "id * 137 % 500 AS id", "'n' || id % 3 AS name"
        )
        transaction.write(table, df)
    files = list(tmp_path.rglob("*.parquet"))
    ids_per_file = [pq.ParquetFile(file).read()["id"].to_pylist() for file in files]
    assert {file.parent.name for file in files} == {"key_range=0"}
    assert (
        all(ids == sorted(ids) for ids in ids_per_file)
        and sum(map(len, ids_per_file)) == 500
    )


def test_files_are_sized_by_bytes_not_task_count(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("almoner.sources.folder.MOST_FILE_BYTES", 40_000)
    store = FolderStore(spark, str(tmp_path))
    with store.transaction() as transaction:
        df = spark.range(20_000).selectExpr("id", "md5(string(id)) AS name")
        transaction.write(ITEMS, materialize(df))
    sizes = [file.stat().st_size for file in tmp_path.rglob("*.parquet")]
    assert (
        len(sizes) > 8 and max(sizes) < 60_000 and store.read(ITEMS).count() == 20_000
    )


def test_copy_preserves_undeclared_and_partition_columns_without_modifying_source(
    spark, tmp_path, as_if_large
):
    existing_df = make_df(
        spark, "id long, name string, extra int", [(1, "a", 7), (2, "b", 8)]
    )
    existing_df.write.partitionBy("name").parquet(
        str(tmp_path / "found" / "items.parquet")
    )
    source_store, target_store = (
        FolderStore(spark, str(tmp_path / name)) for name in ("found", "copy")
    )
    target_store.share(source_store, [ITEMS])
    result_df = populate_store(target_store, {3: "c"}).scan(ITEMS)
    assert collect_sorted_rows(result_df, "id", "name", "extra") == [
        (1, "a", 7),
        (2, "b", 8),
        (3, "c", None),
    ]
    assert source_store.read(ITEMS).count() == 2


def test_mart_with_path_only_manifest_is_readable_and_writable(spark, tmp_path):
    pq.write_table(ITEMS.arrow([{"id": 1}]), tmp_path / "old.parquet")
    (tmp_path / "_published").mkdir()
    manifest = '{"items": {"paths": ["old.parquet"]}}'
    (tmp_path / "_published" / "0000000001.json").write_text(manifest)
    store = populate_store(FolderStore(spark, str(tmp_path)), {2: "new"})
    assert collect_sorted_rows(store.read(ITEMS)) == [(1, None), (2, "new")]


def test_log_has_bounded_file_count_and_is_readable_after_move(spark, tmp_path):
    store = FolderStore(spark, str(tmp_path / "here"))
    for item_id in range(30):
        with store.transaction() as transaction:
            transaction.log(ITEMS, {"id": item_id})
    moved_store = FolderStore(
        spark, str((tmp_path / "here").rename(tmp_path / "there"))
    )
    assert moved_store.version == 30 and moved_store.read(ITEMS).count() == 30
    assert len(moved_store.read(ITEMS).inputFiles()) < 10


def test_compaction_merges_files_without_deleting_originals(spark, tmp_path):
    store = populate_store(
        populate_store(FolderStore(spark, str(tmp_path)), {1: "a"}), {2: "b"}
    )
    original_df = store.read(ITEMS)
    store.compact([ITEMS, EVENTS])
    assert len(store.read(ITEMS).inputFiles()) == 1
    assert collect_sorted_rows(store.read(ITEMS)) == collect_sorted_rows(original_df)


def test_throttled_folder_read_limits_page_size_and_concurrency(spark, tmp_path):
    arrow_table = ITEMS.arrow({"id": n, "name": "x"} for n in range(1000))
    pq.write_table(
        arrow_table, tmp_path / "items.parquet", row_group_size=50, compression="none"
    )
    context = spark.sparkContext
    context.setJobGroup("paging", "")
    paged_df = FolderStore(
        spark, str(tmp_path), Throttle(connections=2, page_rows=100)
    ).read(ITEMS)
    context.setLocalProperty("spark.jobGroup.id", None)
    tracker = context.statusTracker()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup("paging"))
    task_counts = [
        tracker.getStageInfo(stage).numTasks for job in jobs for stage in job.stageIds
    ]
    page_sizes = collect_sorted_rows(
        paged_df.groupBy("_metadata.file_path").count(), "count"
    )
    assert max(task_counts) == 2 and page_sizes == [(100,)] * 10
    assert collect_sorted_rows(paged_df, "id") == [(n,) for n in range(1000)]


def test_database_read_pushes_down_key_filter(spark, new_database, monkeypatch):
    monkeypatch.setattr("almoner.sources.database.KEYS_PER_PAGE", 2)
    store = populate_store(
        DatabaseStore(spark, new_database()), dict.fromkeys(range(40), "")
    )
    keys_df = make_df(spark, "id long", zip([3, 3, None, 17, 39, -(2**63)]))
    assert collect_sorted_rows(store.read_for(ITEMS, keys_df), "id") == [
        (3,),
        (17,),
        (39,),
    ]
    assert store.read_for(ITEMS, keys_df.limit(0)).isEmpty()
    assert store.read_for(ITEMS, spark.range(0, 30, 2)).count() == 29


def test_database_pages_are_bounded_despite_key_gaps(spark, new_database):
    ids = [-(2**63), *range(-20, 20), *range(2**62, 2**62 + 30), 2**63 - 1]
    store = DatabaseStore(spark, new_database(), Throttle(connections=2, page_rows=10))
    store.insert("items", items(spark, dict.fromkeys([None, *ids], "")))
    with store.connect() as connection:
        count_sql = 'SELECT COUNT("id") FROM items WHERE '
        page_sizes = [
            connection.integers(count_sql + predicate)[0][0]
            for predicate in store.pages(ITEMS)
        ]
    assert max(page_sizes) <= 10 and len(page_sizes) <= 15
    assert collect_sorted_rows(store.read(ITEMS), "id") == [(None,), *zip(ids)]


def test_manually_created_database_table_is_readable_and_writable(spark, new_database):
    store = DatabaseStore(spark, new_database())
    with store.connect() as connection:
        connection.execute(
            "CREATE TABLE items (extra INT, id BIGINT PRIMARY KEY, name CLOB)"
        )
    assert collect_sorted_rows(populate_store(store, {1: "a"}).read(ITEMS)) == [
        (1, "a")
    ]

    with pytest.raises(
        Py4JJavaError, match="duplicate key"
    ), store.transaction() as transaction:
        transaction.log(EVENTS, {"id": 1})
        transaction.log(ITEMS, {"id": 1})
    assert store.read(EVENTS).isEmpty()
    with store.connect() as connection:
        staging_count_sql = (
            "SELECT COUNT(*) FROM sys.systables WHERE tablename LIKE 'STAGING%'"
        )
        assert connection.integers(staging_count_sql) == [(0,)]


def test_only_partition_duplicated_by_task_retry_is_rewritten(
    spark, new_database, monkeypatch
):
    store = DatabaseStore(spark, new_database())
    staged_counts = []
    original_insert = store.insert

    def insert_with_simulated_task_retry(table_name, df):
        original_insert(table_name, df)
        if table_name.startswith("staging"):
            staged_counts.append(df.count())
            if len(staged_counts) == 1:
                original_insert(table_name, df.where("id < 10"))

    monkeypatch.setattr(store, "insert", insert_with_simulated_task_retry)
    with store.transaction() as transaction:
        transaction.write(
            ITEMS, spark.range(40, numPartitions=4).selectExpr("id", "'' AS name")
        )
    assert collect_sorted_rows(store.read(ITEMS), "id") == [(n,) for n in range(40)]
    assert staged_counts == [40, 10]
