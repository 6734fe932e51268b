import json

import pyarrow.parquet as pq
import pytest

from almoner.cli import main
from almoner.jobs.catalogue import JOBS
from almoner.sources import open_store
from almoner.tables import AID_RECORDS, FACTS
from tests.support import make_record, collect_sorted_rows, write_small_source


def test_backfill_load_and_report_end_to_end(spark, tmp_path, capsys):
    source = write_small_source(tmp_path / "source", [make_record(1)])
    mart = str(tmp_path / "mart")
    main(["backfill", source, mart])
    # A change later in the same quarter must still be ahead of the cursor.
    write_small_source(
        tmp_path / "source", [make_record(1), make_record(2, changed=20)]
    )
    main(["load", source, mart, "--batch-id", "nightly", "--connections", "2"])
    main(["replay", source, mart])
    backfill, load, replay = map(json.loads, capsys.readouterr().out.splitlines())
    assert (backfill["facts_after"], load["facts_after"], replay) == (
        1,
        2,
        {"replayed": 0},
    )

    main(["compact", mart])
    assert len(open_store(spark, mart).read(FACTS).inputFiles()) == 1
    main(["run", "batch_lineage", mart, "--output", str(tmp_path / "report")])
    report = pq.read_table(tmp_path / "report").to_pylist()
    assert {row["batch_id"]: row["facts"] for row in report} == {
        backfill["batch_id"]: 1,
        "nightly": 1,
    }


def test_stream_command_loads_feed_into_mart(spark, tmp_path):
    source = write_small_source(tmp_path, [])
    mart = str(tmp_path / "mart")
    feed_dir = tmp_path / "inbox"
    feed_dir.mkdir()
    pq.write_table(
        AID_RECORDS.arrow([make_record(1), make_record(2, amount="")]),
        feed_dir / "first.parquet",
    )
    main(
        [
            "stream",
            source,
            mart,
            "--feed",
            str(feed_dir),
            "--progress",
            str(tmp_path / "progress"),
        ]
    )
    assert collect_sorted_rows(open_store(spark, mart).read(FACTS), "aid_id") == [(1,)]


def test_run_command_applies_and_validates_job_options(spark, tmp_path):
    source = write_small_source(tmp_path, [make_record(1), make_record(2, changed=20)])
    output = str(tmp_path / "result")
    main(
        [
            "run",
            "extract_history",
            source,
            "--set",
            "until=2024-01-10",
            "--output",
            output,
        ]
    )
    assert pq.read_table(output)["aid_id"].to_pylist() == [1]
    with pytest.raises(SystemExit, match="there are: until"):
        main(["run", "extract_history", source, "--set", "since=2024-01-10"])


def test_jobs_command_lists_all_jobs(capsys):
    main(["jobs"])
    assert set(JOBS) <= set(capsys.readouterr().out.split())


def test_user_errors_are_reported_without_traceback(spark, tmp_path, capsys):
    with pytest.raises(SystemExit):
        main(["run", "map_types", str(tmp_path)])
    assert "town_rolls does not exist" in capsys.readouterr().err
    with pytest.raises(SystemExit, match="target"):
        main(["run", "map_types", str(tmp_path), "--target", str(tmp_path)])
