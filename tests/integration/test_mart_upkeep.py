"""Jobs that update the same mart in place keep it consistent for one another."""

import json
from dataclasses import replace
from datetime import date
from decimal import Decimal

import pytest

from almoner.cli import main
from almoner.jobs import curation, modelling, quality
from almoner.jobs.curation.release import release_and_load
from almoner.jobs.loads.deletions import retract_deleted
from almoner.jobs.loads.visits import load_visits
from almoner.plans.audit import read_cursor
from almoner.plans.star import read_facts_with_natural_keys
from almoner.sources import open_store
from almoner.tables import (
    DATED_FACTS,
    FACTS,
    PEOPLE,
    PLACES,
    RELEASED_RECORDS,
    VISIT_CURATION,
    VISIT_FACTS,
)
from tests.support import (
    TOWN,
    VILLAGE,
    day,
    make_record,
    collect_sorted_rows,
    write_small_source,
)

FIXES = [{"fix_id": 1, "beneficiary_id": 4, "locality_id": VILLAGE}]


def fact(aid_id: int, **values) -> dict:
    return {"aid_id": aid_id, "revision": 1, "amount": Decimal(5), **values}


def list_table_files(mart, *tables) -> list[set[str]]:
    return [set(mart.read(table).inputFiles()) for table in tables]


@pytest.fixture
def mart(spark, tmp_path):
    return open_store(spark, tmp_path / "mart")


def test_loads_records_released_by_earlier_job(spark, tmp_path, mart):
    folder = write_small_source(
        tmp_path / "source", [make_record(1, beneficiary_id=4)], geo_fixes=FIXES
    )
    curation.reprocess_curated_records(spark, folder, str(tmp_path / "mart"))
    mart.refresh()
    release_and_load(
        open_store(spark, write_small_source(tmp_path / "source", [])), mart
    )
    assert collect_sorted_rows(read_facts_with_natural_keys(mart), "locality_id") == [
        (VILLAGE,)
    ]
    assert mart.read(RELEASED_RECORDS).isEmpty()


def test_completes_star_schema_in_database(spark, tmp_path, new_database):
    source = write_small_source(
        tmp_path, [make_record(1), make_record(2, granted_on=None)]
    )
    url = new_database()
    main(["load", source, url, "--mart-option", "batchsize=5"])
    main(["load", source, url, "--complete"])
    dated_facts_df = open_store(spark, url).read(DATED_FACTS)
    assert collect_sorted_rows(dated_facts_df, "aid_id", "date_sk") == [
        (1, 20240101),
        (2, -1),
    ]


def test_upserted_facts_get_valid_foreign_keys(spark, tmp_path):
    source = write_small_source(
        tmp_path / "source",
        [make_record(1), make_record(2, beneficiary_id=None)],
        mart_people=[{"person_sk": 7, "beneficiary_id": 1, "locality_id": TOWN}],
        mart_places=[{"place_sk": 3, "locality_id": TOWN}],
    )
    target = str(tmp_path / "target")
    modelling.upsert_fact(spark, source, target=target)
    facts_df = open_store(spark, target).read(FACTS)
    assert collect_sorted_rows(facts_df, "aid_id", "person_sk", "place_sk") == [
        (1, 7, 3),
        (2, -1, -1),
    ]
    checks_df = quality.check_mart_consistency(spark, source, target)
    assert set(collect_sorted_rows(checks_df, "violations")) == {(0,)}


def test_retracts_only_records_missing_from_source_and_last_logged_as_deleted(
    spark, tmp_path
):
    actions = [
        (1, "DELETE"),
        (2, "DELETE"),
        (2, "RESTORE"),
        (3, "RESTORE"),
        (3, "DELETE"),
    ]
    log = [
        {"log_id": n, "aid_id": aid_id, "action": a}
        for n, (aid_id, a) in enumerate(actions)
    ]
    tables = {"aid_deletions": log * 2, "mart_aid": map(fact, range(1, 6))}
    store = open_store(
        spark, write_small_source(tmp_path, [make_record(1), make_record(5)], **tables)
    )
    findings = dict(
        collect_sorted_rows(retract_deleted(store, store), "aid_id", "finding")
    )
    assert findings == {
        1: "still_in_source",
        2: "archived",
        3: "deleted",
        4: "archived",
    }
    assert collect_sorted_rows(store.read(FACTS), "aid_id") == [(1,), (2,), (4,), (5,)]
    files_before = list_table_files(store, FACTS)
    assert retract_deleted(store, store).where("finding = 'deleted'").isEmpty()
    assert list_table_files(store, FACTS) == files_before and read_cursor(store) is None


def test_visit_load_shares_dimensions_and_is_idempotent(spark, tmp_path):
    visits = [
        {"visit_id": n, "beneficiary_id": n, "needs": ["b", None, "a"]}
        for n in range(1, 6)
    ]
    tables = {
        "home_visits": visits,
        "mart_aid": [fact(1, person_sk=900_000)],
        "mart_people": [
            {"person_sk": n, "beneficiary_id": 1, "full_name": "?"} for n in (8, 7)
        ],
    }
    store = open_store(spark, write_small_source(tmp_path, [], **tables))
    run = load_visits(store, store)
    existing_person_visit, new_person_visit = collect_sorted_rows(
        store.read(VISIT_FACTS), "visit_id", "person_sk", "needs"
    )
    assert (
        existing_person_visit == (1, 7, ["b", None, "a"])
        and new_person_visit[1] > 900_000
    )
    assert collect_sorted_rows(store.read(PEOPLE), "full_name") == [
        ("?",),
        ("?",),
        ("Ana Paz",),
    ]
    curation_reasons = dict(
        collect_sorted_rows(store.read(VISIT_CURATION), "visit_id", "reason")
    )
    assert (
        curation_reasons == {4: "missing_locality", 5: "orphan_beneficiary"}
        and run.out_of_scope == 1
    )

    output_tables = FACTS, PEOPLE, PLACES, VISIT_FACTS, VISIT_CURATION
    files_before = list_table_files(store, *output_tables)
    load_visits(store, store)
    assert (
        list_table_files(store, *output_tables) == files_before
        and read_cursor(store) is None
    )


def test_cli_repairs_mart_in_place(spark, tmp_path, capsys):
    folder = write_small_source(
        tmp_path,
        [make_record(1)],
        home_visits=[{"visit_id": 1, "beneficiary_id": 1, "visited_on": day(1).date()}],
        mart_aid=[fact(1, person_sk=8, place_sk=3)],
        mart_people=[{"person_sk": key, "beneficiary_id": 1} for key in (7, 8)],
        mart_places=[{"place_sk": 3, "locality_id": VILLAGE}],
    )
    for command in (
        "restate",
        "repair-members",
        "retract-deleted",
        "load-visits",
        "release",
    ):
        main([command, folder, folder])
    *counts, visits_run, release_run = map(
        json.loads, capsys.readouterr().out.splitlines()
    )
    assert counts == [{"move": 1}, {"mart_people": 1}, {}]
    assert (visits_run["accepted"], release_run["status"]) == (1, "SUCCESS")
    facts_df = read_facts_with_natural_keys(open_store(spark, folder))
    assert collect_sorted_rows(facts_df, "person_sk", "locality_id") == [(7, TOWN)]
