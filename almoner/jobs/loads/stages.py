"""Jobs that run a single ETL stage in isolation so its output can be inspected."""

from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from almoner.concurrency import run_concurrently
from almoner.jobs.loads.batches import FIGURES
from almoner.jobs.targets import copy_mart, open_target
from almoner.operators.cleaning import add_batch_id
from almoner.operators.versions import deduplicate_by_key
from almoner.plans.audit import AuditRecord, audited, read_cursor, read_load_state
from almoner.plans.extract import EXTRACTED_RECORDS, Extent, extract, get_next_window
from almoner.plans.load import LOADABLE, Loader
from almoner.plans.policy import DEFAULT_POLICY, Policy
from almoner.plans.registry import (
    PERSON_ATTRIBUTES,
    PLACE_ATTRIBUTES,
    Registry,
    read_applied_fixes,
)
from almoner.plans.transform import (
    ACCEPTED_FILTER,
    OUT_OF_SCOPE_FILTER,
    build_control_total_exprs,
    build_curation_records,
    build_facts,
    build_person_members,
    build_place_members,
    route_records,
    transform,
)
from almoner.schema import Table
from almoner.scratch import materialize_with_metrics
from almoner.sources import Throttle, open_store
from almoner.tables import AUDIT, CURATION, FACTS, INT, LONG, PEOPLE, PLACES

# Transform stage output for the loader: star schema rows before surrogate keys are assigned.
CONFORMED_FACTS = Table(
    "conformed_facts",
    {
        **FACTS.without("person_sk", "place_sk").types,
        "beneficiary_id": LONG,
        "locality_id": LONG,
    },
    key=("aid_id",),
)
CONFORMED_PEOPLE = Table(
    "conformed_people",
    {name: PEOPLE.types[name] for name in ("beneficiary_id", *PERSON_ATTRIBUTES)},
    key=("beneficiary_id",),
)
CONFORMED_PLACES = Table(
    "conformed_places",
    {name: PLACES.types[name] for name in ("locality_id", *PLACE_ATTRIBUTES)},
    key=("locality_id",),
)
ACCEPTED_RECORDS = Table(
    "accepted_records", {**EXTRACTED_RECORDS.types, "locality_id": LONG}, ("aid_id",)
)
FACTS_BY_YEAR = replace(
    FACTS,
    name="mart_aid_by_year",
    types={**FACTS.types, "grant_year": INT},
    divided_by="grant_year",
)


def extract_stage(
    spark: SparkSession,
    source: str,
    mart: str | None = None,
    throttle: Throttle = Throttle(),
) -> DataFrame:
    """Extract revisions changed since the last successful run, parsing amounts as decimals.

    ``amount_error`` flags unparseable amounts, and ``next_cursor`` is where the next run starts.
    `throttle` sets the page size and the number of concurrent reads from the source.
    """
    source_store = open_store(spark, source, throttle)
    window = get_next_window(
        source_store, read_cursor(open_store(spark, mart or source))
    )
    revisions = extract(source_store, window).selectExpr(
        "aid_id",
        "revision",
        "beneficiary_id",
        "aid_label",
        "exact_amount AS amount",
        "amount IS NOT NULL AND exact_amount IS NULL AS amount_error",
        "granted_on",
        "updated_at",
    )
    next_cursor = F.lit(window.until and str(window.until)).cast("timestamp_ntz")
    return deduplicate_by_key(revisions, EXTRACTED_RECORDS.key).withColumn(
        "next_cursor", next_cursor
    )


def transform_stage(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Write conformed dimension members, facts and curation records.

    Returns the accepted and curated records, labelled by ``flow``. Records from other provinces
    are dropped and counted in the run's audit row.
    """
    source_store = open_store(spark, source)
    target_store = open_target(spark, target)
    registry = Registry(source_store, policy)
    run = AuditRecord("transform")
    with audited(target_store, run) as transaction:
        transformed = add_batch_id(
            transform(extract(source_store), registry, by_id=False), run.batch_id
        )
        transformed, totals = materialize_with_metrics(
            transformed, **build_control_total_exprs()
        )
        run.note(**totals)
        run_concurrently(
            spark,
            lambda: transaction.overwrite(CONFORMED_FACTS, build_facts(transformed)),
            lambda: transaction.overwrite(
                CONFORMED_PEOPLE, build_person_members(transformed)
            ),
            lambda: transaction.overwrite(
                CONFORMED_PLACES, build_place_members(transformed, registry)
            ),
            lambda: transaction.overwrite(
                CURATION, build_curation_records(transformed)
            ),
        )
    return transformed.where(f"NOT {OUT_OF_SCOPE_FILTER}").selectExpr(
        "aid_id",
        f"if({ACCEPTED_FILTER}, 'accepted', 'curated') AS flow",
        "beneficiary_id",
        "full_name",
        "locality_id",
        "aid_type",
        "exact_amount AS amount",
        "vulnerability",
    )


def route_curation(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Write accepted and curated records to separate tables and return every record's outcome.

    Records from other provinces are excluded from both tables and counted in the run's audit row.
    """
    source_store = open_store(spark, source)
    target_store = open_target(spark, target)
    run = AuditRecord("route")
    with audited(target_store, run) as transaction:
        routed = route_records(extract(source_store), Registry(source_store, policy))
        routed = add_batch_id(
            routed.selectExpr(*ACCEPTED_RECORDS.columns, "outcome"), run.batch_id
        )
        routed, totals = materialize_with_metrics(routed, **build_control_total_exprs())
        run.note(**totals)
        run_concurrently(
            spark,
            lambda: transaction.overwrite(
                ACCEPTED_RECORDS, routed.where(ACCEPTED_FILTER)
            ),
            lambda: transaction.overwrite(CURATION, build_curation_records(routed)),
        )
    return routed.selectExpr("aid_id", "revision", "beneficiary_id", "outcome")


def audit_run(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Dry-run a full load: log and return its row counts and control total without loading data."""
    source_store = open_store(spark, source)
    target_store = open_target(spark, target)
    run = AuditRecord("dry run")
    with audited(target_store, run):
        extracted = extract(source_store)
        total_exprs = build_control_total_exprs()
        routed = route_records(extracted, Registry(source_store, policy))
        extracted_count, (routed_count, *total_values) = run_concurrently(
            spark,
            extracted.count,
            routed.selectExpr("count(*)", *total_exprs.values()).first,
        )
        run.note(
            extracted=extracted_count,
            superseded=extracted_count - routed_count,
            **dict(zip(total_exprs, total_values)),
        )
    audit_rows = target_store.read(AUDIT).where(f"batch_id = '{run.batch_id}'")
    return audit_rows.selectExpr("batch_id", "status", *FIGURES)


def load_stage(
    spark: SparkSession,
    source: str,
    mart: str | None = None,
    target: str | None = None,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Load accepted records into a copy of the mart twice and return metrics per run and table.

    The load is idempotent, so retries are safe: the second run inserts and changes nothing.
    """
    source_store = open_store(spark, source)
    mart_copy = copy_mart(spark, mart or source, target)
    registry = Registry(source_store, policy, fixes=read_applied_fixes(mart_copy))
    reports = []
    extent = Extent.stored(
        LOADABLE.conform(
            transform(extract(source_store), registry).where(ACCEPTED_FILTER)
        )
    )
    for run_no in (1, 2):
        run = AuditRecord("load stage")
        with audited(mart_copy, run) as transaction:
            loader = Loader(
                mart_copy,
                transaction,
                read_load_state(mart_copy),
                registry,
                reread="true",
            )
            load_result = loader.load(add_batch_id(extent.batch, run.batch_id), extent)
            run.note(**load_result.figures)
        for table, upsert_result in zip((FACTS, PEOPLE, PLACES), load_result.upserts):
            total_expr = (
                "sum(CAST(amount AS DECIMAL(38,4)))" if table is FACTS else "NULL"
            )
            report = mart_copy.read(table).selectExpr(
                f"{run_no} AS run_no",
                f"'{table.name}' AS table_name",
                f"{upsert_result.inserted}L AS inserted",
                f"{upsert_result.matched}L AS matched",
                "count(*) AS rows_after",
                f"CAST({total_expr} AS DECIMAL(38,4)) AS total_amount",
            )
            reports.append(report)
    return reduce(DataFrame.unionByName, reports)


def bulk_load(spark: SparkSession, mart: str, target: str | None = None) -> DataFrame:
    """Write all facts in parallel to a table partitioned by grant year, and read them back.

    A rerun overwrites the table atomically.
    """
    facts = open_store(spark, mart).read(FACTS)
    target_store = open_target(spark, target)
    with audited(target_store, AuditRecord("bulk load")) as transaction:
        transaction.overwrite(
            FACTS_BY_YEAR, facts.selectExpr("*", "year(granted_on) grant_year")
        )
    return target_store.read(FACTS_BY_YEAR)
