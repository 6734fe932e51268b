"""Streaming upserts into the star schema."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from almoner.operators.cleaning import add_batch_id
from almoner.plans.extract import RECORDS, with_exact_amount
from almoner.plans.load import Loader
from almoner.plans.policy import DEFAULT_POLICY, Policy
from almoner.plans.registry import (
    PERSON_ATTRIBUTES,
    REGISTRATIONS,
    Registry,
    read_applied_fixes,
    get_current_people,
)
from almoner.plans.star import Dimension
from almoner.plans.transform import transform
from almoner.schema import Table
from almoner.sources import Store
from almoner.streaming.feeds import MicroBatch, Sink, select_declared_columns
from almoner.tables import INDEX, INT, PEOPLE

# Every registered person. The revision is stored to detect older revisions that arrive late.
REGISTERED_PEOPLE = Dimension(
    Table(
        "registered_people",
        {**PEOPLE.types, "revision": INT, "vulnerability": INDEX},
        PEOPLE.key,
        optional=True,
    ),
    natural_key="beneficiary_id",
    attributes=("revision", *PERSON_ATTRIBUTES, "vulnerability"),
    version="revision",
)


def load_mart(
    records: DataFrame, source: Store, sink: Sink, policy: Policy = DEFAULT_POLICY
) -> StreamingQuery:
    """Load a stream of assistance records, validated against the current registry in `source`.

    Micro-batches go through the same stages as batch loads. Each revision is applied once, and an
    older revision that arrives late neither overwrites a fact nor restores a retracted one.
    """

    def process_batch(batch: MicroBatch) -> None:
        source.refresh()
        extracted_df = with_exact_amount(batch.rows)
        extent = batch.extent
        registry = Registry(source, policy, extent, read_applied_fixes(sink.mart))
        transformed_df = add_batch_id(
            transform(extracted_df, registry), batch.run.batch_id
        )
        loader = Loader(
            sink.mart, batch.transaction, batch.position, registry, reapply=False
        )
        batch.run.note(**loader.load(transformed_df, extent).figures)

    return sink.start(
        select_declared_columns(records, RECORDS), "stream load", process_batch
    )


def maintain_people(
    changes: DataFrame, sink: Sink, policy: Policy = DEFAULT_POLICY
) -> StreamingQuery:
    """Upsert each beneficiary's latest revision into `REGISTERED_PEOPLE` under a stable key."""

    def process_batch(batch: MicroBatch) -> None:
        people_df = add_batch_id(
            get_current_people(batch.rows, policy), batch.run.batch_id
        )
        REGISTERED_PEOPLE.upsert(sink.mart, batch.transaction, people_df)

    return sink.start(
        select_declared_columns(changes, REGISTRATIONS), "stream people", process_batch
    )
