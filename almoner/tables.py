"""Table definitions for the welfare office's source system and the data mart."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructType,
    TimestampNTZType,
)

from almoner.schema import Table

LONG = LongType()
INT = IntegerType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
TEXT = StringType()
DATE = DateType()
TIMESTAMP = TimestampNTZType()
MONEY = DecimalType(19, 4)
TOTAL = DecimalType(38, 4)
INDEX = DecimalType(3, 2)
# The highest decimal precision that all common databases support without reducing the scale.
PORTABLE_TOTAL = DecimalType(31, 4)

# Transactional source tables.

AID_RECORDS = Table(
    "aid_records",
    {
        "aid_id": LONG,
        "revision": INT,
        "beneficiary_id": LONG,
        "aid_label": TEXT,
        "channel": TEXT,
        "amount": TEXT,
        "granted_on": DATE,
        "updated_at": TIMESTAMP,
        "arrived_at": TIMESTAMP,
        "note": TEXT,
    },
    key=("aid_id", "revision"),
    money=("amount",),
    day_folders={"updated_at": "updated_on"},
)

AID_DELETIONS = Table(
    "aid_deletions",
    {
        "log_id": LONG,
        "aid_id": LONG,
        "action": TEXT,
        "reason": TEXT,
        "logged_at": TIMESTAMP,
    },
    key=("log_id",),
)

ADDRESS = (
    StructType()
    .add("street", TEXT)
    .add("place", TEXT)
    .add("lat", DOUBLE)
    .add("lon", DOUBLE)
)

BENEFICIARIES = Table(
    "beneficiaries",
    {
        "beneficiary_id": LONG,
        "revision": INT,
        "document_no": TEXT,
        "full_name": TEXT,
        "sex": TEXT,
        "birth_date": DATE,
        "locality_id": LONG,
        "address": ADDRESS,
        "accounts": ArrayType(TEXT),
        "raw_score": DecimalType(7, 2),
        "merged_into": LONG,
        "updated_at": TIMESTAMP,
    },
    key=("beneficiary_id", "revision"),
)

DWELLING = (
    StructType()
    .add("flooring", TEXT)
    .add("piped_water", BOOLEAN)
    .add("electricity", BOOLEAN)
)

HOME_VISITS = Table(
    "home_visits",
    {
        "visit_id": LONG,
        "beneficiary_id": LONG,
        "visited_on": DATE,
        "members": INT,
        "rooms": INT,
        "income": MONEY,
        "dwelling": DWELLING,
        "needs": ArrayType(TEXT),
    },
    key=("visit_id",),
)

TOWN_ROLLS = Table(
    "town_rolls",
    {
        "entry_id": LONG,
        "document_no": TEXT,
        "full_name": TEXT,
        "born": TEXT,
        "place": TEXT,
        "members": TEXT,
        "income": TEXT,
        "listed_at": TIMESTAMP,
    },
    key=("entry_id",),
)

GEO_FIXES = Table(
    "geo_fixes",
    {"fix_id": LONG, "beneficiary_id": LONG, "locality_id": LONG, "decided_on": DATE},
    key=("fix_id",),
)

LOCALITIES = Table(
    "localities",
    {
        "locality_id": LONG,
        "locality": TEXT,
        "department": TEXT,
        "province": TEXT,
        "lat": DOUBLE,
        "lon": DOUBLE,
        "population": INT,
    },
    key=("locality_id",),
)

# A source without a crosswalk can still be loaded: all its labels are treated as unmapped.
CODE_MAP = Table(
    "code_map",
    {"code_set": TEXT, "variant": TEXT, "standard": TEXT},
    key=("code_set", "variant"),
    optional=True,
)

# Star schema: one fact row per assistance record, with person and place dimensions.

FACTS = Table(
    "mart_aid",
    {
        "aid_id": LONG,
        "revision": INT,
        "person_sk": LONG,
        "place_sk": LONG,
        "granted_on": DATE,
        "aid_type": TEXT,
        "amount": MONEY,
        "vulnerability": INDEX,
        "batch_id": TEXT,
    },
    key=("aid_id",),
    optional=True,
)

PEOPLE = Table(
    "mart_people",
    {
        "person_sk": LONG,
        "beneficiary_id": LONG,
        "full_name": TEXT,
        "sex": TEXT,
        "birth_date": DATE,
        "locality_id": LONG,
        "batch_id": TEXT,
    },
    key=("person_sk",),
    optional=True,
)

PLACES = Table(
    "mart_places",
    {"place_sk": LONG, "locality_id": LONG, "locality": TEXT, "department": TEXT},
    key=("place_sk",),
    optional=True,
)

# The full star schema adds a date dimension, which every fact row references by `date_sk`.
DATES = Table(
    "mart_dates",
    {
        "date_sk": INT,
        "calendar_date": DATE,
        "calendar_year": INT,
        "calendar_quarter": INT,
        "calendar_month": INT,
        "day_of_month": INT,
        "iso_weekday": INT,
    },
    key=("date_sk",),
    optional=True,
)
DATED_FACTS = Table(
    FACTS.name, {**FACTS.types, "date_sk": INT}, FACTS.key, optional=True
)

# A second fact table sharing the person and place dimensions: one row per home visit.
VISIT_FACTS = Table(
    "mart_visits",
    {
        "visit_id": LONG,
        "person_sk": LONG,
        "place_sk": LONG,
        "visited_on": DATE,
        "members": INT,
        "rooms": INT,
        "income": MONEY,
        "flooring": TEXT,
        "piped_water": BOOLEAN,
        "electricity": BOOLEAN,
        "needs": ArrayType(TEXT),
        "batch_id": TEXT,
    },
    key=("visit_id",),
    optional=True,
)

# Curation and control tables outside the star schema.

# Orphan and anomalous records with their raw values. Their long notes stay in the source.
CURATION = Table(
    "curation",
    {
        **AID_RECORDS.without("note").types,
        "locality_id": LONG,
        "reason": TEXT,
        "batch_id": TEXT,
    },
    key=("aid_id",),
    optional=True,
)

VISIT_CURATION = Table(
    "curation_visits",
    {**HOME_VISITS.types, "locality_id": LONG, "reason": TEXT, "batch_id": TEXT},
    key=("visit_id",),
    optional=True,
)

# Each beneficiary's effective fix as of the last release. Loads fall back to it when the source
# locality is invalid, so released records do not return to curation.
APPLIED_FIXES = Table(
    "applied_fixes",
    {**GEO_FIXES.types, "batch_id": TEXT},
    key=("beneficiary_id",),
    optional=True,
)

# Records released for loading: their raw values, with the locality that the curators chose.
RELEASED_RECORDS = Table(
    "released_records", CURATION.without("reason").types, CURATION.key, optional=True
)

# Processed revisions that produced no fact row. They act as tombstones, preventing a
# late-arriving older revision from reinserting the fact.
WITHHELD_REVISIONS = Table(
    "withheld_revisions",
    {"aid_id": LONG, "revision": INT},
    key=("aid_id", "revision"),
    optional=True,
)

# Read-only legacy log of the loads that ran before this library managed the mart.
RUN_LOG = Table(
    "run_log",
    {
        "batch_id": TEXT,
        "attempt": INT,
        "status": TEXT,
        "cursor_lo": TIMESTAMP,
        "cursor_hi": TIMESTAMP,
        "started_at": TIMESTAMP,
        "ended_at": TIMESTAMP,
        "message": TEXT,
    },
    key=("batch_id", "attempt"),
    optional=True,
)

# One row per attempt. It is committed with the batch's data, so it also stores the cursor.
AUDIT = Table(
    "registro_ejecuciones",
    {
        **RUN_LOG.types,
        "job": TEXT,
        "wait_seconds": DOUBLE,
        "extracted": LONG,
        "superseded": LONG,
        "accepted": LONG,
        "curated": LONG,
        "out_of_scope": LONG,
        "accepted_amount": PORTABLE_TOTAL,
        "facts_after": LONG,
        "person_sk_floor": LONG,
        "place_sk_floor": LONG,
    },
    key=("batch_id", "attempt"),
    optional=True,
)

MART_TABLES = (
    FACTS,
    PEOPLE,
    PLACES,
    DATES,
    VISIT_FACTS,
    CURATION,
    VISIT_CURATION,
    APPLIED_FIXES,
    RELEASED_RECORDS,
    WITHHELD_REVISIONS,
    RUN_LOG,
    AUDIT,
)
