"""Small random tables of edge-case values. All text is synthetic and deliberately malformed.

Only the library's required invariants hold: keys are non-null, and rows sharing a key are identical.
"""

import math
import random
from datetime import date, datetime, timedelta
from decimal import Decimal

TICK = timedelta(microseconds=1)
IDS = [-(2**63), -1001, -1000, -1, 0, 999, 1000, 2**53, 2**53 + 1, 2**63 - 1]
REVISIONS = [-(2**31), -1, 0, 1, 1, 1, 2, 2, 3, 65, 70_000, 2**31 - 1]
VALID_AMOUNTS = ["10", "10.00", "010", "0", "0.0001", "12.5", "999999999999999.9999"]
INVALID_AMOUNTS = [
    None,
    "",
    "-0",
    "-5",
    "10\n",
    " 10",
    "1e3",
    "1.",
    "1.00005",
    "١٢",
    "1" * 16,
    "1,5",
]
LABELS = [
    None,
    "",
    " \t",
    "alquiler",
    " Leña  y\nabrigo",
    "LENA Y ABRIGO",
    "bolsón",
    "?",
]
NAMES = [None, "", " ", "Ana  Paz", " ana\tpaz　", "S/D", "SiN dato", "-", "José"]
DOCUMENT_NUMBERS = [
    None,
    "",
    "000",
    "s/d",
    "12.345",
    "DOC 012345 ",
    "77",
    "٧٧",
    "0-0-9",
    "1" * 30,
]
ACCOUNTS = [
    None,
    [],
    [None],
    [""],
    ["77"],
    ["a", "a"],
    ["a", "b"],
    ["b", None, "c"],
    ["A"],
]
PLACES = [
    "Orán",
    " ORAN",
    "Orano",
    "Cañada",
    "Canada",
    "Villa  Sol",
    "Vlila Sol",
    "A",
    "\t",
    "😀x",
]
PROVINCES = ["Salta", "SALTA", " salta\t", "Salta\n", "Nueva Salta", "Sal ta", "", None]
COORDINATES = [
    (None, None),
    (math.nan, -65.0),
    (91.0, 0.0),
    (-24.0, -65.0),
    (-24.1, -65.13),
    (-24.3, -65.0),
    (0.0, 179.95),
    (0.01, -179.97),
    (89.95, 10.0),
    (89.9, -170.0),
]
SCORES = [None, *map(Decimal, "-3 0 0.99 1 29 57 113 148.99 149 200 99999.99".split())]
INDICES = [None, *map(Decimal, "-0.01 0 0.33 0.34 0.66 0.67 1 1.01".split())]
MONEY = [
    None,
    *map(Decimal, "-7 0 10 10 11 12 12.5 13 900 999999999999999.9999".split()),
]
BIRTH_DATE_STRINGS = [
    None,
    "",
    "1980-02-29",
    "1981-02-29",
    "29/02/2000",
    "0000-01-01",
    "1582-10-10",
    "1/2/1980",
]
DATES = [
    None,
    date(1899, 12, 31),
    date(2000, 1, 1),
    date(2022, 12, 31),
    *(date(year, month, 1) for year in (2023, 2024) for month in (1, 2, 12)),
    *(date(2024, 1, n) for n in (1, 1, 4, 8)),
    date(2025, 6, 30),
    date(2025, 7, 1),
    date(2025, 12, 31),
    date(2026, 1, 1),
]
CURSOR = datetime(2024, 7, 1)
BOUNDS = [CURSOR - timedelta(days=n, hours=h) for n in (0, 1, 2, 4, 7) for h in (0, 7)]
CUTOFFS = [datetime(2024, 10, 1), datetime(2025, 1, 1), datetime(2025, 5, 1)]
# The second entry falls in a daylight saving time gap in the test time zone.
TIMESTAMPS = [
    None,
    datetime(2024, 9, 8, 0, 30),
    *(instant + n * TICK for instant in BOUNDS + CUTOFFS + CUTOFFS for n in (0, 1)),
]
DELAYS = [
    -TICK,
    *(timedelta(days=n) + m * TICK for n in (-14, 0, 1) for m in (-1, 0, 1)),
]
BATCHES = [f"b{n}" for n in range(9)] + ["B1", "b1 "]


def generate_edge_case_tables(
    seed: int, dates: list[date | None] = DATES
) -> dict[str, list[dict]]:
    """Generate random edge-case rows for every table, keyed by table name."""
    rng = random.Random(seed)
    pick = rng.choice
    aid_ids = IDS + list(range(1, 150))
    person_ids = IDS + list(range(1, 50))
    locality_ids = list(range(-2, 14))

    def pick_foreign_key(keys: list, orphan_key: int = 404):
        return pick([None, orphan_key, *keys, *keys[:1] * (len(keys) // 2)])

    def make_revision_keys(ids: list[int]) -> list[tuple[int, int]]:
        return [
            (n, r)
            for n in ids
            for r in set(rng.choices(REVISIONS, k=rng.randint(1, 4)))
        ]

    def add_duplicates_and_shuffle(rows: list[dict]) -> list[dict]:
        rows = rows + rng.choices(rows, k=len(rows) // 5)
        return rng.sample(rows, len(rows))

    def make_aid_record(aid_id: int, revision: int) -> dict:
        updated_at = pick(TIMESTAMPS)
        return {
            "aid_id": aid_id,
            "revision": revision,
            "beneficiary_id": pick_foreign_key(person_ids),
            "aid_label": pick(LABELS),
            "channel": pick(LABELS),
            "amount": pick(VALID_AMOUNTS * 5 + INVALID_AMOUNTS),
            "granted_on": pick(dates),
            "updated_at": updated_at,
            "arrived_at": (updated_at or CURSOR) + pick(DELAYS),
            "note": pick([None, "", 'a "note"\nof two lines 😀', "x" * 3000]),
        }

    def make_beneficiary(beneficiary_id: int, revision: int) -> dict:
        lat, lon = pick(COORDINATES)
        address = {
            "street": pick(NAMES),
            "place": pick([None, *PLACES]),
            "lat": lat,
            "lon": lon,
        }
        return {
            "beneficiary_id": beneficiary_id,
            "revision": revision,
            "document_no": pick(
                [*DOCUMENT_NUMBERS, *[str(rng.randint(100, 130))] * 20]
            ),
            "full_name": pick(NAMES),
            "sex": pick([None, "F", "M", "X", "f", "all"]),
            "birth_date": pick(
                [None, date(1994, 5, 5), date(1964, 1, 1), date(1913, 1, 1)]
            ),
            "locality_id": pick([None, 404, *[pick_foreign_key(locality_ids)] * 8]),
            "address": pick([None, *[address] * 6]),
            "accounts": pick(ACCOUNTS + [None] * 12),
            "raw_score": pick(SCORES),
            "merged_into": pick(
                [
                    None,
                    None,
                    beneficiary_id,
                    pick_foreign_key(person_ids),
                    pick(person_ids),
                ]
            ),
            "updated_at": pick(
                TIMESTAMPS + [datetime(2024, 1, 1, 23), datetime(2020, 1, 1)] * 6
            ),
        }

    def make_locality(locality_id: int) -> dict:
        lat, lon = pick(COORDINATES)
        return {
            "locality_id": locality_id,
            "locality": pick(PLACES),
            "department": pick([None, "North", "north"]),
            "province": "Salta" if locality_id < 2 else pick(PROVINCES),
            "lat": lat,
            "lon": lon,
            "population": pick([None, 0, -1, 7, 3000]),
        }

    def make_run(batch_id: str, attempt: int) -> dict:
        return {
            "batch_id": batch_id,
            "attempt": attempt,
            "status": pick(["SUCCESS", "FAILED", "RUNNING"]),
            "cursor_lo": pick([None, *BOUNDS[2:]]),
            "cursor_hi": pick(BOUNDS[:6]),
            "started_at": pick(BOUNDS[:4]),
        }

    def make_fact(aid_id: int) -> dict:
        return {
            "aid_id": aid_id,
            "revision": pick(REVISIONS),
            "person_sk": pick_foreign_key(list(range(-1, 34)), orphan_key=70_000),
            "place_sk": pick_foreign_key(list(range(-1, 12)), orphan_key=70_000),
            "granted_on": pick(dates),
            "aid_type": pick([None, "RENT", "RENT", "rent"]),
            "amount": pick(MONEY),
            "vulnerability": pick(INDICES),
            "batch_id": pick([None, "unlogged", *BATCHES]),
        }

    def make_roll_entry(entry_id: int) -> dict:
        return {
            "entry_id": entry_id,
            "document_no": pick(DOCUMENT_NUMBERS),
            "full_name": pick([*NAMES, "Paz, Ana"]),
            "born": pick(BIRTH_DATE_STRINGS),
            "place": pick(PLACES),
            "members": pick([None, "", "03", "+3", "3 ", "9" * 9, "9" * 10]),
            "income": pick(VALID_AMOUNTS + INVALID_AMOUNTS),
            "listed_at": pick(TIMESTAMPS),
        }

    def make_visit(visit_id: int) -> dict:
        return {
            "visit_id": visit_id,
            "beneficiary_id": pick_foreign_key(person_ids),
            "members": pick([None, 0, 1, 4, 30, 99]),
            "rooms": pick([None, 0, 1, 2, 3]),
            "income": pick(MONEY),
            "dwelling": pick(
                [None, {"flooring": None}, {"flooring": "tile", "piped_water": True}]
            ),
            "needs": pick(ACCOUNTS),
        }

    def make_geo_fix(fix_id: int) -> dict:
        correction = {
            "locality_id": pick_foreign_key(locality_ids),
            "decided_on": pick(dates[:3]),
        }
        return {
            "fix_id": fix_id,
            "beneficiary_id": pick_foreign_key(person_ids),
            **correction,
        }

    def make_deletion(log_id: int, aid_id: int | None) -> dict:
        action = pick(["DELETE", "DELETE", "RESTORE", "delete"])
        return {
            "log_id": log_id,
            "aid_id": aid_id,
            "action": action,
            "logged_at": pick(TIMESTAMPS),
        }

    beneficiaries = [make_beneficiary(*key) for key in make_revision_keys(person_ids)]
    codes = [
        ("aid_type", "ALQUILER", "RENT"),
        ("aid_type", "LEÑA Y ABRIGO", "HEATING"),
        ("aid_type", "BOLSON", "FOOD_BASKET"),
        ("channel", "BOLSON", "IN_KIND"),
        ("channel", "alquiler", "NEVER_MATCHED"),
    ]
    tables = {
        "aid_records": add_duplicates_and_shuffle(
            [make_aid_record(*key) for key in make_revision_keys(aid_ids)]
        ),
        "beneficiaries": add_duplicates_and_shuffle(beneficiaries),
        "home_visits": [make_visit(n) for n in aid_ids],
        "town_rolls": add_duplicates_and_shuffle(
            [make_roll_entry(n) for n in person_ids]
        ),
        "geo_fixes": [make_geo_fix(n) for n in aid_ids],
        "localities": [make_locality(n) for n in locality_ids],
        "code_map": [
            dict(zip(("code_set", "variant", "standard"), code)) for code in codes
        ],
        "run_log": [
            make_run(batch, n + 1)
            for batch in BATCHES
            for n in range(rng.randint(1, 3))
        ],
        "mart_aid": [
            make_fact(n) for n in rng.sample(aid_ids, 90) + list(range(200, 350))
        ],
        "mart_people": [
            {**pick(beneficiaries), "person_sk": n, "batch_id": pick([None, *BATCHES])}
            for n in range(-1, 32)
        ],
        "mart_places": [
            {**make_locality(pick(locality_ids)), "place_sk": n} for n in range(-1, 10)
        ],
    }
    for row in tables["home_visits"]:
        row["visited_on"] = pick(dates)
    deletions = [
        make_deletion(n, pick([None, *aid_ids, *range(200, 260)]))
        for n in range(-5, 200)
    ]
    return {**tables, "aid_deletions": add_duplicates_and_shuffle(deletions)}
