"""Generate small extracts of edge-case rows.

All names, identifiers and addresses are synthetic test data, and many are intentionally malformed.
Values are drawn from small pools so that ties, duplicates and shared keys are common.
"""

import datetime as dt
import random
from decimal import Decimal

from careframe.sources.schemas import SCHEMAS
from tests.support import day, noon

NPIS = [
    *(
        "9048150673",
        "9048150674",
        "9048105673",
        "0948150673",
        "9419542805",
        "9419542850",
    ),
    *(
        "9351518797",
        "9062889198",
        "9720171070",
        "9583792418",
        "9605522298",
        "9120237216",
    ),
    *(
        "9944508552",
        "9342685135",
        "9741570284",
        "9954570435",
        "0000000000",
        "9999999999",
    ),
    *(
        "",
        "  ",
        " 9048150673 ",
        "9048150673\n",
        "9048150673.0",
        "904815067",
        "９０４８１５０６７３",
    ),
]
NAMES = [
    *(
        "Ada Quill MD",
        "ADA  QUILL MD",
        "Ada Quil MD",
        "Quill, Ada MD",
        " Ada Quill MD ",
    ),
    *("Zoë Marsh NP", "Zoë Marsh NP", "ZOË MARSH", "Bo", "B", "", " ", "𝒵oë Marsh NP"),
    "Long Name Group " * 30,
    "Long Name Group " * 29 + "Long Name Grope",
]
AMOUNTS = [
    Decimal(text)
    for text in ("0.00", "0.01", "-0.02", "10.00", "10.05", "-7.50", "999.99")
]
DAYS = [
    day(number)
    for number in (*range(-3, 9), *range(33, 42), -400, -399, 60, 95, 96, 130)
]
TIMESTAMPS = [
    *(noon(number) for number in (-30, -1, 1, 2, 8, 9, 40, 100, 130)),
    noon(8) + dt.timedelta(microseconds=1),
    dt.datetime(2024, 1, 1),
    dt.datetime(2024, 4, 1),
]

VALUES_BY_COLUMN = {
    "patient_id": [1] * 8 + list(range(2, 16)),
    "event_type": [
        "ADMISSION",
        "ADMISSION",
        "ADMISSION",
        "admission",
        "ADMISSION ",
        "OUTPATIENT",
    ],
    "auth_type": ["INPATIENT", "INPATIENT", "INPATIENT", "inpatient", "SNF"],
    "region": ["East", "West", "west", "ALL"],
    "office_name": ["Elm", "Elm ", "Oak", "Ash", "Fir", "Ölbaum", "", "COMPANY TOTAL"],
    "diagnosis": ["DX1", "dx1", "DX2"],
    "disposition": ["HOME", "HOME", "SNF", "LEFT_EARLY"],
    "planned": [False, False, True],
    "member_id": ["M1", " M1 ", "m1", "M2", "M3", "M4", "M6"],
    "patient_age": [0, 40, 101],
    "payer": ["payer_a", "payer_a", "payer_b", "payer_e", "Payer_A"],
    "procedure_code": ["PR1", "PR1", "PR2"],
    "claim_status": ["PAID", "PAID", "DENIED", "PENDING", "paid"],
    "facility": ["North General", "South General"],
    "note": ["", "two\nlines", "再送 " * 2000],
    "npi": NPIS + NPIS[:1] * 8,
    "replaced_by_npi": NPIS + [None] * 25 + ["1111111111"],
    "provider_name": NAMES,
    "specialty": ["Cardiology", "CARDIOLOGY ", "Oncology", ""],
    "city": ["Lund", "LUND", "Århus"],
    "status": ["ACTIVE", "ACTIVE", "active", "INACTIVE"],
    "email": [
        "",
        " ",
        " A@x.example",
        *(f"{letter}@x.example" for letter in "abcdefghijklmnopq"),
    ],
    "member_count": [0, 1, 1, 50],
    "file_date": [dt.date(2024, 3, 1), dt.date(2024, 4, 1), dt.date(2024, 6, 1)],
    "term_date": [*DAYS, dt.date(2099, 12, 31), None, None],
}
VALUES_BY_TYPE = {"date": DAYS, "timestamp_ntz": TIMESTAMPS, "decimal(18,2)": AMOUNTS}

# Maps the end column of each date range to its start column.
START_COLUMN_BY_END_COLUMN = {
    "discharge_date": "admit_date",
    "auth_end_date": "auth_start_date",
    "encounter_end": "encounter_start",
}
RANGE_LENGTHS = [0, 0, 0, 1, 1, 2, 3, 5, 31, -1, -3]

NON_NULLABLE_COLUMNS = {"payer", "received_at", "recorded_at", "file_date", "linked_at"}
TABLES_WITH_UNIQUE_IDS = {
    *("clinical_events", "admissions", "crm_providers", "eligibility_files"),
    *("member_crosswalk", "discharge_abstracts"),
}


def generate_edge_case_extracts(seed: int) -> dict[str, list[dict]]:
    """Return edge-case rows for every extract, keyed by table name."""
    rng = random.Random(seed)
    extracts = {table: _generate_edge_case_table(rng, table) for table in SCHEMAS}
    for encounter in extracts["hie_encounters"]:
        encounter["hie_encounter_id"] = rng.randrange(90)
    open_ended_auth = {"authorization_id": -1, "patient_id": 2, "payer": "payer_a"}
    extracts["authorizations"].append(
        open_ended_auth
        | {"auth_start_date": day(1), "auth_end_date": dt.date(2099, 12, 31)}
    )
    return extracts


def _generate_edge_case_table(rng: random.Random, table: str) -> list[dict]:
    n_rows = (
        36 if "provider_name" in SCHEMAS[table] else 300 if table == "claims" else 140
    )
    rows = [
        _generate_edge_case_row(rng, table, row_id)
        for row_id in rng.sample(range(n_rows), n_rows)
    ]
    if table not in TABLES_WITH_UNIQUE_IDS:
        rows += [dict(row) for row in rng.choices(rows, k=n_rows // 8)]
    return rows


def _generate_edge_case_row(rng: random.Random, table: str, row_id: int) -> dict:
    row = {}
    for column, data_type in SCHEMAS[table].items():
        if column.endswith("_id") and column not in VALUES_BY_COLUMN:
            row[column] = row_id
        elif column not in NON_NULLABLE_COLUMNS and rng.random() < 0.1:
            row[column] = None
        elif column == "raw_line":
            row[column] = _generate_edge_case_line(rng)
        elif start := row.get(START_COLUMN_BY_END_COLUMN.get(column)):
            row[column] = start + dt.timedelta(days=rng.choice(RANGE_LENGTHS))
        else:
            row[column] = rng.choice(
                VALUES_BY_COLUMN.get(column) or VALUES_BY_TYPE[data_type]
            )
    return row


def _generate_edge_case_line(rng: random.Random) -> str:
    malformed_dates = [
        "2023-02-29",
        "2024-1-05",
        "01/05/2024",
        "2024-01-05\n",
        "0000-01-01",
        "",
    ]
    fields = [
        rng.choice(["M1", " M1 ", "m1", "M2", "M3", "M4", "M5", ""]),
        rng.choice(NPIS + ["2222222222"] * 4),
        rng.choice(NAMES),
        rng.choice(malformed_dates + [" 2024-02-29 "] * 20),
    ]
    non_data_lines = [
        "",
        "  ",
        "\t",
        "|||",
        "member_id|npi",
        " member_id | npi |x|y",
        "member_id",
    ]
    malformed_lines = [*non_data_lines, "|".join(fields[:3]), "|".join(fields) + "|"]
    return rng.choice(malformed_lines) if rng.random() < 0.15 else "|".join(fields)
