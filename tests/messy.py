"""Generate synthetic tables of dirty data that still conforms to the schemas.

Values are drawn from small pools to produce key collisions, timestamp ties and strings that differ
only in whitespace or case. Nullable fields and array elements are often null, and some payloads
are deliberately malformed.
"""

import json
import random
from datetime import date, datetime, timedelta
from decimal import Decimal

from pyspark.sql.types import ArrayType, DataType, DecimalType, StructType

from payledger.sources.schemas import DATE, SCHEMAS, TEXT, TIME, get_key_column
from tests.tables import payload

ROW_COUNT = 90
NON_NULL_COLUMNS = {
    "party": {"party_type"},
    "invoice_arrival": {"received_at"},
    "invoice_event": {"kind", "logged_at"},
    "staged_invoice": {
        "created_at",
        "due_date",
        "invoice_date",
        "invoice_number",
        "status",
        "total_amount",
    },
}
FIXED_PARTIES = {0: "CUSTOMER", 1: "CUSTOMER", 2: "CUSTOMER", 5: "VENDOR"}

COMPANIES = [
    "C01",
    "C01",
    "C01",
    "C01 ",
    " C01",
    "c01",
    "\tC02",
    "C02",
    "C02",
    "",
    " ",
    "Ä1",
]
INVOICE_NUMBERS = [
    "INV-1",
    "INV-1 ",
    "inv-1",
    "INV-10",
    "",
    " ",
    "A%_",
    "N" * 15 + "1",
    "N" * 15 + "2",
]
INVOICE_NUMBERS += ["\N{GRINNING FACE}" * 16, *(f"B{number}" for number in range(14))]
VENDORS = ["V7", "V7", "v7 ", "V-7", "", "V8\r\n", "W" * 13, "X1", "X2", "X3"]
TEXT_VALUES = [
    "",
    " ",
    " Rent\t",
    "Row 12 of 'A'1' 7",
    "é\r\nß",
    'say "hi" \\',
    "x" * 300,
    "100%s",
]
STATUSES = ["READY", "READY", "PUSHED", "PUSHED", "RUNNING", "IMPORTED"]
STATUSES += ["IMPORT_FAILED", "STAGING_FAILED", "ready"]
AMOUNTS = [
    "0",
    "1",
    "1",
    "3",
    "-2.345",
    "0.005",
    "0.0101",
    "33.3333",
    "-40",
    "40",
    "60000.5",
]
DAYS = [date(2022, 12, 31), date(2023, 12, 31), date(2024, 1, 1), date(2024, 1, 15)]
DAYS += [
    date(2024, 7, 1),
    date(2024, 10, 3),
    date(2024, 12, 2),
    date(2025, 1, 1),
    date(2025, 2, 1),
]

VALUE_POOLS = {
    "party_type": ["VENDOR", "VENDOR", "VENDOR", "CUSTOMER", "CUSTOMER", "COMPANY"],
    "party_id": VENDORS + COMPANIES + [f"P{number}" for number in range(60)],
    "party_name": [
        "Acme Tooling Ltd",
        "ACME tooling, ltd.",
        "Acme Toolings Ltd",
        "Ab",
        *TEXT_VALUES,
    ],
    "company_id": COMPANIES,
    "vendor_id": VENDORS,
    "invoice_number": INVOICE_NUMBERS,
    "tran_no": [number[:15] for number in INVOICE_NUMBERS],
    "entity_id": [f"{number[:15]} - IN" for number in INVOICE_NUMBERS],
    "column_value": INVOICE_NUMBERS,
    "voucher_no": [f"Q{key:09d} " for key in range(ROW_COUNT)],
    "gl_account_number": ["6100-10", "6100-10 ", " 6100-10", "7000", "-1", ""],
    "kind": ["STATUS"] * 4 + ["REQUEUE", "PUSH", "IMPORT", "IMPORT"],
    "line_type": ["PO_MATCHED", "ADDITIONAL_CHARGE", "po_matched"],
    "user_id": ["admin", "admin ", "Admin"],
    "step_key": [2200900, 2200900, 7],
    "attempt": [0, 1, 1, 2, 8, 9],
    "result_code": [-20, -20, 1, -10],
    "return_value": [0, 0, 1, 7],
    "staging_id": [*range(-2, ROW_COUNT), *[5] * 30],
    "item_key": [1, 2],
    "vendor_key": [*[5] * 8, *range(-3, 12), 2**40],
    "tran_amount": [
        Decimal(40),
        Decimal(40),
        Decimal("40.0101"),
        Decimal(1),
        Decimal(-1),
    ],
}


def generate_messy_tables(seed: int) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    tables = {name: _random_rows(rng, name) for name in SCHEMAS}
    for party in tables["party"]:
        party["party_type"] = FIXED_PARTIES.get(party["party_key"], party["party_type"])
    for arrival in tables["invoice_arrival"]:
        arrival["payload"] = _random_payload(rng)
    for invoice in rng.sample(tables["staged_invoice"], ROW_COUNT // 3):
        invoice["invoice_number"] = f"OWN-{invoice['staging_id']}"
    for session, invoice in zip(tables["import_session"], tables["staged_invoice"]):
        for log_entry in filter(None, (session["voucher_log"] or [])[:3]):
            log_entry["tran_no"] = invoice["invoice_number"][:15]
            log_entry["voucher_no"] = f"Q{invoice['staging_id']:09d}"
    tables["invoice_event"] += rng.choices(tables["invoice_event"], k=ROW_COUNT)
    return tables


def _random_rows(rng: random.Random, table: str) -> list[dict]:
    count = ROW_COUNT * (
        4 if table in ("invoice_event", "invoice_arrival", "voucher_line") else 1
    )
    keys = rng.sample([*range(-2, count), 2**40], count)
    required = NON_NULL_COLUMNS.get(table, set())
    return [
        {
            field.name: _random_value(
                rng, table, field.name, field.dataType, field.name in required
            )
            for field in SCHEMAS[table]
        }
        | {get_key_column(table): key}
        for key in keys
    ]


def _random_value(
    rng: random.Random, parent: str, name: str, dtype: DataType, required: bool = False
):
    if not required and rng.random() < (0.4 if name == "finished_at" else 0.1):
        return None
    if isinstance(dtype, ArrayType):
        length = rng.randrange(5) * (8 if name in ("log_rows", "voucher_log") else 1)
        return [
            _random_value(rng, name, name, dtype.elementType) for _ in range(length)
        ]
    if isinstance(dtype, StructType):
        return {
            field.name: _random_value(rng, parent, field.name, field.dataType)
            for field in dtype
        }
    if name in VALUE_POOLS:
        return rng.choice(VALUE_POOLS[name])
    if name == "status" and dtype == TEXT:
        return rng.choice(
            ["Fatal", "Fatal", "Info"] if parent == "log_rows" else STATUSES
        )
    if isinstance(dtype, DecimalType):
        return Decimal(
            "10000000000000.0001" if rng.random() < 0.01 else rng.choice(AMOUNTS)
        )
    if dtype == DATE:
        return rng.choice(DAYS[:3])
    if dtype == TIME:
        minutes = rng.choice([0, 0, 5, 10, 60, 1439])
        micros = rng.choice([0, 0, 0, 1])
        midnight = datetime.combine(rng.choice(DAYS), datetime.min.time())
        return midnight + timedelta(minutes=minutes, microseconds=micros)
    if dtype == TEXT:
        return rng.choice(TEXT_VALUES)
    if name.endswith("_key"):
        return rng.choice([5, 5, 5, *range(-3, 12), 2**40])
    return rng.randrange(3)


def _random_payload(rng: random.Random) -> str | None:
    body = payload(
        companyId=rng.choice(COMPANIES),
        vendorId=rng.choice(VENDORS[:5]),
        invoiceNumber=rng.choice([*INVOICE_NUMBERS[:12], 17]),
    )
    header_mutations = {
        "invoiceType": ["3-way", " non po", "4 way", "", None, True],
        "vendorKey": [0, "12", "V-12", 1.5],
        "invoiceDate": ["", "2024-02-30", "2024-03-01T09:00:00Z", " 2024-03-01", None],
        "exportDate": ["", "soon", "2024-04-01", ["2024-04-01"]],
        "totalAmount": [100.01, 100.02, "100", "n/a", None, 10**16, 99.99995],
        "currency": ["EUR", "x" * 11, " "],
        "memo": [" Rent ", "true", {"a": 1}],
        "lines": [[], None, {"lineAmount": 100}, [None], [7]],
        "Memo": [1.5, None, [1]],
    }
    line_mutations = {
        "lineType": ["freight", "tariff", " ", "po"],
        "lineAmount": [None, "1,000", "60"],
        "rcvrLineKey": [None, "x"],
        "description": [None, "\t"],
        "unitMeasure": ["u" * 21, "EA"],
    }
    for target, mutations in (
        (body["lines"][0], line_mutations),
        (body, header_mutations),
    ):
        for name in rng.sample(sorted(mutations), rng.choice([0, 0, 0, 1, 2])):
            target[name] = rng.choice(mutations[name])
    text = json.dumps(body)
    malformed = [None, "", text[:-1], f"{text} x", f"[{text},{text}]", f"[[{text}]]"]
    malformed += ["[]", "null", "7"]
    return (
        rng.choice(malformed)
        if rng.random() < 0.1
        else rng.choice([text, f" [{text}]\n"])
    )
