"""Test parsing, validation and the intake job with synthetic, often deliberately invalid payloads."""

import json
import random
from datetime import date
from decimal import Decimal

import pytest

from payledger.intake import verdicts
from payledger.intake.census import profile_payload_fields
from payledger.intake.payloads import parse_invoices
from payledger.plans import intake
from payledger.plans.books import AUDIT_EVENTS
from tests.stops import stopped_before_publishing
from tests.tables import (
    NOON,
    make_arrivals,
    make_invoice,
    payload,
    table,
    collect_tuples,
)


def collect_by_arrival(df):
    return df.orderBy("arrival_seq").collect()


def parse_payloads(spark, *payloads, **options):
    arrivals = table(spark, "invoice_arrival", make_arrivals(*payloads))
    return collect_by_arrival(parse_invoices(arrivals, **options))


def assess_payloads(spark, *payloads):
    return collect_by_arrival(
        verdicts.validate_arrivals(
            table(spark, "invoice_arrival", make_arrivals(*payloads))
        )
    )


def test_accepts_only_a_single_well_formed_json_object(spark):
    cases = {
        "{}": None,
        " [ {} ]\n": None,
        None: "NOT_JSON",
        "{": "NOT_JSON",
        "{} x": "NOT_JSON",
        "{}{}": "NOT_JSON",
        "{},{}": "NOT_JSON",
        "{}],[{}": "NOT_JSON",
        "{}],1] x": "NOT_JSON",
        "[{}],2": "NOT_JSON",
        "{'a': 1}": "NOT_JSON",
        '{"a": NaN}': "NOT_JSON",
        "[" * 900: "NOT_JSON",
        '{"a": 01e5}': "NOT_JSON",
        '{"a": ' + "7" * 1001 + "}": None,
        '{"a": ' + "[" * 997 + "]" * 997 + "}": None,
        '{"a": ' + "[" * 998 + "]" * 998 + "}": "TOO_LARGE",
        '{"' + "a" * 50_001 + '": 1}': "TOO_LARGE",
        "1e5": "NOT_AN_OBJECT",
        "[{}, null]": "SEVERAL_ELEMENTS",
        "[]": "NOT_AN_OBJECT",
        "[[{}]]": "NOT_AN_OBJECT",
        "null": "NOT_AN_OBJECT",
        '"{}"': "NOT_AN_OBJECT",
    }
    assert {
        row.payload: row.reject_reason for row in parse_payloads(spark, *cases)
    } == cases


def test_fuzzed_payload_acceptance_matches_python_json_parser(spark):
    rng = random.Random(19)
    fuzz_tokens = [
        *'{}[],:"\\ -.e9',
        "",
        "null",
        "1e400",
        '"1e999"',
        "\\ud800",
        "//",
        "\x00",
    ]
    texts = []
    for _ in range(2000):
        text = json.dumps(rng.choice([payload(), [payload()], {}]))
        offset = rng.randrange(len(text) + 1)
        texts.append(
            text[:offset] + rng.choice(fuzz_tokens) + text[offset + rng.randrange(3) :]
        )

    def is_single_json_object(text: str) -> bool:
        try:
            value = json.loads(text)
        except ValueError:
            return False
        return isinstance(
            value[0] if isinstance(value, list) and len(value) == 1 else value, dict
        )

    accepted = [row.reject_reason is None for row in assess_payloads(spark, *texts)]
    assert accepted == list(map(is_single_json_object, texts))


@pytest.mark.parametrize(
    "field, column, readings",
    [
        (
            "totalAmount",
            "total_amount",
            {
                "123456789012345.1234": Decimal("123456789012345.1234"),
                '"-0.00005"': Decimal("-0.0001"),
                "1.2e1": 12,
                '1, "totalAmount": 2': 2,
                "1000000000000000": None,
                "1e999": None,
                '"1e2147483647"': None,
                '"1e-2000000000"': 0,
                '"1e0002"': 100,
                "1.234567890123456789e14": Decimal("123456789012345.6789"),
                "0.00004" + "9" * 2000: 0,
                "5" + "0" * 2000 + "e-2005": Decimal("0.0001"),
                '"1,000"': None,
                '""': None,
                "true": None,
            },
        ),
        (
            "vendorKey",
            "vendor_key",
            {
                '"12"': 12,
                "12.0": 12,
                "1e2": 100,
                str(2**63 - 1): 2**63 - 1,
                str(2**63): None,
            }
            | {
                "1.5": None,
                '"V-12"': None,
                '"1e-2000000000"': None,
                "1." + "0" * 50 + "1": None,
            }
            | {"9.007199254740993e15": 9007199254740993},
        ),
        (
            "invoiceNumber",
            "invoice_number",
            {"17": "17", '"true"': "true", '"1.5"': "1.5", '"[a]"': "[a]", '" "': " "}
            | {"true": None, "1.5": None, '["a"]': None, "{}": None, "1e5": None}
            | {"9" * 39: "9" * 39, '"1e5 \\" 2e5"': '1e5 " 2e5'},
        ),
    ],
)
def test_values_are_parsed_exactly_or_flagged_as_unreadable(
    spark, field, column, readings
):
    rows = parse_payloads(spark, *(f'{{"{field}": {raw}}}' for raw in readings))
    assert [row[column] for row in rows] == list(readings.values())
    assert [row.unreadable for row in rows] == [
        [field] * (v is None) for v in readings.values()
    ]


def test_json_field_names_can_be_overridden(spark):
    body = {"scanLink": "a", "sourceUrl": "b"}
    assert (
        parse_payloads(spark, body, json_names={"source_url": "scanLink"})[0].source_url
        == "a"
    )
    with pytest.raises(ValueError, match="JSON field name"):
        parse_payloads(spark, body, json_names={"source_url": "it's"})


def test_line_strings_resembling_other_json_types_are_preserved(spark):
    inputs = ["plain", "1.5 inch pipe", 1.5, "[sic]", ["sic"]]
    (row,) = parse_payloads(
        spark, {"lines": [{"description": value} for value in inputs]}
    )
    assert [line.description for line in row.lines] == [
        inputs[0],
        inputs[1],
        None,
        inputs[3],
        None,
    ]


def test_field_profile_uses_last_value_of_duplicate_key(spark):
    body = '{"a b": 1, "a b": [], "\\u006demo": null, "lines": [{"poKey": 1}, {"poKey": 2}, 3]}'
    assert collect_tuples(
        profile_payload_fields(
            table(spark, "invoice_arrival", make_arrivals(body, body))
        )
    ) == [
        ("HEADER", "a b", "ARRAY", False, 2, 2, 1),
        ("HEADER", "lines", "ARRAY", True, 2, 2, 1),
        ("HEADER", "memo", "NULL", True, 2, 2, 1),
        ("LINE", "poKey", "NUMBER", True, 4, 2, 1),
    ]


def test_validation_errors_are_listed_in_order(spark):
    minimal_line = {"lineType": "po", "lineAmount": 100, "glAccountKey": 0}
    cases = [
        (payload(), ""),
        (
            payload(totalAmount=100.01, vendorId="", vendorKey=0, invoiceType="3-way"),
            "",
        ),
        (payload(lines=[minimal_line], invoiceType="non po"), ""),
        ({}, "INVOICE_NUMBER VENDOR INVOICE_DATE DUE_DATE TOTAL_AMOUNT LINES"),
        (payload(lines=[]), "LINES TOTAL_MISMATCH"),
        (payload(totalAmount=100.0101), "TOTAL_MISMATCH"),
        (
            payload(invoiceType="4 way", exportDate="2025-02-30"),
            "INVOICE_TYPE EXPORT_DATE",
        ),
        (payload(exportDate="2025-02-03\n"), "EXPORT_DATE"),
        (payload(lines=[minimal_line]), "QUANTITY UNIT_COST RCVR_LINE_KEY PO_LINE_KEY"),
        (
            payload(lines=[minimal_line | {"lineType": "tariff"}, None]),
            "LINE_TYPE LINE_AMOUNT GL_ACCOUNT_KEY",
        ),
    ]
    rows = assess_payloads(spark, *(body for body, _ in cases))
    assert [" ".join(error.code for error in row.errors) for row in rows] == [
        c for _, c in cases
    ]


def test_values_that_pass_validation_may_still_be_unstorable(spark):
    line = {
        "lineAmount": "n/a",
        "glAccountKey": 1,
        "unitMeasure": "x" * 21,
        "itemId": " " * 200,
    }
    (row,) = assess_payloads(
        spark, payload(invoiceNumber=" \t", dueDate="31.03.2024", lines=[line])
    )
    assert row.errors == []
    assert {tuple(violation) for violation in row.unstorable} == {
        (-1, "invoiceNumber", "BLANK"),
        (-1, "dueDate", "BAD_DATE"),
        (0, "lineAmount", "UNREADABLE"),
        (0, "unitMeasure", "TOO_LONG"),
    }


def test_defaults_are_applied(spark):
    no_memo, with_memo = assess_payloads(
        spark, payload(), payload(memo=" Rent ", exportDate="2024-05-06T7")
    )
    assert (no_memo.invoice_type, no_memo.export_date) == ("PO_MATCHED", NOON.date())
    assert no_memo.staged_lines[1].line_type == "ADDITIONAL_CHARGE"
    assert no_memo.staged_lines[1].description == "Invoice line for invoice INV-1"
    assert with_memo.export_date == date(2024, 5, 6)
    assert [line.description for line in with_memo.staged_lines] == ["Brackets", "Rent"]


def test_intake_results_match_sequential_processing(books_with, many_partitions):
    rng = random.Random(11)
    invoice_numbers = ["hot", " HOT\t"] * 10 + ["inv-7", *map(str, range(40))]
    bodies = [
        payload(
            invoiceNumber=rng.choice(invoice_numbers),
            companyId=rng.choice(["C01", "C01", "C01", " "]),
            totalAmount=rng.choice([100, 5]),
        )
        for _ in range(200)
    ]
    ids_by_key = {"INV-7": 7}
    last_id = 7
    expected = []
    for seq, body in enumerate(bodies, start=1):
        dedup_key = (
            body["invoiceNumber"].strip().upper() if body["companyId"].strip() else seq
        )
        if dedup_key in ids_by_key:
            expected.append((seq, "DUPLICATE", None, ids_by_key[dedup_key]))
        elif body["totalAmount"] != 100:
            expected.append((seq, "INVALID", None, None))
        else:
            ids_by_key[dedup_key] = last_id = last_id + 1
            expected.append((seq, "STAGED", last_id, None))

    books = books_with(
        staged_invoice=[make_invoice(7)], invoice_arrival=make_arrivals(*bodies)
    )
    arrivals = books.source["invoice_arrival"]
    intake.run_intake(books, arrivals.filter("arrival_seq <= 70"), "morning")
    intake.run_intake(books, arrivals, "evening")
    stored = books.store.read(intake.VERDICTS)
    assert (
        collect_tuples(
            stored, "arrival_seq", "verdict", "staging_id", "existing_staging_id"
        )
        == expected
    )
    staged = books.staged().filter("staging_id > 7")
    line_ids = [ids for _, ids in collect_tuples(staged, "staging_id", "line_ids")]
    assert sum(line_ids, []) == list(range(1, 2 * (last_id - 7) + 1))


def test_intake_is_idempotent_when_interrupted_or_rerun(books_with):
    books = books_with(
        invoice_arrival=make_arrivals("{", payload(), payload(), {"lines": []})
    )
    arrivals = books.source["invoice_arrival"]
    with stopped_before_publishing():
        intake.run_intake(books, arrivals, "batch")
    assert books.staged().isEmpty()
    for _ in range(2):
        assert intake.run_intake(books, arrivals, "batch").count() == 4
    stored = collect_tuples(books.staged(), "staging_id", "status", "raw_payload")
    assert stored == [(1, "READY", json.dumps(payload()))]
    rejected, duplicate, invalid = collect_by_arrival(
        books.store.read(intake.QUARANTINE)
    )
    assert (rejected.payload, rejected.reject_reason) == ("{", "NOT_JSON")
    assert duplicate.existing_staging_id == 1 and invalid.errors[-1].code == "LINES"
    details = dict(collect_tuples(books.store.read(AUDIT_EVENTS), "event", "detail"))
    assert books.store.read(AUDIT_EVENTS).count() == 4
    assert json.loads(details["DUPLICATE_INVOICE_REJECTED"])["existing_staging_id"] == 1


def test_restaging_overwrites_batch_and_reuses_ids(books_with):
    bodies = [payload(invoiceNumber=number) for number in "ABC"]
    books = books_with(
        staged_invoice=[make_invoice(7)], invoice_arrival=make_arrivals(*bodies)
    )
    arrivals = books.source["invoice_arrival"]
    intake.stage_batch(books, arrivals, "batch")
    result = intake.stage_batch(books, arrivals.filter("arrival_seq < 3"), "batch")
    columns = ("staging_id", "invoice_number", "first_line_id", "last_line_id")
    assert collect_tuples(result, *columns) == [(8, "A", 1, 2), (9, "B", 3, 4)]
    assert books.staged().count() == 3
