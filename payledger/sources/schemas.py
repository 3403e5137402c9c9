"""Declared schemas of the input tables. The first column of each is its primary key.

Primary keys are unique and non-null, except that `invoice_event` may contain duplicate rows. Any
other value may be null or padded, and foreign keys may reference rows that do not exist.
"""

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

KEY = LongType()
INT = IntegerType()
TEXT = StringType()
DECIMAL = DecimalType(19, 4)
DATE = DateType()
TIME = TimestampNTZType()

QUANTITY_COLUMNS = (
    "quantity_ordered",
    "quantity_received",
    "quantity_invoiced",
    "quantity_open_to_receive",
    "quantity_returned_for_credit",
    "quantity_returned_for_replacement",
)


def nullable_struct(**fields: DataType) -> StructType:
    """Build a `StructType` in which every field is nullable."""
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


INVOICE_LINE = nullable_struct(
    line_type=TEXT,
    line_number=INT,
    item_key=KEY,
    item_id=TEXT,
    unit_cost=DECIMAL,
    quantity=DECIMAL,
    unit_measure=TEXT,
    line_amount=DECIMAL,
    po_key=KEY,
    po_number=TEXT,
    po_line_key=KEY,
    po_line_number=INT,
    rcvr_line_key=KEY,
    description=TEXT,
    s_tax_class_key=KEY,
    department=TEXT,
    cost_center=TEXT,
    gl_account_key=KEY,
    gl_account_number=TEXT,
    gl_account_description=TEXT,
    **dict.fromkeys(QUANTITY_COLUMNS, DECIMAL),
)

LOG_ENTRY = nullable_struct(
    entry_no=KEY,
    status=TEXT,
    entity_id=TEXT,
    column_id=TEXT,
    column_value=TEXT,
    log_comment=TEXT,
)

_REPORTED_VOUCHER_FIELDS = {
    "voucher_key": KEY,
    "company_id": TEXT,
    "tran_no": TEXT,
    "tran_id": TEXT,
    "tran_type": INT,
    "home_amount": DECIMAL,
}

SCHEMAS = {
    "party": nullable_struct(
        party_key=KEY,
        party_type=TEXT,
        party_id=TEXT,
        party_name=TEXT,
        company_id=TEXT,
        updated_at=TIME,
        setup=nullable_struct(source_system=INT, link_key=KEY, source_version=TEXT),
    ),
    "gl_account": nullable_struct(
        gl_account_key=KEY,
        company_id=TEXT,
        gl_account_number=TEXT,
        description=TEXT,
        status=INT,
        updated_at=TIME,
    ),
    "purchase_order": nullable_struct(
        po_key=KEY, vendor_key=KEY, tran_id=TEXT, tran_date=TIME, company_id=TEXT
    ),
    "po_line": nullable_struct(
        po_line_key=KEY,
        po_key=KEY,
        po_line_number=INT,
        item_key=KEY,
        description=TEXT,
        unit_cost=DECIMAL,
        line_amount=DECIMAL,
        dists=ArrayType(
            nullable_struct(
                gl_account_key=KEY, **dict.fromkeys(QUANTITY_COLUMNS, DECIMAL)
            )
        ),
    ),
    "receipt_line": nullable_struct(
        rcvr_line_key=KEY,
        receipt_key=KEY,
        vendor_key=KEY,
        tran_id=TEXT,
        tran_date=TIME,
        company_id=TEXT,
        seq_no=INT,
        po_line_key=KEY,
        unit_cost=DECIMAL,
        tax_amount=DECIMAL,
    ),
    "voucher": nullable_struct(
        voucher_key=KEY,
        company_id=TEXT,
        vendor_key=KEY,
        tran_id=TEXT,
        tran_no=TEXT,
        tran_type=INT,
        tran_date=TIME,
        post_date=TIME,
        receipt_date=TIME,
        due_date=TIME,
        tran_amount=DECIMAL,
        home_amount=DECIMAL,
        purchase_amount=DECIMAL,
        balance=DECIMAL,
        status=INT,
        tran_comment=TEXT,
        created_at=TIME,
        updated_at=TIME,
    ),
    "voucher_line": nullable_struct(
        voucher_line_key=KEY,
        voucher_key=KEY,
        seq_no=INT,
        po_line_key=KEY,
        rcvr_line_key=KEY,
        item_key=KEY,
        description=TEXT,
        extended_comment=TEXT,
        unit_cost=DECIMAL,
        unit_cost_exact=DecimalType(28, 10),
        unit_meas_key=KEY,
        line_amount=DECIMAL,
        s_tax_class_key=KEY,
        match_status=INT,
        return_type=INT,
        target_company_id=TEXT,
    ),
    "ar_invoice": nullable_struct(
        invoice_key=KEY,
        customer_key=KEY,
        tran_id=TEXT,
        tran_date=TIME,
        due_date=TIME,
        tran_amount=DECIMAL,
        balance=DECIMAL,
        status=INT,
        updated_at=TIME,
    ),
    "invoice_arrival": nullable_struct(arrival_seq=KEY, received_at=TIME, payload=TEXT),
    "staged_invoice": nullable_struct(
        staging_id=KEY,
        invoice_type=TEXT,
        invoice_number=TEXT,
        vendor_key=KEY,
        vendor_id=TEXT,
        company_id=TEXT,
        invoice_date=DATE,
        export_date=DATE,
        due_date=DATE,
        memo=TEXT,
        source_url=TEXT,
        currency=TEXT,
        total_amount=DECIMAL,
        status=TEXT,
        message=TEXT,
        session_key=KEY,
        voucher_key=KEY,
        created_at=TIME,
        processed_at=TIME,
        staged_lines=ArrayType(INVOICE_LINE),
    ),
    "invoice_event": nullable_struct(
        event_seq=KEY,
        logged_at=TIME,
        kind=TEXT,
        staging_id=KEY,
        invoice_number=TEXT,
        status=TEXT,
        session_key=KEY,
        voucher_key=KEY,
        message=TEXT,
        processed_at=TIME,
    ),
    "import_session": nullable_struct(
        session_key=KEY,
        company_id=TEXT,
        process_mode=INT,
        process_no=INT,
        session_type=INT,
        step_key=KEY,
        user_id=TEXT,
        started_at=TIME,
        finished_at=TIME,
        params=ArrayType(TEXT),
        attempts=ArrayType(
            nullable_struct(attempt=INT, result_code=INT, result_message=TEXT)
        ),
        counters=nullable_struct(
            processed=INT, failed=INT, total=INT, return_value=INT
        ),
        log_rows=ArrayType(LOG_ENTRY),
        voucher_log=ArrayType(
            nullable_struct(
                **_REPORTED_VOUCHER_FIELDS, voucher_no=TEXT, tran_status=INT
            )
        ),
        pending_vouchers=ArrayType(nullable_struct(**_REPORTED_VOUCHER_FIELDS)),
    ),
}


def get_key_column(table: str) -> str:
    """Return the name of a table's primary key column."""
    return SCHEMAS[table].names[0]
