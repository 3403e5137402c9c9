"""Domain definitions shared by all jobs: party types, invoice statuses and the unpaid filter."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, posexplode

from payledger.functions import alias_columns
from payledger.functions.lists import select_struct_fields

ACTIVE_ACCOUNT = 1

# Sentinel `line_index` for invoice header rows; lines are indexed from 0.
HEADER_INDEX = -1

# Invoices are PO_MATCHED or TWO_WAY; their lines are PO_MATCHED or ADDITIONAL_CHARGE.
PO_MATCHED = "PO_MATCHED"
TWO_WAY = "TWO_WAY"
ADDITIONAL_CHARGE = "ADDITIONAL_CHARGE"

# The fields of a staged line used to compute its voucher detail.
LINE_FIGURES = ("line_amount", "quantity", "unit_cost")


class Party:
    """Values of `party.party_type`."""

    COMPANY = "COMPANY"
    VENDOR = "VENDOR"
    CUSTOMER = "CUSTOMER"


class Status:
    """Statuses of a staged invoice. The happy path is READY, RUNNING, PUSHED, IMPORTED."""

    READY = "READY"
    RUNNING = "RUNNING"
    PUSHED = "PUSHED"
    IMPORTED = "IMPORTED"
    STAGING_FAILED = "STAGING_FAILED"
    IMPORT_FAILED = "IMPORT_FAILED"
    FAILURES = (STAGING_FAILED, IMPORT_FAILED)


class EventKind:
    """Values of `invoice_event.kind`: a status change, or one of three operator requests."""

    STATUS = "STATUS"
    REQUEUE = "REQUEUE"
    PUSH = "PUSH"
    IMPORT = "IMPORT"


def filter_parties(parties: DataFrame, party_type: str) -> DataFrame:
    """Return the parties of the given type: company, vendor or customer."""
    return parties.filter(col("party_type") == party_type)


def get_vendor_names(parties: DataFrame) -> DataFrame:
    """Return `vendor_key`, `vendor_id` and `vendor_name` for every vendor, as stored."""
    return filter_parties(parties, Party.VENDOR).select(
        *alias_columns(
            vendor_key="party_key", vendor_id="party_id", vendor_name="party_name"
        )
    )


def get_customer_names(parties: DataFrame) -> DataFrame:
    """Return `customer_key`, `customer_id` and `customer_name` for every customer, as stored."""
    return filter_parties(parties, Party.CUSTOMER).select(
        *alias_columns(
            customer_key="party_key", customer_id="party_id", customer_name="party_name"
        )
    )


def filter_unpaid(invoices: DataFrame) -> DataFrame:
    """Return payables or receivables with a nonzero balance, including credits, in any status."""
    return invoices.filter(col("balance") != 0)


def staged_lines(staged: DataFrame, *fields: str) -> DataFrame:
    """Explode to one row per staged line, with `line_index`. Only the given fields are read."""
    pruned_lines = select_struct_fields("staged_lines", *fields)
    invoice_columns = [name for name in staged.columns if name != "staged_lines"]
    lines = staged.select(
        *invoice_columns, posexplode(pruned_lines).alias("line_index", "line")
    )
    return lines.select(*invoice_columns, "line_index", "line.*")
