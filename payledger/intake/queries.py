"""Read-only queries over the invoice arrivals in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from payledger.intake import census, normalize, payloads, resends, validate
from payledger.sources.ledger import FolderSource


def parse_invoice_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each arrival into a typed invoice with nested lines, or a rejection reason."""
    return payloads.parse_invoices(
        FolderSource(spark, data_dir).spread("invoice_arrival")
    )


def normalize_invoice_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return incoming headers with cleaned strings, a canonical type and parsed dates."""
    return normalize.normalize_headers(
        _load_parsed_invoices(spark, data_dir, *payloads.HEADER.names)
    )


def normalize_invoice_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return incoming lines with a canonical or inferred type and a description."""
    return normalize.normalize_lines(_load_parsed_invoices(spark, data_dir))


def reconcile_invoice_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each incoming invoice's total against the sum of its lines."""
    return validate.reconcile_totals(
        _load_parsed_invoices(spark, data_dir, "total_amount", "line_amount")
    )


def find_unstorable_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find incoming values that are unparseable, blank, invalid dates or too long for staging."""
    return validate.explode_unstorable_values(_load_parsed_invoices(spark, data_dir))


def payload_field_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each JSON field name and kind of value occurs, known or not."""
    return census.profile_payload_fields(
        FolderSource(spark, data_dir).spread("invoice_arrival")
    )


def conflicting_resends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find arrivals rejected as duplicates whose content differs, so corrections are not lost."""
    source = FolderSource(spark, data_dir)
    return resends.find_conflicts(
        source.spread("invoice_arrival"), source["staged_invoice"]
    )


def _load_parsed_invoices(spark: SparkSession, data_dir: str, *only: str) -> DataFrame:
    arrivals = FolderSource(spark, data_dir).spread("invoice_arrival")
    return payloads.filter_parsed_invoices(
        payloads.parse_invoices(arrivals, only=only or None)
    )
