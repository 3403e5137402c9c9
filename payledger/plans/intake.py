"""Intake job: stage or quarantine raw invoice arrivals and record a verdict for each."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import size

from payledger.importing.status import PASSED
from payledger.intake import payloads, validate, verdicts
from payledger.operators.flatten import with_pushdown_barrier
from payledger.operators.joins import build_prefilter
from payledger.plans.audit import build_intake_events
from payledger.plans.books import AUDIT_EVENTS, STAGED, JobContext
from payledger.sources.store import Run, Store

VERDICTS = "intake_verdict"
QUARANTINE = "intake_quarantine"
LAST_IDS = "intake_last_ids"
INVALID_INVOICES = "invalid_invoice"


def run_intake(books: JobContext, arrivals: DataFrame, batch_id: str) -> DataFrame:
    """Ingest the arrivals that have no verdict yet and return this batch's verdicts.

    Existing verdicts are preserved, so the job can run incrementally over a growing table.
    """
    books.store.run_once(batch_id, lambda run: take_in(books, run, arrivals))
    return books.store.read(VERDICTS, batch_id)


def stage_batch(books: JobContext, arrivals: DataFrame, batch_id: str) -> DataFrame:
    """Ingest a batch, replacing it if it was the latest run, and return its acknowledgements."""
    with books.store.run(batch_id) as run:
        take_in(books, run, arrivals)
    return verdicts.build_acknowledgements(books.store.read(STAGED, batch_id))


def take_in(books: JobContext, run: Run, arrivals: DataFrame) -> None:
    """Validate and deduplicate arrivals with no stored verdict, then write all intake outputs.

    The staging table is prefiltered on the dedup key, so only matching invoices are shuffled.
    """
    new_arrivals = books.store.unseen(VERDICTS, arrivals, ["arrival_seq"])
    validated = run.keep(verdicts.validate_arrivals(new_arrivals, books.json_names))
    duplicate_candidates = books.staged(
        sieve=build_prefilter(validated, verdicts.dedup_key_columns())
    )
    last_ids = books.store.find(LAST_IDS) or verdicts.get_max_ids(books.staged())
    new_verdicts = verdicts.assign_verdicts(validated, duplicate_candidates, last_ids)
    with_verdicts = run.keep(validated.join(new_verdicts, "arrival_seq"))
    staged = verdicts.build_staging_rows(with_verdicts)
    run.upsert(STAGED, staged.withColumn(PASSED, books.merged_seq()), ["staging_id"])
    ids = last_ids.union(verdicts.get_max_ids(staged))
    run.replace(LAST_IDS, ids.agg(*(F.max(name).alias(name) for name in ids.columns)))
    run.append(VERDICTS, verdicts.build_verdict_rows(with_verdicts))
    run.append(QUARANTINE, verdicts.build_quarantine_rows(with_verdicts))
    run.append(AUDIT_EVENTS, build_intake_events(with_verdicts))


def quarantine_invalid(store: Store, arrivals: DataFrame) -> DataFrame:
    """Quarantine invalid arrivals and return their validation errors. Nothing is staged."""
    invoices = payloads.filter_parsed_invoices(
        payloads.parse_invoices(arrivals, only=validate.RULE_FIELDS)
    )
    validated = invoices.select(
        *arrivals.columns,
        with_pushdown_barrier(validate.validation_errors()).alias("errors")
    )
    with store.run() as run:
        run.replace(INVALID_INVOICES, validated.filter(size("errors") > 0))
    return validate.explode_errors(store.read(INVALID_INVOICES))
