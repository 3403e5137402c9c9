"""Current table state: the source tables merged on read with the changes that jobs have stored.

The source is read-only. The store holds only the invoices that jobs have inserted or updated, so
write volume scales with the size of the change rather than the size of the staging table.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit
from pyspark.sql.types import StructType

from payledger.functions.times import TimeLike, parse_time, time_literal
from payledger.importing import sessions, status, vouchers
from payledger.importing.feedback import MAX_ATTEMPTS
from payledger.operators.joins import Prefilter, keep_all, overlay
from payledger.sources.flat import with_nested_tables
from payledger.sources.ledger import FolderSource, Source
from payledger.sources.store import Run, Store
from payledger.terms import Status

STAGED = "staged_invoice"
SESSIONS = "import_session"
COMPANY_SETUPS = "company_setup"
VOUCHER_HEADERS = "voucher_header"
VOUCHER_DETAILS = "voucher_detail"
STATUS_HISTORY = "status_change"
STATUS_CURSOR = "status_cursor"
SESSION_ASSIGNMENTS = "session_assignment"
SETTLEMENTS = "single_settlement"
CONSUMED_RESPONSES = "spent_answer"
FAILURE_NOTICES = "failure_notice"
AUDIT_EVENTS = "audit_event"


@dataclass(frozen=True)
class JobContext:
    """A job's source and store, plus the settings for its ledger and invoice sender."""

    source: Source
    store: Store
    codes: vouchers.VoucherCodes = vouchers.STANDARD_CODES
    max_attempts: int = MAX_ATTEMPTS
    json_names: Mapping[str, str] | None = None

    @classmethod
    def from_folders(
        cls, spark: SparkSession, data_dir: str, store_dir: str | None = None
    ) -> Self:
        """Create a context for a folder of tables, using a new store if `store_dir` is omitted."""
        store = Store(spark, store_dir)
        return cls(with_nested_tables(FolderSource(spark, data_dir), store), store)

    def staged(
        self, among: Column | None = None, sieve: Prefilter = keep_all
    ) -> DataFrame:
        """Return the staging table, optionally filtered by the `among` predicate.

        `sieve` is a prefilter applied before any shuffle, and may reference only immutable columns.
        """
        stored = self.store.find(STAGED, sieve)
        invoices = overlay(sieve(self.source[STAGED]), stored, ["staging_id"]).drop(
            status.PASSED
        )
        return invoices if among is None else invoices.filter(among)

    def marked(self) -> DataFrame:
        """Return the staging table, including any watermarks written by `change_invoices`."""
        return overlay(self.source[STAGED], self.store.find(STAGED), ["staging_id"])

    def single_sessions(self) -> DataFrame | None:
        """Return each single-invoice import's `staging_id` and `session_key`; `None` if none."""
        tables = filter(None, map(self.store.find, (SESSION_ASSIGNMENTS, SETTLEMENTS)))
        pairs = [table.select("staging_id", "session_key") for table in tables]
        return reduce(DataFrame.union, pairs) if pairs else None

    def batch_invoices(self) -> DataFrame:
        """Return the staging table, excluding single-invoice imports awaiting a ledger response."""
        single_imports = self.single_sessions()
        if single_imports is None:
            return self.staged()
        pending = single_imports.withColumn("status", lit(Status.PUSHED))
        return self.staged().join(pending, pending.columns, "left_anti")

    def sessions(self) -> DataFrame:
        """Return the session table without the ledger's response columns."""
        source_sessions = self.source[SESSIONS].select(*sessions.CONTROL_COLUMNS)
        return overlay(source_sessions, self.store.find(SESSIONS), ["session_key"])

    def feedback(self) -> DataFrame:
        """Return sessions as reported by the ledger, with attempts, counters, log and vouchers.

        A locally reopened session has no response until the ledger reports it again.
        """
        consumed = self.store.find(CONSUMED_RESPONSES)
        reported = self.source[SESSIONS]
        return (
            reported
            if consumed is None
            else sessions.mask_stale_responses(reported, consumed)
        )

    def merged_seq(self) -> Column:
        """Return the highest `event_seq` merged from the status feed, or null if there is none."""
        cursor = self.store.find(STATUS_CURSOR)
        return lit(None).cast("bigint") if cursor is None else cursor.scalar()

    def setups(self) -> DataFrame:
        """Return company import setups, preferring the ledger's over locally added defaults."""
        ledger_setups = sessions.get_company_setups(self.source["party"])
        stored = self.store.find(COMPANY_SETUPS)
        if stored is None:
            return ledger_setups
        return overlay(
            stored.dropna(subset="company_id").drop("inserted"),
            ledger_setups,
            ["company_id"],
        )

    def change_invoices(
        self,
        run: Run,
        changes: DataFrame,
        run_at: TimeLike,
        among: Column | None = None,
    ) -> None:
        """Merge a job's changes, at most one per invoice, into the staging table.

        Each invoice records the status feed's watermark, so older events cannot undo the update.
        `among` is a predicate that all changed invoices must satisfy. It prunes the join input.
        """
        prior_events = self.source["invoice_event"].filter(
            col("logged_at") <= time_literal(run_at)
        )
        watermark = greatest(
            prior_events.agg(F.max("event_seq")).scalar(), self.merged_seq()
        )
        updated = status.apply_changes(self.staged(among), changes)
        run.upsert(STAGED, updated.withColumn(status.PASSED, watermark), ["staging_id"])

    def add_setups(self, run: Run, companies: DataFrame) -> None:
        """Write the setup table with a default for each importing `company` that has none."""
        run.replace(COMPANY_SETUPS, sessions.ensure_setups(self.setups(), companies))

    def add_vouchers(
        self, run: Run, pushed: DataFrame, among: Column | None = None
    ) -> None:
        """Upsert headers and details for invoices given by id, `session_key` and `detail_count`."""
        for table, df in self.new_vouchers(run, pushed, among).items():
            run.upsert(table, df, ["row_key"])

    def new_vouchers(
        self, run: Run, pushed: DataFrame, among: Column | None = None
    ) -> dict[str, DataFrame]:
        """Build the DataFrames that `add_vouchers` writes, keyed by table name."""
        keys = vouchers.assign_row_keys(
            pushed.select("staging_id", "session_key", "detail_count"),
            self.store.find_keys(VOUCHER_HEADERS),
            self.store.find_keys(VOUCHER_DETAILS),
        )
        invoices = run.keep(vouchers.join_row_keys(self.staged(among), keys))
        headers, details = vouchers.build_keyed_vouchers(
            invoices, self.source["gl_account"], self.codes
        )
        return {VOUCHER_HEADERS: headers, VOUCHER_DETAILS: details}


class MergedSource(Source):
    """The input tables merged with all stored changes, for views and reports.

    With `batch_only`, the staging table excludes pending single-invoice imports.
    """

    def __init__(self, books: JobContext, batch_only: bool = False) -> None:
        super().__init__(books.source.spark)
        self._books, self._batch_only = books, batch_only

    def read(self, table: str, schema: StructType) -> DataFrame:
        if table == STAGED:
            df = (
                self._books.batch_invoices()
                if self._batch_only
                else self._books.staged()
            )
        elif table == SESSIONS:
            responses = self._books.feedback().select(
                "session_key", *sessions.RESPONSE_COLUMNS
            )
            df = self._books.sessions().join(responses, "session_key", "left")
        else:
            df = self._books.source[table]
        return df.select(*schema.names)


def get_current_source(
    spark: SparkSession, data_dir: str, store_dir: str | None, batch_only: bool = False
) -> Source:
    """Return a source for `data_dir`, merged with stored changes if `store_dir` is given."""
    if store_dir is None:
        return FolderSource(spark, data_dir)
    return MergedSource(JobContext.from_folders(spark, data_dir, store_dir), batch_only)


def read_tables(
    spark: SparkSession, data_dir: str, store_dir: str | None, *tables: str
) -> list[DataFrame]:
    """Read the named tables from `get_current_source`, in the order given."""
    source = get_current_source(spark, data_dir, store_dir)
    return [source[table] for table in tables]


def run_id(job: str, run_at: TimeLike) -> str:
    """Build a run ID from the job name and run time. Reusing both identifies a rerun."""
    return f"{job}@{parse_time(run_at).isoformat()}"
