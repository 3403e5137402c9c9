"""Import session management and the company setup that a session requires."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    get,
    isnotnull,
    isnull,
    lit,
    max_by,
    min_by,
    rtrim,
    struct,
    to_json,
    trim,
    when,
    xxhash64,
)

from payledger.functions import alias_columns
from payledger.functions.lists import size_or_zero, sort_by_field
from payledger.functions.money import zero_if_null
from payledger.functions.text import truncate_text
from payledger.functions.times import TimeLike, time_literal
from payledger.importing.feedback import ResultCode
from payledger.operators.ordering import max_key_subquery, with_row_number
from payledger.terms import Party, Status, filter_parties

# Columns written by this library. The remaining session columns hold the ledger's response.
CONTROL_COLUMNS = (
    "session_key",
    "company_id",
    "process_mode",
    "process_no",
    "session_type",
    "step_key",
    "user_id",
    "started_at",
    "finished_at",
    "params",
)
RESPONSE_COLUMNS = (
    "attempts",
    "counters",
    "log_rows",
    "voucher_log",
    "pending_vouchers",
)

# Values the ledger expects for invoice import sessions and default company setups.
IMPORT_STEP = 2200900
IMPORT_USER = "admin"
PROCESS_MODE, PROCESS_NO, SESSION_TYPE = 1, 0, 0
DEFAULT_SOURCE_SYSTEM = 0
DEFAULT_SOURCE_VERSION = "Any"
MESSAGE_WIDTH = 4000


def get_company_setups(parties: DataFrame) -> DataFrame:
    """Return the existing import setups of the ledger's companies."""
    with_setup = filter_parties(parties, Party.COMPANY).filter(isnotnull("setup"))
    return with_setup.select(rtrim("party_id").alias("company_id"), "setup.*")


def ensure_setups(setups: DataFrame, companies: DataFrame) -> DataFrame:
    """Append a default setup, flagged `inserted`, for each `company` that has no setup."""
    company_ids = (
        companies.select(col("company").alias("company_id")).dropna().distinct()
    )
    existing = setups.withColumn("inserted", lit(False))
    missing = company_ids.join(existing, "company_id", "left").filter(
        isnull("inserted")
    )
    defaults = {
        "source_system": lit(DEFAULT_SOURCE_SYSTEM),
        "source_version": lit(DEFAULT_SOURCE_VERSION),
        "inserted": lit(True),
    }
    return existing.unionByName(missing.withColumns(defaults))


def build_new_sessions(assignments: DataFrame, run_at: TimeLike) -> DataFrame:
    """Build a new session row for each (`session_key`, `company`)."""
    identity_columns = {
        "company_id": col("company"),
        "session_type": lit(SESSION_TYPE),
        "step_key": lit(IMPORT_STEP).cast("bigint"),
        "user_id": lit(IMPORT_USER),
    }
    return assignments.withColumns(
        identity_columns | _session_start_columns(run_at)
    ).select(*CONTROL_COLUMNS)


def assign_single_import_sessions(
    invoices: DataFrame, sessions: DataFrame
) -> DataFrame:
    """Assign a dedicated session to each single-invoice import, in `event_seq` order.

    A company's first import reuses its latest finished invoice import session, if there is one.
    All other imports get new session keys.
    """
    invoices = invoices.select("staging_id", "company", "event_seq")
    finished_sessions = sessions.filter(
        isnotnull("finished_at")
        & (col("step_key") == IMPORT_STEP)
        & (rtrim("user_id") == IMPORT_USER)
    )
    latest_sessions = finished_sessions.groupBy(
        rtrim("company_id").alias("company")
    ).agg(
        F.max("session_key").alias("session_key"),
        max_by(size_or_zero("params"), "session_key").alias("cleared_params"),
    )
    first_staging_id = min_by("staging_id", "event_seq").alias("staging_id")
    reused_assignments = (
        invoices.groupBy("company")
        .agg(first_staging_id)
        .join(latest_sessions, "company")
    )
    unassigned = with_row_number(
        invoices.join(reused_assignments, "staging_id", "left_anti"), ["event_seq"]
    )
    new_assignments = unassigned.select(
        "staging_id",
        "company",
        (max_key_subquery(sessions, "session_key") + col("position")).alias(
            "session_key"
        ),
        *alias_columns(reused=lit(False), cleared_params=lit(0)),
    )
    return new_assignments.unionByName(
        reused_assignments.withColumn("reused", lit(True))
    )


def build_session_upserts(
    sessions: DataFrame, assignments: DataFrame, run_at: TimeLike
) -> DataFrame:
    """Build the session rows to upsert from the output of `assign_single_import_sessions`.

    A reused session is restarted with its parameters cleared, and keeps its company, step and user.
    """
    reopened_sessions = sessions.join(
        assignments.filter("reused"), "session_key", "left_semi"
    )
    new_sessions = build_new_sessions(assignments.filter(~col("reused")), run_at)
    return reopened_sessions.withColumns(_session_start_columns(run_at)).unionByName(
        new_sessions
    )


def compute_response_hashes(responses: DataFrame) -> DataFrame:
    """Hash each session's ledger response into `mark` for change detection."""
    return responses.select("session_key", _response_hash().alias("mark"))


def mask_stale_responses(responses: DataFrame, stale_hashes: DataFrame) -> DataFrame:
    """Null out the response columns of sessions whose hash matches `mark` in `stale_hashes`."""
    is_new = ~col("mark").eqNullSafe(_response_hash())
    masked_columns = {name: when(is_new, col(name)) for name in RESPONSE_COLUMNS}
    return (
        responses.join(stale_hashes, "session_key", "left")
        .withColumns(masked_columns)
        .drop("mark")
    )


def is_open_with_response() -> Column:
    """Return a predicate for open sessions whose counters the ledger has already reported."""
    return isnull("finished_at") & isnotnull("counters")


def close_responded_sessions(sessions: DataFrame, run_at: TimeLike) -> DataFrame:
    """Mark open sessions with a response as finished at `run_at`, leaving the rest unchanged."""
    updates = _process_columns() | {"finished_at": time_literal(run_at)}
    return sessions.withColumns(
        {
            name: when(is_open_with_response(), value).otherwise(col(name))
            for name, value in updates.items()
        }
    )


def derive_results_from_counters(sessions: DataFrame) -> DataFrame:
    """Derive the import result of each session that has counters.

    The ledger's return value is used as the result code even when records failed, so a failed
    session can have code 0 or 1. The invoice status is derived from the code; use `failed` to
    distinguish failed sessions from successful ones.
    """
    return_value = col("counters.return_value")
    failed = (zero_if_null("counters.failed") > 0) | (zero_if_null(return_value) != 0)
    failure_code = coalesce(return_value, lit(ResultCode.RECORDS_FAILED))
    code = when(failed, failure_code).otherwise(ResultCode.DONE)
    comment = truncate_text(
        get(sort_by_field("log_rows", "entry_no"), 0)["log_comment"], MESSAGE_WIDTH
    )
    message = when(trim(comment) != "", comment).otherwise("Import failed.")
    return sessions.filter(isnotnull("counters")).select(
        "session_key",
        *alias_columns(
            failed=failed,
            result_code=code,
            invoice_status=status_from_result_code(code),
        ),
        when(failed, message).alias("failure_message"),
    )


def status_from_result_code(code: Column) -> Column:
    """Map a single import's result code to an invoice status. A null code means still pending."""
    return (
        when(code.isNull(), Status.PUSHED)
        .when(code == ResultCode.DONE, Status.IMPORTED)
        .otherwise(Status.IMPORT_FAILED)
    )


def _response_hash() -> Column:
    return xxhash64(to_json(struct("started_at", "finished_at", *RESPONSE_COLUMNS)))


def _process_columns() -> dict[str, Column]:
    return {"process_mode": lit(PROCESS_MODE), "process_no": lit(PROCESS_NO)}


def _session_start_columns(run_at: TimeLike) -> dict[str, Column]:
    return _process_columns() | {
        "started_at": time_literal(run_at),
        "finished_at": time_literal(None),
        "params": array().cast("array<string>"),
    }
