"""Process ledger feedback for import sessions: attempts, created vouchers and log entries."""

from functools import reduce
from itertools import starmap

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_union,
    coalesce,
    col,
    collect_set,
    element_at,
    explode,
    format_string,
    get,
    greatest,
    inline,
    left,
    lit,
    posexplode,
    rtrim,
    struct,
    transform,
    when,
)

from payledger.functions import alias_columns
from payledger.functions.lists import (
    collect_in_order,
    size_or_zero,
    select_struct_fields,
    sort_by_field,
)
from payledger.functions.text import clean, or_empty
from payledger.importing.vouchers import tran_no, voucher_no
from payledger.operators.flatten import explode_with_index
from payledger.operators.joins import join_null_safe, prefilter_by_keys

MAX_ATTEMPTS = 8

# Sources of voucher matches, from lowest to highest priority.
VOUCHER_MATCH_SOURCES = ("POSTED", "PENDING", "LOG")


class ResultCode:
    """Import result codes."""

    DONE = 1
    PASSED = 0
    NO_HEADER = -1
    NO_DETAILS = -3
    AMBIGUOUS_NUMBER = -4
    RECORDS_FAILED = -10
    BUSY = -20
    BATCH_PUSH_FAILED = -100
    SINGLE_PUSH_FAILED = -999


def resolve_attempts(
    sessions: DataFrame, max_attempts: int = MAX_ATTEMPTS
) -> DataFrame:
    """Return each session's first non-BUSY attempt, or its last attempt if all were BUSY."""
    valid_attempts = F.filter(
        "attempts", lambda attempt: attempt["attempt"].between(1, max_attempts)
    )
    attempted_sessions = sessions.filter(size_or_zero(valid_attempts) > 0).select(
        "session_key", sort_by_field(valid_attempts, "attempt").alias("tried")
    )
    non_busy_attempts = F.filter(
        "tried", lambda attempt: ~_is_busy(attempt["result_code"])
    )
    effective_attempt = coalesce(get(non_busy_attempts, 0), element_at("tried", -1))
    return attempted_sessions.select(
        "session_key", effective_attempt.alias("deciding")
    ).select(
        "session_key",
        "deciding.result_code",
        "deciding.result_message",
        *alias_columns(
            attempt_count="deciding.attempt",
            deferred=_is_busy(col("deciding.result_code")),
        ),
    )


def with_matched_voucher(
    invoices: DataFrame, sessions: DataFrame, posted_vouchers: DataFrame
) -> DataFrame:
    """Add `found`, the (voucher_key, tran_id, source) of each invoice's latest matching voucher.

    The ledger's log includes our voucher number. Pending and posted vouchers can be matched only
    on company and invoice number, so another vendor's invoice may cause a false match. Candidates
    are deduplicated by join key first, so frequently reused numbers do not cause join fan-out.
    """
    fields = ("voucher_key", "company_id", "tran_no", "tran_id")
    sources = {
        "LOG": sessions.select(
            inline(select_struct_fields("voucher_log", *fields, "voucher_no"))
        ),
        "PENDING": sessions.select(
            inline(select_struct_fields("pending_vouchers", *fields))
        ),
        "POSTED": posted_vouchers.select(*fields),
    }
    candidates = reduce(
        DataFrame.unionByName, starmap(_build_match_candidates, sources.items())
    )
    key_exprs = {"_company": clean("company_id"), "_tran_no": rtrim(tran_no())}
    keyed_invoices = invoices.withColumns(key_exprs)
    join_keys = [*key_exprs, "_voucher_no"]
    latest_vouchers = (
        prefilter_by_keys(candidates, keyed_invoices, [*key_exprs])
        .groupBy(join_keys)
        .agg(F.max("seen").alias("seen"))
    )
    for match_col, voucher_no_expr in (
        ("_logged", voucher_no()),
        ("_booked", lit(None).cast("string")),
    ):
        keyed_invoices = join_null_safe(
            keyed_invoices.withColumn("_voucher_no", voucher_no_expr),
            latest_vouchers,
            join_keys,
        )
        keyed_invoices = keyed_invoices.withColumnRenamed("seen", match_col)
    return keyed_invoices.select(
        *invoices.columns, greatest("_logged", "_booked").alias("found")
    )


def with_log_entries(invoices: DataFrame, sessions: DataFrame) -> DataFrame:
    """Add `log_entries`, the matching entries from each invoice's session log, in entry order.

    An entry matches if its entity or value starts with the invoice's `tran_no`. To avoid a cross
    join within each session, entries are exploded into one prefix per distinct `tran_no` length in
    the session (at most 15) and equi-joined. Each invoice's array is a subset of one session's log,
    so it is never larger than its source row.
    """
    join_keys = ["session_key", "_tran_no"]
    keyed_invoices = invoices.withColumn("_tran_no", tran_no())
    invoice_keys = (
        keyed_invoices.select(join_keys).filter(col("_tran_no") != "").distinct()
    )
    prefix_lengths = invoice_keys.groupBy("session_key").agg(
        collect_set(F.length("_tran_no")).alias("widths")
    )
    entries = sessions.join(prefix_lengths, "session_key").select(
        "session_key", "widths", posexplode("log_rows").alias("place", "entry")
    )

    def extract_prefixes(col_name: str) -> Column:
        return transform("widths", lambda length: left(col_name, length))

    prefixes = array_union(
        extract_prefixes("entry.entity_id"), extract_prefixes("entry.column_value")
    )
    matched_entries = (
        entries.withColumn("_tran_no", explode(prefixes))
        .join(invoice_keys, join_keys, "left_semi")
        .groupBy(join_keys)
        .agg(
            collect_in_order("entry", ["entry.entry_no", "place"]).alias("log_entries")
        )
    )
    return join_null_safe(keyed_invoices, matched_entries, join_keys).drop("_tran_no")


def match_log_entries(invoices: DataFrame, sessions: DataFrame) -> DataFrame:
    """Return one row per invoice and matching log entry, numbered by `match_no`."""
    matches = explode_with_index(
        with_log_entries(invoices, sessions), "log_entries", "place", "entry"
    )
    return matches.select(
        "staging_id",
        (col("place") + 1).alias("match_no"),
        "session_key",
        tran_no().alias("tran_no"),
        "entry.*",
    )


def collect_session_logs(sessions: DataFrame) -> DataFrame:
    """Return each session's `log_entries`, sorted by entry number."""
    return sessions.select(
        "session_key", sort_by_field("log_rows", "entry_no").alias("log_entries")
    )


def explode_session_logs(invoices: DataFrame, sessions: DataFrame) -> DataFrame:
    """Return one row per log entry in the invoices' sessions, numbered by `position`."""
    invoice_sessions = sessions.join(
        invoices.select("session_key").distinct(), "session_key", "left_semi"
    )
    entries = explode_with_index(
        collect_session_logs(invoice_sessions), "log_entries", "place", "entry"
    )
    return entries.select(
        "session_key", (col("place") + 1).alias("position"), "entry.*"
    )


def failure_message() -> Column:
    """Build a failure message from the `log_entries` comments, or a default if there are no entries."""
    comments = F.filter("log_entries.log_comment", lambda comment: comment != "")
    default_message = format_string(
        "The ledger did not consume the staged rows. SessionKey=%s; TranNo=%s; VouchNo=%s",
        or_empty("session_key"),
        tran_no(),
        voucher_no(),
    )
    return when(size_or_zero("log_entries") > 0, array_join(comments, " | ")).otherwise(
        default_message
    )


def _is_busy(result_code: Column) -> Column:
    return result_code.eqNullSafe(ResultCode.BUSY)


def _build_match_candidates(source: str, vouchers: DataFrame) -> DataFrame:
    """Return each voucher's join keys and a `seen` struct whose maximum is the preferred match.

    `_voucher_no` is null for sources without a voucher number.
    """
    priority = lit(VOUCHER_MATCH_SOURCES.index(source)).alias("strength")
    key_cols = [
        name
        for name in ("company_id", "tran_no", "voucher_no")
        if name in vouchers.columns
    ]
    return vouchers.dropna(subset=key_cols).select(
        *alias_columns(
            _company=rtrim("company_id"),
            _tran_no=rtrim("tran_no"),
            _voucher_no=rtrim("voucher_no" if "voucher_no" in key_cols else lit(None)),
            seen=struct(
                "voucher_key", priority, "tran_id", lit(source).alias("source")
            ),
        )
    )
