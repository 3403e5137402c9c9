"""Point-in-time filtering of web captures against a URL blocklist that changes over time.

Domains change owners, so applying today's list to an old crawl gives both false positives and
false negatives. Instead, dated list entries are converted to validity intervals, and an as-of join
matches each capture to the entries in effect at its fetch time.

A list has the columns `pattern`, `action`, `category`, `effective_at` and `expires_at`. A pattern
is a domain with an optional path, and also matches its subdomains and subpaths. The action is
`block`, `allow` or `remove`. Captures have `page_id`, `url` and `fetched_at`.

The join sorts captures and intervals together into equal-sized range partitions and forward-fills
the latest interval. Its cost stays linear under skew, even if one domain has a third of the
captures and a long history. Only built-in Spark functions are used, and page contents are not read
to evaluate a capture.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_position,
    array_remove,
    coalesce,
    col,
    concat_ws,
    desc,
    explode,
    flatten,
    least,
    lit,
    lower,
    regexp_extract,
    replace,
    sequence,
    sha2,
    size,
    split,
    struct,
    transform,
    trim,
    try_url_decode,
    unhex,
    when,
)

from payledger.functions import ColumnOrName, as_column, alias_columns
from payledger.llm.arrays import let
from payledger.llm.documents import broadcast_if_small
from payledger.operators.joins import join_null_safe, prefilter_by_keys
from payledger.operators.ordering import with_previous_value
from payledger.session import materialize

# Ordered from least to most strict.
ACTIONS = ("remove", "allow", "block")

# An optional scheme and user, the host, an optional port, and the path.
_URL_PATTERN = (
    r"^\s*(?:(?:[A-Za-z][A-Za-z0-9+.-]*:)?//)?(?:[^/?#]*@)?"
    r"(\[[^\]]*\]|[^/?#:\s]*)[^/?#]*([^?#\s]*)"
)
_CAPTURE_KEYS = ["url", "fetched_at"]
_ENTRY_COLUMNS = ["pattern", "action", "category", "valid_from", "valid_to"]


def build_validity_intervals(entries: DataFrame) -> DataFrame:
    """Return each `pattern`'s `action` and `category` as [`valid_from`, `valid_to`) intervals.

    An entry is valid until it expires or the next entry for its pattern takes effect; `valid_to` is
    null if neither happens. Ties on effective time go to the strictest action, then the latest
    expiry. Entries without a host, an effective time or a recognized action are ignored.
    """
    action = lower(trim("action"))
    pattern = concat_ws(
        "/", array_join(_host_labels("pattern"), "."), _path_segments("pattern")
    )
    precedence = alias_columns(
        strictness=array_position(lit(list(ACTIONS)), action),
        endless=col("expires_at").isNull(),
    )
    entry = struct(*precedence, "expires_at", "category", action.alias("action"))
    is_valid = (size(_host_labels("pattern")) > 0) & col("effective_at").isNotNull()
    versions = entries.filter(is_valid & action.isin(*ACTIONS))
    versions = versions.groupBy(
        *alias_columns(pattern=pattern, valid_from="effective_at")
    )
    versions = versions.agg(F.max(entry).alias("entry"))
    intervals = with_previous_value(
        versions, [desc("valid_from")], col("valid_from"), "next", ["pattern"]
    )
    intervals = intervals.select("pattern", "entry.*", "valid_from", "next")
    intervals = intervals.withColumn("valid_to", least("next", "expires_at"))
    is_nonempty = coalesce(col("valid_from") < col("valid_to"), lit(True))
    return intervals.filter((col("action") != "remove") & is_nonempty).select(
        *_ENTRY_COLUMNS
    )


def evaluate_captures(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """Return `page_id`, `url`, `fetched_at`, `blocked` and the matching rule for each capture.

    Among the rules in effect at fetch time, the longest domain wins, then the longest path, so an
    `allow` can exempt part of a blocked site. A capture is not blocked if no rule matches or its
    URL or fetch time is null or unparseable. Duplicate rows and null ids are preserved.
    """
    joined = join_null_safe(
        captures.select("page_id", *_CAPTURE_KEYS),
        _resolve_matching_rules(captures, entries),
        _CAPTURE_KEYS,
    )
    is_blocked = col("action").eqNullSafe("block").alias("blocked")
    return joined.select("page_id", *_CAPTURE_KEYS, is_blocked, *_ENTRY_COLUMNS)


def drop_blocked(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """Filter out the rows of `captures` that `evaluate_captures` would mark as blocked."""

    def join_key(df: DataFrame) -> Column:
        return struct(unhex(sha2(df["url"], 256)).alias("url"), df["fetched_at"])

    blocked = _resolve_matching_rules(captures, entries).filter(
        col("action") == "block"
    )
    blocked = materialize(blocked.select(join_key(blocked).alias("key")))
    blocked = broadcast_if_small(blocked, blocked.count())
    return captures.join(blocked, join_key(captures) == blocked["key"], "left_anti")


def _resolve_matching_rules(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """Return the most specific rule in effect, if any, for each distinct URL and fetch time."""
    parts = split("pattern", "/")
    specificity = alias_columns(
        labels=size(split(parts[0], r"\.")), segments=size(parts) - 1
    )
    intervals = materialize(
        build_validity_intervals(entries).select(*specificity, *_ENTRY_COLUMNS)
    )
    max_labels, max_segments = intervals.agg(F.max("labels"), F.max("segments")).first()
    candidate_pattern = explode(
        _candidate_patterns("url", max_labels or 1, max_segments or 0)
    ).alias("pattern")
    candidates = captures.filter(col("fetched_at").isNotNull()).select(
        *_CAPTURE_KEYS, candidate_pattern
    )
    candidates = prefilter_by_keys(candidates, intervals, ["pattern"]).withColumn(
        "at", col("fetched_at")
    )

    interval_starts = intervals.select(
        "pattern", *alias_columns(at="valid_from", interval=struct("*"))
    )
    timeline = candidates.distinct().unionByName(
        interval_starts, allowMissingColumns=True
    )
    # Interval rows have a null URL, so they sort before captures with the same timestamp.
    timeline = with_previous_value(
        timeline, ["at", "url"], col("interval"), "latest", ["pattern"]
    )
    is_active = coalesce(col("at") < col("latest.valid_to"), col("latest").isNotNull())
    matches = timeline.filter(col("url").isNotNull() & is_active)
    best_matches = matches.groupBy(*_CAPTURE_KEYS).agg(F.max("latest").alias("latest"))
    return best_matches.select(
        *_CAPTURE_KEYS, *(f"latest.{name}" for name in _ENTRY_COLUMNS)
    )


def _candidate_patterns(
    url: ColumnOrName, max_labels: int, max_segments: int
) -> Column:
    """Return every combination of domain suffix and path prefix, up to the given depths."""

    def build_patterns(labels: Column, segments: Column) -> Column:
        def patterns_at_depth(depth: Column) -> Column:
            domain = array_join(F.slice(labels, -depth, depth), ".")
            lengths = sequence(lit(0), least(size(segments), lit(max_segments)))
            return transform(
                lengths, lambda n: concat_ws("/", domain, F.slice(segments, 1, n))
            )

        depths = sequence(lit(1), least(size(labels), lit(max_labels)))
        return when(size(labels) > 0, flatten(transform(depths, patterns_at_depth)))

    return let(
        _host_labels(url),
        lambda labels: let(
            _path_segments(url), lambda segments: build_patterns(labels, segments)
        ),
    )


def _host_labels(url: ColumnOrName) -> Column:
    host = lower(regexp_extract(as_column(url), _URL_PATTERN, 1))
    return array_remove(split(host, r"\."), "")


def _path_segments(url: ColumnOrName) -> Column:
    path = regexp_extract(as_column(url), _URL_PATTERN, 2)
    decoded = try_url_decode(replace(path, lit("+"), lit("%2B")))
    return array_remove(split(coalesce(decoded, path), "/"), "")
