"""Quality filters with adaptive thresholds per language and source.

No fixed threshold suits both German and English word lengths, or symbol rates in both code and
news. Each signal is therefore summarised in a KLL quantile sketch per language and source, and a
document is rejected if it lies far outside its group's quartiles (Tukey's outer fences). Unlike a
percentile cutoff, this drops nothing from a clean source, and drops all low-quality documents as
long as they make up less than half of a source. Sketches are mergeable, so small groups fall back
to the language-level or corpus-level sketch, and sketches from several batches can be combined
without rereading the data.

Only built-in Spark functions are used, and evaluation never shuffles the text.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    coalesce,
    col,
    concat_ws,
    flatten,
    get,
    greatest,
    inline,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_quantile_double,
    least,
    length,
    lit,
    regexp_count,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from payledger.functions import ColumnOrName, alias_columns
from payledger.llm.arrays import hash_of, let, place_of, placed, split_words
from payledger.llm.documents import (
    broadcast_if_small,
    document_key,
    sanitize_text,
    anti_join_documents,
)
from payledger.operators.joins import join_null_safe
from payledger.session import materialize

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
IQR_MULTIPLIER = 3.0
MIN_GROUP_SIZE = 100

_GROUP_KEYS = ["lang", "source"]
_SKETCH_SIZE = 1024
# Maximum ratio between the two quartiles' distances from the median before the larger is clamped.
_MAX_SKEW = 2.0


@dataclass(frozen=True)
class QualitySignal:
    """A ratio of two counts that is flagged when too high or, if `two_sided`, also when too low.

    Most clean texts have no symbols or repetition, so a group's interquartile range (IQR) can be
    zero. `least_spread` sets a lower bound on the IQR.
    """

    count: str
    per: str
    least_spread: float
    two_sided: bool = False

    def value(self) -> Column:
        """Return the ratio, or null for an empty text."""
        return try_divide(self.count, self.per)


QUALITY_SIGNALS = {
    "word_length": QualitySignal("word_chars", "n_words", 0.4, two_sided=True),
    "symbols": QualitySignal("n_symbols", "n_words", 0.03),
    "capitals": QualitySignal("n_capitals", "word_chars", 0.06),
    "duplicate_lines": QualitySignal("n_dup_lines", "n_lines", 0.17),
    "repeated_words": QualitySignal("n_repeat_words", "n_words", 0.15),
}


def evaluate_quality(
    docs: DataFrame,
    sketches: DataFrame | None = None,
    iqr_multiplier: float = IQR_MULTIPLIER,
    min_group_size: int = MIN_GROUP_SIZE,
) -> DataFrame:
    """Return each row's `doc_id`, `key`, `compute_text_metrics` counts, `outliers` and `kept`.

    `outliers` lists the signals outside their bounds, which are inclusive. A row is `kept` if it
    has no outliers and is not `base_failed` (empty and null texts always are). Bounds are fitted
    from `sketches` if provided, otherwise from `docs`. A null language or source forms its own
    group, and a group without a sketch has no bounds. Duplicate rows are counted separately.
    """
    metrics = materialize(compute_text_metrics(docs, document_key(docs).alias("key")))
    sketches = build_signal_sketches(metrics) if sketches is None else sketches
    bounds = materialize(fit_outlier_bounds(sketches, iqr_multiplier, min_group_size))
    df = join_null_safe(
        metrics,
        broadcast_if_small(bounds, bounds.count() * len(QUALITY_SIGNALS)),
        _GROUP_KEYS,
    )
    outlier_checks = [
        when(~signal.value().between(col(name)["low"], col(name)["high"]), name)
        for name, signal in QUALITY_SIGNALS.items()
    ]
    df = df.select(
        *metrics.columns, array_compact(array(*outlier_checks)).alias("outliers")
    )
    return df.withColumn("kept", ~col("base_failed") & (size("outliers") == 0))


def drop_low_quality(docs: DataFrame, **settings) -> DataFrame:
    """Return the rows of `docs` that pass `evaluate_quality` with the given settings."""
    return anti_join_documents(
        docs, evaluate_quality(docs, **settings).filter(~col("kept"))
    )


def compute_text_metrics(docs: DataFrame, *extra_columns: ColumnOrName) -> DataFrame:
    """Return each row's `doc_id`, `extra_columns`, `lang`, `source`, text counts and `base_failed`.

    `n_dup_lines` counts non-blank lines that duplicate an earlier line. `n_repeat_words` counts the
    words covered by any word trigram that occurs more than once. `base_failed` is true, regardless
    of group, if the text is too short or mostly repetition.
    """
    text = sanitize_text()
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(r"\S"))

    def compute_counts(words: Column, lines: Column) -> Column:
        counts = {
            "n_words": size(words),
            "word_chars": length(concat_ws("", words)),
            "n_symbols": regexp_count(text, lit("[#*$%&|<>]")),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_repeat_words": _count_repeated_ngram_words(words),
            "n_lines": size(lines),
            "n_capitals": regexp_count(text, lit(r"\p{Lu}")),
        }
        return struct(
            *(count.cast("long").alias(name) for name, count in counts.items())
        )

    counts_struct = let(
        split_words(text),
        lambda words: let(lines, lambda nonblank: compute_counts(words, nonblank)),
    )
    metrics = docs.select(
        "doc_id", *extra_columns, *_GROUP_KEYS, inline(array(counts_struct))
    )
    is_repetitive = 100 * col("n_repeat_words") > MAX_REPEATED_PERCENT * col("n_words")
    return metrics.withColumn(
        "base_failed", (col("n_words") < MIN_WORDS) | is_repetitive
    )


def build_signal_sketches(metrics: DataFrame) -> DataFrame:
    """Count and sketch the documents that pass the base rules, per language and source."""
    sketches = (
        kll_sketch_agg_double(signal.value(), _SKETCH_SIZE).alias(name)
        for name, signal in QUALITY_SIGNALS.items()
    )
    groups = metrics.filter(~col("base_failed")).groupBy(*_GROUP_KEYS)
    return groups.agg(F.count("*").alias("documents"), *sketches)


def fit_outlier_bounds(
    sketches: DataFrame,
    iqr_multiplier: float = IQR_MULTIPLIER,
    min_group_size: int = MIN_GROUP_SIZE,
) -> DataFrame:
    """Fit each signal's `low` and `high` bounds per language and source.

    Multiple rows of `sketches` for the same group are merged.
    """
    sketches = materialize(sketches.withColumn("corpus", lit(0)))

    def fit_level(name: str, keys: list[str], min_documents: int) -> DataFrame:
        merged = sketches.groupBy(*keys).agg(
            F.sum("documents").alias("documents"),
            *(
                kll_merge_agg_double(signal, _SKETCH_SIZE).alias(signal)
                for signal in QUALITY_SIGNALS
            ),
        )
        bounds = struct(
            *(
                _tukey_fences(signal, iqr_multiplier).alias(signal)
                for signal in QUALITY_SIGNALS
            )
        )
        return merged.select(
            *keys, when(col("documents") >= min_documents, bounds).alias(name)
        )

    groups = fit_level("own", ["corpus", *_GROUP_KEYS], min_group_size)
    groups = join_null_safe(
        groups, fit_level("language", ["lang"], min_group_size), ["lang"]
    )
    groups = join_null_safe(groups, fit_level("overall", ["corpus"], 0), ["corpus"])
    effective_bounds = coalesce("own", "language", "overall")
    return groups.select(
        *_GROUP_KEYS, *(effective_bounds[name].alias(name) for name in QUALITY_SIGNALS)
    )


def _tukey_fences(signal_name: str, iqr_multiplier: float) -> Column:
    """Compute Tukey's fences for a signal.

    Quartiles are clamped because outliers distort one of them once they exceed 25% of a group.
    """
    min_iqr = lit(QUALITY_SIGNALS[signal_name].least_spread)

    def compute_bounds(quartiles: Column) -> Column:
        median = quartiles[1]
        q1_distance = median - quartiles[0]
        q3_distance = quartiles[2] - median
        lower_spread = least(q1_distance, greatest(_MAX_SKEW * q3_distance, min_iqr))
        upper_spread = least(q3_distance, greatest(_MAX_SKEW * q1_distance, min_iqr))
        margin = iqr_multiplier * greatest(lower_spread + upper_spread, min_iqr)
        low = (
            median - lower_spread - margin
            if QUALITY_SIGNALS[signal_name].two_sided
            else lit(0.0)
        )
        return struct(*alias_columns(low=low, high=median + upper_spread + margin))

    return let(
        kll_sketch_get_quantile_double(signal_name, lit([0.25, 0.5, 0.75])),
        compute_bounds,
    )


def _count_repeated_ngram_words(words: Column) -> Column:
    """Count words in repeated trigrams, finding candidates by hash and verifying them by text."""

    def get_trigram(start: Column) -> list[Column]:
        return [words[start], words[start + 1], words[start + 2]]

    def build_candidate(start: Column) -> Column:
        return struct(
            *alias_columns(window=concat_ws(" ", *get_trigram(start)), at=start)
        )

    starts = sequence(lit(0), size(words) - 3)
    hashed = transform(
        starts, lambda start: placed(xxhash64(*get_trigram(start)), start)
    )
    candidates = transform(
        transform(_filter_duplicate_entries(hashed, hash_of), place_of), build_candidate
    )
    repeat_starts = _filter_duplicate_entries(
        candidates, lambda candidate: candidate["window"]
    )["at"]
    word_indices = flatten(
        transform(repeat_starts, lambda start: array(start, start + 1, start + 2))
    )
    return when(size(words) > 3, size(array_distinct(word_indices))).otherwise(0)


def _filter_duplicate_entries(
    entries: Column, key: Callable[[Column], Column]
) -> Column:
    """Return the entries whose `key` occurs more than once. Entries must sort by `key` first."""

    def filter_sorted(sorted_entries: Column) -> Column:
        def is_duplicate(entry: Column, index: Column) -> Column:
            prev_key, next_key = (
                key(get(sorted_entries, index + offset)) for offset in (-1, 1)
            )
            return (key(entry) == prev_key) | (key(entry) == next_key)

        return F.filter(sorted_entries, is_duplicate)

    return let(sort_array(entries), filter_sorted)
