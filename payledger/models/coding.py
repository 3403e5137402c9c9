"""Suggests the natural account of an invoice line based on historical GL coding.

Each line is represented by features: description tokens, item, vendor and so on. Each feature votes
for the accounts it co-occurred with in training. The more strongly it predicts an account, the
higher the weight of its vote.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_union,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    inline,
    isnotnull,
    lit,
    lower,
    regexp_extract_all,
    struct,
    substring_index,
    trim,
    upper,
)

from payledger.functions.lists import array_of_non_nulls
from payledger.functions.text import clean, null_if_empty, or_empty
from payledger.functions.times import TimeLike, time_literal
from payledger.operators.joins import join_null_safe, optional_lookup
from payledger.session import materialize, get_shuffle_partitions
from payledger.terms import staged_lines

# Raising probabilities to this power lets one strong feature outweigh many weak ones.
_VOTE_EXPONENT = 3

# Target number of (line, account) pairs aggregated per task, which take tens of megabytes.
TALLIES_PER_TASK = 500_000
# Maximum number of votes to broadcast for the most frequent features. The rest use a regular join.
BROADCAST_VOTES = 200_000

_LINE_KEYS = ["staging_id", "line_index"]


def suggest_accounts(
    staged: DataFrame, accounts: DataFrame, training_end: TimeLike
) -> DataFrame:
    """Train on invoices created before `training_end` and predict accounts for all later lines.

    A line with no known features falls back to the most frequent account in the training data.
    """
    natural_account = null_if_empty(trim(substring_index("gl_account_number", "-", 1)))
    labels = accounts.select("gl_account_key", natural_account.alias("account"))
    invoices = staged.select("staging_id", "vendor_id", "created_at", "staged_lines")
    lines = staged_lines(
        invoices, "gl_account_key", "description", "item_id", "line_type"
    )
    labelled_lines = materialize(
        optional_lookup(lines, labels, "gl_account_key", "staging_id")
    )
    is_training = col("created_at") < time_literal(training_end)
    training_lines = labelled_lines.filter(is_training & isnotnull("account"))
    scoring_lines = labelled_lines.filter(~is_training)
    account_counts = materialize(training_lines.groupBy("account").count())

    vote_totals = _aggregate_votes(
        scoring_lines, _fit_feature_votes(training_lines), account_counts.count()
    )
    predictions = vote_totals.groupBy(_LINE_KEYS).agg(
        _argmax_account("votes").alias("winner")
    )
    fallback_account = account_counts.agg(_argmax_account("count")).scalar()
    return scoring_lines.join(predictions, _LINE_KEYS, "left").select(
        *_LINE_KEYS,
        col("account").alias("actual_account"),
        coalesce("winner", fallback_account).alias("predicted_account"),
    )


def _aggregate_votes(
    lines: DataFrame, feature_votes: DataFrame, accounts: int
) -> DataFrame:
    """Sum `votes` per line and `account`, keeping each line's totals in one partition.

    A frequent feature appears on many lines and votes for many accounts, so it is shuffled without
    its votes, which are only exploded in the task that aggregates them. The number of tasks scales
    with the lines and accounts, so task size stays bounded.
    """
    # At most n features can each exceed 1/n of all occurrences, which bounds the broadcast size.
    total_occurrences = feature_votes.agg(F.sum("lines")).first()[0] or 0
    is_frequent = (
        col("lines") * (BROADCAST_VOTES // max(accounts, 1)) > total_occurrences
    )
    frequent_votes = feature_votes.filter(is_frequent).select(
        "clue", col("ballot").alias("common_ballot")
    )
    frequent_keys = broadcast(frequent_votes.select("clue"))

    line_features = lines.select(*_LINE_KEYS, _explode_features())
    rare_features = line_features.join(frequent_keys, "clue", "left_anti")
    rare_with_votes = join_null_safe(
        rare_features,
        feature_votes.filter(~is_frequent).drop("lines"),
        ["clue"],
        "inner",
    )
    frequent_features = line_features.join(frequent_keys, "clue", "left_semi")
    num_partitions = lines.count() * accounts // TALLIES_PER_TASK + 1
    return (
        rare_with_votes.unionByName(frequent_features, allowMissingColumns=True)
        .repartition(
            max(num_partitions, get_shuffle_partitions(lines.sparkSession)), *_LINE_KEYS
        )
        .join(broadcast(frequent_votes), "clue", "left")
        .select(*_LINE_KEYS, inline(coalesce("ballot", "common_ballot")))
        .groupBy(*_LINE_KEYS, "account")
        .agg(F.sum("vote").alias("votes"))
    )


def _explode_features() -> Column:
    tokens = regexp_extract_all(lower(or_empty("description")), lit(r"\p{L}+"), 0)
    line_type = or_empty("line_type")
    vendor = upper(clean("vendor_id"))
    categorical_features = array_of_non_nulls(
        concat(lit("item:"), "item_id"),
        concat(lit("type:"), line_type),
        concat(lit("vendor:"), vendor, lit(":"), line_type),
    )
    return explode(array_union(tokens, categorical_features)).alias("clue")


def _fit_feature_votes(training_lines: DataFrame) -> DataFrame:
    """Return the line count (`lines`) and account votes (`ballot`) for each feature (`clue`)."""
    cooccurrences = materialize(
        training_lines.select("account", _explode_features())
        .groupBy("clue", "account")
        .count()
    )
    feature_totals = cooccurrences.groupBy("clue").agg(F.sum("count").alias("lines"))
    # Smooth the denominator by one so that a feature seen once does not get probability 1.
    probability = col("count") / (col("lines") + 1)
    # Integer sums are independent of order, which keeps ties deterministic.
    vote = ceil(F.pow(probability, _VOTE_EXPONENT) * 1e12)
    account_votes = collect_list(struct("account", vote.alias("vote"))).alias("ballot")
    return materialize(
        join_null_safe(cooccurrences, feature_totals, ["clue"])
        .groupBy("clue", "lines")
        .agg(account_votes)
    )


def _argmax_account(score_column: str) -> Column:
    return F.max(struct(score_column, "account"))["account"]
