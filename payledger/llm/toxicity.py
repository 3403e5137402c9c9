"""Toxicity scoring with a factorization machine over hashed terms.

In addition to per-term weights, the model learns pairwise interactions. It can therefore score an
insult as toxic when a group is also mentioned and as harmless otherwise, which a linear model
cannot express. Training uses a bounded sample; scoring is a single pass with no shuffle.
"""

import math
from dataclasses import dataclass, replace
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, col, lit, pmod, xxhash64

from payledger.functions import ColumnOrName
from payledger.llm.batches import map_column_in_arrow, slice_batches
from payledger.llm.documents import select_texts, sanitize_text
from payledger.llm.factorization import FactorizationMachine, SparseRows, fit_machine
from payledger.llm.letters import letter_codes
from payledger.session import materialize

THRESHOLD = 0.5

_TERM_BITS = 24
_STEM_LENGTH = 5
# A term gets full weight at one occurrence per this many words, and less at lower frequencies.
_FULL_WEIGHT_WORDS = 40
# Odd 64-bit multiplier, used as the polynomial hash base and in the final mixing step.
_HASH_BASE = 0x9E3779B97F4A7C15
_SLICE_BYTES = 1 << 18
# The sample is streamed to the driver in this many partitions, into a single _TERM_DTYPE array.
_SAMPLE_PARTS = 8
_TERM_DTYPE = np.dtype([("term", "<i4"), ("strength", "<f4")])


@dataclass(frozen=True)
class TrainingConfig:
    """Sampling limits and hyperparameters for training.

    The sample holds at most `max_rows` labelled documents, half per class, and at most `max_terms`
    terms in total. These limits bound training memory and model size. The model stores `1 + rank`
    parameters for each sampled term with enough support to overcome the regularization `penalty`.
    """

    max_rows: int = 20_000
    max_terms: int = 6_000_000
    rank: int = 4
    steps: int = 160
    penalty: float = 1.25


def train_toxicity(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> FactorizationMachine:
    """Train a model on the texts in `docs` and the binary `toxic` column of `labels`.

    Labels with a null id, a value other than 0 or 1, or no matching document are ignored. Documents
    with conflicting labels are treated as toxic, and duplicate documents count once. A model
    trained without toxic examples never predicts toxic.
    """
    known = labels.filter(col("toxic").isin(0, 1)).join(
        docs.select("doc_id"), "doc_id", "semi"
    )
    known = known.groupBy("doc_id").agg(F.max(col("toxic").cast("int")).alias("toxic"))
    known = materialize(known.withColumn("draw", xxhash64("doc_id")))
    features, targets = _sample_training_data(docs, known, config)
    model = fit_machine(features, targets, config.rank, config.steps, config.penalty)
    class_counts = dict(known.groupBy("toxic").count().collect())
    clean_rate, toxic_rate = (
        (np.sum(targets == label) + 1) / (class_counts.get(label, 0) + 1)
        for label in (0, 1)
    )
    # Correct the bias for class sampling, which scaled the odds by the ratio of the sampling rates.
    return replace(model, bias=model.bias + math.log(clean_rate / toxic_rate))


def score_toxicity(
    docs: DataFrame, model: FactorizationMachine, *keep: ColumnOrName
) -> DataFrame:
    """Return `doc_id`, the `keep` columns, a `score` in [0, 1] and `predicted` for each row.

    `predicted` is 1 when the score is at least `THRESHOLD`. A text with no words gets the model's
    base rate. Duplicate rows and rows with null ids are scored normally.
    """
    scored = map_column_in_arrow(
        select_texts(docs, *keep),
        "text",
        lambda part: [model.probability(extract_hashed_terms(part))],
        "score double",
        _SLICE_BYTES,
    )
    return scored.withColumn("predicted", (col("score") >= THRESHOLD).cast("int"))


def drop_toxic(docs: DataFrame, model: FactorizationMachine) -> DataFrame:
    """Filter out the rows of `docs` that the model predicts to be toxic."""

    @arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        batches = slice_batches(
            [pa.record_batch({"text": texts})], "text", _SLICE_BYTES
        )
        return pa.array(
            np.concatenate(
                [
                    model.probability(extract_hashed_terms(batch["text"]))
                    for batch in batches
                ]
            )
        )

    return docs.filter(score(sanitize_text()) < THRESHOLD)


def extract_hashed_terms(part: pa.Array) -> SparseRows:
    """Return each text's distinct words and stems as hashed features with weights in [0, 1].

    Words are lowercased runs of letters and digits. A stem is a fixed-length prefix of a longer
    word, so word forms not seen in training still contribute to the score.
    """
    codes, doc_indices = letter_codes(part, "LMN")
    starts, ends = (np.flatnonzero(np.diff(codes > 0)) + 1).reshape(-1, 2).T
    word_counts = np.bincount(doc_indices[starts], minlength=len(part))
    stem_starts = starts[ends - starts > _STEM_LENGTH]
    starts = np.concatenate([starts, stem_starts])
    ends = np.concatenate([ends, stem_starts + _STEM_LENGTH])
    keys = doc_indices[starts] << _TERM_BITS | _hash_spans(codes, starts, ends)
    keys, counts = np.unique(keys, return_counts=True)
    rows, terms = np.divmod(keys, 1 << _TERM_BITS)
    weights = np.sqrt(np.minimum(1, _FULL_WEIGHT_WORDS * counts / word_counts[rows]))
    offsets = np.searchsorted(rows, np.arange(len(part) + 1))
    return SparseRows(offsets, terms.astype(np.int32), weights.astype(np.float32))


def _hash_spans(codes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute polynomial hashes for all spans at once, using prefix sums modulo 2**64."""

    def powers(base: int) -> np.ndarray:
        return np.cumprod(np.full(len(codes), base, np.uint64))

    prefix_sums = np.cumsum(codes.astype(np.uint64) * powers(_HASH_BASE))
    hashes = (prefix_sums[ends - 1] - prefix_sums[starts - 1]) * powers(
        pow(_HASH_BASE, -1, 1 << 64)
    )[starts]
    return ((hashes ^ hashes >> 32) * np.uint64(_HASH_BASE) >> 64 - _TERM_BITS).astype(
        np.int64
    )


def _sample_training_data(
    docs: DataFrame, known: DataFrame, config: TrainingConfig
) -> tuple[SparseRows, np.ndarray]:
    """Sample features and labels by lowest `draw` per class, within `max_rows` and `max_terms`."""
    clean_sample, toxic_sample = (
        known.filter(col("toxic") == label).orderBy("draw").limit(config.max_rows // 2)
        for label in (0, 1)
    )
    sampled_labels = broadcast(
        clean_sample.union(toxic_sample).select("doc_id", "toxic")
    )
    examples = select_texts(docs).join(sampled_labels, "doc_id")
    examples = map_column_in_arrow(
        examples, "text", _serialize_terms, "entries binary", _SLICE_BYTES
    )
    # Order by a second, independent hash so that `max_terms` truncates both classes evenly.
    shuffle_key = xxhash64("doc_id", lit(1))
    examples = examples.withColumn("part", pmod(shuffle_key, _SAMPLE_PARTS).cast("int"))
    examples = examples.repartitionById(_SAMPLE_PARTS, "part").groupBy(
        "part", "doc_id", "toxic"
    )
    examples = examples.agg(F.max("entries").alias("entries")).sortWithinPartitions(
        shuffle_key
    )
    entries = np.empty(config.max_terms, _TERM_DTYPE)
    offsets = [0]
    targets = []
    for example in examples.toLocalIterator():
        doc_entries = np.frombuffer(example.entries, _TERM_DTYPE)
        if offsets[-1] + len(doc_entries) > len(entries):
            break
        entries[offsets[-1] : offsets[-1] + len(doc_entries)] = doc_entries
        offsets.append(offsets[-1] + len(doc_entries))
        targets.append(example.toxic)
    entries = entries[: offsets[-1]]
    return SparseRows(
        np.array(offsets), entries["term"], entries["strength"]
    ), np.array(targets, int)


def _serialize_terms(part: pa.Array) -> list[list[bytes]]:
    features = extract_hashed_terms(part)
    entries = np.rec.fromarrays([features.columns, features.values], _TERM_DTYPE)
    return [[entries[start:end].tobytes() for start, end in pairwise(features.offsets)]]
