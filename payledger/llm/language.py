"""Language identification using hyperdimensional profiles.

Each letter maps to a fixed random vector of +1 and -1. A trigram is encoded by rotating its letter
vectors by position and multiplying them (binding). A text vector is the sum of its trigram vectors
(bundling), and a language prototype is the sum of its text vectors. Texts are assigned to the
prototype with the highest cosine similarity (Joshi, Halseth and Kanerva, "Language Geometry using
Random Indexing", 2016).

Training aggregates all labelled texts, with each task emitting one partial sum per language. All
sums are integers, so the result does not depend on partitioning.
"""

import hashlib
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_list, posexplode, sort_array, struct

from payledger.functions import ColumnOrName, alias_columns
from payledger.llm.batches import map_column_in_arrow, slice_batches
from payledger.llm.documents import select_texts, sanitize_text
from payledger.llm.letters import letter_codes

UNDETERMINED = "und"
MAX_LANGUAGES = 2_000

_TRIGRAMS_PER_CHUNK = 512
_SLICE_BYTES = 1 << 17


@dataclass(frozen=True)
class LanguageProfiles:
    """Sorted `languages` and a `prototypes` matrix with one row per language."""

    languages: tuple[str, ...]
    prototypes: np.ndarray

    def classify(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the closest language and its cosine similarity for each text."""
        if not self.languages:
            return np.full(len(texts), UNDETERMINED), np.zeros(len(texts))
        vectors = sum_trigram_vectors(
            texts, np.arange(len(texts)), self.prototypes.shape[1]
        )
        similarities = _l2_normalize(vectors) @ _l2_normalize(self.prototypes).T
        has_letters = pc.match_substring_regex(texts, r"\pL").to_numpy(
            zero_copy_only=False
        )
        predictions = np.array(self.languages, object)[similarities.argmax(axis=1)]
        return (
            np.where(has_letters, predictions, UNDETERMINED),
            similarities.max(axis=1).clip(0, 1) * has_letters,
        )


def train_profiles(docs: DataFrame, dimensions: int = 2048) -> LanguageProfiles:
    """Train one prototype per non-null `lang`. Rows are not deduplicated.

    `dimensions` must be a positive multiple of 8. To bound the model size, raises `ValueError` if
    there are more than `MAX_LANGUAGES` languages.
    """
    if dimensions <= 0 or dimensions % 8:
        raise ValueError("dimensions must be a positive multiple of 8")

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = defaultdict(int)
        for batch in slice_batches(batches, "text", 8 * _SLICE_BYTES):
            langs = batch["lang"].dictionary_encode()
            vectors = sum_trigram_vectors(
                batch["text"], langs.indices.to_numpy(), dimensions
            )
            for lang, vector in zip(langs.dictionary.to_pylist(), vectors, strict=True):
                sums[lang] += vector.astype(np.int64)
        if sums:
            yield pa.record_batch({"lang": list(sums), "vector": list(sums.values())})

    labelled_df = docs.filter(col("lang").isNotNull())
    labelled_df = labelled_df.select(
        *alias_columns(lang=sanitize_text("lang"), text=sanitize_text())
    )
    partial_sums_df = labelled_df.mapInArrow(
        compute_partial_sums, "lang string, vector array<bigint>"
    )
    totals_df = (
        partial_sums_df.select("lang", posexplode("vector"))
        .groupBy("lang", "pos")
        .sum("col")
    )
    vector = sort_array(collect_list(struct("pos", "sum(col)")))["sum(col)"]
    profile_rows = (
        totals_df.groupBy("lang").agg(vector).orderBy("lang").take(MAX_LANGUAGES + 1)
    )
    if len(profile_rows) > MAX_LANGUAGES:
        raise ValueError(f"the column lang has more than {MAX_LANGUAGES} values")
    prototypes = np.array([row[1] for row in profile_rows], float).reshape(
        -1, dimensions
    )
    return LanguageProfiles(tuple(row[0] for row in profile_rows), prototypes)


def identify_languages(
    docs: DataFrame, profiles: LanguageProfiles, *keep: ColumnOrName
) -> DataFrame:
    """Return `doc_id`, the `keep` columns, `lang_pred` and its cosine similarity `score` per row.

    Returns `und` with a score of 0 if the text has no letters or `profiles` is empty. Ties are
    broken by language name. Duplicate rows and null ids are preserved.
    """
    prediction_schema = "lang_pred string, score double"
    return map_column_in_arrow(
        select_texts(docs, *keep),
        "text",
        profiles.classify,
        prediction_schema,
        _SLICE_BYTES,
    )


def sum_trigram_vectors(
    texts: pa.Array, groups: np.ndarray, dimensions: int
) -> np.ndarray:
    """Sum trigram vectors by group, where `groups` holds the group index of each text.

    A trigram is a letter and its two neighbours, either of which may be a word boundary. Its weight
    within a text is 1 + floor(log2(count)), so a heavily repeated word cannot dominate the vector.
    """
    codes, text_indices = letter_codes(texts, "LM")
    is_present = np.bincount(codes) > 0
    alphabet = np.flatnonzero(is_present)
    letter_ids = (np.cumsum(is_present) - 1)[codes]
    num_letters = len(alphabet)
    trigrams = (
        letter_ids[:-2] * num_letters + letter_ids[1:-1]
    ) * num_letters + letter_ids[2:]
    keys = (trigrams * len(texts) + text_indices[1:-1])[codes[1:-1] > 0]
    keys, counts = np.unique(keys, return_counts=True)
    trigrams, text_indices = np.divmod(keys, len(texts))
    is_new = np.diff(trigrams, prepend=-1) > 0
    unique_trigrams = trigrams[is_new]
    columns = np.cumsum(is_new) - 1
    weights = np.frexp(counts)[1]

    rotated = [
        np.roll(letter_bits(alphabet, dimensions), shift, axis=1) for shift in (2, 1, 0)
    ]
    sums = np.zeros((groups.max() + 1, dimensions))
    for start in range(0, len(unique_trigrams), _TRIGRAMS_PER_CHUNK):
        chunk = unique_trigrams[start : start + _TRIGRAMS_PER_CHUNK]
        left, middle, right = np.unravel_index(
            chunk, (num_letters, num_letters, num_letters)
        )
        trigram_bits = np.unpackbits(
            rotated[0][left] ^ rotated[1][middle] ^ rotated[2][right], axis=1
        )
        entries = slice(*np.searchsorted(columns, [start, start + len(chunk)]))
        flat_indices = (
            groups[text_indices[entries]] * len(chunk) + columns[entries] - start
        )
        group_weights = np.bincount(
            flat_indices, weights[entries], len(sums) * len(chunk)
        ).astype(np.float32)
        sums += group_weights.reshape(len(sums), -1) @ trigram_bits.astype(np.float32)
    return np.bincount(groups[text_indices], weights, len(sums))[:, None] - 2 * sums


def letter_bits(codes: np.ndarray, dimensions: int) -> np.ndarray:
    """Return each letter's vector as packed bits. A set bit encodes -1, so XOR is multiplication."""
    digests = (
        hashlib.shake_128(b"%d" % code).digest(dimensions // 8)
        for code in codes.tolist()
    )
    return np.frombuffer(b"".join(digests), np.uint8).reshape(len(codes), -1)


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True).clip(min=1)
