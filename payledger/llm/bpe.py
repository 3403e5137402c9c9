"""Encode text to token IDs and decode it back, matching the output of the `tokenizers` library.

The vocabulary is a byte-level BPE in that library's JSON format, with an optional end-of-word
suffix. When encoding, the library only normalizes and pre-tokenizes the text as configured in the
file; `merges` then splits the pieces at forced boundaries and applies the BPE merges.

Token IDs are stored in a binary column as little-endian unsigned 32-bit integers, the format that
trainers memory-map. Read them with `numpy.frombuffer(ids, "<u4")`. No operation here shuffles.
"""

import json
import os
import re
from collections.abc import Callable, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from payledger.functions import ColumnOrName
from payledger.llm.batches import map_column_in_arrow
from payledger.llm.documents import select_texts
from payledger.llm.merges import Merges

DEFAULT_VOCABULARY = "word_bpe_49k.json"
ID_BYTES = 4

_SLICE_BYTES = 1 << 23
_MEMO_BYTES = 1 << 25
_PIECES_PER_BATCH = 1 << 15
_UNSUPPORTED_MODEL_OPTIONS = ("dropout", "continuing_subword_prefix", "ignore_merges")
_UNSUPPORTED_ADDED_TOKEN_OPTIONS = ("single_word", "lstrip", "rstrip", "normalized")


def encode_texts(
    docs: DataFrame, *keep: ColumnOrName, vocabulary: str | None = None
) -> DataFrame:
    """Tokenize each row's text, returning `doc_id`, the `keep` columns and the token `ids`.

    Duplicate rows and rows with a null `doc_id` are preserved. No special tokens are added, but any
    that appear in the text are encoded to their IDs. Empty or null text produces no IDs.
    `vocabulary` is the vocabulary file path, defaulting to `DEFAULT_VOCABULARY` in the directory
    set by the TOKENIZER_DIR environment variable.
    """
    get_codec = _broadcast_codec(docs.sparkSession, vocabulary)
    df = select_texts(docs, *keep)
    return map_column_in_arrow(
        df,
        "text",
        lambda texts: [get_codec().encode(texts)],
        "ids binary",
        _SLICE_BYTES,
    )


def decode_ids(
    df: DataFrame, *keep: ColumnOrName, vocabulary: str | None = None
) -> DataFrame:
    """Decode each row's `ids`, returning the `keep` columns and `text` (empty if `ids` is null)."""
    get_codec = _broadcast_codec(df.sparkSession, vocabulary)
    df = df.select(*keep, coalesce("ids", lit(b"")).alias("ids"))
    return map_column_in_arrow(
        df, "ids", lambda ids: [get_codec().decode(ids)], "text string", _SLICE_BYTES
    )


def round_trip(
    docs: DataFrame, *keep: ColumnOrName, vocabulary: str | None = None
) -> DataFrame:
    """Encode and decode in one pass, returning the `encode_texts` columns plus the `decoded` text."""
    get_codec = _broadcast_codec(docs.sparkSession, vocabulary)

    def encode_and_decode(texts: pa.Array) -> list[pa.Array]:
        ids = get_codec().encode(texts)
        return [ids, get_codec().decode(ids)]

    return map_column_in_arrow(
        select_texts(docs, *keep),
        "text",
        encode_and_decode,
        "ids binary, decoded string",
        _SLICE_BYTES,
    )


class Codec:
    """BPE encoder and decoder for Arrow arrays, built from a vocabulary's JSON definition."""

    def __init__(self, definition: str) -> None:
        spec = json.loads(definition)
        model = spec["model"]
        added_tokens = spec["added_tokens"]
        _require_supported(spec)
        merge_pairs = [
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        ]
        self._merges = Merges(
            model["vocab"], merge_pairs, model.get("end_of_word_suffix") or ""
        )
        self._special = {token["content"]: token["id"] for token in added_tokens}
        special_patterns = map(re.escape, sorted(self._special, key=len, reverse=True))
        self._around_special = re.compile(f"({'|'.join(special_patterns) or '(?!)'})")
        id_to_token = {
            token_id: token
            for token, token_id in (model["vocab"] | self._special).items()
        }
        self._tokens = pa.array(
            [id_to_token.get(token_id) for token_id in range(max(id_to_token) + 1)]
        )

        empty_model = {"type": "BPE", "vocab": {}, "merges": []}
        tokenizer = Tokenizer.from_str(
            json.dumps(spec | {"model": empty_model, "added_tokens": []})
        )
        self._normalize = (
            tokenizer.normalizer.normalize_str if tokenizer.normalizer else str
        )
        self._pre_split = tokenizer.pre_tokenizer.pre_tokenize_str
        self._decoder = tokenizer.decoder
        has_multiword_special = any(len(token.split()) > 1 for token in self._special)
        self._by_word = not has_multiword_special and self._pieces(
            " a \t\n\v\f\rb "
        ) == ["a", "b"]
        self._forget()

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text to token IDs."""
        if not self._by_word:
            return self._encode_all(texts.to_pylist())
        # This vocabulary drops whitespace, so each distinct word only needs to be encoded once.
        word_lists = pc.ascii_split_whitespace(texts)
        words = word_lists.flatten().dictionary_encode()
        ids = self._recall(words.dictionary).take(words.indices)
        return pc.binary_join(pa.ListArray.from_arrays(word_lists.offsets, ids), b"")

    def decode(self, ids: pa.Array) -> pa.Array:
        """Decode each row, keeping special tokens. Without a decoder, join the tokens with spaces."""
        offsets = np.cumsum(np.append(0, pc.binary_length(ids))) // ID_BYTES
        tokens = self._tokens.take(np.frombuffer(b"".join(ids.to_pylist()), "<u4"))
        rows = pa.ListArray.from_arrays(offsets, tokens)
        if self._decoder is None:
            return pc.binary_join(rows, " ")
        return pa.array(
            [self._decoder.decode(row.as_py()) for row in rows], pa.string()
        )

    def _recall(self, words: pa.Array) -> pa.Array:
        """Look up token IDs for distinct words in a size-limited cache, encoding and caching misses."""
        if self._memo_words.nbytes + self._memo_ids.nbytes > _MEMO_BYTES:
            self._forget()
        word_indices = (
            pc.index_in(self._memo_words, words).fill_null(len(words)).to_numpy()
        )
        cache_indices = np.full(len(words) + 1, -1)
        cache_indices[word_indices] = np.arange(len(word_indices))
        cache_misses = np.flatnonzero(cache_indices[:-1] < 0)
        cache_indices[cache_misses] = len(word_indices) + np.arange(len(cache_misses))
        new_words = words.take(cache_misses).cast(pa.string())
        new_ids = self._encode_all(new_words.to_pylist())
        self._memo_words = pa.concat_arrays([self._memo_words, new_words])
        self._memo_ids = pa.concat_arrays([self._memo_ids, new_ids])
        return self._memo_ids.take(cache_indices[:-1])

    def _forget(self) -> None:
        self._memo_words, self._memo_ids = pa.array([], pa.string()), pa.array(
            [], pa.binary()
        )

    def _encode_all(self, texts: Sequence[str]) -> pa.Array:
        encoded_batches, pieces, bounds = [], [], [0]
        for text in texts:
            pieces += self._pieces(text)
            bounds.append(len(pieces))
            if len(pieces) >= _PIECES_PER_BATCH:
                encoded_batches.append(self._encode_pieces(pieces, bounds))
                pieces, bounds = [], [0]
        return pa.concat_arrays([*encoded_batches, self._encode_pieces(pieces, bounds)])

    def _pieces(self, text: str) -> list[str | int]:
        """Pre-tokenize text into pieces, replacing special tokens with their IDs."""
        pieces = []
        for segment in self._around_special.split(text):
            if segment in self._special:
                pieces.append(self._special[segment])
            else:
                pieces += [
                    piece for piece, _ in self._pre_split(self._normalize(segment))
                ]
        return pieces

    def _encode_pieces(self, pieces: list[str | int], bounds: list[int]) -> pa.Array:
        """Encode pieces into one token ID sequence per pair of consecutive `bounds`."""
        is_special = np.array([isinstance(piece, int) for piece in pieces], bool)
        offsets, ids = self._merges.encode(
            [piece for piece in pieces if isinstance(piece, str)]
        )
        specials_before = np.cumsum(np.append(0, is_special))
        offsets = offsets[np.arange(len(pieces) + 1) - specials_before]
        special_indices = np.flatnonzero(is_special)
        ids = np.insert(
            ids, offsets[special_indices], [pieces[i] for i in special_indices]
        ).astype("<u4")
        byte_offsets = ((offsets + specials_before)[bounds] * ID_BYTES).astype(np.int32)
        buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(ids)]
        return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, buffers)


def _broadcast_codec(
    spark: SparkSession, vocabulary: str | None
) -> Callable[[], Codec]:
    """Broadcast the vocabulary and return a codec getter for use in tasks.

    Each worker builds the codec once, so its word cache is reused across tasks.
    """
    path = Path(vocabulary or Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY))
    definition = path.read_text(encoding="utf-8")
    _require_supported(json.loads(definition))
    broadcast = spark.sparkContext.broadcast({"definition": definition})

    def get_codec() -> Codec:
        if "codec" not in broadcast.value:
            broadcast.value["codec"] = Codec(broadcast.value["definition"])
        return broadcast.value["codec"]

    return get_codec


def _require_supported(spec: dict) -> None:
    model = spec["model"]
    if model["type"] != "BPE" or '"ByteLevel"' not in json.dumps(spec["pre_tokenizer"]):
        raise ValueError("the vocabulary is not a byte-level BPE")
    suffixes = {"", model.get("end_of_word_suffix") or ""}
    if any(
        byte + suffix not in model["vocab"]
        for byte in ByteLevel.alphabet()
        for suffix in suffixes
    ):
        raise ValueError("the vocabulary lacks a token for some byte")
    unsupported = [option for option in _UNSUPPORTED_MODEL_OPTIONS if model.get(option)]
    for token in spec["added_tokens"]:
        unsupported += [
            option for option in _UNSUPPORTED_ADDED_TOKEN_OPTIONS if token[option]
        ]
    if unsupported:
        raise ValueError(
            f"the vocabulary uses unsupported options: {sorted(set(unsupported))}"
        )
