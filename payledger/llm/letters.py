"""Flatten texts into a single code point array for vectorized word and n-gram extraction."""

import unicodedata

import numpy as np
import pyarrow as pa


def letter_codes(texts: pa.Array, categories: str) -> tuple[np.ndarray, np.ndarray]:
    """Return the code points of the lowercased texts and the text index of each code point.

    Characters whose Unicode category does not start with one of `categories` are mapped to 0. Each
    text is padded with a 0 at both ends.
    """
    padded = [f" {text.lower()} " for text in texts.to_pylist()]
    codes = np.frombuffer("".join(padded).encode("utf-32-le"), "<u4").astype(np.intp)
    code_counts = np.bincount(codes, minlength=1)
    lookup = np.zeros_like(code_counts)
    for code in np.flatnonzero(code_counts).tolist():
        if unicodedata.category(chr(code))[0] in categories:
            lookup[code] = code
    return lookup[codes], np.repeat(
        np.arange(len(padded)), [len(text) for text in padded]
    )
