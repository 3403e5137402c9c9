"""The merge step of byte-pair encoding (BPE), applied to fragments between forced boundaries.

If two bytes are never adjacent in any vocabulary token, no merge can join them. Splitting a word
between them, encoding the fragments independently and concatenating the tokens gives the same
result as encoding the whole word. Merging is vectorized across all fragments in a batch, with one
pass per byte of the longest fragment. The rare long fragments fall back to a heap-based merge.

Bytes use the printable alphabet of byte-level vocabularies, with one character per byte.
"""

import heapq
from collections.abc import Mapping, Sequence

import numpy as np
import pandas as pd

_ALPHABET_SIZE = 0x144
_MAX_VECTORIZED_LENGTH = 64
_TOMBSTONE = -1


class Merges:
    """Ranked BPE merge rules for a vocabulary with an optional end-of-word `suffix`."""

    def __init__(
        self, vocabulary: Mapping[str, int], pairs: Sequence[Sequence[str]], suffix: str
    ) -> None:
        def lookup_byte_ids(token_suffix: str) -> np.ndarray:
            return np.array(
                [
                    vocabulary.get(chr(c) + token_suffix, _TOMBSTONE)
                    for c in range(_ALPHABET_SIZE)
                ]
            )

        self._inner_ids = lookup_byte_ids("")
        self._final_ids = lookup_byte_ids(suffix)
        self._pairs = pd.Index(
            [vocabulary[a] << 32 | vocabulary[b] for a, b in pairs], np.int64
        )
        self._results = np.array([vocabulary[a + b] for a, b in pairs], np.int64)
        self._never = len(pairs)
        # Two bytes are adjacent in a token if and only if they meet at the boundary of a merge pair.
        self._joinable = np.zeros((_ALPHABET_SIZE, _ALPHABET_SIZE), bool)
        for left, right in pairs:
            self._joinable[ord(left[-1]), ord(right[0])] = True

    def encode(self, words: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return per-word start offsets (ending with the total count) and the flat token ids."""
        codes = np.frombuffer("".join(words).encode("utf-32-le"), "<u4")
        word_offsets = np.cumsum([0, *map(len, words)])
        ids = self._inner_ids[codes]
        last_positions = word_offsets[1:] - 1
        ids[last_positions] = self._final_ids[codes[last_positions]]
        boundaries = np.union1d(word_offsets, self.forced_boundaries(codes))
        starts = boundaries[:-1]
        lengths = np.diff(boundaries)
        self._merge_in_arrays(ids, starts, lengths)
        for i in np.flatnonzero(lengths > _MAX_VECTORIZED_LENGTH):
            self._merge_by_heap(ids[boundaries[i] : boundaries[i + 1]])
        token_positions = np.flatnonzero(ids != _TOMBSTONE)
        return np.searchsorted(token_positions, word_offsets), ids[token_positions]

    def forced_boundaries(self, codes: np.ndarray) -> np.ndarray:
        """Return the offsets of byte boundaries that no token can span."""
        return np.flatnonzero(~self._joinable[codes[:-1], codes[1:]]) + 1

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        ranks = self._pairs.get_indexer((left << 32 | right).ravel())
        return np.where(ranks < 0, self._never, ranks).reshape(left.shape)

    def _merge_in_arrays(
        self, ids: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> None:
        """Merge short fragments in place, widest first, one lowest-rank pair per fragment per pass."""
        max_width = min(lengths.max(initial=0), _MAX_VECTORIZED_LENGTH)
        offsets = np.empty(0, int)
        tokens = np.empty((0, max_width), np.int64)
        for width in range(max_width, 0, -1):
            new_indices = starts[lengths == width, None] + np.arange(width)
            offsets = np.append(offsets, new_indices[:, 0])
            tokens = np.vstack([tokens, ids[new_indices]])
            ids[new_indices] = _TOMBSTONE
            ranks = self._ranks(tokens[:, :-1], tokens[:, 1:])
            ranks = np.column_stack([ranks, np.full(len(ranks), self._never)])
            merge_pos = ranks.argmin(axis=1)
            best_ranks = ranks[np.arange(len(merge_pos)), merge_pos]
            done = best_ranks == self._never
            ids[offsets[done, None] + np.arange(width)] = tokens[done]
            offsets = offsets[~done]
            tokens = tokens[~done]
            merge_pos = merge_pos[~done]
            tokens[np.arange(len(merge_pos)), merge_pos] = self._results[
                best_ranks[~done]
            ]
            tokens = tokens[np.arange(width) != merge_pos[:, None] + 1].reshape(
                len(merge_pos), width - 1
            )

    def _merge_by_heap(self, ids: np.ndarray) -> None:
        """Merge one fragment in place, lowest rank first, breaking ties by leftmost position."""
        ranks = [*self._ranks(ids[:-1], ids[1:]).tolist(), self._never]
        tokens, size = ids.tolist(), len(ids)
        prev_pos = list(range(-1, size))
        next_pos = list(range(1, size + 1))
        heap = sorted(
            rank * size + pos for pos, rank in enumerate(ranks) if rank < self._never
        )
        while heap:
            rank, pos = divmod(heapq.heappop(heap), size)
            if ranks[pos] != rank:
                continue
            right = next_pos[pos]
            tokens[pos], tokens[right] = int(self._results[rank]), _TOMBSTONE
            next_pos[pos], prev_pos[next_pos[right]] = next_pos[right], pos
            ranks[pos] = ranks[right] = self._never
            for left in (prev_pos[pos], pos):
                if left >= 0 and next_pos[left] < size:
                    pair = tokens[left] << 32 | tokens[next_pos[left]]
                    ranks[left] = (
                        self._pairs.get_loc(pair)
                        if pair in self._pairs
                        else self._never
                    )
                    if ranks[left] < self._never:
                        heapq.heappush(heap, ranks[left] * size + left)
        ids[:] = tokens
