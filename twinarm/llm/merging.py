"""Vectorised pair merging for byte-level BPE, with a fixed-size cache.

Within each piece, the adjacent token pair with the lowest rank is merged, leftmost first, until no ranked
pair remains. Pieces with the same token count are batched into a matrix and merged one step at a time.
"""

from __future__ import annotations

import heapq
from collections.abc import Callable, Mapping, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view

from twinarm.llm.batches import lengths_to_bounds, to_list_array, texts_to_bytes
from twinarm.llm.words import mix64

_MAX_MATRIX_WIDTH = 64
_UNRANKED = np.iinfo(np.int32).max
_PAIR_INDEX_BITS = 19

# A cache key is the zero-padded piece followed by one length byte.
_KEY_BYTES = 16


def _concat_by_position(parts: Sequence[tuple[np.ndarray, pa.Array]]) -> pa.Array:
    """Concatenate `(positions, values)` parts into one array ordered by position."""
    positions = np.concatenate([positions for positions, _ in parts])
    order = np.empty_like(positions)
    order[positions] = np.arange(len(positions))
    return pa.concat_arrays([values for _, values in parts]).take(order)


def _windows(values: np.ndarray, starts: np.ndarray, width: int) -> np.ndarray:
    """Return a window of `width` values at each start offset, zero-padded past the end of the array."""
    return sliding_window_view(np.pad(values, (0, width)), width)[starts]


def _pair_keys(left_ids: np.ndarray, right_ids: np.ndarray) -> np.ndarray:
    """Hash each pair of token ids to a collision-free, uniformly distributed key."""
    return mix64(left_ids.astype(np.int64) << 32 | right_ids)


def _top_bits(keys: np.ndarray, num_bits: int) -> np.ndarray:
    return (keys >> np.uint64(64 - num_bits)).view(np.int64)


class PairMerger:
    """Encodes pieces as token ids by applying BPE merges.

    Args:
        vocabulary: Mapping from token to id. Must include every single-byte token.
        merges: Mapping from mergeable token pair to rank.
        whole_pieces: Whether a piece found in the vocabulary maps directly to its id, skipping the merges.
    """

    def __init__(
        self,
        vocabulary: Mapping[bytes, int],
        merges: Mapping[tuple[bytes, bytes], int],
        whole_pieces: bool,
    ) -> None:
        id_to_token = {token_id: token for token, token_id in vocabulary.items()}
        self.tokens = pa.array(
            [
                id_to_token.get(token_id, b"")
                for token_id in range(max(id_to_token) + 1)
            ],
            pa.binary(),
        )
        self._whole_pieces = self.tokens if whole_pieces else self.tokens[:0]
        self._byte_ids = np.array(
            [vocabulary[bytes([byte])] for byte in range(256)], np.int32
        )
        self._pairs = {
            (vocabulary[left], vocabulary[right]): rank
            for (left, right), rank in merges.items()
        }

        ranks = np.fromiter(merges.values(), np.int32)
        self._joined = np.zeros(ranks.max(initial=0) + 1, np.int32)
        self._joined[ranks] = [vocabulary[left + right] for left, right in merges]
        keys = _pair_keys(*np.array(list(self._pairs), np.int64).reshape(-1, 2).T)
        order = keys.argsort()
        self._keys = np.append(keys[order], np.uint64(np.iinfo(np.uint64).max))
        self._ranks = np.append(ranks[order], np.int32(_UNRANKED))
        prefixes = _top_bits(self._keys, _PAIR_INDEX_BITS)
        self._index = np.searchsorted(
            prefixes, np.arange(1 << _PAIR_INDEX_BITS)
        ).astype(np.int32)
        self._byte_ranks = self._ranks_of(
            np.repeat(self._byte_ids, 256), np.tile(self._byte_ids, 256)
        ).reshape(256, -1)

    def _ranks_of(self, left_ids: np.ndarray, right_ids: np.ndarray) -> np.ndarray:
        """Look up pair ranks by scanning the sorted keys from the first key with the same top bits."""
        keys = _pair_keys(left_ids, right_ids)
        positions = self._index[_top_bits(keys, _PAIR_INDEX_BITS)].astype(np.intp)
        pending = np.flatnonzero(self._keys[positions] < keys)
        while len(pending):
            positions[pending] += 1
            pending = pending[self._keys[positions[pending]] < keys[pending]]
        return np.where(
            self._keys[positions] == keys, self._ranks[positions], _UNRANKED
        )

    def _merge_long(self, piece: np.ndarray) -> list[int]:
        """Merge one piece using a min-heap of pairs, which keeps very long pieces at O(n log n)."""
        ids = self._byte_ids[piece].tolist()
        size = len(piece)
        get_rank = self._pairs.get
        # Linked list indexed by token start offset: the token's end (0 once merged away) and the previous token's start.
        ends = [*range(1, size + 1), 0]
        prev_starts = list(range(-1, size))
        heap = [
            (rank, i, i + 2)
            for i, rank in enumerate(map(get_rank, pairwise(ids)))
            if rank is not None
        ]
        heapq.heapify(heap)
        while heap:
            rank, start, end = heapq.heappop(heap)
            middle = ends[start]
            if not middle or ends[middle] != end:
                continue
            ids[start], ends[start], ends[middle], prev_starts[end] = (
                self._joined.item(rank),
                end,
                0,
                start,
            )
            if (
                start
                and (rank := get_rank((ids[prev_starts[start]], ids[start])))
                is not None
            ):
                heapq.heappush(heap, (rank, prev_starts[start], end))
            if end < size and (rank := get_rank((ids[start], ids[end]))) is not None:
                heapq.heappush(heap, (rank, start, ends[end]))
        return [token_id for token_id, end in zip(ids, ends) if end]

    def _merge_short(
        self, content: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> list[tuple[np.ndarray, pa.Array]]:
        """Merge short pieces as matrix rows. Each step drops one column and adds the pieces of the new width."""
        parts = []
        rows = np.empty(0, np.intp)
        ids = np.empty(0, np.int32)
        ranks = np.empty(0, np.int32)
        for width in range(min(lengths.max(initial=0), _MAX_MATRIX_WIDTH), 0, -1):
            new_rows = np.flatnonzero(lengths == width)
            new_bytes = content[starts[new_rows, None] + np.arange(width)]
            new_ranks = np.full(new_bytes.shape, _UNRANKED, np.int32)
            new_ranks[:, :-1] = self._byte_ranks[new_bytes[:, :-1], new_bytes[:, 1:]]
            rows, ids, ranks = map(
                np.append,
                (rows, ids, ranks),
                (new_rows, self._byte_ids[new_bytes], new_ranks),
            )

            best_cols = ranks.reshape(-1, width).argmin(axis=1)
            merge_pos = np.arange(len(rows)) * width + best_cols
            can_merge = ranks[merge_pos] != _UNRANKED
            keep_mask = np.repeat(can_merge, width)
            finished_rows = rows[~can_merge]
            parts.append(
                (
                    finished_rows,
                    to_list_array(
                        ids[~keep_mask], np.arange(len(finished_rows) + 1) * width
                    ),
                )
            )

            rows = rows[can_merge]
            best_cols = best_cols[can_merge]
            merge_pos = merge_pos[can_merge]
            ids[merge_pos], ranks[merge_pos], keep_mask[merge_pos + 1] = (
                self._joined[ranks[merge_pos]],
                _UNRANKED,
                False,
            )
            ids = ids[keep_mask]
            ranks = ranks[keep_mask]
            merge_pos = np.arange(len(rows)) * (width - 1) + best_cols
            changed = np.append(
                merge_pos[best_cols > 0] - 1, merge_pos[best_cols < width - 2]
            )
            ranks[changed] = self._ranks_of(ids[changed], ids[changed + 1])
        return parts

    def merge(self, pieces: pa.Array) -> pa.ListArray:
        """Return the token ids of each piece. Pieces must be non-empty."""
        content, bounds = texts_to_bytes(pieces)
        vocab_ids = pc.index_in(pieces, self._whole_pieces).fill_null(-1).to_numpy()
        whole_rows = np.flatnonzero(vocab_ids >= 0)
        lengths = np.diff(bounds) * (vocab_ids < 0)
        long_rows = np.flatnonzero(lengths > _MAX_MATRIX_WIDTH)
        whole_ids = to_list_array(vocab_ids[whole_rows], np.arange(len(whole_rows) + 1))
        long_ids = pa.array(
            (self._merge_long(content[bounds[i] : bounds[i + 1]]) for i in long_rows),
            whole_ids.type,
        )
        return _concat_by_position(
            [
                (whole_rows, whole_ids),
                (long_rows, long_ids),
                *self._merge_short(content, bounds[:-1], lengths),
            ]
        )


class MergeCache:
    """Direct-mapped cache of token ids for short pieces, with `2 ** slot_bits` slots. A collision evicts the old entry."""

    def __init__(
        self, merge: Callable[[pa.Array], pa.ListArray], slot_bits: int = 19
    ) -> None:
        self._merge, self._slot_bits = merge, slot_bits
        self._keys = np.zeros((1 << slot_bits, 2), np.uint64)
        self._ids = np.zeros((1 << slot_bits, _KEY_BYTES), np.int32)
        self._counts = np.zeros(1 << slot_bits, np.uint8)

    def merge(self, pieces: pa.Array) -> pa.ListArray:
        """Return the token ids of each piece, merging only the cache misses."""
        content, bounds = texts_to_bytes(pieces)
        lengths = np.minimum(np.diff(bounds), _KEY_BYTES).astype(np.uint8)
        columns = np.uint8(range(_KEY_BYTES))
        key_bytes = _windows(content, bounds[:-1], _KEY_BYTES) * (
            columns < lengths[:, None]
        )
        key_bytes[:, -1] = lengths
        keys = key_bytes.view(np.uint64)
        slots = _top_bits(mix64(mix64(keys[:, 0]) ^ keys[:, 1]), self._slot_bits)

        is_hit = np.logical_and(*(self._keys.take(slots, axis=0) == keys).T)
        hits = np.flatnonzero(is_hit)
        misses = np.flatnonzero(~is_hit)
        counts = self._counts[slots[hits]]
        cached = to_list_array(
            self._ids.take(slots[hits], axis=0)[columns < counts[:, None]],
            lengths_to_bounds(counts),
        )
        merged = self._merge(pieces.take(misses))

        cacheable = np.flatnonzero(lengths[misses] < _KEY_BYTES)
        target_slots, first_indices = np.unique(
            slots[misses[cacheable]], return_index=True
        )
        to_cache = cacheable[first_indices]
        offsets = merged.offsets.to_numpy()
        self._keys[target_slots], self._counts[target_slots] = (
            keys[misses[to_cache]],
            np.diff(offsets)[to_cache],
        )
        self._ids[target_slots] = _windows(
            merged.values.to_numpy(), offsets[to_cache], _KEY_BYTES
        )
        return _concat_by_position([(hits, cached), (misses, merged)])
