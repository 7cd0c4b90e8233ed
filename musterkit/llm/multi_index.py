"""Multi-index hashing over a bounded block of binary codes (Norouzi, Punjani and Fleet, 2012).

Codes are split into m segments, each with its own hash table. A search probes every table at
radius 0, then at radius 1, and so on. Any code not retrieved after s such steps has a Hamming
distance of at least s from the query, so the search stops once the kth best distance is below s.
"""

from collections.abc import Iterator
from itertools import product

import numpy as np

from musterkit.llm.texts import lengths_to_offsets

PROBES_PER_STEP = 2**18
CANDIDATES_PER_STEP = 2**20
NOT_FOUND = np.iinfo(np.int64).max


class MultiIndex:
    """A Hamming-distance index over binary codes stored as rows of 64-bit words."""

    def __init__(self, codes: np.ndarray):
        self._codes = codes
        # Bits that are constant across the block cannot distinguish codes, so segments omit them.
        self._varying = np.bitwise_or.reduce(codes ^ codes[0])
        varying_bits = np.flatnonzero(_unpack_bits(self._varying[None]))
        # With log2(n) bits per segment, each bucket holds about one code.
        n_segments = -(-len(varying_bits) // len(codes).bit_length())
        self._segments = np.array_split(varying_bits, max(1, n_segments))
        self._tables = [
            (
                lengths_to_offsets(np.bincount(keys, minlength=2 ** len(segment))),
                np.argsort(keys),
            )
            for segment, keys in zip(self._segments, self._keys(codes), strict=True)
        ]
        self.n_verified = 0

    def nearest(self, queries: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the distances and row indices of each query's k nearest codes.

        Ties are broken by the lowest row index.
        """
        n_codes = len(self._codes)
        keys = self._keys(queries)
        # Pack each result as distance * n_codes + row, so it sorts by distance and then by row.
        top_k = np.full((len(queries), min(k, n_codes)), NOT_FOUND)
        base_distances = _popcount((queries ^ self._codes[0]) & ~self._varying)
        active_ids = np.arange(len(queries))
        steps = product(range(len(self._segments[0]) + 1), range(len(self._segments)))
        for n_steps, (radius, segment) in enumerate(steps, 1):
            for query_ids, rows in self._probe(
                segment, radius, active_ids, keys[segment]
            ):
                self.n_verified += len(rows)
                candidates = (
                    _popcount(queries[query_ids] ^ self._codes[rows]) * n_codes + rows
                )
                is_better = candidates < top_k[query_ids, -1]
                _merge_top_k(top_k, query_ids[is_better], candidates[is_better])
            active_ids = active_ids[
                top_k[active_ids, -1] // n_codes >= base_distances[active_ids] + n_steps
            ]
            if not len(active_ids):
                break
        return np.divmod(top_k, n_codes)

    def _keys(self, codes: np.ndarray) -> list[np.ndarray]:
        bits = _unpack_bits(codes)
        return [
            bits[:, segment] @ (1 << np.arange(len(segment)))
            for segment in self._segments
        ]

    def _probe(
        self, segment: int, radius: int, active_ids: np.ndarray, keys: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield bounded batches of (query, row) pairs differing by ``radius`` bits in a segment."""
        offsets, rows = self._tables[segment]
        flip_masks = np.flatnonzero(
            np.bitwise_count(np.arange(len(offsets) - 1)) == radius
        )
        for query_ids in np.array_split(
            active_ids, len(active_ids) * len(flip_masks) // PROBES_PER_STEP + 1
        ):
            buckets = (keys[query_ids, None] ^ flip_masks).ravel()
            ends = np.cumsum(offsets[buckets + 1] - offsets[buckets])
            for batch_start in range(0, ends.max(initial=0), CANDIDATES_PER_STEP):
                candidate_ids = np.arange(
                    batch_start, min(batch_start + CANDIDATES_PER_STEP, ends[-1])
                )
                probe_ids = np.searchsorted(ends, candidate_ids, side="right")
                table_indices = offsets[buckets[probe_ids] + 1] - (
                    ends[probe_ids] - candidate_ids
                )
                yield query_ids[probe_ids // len(flip_masks)], rows[table_indices]


def _unpack_bits(codes: np.ndarray) -> np.ndarray:
    return np.unpackbits(
        np.ascontiguousarray(codes).view(np.uint8), axis=1, bitorder="little"
    )


def _popcount(codes: np.ndarray) -> np.ndarray:
    return np.bitwise_count(codes).sum(axis=1, dtype=np.int64)


def _merge_top_k(top_k: np.ndarray, query_ids: np.ndarray, found: np.ndarray) -> None:
    """Merge ``found`` into ``top_k`` in place, keeping each query's k smallest distinct results."""
    updated_ids = np.unique(query_ids)
    k = top_k.shape[1]
    merged_ids = np.concatenate([query_ids, updated_ids.repeat(k)])
    results = np.concatenate([found, top_k[updated_ids].ravel()])
    order = np.lexsort((results, merged_ids))
    merged_ids = merged_ids[order]
    results = results[order]
    is_distinct = (np.diff(merged_ids, prepend=-1) != 0) | (
        np.diff(results, prepend=-1) != 0
    )
    merged_ids = merged_ids[is_distinct]
    results = results[is_distinct]
    ranks = np.arange(len(merged_ids)) - np.searchsorted(merged_ids, merged_ids)
    top_k[merged_ids[ranks < k], ranks[ranks < k]] = results[ranks < k]
