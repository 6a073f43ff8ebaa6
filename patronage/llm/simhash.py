"""SimHash fingerprints of sliding windows, and an index that finds all fingerprints within a Hamming radius."""

from collections.abc import Collection, Iterator
from itertools import combinations

import numpy as np

from patronage.llm.arrays import expand_counts

MAX_WEIGHT = 4

_BLOCKS = 3
_BLOCK_BITS = 21
_WINDOWS_AT_ONCE = 2048


def window_fingerprints(
    features: np.ndarray, weights: np.ndarray, sizes: Collection[int]
) -> dict[int, np.ndarray]:
    """Compute the fingerprint of every sliding window of each size, setting each bit by weighted majority vote.

    A window's vote totals must fit in 16 bits, which holds for sizes up to 4,096.
    """
    fingerprints = {
        size: np.empty(max(len(features) - size + 1, 0), np.uint64) for size in sizes
    }
    for start in range(0, len(features), _WINDOWS_AT_ONCE):
        batch = slice(start, start + _WINDOWS_AT_ONCE + max(sizes) - 1)
        weight = weights[batch, None].astype(np.uint8)
        # Offset the votes to be non-negative so that four of them can be summed in one 64-bit word.
        votes = np.zeros((len(weight) + 1, 64), np.uint16)
        votes[1:] = np.unpackbits(features[batch].view(np.uint8)).reshape(-1, 64) * (
            2 * weight
        ) + (MAX_WEIGHT - weight)
        prefix_sums = np.cumsum(votes.view(np.uint64), axis=0)
        for size in sizes:
            output = fingerprints[size][start : start + _WINDOWS_AT_ONCE]
            vote_totals = (
                prefix_sums[size : size + len(output)] - prefix_sums[: len(output)]
            ).view(np.uint16)
            output[:] = np.packbits(vote_totals > MAX_WEIGHT * size).view(np.uint64)
    return fingerprints


def _split_into_blocks(fingerprints: np.ndarray) -> Iterator[np.ndarray]:
    for block in range(_BLOCKS):
        yield (fingerprints.view(np.int64) >> (block * _BLOCK_BITS)) & (
            (1 << _BLOCK_BITS) - 1
        )


class HammingIndex:
    """Index for Hamming radius search using multi-index hashing.

    Fingerprints that differ in at most ``radius`` bits differ in at most ``radius // 3`` bits in one of three blocks.
    Each block is indexed under every value within that distance, so a search takes three lookups and has no false
    negatives.
    """

    def __init__(self, fingerprints: np.ndarray, radius: int):
        self._fingerprints = fingerprints
        self._radius = radius
        bit_sets = (
            bits
            for count in range(radius // _BLOCKS + 1)
            for bits in combinations(range(_BLOCK_BITS), count)
        )
        flip_masks = np.array([sum(1 << bit for bit in bits) for bits in bit_sets])
        self._tables = []
        for block in _split_into_blocks(fingerprints):
            keys = (block[:, None] ^ flip_masks).ravel().astype(np.int32)
            order = np.argsort(keys)
            occupied = np.zeros(1 << _BLOCK_BITS, bool)
            occupied[keys] = True
            self._tables.append(
                (occupied, keys[order], (order // len(flip_masks)).astype(np.int32))
            )

    def search(self, probes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the probe and entry indices of all pairs within the radius, once per matching block."""
        matches = []
        for block, (occupied, keys, entries) in zip(
            _split_into_blocks(probes), self._tables
        ):
            hits = np.flatnonzero(occupied.take(block))
            starts, ends = (
                np.searchsorted(keys, block[hits].astype(np.int32), side)
                for side in ("left", "right")
            )
            hit_indices, offsets = expand_counts(ends - starts)
            probe_indices = hits[hit_indices]
            entry_indices = entries[starts[hit_indices] + offsets]
            within_radius = (
                np.bitwise_count(
                    probes[probe_indices] ^ self._fingerprints[entry_indices]
                )
                <= self._radius
            )
            matches.append((probe_indices[within_radius], entry_indices[within_radius]))
        return tuple(np.concatenate(indices) for indices in zip(*matches))
