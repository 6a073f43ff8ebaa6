"""Patience diff: align two sequences on the items that are unique in both, then align the gaps between them."""

from bisect import bisect_left
from collections import defaultdict
from collections.abc import Hashable, Sequence
from functools import cached_property
from itertools import groupby

Pair = tuple[int, int]


class IndexedSequence(tuple):
    """A sequence with a cached position index, so that alignment cost depends only on the shorter side's length."""

    @cached_property
    def _places(self) -> dict[Hashable, list[int]]:
        positions = defaultdict(list)
        for i, item in enumerate(self):
            positions[item].append(i)
        return positions

    def find(self, item: Hashable, within: range) -> tuple[int, int] | None:
        """Return the first index and occurrence count of ``item`` in the given range, or None if it is absent."""
        positions = self._places.get(item, ())
        lo = bisect_left(positions, within.start)
        hi = bisect_left(positions, within.stop)
        return (positions[lo], hi - lo) if lo < hi else None


def _longest_increasing_subsequence(pairs: list[Pair]) -> list[Pair]:
    """Return the longest subsequence of ``pairs`` with increasing second elements, using patience sorting."""
    tops, piles = [], []
    for pair in pairs:
        pile = bisect_left(tops, pair[1])
        tops[pile : pile + 1] = [pair[1]]
        piles[pile : pile + 1] = [(pair, piles[pile - 1] if pile else None)]
    subsequence = []
    node = piles[-1] if piles else None
    while node:
        pair, node = node
        subsequence.append(pair)
    return subsequence[::-1]


def _find_anchors(
    left: IndexedSequence, right: IndexedSequence, left_range: range, right_range: range
) -> list[Pair]:
    """Return index pairs of items unique in both ranges, or else of the rarest common items' first occurrences."""
    shorter = (
        left[left_range.start : left_range.stop]
        if len(left_range) <= len(right_range)
        else right[right_range.start : right_range.stop]
    )
    pairs_by_count = defaultdict(list)
    for item in set(shorter):
        if (left_match := left.find(item, left_range)) and (
            right_match := right.find(item, right_range)
        ):
            pairs_by_count[left_match[1] + right_match[1]].append(
                (left_match[0], right_match[0])
            )
    return _longest_increasing_subsequence(
        sorted(pairs_by_count[min(pairs_by_count, default=0)])
    )


def align(left: Sequence[Hashable], right: Sequence[Hashable]) -> list[Pair]:
    """Return the index pairs of matched items, in increasing order on both sides."""
    left, right = (
        side if isinstance(side, IndexedSequence) else IndexedSequence(side)
        for side in (left, right)
    )
    aligned = []
    gaps = [(range(len(left)), range(len(right)))]
    while gaps:
        left_range, right_range = gaps.pop()
        for edge, rest in ((0, slice(1, None)), (-1, slice(-1))):
            while (
                left_range
                and right_range
                and left[left_range[edge]] == right[right_range[edge]]
            ):
                aligned.append((left_range[edge], right_range[edge]))
                left_range = left_range[rest]
                right_range = right_range[rest]
        if (
            left_range
            and right_range
            and (anchors := _find_anchors(left, right, left_range, right_range))
        ):
            aligned += anchors
            bounds = [
                (left_range.start - 1, right_range.start - 1),
                *anchors,
                (left_range.stop, right_range.stop),
            ]
            gaps += [
                (range(a + 1, c), range(b + 1, d))
                for (a, b), (c, d) in zip(bounds, bounds[1:])
            ]
    return sorted(aligned)


def common_blocks(
    left: Sequence[Hashable], right: Sequence[Hashable]
) -> list[list[int]]:
    """Return the ``left`` indices of each matching block that is contiguous in both sequences."""
    runs = groupby(
        enumerate(align(left, right)),
        key=lambda entry: (entry[1][0] - entry[0], entry[1][1] - entry[0]),
    )
    return [[left_idx for _, (left_idx, _) in run] for _, run in runs]
