"""Build the suffix array and longest common prefix (LCP) array of a shard by external-memory induced sorting (SA-IS).

A leftmost S-type (LMS) suffix is smaller than the suffixes immediately before and after it. Given the sorted LMS
suffixes, one ascending and one descending pass sort all suffixes: each suffix popped from the priority queue induces
the suffix one position earlier, whose LCP with its neighbour is one more than a range minimum over recent LCP values.
The LMS suffixes are sorted by ranking the LMS substrings between them and recursing on the reduced text of ranks, which
is at most half as long.

Suffixes are stored as tuples in disk-backed queues and texts are memory-mapped, so memory usage depends on ``memory``
rather than on shard size. Tuples are processed in batches: either a run of one frequent symbol, or all suffixes in a
range of rare symbols.
"""

from collections.abc import Iterator

import numpy as np

from patronage.llm.spill import BucketQueue, DiskArrayBuilder, create_memmap_array

# Column indices of a suffix tuple. COMMON is the LCP with the previous tuple in scan order.
SYMBOL, POSITION, COMMON, PRECEDING = range(4)
RISING, FALLING = 1, -1

# Scan order of suffixes with the same first symbol: queued, induced within the current bucket, then seeds.
_QUEUED, _GROWN, _SEEDED = range(3)

MAX_LCP = np.iinfo(np.int16).max - 1

# Suffix tuples in scan order, and a mask that is true for induced tuples and false for seeds.
_Batch = tuple[np.ndarray, np.ndarray]


def _stable_argsort(keys: np.ndarray) -> np.ndarray:
    return np.sort((keys.astype(np.int64) << 24) | np.arange(len(keys))) & 0xFFFFFF


def _range_minima(
    values: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Answer range minimum queries over non-empty slices using a sparse table."""
    levels = np.frexp(ends - starts)[1].astype(np.int64) - 1
    table = np.empty((levels.max(initial=0) + 1, len(values)), np.int16)
    table[0] = values
    for level in range(1, len(table)):
        half = 1 << (level - 1)
        np.minimum(
            table[level - 1, :-half], table[level - 1, half:], out=table[level, :-half]
        )
    row_offsets = levels * len(values)
    return np.minimum(
        table.take(row_offsets + starts), table.take(row_offsets + ends - (1 << levels))
    )


class _RecursionLevel:
    """The text and symbol buckets at one recursion level. The text must end with a unique 0 sentinel."""

    def __init__(self, text: np.ndarray, memory: int):
        self.text = text
        self.alphabet = int(text.max()) + 1
        self.memory = memory
        self.dtype = np.int32 if len(text) < 1 << 31 else np.int64
        self.counts = create_memmap_array(self.alphabet, np.int64)
        for chunk in self.parts(len(text)):
            np.add.at(self.counts, text[chunk], 1)
        self.bounds = self._symbol_ranges()

    def parts(self, length: int) -> Iterator[slice]:
        return (
            slice(start, min(start + self.memory, length))
            for start in range(0, length, self.memory)
        )

    def _symbol_ranges(self) -> np.ndarray:
        bounds = []
        for chunk in self.parts(self.alphabet):
            is_frequent = self.counts[chunk] > self.memory // 64
            size_bins = np.cumsum(self.counts[chunk]) // (self.memory // 8)
            is_bucket_start = is_frequent | np.append(
                True, is_frequent[:-1] | (size_bins[1:] != size_bins[:-1])
            )
            bounds.append(chunk.start + np.flatnonzero(is_bucket_start))
        return np.concatenate([*bounds, [self.alphabet]]).astype(self.dtype)

    def queue(self) -> BucketQueue:
        return BucketQueue(self.bounds, self.memory)

    def tuples(self, positions: np.ndarray, lcp: np.ndarray | int = 0) -> np.ndarray:
        rows = np.empty((len(positions), 4), self.dtype)
        rows[:, SYMBOL], rows[:, PRECEDING] = self.text.take(positions), self.text.take(
            positions - 1
        )
        rows[:, POSITION], rows[:, COMMON] = positions, lcp
        return rows

    def earlier(self, rows: np.ndarray, selected: np.ndarray) -> np.ndarray:
        """Return the text position preceding each selected tuple, wrapping around from the first to the last."""
        positions = rows[:, POSITION][selected].astype(np.int64) - 1
        positions[positions < 0] = len(self.text) - 1
        return positions

    def compare(
        self, left: np.ndarray, right: np.ndarray, limits: np.ndarray | int
    ) -> np.ndarray:
        """Compute the LCP of pairs of distinct suffixes symbol by symbol. Only used where the LCP is short."""
        lcp = np.zeros(len(left), np.int64) + np.maximum(limits, 0)
        active, offset = np.flatnonzero(lcp), 0
        while len(active):
            mismatch = self.text.take(left[active] + offset) != self.text.take(
                right[active] + offset
            )
            lcp[active[mismatch]] = offset
            offset += 1
            active = active[lcp[active] > offset]
        return lcp


class _InductionPass:
    """One induction pass over the symbol buckets. LCP values are capped at ``cap``, or skipped if it is 0."""

    def __init__(
        self, level: _RecursionLevel, seeds: BucketQueue, direction: int, cap: int
    ):
        self.level = level
        self.seeds = seeds
        self.direction = direction
        self.cap = cap
        self.queue = level.queue()
        # For each symbol, the minimum LCP since a suffix starting with it was last induced.
        self.shortest_since = create_memmap_array(level.alphabet, np.int16)

    def __iter__(self) -> Iterator[_Batch]:
        bounds = self.level.bounds.tolist()
        with self.seeds, self.queue:
            for bucket in range(len(bounds) - 1)[:: self.direction]:
                if bounds[bucket + 1] - bounds[bucket] == 1:
                    yield from self._one_symbol(bucket)
                else:
                    yield from self._rare_symbols(
                        bucket, bounds[bucket], bounds[bucket + 1]
                    )

    def _seeded(self, bucket: int) -> Iterator[np.ndarray]:
        """Yield a bucket's seeds, shifting LCP values by one row because the seeds were produced in reverse order."""
        carry = 0
        for rows in self.seeds.drain(bucket, newest_first=True):
            shifted = np.append(carry, rows[:, COMMON])
            rows[:, COMMON], carry = shifted[:-1], shifted[-1]
            yield rows

    def _inducing(self, rows: np.ndarray, is_induced: np.ndarray | bool) -> np.ndarray:
        return self.direction * (rows[:, PRECEDING] - rows[:, SYMBOL]) + is_induced > 0

    def _induce(self, rows: np.ndarray, induce_mask: np.ndarray) -> None:
        """Enqueue the preceding suffix of each row selected by ``induce_mask``."""
        selected = np.flatnonzero(induce_mask)
        selected = selected[_stable_argsort(rows[:, PRECEDING][selected])]
        predecessors = self.level.tuples(self.level.earlier(rows, selected))
        if self.cap:
            lcp = np.append(rows[:, COMMON], self.cap)
            symbols = predecessors[:, SYMBOL]
            first_idx, last_idx = (
                np.flatnonzero(np.diff(symbols, **{side: -1}))
                for side in ("prepend", "append")
            )
            starts = np.roll(selected, 1) + 1
            starts[first_idx] = 0
            ends = np.append(selected + 1, np.full(len(last_idx), len(lcp)))
            gap_min, tail_min = np.split(
                _range_minima(lcp, np.append(starts, selected[last_idx] + 1), ends),
                [len(selected)],
            )
            gap_min[first_idx] = np.minimum(
                gap_min[first_idx], self.shortest_since[symbols[first_idx]]
            )
            predecessors[:, COMMON] = np.minimum(gap_min + 1, self.cap)
            np.minimum(self.shortest_since, int(lcp.min()), out=self.shortest_since)
            self.shortest_since[symbols[last_idx]] = tail_min
        self.queue.push(predecessors)

    def _one_symbol(self, bucket: int) -> Iterator[_Batch]:
        last_pos = None
        for is_induced, batches in (
            (True, self.queue.drain(bucket)),
            (False, self._seeded(bucket)),
        ):
            for batch_idx, rows in enumerate(batches):
                if batch_idx == 0:
                    rows[:1, COMMON] = (
                        0
                        if last_pos is None
                        else self.level.compare(last_pos, rows[:1, POSITION], self.cap)
                    )
                last_pos = rows[-1:, POSITION]
                self._induce(rows, self._inducing(rows, is_induced))
                yield rows, np.full(len(rows), is_induced)

    def _rare_symbols(self, bucket: int, low: int, high: int) -> Iterator[_Batch]:
        """Process all suffixes in a symbol range as one batch, including those they induce within the range."""
        queued = list(self.queue.drain(bucket))
        seeded = list(self._seeded(bucket))
        if not queued and not seeded:
            return
        rows = np.concatenate(queued + seeded)
        origins = np.repeat(
            [_QUEUED, _SEEDED], [sum(map(len, queued)), sum(map(len, seeded))]
        )
        generations = [rows]
        parents = [np.arange(len(rows))]
        outgoing_masks = []
        count = 0
        induce_mask = self._inducing(rows, origins == _QUEUED)
        while len(rows):
            in_range = (rows[:, PRECEDING] >= low) & (rows[:, PRECEDING] < high)
            outgoing_masks.append(induce_mask & ~in_range)
            frontier = np.flatnonzero(induce_mask & in_range)
            parents.append(count + frontier)
            count += len(rows)
            rows = self.level.tuples(self.level.earlier(rows, frontier))
            generations.append(rows)
            induce_mask = self._inducing(rows, True)

        rows = np.concatenate(generations)
        parents = np.concatenate(parents)
        origins = np.append(origins, np.full(count - len(origins), _GROWN))
        classes = (
            3 * self.direction * (rows[:, SYMBOL].astype(np.int64) - low) + origins
        )
        ranks = _compute_ranks(classes, parents, np.flatnonzero(origins == _GROWN))
        order = np.empty(count, np.int64)
        order[ranks] = np.arange(count)
        rows = rows.take(order, axis=0)
        if self.cap:
            self._mend_common(rows, classes[order], ranks[parents[order]])
        self._induce(rows, np.concatenate(outgoing_masks)[order])
        yield rows, origins[order] != _SEEDED

    def _mend_common(
        self, rows: np.ndarray, classes: np.ndarray, parents: np.ndarray
    ) -> None:
        """Recompute the LCP of neighbouring rows that were not adjacent before sorting."""
        same_symbol = np.append(False, rows[1:, SYMBOL] == rows[:-1, SYMBOL])
        rows[:, COMMON] *= same_symbol
        has_parent = parents != np.arange(len(rows))
        stale_idx = np.flatnonzero(
            same_symbol & (has_parent | (classes != np.roll(classes, 1)))
        )
        left = stale_idx - 1
        right = stale_idx.copy()
        lcp = np.zeros(len(stale_idx), np.int64)
        active = np.arange(len(stale_idx))
        while len(active):
            active = active[
                has_parent[left[active]]
                & (classes[left[active]] == classes[right[active]])
            ]
            left[active], right[active] = parents[left[active]], parents[right[active]]
            lcp[active] += 1
        same_class = classes[left] == classes[right]
        lcp[same_class] += _range_minima(
            rows[:, COMMON], left[same_class] + 1, right[same_class] + 1
        )
        lcp[~same_class] += self.level.compare(
            rows[left[~same_class], POSITION],
            rows[right[~same_class], POSITION],
            self.cap,
        )
        rows[stale_idx, COMMON] = np.minimum(lcp, self.cap)


def _compute_ranks(
    classes: np.ndarray, parents: np.ndarray, children: np.ndarray
) -> np.ndarray:
    """Rank rows by class, then input order. ``children`` break ties by parent rank instead, using pointer doubling."""
    count = len(classes)
    order = _stable_argsort(classes)
    ranks = np.empty(count, np.int64)
    ranks[order] = np.arange(count)
    ranks[children] = np.searchsorted(classes[order], classes[children])
    tied, ancestors = children, parents.copy()
    while len(tied):
        keys = ranks[tied] * count + ranks[ancestors[tied]]
        order = np.argsort(keys)
        tied, keys = tied[order], keys[order]
        starts = np.searchsorted(keys, keys)
        ends = np.searchsorted(keys, keys, "right")
        ranks[tied] += starts - np.searchsorted(keys, ranks[tied] * count)
        ancestors[tied] = ancestors[ancestors[tied]]
        tied = tied[ends - starts > 1]
    return ranks


def _induce_all(
    level: _RecursionLevel, lms_batches: Iterator[np.ndarray], cap: int
) -> Iterator[_Batch]:
    """Induce all suffixes in descending order from LMS suffix tuples in descending order."""
    lms_seeds = level.queue()
    l_type_seeds = level.queue()
    for rows in lms_batches:
        lms_seeds.push(rows.take(_stable_argsort(rows[:, SYMBOL]), axis=0))
    for rows, is_induced in _InductionPass(level, lms_seeds, RISING, cap):
        l_type_seeds.push(rows.compress(is_induced, axis=0))
    return iter(_InductionPass(level, l_type_seeds, FALLING, cap))


def _find_lms_positions(level: _RecursionLevel) -> np.ndarray:
    """Return the text positions of the LMS suffixes, including the final sentinel."""
    lms_positions = DiskArrayBuilder(level.dtype)
    run_starts = np.empty(0, np.int64)
    is_descent = np.empty(0, bool)
    for chunk in level.parts(len(level.text) - 1):
        symbols = level.text[chunk]
        next_symbols = level.text[chunk.start + 1 : chunk.stop + 1]
        change_idx = np.flatnonzero(symbols != next_symbols)
        run_starts = np.append(run_starts[-1:], change_idx + chunk.start + 1)
        is_descent = np.append(is_descent[-1:], (next_symbols < symbols)[change_idx])
        lms_positions.append(
            run_starts[np.flatnonzero(is_descent[:-1] & ~is_descent[1:])]
        )
    lms_positions.append(run_starts[-1:])
    return lms_positions.finish()


def _rank_lms_substrings(
    level: _RecursionLevel, lms_positions: np.ndarray
) -> np.ndarray:
    """Return the rank of each LMS substring. Inducing from LMS suffixes in any order sorts these substrings."""
    lms_lookup = create_memmap_array(len(level.text) // 2 + 1, level.dtype)
    for chunk in level.parts(len(lms_positions)):
        lms_lookup[lms_positions[chunk] >> 1] = np.arange(chunk.start, chunk.stop)
    ranks = create_memmap_array(len(lms_positions), level.dtype)
    num_distinct = 0
    positions = np.zeros(1, np.int64)
    lengths = np.zeros(1, np.int64)
    unsorted = (
        level.tuples(lms_positions[chunk]) for chunk in level.parts(len(lms_positions))
    )
    for rows, is_induced in _induce_all(level, unsorted, cap=0):
        starts = rows[:, POSITION][
            np.flatnonzero(is_induced & (rows[:, PRECEDING] > rows[:, SYMBOL]))
        ]
        lms_idx = lms_lookup.take(starts >> 1)
        positions = np.append(positions[-1:], starts)
        lengths = np.append(
            lengths[-1:], lms_positions.take(lms_idx + 1, mode="clip") - starts + 1
        )
        is_new = (
            level.compare(
                positions[:-1],
                positions[1:],
                lengths[1:] * (lengths[1:] == lengths[:-1]),
            )
            < lengths[1:]
        )
        ranks[lms_idx] = num_distinct + np.cumsum(is_new)
        num_distinct += np.count_nonzero(is_new)
    np.subtract(num_distinct, ranks, out=ranks, casting="unsafe")
    return ranks


def _sort_lms_suffixes(level: _RecursionLevel, cap: int) -> Iterator[np.ndarray]:
    """Yield LMS suffix tuples in descending order. Substrings of equal rank are identical, so they are not compared."""
    lms_positions = _find_lms_positions(level)
    idx_with_prev = np.array([len(lms_positions) - 1])
    for lms_idx, reduced_lcp in iter_suffixes_descending(
        _rank_lms_substrings(level, lms_positions), cap // 2 + 1, level.memory
    ):
        idx_with_prev = np.append(idx_with_prev[-1:], lms_idx)
        positions = lms_positions.take(lms_idx)
        left = lms_positions.take(idx_with_prev[:-1] + reduced_lcp)
        right = lms_positions.take(lms_idx + reduced_lcp)
        known_lcp = right - positions
        extra_lcp = level.compare(left, right, (cap - known_lcp) * (left != right))
        yield level.tuples(positions, np.minimum(known_lcp + extra_lcp, cap))


def iter_suffixes_descending(
    text: np.ndarray, cap: int, memory: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Iterate over the suffix array in reverse, in batches of positions and their LCP with the previous suffix.

    Args:
        text: Small non-negative integers, ending with a unique 0 sentinel.
        cap: Upper bound on reported LCP values, from 1 to ``MAX_LCP``.
        memory: Number of tuples a queue or batch holds in memory, from 8 to about a million.
    """
    level = _RecursionLevel(text, memory)
    if level.alphabet == len(text) and level.counts.all():
        order = create_memmap_array(len(text), level.dtype)
        for chunk in level.parts(len(text)):
            order[len(text) - 1 - text[chunk]] = np.arange(chunk.start, chunk.stop)
        return (
            (order[chunk], np.zeros_like(order[chunk]))
            for chunk in level.parts(len(text))
        )
    return (
        (rows[:, POSITION], rows[:, COMMON])
        for rows, _ in _induce_all(level, _sort_lms_suffixes(level, cap), cap)
    )
