"""Disk-backed arrays and priority queues for use within a task.

Like Spark's own spill files, the backing files are stored in the executor's scratch space and are scoped to one task
attempt. They are anonymous, so they are cleaned up whether it succeeds or fails, and retries do not depend on them.
"""

import math
import os
import struct
import tempfile
from collections import defaultdict, deque
from collections.abc import Iterator
from typing import BinaryIO

import numpy as np

# The file offset of the bucket's previous run, followed by this run's row count.
_RUN_HEADER = "qq"


def _create_spill_file() -> BinaryIO:
    return tempfile.TemporaryFile(
        dir=os.environ.get("SPARK_LOCAL_DIRS", "").split(",")[0] or None
    )


def create_memmap_array(length: int, dtype: type) -> np.ndarray:
    """Create a zero-filled array backed by a memory-mapped file."""
    with _create_spill_file() as file:
        return np.asarray(np.memmap(file, dtype, "w+", shape=max(length, 1)))[:length]


class DiskArrayBuilder:
    """Incremental builder for a disk-backed array whose length is not known in advance."""

    def __init__(self, dtype: type):
        self._file = _create_spill_file()
        self._dtype = dtype

    def append(self, values: np.ndarray) -> None:
        """Append values to the array."""
        self._file.write(np.ascontiguousarray(values, self._dtype))

    def finish(self) -> np.ndarray:
        """Return all values as a memory-mapped array. At least one value must have been appended."""
        with self._file as file:
            return np.asarray(np.memmap(file, self._dtype, "r+"))


class BucketQueue:
    """A priority queue of integer rows, range-partitioned into buckets by the first column and FIFO within a bucket.

    This ordering is sufficient for induced sorting, which emits rows by rank and never into a bucket it has finished.
    Up to about ``memory`` rows are buffered. The rest are spilled to disk as one linked list of runs per bucket.
    """

    def __init__(self, bounds: np.ndarray, memory: int):
        self._bounds, self._memory = bounds, memory
        self._held, self._pushed = defaultdict(list), 0
        self._file = None
        self._row_type = None
        self._last_runs = {}

    def __enter__(self) -> "BucketQueue":
        return self

    def __exit__(self, *_) -> None:
        if self._file:
            self._file.close()

    def push(self, rows: np.ndarray) -> None:
        """Enqueue rows, which must be sorted by their first column."""
        splits = np.searchsorted(rows[:, 0], self._bounds)
        nonempty_buckets = np.flatnonzero(np.diff(splits)).tolist()
        splits = splits.tolist()
        for bucket in nonempty_buckets:
            self._held[bucket].append(rows[splits[bucket] : splits[bucket + 1]])
        self._pushed += len(rows)
        if self._pushed > self._memory:
            self._spill()

    def _spill(self) -> None:
        self._file = self._file or _create_spill_file()
        for bucket, chunks in self._held.items():
            rows = np.concatenate(chunks)
            offset = self._file.seek(0, os.SEEK_END)
            self._file.write(
                struct.pack(_RUN_HEADER, self._last_runs.get(bucket, -1), len(rows))
            )
            self._file.write(rows)
            self._last_runs[bucket], self._row_type = offset, (
                rows.dtype,
                rows.shape[1:],
            )
        self._held, self._pushed = defaultdict(list), 0

    def _take_runs(self, bucket: int) -> list[np.ndarray | tuple[int, int]]:
        """Pop a bucket's runs, oldest first, as in-memory arrays or ``(offset, row count)`` pairs if spilled."""
        spilled_runs = []
        offset = self._last_runs.pop(bucket, -1)
        while offset >= 0:
            self._file.seek(offset)
            offset, row_count = struct.unpack(
                _RUN_HEADER, self._file.read(struct.calcsize(_RUN_HEADER))
            )
            spilled_runs.append((self._file.tell(), row_count))
        return spilled_runs[::-1] + self._held.pop(bucket, [])

    def _load(self, run: np.ndarray | tuple[int, int]) -> np.ndarray:
        if isinstance(run, np.ndarray):
            return run
        rows = np.empty(run[1], self._row_type)
        self._file.seek(run[0])
        self._file.readinto(rows)
        return rows

    def drain(self, bucket: int, newest_first: bool = False) -> Iterator[np.ndarray]:
        """Dequeue a bucket's rows in batches that fit in memory, followed by any rows pushed to it during iteration."""
        step = -1 if newest_first else 1
        while runs := deque(self._take_runs(bucket)[::step]):
            while runs:
                batch, row_count = [], 0
                while runs and row_count <= self._memory // 8:
                    batch.append(self._load(runs.popleft())[::step])
                    row_count += len(batch[-1])
                yield from np.array_split(
                    np.concatenate(batch), math.ceil(4 * row_count / self._memory)
                )
