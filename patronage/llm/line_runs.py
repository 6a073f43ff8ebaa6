"""Executor-side hashing of runs of consecutive lines, used to find blocks shared between documents.

From each line, the shortest run that meets the minimum length is taken forwards and backwards. This gives at most two
runs per line, yet they cover any block of at least that length and are identical in every document containing it.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from patronage.llm.arrays import GOLDEN, expand_counts

RUN_COLUMNS = "run long, start int, end int, is_heading boolean, is_block boolean"

_INVERSE = np.uint64(pow(int(GOLDEN), -1, 1 << 64))


class LineRuns:
    """The flattened lines of a document batch, built from each ``key`` and its per-line ``hashes`` and ``chars``."""

    def __init__(self, outlines: pa.RecordBatch, block_chars: int, passage_chars: int):
        self._keys = outlines["key"]
        self._enough = max(block_chars, 1)
        line_counts = outlines["chars"].value_lengths().to_numpy()
        self._owners = expand_counts(line_counts)[0]
        self._bounds = np.append(0, np.cumsum(line_counts))
        self._offsets = np.append(0, np.cumsum(outlines["chars"].flatten().to_numpy()))

        # Character offset at which each document's heading ends, or -1 if it has none.
        doc_starts = self._offsets[self._bounds[:-1]]
        doc_ends = self._offsets[self._bounds[1:]]
        first_ends = self._offsets.take(
            np.searchsorted(self._offsets, doc_starts, "right"), mode="clip"
        )
        self._headings = np.where(
            first_ends < np.minimum(doc_starts + passage_chars, doc_ends),
            first_ends,
            -1,
        )
        self._totals = doc_ends - doc_starts

        # Prefix sums of a polynomial hash give any run's hash in constant time.
        hashes = outlines["hashes"].flatten().to_numpy().view(np.uint64)
        self._sums = np.append(
            np.uint64(0), np.cumsum(hashes * np.cumprod(np.full(len(hashes), GOLDEN)))
        )
        self._unshift = np.cumprod(np.full(len(hashes), _INVERSE))

    def _long_spans(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the shortest runs that meet the minimum length, plus whole documents to match full duplicates."""
        offsets = self._offsets
        lines = np.arange(len(self._owners))
        ends = np.searchsorted(offsets, offsets[:-1] + self._enough)
        forwards = lines[ends <= self._bounds[self._owners + 1]]
        yield forwards, ends[forwards]

        starts = np.searchsorted(offsets, offsets[1:] - self._enough, "right") - 1
        backwards = lines[
            (starts >= self._bounds[self._owners]) & (ends[starts] != lines + 1)
        ]
        yield starts[backwards], backwards + 1

        # A heading counts as overlap when combined with the next non-blank line.
        heading_starts = forwards[
            offsets[ends[forwards]] == self._headings[self._owners[forwards]]
        ]
        yield heading_starts, np.searchsorted(
            offsets, offsets[ends[heading_starts]], "right"
        )

        non_empty_docs = np.flatnonzero(self._totals)
        yield self._bounds[non_empty_docs], self._bounds[non_empty_docs + 1]

    def _short_spans(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield all shorter runs that start and end on non-blank lines, as any may be another document's full text."""
        non_blank_lines = np.flatnonzero(np.diff(self._offsets))
        start_idx = np.arange(len(non_blank_lines))
        for extra_lines in range(self._enough):
            start_idx = start_idx[start_idx + extra_lines < len(non_blank_lines)]
            starts = non_blank_lines[start_idx]
            ends = non_blank_lines[start_idx + extra_lines] + 1
            is_same_doc = self._owners[starts] == self._owners[ends - 1]
            is_short = is_same_doc & (
                self._offsets[ends] - self._offsets[starts] < self._enough
            )
            yield starts[is_short], ends[is_short]
            start_idx = start_idx[is_short]

    def _rows(self, starts: np.ndarray, ends: np.ndarray) -> pa.RecordBatch:
        doc_idx = self._owners[starts]
        run_chars = self._offsets[ends] - self._offsets[starts]
        columns = {
            "key": self._keys.take(doc_idx),
            "run": (
                (self._sums[ends] - self._sums[starts]) * self._unshift[starts]
            ).view(np.int64),
            "start": (starts - self._bounds[doc_idx]).astype(np.int32),
            "end": (ends - self._bounds[doc_idx]).astype(np.int32),
            "is_heading": self._offsets[ends] == self._headings[doc_idx],
            "is_block": run_chars >= np.minimum(self._enough, self._totals[doc_idx]),
        }
        return pa.record_batch(columns)

    def batches(self) -> Iterator[pa.RecordBatch]:
        """Yield each run's ``key``, hash and line span, flagging heading-only runs and runs long enough to delete."""
        for spans in (self._long_spans(), self._short_spans()):
            yield from (
                self._rows(starts, ends) for starts, ends in spans if len(starts)
            )
