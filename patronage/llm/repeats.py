"""Exact substring deduplication: remove every long repeated substring in a corpus using sharded suffix arrays.

A window is a substring of the minimum repeat length. Its anchor is a content-defined substring (a minimizer), so equal
windows have equal anchors and adjacent windows usually share one. Sharding by anchor therefore loses no matches:

1. Texts are split into pieces, the runs of windows that share an anchor. Only their positions are shuffled.
2. A piece with a unique anchor contains no repeats. The others are routed to their anchor's shard, where adjacent
   pieces are merged again.
3. Each shard's suffix array is built by external induced sorting. Adjacent suffixes with a long enough common prefix
   are the repeats.
4. The pieces of a hot anchor that would overload a shard are deduplicated to at most two copies each, then processed
   recursively as a separate corpus with longer, more selective anchors.
"""

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    array_repeat,
    coalesce,
    col,
    explode,
    least,
    length,
    lit,
    sha2,
    substring,
    unhex,
    zip_with,
)

from patronage.llm.arrays import (
    GOLDEN,
    encode_utf8,
    sliding_uint64,
    expand_counts,
    split_batches_by_size,
)
from patronage.llm.columns import (
    document_key,
    let,
    coalesce_empty,
    join_document_results,
)
from patronage.llm.excerpts import (
    SpanSearch,
    merge_spans,
    assign_shards,
    run_searches,
    build_keyed_schema,
)
from patronage.llm.induced_sort import MAX_LCP, iter_suffixes_descending
from patronage.llm.passages import build_passage_search
from patronage.llm.spill import DiskArrayBuilder, create_memmap_array
from patronage.llm.staging import Stage, staging
from patronage.sources.storage import materialize

_WINDOWS_AT_ONCE = 1 << 15
_POSITION_BITS = np.uint64((1 << 17) - 1)
# Each recursion level divides the number of candidate anchor positions per window by this factor.
_NARROWING_FACTOR = 16
# Sentinel anchor for extra copies of a piece within one text, which need not be sorted again. Real anchors are odd.
_ECHO = 0


@dataclass(frozen=True)
class RepeatSettings:
    """Repeat detection thresholds, plus shard and memory sizes that affect performance but not results.

    Attributes:
        min_bytes: Minimum length of a repeated substring to remove.
        shard_bytes: Approximate input size of a shard, before adjacent pieces are merged.
        crowded_bytes: Maximum number of bytes that a single anchor may contribute to a shard.
        memory_tuples: Number of suffix tuples that a priority queue holds before spilling to disk.
        passage_words: If set, also report passages of at least this many words that are shared between documents.
    """

    min_bytes: int = 400
    shard_bytes: int = 8 << 20
    crowded_bytes: int = 512 << 10
    memory_tuples: int = 1 << 18
    passage_words: int | None = None

    def __post_init__(self):
        if not 8 <= self.min_bytes <= MAX_LCP:
            raise ValueError(f"min_bytes must be from 8 to {MAX_LCP}")
        if self.passage_words is not None and self.passage_words < 1:
            raise ValueError("passage_words must be at least 1")


def _minimizers(
    data: bytes, n_windows: int, n_positions: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the windows, among the first ``n_windows``, where the anchor position changes, and the new positions.

    An anchor starts at the 8-byte n-gram with the lowest hash among the window's first ``n_positions``. Ties go to
    the leftmost.
    """
    ngrams = sliding_uint64(data)
    change_points = []
    anchors = []
    offsets = np.arange(_WINDOWS_AT_ONCE + n_positions, dtype=np.uint64)
    for block_start in range(0, n_windows, _WINDOWS_AT_ONCE):
        minima = (
            ngrams[
                block_start : min(block_start + _WINDOWS_AT_ONCE, n_windows)
                + n_positions
                - 1
            ]
            * GOLDEN
        )
        minima = (minima & ~_POSITION_BITS) | offsets[: len(minima)]
        width = 1
        while step := min(width, n_positions - width):
            minima = np.minimum(minima[:-step], minima[step:])
            width = width + step
        changed = np.flatnonzero(np.append(True, minima[1:] != minima[:-1]))
        change_points.append(block_start + changed)
        anchors.append(
            block_start + (minima[changed] & _POSITION_BITS).astype(np.int64)
        )
    change_points = np.concatenate(change_points)
    anchors = np.concatenate(anchors)
    # Deduplicate anchors that span two blocks, which would count twice and have their pieces sorted as if repeated.
    changed = np.diff(anchors, prepend=-1) != 0
    return change_points[changed], anchors[changed]


class _Pieces(NamedTuple):
    """Byte ranges in a batch's concatenated texts, each with its anchor's hash and occurrence count (``times``)."""

    text: np.ndarray
    anchor: np.ndarray
    start: np.ndarray
    end: np.ndarray
    times: np.ndarray

    def joined(self) -> "_Pieces":
        """Merge adjacent pieces with equal anchors. In periodic text an anchor changes position but not content."""
        run_starts = np.flatnonzero(
            np.append(True, (np.diff(self.anchor) != 0) | (np.diff(self.text) != 0))
        )
        ends = np.maximum.reduceat(self.end, run_starts)
        counts = np.add.reduceat(self.times, run_starts)
        return _Pieces(
            self.text[run_starts],
            self.anchor[run_starts],
            self.start[run_starts],
            ends,
            counts,
        )

    def with_echoes(self, data: bytes) -> "_Pieces":
        """Return a copy with the anchor set to ``_ECHO`` for each piece that already occurred twice in its text."""
        _, group_ids, counts = np.unique(
            self.anchor + self.text, return_inverse=True, return_counts=True
        )
        anchors, seen = self.anchor.copy(), Counter()
        for i in np.flatnonzero(counts[group_ids] > 2).tolist():
            piece = self.text[i], data[self.start[i] : self.end[i]]
            seen[piece] += 1
            if seen[piece] > 2:
                anchors[i] = _ECHO
        return self._replace(anchor=anchors)


def _split_by_anchor(
    texts_df: DataFrame, n_positions: int, window_bytes: int
) -> DataFrame:
    """Split texts into pieces with ``start`` and ``end`` byte offsets, an ``anchor`` and its count (``times``)."""
    anchor_bytes = window_bytes - n_positions + 1

    def split_into_pieces(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_size(batches, "data"):
            encoded = encode_utf8(batch["data"])
            offsets = np.cumsum([0, *map(len, encoded)])
            data = b"".join([*encoded, bytes(window_bytes)])
            change_points, anchors = _minimizers(data, offsets[-1], n_positions)

            # Split off and discard windows that extend past the end of their text.
            overruns = offsets[1:] - window_bytes + 1
            bounds = np.sort(np.concatenate([change_points, offsets, overruns]))
            text_idx = np.searchsorted(offsets, bounds[:-1], "right") - 1
            valid_idx = np.flatnonzero(
                (bounds[:-1] < overruns[text_idx]) & (bounds[:-1] < bounds[1:])
            )
            starts = bounds[valid_idx]
            stops = bounds[valid_idx + 1]
            text_idx = text_idx[valid_idx]
            anchor_starts = anchors[
                np.searchsorted(change_points, starts, "right") - 1
            ].tolist()
            hashes = np.array(
                [
                    xxhash.xxh3_64_intdigest(data[i : i + anchor_bytes]) | 1
                    for i in anchor_starts
                ],
                np.uint64,
            )

            pieces = _Pieces(
                text_idx,
                hashes.view(np.int64),
                starts,
                stops + window_bytes - 1,
                np.ones_like(text_idx),
            )
            text_idx, anchor, start, end, counts = pieces.with_echoes(data).joined()
            int_columns = np.array(
                [start - offsets[text_idx], end - offsets[text_idx], counts], np.int32
            )
            columns = [batch["key"].take(text_idx), anchor, *int_columns]
            yield pa.record_batch(
                columns, names=["key", "anchor", "start", "end", "times"]
            )

    return texts_df.mapInArrow(
        split_into_pieces,
        build_keyed_schema(texts_df, "anchor long, start int, end int, times int"),
    )


def _find_repeated_windows(
    text: np.ndarray, window_counts: np.ndarray, settings: RepeatSettings
) -> np.ndarray:
    """Return the start and exclusive end of each run of positions at which a repeated window starts.

    Args:
        window_counts: Number of corpus windows that each position represents.
    """
    is_repeated = create_memmap_array(len(text) + 1, bool)
    positions = np.empty(0, np.int64)
    run_ids = np.empty(0, np.int64)
    last_run_id = 0
    for suffixes, lcp in iter_suffixes_descending(
        text, settings.min_bytes, settings.memory_tuples
    ):
        # Suffixes with equal windows form a run in the suffix array, which may continue into the next batch.
        batch_run_ids = last_run_id + np.cumsum(lcp < settings.min_bytes)
        suffix_idx = np.repeat(np.arange(len(suffixes)), window_counts.take(suffixes))
        positions = np.append(positions[-1:], suffixes[suffix_idx])
        run_ids = np.append(run_ids[-1:], batch_run_ids[suffix_idx])
        duplicate_idx = np.flatnonzero(run_ids[1:] == run_ids[:-1])
        is_repeated[positions[duplicate_idx] + 1] = is_repeated[
            positions[duplicate_idx + 1] + 1
        ] = True
        last_run_id = batch_run_ids[-1]
    step = settings.memory_tuples
    bounds = [
        i + np.flatnonzero(np.diff(is_repeated[i : i + step + 1]))
        for i in range(0, len(text), step)
    ]
    return np.concatenate(bounds).reshape(-1, 2).T


def _find_repeats_in_shard(
    batches: Iterator[pa.RecordBatch], settings: RepeatSettings
) -> pa.RecordBatch:
    """Concatenate a shard's distinct excerpts and return the spans covered by repeated windows."""
    symbols = DiskArrayBuilder(np.uint16)
    id_by_digest = {}
    offsets = [0]
    excerpt_ids = []
    origin_batches = []
    for batch in batches:
        # Copy these columns so that they do not keep the batch's texts in memory.
        origin_batches.append(pa.concat_batches([batch.select(["key", "start"])]))
        for data in encode_utf8(batch["data"]):
            excerpt_ids.append(
                id_by_digest.setdefault(xxhash.xxh3_128_digest(data), len(id_by_digest))
            )
            if len(id_by_digest) == len(offsets):
                symbols.append(np.frombuffer(data, np.uint8) + np.uint16(1))
                offsets.append(offsets[-1] + len(data))
    symbols.append(np.zeros(1))
    text = symbols.finish()
    offsets = np.array(offsets)
    excerpt_ids = np.array(excerpt_ids)

    window_counts = create_memmap_array(len(text), np.uint8)
    for start, end, count in zip(offsets, offsets[1:], np.bincount(excerpt_ids)):
        window_counts[start : end - settings.min_bytes + 1] = min(count, 2)
    run_starts, run_stops = _find_repeated_windows(text, window_counts, settings)

    bounds = np.searchsorted(run_starts, offsets)
    row_idx, run_offset = expand_counts(np.diff(bounds)[excerpt_ids])
    origins = pa.concat_batches(origin_batches).take(row_idx)
    run_idx = bounds[excerpt_ids[row_idx]] + run_offset
    shift = origins["start"].to_numpy() - offsets[excerpt_ids[row_idx]]
    spans = (
        np.array([run_starts[run_idx], run_stops[run_idx] + settings.min_bytes - 1])
        + shift
    )
    return pa.record_batch(
        [origins["key"], *spans.astype(np.int32)], names=["key", "start", "end"]
    )


def _sort_shards(
    excerpts_df: DataFrame, n_shards: int, settings: RepeatSettings
) -> DataFrame:
    def split_by_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_size(batches, "data"):
            bounds = [*np.flatnonzero(np.diff(batch["shard"], prepend=-1)), len(batch)]
            yield from (
                batch.slice(start, end - start)
                for start, end in zip(bounds, bounds[1:])
            )

    def find_repeats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, shard_batches in groupby(
            split_by_shard(batches), key=lambda batch: batch["shard"][0].as_py()
        ):
            yield _find_repeats_in_shard(shard_batches, settings)

    partitioned_df = excerpts_df.repartitionById(
        n_shards, col("shard").cast("int")
    ).sortWithinPartitions("shard")
    return partitioned_df.mapInArrow(
        find_repeats, build_keyed_schema(excerpts_df, "start int, end int")
    )


def _find_repeats_for_hot_anchors(
    hot_df: DataFrame, n_positions: int, settings: RepeatSettings, stage: Stage
) -> DataFrame:
    """Find repeats among pieces that would overload a shard. Two copies of each piece preserve all repeats."""
    digest = unhex(sha2("data", 256))
    capped_copies = explode(array_repeat("data", least("count", lit(2)).cast("int")))
    capped_df = (
        hot_df.groupBy("data")
        .count()
        .select(digest.alias("key"), capped_copies.alias("data"))
    )
    texts_df = stage(capped_df, "crowds")
    (repeats_df,) = run_searches(
        texts_df,
        [_build_substring_search(texts_df, n_positions, settings, stage)],
        stage,
    )
    relative_spans_df = repeats_df.toDF("digest", "first", "stop")
    joined_df = hot_df.select("key", "start", digest.alias("digest")).join(
        relative_spans_df, "digest"
    )
    span_cols = (col("start") + col("first"), col("start") + col("stop"))
    return joined_df.select("key", *span_cols).toDF("key", "start", "end")


def _build_substring_search(
    texts_df: DataFrame, n_positions: int, settings: RepeatSettings, stage: Stage
) -> SpanSearch:
    """Build the search for (``key``, ``start``, ``end``) spans that cover the repeated windows in ``data``."""
    pieces_df = stage(
        _split_by_anchor(texts_df, n_positions, settings.min_bytes), "pieces"
    )
    extra_copies_df = pieces_df.filter(col("anchor") == _ECHO)
    pieces_df = pieces_df.filter(col("anchor") != _ECHO)
    routed_df, n_shards, hot_anchors = assign_shards(
        pieces_df,
        F.sum("times") > 1,
        settings.shard_bytes,
        settings.crowded_bytes,
        stage,
    )
    is_hot = col("shard").isNull()

    def find_spans(excerpts_df: DataFrame) -> DataFrame:
        spans_df = stage(
            _sort_shards(excerpts_df.filter(~is_hot), n_shards, settings), "repeats"
        )
        spans_df = spans_df.union(extra_copies_df.select(*spans_df.columns))
        if not hot_anchors:
            return spans_df
        if n_positions == 1:
            # The anchor is now the whole window, so every piece with a hot anchor is a repeat.
            return spans_df.union(routed_df.filter(is_hot).select(*spans_df.columns))
        next_n_positions = max(n_positions // _NARROWING_FACTOR, 1)
        return spans_df.union(
            _find_repeats_for_hot_anchors(
                excerpts_df.filter(is_hot), next_n_positions, settings, stage
            )
        )

    return SpanSearch(
        routed_df if n_positions > 1 else routed_df.filter(~is_hot), find_spans
    )


def _remove_spans(data: Column, spans: Column) -> Column:
    starts = array_prepend(spans.end, 0)
    ends = array_append(spans.start, length(data))
    # array_join only accepts strings, and casting between binary and string preserves the bytes.
    parts = zip_with(
        starts,
        ends,
        lambda start, end: substring(data, start + 1, end - start).cast("string"),
    )
    return array_join(parts, "").cast("binary")


def remove_repeated_substrings(
    docs_df: DataFrame, settings: RepeatSettings = RepeatSettings()
) -> DataFrame:
    """Remove the UTF-8 bytes covered by repeated windows from each row of ``doc_id`` and ``text``.

    All occurrences are removed, including the first. Occurrences may be in the same text and may overlap. Windows
    never cross the end of a text, and all are matched against the original input.

    Added columns, which replace existing columns with the same names:
        removed_spans: The maximal removed byte ranges, as ``start`` and exclusive ``end``.
        kept_bytes: The remaining bytes. A span boundary may split a multi-byte character.
        shared_passages: Only added if ``passage_words`` is set. The maximal input ranges, in the same format, covered
            by that many consecutive words that also appear in another document, separated by any ASCII whitespace.
            They do not affect what is removed. For this column, rows with the same id and text are one document.

    A null text is treated as empty, and texts shorter than a window are unchanged. Duplicate rows count as repeats,
    and ids may be null or non-unique. Texts of any length are searched in full. Empty input produces empty output.
    """
    data = coalesce_empty("text").cast("binary")
    texts_df = docs_df.select(document_key().alias("key"), data.alias("data"))
    eligible_df = texts_df.filter(length("data") >= settings.min_bytes)
    anchor_bytes = max(settings.min_bytes // 4, 8)
    with staging(docs_df.sparkSession, "repeats") as stage:
        n_positions = settings.min_bytes - anchor_bytes + 1
        size_limits = (settings.shard_bytes, settings.crowded_bytes)
        searches = {
            "removed_spans": _build_substring_search(
                eligible_df, n_positions, settings, stage
            )
        }
        if settings.passage_words:
            searches["shared_passages"] = build_passage_search(
                texts_df, settings.passage_words, *size_limits, stage
            )
        span_dfs = run_searches(
            texts_df if settings.passage_words else eligible_df,
            [*searches.values()],
            stage,
        )
        merged_dfs = (
            merge_spans(df).toDF("key", name) for name, df in zip(searches, span_dfs)
        )
        results_df = materialize(
            reduce(lambda left, right: left.join(right, "key", "full"), merged_dfs)
        )
    # A shuffle hash join avoids sorting the texts. Size estimates from compressed files are too unreliable to broadcast.
    joined_df = join_document_results(
        docs_df,
        results_df.hint("shuffle_hash"),
        lambda result: {name: coalesce(result[name], array()) for name in searches},
    )
    return joined_df.withColumn(
        "kept_bytes",
        let(data, lambda text_bytes: _remove_spans(text_bytes, col("removed_spans"))),
    )
