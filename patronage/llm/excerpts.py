"""Co-locate candidate duplicate substrings of a corpus in the same shard.

A piece is the byte range from ``start`` to ``end`` of the text identified by ``key``. Only pieces with the same
``anchor`` need comparing. Pieces are shuffled as offsets, and only those with a candidate match are extracted as
excerpts.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count_if,
    get,
    greatest,
    lit,
    pmod,
    shiftright,
    sort_array,
    struct,
    when,
    zip_with,
)
from pyspark.sql.types import StructType

from patronage.llm.arrays import encode_utf8, split_batches_by_size
from patronage.llm.columns import let, make_struct, prefix_scan
from patronage.llm.staging import Stage


class ShardAssignment(NamedTuple):
    """The ``pieces`` with their ``shard`` (null for hot anchors), the shard count and the hot anchor count."""

    pieces: DataFrame
    shards: int
    crowds: int


class SpanSearch(NamedTuple):
    """The sharded ``pieces`` a search needs to read, and a callback that computes spans from their excerpts."""

    pieces: DataFrame
    finish: Callable[[DataFrame], DataFrame]


def build_keyed_schema(texts: DataFrame, columns_ddl: str) -> StructType:
    """Build a schema from the ``key`` field of ``texts`` and the columns in ``columns_ddl``."""
    return StructType([texts.schema["key"], *StructType.fromDDL(columns_ddl)])


def assign_shards(
    pieces: DataFrame,
    is_shared: Column,
    shard_bytes: int,
    max_anchor_bytes: int,
    stage: Stage,
) -> ShardAssignment:
    """Assign shards to pieces whose anchor satisfies the aggregate predicate ``is_shared``, and drop the rest."""
    # Nearby anchors in the same text share a locality hash, so that a long duplicate spans few shards.
    anchors = pieces.groupBy("anchor").agg(
        is_shared.alias("is_shared"),
        F.sum(col("end") - col("start")).alias("bytes"),
        F.min(F.hash("key", shiftright("start", 13))).alias("home"),
    )
    shared = stage(anchors.filter("is_shared").drop("is_shared"), "shared-anchors")
    within_limit = col("bytes") <= max_anchor_bytes
    sharded_bytes, num_hot_anchors = shared.agg(
        F.sum(when(within_limit, col("bytes"))), count_if(~within_limit)
    ).first()
    parallelism = pieces.sparkSession.sparkContext.defaultParallelism
    num_shards = max(math.ceil((sharded_bytes or 0) / shard_bytes), parallelism)
    sharded = pieces.join(
        shared.select(
            "anchor",
            when(within_limit, pmod(F.hash("home"), num_shards)).alias("shard"),
        ),
        "anchor",
    )
    return ShardAssignment(sharded, num_shards, num_hot_anchors)


def _extract_excerpts(texts: DataFrame, pieces: DataFrame) -> DataFrame:
    """Extract the pieces' ``data``, merging overlaps within each ``search`` and ``shard`` to avoid duplicate bytes."""

    def merge_ranges(ranges: pa.ListArray) -> list[pa.Array]:
        text_idx = np.repeat(np.arange(len(ranges)), ranges.value_lengths())
        fields = [pa.array(text_idx), *ranges.flatten().flatten()]
        text_idx, search, shard, start, end = (
            field.fill_null(-1).to_numpy() for field in fields
        )
        is_new_group = (
            np.diff([text_idx, search, shard]).any(axis=0)
            | (shard[1:] < 0)
            | (start[1:] > end[:-1])
        )
        group_starts = np.flatnonzero(np.append(True, is_new_group))
        return [
            *(field.take(group_starts) for field in fields[:-1]),
            pa.array(np.maximum.reduceat(end, group_starts)),
        ]

    def extract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_size(batches, "data"):
            encoded, (text_idx, search, shard, starts, ends) = encode_utf8(
                batch["data"]
            ), merge_ranges(batch["wanted"])
            spans = zip(text_idx.to_pylist(), starts.to_pylist(), ends.to_pylist())
            data = pa.array(
                [encoded[i][start:end] for i, start, end in spans], pa.binary()
            )
            yield pa.record_batch(
                [batch["key"].take(text_idx), search, shard, starts, data],
                names=schema.names,
            )

    sorted_ranges = sort_array(collect_set(struct("search", "shard", "start", "end")))
    ranges_by_key = pieces.groupBy("key").agg(sorted_ranges.alias("wanted"))
    schema = build_keyed_schema(texts, "search int, shard int, start int, data binary")
    return texts.join(ranges_by_key.hint("shuffle_hash"), "key").mapInArrow(
        extract_partition, schema
    )


def run_searches(
    texts: DataFrame, searches: Sequence[SpanSearch], stage: Stage
) -> list[DataFrame]:
    """Return the spans found by each search. ``texts`` (``key``, ``data``) is shuffled once for all searches."""
    tagged_pieces = (
        search.pieces.select(
            "key", lit(search_id).alias("search"), "shard", "start", "end"
        )
        for search_id, search in enumerate(searches)
    )
    excerpts = stage(
        _extract_excerpts(texts, reduce(DataFrame.union, tagged_pieces)), "excerpts"
    )
    return [
        search.finish(excerpts.filter(col("search") == search_id).drop("search"))
        for search_id, search in enumerate(searches)
    ]


def _merge_sorted_spans(spans: Column) -> Column:
    """Merge adjacent or overlapping spans in a sorted array."""

    def merge(max_ends: Column) -> Column:
        starts = F.filter(
            spans.start, lambda start, i: (i == 0) | (start > get(max_ends, i - 1))
        )
        ends = F.filter(
            max_ends, lambda end, i: coalesce(get(spans, i + 1).start > end, lit(True))
        )
        return zip_with(
            starts, ends, lambda start, end: make_struct(start=start, end=end)
        )

    return let(prefix_scan(spans.end, greatest), merge)


def merge_spans(spans: DataFrame) -> DataFrame:
    """Merge each ``key``'s (``start``, ``end``) rows into an array of maximal ``spans``."""
    spans_by_key = spans.groupBy("key").agg(
        sort_array(collect_set(struct("start", "end"))).alias("spans")
    )
    return spans_by_key.select("key", _merge_sorted_spans(col("spans")).alias("spans"))
