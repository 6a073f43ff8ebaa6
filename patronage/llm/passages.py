"""Find passages shared word for word between documents, regardless of their length in bytes.

A window is a word sequence of the minimum match length, and its anchor (minimizer) is its lowest shingle hash. Windows
whose anchor occurs in multiple documents are routed to that anchor's shard and compared by 64-bit hash. Windows of a
hot anchor that would overload a shard are grouped by window hash instead, after deduplicating identical excerpts.
"""

import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, sha2, struct, unhex, xxhash64

from patronage.llm.arrays import (
    HashedWords,
    expand_counts,
    hash_shingles,
    hash_words,
    split_batches_by_size,
)
from patronage.llm.excerpts import (
    SpanSearch,
    merge_spans,
    assign_shards,
    build_keyed_schema,
)
from patronage.llm.salting import KeySalter
from patronage.llm.staging import Stage

# A window with more occurrences than this is salted across multiple tasks.
HOT_WINDOW_ROWS = 2000

_WHITESPACE_TABLE = bytes.maketrans(
    string.whitespace.encode(), b" " * len(string.whitespace)
)


def _word_windows(words: HashedWords, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and first word index of each window that fits within a single text."""
    text_idx, offsets = expand_counts(np.maximum(np.diff(words.bounds) - width + 1, 0))
    return text_idx, words.bounds[text_idx] + offsets


def _byte_spans(
    words: HashedWords, first_word: np.ndarray, last_word: np.ndarray
) -> np.ndarray:
    """Convert inclusive word index ranges to start and end byte offsets."""
    return np.array(
        [words.starts[first_word], words.starts[last_word] + words.lengths[last_word]],
        np.int32,
    )


def _split_by_anchor(texts: DataFrame, width: int) -> DataFrame:
    """Return the ``start`` and ``end`` byte offsets of each run of consecutive windows with the same ``anchor``."""
    anchor_words = max(width // 4, 1)
    shingles_per_window = width - anchor_words + 1

    def split_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_size(batches, "data"):
            words = hash_words(batch["data"], _WHITESPACE_TABLE)
            rolling_min = hash_shingles(words.hashes, anchor_words).view(np.int64)
            covered = 1
            while step := min(covered, shingles_per_window - covered):
                rolling_min = np.minimum(rolling_min[:-step], rolling_min[step:])
                covered = covered + step
            text_idx, first_word = _word_windows(words, width)
            anchors = rolling_min[first_word]
            is_run_start = np.ones(len(first_word), bool)
            is_run_start[1:] = (anchors[1:] != anchors[:-1]) | (
                text_idx[1:] != text_idx[:-1]
            )
            starts = np.flatnonzero(is_run_start)
            ends = np.flatnonzero(np.roll(is_run_start, -1))
            span = _byte_spans(words, first_word[starts], first_word[ends] + width - 1)
            yield pa.record_batch(
                [batch["key"].take(text_idx[starts]), anchors[starts], *span],
                names=schema.names,
            )

    schema = build_keyed_schema(texts, "anchor long, start int, end int")
    return texts.mapInArrow(split_texts, schema)


def _hash_windows(data: pa.Array, width: int) -> tuple[np.ndarray, ...]:
    """Return each window's text index, hash, and start and end byte offsets within that text."""
    words = hash_words(data, _WHITESPACE_TABLE)
    text_idx, pos = _word_windows(words, width)
    return (
        text_idx,
        hash_shingles(words.hashes, width)[pos].view(np.int64),
        *_byte_spans(words, pos, pos + width - 1),
    )


def _find_passages_in_shard(excerpts: pa.Table, width: int) -> pa.Table:
    """Return the spans covered by windows that occur in more than one document (``holder``) in the shard."""
    parts, row_offset = [], 0
    for batch in split_batches_by_size(excerpts.to_batches(), "data"):
        text_idx, *columns = _hash_windows(batch["data"], width)
        parts.append((row_offset + text_idx, *columns))
        row_offset += len(batch)
    excerpt_idx, hashes, starts, ends = map(np.concatenate, zip(*parts))

    order = np.argsort(hashes)
    hashes = hashes[order]
    doc_hashes = excerpts["holder"].to_numpy()[excerpt_idx[order]]
    group_starts = np.flatnonzero(np.append(True, hashes[1:] != hashes[:-1]))
    in_multiple_docs = np.minimum.reduceat(
        doc_hashes, group_starts
    ) < np.maximum.reduceat(doc_hashes, group_starts)
    is_shared = np.empty(len(order), bool)
    is_shared[order] = np.repeat(
        in_multiple_docs, np.diff(group_starts, append=len(order))
    )

    continues_span = (
        is_shared[1:] & is_shared[:-1] & (excerpt_idx[1:] == excerpt_idx[:-1])
    )
    is_start = is_shared & ~np.append(False, continues_span)
    is_end = is_shared & ~np.append(continues_span, False)
    span = (
        np.array([starts[is_start], ends[is_end]])
        + excerpts["start"].to_numpy()[excerpt_idx[is_start]]
    )
    return pa.table(
        [excerpts["key"].take(excerpt_idx[is_start]), *span],
        names=["key", "start", "end"],
    )


def _find_passages_for_hot_anchors(
    hot_excerpts: DataFrame, width: int, stage: Stage
) -> DataFrame:
    """Find shared spans for anchors too large for a shard. Two documents per excerpt suffice to detect sharing."""

    def explode_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_size(batches, "data"):
            text_idx, *columns = _hash_windows(batch["data"], width)
            parent = batch.select(["digest", "low", "high"]).take(text_idx)
            yield pa.record_batch(
                [*parent.columns, *columns],
                names=[*parent.column_names, "window", "first", "stop"],
            )

    digest = unhex(sha2("data", 256)).alias("digest")
    distinct = hot_excerpts.groupBy("data").agg(
        digest, F.min("holder").alias("low"), F.max("holder").alias("high")
    )
    schema = "digest binary, low long, high long, window long, first int, stop int"
    windows = stage(distinct.mapInArrow(explode_windows, schema), "crowded-windows")
    stats = windows.groupBy("window").agg(
        count("*").alias("rows"), (F.min("low") < F.max("high")).alias("several")
    )
    staged_stats = stage(stats, "crowded-counts")
    salter = KeySalter(staged_stats.select("window", "rows"), HOT_WINDOW_ROWS)
    salted = salter.deal(
        windows.withColumn("place", struct("digest", "first")), "window", "place"
    )
    shared = salted.join(
        salter.copy(staged_stats.filter("several"), "window"), ["window", "salt"]
    )
    relative_spans = merge_spans(
        shared.select("digest", "first", "stop").toDF("key", "start", "end")
    )
    joined = hot_excerpts.select("key", "start", digest).join(
        relative_spans.toDF("digest", "spans"), "digest"
    )
    spans = joined.select("key", "start", explode("spans").alias("span"))
    return spans.select(
        "key",
        *(
            (col("start") + col("span")[bound]).alias(bound)
            for bound in ("start", "end")
        ),
    )


def build_passage_search(
    texts: DataFrame, width: int, shard_bytes: int, hot_key_bytes: int, stage: Stage
) -> SpanSearch:
    """Build a search for all ``width``-word sequences in ``data`` that also occur under a different ``key``."""
    doc_hash = xxhash64("key")
    pieces = stage(_split_by_anchor(texts, width), "passage-pieces")
    routes = assign_shards(
        pieces, F.min(doc_hash) < F.max(doc_hash), shard_bytes, hot_key_bytes, stage
    )

    def search_shard(excerpts: pa.Table) -> pa.Table:
        return _find_passages_in_shard(excerpts, width)

    def find_spans(excerpts: DataFrame) -> DataFrame:
        keyed = excerpts.withColumn("holder", doc_hash)
        is_hot = col("shard").isNull()
        shards = keyed.filter(~is_hot).groupBy("shard")
        spans = stage(
            shards.applyInArrow(
                search_shard, build_keyed_schema(excerpts, "start int, end int")
            ),
            "passages",
        )
        return (
            spans.union(
                _find_passages_for_hot_anchors(keyed.filter(is_hot), width, stage)
            )
            if routes.crowds
            else spans
        )

    return SpanSearch(routes.pieces, find_spans)
