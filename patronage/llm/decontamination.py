"""Detect benchmark items in documents, to keep evaluation data out of the training set.

A shingle-sized window slides over each document one word at a time. A window is a candidate if its SimHash is within a
Hamming radius of any of an item's shingles. Candidates are verified by exact weighted containment: the weighted
fraction of the item's shingles that appear in the document.

A shingle shared by a document and an item has the same fingerprint in both, so it is always a candidate. Candidate
generation therefore has no false negatives, wherever the item was edited and however much text was inserted into it.
"""

import math
import string
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    lit,
    octet_length,
    pmod,
    sort_array,
    xxhash64,
)
from pyspark.sql.types import StructType

from patronage.llm.arrays import (
    HashedWords,
    expand_counts,
    build_normalization_table,
    hash_shingles,
    hash_words,
    split_batches_by_size,
)
from patronage.llm.columns import document_key, coalesce_empty, join_document_results
from patronage.llm.simhash import MAX_WEIGHT, HammingIndex, window_fingerprints
from patronage.operators.lookup import broadcast_if_under_limit
from patronage.sources.storage import materialize_with_count

_NORMALIZATION_TABLE = build_normalization_table(string.whitespace + string.punctuation)


@dataclass(frozen=True)
class ContaminationSettings:
    """Settings for contamination detection.

    Attributes:
        shingle_words: Words per shingle, at least 2. Shorter items have no shingles and never match.
        min_similarity: Minimum weighted fraction of an item's shingles that must appear in a document.
        radius: Maximum Hamming distance between candidate and item fingerprints. It does not affect recall.
        block_bytes: Approximate text size of each broadcast benchmark block. Each block requires one corpus scan.
    """

    shingle_words: int = 5
    min_similarity: float = 0.75
    radius: int = 5
    block_bytes: int = 1 << 20


def _read(texts: pa.Array) -> tuple[HashedWords, np.ndarray]:
    """Hash and weight words, ignoring case and punctuation. Short words are common, so they are down-weighted."""
    words = hash_words(pc.utf8_lower(texts), _NORMALIZATION_TABLE)
    return words, np.minimum((words.lengths + 2) // 3, MAX_WEIGHT)


class _BenchmarkIndex:
    """Fingerprint and shingle index for one block of benchmark items."""

    def __init__(self, texts: Sequence[str], settings: ContaminationSettings):
        self._settings = settings
        width = settings.shingle_words
        words, weights = _read(pa.array(texts, pa.string()))
        item_idx, offsets = expand_counts(
            np.maximum(np.diff(words.bounds) - width + 1, 0)
        )
        starts = words.bounds[item_idx] + offsets
        shingles = hash_shingles(words.hashes, width)[starts]
        self._shingles, first_idx, shingle_idx = np.unique(
            shingles, return_index=True, return_inverse=True
        )
        fingerprints = window_fingerprints(words.hashes, weights, [width])[width]
        self._index = HammingIndex(fingerprints[starts[first_idx]], settings.radius)
        self._weights = sum(
            weights[starts[first_idx] + offset] for offset in range(width)
        )

        # Inverted index: the items containing shingle i are _holders[_bounds[i] : _bounds[i + 1]].
        shingle_idx, self._holders = np.unique([shingle_idx, item_idx], axis=1)
        self._bounds = np.searchsorted(shingle_idx, np.arange(len(self._shingles) + 1))
        self._totals = np.bincount(self._holders, self._weights[shingle_idx])

    def _shared_shingles(self, texts: pa.Array) -> np.ndarray:
        """Return the distinct (text index, shingle index) pairs for indexed shingles found in ``texts``."""
        width = self._settings.shingle_words
        words, weights = _read(texts)
        starts, shingle_idx = self._index.search(
            window_fingerprints(words.hashes, weights, [width])[width]
        )
        hash_matches = (
            hash_shingles(words.hashes, width)[starts] == self._shingles[shingle_idx]
        )
        text_idx = np.searchsorted(words.bounds, starts, "right") - 1
        is_match = hash_matches & (starts + width <= words.bounds[text_idx + 1])
        return np.unique([text_idx[is_match], shingle_idx[is_match]], axis=1)

    def leaks(self, texts: pa.Array) -> dict[tuple[int, int], float]:
        """Return the similarities that meet the threshold, keyed by (text index, item index)."""
        if not len(self._shingles):
            return {}
        text_idx, shingle_idx = self._shared_shingles(texts)
        match_idx, offsets = expand_counts(
            self._bounds[shingle_idx + 1] - self._bounds[shingle_idx]
        )
        text_idx = text_idx[match_idx]
        shingle_idx = shingle_idx[match_idx]
        pairs, pair_idx = np.unique(
            [text_idx, self._holders[self._bounds[shingle_idx] + offsets]],
            axis=1,
            return_inverse=True,
        )
        similarity = (
            np.bincount(pair_idx.ravel(), self._weights[shingle_idx])
            / self._totals[pairs[1]]
        )
        meets_threshold = similarity >= self._settings.min_similarity
        return dict(
            zip(
                zip(*pairs[:, meets_threshold].tolist()),
                similarity[meets_threshold].tolist(),
            )
        )


def _scan_documents(
    docs: DataFrame, items: DataFrame, settings: ContaminationSettings
) -> DataFrame:
    broadcast_items = docs.sparkSession.sparkContext.broadcast(items.toArrow())

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = _BenchmarkIndex(broadcast_items.value["text"].to_pylist(), settings)
        item_ids = broadcast_items.value["item_id"].combine_chunks()
        for batch in split_batches_by_size(batches):
            if matches := index.leaks(batch["text"]):
                text_idx, item_idx = (list(indices) for indices in zip(*matches))
                columns = [
                    batch["key"].take(text_idx),
                    item_ids.take(item_idx),
                    list(matches.values()),
                ]
                yield pa.record_batch(columns, names=["key", "item_id", "similarity"])

    schema = StructType([docs.schema["key"], items.schema["item_id"]]).add(
        "similarity", "double"
    )
    return docs.mapInArrow(scan_partition, schema)


def detect_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    settings: ContaminationSettings = ContaminationSettings(),
) -> DataFrame:
    """Check each document (``doc_id``, ``text``) against every benchmark item (``item_id``, ``text``).

    Adds these columns, replacing existing columns with the same names:
        contaminated: Whether any item matched.
        item_ids: Sorted ids of the matched items. Null ids are omitted, but their items still count as matches.
        similarity: The highest similarity among matched items, or 0 if there are none.

    The full text is searched, ignoring case, punctuation and line breaks. Null and empty documents are never flagged,
    and null and empty items never match. Duplicate rows get identical results. An empty benchmark flags no documents,
    and empty input produces empty output.
    """
    items = (
        benchmark.select("item_id", "text").filter(col("text").isNotNull()).distinct()
    )
    num_blocks = math.ceil(
        (items.agg(F.sum(octet_length("text"))).first()[0] or 1) / settings.block_bytes
    )
    block_id = pmod(xxhash64("item_id", "text"), lit(num_blocks))
    texts = docs.select(
        document_key().alias("key"), coalesce_empty("text").alias("text")
    )
    scans = (
        _scan_documents(texts, items.filter(block_id == i), settings)
        for i in range(num_blocks)
    )
    matches, num_matches = materialize_with_count(reduce(DataFrame.union, scans))
    by_document = matches.groupBy("key").agg(
        sort_array(collect_set("item_id")).alias("item_ids"),
        F.max("similarity").alias("similarity"),
    )
    return join_document_results(
        docs,
        broadcast_if_under_limit(by_document, num_matches),
        lambda result: {
            "contaminated": result.isNotNull(),
            "item_ids": coalesce(result.item_ids, array()),
            "similarity": coalesce(result.similarity, lit(0.0)),
        },
    )
