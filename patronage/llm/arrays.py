"""Vectorized word and shingle hashing for batches of text, for use on executors."""

import string
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Hashing needs about 20 times the input size in working memory.
SLICE_BYTES = 2 << 20

_SPACE = ord(" ")
GOLDEN = np.uint64(0x9E3779B97F4A7C15)


def build_normalization_table(separators: str) -> bytes:
    """Build a byte translation table that lowercases A to Z and maps the ASCII ``separators`` to spaces."""
    from_chars = string.ascii_uppercase + separators
    to_chars = string.ascii_lowercase + " " * len(separators)
    return bytes.maketrans(from_chars.encode(), to_chars.encode())


class HashedWords(NamedTuple):
    """Flattened word arrays for a batch of texts. The words of text ``i`` are at ``bounds[i]:bounds[i + 1]``."""

    hashes: np.ndarray
    lengths: np.ndarray
    bounds: np.ndarray
    starts: np.ndarray


def split_batches_by_size(
    batches: Iterable[pa.RecordBatch], column: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices with about ``SLICE_BYTES`` in ``column``. A single large value may exceed that."""
    for batch in batches:
        slice_ids = (
            np.cumsum(pc.binary_length(batch[column]).to_numpy(), dtype=np.int64)
            // SLICE_BYTES
        )
        boundaries = [*np.flatnonzero(np.diff(slice_ids, prepend=-1)), len(batch)]
        for start, end in zip(boundaries, boundaries[1:]):
            yield batch.slice(start, end - start)


def encode_utf8(texts: pa.Array) -> list[bytes]:
    """Return each text as UTF-8 bytes."""
    return texts.cast(pa.large_binary()).to_pylist()


def sliding_uint64(data: bytes) -> np.ndarray:
    """View each sliding 8-byte window as a little-endian uint64."""
    return np.ndarray(len(data) - 7, "<u8", data, strides=1)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection in which every output bit depends on every input bit."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def expand_counts(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each index ``i`` repeated ``counts[i]`` times, and the 0-based position of each repeat within its run."""
    indices = np.repeat(np.arange(len(counts)), counts)
    return indices, np.arange(len(indices)) - (np.cumsum(counts) - counts)[indices]


def hash_words(texts: pa.Array, normalization_table: bytes) -> HashedWords:
    """Normalize and tokenize texts, returning each word's 64-bit hash, byte length and byte offset within its text."""
    encoded = encode_utf8(texts)
    data = b" ".join([*encoded, b" " * 8]).translate(normalization_table)
    word_boundaries = np.flatnonzero(
        np.diff(np.frombuffer(data, np.uint8) != _SPACE, prepend=False)
    )
    starts = word_boundaries[::2]
    lengths = word_boundaries[1::2] - word_boundaries[::2]

    def hash_chunks(positions: np.ndarray, remaining_bytes: np.ndarray) -> np.ndarray:
        chunk_bytes = sliding_uint64(data)[positions] << (
            8 * np.maximum(8 - remaining_bytes, 0)
        ).view(np.uint64)
        return mix64(chunk_bytes + remaining_bytes.view(np.uint64) * GOLDEN)

    hashes = hash_chunks(starts, lengths)
    word_idx, chunk_idx = expand_counts((lengths - 1) >> 3)
    np.add.at(
        hashes,
        word_idx,
        hash_chunks(
            starts[word_idx] + 8 * chunk_idx + 8, lengths[word_idx] - 8 * chunk_idx - 8
        ),
    )
    text_offsets = np.cumsum([0, *(len(text) + 1 for text in encoded)])
    bounds = np.searchsorted(starts, text_offsets)
    return HashedWords(
        mix64(hashes),
        lengths,
        bounds,
        starts - np.repeat(text_offsets[:-1], np.diff(bounds)),
    )


def hash_shingles(word_hashes: np.ndarray, shingle_size: int) -> np.ndarray:
    """Hash each sliding window of ``shingle_size`` consecutive word hashes."""
    num_shingles = max(len(word_hashes) - shingle_size + 1, 0)
    shingles = word_hashes[:num_shingles]
    for offset in range(1, shingle_size):
        shingles = shingles * GOLDEN + word_hashes[offset : offset + num_shingles]
    return mix64(shingles)
