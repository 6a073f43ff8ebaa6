"""A size-bounded Bloom filter that pre-filters a join, so rows that cannot match are not shuffled."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    bit_or,
    broadcast,
    call_function,
    col,
    get,
    lit,
    pmod,
    shiftright,
    when,
    xxhash64,
)

from patronage.sources.storage import materialize

# The filter is a table of 256-byte blocks, at most 26 MB, which allows 16 bits per key for 12.8 million keys.
# Additional keys only raise the false positive rate.
MAX_BLOCKS = 100_000
_KEYS_PER_BLOCK = 128
_WORDS_PER_BLOCK = 32


def split_by_keys(
    rows: DataFrame, keys: DataFrame, count: int
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into possible matches for ``keys`` and definite non-matches, without shuffling ``rows``.

    ``keys`` has ``count`` rows and only the key columns. Matching is null-safe, and rows with equal keys end up in
    the same output.
    """
    num_blocks = min(count // _KEYS_PER_BLOCK + 1, MAX_BLOCKS)
    # Cast before hashing, because equal numbers of different types have different hashes.
    hashed = xxhash64(
        *(col(name).try_cast(rows.schema[name].dataType) for name in keys.columns)
    )
    slot = {
        "_key_block": pmod(shiftright(hashed, 29), num_blocks),
        "_key_bits": hashed.bitwiseAND((1 << 29) - 1),
    }
    # Five bits select a word in the block, and four 6-bit fields select bits in that word.
    word = shiftright("_key_bits", 24).cast("int")
    mask = lit(0)
    for shift in range(0, 24, 6):
        bit = shiftright("_key_bits", shift).bitwiseAND(63).cast("int")
        mask = mask.bitwiseOR(call_function("shiftleft", lit(1).cast("long"), bit))

    # Repartition the hashes before aggregating; otherwise each task would shuffle a full-size partial filter.
    shuffled = (
        keys.withColumns(slot)
        .select(*slot)
        .repartition("_key_block")
        .withColumns({"word": word, "mask": mask})
    )
    words = [
        bit_or(when(col("word") == i, col("mask")).otherwise(0))
        for i in range(_WORDS_PER_BLOCK)
    ]
    bloom_filter = materialize(
        shuffled.groupBy("_key_block").agg(array(*words).alias("_key_words"))
    )

    probed = rows.withColumns(slot).join(broadcast(bloom_filter), "_key_block", "left")
    may_match = get("_key_words", word).bitwiseAND(mask).eqNullSafe(mask)
    return probed.filter(may_match).select(rows.columns), probed.filter(
        ~may_match
    ).select(rows.columns)
