"""Mix sources according to target weights, with exact word budgets.

Each document gets a sort key by hashing its id and text. A source is read in key order, one epoch at a time, until its
budget is exhausted. Keys are uniformly distributed, so equal-width key ranges give a balanced, deterministic range
partitioning without sampling. Even a source that dominates the corpus is summed with full parallelism.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    call_function,
    ceil,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    map_from_arrays,
    regexp_extract_all,
    row_number,
    sequence,
    shiftright,
    spark_partition_id,
    struct,
    try_divide,
    when,
    xxhash64,
)

from patronage.llm.columns import WORD_PATTERN, word_count
from patronage.sources.storage import materialize

RANGES_PER_PARTITION = 16

# Adds a ``weight`` column to a DataFrame with one row per ``source``.
Weighting = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class MixSettings:
    """Sampling settings for the mix.

    Attributes:
        total_share: Size of the mix as a multiple of the input's total word count.
        max_epochs: Maximum number of passes over a source.
        seed: Seed for the document order.
    """

    total_share: float = 1.5
    max_epochs: float = 2.0
    seed: int = 0


def named_weights(weights: Mapping[str, float], default: float = 0.0) -> Weighting:
    """Assign weights by source name. Unlisted sources and the null source get ``default``."""
    weight_map = map_from_arrays(
        lit(list(weights)), lit([float(weight) for weight in weights.values()])
    )
    return lambda sources: sources.withColumn(
        "weight", coalesce(weight_map[col("source")], lit(default))
    )


def cyclic_weights(cycle: Sequence[float]) -> Weighting:
    """Assign the weights in ``cycle`` round-robin to sources in code point order, nulls last."""

    def assign_weights(sources: DataFrame) -> DataFrame:
        order = col("source").asc_nulls_last()
        partitioned = materialize(
            sources.repartitionByRange(order).withColumn("range", spark_partition_id())
        )
        preceding_rows = F.sum("count").over(Window.orderBy("range")) - col("count")
        offsets = (
            partitioned.groupBy("range")
            .count()
            .select("range", preceding_rows.alias("before"))
        )
        position = (
            col("before")
            + row_number().over(Window.partitionBy("range").orderBy(order))
            - 1
        )
        weight = lit([float(weight) for weight in cycle])[
            (position % len(cycle)).cast("int")
        ]
        return partitioned.join(offsets, "range").select(
            *sources.columns, weight.alias("weight")
        )

    return assign_weights


def compute_source_targets(sources: DataFrame, settings: MixSettings) -> DataFrame:
    """Add each source's ``target`` word count, computed from ``source_size`` and ``weight``.

    The total budget is allocated by weight. Any excess over a source's epoch limit is redistributed to the others until
    every target is within its limit. If all sources are exhausted, the mix is smaller than requested.
    """
    sources = materialize(sources)
    weight = col("weight")
    limit = col("source_size") * settings.max_epochs
    words_per_weight = 0.0
    while True:
        is_capped = limit < weight * words_per_weight
        remaining = F.sum(
            col("source_size") * settings.total_share
            - when(is_capped, limit).otherwise(0)
        )
        next_words_per_weight = sources.agg(
            try_divide(remaining, F.sum(when(~is_capped, weight)))
        ).first()[0]
        if next_words_per_weight is None or next_words_per_weight <= words_per_weight:
            return sources.withColumn("target", least(limit, weight * words_per_weight))
        words_per_weight = next_words_per_weight


def plan_mix(
    docs: DataFrame, weighting: Weighting, settings: MixSettings = MixSettings()
) -> DataFrame:
    """Compute how many words to sample from each row of ``doc_id``, ``source`` and ``text``.

    Adds these columns, replacing any with the same names:
        size, source_size: Word counts of the document and of its source.
        target: The source's word budget. Its documents' ``taken`` values sum to this, rounded to a whole word.
        taken: Words sampled, including repeats. At most one document per source is truncated.

    A null or empty text has size 0 and is never sampled. Null is treated as a separate source. Duplicate rows count
    separately, and rows with equal or null ids are ordered by a hash of their text. Empty input produces empty output.
    """
    num_ranges = RANGES_PER_PARTITION * int(
        docs.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    sort_key = xxhash64(lit(settings.seed), "doc_id", "text")
    keyed = docs.select(
        struct("*").alias("document"),
        "source",
        # Unlike a null-safe comparison, a non-null join key lets the window below reuse the join's shuffle.
        array("source").alias("origin"),
        sort_key.alias("key"),
        shiftright(sort_key, 64 - num_ranges.bit_length()).alias("range"),
        word_count("text").alias("size"),
    )
    totals = materialize(
        keyed.groupBy("source", "range").agg(F.sum("size").alias("words"))
    )
    targets = compute_source_targets(
        weighting(totals.groupBy("source").agg(F.sum("words").alias("source_size"))),
        settings,
    )
    range_offset = F.sum("words").over(
        Window.partitionBy("source").orderBy("range")
    ) - col("words")
    offsets = totals.select(
        array("source").alias("origin"), "range", range_offset.alias("offset")
    ).join(
        targets.select(array("source").alias("origin"), "source_size", "target"),
        "origin",
    )

    range_window = (
        Window.partitionBy("origin", "range")
        .orderBy("key")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    preceding_words = col("offset") + F.sum("size").over(range_window) - col("size")
    budget = F.round("target").cast("long")
    epoch_size = greatest("source_size", lit(1))
    partial_epoch_words = least(
        "size", greatest(budget % epoch_size - preceding_words, lit(0))
    )
    sampled_words = (
        call_function("div", budget, epoch_size) * col("size") + partial_epoch_words
    )
    added_cols = ("size", "source_size", "target", "taken")
    input_cols = [
        col("document")[name].alias(name)
        for name in docs.columns
        if name.lower() not in added_cols
    ]
    return (
        keyed.join(offsets, ["origin", "range"])
        .withColumn("taken", sampled_words)
        .select(*input_cols, *added_cols)
    )


def _truncate_words(text: Column, max_words: Column) -> Column:
    spaced_words = regexp_extract_all(
        text, lit(rf"\G[\x20\x09-\x0D]*+{WORD_PATTERN}"), 0
    )
    return array_join(F.slice(spaced_words, 1, max_words.cast("int")), "")


def mix_sources(
    docs: DataFrame, weighting: Weighting, settings: MixSettings = MixSettings()
) -> DataFrame:
    """Build the mix, with one row for each time :func:`plan_mix` samples a document.

    ``epoch`` is zero-based and ``size`` is the row's word count. If a budget runs out mid-document, ``text`` is
    truncated after the last sampled word. Edge cases are handled as in the plan, so rows without words are dropped.
    """
    sampled = plan_mix(docs, weighting, settings).filter(col("taken") > 0)
    epochs = sampled.withColumn(
        "epoch", explode(sequence(lit(0), ceil(col("taken") / col("size")) - 1))
    )
    remaining = col("taken") - col("epoch") * col("size")
    text = when(
        remaining < col("size"), _truncate_words(col("text"), remaining)
    ).otherwise(col("text"))
    return epochs.withColumns({"text": text, "size": least("size", remaining)}).drop(
        "source_size", "target", "taken"
    )
