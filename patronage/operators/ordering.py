"""Exact positions, ranks and order statistics, without a window over an entire table or group.

``Window.orderBy`` sends all rows to one task, and partitioning by tier or channel only raises that to a few tasks.
These operators instead split the sort order into many contiguous partitions, aggregate each one, and add each
partition's offset to a result computed within it. Boundaries affect load balance, never results. There are two kinds:

* A *block* is a log-scale bucket of values within 0.4% of each other. It depends only on the value, so it needs no
  sampling, and a group has at most about ten thousand blocks. Blocks narrow the search for a target position.
* A *range* is one partition of Spark's range partitioner. Its key includes the tie-breaker, so it can split even a
  value shared by half of all customers.

Sorting is ascending with nulls first, unless the caller passes sort expressions.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc_nulls_last,
    explode,
    greatest,
    lit,
    log,
    monotonically_increasing_id,
    rint,
    row_number,
    signum,
    size,
    spark_partition_id,
    stack,
    struct,
    transform,
    when,
    xxhash64,
)

from patronage.operators.lookup import broadcast_if_under_limit, join_null_safe, lookup
from patronage.sources.storage import materialize, materialize_with_count

# A table or block with more rows than this is range-partitioned rather than sorted in a single task.
MAX_WINDOW_ROWS = 100_000

_BUCKETS_PER_LOG_UNIT = 256


def _block(value: Column) -> Column:
    """Return a log-scale block id that is monotonically non-decreasing in ``value``."""
    number = value.cast("double")
    # The logarithm of the smallest magnitude used is above -700, so every block id has the sign of its values.
    magnitude = log(greatest(F.abs(number), lit(1e-300))) + 700
    return signum(number) * rint(magnitude * _BUCKETS_PER_LOG_UNIT)


def _with_offsets(
    partitions: DataFrame, by: Sequence[str], partition_col: str, weights: Sequence[str]
) -> DataFrame:
    """For each weight ``w`` add ``w_before``, its sum over the group's preceding partitions, and ``w_total``."""
    group_window = Window.partitionBy(*by).orderBy(partition_col)
    preceding_frame = group_window.rowsBetween(Window.unboundedPreceding, -1)
    full_frame = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return partitions.select(
        "*",
        *[
            coalesce(F.sum(weight).over(preceding_frame), lit(0)).alias(
                f"{weight}_before"
            )
            for weight in weights
        ],
        *[
            F.sum(weight).over(full_frame).alias(f"{weight}_total")
            for weight in weights
        ],
    )


def value_counts(rows: DataFrame, value: str, by: Sequence[str] = ()) -> DataFrame:
    """Return one row per group and distinct value, with its row count as ``weight``.

    Partial aggregation collapses repeated values before the shuffle, however skewed they are.
    """
    return rows.groupBy(*by, value).agg(count("*").alias("weight"))


def _apply_per_range_partition(
    rows: DataFrame,
    by: Sequence[str],
    order: Sequence[Column | str],
    func: Callable[[WindowSpec], dict[str, Column]],
) -> DataFrame:
    """Range-partition ``rows``, add the window columns ``func`` builds per ``_range`` and group, and materialize."""
    n_ranges = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = rows.repartitionByRange(n_ranges, *by, *order).withColumn(
        "_range", spark_partition_id()
    )
    return materialize(
        ranged.repartitionById(n_ranges, "_range").withColumns(
            func(Window.partitionBy("_range", *by))
        )
    )


def with_running_totals(
    counts: DataFrame,
    value: str,
    by: Sequence[str] = (),
    weights: Sequence[str] = ("weight",),
) -> DataFrame:
    """For each weight ``w`` add ``w_through``, its cumulative sum including the row's value, and ``w_total``.

    ``counts`` must have one row per group and distinct value, as returned by ``value_counts``.
    """

    def running_sums(window: WindowSpec) -> dict[str, Column]:
        cumulative_frame = window.orderBy(value).rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        return {
            f"{weight}_through": F.sum(weight).over(cumulative_frame)
            for weight in weights
        }

    counts, row_count = materialize_with_count(counts.withColumn("_range", lit(0)))
    if row_count <= MAX_WINDOW_ROWS:
        group_window = Window.partitionBy("_range", *by)
        totals = {
            f"{weight}_total": F.sum(weight).over(group_window) for weight in weights
        }
        return counts.withColumns(running_sums(group_window) | totals).drop("_range")

    ranged = _apply_per_range_partition(counts, by, [value], running_sums)
    range_totals = ranged.groupBy(*by, "_range").agg(
        *[F.sum(weight).alias(weight) for weight in weights]
    )
    return (
        lookup(
            ranged,
            _with_offsets(range_totals, by, "_range", weights).drop(*weights),
            [*by, "_range"],
        )
        .withColumns(
            {f"{w}_through": col(f"{w}_before") + col(f"{w}_through") for w in weights}
        )
        .drop("_range", *[f"{weight}_before" for weight in weights])
    )


def with_descending_rank(
    rows: DataFrame, value: str, by: Sequence[str] = (), name: str = "rank"
) -> DataFrame:
    """Add each row's rank within its group by descending ``value``, nulls last. Ties share a rank, as in SQL ``RANK``.

    ``rows`` is scanned up to three times, so it should be cheap to read.
    """
    descending = desc_nulls_last(value)

    def rank_over(window: WindowSpec) -> dict[str, Column]:
        return {name: F.rank().over(window.orderBy(descending)).cast("long")}

    if rows.count() <= MAX_WINDOW_ROWS:
        return rows.withColumns(rank_over(Window.partitionBy(*by)))

    # The hash spreads any number of tied rows across ranges. Only a range's first value can occur in an earlier range.
    ranged = _apply_per_range_partition(
        rows, by, [descending, xxhash64(*rows.columns)], rank_over
    )
    range_stats = ranged.groupBy(*by, "_range").agg(
        count("*").alias("_size"),
        F.max(value).alias("_first"),
        when(count(value) == count("*"), F.min(value)).alias("_last"),
        F.max(name).alias("_last_rank"),
    )
    boundaries = stack(
        lit(2),
        lit(True),
        "_first",
        lit(1).cast("long"),
        lit(False),
        "_last",
        "_last_rank",
    )
    offsets = (
        _with_offsets(range_stats, by, "_range", ["_size"])
        .select(
            *by, "_range", "_size_before", boundaries.alias("_opens", "_value", "_rank")
        )
        .withColumn(
            "_opening",
            F.min(col("_size_before") + col("_rank")).over(
                Window.partitionBy(*by, "_value")
            ),
        )
        .filter("_opens")
        .select(*by, "_range", "_size_before", "_opening")
    )
    rank = when(col(name) == 1, col("_opening")).otherwise(
        col("_size_before") + col(name)
    )
    return lookup(ranged, offsets, [*by, "_range"]).select(
        *rows.columns, rank.alias(name)
    )


def with_position(
    rows: DataFrame,
    order: Sequence[Column | str],
    by: Sequence[str] = (),
    name: str = "position",
    count_name: str | None = None,
    then_by: Sequence[str] = (),
) -> DataFrame:
    """Add a 1-based row number within each group, sorted by ``order`` and ``then_by``.

    Together these must distinguish all non-identical rows. Only ``order`` is sampled for range partitioning, so wide
    tie-breakers belong in ``then_by``. If ``count_name`` is set, also add the group's row count under that name.
    """
    # The range partitioner resamples its boundaries on each evaluation, so materialize the ranges before counting.
    ranged = materialize(
        rows.repartitionByRange(*by, *order)
        .sortWithinPartitions(*by, *order, *then_by)
        .withColumns(
            {"_range": spark_partition_id(), "_serial": monotonically_increasing_id()}
        )
    )
    range_stats = ranged.groupBy(*by, "_range").agg(
        count("*").alias("_size"), F.min("_serial").alias("_first")
    )
    offsets = _with_offsets(range_stats, by, "_range", ["_size"])
    position = col("_size_before") + col("_serial") - col("_first") + 1
    count_columns = [col("_size_total").alias(count_name)] if count_name else []
    return lookup(ranged, offsets, [*by, "_range"]).select(
        *rows.columns, position.alias(name), *count_columns
    )


def select_rows_at_positions(
    rows: DataFrame,
    order: Sequence[str],
    by: Sequence[str],
    positions: Callable[[Column], Column],
) -> DataFrame:
    """Select the rows at the given positions within each group, sorted by ``order``.

    Only blocks that contain a target position are shuffled and sorted; all other rows are only counted.
    ``rows`` is scanned several times, so it should be cheap to read.

    Args:
        order: Sort columns. The first must be numeric and the last a unique key.
        positions: Maps a group's row count to an array of 1-based target positions.

    Returns:
        The selected rows, with ``slot`` as the index of their position in that array.
    """
    block_keys = [*by, "_block"]
    bucketed = rows.withColumn("_block", _block(col(order[0])))
    blocks = _with_offsets(
        bucketed.groupBy(*block_keys).agg(count("*").alias("_rows")),
        by,
        "_block",
        ["_rows"],
    )
    local_positions = transform(
        positions(col("_rows_total")),
        lambda position, slot: struct(
            slot.alias("slot"), (position - col("_rows_before")).alias("place")
        ),
    )
    in_block = F.filter(
        local_positions, lambda target: target["place"].between(1, col("_rows"))
    )
    targets = materialize(
        blocks.select(*block_keys, "_rows", in_block.alias("_targets")).filter(
            size("_targets") > 0
        )
    )
    target_count, max_block_rows = targets.agg(
        count("*"), coalesce(F.max("_rows"), lit(0))
    ).first()
    targets = broadcast_if_under_limit(targets, target_count)

    candidates = join_null_safe(bucketed, targets, block_keys).drop("_rows")
    if max_block_rows <= MAX_WINDOW_ROWS:
        block_window = Window.partitionBy(*block_keys).orderBy(*order)
        numbered = candidates.withColumn("_place", row_number().over(block_window))
    else:
        numbered = with_position(
            candidates.drop("_targets"), order, block_keys, "_place"
        )
        numbered = join_null_safe(numbered, targets, block_keys)
    matches = numbered.withColumn("_target", explode("_targets")).filter(
        col("_target.place") == col("_place")
    )
    return matches.select(*rows.columns, "_target.slot")
