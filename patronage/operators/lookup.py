"""Join helpers for enriching rows with per-key lookup values, such as fences, means or score thresholds."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_contains, broadcast, col, when

from patronage.functions.literals import row_literal
from patronage.operators.key_filter import split_by_keys
from patronage.sources.storage import materialize_with_count

# Lookup rows are at most a few hundred bytes, which keeps a broadcast within tens of megabytes.
MAX_BROADCAST_ROWS = 100_000


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys`` using null-safe equality. The key columns come from ``left``."""
    aliases = {key: f"_right_{key}" for key in keys}
    conditions = [col(key).eqNullSafe(col(alias)) for key, alias in aliases.items()]
    return left.join(right.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


def broadcast_if_under_limit(lookup_table: DataFrame, count: int) -> DataFrame:
    """Add a broadcast hint to ``lookup_table`` if its row ``count`` is at most ``MAX_BROADCAST_ROWS``."""
    return broadcast(lookup_table) if count <= MAX_BROADCAST_ROWS else lookup_table


def materialize_and_maybe_broadcast(lookup_table: DataFrame) -> DataFrame:
    """Materialize and count ``lookup_table``, and add a broadcast hint if it is small enough.

    A larger table is shuffled. With its lineage truncated it gets its own exchange, which lets adaptive query
    execution split a skewed key on the other side of the join across tasks.
    """
    return broadcast_if_under_limit(*materialize_with_count(lookup_table))


def filter_by_keys(
    rows: DataFrame, keys: DataFrame, count: int, exact: bool = True
) -> DataFrame:
    """Keep the rows matching one of the ``count`` distinct, materialized ``keys``. Very few other rows are shuffled.

    With ``exact=False`` no rows are shuffled, but all rows of some false-positive keys may be kept too.
    """
    if count <= MAX_BROADCAST_ROWS:
        return join_null_safe(rows, broadcast(keys), keys.columns, "left_semi")
    candidates, _ = split_by_keys(rows, keys, count)
    # Use an inner join: Spark would push a semi join below the Bloom filter and shuffle all rows.
    return join_null_safe(candidates, keys, keys.columns) if exact else candidates


def lookup(
    rows: DataFrame, lookup_table: DataFrame, keys: Sequence[str] = ()
) -> DataFrame:
    """Left join ``rows`` to ``lookup_table``, which must have at most one row per key. Unmatched rows get nulls.

    Without keys, the single row of ``lookup_table`` is added as literal columns and no join is performed.
    """
    if not keys:
        constants = row_literal(lookup_table)
        return rows.withColumns(
            {name: constants[name] for name in lookup_table.columns}
        )
    return _join_lookup_table(rows, *materialize_with_count(lookup_table), keys)


def sparse_lookup(
    rows: DataFrame, lookup_table: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Run a ``lookup`` that matches only a small fraction of ``rows``. Very few unmatched rows are shuffled.

    ``rows`` is scanned up to twice, so it should be materialized.
    """
    lookup_table, count = materialize_with_count(lookup_table)
    if count <= MAX_BROADCAST_ROWS:
        return _join_lookup_table(rows, lookup_table, count, keys)
    candidates, unmatched = split_by_keys(rows, lookup_table.select(*keys), count)
    return _join_lookup_table(candidates, lookup_table, count, keys).unionByName(
        unmatched, allowMissingColumns=True
    )


def _join_lookup_table(
    rows: DataFrame, lookup_table: DataFrame, count: int, keys: Sequence[str]
) -> DataFrame:
    has_null_key = array_contains(array(*(col(key).isNull() for key in keys)), True)
    if count <= MAX_BROADCAST_ROWS or not lookup_table.filter(has_null_key).isEmpty():
        return join_null_safe(
            rows, broadcast_if_under_limit(lookup_table, count), keys, "left"
        )
    # Null keys are often numerous and match nothing here, so salt them to avoid sending them all to one task.
    salted_rows = rows.withColumn("_salt", when(has_null_key, F.hash("*")).otherwise(0))
    zero_salt_lookup = lookup_table.withColumn("_salt", has_null_key.cast("int"))
    return join_null_safe(salted_rows, zero_salt_lookup, [*keys, "_salt"], "left").drop(
        "_salt"
    )
