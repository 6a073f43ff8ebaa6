"""Key salting: spread the rows of hot keys across tasks, regardless of the session's skew join settings."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from patronage.sources.storage import materialize_with_count

# Caps the broadcast size. A key beyond this limit has less than 1 / MAX_HOT_KEYS of all rows and is not salted.
MAX_HOT_KEYS = 100_000


class KeySalter:
    """Splits hot keys into salt buckets. The choice of salted keys affects load balance, never results.

    Args:
        counts_df: Two columns: a fixed-width key and its row count.
        rows_per_bucket: A key with more rows than this is hot.
    """

    def __init__(self, counts_df: DataFrame, rows_per_bucket: int):
        hot_keys_df = counts_df.toDF("_hot_key", "rows").filter(
            col("rows") > rows_per_bucket
        )
        top_keys_df = hot_keys_df.orderBy(desc("rows"), "_hot_key").limit(MAX_HOT_KEYS)
        n_buckets = ceil(col("rows") / rows_per_bucket).alias("_pieces")
        self._hot, self.hot_keys = materialize_with_count(
            top_keys_df.select("_hot_key", n_buckets)
        )

    def _join_hot(self, rows: DataFrame, key: str, how: str) -> DataFrame:
        return rows.join(
            broadcast(self._hot), col(key).eqNullSafe(col("_hot_key")), how
        )

    def _with_salt(self, rows: DataFrame, key: str, salt: Column) -> DataFrame:
        if not self.hot_keys:
            return rows.withColumn("salt", lit(0))
        return (
            self._join_hot(rows, key, "left")
            .withColumn("salt", salt)
            .drop(*self._hot.columns)
        )

    def deal(self, rows: DataFrame, key: str, by: str) -> DataFrame:
        """Add a ``salt`` that assigns each row to one of its key's buckets by hashing the column ``by``."""
        return self._with_salt(
            rows, key, pmod(xxhash64(by), coalesce("_pieces", lit(1)))
        )

    def copy(self, rows: DataFrame, key: str) -> DataFrame:
        """Replicate each row once per ``salt`` value of its key."""
        return self._with_salt(
            rows, key, explode(sequence(lit(0), coalesce("_pieces", lit(1)) - 1))
        )

    def split(self, rows: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
        """Return the rows with non-hot keys and the rows with hot keys. Key matching is null-safe."""
        return self._join_hot(rows, key, "left_anti"), self._join_hot(
            rows, key, "left_semi"
        )
