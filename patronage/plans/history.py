"""Customer tier history, stored as a Type 2 slowly changing dimension (SCD2)."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from patronage.operators.scoring import score_orders
from patronage.operators.snapshots import (
    get_changed_periods,
    dated_before,
    snapshot_scores,
    build_tier_periods,
)
from patronage.sources.keyed_table import KeyedTable

HISTORY_SCHEMA = "customer_id bigint, valid_from date, valid_to date, rfm_tier string"


class TierHistory:
    """The tier history table at ``path``, versioned by the date of its latest snapshot."""

    def __init__(self, spark: SparkSession, path: str):
        self._table = KeyedTable(
            spark, path, HISTORY_SCHEMA, ["customer_id", "valid_from"]
        )

    def read(self) -> DataFrame:
        """Return one row per customer and tier period. ``valid_to`` is the tier change date, or null if current."""
        return self._table.read()

    def build(self, orders: DataFrame, snapshot_dates: Sequence[date]) -> None:
        """Backfill the history for the given snapshot dates in a single scan of the orders."""
        self._table.replace(
            build_tier_periods(snapshot_scores(orders, snapshot_dates)),
            max(snapshot_dates).toordinal(),
        )

    def merge(self, orders: DataFrame, snapshot_date: date) -> None:
        """Score a later snapshot, closing the current period and opening a new one wherever the tier changed.

        Only changed periods are upserted. Customers with no remaining valid orders keep their last tier. Merging the
        same snapshot again is a no-op.
        """
        if not self._table.has(snapshot_date.toordinal()):
            scores = score_orders(
                orders.filter(dated_before(snapshot_date)), snapshot_date
            )
            self._table.upsert(
                get_changed_periods(self.read(), scores, snapshot_date),
                snapshot_date.toordinal(),
            )
