"""Refresh stored scores from order changes without re-aggregating all orders."""

import posixpath
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from patronage.operators.changes import get_latest_changes
from patronage.operators.lookup import join_null_safe
from patronage.operators.metrics import metrics_from_totals
from patronage.operators.scoring import score_customers
from patronage.plans.order_book import OrderStore
from patronage.rules import TABLE_RULES
from patronage.sources.keyed_table import KeyedTable
from patronage.sources.schemas import TIERED_METRICS
from patronage.sources.storage import materialize, materialize_with_count

# A scores version is the number of the run that last changed the totals, followed by the six-digit date ordinal.
_DAYS = 1_000_000


class ScoreStore:
    """Orders, customer totals and scores stored in ``folder``.

    Totals store the last order date rather than recency, so they do not go stale over time. The latest change per
    order is tracked, so changes can be spread over any number of runs and dates, arrive late, or be duplicated.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._book = OrderStore(spark, folder)
        self.totals = self._book.totals
        scores_schema = f"{TIERED_METRICS}, previous_tier string"
        self.scores = KeyedTable(
            spark, posixpath.join(folder, "scores"), scores_schema, ["customer_id"]
        )

    def is_built(self) -> bool:
        """Return whether the store has been initialized with orders and can accept changes."""
        return self._book.orders.version() is not None

    def build(self, orders: DataFrame, as_of: date) -> None:
        """Run a full rebuild of the stored orders, totals and scores from ``orders``."""
        run_number = (self._book.orders.version() or 0) + 1
        self._book.orders.replace(
            orders.withColumns({"change_id": lit(None), "is_deleted": lit(False)}),
            run_number,
        )
        self._book.settle(run_number)
        self._rescore(run_number, as_of)

    def refresh(self, changes: DataFrame, as_of: date) -> None:
        """Recompute totals for customers affected by new ``changes``, then rescore all customers. Idempotent."""
        if not self.is_built():
            raise ValueError("there are no stored totals to refresh; build them first")
        run_number = self._book.orders.version()
        self._book.settle(run_number)
        new_changes, change_count = materialize_with_count(
            self._book.unseen(materialize(get_latest_changes(changes)))
        )
        if change_count:
            run_number += 1
            self._book.orders.upsert(new_changes, run_number)
            self._book.settle(run_number)
        self._rescore(run_number, as_of)

    def _rescore(self, run_number: int, as_of: date) -> None:
        """Rescore all customers. Scores are relative, so one customer's change can move any other to a new band."""
        version = run_number * _DAYS + as_of.toordinal()
        if self.scores.has(version):
            return
        metrics = materialize(
            metrics_from_totals(self.totals.read(run_number), as_of, TABLE_RULES)
        )
        previous_tiers = self.scores.read().select(
            "customer_id", col("rfm_tier").alias("previous_tier")
        )
        scores = join_null_safe(
            score_customers(metrics, TABLE_RULES),
            previous_tiers,
            ["customer_id"],
            "left",
        )
        self.scores.replace(scores, version)
