"""Explicit schemas. Schema inference is never used, so a file's contents cannot change a column's type."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

# The columns that every order source must have.
REQUIRED_COLUMNS = (
    "customer_id",
    "order_id",
    "order_date",
    "order_value",
    "order_status",
)

ORDERS = "customer_id bigint, order_id bigint, order_date timestamp_ntz, order_value decimal(18,2), order_status string"
ORDERS_BY_DAY = "customer_id bigint, order_id bigint, order_date date, order_value decimal(18,2), order_status string"
LOADED_ORDERS = f"{ORDERS}, channel string, loaded_at timestamp_ntz"
EXPORTED_ORDERS = (
    "customer_id string, order_id string, order_date string, order_value string, order_status string, "
    "channel string, note string, batch_id bigint"
)
ORDER_CHANGES = (
    f"change_id bigint, {ORDERS}, channel string, is_deleted boolean, "
    "changed_at timestamp_ntz, arrived_at timestamp_ntz"
)

TIERED_METRICS = "customer_id bigint, recency_days int, frequency bigint, monetary decimal(28,2), rfm_cell string, rfm_tier string"
CUSTOMER_TOTALS = "customer_id bigint, frequency bigint, monetary decimal(28,2), last_order_date timestamp_ntz"


def score_file_schema(text_ids: bool = False) -> str:
    """Return the DDL schema of a score file."""
    return (
        f"customer_id {'string' if text_ids else 'bigint'}, last_order_date timestamp_ntz, frequency bigint, "
        "monetary double, recency_days int, r_score int, f_score int, m_score int, rfm_avg_score double, "
        "rfm_cell string, rfm_tier string"
    )


def segment_file_schema(text_ids: bool = False) -> str:
    """Return the DDL schema of a segment file."""
    return f"{score_file_schema(text_ids)}, cluster int, segment string"


class MissingColumnsError(ValueError):
    """Raised when a source is missing required columns."""


def require_columns(
    df: DataFrame, columns: Iterable[str] = REQUIRED_COLUMNS
) -> DataFrame:
    """Return ``df`` unchanged, or raise ``MissingColumnsError`` listing all missing columns."""
    missing_columns = [name for name in columns if name not in df.columns]
    if missing_columns:
        raise MissingColumnsError(
            f"required columns are absent: {', '.join(missing_columns)}"
        )
    return df


def conform_to_schema(df: DataFrame, schema: str) -> DataFrame:
    """Select the columns in ``schema``, in schema order, and cast them to the declared types."""
    return df.select(
        [col(field.name).cast(field.dataType) for field in StructType.fromDDL(schema)]
    )
