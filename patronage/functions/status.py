"""Predicates for validating order statuses and identifying sales."""

from pyspark.sql import Column
from pyspark.sql.functions import collate, lower

# Valid order statuses, and the subset excluded from sales.
ALLOWED_STATUSES = ("completed", "shipped", "processing", "cancelled", "returned")
EXCLUDED_STATUSES = ("cancelled", "returned")
SALE_STATUSES = tuple(
    status for status in ALLOWED_STATUSES if status not in EXCLUDED_STATUSES
)

# Latin letters and combining accents. The collation alone would also ignore invisible characters and character width.
_ACCENTED_LETTERS = r"\A[A-Za-z\u00C0-\u024F\u0300-\u034E\u1E00-\u1EFF]+\z"


def is_allowed_status(status: Column) -> Column:
    """Return true for an allowed status, ignoring case but not whitespace or accents. Null is not allowed."""
    return status.isNotNull() & lower(status).isin(*ALLOWED_STATUSES)


def kept_by_table_rule(status: Column) -> Column:
    """Return true for a non-null status that is neither cancelled nor returned, ignoring case and accents."""
    # Collation-aware comparison is slow, so short-circuit on exact matches for the common values.
    is_excluded = status.rlike(_ACCENTED_LETTERS) & collate(
        status, "UNICODE_CI_AI"
    ).isin(*EXCLUDED_STATUSES)
    return status.isNotNull() & (
        status.isin(*SALE_STATUSES) | (~status.isin(*EXCLUDED_STATUSES) & ~is_excluded)
    )


def kept_by_file_rule(status: Column) -> Column:
    """Return true unless the status is exactly ``cancelled`` or ``returned``. Null is kept."""
    return status.isNull() | ~status.isin(*EXCLUDED_STATUSES)
