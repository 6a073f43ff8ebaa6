"""Subqueries shared by the ``*_SQL`` statements. Each is parenthesized for use in a ``FROM`` clause."""

from collections.abc import Iterable

from patronage.queries.inputs import SNAPSHOT_DAY
from patronage.sources.schemas import REQUIRED_COLUMNS

SNAPSHOT = f"DATE '{SNAPSHOT_DAY}'"

TABLE_RULE = "lower(strip_accents(order_status)) NOT IN ('cancelled', 'returned')"
FILE_RULE = "coalesce(order_status, '') NOT IN ('cancelled', 'returned')"
ALLOWED_STATUS = "lower(coalesce(order_status, '')) IN ('completed', 'shipped', 'processing', 'cancelled', 'returned')"

SALES = f"(FROM shop_orders WHERE {TABLE_RULE})"
ATTRIBUTED_SALES = f"(SELECT *, order_date::DATE AS day FROM {SALES} WHERE customer_id NOTNULL AND order_date NOTNULL)"

WHOLESALE_ORDERS = """(
    SELECT o_custkey AS customer_id, o_orderkey AS order_id, o_orderdate AS order_date,
        try_cast(o_totalprice AS DECIMAL(18, 2)) AS order_value, o_orderstatus AS order_status
    FROM orders)"""

RFM_CELL = "(100 * r_score + 10 * f_score + m_score)::VARCHAR"

# Tier rules and null tokens are deliberately duplicated here so that tests catch errors in the library's definitions.
RFM_TIER = """CASE
    WHEN r_score >= 4 AND f_score >= 4 AND m_score >= 4 THEN 'Champions'
    WHEN f_score >= 4 AND m_score >= 4 THEN 'Loyal Customers'
    WHEN r_score >= 3 AND f_score <= 2 THEN 'Potential Loyalists'
    WHEN r_score <= 2 AND f_score >= 3 AND m_score >= 3 THEN 'At-Risk'
    ELSE 'Lost' END"""
_NULL_TOKENS = """(
    '', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>',
    '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN')"""


def null_if_missing(column: str) -> str:
    """Return a SQL expression that replaces null tokens in ``column`` with NULL."""
    return f"(CASE WHEN {column} NOT IN {_NULL_TOKENS} THEN {column} END)"


def _cast_if_matches(column: str, pattern: str, data_type: str) -> str:
    return f"CASE WHEN trim({column}, ' ') SIMILAR TO '{pattern}' THEN try_cast(trim({column}, ' ') AS {data_type}) END"


def cast_and_validate(raw_orders: str) -> str:
    """Return SQL that casts the required columns, keeps the raw row as ``text`` and adds a failure flag per check."""
    timestamp_pattern = r"\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?"
    id_pattern = r"\d{1,18}"
    amount_pattern = r"[-+]?\d{1,16}(\.\d\d?)?"
    return f"""(
        SELECT *,
            {" OR ".join(null_if_missing(f"text.{name}") + " IS NULL" for name in REQUIRED_COLUMNS)} AS incomplete,
            order_date IS NULL AND {null_if_missing("text.order_date")} NOTNULL AS bad_date,
            order_value IS NULL AND {null_if_missing("text.order_value")} NOTNULL AS non_numeric_value,
            coalesce(order_value < 0, false) AS negative_value,
            NOT {ALLOWED_STATUS} AS invalid_status
        FROM (
            SELECT original AS text, * REPLACE (
                {_cast_if_matches("customer_id", id_pattern, "BIGINT")} AS customer_id,
                {_cast_if_matches("order_id", id_pattern, "BIGINT")} AS order_id,
                {_cast_if_matches("order_date", timestamp_pattern, "TIMESTAMP")} AS order_date,
                {_cast_if_matches("order_value", amount_pattern, "DECIMAL(18, 2)")} AS order_value,
                {null_if_missing("order_status")} AS order_status)
            FROM {raw_orders} original))"""


EXPORT = cast_and_validate("raw_orders")


def fences(
    source: str, value_col: str = "order_value", by: str = "true AS everything"
) -> str:
    """Return SQL that computes exact quartiles and IQR fences per group."""
    return f"""(
        SELECT *, q1 - 3 * (q3 - q1) AS lower_fence, q3 + 3 * (q3 - q1) AS upper_fence
        FROM (
            SELECT {by},
                quantile_cont({value_col}::DECIMAL(30, 4), 0.25) AS q1,
                quantile_cont({value_col}::DECIMAL(30, 4), 0.5) AS median,
                quantile_cont({value_col}::DECIMAL(30, 4), 0.75) AS q3
            FROM {source} GROUP BY ALL))"""


def with_outlier_flag(source: str, by: str | None = None) -> str:
    """Return SQL that adds the IQR fences and an ``is_outlier`` flag to each row."""
    join_clause = (
        f"JOIN {fences(source, by=by)} USING ({by})"
        if by
        else f"LEFT JOIN {fences(source)} ON true"
    )
    is_outlier = "coalesce(order_value NOT BETWEEN lower_fence AND upper_fence, false)"
    return f"(SELECT *, {is_outlier} AS is_outlier FROM {source} {join_clause})"


CLEAN_EXPORT = f"(FROM {with_outlier_flag(EXPORT)} WHERE NOT is_outlier)"


def round_quotient(
    numerator: str, denominator: str, digits: int, rounding_mode: str
) -> str:
    """Return a SQL expression that divides two amounts in integer arithmetic, rounding half ``up`` or half ``even``."""
    dividend = f"abs((({numerator}) * 100)::HUGEINT * {10**digits})"
    divisor = f"nullif(abs((({denominator}) * 100)::HUGEINT), 0)"
    tie_breaker = "1" if rounding_mode == "up" else f"({dividend} // {divisor}) % 2"
    unscaled = f"({dividend} // {divisor} + (2 * ({dividend} % {divisor}) + {tie_breaker} > {divisor})::INT)"
    return f"((sign({numerator}) * sign({denominator}) * {unscaled})::DECIMAL(28, 0) * {10**-digits:.{digits}f})"


def expand_by_snapshot(orders: str, snapshot_dates: Iterable[object]) -> str:
    """Return SQL that repeats each order for every ``snapshot_date`` after its order date."""
    date_literals = ", ".join(f"DATE '{day}'" for day in snapshot_dates)
    return f"(FROM {orders} JOIN (SELECT unnest([{date_literals}]) AS snapshot_date) ON order_date < snapshot_date)"


def table_metrics(
    orders: str = "shop_orders", as_of: str = SNAPSHOT, by: str = ""
) -> str:
    """Return SQL that computes customer RFM metrics using the table rules."""
    keys = f"{by}, customer_id" if by else "customer_id"
    return f"""(
        SELECT {keys}, ({as_of} - max(order_date)::DATE)::INT AS recency_days, count(order_id) AS frequency,
            sum(order_value)::DECIMAL(28, 2) AS monetary
        FROM {orders} WHERE {TABLE_RULE} GROUP BY {keys})"""


def file_metrics(orders: str, as_of: str = SNAPSHOT, by: str = "") -> str:
    """Return SQL that computes customer RFM metrics using the file rules."""
    keys = f"{by}, customer_id" if by else "customer_id"
    return f"""(
        SELECT {keys}, max(order_date) AS last_order_date, count(order_id) AS frequency,
            coalesce(sum(order_value), 0)::DECIMAL(28, 2) AS monetary,
            floor((epoch({as_of}) - epoch(max(order_date))) / 86400)::INT AS recency_days
        FROM {orders} WHERE {FILE_RULE} AND customer_id NOTNULL GROUP BY {keys} HAVING count(order_date) > 0)"""


def with_labels(scored: str) -> str:
    """Return SQL that adds the mean score, RFM cell and tier to scored rows."""
    avg_score = "((r_score + f_score + m_score) / 3)::DECIMAL(3, 2)"
    return f"(SELECT *, {avg_score} AS rfm_avg_score, {RFM_CELL} AS rfm_cell, {RFM_TIER} AS rfm_tier FROM {scored})"


def table_scores(
    orders: str = "shop_orders", as_of: str = SNAPSHOT, by: str = ""
) -> str:
    """Return SQL that scores customers using the table rules."""
    partition_clause = f"PARTITION BY {by}" if by else ""
    r, f, m = (
        f"ntile(5) OVER ({partition_clause} ORDER BY {metric} NULLS FIRST, customer_id NULLS FIRST)::INT"
        for metric in ("recency_days", "frequency", "monetary")
    )
    scores = f"6 - {r} AS r_score, {f} AS f_score, {m} AS m_score"
    return with_labels(f"(SELECT *, {scores} FROM {table_metrics(orders, as_of, by)})")


def ranked_scores(orders: str, levels: int) -> str:
    """Return SQL that computes each customer's rank and quantile score per RFM metric using the file rules."""
    orderings = {"r": "recency_days DESC", "f": "frequency", "m": "monetary"}
    ranks = ", ".join(
        f"row_number() OVER (ORDER BY {by}, customer_id) AS {prefix}_rank"
        for prefix, by in orderings.items()
    )
    scores = ", ".join(
        f"greatest(1, ceil({levels} * ({prefix}_rank - 1) / greatest(count(*) OVER () - 1, 1)))::INT AS {prefix}_score"
        for prefix in orderings
    )
    return f"(SELECT *, {scores} FROM (SELECT *, {ranks} FROM {file_metrics(orders)}))"


def file_scores(orders: str) -> str:
    """Return SQL that scores customers using the file rules."""
    return with_labels(ranked_scores(orders, 5))


SHOP_SCORES = table_scores()

GAPS = f"""(
    SELECT *, (day - lag(day) OVER (PARTITION BY customer_id ORDER BY day))::INT AS gap FROM {ATTRIBUTED_SALES})"""

MEAN_GAPS = f"""(
    SELECT customer_id, {round_quotient("sum(gap)", "count(gap)", 1, "up")}::DECIMAL(10, 1) AS avg_order_gap_days
    FROM {GAPS} GROUP BY customer_id)"""


def profile(customers: str, group_col: str) -> str:
    """Return SQL for each group's size, mean recency and spend, and revenue total, share and rank, rounded half-even."""
    return f"""(
        SELECT {group_col}, customers, avg_recency, avg_monetary, revenue::DOUBLE AS total_revenue,
            {round_quotient("100 * revenue", "sum(revenue) OVER ()", 1, "even")}::DOUBLE AS revenue_pct,
            row_number() OVER (ORDER BY revenue DESC, {group_col})::INT AS position
        FROM (
            SELECT {group_col}, count(*) AS customers,
                {round_quotient("sum(recency_days)", "count(*)", 1, "even")}::DOUBLE AS avg_recency,
                {round_quotient("sum(monetary)", "count(*)", 1, "even")}::DOUBLE AS avg_monetary,
                {round_quotient("sum(monetary)", "1", 1, "even")} AS revenue
            FROM {customers} GROUP BY {group_col}))"""


def with_z_scores(
    customers: str, yardstick: str | None = None, by: str | None = None
) -> str:
    """Return SQL that adds z-scores relative to the reference population ``yardstick`` (default: ``customers``)."""
    metrics = {
        "recency": "recency_days",
        "frequency": "frequency",
        "monetary": "monetary::DOUBLE",
    }
    stats = ", ".join(
        f"avg({expr}) AS {name}_mean, stddev_pop({expr}) AS {name}_sd"
        for name, expr in metrics.items()
    )
    z_scores = ", ".join(
        f"({expr} - {name}_mean) / coalesce(nullif({name}_sd, 0), 1) AS {name}_z"
        for name, expr in metrics.items()
    )
    scaler = (
        f"(SELECT {by or 'true'}, {stats} FROM {yardstick or customers} GROUP BY ALL)"
    )
    return f"(SELECT own.*, {z_scores} FROM {customers} own LEFT JOIN {scaler} {f'USING ({by})' if by else 'ON true'})"


MEMBER_FEATURES = with_z_scores(file_metrics("member_orders"))

SQUARED_DISTANCE = """
    (recency_z - recency_coord) ^ 2 + (frequency_z - frequency_coord) ^ 2 + (monetary_z - monetary_coord) ^ 2"""

NAMED_CENTRES = """(
    SELECT centre_id AS cluster,
        ['Champions', 'Loyal Customers', 'Potential Loyalists', 'At-Risk', 'Lost'][
            least(row_number() OVER (ORDER BY monetary_coord DESC, centre_id), 5)] AS segment,
        recency_coord::DOUBLE AS recency_coord, frequency_coord::DOUBLE AS frequency_coord,
        monetary_coord::DOUBLE AS monetary_coord
    FROM centre_sets WHERE set_name = 'current')"""


def assign_nearest_centre(features: str, key: str = "customer_id") -> str:
    """Return SQL that assigns each customer to the nearest active centre."""
    return f"""(
        SELECT *, sqrt({SQUARED_DISTANCE}) AS distance FROM {features} LEFT JOIN {NAMED_CENTRES} ON recency_z NOTNULL
        QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY {SQUARED_DISTANCE}, cluster) = 1)"""


MEMBER_SEGMENTS = assign_nearest_centre(MEMBER_FEATURES)

LATEST_CHANGES = """(
    FROM order_changes WHERE order_id NOTNULL
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY change_id DESC) = 1)"""

MERGED_ORDERS = f"""(
    FROM shop_orders ANTI JOIN order_changes USING (order_id)
    UNION ALL
    SELECT customer_id, order_id, order_date, order_value, order_status, channel, arrived_at
    FROM {LATEST_CHANGES} WHERE NOT is_deleted)"""
