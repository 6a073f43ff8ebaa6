"""RFM scoring queries and their variants."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from patronage.operators import scoring, summaries
from patronage.operators.metrics import METRICS
from patronage.operators.outliers import drop_flagged, flag_outliers
from patronage.plans.scoring import KPIS_TABLE, publish_scores
from patronage.queries import inputs
from patronage.queries import shared_sql as sql
from patronage.rules import FILE_RULES
from patronage.sources.storage import new_run_folder
from patronage.sources.tables import read_table

# Scores published without tier KPIs use a separate table, so the dashboard's scores and KPIs always come from one run.
STANDALONE_SCORES_TABLE = "customer_scores"


def score_order_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score, tier and rank every customer in the order table, and publish the result as a catalog table."""
    orders = read_table(spark, data_dir, "shop_orders")
    run_dir = new_run_folder(spark, "scores")
    publish_scores(
        orders, inputs.SNAPSHOT_DAY, run_dir, STANDALONE_SCORES_TABLE, kpis_table=None
    )
    return spark.table(STANDALONE_SCORES_TABLE)


SCORE_TABLE_SQL = f"""
SELECT customer_id, recency_days, frequency, monetary, avg_order_gap_days, r_score, f_score, m_score, rfm_avg_score,
    rfm_cell, rfm_tier, rank() OVER (PARTITION BY rfm_tier ORDER BY monetary DESC NULLS LAST) AS rank_within_tier
FROM {sql.SHOP_SCORES} LEFT JOIN {sql.MEAN_GAPS} USING (customer_id)
"""


def publish_tier_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the scores together with the dashboard's tier KPIs, and return the KPIs."""
    publish_scores(
        read_table(spark, data_dir, "shop_orders"),
        inputs.SNAPSHOT_DAY,
        new_run_folder(spark, "tier-kpis"),
    )
    return spark.table(KPIS_TABLE)


TIER_KPIS_SQL = f"""
SELECT * EXCLUDE (revenue),
    {sql.round_quotient("100 * revenue", "sum(revenue) OVER ()", 1, "up")}::DECIMAL(12, 1) AS revenue_share_pct,
    row_number() OVER (ORDER BY total_revenue DESC NULLS LAST, rfm_tier)::INT AS position
FROM (
    SELECT rfm_tier, sum(monetary) AS revenue, count(*) AS customer_count,
        {sql.round_quotient("sum(recency_days)", "count(recency_days)", 1, "up")}::DECIMAL(12, 1) AS avg_recency_days,
        {sql.round_quotient("sum(frequency)", "count(*)", 1, "up")}::DECIMAL(20, 1) AS avg_frequency,
        {sql.round_quotient("sum(monetary)", "count(monetary)", 0, "up")}::DECIMAL(28, 0) AS avg_monetary,
        {sql.round_quotient("sum(monetary)", "1", 0, "up")}::DECIMAL(28, 0) AS total_revenue
    FROM {sql.SHOP_SCORES} GROUP BY rfm_tier)
"""


def score_clean_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the customers in the cleaned CSV export using the file rules, and write the score file."""
    return inputs.write_score_file(
        spark, data_dir, new_run_folder(spark, "score-export")
    )


SCORE_FILE_SQL = f"""
SELECT customer_id, last_order_date, frequency, monetary::DOUBLE AS monetary, recency_days, r_score, f_score, m_score,
    rfm_avg_score::DOUBLE AS rfm_avg_score, rfm_cell, rfm_tier
FROM {sql.file_scores(sql.CLEAN_EXPORT)}
"""


def export_tier_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customer count, mean spend, revenue and revenue share per tier for the cleaned export."""
    clean_orders = drop_flagged(flag_outliers(inputs.typed_export(spark, data_dir)))
    return summaries.tier_summary(
        scoring.score_orders(clean_orders, inputs.SNAPSHOT_DAY, FILE_RULES)
    )


EXPORT_TIER_SUMMARY_SQL = f"""
SELECT rfm_tier, customers, avg_monetary, total_revenue, revenue_pct AS pct, position
FROM {sql.profile(sql.file_scores(sql.CLEAN_EXPORT), "rfm_tier")}
"""


def scores_per_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score customers separately within each sales channel, using only that channel's orders."""
    scores = scoring.score_orders(
        inputs.shop_orders(spark, data_dir), inputs.SNAPSHOT_DAY, by=["channel"]
    )
    return scores.select("channel", "customer_id", *METRICS, "rfm_cell", "rfm_tier")


CHANNEL_SCORES_SQL = f"""
SELECT channel, customer_id, recency_days, frequency, monetary, rfm_cell, rfm_tier FROM {sql.table_scores(by="channel")}
"""


def decile_scores(spark: SparkSession, data_dir: str, levels: int = 10) -> DataFrame:
    """Assign each customer a unique rank and a quantile score from 1 to ``levels`` for each metric."""
    return scoring.ranked_scores(
        inputs.file_rule_metrics(inputs.shop_orders(spark, data_dir)), levels
    )


DECILE_SCORES_SQL = f"""
SELECT customer_id, recency_days, frequency, monetary, r_rank, f_rank, m_rank, r_score, f_score, m_score
FROM {sql.ranked_scores("shop_orders", 10)}
"""


def approx_rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score customers by approximate quintile boundaries, which avoids ranking and gives ties the same score."""
    scored = scoring.with_approximate_scores(
        inputs.file_rule_metrics(inputs.shop_orders(spark, data_dir))
    )
    return scoring.with_labels(scored).drop("rfm_avg_score", "rfm_cell")


def tier_mix_by_market(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize wholesale tiers by nation and market segment, keeping customers with no matching dimension row."""
    enriched_scores = (
        scoring.score_orders(
            inputs.wholesale_orders(spark, data_dir), inputs.WHOLESALE_SNAPSHOT_DAY
        )
        .join(
            read_table(spark, data_dir, "customer"),
            col("customer_id") == col("c_custkey"),
            "left",
        )
        .join(
            read_table(spark, data_dir, "nation"),
            col("c_nationkey") == col("n_nationkey"),
            "left",
        )
        .withColumnsRenamed({"n_name": "nation_name", "c_mktsegment": "market_segment"})
    )
    return summaries.summarize_customers_by(
        enriched_scores, ["nation_name", "market_segment", "rfm_tier"]
    )


MARKET_TIER_MIX_SQL = f"""
SELECT n_name AS nation_name, c_mktsegment AS market_segment, rfm_tier, count(*) AS customers,
    sum(monetary)::DECIMAL(28, 2) AS revenue
FROM {sql.table_scores(sql.WHOLESALE_ORDERS, f"DATE '{inputs.WHOLESALE_SNAPSHOT_DAY}'")}
LEFT JOIN customer ON customer_id = c_custkey LEFT JOIN nation ON c_nationkey = n_nationkey
GROUP BY ALL
"""
