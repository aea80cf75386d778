"""Compare reports over typed tables with their reference SQL queries run in DuckDB."""

import duckdb
import pytest

from pairday.plans import reports, reports_sql
from pairday.schemas import TABLE_SCHEMAS
from pairday.sources.tables import table_path
from tests.compare import assert_rows_equal

REFERENCE_SQL_BY_REPORT = {
    reports.qualified_customer_days: reports_sql.QUALIFIED_CUSTOMER_DAYS,
    reports.promo_revocations: reports_sql.REVOKED_PROMOTIONS,
    reports.promo_return_rate: reports_sql.RETURN_RATES,
    reports.promo_shopper_day: reports_sql.SHOPPER_DAY_ORDERS,
    reports.promo_rolling_24h: reports_sql.ROLLING_24H_ORDERS,
    reports.promo_clock_disagreements: reports_sql.CLOCK_DISAGREEMENTS,
    reports.promo_cooldown: reports_sql.COOLDOWN_DAYS,
    reports.promo_rules_backtest: reports_sql.RULES_BACKTEST,
    reports.same_day_event_pair: reports_sql.SAME_DAY_EVENTS,
    reports.same_day_sku_pairs: reports_sql.SKU_PAIRS,
    reports.same_day_frequent_bundles: reports_sql.FREQUENT_BUNDLES,
    reports.linked_customer_accounts: reports_sql.HOUSEHOLDS,
    reports.promo_linked_accounts: reports_sql.HOUSEHOLD_DAYS,
    reports.topic_offset_audit: reports_sql.OFFSET_AUDIT,
    reports.consumer_group_lag: reports_sql.CONSUMER_LAG,
}


@pytest.mark.parametrize("folder", ["large_sample_data", "odd_data"])
@pytest.mark.parametrize(
    "plan", REFERENCE_SQL_BY_REPORT, ids=lambda plan: plan.__name__
)
def test_report_matches_reference_sql(spark, request, plan, folder):
    data_dir = request.getfixturevalue(folder)
    with duckdb.connect() as conn:
        for table in (*TABLE_SCHEMAS, "events"):
            conn.read_parquet(table_path(data_dir, table)).create_view(table)
        result = conn.sql(REFERENCE_SQL_BY_REPORT[plan])
        expected_columns = result.columns
        expected_rows = result.fetchall()

    actual_df = plan(spark, data_dir)

    assert actual_df.columns == expected_columns
    assert_rows_equal(actual_df, expected_rows)
