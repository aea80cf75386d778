"""Compare every exact plan with its row-by-row reference implementation."""

import pytest

from pairday.operators.skew import BROADCAST_ROWS_CONF
from pairday.plans import live_tables, promotions, records, reports
from pairday.session import session_settings
from pairday.sources.tables import table_path
from pairday.storage import Folder
from pairday.streaming.replay import BATCH_BYTES_CONF
from tests.brute_force import live_tables as slow_live_tables
from tests.brute_force import promotions as slow_promotions
from tests.brute_force import records as slow_records
from tests.brute_force import reports as slow_reports
from tests.compare import assert_rows_equal


def _pair_with_reference_plans(plan_module, reference_module):
    return [
        pytest.param(plan, getattr(reference_module, name), id=name)
        for name, plan in vars(plan_module).items()
        if getattr(plan, "__module__", None) == plan_module.__name__
        and hasattr(reference_module, name)
    ]


EXACT_PLANS = [
    *_pair_with_reference_plans(promotions, slow_promotions),
    *_pair_with_reference_plans(live_tables, slow_live_tables),
    *_pair_with_reference_plans(records, slow_records),
    *_pair_with_reference_plans(reports, slow_reports),
]


@pytest.mark.parametrize(("plan", "slow"), EXACT_PLANS)
def test_sample_tables(spark, sample_data, plan, slow):
    assert_rows_equal(plan(spark, sample_data), slow(sample_data))


@pytest.mark.parametrize(("plan", "slow"), EXACT_PLANS)
def test_edge_case_tables_with_large_scale_config(spark, odd_data, plan, slow):
    """Simulate large inputs by disabling broadcast joins and using more micro-batches."""
    topic_bytes = Folder(spark, table_path(odd_data, "order_topic")).size()
    large_scale_conf = {
        BROADCAST_ROWS_CONF: "0",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        BATCH_BYTES_CONF: str(topic_bytes // 3 + 1),
    }
    expected = list(slow(odd_data))
    assert expected
    with session_settings(spark, large_scale_conf):
        assert_rows_equal(plan(spark, odd_data), expected)


@pytest.mark.parametrize(("plan", "slow"), EXACT_PLANS)
def test_empty_tables(spark, empty_data, plan, slow):
    assert_rows_equal(plan(spark, empty_data), slow(empty_data))
