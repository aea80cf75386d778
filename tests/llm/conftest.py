import pytest

from pairday.operators.skew import BROADCAST_ROWS_CONF
from pairday.session import session_settings
from tests.llm.corpus import documents, make_edge_case_rows, with_conflicting_columns


@pytest.fixture(scope="session")
def odd_docs(spark):
    return with_conflicting_columns(documents(spark, make_edge_case_rows()))


@pytest.fixture(scope="session")
def no_docs(spark):
    return documents(spark, [])


@pytest.fixture
def as_if_large(spark):
    """Force the large-table code paths: no broadcast joins and many Arrow batches per task."""
    settings = {
        BROADCAST_ROWS_CONF: "0",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "5",
    }
    with session_settings(spark, settings):
        yield
