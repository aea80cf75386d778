"""Loader for the manually maintained promotion rules table."""

import logging

from pyspark.sql import DataFrame, SparkSession

from pairday.operators.orders import filter_rejected
from pairday.operators.rules import validate_rules, filter_valid_rules
from pairday.schemas import TABLE_SCHEMAS
from pairday.storage import materialize

log = logging.getLogger(__name__)


def load_rules(spark: SparkSession, path: str) -> DataFrame:
    """Load the valid rules from ``path`` and log each invalid rule with its rejection reason.

    The result is a materialized snapshot, so editing the table does not affect a running job.
    """
    validated_df = materialize(
        validate_rules(spark.read.schema(TABLE_SCHEMAS["promo_rules"]).parquet(path))
    )
    for rule in (
        filter_rejected(validated_df).select("rule_id", "reason").toLocalIterator()
    ):
        log.warning("rule %d is not used: %s", *rule)
    return filter_valid_rules(validated_df)
