"""Targeting models for promotion mails, trained on the order archive."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from pairday.models.completion import predict_completions
from pairday.models.recommendations import RECOMMENDATION_SCHEMA, recommend
from pairday.models.segments import segment_customers
from pairday.models.uplift import estimate_uplift
from pairday.operators.orders import filter_accepted, parse_orders
from pairday.operators.published import unquote_records
from pairday.sinks.tables import read_parquet
from pairday.sources.tables import read_archive, read_table
from pairday.storage import materialize, work_folder

# Orders from this date onward (the archive's last two weeks) are held out for model evaluation.
HOLDOUT_START = date(2024, 3, 4)


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's activity, spend and promotion interest, and one of five segments."""
    return segment_customers(
        read_archive(spark, data_dir), work_folder(spark, "segment-model")
    )


def pair_completion_model(
    spark: SparkSession, data_dir: str, holdout_start: date = HOLDOUT_START
) -> DataFrame:
    """Predict the probability of pair completion for holdout orders with one promoted product."""
    model_path = work_folder(spark, "completion-model")
    predictions, _ = predict_completions(
        read_archive(spark, data_dir), holdout_start, model_path
    )
    return predictions


def promo_mail_recommendations(
    spark: SparkSession, data_dir: str, holdout_start: date = HOLDOUT_START
) -> DataFrame:
    """Recommend five products per customer, training on the orders before the holdout."""
    output_path = work_folder(spark, "recommendations")
    recommend(read_archive(spark, data_dir), holdout_start, output_path)
    return read_parquet(spark, [output_path], RECOMMENDATION_SCHEMA)


def promo_mail_uplift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each customer's incremental spend from receiving a promotion mail."""
    published = filter_accepted(
        parse_orders(unquote_records(read_table(spark, data_dir, "promo_topic")))
    )
    mails = materialize(published.select("customer_number", "published_at"))
    return estimate_uplift(read_archive(spark, data_dir), mails)
