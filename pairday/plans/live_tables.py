"""Run streaming jobs over a stored topic and return the resulting tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_size, col, zeroifnull

from pairday.plans.trial import Trial
from pairday.sinks.tables import read_parquet
from pairday.sources.tables import table_path
from pairday.streaming.first_of_day import MESSAGE_SCHEMA, MailingJob, ResendDedupJob
from pairday.streaming.ingest import TYPED_ORDER_SCHEMA, IngestJob
from pairday.streaming.live_totals import FeedHealthJob, QualifiedDaysJob
from pairday.streaming.reminders import REMINDER_SCHEMA, ReminderJob
from pairday.streaming.upserts import ContactsJob, CurrentOrdersJob


def order_ingest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the ingest job and return the main columns of the typed order table."""
    trial = Trial.of(spark, data_dir, "order_topic")
    job = IngestJob(
        trial.sources[0], trial.folder("orders"), trial.folder("quarantine")
    )
    trial.run(job)
    return read_parquet(spark, [job.table], TYPED_ORDER_SCHEMA).select(
        "partition_id",
        "log_offset",
        "arrived_at",
        "customer_number",
        "order_number",
        "status",
        "customer.email",
        "shipping.address.country_code",
        col("payment_details.status").alias("payment_status"),
        "created_time",
        zeroifnull(array_size("products")).alias("line_count"),
        "totals.additional_shipping",
        "totals.grand",
    )


def qualified_customer_days_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customers who qualified on each day, including the final partial day."""
    trial = Trial.of(spark, data_dir, "order_topic")
    job = QualifiedDaysJob(trial.sources[0], trial.folder("qualified_days"))
    trial.run(job)
    return job.read(spark)


def feed_health_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly counts of undecodable, invalid, delayed and undated records."""
    trial = Trial.of(spark, data_dir, "order_topic")
    job = FeedHealthJob(trial.sources[0], trial.folder("feed_health"))
    trial.run(job)
    return job.read(spark)


def promo_half_pair_reminders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return reminders for each closed day. A day closes when the next day's first record arrives."""
    trial = Trial.of(spark, data_dir, "order_topic", lateness="0 seconds")
    job = ReminderJob(trial.sources[0], trial.folder("reminders"), trial.folder("late"))
    trial.run(job)
    return read_parquet(spark, [job.table], REMINDER_SCHEMA)


def order_current_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest version of each purchase across the archive and the stream."""
    trial = Trial.of(spark, data_dir, "order_topic")
    archive_path = table_path(data_dir, "order_history")
    job = CurrentOrdersJob(
        trial.sources[0],
        archive_path,
        trial.folder("purchases"),
        trial.folder("set_aside"),
    )
    trial.run(job)
    return job.read(spark)


def customer_contact_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's latest email address across the archive and the stream."""
    trial = Trial.of(spark, data_dir, "order_topic")
    archive_path = table_path(data_dir, "order_history")
    job = ContactsJob(trial.sources[0], archive_path, trial.folder("contacts"))
    trial.run(job)
    return job.read(spark)


def order_resend_dedup_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the orders after deduplicating same-day resends."""
    trial = Trial.of(spark, data_dir, "order_topic")
    job = ResendDedupJob(
        trial.sources[0], trial.folder("orders"), trial.folder("quarantine")
    )
    trial.run(job)
    schema = (
        "partition_id long, log_offset long, customer_number string, order_day date"
    )
    return read_parquet(spark, [job.table], schema)


def promo_mailing_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one message per customer-day, built from the sink topic's records."""
    trial = Trial.of(spark, data_dir, "promo_topic")
    job = MailingJob(
        trial.sources[0], trial.folder("outbox"), trial.folder("set_aside")
    )
    trial.run(job)
    return read_parquet(spark, [job.outbox], MESSAGE_SCHEMA)
