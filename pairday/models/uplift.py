"""Estimate the uplift in customer spend caused by a promotional email.

Customers are stratified by covariates observed before the first email, and mean spend is compared
between the treatment (mailed) and control (unmailed) groups within each stratum. Customers who
never order again are included with a spend of 0, since reactivation is an email's main effect.

Emails go to customers who bought the pair, not to a random sample, so the estimate is causal only
to the extent that the strata explain treatment assignment. If the archive starts after the emails,
control customers are observed only if they ordered later, which biases the estimate downward. Use
a randomized holdout before relying on the effect size.
"""

from statistics import NormalDist

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    isnull,
    least,
    lit,
    max_by,
    sqrt,
    struct,
    try_divide,
    unix_micros,
    var_samp,
    when,
    zeroifnull,
)

from pairday.operators.skew import with_group_aggregates
from pairday.schemas import ARCHIVE_ORDER
from pairday.storage import materialize

_COVARIATES = (
    "shipping.address.country_code",
    "shipping.method.description",
    "payment_details.brand",
)


def compute_post_mail_spend(orders: DataFrame, mails: DataFrame) -> DataFrame:
    """Return ``traits``, ``mailed`` and ``spend`` for every customer in ``orders`` or ``mails``.

    ``traits`` holds the covariates from the last order before the first email, and ``spend`` sums
    the orders after the last email. Each order is counted once, using its latest version.
    """
    start, end = mails.agg(
        *(unix_micros(agg_fn("published_at")) for agg_fn in (F.min, F.max))
    ).first()
    arrived_at = unix_micros("arrived_at")
    position = struct(*ARCHIVE_ORDER)
    pre_mail_traits = when(
        arrived_at < start, struct(position, struct(*_COVARIATES).alias("traits"))
    )
    is_eligible = ~(arrived_at <= end).eqNullSafe(True) & ~col("status").eqNullSafe(
        "cancelled"
    )
    purchases = orders.groupBy(
        "customer_number", "order_number", when(isnull("order_number"), position)
    ).agg(
        F.max(pre_mail_traits).alias("earlier"),
        max_by(when(is_eligible, col("totals.grand")), position).alias("paid"),
    )
    recipients = mails.select("customer_number", lit(True).alias("mailed"))
    return (
        purchases.unionByName(recipients, allowMissingColumns=True)
        .groupBy("customer_number")
        .agg(
            struct(F.max("earlier")["traits"].alias("known")).alias("traits"),
            (count("mailed") > 0).alias("mailed"),
            zeroifnull(F.sum("paid")).alias("spend"),
        )
    )


def estimate_uplift(
    orders: DataFrame,
    mails: DataFrame,
    mail_cost: float = 0.0,
    confidence: float = 0.95,
    min_group_size: int = 30,
) -> DataFrame:
    """Estimate each customer's spend with and without an email, and compare the uplift to its cost.

    ``mails`` must have ``customer_number`` and ``published_at``. ``margin`` is the margin of error
    at the given ``confidence`` level, and a customer is ``worth_mailing`` only if the lower
    confidence bound exceeds ``mail_cost``. Strata with fewer than ``min_group_size`` treatment or
    control customers fall back to the overall estimate. The uplift is null if there are no
    treatment or no control customers at all.
    """

    def build_uplift_stats() -> Column:
        spend = col("spend").cast("double")
        treatment = when(col("mailed"), spend)
        control = when(~col("mailed"), spend)
        variance = sum(
            try_divide(var_samp(arm), count(arm)) for arm in (treatment, control)
        )
        return struct(
            avg(treatment).alias("spend_if_mailed"),
            avg(control).alias("spend_if_not_mailed"),
            (sqrt(variance) * NormalDist().inv_cdf((1 + confidence) / 2)).alias(
                "margin"
            ),
            (avg(treatment) - avg(control)).alias("uplift"),
        )

    customers = materialize(compute_post_mail_spend(orders, mails))
    has_enough_samples = (
        least(count_if("mailed"), count_if(~col("mailed"))) >= min_group_size
    )
    stratum_aggs = {"in_group": when(has_enough_samples, build_uplift_stats())}
    lower_bound_exceeds_cost = (col("uplift") - col("margin") > mail_cost).eqNullSafe(
        True
    )
    return (
        with_group_aggregates(customers, ["traits"], stratum_aggs, ["customer_number"])
        .withColumn(
            "figures",
            coalesce("in_group", customers.agg(build_uplift_stats()).scalar()),
        )
        .select("customer_number", "mailed", "spend", "figures.*")
        .withColumn("worth_mailing", lower_bound_exceeds_cost)
    )
