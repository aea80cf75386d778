"""Entity resolution: group customers that share an email address or phone number into households."""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    concat,
    count,
    explode,
    lit,
    regexp_replace,
    translate,
    trim,
    when,
)

from pairday.operators.components import connected_components
from pairday.operators.pairs import (
    CUSTOMER_DAY,
    SKU_FLAG_COLUMNS,
    has_both_skus,
    with_sku_flags,
)
from pairday.operators.skew import with_group_aggregates
from pairday.settings import STANDARD_PROMOTION, Promotion


def _contact_key(contact_type: str, value: Column) -> Column:
    return when(value != "", concat(lit(f"{contact_type}:"), value))


def _with_group_id(df: DataFrame, orders: DataFrame) -> DataFrame:
    """Add ``group_id``: the smallest customer number linked to the row's customer in ``orders``."""
    email = translate(
        trim("customer.email"), string.ascii_uppercase, string.ascii_lowercase
    )
    phone = regexp_replace("customer.phone", "[^0-9]+", "")
    contact_keys = array(_contact_key("email", email), _contact_key("phone", phone))
    customer_contacts = (
        orders.select(
            col("customer_number").alias("node"), explode(contact_keys).alias("contact")
        )
        .dropna(subset="contact")
        .distinct()
    )
    # Linking to a contact's smallest customer number needs one edge per customer, not one per pair.
    edges = with_group_aggregates(
        customer_contacts, ["contact"], {"parent": F.min("node")}, ["node"]
    )
    components = connected_components(
        edges.filter(col("node") != col("parent")).distinct()
    )
    return df.join(components, col("customer_number") == col("node"), "left").select(
        *df.columns, coalesce("parent", "customer_number").alias("group_id")
    )


def assign_households(orders: DataFrame) -> DataFrame:
    """Return each customer's household ID and size, following shared contacts transitively."""
    members = _with_group_id(orders.select("customer_number").distinct(), orders)
    members_with_size = with_group_aggregates(
        members, ["group_id"], {"group_size": count("*")}, ["customer_number"]
    )
    return members_with_size.select("customer_number", "group_id", "group_size")


def find_qualified_household_days(
    orders: DataFrame, promotion: Promotion = STANDARD_PROMOTION
) -> DataFrame:
    """Find days when a household bought both SKUs, flagged ``missed`` if no single account did."""
    customer_days = (
        with_sku_flags(orders, promotion)
        .filter(col("has_a") | col("has_b"))
        .groupBy(*CUSTOMER_DAY)
        .agg(*(bool_or(flag).alias(flag) for flag in SKU_FLAG_COLUMNS))
    )
    return (
        _with_group_id(customer_days, orders)
        .groupBy("group_id", "order_day")
        .agg(
            count("*").alias("accounts"),
            (~bool_or(col("has_a") & col("has_b"))).alias("missed"),
            has_both_skus().alias("qualified"),
        )
        .filter("qualified")
        .drop("qualified")
    )
