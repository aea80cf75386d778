"""Market basket analysis. A basket is the set of SKUs that one customer bought on one day.

Basket size is bounded only by the catalogue, which can be large. Each sorted basket is split into
*stripes*: one SKU together with the SKUs that follow it. Large baskets are first replicated across
partitions, each of which generates and counts a subset of the stripes, so no single task builds
all of a basket's combinations.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    count_if,
    explode,
    least,
    lit,
    pmod,
    sequence,
    sort_array,
    try_divide,
)

from pairday.functions.days import local_day
from pairday.operators.pairs import CUSTOMER_DAY
from pairday.operators.skew import lookup_join
from pairday.session import get_shuffle_partitions
from pairday.storage import materialize

SKU_PAIR_KEYS = ("sku_a", "sku_b")
_STRIPES_PER_CHUNK = 64


def _select_order_skus(orders: DataFrame) -> DataFrame:
    return orders.select(
        "customer_number",
        local_day("arrived_at").alias("order_day"),
        sort_array("skus").alias("skus"),
    )


def _build_baskets(orders: DataFrame) -> DataFrame:
    """Materialize the non-empty baskets, flagging those fully contained in a single order."""
    lines = _select_order_skus(orders).select(
        *CUSTOMER_DAY, F.size("skus").alias("held"), explode("skus").alias("sku")
    )
    skus = collect_set("sku")
    return materialize(
        lines.groupBy(*CUSTOMER_DAY).agg(
            sort_array(skus).alias("skus"),
            (F.max("held") == F.size(skus)).alias("one_order"),
        )
    )


def _explode_stripes(
    df: DataFrame, start: Column | int = 0, step: Column | int = 1
) -> DataFrame:
    """Emit a row for every ``step``-th ``sku``, replacing ``skus`` with the SKUs that follow it."""
    index, size = col("_index"), F.size("skus")
    return (
        df.filter(size > start + 1)
        .withColumn("_index", explode(sequence(lit(start), size - 2, lit(step))))
        .withColumns(
            {"sku": col("skus")[index], "skus": F.slice("skus", index + 2, size)}
        )
        .drop("_index")
    )


def distribute_stripes(df: DataFrame, *keys: str) -> DataFrame:
    """Replicate large rows across partitions, then explode one chunk of stripes per replica."""
    num_partitions = get_shuffle_partitions(df.sparkSession)
    num_chunks = least(
        F.size("skus") / _STRIPES_PER_CHUNK + 1, lit(num_partitions)
    ).cast("int")
    partition_id = pmod(
        pmod(F.hash(*keys), lit(num_partitions)) + col("_share"), lit(num_partitions)
    )
    replicated = df.withColumn("_share", explode(sequence(lit(0), num_chunks - 1)))
    repartitioned = replicated.repartitionById(num_partitions, partition_id)
    return _explode_stripes(repartitioned, col("_share"), num_chunks).drop("_share")


def _count_frequent_skus(baskets: DataFrame, min_baskets: int) -> DataFrame:
    sku_counts = baskets.select(explode("skus").alias("sku")).groupBy("sku").count()
    return materialize(sku_counts.filter(col("count") >= min_baskets))


def _drop_infrequent_skus(df: DataFrame, sku_counts: DataFrame) -> DataFrame:
    """Remove SKUs missing from ``sku_counts`` from the sorted ``skus``. Rows must be distinct."""
    group_cols = df.drop("skus").columns
    lines = df.filter(F.size("skus") > 1).select(
        *group_cols, explode("skus").alias("sku")
    )
    frequent_lines = lookup_join(
        lines, sku_counts.select("sku"), ["sku"], CUSTOMER_DAY, "left_semi"
    )
    return frequent_lines.groupBy(*group_cols).agg(
        sort_array(collect_list("sku")).alias("skus")
    )


def find_sku_pairs(orders: DataFrame, min_baskets: int = 3) -> DataFrame:
    """Find SKU pairs that co-occur in at least ``min_baskets`` baskets.

    ``split_baskets`` counts the baskets in which no single order contains both SKUs. ``lift`` is
    the ratio of the observed count to the count expected if purchases were independent.
    """
    baskets = _build_baskets(orders)
    sku_counts = _count_frequent_skus(baskets, min_baskets)
    pair_cols = (col("sku").alias("sku_a"), explode("skus").alias("sku_b"))

    basket_pairs = (
        distribute_stripes(_drop_infrequent_skus(baskets, sku_counts), *CUSTOMER_DAY)
        .select("customer_number", "one_order", *pair_cols)
        .groupBy("customer_number", *SKU_PAIR_KEYS)
        .agg(count("*").alias("baskets"), count_if("one_order").alias("joint"))
        .withColumn("customers", lit(1))
    )
    multi_order_days = baskets.filter(~col("one_order")).select(*CUSTOMER_DAY)
    order_skus = _select_order_skus(orders).filter(F.size("skus") > 1).distinct()
    order_pairs = (
        distribute_stripes(
            lookup_join(
                order_skus, multi_order_days, CUSTOMER_DAY, ["skus"], "left_semi"
            ),
            "skus",
        )
        .select(*CUSTOMER_DAY, *pair_cols)
        .distinct()
        .withColumn("joint", lit(1))
    )
    pairs = materialize(
        basket_pairs.unionByName(order_pairs, allowMissingColumns=True)
        .groupBy(*SKU_PAIR_KEYS)
        .agg(*(F.sum(name).alias(name) for name in ("baskets", "joint", "customers")))
        .filter(col("baskets") >= min_baskets)
    )
    for sku_col in SKU_PAIR_KEYS:
        pairs = lookup_join(
            pairs,
            sku_counts.toDF(sku_col, f"{sku_col}_baskets"),
            [sku_col],
            SKU_PAIR_KEYS,
        )
    count_product = col("sku_a_baskets").cast("double") * col("sku_b_baskets")
    return pairs.select(
        *SKU_PAIR_KEYS,
        "baskets",
        (col("baskets") - col("joint")).alias("split_baskets"),
        "customers",
        (col("baskets") * float(baskets.count()) / count_product).alias("lift"),
    )


def find_frequent_bundles(
    orders: DataFrame,
    max_size: int = 4,
    min_baskets: int = 3,
    support_denominator: int = 500,
) -> DataFrame:
    """Find frequent itemsets of 2 to ``max_size`` SKUs.

    An itemset must occur in at least ``min_baskets`` baskets and have a support of at least
    ``1 / support_denominator``.

    Itemsets are extended one SKU at a time, and each stripe is pruned to the SKUs that were
    frequent together with its itemset. Unlike FP-growth, this can stop at ``max_size``, which
    matters because a few huge baskets cause a combinatorial explosion of larger frequent itemsets.
    """
    baskets = _build_baskets(orders)
    total_baskets = baskets.count()
    min_count = max(min_baskets, -(-total_baskets // support_denominator))
    pruned_baskets = _drop_infrequent_skus(
        baskets, _count_frequent_skus(baskets, min_count)
    )
    empty_bundle = array().cast("array<string>").alias("bundle")
    initial_bundles = pruned_baskets.select(
        F.hash(*CUSTOMER_DAY).alias("basket"), empty_bundle, "skus"
    )

    stripes = _extend_bundles(distribute_stripes(initial_bundles, "basket"))
    levels = [_find_frequent_extensions(stripes, min_count)]
    for _ in range(2, max_size):
        stripes = _extend_bundles(_explode_stripes(_prune_stripes(stripes, levels[-1])))
        levels.append(_find_frequent_extensions(stripes, min_count))

    return reduce(DataFrame.union, levels).select(
        _extended_bundle_column().alias("skus"),
        F.size(_extended_bundle_column()).alias("size"),
        col("count").alias("baskets"),
        try_divide("count", lit(total_baskets)).alias("support"),
    )


def _extended_bundle_column() -> Column:
    return concat("bundle", array("sku"))


def _extend_bundles(stripes: DataFrame) -> DataFrame:
    """Append each stripe's leading SKU to its bundle."""
    return stripes.select("basket", _extended_bundle_column().alias("bundle"), "skus")


def _find_frequent_extensions(stripes: DataFrame, min_count: int) -> DataFrame:
    """Materialize the (``bundle``, ``sku``) pairs that occur in at least ``min_count`` baskets."""
    grouped = stripes.select("bundle", explode("skus").alias("sku")).groupBy(
        "bundle", "sku"
    )
    return materialize(grouped.count().filter(col("count") >= min_count))


def _prune_stripes(stripes: DataFrame, frequent_extensions: DataFrame) -> DataFrame:
    """Prune each stripe to the SKUs that form a frequent itemset with its bundle."""
    extensions = frequent_extensions.groupBy("bundle").agg(
        collect_list("sku").alias("extensions")
    )
    candidates = lookup_join(
        stripes.filter(F.size("skus") > 1),
        extensions.filter(F.size("extensions") > 1),
        ["bundle"],
        spread_by=["basket"],
    )
    return candidates.withColumn("skus", array_intersect("skus", "extensions")).drop(
        "extensions"
    )
