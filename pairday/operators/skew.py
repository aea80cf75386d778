"""Joins and per-key aggregations that tolerate data skew.

A window or join on a key sends all of that key's rows to one task. These operators aggregate
first, which benefits from Spark's partial aggregation before the shuffle, to identify hot keys.
Only hot keys are salted; all other keys are joined as usual, without replication.
"""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    when,
    zeroifnull,
)

from pairday.session import get_shuffle_partitions
from pairday.storage import materialize

ROWS_PER_SALT_BUCKET = 250
MAX_SALT_BUCKETS = 65_536
BUSY_KEYS = 4096
BROADCAST_ROWS_CONF = "spark.pairday.broadcastRows"
_DEFAULT_BROADCAST_ROWS = 200_000


def _drop_null_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    return df.filter(reduce(and_, (col(key).isNotNull() for key in keys)))


def _find_hot_keys(key_counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the keys whose ``_rows`` count needs multiple salt buckets, capped for broadcast.

    A key excluded by the cap has at most ``1 / BUSY_KEYS`` of all rows, which one task can handle.
    """
    hot_keys = key_counts.filter(col("_rows") > ROWS_PER_SALT_BUCKET)
    return broadcast(hot_keys.orderBy(desc("_rows"), *keys).limit(BUSY_KEYS))


def is_broadcastable(df: DataFrame) -> bool:
    """Return whether ``df`` is small enough to broadcast. Runs a count, so materialize it first."""
    max_rows = df.sparkSession.conf.get(
        BROADCAST_ROWS_CONF, str(_DEFAULT_BROADCAST_ROWS)
    )
    return df.count() <= int(max_rows)


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to ``df`` if it passes ``is_broadcastable``."""
    return broadcast(df) if is_broadcastable(df) else df


def salt_join_inputs(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], spread_by: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Add the salt column ``_lane`` to ``df`` and replicate ``lookup`` rows once per salt bucket.

    A key gets one bucket per ``ROWS_PER_SALT_BUCKET`` rows, so most keys get just one.
    """
    hot_keys = _find_hot_keys(
        _drop_null_keys(df, keys).groupBy(*keys).agg(count("*").alias("_rows")), keys
    )
    required_buckets = ceil(coalesce("_rows", lit(1)) / ROWS_PER_SALT_BUCKET)
    num_buckets = least(required_buckets, lit(MAX_SALT_BUCKETS)).cast("int")
    # Use a hash rather than a random number so that the salt is deterministic across task retries.
    row_salt = pmod(F.hash(*spread_by), num_buckets)
    lookup_salt = explode(sequence(lit(0), num_buckets - 1))
    return (
        df.join(hot_keys, list(keys), "left").select(
            *df.columns, row_salt.alias("_lane")
        ),
        lookup.join(hot_keys, list(keys), "left").select(
            *lookup.columns, lookup_salt.alias("_lane")
        ),
    )


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    spread_by: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join ``df`` to a ``lookup`` of any size that has few rows per key.

    Hot keys are salted with a hash of the ``spread_by`` columns. ``df`` is read twice.
    """
    salted_df, replicated_lookup = salt_join_inputs(df, lookup, keys, spread_by)
    return salted_df.join(replicated_lookup, [*keys, "_lane"], how).drop("_lane")


def lookup_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    spread_by: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Use a broadcast join if ``lookup`` is small, otherwise fall back to ``salted_join``.

    ``lookup`` should be materialized or cached.
    """
    if is_broadcastable(lookup):
        return df.join(broadcast(lookup), list(keys), how)
    return salted_join(df, lookup, keys, spread_by, how)


def with_group_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    aggregates: Mapping[str, Column],
    spread_by: Sequence[str],
    having: Column | None = None,
) -> DataFrame:
    """Add group aggregates to each row, like an unordered window partitioned by ``keys``.

    Rows with a null key and groups whose ``aggregates`` fail ``having`` are dropped. Aggregates for
    hot keys are broadcast, and their rows are salted so that they do not skew the shuffle join.
    """
    df = _drop_null_keys(df, keys)
    groups = df.groupBy(*keys).agg(
        *(expr.alias(name) for name, expr in aggregates.items()),
        count("*").alias("_rows"),
    )
    if having is not None:
        groups = groups.filter(having)
    groups = groups.select(*keys, "_rows", struct(*aggregates).alias("_values"))
    hot_groups = _find_hot_keys(groups.withColumnRenamed("_values", "_busy"), keys)
    salt = when(col("_busy").isNull(), 0).otherwise(F.hash(*spread_by).bitwiseOR(1))
    # Derive salt 0 from the count. A literal would be constant-folded out of the join keys, and with
    # the count pruned from this side, the two sides could not reuse the aggregate's shuffle.
    zero_salt = least("_rows", lit(0)).cast("int")
    unsalted_groups = groups.select(*keys, "_values", zero_salt.alias("_lane"))
    group_values = coalesce("_busy", "_values")
    return (
        df.join(hot_groups, list(keys), "left")
        .withColumn("_lane", salt)
        .join(unsalted_groups, [*keys, "_lane"], "left")
        .filter(group_values.isNotNull())
        .select(*df.columns, *(group_values[name].alias(name) for name in aggregates))
    )


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[str],
    sums: Mapping[str, Column] | None = None,
    maxima: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add running sums and maxima per key, up to and including the current row.

    Rows are range-partitioned by ``keys`` and ``order_cols``, and sorted only within each key and
    partition. A key's aggregates from earlier partitions are joined in from a carry-over table.
    Only one key can span each boundary, so that table has fewer rows than there are partitions and
    is safe to broadcast. If ``keys`` is empty, the aggregates run over all rows.
    """
    measures = [
        (name, expr, F.sum, _null_safe_add) for name, expr in (sums or {}).items()
    ]
    measures += [(name, expr, F.max, greatest) for name, expr in (maxima or {}).items()]

    # Range boundaries are sampled, so materialize to give both consumers the same partitioning.
    num_partitions = get_shuffle_partitions(df.sparkSession)
    partitioned_df = materialize(
        df.repartitionByRange(num_partitions, *keys, *order_cols).withColumn(
            "_range", spark_partition_id()
        )
    )
    prior_ranges_window = (
        Window.partitionBy(*keys)
        .orderBy("_range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prior_aggs = [
        agg_fn(name).over(prior_ranges_window).alias(name)
        for name, _, agg_fn, _ in measures
    ]
    has_prior_range = count("*").over(prior_ranges_window) > 0
    carryover_df = (
        partitioned_df.groupBy(*keys, "_range")
        .agg(*(agg_fn(expr).alias(name) for name, expr, agg_fn, _ in measures))
        .select(
            *keys, "_range", when(has_prior_range, struct(*prior_aggs)).alias("_before")
        )
        .dropna(subset="_before")
    )
    current_range_window = (
        Window.partitionBy(*keys, "_range")
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    running_aggs = {
        name: merge_fn(col("_before")[name], agg_fn(expr).over(current_range_window))
        for name, expr, agg_fn, merge_fn in measures
    }
    repartitioned_df = partitioned_df.repartitionById(num_partitions, "_range")
    joined_df = repartitioned_df.join(
        broadcast(carryover_df), [*keys, "_range"], "left"
    )
    return joined_df.withColumns(running_aggs).select(*df.columns, *running_aggs)


def _null_safe_add(left: Column, right: Column) -> Column:
    return zeroifnull(left) + zeroifnull(right)
