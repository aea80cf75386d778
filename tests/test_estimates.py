"""Non-exact plans, validated using error bounds, round trips and holdout accuracy."""

import gzip
import json
import math
import random
from collections import Counter
from decimal import Decimal

import numpy as np
import pytest
from pyspark.ml import PipelineModel

from pairday.models.completion import build_opening_order_features, predict_completions
from pairday.models.recommendations import recommend
from pairday.models.segments import assign_segments, segment_customers
from pairday.plans import records, reports, targeting
from pairday.plans.targeting import HOLDOUT_START
from pairday.sources.tables import read_archive
from tests.brute_force.reading import (
    PAIR,
    archive,
    customer_day,
    group_by,
    held,
    orders,
    plain_payload,
    table,
)
from tests.compare import assert_rows_equal, collect_rows
from tests.made_up import timestamp_at, make_order_json, write_tables


@pytest.fixture(params=["sample_data", "odd_data", "empty_data"])
def data(request):
    return request.getfixturevalue(request.param)


def test_compressed_payloads_round_trip(spark, data):
    actual = collect_rows(records.gzip_payload_encode(spark, data))
    decompressed = {
        key: (size, compressed and gzip.decompress(compressed))
        for key, size, compressed in actual
    }

    raw_payloads = {
        row["payload_id"]: row["payload"] for row in table(data, "order_payloads")
    }
    assert len(actual) == len(raw_payloads)
    for key, text in raw_payloads.items():
        assert decompressed[key] == (
            (None, None)
            if text is None
            else (len(text.encode()), text.encode() or None)
        )
    assert sum(len(row[2] or b"") for row in actual) <= sum(
        row[1] or 0 for row in actual
    )


def _to_payload_value(value):
    key_mapping = {
        "customer_number": "customerNumber",
        "additional_shipping": "additional shipping",
    }
    if isinstance(value, dict):
        return {
            key_mapping.get(k, k): _to_payload_value(v)
            for k, v in value.items()
            if v is not None
        }
    return (
        [_to_payload_value(item) for item in value]
        if isinstance(value, list)
        else value
    )


def test_republished_orders_decode_to_archived_fields(spark, data):
    actual = collect_rows(records.order_history_republish(spark, data))

    expected = {order.id[0]: order for order in archive(data)}
    assert sorted(row[0] for row in actual) == sorted(expected)
    for message_id, arrived_at, key, value in actual:
        decoded = json.loads(plain_payload(value.encode()), parse_float=Decimal)
        decoded |= {"message_id": message_id, "arrived_at": arrived_at}
        assert key == expected[message_id].customer
        assert decoded == _to_payload_value(expected[message_id].root)
        assert len(value) % 4 == 0


def _assert_reach_is_close(spark, data_dir):
    buyers = {}
    for order in archive(data_dir):
        week_start = order.day.fromordinal(order.day.toordinal() - order.day.weekday())
        for sku in order.skus:
            for period in (week_start.isoformat(), "all"):
                buyers.setdefault((sku, period), set()).add(order.customer)

    actual = collect_rows(reports.approx_sku_reach(spark, data_dir))

    assert sorted(row[:2] for row in actual) == sorted(buyers)
    for sku, period, estimate in actual:
        assert estimate == pytest.approx(len(buyers[sku, period]), rel=0.03)


def test_sku_reach_is_within_tolerance(spark, data):
    _assert_reach_is_close(spark, data)


def test_sku_reach_is_within_tolerance_at_high_cardinality(spark, large_sample_data):
    _assert_reach_is_close(spark, large_sample_data)


def test_delay_quantile_rank_error_is_within_half_a_percent(spark, data):
    orders_by_day = group_by(
        (order for order in orders(data) if order.created), lambda order: order.day
    )

    actual = collect_rows(reports.approx_arrival_delay(spark, data))

    assert sorted(row[:2] for row in actual) == sorted(
        (d, len(orders)) for d, orders in orders_by_day.items()
    )
    for day, count, *estimates in actual:
        delays = sorted(
            (order.arrived - order.created).total_seconds()
            for order in orders_by_day[day]
        )
        for quantile, estimate in zip((0.5, 0.95, 0.99), estimates):
            min_rank = max(1, math.floor((quantile - 0.005) * count))
            max_rank = min(count, math.ceil((quantile + 0.005) * count) + 1)
            assert delays[min_rank - 1] <= estimate <= delays[max_rank - 1]


def test_customer_profiles_are_exact(spark, data):
    expected = [
        (
            customer,
            len(orders),
            sum((order.root["totals"] or {}).get("grand") or 0 for order in orders),
            (archive(data)[-1].day - orders[-1].day).days,
            sum(bool(order.skus & PAIR) for order in orders) / len(orders),
        )
        for customer, orders in group_by(
            archive(data), lambda order: order.customer
        ).items()
    ]
    assert_rows_equal(
        targeting.customer_segments(spark, data).drop("segment"), expected
    )


@pytest.mark.parametrize("folder", ["sample_data", "large_sample_data"])
def test_segments_are_compact_and_reproducible_from_saved_model(
    spark, request, folder, tmp_path
):
    model_path = str(tmp_path / "model")
    segments_df = segment_customers(
        read_archive(spark, request.getfixturevalue(folder)), model_path
    )

    rows = collect_rows(segments_df)
    features = np.array(
        [[math.log1p(r[1]), math.log1p(max(r[2], 0)), r[3], r[4]] for r in rows]
    )
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    segments = np.array([row[5] for row in rows])
    assert set(segments) == set(range(5))
    centroids = np.array(
        [features[segments == segment].mean(axis=0) for segment in range(5)]
    )
    squared_distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert ((features - centroids[segments]) ** 2).sum() <= 0.4 * (features**2).sum()
    assert (squared_distances.argmin(axis=1) == segments).mean() >= 0.95
    assert_rows_equal(
        assign_segments(segments_df.drop("segment"), PipelineModel.load(model_path)),
        rows,
    )


def test_scores_every_holdout_opening_order(spark, data):
    expected = []
    for (customer, day), orders in group_by(archive(data), customer_day).items():
        opening_order = next((order for order in orders if order.skus & PAIR), None)
        if opening_order and not opening_order.skus >= PAIR and day >= HOLDOUT_START:
            expected.append((*opening_order.id, customer, held(orders) >= PAIR))

    predictions_df = targeting.pair_completion_model(spark, data)

    assert_rows_equal(predictions_df.drop("probability"), expected)
    assert all(0 <= row[3] <= 1 for row in collect_rows(predictions_df))


def test_completion_model_meets_holdout_auc_and_calibration_thresholds(
    spark, large_sample_data, tmp_path
):
    history_df = read_archive(spark, large_sample_data)
    predictions_df, report = predict_completions(
        history_df, HOLDOUT_START, str(tmp_path / "model")
    )

    rows = collect_rows(predictions_df)
    completed, probability = (
        np.array([row[column] for row in rows]) for column in (2, 3)
    )
    auc = (probability[completed][:, None] > probability[~completed]).mean()
    assert auc >= 0.62
    assert abs(probability.mean() - completed.mean()) <= 0.06
    assert report.area_under_roc == pytest.approx(auc, abs=0.005)


def test_completion_features_do_not_leak_future_data(spark, sample_data):
    history_df = read_archive(spark, sample_data)
    before_cutoff = "arrived_at < timestamp '2024-02-20 12:00:00Z'"

    full_history_features_df = (
        build_opening_order_features(history_df).filter(before_cutoff).drop("completed")
    )

    assert_rows_equal(
        build_opening_order_features(history_df.filter(before_cutoff)).drop(
            "completed"
        ),
        collect_rows(full_history_features_df),
    )


def _split_purchases_at_cutoff(data_dir, cutoff):
    """Map each customer with pre-cutoff purchases to (prior SKUs, new SKUs), excluding the pair."""
    purchases = {}
    for customer, orders in group_by(
        archive(data_dir), lambda order: order.customer
    ).items():
        if prior_skus := held(order for order in orders if order.day < cutoff) - PAIR:
            purchases[customer] = prior_skus, held(orders) - PAIR - prior_skus
    return purchases


def _validate_offers(rows, purchases):
    catalogue = set().union(*(prior_skus for prior_skus, _ in purchases.values()))
    rows_by_customer = group_by(sorted(rows), lambda row: row[0])
    assert set(rows_by_customer) <= set(purchases)
    offers = {}
    for customer, (prior_skus, _) in purchases.items():
        customer_rows = rows_by_customer.get(customer, [])
        offers[customer] = {row[2] for row in customer_rows}
        assert [row[1] for row in customer_rows] == list(
            range(1, len(offers[customer]) + 1)
        )
        assert offers[customer] <= catalogue - prior_skus
        assert len(customer_rows) == min(5, len(catalogue - prior_skus))
    return offers


def test_recommends_five_unpurchased_products_per_customer(spark, data):
    actual = collect_rows(targeting.promo_mail_recommendations(spark, data))
    _validate_offers(actual, _split_purchases_at_cutoff(data, HOLDOUT_START))


def test_recommendations_are_limited_by_catalogue_size(spark, odd_data, tmp_path):
    cutoff = timestamp_at(3).date()
    path = str(tmp_path / "offers")
    recommend(read_archive(spark, odd_data), cutoff, path)
    offers = _validate_offers(
        collect_rows(spark.read.parquet(path)),
        _split_purchases_at_cutoff(odd_data, cutoff),
    )
    assert offers["hot"] == set() and any(offers.values())


def test_models_handle_single_customer(spark, tmp_path):
    order = {
        "customer": {"customer_number": "c1"},
        "products": [{"sku": "x"}, {"sku": "542"}],
    }
    history = [
        order | {"message_id": n, "arrived_at": timestamp_at(day)}
        for n, day in enumerate((-60, 0))
    ]
    data_dir = write_tables(tmp_path, order_history=history)

    assert_rows_equal(targeting.promo_mail_recommendations(spark, data_dir), [])
    assert_rows_equal(
        targeting.customer_segments(spark, data_dir), [("c1", 2, 0, 0, 1.0, 0)]
    )
    assert_rows_equal(
        targeting.pair_completion_model(spark, data_dir), [(1, "c1", False, 0.0)]
    )
    assert_rows_equal(
        targeting.promo_mail_uplift(spark, data_dir).select("uplift"), [(None,)]
    )


def test_recommendations_outperform_popularity_baseline(
    spark, large_sample_data, tmp_path
):
    path = str(tmp_path / "offers")
    report = recommend(read_archive(spark, large_sample_data), HOLDOUT_START, path)

    purchases = _split_purchases_at_cutoff(large_sample_data, HOLDOUT_START)
    offers = _validate_offers(collect_rows(spark.read.parquet(path)), purchases)
    buyer_counts = Counter(
        sku for prior_skus, _ in purchases.values() for sku in prior_skus
    )
    best_sellers = sorted(buyer_counts, key=lambda sku: (-buyer_counts[sku], sku))
    hits = [
        (
            bool(new_skus & offers[customer]),
            bool(new_skus & set([s for s in best_sellers if s not in prior_skus][:5])),
        )
        for customer, (prior_skus, new_skus) in purchases.items()
        if new_skus
    ]
    model_hit_rate, baseline_hit_rate = np.mean(hits, axis=0)
    assert model_hit_rate >= 1.25 * baseline_hit_rate
    assert (report.customers, report.model, report.baseline) == pytest.approx(
        (len(hits), model_hit_rate, baseline_hit_rate)
    )


def test_uplift_covers_every_customer(spark, sample_data, empty_data):
    actual = collect_rows(targeting.promo_mail_uplift(spark, sample_data))

    mailed = {order.customer for order in orders(sample_data, "promo_topic")}
    customers = mailed | {order.customer for order in archive(sample_data)}
    assert sorted(row[:2] for row in actual) == sorted(
        (c, c in mailed) for c in customers
    )
    assert all(math.isfinite(row[-2]) for row in actual)
    assert targeting.promo_mail_uplift(spark, empty_data).isEmpty()


def _compute_uplift_estimates(spark, folder, customers):
    """Estimate uplift for (country, mailed, later spend) tuples, with one prior order per customer."""
    history, mails = [], []
    for index, (country, mailed, spend) in enumerate(customers):
        customer_number = f"{country}-{index}"
        for day, grand_total in [(-5, 70), (5, spend)][: 1 + bool(spend)]:
            history.append(
                {
                    "message_id": len(history),
                    "arrived_at": timestamp_at(day),
                    "customer": {"customer_number": customer_number},
                    "shipping": {"address": {"country_code": country}},
                    "totals": {"grand": Decimal(grand_total)},
                }
            )
        if mailed:
            mails.append(
                (
                    0,
                    index,
                    timestamp_at(0),
                    None,
                    json.dumps(make_order_json(customer_number)).encode(),
                )
            )
    data_dir = write_tables(folder, order_history=history, promo_topic=mails)
    return targeting.promo_mail_uplift(spark, data_dir).collect()


def test_uplift_recovers_known_effect_despite_confounding(spark, tmp_path):
    rng, customers = random.Random(0), []
    baseline_spend = {"AA": 100, "BB": 300}
    treatment_effect = {"AA": 40, "BB": -10}
    mail_propensity = {"AA": 0.2, "BB": 0.7}
    for country in rng.choices(["AA", "BB"], k=2000):
        mailed = rng.random() < mail_propensity[country]
        spend = (
            baseline_spend[country]
            + mailed * treatment_effect[country]
            + rng.randint(-20, 20)
        )
        customers.append((country, mailed, spend))

    for row in _compute_uplift_estimates(spark, tmp_path, customers):
        assert row.uplift == pytest.approx(
            treatment_effect[row.customer_number[:2]], abs=4
        )
        assert row.worth_mailing == row.customer_number.startswith("AA")


def test_uplift_reflects_repeat_purchases_and_mails_only_when_significant(
    spark, tmp_path
):
    repeat_buyers = {
        ("AA", False): 20,
        ("AA", True): 80,
        ("BB", False): 49,
        ("BB", True): 51,
    }
    customers = [
        (*cohort, 100 * (n < count))
        for cohort, count in repeat_buyers.items()
        for n in range(100)
    ]

    actual = _compute_uplift_estimates(spark, tmp_path, customers)

    assert len(actual) == len(customers) and all(10 < row.margin < 15 for row in actual)
    estimates = {
        (row.customer_number[:2], round(row.uplift), row.worth_mailing)
        for row in actual
    }
    assert estimates == {("AA", 60, True), ("BB", 2, False)}
