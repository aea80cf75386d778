"""Test splitting a stored topic into time spans and replaying them through one streaming query."""

from dataclasses import dataclass, replace

import pytest
from pyspark.errors import StreamingQueryException

from pairday.plans.reports import flag_state_load
from pairday.schemas import topic_schema
from pairday.session import session_settings
from pairday.sinks.topics import Sink
from pairday.sources.streams import FolderTopic
from pairday.streaming.promotion import Feed, PromotionJob
from pairday.streaming.replay import BATCH_BYTES_CONF, Replay
from tests.brute_force.reading import A, B
from tests.compare import assert_rows_equal, collect_rows
from tests.made_up import timestamp_at, make_order_json, record, write_rows
from tests.streams import Deployment


@pytest.fixture
def shop(spark, tmp_path):
    return Deployment(spark, tmp_path)


def make_replay_and_job(deployment, rows, spans, **options):
    topic_path = deployment.folder / "order_topic.parquet"
    write_rows(topic_path, topic_schema(), rows)
    with session_settings(
        deployment.spark,
        {BATCH_BYTES_CONF: str(topic_path.stat().st_size // spans + 1)},
    ):
        replay = Replay(
            deployment.spark,
            [FolderTopic(str(topic_path))],
            deployment.settings,
            **options,
        )
    return replay, PromotionJob(
        [Feed(replay.sources[0])], deployment.sink, deployment.path("quarantine")
    )


def get_nonempty_batches(query):
    return [progress for progress in query.recentProgress if progress.numInputRows]


def test_replay_balances_batches_despite_outlier_timestamp_and_evicts_expired_state(
    shop,
):
    rows = [
        record(n, timestamp_at(0, n / 2), make_order_json(f"c{n}", A))
        for n in range(1, 400)
    ]
    replay, job = make_replay_and_job(
        shop, [*rows, *rows[:50], record(0, timestamp_at(-1500), "{}")], spans=4
    )

    batches = get_nonempty_batches(replay.run(job))

    assert [batch.batchId for batch in batches] == [0, 1, 2, 3]
    assert sum(batch.numInputRows for batch in batches) == 400
    assert max(batch.numInputRows for batch in batches) < 120
    assert sum(batch.stateOperators[0].numRowsRemoved for batch in batches) > 200
    assert [
        span.name for span in (shop.folder / "checkpoint/replay/inbox").iterdir()
    ] == ["span=3"]


@dataclass
class FailOnBatchSink:
    sink: Sink
    failing_batch: int

    def publish(self, records_df, order_by, batch_id):
        if batch_id == self.failing_batch:
            raise OSError("the sink is down")
        self.sink.publish(records_df, order_by, batch_id)


def test_replay_resumes_after_failure_and_sorts_out_of_order_input(shop):
    skus = [A, "x", "x", "x", "x", B, "x", "x"]
    rows = [
        record(n, timestamp_at(0, 2 * n), make_order_json("c1", sku))
        for n, sku in enumerate(skus)
    ][::-1]
    replay, job = make_replay_and_job(shop, rows, spans=4)

    with pytest.raises(StreamingQueryException, match="the sink is down"):
        replay.run(replace(job, sink=FailOnBatchSink(shop.sink, 2)))
    resumed_query = make_replay_and_job(shop, rows, spans=1)[0].run(job)

    assert [batch.batchId for batch in get_nonempty_batches(resumed_query)] == [2, 3]
    assert_rows_equal(shop.table("published", "log_offset long"), [(5,), (6,), (7,)])


def test_flag_state_load_matches_state_store_metrics_across_midnight(spark, shop):
    hours = [22.2, 22.4, 23.5, 24.2, 24.5, 25.0, 25.5, 27.5]
    rows = [
        record(n, timestamp_at(0, hour), make_order_json(f"c{n % 4}", A))
        for n, hour in enumerate(hours)
    ]
    batch_boundaries = [timestamp_at(0, hour) for hour in (24, 25, 25.5, 27)]
    replay, job = make_replay_and_job(
        shop,
        [*rows, record(9, timestamp_at(0, 23), "{}")],
        spans=1,
        cuts=batch_boundaries,
    )

    batches = get_nonempty_batches(replay.run(job))

    state_rows_by_hour = {
        int(b.eventTime["max"][11:13]): b.stateOperators[0].numRowsTotal
        for b in batches
    }
    report = {
        row[0].hour: row[1]
        for row in collect_rows(flag_state_load(spark, str(shop.folder)))
    }
    assert report == {22: 2, 23: 4, 0: 6, 1: 4, 2: 4, 3: 4}
    assert state_rows_by_hour == {hour: report[hour] for hour in (23, 0, 1, 3)}
