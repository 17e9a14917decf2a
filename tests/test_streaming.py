"""Tests for streaming behaviour that a replay in arrival order does not cover."""

import pytest
from pyspark.errors import StreamingQueryException

from hopgauge.cli import main
from hopgauge.feeds import RADIO, RF
from hopgauge.operators import lookups
from hopgauge.store import Store
from hopgauge.streaming import alarms, batches, pairs, ports
from hopgauge.streaming.drills import InjectedFailure, run_with_injected_failure
from hopgauge.streaming.row_jobs import write_to_inbox
from tests.building import at, make_feed_df, radio_row, rf_row
from tests.comparing import collect_sorted_rows

MINUTES_PER_DAY = 24 * 60


def test_late_readings_merge_into_multi_day_alarms(spark, store):
    def merge_readings(*minutes, level=-80):
        readings_df = make_feed_df(
            spark, RF, [rf_row(minute, level) for minute in minutes]
        )
        with store.load() as load:
            alarms.merge_alarms(load, alarms.low_readings(readings_df))
        return [row[1:] for row in collect_sorted_rows(store.read(alarms.ALARMS_TABLE))]

    assert merge_readings(-60, -30, *range(30, 3 * MINUTES_PER_DAY + 1, 30)) == [
        (at(-60), at(-30), 2, -80),
        (at(30), at(3 * MINUTES_PER_DAY), 144, -80),
    ]
    assert merge_readings(MINUTES_PER_DAY + 725, level=-90)[1] == (
        at(30),
        at(3 * MINUTES_PER_DAY),
        145,
        -90,
    )
    assert merge_readings(0) == [(at(-60), at(3 * MINUTES_PER_DAY), 148, -90)]


def test_failure_before_commit_does_not_lose_or_duplicate_state(spark, store, tmp_path):
    job = ports.LATEST_INPUT_POWER_JOB
    inbox = str(tmp_path / "inbox")
    write_to_inbox(make_feed_df(spark, RF, [rf_row(30, -41)]), inbox, RF)
    assert run_with_injected_failure(
        store, lambda failing_store: job.start(failing_store, inbox, continuous=False)
    )
    assert store.read(job.table).isEmpty()

    write_to_inbox(make_feed_df(spark, RF, [rf_row(0, -50)]), inbox, RF)
    main(["follow", "port_status", inbox, store.root.url, "--drain"])
    status_df = store.read(job.table).select(
        "datetime_key", "rf_input_power", "n_readings"
    )
    assert collect_sorted_rows(status_df) == [(at(30), -41, 2)]


@pytest.mark.parametrize(
    "job, columns, expected",
    [
        (pairs.PAIRING_JOB, "max_rx_level rf_input_power", [(-45, -81), (-40, -80)]),
        (pairs.HOURLY_ROLLUP_JOB, "max_rx_level rf_input_power", [(-40, -80)]),
        (ports.DEDUPLICATION_JOB, "rf_input_power", [(-81,), (-80,)]),
        (alarms.LOW_POWER_ALARMS_JOB, "n_readings min_power", [(2, -81)]),
        (alarms.SILENT_ELEMENTS_JOB, "feed silent_seconds", [("rf", 6300)]),
        (alarms.SLIDING_FAILURE_RATE_JOB, "n_rows", [(1,)] * 6 + [(2,)] * 3),
    ],
    ids=["pairs", "rollup", "distinct", "alarms", "silence", "failures"],
)
def test_stream_recovers_from_failure_in_second_batch(
    spark, store, tmp_path, job, columns, expected
):
    inbox = str(tmp_path / "inbox")

    def write_batch(**rows_by_feed):
        for feed in job.feeds:
            write_to_inbox(
                make_feed_df(spark, feed, rows_by_feed[feed.name]), inbox, feed
            )

    write_batch(radio=[radio_row(0, -40)], rf=[rf_row(15, -81)])
    job.start(store, inbox, continuous=False).awaitTermination()
    receipt_before = store.last_receipt()
    write_batch(radio=[radio_row(15, -45), radio_row(120)], rf=[rf_row(0, -80)])
    assert run_with_injected_failure(
        store, lambda failing_store: job.start(failing_store, inbox, continuous=False)
    )
    assert store.last_receipt() == receipt_before

    job.start(store, inbox, continuous=False).awaitTermination()
    assert (
        collect_sorted_rows(store.read(job.table).select(*columns.split())) == expected
    )


@pytest.mark.parametrize(
    "job, count",
    [
        (alarms.SLIDING_FAILURE_RATE_JOB, "n_rows"),
        (ports.LATEST_INPUT_POWER_JOB, "n_readings"),
    ],
    ids=["state in a table", "state in Spark"],
)
def test_failure_after_commit_does_not_double_count_batch(
    spark, store, tmp_path, job, count
):
    class FailAfterCommitStore(Store):
        def load_once(self, *args):
            super().load_once(*args)
            raise InjectedFailure("before Spark hears that the batch is in")

    inbox, (feed,) = str(tmp_path / "inbox"), job.feeds
    single_row_df = make_feed_df(
        spark, feed, [radio_row() if feed == RADIO else rf_row()]
    )
    write_to_inbox(single_row_df, inbox, feed)
    with pytest.raises(StreamingQueryException, match="before Spark hears"):
        job.start(
            FailAfterCommitStore(spark, store.root.url), inbox, continuous=False
        ).awaitTermination()

    write_to_inbox(single_row_df, inbox, feed)
    job.start(store, inbox, continuous=False).awaitTermination()
    assert set(collect_sorted_rows(store.read(job.table).select(count))) == {(2,)}


def test_stream_compacts_partition_exceeding_max_loads(
    spark, store, tmp_path, monkeypatch
):
    monkeypatch.setattr(batches, "MAX_LOADS_PER_DATE", 2)
    job = ports.DEDUPLICATION_JOB
    inbox = str(tmp_path / "inbox")
    for level in (-41, -42, -43):
        write_to_inbox(make_feed_df(spark, RF, [rf_row(level=level)]), inbox, RF)
    job.start(store, inbox, continuous=False, batch_files=1).awaitTermination()
    assert len(store.snapshot().folders(job.table)) == 1
    assert [row[-1] for row in collect_sorted_rows(store.read(job.table))] == [
        -43,
        -42,
        -41,
    ]


def test_replay_writes_all_batches_in_one_pass_and_delivers_them_sequentially(
    spark, store, tmp_path
):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(record_batches):
        for batch in record_batches:
            rows_read.add(batch.num_rows)
            yield batch

    times = range(0, 360, 60)
    radio_df, rf_df = (
        make_feed_df(spark, feed, map(make_row, times))
        for feed, make_row in ((RADIO, radio_row), (RF, rf_row))
    )
    raw_feeds = {RADIO: radio_df, RF: rf_df.mapInArrow(count_rows, rf_df.schema)}
    pairs.HOURLY_ROLLUP_JOB.replay(store, str(tmp_path / "inbox"), raw_feeds)

    # Computing the batch boundaries takes one extra scan.
    assert rows_read.value == 2 * len(times)
    assert store.last_receipt().number == 3
    assert [
        row[0] for row in collect_sorted_rows(store.read(pairs.HOURLY_ROLLUP_JOB.table))
    ] == [*map(at, times)]
    assert sorted(path.name for path in (tmp_path / "inbox").iterdir()) == [
        "radio",
        "rf",
    ]


def test_prefilter_prunes_rows_when_keys_exceed_broadcast_limit(spark, monkeypatch):
    monkeypatch.setattr(lookups, "MAX_BROADCAST_KEYS", 100)
    filtered_df = lookups.prefilter_by_keys(
        spark.range(50_000), spark.range(0, 50_000, 10), 5000, ["id"]
    )
    filtered_ids = [row[0] for row in collect_sorted_rows(filtered_df)]
    assert filtered_df.columns == ["id"]
    assert set(range(0, 50_000, 10)) <= set(filtered_ids) and len(filtered_ids) < 5100
