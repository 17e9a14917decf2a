"""Tests that loads are atomic and that maintenance reads and rewrites only the affected data."""

from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest

from hopgauge.feeds import RADIO, RF
from hopgauge.operators import lookups
from hopgauge.operators.cleaning import to_facts
from hopgauge.plans import compaction
from hopgauge.plans.facts import (
    BadInputError,
    append_facts,
    load_facts,
    read_facts,
    retire_files,
)
from hopgauge.plans.legacy import migrate_legacy
from hopgauge.plans.refresh import AffectedKeys, add_feed_rows
from hopgauge.plans.retention import expire_facts
from hopgauge.session import get_checkpoint_folder
from hopgauge.sources.tables import LEGACY_HOURLY_SCHEMA, to_ddl
from hopgauge.store import Store, Table
from hopgauge.store.tables import FACTS, RETIRED_FILES, ROLLUPS
from hopgauge.streaming.pairs import HOURLY_ROLLUP_JOB
from tests.building import at, make_feed_df, make_df, radio_row, rf_row
from tests.comparing import collect_sorted_rows

NOTES_TABLE = Table("notes", {"time": "timestamp_ntz", "text": "string"}, "time")
MINUTES_PER_DAY = 24 * 60


def notes(spark, *rows):
    return make_df(spark, NOTES_TABLE.ddl, rows)


def feeds(spark, radio=(), rf=()):
    return {RADIO: make_feed_df(spark, RADIO, radio), RF: make_feed_df(spark, RF, rf)}


def test_replace_can_empty_partitions_and_preserves_other_dates_and_old_snapshots(
    spark, store
):
    rows = [
        (at(0), "kept"),
        (at(MINUTES_PER_DAY), "changed"),
        (at(2 * MINUTES_PER_DAY), "emptied"),
    ]
    with store.load() as load:
        load.append(NOTES_TABLE, notes(spark, *rows))
    old_snapshot = store.snapshot()
    with store.load() as load:
        load.replace(
            NOTES_TABLE,
            notes(spark, (at(MINUTES_PER_DAY), "new")),
            ["2024-03-11", "2024-03-12"],
        )

    assert collect_sorted_rows(store.read(NOTES_TABLE)) == [
        rows[0],
        (at(MINUTES_PER_DAY), "new"),
    ]
    assert collect_sorted_rows(old_snapshot.read(NOTES_TABLE)) == rows
    unreferenced = sorted(
        Path(folder).name
        for folder in compaction.find_unreferenced_folders(store.snapshot())
    )
    assert unreferenced == ["date=2024-03-11", "date=2024-03-12"]


def test_failed_load_commits_nothing(spark, store):
    with pytest.raises(KeyboardInterrupt), store.load() as load:
        load.append(NOTES_TABLE, notes(spark, (at(0), "half")))
        raise KeyboardInterrupt
    assert store.read(NOTES_TABLE).isEmpty()


def test_load_once_is_idempotent_after_reopening_store(spark, store):
    executed = [
        store.load_once("job", lambda load: None, batch_id)
        for batch_id in (0, 0, *range(1, 12))
    ]
    reopened_store = Store(spark, store.root.url)
    assert executed == [True, False] + [True] * 11
    assert reopened_store.last_receipt().number == 12
    assert not reopened_store.load_once("job", lambda load: None, 11)


def test_conflicting_concurrent_commit_is_rejected(store):
    with pytest.raises(FileExistsError), store.load(), store.load():
        pass


def test_cluster_requires_configured_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_folder(SimpleNamespace(sparkContext=spark_context, conf={}))


def test_load_validates_schema_and_rejects_bad_rows_in_strict_mode(spark, store):
    raw_df = make_feed_df(spark, RF, [rf_row(level="n/a")])
    with pytest.raises(
        ValueError, match="ne_type must be string"
    ), store.load() as load:
        load_facts(load, {RF: raw_df.drop("ne_type")})
    with pytest.raises(BadInputError), store.load() as load:
        load_facts(load, {RF: raw_df}, strict=True)


def test_late_row_rewrites_only_its_partition_when_too_large_to_broadcast(
    spark, store, monkeypatch
):
    monkeypatch.setattr(lookups, "MAX_BROADCAST_KEYS", 0)
    radio_rows = [
        radio_row(0, -40.5),
        radio_row(MINUTES_PER_DAY),
        radio_row(failure_description="Down"),
    ]
    rf_rows = [
        rf_row(0, -35),
        rf_row(15, -41),
        rf_row(MINUTES_PER_DAY),
        rf_row(time_text="soon"),
    ]
    add_feed_rows(store, feeds(spark, radio_rows, rf_rows), "first")
    before = store.snapshot()
    expected_counts = {
        "radio_rows_loaded": 2,
        "radio_rows_filtered": 1,
        "rf_rows_quarantined": 1,
    }
    assert expected_counts.items() <= before.receipt.counts.items()
    assert not add_feed_rows(store, feeds(spark, radio_rows, rf_rows), "first")

    add_feed_rows(store, feeds(spark, [radio_row(15, -38)]), "late")
    for table in ROLLUPS.values():
        assert [row[-1] for row in collect_sorted_rows(before.read(table))] == [5.5, -2]
        assert [row[-1] for row in collect_sorted_rows(store.read(table))] == [3.0, -2]
        unaffected_dates = ["2024-03-11"]
        assert store.snapshot().folders(table, unaffected_dates) == before.folders(
            table, unaffected_dates
        )


@pytest.fixture
def listed(monkeypatch):
    """Record the `AffectedKeys` computed by each refresh."""
    captured, original_by = [], AffectedKeys.by
    monkeypatch.setattr(
        AffectedKeys,
        "by",
        lambda facts: captured.append(original_by(facts)) or captured[-1],
    )
    return captured


def test_refresh_computes_affected_keys_only_for_existing_dates(spark, store, listed):
    add_feed_rows(store, feeds(spark, [radio_row(0)], [rf_row(0)]), "first")
    times = (60, MINUTES_PER_DAY, MINUTES_PER_DAY + 60)
    add_feed_rows(
        store, feeds(spark, map(radio_row, times), map(rf_row, times)), "second"
    )

    assert [row[0] for row in collect_sorted_rows(store.read(ROLLUPS["hour"]))] == [
        *map(at, (0, *times))
    ]
    assert [affected_keys.n_rows for affected_keys in listed] == [1]


def test_affected_keys_exclude_expired_and_new_dates(spark, store, listed):
    early_times = (0, MINUTES_PER_DAY)
    late_times = (60, MINUTES_PER_DAY + 60, 2 * MINUTES_PER_DAY)
    add_feed_rows(
        store,
        feeds(spark, map(radio_row, early_times), map(rf_row, early_times)),
        "early",
    )
    expire_facts(store, at(MINUTES_PER_DAY).date())
    add_feed_rows(
        store, feeds(spark, map(radio_row, late_times), map(rf_row, late_times)), "late"
    )

    assert [row[0] for row in collect_sorted_rows(store.read(ROLLUPS["hour"]))] == [
        *map(at, early_times + late_times[1:])
    ]
    assert [affected_keys.n_rows for affected_keys in listed] == [1]


def test_stream_computes_affected_keys_only_for_existing_dates(
    spark, store, listed, tmp_path
):
    for times in ((0,), (60, MINUTES_PER_DAY, 2 * MINUTES_PER_DAY)):
        batch = feeds(spark, map(radio_row, times), map(rf_row, times))
        HOURLY_ROLLUP_JOB.replay(store, str(tmp_path / "inbox"), batch, n_waves=1)
    assert store.read(ROLLUPS["hour"]).count() == 4
    assert [affected_keys.n_rows for affected_keys in listed] == [1]


def test_migration_deduplicates_and_is_idempotent(spark, store):
    stale_row = (at(0), "A", None, -40.5, -35.0, 5.5)
    final_row = (at(0), "A", None, -38.0, -35.0, 3.0)
    legacy_df = make_df(
        spark, to_ddl(LEGACY_HOURLY_SCHEMA), [stale_row, final_row, final_row]
    )
    for _ in range(2):
        migrate_legacy(store, legacy_df, "hour")
    assert collect_sorted_rows(store.read(ROLLUPS["hour"])) == [
        (at(0), "A", None, -35.0, -38.0, 3.0)
    ]


def test_load_preserves_migrated_daily_rows_without_hourly_data(spark, store):
    legacy_df = make_df(
        spark, to_ddl(LEGACY_HOURLY_SCHEMA), [(at(0), "B", "T1", -38.0, -35.0, 3.0)]
    )
    migrate_legacy(store, legacy_df, "day")
    for name, minutes in (("first", 0), ("second", 60)):
        add_feed_rows(
            store, feeds(spark, [radio_row(minutes)], [rf_row(minutes)]), name
        )
        assert collect_sorted_rows(store.read(ROLLUPS["day"])) == [
            (at(0), "A", "T1", -42, -40, -2),
            (at(0), "B", "T1", -35, -38, 3),
        ]


def test_late_row_refresh_skips_fact_files_of_other_hours(spark, store):
    add_feed_rows(store, feeds(spark, [radio_row(300)], [rf_row(300)]), "another hour")
    other_hour_files = list(
        Path(store.root.url.removeprefix("file:")).glob("*_facts/**/*.parquet")
    )
    add_feed_rows(store, feeds(spark, [radio_row(0)]), "early half")
    # Deliberately corrupt the row data but keep the Parquet footers, so scanning these files fails.
    for path in other_hour_files:
        footer = path.read_bytes()[-pq.read_metadata(path).serialized_size - 8 :]
        path.write_bytes(footer.rjust(path.stat().st_size, b"\xff"))
        path.with_name(f".{path.name}.crc").unlink()

    add_feed_rows(store, feeds(spark, rf=[rf_row(0)]), "late half")
    assert len(other_hour_files) == 2
    assert [row[0] for row in collect_sorted_rows(store.read(ROLLUPS["hour"]))] == [
        at(0),
        at(300),
    ]


def test_fact_files_have_statistics_for_hour_but_not_string_columns(spark, store):
    add_feed_rows(store, feeds(spark, rf=[rf_row()]), "first")
    (path,) = Path(store.root.url.removeprefix("file:")).glob("rf_facts/**/*.parquet")
    columns = pq.read_metadata(path).row_group(0).to_dict()["columns"]
    has_statistics = {
        column["path_in_schema"]: column["is_stats_set"] for column in columns
    }
    assert has_statistics["hour_no"] and not has_statistics["source_file"]
    assert store.read(FACTS[RF]).filter("ne_alias = 'A'").count() == 1


def test_compaction_skips_large_files(spark, store, monkeypatch):
    monkeypatch.setattr(compaction, "LARGE_FILE_BYTES", 10_000)
    for n_rows in (5000, 1, 1):
        with store.load() as load:
            load.append(
                NOTES_TABLE, notes(spark, *((at(0), str(n)) for n in range(n_rows)))
            )
            compaction.compact_crowded_dates(load, [NOTES_TABLE], max_loads=2)
    large_folder, compacted_folder = store.snapshot().folders(NOTES_TABLE)
    assert "load-000001" in large_folder and "load-000003" in compacted_folder
    assert store.read(NOTES_TABLE).count() == 5002


def test_compaction_validates_before_commit_drops_retired_facts_and_splits_large_partitions(
    spark, store, monkeypatch
):
    for name in ("kept", "retired", "also kept"):
        rows = [
            rf_row(minutes, source_file=name)
            for minutes in (*range(50), MINUTES_PER_DAY)
        ]
        with store.load() as load:
            append_facts(load, {RF: to_facts(make_feed_df(spark, RF, rows), RF)})
    with store.load() as load:
        retired_files_df = make_df(
            spark, "feed string, source_file string", [("rf", "retired")]
        )
        retire_files(load, retired_files_df, {"1970-01-01"})
    before = store.snapshot()
    expected_facts = collect_sorted_rows(read_facts(before, RF))

    with monkeypatch.context() as patch, pytest.raises(compaction.CompactionError):
        patch.setattr(
            compaction, "_in_few_files", lambda facts_df, *_: facts_df.limit(9)
        )
        compaction.compact_store(store)
    assert store.last_receipt() == before.receipt

    compaction.compact_store(store, facts_per_file=40)
    after = store.snapshot()
    assert (
        len(expected_facts) == 102
        and collect_sorted_rows(after.read(FACTS[RF])) == expected_facts
    )
    assert not after.dates(RETIRED_FILES)
    large_partition, small_partition = (
        compaction.summarize_fact_layout(after, RF).sort("event_date").collect()
    )
    assert 1 < large_partition.n_files <= 3 and small_partition.n_files == 1


def test_increasing_line_ids_compress_to_under_one_byte_per_row(spark, store):
    rows = [rf_row(n % 60, line_id=10**12 + 7 * n + n % 5) for n in range(3000)]
    add_feed_rows(store, feeds(spark, rf=rows), "first")
    paths = Path(store.root.url.removeprefix("file:")).glob("rf_facts/**/*.parquet")
    columns = (
        c
        for path in paths
        for c in pq.read_metadata(path).row_group(0).to_dict()["columns"]
    )
    n_bytes = sum(
        c["total_compressed_size"] for c in columns if c["path_in_schema"] == "line_id"
    )
    assert 0 < n_bytes < len(rows)
    assert collect_sorted_rows(store.read(FACTS[RF]).select("line_id")) == [
        (row["line_id"],) for row in rows
    ]
