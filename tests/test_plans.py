"""Tests for the physical plan properties needed to scale to large inputs."""

import re
from collections import defaultdict
from contextlib import contextmanager

import pytest

from hopgauge.analytics.matching import unmatched_facts
from hopgauge.analytics.settling import compute_hourly_revisions
from hopgauge.feeds import RADIO, RF
from hopgauge.operators import graph
from hopgauge.operators.cleaning import to_facts
from hopgauge.operators.lookups import look_up
from hopgauge.operators.pairing import join_feeds, join_peak_levels, with_input_power
from hopgauge.operators.readings import union_feeds
from hopgauge.operators.rollups import rollup_daily, rollup_hourly
from hopgauge.plans import ingest
from hopgauge.plans.compaction import compact_store
from hopgauge.plans.facts import append_facts, load_facts
from hopgauge.queries.catalog import QUERIES
from hopgauge.session import OPEN_FILES_SETTING, materialized
from hopgauge.sources.replay import iter_facts_by_arrival_date
from hopgauge.store import Load, loads
from hopgauge.streaming.pairs import PAIRS_TABLE, append_new_pairs
from tests.building import (
    MIDNIGHT,
    RF_FILE,
    RF_TEXT,
    at,
    make_delivery,
    make_delivery_df,
    make_feed_df,
    make_df,
    radio_row,
    rf_row,
)
from tests.comparing import collect_sorted_rows

# These settings make Spark treat a few megabytes as a skewed key in a table too large to broadcast.
LARGE_TABLE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
}


@contextmanager
def configured(spark, settings):
    original_settings = {key: spark.conf.get(key) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_settings.items():
            spark.conf.set(key, value)


@pytest.fixture
def plan_of(capsys):
    def explain(df, mode="formatted"):
        df.explain(mode)
        return capsys.readouterr().out

    return explain


@pytest.fixture
def shuffled_rows(plan_of):
    def count_shuffled_rows(df):
        df.collect()
        counts = re.findall(r"ShuffleQueryStage.*rowCount=([\d.E+]+)", plan_of(df))
        assert counts
        return sum(map(float, counts))

    return count_shuffled_rows


@pytest.fixture
def written(monkeypatch):
    """Record the DataFrames passed to `Load.supersede`, keyed by table name."""
    dfs_by_table = defaultdict(list)
    original_supersede = Load.supersede

    def spy_supersede(load, table, rows, folders):
        dfs_by_table[table.name].append(rows)
        return original_supersede(load, table, rows, folders)

    monkeypatch.setattr(Load, "supersede", spy_supersede)
    return dfs_by_table


def facts(spark, n_rows, alias_expr):
    return spark.range(0, n_rows, 1, 8).selectExpr(
        "id AS line_id",
        f"TIMESTAMP_NTZ '{MIDNIGHT}' AS datetime_key",
        f"string({alias_expr}) AS ne_alias",
        *(f"'1' AS {column}" for column in ("slot", "port", "ne_type")),
        *(f"double(-id) AS {column}" for column in ("max_rx_level", "rf_input_power")),
    )


def make_quarter_hourly_facts(spark, n_rows):
    # Prevent constant folding of the keys, or Spark plans different shuffles than for real facts.
    return facts(spark, n_rows, "IF(id < 0, 'B', 'A')").selectExpr(
        "* EXCEPT (datetime_key, slot, port, ne_type)",
        *(
            f"IF(line_id < 0, '{name}', '1') AS {name}"
            for name in ("slot", "port", "ne_type")
        ),
        "datetime_key + (line_id DIV 4 + 1) * INTERVAL 1 HOUR AS arrived_at",
        "datetime_key + line_id * INTERVAL 15 MINUTE AS datetime_key",
    )


@pytest.mark.parametrize("name", ["clean_radio", "clean_rf", "check_file_headers"])
def test_row_level_queries_avoid_shuffles_and_python_udfs(
    spark, odd_tables, plan_of, name
):
    assert not re.search(
        "Exchange|Python|Pandas", plan_of(QUERIES[name](spark, odd_tables))
    )


@pytest.mark.parametrize(
    "name",
    [
        "join_feeds",
        "day_over_day_change",
        "unmatched_facts",
        "match_nearest_time",
        "fade_events",
    ],
)
def test_queries_avoid_broadcast_cartesian_and_single_partition_plans(
    spark, odd_tables, plan_of, name
):
    plan = plan_of(QUERIES[name](spark, odd_tables))
    assert not re.search("Broadcast|Cartesian|SinglePartition", plan)


def test_pairing_prunes_unused_columns(spark, odd_tables, plan_of):
    plan = plan_of(QUERIES["rollup_hourly_by_port"](spark, odd_tables))
    read_schemas = "".join(re.findall("ReadSchema: .*", plan))
    assert read_schemas and not re.search(
        "source_file|node_name|id_log_num|mean_rx_level_1m", read_schemas
    )


@pytest.mark.parametrize(
    "name", ["rollup_hourly_by_port", "match_nearest_time", "clean_radio"]
)
def test_generated_methods_stay_under_jit_size_limit(spark, odd_tables, plan_of, name):
    with configured(spark, {"spark.sql.adaptive.enabled": "false"}):
        code = plan_of(QUERIES[name](spark, odd_tables), "codegen")
    assert max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", code))) < 8000


def test_top_n_applies_partial_limit_before_shuffle(spark, odd_tables, plan_of):
    plan = plan_of(QUERIES["worst_deviation_elements"](spark, odd_tables), "simple")
    assert re.search("WindowGroupLimit.*Partial", plan)


def test_duplicate_readings_do_not_fan_out_in_rollup(spark):
    duplicates_df = facts(spark, 1_000_000, "'A'")
    assert collect_sorted_rows(
        rollup_hourly(join_peak_levels(duplicates_df, duplicates_df))
    ) == [(MIDNIGHT, "A", "1", 0, 0, 0)]


@pytest.mark.parametrize("join", ["pairs", "lookup"])
def test_skewed_key_triggers_skew_join(spark, plan_of, join):
    skewed_df = facts(spark, 90_000, "IF(id % 3 = 0, 0, id)")
    uniform_df = facts(spark, 90_000, "id")
    with configured(spark, LARGE_TABLE_CONF):
        if join == "pairs":
            joined_df = join_feeds(skewed_df, uniform_df)
        else:
            joined_df = look_up(
                skewed_df, skewed_df.groupBy("ne_alias").count(), ["ne_alias"]
            )
        assert joined_df.toArrow().num_rows == 90_000
        assert "skew=true" in plan_of(joined_df, "simple")


@pytest.mark.parametrize("day_by_day", [False, True])
def test_raw_rows_are_read_once(spark, store, day_by_day):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    raw = make_feed_df(
        spark, RF, [rf_row(0), rf_row(2000), rf_row(4000), rf_row(level="n/a")]
    )
    raw = {RF: raw.mapInArrow(count_rows, raw.schema)}
    with store.load() as load:
        if day_by_day:
            for daily_facts in iter_facts_by_arrival_date(raw):
                append_facts(load, daily_facts)
        else:
            load_facts(load, raw)
            assert load.receipt.counts["quarantined_rows"] == 1
    assert (rows_read.value, load.receipt.counts["rf_facts"]) == (4, 3)


def test_ancestor_join_excludes_nodes_with_null_ancestor(spark, monkeypatch):
    def checked_look_up(df, *args):
        assert df.where("ancestor IS NULL").isEmpty()
        return look_up(df, *args)

    monkeypatch.setattr(graph, "look_up", checked_look_up)
    chain = [(node, 0, node - 1 if node else None, 1) for node in range(6)]
    tree_df = make_df(
        spark, "node bigint, hub bigint, parent bigint, size bigint", chain
    )
    sizes_df = graph.aggregate_subtrees(tree_df, size="sum").select("node", "size")
    assert collect_sorted_rows(sizes_df) == [(node, 6 - node) for node in range(6)]


def test_compaction_does_not_shuffle_facts(spark, store, written, plan_of):
    for minutes in (0, 15):
        with store.load() as load:
            load_facts(
                load, {RF: make_feed_df(spark, RF, [rf_row(minutes), rf_row(2000)])}
            )
    assert compact_store(store)["rf_facts"] == 4
    assert not any("Exchange" in plan_of(df) for df in written["rf_facts"])


def test_load_enables_concurrent_file_writers_in_default_session(spark, store):
    with configured(spark, {OPEN_FILES_SETTING: "0"}), store.load() as load:
        spark.conf.unset(OPEN_FILES_SETTING)
        load_facts(load, {RF: make_feed_df(spark, RF, [rf_row()])})
        assert int(spark.conf.get(OPEN_FILES_SETTING)) > 1


def test_graph_search_iterations_do_not_broadcast(spark, monkeypatch, plan_of):
    materialized_dfs = []
    materialize = graph.materialized
    monkeypatch.setattr(
        graph, "materialized", lambda df: materialized_dfs.append(df) or materialize(df)
    )
    chain_df = make_df(
        spark, "a bigint, b bigint", [(node, node + 1) for node in range(14)]
    )
    assert collect_sorted_rows(
        graph.find_nearest_hubs(graph.to_arcs(chain_df)).select("hub").distinct()
    ) == [(1,)]
    assert any("in_skeleton" in df.columns for df in materialized_dfs)
    assert not any("Broadcast" in plan_of(df) for df in materialized_dfs)


def test_pairing_shuffles_one_row_per_port_and_hour(spark, shuffled_rows):
    readings_df = make_quarter_hourly_facts(spark, 320)
    assert shuffled_rows(join_peak_levels(readings_df, readings_df)) <= 3 * 80


def test_readings_in_same_hour_join_on_exact_timestamp(spark):
    pre_epoch = {"time_text": "1969-12-31 23:47:01"}
    rf_rows = [
        rf_row(0, -1),
        rf_row(17, -2),
        rf_row(30, None),
        rf_row(46, -4),
        rf_row(0, -5, **pre_epoch),
    ]
    radio_rows = [
        *(radio_row(minutes, -minutes) for minutes in (2, 17, 30, 45)),
        radio_row(**pre_epoch),
    ]
    peaks_df = join_peak_levels(
        to_facts(make_feed_df(spark, RF, rf_rows), RF),
        to_facts(make_feed_df(spark, RADIO, radio_rows), RADIO),
    )
    result_df = peaks_df.selectExpr(
        "string(datetime_key)", "rf_input_power", "max_rx_level"
    )
    expected = [
        (pre_epoch["time_text"], -5, -40),
        (str(at(17)), -2, -17),
        (str(at(30)), None, -30),
    ]
    assert collect_sorted_rows(result_df) == expected


def test_revisions_read_each_feed_once(spark):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    readings_df = make_quarter_hourly_facts(spark, 320)
    instrumented_df = readings_df.mapInArrow(count_rows, readings_df.schema)
    assert (
        len(
            collect_sorted_rows(
                compute_hourly_revisions(instrumented_df, instrumented_df)
            )
        )
        == 80
    )
    assert rows_read.value == 2 * 320


def test_append_new_pairs_uses_single_join(spark, store, written, plan_of):
    for level in (-1, -2):
        rows_by_feed = {RADIO: [radio_row(0, level)], RF: [rf_row(0, level)]}
        batch_df = union_feeds(
            {
                feed: make_feed_df(spark, feed, rows_by_feed[feed])
                for feed in rows_by_feed
            }
        )
        with store.load() as load:
            append_new_pairs(load, batch_df)
    levels_df = store.read(PAIRS_TABLE).select("max_rx_level", "rf_input_power")
    assert sorted(collect_sorted_rows(levels_df)) == [
        (-2, -2),
        (-2, -1),
        (-1, -2),
        (-1, -1),
    ]
    assert plan_of(written["pairs"][-1], "simple").count("SortMergeJoin") == 1


def test_with_input_power_shuffles_one_rf_row_per_hour(spark, shuffled_rows):
    readings_df = make_quarter_hourly_facts(spark, 320)
    paired_df = with_input_power(readings_df, readings_df.drop("rf_input_power"))
    assert shuffled_rows(paired_df) <= 320 + 3 * 80
    assert paired_df.where("rf_input_power = max_rx_level").count() == 320


def test_find_unmatched_facts_shuffles_input_about_once(spark, shuffled_rows):
    readings_df = make_quarter_hourly_facts(spark, 320)
    unmatched_df = unmatched_facts(readings_df, readings_df.where("line_id <> 47"))
    assert shuffled_rows(unmatched_df) < 1.2 * 2 * 320
    assert collect_sorted_rows(unmatched_df) == [
        ("rf", 47, at(47 * 15), "A", "1", "1", "no_element")
    ]


def capture_cached_lines(store, monkeypatch, options):
    cached_dfs, original_cached = [], ingest.cached
    monkeypatch.setattr(
        ingest, "cached", lambda df: cached_dfs.append(df) or original_cached(df)
    )
    # The malformed last line is synthetic test data.
    files_df = make_delivery_df(
        store.spark, make_delivery(RF_FILE, RF_TEXT + "cut,short")
    )
    with store.load() as load:
        ingest.ingest(load, files_df, options)
    return cached_dfs[-1]


def test_load_without_staged_csv_caches_raw_text_only_for_malformed_lines(
    store, monkeypatch
):
    lines_df = capture_cached_lines(store, monkeypatch, ingest.IngestOptions())
    assert collect_sorted_rows(lines_df.select("line_text").dropna()) == [
        ("cut,short",)
    ]


def test_load_does_not_cache_columns_dropped_by_both_feeds(
    store, monkeypatch, tmp_path
):
    lines_df = capture_cached_lines(
        store, monkeypatch, ingest.IngestOptions(str(tmp_path / "staged"))
    )
    assert {"unit_position", "id_log_num", "mean_rx_level_1m"}.isdisjoint(
        lines_df.columns
    )


def test_hourly_rollup_shuffles_at_most_half_of_input_rows(spark, shuffled_rows):
    readings_df = make_quarter_hourly_facts(spark, 320)
    assert (
        shuffled_rows(rollup_hourly(join_peak_levels(readings_df, readings_df))) <= 320
    )


def test_daily_rollup_shuffles_at_most_half_of_input_rows(spark, shuffled_rows):
    readings_df = make_quarter_hourly_facts(spark, 320)
    assert (
        shuffled_rows(rollup_daily(join_peak_levels(readings_df, readings_df))) <= 320
    )


@pytest.mark.parametrize("feed, row", [(RADIO, radio_row), (RF, rf_row)])
def test_load_uses_two_codegen_stages_and_prunes_dropped_columns(
    spark, store, monkeypatch, plan_of, feed, row
):
    written_dfs = []
    original_write = loads.write_partitioned

    def spy_write(df, *args, **options):
        written_dfs.append(df)
        original_write(df, *args, **options)

    monkeypatch.setattr(loads, "write_partitioned", spy_write)
    with store.load() as load:
        load_facts(
            load,
            {feed: materialized(make_feed_df(spark, feed, [row(), row(level="n/a")]))},
        )
    method_sizes = re.findall(
        r"maxMethodCodeSize:(\d+)", plan_of(written_dfs[0], "codegen")
    )
    assert len(method_sizes) == 2 and max(map(int, method_sizes)) < 8000
    metrics_inputs = "".join(
        re.findall(r"CollectMetrics\nInput .*", plan_of(written_dfs[0]))
    )
    assert metrics_inputs and not re.search("|".join(feed.dropped), metrics_inputs)


def test_daily_rollup_shuffles_at_most_quarter_of_feed_row_count(spark, shuffled_rows):
    readings_df = make_quarter_hourly_facts(spark, 640)
    assert (
        shuffled_rows(rollup_daily(join_peak_levels(readings_df, readings_df))) <= 160
    )


def test_hourly_peaks_include_only_paired_readings(spark):
    readings_df = make_quarter_hourly_facts(spark, 640).selectExpr(
        "* EXCEPT (datetime_key, ne_type, rf_input_power, max_rx_level)",
        "datetime_key + IF(line_id % 11 = 0, 14, 0) * INTERVAL 1 MINUTE AS datetime_key",
        "IF(line_id % 13 = 0, NULL, ne_type) AS ne_type",
        "IF(line_id % 7 < 3, NULL, double(hash(line_id))) AS rf_input_power",
        "double(hash(line_id, 1)) AS max_rx_level",
    )
    rf_df = readings_df.where("line_id % 3 > 0")
    radio_df = readings_df.where("line_id % 17 > 5")
    for rollup in (rollup_hourly, rollup_daily):
        actual = collect_sorted_rows(
            rollup(join_peak_levels(rf_df, radio_df, by_hour=True))
        )
        assert actual and actual == collect_sorted_rows(
            rollup(join_feeds(rf_df, radio_df))
        )
