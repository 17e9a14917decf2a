"""Tests that compare the graph jobs with brute force on a network of all relevant topologies."""

import itertools
import random
from collections import defaultdict, deque

import pytest

from hopgauge.operators import graph
from hopgauge.queries import network
from tests.building import at, make_df, radio_row, write_tables
from tests.comparing import assert_same_rows, collect_sorted_rows


def path(*terminals):
    return list(itertools.pairwise(terminals))


def make_links():
    rng = random.Random(3)
    return [
        *path("ring1", "ring2", "ring3", "ring1"),
        *path("ring3", "between", "far1", "far2", "far3", "far1"),
        *path("between", "spur1", "spur2", "hub on a spur"),
        *(("hub on a spur", f"leaf{i}") for i in range(6)),
        *path("twin1", "twin2", "twin1"),
        *path("é", "z", "Z", "a"),
        ("alone", "alone"),
        *((f"r{rng.randrange(30)}", f"r{rng.randrange(30)}") for _ in range(36)),
    ]


LINKS = make_links()


def build_adjacency(links):
    adjacency = defaultdict(set)
    for a, b in links:
        if a != b:
            adjacency[a].add(b)
            adjacency[b].add(a)
    return adjacency


def compute_hop_distances(adjacency, source):
    distances, queue = {source: 0}, deque([source])
    while queue:
        node = queue.popleft()
        for neighbour in adjacency[node] - distances.keys():
            distances[neighbour] = distances[node] + 1
            queue.append(neighbour)
    return distances


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    addresses = [f"1/2/1_{a}__{b}" for a, b in LINKS] + [None, "", "1/2/1_only"]
    rows = [radio_row(object_address=address) for address in addresses]
    return write_tables(tmp_path_factory.mktemp("network"), radio_feed=rows)


def test_critical_links_are_graph_bridges(spark, folder):
    expected = []
    for a, b in {tuple(sorted(link)) for link in LINKS if link[0] != link[1]}:
        adjacency_without_link = build_adjacency(
            link for link in LINKS if set(link) != {a, b}
        )
        side_a = compute_hop_distances(adjacency_without_link, a)
        side_b = compute_hop_distances(adjacency_without_link, b)
        if b not in side_a:
            expected.append(
                (a, b, len(side_a), len(side_b), min(len(side_a), len(side_b)))
            )
    assert_same_rows(
        collect_sorted_rows(network.single_link_failure_impact(spark, folder)), expected
    )


def test_spurs_are_terminals_outside_two_core(spark, folder):
    adjacency = build_adjacency(LINKS)
    core = set(adjacency)
    while leaves := {tid for tid in core if len(adjacency[tid] & core) < 2}:
        core -= leaves
    expected = []
    for tid in adjacency:
        anchors = [
            (hops, node)
            for node, hops in compute_hop_distances(adjacency, tid).items()
            if node in core
        ]
        hops, anchor = min(anchors, default=(None, None))
        expected.append((tid, tid not in core, anchor, hops))
    assert_same_rows(
        collect_sorted_rows(network.spur_terminals(spark, folder)), expected
    )


def find_hub(adjacency, tid):
    return min(
        compute_hop_distances(adjacency, tid),
        key=lambda node: (-len(adjacency[node]), node),
    )


def find_path_to_hub(adjacency, tid):
    hops = compute_hop_distances(adjacency, find_hub(adjacency, tid))
    hub_path = [tid]
    while hops[hub_path[-1]]:
        hub_path.append(
            min(adjacency[hub_path[-1]], key=lambda node: (hops[node], node))
        )
    return hub_path


def test_connected_components_and_hub_paths_match_bfs(spark, folder):
    adjacency = build_adjacency(LINKS)
    expected_components = []
    expected_paths = []
    for tid in adjacency:
        component = compute_hop_distances(adjacency, tid)
        hub_path = find_path_to_hub(adjacency, tid)
        expected_components.append(
            (tid, min(component), len(component), len(adjacency[tid]))
        )
        expected_paths.append(
            (tid, hub_path[-1], len(hub_path) - 1, [*hub_path, None][1])
        )
    assert_same_rows(
        collect_sorted_rows(network.network_islands(spark, folder)), expected_components
    )
    assert_same_rows(
        collect_sorted_rows(network.hops_from_hub(spark, folder)), expected_paths
    )


def test_reachability_matches_bfs_per_quarter_hour(spark, tmp_path):
    rng = random.Random(9)
    adjacency = build_adjacency(LINKS)
    rows = [
        radio_row(object_address=f"1/2/1_{a}_{b}", time_text="unknown")
        for a, b in LINKS
    ]
    outcomes = defaultdict(list)
    for minutes in range(-90, 90, 15):
        reporting_links = [
            link for link in LINKS if link[0] != link[1] and rng.random() < 0.7
        ]
        down_links = [set(link) for link in reporting_links if rng.random() < 0.25]
        for a, b in reporting_links:
            rows.append(radio_row(minutes, object_address=f"1/2/1_{a}_{b}"))
            if {a, b} in down_links:
                fault = {
                    "object_address": f"1/2/1_{b}_{a}",
                    "failure_description": "Down",
                }
                rows.append(radio_row(minutes + 14, **fault))
        healthy_adjacency = build_adjacency(
            link for link in LINKS if set(link) not in down_links
        )
        for tid in set().union(
            *(compute_hop_distances(adjacency, a) for a, _ in reporting_links)
        ):
            hub_path = find_path_to_hub(adjacency, tid)
            is_blocked = any(set(link) in down_links for link in path(*hub_path))
            is_reachable = hub_path[-1] in compute_hop_distances(healthy_adjacency, tid)
            outcomes[tid, at(minutes).date(), hub_path[-1]].append(
                (is_blocked, is_reachable)
            )

    expected = []
    for key, period_outcomes in outcomes.items():
        n_cut_off = period_outcomes.count((True, False))
        n_rerouted = period_outcomes.count((True, True))
        expected.append(
            (
                *key,
                len(period_outcomes),
                n_cut_off,
                n_rerouted,
                1 - n_cut_off / len(period_outcomes),
            )
        )
    result_df = network.hub_reachability_daily(
        spark, write_tables(tmp_path, radio_feed=rows)
    )
    assert any(row[-2] for row in expected)
    assert_same_rows(collect_sorted_rows(result_df), expected)


def test_search_on_long_chains_converges_in_few_iterations(spark, monkeypatch):
    ids = random.Random(5).sample(range(10**6), 1500)
    chain = ids[:1000]
    leaves = ids[1000:1300]
    parallel_chain = ids[1300:]
    links = [
        *path(*chain),
        *zip(chain[300:], leaves),
        *path(*parallel_chain),
        *zip(chain[800:], parallel_chain),
    ]
    links = [(min(link), max(link)) for link in [*links, (chain[10], chain[200])]]
    arcs_df = graph.to_arcs(make_df(spark, "a bigint, b bigint", links))

    materialized_dfs = []
    materialize = graph.materialized
    monkeypatch.setattr(
        graph, "materialized", lambda df: materialized_dfs.append(df) or materialize(df)
    )
    result_df = graph.find_nearest_seeds(
        arcs_df, make_df(spark, "node bigint, rank bigint", [(chain[0], 0)])
    )

    expected = compute_hop_distances(build_adjacency(links), chain[0])
    assert dict(collect_sorted_rows(result_df.select("node", "hops"))) == expected
    assert max(expected.values()) > 800 and len(materialized_dfs) < 45


def test_reachability_searches_only_subtrees_disconnected_by_faults(
    spark, tmp_path, monkeypatch
):
    links = [*path("hub", "a", "b", "hub"), *(("hub", f"leaf{i}") for i in range(50))]
    rows = [radio_row(object_address=f"1/2/1_{a}_{b}") for a, b in links]
    fault = {"object_address": "1/2/1_hub_a", "failure_description": "Down"}
    rows += [radio_row(15 * period, **fault) for period in range(96)]

    searched_dfs, original_to_arcs = [], graph.to_arcs
    monkeypatch.setattr(
        graph,
        "to_arcs",
        lambda *args: searched_dfs.append(args[0]) or original_to_arcs(*args),
    )
    result_df = network.hub_reachability_daily(
        spark, write_tables(tmp_path, radio_feed=rows)
    )

    affected_df = result_df.filter("n_periods <> 96 OR n_cut_off + n_rerouted > 0")
    assert collect_sorted_rows(affected_df) == [
        ("a", at(0).date(), "hub", 96, 0, 96, 1.0)
    ]
    assert max(links_df.count() for links_df in searched_dfs) == 96
