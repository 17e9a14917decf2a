"""Graph analytics on the radio network, with terminals and links parsed from radio addresses."""

from __future__ import annotations

from pyspark.sql import DataFrame

from hopgauge.analytics.faults import IS_FAULT
from hopgauge.analytics.levels import FADE_DEPTH_DB
from hopgauge.functions import clock, named_columns
from hopgauge.operators import graph
from hopgauge.operators.lookups import look_up, look_up_salted, never_broadcast
from hopgauge.operators.readings import (
    LINK_KEY,
    FIRST_LAST_SEEN_AGGS,
    extract_link_rows,
    filter_valid_timestamps,
    with_fade_depth,
)
from hopgauge.session import materialized, run_concurrently

# Half a day has 48 quarter hours, which fit in a single 64-bit mask.
_HALF_DAY = clock.DAY // 2
_TREE_POSITION_COLUMNS = ["branch", "hops"]


def link_inventory(radio: DataFrame) -> DataFrame:
    """Return every link in the raw radio feed, with row counts for each endpoint."""
    address_stats = (
        radio.selectExpr(
            "object_address", f"{clock.try_parse_time('time_text')} AS datetime_key"
        )
        .groupBy("object_address")
        .agg(*named_columns(n_rows="count(*)", **FIRST_LAST_SEEN_AGGS))
    )
    return (
        extract_link_rows(address_stats)
        .groupBy(*LINK_KEY)
        .agg(
            *named_columns(
                n_rows_a="sum(IF(is_end_a, n_rows, 0))",
                n_rows_b="sum(IF(is_end_a, 0, n_rows))",
                both_ends="any(is_end_a) AND any(NOT is_end_a)",
                n_addresses="count(*)",
                first_seen="min(first_seen)",
                last_seen="max(last_seen)",
            )
        )
    )


def build_terminal_graph(radio: DataFrame) -> DataFrame:
    """Build the terminal ``arcs`` used by the functions below, deduplicating parallel links."""
    links = extract_link_rows(radio.select("object_address").distinct())
    return graph.to_arcs(links.selectExpr("tid_a AS a", "tid_b AS b"))


def find_islands(arcs: DataFrame) -> DataFrame:
    """Label each terminal with its connected component (island), identified by its minimum tid."""
    terminals = graph.build_shortest_path_tree(arcs, n_neighbours="count(*)").select(
        "node", "hub", "n_neighbours"
    )
    components = terminals.groupBy("hub").agg(
        *named_columns(island="min(node)", island_size="count(*)")
    )
    return look_up(terminals, components, ["hub"]).selectExpr(
        "node AS tid", "island", "island_size", "n_neighbours"
    )


def compute_hops_from_hub(arcs: DataFrame) -> DataFrame:
    """Return each terminal's hop count and next hop to its island's highest-degree terminal."""
    return graph.build_shortest_path_tree(arcs).toDF(
        "tid", "hub_tid", "hops", "next_hop"
    )


def find_critical_links(arcs: DataFrame) -> DataFrame:
    """Find bridges (links whose removal splits an island) and count the terminals on each side.

    A bridge is the only link leaving a subtree of the shortest-path tree. Each link is assigned a
    128-bit fingerprint. XORing the fingerprints over all link endpoints in a subtree cancels the
    internal links, so the result equals the parent link's fingerprint if and only if no other
    link leaves the subtree.
    """

    def fingerprint(hash_column: str, other_end: str) -> str:
        return f"xxhash64('{hash_column}', least(node, {other_end}), greatest(node, {other_end}))"

    hash_columns = ("upper_half", "lower_half")
    tree = graph.build_shortest_path_tree(
        arcs,
        size="1L",
        **{name: f"bit_xor({fingerprint(name, 'neighbour')})" for name in hash_columns},
    )
    subtrees = graph.aggregate_subtrees(
        tree, size="sum", **dict.fromkeys(hash_columns, "bit_xor")
    )
    island_sizes = subtrees.filter("parent IS NULL").selectExpr(
        "hub", "size AS island_size"
    )
    is_bridge = " AND ".join(
        f"{name} = {fingerprint(name, 'parent')}" for name in hash_columns
    )
    bridges = subtrees.filter(f"parent IS NOT NULL AND {is_bridge}")
    return look_up(bridges, island_sizes, ["hub"]).selectExpr(
        "least(node, parent) AS tid_a",
        "greatest(node, parent) AS tid_b",
        "IF(node < parent, size, island_size - size) AS n_side_a",
        "IF(node < parent, island_size - size, size) AS n_side_b",
        "least(size, island_size - size) AS n_cut_off",
    )


def classify_spur_terminals(arcs: DataFrame) -> DataFrame:
    """Classify terminals as spur or core (on or between rings), and find each spur's anchor.

    Removing a link splits the shortest-path tree in two. A side with n terminals is a spur if and
    only if its degrees sum to 2n - 1, which means it has no cycle and no other outgoing link.
    Links with no spur on either side form the core.
    """
    tree = graph.build_shortest_path_tree(arcs, surplus="count(*) - 2")
    subtrees = graph.aggregate_subtrees(tree, surplus="sum")
    island_totals = subtrees.filter("parent IS NULL").selectExpr(
        "hub", "surplus AS island_surplus"
    )
    core_links = look_up(
        subtrees.filter("parent IS NOT NULL"), island_totals, ["hub"]
    ).filter("surplus >= 0 AND island_surplus - surplus >= 0")
    core_nodes = core_links.selectExpr(
        "explode(array(node, parent)) AS node", "0 AS rank"
    ).distinct()
    return subtrees.join(
        graph.find_nearest_seeds(arcs, core_nodes), "node", "left"
    ).selectExpr(
        "node AS tid",
        "NOT (hops <=> 0) AS on_spur",
        "seed AS anchor_tid",
        "hops AS spur_hops",
    )


def compute_hub_reachability(radio: DataFrame) -> DataFrame:
    """Count, per terminal and day, the 15-minute periods in which faults isolated or rerouted it.

    A period counts for a terminal if any link in its island reported. A link is down if either
    endpoint reported a fault. Down links split the shortest-path tree into components whose
    terminals share the same reachability, so the search runs on components instead of terminals.
    Each cut stores the status delta between the components below and above it, and a terminal's
    daily total is the sum of the deltas along its path to the hub.
    """
    (tree, links, paths), status_masks = run_concurrently(
        radio.sparkSession,
        lambda: _build_topology(radio),
        lambda: materialized(_build_link_status_masks(radio)),
    )
    link_states = look_up(status_masks, never_broadcast(links), LINK_KEY)
    period_start = clock.add_seconds("half_day", f"quarter * {clock.QUARTER_HOUR}")
    down_links = materialized(
        link_states.filter("down <> 0")
        .selectExpr(
            "*",
            f"explode(sequence(0, {_HALF_DAY // clock.QUARTER_HOUR - 1})) AS quarter",
        )
        .filter("bit_get(down, quarter) = 1")
        .selectExpr(*LINK_KEY, "child", f"{period_start} AS period")
    )
    daily_periods = (
        link_states.groupBy("hub", "half_day")
        .agg(*named_columns(n_periods="bit_count(bit_or(reported))"))
        .groupBy("hub", *named_columns(event_date=clock.to_date("half_day")))
        .agg(*named_columns(n_periods="sum(n_periods)"))
    )
    disruptions = _aggregate_daily_disruptions(
        _compute_tree_cuts(down_links, links.filter("child IS NULL"), paths), paths
    )
    return (
        look_up_salted(tree, daily_periods, ["hub"], spread_by="node")
        .join(never_broadcast(disruptions), ["node", "event_date"], "left")
        .selectExpr(
            "node AS tid",
            "event_date",
            "hub AS hub_tid",
            "n_periods",
            "coalesce(n_blocked - n_rerouted, 0) AS n_cut_off",
            "coalesce(n_rerouted, 0) AS n_rerouted",
        )
        .selectExpr("*", "(n_periods - n_cut_off) / n_periods AS availability")
    )


def _build_topology(radio: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return the shortest-path tree, all links and the tree's heavy-path decomposition.

    For tree links, ``child`` is the endpoint farther from the hub.
    """
    arcs = build_terminal_graph(radio)
    tree = materialized(graph.build_shortest_path_tree(arcs))
    links = materialized(
        look_up(arcs.filter("length = 1"), never_broadcast(tree), ["node"])
        .groupBy(
            *named_columns(tid_a="least(node, target)", tid_b="greatest(node, target)"),
            "hub",
        )
        .agg(*named_columns(child="max(node) FILTER (WHERE parent = target)"))
    )
    return tree, links, graph.decompose_heavy_paths(tree)


def _build_link_status_masks(radio: DataFrame) -> DataFrame:
    """Build ``reported`` and ``down`` masks per link and ``half_day``, one bit per quarter hour."""
    quarter_index = f"pmod({clock.to_epoch_seconds('datetime_key')}, {_HALF_DAY}) DIV {clock.QUARTER_HOUR}"
    address_masks = (
        filter_valid_timestamps(radio)
        .selectExpr("*", f"shiftleft(1L, int({quarter_index})) AS bit")
        .groupBy(
            "object_address",
            *named_columns(half_day=clock.floor_time("datetime_key", _HALF_DAY)),
        )
        .agg(
            *named_columns(
                reported="bit_or(bit)", down=f"bit_or(IF({IS_FAULT}, bit, 0))"
            )
        )
    )
    mask_aggs = named_columns(reported="bit_or(reported)", down="bit_or(down)")
    return (
        extract_link_rows(address_masks).groupBy(*LINK_KEY, "half_day").agg(*mask_aggs)
    )


def _forward_fill_branch(df: DataFrame, time_column: str) -> DataFrame:
    """Forward-fill each row down its branch until the next row with the same ``time_column``."""
    next_hops = f"lead(hops) OVER (PARTITION BY branch, {time_column} ORDER BY hops)"
    return df.selectExpr(
        "*", f"coalesce({next_hops} - 1, end_hops) AS last_hops"
    ).selectExpr(
        "* EXCEPT (hops, last_hops, end_hops)",
        "explode(sequence(hops, last_hops)) AS hops",
    )


def _compute_tree_cuts(
    down_links: DataFrame, ring_links: DataFrame, paths: DataFrame
) -> DataFrame:
    """Compute the status delta across each down tree link (cut) for each period.

    A component is identified by its root terminal. ``n_blocked`` is 1 for cuts with no other cut
    between them and the hub. ``n_rerouted`` is 1 if only the component below the cut is rerouted,
    and -1 if only the component above it is.
    """
    child_positions = paths.filter("is_own").withColumnRenamed("node", "child")
    cuts = look_up(
        down_links.filter("child IS NOT NULL"),
        never_broadcast(child_positions),
        ["child"],
    )
    component_roots = cuts.selectExpr(
        *_TREE_POSITION_COLUMNS,
        "end_hops",
        "period",
        "struct(hops, child AS tid) AS top",
    )
    below_cuts = never_broadcast(
        materialized(_forward_fill_branch(component_roots, "period"))
    )
    positions = never_broadcast(paths.select("node", *_TREE_POSITION_COLUMNS))

    def component_key(endpoint: str) -> str:
        return f"struct(period, coalesce((max(top) FILTER (WHERE node = {endpoint})).tid, hub) AS tid)"

    ring_endpoints = ring_links.selectExpr(
        *LINK_KEY, "hub", "explode(array(tid_a, tid_b)) AS node"
    )
    backup_links = materialized(
        look_up(ring_endpoints, positions, ["node"])
        .join(below_cuts, _TREE_POSITION_COLUMNS)
        .groupBy(*LINK_KEY, "hub", "period")
        .agg(*named_columns(a=component_key("tid_a"), b=component_key("tid_b")))
        .filter("a <> b")
        .join(
            never_broadcast(down_links.filter("child IS NULL")),
            [*LINK_KEY, "period"],
            "left_anti",
        )
    )
    hubs = backup_links.selectExpr(
        "struct(period, hub AS tid) AS node", "0 AS rank"
    ).distinct()
    reachable = graph.find_nearest_seeds(graph.to_arcs(backup_links), hubs).selectExpr(
        "node.*", "1 AS n"
    )
    reachable = never_broadcast(reachable)

    cut_key = ["period", "child"]
    parents = down_links.filter("child IS NOT NULL").selectExpr(
        *cut_key, "IF(child = tid_a, tid_b, tid_a) AS node"
    )
    nested_cuts = (
        look_up(parents, positions, ["node"])
        .join(below_cuts, [*_TREE_POSITION_COLUMNS, "period"])
        .groupBy(*cut_key)
        .agg(*named_columns(tid="max(top).tid"))
        .join(reachable, ["period", "tid"], "left")
        .selectExpr(*cut_key, "coalesce(n, 0) AS n_above")
    )
    return (
        cuts.join(reachable.toDF(*cut_key, "n_below"), cut_key, "left")
        .join(never_broadcast(nested_cuts), cut_key, "left")
        .selectExpr(
            *_TREE_POSITION_COLUMNS,
            "end_hops",
            "period",
            "int(n_above IS NULL) AS n_blocked",
            "coalesce(n_below, 0) - coalesce(n_above, 0) AS n_rerouted",
        )
    )


def _aggregate_daily_disruptions(cuts: DataFrame, paths: DataFrame) -> DataFrame:
    """Sum the ``_compute_tree_cuts`` deltas along each terminal's path to the hub, per day.

    Terminals with no cut on their path that day are omitted.
    """
    sum_exprs = {name: f"sum({name})" for name in ("n_blocked", "n_rerouted")}
    branch_window = "OVER (PARTITION BY branch, event_date ORDER BY hops)"
    running_totals = (
        cuts.groupBy(
            *_TREE_POSITION_COLUMNS,
            "end_hops",
            *named_columns(event_date=clock.to_date("period")),
        )
        .agg(*named_columns(**sum_exprs))
        .selectExpr(
            f"* EXCEPT ({', '.join(sum_exprs)})",
            *(f"{sql} {branch_window} AS {name}" for name, sql in sum_exprs.items()),
        )
    )
    return (
        paths.join(
            never_broadcast(_forward_fill_branch(running_totals, "event_date")),
            _TREE_POSITION_COLUMNS,
        )
        .groupBy("node", "event_date")
        .agg(*named_columns(**sum_exprs))
    )


def fade_clusters(levels: DataFrame, depth_db: float = FADE_DEPTH_DB) -> DataFrame:
    """Find connected components of fading links per hour. Large clusters suggest weather.

    All hours are processed together as a single graph whose nodes are (hour, terminal) pairs.
    """
    hour = clock.floor_time("datetime_key", clock.HOUR)
    fading_links = materialized(
        extract_link_rows(with_fade_depth(levels).filter(f"depth >= {depth_db}"))
        .groupBy(
            *named_columns(
                **{end: f"struct({hour} AS hour, tid_{end} AS tid)" for end in "ab"}
            )
        )
        .agg(*named_columns(depth="max(depth)"))
    )
    endpoints = fading_links.selectExpr("explode(array(a, b)) AS node", "depth")
    terminals = endpoints.groupBy("node").agg(
        *named_columns(n_ends="count(*)", depth="max(depth)")
    )
    return (
        terminals.join(
            never_broadcast(graph.find_nearest_hubs(graph.to_arcs(fading_links))),
            "node",
        )
        .groupBy("hub")
        .agg(
            *named_columns(
                hour_start="min(node.hour)",
                cluster_tid="min(node.tid)",
                n_terminals="count(*)",
                n_links="sum(n_ends) DIV 2",
                max_depth="max(depth)",
            )
        )
        .drop("hub")
    )
