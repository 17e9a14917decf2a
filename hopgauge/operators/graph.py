"""Shortest paths and subtree aggregates on an undirected graph, using iterative joins.

A graph is a table of distinct ``links`` between nodes ``a`` and ``b``, with ``a < b``. Node IDs
may be of any orderable type. Each iteration is materialized to shared storage, which truncates
the query plan and lets a job survive executor loss. Broadcast joins are avoided because they
would repeatedly collect the whole graph on the driver.
"""

from __future__ import annotations

import itertools

from pyspark.sql import DataFrame, Observation

from hopgauge.functions import named_columns
from hopgauge.operators.lookups import look_up, never_broadcast
from hopgauge.session import cached, materialized

_STEPS_PER_PASS = 4
_PASSES_BEFORE_SHORTCUTS = 2
_SHORTCUT_LEVELS_PER_PASS = 2
# Contracting a node connects all its neighbours pairwise, so only low-degree nodes are contracted.
_MAX_BYPASSED_DEGREE = 6


def to_arcs(links: DataFrame, length: str = "1") -> DataFrame:
    """Materialize links as directed arcs from ``node`` to ``target``, one in each direction.

    ``length`` is a SQL expression for the edge weight and must be positive. Each node also gets
    a zero-length self-loop so that it retains its own label during propagation.
    """
    arcs_sql = f"stack(4, a, b, {length}, b, a, {length}, a, a, 0, b, b, 0) AS (node, target, length)"
    return materialized(links.selectExpr(arcs_sql).distinct())


def find_nearest_seeds(arcs: DataFrame, seeds: DataFrame) -> DataFrame:
    """Return the best ``seed`` and its distance in ``hops`` for each ``node`` that can reach one.

    Seeds are ordered by lowest ``rank``, then fewest hops, then smallest ID. Label propagation
    runs until convergence. Radio networks contain long chains, so if convergence is slow, nodes
    are contracted to add shortcut edges. This keeps the number of iterations logarithmic in the
    chain length.
    """
    labels = seeds.selectExpr("node", "struct(rank, 0 AS hops, node AS seed) AS label")
    arcs = arcs.selectExpr("*", "length > 0 AS in_skeleton")
    can_contract = True
    for iteration in itertools.count(1):
        for _ in range(_STEPS_PER_PASS):
            labels = _propagate_labels(arcs, labels)
        labels, n_changed = _checkpoint_and_count(labels, "has_changed")
        if not n_changed:
            return labels.selectExpr("node", "label.seed", "label.hops")
        for level in range(
            _SHORTCUT_LEVELS_PER_PASS if iteration > _PASSES_BEFORE_SHORTCUTS else 0
        ):
            if can_contract:
                with cached(
                    _select_independent_set(arcs, salt=f"{iteration}, {level}")
                ) as independent_set:
                    arcs, can_contract = _checkpoint_and_count(
                        _contract_nodes(arcs, independent_set), "bypassed"
                    )


def _checkpoint_and_count(rows: DataFrame, flag_column: str) -> tuple[DataFrame, int]:
    observation = Observation()
    materialized_df = materialized(
        rows.observe(observation, *named_columns(n=f"count_if({flag_column})")).drop(
            flag_column
        )
    )
    return materialized_df, observation.get["n"]


def _propagate_labels(arcs: DataFrame, labels: DataFrame) -> DataFrame:
    candidate_label = (
        "struct(label.rank AS rank, label.hops + length AS hops, label.seed AS seed)"
    )
    return (
        look_up(arcs, never_broadcast(labels), ["node"])
        .groupBy("target")
        .agg(
            *named_columns(
                best=f"min({candidate_label})",
                own="min(label) FILTER (WHERE length = 0)",
            )
        )
        .selectExpr(
            "target AS node", "best AS label", "NOT (best <=> own) AS has_changed"
        )
    )


def _get_overlay_graph(arcs: DataFrame) -> DataFrame:
    """Return the arcs between nodes that have not been contracted yet."""
    return arcs.filter("in_skeleton").select("node", "target", "length")


def _select_independent_set(arcs: DataFrame, salt: str) -> DataFrame:
    """Select non-adjacent low-degree nodes: those that sort before all their neighbours."""
    overlay = _get_overlay_graph(arcs)
    priority_sql = (
        f"struct(count(*) AS degree, xxhash64(node, {salt}) AS lot, node AS id)"
    )
    priorities = (
        overlay.groupBy("node")
        .agg(*named_columns(turn=priority_sql))
        .withColumnRenamed("node", "target")
    )
    return (
        look_up(overlay, never_broadcast(priorities), ["target"])
        .groupBy("node")
        .agg(
            *named_columns(
                is_drawn=f"count(*) <= {_MAX_BYPASSED_DEGREE} AND {priority_sql} < min(turn)"
            )
        )
        .filter("is_drawn")
    )


def _contract_nodes(arcs: DataFrame, independent_set: DataFrame) -> DataFrame:
    """Remove ``independent_set`` from the overlay graph, adding shortcuts between its neighbours.

    Each shortcut has the length of the path it replaces, so distances are preserved. The arcs of
    a contracted node leave the overlay graph but are still used for label propagation.
    """
    independent_set = never_broadcast(independent_set)
    outgoing_arcs = _get_overlay_graph(arcs).join(independent_set, "node", "left_semi")
    shortcuts = (
        outgoing_arcs.join(
            never_broadcast(outgoing_arcs.toDF("node", "start", "lead_in")), "node"
        )
        .filter("start <> target")
        .selectExpr(
            "start AS node",
            "target",
            "lead_in + length AS length",
            "true AS in_skeleton",
        )
    )
    is_contracted = "count(coalesce(is_drawn, target_is_drawn)) > 0"
    return (
        arcs.join(independent_set, "node", "left")
        .join(independent_set.toDF("target", "target_is_drawn"), "target", "left")
        .unionByName(shortcuts, allowMissingColumns=True)
        .groupBy("node", "target")
        .agg(
            *named_columns(
                length="min(length)",
                in_skeleton=f"any(in_skeleton) AND NOT {is_contracted}",
                bypassed=is_contracted,
            )
        )
    )


def find_nearest_hubs(arcs: DataFrame) -> DataFrame:
    """Return each ``node`` with the ``hub`` of its connected component and the ``hops`` to it.

    The hub is the node with the highest degree, with ties broken by smallest ID.
    """
    ranks = arcs.groupBy("node").agg(
        *named_columns(rank="struct(-count(*) AS fewer, node AS id)")
    )
    return find_nearest_seeds(arcs, ranks).withColumnRenamed("seed", "hub")


def build_shortest_path_tree(arcs: DataFrame, **node_aggregates: str) -> DataFrame:
    """Build a shortest-path tree per hub: each ``node`` with its ``hub``, ``hops`` and ``parent``.

    The parent is the smallest neighbour that is one hop closer to the hub. ``node_aggregates``
    are extra aggregates over a node's links and can refer to the other endpoint as ``neighbour``.
    """
    links = look_up(
        arcs.filter("length = 1"), never_broadcast(find_nearest_hubs(arcs)), ["node"]
    )
    return (
        links.selectExpr("target AS node", "node AS neighbour", "hub", "hops")
        .groupBy("node", "hub")
        .agg(
            *named_columns(
                hops="IF(node = hub, 0, min(hops) + 1)",
                parent="IF(node = hub, NULL, min(struct(hops, neighbour)).neighbour)",
                **node_aggregates,
            )
        )
    )


def aggregate_subtrees(tree: DataFrame, **agg_functions: str) -> DataFrame:
    """Replace columns of a ``build_shortest_path_tree`` result with their subtree aggregates.

    Uses pointer jumping, so each iteration doubles the depth covered. ``agg_functions`` maps each
    column to its aggregate function, such as ``sum`` or ``bit_xor``.
    """
    tree_columns = ["hub", "parent", "ancestor"]
    active_flag_sql = "ancestor IS NOT NULL AS climbs"
    initial_state = tree.selectExpr(
        "node", "hub", "parent", "parent AS ancestor", *agg_functions
    )
    state, n_active = _checkpoint_and_count(
        initial_state.selectExpr("*", active_flag_sql), "climbs"
    )
    while n_active:
        # Exclude nodes that have reached the hub; their shared null key would skew the join.
        active_nodes = state.filter("ancestor IS NOT NULL")
        contributions = active_nodes.selectExpr("ancestor AS node", *agg_functions)
        ancestors = never_broadcast(
            active_nodes.selectExpr("node AS ancestor", "ancestor AS further")
        )
        next_ancestors = look_up(active_nodes, ancestors, ["ancestor"]).selectExpr(
            "node", "further AS ancestor"
        )
        agg_exprs = {
            name: f"{function}({name})" for name, function in agg_functions.items()
        }
        next_state = (
            state.drop("ancestor")
            .unionByName(contributions, allowMissingColumns=True)
            .unionByName(next_ancestors, allowMissingColumns=True)
            .groupBy("node")
            .agg(
                *named_columns(
                    **{name: f"max({name})" for name in tree_columns}, **agg_exprs
                )
            )
        )
        state, n_active = _checkpoint_and_count(
            next_state.selectExpr("*", active_flag_sql), "climbs"
        )
    return state.drop("ancestor")


def decompose_heavy_paths(tree: DataFrame) -> DataFrame:
    """Split a shortest-path tree into heavy paths and list those between each ``node`` and its hub.

    A heavy path (``branch``) is identified by its top node and follows the largest subtrees down
    to depth ``end_hops``, so any route to the hub uses at most O(log n) branches. The route covers
    each branch from its top down to depth ``hops``; ``is_own`` marks the node's own branch.
    """
    subtree_sizes = aggregate_subtrees(tree.selectExpr("*", "1L AS size"), size="sum")
    heavy_children = (
        subtree_sizes.filter("parent IS NOT NULL")
        .groupBy("parent")
        .agg(*named_columns(node="max(struct(size, node)).node"))
        .selectExpr("node", "true AS is_heir")
    )
    initial_state = tree.join(
        never_broadcast(heavy_children), "node", "left"
    ).selectExpr(
        "node",
        "hops",
        "parent AS ancestor",
        "IF(is_heir, array(), array(struct(node, hops))) tops",
    )
    active_flag_sql = "ancestor IS NOT NULL AS climbs"
    state, n_active = _checkpoint_and_count(
        initial_state.selectExpr("*", active_flag_sql), "climbs"
    )
    while n_active:
        ancestors = state.selectExpr(
            "node AS ancestor", "ancestor AS further", "tops AS higher"
        )
        next_ancestors = look_up(
            state.filter("ancestor IS NOT NULL"),
            never_broadcast(ancestors),
            ["ancestor"],
        )
        next_state = state.filter("ancestor IS NULL").union(
            next_ancestors.selectExpr("node", "hops", "further", "concat(tops, higher)")
        )
        state, n_active = _checkpoint_and_count(
            next_state.selectExpr("*", active_flag_sql), "climbs"
        )
    path_segments = state.selectExpr("*", "posexplode(tops) AS (turn, top)").selectExpr(
        "node",
        "top.node AS branch",
        "coalesce(get(tops, turn - 1).hops - 1, hops) AS hops",
        "turn = 0 AS is_own",
    )
    branch_ends = path_segments.groupBy("branch").agg(
        *named_columns(end_hops="max(hops)")
    )
    return materialized(
        look_up(path_segments, never_broadcast(branch_ends), ["branch"])
    )
