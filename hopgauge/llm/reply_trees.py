"""Flatten reply trees into conversations using only built-in Spark functions.

Messages have ``tree_id``, ``message_id``, ``parent_id``, ``role``, ``text`` and ``score``.
Ancestors are resolved by pointer jumping: each self-join doubles the distance covered, so a thread
of n messages needs about log2(n) joins. These joins carry only ids; text is joined back for the
selected branches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from hopgauge.functions import named_columns
from hopgauge.llm.chat_template import format_turns
from hopgauge.llm.documents import checkpoint_to_parquet
from hopgauge.operators.lookups import look_up

_NODE_KEYS = ["tree_id", "message_id"]
_BRANCH_KEYS = ["tree_id", "leaf_id"]


def format_reply_trees(
    messages: DataFrame, branches_per_tree: int | None = 1
) -> DataFrame:
    """Format each tree's top-ranked root-to-leaf paths (all if ``None``), one row per path.

    The result has ``tree_id``, ``leaf_id``, ``branch_rank`` (1-based), ``branch_score``, and the
    ``formatted`` and ``loss_spans`` columns from ``format_turns``. A branch's score is the mean of
    its message scores, ignoring nulls and NaN. Unscored branches rank last, and ties are broken by
    the smaller leaf id.

    A message with a null or missing parent is a root. Messages with a null id, or whose ancestors
    form a cycle, are dropped. Duplicate ids keep the first row ordered by parent, role, text and
    score. Messages with a null ``tree_id`` form one tree. Empty input gives an empty result.
    """
    content_expr = (
        "min(struct(parent_id, role, text, nanvl(double(score), NULL) AS score))"
    )
    nodes = checkpoint_to_parquet(
        messages.filter("message_id IS NOT NULL")
        .groupBy(*_NODE_KEYS)
        .agg(*named_columns(content=content_expr))
        .select(*_NODE_KEYS, "content.*")
    )
    paths = checkpoint_to_parquet(enumerate_branch_paths(nodes))
    rank_expr = (
        "row_number() OVER (PARTITION BY tree_id ORDER BY branch_score DESC, leaf_id)"
    )
    branches = (
        look_up(paths, nodes.select(*_NODE_KEYS, "score"), _NODE_KEYS)
        .groupBy(*_BRANCH_KEYS)
        .agg(*named_columns(branch_score=_deterministic_mean("score")))
        .selectExpr("*", f"{rank_expr} AS branch_rank")
    )
    if branches_per_tree is not None:
        branches = branches.filter(f"branch_rank <= {branches_per_tree}")
    turns = look_up(
        look_up(paths, branches, _BRANCH_KEYS),
        nodes.select(*_NODE_KEYS, "role", "text"),
        _NODE_KEYS,
    )
    branch_columns = [*_BRANCH_KEYS, "branch_rank", "branch_score"]
    return format_turns(turns.selectExpr("*", "-height AS position"), branch_columns)


def _deterministic_mean(column: str) -> str:
    """Build a SQL mean that sums in sorted order, so rounding and ties are reproducible."""
    sum_expr = (
        f"aggregate(sort_array(collect_list({column})), 0D, (total, x) -> total + x)"
    )
    return f"try_divide({sum_expr}, count({column}))"


def enumerate_branch_paths(nodes: DataFrame) -> DataFrame:
    """Return a ``tree_id``, ``leaf_id``, ``message_id`` row per message on each root-to-leaf path.

    ``height`` is the distance from the leaf. ``nodes`` must have one row per message.
    """
    node_ids = nodes.select(*_NODE_KEYS)
    parents = nodes.selectExpr(
        "tree_id", "message_id AS child", "parent_id AS message_id"
    )
    ancestors = checkpoint_to_parquet(
        look_up(
            parents.filter("message_id IS NOT NULL"), node_ids, _NODE_KEYS, "left_semi"
        ).selectExpr("tree_id", "child AS message_id", "message_id AS ancestor")
    )
    leaves = look_up(
        node_ids,
        ancestors.select("tree_id", "ancestor").toDF(*_NODE_KEYS).distinct(),
        _NODE_KEYS,
        "anti",
    )
    # Table k maps each message to its ancestor 2**k levels up. The tables shrink until only
    # messages in or below a cycle remain, since those never reach a root.
    ancestor_tables = []
    row_count = ancestors.count()
    prev_row_count = None
    while row_count not in (0, prev_row_count):
        ancestor_tables.append(ancestors)
        next_ancestors = look_up(
            ancestors,
            ancestors.toDF("tree_id", "ancestor", "above"),
            ["tree_id", "ancestor"],
        )
        ancestors = checkpoint_to_parquet(
            next_ancestors.selectExpr(*_NODE_KEYS, "above AS ancestor")
        )
        row_count, prev_row_count = ancestors.count(), row_count
    paths = look_up(leaves, ancestors, _NODE_KEYS, "anti").selectExpr(
        "tree_id", "message_id AS leaf_id", "message_id", "0L AS height"
    )
    # Join the most distant ancestors first to keep the intermediate results small.
    for level, ancestors in reversed(list(enumerate(ancestor_tables))):
        stack_expr = f"stack(2, message_id, height, ancestor, height + {2**level}L)"
        paths = (
            look_up(paths, ancestors, _NODE_KEYS, "left")
            .selectExpr(*_BRANCH_KEYS, f"{stack_expr} AS (message_id, height)")
            .filter("message_id IS NOT NULL")
        )
    return paths


def convert_turns_to_reply_trees(turns: DataFrame) -> DataFrame:
    """Convert rows of ``conv_id``, ``turn``, ``role`` and ``text`` to single-branch reply trees.

    Rows are ordered by turn, role and text, with nulls last, and each row's parent is the previous
    row. Duplicate rows are kept.
    """
    order_by = "turn NULLS LAST, role NULLS LAST, text NULLS LAST"
    position_expr = f"row_number() OVER (PARTITION BY conv_id ORDER BY {order_by})"
    return turns.selectExpr(
        "conv_id AS tree_id", f"{position_expr} AS message_id", "role", "text"
    ).selectExpr("*", "nullif(message_id - 1, 0) AS parent_id", "double(NULL) AS score")
