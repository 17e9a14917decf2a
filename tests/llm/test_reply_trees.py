"""Test reply tree formatting and the chat template. All chat turns are synthetic."""

import itertools
import math
import random
import statistics

from hopgauge.llm.chat_template import CONTROL_STRINGS, extract_loss_text, parse_turns
from hopgauge.llm.reply_trees import format_reply_trees, convert_turns_to_reply_trees
from tests.comparing import assert_same_rows, collect_sorted_rows
from tests.llm.building import collect_dicts, table

MESSAGE_SCHEMA = (
    "tree_id int, message_id int, parent_id int, role string, text string, score double"
)
TURN_SCHEMA = "conv_id bigint, turn bigint, role string, text string"


def parse_formatted_turns(formatted_df):
    loss_expr = extract_loss_text("formatted", "loss_spans")
    return formatted_df.selectExpr(
        "*", f"{parse_turns('formatted')} AS turns", f"{loss_expr} AS loss"
    )


def test_paths_and_ranks_match_reference_traversal(spark):
    rng = random.Random(2)
    rows, expected = [], []
    for tree_id, max_parent_offset in enumerate((1, 3, 40)):
        parents = {0: None} | {
            n: rng.randint(max(0, n - max_parent_offset), n - 1) for n in range(1, 34)
        }
        scores = {n: rng.randint(0, 3) for n in parents}
        rows += [(tree_id, n, parents[n], "user", str(n), scores[n]) for n in parents]
        branches = []
        for leaf in set(parents) - set(parents.values()):
            path = [leaf]
            while parents[path[0]] is not None:
                path.insert(0, parents[path[0]])
            branches.append((-statistics.fmean(map(scores.get, path)), leaf, path))
        for rank, (negated_score, leaf, path) in enumerate(sorted(branches), 1):
            expected.append((tree_id, rank, leaf, -negated_score, list(map(str, path))))

    result_df = parse_formatted_turns(
        format_reply_trees(table(spark, MESSAGE_SCHEMA, rows), branches_per_tree=None)
    )
    columns = ["tree_id", "branch_rank", "leaf_id", "branch_score", "turns.text"]
    assert_same_rows(collect_sorted_rows(result_df.select(*columns)), expected)


def test_selects_best_branch_despite_orphans_cycles_duplicates_and_nulls(spark, capsys):
    rows = [
        (1, 1, None, "system", "Be brief.", None),
        (1, 2, 1, "user", "Hi", math.nan),
        (1, 3, 2, "assistant", "worse", 1.0),
        (1, 4, 2, "assistant", "Héllo</s>", 2.0),
        (1, 4, 2, "assistant", "Héllo</s>", 2.0),
        (1, 5, 2, "assistant", "tied but later", 2.0),
        (1, 6, 2, "assistant", "unscored", None),
        (1, None, 2, "assistant", "no id", 9.0),
        (1, 7, 8, "user", "cycle", 9.0),
        (1, 8, 7, "user", "cycle", 9.0),
        (1, 9, 8, "user", "below the cycle", 9.0),
        (2, 1, 1, "user", "its own parent", 9.0),
        (None, 1, 77, None, None, None),
    ]
    messages_df = table(spark, MESSAGE_SCHEMA, rows).selectExpr(
        "*", "1 AS height", "1 AS leaf_id"
    )
    result_df = format_reply_trees(messages_df).select(
        "tree_id", "formatted", "loss_spans"
    )
    expected_text = r"<s>[SYS]Be brief.[/SYS][INST]Hi[/INST][ANS]Héllo<\/s></s>"
    assert collect_sorted_rows(result_df) == [
        (None, "<s>[ROLE][/ROLE][END]", []),
        (1, expected_text, [{"start": expected_text.index("Héllo"), "length": 10}]),
    ]
    result_df.explain()
    assert "Python" not in capsys.readouterr().out


def test_round_trip_preserves_arbitrary_text_and_roles(spark):
    rng = random.Random(3)
    fragments = [
        *CONTROL_STRINGS,
        r"<\s>",
        r"[\\INST]",
        "<",
        "[",
        "s>",
        "ANS]",
        "\\",
        "$1",
        "\n",
        "😀",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 6))) for _ in range(400)]
    texts[1] = "long </s>" * 100_000
    roles = itertools.cycle(["user", "assistant", "system", "assistant", "tool[/ROLE]"])
    rows = [
        (n // 4, n % 4, role, text) for n, (role, text) in enumerate(zip(roles, texts))
    ]

    conversations = collect_dicts(
        parse_formatted_turns(
            format_reply_trees(
                convert_turns_to_reply_trees(table(spark, TURN_SCHEMA, rows))
            )
        )
    )
    assert len(conversations) == 100
    for conversation in conversations:
        expected_turns = [row[2:] for row in rows if row[0] == conversation["tree_id"]]
        assert [
            (turn["role"], turn["text"]) for turn in conversation["turns"]
        ] == expected_turns
        assert conversation["loss"] == "".join(
            text for role, text in expected_turns if role == "assistant"
        )


def test_preserves_tied_duplicate_and_null_turns(spark):
    rows = [
        (1, None, "user", "z"),
        (1, 5, "user", "b"),
        (1, 5, "user", "a"),
        (1, 5, "user", "a"),
    ]
    replies_df = convert_turns_to_reply_trees(table(spark, TURN_SCHEMA, rows)).select(
        "message_id", "parent_id", "text"
    )
    assert collect_sorted_rows(replies_df) == [
        (1, None, "a"),
        (2, 1, "a"),
        (3, 2, "b"),
        (4, 3, "z"),
    ]


def test_handles_empty_input(spark):
    assert format_reply_trees(table(spark, MESSAGE_SCHEMA, [])).isEmpty()
