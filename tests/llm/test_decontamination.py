"""Test suffix array decontamination against sliding-window and SQL reference implementations."""

import itertools
import random

import duckdb
import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from hopgauge.llm.decontamination import decontaminate, find_contamination
from hopgauge.llm.queries import benchmark_contamination
from hopgauge.llm.statements import BENCHMARK_CONTAMINATION
from hopgauge.llm.suffix_arrays import SEPARATOR, SuffixArray
from tests.comparing import sort_rows, collect_sorted_rows
from tests.llm.building import make_documents_df, plain_words, collect_dicts, table

ITEM_SCHEMA = "item_id bigint, text string"
TOKEN_ID_LISTS = st.lists(st.sampled_from([0, 0, 0, 1, 1, SEPARATOR]), max_size=40)


@given(TOKEN_ID_LISTS, TOKEN_ID_LISTS)
@settings(deadline=None)
def test_maximal_matches_agree_with_brute_force(indexed_ids, query_ids):
    indexed_ids, query_ids = [*indexed_ids, SEPARATOR], [*query_ids, SEPARATOR]
    expected = []
    for i, j in itertools.product(range(len(query_ids)), range(len(indexed_ids))):
        length = next(
            n
            for n in itertools.count()
            if not query_ids[i + n] == indexed_ids[j + n] != SEPARATOR
        )
        if length >= 2 and not query_ids[i - 1] == indexed_ids[j - 1] != SEPARATOR:
            expected.append((i, j, length))
    starts = np.arange(len(query_ids))
    matches = SuffixArray(np.array(indexed_ids)).maximal_matches(
        np.array(query_ids), starts, starts * 0 + 2
    )
    assert (
        sorted((i, j, n) for left, right, n in matches for i, j in zip(left, right))
        == expected
    )


@pytest.mark.parametrize("pass_bytes", [150, 1 << 20])
def test_hits_match_sliding_window_in_single_and_multiple_passes(spark, pass_bytes):
    rng = random.Random(4)

    def make_text(n_words):
        return " ".join(rng.choices(["a", "B,", "b", "É", "é"], k=n_words))

    items = list(
        enumerate([None, "", "?", *(make_text(n) for n in (3, 4, 5, 9, 40, 40, 40))])
    )
    docs = list(
        enumerate([None, "", *(make_text(rng.randint(1, 60)) for _ in range(80))])
    )
    expected = []
    for doc_id, text in docs:
        words, hit_positions, matched_ids = plain_words(text), set(), set()
        for item_id, item_words in (
            (key, plain_words(item_text)) for key, item_text in items
        ):
            size = min(5, len(item_words))
            windows = [
                item_words[pos : pos + size]
                for pos in range(len(item_words) - size + 1)
                if size
            ]
            for pos in (
                pos for pos in range(len(words)) if words[pos : pos + size] in windows
            ):
                hit_positions.update(range(pos, pos + size))
                matched_ids.add(str(item_id))
        expected.append((doc_id, len(words), len(hit_positions), sorted(matched_ids)))

    result_df = find_contamination(
        make_documents_df(spark, docs), table(spark, ITEM_SCHEMA, items), 5, pass_bytes
    )
    columns = ["doc_key.doc_id", "n_words", "n_hit", "matches.item_id"]
    assert collect_sorted_rows(result_df.select(*columns)) == expected


def test_locates_longest_match_at_end_of_very_long_text(spark):
    words = [f"w{n}" for n in range(30)]
    quote = ", ".join(words[3:20]).upper()
    text = f"{' '.join(words[:12])} {'ü ' * 1_200_000}{quote}."
    items_df = table(spark, ITEM_SCHEMA, [(7, " ".join(words))] * 2)
    (row,) = collect_dicts(
        find_contamination(make_documents_df(spark, [(1, text)]), items_df)
    )
    (match,) = row["matches"]
    assert (row["n_hit"], match["n_words"], match["item_word"]) == (29, 17, 3)
    assert text[match["start"] : match["end"]] == quote


def test_removes_only_contaminated_documents(spark):
    clean_rows = [
        (None, "fine"),
        (1, None),
        (2, "the secret"),
        (3, "answer"),
        (4, "ok"),
        (4, "ok"),
    ]
    docs_df = make_documents_df(
        spark, [*clean_rows, (None, "The secret answer"), (4, "see the secret answer!")]
    )
    result_df = decontaminate(
        docs_df, table(spark, ITEM_SCHEMA, [(None, "the secret answer")])
    )
    assert (
        result_df.columns == docs_df.columns
        and collect_sorted_rows(result_df.select("doc_id", "text")) == clean_rows
    )


def test_handles_empty_inputs(spark):
    assert (
        decontaminate(
            make_documents_df(spark, [(1, "a")]), table(spark, ITEM_SCHEMA, [])
        ).count()
        == 1
    )
    assert decontaminate(
        make_documents_df(spark, []), table(spark, ITEM_SCHEMA, [(1, "a")])
    ).isEmpty()


def test_query_matches_reference_sql(spark, sample_root):
    data_dir = sample_root / "sf0.001"
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark"):
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        expected = sort_rows(connection.sql(BENCHMARK_CONTAMINATION).fetchall())
    assert any(row[-1] for row in expected)
    assert (
        collect_sorted_rows(benchmark_contamination(spark, str(data_dir))) == expected
    )
