"""Test line deduplication against a brute-force comparison of each line with all earlier lines."""

import random
import re
from collections import Counter
from fractions import Fraction

import pytest

from hopgauge.llm import line_dedup
from hopgauge.llm.line_dedup import sort_tokens_by_frequency, remove_similar_lines
from tests.comparing import collect_sorted_rows
from tests.llm.building import (
    make_documents_df,
    apply_random_edits,
    make_random_words,
    collect_dicts,
)


def brute_force_line_dedup(texts, threshold):
    seen_token_sets, results = [], []
    for doc_id, text in enumerate(texts):
        lines, retained_lines = text.split("\n"), []
        for line in lines:
            tokens = set(re.findall(r"[^ \t\r]+", line.lower()))
            if not tokens or all(
                Fraction(len(tokens & x), len(tokens | x)) < threshold
                for x in seen_token_sets
            ):
                retained_lines.append(line)
            seen_token_sets.append(tokens)
        results.append(
            (
                doc_id,
                "\n".join(retained_lines),
                len(lines),
                len(lines) - len(retained_lines),
            )
        )
    return results


@pytest.mark.parametrize("threshold", ["0.8", "0.5"])
def test_removes_exactly_the_lines_similar_to_an_earlier_line(spark, threshold):
    rng = random.Random(10)
    small_vocabulary = ["Ünï", "üNÏ", *make_random_words(rng, 12)]
    lines = [rng.choices(small_vocabulary, k=rng.randint(0, 12)) for _ in range(300)]
    for n_words in (4, 5, 9, 10, 20, 45, 400):
        original = make_random_words(rng, n_words)
        lines += [
            apply_random_edits(rng, original, rng.randint(0, n_words // 3))
            for _ in range(30)
        ]
    lines = [rng.choice([" ", " ", "\t", " \r"]).join(words) for words in lines]
    rng.shuffle(lines)
    texts = ["\n".join(lines[start : start + 6]) for start in range(0, len(lines), 6)]

    docs_df = make_documents_df(spark, rng.sample(list(enumerate(texts)), len(texts)))
    result_df = remove_similar_lines(docs_df, float(threshold))
    assert result_df.columns == [*docs_df.columns, "n_lines", "n_removed"]
    expected = brute_force_line_dedup(texts, Fraction(threshold))
    assert (
        collect_sorted_rows(result_df.select("doc_id", "text", "n_lines", "n_removed"))
        == expected
    )


@pytest.mark.parametrize("threshold", ["0.8", "0.3", "1"])
def test_finds_matches_at_threshold_across_line_lengths(spark, threshold):
    texts = []
    for size in (1, 3, 4, 7, 13, 15, 16, 26, 31, 32, 52, 63, 64, 103, 127):
        max_size = int(size / Fraction(threshold))
        for pair in [
            (size, max_size),
            (max_size, size),
            (size, max_size + 1),
            (max_size + 1, size),
        ]:
            words = [f"{len(texts)}-{n}" for n in range(max(pair))]
            texts.append("\n".join(" ".join(words[:n_words]) for n_words in pair))

    result_df = remove_similar_lines(
        make_documents_df(spark, list(enumerate(texts))), float(threshold)
    )
    expected = brute_force_line_dedup(texts, Fraction(threshold))
    assert [n_removed for *_, n_removed in expected] == [1, 1, 0, 0] * 15
    assert (
        collect_sorted_rows(result_df.select("doc_id", "text", "n_lines", "n_removed"))
        == expected
    )


def test_lines_of_very_different_lengths_never_share_a_join_key(spark, monkeypatch):
    join_inputs = []
    monkeypatch.setattr(
        line_dedup, "never_broadcast", lambda df: join_inputs.append(df) or df
    )
    rng = random.Random(11)
    words = [f"w{n}" for n in range(200)]
    lines = [" ".join(rng.sample(words, size)) for size in (6, 24, 96) * 30]
    remove_similar_lines(make_documents_df(spark, list(enumerate(lines))))

    postings_df = join_inputs[0]
    join_key = postings_df.drop(
        "set_id", "position", "size", "bits", "upper_bits"
    ).columns
    sizes_per_key_df = (
        postings_df.select(*join_key, "size").distinct().groupBy(*join_key).count()
    )
    assert collect_sorted_rows(sizes_per_key_df.select("count").distinct()) == [(1,)]


def test_ranks_are_not_copied_into_every_row(spark, capsys):
    sort_tokens_by_frequency(
        spark.range(9).selectExpr("array(xxhash64(id)) AS hashes")
    ).explain()
    assert " AS masks" not in capsys.readouterr().out


def test_sorts_tokens_by_ascending_frequency(spark):
    lines_df = spark.range(40).selectExpr(
        "transform(sequence(id, 39), n -> xxhash64(n)) AS hashes"
    )
    token_lists = [
        row["tokens"] for row in collect_dicts(sort_tokens_by_frequency(lines_df))
    ]
    counts = Counter(token for tokens in token_lists for token in tokens)
    assert [counts[token] for token in max(token_lists, key=len)] == list(range(1, 41))


def test_handles_edge_case_rows_and_very_long_lines(spark, capsys):
    long_line = " ".join(map(str, range(60_000)))
    rows = [
        (None, "a b"),
        (1, None),
        (2, ""),
        (3, "\n \n"),
        (4, "B a\nc\nc"),
        (4, "B a\nc\nc"),
    ]
    rows += [(5, long_line), (6, f"{long_line} more\nlast"), (7, "c")]
    result_df = remove_similar_lines(
        make_documents_df(spark, rows).selectExpr("*", "'old' AS n_lines")
    )
    assert collect_sorted_rows(
        result_df.select("doc_id", "text", "n_lines", "n_removed")
    ) == [
        (None, "a b", 1, 0),
        (1, None, 0, 0),
        (2, "", 1, 0),
        (3, "\n \n", 3, 0),
        (4, "c", 3, 2),
        (4, "c", 3, 2),
        (5, long_line, 1, 0),
        (6, "last", 2, 1),
        (7, "", 1, 1),
    ]
    result_df.explain()
    assert "Python" not in capsys.readouterr().out


def test_handles_empty_input_and_rejects_invalid_threshold(spark):
    assert remove_similar_lines(make_documents_df(spark, [])).isEmpty()
    with pytest.raises(ValueError, match="threshold"):
        remove_similar_lines(make_documents_df(spark, []), 0)
