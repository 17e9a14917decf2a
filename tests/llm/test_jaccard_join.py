"""Test the Jaccard similarity join against a brute-force pairwise comparison."""

import itertools
import random

import numpy as np
import pytest

from hopgauge.llm import jaccard_join
from hopgauge.llm.jaccard_join import (
    JoinOptions,
    deduplicate_documents,
    cluster_similar_documents,
)
from hopgauge.llm.lsh_forest import LshForest, hash_word_shingles
from hopgauge.llm.texts import TextBlock
from tests.comparing import collect_sorted_rows
from tests.llm.building import (
    make_documents_df,
    apply_random_edits,
    make_random_words,
    plain_words,
)


def collect_similarity_classes(docs_df, options=JoinOptions()):
    clusters_df = cluster_similar_documents(docs_df, options)
    return collect_sorted_rows(
        clusters_df.selectExpr(
            "doc_key.doc_id", "class_key.doc_id AS class_id", "n_links"
        )
    )


def brute_force_similarity_classes(texts):
    shingles = [
        {tuple(words[pos : pos + 5]) for pos in range(max(len(words) - 4, 1))}
        for words in map(plain_words, texts)
    ]
    class_ids, n_links = list(range(len(texts))), [0] * len(texts)
    for a, b in itertools.combinations(range(len(texts)), 2):
        if 5 * len(shingles[a] & shingles[b]) >= 4 * len(shingles[a] | shingles[b]):
            n_links[a] += 1
            n_links[b] += 1
            low, high = sorted((class_ids[a], class_ids[b]))
            class_ids = [
                low if class_id == high else class_id for class_id in class_ids
            ]
    return list(zip(range(len(texts)), class_ids, n_links))


@pytest.mark.parametrize("block_bytes", [3000, 20_000, 2 << 20])
def test_links_and_classes_match_brute_force_for_any_block_size(spark, block_bytes):
    rng = random.Random(5)
    texts = []
    for n_words, n_copies in ((200, 90), (120, 12), (60, 12), (9, 6), (3, 4)):
        original = make_random_words(rng, n_words)
        texts += [
            apply_random_edits(rng, original, rng.randint(0, 4))
            for _ in range(n_copies)
        ]
    source_words = make_random_words(rng, 300)
    texts += [source_words[start : start + 100] for start in range(0, 100, 10)]
    texts += [source_words[200:208], source_words[200:209]]
    texts = [" ".join(words) for words in rng.sample(texts, len(texts))]

    docs_df = make_documents_df(spark, enumerate(texts))
    options = JoinOptions(block_bytes=block_bytes)
    expected = brute_force_similarity_classes(texts)
    assert collect_similarity_classes(docs_df, options) == expected
    retained_ids = collect_sorted_rows(
        deduplicate_documents(docs_df, options).select("doc_id")
    )
    assert retained_ids == sorted({(class_id,) for _, class_id, _ in expected})


def test_finds_duplicates_when_dissimilar_text_is_first_in_all_their_nodes(
    spark, monkeypatch
):
    def isolate_first_text(members_df, _):
        return members_df.selectExpr(
            "text_id", "bigint(n_bytes > 9) AS block"
        ).distinct()

    monkeypatch.setattr(
        LshForest, "top_nodes", lambda _, paths, __: np.zeros((len(paths), 1), int)
    )
    monkeypatch.setattr(jaccard_join, "_deal_into_blocks", isolate_first_text)
    original = " ".join(make_random_words(random.Random(7), 100))
    docs_df = make_documents_df(
        spark, enumerate(["unlike", original, f"{original} more"])
    )
    assert collect_sorted_rows(deduplicate_documents(docs_df).select("doc_id")) == [
        (0,),
        (1,),
    ]


def test_deduplicating_many_near_duplicates_compares_few_pairs(spark, monkeypatch):
    link_dfs = []
    original_compare = jaccard_join._SimilarityJoin.compare
    monkeypatch.setattr(
        jaccard_join._SimilarityJoin,
        "compare",
        lambda *args: link_dfs.append(original_compare(*args)) or link_dfs[-1],
    )
    original = " ".join(make_random_words(random.Random(7), 100))
    docs_df = make_documents_df(
        spark, [(doc_id, f"{original} {doc_id}") for doc_id in range(600)]
    )
    deduplicated_df = deduplicate_documents(docs_df, JoinOptions(block_bytes=30_000))
    assert collect_sorted_rows(deduplicated_df.select("doc_id")) == [(0,)]
    assert (
        sum(links_df.selectExpr("sum(n_links)").first()[0] for links_df in link_dfs)
        < 600 * 599 / 8
    )


def test_handles_edge_case_rows_and_very_long_texts(spark):
    long_text = " ".join(map(str, range(250_000)))
    rows = [
        (1, None),
        (2, ""),
        (3, "!"),
        (4, "?"),
        (5, "Hi there"),
        (5, "Hi there"),
        (5, "other"),
    ]
    rows += [
        (6, "hi, THERE!"),
        (7, long_text),
        (8, long_text + " more"),
        (None, "no id"),
        (9, "no id"),
    ]
    docs_df = make_documents_df(spark, rows)
    assert collect_similarity_classes(docs_df) == [
        (None, None, 1),
        (1, 1, 1),
        (2, 1, 1),
        (3, 3, 0),
        (4, 4, 0),
        (5, 5, 0),
        (5, 5, 2),
        (5, 5, 2),
        (6, 5, 2),
        (7, 7, 1),
        (8, 7, 1),
        (9, None, 1),
    ]
    deduplicated_df = deduplicate_documents(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert [
        doc_id for (doc_id,) in collect_sorted_rows(deduplicated_df.select("doc_id"))
    ] == [None, 1, 3, 4, 5, 5, 7]


def test_handles_empty_input(spark):
    assert deduplicate_documents(make_documents_df(spark, [])).isEmpty()


@pytest.mark.parametrize("target", [0.5, 0.9, 0.999])
def test_prefix_length_meets_target_recall_at_similarity_threshold(target):
    rng = random.Random(6)
    forest = LshForest(n_trees=6, target_recall=target)
    word_lists = [make_random_words(rng, 54) for _ in range(500)]
    texts = [" ".join(words[:n]) for words in word_lists for n in (54, 44)]
    paths = forest.paths(*hash_word_shingles(TextBlock.of(texts), 5))
    candidate_mask = forest.candidates(paths, ~np.eye(len(texts), dtype=bool), 0.8)

    is_recalled = np.diagonal(candidate_mask, 1)[::2]
    prefix_length = forest.prefix_lengths(0.8)[-1]
    expected_recall = forest.recall(0.8, prefix_length)
    assert expected_recall >= target and is_recalled.mean() == pytest.approx(
        expected_recall, abs=0.06
    )
    expected_false_positives = candidate_mask.size * forest.recall(
        2**-16, prefix_length
    )
    assert candidate_mask.sum() - 2 * is_recalled.sum() <= 2 * expected_false_positives
    nodes = forest.top_nodes(paths, 0.8)
    assert ((nodes[::2] == nodes[1::2]).any(axis=1) == is_recalled).all()
