"""Test approximate nearest neighbour search against brute force."""

import itertools
import math

import numpy as np
import pyarrow.parquet as pq
import pytest

from hopgauge.llm import neighbours
from hopgauge.llm.neighbours import (
    SearchOptions,
    find_nearest_neighbours,
    generate_perturbation_sets,
)
from hopgauge.llm.queries import nearest_embeddings
from tests.comparing import collect_sorted_rows
from tests.llm.building import table

VECTOR_SCHEMA = "vec_id bigint, embedding array<float>"


def test_recall_and_exact_scores_across_multiple_shards_and_blocks(
    spark, sample_root, monkeypatch
):
    monkeypatch.setattr(neighbours, "_SHARD_VALUES", 700 * 64)
    monkeypatch.setattr(neighbours, "_BLOCK_QUERIES", 8)
    data_dir = sample_root / "sf0.1"
    embeddings = pq.read_table(data_dir / "embeddings.parquet").to_pydict()
    vectors = dict(zip(embeddings["vec_id"], embeddings["embedding"]))
    actual = collect_sorted_rows(nearest_embeddings(spark, str(data_dir)))

    query_ids = [vec_id for vec_id in vectors if vec_id % 100 == 0]
    n_true_positives = 0
    for query_id in query_ids:
        distances = {
            vec_id: math.dist(vectors[query_id], vectors[vec_id]) for vec_id in vectors
        }
        del distances[query_id]
        _, ranks, ids, scores = zip(*(row for row in actual if row[0] == query_id))
        assert ranks == tuple(range(1, 11)) and list(scores) == sorted(scores)
        assert scores == pytest.approx([distances[vec_id] for vec_id in ids], rel=1e-12)
        n_true_positives += len(
            set(ids) & set(sorted(distances, key=distances.get)[:10])
        )
    assert n_true_positives >= 0.9 * 10 * len(query_ids)


def test_probes_return_few_candidates_on_clustered_data():
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(100, 32))[np.arange(4000) % 100]
    vectors += rng.normal(size=vectors.shape) / 10
    index = neighbours._LshIndex(
        neighbours.fit_hash_family(vectors, 10, SearchOptions()), vectors
    )
    candidate_mask = np.array([index.candidates(query) for query in vectors[-100:]])
    same_cluster_mask = np.arange(4000) % 100 == np.arange(100)[:, None]
    assert (
        candidate_mask[same_cluster_mask].mean() > 0.9 and candidate_mask.mean() < 0.03
    )


def test_generates_all_valid_perturbation_sets_most_likely_first():
    perturbation_sets = [
        tuple(np.flatnonzero(row).tolist())
        for row in generate_perturbation_sets(3, 1000)
    ]
    assert perturbation_sets[:4] == [(), (0,), (1,), (0, 1)]
    choices = itertools.product(
        *([(), (boundary,), (5 - boundary,)] for boundary in range(3))
    )
    assert sorted(perturbation_sets) == sorted(
        tuple(sorted(sum(choice, ()))) for choice in choices
    )


def test_handles_invalid_vectors_ties_duplicates_and_fewer_than_k_rows(spark):
    valid_rows = [
        (0, [1, 0]),
        (7, [1, 0]),
        (5, [1, 0]),
        (5, [1, 0]),
        (2, [4, 4]),
        (9, [-9999, 0]),
    ]
    invalid_vectors = [
        None,
        [],
        [0, 0],
        [1, None],
        [math.nan, 1],
        [math.inf, 1],
        [1, 0, 0],
    ]
    vectors_df = table(
        spark,
        VECTOR_SCHEMA,
        [*valid_rows, (None, [1, 1]), *enumerate(invalid_vectors, 100)],
    )
    vectors_df = vectors_df.selectExpr(
        "*", "1 AS vector", "1 AS score", "1 AS rank", "1 AS shard"
    )
    queries_df = vectors_df.filter("vec_id = 0 OR vec_id >= 100")
    expected = [(0, 1, 5, 0), (0, 2, 7, 0), (0, 3, 2, 5), (0, 4, 9, 10_000)]
    assert (
        collect_sorted_rows(find_nearest_neighbours(vectors_df, queries_df)) == expected
    )


def test_falls_back_to_exact_search_for_outlier_without_candidates(spark):
    vectors_df = table(
        spark, VECTOR_SCHEMA, [(0, [1e6, 1]), *((n, [n, 1]) for n in range(1, 300))]
    )
    actual = collect_sorted_rows(
        find_nearest_neighbours(vectors_df, vectors_df.filter("vec_id = 0"), k=3)
    )
    assert [row[2] for row in actual] == [299, 298, 297]


def test_handles_empty_input(spark):
    empty_df = table(spark, VECTOR_SCHEMA, [])
    assert find_nearest_neighbours(empty_df, empty_df).isEmpty()
