"""Approximate nearest neighbour search using multi-probe p-stable LSH (Lv et al., 2007).

Rows are partitioned into shards and queries into blocks, both of bounded size. Each task builds
an LSH index over one shard and probes it with one query block. Sharding by id rather than by
bucket avoids skew, even with a million identical vectors.
"""

from __future__ import annotations

import heapq
import math
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from hopgauge.functions import named_columns
from hopgauge.llm.arrays import iter_weighted_slices, concat_ranges
from hopgauge.llm.documents import checkpoint_to_parquet

# Size limits: vector components per shard (4 MB) and per sample (16 MB), and queries per block.
_SHARD_VALUES = 1 << 19
_MAX_SAMPLE_VALUES = 1 << 21
_BLOCK_QUERIES = 4096
_N_TUNING_QUERIES = 100
_WIDTH_GROWTH_FACTOR = 1.1
_MATCH_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)


@dataclass(frozen=True)
class SearchOptions:
    """Parameters for building the LSH index and tuning its bucket width.

    Attributes:
        n_tables: Number of hash tables. Candidates from all tables are merged.
        n_hashes: Number of Gaussian projections in each table's key.
        n_probes: Number of buckets probed per query in each table.
        target_recall: Recall to reach on the sample. The smallest sufficient width is used.
        sample_rows: Maximum number of distinct vectors in the sample. All rows are still indexed.
        seed: Random seed for reproducible projections.
    """

    n_tables: int = 16
    n_hashes: int = 12
    n_probes: int = 96
    target_recall: float = 0.98
    sample_rows: int = 4096
    seed: int = 0

    def __post_init__(self) -> None:
        if not 0 < self.target_recall <= 1:
            raise ValueError("the target recall must be above 0 and at most 1")


@dataclass(frozen=True)
class HashFamily:
    """Hash functions ``floor(a . v / width + b)`` for all tables, and the probing sequence."""

    directions: np.ndarray
    shifts: np.ndarray
    multipliers: np.ndarray
    perturbations: np.ndarray
    width: float

    @classmethod
    def draw(
        cls, dimension: int, options: SearchOptions, width: float = 1.0
    ) -> HashFamily:
        """Sample a random set of hash functions."""
        rng = np.random.default_rng(options.seed)
        shape = (options.n_tables, options.n_hashes)
        return cls(
            rng.standard_normal((dimension, *shape)),
            rng.random(shape),
            rng.integers(1 << 62, size=shape),
            generate_perturbation_sets(options.n_hashes, options.n_probes),
            width,
        )

    def _slots(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        projections = (
            np.tensordot(vectors, self.directions, 1) / self.width + self.shifts
        )
        slots = np.floor(projections)
        keys = (
            np.clip(slots, -(2.0**62), 2.0**62).astype(np.int64) * self.multipliers
        ).sum(-1)
        return keys + np.arange(len(self.shifts)), projections - slots

    def keys(self, vectors: np.ndarray) -> np.ndarray:
        """Return each vector's bucket key in each table."""
        batches = iter_weighted_slices(np.ones(len(vectors), np.int64), _BLOCK_QUERIES)
        return np.concatenate([self._slots(vectors[batch])[0] for batch in batches])

    def probes(self, query: np.ndarray) -> np.ndarray:
        """Return the bucket keys to probe for a query, most likely first, one column per table."""
        base_keys, offsets = self._slots(query)
        boundary_order = np.argsort(
            np.hstack([offsets, 1 - offsets]), axis=1, kind="stable"
        )
        key_deltas = np.hstack([-self.multipliers, self.multipliers])
        return (
            base_keys
            + self.perturbations @ np.take_along_axis(key_deltas, boundary_order, 1).T
        )


def generate_perturbation_sets(n_hashes: int, n_probes: int) -> np.ndarray:
    """Return a mask of the slot boundaries each probe crosses, ranked by distance to the query.

    Probes with a lower expected sum of squared boundary distances are more likely to succeed.
    Ranks j and ``2 * n_hashes - 1 - j`` bound the same slot, so they are mutually exclusive.
    """
    n_boundaries = 2 * n_hashes
    ranks = np.arange(1, n_hashes + 1)
    near_costs = ranks * (ranks + 1) / (4 * (n_hashes + 1) * (n_hashes + 2))
    costs = np.concatenate(
        [near_costs, (1 - ranks / (n_hashes + 1) + near_costs)[::-1]]
    )
    selected, heap = [[]], [(costs[0], [0])]
    while heap and len(selected) < n_probes:
        _, boundaries = heapq.heappop(heap)
        if not any(
            n_boundaries - 1 - boundary in boundaries for boundary in boundaries
        ):
            selected.append(boundaries)
        if (next_boundary := boundaries[-1] + 1) < n_boundaries:
            for successor in (
                [*boundaries[:-1], next_boundary],
                [*boundaries, next_boundary],
            ):
                heapq.heappush(heap, (costs[successor].sum(), successor))
    return np.array(
        [np.isin(np.arange(n_boundaries), boundaries) for boundaries in selected],
        np.int64,
    )


class _LshIndex:
    """An LSH index that stores all hash tables in a single sorted array of bucket keys."""

    def __init__(self, family: HashFamily, vectors: np.ndarray) -> None:
        keys = family.keys(vectors)
        order = np.argsort(keys, axis=None)
        self._family, self._n_rows = family, len(vectors)
        self._keys = keys.ravel()[order]
        self._rows = order // keys.shape[1]

    def candidates(self, query: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the rows in any probed bucket."""
        probes = self._family.probes(query).ravel()
        starts = np.searchsorted(self._keys, probes)
        sizes = np.searchsorted(self._keys, probes, "right") - starts
        is_candidate = np.zeros(self._n_rows, bool)
        is_candidate[self._rows[concat_ranges(starts, sizes)]] = True
        return is_candidate


def _compute_distances(vectors: np.ndarray, query: np.ndarray) -> np.ndarray:
    differences = vectors - query
    return np.sqrt(np.square(differences, out=differences).sum(axis=1))


def _top_k_indices(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of the ``k`` lowest scores, breaking ties by lowest id."""
    threshold = np.partition(scores, k - 1)[k - 1] if len(scores) > k else math.inf
    candidates = np.flatnonzero(scores <= threshold)
    return candidates[np.lexsort((ids[candidates], scores[candidates]))[:k]]


def fit_hash_family(sample: np.ndarray, k: int, options: SearchOptions) -> HashFamily:
    """Increase the bucket width until the target recall is met on a sample of distinct vectors."""
    family = HashFamily.draw(sample.shape[1], options, math.inf)
    if len(sample) <= k:
        return family
    queries = sample[:_N_TUNING_QUERIES]
    distances = np.array([_compute_distances(sample, query) for query in queries])
    ground_truth = np.argsort(distances, axis=1)[:, 1 : k + 1]
    width = float(np.median(np.take_along_axis(distances, ground_truth, 1)))
    while 0 < width < math.inf:
        index = _LshIndex(replace(family, width=width), sample)
        recall = np.mean(
            [
                index.candidates(query)[rows]
                for query, rows in zip(queries, ground_truth)
            ]
        )
        if recall >= options.target_recall:
            return replace(family, width=width)
        width *= _WIDTH_GROWTH_FACTOR + max(0.0, 0.9 - recall)
    return family


def find_nearest_neighbours(
    rows: DataFrame,
    queries: DataFrame,
    k: int = 10,
    options: SearchOptions = SearchOptions(),
) -> DataFrame:
    """Return the approximate ``k`` nearest neighbours of each query.

    Both inputs need ``vec_id`` and ``embedding`` columns. The result has ``query_id``, ``rank``,
    ``vec_id`` and ``score``, the exact Euclidean distance. Ties are broken by the smaller id, and
    self-matches are excluded. A query with fewer than ``k`` candidates falls back to a
    brute-force scan, so it gets ``k`` rows, or all available rows if there are fewer.

    A row is dropped if its id or vector is null, or if its vector is zero, contains a null or
    non-finite component, or does not have the most common dimension in ``rows``. Duplicate ids
    keep the smallest vector. The result is empty if either input is empty.
    """
    if k < 1:
        raise ValueError("ask for at least one neighbour")
    rows = checkpoint_to_parquet(_select_valid_vectors(rows))
    dimension_counts = (
        rows.groupBy("dimension")
        .count()
        .orderBy(["count", "dimension"], ascending=False)
    )
    dimension, n_rows = dimension_counts.first() or (1, 0)
    rows = rows.filter(f"dimension = {dimension}")
    queries = checkpoint_to_parquet(
        _select_valid_vectors(queries).filter(f"dimension = {dimension}")
    )

    n_sampled = min(options.sample_rows, max(1, _MAX_SAMPLE_VALUES // dimension))
    sample = (
        rows.selectExpr("xxhash64(vector) AS lot", "vector").distinct().orderBy("lot")
    )
    family = fit_hash_family(
        _to_matrix(sample.limit(n_sampled).toArrow(), dimension), k, options
    )

    n_shards = math.ceil(max(n_rows, 1) * dimension / _SHARD_VALUES)
    lsh_matches = checkpoint_to_parquet(
        _search_shards(rows, queries, family, k, n_shards)
    )
    complete_ids = lsh_matches.filter(f"rank = {k}").select("query_id")
    fallback_queries = checkpoint_to_parquet(
        queries.join(complete_ids.toDF("vec_id"), "vec_id", "left_anti")
    )
    if fallback_queries.isEmpty():
        return lsh_matches
    single_bucket_family = HashFamily.draw(dimension, SearchOptions(1, 1, 1), math.inf)
    exact_matches = _search_shards(
        rows, fallback_queries, single_bucket_family, k, n_shards
    )
    return lsh_matches.join(complete_ids, "query_id", "left_semi").unionByName(
        exact_matches
    )


def _select_valid_vectors(rows: DataFrame) -> DataFrame:
    is_finite = "forall(vector, x -> coalesce(abs(x) < double('Infinity'), false))"
    return (
        rows.selectExpr(
            "bigint(vec_id) AS vec_id", "CAST(embedding AS ARRAY<DOUBLE>) AS vector"
        )
        .filter(f"vec_id IS NOT NULL AND {is_finite} AND exists(vector, x -> x <> 0)")
        .selectExpr("*", "size(vector) AS dimension")
        .groupBy("vec_id", "dimension")
        .agg(*named_columns(vector="min(vector)"))
    )


def _to_matrix(table: pa.Table, dimension: int) -> np.ndarray:
    return table["vector"].combine_chunks().flatten().to_numpy().reshape(-1, dimension)


def _search_shards(
    rows: DataFrame, queries: DataFrame, family: HashFamily, k: int, n_shards: int
) -> DataFrame:
    dimension = len(family.directions)
    n_blocks = math.ceil(max(queries.count(), 1) / _BLOCK_QUERIES)

    def search_shard(shard: pa.Table, block: pa.Table) -> pa.Table:
        if not shard.num_rows or not block.num_rows:
            return _MATCH_SCHEMA.empty_table()
        ids = shard["vec_id"].to_numpy()
        vectors = _to_matrix(shard, dimension)
        index, matches = _LshIndex(family, vectors), []
        for query_id, query in zip(
            block["vec_id"].to_numpy(), _to_matrix(block, dimension)
        ):
            candidates = np.flatnonzero(index.candidates(query) & (ids != query_id))
            scores = _compute_distances(vectors[candidates], query)
            top_k = _top_k_indices(scores, ids[candidates], k)
            matches.append(
                (np.full(len(top_k), query_id), ids[candidates[top_k]], scores[top_k])
            )
        return pa.table(
            [np.concatenate(column) for column in zip(*matches)], schema=_MATCH_SCHEMA
        )

    def build_partition_exprs(
        hash_col: str, n_partitions: int, replica_col: str, n_replicas: int
    ) -> list[str]:
        replica_expr = f"explode(sequence(0L, {n_replicas - 1})) AS {replica_col}"
        return [
            "vec_id",
            "vector",
            f"pmod(xxhash64(vec_id), {n_partitions}) AS {hash_col}",
            replica_expr,
        ]

    shards = rows.selectExpr(
        *build_partition_exprs("shard", n_shards, "block", n_blocks)
    )
    blocks = queries.selectExpr(
        *build_partition_exprs("block", n_blocks, "shard", n_shards)
    )
    rank_expr = (
        "row_number() OVER (PARTITION BY query_id ORDER BY score, vec_id) AS rank"
    )
    return (
        shards.groupBy("shard", "block")
        .cogroup(blocks.groupBy("shard", "block"))
        .applyInArrow(search_shard, "query_id bigint, vec_id bigint, score double")
        .selectExpr("query_id", rank_expr, "vec_id", "score")
        .filter(f"rank <= {k}")
    )
