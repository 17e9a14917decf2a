"""Audit a replica of WARC archives against trusted Merkle trees.

A tree's leaves are the hashes of an archive's records. Each node hashes, in order, the children
that start within its offset range. Matching roots prove that two archives are byte-identical;
otherwise, only the children of mismatched nodes are compared.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from hopgauge.functions import named_columns
from hopgauge.llm.documents import checkpoint_to_parquet
from hopgauge.operators.lookups import look_up, prefilter_by_keys

# Bytes covered by a node at each level: 32 KB, 1 MB, 32 MB, and the whole archive at the root.
NODE_SPANS = (1 << 15, 1 << 20, 1 << 25, 1 << 62)

_NODE_KEYS = ["archive", "offset"]


@dataclass(frozen=True)
class MerkleTrees:
    """One Merkle tree per archive, stored as one DataFrame per level, from leaves to roots.

    Every level has the columns ``archive``, ``offset``, ``length`` and ``hash``.
    """

    levels: tuple[DataFrame, ...]

    @classmethod
    def build(cls, records: DataFrame, base_path: str) -> MerkleTrees:
        """Build the trees from ``warc.hash_records`` output and write them to a new directory.

        Each aggregation group is a single node, so a large archive is spread across many tasks.
        """
        levels = [_write_and_reload(records, _get_level_path(base_path, 0))]
        for level, span in enumerate(NODE_SPANS, 1):
            levels.append(
                _write_and_reload(
                    _build_parent_level(levels[-1], span),
                    _get_level_path(base_path, level),
                )
            )
        return cls(tuple(levels))

    @classmethod
    def load(cls, spark: SparkSession, base_path: str) -> MerkleTrees:
        """Load previously built trees without rescanning their archives."""
        level_paths = (
            _get_level_path(base_path, level) for level in range(len(NODE_SPANS) + 1)
        )
        return cls(tuple(map(spark.read.parquet, level_paths)))


def audit_replica(trusted: MerkleTrees, replica: MerkleTrees) -> DataFrame:
    """Return one row per intact archive and one row per mismatched record in the other archives.

    The columns are ``archive``, ``finding``, ``offset``, ``length``, ``target_uri``, and the
    hex-encoded ``trusted_hash`` and ``replica_hash``. ``finding`` is ``intact`` (reported with the
    root hashes), ``altered``, ``missing`` or ``unexpected``. The length and URI come from the
    trusted record if it exists. Records are keyed by offset, so a shifted record is missing at its
    old offset and unexpected at its new one. An empty archive is treated as absent.
    """
    roots = checkpoint_to_parquet(
        _compare_nodes(
            _union_trusted_and_replica(trusted.levels[-1], replica.levels[-1])
        )
    )
    mismatches = roots.filter("finding <> 'intact'")
    for level, span in reversed(list(enumerate(NODE_SPANS))):
        parents = mismatches.selectExpr("archive", "offset AS parent")
        nodes = _union_trusted_and_replica(
            trusted.levels[level], replica.levels[level]
        ).selectExpr("*", _parent_offset_expr(span))
        candidates = prefilter_by_keys(nodes, parents, parents.count(), parents.columns)
        children = look_up(candidates, parents, parents.columns, "left_semi")
        mismatches = checkpoint_to_parquet(
            _compare_nodes(children).filter("finding <> 'intact'")
        )
    return roots.filter("finding = 'intact'").union(mismatches)


def _get_level_path(base_path: str, level: int) -> str:
    return f"{base_path}/level-{level}"


def _write_and_reload(nodes: DataFrame, path: str) -> DataFrame:
    nodes.write.parquet(path)
    return nodes.sparkSession.read.schema(nodes.schema).parquet(path)


def _parent_offset_expr(span: int) -> str:
    return f"offset - offset % {span} AS parent"


def _build_parent_level(nodes: DataFrame, span: int) -> DataFrame:
    """Aggregate nodes into their parents, hashing the span for domain separation between levels."""
    child = "concat(lpad(hex(offset), 16, '0'), lpad(hex(length), 16, '0'), hex(hash))"
    children = f"array_join(sort_array(collect_list({child})), '')"
    return (
        nodes.selectExpr("*", _parent_offset_expr(span))
        .groupBy("archive", "parent")
        .agg(
            *named_columns(
                n_bytes="sum(length)",
                digest=f"sha2(concat('{span}:', {children}), 256)",
            )
        )
        .selectExpr(
            "archive", "parent AS offset", "n_bytes AS length", "unhex(digest) AS hash"
        )
    )


def _union_trusted_and_replica(trusted: DataFrame, replica: DataFrame) -> DataFrame:
    uri = (
        "target_uri"
        if "target_uri" in trusted.columns
        else "string(NULL) AS target_uri"
    )
    node = f"struct(length, hash, {uri})"
    return trusted.selectExpr(*_NODE_KEYS, f"{node} AS trusted").unionByName(
        replica.selectExpr(*_NODE_KEYS, f"{node} AS replica"), allowMissingColumns=True
    )


def _compare_nodes(nodes: DataFrame) -> DataFrame:
    finding = """CASE WHEN replica IS NULL THEN 'missing' WHEN trusted IS NULL THEN 'unexpected'
        WHEN trusted.hash = replica.hash THEN 'intact' ELSE 'altered' END"""
    return (
        nodes.groupBy(*_NODE_KEYS)
        .agg(*named_columns(trusted="max(trusted)", replica="max(replica)"))
        .selectExpr(
            "archive",
            f"{finding} AS finding",
            "offset",
            "coalesce(trusted, replica).length AS length",
            "coalesce(trusted, replica).target_uri AS target_uri",
            "lower(hex(trusted.hash)) AS trusted_hash",
            "lower(hex(replica.hash)) AS replica_hash",
        )
    )
