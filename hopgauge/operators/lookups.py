"""Join helpers for large tables, skewed keys and small batches."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hopgauge.functions import named_columns

# Key hashes are 8 bytes each, so the broadcast stays below 100 MB including its index.
MAX_BROADCAST_KEYS = 2_000_000

# Sized for file and chunk metadata rows, which take a few hundred bytes each.
MAX_BROADCAST_ROWS = 200_000

# Bitmap size in 64-bit words; keeps the false positive rate under 10% for six million keys.
BITMAP_WORDS = 1 << 20

SALT_BUCKETS = 16


def never_broadcast(rows: DataFrame) -> DataFrame:
    """Hint a sort-merge join on ``rows``, for joins where both sides grow with the readings.

    Spark estimates table size from the input files. Telemetry compresses so well that it would
    otherwise treat millions of rows as small enough to broadcast.
    """
    return rows.hint("merge")


def broadcast_if_small(rows: DataFrame, n_rows: int) -> DataFrame:
    """Broadcast narrow ``rows`` if ``n_rows``, an upper bound on their count, is small enough."""
    return F.broadcast(rows) if n_rows <= MAX_BROADCAST_ROWS else rows


def look_up(
    rows: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Null-safe join ``rows`` to ``lookup_df``, which has one or a few rows per key.

    Adaptive query execution (AQE) splits a skewed partition only if both sides come directly from
    a shuffle and nothing downstream relies on the join's partitioning. A lookup table grouped by
    the join keys violates the first condition, since Spark reuses its partitioning. Packing the
    keys into a temporary struct and joining on that satisfies both.
    """
    # The hash comes first so that sorting by the join keys mostly compares numbers.
    join_key_exprs = (
        f"xxhash64({', '.join(keys)}) AS _hash",
        f"struct({', '.join(keys)}) AS _key",
    )
    return (
        rows.selectExpr("*", *join_key_exprs)
        .join(
            lookup_df.selectExpr("*", *join_key_exprs).drop(*keys),
            ["_hash", "_key"],
            how,
        )
        .drop("_hash", "_key")
    )


def look_up_salted(
    rows: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    spread_by: str,
    how: str = "inner",
) -> DataFrame:
    """Salted ``look_up`` for a much smaller lookup table that may still be too big to broadcast.

    The lookup table is replicated ``SALT_BUCKETS`` times, and a hash of the ``spread_by`` column
    distributes each key's rows across the buckets. AQE splits any partitions that remain skewed.
    """
    replicated_df = lookup_df.selectExpr(
        "*", f"explode(sequence(0L, {SALT_BUCKETS - 1})) AS _salt"
    )
    salted_df = rows.selectExpr(
        "*", f"pmod(xxhash64({spread_by}), {SALT_BUCKETS}) AS _salt"
    )
    return look_up(
        salted_df, replicated_df.hint("shuffle_hash"), [*keys, "_salt"], how
    ).drop("_salt")


def prefilter_by_keys(
    rows: DataFrame, batch: DataFrame, batch_size: int, keys: Sequence[str]
) -> DataFrame:
    """Drop stored rows whose key cannot occur in ``batch``, before any shuffle.

    This is only an optimization: false positives may remain. If ``batch_size`` rows are too many
    to broadcast, a fixed-size bitmap (a single-hash Bloom filter) of the keys is used instead.
    ``keys`` are SQL expressions valid on both sides.
    """
    key_hash_sql = f"xxhash64({', '.join(keys)}) AS _key_hash"
    hashed_rows = rows.selectExpr("*", key_hash_sql)
    batch_hashes = batch.selectExpr(key_hash_sql)
    if batch_size <= MAX_BROADCAST_KEYS:
        return hashed_rows.join(
            F.broadcast(batch_hashes), "_key_hash", "left_semi"
        ).drop("_key_hash")
    word_index = f"pmod(shiftright(_key_hash, 6), {BITMAP_WORDS})"
    bit_mask = "shiftleft(1L, int(_key_hash & 63))"
    bitmap = batch_hashes.groupBy(*named_columns(_word=word_index)).agg(
        *named_columns(_bits=f"bit_or({bit_mask})")
    )
    is_bit_set = F.expr(f"{word_index} = _word AND ({bit_mask} & _bits) <> 0")
    return hashed_rows.join(F.broadcast(bitmap), is_bit_set, "left_semi").drop(
        "_key_hash"
    )
