"""Helpers for document DataFrames: keys, column-preserving joins and checkpointing."""

from __future__ import annotations

from collections.abc import Mapping
from fractions import Fraction

from pyspark.sql import DataFrame

from hopgauge.session import materialized

# Struct comparison treats null fields as equal and sorts them first, so this key is null-safe.
DOC_KEY = (
    "struct(CAST(doc_id AS BIGINT) AS doc_id, xxhash64(text) AS text_hash) AS doc_key"
)

BATCH_BYTES = 4 << 20

_MAX_BROADCAST_KEYS = 500_000
_CHECKPOINT_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": str(BATCH_BYTES),
}
# Texts and hashes rarely repeat, so Parquet would build each dictionary only to fall back to
# plain encoding.
_CHECKPOINT_WRITE_OPTIONS = {"parquet.enable.dictionary": "false"}


def select_keyed_text(docs: DataFrame) -> DataFrame:
    """Select ``doc_key`` and ``text``. The key sorts documents by ``doc_id``, nulls first."""
    return docs.selectExpr(DOC_KEY, "text")


def pack_documents(docs: DataFrame) -> DataFrame:
    """Select ``doc_key`` and nest all columns in a ``doc`` struct to avoid name collisions."""
    return docs.selectExpr(DOC_KEY, "struct(*) AS doc")


def checkpoint_to_parquet(
    df: DataFrame, settings: Mapping[str, str] | None = None
) -> DataFrame:
    """Write ``df`` to the shared directory with ``settings`` temporarily applied, and read it back.

    Arrow batches sent to Python are kept small during the write, and its shuffle files are cleaned
    up afterwards.
    """
    conf, settings = df.sparkSession.conf, {**_CHECKPOINT_SETTINGS, **(settings or {})}
    original_settings = {key: conf.get(key) for key in settings}
    try:
        for key, value in settings.items():
            conf.set(key, value)
        return materialized(df, options=_CHECKPOINT_WRITE_OPTIONS)
    finally:
        for key, value in original_settings.items():
            conf.set(key, value)


def broadcast_if_small(df: DataFrame, n_keys: int | None = None) -> DataFrame:
    """Add a broadcast hint to ``df`` if it holds few enough keys, each a few numeric fields.

    If ``n_keys`` is omitted, ``df`` is checkpointed and counted, assuming one key per row.
    """
    if n_keys is None:
        df = checkpoint_to_parquet(df)
        n_keys = df.count()
    return df.hint("broadcast") if n_keys <= _MAX_BROADCAST_KEYS else df


def as_fraction(threshold: float) -> tuple[int, int]:
    """Convert a similarity threshold to (numerator, denominator), so 4/5 equals 0.8 exactly."""
    if not 0 < threshold <= 1:
        raise ValueError(
            f"a similarity threshold must be above 0 and at most 1, not {threshold}"
        )
    return Fraction(threshold).limit_denominator(1_000_000).as_integer_ratio()
