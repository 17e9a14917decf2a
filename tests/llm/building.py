"""Test data builders for the corpus operators. All text is synthetic."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Column names that could collide with those the operators use internally.
CONFLICTING_COLUMNS = (
    "doc doc_key tokens line lines size digest removed own found original `a.b`".split()
)


def table(spark: SparkSession, ddl: str, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from tuples via Arrow, so no Python workers are needed."""
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def make_documents_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from (doc_id, text) pairs, with extra columns to expose name collisions."""
    extra_columns = (f"'extra' AS {name}" for name in CONFLICTING_COLUMNS)
    return table(spark, "doc_id bigint, text string", rows).selectExpr(
        "*", *extra_columns
    )


def collect_dicts(df: DataFrame) -> list[dict]:
    """Collect all rows as dictionaries."""
    return df.toArrow().to_pylist()


def make_random_words(
    rng: random.Random, n: int, alphabet: str = "abdeghiklmnoprstu"
) -> list[str]:
    """Generate n random words. Duplicates are possible but rare."""
    return ["".join(rng.choices(alphabet, k=rng.randint(3, 11))) for _ in range(n)]


def apply_random_edits(rng: random.Random, words: list[str], n_edits: int) -> list[str]:
    """Return a copy of the words with random substitutions, insertions and deletions."""
    words = list(words)
    for _ in range(n_edits):
        pos = rng.randrange(len(words) + 1)
        words[pos : pos + rng.randint(0, 1)] = make_random_words(rng, rng.randint(0, 1))
    return words


def plain_words(text: str | None) -> list[bytes]:
    """Split text into words with a simple regex, as a reference tokenizer."""
    return re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())
