"""From raw documents to token ids: filter, deduplicate, decontaminate and encode a corpus.

Each stage takes the session, the output of the previous stage, and the folder containing the
``labels`` and ``benchmark`` tables. All stages except the last preserve the input columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hopgauge.llm.byte_bpe import encode_and_decode
from hopgauge.llm.decontamination import decontaminate
from hopgauge.llm.documents import checkpoint_to_parquet
from hopgauge.llm.jaccard_join import deduplicate_documents
from hopgauge.llm.line_dedup import remove_similar_lines
from hopgauge.llm.queries import (
    load_multilingual_vocabulary,
    read_table,
    train_toxicity_model,
)
from hopgauge.llm.toxicity import drop_toxic


def drop_toxic_documents(
    spark: SparkSession, docs: DataFrame, folder: str
) -> DataFrame:
    """Train a model on the labelled documents and drop toxic ones. Null and empty texts are kept."""
    return drop_toxic(docs, train_toxicity_model(docs, folder))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Remove near-duplicates of earlier lines and recompute ``n_chars``.

    A document is dropped only if this empties it. Documents already null or blank are kept.
    """
    packed_docs = docs.selectExpr("doc_id", "text", "struct(* EXCEPT (text)) AS others")
    cleaned = remove_similar_lines(packed_docs, keep_emptied=False).select(
        "text", "others.*"
    )
    if "n_chars" in docs.columns:
        cleaned = cleaned.withColumn("n_chars", F.length("text"))
    return cleaned.to(docs.schema.toNullable())


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, folder: str
) -> DataFrame:
    """Keep the first document of each duplicate cluster. Null and empty texts count as equal."""
    return deduplicate_documents(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that overlap with a benchmark item. Null and empty texts are kept."""
    return decontaminate(docs, read_table(spark, folder, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Return each document's token ``ids`` and a round-trip check. Null text counts as empty."""
    return checkpoint_to_parquet(
        encode_and_decode(docs, load_multilingual_vocabulary()).selectExpr(
            "doc_id",
            "tokens.ids",
            "bigint(size(tokens.ids)) AS n_tokens",
            "tokens.decoded_bytes = binary(coalesce(text, '')) AS round_trips",
        )
    )


STAGES = [
    ("toxicity", drop_toxic_documents),
    ("line_dedup", drop_repeated_lines),
    ("ngram_jaccard_join", drop_near_duplicates),
    ("benchmark_decontamination", drop_contaminated),
    ("byte_level_bpe", tokenize),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Run all stages on the folder's ``documents`` table, checkpointing each result to Parquet."""
    docs = read_table(spark, folder, "documents")
    *filter_stages, final_stage = (stage for _, stage in STAGES)
    for stage in filter_stages:
        docs = checkpoint_to_parquet(stage(spark, docs, folder))
    return final_stage(spark, docs, folder)
