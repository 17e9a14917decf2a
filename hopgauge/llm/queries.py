"""Predefined corpus queries. Each takes a SparkSession and the directory containing the tables.

The tables are ``documents`` (doc_id, text, lang), ``labels`` (doc_id, toxic), ``benchmark``
(item_id, text) and ``embeddings`` (vec_id, embedding), each stored as ``<name>.parquet``.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from hopgauge.functions import with_pushdown_barrier, named_columns
from hopgauge.llm.byte_bpe import ByteBpe, encode_and_decode
from hopgauge.llm.chat_template import extract_loss_text, parse_turns
from hopgauge.llm.decontamination import find_contamination
from hopgauge.llm.documents import checkpoint_to_parquet
from hopgauge.llm.jaccard_join import cluster_similar_documents
from hopgauge.llm.languages import identify_languages, train_language_model
from hopgauge.llm.licenses import scan_licenses
from hopgauge.llm.line_dedup import remove_similar_lines
from hopgauge.llm.neighbours import find_nearest_neighbours
from hopgauge.llm.reply_trees import format_reply_trees, convert_turns_to_reply_trees
from hopgauge.llm.toxicity import (
    TOXICITY_THRESHOLD,
    ToxicityModel,
    score_toxicity,
    train_toxicity,
)

_HELD_OUT_FOR_TOXICITY = "crc32(string(doc_id)) % 3 <=> 1"
_HELD_OUT_FOR_LANGUAGE = "crc32(string(doc_id)) % 4 <=> 2"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table from Parquet."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def load_multilingual_vocabulary(tokenizer_dir: str | None = None) -> ByteBpe:
    """Load the multilingual byte-level BPE vocabulary, by default from ``$TOKENIZER_DIR``."""
    vocab_dir = Path(tokenizer_dir or os.environ["TOKENIZER_DIR"])
    return ByteBpe.from_rank_file(vocab_dir / "byte_bpe_multi_50k.tiktoken")


def train_toxicity_model(docs: DataFrame, data_dir: str) -> ToxicityModel:
    """Train a toxicity model on the ``labels`` table, holding out a third of the labels."""
    labels = read_table(docs.sparkSession, data_dir, "labels")
    return train_toxicity(docs, labels.filter(f"NOT ({_HELD_OUT_FOR_TOXICITY})"))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ten nearest neighbours of each vector whose id is divisible by 100."""
    vectors = read_table(spark, data_dir, "embeddings")
    return find_nearest_neighbours(vectors, vectors.filter("vec_id % 100 = 0"), k=10)


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the licenses in each document, with the coverage and span of every match."""
    return scan_licenses(read_table(spark, data_dir, "documents")).selectExpr(
        "doc_id",
        "array_join(sort_array(array_distinct(license_matches.license)), ',') AS licenses",
        "size(license_matches) AS n_matches",
        "coalesce(array_max(license_matches.coverage), 0D) AS best_coverage",
        "license_matches AS matches",
    )


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format conversations, then hash the turns and loss text parsed from the formatted output."""
    serialized_turns = (
        r"array_join(transform(turns, t -> concat(t.role, '\n', t.text, '\n')), '')"
    )
    parsed_columns = with_pushdown_barrier(
        turns=parse_turns("formatted"),
        loss=extract_loss_text("formatted", "loss_spans"),
    )
    return (
        format_reply_trees(convert_turns_to_reply_trees(turns))
        .selectExpr("tree_id AS conv_id", "formatted", parsed_columns)
        .select(
            "conv_id",
            *named_columns(
                n_turns="bigint(size(turns))",
                turns_sha256=f"sha2({serialized_turns}, 256)",
                loss_chars="bigint(length(loss))",
                loss_sha256="sha2(loss, 256)",
                formatted_chars="bigint(length(formatted))",
            ),
        )
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity and flag whether its label was held out of training."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return score_toxicity(docs, train_toxicity_model(docs, data_dir)).selectExpr(
        "doc_id",
        f"{_HELD_OUT_FOR_TOXICITY} AS held_out",
        "toxicity AS score",
        f"int(toxicity >= {TOXICITY_THRESHOLD}D) AS predicted",
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster (its smallest doc id) and link count."""
    return cluster_similar_documents(
        read_table(spark, data_dir, "documents")
    ).selectExpr("doc_key.doc_id", "class_key.doc_id AS class_id", "n_links")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams, and hash the matched item ids."""
    docs, items = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    item_ids = "sort_array(array_distinct(matches.item_id))"
    return find_contamination(docs, items, window=10).selectExpr(
        "doc_key.doc_id",
        "n_words",
        "n_hit",
        f"bigint(size({item_ids})) AS n_items",
        f"sha2(array_join({item_ids}, ','), 256) AS items_sha256",
        "n_hit > 0 AS contaminated",
    )


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document, then hash its token ids and decoded bytes."""
    encoded = encode_and_decode(
        read_table(spark, data_dir, "documents"), load_multilingual_vocabulary()
    )
    return checkpoint_to_parquet(
        encoded.selectExpr(
            "doc_id",
            "bigint(size(tokens.ids)) AS n_tokens",
            "sha2(btrim(to_json(tokens.ids), '[]'), 256) AS ids_sha256",
            "sha2(tokens.decoded_bytes, 256) AS decoded_sha256",
            "bigint(coalesce(try_element_at(tokens.ends, -1), 0)) AS n_chars_spanned",
        )
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's primary language and its share, and flag held-out documents."""
    docs = read_table(spark, data_dir, "documents")
    model = train_language_model(docs.filter(f"NOT ({_HELD_OUT_FOR_LANGUAGE})"))
    return identify_languages(docs.select("doc_id", "text"), model).selectExpr(
        "doc_id",
        f"{_HELD_OUT_FOR_LANGUAGE} AS held_out",
        "lang_pred",
        "lang_score AS score",
        "array_join(languages.lang, ',') AS languages",
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines from each document that are near duplicates of an earlier corpus line."""
    return remove_similar_lines(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
