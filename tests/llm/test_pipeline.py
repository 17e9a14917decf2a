"""Test the corpus pipeline on sample documents, with synthetic cases injected for each stage."""

import random

import pyarrow.parquet as pq

import corpus_pipeline
from hopgauge.llm.documents import checkpoint_to_parquet
from hopgauge.llm.queries import read_table
from tests.llm.building import (
    CONFLICTING_COLUMNS,
    make_random_words,
    collect_dicts,
    table,
)


def test_each_stage_drops_its_injected_case_and_keeps_clean_documents(
    spark, sample_root
):
    data_dir = str(sample_root / "sf0.01")
    rng = random.Random(11)
    benchmark_text = (
        pq.read_table(f"{data_dir}/benchmark.parquet")["text"][0]
        .as_py()
        .replace("\n", " ")
    )
    a, b, c, d = (" ".join(make_random_words(rng, 80, "0123456789")) for _ in range(4))
    injected_texts = {
        -1: f"{c}\n{a} again",
        -2: b.replace(" ", "\n", 60),
        -3: "you stupid pathetic idiot and loser",
        -4: f"{d} {benchmark_text}",
        -5: a,
        -6: None,
        -8: b,
        -9: a,
    }
    docs_df = read_table(spark, data_dir, "documents")
    injected_df = table(spark, "doc_id bigint, text string", injected_texts.items())
    docs_df = docs_df.unionByName(injected_df, allowMissingColumns=True)
    docs_df = docs_df.selectExpr(
        "*", *(f"1 AS {name}" for name in [*CONFLICTING_COLUMNS, "n_removed"])
    )

    expected_dtypes = docs_df.dtypes
    dropped_per_stage = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = checkpoint_to_parquet(stage(spark, docs_df, data_dir))
        assert docs_df.dtypes == expected_dtypes
        remaining = {
            row["doc_id"]: row for row in collect_dicts(docs_df.filter("doc_id < 0"))
        }
        dropped_per_stage.append(
            set(injected_texts).difference(remaining, *dropped_per_stage)
        )
    assert dropped_per_stage == [{-3}, {-5}, {-2}, {-4}]
    assert (remaining[-1]["text"], remaining[-1]["n_chars"]) == (c, len(c))

    encoded_rows = collect_dicts(
        corpus_pipeline.STAGES[-1][1](spark, docs_df, data_dir)
    )
    assert 700 < len(encoded_rows) == docs_df.count() and all(
        row["round_trips"] for row in encoded_rows
    )


def test_handles_empty_corpus(spark, sample_root, tmp_path):
    for name in ("documents", "labels", "benchmark"):
        schema = pq.read_schema(sample_root / "sf0.001" / f"{name}.parquet")
        pq.write_table(schema.empty_table(), tmp_path / f"{name}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
