"""Tests for toxicity scoring on held-out documents and model gradients. Toxic texts are synthetic."""

import numpy as np
import pytest

from hopgauge.llm.queries import read_table, train_toxicity_model
from hopgauge.llm.recurrent import (
    gradients,
    init_weights,
    sigmoid,
    compute_window_logits,
)
from hopgauge.llm.texts import TextBlock
from hopgauge.llm.toxicity import (
    ToxicityOptions,
    drop_toxic,
    score_toxicity,
    train_toxicity,
)
from tests.comparing import collect_sorted_rows
from tests.llm.building import make_documents_df, table

TOXIC_TEXT = "stupid idiot"


@pytest.fixture(scope="module")
def folder(sample_root):
    return str(sample_root / "sf0.1")


@pytest.fixture(scope="module")
def model(spark, folder):
    return train_toxicity_model(read_table(spark, folder, "documents"), folder)


def test_held_out_precision_and_recall(spark, folder, model):
    labelled_df = read_table(spark, folder, "documents").join(
        read_table(spark, folder, "labels").filter("crc32(string(doc_id)) % 3 = 1"),
        "doc_id",
    )
    outcomes = collect_sorted_rows(
        score_toxicity(labelled_df, model).selectExpr("toxic = 1", "toxicity >= 0.7")
    )
    true_positives = outcomes.count((True, True))
    # About 6% of the texts labelled toxic contain no offensive word, so perfect recall is impossible.
    assert true_positives / (true_positives + outcomes.count((True, False))) >= 0.85
    assert true_positives / (true_positives + outcomes.count((False, True))) >= 0.95


def test_detects_toxic_text_regardless_of_position_and_batch(model):
    texts = [
        " ".join(["the"] * offset + [TOXIC_TEXT] + ["the"] * (100 - offset))
        for offset in range(101)
    ]
    batch_scores = model.score(TextBlock.of([*texts, "the " * 102])).to_pylist()
    assert min(batch_scores[:-1]) >= 0.7 > batch_scores[-1]
    assert model.score(TextBlock.of(texts[7:8]))[0].as_py() == pytest.approx(
        batch_scores[7], abs=1e-5
    )


def test_handles_edge_case_and_very_long_texts(spark, model):
    long_text = "the and of " * 200_000
    rows = [
        (1, None),
        (2, ""),
        (3, "?!"),
        (None, long_text),
        (5, long_text + TOXIC_TEXT),
        (6, TOXIC_TEXT),
        (6, TOXIC_TEXT),
    ]
    docs_df = make_documents_df(spark, rows).selectExpr("*", "'old' AS toxicity")
    scores = collect_sorted_rows(
        score_toxicity(docs_df, model).select("doc_id", "toxicity")
    )
    assert scores[1:4] == [(1, 0), (2, 0), (3, 0)]
    assert [doc_id for doc_id, score in scores if 0.7 <= score <= 1] == [5, 6, 6]

    filtered_df = drop_toxic(docs_df, model)
    assert filtered_df.columns == docs_df.columns
    assert collect_sorted_rows(filtered_df.select("doc_id")) == [
        (None,),
        (1,),
        (2,),
        (3,),
    ]
    assert score_toxicity(make_documents_df(spark, []), model).isEmpty()


@pytest.mark.parametrize("labels", [[], [(1, 0), (2, 1), (3, None), (None, 1)]])
def test_model_trained_without_positive_examples_drops_nothing(spark, labels):
    docs_df = make_documents_df(
        spark, [(1, "kind words"), (2, None), (3, TOXIC_TEXT), (None, TOXIC_TEXT)]
    )
    no_positives_model = train_toxicity(
        docs_df, table(spark, "doc_id bigint, toxic int", labels)
    )
    assert drop_toxic(docs_df, no_positives_model).count() == 4


def test_rejects_stride_larger_than_window():
    with pytest.raises(ValueError, match="stride"):
        ToxicityOptions(window=8, stride=9)


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    shapes = {name: values.shape for name, values in init_weights(3, 2, rng).items()}
    weights = {name: rng.normal(size=shape) for name, shape in shapes.items()}
    inputs = rng.normal(size=(5, 4, 3))
    labels = np.array([0.0, 1, 1, 0])
    mask = np.arange(5)[:, None] < np.array([5, 1, 3, 5])

    def compute_loss():
        logits = compute_window_logits(weights, inputs, mask)
        return np.mean(np.logaddexp(0, logits) - labels * logits)

    weight_grads, input_grads = gradients(
        weights, inputs, mask, lambda x: (sigmoid(x) - labels) / len(x)
    )
    for values, grad in [
        (inputs, input_grads),
        *((weights[name], weight_grads[name]) for name in weights),
    ]:
        for index in np.ndindex(values.shape):
            base_loss = compute_loss()
            values[index] += 1e-7
            assert (compute_loss() - base_loss) / 1e-7 == pytest.approx(
                grad[index], abs=1e-5
            )
            values[index] -= 1e-7
