"""Test language identification on held-out documents and mixtures of synthetic languages."""

import random

import numpy as np
import pytest

from hopgauge.llm.languages import (
    identify_languages,
    fit_mixtures,
    train_language_model,
)
from hopgauge.llm.queries import language_predictions, read_table
from tests.comparing import collect_sorted_rows
from tests.llm.building import (
    make_documents_df,
    make_random_words,
    collect_dicts,
    table,
)

LABELLED_TEXT_SCHEMA = "lang string, text string"
ALPHABETS = {"first": "abcdefg", "second": "efghijk", "it's third": "абвгдеж"}


def make_random_text(language, n_words, seed=0):
    return " ".join(
        make_random_words(random.Random(seed), n_words, ALPHABETS[language])
    )


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (language, make_random_text(language, 4000, seed))
        for language in ALPHABETS
        for seed in (1, 2)
    ]
    return train_language_model(
        table(spark, LABELLED_TEXT_SCHEMA, [*rows, (None, "x"), ("mute", None)])
    )


def collect_language_shares(spark, model, texts):
    rows = collect_dicts(
        identify_languages(make_documents_df(spark, enumerate(texts)), model).sort(
            "doc_id"
        )
    )
    return [
        {entry["lang"]: entry["share"] for entry in row["languages"]} for row in rows
    ]


def test_held_out_accuracy(spark, sample_root):
    data_dir = str(sample_root / "sf0.01")
    predictions_df = language_predictions(spark, data_dir).filter("held_out")
    joined_df = predictions_df.join(read_table(spark, data_dir, "documents"), "doc_id")
    ((accuracy, scores_in_range),) = collect_sorted_rows(
        joined_df.selectExpr(
            "avg(int(lang = lang_pred))", "every(score BETWEEN 0 AND 1)"
        )
    )
    assert accuracy >= 0.98 and scores_in_range


def test_estimates_mixture_shares_and_ignores_single_foreign_word(spark, model):
    mixed_text = " ".join(
        make_random_text(language, n) for language, n in zip(ALPHABETS, (40, 100, 60))
    )
    mixed_shares, noisy_shares = collect_language_shares(
        spark, model, [mixed_text, make_random_text("first", 200) + " бвгд"]
    )
    assert list(mixed_shares) == ["second", "it's third", "first"]
    assert list(mixed_shares.values()) == pytest.approx([0.5, 0.3, 0.2], abs=0.02)
    assert noisy_shares == {"first": 1}


def test_very_long_text_is_not_truncated(spark, model):
    (shares,) = collect_language_shares(
        spark,
        model,
        [f"{make_random_text('first', 150_000)} {make_random_text('second', 225_000)}"],
    )
    assert shares == pytest.approx({"second": 0.6, "first": 0.4}, abs=0.01)


def test_handles_non_alphabetic_text_duplicates_and_conflicting_columns(spark, model):
    rows = [(1, None), (2, ""), (3, "12 ?! 😀"), (None, "abcd"), (None, "abcd")]
    docs_df = make_documents_df(spark, rows).selectExpr(
        "*", "1 AS languages", "1 AS lang_pred"
    )
    result_df = identify_languages(docs_df, model).select(
        "doc_id", "lang_pred", "lang_score"
    )
    assert collect_sorted_rows(result_df) == [(None, "first", 1)] * 2 + [
        (n, "und", 0) for n in (1, 2, 3)
    ]
    assert model.languages == tuple(sorted(ALPHABETS))
    assert collect_language_shares(spark, model, []) == [] and collect_language_shares(
        spark, model, [None]
    ) == [{}]


def test_handles_tied_languages_and_empty_training_set(spark):
    tied_model = train_language_model(
        table(spark, LABELLED_TEXT_SCHEMA, [("b", "same words"), ("a", "same words")])
    )
    assert collect_language_shares(spark, tied_model, ["words"]) == [{"a": 1}]
    assert collect_language_shares(
        spark, train_language_model(table(spark, LABELLED_TEXT_SCHEMA, [])), ["words"]
    ) == [{}]


def test_expectation_maximisation_matches_grid_search():
    likelihoods = np.random.default_rng(3).random((2, 200)) ** 4
    grid = np.linspace(0, 1, 1001)
    grid_log_likelihoods = np.log(np.column_stack([grid, 1 - grid]) @ likelihoods).sum(
        axis=1
    )
    starts, lengths = np.array([0]), np.array([200])
    shares, log_likelihoods = fit_mixtures(
        likelihoods, starts, lengths, np.ones((2, 1))
    )
    assert (shares[0, 0], log_likelihoods[0]) == pytest.approx(
        (grid[grid_log_likelihoods.argmax()], grid_log_likelihoods.max()), abs=2e-3
    )
