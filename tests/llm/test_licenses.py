"""Test detection of license notices embedded in synthetic text."""

import random
from functools import cache

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from hopgauge.llm.license_templates import COMMON_TEMPLATES, LicenseTemplate
from hopgauge.llm.licenses import align_prefixes, scan_licenses, winnow
from hopgauge.llm.queries import document_licenses, read_table
from tests.llm.building import make_documents_df, make_random_words, collect_dicts

SEQUENCES = st.lists(st.integers(0, 2), max_size=8)


def collect_license_matches(spark, texts, **options):
    rows = collect_dicts(
        scan_licenses(make_documents_df(spark, enumerate(texts)), **options).sort(
            "doc_id"
        )
    )
    return [row["license_matches"] for row in rows]


def test_detects_every_template_with_correct_license_and_span(spark):
    prefix = "Ünïcode 😀 comes first. "
    texts = [
        f"{prefix}{template.text.upper()}\nthen more" for template in COMMON_TEMPLATES
    ]
    for template, text, (match,) in zip(
        COMMON_TEMPLATES, texts, collect_license_matches(spark, texts)
    ):
        assert (match["license"], match["coverage"], match["identity"]) == (
            template.license,
            1,
            1,
        )
        assert text[match["start"] : match["end"]] == template.text.upper().rstrip("./")


def test_reports_coverage_of_edited_notice_and_ignores_fragment(spark):
    words = make_random_words(random.Random(1), 100)
    edited_words = [
        *words[:20],
        "other",
        *words[21:50],
        "x",
        "y",
        "z",
        *words[50:70],
        *words[74:],
    ]
    texts = [" ".join(edited_words), " ".join(words[:60])]
    (match,), fragment_matches = collect_license_matches(
        spark, texts, templates=[LicenseTemplate("own", " ".join(words))]
    )
    assert (match["coverage"], match["identity"]) == (0.95, 95 / 99)
    assert (match["start"], match["end"], fragment_matches) == (0, len(texts[0]), [])


def test_ignores_similar_notice_for_different_license(spark):
    texts = [
        "Released under the Zlib License.",
        "Licensed under the Apache License, Version 1.1",
    ]
    assert collect_license_matches(spark, texts) == [[], []]


def test_handles_edge_case_and_very_long_texts(spark):
    long_text = "filler " * 400_000 + "All rights reserved. " * 3
    matches_per_doc = collect_license_matches(
        spark, [None, "", "all rights", "reserved", long_text, long_text]
    )
    assert [len(matches) for matches in matches_per_doc] == [0, 0, 0, 0, 3, 3]
    assert matches_per_doc[4][-1]["end"] == len(long_text) - 2
    assert collect_license_matches(spark, []) == [] and collect_license_matches(
        spark, ["a b c"], templates=[]
    ) == [[]]


def test_rejects_template_too_short_to_fingerprint(spark):
    with pytest.raises(ValueError, match="3 words"):
        collect_license_matches(
            spark, [], templates=[LicenseTemplate("own", "public domain")]
        )


def test_detects_notices_in_sample_documents(spark, sample_root):
    data_dir = str(sample_root / "sf0.01")
    joined_df = document_licenses(spark, data_dir).join(
        read_table(spark, data_dir, "documents"), "doc_id"
    )
    mit_rows = collect_dicts(
        joined_df.filter("contains(text, 'under the MIT License')")
    )
    assert mit_rows and all("MIT" in row["licenses"] for row in mit_rows)
    assert joined_df.filter(
        "n_matches > 0 AND text NOT RLIKE '(?i)licen|rights|under'"
    ).isEmpty()


@given(st.lists(st.integers(0, 9), min_size=4, max_size=30))
@settings(deadline=None)
def test_winnowing_selects_minimum_hash_in_every_window(hashes):
    selected_positions = set(winnow(np.array(hashes), 4).tolist())
    for start in range(len(hashes) - 3):
        window = range(start, start + 4)
        assert min(
            hashes[pos] for pos in selected_positions.intersection(window)
        ) == min(hashes[start:][:4])


@given(SEQUENCES, SEQUENCES)
@settings(deadline=None)
def test_wide_band_finds_optimal_alignment(template, text):
    @cache
    def score(i, j):
        if not i or not j:
            return -i - j
        diagonal = score(i - 1, j - 1) + (2 if template[i - 1] == text[j - 1] else -1)
        return max(diagonal, score(i - 1, j) - 1, score(i, j - 1) - 1)

    best_score = max(
        score(i, j) for i in range(len(template) + 1) for j in range(len(text) + 1)
    )
    assert align_prefixes(template, text, band=8).score == best_score
    assert align_prefixes(template, text, band=1).score <= best_score
