"""Test byte-level BPE against a reference encoder and check that round trips are lossless."""

import base64
import hashlib
import os
import random
from pathlib import Path

import pytest
import tiktoken
from tokenizers import Tokenizer

from hopgauge.llm.byte_bpe import ByteBpe, decode, encode
from hopgauge.llm.queries import load_multilingual_vocabulary, read_table, token_digests
from tests.comparing import collect_sorted_rows
from tests.llm.building import make_documents_df, collect_dicts, table

# Pre-tokenization regex used by byte-level BPE vocabularies.
PRETOKENIZER_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)


@pytest.fixture(scope="module")
def vocabulary():
    return load_multilingual_vocabulary()


@pytest.fixture(scope="module")
def independent():
    content = Path(
        os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"
    ).read_bytes()
    ranks = {
        base64.b64decode(token): int(rank)
        for token, rank in map(bytes.split, content.splitlines())
    }
    return tiktoken.Encoding(
        "own", pat_str=PRETOKENIZER_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def test_ids_offsets_and_round_trip_for_edge_case_texts(spark, vocabulary, independent):
    rng = random.Random(8)
    fragments = [*"    \n\n\r\t\0\x1c\x7f\x85\xa0'sa.é語😀𝔘½٣"]
    fragments += map(chr, (0x0301, 0x1680, 0x180E, 0x2003, 0x2028, 0x3000, 0xFEFF))
    fragments += ["'ll", "'S", "word", "aaaa", "123", "<|endoftext|>", "Привет", "=="]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 30))) for _ in range(3000)]
    docs_df = make_documents_df(spark, [(None, None), *enumerate(texts), (0, texts[0])])
    actual = collect_dicts(decode(encode(docs_df, vocabulary), vocabulary))

    hf_tokenizer = Tokenizer.from_str(vocabulary.definition)
    assert len(actual) == len(texts) + 2
    for row in actual:
        text, tokens = row["text"] or "", row["tokens"]
        assert tokens["ids"] == independent.encode_ordinary(text)
        assert (
            list(zip(tokens["starts"], tokens["ends"]))
            == hf_tokenizer.encode(text).offsets
        )
        assert (row["decoded_text"], row["decoded_bytes"]) == (text, text.encode())


def test_encodes_very_long_text_and_very_long_word(spark, vocabulary, independent):
    text = "größer als 語 " * 300_000 + "ab" * 20_000
    (row,) = collect_dicts(
        encode(make_documents_df(spark, [(1, text)]), vocabulary).select("tokens.ids")
    )
    assert row["ids"] == independent.encode_ordinary(text)


def test_decode_handles_truncated_characters_and_unknown_ids(
    spark, vocabulary, independent
):
    ids = independent.encode_ordinary("a𝔘")
    id_lists = [ids, ids[:-1], [], None, [None], [-1], [10**6]]
    decoded_df = decode(
        table(spark, "n int, ids array<int>", enumerate(id_lists)), vocabulary, "ids"
    )
    assert [row[1:] for row in collect_sorted_rows(decoded_df.drop("ids"))] == [
        ("a𝔘".encode(), "a𝔘"),
        (independent.decode_bytes(ids[:-1]), "a\N{REPLACEMENT CHARACTER}"),
        (b"", ""),
        *[(None, None)] * 4,
    ]


def test_token_digests_match_reference_on_sample_documents(
    spark, sample_root, independent
):
    data_dir = str(sample_root / "sf0.01")
    expected = []
    for doc_id, text in collect_sorted_rows(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    ):
        ids = independent.encode_ordinary(text)
        digests = (
            hashlib.sha256(x.encode()).hexdigest()
            for x in (",".join(map(str, ids)), text)
        )
        expected.append((doc_id, len(ids), *digests, len(text)))
    assert collect_sorted_rows(token_digests(spark, data_dir)) == expected


def test_handles_empty_input_and_rejects_incomplete_vocabulary(spark, vocabulary):
    assert decode(
        encode(make_documents_df(spark, []), vocabulary), vocabulary
    ).isEmpty()
    assert collect_sorted_rows(
        encode(make_documents_df(spark, [(1, "")]), vocabulary).select("tokens.ids")
    ) == [([],)]
    with pytest.raises(ValueError, match="each single byte"):
        ByteBpe.from_ranks({b"a": 0})
