"""Tests that token counts match the tokenizer library's output on unsegmented text."""

import pyarrow as pa
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st

from fieldops.errors import SetupError
from fieldops.llm import tokenizing
from fieldops.llm.arrays import balanced_slices
from fieldops.llm.token_counts import count_tokens, token_counts
from fieldops.llm.tokenizing import Encoder, TokenizerFile, load_json_tokenizer
from tests.llm.brute_force import token_ids, tokenizer_path
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    random_prose,
    table,
    with_conflicting_columns,
)
from tests.support import load_table, collect_sorted_rows


def encode_texts(encoder, texts):
    ids, offsets = encoder.ids(pa.array(texts, pa.string()))
    return [ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])]


@pytest.mark.parametrize(
    "name", ["word_bpe_49k.json", "byte_bpe_50k.json", "piece_bpe_32k.model"]
)
def test_segmentation_preserves_token_ids(name):
    if name.endswith(".model"):
        expected = sentencepiece.SentencePieceProcessor(tokenizer_path(name)).encode(
            [t or "" for t in EDGE_CASE_TEXTS]
        )
    else:
        expected = token_ids(EDGE_CASE_TEXTS, name)
    encoder = Encoder(TokenizerFile.read(name), segment_bytes=7)
    assert encode_texts(encoder, EDGE_CASE_TEXTS) == expected
    assert encoder.lengths(pa.array(EDGE_CASE_TEXTS)).tolist() == list(
        map(len, expected)
    )


def test_per_word_encoding_matches_full_text_encoding():
    tokenizer_file = TokenizerFile.read("word_bpe_49k.json")
    encoder = Encoder(tokenizer_file, segment_bytes=5)
    reference_tokenizer = load_json_tokenizer(tokenizer_file)

    @settings(deadline=None)
    @given(
        st.lists(
            st.text() | st.sampled_from([" ", "\n", "'s", "́", "a b", "<|endoftext|>"])
        ).map("".join)
    )
    def assert_matches_reference(text):
        assert encode_texts(encoder, [text]) == [
            reference_tokenizer.encode(text, add_special_tokens=False).ids
        ]

    assert_matches_reference()


def test_word_cache_eviction_preserves_token_ids(monkeypatch):
    monkeypatch.setattr(tokenizing, "_REMEMBERED_BYTES", 2000)
    encoder = Encoder(TokenizerFile.read("word_bpe_49k.json"))
    texts = [random_prose(seed % 3, 200) for seed in range(7)]
    assert [encode_texts(encoder, [text])[0] for text in texts] == token_ids(texts)


def test_batches_are_balanced_by_bytes():
    assert list(balanced_slices([1] * 10 + [10, 5, 5], 12)) == [
        slice(0, 10),
        slice(10, 11),
        slice(11, 13),
    ]
    assert list(balanced_slices([0, 0], 12)) == [slice(0, 2)]
    assert list(balanced_slices([], 12)) == []


def test_count_tokens_handles_edge_case_rows(spark):
    rows = [*enumerate(EDGE_CASE_TEXTS), (None, "two words"), (3, "One")]
    docs = with_conflicting_columns(table(spark, rows))
    counts = map(len, token_ids([text for _, text in rows]))
    expected = [
        (doc_id, len((text or "").encode()), n, n > 2, "extra")
        for (doc_id, text), n in zip(rows, counts)
    ]
    actual = count_tokens(docs, limit=2).select(
        "doc_id", "n_bytes", "n_tokens", "over_limit", "row"
    )
    assert list(map(tuple, actual.collect())) == expected
    assert count_tokens(docs.limit(0)).isEmpty()


def test_missing_tokenizer_error_includes_filename(spark):
    with pytest.raises(SetupError, match="nothing.json"):
        count_tokens(table(spark, []), "nothing.json")


def test_job_counts_tokens_for_every_document(spark, small_dir):
    docs = load_table(small_dir, "documents")
    expected = zip(
        docs["doc_id"].to_pylist(), map(len, token_ids(docs["text"].to_pylist()))
    )
    assert collect_sorted_rows(
        token_counts(spark, small_dir).select("doc_id", "n_tokens")
    ) == sorted(expected)
