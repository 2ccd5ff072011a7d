"""Word tokenisation and shingling for batches of texts."""

import itertools
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from fieldops.llm.arrays import balanced_slices, lengths_to_offsets
from fieldops.llm.tasks import Batches

# Intermediate arrays are many times larger than the input text, so process it in batches of about this size.
TEXT_BATCH_BYTES = 4 << 20
SHINGLE_WORDS = 5


class EncodedWords(NamedTuple):
    """Dictionary-encoded words: ``codes`` index into ``vocabulary``, and ``offsets`` delimit each text."""

    vocabulary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray


def fill_null_texts(texts: pa.Array) -> pa.LargeStringArray:
    return texts.cast(pa.large_string()).fill_null("")


def text_bytes(texts: pa.LargeStringArray) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the texts' UTF-8 bytes and each text's offsets into it."""
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def slice_by_bytes(
    texts: pa.Array, target_bytes: int = TEXT_BATCH_BYTES
) -> Iterator[slice]:
    """Return slices of roughly equal byte size, without splitting any text."""
    return balanced_slices(
        np.asarray(pc.binary_length(texts).fill_null(0)), target_bytes
    )


def rebatch_by_bytes(batches: Batches, target_bytes: int = TEXT_BATCH_BYTES) -> Batches:
    """Split each batch into sub-batches balanced by the byte size of the ``text`` column."""
    return (
        batch[chunk]
        for batch in batches
        for chunk in slice_by_bytes(batch["text"], target_bytes)
    )


def split_words(texts: pa.Array) -> EncodedWords:
    """Split texts on ASCII whitespace and dictionary-encode the words. A null text has no words."""
    word_lists = pc.ascii_split_whitespace(fill_null_texts(texts))
    words = word_lists.flatten()
    offsets = np.asarray(word_lists.offsets, np.int64)
    is_non_empty = np.asarray(pc.binary_length(words)) > 0
    if not is_non_empty.all():
        words = words.filter(is_non_empty)
        offsets = lengths_to_offsets(is_non_empty)[offsets]
    encoded = words.dictionary_encode()
    return EncodedWords(encoded.dictionary, np.asarray(encoded.indices), offsets)


def odd_multipliers(count: int) -> np.ndarray:
    """Return deterministic pseudo-random multipliers. Each is odd, so it permutes the 64-bit integers."""
    return np.array(
        [xxhash.xxh3_64_intdigest(b"", seed) | 1 for seed in range(count)], np.uint64
    )


def compute_shingle_sets(
    words: EncodedWords, shingle_size: int = SHINGLE_WORDS
) -> list[np.ndarray]:
    """Return each text's distinct shingles of ``shingle_size`` words as sorted 64-bit hashes.

    A shorter text yields a single shingle of all its words, and a text without words yields none.
    """
    vocabulary = words.vocabulary.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
    )[words.codes]
    multipliers = odd_multipliers(shingle_size)
    shingle_hashes = np.zeros(max(len(word_hashes) - shingle_size + 1, 0), np.uint64)
    for position, multiplier in enumerate(multipliers):
        shingle_hashes += (
            word_hashes[position : position + len(shingle_hashes)] * multiplier
        )

    def get_distinct_shingles(start: int, end: int) -> np.ndarray:
        if end - start < shingle_size:
            return (word_hashes[start:end] * multipliers[: end - start]).cumsum()[-1:]
        sorted_hashes = np.sort(shingle_hashes[start : end - shingle_size + 1])
        return sorted_hashes[
            np.concatenate([[True], sorted_hashes[1:] != sorted_hashes[:-1]])
        ]

    return list(
        itertools.starmap(
            get_distinct_shingles, itertools.pairwise(words.offsets.tolist())
        )
    )
