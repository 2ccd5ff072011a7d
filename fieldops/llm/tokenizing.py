"""Batch-encode texts with a pretrained tokenizer, exactly matching its library's output for each full text.

Long texts are split at the tokenizer's own word boundaries, and the segments are encoded in batches of
similar byte size. A tokenizer that discards whitespace encodes each word independently of its context,
so each worker caches token ids by word and only encodes cache misses.
"""

import functools
import itertools
import os
import re
from collections.abc import Callable, Iterator, Sequence
from pathlib import Path
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tokenizers

from fieldops.errors import SetupError
from fieldops.llm.arrays import lengths_to_offsets, concat_ranges, row_sums
from fieldops.llm.words import slice_by_bytes, split_words, text_bytes, fill_null_texts

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_TOKENIZER = "byte_bpe_50k.json"
CONTEXT_TOKENS = 2048

SEGMENT_BYTES = 1 << 16
_LIBRARY_BATCH_BYTES = 1 << 16
_REMEMBERED_BYTES = 64 << 20

# A single space between two alphanumerics: no normalisation, special token or merge crosses it.
_WORD_BOUNDARY = re.compile(rb"(?<=[0-9A-Za-z]) (?=[0-9A-Za-z])")
# Used to detect how a tokenizer handles whitespace and whether its input can be split safely.
_PROBE_TEXT = " It's one of the 12 345 cafés in New York,  and\tso\r\non a\n\nline . <|endoftext|> a b "

type _Library = Callable[[list[str]], Sequence[Sequence[int]]]


class TokenizerFile(NamedTuple):
    """The contents of a ``.json`` (tokenizers) or ``.model`` (sentencepiece) file, serialised with Spark tasks."""

    suffix: str
    content: bytes

    @classmethod
    def read(cls, path: str | Path) -> Self:
        """Read a tokenizer file, resolving relative paths against the ``TOKENIZER_DIR`` environment variable."""
        file = Path(os.environ.get(TOKENIZER_DIR_ENV_VAR, ""), path)
        if file.suffix not in (".json", ".model") or not file.is_file():
            raise SetupError(f"{file} is not a .json or .model tokenizer file")
        return cls(file.suffix, file.read_bytes())


def load_json_tokenizer(file: TokenizerFile) -> tokenizers.Tokenizer:
    # Disable tokenizer parallelism by default, since Spark already runs a task on every core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = tokenizers.Tokenizer.from_buffer(file.content)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def make_json_backend(tokenizer: tokenizers.Tokenizer) -> _Library:
    return lambda texts: [
        encoding.ids
        for encoding in tokenizer.encode_batch_fast(texts, add_special_tokens=False)
    ]


def encode_texts(backend: _Library, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Encode each text independently and return the concatenated token ids and per-text token counts."""
    ids, lengths = [np.empty(0, np.uint32)], []
    for chunk in slice_by_bytes(texts, _LIBRARY_BATCH_BYTES):
        encoded = backend(texts[chunk].to_numpy(zero_copy_only=False).tolist())
        ids.append(np.fromiter(itertools.chain.from_iterable(encoded), np.uint32))
        lengths += map(len, encoded)
    return np.concatenate(ids), np.array(lengths, np.int64)


class _WordTokenCache:
    """Caches token ids by word. When full, it evicts the newer half, which holds the rarer words."""

    def __init__(self, backend: _Library):
        self._library = backend
        self._words = pa.array([], pa.large_string())
        self._offsets = np.zeros(1, np.int64)
        self.ids = np.empty(0, np.uint32)

    def look_up(self, vocabulary: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the start offset in ``ids`` and token count of each of these distinct words, encoding cache misses."""
        while (
            self._words.nbytes + self._offsets.nbytes + self.ids.nbytes
            > _REMEMBERED_BYTES
        ):
            half = len(self._words) // 2
            self._words, self._offsets = self._words[:half], self._offsets[: half + 1]
            self.ids = self.ids[: self._offsets[-1]]
        vocab_indices = np.asarray(pc.index_in(self._words, vocabulary).fill_null(-1))
        hits = np.flatnonzero(vocab_indices >= 0)
        cache_indices = np.full(len(vocabulary), -1)
        cache_indices[vocab_indices[hits]] = hits

        uncached_words = vocabulary.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(
            len(uncached_words)
        )
        ids, lengths = encode_texts(self._library, uncached_words)
        self._words = pa.concat_arrays([self._words, uncached_words])
        self._offsets = np.concatenate(
            [self._offsets, len(self.ids) + lengths.cumsum()]
        )
        self.ids = np.concatenate([self.ids, ids])
        return (
            self._offsets[cache_indices],
            self._offsets[cache_indices + 1] - self._offsets[cache_indices],
        )


class Encoder:
    """Encodes text without added special tokens, truncation or padding. Nulls are treated as empty strings."""

    def __init__(self, file: TokenizerFile, segment_bytes: int = SEGMENT_BYTES):
        if file.suffix == ".json":
            self._library = make_json_backend(load_json_tokenizer(file))
        else:
            processor = sentencepiece.SentencePieceProcessor(model_proto=file.content)
            self._library = functools.partial(processor.encode, num_threads=1)
        first, *rest = (
            part.decode() for part in _WORD_BOUNDARY.split(_PROBE_TEXT.encode())
        )
        self._known = (
            _WordTokenCache(self._library)
            if self._survives(_PROBE_TEXT.split())
            else None
        )
        self._keeps_space = self._survives([first, *(f" {part}" for part in rest)])
        self._segment_bytes = (
            segment_bytes
            if self._keeps_space or self._survives([first, *rest])
            else None
        )

    def _survives(self, parts: list[str]) -> bool:
        return (
            list(itertools.chain.from_iterable(self._library(parts)))
            == self._library([_PROBE_TEXT])[0]
        )

    def _segments(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Split texts at safe boundaries and return the segments and per-text segment offsets."""
        texts = fill_null_texts(texts)
        data, offsets = text_bytes(texts)
        split_points = []
        for row in np.flatnonzero(np.diff(offsets) > (self._segment_bytes or np.inf)):
            position, end = offsets[row : row + 2].tolist()
            while boundary := _WORD_BOUNDARY.search(
                data.data, position + self._segment_bytes, end
            ):
                split_points.append(position := boundary.start())
        if not split_points:
            return texts, np.arange(len(offsets))
        bounds = np.sort(np.concatenate([offsets, split_points]))
        segments = pa.LargeStringArray.from_buffers(
            len(bounds) - 1, pa.py_buffer(bounds), pa.py_buffer(data)
        )
        if not self._keeps_space:
            segments = pc.if_else(
                np.isin(bounds[:-1], split_points),
                pc.utf8_slice_codeunits(segments, 1),
                segments,
            )
        return segments, np.arange(len(offsets)) + np.searchsorted(
            split_points, offsets
        )

    def _encode(
        self, segments: pa.Array, return_ids: bool
    ) -> Iterator[tuple[np.ndarray | None, np.ndarray]]:
        for chunk in slice_by_bytes(segments):
            if self._known is None:
                yield encode_texts(self._library, segments[chunk])
            else:
                words = split_words(segments[chunk])
                starts, lengths = (
                    values[words.codes]
                    for values in self._known.look_up(words.vocabulary)
                )
                yield (
                    self._known.ids[concat_ranges(starts, lengths)]
                    if return_ids
                    else None
                ), row_sums(lengths, words.offsets)

    def lengths(self, texts: pa.Array) -> np.ndarray:
        """Return the token count of each text. Requires at least one text."""
        segments, offsets = self._segments(texts)
        return row_sums(
            np.concatenate([lengths for _, lengths in self._encode(segments, False)]),
            offsets,
        )

    def ids(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and per-text offsets. Requires at least one text."""
        segments, offsets = self._segments(texts)
        ids, lengths = map(
            np.concatenate, zip(*self._encode(segments, True), strict=True)
        )
        return ids, lengths_to_offsets(lengths)[offsets]


@functools.lru_cache(maxsize=1)
def worker_encoder(file: TokenizerFile) -> Encoder:
    """Return an encoder that is cached per Python worker and reused across tasks."""
    return Encoder(file)
