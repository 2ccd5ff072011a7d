"""Brute-force reference implementations of the corpus operators."""

import hashlib
import itertools
import os
import re
import string
import struct
import zlib
from collections import Counter, defaultdict

import numpy as np
from tokenizers import Tokenizer

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def tokenizer_path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def token_ids(texts, tokenizer_name: str = "word_bpe_49k.json") -> list[list[int]]:
    tokenizer = Tokenizer.from_file(tokenizer_path(tokenizer_name))
    return [
        encoding.ids
        for encoding in tokenizer.encode_batch(
            [text or "" for text in texts], add_special_tokens=False
        )
    ]


def chunk_documents(rows, chunk_size: int) -> list[tuple]:
    """Return (doc_id, chunk index, start offset, length, checksum) for each token chunk."""
    chunks = []
    for (doc_id, _), ids in zip(
        rows, token_ids([text for _, text in rows]), strict=True
    ):
        for index, chunk in enumerate(itertools.batched([*ids, 0], chunk_size)):
            checksum = zlib.crc32(struct.pack(f"<{len(chunk)}I", *chunk))
            chunks.append((doc_id, index, index * chunk_size, len(chunk), checksum))
    return chunks


def shingles(text: str | None, width: int = 5) -> frozenset:
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(_LOWER))
    return frozenset(
        " ".join(words[start : start + width])
        for start in range(max(len(words) - width + 1, 1))
        if words
    )


def similar_pairs(
    rows, percent: int = 80, width: int = 5
) -> dict[tuple[int, int], float]:
    shingle_sets = {doc_id: shingles(text, width) for doc_id, text in rows}
    inverted_index = defaultdict(list)
    for doc_id in sorted(shingle_sets):
        for shingle in shingle_sets[doc_id]:
            inverted_index[shingle].append(doc_id)
    overlaps = Counter()
    for doc_ids, count in Counter(map(tuple, inverted_index.values())).items():
        for pair in itertools.combinations(doc_ids, 2):
            overlaps[pair] += count
    unions = {
        (a, b): len(shingle_sets[a]) + len(shingle_sets[b]) - overlap
        for (a, b), overlap in overlaps.items()
    }
    return {
        pair: overlaps[pair] / union
        for pair, union in unions.items()
        if 100 * overlaps[pair] >= percent * union
    }


def connected_components(nodes, edges) -> dict[int, int]:
    labels = {node: node for node in nodes}
    while pending_edges := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for a, b in pending_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels


def base_secrets(text: str | None) -> list[tuple[str, int, int]]:
    assignment_pattern = r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    rules = [
        ("assign", assignment_pattern, 2, 12),
        ("access", "AKIA[A-Z0-9]+", 0, 18),
        ("hex", "[0-9a-f]+", 0, 16),
    ]
    spans = [
        (kind, *match.span())
        for kind, pattern, group, min_length in rules
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def nearest(
    ids: np.ndarray, vectors: np.ndarray, query_id: int, k: int
) -> list[tuple[int, float]]:
    scores = (vectors * vectors[ids == query_id]).sum(axis=1)
    top_indices = [
        index for index in np.lexsort((ids, -scores))[: k + 1] if ids[index] != query_id
    ]
    return [(ids[index], scores[index]) for index in top_indices[:k]]


def chat_summary(turns) -> tuple:
    """Return the turn count, the transcript hash, and the length and hash of the concatenated assistant text."""
    assistant_text = "".join(text or "" for role, text in turns if role == "assistant")
    transcript = "".join(f"{role or ''}\n{text or ''}\n" for role, text in turns)
    return len(turns), sha256(transcript), len(assistant_text), sha256(assistant_text)
