"""Exact top-k search by inner product over sparse vectors, with a block-max inverted index (Ding and Suel, 2011)."""

import numpy as np

from fieldops.llm.arrays import concat_ranges, run_offsets

BLOCK_ROWS = 32
# Round scores and bounds to the same precision so that equal vectors tie regardless of summation order.
_DIGITS = 12


class BlockMaxIndex:
    """An inverted index that splits posting lists into blocks of consecutive rows, storing each block's max weight."""

    def __init__(
        self,
        rows: np.ndarray,
        terms: np.ndarray,
        weights: np.ndarray,
        block_rows: int = BLOCK_ROWS,
    ):
        """Build the index from the vectors' positive entries, given in coordinate (COO) format."""
        order = np.lexsort((rows, terms))
        self._rows = rows[order]
        self._weights = weights[order]
        self._block_rows = block_rows
        self._offsets = run_offsets(terms[order], self._rows // block_rows)
        block_starts = self._offsets[:-1]
        self._terms, self._blocks = (
            terms[order][block_starts],
            self._rows[block_starts] // block_rows,
        )
        self._maxima = np.maximum.reduceat(self._weights, block_starts)

    def nearest(
        self, terms: np.ndarray, weights: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the top ``k`` rows that share a term with the query, and their scores. Ties go to the lower row id.

        Blocks are scored in descending order of upper bound until no remaining block can change the result.
        """
        starts = np.searchsorted(self._terms, terms)
        counts = np.searchsorted(self._terms, terms, "right") - starts
        entries = concat_ranges(starts, counts)
        query_weights = np.repeat(weights, counts)
        blocks = self._blocks[entries]
        bounds = np.bincount(blocks, query_weights * self._maxima[entries]).round(
            _DIGITS
        )
        pending = np.argsort(-bounds, kind="stable")[: np.count_nonzero(bounds)]

        rows = np.empty(0, np.int64)
        scores = np.empty(0)
        batch_size = 4
        while len(pending):
            in_batch = np.zeros(len(bounds), bool)
            in_batch[pending[:batch_size]] = True
            batch_entries = entries[in_batch[blocks]]
            lengths = self._offsets[batch_entries + 1] - self._offsets[batch_entries]
            postings = concat_ranges(self._offsets[batch_entries], lengths)
            candidates, inverse = np.unique(self._rows[postings], return_inverse=True)
            products = (
                np.repeat(query_weights[in_batch[blocks]], lengths)
                * self._weights[postings]
            )
            rows = np.append(rows, candidates)
            scores = np.append(scores, np.bincount(inverse, products).round(_DIGITS))
            top_k = np.lexsort((rows, -scores))[:k]
            rows = rows[top_k]
            scores = scores[top_k]
            pending = pending[batch_size:]
            batch_size = 4 * batch_size
            if len(rows) == k:
                can_win_tie = (bounds[pending] == scores[-1]) & (
                    pending * self._block_rows < rows[-1]
                )
                pending = pending[(bounds[pending] > scores[-1]) | can_win_tie]
        return rows, scores
