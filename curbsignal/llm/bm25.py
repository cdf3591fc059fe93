"""A BM25 inverted index with threshold search using block-max WAND (Ding and Suel, 2011).

Scores are normalized so that an item scores 1 for a query containing all of its terms. All posting lists
are split into blocks at the same item id boundaries, and each block stores its maximum weight.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator, Sequence

import numpy as np

from curbsignal.llm.words import ranges

K1, B = 1.2, 0.75

# Upper bounds and scores are summed in different orders, so rounding could otherwise drop an item at the threshold.
_SCORE_TOLERANCE = 1e-9


class Bm25Index:
    """An inverted index over items, each given as an array of 64-bit terms."""

    def __init__(self, items: Sequence[np.ndarray], block_size: int = 32) -> None:
        lengths = np.array([len(terms) for terms in items])
        self.terms, token_term_ids = np.unique(
            np.concatenate(items), return_inverse=True
        )
        posting_keys = token_term_ids * len(items) + np.repeat(
            np.arange(len(items)), lengths
        )
        posting_keys, term_freq = np.unique(posting_keys, return_counts=True)
        term_ids, self.items = np.divmod(posting_keys, len(items))

        doc_freq = np.bincount(term_ids)
        idf = np.log1p((len(items) - doc_freq + 0.5) / (doc_freq + 0.5))
        length_norm = K1 * (1 - B + B * lengths / lengths.mean())
        weights = (
            idf[term_ids] * term_freq * (K1 + 1) / (term_freq + length_norm[self.items])
        )
        self.weights = weights / np.bincount(self.items, weights)[self.items]

        block_ids = self.items // block_size
        starts = np.flatnonzero(
            np.diff(term_ids, prepend=-1) | np.diff(block_ids, prepend=-1)
        )
        self.block_numbers = block_ids[starts]
        self.block_starts = np.append(starts, len(block_ids))
        self.block_maxima = np.maximum.reduceat(self.weights, starts)
        self.first_blocks = np.searchsorted(
            term_ids[starts], np.arange(len(self.terms) + 1)
        )
        self.list_maxima = np.maximum.reduceat(
            self.block_maxima, self.first_blocks[:-1]
        )

        # Most corpus terms are not indexed; a prefilter on their high bits rejects them without a binary search.
        self.filter_shift = np.uint64(64 - (16 * len(self.terms)).bit_length())
        self.filter = np.zeros(2 ** (64 - int(self.filter_shift)), bool)
        self.filter[self.terms >> self.filter_shift] = True

    def find_terms(self, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the positions in ``terms`` of the terms found in the index, and their term ids."""
        positions = np.flatnonzero(
            self.filter[(terms >> self.filter_shift).view(np.int64)]
        )
        term_ids = np.searchsorted(self.terms, terms[positions]).clip(
            max=len(self.terms) - 1
        )
        found = self.terms[term_ids] == terms[positions]
        return positions[found], term_ids[found]

    def search(
        self, term_ids: np.ndarray, threshold: float
    ) -> Iterator[tuple[int, float]]:
        """Yield ``(item, score)`` for every item that scores at least ``threshold`` for the given term ids."""
        term_ids = np.unique(term_ids)
        first_blocks = self.first_blocks[term_ids]
        blocks = ranges(first_blocks, self.first_blocks[term_ids + 1] - first_blocks)
        upper_bounds = np.bincount(
            self.block_numbers[blocks], self.block_maxima[blocks]
        )
        for block_id in np.flatnonzero(upper_bounds >= threshold - _SCORE_TOLERANCE):
            yield from self._wand(
                blocks[self.block_numbers[blocks] == block_id],
                threshold - _SCORE_TOLERANCE,
            )

    def _wand(
        self, blocks: np.ndarray, threshold: float
    ) -> Iterator[tuple[int, float]]:
        """Run WAND over ``blocks``. Each pivot is the first item where the summed block maxima reach the threshold."""
        items = memoryview(self.items)
        weights = memoryview(self.weights)
        starts = self.block_starts[blocks]
        ends = self.block_starts[blocks + 1]
        columns = self.items[starts], starts, ends, self.block_maxima[blocks]
        cursors = sorted(zip(*(column.tolist() for column in columns)))
        while (pivot := _find_pivot(cursors, threshold)) is not None:
            if cursors[0][0] == pivot:
                score = sum(
                    weights[pos] for item, pos, _, _ in cursors if item == pivot
                )
                if score >= threshold:
                    yield pivot, score
                pivot += 1
            advanced = (
                (bisect_left(items, pivot, pos, end), end, block_max)
                for _, pos, end, block_max in cursors
            )
            cursors = sorted(
                (items[pos], pos, end, block_max)
                for pos, end, block_max in advanced
                if pos < end
            )


def _find_pivot(
    cursors: list[tuple[int, int, int, float]], threshold: float
) -> int | None:
    upper_bound = 0.0
    for item, _, _, block_max in cursors:
        upper_bound += block_max
        if upper_bound >= threshold:
            return item
    return None
