"""A BM25 inverted index that uses block-max WAND to retrieve every item scoring at least a threshold.

The method is from Ding and Suel, "Faster Top-k Document Retrieval Using Block-Max Indexes" (2011).
All queries in a batch advance in lockstep, so each step is a few vectorized array operations.
"""

from typing import NamedTuple

import numpy as np

from marketlake.llm.arrays import Vocabulary, run_start_mask, count_unique

K1, B = 1.2, 0.75

_END_SENTINEL = (1 << 32) - 1
# Upper bounds and scores are summed in different orders, so allow for floating-point rounding error.
_SCORE_TOLERANCE = 1e-7


class CollectionStats(NamedTuple):
    """Collection-wide BM25 statistics.

    Attributes:
        items: number of items with at least one term.
        occurrences: total number of term occurrences.
        spread: document frequency of each indexed term, ordered by term hash.
    """

    items: int
    occurrences: int
    spread: np.ndarray


class Bm25Index:
    """Per-term posting lists, split into blocks that store their maximum impact.

    An impact is a term's BM25 weight in an item, divided by the sum of the item's weights. Scores are
    therefore normalized by the item's score against itself, and one threshold suits items of any length.
    A posting is encoded as `term << 32 | item` and each list ends with a sentinel, so a single binary
    search can advance any cursor.
    """

    def __init__(
        self,
        items: np.ndarray,
        hashes: np.ndarray,
        block_size: int = 16,
        collection: CollectionStats | None = None,
    ) -> None:
        """Index each term `hashes[i]` under item `items[i]`. Pass `collection` if the items are part of a larger one."""
        self.terms = Vocabulary(hashes)
        postings, term_freq = count_unique(self.terms.find(hashes)[1] << 32 | items)
        terms = postings >> 32
        posting_items = postings & _END_SENTINEL
        lengths = np.bincount(items)
        local_doc_freq = np.bincount(terms)
        num_items, total_terms, doc_freq = collection or CollectionStats(
            np.count_nonzero(lengths), len(items), local_doc_freq
        )
        idf = np.log1p((num_items - doc_freq + 0.5) / (doc_freq + 0.5))
        length_norm = K1 * (1 - B + B * lengths * num_items / max(total_terms, 1))
        weights = (
            idf[terms] * term_freq * (K1 + 1) / (term_freq + length_norm[posting_items])
        )

        list_ends = np.cumsum(local_doc_freq)
        self._postings = np.insert(
            postings, list_ends, np.arange(len(self.terms)) << 32 | _END_SENTINEL
        )
        self._impacts = np.insert(
            weights / np.bincount(posting_items, weights)[posting_items], list_ends, 0
        )
        self._firsts = np.flatnonzero(run_start_mask(self._postings >> 32))
        self._list_max = np.maximum.reduceat(self._impacts, self._firsts)
        is_block_start = (
            np.arange(len(self._postings)) - self._firsts[self._postings >> 32]
        ) % block_size == 0
        self._blocks = np.cumsum(is_block_start) - 1
        self._block_max = np.maximum.reduceat(
            self._impacts, np.flatnonzero(is_block_start)
        )
        self._block_last = np.maximum.reduceat(
            self._postings & _END_SENTINEL, np.flatnonzero(is_block_start)
        )

    def _seek(self, cursors: np.ndarray, items: np.ndarray) -> np.ndarray:
        """Return the position of the first posting at or after the target item in each cursor's list."""
        return np.searchsorted(
            self._postings,
            self._postings[cursors] & ~_END_SENTINEL | np.minimum(items, _END_SENTINEL),
        )

    def _pivots(
        self, queries: np.ndarray, cursors: np.ndarray, threshold: float
    ) -> np.ndarray:
        """Return each cursor's pivot: its query's first item whose cumulative upper bound reaches the threshold.

        Cursors must be sorted by query and item.
        """
        is_query_start = run_start_mask(queries)
        starts = np.flatnonzero(is_query_start)
        query_idx = np.cumsum(is_query_start) - 1
        upper_bounds = self._list_max[self._postings[cursors] >> 32]
        cumulative = np.cumsum(upper_bounds)
        meets_threshold = (
            cumulative - (cumulative - upper_bounds)[starts][query_idx]
            >= threshold - _SCORE_TOLERANCE
        )
        return np.minimum.reduceat(
            np.where(
                meets_threshold, self._postings[cursors] & _END_SENTINEL, _END_SENTINEL
            ),
            starts,
        )[query_idx]

    def score(self, terms: np.ndarray, item: int) -> float:
        """Return one item's score for the query `terms`, without applying a threshold."""
        keys = np.unique(terms) << 32 | item
        positions = np.searchsorted(self._postings, keys)
        return float(self._impacts[positions[self._postings[positions] == keys]].sum())

    def search(
        self, queries: np.ndarray, terms: np.ndarray, threshold: float
    ) -> list[tuple[int, int, float]]:
        """Return every (query, item, score) scoring at least `threshold`; `terms[i]` belongs to query `queries[i]`."""
        query_terms, _ = count_unique(queries << 32 | terms)
        queries, cursors, hits = (
            query_terms >> 32,
            self._firsts[query_terms & _END_SENTINEL],
            [],
        )
        while len(cursors):
            order = np.argsort(
                queries << 32 | self._postings[cursors] & _END_SENTINEL, kind="stable"
            )
            queries, cursors = queries[order], cursors[order]
            pivots = self._pivots(queries, cursors, threshold)
            queries, cursors, pivots = (
                values[pivots != _END_SENTINEL] for values in (queries, cursors, pivots)
            )

            is_query_start = run_start_mask(queries)
            starts, query_idx = (
                np.flatnonzero(is_query_start),
                np.cumsum(is_query_start) - 1,
            )
            items = self._postings[cursors] & _END_SENTINEL
            up_to_pivot = items <= pivots
            pivot_cursors = self._seek(cursors, pivots)
            blocks = self._blocks[pivot_cursors]
            is_candidate = (
                np.add.reduceat(self._block_max[blocks] * up_to_pivot, starts)
                >= threshold - _SCORE_TOLERANCE
            )

            scored = np.flatnonzero(
                is_candidate[query_idx]
                & (self._postings[pivot_cursors] & _END_SENTINEL == pivots)
            )
            scores = np.bincount(
                query_idx[scored], self._impacts[pivot_cursors[scored]], len(starts)
            )
            matched = np.flatnonzero(is_candidate & (scores >= threshold))
            hits += zip(
                *(
                    values.tolist()
                    for values in (
                        queries[starts[matched]],
                        pivots[starts[matched]],
                        scores[matched],
                    )
                )
            )

            # If the block-max bound is below the threshold, no item can match until one of the blocks ends or
            # another list's cursor is reached, so skip ahead.
            skip_targets = np.minimum.reduceat(
                np.where(up_to_pivot, self._block_last[blocks] + 1, items), starts
            )
            targets = np.where(is_candidate, pivots[starts] + 1, skip_targets)
            cursors[up_to_pivot] = self._seek(
                cursors[up_to_pivot], targets[query_idx[up_to_pivot]]
            )
        return hits
