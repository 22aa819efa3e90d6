"""Exact nearest-neighbour search over sparse unit vectors using a block-max inverted index (Ding and Suel 2011).

Examples are split into blocks by id. For each term and block, the index stores the postings and their
maximum weight, which give an upper bound on a query's cosine similarity to any example in the block. Blocks
are scored in descending order of upper bound, stopping once no remaining bound reaches the top-k threshold.
"""

import numpy as np

from cardgauge.llm.arrays import concat_ranges, run_starts

# Tolerance that exceeds the floating-point rounding error in a dot product of weights.
_EPSILON = 1e-9


class BlockMaxIndex:
    """Index of (``example_ids``, ``terms``, ``weights``) postings, with positive weights and terms < ``n_terms``."""

    def __init__(
        self,
        example_ids: np.ndarray,
        terms: np.ndarray,
        weights: np.ndarray,
        n_terms: int,
        block_size: int = 32,
    ):
        order = np.lexsort([example_ids, terms])
        self.block_size = block_size
        self.n_blocks = int(example_ids.max(initial=0)) // block_size + 1
        self.slots = example_ids[order] % block_size
        self.weights = weights[order]
        cell_keys = (
            terms[order].astype(np.int64) * self.n_blocks
            + example_ids[order] // block_size
        )
        self.cell_starts = run_starts(cell_keys)
        self.cell_sizes = np.diff(self.cell_starts, append=len(cell_keys))
        self.cell_maxima = np.maximum.reduceat(self.weights, self.cell_starts)
        cell_terms, self.cell_blocks = np.divmod(
            cell_keys[self.cell_starts], self.n_blocks
        )
        self.term_starts = np.searchsorted(cell_terms, np.arange(n_terms + 1))

    def nearest(
        self, terms: np.ndarray, weights: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return ids and scores of the top ``k`` examples with positive cosine similarity. Break ties by lowest id."""
        cell_counts = self.term_starts[terms + 1] - self.term_starts[terms]
        cells = concat_ranges(self.term_starts[terms], cell_counts)
        query_weights = np.repeat(weights, cell_counts)
        upper_bounds = np.bincount(
            self.cell_blocks[cells],
            query_weights * self.cell_maxima[cells],
            self.n_blocks,
        )
        block_order = np.argsort(-upper_bounds)
        block_ranks = np.argsort(block_order)[self.cell_blocks[cells]]

        top_ids = np.empty(0, np.int64)
        top_scores = np.empty(0)
        n_scored = 0
        n_candidate_blocks = np.count_nonzero(upper_bounds)
        while n_scored < n_candidate_blocks:
            batch_end = min(4 * n_scored + 4, n_candidate_blocks)
            in_batch = (block_ranks >= n_scored) & (block_ranks < batch_end)
            scores = self._scores(
                cells[in_batch],
                query_weights[in_batch],
                block_ranks[in_batch] - n_scored,
            )
            hits = np.flatnonzero(
                scores >= top_scores[-1] if len(top_ids) == k else scores
            )
            block, slot = np.divmod(hits, self.block_size)
            top_ids = np.append(
                top_ids, block_order[n_scored + block] * self.block_size + slot
            )
            top_scores = np.append(top_scores, scores[hits])
            top_k = np.lexsort([top_ids, -top_scores])[:k]
            top_ids = top_ids[top_k]
            top_scores = top_scores[top_k]
            n_scored = batch_end
            if len(top_ids) == k:
                n_candidate_blocks = min(
                    n_candidate_blocks,
                    np.count_nonzero(upper_bounds >= top_scores[-1] - _EPSILON),
                )
        return top_ids, top_scores

    def _scores(
        self, cells: np.ndarray, query_weights: np.ndarray, block_ranks: np.ndarray
    ) -> np.ndarray:
        """Compute cosine similarities for the examples in the blocks of ``cells``, ordered by ``block_ranks``."""
        sizes = self.cell_sizes[cells]
        postings = concat_ranges(self.cell_starts[cells], sizes)
        score_indices = (
            np.repeat(block_ranks * self.block_size, sizes) + self.slots[postings]
        )
        return np.bincount(
            score_indices, np.repeat(query_weights, sizes) * self.weights[postings]
        )
