"""Exact top-k dot product search over sparse, positive vectors, using a block-max inverted index.

The indexed vectors are partitioned into blocks, and each term's posting list stores its maximum weight per block.
These maxima give an upper bound on the score of any vector in a block. Blocks are scored in descending order of
upper bound, and are pruned once their bound falls below the k-th best score (Ding and Suel, "Faster Top-k Document
Retrieval Using Block-Max Indexes", 2011).
"""

import numpy as np

BLOCK_SIZE = 32


class BlockMaxIndex:
    """Inverted index with one posting per (vector, term) pair. Prunes best when similar vectors have nearby ids."""

    def __init__(
        self,
        vector_ids: np.ndarray,
        term: np.ndarray,
        weights: np.ndarray,
        term_count: int,
    ):
        order = np.lexsort([vector_ids, term])
        self.vector = vector_ids[order]
        self.weight = weights[order]
        term = term[order]

        # A segment is the part of a term's posting list that falls within one block.
        block_ids = self.vector // BLOCK_SIZE
        segment_starts = np.flatnonzero(
            np.diff(term, prepend=-1) | np.diff(block_ids, prepend=-1)
        )
        self.segment_bounds = np.searchsorted(
            term[segment_starts], np.arange(term_count + 1)
        )
        self.posting_bounds = np.append(segment_starts, len(term))
        self.block = block_ids[segment_starts]
        self.block_max = np.maximum.reduceat(self.weight, segment_starts)

    def nearest(
        self, terms: np.ndarray, weights: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and scores of the top ``k`` vectors by positive dot product, breaking ties by lowest id."""
        segments, segment_query_weights = _expand(self.segment_bounds, terms, weights)
        block_ids = self.block[segments]
        upper_bounds = np.bincount(
            block_ids, segment_query_weights * self.block_max[segments]
        )
        pending_blocks = np.argsort(-upper_bounds)[: np.count_nonzero(upper_bounds)]

        top_ids = np.empty(0, int)
        scores = np.empty(0)
        batch_size = 2
        while len(pending_blocks):
            in_batch = np.isin(block_ids, pending_blocks[:batch_size])
            postings, query_weights = _expand(
                self.posting_bounds, segments[in_batch], segment_query_weights[in_batch]
            )
            vector_ids, vector_idx = np.unique(
                self.vector[postings], return_inverse=True
            )
            top_ids = np.append(top_ids, vector_ids)
            scores = np.append(
                scores, np.bincount(vector_idx, query_weights * self.weight[postings])
            )
            top_idx = np.lexsort([top_ids, -scores])[:k]
            top_ids = top_ids[top_idx]
            scores = scores[top_idx]
            pending_blocks = pending_blocks[batch_size:]
            batch_size = 4 * batch_size
            if len(top_ids) == k:
                pending_blocks = pending_blocks[
                    upper_bounds[pending_blocks] >= scores[-1]
                ]
        return top_ids, scores


def _expand(
    bounds: np.ndarray, lists: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the positions of all entries in the given lists, and each list's value repeated once per entry."""
    lengths = bounds[lists + 1] - bounds[lists]
    positions = np.arange(lengths.sum()) + (
        bounds[lists + 1] - lengths.cumsum()
    ).repeat(lengths)
    return positions, values.repeat(lengths)
