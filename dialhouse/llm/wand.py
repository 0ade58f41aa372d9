"""Top-k document retrieval within one shard, using block-max WAND (Ding and Suel, 2011).

A document is fully scored only if the block maxima of the posting lists that may contain it sum to at least the
current k-th best score. A long list stores one maximum per block of documents and is read only for documents
that pass this test. In a short list each posting is its own block. Instead of advancing one cursor at a time,
the pivot test is vectorized over all documents and repeated whenever the threshold rises.
"""

from collections.abc import Iterable, Iterator
from itertools import batched, repeat

import numpy as np

from dialhouse.llm.arrays import concat_ranges

BLOCK_DOCUMENTS = 4
# A posting list is long if it contains at least one in this many documents.
_LONG_POSTINGS_RATIO = 10
# Maximum size of the dense matrix that long lists are unpacked into for random access, longest first.
_MAX_CELLS = 6 << 20
_BOUNDS_PER_BATCH = 1 << 18
# Pivots with the highest upper bounds are scored first: _FIRST_STEP * k of them, multiplied by _GROWTH each round.
_FIRST_STEP, _GROWTH = 4, 8

# Distinct terms and their frequencies in the query.
Query = tuple[np.ndarray, np.ndarray]


def top_k_indices(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of the ``k`` highest scores along the last axis, breaking ties by ascending id."""
    return np.lexsort([ids, -scores])[..., :k]


class BlockMaxIndex:
    """Inverted index in which term ``t`` has ``postings[offsets[t]:offsets[t + 1]]``, as indices into ``ids``.

    ``impacts`` holds each posting's score contribution. They are integer-valued, so sums are exact in any order.
    """

    def __init__(
        self,
        ids: np.ndarray,
        offsets: np.ndarray,
        postings: np.ndarray,
        impacts: np.ndarray,
    ):
        self._ids = ids
        self._offsets = offsets
        self._postings = postings.astype(np.intp)
        self._impacts = impacts
        self._sizes = sizes = np.diff(offsets)
        num_blocks = -(-len(ids) // BLOCK_DOCUMENTS)
        dense_terms = np.flatnonzero(sizes >= max(len(ids) / _LONG_POSTINGS_RATIO, 2))
        dense_terms = dense_terms[np.argsort(-sizes[dense_terms])][
            : _MAX_CELLS // (num_blocks * BLOCK_DOCUMENTS)
        ]
        self._columns = np.full(len(sizes), -1)
        self._columns[dense_terms] = np.arange(len(dense_terms))
        self._unpacked = np.zeros((num_blocks * BLOCK_DOCUMENTS, len(dense_terms)))
        posting_indices = concat_ranges(offsets[dense_terms], sizes[dense_terms])
        self._unpacked[
            postings[posting_indices],
            np.repeat(np.arange(len(dense_terms)), sizes[dense_terms]),
        ] = impacts[posting_indices]
        self._block_maxima = self._unpacked.reshape(
            num_blocks, BLOCK_DOCUMENTS, len(dense_terms)
        ).max(1)
        self.scored = 0

    def search(
        self,
        queries: Iterable[Query],
        k: int,
        min_scores: Iterable[float] | None = None,
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each query, yield the ids and scores of the top ``k`` documents that match any of its terms.

        If ``min_scores`` is given, with one value per query, documents that score below it are excluded.
        """
        min_scores = repeat(0) if min_scores is None else iter(min_scores)
        for batch in batched(
            queries, max(_BOUNDS_PER_BATCH // len(self._block_maxima), 1)
        ):
            dense_queries = np.zeros((len(batch), self._unpacked.shape[1]))
            sparse_queries = []
            for dense_query, (terms, term_freqs) in zip(dense_queries, batch):
                columns = self._columns[terms]
                is_dense = columns >= 0
                dense_query[columns[is_dense]] = term_freqs[is_dense]
                sparse_queries.append((terms[~is_dense], term_freqs[~is_dense]))
            for dense_query, block_bounds, sparse_query in zip(
                dense_queries, dense_queries @ self._block_maxima.T, sparse_queries
            ):
                yield self._top(
                    self._short_sums(*sparse_query),
                    block_bounds,
                    dense_query,
                    k,
                    next(min_scores),
                )

    def _top(
        self,
        partial_scores: np.ndarray,
        block_bounds: np.ndarray,
        dense_query: np.ndarray,
        k: int,
        min_score: float,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the top ``k`` ids and scores, given short-list ``partial_scores`` and long-list ``block_bounds``."""
        upper_bounds = (
            partial_scores + block_bounds.repeat(BLOCK_DOCUMENTS)[: len(partial_scores)]
        )
        top_indices = np.zeros(0, np.intp)
        scores = np.zeros(0)
        threshold = max(min_score, 1)
        batch_size = _FIRST_STEP * k
        while len(pivots := (upper_bounds >= threshold).nonzero()[0]):
            if len(pivots) > batch_size:
                pivots = pivots[
                    upper_bounds[pivots].argpartition(-batch_size)[-batch_size:]
                ]
            upper_bounds[pivots], batch_size = 0, _GROWTH * batch_size
            self.scored += len(pivots)
            pivot_scores = (
                partial_scores[pivots] + self._unpacked.take(pivots, 0) @ dense_query
            )
            meets_threshold = pivot_scores >= threshold
            top_indices = np.concatenate([top_indices, pivots[meets_threshold]])
            scores = np.concatenate([scores, pivot_scores[meets_threshold]])
            order = top_k_indices(scores, self._ids[top_indices], k)
            top_indices = top_indices[order]
            scores = scores[order]
            threshold = scores[-1] if len(top_indices) == k else threshold
        return self._ids[top_indices], scores

    def _short_sums(self, terms: np.ndarray, term_freqs: np.ndarray) -> np.ndarray:
        """Return each document's partial score from the short posting lists.

        The few repeated query terms are sorted last so that only their impacts need to be multiplied.
        """
        order = term_freqs.argsort()
        num_singletons = np.count_nonzero(term_freqs == 1)
        sizes = self._sizes[terms[order]]
        posting_indices = concat_ranges(self._offsets[terms[order]], sizes)
        impacts = self._impacts.take(posting_indices, mode="clip")
        multipliers = term_freqs[order[num_singletons:]].repeat(sizes[num_singletons:])
        impacts[len(impacts) - len(multipliers) :] *= multipliers
        partial_scores = np.zeros(len(self._ids))
        np.add.at(
            partial_scores, self._postings.take(posting_indices, mode="clip"), impacts
        )
        return partial_scores
