"""BM25 weights, and an index for a corpus that fits in one task and is queried by its own documents."""

from __future__ import annotations

import numpy as np

from waybill.llm.batches import (
    LOWER_CASE_ALPHANUMERIC,
    WordBatch,
    lengths_to_offsets,
    concat_ranges,
)

K1, B = 1.2, 0.75
# Terms in more than this fraction of documents use dense posting lists, which are faster to sum.
_DENSE_TERM_FRACTION = 1 / 16


def inverse_document_frequency(doc_freqs: np.ndarray, size: int) -> np.ndarray:
    """Compute each term's IDF from its document frequency in a corpus of `size` documents."""
    return np.log1p((size - doc_freqs + 0.5) / (doc_freqs + 0.5))


def term_frequency_saturation(
    term_freqs: np.ndarray, doc_lengths: np.ndarray, mean_length: float
) -> np.ndarray:
    """Compute the BM25 term frequency factor, normalized by document length in words."""
    return (
        term_freqs
        * (K1 + 1)
        / (term_freqs + K1 * (1 - B + B * doc_lengths / (mean_length or 1)))
    )


class Bm25Index:
    """An inverted index mapping each term to its documents and its BM25 weight in each."""

    def __init__(self, texts: list[bytes]):
        self._size = size = len(texts)
        words = WordBatch.of(texts, LOWER_CASE_ALPHANUMERIC)
        vocabulary, word_ids = words.encoded()
        posting_keys = word_ids.astype(np.int64) * size + words.owners()
        posting_keys, term_freqs = np.unique(posting_keys, return_counts=True)
        term_ids, self._posted = np.divmod(posting_keys, size)
        self._holders = np.bincount(term_ids, minlength=len(vocabulary))
        self._posting_starts = lengths_to_offsets(self._holders)

        doc_lengths = np.diff(words.offsets)
        idf = inverse_document_frequency(self._holders, size)
        self._weights = idf[term_ids] * term_frequency_saturation(
            term_freqs, doc_lengths[self._posted], doc_lengths.mean()
        )

        is_dense_term = self._holders > _DENSE_TERM_FRACTION * size
        self._dense_row = np.where(is_dense_term, np.cumsum(is_dense_term) - 1, -1)
        self._dense = np.zeros((is_dense_term.sum(), size), np.float32)
        dense_mask = is_dense_term[term_ids]
        self._dense[self._dense_row[term_ids[dense_mask]], self._posted[dense_mask]] = (
            self._weights[dense_mask]
        )

        self._terms = np.sort(self._posted << 32 | term_ids).astype(np.int32)
        self._term_starts = lengths_to_offsets(
            np.bincount(self._posted, minlength=size)
        )

    def scores(self, query_idx: int) -> np.ndarray:
        """Score every document, using the distinct terms of document `query_idx` as the query."""
        query_terms = self._terms[
            self._term_starts[query_idx] : self._term_starts[query_idx + 1]
        ]
        dense_rows = self._dense_row[query_terms]
        sparse_terms = query_terms[dense_rows < 0]
        postings = concat_ranges(
            self._posting_starts[sparse_terms], self._holders[sparse_terms]
        )
        sparse_scores = np.bincount(
            self._posted[postings], self._weights[postings], self._size
        )
        return sparse_scores + self._dense[dense_rows[dense_rows >= 0]].sum(axis=0)
