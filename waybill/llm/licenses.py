"""Detect licence notices in documents using a positional index of the templates' rarest words.

The index maps each word with a high inverse document frequency (IDF) across the templates to its
(template, position) postings. Each indexed word in a document votes for the offset at which that
template would start. The text is only aligned with the template where several postings agree on an
offset. The index is small and is shipped in the task closure, so documents are never shuffled.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator, Sequence
from difflib import SequenceMatcher
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from waybill.llm.batches import (
    LOWER_CASE_ALPHANUMERIC,
    WordBatch,
    map_texts,
    lengths_to_offsets,
    concat_ranges,
)
from waybill.llm.columns import with_struct_fields
from waybill.llm.license_templates import TEMPLATES, Template

_INDEXED_WORD_FRACTION = 0.5
_MIN_INDEXED_WORDS = 4
_MIN_MATCHING_POSTINGS = 2
# A match may extend past either end of the template by one word per this many template words.
_WORDS_PER_SLACK = 5

_MATCH_TYPE = pa.struct(
    [
        ("label", pa.string()),
        ("kind", pa.string()),
        ("start", pa.int64()),
        ("length", pa.int64()),
        ("score", pa.float64()),
    ]
)
_SCAN_RESULT_TYPE = pa.struct(
    [("n_words", pa.int64()), ("licenses", pa.list_(_MATCH_TYPE))]
)


class _EncodedTemplate(NamedTuple):
    """A template with its words and key phrases encoded as word IDs."""

    template: Template
    words: list[int]
    key_phrases: list[list[int]]


def _tokenize(text: str) -> list[bytes]:
    return text.encode().translate(LOWER_CASE_ALPHANUMERIC).split()


def _has_phrase(words: list[int], phrase: list[int]) -> bool:
    return any(words[i : i + len(phrase)] == phrase for i in range(len(words)))


class RareWordIndex:
    """Index of (template, position) postings for the rarer half of each template's words."""

    def __init__(self, templates: Sequence[Template]):
        if not templates or not all(_tokenize(template.text) for template in templates):
            raise ValueError("the scan needs templates, each with at least one word")
        doc_freqs = Counter(
            word for template in templates for word in set(_tokenize(template.text))
        )
        word_to_id = {word: word_id for word_id, word in enumerate(sorted(doc_freqs))}
        self.vocabulary = pa.array(list(word_to_id), pa.binary())
        self.idf = np.log1p(
            len(templates) / np.array([doc_freqs[word] for word in word_to_id])
        )

        def encode(text: str) -> list[int]:
            return [word_to_id[word] for word in _tokenize(text)]

        self.patterns = [
            _EncodedTemplate(
                template,
                encode(template.text),
                [*map(encode, re.findall(r"(?s){{(.*?)}}", template.text))],
            )
            for template in templates
        ]
        postings = sorted(
            (pattern.words[position], pattern_idx, position)
            for pattern_idx, pattern in enumerate(self.patterns)
            for position in self._rarest_positions(pattern.words)
        )
        words, self.posting_pattern, self.posting_position = np.array(postings).T
        # Out-of-vocabulary words get the ID `len(vocabulary)`, which has no postings.
        self.posting_counts = np.bincount(words, minlength=len(word_to_id) + 1)
        self.posting_starts = lengths_to_offsets(self.posting_counts)
        self.votes_needed = np.minimum(
            [len(p.words) for p in self.patterns], _MIN_MATCHING_POSTINGS
        )

    def _rarest_positions(self, words: list[int]) -> np.ndarray:
        count = max(_MIN_INDEXED_WORDS, math.ceil(_INDEXED_WORD_FRACTION * len(words)))
        return np.argsort(-self.idf[words], kind="stable")[:count]

    def _candidates(
        self, words: np.ndarray, offsets: np.ndarray
    ) -> Iterator[list[int]]:
        """Yield each (text index, pattern index, start) candidate that has enough votes."""
        hits = np.flatnonzero(self.posting_counts[words])
        counts = self.posting_counts[words[hits]]
        postings = concat_ranges(self.posting_starts[words[hits]], counts)
        text_idx = np.repeat(np.searchsorted(offsets, hits, "right") - 1, counts)
        start = (
            np.repeat(hits, counts)
            - offsets[text_idx]
            - self.posting_position[postings]
        )
        votes = np.stack([text_idx, self.posting_pattern[postings], start])
        votes = votes[:, np.lexsort(votes)]
        run_starts = np.flatnonzero(np.diff(votes, prepend=-1).any(axis=0))
        is_candidate = (
            np.diff(run_starts, append=len(text_idx))
            >= self.votes_needed[votes[1, run_starts]]
        )
        yield from votes[:, run_starts[is_candidate]].T.tolist()

    def _verified(
        self, words: np.ndarray, pattern: _EncodedTemplate, start: int
    ) -> dict | None:
        """Align the template near `start`. Return the match, or None if a key phrase is missing."""
        slack = len(pattern.words) // _WORDS_PER_SLACK
        window_start = max(start - slack, 0)
        window = words[window_start : start + len(pattern.words) + slack].tolist()
        if not all(_has_phrase(window, phrase) for phrase in pattern.key_phrases):
            return None
        *runs, _ = SequenceMatcher(
            None, window, pattern.words, False
        ).get_matching_blocks()
        aligned = [word for run in runs for word in window[run.a : run.a + run.size]]
        return {
            "label": pattern.template.label,
            "kind": pattern.template.kind,
            "start": window_start + runs[0].a,
            "length": runs[-1].a + runs[-1].size - runs[0].a,
            "score": self.idf[aligned].sum() / self.idf[pattern.words].sum(),
        }

    def scan(
        self, texts: list[bytes], min_score: float
    ) -> list[tuple[int, list[dict]]]:
        """Return each text's word count and its matches, ordered by start position."""
        tokens, offsets = WordBatch.of(texts, LOWER_CASE_ALPHANUMERIC)
        words = (
            pc.index_in(tokens, self.vocabulary)
            .fill_null(len(self.vocabulary))
            .to_numpy()
        )
        matches_by_text = [[] for _ in texts]
        for text_idx, pattern_idx, start in self._candidates(words, offsets):
            text_words = words[offsets[text_idx] : offsets[text_idx + 1]]
            match = self._verified(text_words, self.patterns[pattern_idx], start)
            if match and match["score"] >= min_score:
                matches_by_text[text_idx].append(match)
        return list(
            zip(np.diff(offsets), map(_dedup_overlapping_matches, matches_by_text))
        )


def _dedup_overlapping_matches(matches: list[dict]) -> list[dict]:
    """Deduplicate overlapping matches with the same label and kind, keeping the highest score.

    An edited notice can match from both sides of the edit, but should only count once.
    """
    deduped, latest_by_key = [], {}
    for match in sorted(matches, key=lambda match: (match["start"], match["label"])):
        dedup_key = (match["label"], match["kind"])
        previous = latest_by_key.get(dedup_key)
        if previous is None or match["start"] >= previous["start"] + previous["length"]:
            latest_by_key[dedup_key] = match
            deduped.append(match)
        elif match["score"] > previous["score"]:
            previous.update(match)
    return sorted(deduped, key=lambda match: match["start"])


def scan_licenses(
    docs: DataFrame, templates: Sequence[Template] = TEMPLATES, min_score: float = 0.6
) -> DataFrame:
    """Add `n_words` and `licenses`, an array of all licence matches in `text`, to `docs`.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. Each
    match has its template's `label` and `kind`, a 0-based `start` and a `length` in words, and a
    `score`: the IDF-weighted fraction of the template's words matched in order. A match must
    contain all key phrases and score at least `min_score`.

    Null or empty text has no words and no matches. Texts are scanned in full regardless of length.
    Rows are processed independently, so duplicates are preserved and empty input gives empty output.
    """
    index = RareWordIndex(templates)
    scan_results = map_texts(
        "text", lambda texts: index.scan(texts, min_score), _SCAN_RESULT_TYPE
    )
    return with_struct_fields(docs, scan_results)
