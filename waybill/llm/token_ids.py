"""Batch encoding of texts to token ids, using a tokenizer file from the `tokenizers` library."""

from __future__ import annotations

import json
import re
import string
from array import array
from collections.abc import Iterable
from functools import cached_property
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from waybill.llm.batches import lengths_to_offsets, concat_ranges

_WORDS_PER_BATCH = 16
# UTF-8 lead bytes of all non-ASCII whitespace characters.
_UNICODE_SPACE_LEAD_BYTES = {0xC2, 0xE1, 0xE2, 0xE3}
# A byte-level vocabulary maps printable bytes to Latin-1 and the rest to code points from 256 up.
_NON_PRINTABLE_BYTES = [
    byte for byte in range(256) if byte == 32 or not chr(byte).isprintable()
]
_BYTE_TO_CODEPOINT = [
    256 + _NON_PRINTABLE_BYTES.index(byte) if byte in _NON_PRINTABLE_BYTES else byte
    for byte in range(256)
]
# Matches byte-level tokens that could merge a word with the space before the next word.
_CROSS_WORD_PATTERN = re.compile("[^ĠĊĉč]Ġ(?!Â)")


class BatchTokenizer:
    """Produces the same token ids as the `tokenizers` library, without adding special tokens."""

    def __init__(self, definition: str, parts: dict):
        self._definition = definition
        vocabulary = parts["model"]["vocab"]
        ids = (
            vocabulary.values()
            if isinstance(vocabulary, dict)
            else range(len(vocabulary))
        )
        self.largest_id = max(
            [0, *ids, *(token["id"] for token in parts["added_tokens"])]
        )

    @staticmethod
    def load(tokenizer_path: str) -> BatchTokenizer:
        """Load a tokenizer file. It is read on the driver, so executors need no access to it."""
        definition = Path(tokenizer_path).read_text("utf-8")
        config = json.loads(definition)
        pre_tokenizer = config["pre_tokenizer"] or {}
        added_tokens = config["added_tokens"]
        is_standard_bpe = (
            config["normalizer"] is None
            and (pre_tokenizer.get("type"), config["model"].get("type"))
            == ("ByteLevel", "BPE")
            and pre_tokenizer.get("use_regex", True)
            and not pre_tokenizer["add_prefix_space"]
            and not any(
                " " in token["content"] or token["lstrip"] or token["rstrip"]
                for token in added_tokens
            )
            and not any(map(_CROSS_WORD_PATTERN.search, config["model"]["vocab"]))
        )
        return (_ByteLevelTokenizer if is_standard_bpe else BatchTokenizer)(
            definition, config
        )

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def _ids(self, text: bytes) -> list[int]:
        return self._tokenizer.encode(text.decode(), add_special_tokens=False).ids

    def encode(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and per-text offsets. Texts must be valid UTF-8."""
        ids = [np.array(self._ids(text), "<u4") for text in texts]
        return np.concatenate(ids), lengths_to_offsets(
            [len(token_ids) for token_ids in ids]
        )


def _build_byte_mask(values: Iterable[int]) -> np.ndarray:
    """Return a 256-entry lookup table that is true for the given byte values."""
    return np.isin(np.arange(256), list(values))


class _ByteLevelTokenizer(BatchTokenizer):
    """Deduplicates text chunks before encoding them, which is several times faster.

    A standard byte-level BPE never merges across a space that precedes a word, or punctuation that
    follows a letter, so texts are split into chunks at those boundaries.
    """

    def __init__(self, definition: str, parts: dict):
        super().__init__(definition, parts)
        added_tokens = {
            token["id"]: token["content"].encode() for token in parts["added_tokens"]
        }
        tokens = {
            token_id: text for text, token_id in parts["model"]["vocab"].items()
        } | added_tokens
        self._token_bytes = np.array(
            [len(tokens.get(n, "")) for n in range(max(tokens) + 1)]
        )
        # Never split inside an added token or in the whitespace before one.
        reserved_bytes = set(b"".join(added_tokens.values()))
        non_word_bytes = _UNICODE_SPACE_LEAD_BYTES | {
            text[0] for text in added_tokens.values()
        }
        self._starts_word = _build_byte_mask(
            set(range(ord(" ") + 1, 256)) - non_word_bytes
        )
        self._is_letter = _build_byte_mask(string.ascii_letters.encode())
        self._is_mark = _build_byte_mask(
            set(string.punctuation.encode()) - reserved_bytes
        )

    def encode(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        data = np.frombuffer(b"".join(texts), np.uint8)
        offsets = lengths_to_offsets([len(text) for text in texts])
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[:-2] = (data[:-1] == ord(" ")) & self._starts_word[data[1:]]
        is_boundary[1:-1] |= self._is_letter[data[:-1]] & self._is_mark[data[1:]]
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        buffers = [None, pa.py_buffer(boundaries), pa.py_buffer(data)]
        chunks = pa.Array.from_buffers(pa.large_string(), len(boundaries) - 1, buffers)
        chunks = chunks.dictionary_encode()
        ids, starts = self._encode_distinct(chunks.dictionary)
        indices = chunks.indices.to_numpy()
        counts = np.diff(starts)[indices]
        return (
            ids[concat_ranges(starts[indices], counts)],
            lengths_to_offsets(counts)[boundaries.searchsorted(offsets)],
        )

    def _encode_distinct(self, chunks: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode distinct chunks, batching space-prefixed words directly into the BPE model."""
        model = self._tokenizer.model
        # Disable the model's cache: chunks are already distinct, and it would outlive the task.
        model._resize_cache(0)
        offsets = lengths_to_offsets(pc.binary_length(chunks).to_numpy())
        data = chunks.buffers()[2].to_pybytes()
        is_word = pc.match_substring_regex(chunks, r"^ [^\PL\x80-\xBF]\pL*$").to_numpy(
            False
        )
        is_batch_start = np.ones(len(offsets), bool)
        is_batch_start[1:-1] = ~(is_word[:-1] & is_word[1:])
        is_batch_start[::_WORDS_PER_BATCH] = True
        batches = pairwise(offsets[is_batch_start].tolist())
        ids = array("I")
        for (start, end), is_word_batch in zip(batches, is_word[is_batch_start[:-1]]):
            if is_word_batch:
                byte_level_text = (
                    data[start:end].decode("latin-1").translate(_BYTE_TO_CODEPOINT)
                )
                ids.fromlist([token.id for token in model.tokenize(byte_level_text)])
            else:
                ids.fromlist(self._ids(data[start:end]))
        ids = np.asarray(ids, "<u4")
        return ids, lengths_to_offsets(self._token_bytes[ids]).searchsorted(offsets)
