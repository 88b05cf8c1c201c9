"""URL allowlists and blocklists, matched by a single bit-parallel wildcard automaton.

Each glob compiles to a chain of one-bit states, and all chains are packed into an array of 64-bit
words. Each character advances all states at once (Shift-And; Baeza-Yates and Gonnet, 1992), and
that step is vectorised across URLs. Matching requires no backtracking and no shuffle.
"""

from __future__ import annotations

import re
import string
from collections.abc import Iterable, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, concat, lit, regexp_extract, translate

from waybill.llm.batches import map_texts, lengths_to_offsets
from waybill.llm.columns import with_struct_fields

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
_GLOB_TOKEN = re.compile(r"\\.|\*\*|.", re.DOTALL)
_ESCAPE = re.compile("%([0-9A-Fa-f]{2})")
# Characters that are equivalent to their percent-encoded form (RFC 3986).
_UNRESERVED = string.ascii_letters + string.digits + "-._~"
_STATE_WORDS_PER_BATCH = 1 << 16
_VERDICT_TYPE = pa.struct([("rule", pa.string()), ("verdict", pa.string())])


class Rule(NamedTuple):
    """Assigns `verdict` to URLs whose host and path fully match one of `globs`.

    In a glob, `?` matches one non-slash character, `*` any sequence of non-slash characters, and
    `**` any sequence of characters. A backslash escapes the next character.
    """

    name: str
    verdict: str
    globs: tuple[str, ...]


def glob_rule(verdict: str, glob: str) -> Rule:
    return Rule(glob, verdict, (glob,))


def site_rule(verdict: str, host: str, path: str = "/") -> Rule:
    """Build a rule matching the prefix `path` on a lowercase host and all its subdomains."""
    literal = re.sub(r"[*?\\]", r"\\\g<0>", host + path)
    return Rule(host + path, verdict, (f"{literal}**", f"*.{literal}**"))


def sort_by_specificity(rules: Iterable[Rule]) -> list[Rule]:
    """Sort rules with the most specific (longest) first, breaking ties in favour of block rules."""
    return sorted(
        rules, key=lambda rule: (-len(rule.name), rule.verdict != BLOCK, rule.name)
    )


def _normalize_escape(escape: re.Match) -> str:
    character = chr(int(escape[1], 16))
    return character if character in _UNRESERVED else escape[0].upper()


def _canonicalize_url(host_and_path: str) -> str:
    """Return the canonical host and path, so that obfuscated variants of a URL compare equal."""
    authority, _, path = _ESCAPE.sub(_normalize_escape, host_and_path).partition("/")
    host = re.sub(r":[0-9]*\Z", "", authority.rpartition("@")[2]).rstrip(".").lower()
    segments, resolved_segments = path.split("/"), []
    for segment in segments:
        if segment == "..":
            del resolved_segments[-1:]
        elif segment not in ("", "."):
            resolved_segments.append(segment)
    if segments[-1] in ("", ".", ".."):
        resolved_segments.append("")
    return "/".join([host, *resolved_segments])


class WildcardAutomaton:
    """A Shift-And matcher that compiles a list of rules into bitmasks."""

    def __init__(self, rules: Sequence[Rule]):
        globs = [
            (rule_index, glob)
            for rule_index, rule in enumerate(rules)
            for glob in rule.globs
        ]
        symbols = sorted({"/"}.union(*(glob for _, glob in globs)))
        # The masks have one row per symbol, plus a final row for all other characters.
        self.alphabet = np.array([*map(ord, symbols), 1 << 31], np.uint32)
        num_bits = 64 * (sum(len(glob) + 1 for _, glob in globs) // 64 + 1)
        enter, stay = np.zeros((2, len(self.alphabet), num_bits), bool)
        start, accept = np.zeros((2, num_bits), bool)
        self.rule_of_state = np.full(num_bits, -1)
        not_slash = self.alphabet != ord("/")
        state = 0
        for rule_index, glob in globs:
            start[state] = True
            for token in _GLOB_TOKEN.findall(glob):
                if token in ("*", "**"):
                    stay[:, state] |= not_slash | (token == "**")
                else:
                    state += 1
                    enter[:, state] = (
                        not_slash if token == "?" else self.alphabet == ord(token[-1])
                    )
            accept[state], self.rule_of_state[state] = True, rule_index
            state += 1
        self.enter, self.stay, self.start, self.accept = (
            np.packbits(mask, axis=-1, bitorder="little").view("<u8")
            for mask in (enter, stay, start, accept)
        )

    def first_matches(self, urls: Sequence[str]) -> np.ndarray:
        """Return the index of the first matching rule for each URL, or -1 if none matches."""
        rule_indices = np.full(len(urls), -1)
        length_order = np.argsort([-len(url) for url in urls])
        batch_size = max(1, _STATE_WORDS_PER_BATCH // len(self.start))
        for offset in range(0, len(urls), batch_size):
            batch = length_order[offset : offset + batch_size]
            accepted = self._final_states([urls[i] for i in batch]) & self.accept
            bits = np.unpackbits(accepted.view(np.uint8), axis=1, bitorder="little")
            rule_indices[batch] = np.where(
                bits.any(axis=1), self.rule_of_state[bits.argmax(axis=1)], -1
            )
        return rule_indices

    def _final_states(self, urls_longest_first: Sequence[str]) -> np.ndarray:
        lengths = np.array([len(url) for url in urls_longest_first])
        offsets = lengths_to_offsets(lengths)
        codepoints = np.frombuffer(
            "".join(urls_longest_first).encode("utf-32-le"), "<u4"
        )
        symbols = np.searchsorted(self.alphabet, codepoints)
        symbols[self.alphabet[symbols] != codepoints] = -1
        states = np.tile(self.start, (len(lengths), 1))
        for position, num_active in enumerate(
            np.searchsorted(-lengths, -np.arange(lengths[0]))
        ):
            active = states[:num_active]
            symbol = symbols[offsets[:num_active] + position]
            shifted = active << 1
            shifted[:, 1:] |= active[:, :-1] >> 63
            active[:] = (shifted & self.enter[symbol]) | (active & self.stay[symbol])
        return states


def filter_urls(
    pages: DataFrame,
    rules: Sequence[Rule],
    default: str = ALLOW,
    url: Column | str = "url",
    resolve: bool = False,
) -> DataFrame:
    """Add `host`, `path`, the name of the first matching `rule`, and a `verdict` to `pages`.

    The host follows the first `://`, with A-Z lowercased. The path excludes any query or fragment.
    Both are empty if the URL is null or has no `://`. If no rule matches, `rule` is null and the
    verdict is `default`. URLs are never truncated and rows are matched independently, so duplicates
    are preserved and empty input produces empty output.

    With `resolve`, URLs are canonicalized before matching. This handles credentials, ports, a
    trailing dot on the host, unnecessary percent-encoding, dot segments and repeated or missing
    slashes. It does not affect the `host` and `path` columns.
    """
    automaton = WildcardAutomaton(rules)
    verdicts = [*((rule.name, rule.verdict) for rule in rules), (None, default)]

    def classify_urls(urls: list[bytes]) -> list[tuple[str | None, str]]:
        decoded = [url.decode(errors="replace") for url in urls]
        rule_indices = automaton.first_matches(
            [*map(_canonicalize_url, decoded)] if resolve else decoded
        )
        return [verdicts[rule_index] for rule_index in rule_indices]

    host, path = (
        regexp_extract(coalesce(url, lit("")), _HOST_AND_PATH, n) for n in (1, 2)
    )
    host = translate(host, string.ascii_uppercase, string.ascii_lowercase)
    parsed_df = pages.withColumns({"host": host, "path": path})
    return with_struct_fields(
        parsed_df, map_texts(concat("host", "path"), classify_urls, _VERDICT_TYPE)
    )
