"""Detect credentials in text using known patterns and the tokenizer's compression ratio.

A vocabulary trained on natural text averages three or four characters per token on such text, but barely more
than one character per token on random strings.
"""

import base64
import re
from bisect import bisect_left
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import DataFrame

from dialhouse.llm.documents import annotate, broadcast_object, resolve_tokenizer_path

VOCABULARY = "byte_bpe_50k.tiktoken"
# With this vocabulary, random base64 averages about 1.3 characters per token and random hex about 1.7.
MAX_CHARACTERS_PER_TOKEN = 2.0

# Known secret formats, as kind -> (regex whose last group captures the secret, minimum secret length).
SECRET_PATTERNS = {
    "assign": (
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        8,
    ),
    "access": ("(AKIA[A-Z0-9]+)", 16),
    "hex": ("([0-9a-f]{32,})", 32),
}
RANDOM_KIND = "random"

_CANDIDATE_PATTERN = "[A-Za-z0-9+/_-]{20,}={0,2}"
_MAX_WORD_LENGTH = 1024
# Allowlist of strings that may tokenize poorly but are not secrets.
_HEX = "[0-9A-Fa-f]"
_NAME_PART = "(?:[a-z]*+(?:[A-Z][a-z]{2,}+)*+|[A-Z]++)[0-9]{0,4}+|[0-9]++"
_ALLOWLIST_PATTERNS = {
    "MD5, SHA-1 or SHA-2 digest": f"(?:0x)?(?:{_HEX}{{40}}|{_HEX}{{56}}|(?:{_HEX}{{32}}){{1,4}})",
    "labelled digest": "(?:md5|sha1|sha256|sha384|sha512)-.*",
    "UUID": f"(?:.*[/_-])?{_HEX}{{8}}(?:-{_HEX}{{4}}){{3}}-{_HEX}{{12}}",
    "ULID": "[0-7][0-9A-HJKMNP-TV-Z]{25}",
    "name, path or number": f"[+/_-]*+(?:(?:{_NAME_PART})(?:[+/_-]++|$))++",
}
_ALLOWLIST_REGEX = re.compile("|".join(_ALLOWLIST_PATTERNS.values()))
# The pre-tokenization regex the vocabulary was trained with, applied before BPE merges.
_PRETOKENIZER_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

Span = tuple[str, int, int]


@dataclass
class _Scanner:
    ranks: dict[bytes, int]
    max_ratio: float
    whole_matches: bool

    @cached_property
    def _encoding(self) -> tiktoken.Encoding:
        return tiktoken.Encoding(
            "scan",
            pat_str=_PRETOKENIZER_PATTERN,
            mergeable_ranks=self.ranks,
            special_tokens={},
        )

    def scan(self, texts: pa.LargeBinaryArray) -> list[list[Span]]:
        """Return each text's secret spans. Texts are prefiltered per pattern with Arrow's much faster regex engine."""
        spans = [[] for _ in range(len(texts))]
        for kind, (pattern, min_length) in SECRET_PATTERNS.items():
            for row, matches in _find_matches(texts, pattern):
                valid_matches = (
                    match
                    for match in matches
                    if len(match[match.lastindex]) >= min_length
                )
                spans[row] += [
                    (kind, *match.span(0 if self.whole_matches else match.lastindex))
                    for match in valid_matches
                ]
        for row, matches in _find_matches(texts, _CANDIDATE_PATTERN):
            spans[row] += list(self._random_strings(matches, spans[row]))
        return [sorted(row_spans, key=_span_start) for row_spans in spans]

    def _random_strings(
        self, candidates: Iterator[re.Match], known_spans: list[Span]
    ) -> Iterator[Span]:
        known_spans = sorted(known_spans, key=_span_start)
        prefix_max_ends = [0, *accumulate((end for _, _, end in known_spans), max)]
        for match in candidates:
            is_covered = (
                prefix_max_ends[
                    bisect_left(known_spans, match.start() + 1, key=_span_start)
                ]
                >= match.end()
            )
            if is_covered or _ALLOWLIST_REGEX.fullmatch(match[0].rstrip("=")):
                continue
            if len(match[0]) < self.max_ratio * self._tokens_in(match[0]):
                yield RANDOM_KIND, *match.span()

    def _tokens_in(self, candidate: str) -> int:
        """Count tokens in chunks, because the tokenizer cannot handle very long words."""
        chunks = (
            candidate[start : start + _MAX_WORD_LENGTH]
            for start in range(0, len(candidate), _MAX_WORD_LENGTH)
        )
        return sum(len(self._encoding.encode_ordinary(chunk)) for chunk in chunks)


def _span_start(span: Span) -> int:
    return span[1]


def _find_matches(
    texts: pa.LargeBinaryArray, pattern: str
) -> Iterator[tuple[int, Iterator[re.Match]]]:
    for row in pc.indices_nonzero(pc.match_substring_regex(texts, pattern)).to_pylist():
        yield row, re.finditer(
            pattern, texts[row].as_py().decode(errors="replace"), re.ASCII
        )


def _redact_spans(text: bytes, spans: list[Span]) -> str:
    text = text.decode(errors="replace")
    parts = []
    cursor = 0
    for kind, start, end in spans:
        if start >= cursor:
            parts += [text[cursor:start], f"<{kind}>"]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])


def scan_secrets(
    docs: DataFrame,
    vocabulary: str = VOCABULARY,
    max_characters_per_token: float = MAX_CHARACTERS_PER_TOKEN,
    redact: bool = False,
    whole_matches: bool = False,
) -> DataFrame:
    """Add a ``secrets`` column of ``(kind, start, end)`` spans in code points, ordered by start and then by kind.

    The kinds, in order, are the keys of ``SECRET_PATTERNS`` followed by ``random``: a run of 20 or more base64 or
    base64url characters averaging fewer than ``max_characters_per_token`` with the tiktoken rank file
    ``vocabulary``. Digests, UUIDs, ULIDs, names, paths, numbers and strings inside a known-pattern span are exempt
    from that check. An assignment's span covers its value or, with ``whole_matches``, its keyword through its value.

    With ``redact``, also add ``redacted_text``, in which each secret is replaced by ``<kind>``. Null text is
    treated as empty and has no secrets. Each row is scanned independently and in full.
    """
    lines = Path(resolve_tokenizer_path(vocabulary)).read_bytes().splitlines()
    ranks = {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }
    scanner = broadcast_object(
        docs.sparkSession, _Scanner(ranks, max_characters_per_token, whole_matches)
    )

    def scan_batch(texts: pa.LargeBinaryArray) -> list[list]:
        spans = scanner.value.scan(texts)
        return (
            [spans, list(map(_redact_spans, texts.to_pylist(), spans))]
            if redact
            else [spans]
        )

    schema = "secrets array<struct<kind: string, start: long, end: long>>"
    return annotate(
        docs, scan_batch, f"{schema}, redacted_text string" if redact else schema
    )
