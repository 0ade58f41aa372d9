"""Streaming byte-pair encoding (BPE) and decoding of documents.

A vocabulary is a byte-level BPE file from the ``tokenizers`` library. The library provides the normaliser and
pre-tokenizer, whose Unicode tables must match exactly; merging and decoding are implemented here. Token ids are
stored in the format training loaders expect: little-endian unsigned 32-bit integers packed into one binary value.
"""

import codecs
import json
import re
import struct
from collections.abc import Iterator
from itertools import count
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from pyspark import Broadcast
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from dialhouse.llm.arrays import flatten_bytes
from dialhouse.llm.documents import annotate, broadcast_object, resolve_tokenizer_path
from dialhouse.llm.merges import MergeTransducer, compute_lookahead

ID_BYTES = 4
# Number of characters (when encoding) or tokens (when decoding) processed per streaming step.
STEP_SIZE = 1 << 14

# Unicode's White_Space characters.
_SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
# A word never extends into whitespace, or from a letter into a full stop or comma. Chunks split at these
# boundaries therefore tokenize the same way regardless of context.
_CHUNK = re.compile(
    f"[{_SPACE}]*+[^{_SPACE}][^{_SPACE}.,]*+(?:[.,](?<![A-Za-z].)[^{_SPACE}.,]*+)*+|[{_SPACE}]+"
)
_CHUNK_BOUNDARY = re.compile(f"(?<![{_SPACE}])[{_SPACE}]")
# The chunking above is valid for the ByteLevel pre-tokenizer's built-in pattern and for this one.
_WORDS_WITHOUT_SPACE = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
# Anything but a combining mark or trailing Hangul jamo: normalisation never composes it with the previous character.
_CHARACTER_BOUNDARY = regex.compile(r"[^\p{M}\u1160-\u11ff]")
# Characters of lookahead needed to confirm a word boundary; "'ll" needs the most.
_SPLIT_LOOKAHEAD = 4

# Limits of the per-worker token id cache: number of entries, and chunk length in characters.
_MEMO_ENTRIES, _MEMO_LONGEST = 1_000_000, 32


def _steps(
    text: str, boundary: "re.Pattern | regex.Pattern", step_size: int
) -> Iterator[tuple[str, bool]]:
    """Yield ``(segment, is_last)`` pairs, ending each segment at the first boundary after ``step_size`` characters."""
    start = 0
    while len(text) > start + step_size and (
        match := boundary.search(text, start + step_size)
    ):
        yield text[start : match.start()], False
        start = match.start()
    yield text[start:], True


def _byte_alphabet() -> dict[int, int]:
    """Map vocabulary code points to bytes. Printable bytes represent themselves; the rest start at U+0100, in order."""
    code_points = count(0x100)
    return {
        byte if chr(byte).isprintable() and byte != 0x20 else next(code_points): byte
        for byte in range(256)
    }


class Codec:
    """BPE encoder and decoder for a single vocabulary file."""

    def __init__(self, file: str, step_size: int = STEP_SIZE):
        source = Path(resolve_tokenizer_path(file)).read_text(encoding="utf-8")
        spec = json.loads(source)
        _validate_tokenizer_spec(spec)
        model = spec["model"]
        tokenizer = Tokenizer.from_str(source)
        merges = [
            tuple(merge.split(" ") if isinstance(merge, str) else merge)
            for merge in model["merges"]
        ]
        self.lookahead = compute_lookahead(merges)
        self._ranks = {merge: rank for rank, merge in enumerate(merges)}
        self._word_end = model.get("end_of_word_suffix") or ""
        self._normalizer = tokenizer.normalizer
        self._splitter = tokenizer.pre_tokenizer
        self._step = step_size

        special_ids = {token["content"]: token["id"] for token in spec["added_tokens"]}
        self._special = re.compile(
            f"({'|'.join(map(re.escape, sorted(special_ids, key=len, reverse=True))) or '(?!)'})"
        )
        token_to_id = model["vocab"] | special_ids
        self._packed = {
            token: struct.pack("<I", token_id)
            for token, token_id in token_to_id.items()
        }
        self._memo: dict[str, bytes] = {}

        # If the file defines no decoder, tokens are emitted verbatim and separated by spaces.
        self._separator = b"" if spec["decoder"] else b" "
        alphabet = _byte_alphabet()
        id_to_bytes = [b""] * (max(token_to_id.values()) + 2)
        for token, token_id in token_to_id.items():
            verbatim = self._separator or token in special_ids
            token_bytes = (
                token.encode()
                if verbatim
                else token.translate(alphabet).encode("latin-1")
            )
            id_to_bytes[token_id] = self._separator + token_bytes
        self._spellings = pa.array(id_to_bytes, pa.large_binary())

    def encode(self, text: str) -> Iterator[bytes]:
        """Yield the packed token ids of ``text`` incrementally. Special tokens in the text map to their own ids."""
        get_cached = self._memo.get
        for segment, _ in _steps(text, _CHUNK_BOUNDARY, self._step):
            yield b"".join(
                [
                    get_cached(chunk) or self._encode_chunk(chunk)
                    for chunk in _CHUNK.findall(segment)
                ]
            )

    def decode(self, packed_ids: bytes) -> Iterator[str]:
        """Yield the decoded text incrementally. Unknown ids are skipped, and invalid UTF-8 becomes U+FFFD.

        Only ``pending`` is buffered between steps: at most three bytes of an incomplete character.
        """
        ids = np.frombuffer(packed_ids, "<u4", len(packed_ids) // ID_BYTES)
        pending = b""
        unknown_id = len(self._spellings) - 1
        skip_bytes = len(self._separator)
        for start in range(0, len(ids), self._step):
            data, _ = flatten_bytes(
                self._spellings.take(
                    np.minimum(ids[start : start + self._step], unknown_id)
                )
            )
            pending += data[skip_bytes:].tobytes()
            skip_bytes = 0 if len(data) else skip_bytes
            text, consumed = codecs.utf_8_decode(
                pending, "replace", start + self._step >= len(ids)
            )
            pending = pending[consumed:]
            yield text

    def _encode_chunk(self, chunk: str) -> bytes:
        transducer = MergeTransducer(self._ranks, self.lookahead, self._word_end)
        packed_ids = bytearray()
        for i, part in enumerate(self._special.split(chunk)):
            if i % 2:
                packed_ids += self._packed[part]
                continue
            for symbols, ends_word in self._word_pieces(part):
                tokens = transducer.feed(symbols) + (
                    transducer.end_word() if ends_word else []
                )
                packed_ids += b"".join(map(self._packed.__getitem__, tokens))
        if len(self._memo) >= _MEMO_ENTRIES:
            # Evict the newest entries: frequent chunks are cached early, so these are the least likely to be reused.
            for _ in range(_MEMO_ENTRIES // 4):
                self._memo.popitem()
        if len(chunk) <= _MEMO_LONGEST:
            self._memo[chunk] = bytes(packed_ids)
        return bytes(packed_ids)

    def _word_pieces(self, text: str) -> Iterator[tuple[str, bool]]:
        """Pre-tokenize ``text`` into ``(symbols, ends_word)`` pairs. A long word may span several pairs."""
        pending = ""
        for segment, is_last in _steps(text, _CHARACTER_BOUNDARY, self._step):
            buffer = pending + (
                self._normalizer.normalize_str(segment) if self._normalizer else segment
            )
            pending = ""
            safe_end = len(buffer) if is_last else len(buffer) - _SPLIT_LOOKAHEAD
            for symbols, (start, end) in self._splitter.pre_tokenize_str(buffer):
                if end > safe_end:
                    # Carry over enough of the unfinished word for the pre-tokenizer to classify it the same way.
                    split_at = max(start, safe_end - _SPLIT_LOOKAHEAD)
                    yield symbols[: len(buffer[start:split_at].encode())], False
                    pending = buffer[split_at:]
                    break
                yield symbols, True


def _validate_tokenizer_spec(spec: dict) -> None:
    model = spec["model"]
    pre_tokenizer = spec["pre_tokenizer"] or {}
    unsupported_flags = ("single_word", "lstrip", "rstrip", "normalized")
    *first_steps, last_step = pre_tokenizer.get("pretokenizers", [pre_tokenizer])
    expected_patterns = (
        [] if last_step.get("use_regex", True) else [{"Regex": _WORDS_WITHOUT_SPACE}]
    )
    if (
        model["type"] != "BPE"
        or any(
            map(model.get, ("dropout", "continuing_subword_prefix", "ignore_merges"))
        )
        or last_step.get("type") != "ByteLevel"
        or last_step["add_prefix_space"]
        or [step.get("pattern") for step in first_steps] != expected_patterns
        or (spec["decoder"] or last_step)["type"] != "ByteLevel"
        or any(
            token[flag] for token in spec["added_tokens"] for flag in unsupported_flags
        )
    ):
        raise ValueError("only plain byte-level BPE vocabularies are supported")


def _encode_batch(codec: Broadcast, texts: pa.Array) -> list[bytes]:
    return [
        b"".join(codec.value.encode(text.decode(errors="replace")))
        for text in texts.to_pylist()
    ]


def _decode_batch(codec: Broadcast, packed_ids: list[bytes]) -> list[str]:
    return ["".join(codec.value.decode(ids)) for ids in packed_ids]


def encode(
    docs: DataFrame, tokenizer_file: str, *, and_decode: bool = False
) -> DataFrame:
    """Tokenize each document, adding ``token_ids`` and ``n_tokens``. No extra tokens, truncation or padding.

    ``and_decode`` also adds ``decoded_text`` in the same pass. Null text is treated as empty and has no tokens.
    Rows are encoded independently, without a shuffle.
    """
    codec = broadcast_object(docs.sparkSession, Codec(tokenizer_file))

    def tokenize(texts: pa.Array) -> list[list]:
        packed_ids = _encode_batch(codec, texts)
        columns = [packed_ids, [len(ids) // ID_BYTES for ids in packed_ids]]
        return [*columns, _decode_batch(codec, packed_ids)] if and_decode else columns

    schema = "token_ids binary, n_tokens long"
    return annotate(
        docs, tokenize, f"{schema}, decoded_text string" if and_decode else schema
    )


def decode(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Add ``decoded_text`` by decoding ``token_ids``, including special tokens. Null decodes to an empty string."""
    codec = broadcast_object(docs.sparkSession, Codec(tokenizer_file))
    return annotate(
        docs,
        lambda ids: [_decode_batch(codec, ids.to_pylist())],
        "decoded_text string",
        ["token_ids"],
    )
