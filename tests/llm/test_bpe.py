import random
import struct

import pytest
from tokenizers import Tokenizer, models

from dialhouse.llm import bpe
from dialhouse.llm.documents import resolve_tokenizer_path
from dialhouse.llm.merges import MergeTransducer, compute_lookahead
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents,
    sorted_rows,
    prose,
    with_conflicting_columns,
)

WORD_LEVEL = "word_bpe_49k.json"
BYTE_LEVEL = "byte_bpe_50k.json"
TEXT_FRAGMENTS = [*"abelrstv'''!.-12  \n\t", "'ll", "<|endoftext|>", "<|ENDOFTEXT|>"]
TEXT_FRAGMENTS += ["e\u0301", "\u0323", "\u1100\u1161", "\u11a8"]
TEXT_FRAGMENTS += [*"Σİẞ日😀²\x00\x1c\x85\xa0\u2000\u200b\u180e\ufeff"]


def pack_token_ids(ids):
    return struct.pack(f"<{len(ids)}I", *ids)


@pytest.mark.parametrize("step", [5, bpe.STEP_SIZE])
@pytest.mark.parametrize("file", [WORD_LEVEL, BYTE_LEVEL])
def test_streaming_codec_matches_reference_across_chunk_boundaries(file, step):
    rng = random.Random(1)
    codec = bpe.Codec(file, step)
    reference = Tokenizer.from_file(resolve_tokenizer_path(file))
    texts = [
        "".join(
            fragment * rng.choice([1, 1, 1, 14])
            for fragment in rng.choices(TEXT_FRAGMENTS, k=40)
        )
        for _ in range(600)
    ]
    texts += [
        prose(rng, 6000).replace(" ", ""),
        "a" * 20_001,
        "!'" * 9000 + "s",
        "日本" * 4000,
        " " * 20_000,
    ]
    for text in texts:
        ids = reference.encode(text, add_special_tokens=False).ids
        assert b"".join(codec.encode(text)) == pack_token_ids(ids), text[:200]
        for sequence in (ids, [60_000, *reversed(ids)]):
            assert "".join(codec.decode(pack_token_ids(sequence))) == reference.decode(
                sequence, skip_special_tokens=False
            )


def test_lookahead_covers_cascading_merge_chain():
    merges = [("e", "f"), ("d", "e"), ("c", "d"), ("b", "c"), ("a", "b")]
    assert compute_lookahead(merges) == 6
    assert compute_lookahead(merges[::-1]) == 2
    with pytest.raises(ValueError, match="before it makes it"):
        compute_lookahead([("ab", "c"), ("a", "b")])


@pytest.mark.parametrize("seed", range(25))
def test_transducer_matches_reference_on_random_merges_with_bounded_buffer(seed):
    rng = random.Random(seed)
    tokens = list("abc")
    merges = []
    while len(merges) < 12:
        if "".join(merge := tuple(rng.choices(tokens[:6], k=2))) not in tokens:
            merges.append(merge)
            tokens.append("".join(merge))
    lookahead = compute_lookahead(merges)
    word = "".join(rng.choices("abc", k=3000))
    emitted = []
    transducer = MergeTransducer(
        {merge: rank for rank, merge in enumerate(merges)}, lookahead
    )
    for symbol in word:
        emitted += transducer.feed(symbol)
        assert len(transducer.held) <= 2 * lookahead
    reference = models.BPE(
        {token: token_id for token_id, token in enumerate(tokens)}, merges
    )
    assert emitted + transducer.end_word() == [
        token.value for token in reference.tokenize(word)
    ]


def test_edge_case_rows_round_trip_exactly(spark):
    encoded = bpe.encode(
        with_conflicting_columns(
            make_documents(spark, EDGE_CASE_ROWS), "Token_Ids", "decoded_text"
        ),
        BYTE_LEVEL,
    )
    result = bpe.decode(encoded, BYTE_LEVEL).select(
        "doc_id", "decoded_text", "`odd.name`"
    )
    assert sorted_rows(result.collect()) == sorted_rows(
        (doc_id, text or "", "mine") for doc_id, text in EDGE_CASE_ROWS
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        bpe.encode(make_documents(spark, []), WORD_LEVEL, and_decode=True).collect()
        == []
    )
