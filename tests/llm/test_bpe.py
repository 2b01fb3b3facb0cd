"""Test that the backtracking BPE encoder matches tiktoken and round-trips losslessly."""

import base64
import hashlib
import random
import struct

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from hotzones.llm.bpe import SPLIT_PATTERN, BytePairCodec, with_decoded
from hotzones.llm.queries import RANKS_FILE, token_round_trip, resolve_tokenizer_path
from hotzones.sources.tables import create_local_df
from tests.support import collect_rows

EDGE_CASE_FRAGMENTS = [
    *"  \n\t\x1c\x85  　aeé1٣.!'🔥漢",
    "'s",
    "'ll",
    " the",
    "<|endoftext|>",
]


def make_reference_encoder(name: str):
    lines = map(bytes.split, resolve_tokenizer_path(name).read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    settings = {
        "pat_str": SPLIT_PATTERN,
        "mergeable_ranks": ranks,
        "special_tokens": {},
    }
    return tiktoken.Encoding(name, **settings).encode_ordinary


@pytest.fixture(scope="module", params=[RANKS_FILE, "byte_bpe_multi_50k.tiktoken"])
def encoders(request):
    return BytePairCodec.from_file(
        resolve_tokenizer_path(request.param)
    ), make_reference_encoder(request.param)


def assert_matches_reference(encoders, texts):
    codec, reference_encode = encoders
    token_ids = codec.encode(pa.array(texts, pa.string()))
    assert token_ids.to_pylist() == [reference_encode(text) for text in texts]
    assert codec.decode(token_ids).to_pylist() == [text.encode() for text in texts]


@settings(max_examples=500, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=12).map("".join),
        max_size=5,
    )
)
def test_matches_tiktoken_on_whitespace_contractions_and_text_boundaries(
    encoders, texts
):
    assert_matches_reference(encoders, texts)


@settings(deadline=None)
@given(st.lists(st.text(st.characters(exclude_categories=["Cs", "Cn"])), max_size=5))
def test_matches_tiktoken_on_assigned_unicode_characters(encoders, texts):
    assert_matches_reference(encoders, texts)


def test_matches_tiktoken_on_long_inputs_with_heavy_backtracking(encoders):
    rng = random.Random(0)
    runs = [
        unit * count
        for unit in ("a", "ab", "=", " ", "0", "漢")
        for count in (63, 64, 5000)
    ]
    assert_matches_reference(
        encoders, [*runs, "".join(rng.choices("etaoinsh", k=30_000))]
    )


def test_unknown_ids_and_null_lists_decode_as_null(spark):
    codec = BytePairCodec({bytes([byte]): byte for byte in range(256)} | {b"ab": 300})
    id_lists = [[300, 255], [], None, [299], [97, -1], [301], [None]]
    decoded = with_decoded(
        create_local_df(spark, zip(id_lists), "token_ids array<int>"), codec
    )
    assert [row[1] for row in collect_rows(decoded)] == [b"ab\xff", b"", *[None] * 5]
    packed = create_local_df(
        spark, zip([b"a\0\0\0", b"", b"a\0", None]), "token_ids binary"
    )
    assert [row[1] for row in collect_rows(with_decoded(packed, codec))] == [
        b"a",
        b"",
        None,
        None,
    ]


def test_rejects_vocabulary_with_missing_bytes():
    with pytest.raises(ValueError, match="every byte"):
        BytePairCodec({b"a": 0})
