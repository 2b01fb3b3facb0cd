"""Byte-level BPE encoding and decoding with pretrained merge ranks.

A token sequence is the BPE encoding of its bytes if and only if every adjacent pair is compatible,
meaning the pair's bytes on their own encode to the same two tokens. The encoder therefore needs no
merge queue. An Aho-Corasick automaton finds the longest match at each position. The encoder picks
that match or its longest prefix compatible with the previous token, and backtracks if there is
none. Only one encoding reaches any position, so no position is explored twice and the running time
is linear in the text length.
"""

from __future__ import annotations

import base64
from collections.abc import Mapping
from functools import cached_property
from itertools import chain, islice, pairwise
from math import inf
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, length, when

from hotzones.llm import ragged
from hotzones.llm.batches import (
    to_list_array,
    flatten_list_array,
    with_computed_columns,
)
from hotzones.llm.memo import ArrowLRUCache
from hotzones.llm.words import as_list, to_binary_array, utf8_buffers

# Pre-tokenization pattern used with the rank files. Tokens never span two matches.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_SPLIT = regex.compile(SPLIT_PATTERN)
_PAIR_SLOT_BITS = 21
_MATCH_BATCH_SIZE = 2**17
_NONE = -1


class BytePairCodec:
    """BPE encoder and decoder backed by a table of merge ranks, which are also the token IDs.

    Bytes are stored as Latin-1 strings because the automaton requires string input. Each Python
    worker builds the automaton once, on first use, and keeps bounded caches of words and token
    pairs.
    """

    def __init__(self, ranks: Mapping[bytes, int]):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError("a byte-level vocabulary must have a token for every byte")
        self._ranks = {token.decode("latin-1"): rank for token, rank in ranks.items()}
        self._encoded = ArrowLRUCache(pa.binary())

    @classmethod
    def from_file(cls, path: str | Path) -> BytePairCodec:
        """Load a `.tiktoken` file with one Base64-encoded token and its rank per line."""
        lines = (line.split() for line in Path(path).read_bytes().splitlines() if line)
        return cls({base64.b64decode(token): int(rank) for token, rank in lines})

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode a batch of texts as lists of token IDs."""
        data, offsets = utf8_buffers(texts)
        boundaries = _find_chunk_boundaries(data, offsets)
        chunks = to_binary_array(data, boundaries).dictionary_encode()
        encoded = self._encoded.apply(self._encode_chunks, chunks.dictionary)
        packed, byte_offsets = utf8_buffers(encoded.take(chunks.indices))
        return to_list_array(
            packed.view("<i4"), byte_offsets[np.searchsorted(boundaries, offsets)] // 4
        )

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode token ID lists to bytes. Null lists and lists with unknown IDs decode to null."""
        ids = pc.list_flatten(id_lists).fill_null(-1).to_numpy()
        offsets = ragged.lengths_to_offsets(
            pc.list_value_length(id_lists).fill_null(0).to_numpy()
        )
        tokens = self._tokens.take(
            pa.array(ids, mask=(ids < 0) | (ids >= len(self._tokens)))
        )
        unknown_counts = ragged.segment_sums(
            tokens.is_null().to_numpy(zero_copy_only=False), offsets
        )
        data, byte_offsets = utf8_buffers(tokens.fill_null(b""))
        is_decodable = pc.and_(id_lists.is_valid(), unknown_counts == 0)
        return pc.if_else(
            is_decodable, to_binary_array(data, byte_offsets[offsets]), None
        )

    @cached_property
    def _spellings(self) -> list[str]:
        """Token strings indexed by ID, with an empty string for unused IDs."""
        id_to_token = {rank: token for token, rank in self._ranks.items()}
        return [id_to_token.get(rank, "") for rank in range(max(id_to_token) + 1)]

    @cached_property
    def _tokens(self) -> pa.Array:
        tokens = [token.encode("latin-1") or None for token in self._spellings]
        return pa.array(tokens, pa.large_binary())

    @cached_property
    def _lengths(self) -> np.ndarray:
        return np.array([len(token) for token in self._spellings])

    @cached_property
    def _shorter(self) -> np.ndarray:
        """The ID of each token's longest proper prefix in the vocabulary, or `_NONE`."""
        prefix_ids = np.full(len(self._spellings), _NONE)
        for token, rank in self._ranks.items():
            prefixes = (token[:end] for end in range(len(token) - 1, 0, -1))
            prefix_ids[rank] = next(
                (self._ranks[p] for p in prefixes if p in self._ranks), _NONE
            )
        return prefix_ids

    @cached_property
    def _automaton(self) -> ahocorasick.Automaton:
        automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for token, rank in self._ranks.items():
            automaton.add_word(token, rank)
        automaton.make_automaton()
        return automaton

    @cached_property
    def _verdicts(self) -> np.ndarray:
        """Token pair cache. Each slot packs a pair's key with a compatibility flag in the low bit."""
        return np.full(2**_PAIR_SLOT_BITS, _NONE)

    def _encode_chunks(self, chunks: pa.Array) -> pa.Array:
        """Return the packed token IDs for each chunk."""
        pieces, counts = [], []
        for matches in map(_pretokenize, as_list(chunks)):
            pieces += [
                m if m.isascii() else m.encode().decode("latin-1") for m in matches
            ]
            counts.append(len(matches))
        ids, offsets = self._backtrack(pieces)
        return _pack_token_ids(ids, offsets[ragged.lengths_to_offsets(counts)])

    def _backtrack(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Encode all pieces with vectorized backtracking and return token IDs and offsets."""
        starts = ragged.lengths_to_offsets([len(piece) + 1 for piece in pieces])
        # The separator is outside the byte range, so no match can span it.
        candidates = self._longest_matches("\u0100".join([*pieces, ""]))
        token_ending_at = np.full(len(candidates), _NONE)
        positions = starts[:-1].copy()
        ends = starts[1:] - 1
        while len(positions):
            tokens = candidates[positions]
            prev_tokens = token_ending_at[positions]
            exhausted = tokens == _NONE
            has_candidate = tokens != _NONE
            candidates[positions[has_candidate]] = self._shorter[tokens[has_candidate]]
            accepted = has_candidate & (prev_tokens == _NONE)
            to_check = np.flatnonzero(has_candidate & ~accepted)
            accepted[to_check] = self._compatible(
                prev_tokens[to_check], tokens[to_check]
            )
            token_ending_at[positions[exhausted]] = _NONE
            positions += (
                accepted * self._lengths[tokens]
                - exhausted * self._lengths[prev_tokens]
            )
            token_ending_at[positions[accepted]] = tokens[accepted]
            positions, ends = positions[active := positions < ends], ends[active]
        token_ends = np.flatnonzero(token_ending_at != _NONE)
        return token_ending_at[token_ends], np.searchsorted(token_ends, starts)

    def _longest_matches(self, text: str) -> np.ndarray:
        longest = np.full(len(text), _NONE)
        flat_matches = chain.from_iterable(self._automaton.iter(text))
        while len(
            batch := np.fromiter(islice(flat_matches, 2 * _MATCH_BATCH_SIZE), np.int64)
        ):
            end_indices, tokens = batch.reshape(-1, 2).T
            lengths = self._lengths[tokens]
            np.maximum.at(longest, end_indices + 1 - lengths, lengths << 32 | tokens)
        return np.where(longest == _NONE, _NONE, longest & 0xFFFFFFFF)

    def _compatible(self, left_ids: np.ndarray, right_ids: np.ndarray) -> np.ndarray:
        keys = left_ids << 31 | right_ids
        slots = (ragged.hash64(keys) >> 64 - _PAIR_SLOT_BITS).view(np.int64)
        entries = self._verdicts[slots]
        if len(cache_misses := np.flatnonzero(entries >> 1 != keys)):
            new_keys, inverse = np.unique(keys[cache_misses], return_inverse=True)
            pairs = (
                map(self._spellings.__getitem__, divmod(key, 2**31))
                for key in new_keys.tolist()
            )
            new_entries = new_keys << 1 | [self._stay_apart(*pair) for pair in pairs]
            entries[cache_misses] = self._verdicts[slots[cache_misses]] = new_entries[
                inverse
            ]
        return entries & 1

    def _stay_apart(self, left: str, right: str) -> bool:
        """Return whether applying BPE merges to `left + right` yields the same two tokens."""
        parts = list(left + right)
        while True:
            ranks = [
                self._ranks.get(first + second, inf)
                for first, second in pairwise(parts)
            ]
            if (min_rank := min(ranks, default=inf)) == inf:
                return parts == [left, right]
            idx = ranks.index(min_rank)
            parts[idx : idx + 2] = [parts[idx] + parts[idx + 1]]


def with_token_ids(
    docs: DataFrame, codec: BytePairCodec, packed: bool = False, verify: bool = False
) -> DataFrame:
    """Add a `token_ids` column with the encoding of each full text, without special tokens.

    IDs are stored as an array or, if `packed` is set, as a binary value of little-endian 32-bit
    integers, the format training code reads. Null or empty text produces no tokens. Every row is
    encoded, including duplicates. If `verify` is set, the job fails unless the IDs decode back to
    the original text.
    """
    broadcast_codec = docs.sparkSession.sparkContext.broadcast(codec)

    def encode(texts: pa.Array) -> list:
        id_lists = broadcast_codec.value.encode(texts)
        if verify and not broadcast_codec.value.decode(id_lists).equals(
            texts.cast(pa.large_binary())
        ):
            raise ValueError(
                "the ids of a text do not decode to it; do two tokens share a rank?"
            )
        return [_pack_token_ids(*flatten_list_array(id_lists)) if packed else id_lists]

    return with_computed_columns(
        docs, encode, f"token_ids {'binary' if packed else 'array<int>'}"
    )


def with_decoded(encoded_df: DataFrame, codec: BytePairCodec) -> DataFrame:
    """Add a binary `decoded` column by decoding `token_ids` in either array or packed format.

    The result is null if `token_ids` is null, contains an unknown ID, or has a truncated packed ID.
    """
    broadcast_codec = encoded_df.sparkSession.sparkContext.broadcast(codec)
    packed = dict(encoded_df.dtypes)["token_ids"] == "binary"
    ids_col = col("token_ids")

    def decode(ids: pa.Array) -> list:
        return [broadcast_codec.value.decode(_unpack_token_ids(ids) if packed else ids)]

    complete_ids = when(length(ids_col) % 4 == 0, ids_col) if packed else ids_col
    return with_computed_columns(encoded_df, decode, "decoded binary", complete_ids)


def _pack_token_ids(ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return to_binary_array(ids.astype("<i4").view(np.uint8), 4 * offsets)


def _unpack_token_ids(packed: pa.Array) -> pa.Array:
    data, offsets = utf8_buffers(packed.fill_null(b""))
    list_offsets = pa.array(offsets // 4, pa.int32())
    return pa.ListArray.from_arrays(
        list_offsets, data.view("<i4"), mask=packed.is_null()
    )


def _pretokenize(chunk: str) -> list[str]:
    return [chunk] if chunk.removeprefix(" ").isalpha() else _SPLIT.findall(chunk)


def _find_chunk_boundaries(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Find offsets where texts can be split into chunks without changing pre-tokenization.

    A match always starts at a space adjacent to a visible ASCII character. Splitting there makes
    most chunks a single word, and each distinct chunk is encoded only once.
    """
    is_visible = np.pad((data > 0x20) & (data < 0x7F), 1)
    is_boundary = np.append((data == 0x20) & (is_visible[:-2] | is_visible[2:]), True)
    # A trailing space must not become a boundary because of the next text's first character.
    is_boundary[offsets[offsets > 0] - 1] = False
    is_boundary[offsets] = True
    return np.flatnonzero(is_boundary)
