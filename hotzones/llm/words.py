"""Views of a batch of texts as bytes, code points and words, without a Python object per word.

A word is a maximal run of characters other than ASCII whitespace (space and U+0009 to U+000D).
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from hotzones.llm import ragged


def as_list(values: pa.Array) -> list:
    """Convert strings or bytes to Python objects, several times faster than `to_pylist`."""
    return values.to_numpy(zero_copy_only=False).tolist()


def utf8_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the UTF-8 bytes and offsets of `texts`, which must not contain nulls."""
    _, offsets, data = (binary := texts.cast(pa.large_binary())).buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        binary.offset : binary.offset + len(binary) + 1
    ]
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from bytes and offsets."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def is_space(data: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the ASCII whitespace bytes."""
    return (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))


def find_word_starts(
    data: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the starting byte position of each word and the word offsets of each text."""
    space_mask = is_space(data)
    after_boundary = np.concatenate([[True], space_mask])
    after_boundary[offsets] = True
    starts = np.flatnonzero(after_boundary[:-1] & ~space_mask)
    return starts, np.searchsorted(starts, offsets)


def count_words(texts: pa.Array) -> np.ndarray:
    """Count the words in each text."""
    return np.diff(find_word_starts(*utf8_buffers(texts))[1])


def to_padded_code_points(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Pad each word with a space on both sides and return the code points and offsets."""
    padded = pc.binary_join_element_wise("", words.cast(pa.string()), "", " ")
    code_points = np.frombuffer(
        utf8_buffers(padded)[0].tobytes().decode().encode("utf-32-le"), "<u4"
    )
    return code_points, ragged.lengths_to_offsets(pc.utf8_length(padded).to_numpy())


class Words(NamedTuple):
    """The words of a batch of texts, dictionary-encoded against a batch-local vocabulary.

    Per-word values are computed once per vocabulary entry and then looked up through `codes`.
    """

    vocabulary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Words:
        """Tokenize and encode `texts`, which must not contain nulls."""
        token_lists = pc.ascii_split_whitespace(texts)
        tokens = token_lists.flatten()
        is_nonempty = pc.binary_length(tokens).to_numpy() > 0
        encoded = tokens.filter(is_nonempty).dictionary_encode()
        offsets = ragged.lengths_to_offsets(is_nonempty)[token_lists.offsets.to_numpy()]
        return cls(encoded.dictionary, encoded.indices.to_numpy(), offsets)

    def hashes(self, seed: int = 0) -> np.ndarray:
        """Hash each word to 64 bits, consistently across batches. Seeds give independent hashes."""
        vocab_bytes = as_list(self.vocabulary.cast(pa.large_binary()))
        hashes = [xxhash.xxh3_64_intdigest(word, seed) for word in vocab_bytes]
        return np.array(hashes, np.uint64)[self.codes]

    def distinct(self) -> tuple[Words, np.ndarray]:
        """Return the distinct words of each text and their term frequencies."""
        pairs = np.sort(ragged.offsets_to_segment_ids(self.offsets) << 32 | self.codes)
        runs = ragged.run_offsets(pairs)
        codes = pairs[runs[:-1]] & 0xFFFFFFFF
        return Words(
            self.vocabulary, codes, np.searchsorted(runs, self.offsets)
        ), np.diff(runs)
